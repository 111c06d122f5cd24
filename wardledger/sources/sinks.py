"""Report sinks: write named report sections side by side under one target folder.

Each section becomes its own dataset, ``<target>/<position>_<section>``, with
its display headers as column names. CSV sections carry a header row; numbers
are written as numbers. A section is written in its own row order (a sorted
DataFrame writes its ranges to part files in order). ``<target>/contents``, written
last, lists each section's position, name, title and headers. Rewriting the report
overwrites each section's folder, so a rerun replaces the previous report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardledger.sources.parallel import DEFAULT_PARALLEL_JOBS, counted_write, run_all

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("section", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("row_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Section:
    position: int
    name: str
    frame: DataFrame
    headers: tuple[str, ...]
    title: str = ""


def section_path(target: str, section: Section) -> str:
    return f"{target.rstrip('/')}/{section.position:02d}_{section.name}"


def write_section(spark: SparkSession, section: Section, target: str, fmt: str = "csv") -> tuple:
    """Write one section and return its ``position, section, headers, row_count`` row."""
    if len(section.headers) != len(section.frame.columns):
        raise ValueError(
            f"section {section.name}: {len(section.headers)} headers for {len(section.frame.columns)} columns"
        )
    path = section_path(target, section)

    def write(df: DataFrame) -> None:
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            # Text stays as it is: outer blanks are part of it, and quotes are doubled.
            writer.options(
                header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"'
            ).csv(path)
        else:
            writer.format(fmt).save(path)

    count = counted_write(section.frame.toDF(*section.headers), write)
    return (section.position, section.name, list(section.headers), count)


def write_sections(
    spark: SparkSession,
    sections: Sequence[Section],
    target: str,
    fmt: str = "csv",
    max_parallel: int = DEFAULT_PARALLEL_JOBS,
) -> DataFrame:
    """Write every section and return ``position, section, headers, row_count`` rows.

    Sections are independent jobs and run side by side. Any failing section
    fails the export. Row counts are counted by the write jobs themselves.
    """
    rows = run_all([lambda s=s: write_section(spark, s, target, fmt) for s in sections], max_parallel)
    titles = [(s.position, s.name, s.title, list(s.headers)) for s in sections]
    contents = spark.createDataFrame(titles, "position int, section string, title string, headers array<string>")
    contents.coalesce(1).write.mode("overwrite").json(f"{target.rstrip('/')}/contents")
    return spark.createDataFrame(rows, EXPORT_SCHEMA).orderBy("position")


def read_lines(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Every line of a written report: ``position``, ``title`` and ``cells``, its values as text.

    Amounts have two decimals, dates are ISO dates and NULL stays NULL, which a
    report in CSV can't tell from empty text; so this reads typed formats.
    """
    schema = "position int, section string, title string, headers array<string>"
    lines = spark.createDataFrame([], "position int, title string, cells array<string>")
    for s in spark.read.schema(schema).json(f"{target.rstrip('/')}/contents").orderBy("position").collect():
        rows = spark.read.format(fmt).load(f"{target.rstrip('/')}/{s.position:02d}_{s.section}")
        cells = F.array(*[F.col(f"`{header}`").cast("string") for header in s.headers])
        lines = lines.union(rows.select(F.lit(s.position), F.lit(s.title), cells))
    return lines
