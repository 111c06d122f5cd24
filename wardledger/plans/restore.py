"""Restore the newest database dump into the working tables.

The newest dump is chosen by the time it was taken. The INSERT tuples of the
wanted tables (``services``, ``patient`` and ``receipts``, or all six billing
tables with ``restore_all_tables``) are parsed once by the dump's own
``CREATE TABLE`` statements and written to a new folder. When all of them stand
there, one small write makes the folder current (see ``sources/versions.py``), so
readers see either all old tables or all new ones, also when a restore fails or is
stopped half-way. ``restored_tables`` names the folder to read. Values that do not
convert are written as NULL and counted in its ``_cast_failures``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardledger.sources.parallel import counted_write, run_all
from wardledger.sources.tables import BILLING_TABLES, TABLE_COLUMNS, clustered_by_time, table_path
from wardledger.sources.dumps import (
    DUMPED_TABLES,
    failures_of,
    laid_out_tuples,
    latest_dump,
    latest_dump_file,
    read_dump_files,
    table_layouts,
    typed_rows,
)
from wardledger.sources.versions import current, publish

RESTORE_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


class IncompleteDumpError(ValueError):
    """The newest dump lacks a table that the reports need."""


def _newest(statements: DataFrame, by: str) -> DataFrame:
    chosen = latest_dump(statements, by).collect()[0]["dump_file"]
    return statements.where(F.col("dump_file") == F.lit(chosen))


def restore_latest_dump(spark: SparkSession, statements: DataFrame, target: str, by: str = "time") -> DataFrame:
    """Replace the three dumped tables under ``target`` together, and report the rows loaded."""
    return _restore(spark, _newest(statements, by), target, DUMPED_TABLES)


def restore_all_tables(spark: SparkSession, statements: DataFrame, target: str, by: str = "time") -> DataFrame:
    """Replace all six billing tables under ``target`` together, with every known column, by the newest dump's.

    A dump that doesn't define one of them fails before anything is written. A
    table that it defines without rows becomes empty.
    """
    one_dump = _newest(statements, by)
    wanted = table_layouts(one_dump).where(F.col("table_name").isin(list(BILLING_TABLES)))
    missing = set(BILLING_TABLES) - {r.table_name for r in wanted.select("table_name").collect()}
    if missing:
        raise IncompleteDumpError(f"the newest dump has no table {', '.join(sorted(missing))}")
    columns = {name: [(c, kind) for c, kind, _ in TABLE_COLUMNS[name]] for name in BILLING_TABLES}
    return _restore(spark, one_dump, target, columns)


def _restore(
    spark: SparkSession, one_dump: DataFrame, target: str, tables: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    counts: list[tuple[str, int]] = []

    def write(folder: str) -> None:
        staged = f"{folder}/_parsed"
        laid_out_tuples(one_dump, list(tables)).write.parquet(staged)
        parsed = spark.read.parquet(staged)

        def load(table: str) -> tuple[str, int]:
            rows = typed_rows(parsed, table, tables[table]).select(*[c for c, _ in tables[table]])
            return table, counted_write(clustered_by_time(rows, table), lambda d: d.write.parquet(table_path(folder, table)))

        def count_failures() -> None:
            failures_of(parsed).write.parquet(f"{folder}/_cast_failures")

        counts.extend(run_all([lambda t=table: load(t) for table in tables] + [count_failures])[: len(tables)])

    publish(spark, target.rstrip("/"), write)
    return spark.createDataFrame(counts, RESTORE_SCHEMA)


def restored_tables(spark: SparkSession, target: str) -> str:
    """The folder that holds the tables of the last finished restore into ``target``."""
    return current(spark, target.rstrip("/"))


def restore_latest_dump_file(
    spark: SparkSession, folder: str, target: str, by: str = "time", partitions: int | None = None
) -> DataFrame:
    """Restore the newest ``.sql`` or ``.sql.gz`` dump file of ``folder`` into ``target``.

    The file is chosen from file metadata alone, read as one statement per
    record and spread over ``partitions`` tasks before parsing.
    """
    path = latest_dump_file(spark, folder, by)
    return restore_latest_dump(spark, read_dump_files(spark, path, partitions), target, by)
