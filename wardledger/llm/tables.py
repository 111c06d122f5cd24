"""Small helpers the corpus operators share: written tables, word patterns, gapless numbers."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardledger.plans.storage import job_folder

#: A word is a run of characters other than blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of this run's own under the session's shared folder."""
    return job_folder(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result has no lineage: what follows survives a lost executor without
    repeating the work behind ``df``. Rows of several megabytes need a limit of
    ``rows_per_file``, as Parquet files are buffered and read many rows at a time.
    """
    spark = df.sparkSession
    folder = new_folder(spark, name)
    writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
    writer.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Write ``df``, whose columns are packed already, to the shared folder in buckets by ``key`` and read it back.

    Tables written this way join on ``key`` without a shuffle. The session's
    catalog knows the table only while it is opened; its files stay.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").option("compression", "none").bucketBy(buckets, key).saveAsTable(table, path=new_folder(spark, name))
    opened = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return opened


def words(text: Column) -> Column:
    """The words of a text, in order; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BLANKS), lambda w: w != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` mentions it.

    Spark may put the definition of a column in place of its name, and inside a
    function over an array it would then be computed anew for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def numbered(df: DataFrame, group: str, key: Column, order: list[str], name: str, blocks: int = 16) -> DataFrame:
    """Number the rows of each group 0, 1, 2, ... without gaps, in a column ``name``.

    A group's rows are dealt over ``blocks`` by a hash of ``key``, numbered
    within their block and shifted by the sizes of the blocks before it, so a
    large group is never sorted in one task. ``group`` must have few values
    (shards): one row per group and block is broadcast.
    """
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        dealt.groupBy(group, "_block")
        .count()
        .select(group, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    )
    within = Window.partitionBy(group, "_block").orderBy(*order)
    return (
        dealt.withColumn("_nth", F.row_number().over(within) - 1)
        .join(F.broadcast(shifts), [group, "_block"])
        .withColumn(name, F.col("_nth") + F.col("_shift"))
        .drop("_block", "_nth", "_shift")
    )
