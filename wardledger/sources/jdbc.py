"""Read the billing tables straight from the operational database over JDBC.

Large tables are read in parallel: ``partition_column`` (a numeric key) is
split into ``num_partitions`` ranges between ``lower_bound`` and
``upper_bound``, one query per range, so each executor pulls its own slice.
``key_bounds`` finds the bounds with one pushed-down ``MIN``/``MAX`` query.
Timestamps are read without a zone (``preferTimestampNTZ``), as the billing
database stores wall-clock times.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.sources.tables import typed


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One table as a DataFrame; partitioned by ranges of ``partition_column`` when given."""
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", fetch_size)
        .option("preferTimestampNTZ", True)
    )
    if partition_column is not None:
        if bounds is None or num_partitions is None:
            raise ValueError("a partitioned read needs bounds and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def key_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str] | None = None
) -> tuple[int, int]:
    """``(min, max)`` of a numeric column, computed by the database.

    The aggregate is pushed down, so the database returns one row and Spark
    quotes the column the way the database's dialect expects.
    """
    options = {"pushDownAggregate": "true", **(properties or {})}
    row = read_jdbc(spark, url, table, properties=options).agg(F.min(column), F.max(column)).collect()[0]
    return int(row[0] or 0), int(row[1] or 0)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    partition_column: str | None = None,
    num_partitions: int = 1,
    properties: Mapping[str, str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """A billing table over JDBC with its declared column types."""
    bounds = None
    if partition_column is not None and num_partitions > 1:
        bounds = key_bounds(spark, url, name, partition_column, properties)
    else:
        partition_column = None
    df = read_jdbc(spark, url, name, partition_column, bounds, num_partitions if bounds else None, properties)
    return typed(df.toDF(*[c.lower() for c in df.columns]), name, columns)
