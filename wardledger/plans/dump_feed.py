"""Tables kept current from successive complete dumps: row history and revised revenue.

Each dump is applied once, oldest first, to what the dump before it left, and published
as one version (see ``sources/versions.py``). A run finds out which dumps are already
applied: running again changes nothing, and a run that was stopped goes on after the
last finished dump. If a dump turns up that is older than one already applied, the
tables are built anew from the first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.sources.dumps import dump_catalogue, dump_values
from wardledger.sources.tables import BILLING_TABLES
from wardledger.sources.versions import Version, publish, read_all, series_of

#: Writes to a folder (last) what one dump makes of the versions before it.
Step = Callable[[DataFrame, Column, list[Version], str], None]


def apply_dumps(spark: SparkSession, statements: DataFrame, root: str, step: Step) -> list[Version]:
    """Apply every dump not yet applied under ``root``; returns the versions, one for each dump."""
    dumps = sorted((r.dumped_at, r.dump_file) for r in dump_catalogue(statements).collect())
    labels = [f"{at.isoformat()} {name}" for at, name in dumps]
    applied = series_of(spark, root)
    if [v.label for v in applied] != labels[: len(applied)]:
        applied = []
    for (at, name), label in list(zip(dumps, labels, strict=True))[len(applied) :]:
        # A dump is often a single file; its statements are spread before they are parsed.
        one = statements.where(F.col("dump_file") == name).repartition(spark.sparkContext.defaultParallelism)
        taken = F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
        applied = [*applied, publish(spark, root, partial(step, one, taken, applied), label, onto=applied)]
    return applied


_ROW = ["table_name", "row_id"]


def _history_step(dump: DataFrame, taken: Column, before: list[Version], folder: str) -> None:
    """Write the periods that end with this dump (``closed``) and those that go on or begin (``open``)."""
    spark = dump.sparkSession
    rows = (
        dump_values(dump, BILLING_TABLES)
        .withColumn("row_id", F.get("row_values", F.lit(0)).try_cast("bigint"))
        .where("row_id IS NOT NULL")
        .groupBy(*_ROW)
        .agg(F.max_by("row_values", F.struct("statement_no", "tuple_no")).alias("held"))
    )
    if before:
        known = spark.read.parquet(f"{before[-1].folder}/open")
    else:
        known = rows.limit(0).select(*_ROW, taken.alias("valid_from"), F.col("held").alias("row_values"))
    both = known.join(rows, _ROW, "full")
    same = F.col("row_values").eqNullSafe(F.col("held"))
    both.select(*_ROW, "valid_from", "row_values", "held", same.alias("same")).write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")
    ended = compared.where("NOT same AND row_values IS NOT NULL").select(*_ROW, "valid_from", taken.alias("valid_to"), "row_values")
    begins = F.when(F.col("same"), F.col("valid_from")).otherwise(taken)
    ended.write.parquet(f"{folder}/closed")
    compared.where("held IS NOT NULL").select(*_ROW, begins.alias("valid_from"), F.col("held").alias("row_values")).write.parquet(f"{folder}/open")


def database_history(spark: SparkSession, statements: DataFrame, root: str) -> DataFrame:
    """What every row of the six tables held, from when until when, as the dumps show it.

    A row is known by its table and first value; of several tuples in one dump the last
    counts. ``valid_to`` is NULL while the newest dump still holds the row unchanged. Tuples
    without a whole number as first value are left out.
    """
    versions = apply_dumps(spark, statements, root, _history_step)
    columns = [*_ROW, "valid_from", "valid_to", "row_values"]
    if not versions:
        return spark.createDataFrame([], "table_name string, row_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, row_values array<string>")
    going_on = spark.read.parquet(f"{versions[-1].folder}/open").withColumn("valid_to", F.lit(None).cast("timestamp_ntz"))
    return read_all(spark, versions, "closed").select(columns).unionByName(going_on.select(columns))


_GROUP = ["service_id", "month"]


def _revenue_step(dump: DataFrame, taken: Column, before: list[Version], folder: str) -> None:
    """Write the ``figures`` that match this dump, and what it ``revised``."""
    spark = dump.sparkSession
    value = lambda name, kind: F.get("row_values", F.array_position("columns", name).cast("int") - 1).try_cast(kind).alias(name)
    lines = dump_values(dump, ["order_entries"]).select("row_values", "columns").distinct()
    typed = lines.select(
        value("service_id", "bigint"), value("order_date", "timestamp_ntz"), value("amount_paid", "decimal(18,2)"), value("voided", "int")
    )
    figures = (
        typed.where("voided = 0")
        .groupBy("service_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count("*").alias("lines"), F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("decimal(28,2)").alias("total_amount_paid"))
    )
    figures.write.parquet(f"{folder}/figures")
    new = spark.read.parquet(f"{folder}/figures")
    old = spark.read.parquet(f"{before[-1].folder}/figures") if before else new.limit(0)
    # Old figures count against the new ones, so a group that is gone comes out as a retraction.
    signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
    now = lambda name, kind: F.sum(F.when(F.col("sign") == 1, F.col(name)).otherwise(0)).cast(kind).alias(name)
    change = lambda name, kind: F.sum(F.col(name) * F.col("sign")).cast(kind)
    revised = signed.groupBy(*_GROUP).agg(
        now("lines", "bigint"), now("total_amount_paid", "decimal(28,2)"),
        change("lines", "bigint").alias("lines_change"), change("total_amount_paid", "decimal(29,2)").alias("amount_change"),
    )
    name = dump.select("dump_file").limit(1)
    revised.where("lines_change <> 0 OR amount_change <> 0").crossJoin(F.broadcast(name)).write.parquet(f"{folder}/revised")


def revenue_revisions(spark: SparkSession, statements: DataFrame, root: str) -> DataFrame:
    """Per dump, service and month: the figures it revised, their new values and the signed changes.

    Live lines count, tuples that are equal in every value once. The changes of a group add up to
    its latest figures, which ``figures`` of the newest version under ``root`` holds for all groups.
    """
    versions = apply_dumps(spark, statements, root, _revenue_step)
    columns = ["dump_file", *_GROUP, "lines", "total_amount_paid", "lines_change", "amount_change"]
    if not versions:
        return spark.createDataFrame([], "dump_file string, service_id long, month date, lines long, total_amount_paid decimal(28,2), lines_change long, amount_change decimal(29,2)")
    return read_all(spark, versions, "revised").select(columns)
