"""Weekday snapshots of the billing tables, kept as Parquet.

Layout under a snapshot root::

    <root>/<table>/slot=<Weekday>/part-*.parquet     one dataset per table and slot
    <root>/_manifest/slot=<Weekday>/part-*.parquet   written last, after every table

Writing a slot overwrites exactly that slot's folder of each table, so the
other six slots stay untouched, an empty table still replaces last week's
copy, and a rerun (after a stop, or twice on one date) leaves one complete copy
rather than a mix or an appended second copy. The manifest is written only
after all tables, so a reader that goes through it never picks a half-written
slot. Readers see ``slot`` as a partition column and prune on it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardledger.functions.periods import DEFAULT_AS_OF, ReportClock
from wardledger.sources.parallel import DEFAULT_PARALLEL_JOBS, counted_write, run_all
from wardledger.sources.tables import clustered_by_time

# English weekday names, Monday first, as the slots are named.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("slot", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class NoSnapshotError(RuntimeError):
    """No complete snapshot exists under the root."""


def slot_name(as_of=DEFAULT_AS_OF) -> str:
    return WEEKDAYS[ReportClock.of(as_of).day.weekday()]


def _slot_path(root: str, table: str, slot: str) -> str:
    return f"{root.rstrip('/')}/{table}/slot={slot}"


def _manifest_path(root: str, slot: str | None = None) -> str:
    base = f"{root.rstrip('/')}/_manifest"
    return base if slot is None else f"{base}/slot={slot}"


def write_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    as_of=DEFAULT_AS_OF,
    compression: str = "zstd",
    max_parallel: int = DEFAULT_PARALLEL_JOBS,
) -> DataFrame:
    """Write every table whole into the weekday slot of ``as_of`` and return the manifest.

    Rows and columns are copied unchanged, repeated and voided rows included;
    within each written file the rows are ordered by the table's time column
    (see ``tables.clustered_by_time``) so later windowed reports skip row
    groups. The manifest has one row per table: ``table_name``, ``slot``,
    ``snapshot_ts`` (``as_of``) and ``row_count`` (rows written, counted by the
    write job itself).
    """
    clock = ReportClock.of(as_of)
    slot = slot_name(clock)

    def copy(name: str, df: DataFrame):
        path = _slot_path(root, name, slot)
        rows = counted_write(
            clustered_by_time(df, name),
            lambda d: d.write.mode("overwrite").option("compression", compression).parquet(path),
        )
        return (name, slot, clock.as_of, rows)

    # The slot counts as empty until all its tables are written.
    spark.createDataFrame([], MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(_manifest_path(root, slot))
    counts = run_all([lambda n=name, d=df: copy(n, d) for name, df in tables.items()], max_parallel)
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(_manifest_path(root, slot))
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root, slot)).orderBy("table_name")


def snapshot_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Every complete slot's manifest rows."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_manifest_path(root, "*"))


def latest_snapshot_slot(spark: SparkSession, root: str, by: str = "time") -> str:
    """The slot to read: newest ``snapshot_ts`` (``by='time'``) or last name (``by='name'``)."""
    try:
        manifests = snapshot_manifests(spark, root)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoSnapshotError(f"no snapshot under {root}") from missing
    key = F.struct("snapshot_ts", "slot") if by == "time" else F.col("slot")
    best = manifests.agg(F.max_by("slot", key).alias("slot")).collect()[0]["slot"]
    if best is None:
        raise NoSnapshotError(f"no snapshot under {root}")
    return best


def read_latest_snapshot(
    spark: SparkSession, root: str, tables: list[str], by: str = "time"
) -> dict[str, DataFrame]:
    """The tables of the newest complete slot, with the columns that this slot has."""
    slot = latest_snapshot_slot(spark, root, by)
    return {name: spark.read.parquet(_slot_path(root, name, slot)) for name in tables}
