"""The nightly run: snapshot the live tables, then report from the newest complete snapshot.

1. ``write_snapshot`` copies the six billing tables into the weekday slot of the
   run time (replacing last week's copy of that slot), from Parquet or straight
   from the database (``snapshot_from_database``);
2. ``read_latest_snapshot`` picks the newest complete slot through the
   manifests (by time, or by the slot name that sorts last);
3. ``export_report`` computes every section from that slot and writes them
   side by side under the report folder.

Reporting from the snapshot rather than the live tables makes the report
reproducible: rerunning it later reads the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.periods import DEFAULT_AS_OF
from wardledger.plans.export import export_report
from wardledger.sources.jdbc import key_bounds, read_jdbc
from wardledger.sources.snapshots import read_latest_snapshot, write_snapshot
from wardledger.sources.tables import BILLING_TABLES, table_path, typed

# Numeric keys the database tables are split on for parallel reads.
DATABASE_SPLIT_KEYS = {
    "person": "person_id",
    "patient": "patient_id",
    "order_entries": "order_entry_id",
    "receipts": "receipt_id",
}


def nightly_report(
    spark: SparkSession,
    tables_dir: str,
    snapshot_root: str,
    report_target: str,
    work: str,
    as_of=DEFAULT_AS_OF,
    by: str = "time",
) -> DataFrame:
    """Snapshot the tables under ``tables_dir``, then export the report from the newest slot."""
    live = {name: spark.read.parquet(table_path(tables_dir, name)) for name in BILLING_TABLES}
    write_snapshot(spark, live, snapshot_root, as_of)
    latest = read_latest_snapshot(spark, snapshot_root, list(BILLING_TABLES), by)
    tables = {name: typed(df, name) for name, df in latest.items()}
    return export_report(spark, tables, report_target, work, as_of)


def snapshot_from_database(
    spark: SparkSession,
    url: str,
    snapshot_root: str,
    as_of=DEFAULT_AS_OF,
    partitions: int = 64,
    properties: Mapping[str, str] | None = None,
    split_keys: Mapping[str, str] = DATABASE_SPLIT_KEYS,
) -> DataFrame:
    """Copy the six billing tables from the database into the weekday slot of ``as_of``.

    Large tables are read in ``partitions`` key ranges in parallel, so each
    executor pulls its own slice from the database and writes it straight to
    the slot; the small catalogues are read in one query. Columns are copied as
    the database returns them, lower-cased.
    """
    tables = {}
    for name in BILLING_TABLES:
        key = split_keys.get(name)
        if key is None:
            df = read_jdbc(spark, url, name, properties=properties)
        else:
            bounds = key_bounds(spark, url, name, key, properties)
            df = read_jdbc(spark, url, name, key, bounds, partitions, properties)
        tables[name] = df.toDF(*[c.lower() for c in df.columns])
    return write_snapshot(spark, tables, snapshot_root, as_of)
