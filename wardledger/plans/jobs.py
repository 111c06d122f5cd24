"""Runnable jobs that read the tables under ``tables_dir`` and write tables or files.

Each job writes under its own folder in the session's shared folder
(``spark.checkpoint.dir``, see :mod:`wardledger.plans.storage`) and returns
what it wrote, read back, so the result reflects the stored data rather than
a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.periods import DEFAULT_AS_OF
from wardledger.operators import payers, quality, visits
from wardledger.plans import dump_feed, dump_history
from wardledger.plans.export import export_report
from wardledger.plans.restore import restore_all_tables, restore_latest_dump, restored_tables
from wardledger.plans.storage import source_folder
from wardledger.sources import dumps
from wardledger.sources.sinks import read_lines
from wardledger.sources.snapshots import write_snapshot
from wardledger.sources.tables import (
    BILLING_TABLES,
    all_columns,
    clustered_by_time,
    read_table,
    read_tables,
    table_path,
)


def _statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_statements")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- snapshots and dumps -------------------------------------------------------------------


def run_weekday_snapshot(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Copy the six tables, all columns as stored, into the weekday slot of ``as_of``."""
    tables = {name: spark.read.parquet(table_path(tables_dir, name)) for name in BILLING_TABLES}
    return write_snapshot(spark, tables, source_folder(spark, tables_dir, "snapshots"), as_of)


def run_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.latest_dump(_statements(spark, tables_dir), by="time")


def run_latest_snapshot_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.latest_dump(_statements(spark, tables_dir), by="name")


def run_dump_ingest_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.ingest_dump_table(_statements(spark, tables_dir), "services")


def run_dump_ingest_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.ingest_dump_table(_statements(spark, tables_dir), "patient")


def run_dump_ingest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.ingest_dump_table(_statements(spark, tables_dir), "receipts")


def run_dump_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dumps.cast_failures(_statements(spark, tables_dir), list(dumps.DUMPED_TABLES))


def run_restore_latest_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_latest_dump(spark, _statements(spark, tables_dir), source_folder(spark, tables_dir, "restored"))


def run_dump_patient_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_history.patient_changes(_statements(spark, tables_dir))


def run_dump_patient_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    merged = clustered_by_time(dump_history.merge_patient_dumps(_statements(spark, tables_dir)), "patient")
    return _write_and_read(spark, merged, source_folder(spark, tables_dir, "merged", "patient"))


def run_database_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored history of all billing rows up to the newest complete dump and return it."""
    statements = read_table(spark, tables_dir, "full_dump_statements")
    return dump_feed.database_history(spark, statements, source_folder(spark, tables_dir, "database_history"))


def run_revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stored monthly revenue up to the newest complete dump and return what each dump revised."""
    statements = read_table(spark, tables_dir, "full_dump_statements")
    return dump_feed.revenue_revisions(spark, statements, source_folder(spark, tables_dir, "revenue_revisions"))


# --- tables written for reuse --------------------------------------------------------------


def run_distinct_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "order_entries", all_columns("order_entries"))
    collapsed = clustered_by_time(quality.distinct_order_entries(lines), "order_entries")
    return _write_and_read(spark, collapsed, source_folder(spark, tables_dir, "distinct_order_entries"))


def run_patient_day_receipts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    receipts = read_table(spark, tables_dir, "receipts")
    return _write_and_read(
        spark, visits.patient_day_receipts(receipts, as_of), source_folder(spark, tables_dir, "patient_day_receipts")
    )


def run_rolling_distinct_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one payer summary per payment date, and count the payers of the 31 days up to each date from them."""
    receipts = read_table(spark, tables_dir, "receipts", ["patient_id", "payment_stamp"])
    folder = source_folder(spark, tables_dir, "payer_summaries")
    return payers.rolling_distinct_payers(_write_and_read(spark, payers.daily_payer_summaries(receipts), folder))


def run_report_export(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tables = read_tables(spark, tables_dir)
    return export_report(spark, tables, source_folder(spark, tables_dir, "report"), source_folder(spark, tables_dir, "report_work"), as_of)


def run_report_from_dump(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Restore the newest full dump, report from the restored tables alone and return the report's lines."""
    restored = source_folder(spark, tables_dir, "restored_all")
    restore_all_tables(spark, read_table(spark, tables_dir, "full_dump_statements"), restored)
    target = source_folder(spark, tables_dir, "dump_report")
    export_report(
        spark, read_tables(spark, restored_tables(spark, restored)), target, source_folder(spark, tables_dir, "dump_report_work"), as_of, "parquet"
    )
    return read_lines(spark, target)
