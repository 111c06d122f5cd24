"""Runnable streaming jobs: stream a billing table from ``tables_dir`` and keep a report current.

Each job processes everything that has arrived (``availableNow``), waits for
the stream to finish, and returns the maintained table, read back. Its
checkpoint, partials and result live under a folder of the session's shared
folder that is specific to the job and to the source location, so rerunning
the job resumes from the checkpoint and adds only rows that arrived since.

A run works through a backlog in micro-batches of at most ``files_per_batch``
files, so a run that is stopped loses one micro-batch, not all of its work.

A stateful stream keeps the number of state partitions it first started with
in its checkpoint, whatever the cluster's size later. It is small for the
per-day and per-month states; for the dedupe state it follows from the number
of ids expected over the stream's life.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardledger.plans.storage import source_folder
from wardledger.sources.tables import TABLE_COLUMNS, read_table, table_path, table_schema
from wardledger.streaming import reports, unsettled
from wardledger.streaming.incremental import ROCKSDB, table_stream

_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Version of the checkpoint, partial and result layouts. It is part of every
# stream's folder, so code with a new layout never resumes an old checkpoint.
STATE_LAYOUT = "layout3"

# State partitions of the small per-day and per-month states.
SMALL_STATE_PARTITIONS = 8

# Ids that one partition of the dedupe state is meant to hold.
IDS_PER_STATE_PARTITION = 10_000_000

# Waiting rows that one task of a stream that adds up per id is meant to sort.
ROWS_PER_STATE_PARTITION = 3_000_000

# Files in a micro-batch, unless a job is told otherwise.
FILES_PER_BATCH = 1_000

_SMALL_STATE = {_PARTITIONS_KEY: str(SMALL_STATE_PARTITIONS)}


def _folders(spark: SparkSession, job: str, tables_dir: str) -> dict[str, str]:
    base = source_folder(spark, tables_dir, "streams", STATE_LAYOUT, job)
    return {part: f"{base}/{part}" for part in ("checkpoint", "result", "partials")}


def _stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int) -> DataFrame:
    return table_stream(spark, table_path(tables_dir, name), table_schema(name), files_per_batch)


@contextmanager
def _starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings while a query starts, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_stream_daily_revenue(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    f = _folders(spark, "daily_revenue", tables_dir)
    with _starting_with(spark, _SMALL_STATE):
        query = reports.daily_revenue_stream(_stream(spark, tables_dir, "order_entries", files_per_batch), f["result"], f["checkpoint"])
    query.awaitTermination()
    return spark.read.parquet(f["result"]).select("transaction_date", "lines", "total_collected").orderBy(
        "transaction_date"
    )


def run_stream_daily_registrations(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    f = _folders(spark, "daily_registrations", tables_dir)
    with _starting_with(spark, _SMALL_STATE):
        query = reports.daily_registrations_stream(_stream(spark, tables_dir, "patient", files_per_batch), f["result"], f["checkpoint"])
    query.awaitTermination()
    return spark.read.parquet(f["result"]).select("registration_date", "registrations", "live_registrations").orderBy(
        "registration_date"
    )


def run_stream_monthly_service_usage(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    f = _folders(spark, "monthly_service_usage", tables_dir)
    with _starting_with(spark, _SMALL_STATE):
        query = reports.monthly_service_usage_stream(
            _stream(spark, tables_dir, "order_entries", files_per_batch), f["result"], f["checkpoint"]
        )
    query.awaitTermination()
    return reports.monthly_usage_result(spark.read.parquet(f["result"]), read_table(spark, tables_dir, "services"))


def run_stream_daily_repeat_payers(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    f = _folders(spark, "daily_repeat_payers", tables_dir)
    reports.daily_repeat_payers_stream(
        _stream(spark, tables_dir, "receipts", files_per_batch), f["result"], f["partials"], f["checkpoint"]
    ).awaitTermination()
    schema = T.StructType(
        [
            T.StructField("receipt_rows", T.LongType()),
            T.StructField("repeat_payers", T.LongType()),
            T.StructField("payment_date", T.DateType()),
            T.StructField("payment_month", T.DateType()),
        ]
    )
    return spark.read.schema(schema).parquet(f["result"]).select(
        "payment_date", "receipt_rows", "repeat_payers"
    ).orderBy("payment_date")


def run_stream_order_dedupe(
    spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH, expected_ids: int = 80_000_000
) -> DataFrame:
    """Dedupe arriving order lines by id; the seen ids live in the state store.

    ``expected_ids`` is the number of different ids over the stream's life. It
    sets the number of state partitions when the stream first starts; more ids
    than expected make larger partitions, not wrong results. When the session
    still uses the in-memory default provider, the stream starts with the RocksDB
    provider, which keeps the seen ids on each executor's local disk and
    checkpoints them. A checkpoint keeps both choices for later restarts.
    """
    f = _folders(spark, "order_dedupe", tables_dir)
    with _starting_with(spark, _large_state(spark, expected_ids)):
        query = reports.order_dedupe_stream(_stream(spark, tables_dir, "order_entries", files_per_batch), f["result"], f["checkpoint"])
    query.awaitTermination()
    columns = [c for c, _, _ in TABLE_COLUMNS["order_entries"]]
    return spark.read.parquet(f["result"]).select(*[F.col(c) for c in columns])


def _large_state(spark: SparkSession, expected_ids: int, waiting: int = 0) -> dict[str, str]:
    """Settings for a state with one row per id: its partitions, and RocksDB in place of the default provider.

    ``waiting`` rows are added up by the first run, which needs more partitions if they are many.
    """
    settings = {_PARTITIONS_KEY: str(max(1, -(-expected_ids // IDS_PER_STATE_PARTITION), -(-waiting // ROWS_PER_STATE_PARTITION)))}
    provider = spark.conf.get(_PROVIDER_KEY, None)
    if provider in (None, "") or "HDFSBackedStateStoreProvider" in str(provider):
        settings[_PROVIDER_KEY] = ROCKSDB
    return settings


def run_stream_unsettled_lines(
    spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH, expected_ids: int = 80_000_000
) -> DataFrame:
    """Bring the list of unsettled order lines up to date with all lines and settlements that have arrived."""
    f = _folders(spark, "unsettled_lines", tables_dir)
    lines, settlements = (_stream(spark, tables_dir, name, files_per_batch) for name in ("order_entries", "settlements"))
    waiting = sum(read_table(spark, tables_dir, name).count() for name in ("order_entries", "settlements"))
    with _starting_with(spark, _large_state(spark, expected_ids, waiting)):
        query = unsettled.settlement_stream(lines, settlements, f["partials"], f["checkpoint"])
    query.awaitTermination()
    return unsettled.fold_changes(spark, f["partials"], f["result"])
