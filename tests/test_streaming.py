"""Streams: rows arrive in shuffled files over several micro-batches, then more after a restart.

The final tables must equal the batch reports over all rows, whatever the
arrival order, and a restart must neither lose nor double count rows.
"""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardledger.operators import quality, services
from wardledger.sources.tables import read_table, table_path, table_schema
from wardledger.streaming import jobs as stream_jobs
from wardledger.streaming import reports as streams
from wardledger.streaming import unsettled
from wardledger.streaming.incremental import table_stream


def land(df, folder: str, parts: int, seed: int) -> None:
    """Write ``df`` in ``parts`` shuffled files under ``folder`` (appending)."""
    shuffled = df.withColumn("_k", F.rand(seed)).orderBy("_k").drop("_k")
    shuffled.repartition(parts).write.mode("append").parquet(folder)


def split(df, seed: int):
    first = df.withColumn("_r", F.rand(seed))
    return first.where("_r < 0.6").drop("_r"), first.where("_r >= 0.6").drop("_r")


def counter(df):
    return Counter(tuple(r) for r in df.collect())


def _run_twice(spark, table_df, name, scratch, start):
    """Land part of the rows, run the stream, land the rest, run it again."""
    landing = f"{scratch}/landing"
    early, late = split(table_df, 7)
    land(early, landing, 4, 1)
    start(table_stream(spark, landing, table_schema(name), max_files_per_trigger=1)).awaitTermination()
    land(late, landing, 3, 2)
    start(table_stream(spark, landing, table_schema(name), max_files_per_trigger=1)).awaitTermination()


def test_daily_revenue_stream(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/odd", "order_entries", [f.name for f in table_schema("order_entries")])
    target, cp = f"{scratch}/out", f"{scratch}/cp"
    _run_twice(spark, lines, "order_entries", scratch, lambda s: streams.daily_revenue_stream(s, target, cp))
    expected = (
        lines.where(F.col("cashier").isin("1", "8", "9"))
        .groupBy(F.to_date("created_at").alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("full_price").cast("decimal(28,2)").alias("total_collected"))
    )
    got = spark.read.parquet(target).select("transaction_date", "lines", "total_collected")
    assert counter(got) == counter(expected)


def test_a_stopped_backlog_resumes(spark, data_root, scratch):
    receipts = read_table(spark, f"{data_root}/odd", "receipts", [f.name for f in table_schema("receipts")])
    landing, target, partials, cp = (f"{scratch}/{name}" for name in ("landing", "out", "partials", "cp"))
    land(receipts, landing, 8, 3)

    def start():
        arriving = table_stream(spark, landing, table_schema("receipts"), max_files_per_trigger=1)
        return streams.daily_repeat_payers_stream(arriving, target, partials, cp)

    query = start()
    while query.isActive and not query.recentProgress:
        time.sleep(0.05)
    query.stop()
    assert spark.read.parquet(target).agg(F.sum("receipt_rows")).first()[0] < receipts.count()
    start().awaitTermination()
    got = spark.read.parquet(target).select("payment_date", "receipt_rows", "repeat_payers")
    assert counter(got) == counter(repeat_payers(receipts))


def repeat_payers(receipts):
    per_day = (
        receipts.where(F.col("payment_stamp").isNotNull())
        .groupBy(F.to_date("payment_stamp").alias("payment_date"), "patient_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("payment_date").agg(
        F.sum("n").alias("receipt_rows"),
        F.count_if(F.col("patient_id").isNotNull() & (F.col("n") > 1)).alias("repeat_payers"),
    )


def test_repeat_payers_stream(spark, data_root, scratch):
    receipts = read_table(spark, f"{data_root}/odd", "receipts", [f.name for f in table_schema("receipts")])
    target, partials, cp = f"{scratch}/out", f"{scratch}/partials", f"{scratch}/cp"
    _run_twice(
        spark, receipts, "receipts", scratch, lambda s: streams.daily_repeat_payers_stream(s, target, partials, cp)
    )
    got = spark.read.parquet(target).select("payment_date", "receipt_rows", "repeat_payers")
    assert counter(got) == counter(repeat_payers(receipts))


def test_order_dedupe_stream_equals_distinct(spark, data_root, scratch):
    columns = [f.name for f in table_schema("order_entries")]
    lines = read_table(spark, f"{data_root}/odd", "order_entries", columns)
    target, cp = f"{scratch}/out", f"{scratch}/cp"
    # Deliver every line twice, far apart: once early and once after the restart.
    doubled = lines.unionByName(lines)
    _run_twice(spark, doubled, "order_entries", scratch, lambda s: streams.order_dedupe_stream(s, target, cp))
    got = spark.read.parquet(target).select(*columns)
    assert got.count() == got.select("order_entry_id").distinct().count()
    assert counter(got) == counter(quality.distinct_order_entries(lines))


def test_monthly_usage_stream(spark, data_root, scratch):
    columns = [f.name for f in table_schema("order_entries")]
    lines = read_table(spark, f"{data_root}/sf0.001", "order_entries", columns)
    catalogue = read_table(spark, f"{data_root}/sf0.001", "services")
    target, cp = f"{scratch}/out", f"{scratch}/cp"
    _run_twice(
        spark, lines, "order_entries", scratch, lambda s: streams.monthly_service_usage_stream(s, target, cp)
    )
    got = streams.monthly_usage_result(spark.read.parquet(target), catalogue)
    assert [tuple(r) for r in got.collect()] == [
        tuple(r) for r in services.monthly_service_usage(lines, catalogue).collect()
    ]


def test_unsettled_lines_stream(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    lines, money = (read_table(spark, folder, name, [f.name for f in table_schema(name)]) for name in ("order_entries", "settlements"))
    settled = Counter()
    for r in money.collect():
        settled[r.order_entry_id] += r.amount or 0
    expected = {
        (r.order_entry_id, r.patient_id, r.service_id, r.order_date, r.full_price, settled[r.order_entry_id], r.full_price - settled[r.order_entry_id])
        for r in lines.collect()
        if r.voided == 0 and r.full_price is not None and settled[r.order_entry_id] < r.full_price
    }
    parts = {name: split(df, 5) for name, df in (("order_entries", lines), ("settlements", money))}
    for run in range(2):  # some settlements arrive a run before their lines, others after
        for name in parts:
            land(parts[name][run], f"{scratch}/{name}", 3, run)
        arriving = (table_stream(spark, f"{scratch}/{name}", table_schema(name), max_files_per_trigger=1) for name in parts)
        unsettled.settlement_stream(*arriving, f"{scratch}/changes", f"{scratch}/cp").awaitTermination()
        listed = unsettled.fold_changes(spark, f"{scratch}/changes", f"{scratch}/list")
        rows = [tuple(r) for r in listed.collect()]
        assert len(rows) == len(set(rows))
    assert set(rows) == expected and len(expected) > 100
    assert {tuple(r) for r in unsettled.fold_changes(spark, f"{scratch}/changes", f"{scratch}/list").collect()} == expected
    assert unsettled.fold_changes(spark, f"{scratch}/none", f"{scratch}/empty").count() == 0


def test_registrations_stream_over_table_file(spark, data_root, scratch):
    path = table_path(f"{data_root}/sf0.001", "patient")
    target, cp = f"{scratch}/out", f"{scratch}/cp"
    streams.daily_registrations_stream(table_stream(spark, path, table_schema("patient")), target, cp).awaitTermination()
    streams.daily_registrations_stream(table_stream(spark, path, table_schema("patient")), target, cp).awaitTermination()
    patient = spark.read.parquet(path)
    expected = patient.groupBy(F.to_date("date_created").alias("registration_date")).agg(
        F.count(F.lit(1)).alias("registrations"), F.count_if(F.col("voided") == 0).alias("live_registrations")
    )
    got = spark.read.parquet(target).select("registration_date", "registrations", "live_registrations")
    assert counter(got) == counter(expected)


def test_unsettled_lines_start_with_partitions_for_all_waiting_rows(spark, data_root, monkeypatch):
    folder, started_with = f"{data_root}/sf0.001", []

    class Stopped(Exception):
        pass

    def start(*_):
        started_with.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        raise Stopped

    monkeypatch.setattr(stream_jobs.unsettled, "settlement_stream", start)
    monkeypatch.setattr(stream_jobs, "ROWS_PER_STATE_PARTITION", 100)
    with pytest.raises(Stopped):
        stream_jobs.run_stream_unsettled_lines(spark, folder, expected_ids=1)
    rows = sum(spark.read.parquet(table_path(folder, name)).count() for name in ("order_entries", "settlements"))
    assert started_with == [-(-rows // 100)]
