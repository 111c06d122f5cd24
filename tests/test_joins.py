"""Join helpers: checked broadcast and the salted join for hot keys."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import functions as F

from wardledger.operators import services
from wardledger.operators.joins import checked_broadcast, looked_up, salted_join
from wardledger.sources.tables import read_table


@contextmanager
def settings(spark, **values):
    keys = {k.replace("__", "."): v for k, v in values.items()}
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


NO_BROADCAST = {"spark__sql__autoBroadcastJoinThreshold": "-1", "spark__sql__adaptive__autoBroadcastJoinThreshold": "-1"}


def test_salted_join_equals_plain_join_and_spreads_a_hot_key(spark):
    # One key holds 3 000 of 3 200 rows, as a hot unknown patient id would.
    facts = spark.range(3200).select(
        F.col("id").alias("row_id"), F.when(F.col("id") < 3000, F.lit(7)).otherwise(F.col("id")).alias("k")
    )
    keys = spark.createDataFrame([(7,), (3100,), (3150,)], "k long")
    plain = Counter(tuple(r) for r in facts.join(keys, "k").select("k", "row_id").collect())
    # Adaptive execution would merge the small test partitions; at scale they stay apart.
    with settings(spark, spark__sql__adaptive__enabled="false", **NO_BROADCAST):
        salted = salted_join(facts, keys, "k", "row_id", buckets=16)
        assert Counter(tuple(r) for r in salted.select("k", "row_id").collect()) == plain
        tasks = salted.where(F.col("k") == 7).select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_checked_broadcast_only_marks_bounded_sides(spark):
    facts = spark.range(5000).withColumnRenamed("id", "k")
    with settings(spark, **NO_BROADCAST):
        small = _plan(facts.join(checked_broadcast(spark.range(10).withColumnRenamed("id", "k"), max_rows=100), "k"))
        large = _plan(facts.join(checked_broadcast(spark.range(1000).withColumnRenamed("id", "k"), max_rows=100), "k"))
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large


def test_lookup_keeps_every_fact_whatever_the_number_of_keys(spark):
    facts = spark.createDataFrame([(i, None if i == 7 else i % 3) for i in range(60)], "row_id long, k long")
    keys = spark.createDataFrame([(0, "zero"), (2, "two")], "k long, name string")
    names = {0: "zero", 2: "two"}
    expected = sorted((i, None if i == 7 else names.get(i % 3)) for i in range(60))
    for most in (2, 1):
        got = looked_up(facts, keys, "k", "row_id", max_rows=most).select("row_id", "name").collect()
        assert sorted(tuple(r) for r in got) == expected


@pytest.mark.parametrize("dataset", ("sf0.001", "odd"))
def test_long_price_lists_are_joined_month_by_month(spark, data_root, dataset):
    read = lambda name: read_table(spark, f"{data_root}/{dataset}", name)
    tables = [read(name) for name in ("order_entries", "services", "price_changes")]
    rows = [services.revenue_at_order_time_prices(*tables, most_broadcast=n).collect() for n in (0, 200_000)]
    assert rows[0] == rows[1] and len(rows[0]) > 50
