"""Physical plans: filters reach the scan, no Python UDF or cartesian product, and results
do not depend on the physical strategy Spark picks."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout

import pytest
from compare import job_for

from wardledger.operators import quality
from wardledger.plans import reports
from wardledger.sources.tables import all_columns, read_table

REPORTS = sorted(name[len("run_"):] for name in dir(reports) if name.startswith("run_"))


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, data_root, name):
    text = plan_text(job_for(name)(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} uses {banned}"


@pytest.mark.parametrize(
    "name,pushed",
    [
        ("registration_counts", ["EqualTo(voided,0)", "GreaterThanOrEqual(date_created"]),
        ("payer_mix", ["GreaterThanOrEqual(order_date", "LessThanOrEqual(order_date"]),
        ("daily_revenue", ["In(cashier", "GreaterThanOrEqual(created_at"]),
        ("returning_patient_count", ["GreaterThanOrEqual(payment_stamp", "LessThanOrEqual(payment_stamp"]),
        ("registrations_by_age_gender", ["GreaterThanOrEqual(date_created", "LessThanOrEqual(date_created"]),
        ("service_balances", ["EqualTo(voided,0)"]),
    ],
)
def test_filters_reach_the_scan(spark, data_root, name, pushed):
    text = plan_text(job_for(name)(spark, f"{data_root}/sf0.001"))
    pushed_lines = " ".join(line for line in text.splitlines() if "PushedFilters" in line)
    for fragment in pushed:
        assert fragment in pushed_lines, f"{name}: {fragment} not pushed"


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(job_for("daily_revenue")(spark, f"{data_root}/sf0.001"))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas == ["ReadSchema: struct<full_price:decimal(18,2),cashier:string,created_at:timestamp_ntz>"]


def test_registration_counts_scans_once(spark, data_root):
    tree = plan_text(job_for("registration_counts")(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    assert tree.count("Scan parquet") == 1


@pytest.mark.parametrize("name,scans", [("service_balances_with_total", 1), ("order_entry_duplicates", 2)])
def test_lines_are_scanned_no_more_than_needed(spark, data_root, name, scans):
    text = plan_text(job_for(name)(spark, f"{data_root}/sf0.001"))
    assert sum("Location" in line and "order_entries" in line for line in text.splitlines()) == scans


def test_copies_collapse_before_the_first_shuffle(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "order_entries", all_columns("order_entries"))
    frames = {
        "order_entry_duplicates": job_for("order_entry_duplicates")(spark, f"{data_root}/sf0.001"),
        "distinct_order_entries": quality.distinct_order_entries(lines),
    }
    for name, df in frames.items():
        tree = plan_text(df).split("\n\n")[0].splitlines()
        scan = max(i for i, line in enumerate(tree) if "Scan parquet" in line)
        first_exchange = max(i for i, line in enumerate(tree[:scan]) if "Exchange" in line)
        between = tree[first_exchange:scan]
        assert any("HashAggregate" in line for line in between), f"{name}: no partial aggregate below the shuffle"


STRATEGY_SENSITIVE = [
    "service_balances",
    "popular_services",
    "revenue_by_age_service",
    "returning_by_age_gender",
    "returning_patients_by_definition",
    "orphan_order_lines",
    "unregistered_receipts",
    "daily_visits",
    "order_entry_duplicates",
    "registrations_by_age_gender",
]


@pytest.mark.parametrize("name", STRATEGY_SENSITIVE)
def test_results_independent_of_join_strategy_and_partitions(spark, data_root, name):
    tables_dir = f"{data_root}/odd"
    baseline = Counter(tuple(r) for r in job_for(name)(spark, tables_dir).collect())
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
            "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        shuffled = Counter(tuple(r) for r in job_for(name)(spark, tables_dir).collect())
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert shuffled == baseline
