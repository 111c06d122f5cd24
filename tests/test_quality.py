"""Views without reference SQL, checked against brute force or held-out accuracy bounds."""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from datetime import datetime

from fixtures import table_from_csv
from pyspark.sql import functions as F

from wardledger.operators import quality, services, visits
from wardledger.sources.tables import read_table


def _fold(name: str) -> str:
    """Brute-force key: drop combining marks, compare case-insensitively, keep everything else."""
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def test_folded_monthly_usage_matches_brute_force(spark):
    # Made-up catalogue names that differ by case, accents, blanks and dashes.
    catalogue = spark.createDataFrame(
        [
            (1, "Café visit"),
            (2, "CAFE VISIT"),
            (3, "café visit"),
            (4, "cafe visit"),
            (5, "X-ray"),
            (6, "X–ray"),
            (7, "x-RAY"),
        ],
        "service_id long, name string",
    )
    rows = [(1000 + i, sid, 0, datetime(2024, 1 + i % 3, 5)) for i, sid in enumerate([1, 2, 3, 4, 5, 6, 7, 1, 7, 2, 4, 6])]
    lines = spark.createDataFrame(rows, "patient_id long, service_id long, voided int, order_date timestamp_ntz").select(
        "patient_id", "service_id", F.lit(1).alias("quantity"), F.lit(None).cast("decimal(18,2)").alias("full_price"),
        F.lit(None).cast("decimal(18,2)").alias("amount_paid"), "voided", "order_date",
    )
    got = {(r.service_name, r.year, r.month): r.services_used_per_month
           for r in services.monthly_service_usage_folded(lines, catalogue).collect()}
    names = dict((r.service_id, r.name) for r in catalogue.collect())
    groups = defaultdict(lambda: [None, 0])
    for _, sid, _, when in rows:
        key = (_fold(names[sid]), when.year, when.month)
        g = groups[key]
        g[0] = names[sid] if g[0] is None or names[sid] < g[0] else g[0]
        g[1] += 1
    expected = {(n, y, datetime(2000, m, 1).strftime("%B")): c for (_, y, m), (n, c) in groups.items()}
    assert got == expected


def test_shared_service_names(spark):
    catalogue = spark.createDataFrame(
        [(1, "Lab"), (2, "lab "), (3, "\u00a0LAB"), (4, "Lab"), (5, "X-ray"), (6, "Xray")],
        "service_id long, name string",
    )
    got = [tuple(r) for r in quality.shared_service_names(catalogue).collect()]
    assert got == [("lab", 4, [1, 2, 3, 4], ["Lab", "lab ", "\u00a0LAB"], True)]


def test_duplicates_distinguish_identical_copies(spark):
    lines = table_from_csv(
        spark,
        "order_entries",
        """
order_entry_id,patient_id,service_id,cashier
1,5,101,1
1,5,101,1
2,6,101,
2,6,101,
3,7,101,8
3,7,101, 8
4,8,101,9
""",
        complete=True,
    )
    got = sorted(tuple(r) for r in quality.order_entry_duplicates(lines).collect())
    assert got == [(1, 2, True), (2, 2, True), (3, 2, False)]


def _within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= math.ceil(0.05 * exact) and ((estimate == 0) == (exact == 0))


def test_approx_patients_with_balance_accuracy(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.1", "order_entries")
    catalogue = read_table(spark, f"{data_root}/sf0.1", "services")
    approx = {r.service_id: r.approx_patients for r in services.approx_patients_with_balance(lines, catalogue).collect()}
    owing = lines.where((F.col("voided") == 0) & (F.col("amount_paid") < F.col("full_price")))
    exact = defaultdict(int, {
        r.service_id: r.n
        for r in owing.groupBy("service_id").agg(F.count_distinct("patient_id").alias("n")).collect()
    })
    inside = sum(_within(approx[s], exact[s]) for s in approx)
    assert inside >= 0.95 * len(approx)


def test_approx_daily_payers_accuracy(spark, data_root):
    receipts = read_table(spark, f"{data_root}/sf0.1", "receipts")
    approx = {r.payment_date: r.approx_payers for r in visits.approx_daily_distinct_payers(receipts).collect()}
    exact = {
        r.d: r.n
        for r in receipts.where(F.col("payment_stamp").isNotNull())
        .groupBy(F.to_date("payment_stamp").alias("d"))
        .agg(F.count_distinct("patient_id").alias("n"))
        .collect()
    }
    inside = sum(_within(approx[d], exact[d]) for d in exact)
    assert inside >= 0.95 * len(exact)
