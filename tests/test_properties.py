"""Properties over generated tables, each checked against a direct Python computation."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from wardledger.operators import revenue, visits

START = datetime(2024, 2, 10)

PRICES = st.one_of(st.none(), st.sampled_from([Decimal("0.00"), Decimal("0.01"), Decimal("999.99"),
                                               Decimal("1000.00"), Decimal("2500.00"), Decimal("-5.00")]))
LINES = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 6)), PRICES, st.integers(0, 40 * 24)),
    max_size=40,
)
RECEIPTS = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(1, 8)), st.booleans(), st.integers(0, 40 * 24)),
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

LINE_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("full_price", T.DecimalType(18, 2)),
        T.StructField("order_date", T.TimestampNTZType()),
    ]
)
RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("receipt_number", T.StringType()),
        T.StructField("payment_stamp", T.TimestampNTZType()),
    ]
)


def in_window(ts: datetime) -> bool:
    return datetime(2024, 2, 13) <= ts <= datetime(2024, 3, 14, 23, 59, 59)


@SETTINGS
@given(LINES)
def test_payer_mix_matches_direct_count(spark, lines):
    rows = [(p, price, START + timedelta(hours=h)) for p, price, h in lines]
    got = tuple(revenue.payer_mix(spark.createDataFrame(rows, LINE_SCHEMA)).collect()[0])
    kinds = defaultdict(set)
    for p, price, ts in rows:
        if in_window(ts):
            kinds[p].add("pay" if price is not None and price >= 1000 else "free" if price == 0 else "other")
    if not kinds:
        assert got == (0, None, None, None)
        return
    expected = (
        len(kinds),
        sum("pay" in k and "free" not in k for k in kinds.values()),
        sum("free" in k and "pay" not in k for k in kinds.values()),
        sum("pay" in k and "free" in k for k in kinds.values()),
    )
    assert got == expected
    assert got[1] + got[2] + got[3] <= got[0]


@SETTINGS
@given(RECEIPTS)
def test_returning_definitions_match_direct_counts(spark, receipts):
    rows = [(p, f"R{i}" if numbered else None, START + timedelta(hours=h)) for i, (p, numbered, h) in enumerate(receipts)]
    days = visits.patient_day_receipts(spark.createDataFrame(rows, RECEIPT_SCHEMA))
    per_patient, numbered, per_day = defaultdict(int), defaultdict(int), defaultdict(int)
    for p, number, ts in rows:
        if in_window(ts):
            per_patient[p] += 1
            numbered[p] += number is not None
            per_day[(p, ts.date())] += 1
    assert visits.returning_patient_count(days).collect()[0][0] == sum(n > 1 for n in numbered.values())
    histogram = defaultdict(int)
    for p, n in per_patient.items():
        if n > 1:
            histogram[n] += p is not None
    assert [tuple(r) for r in visits.visit_frequency(days).collect()] == sorted(histogram.items())
    total_rows = sum(r.receipt_rows for r in days.collect())
    assert total_rows == sum(per_patient.values())
    same_day = {p for (p, _), n in per_day.items() if n > 1 and p is not None}
    empty = spark.createDataFrame([], "patient_id long")
    none = spark.createDataFrame([], "person_id long")
    by_def = tuple(visits.returning_patients_by_definition(days, empty, none).collect()[0])
    assert by_def == (
        sum(n > 1 for n in numbered.values()),
        0,
        sum(n > 1 for p, n in per_patient.items() if p is not None),
        len(same_day),
    )
