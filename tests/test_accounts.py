"""Patients' accounts against plain Python over all stored rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from wardledger.operators import accounts, joins, payers
from wardledger.plans import jobs, reports
from wardledger.sources.tables import all_columns, read_table

DATASETS = ("sf0.001", "odd")
NEVER = datetime.max
AS_OF = datetime(2024, 3, 14, 15, 30)


def stored(spark, folder, name):
    return read_table(spark, folder, name, all_columns(name)).collect()


def live_lines(spark, folder):
    return list({r.order_entry_id: r for r in stored(spark, folder, "order_entries") if r.voided == 0}.values())


@pytest.mark.parametrize("dataset", DATASETS)
def test_payments_settle_the_oldest_lines(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    queues = defaultdict(lambda: ([], []))
    for r in live_lines(spark, folder):
        if (r.full_price or 0) > 0:
            queues[r.patient_id][0].append((r.order_date or NEVER, r.order_entry_id, r.full_price))
    for r in stored(spark, folder, "receipts"):
        if (r.amount or 0) > 0:
            queues[r.patient_id][1].append((r.payment_stamp or NEVER, r.receipt_id, r.amount))
    expected = []
    for patient, (lines, receipts) in queues.items():
        lines, receipts = ([[key, money] for _, key, money in sorted(q)] for q in (lines, receipts))
        while patient is not None and lines and receipts:
            shared = min(lines[0][1], receipts[0][1])
            expected.append((patient, receipts[0][0], lines[0][0], shared))
            for queue in (lines, receipts):
                queue[0][1] -= shared
                if not queue[0][1]:
                    queue.pop(0)
        expected += [(patient, None, key, money) for key, money in lines] + [(patient, key, None, money) for key, money in receipts]
    assert Counter(map(tuple, reports.run_payments_to_oldest_lines(spark, folder).collect())) == Counter(expected)


def test_a_patient_with_many_payments_is_split(spark):
    # Made-up lines of one patient, without times for some, and receipts that pay most of them.
    lines = [(k, 1, None if k % 50 == 0 else datetime(2024, 1, 1) + timedelta(minutes=7 * k), Decimal(900 + k % 7), 0) for k in range(200_000, 202_000)]
    paid = [(k, 1, datetime(2024, 1, 1) + timedelta(hours=k), Decimal(17_000)) for k in range(100)]
    lines = spark.createDataFrame(lines * 2, "order_entry_id long, patient_id long, order_date timestamp_ntz, full_price decimal(18,2), voided int")
    paid = spark.createDataFrame(paid, "receipt_id long, patient_id long, payment_stamp timestamp_ntz, amount decimal(18,2)")
    got = accounts.payments_to_oldest_lines(paid, lines).collect()
    per_line, per_receipt = Counter(), Counter()
    for r in got:
        per_line[r.order_entry_id] += r.allocated
        per_receipt[r.receipt_id] += r.allocated
    assert all(per_line[k] == 900 + k % 7 for k in range(200_000, 202_000)) and len(per_line) == 2000
    assert all(per_receipt[k] == 17_000 for k in range(100)) and len(got) <= 2100
    open_lines = {r.order_entry_id for r in got if r.receipt_id is None}
    assert {k for k in range(200_000, 202_000) if k % 50 == 0} <= open_lines


@pytest.mark.parametrize("dataset", DATASETS)
def test_statements_and_episodes(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    contacts = [(r.patient_id, r.order_date, r.full_price or 0, 0, 1, 0) for r in live_lines(spark, folder)]
    contacts += [(r.patient_id, r.payment_stamp, 0, r.amount or 0, 0, 1) for r in stored(spark, folder, "receipts")]
    patients = defaultdict(list)
    for patient, at, *rest in contacts:
        if patient is not None and at is not None:
            patients[patient].append((at, *rest))
    statements, episodes = [], []
    for patient, rows in patients.items():
        rows.sort()
        balance = Decimal(0)
        for month in sorted({at.date().replace(day=1) for at, *_ in rows}):
            billed, received = (sum(r[k] for r in rows if r[0].date().replace(day=1) == month) for k in (1, 2))
            statements.append((patient, month, balance, billed, received, balance + billed - received))
            balance += billed - received
        groups = []
        for row in rows:
            if not groups or row[0] - groups[-1][-1][0] > timedelta(days=30):
                groups.append([])
            groups[-1].append(row)
        for number, group in enumerate(groups, 1):
            sums = [sum(r[k] for r in group) for k in (3, 4, 1, 2)]
            episodes.append((patient, number, group[0][0], group[-1][0], len({r[0].date() for r in group}), *sums))
    assert set(map(tuple, reports.run_monthly_patient_statements(spark, folder).collect())) == set(statements)
    assert set(map(tuple, reports.run_care_episodes(spark, folder).collect())) == set(episodes)


@pytest.mark.parametrize("dataset", DATASETS)
def test_days_until_paid(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    departments = {r.service_id: r.department for r in stored(spark, folder, "services")}
    stamps = {r.receipt_id: r.payment_stamp for r in stored(spark, folder, "receipts")}
    money = defaultdict(list)
    for r in stored(spark, folder, "settlements"):
        money[r.order_entry_id].append((stamps.get(r.receipt_id), r.amount or 0))
    paid, followed = defaultdict(Counter), defaultdict(list)
    for r in live_lines(spark, folder):
        if not (r.full_price or 0) > 0 or r.order_date is None or r.order_date > AS_OF or r.service_id not in departments:
            continue
        settled, paid_on = 0, None
        days = defaultdict(Decimal)
        for at, amount in money[r.order_entry_id]:
            if (at or r.created_at) <= AS_OF:
                days[(at or r.created_at).date()] += amount
        for day in sorted(days):
            settled += days[day]
            if settled >= r.full_price and paid_on is None:
                paid_on = day
        took = max(0, ((paid_on or AS_OF.date()) - r.order_date.date()).days)
        followed[departments[r.service_id]].append(took)
        if paid_on:
            paid[departments[r.service_id]][took] += 1
    expected = {}
    for department, counts in paid.items():
        unpaid = 1.0
        for days, number in sorted(counts.items()):
            at_risk = sum(d >= days for d in followed[department])
            unpaid *= 1 - number / at_risk
            expected[department, days] = (at_risk, number, pytest.approx(unpaid))
    got = {(r.department, r.days): (r.at_risk, r.paid, r.still_unpaid) for r in reports.run_days_until_paid(spark, folder).collect()}
    assert got == expected and expected


def test_distinct_payers_of_any_range(spark, data_root):
    folder = f"{data_root}/sf0.01"
    days = defaultdict(list)
    for r in read_table(spark, folder, "receipts", ["patient_id", "payment_stamp"]).collect():
        if r.payment_stamp:
            days[r.payment_stamp.date()].append(r.patient_id)
    window = lambda first, last: [p for d, ps in days.items() if first <= d <= last for p in ps]
    near = lambda got, rows: abs(got - len({*rows} - {None})) <= -(-len({*rows} - {None}) // 20)
    got = jobs.run_rolling_distinct_payers(spark, folder).collect()
    exact = {d: window(d - timedelta(days=30), d) for d in days}
    assert {r.payment_date: r.receipt_rows for r in got} == {d: len(rows) for d, rows in exact.items()}
    assert sum(near(r.approx_payers, exact[r.payment_date]) for r in got) >= 0.95 * len(got)
    summaries = payers.daily_payer_summaries(read_table(spark, folder, "receipts", ["patient_id", "payment_stamp"]))
    year = payers.payers_between(summaries, "2023-01-01", "2023-12-31").first()
    assert near(year.approx_payers, window(datetime(2023, 1, 1).date(), datetime(2023, 12, 31).date()))
    assert tuple(payers.payers_between(summaries, "1990-01-01", "1990-01-02").first()) == (0, 0)


def test_large_tables_are_dealt_over_more_tasks(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    usual = {tuple(r) for r in reports.run_days_until_paid(spark, folder).collect()}
    rows = sum(read_table(spark, folder, name).count() for name in ("order_entries", "settlements"))
    monkeypatch.setattr(joins, "ROWS_PER_TASK", rows // 40)
    dealt = reports.run_days_until_paid(spark, folder)
    plan = dealt._jdf.queryExecution().toString()
    assert "RepartitionByExpression [order_entry_id" in plan and f"], {-(-rows // (rows // 40))}" in plan
    assert {tuple(r)[:4] for r in dealt.collect()} == {r[:4] for r in usual}
