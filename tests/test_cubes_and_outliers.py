"""Revenue by any mix of dimensions, unusual cashier days and misspelled names, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations, product
from statistics import median

import pytest

from wardledger.operators import quality, services
from wardledger.plans import reports
from wardledger.sources.tables import all_columns, read_table

DATASETS = ("sf0.001", "odd")


def stored(spark, folder, name):
    return read_table(spark, folder, name, all_columns(name)).collect()


@pytest.mark.parametrize("dataset", DATASETS)
def test_revenue_cube(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    bands = services.registered_bands(read_table(spark, folder, "patient"), read_table(spark, folder, "person"))
    ages = {r.patient_id: r.age_group for r in bands.collect()}
    departments = {r.service_id: r.department for r in stored(spark, folder, "services")}
    groups = defaultdict(list)
    for r in stored(spark, folder, "order_entries"):
        if r.voided == 0 and r.patient_id in ages and r.service_id in departments:
            values = (departments[r.service_id], ages[r.patient_id], r.order_date and r.order_date.date().replace(day=1))
            for left_out in product((False, True), repeat=3):
                groups[*(None if out else v for v, out in zip(values, left_out, strict=True)), *left_out].append(r)
    expected = set()
    for key, rows in groups.items():
        paid = [r.amount_paid for r in rows if r.amount_paid is not None]
        expected.add((*key, len(rows), len({r.patient_id for r in rows}), sum(paid) if paid else None))
    got = reports.run_revenue_cube(spark, folder).collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


@pytest.mark.parametrize("dataset", DATASETS)
def test_unusual_cashier_days(spark, data_root, dataset):
    totals = defaultdict(int)
    for r in stored(spark, f"{data_root}/{dataset}", "receipts"):
        if r.payment_stamp:
            totals[r.cashier, r.payment_stamp.date()] += r.amount or 0
    got = {(r.cashier, r.payment_date): tuple(r)[2:] for r in reports.run_unusual_cashier_days(spark, f"{data_root}/{dataset}").collect()}
    assert got.keys() == totals.keys()
    for (cashier, day), total in totals.items():
        before = [float(t) for back in range(1, 31) if (t := totals.get((cashier, day - timedelta(days=back)))) is not None]
        usual = median(before) if before else None
        spread = median(abs(t - usual) for t in before) if before else None
        score = 0.6745 * (float(total) - usual) / spread if spread else None
        assert got[cashier, day] == (total, pytest.approx(usual), pytest.approx(spread), pytest.approx(score), score is not None and abs(score) > 3.5)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", (1, 2, 4))
def test_no_misspelling_is_missed(spark, data_root, most):
    # Made-up misspellings of the stored names, and short names of few letters.
    rng = random.Random(most)
    names = [r.name for r in stored(spark, f"{data_root}/odd", "services")]
    for name in names[:60]:
        letters = list(name[:40])
        for _ in range(rng.randint(1, 4)):
            letters[rng.randrange(len(letters))] = rng.choice(["", "a", "ß", " ", "ee"])
        names.append("".join(letters))
    names += ["".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(80)] + ["\u00a0Ultra  Sound\u00a0", "ultra\tsounds", "", " "]
    table = spark.createDataFrame([(k, n) for k, n in enumerate(names)], "service_id long, name string")
    compared = [" ".join(n.lower().split()) for n in names]
    expected = set()
    for a, b in combinations(sorted(set(compared), key=str.encode), 2):
        if abs(len(a) - len(b)) <= most and (d := edits(a, b)) <= most and 5 * d <= max(len(a), len(b)):
            expected.add((a, b, d, compared.count(a), compared.count(b)))
    assert set(map(tuple, quality.misspelled_service_names(table, most).collect())) == expected and expected
