"""Edge cases: empty input, band edges, leap days, window edges, thresholds and fan-out."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from fixtures import empty_tables, golden_tables, table_from_csv

from wardledger.functions.ages import REGISTRATION_BANDS, RETURNING_BANDS, REVENUE_BANDS, age_years
from wardledger.operators import patients, presentation, revenue, services, visits


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_empty_input(spark):
    t = empty_tables(spark)
    pd_ = visits.patient_day_receipts(t["receipts"])
    assert rows(patients.registration_counts(t["patient"])) == [(0, 0, 0, 0)]
    assert rows(revenue.payer_mix(t["order_entries"])) == [(0, None, None, None)]
    assert rows(visits.returning_patient_count(pd_)) == [(0,)]
    balances = services.service_balances(t["order_entries"], t["services"], t["service_prices"])
    assert rows(presentation.service_balances_with_total(balances)) == [
        (None, None, None, D("0.00"), D("0.00"), 0, D("0.00"), True)
    ]
    by_age = visits.returning_by_age_gender(pd_, t["patient"], t["person"])
    assert rows(presentation.returning_distribution_with_total(by_age)) == [(None, 0, True)]
    assert rows(presentation.visit_frequency_with_total(visits.visit_frequency(pd_))) == [(None, 0, True)]
    assert rows(visits.returning_patients_by_definition(pd_, t["patient"], t["person"])) == [(0, 0, 0, 0)]
    for df in (
        patients.registrations_by_age_gender(t["patient"], t["person"]),
        services.revenue_by_age_service(t["order_entries"], t["services"], t["patient"], t["person"]),
        services.popular_services(t["order_entries"], t["services"], t["service_prices"]),
        services.monthly_service_usage(t["order_entries"], t["services"]),
        revenue.daily_revenue(t["order_entries"]),
        visits.daily_visits(t["patient"], pd_),
        by_age,
    ):
        assert df.count() == 0


def _ages(spark, births, as_of):
    df = spark.createDataFrame([(b,) for b in births], "birthdate date")
    return [r[0] for r in df.select(age_years("birthdate", as_of)).collect()]


def test_leap_day_birthday(spark):
    assert _ages(spark, [date(2020, 2, 29)], "2025-02-28 12:00:00") == [4]
    assert _ages(spark, [date(2020, 2, 29)], "2025-03-01 00:00:00") == [5]
    assert _ages(spark, [date(2020, 2, 29)], "2024-02-29 00:00:00") == [4]


def test_future_birthdate_is_youngest_band(spark):
    age = _ages(spark, [date(2025, 6, 1)], "2024-03-14 15:30:00")[0]
    assert age == -2
    df = spark.createDataFrame([(age,)], "age int")
    got = df.select(
        REGISTRATION_BANDS.column(df.age), REVENUE_BANDS.column(df.age), RETURNING_BANDS.column(df.age)
    ).collect()[0]
    assert tuple(got) == ("Under 5", "Under 5", "under_five")


@pytest.mark.parametrize(
    "age,registration,revenue_band,returning",
    [
        (4, "Under 5", "Under 5", "under_five"),
        (5, "5-9", "Unknown", "under_thirteen"),
        (6, "5-9", "6-17", "under_thirteen"),
        (9, "5-9", "6-17", "under_thirteen"),
        (10, "10-14", "6-17", "under_thirteen"),
        (12, "10-14", "6-17", "under_thirteen"),
        (13, "10-14", "6-17", "adult"),
        (14, "10-14", "6-17", "adult"),
        (15, "15-19", "6-17", "adult"),
        (17, "15-19", "6-17", "adult"),
        (18, "15-19", "18-35", "adult"),
        (19, "15-19", "18-35", "adult"),
        (20, "20-24", "18-35", "adult"),
        (24, "20-24", "18-35", "adult"),
        (25, "Other", "18-35", "adult"),
        (35, "Other", "18-35", "adult"),
        (36, "Other", "36-50", "adult"),
        (50, "Other", "36-50", "adult"),
        (51, "Other", "Above 50", "adult"),
        (None, "Other", "Unknown", "adult"),
    ],
)
def test_band_edges(spark, age, registration, revenue_band, returning):
    df = spark.createDataFrame([(age,)], "age int")
    got = df.select(
        REGISTRATION_BANDS.column(df.age), REVENUE_BANDS.column(df.age), RETURNING_BANDS.column(df.age)
    ).collect()[0]
    assert tuple(got) == (registration, revenue_band, returning)


def test_week_spans_new_year(spark):
    patient = table_from_csv(spark, "patient", "patient_id,voided,date_created\n1,0,2024-12-30 10:00:00\n")
    assert rows(patients.registration_counts(patient, "2025-01-01 09:00:00")) == [(0, 0, 1, 0)]


def test_paying_threshold(spark):
    lines = table_from_csv(
        spark,
        "order_entries",
        """
patient_id,full_price,order_date
1,0.00,2024-03-01 10:00:00
2,0.01,2024-03-01 10:00:00
3,999.99,2024-03-01 10:00:00
4,1000.00,2024-03-01 10:00:00
5,,2024-03-01 10:00:00
""",
    )
    assert rows(revenue.payer_mix(lines)) == [(5, 1, 1, 0)]


def test_null_patient_receipts(spark, t_null=None):
    receipts = table_from_csv(
        spark,
        "receipts",
        "receipt_number,patient_id,payment_stamp\nB1,,2024-03-01 10:00:00\nB2,,2024-03-02 10:00:00\n",
    )
    t = empty_tables(spark)
    pd_ = visits.patient_day_receipts(receipts)
    assert rows(visits.returning_patient_count(pd_)) == [(1,)]
    assert rows(visits.returning_by_age_gender(pd_, t["patient"], t["person"])) == []
    assert rows(visits.visit_frequency(pd_)) == [(2, 0)]


def test_duplicate_live_price_doubles(spark):
    t = golden_tables(spark)
    doubled = t["service_prices"].unionByName(
        table_from_csv(spark, "service_prices", "service_id,price,price_type,voided\n10,1000.00,General,0\n")
    )
    base = {r[0]: r for r in rows(services.service_balances(t["order_entries"], t["services"], t["service_prices"]))}
    more = {r[0]: r for r in rows(services.service_balances(t["order_entries"], t["services"], doubled))}
    assert more[10][2] == 2 * base[10][2]
    assert more[10][3] == 2 * base[10][3]
    assert more[10][4] == 2 * base[10][4]
    assert more[10][5] == base[10][5]
    popular = rows(services.popular_services(t["order_entries"], t["services"], doubled))
    consult = [r for r in popular if r[0] == "Consultation"]
    assert consult == [("Consultation", 8, D("4999.98"), D("1000.00"), "General")]


def test_last_second_is_outside_calendar_window(spark):
    receipts = table_from_csv(
        spark,
        "receipts",
        "receipt_number,patient_id,payment_stamp\nC1,7,2024-03-14 23:59:59\nC2,7,2024-03-14 23:59:59.500000\n",
    )
    pd_ = visits.patient_day_receipts(receipts)
    assert rows(pd_) == [(7, date(2024, 3, 14), 1, 1)]


def test_price_type_balance_avoids_fan_out(spark):
    t = golden_tables(spark)
    got = rows(
        services.service_balances_by_price_type(t["order_entries"], t["services"], t["service_prices"], "General")
    )
    lab = [r for r in got if r[0] == 20][0]
    assert lab[2] == 5 and lab[4] == D("2500.00")
