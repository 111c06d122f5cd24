"""Hand-derived results of every report on the golden tables, compared in order."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from fixtures import golden_tables

from wardledger.operators import patients, presentation, revenue, services, visits


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def pd_(t):
    return visits.patient_day_receipts(t["receipts"])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_registration_counts(t):
    assert rows(patients.registration_counts(t["patient"])) == [(6, 4, 3, 1)]


def test_payer_mix(t):
    assert rows(revenue.payer_mix(t["order_entries"])) == [(5, 2, 1, 1)]


def test_service_balances(t):
    got = rows(services.service_balances(t["order_entries"], t["services"], t["service_prices"]))
    assert got == [
        (10, "Consultation", 4, D("2499.99"), D("4000.00"), 2, D("1500.01")),
        (20, "Lab", 10, D("2400.00"), D("10000.00"), 1, D("7600.00")),
        (40, "Lab", 1, D("600.00"), D("500.00"), 0, D("-100.00")),
    ]


def test_service_balances_at_general_prices(t):
    got = rows(services.service_balances_by_price_type(t["order_entries"], t["services"], t["service_prices"], "General"))
    assert got == [
        (10, "Consultation", 4, D("2499.99"), D("4000.00"), 2, D("1500.01")),
        (20, "Lab", 5, D("1200.00"), D("2500.00"), 1, D("1300.00")),
        (40, "Lab", 1, D("600.00"), D("500.00"), 0, D("-100.00")),
    ]


def test_registrations_by_age_gender(t):
    got = rows(patients.registrations_by_age_gender(t["patient"], t["person"]))
    assert got == [
        ("Under 5", "F", 1),
        ("5-9", "M", 1),
        ("10-14", "F", 1),
        ("10-14", "M", 1),
        ("Other", None, 1),
    ]


def test_revenue_by_age_service(t):
    got = rows(services.revenue_by_age_service(t["order_entries"], t["services"], t["patient"], t["person"]))
    assert got == [
        ("Unknown", "Xray", D("2000.00")),
        ("Unknown", "Lab", D("1200.00")),
        ("Under 5", "Consultation", D("1000.00")),
        ("18-35", "Consultation", D("999.99")),
        ("6-17", "Lab", D("600.00")),
        ("Unknown", "Consultation", D("500.00")),
    ]


def test_popular_services(t):
    got = rows(services.popular_services(t["order_entries"], t["services"], t["service_prices"]))
    assert got == [
        ("Lab", 6, D("1800.00"), D("500.00"), "General"),
        ("Lab", 5, D("1200.00"), D("1500.00"), "Private"),
        ("Consultation", 4, D("2499.99"), D("1000.00"), "General"),
    ]


def test_monthly_service_usage(t):
    got = rows(services.monthly_service_usage(t["order_entries"], t["services"]))
    assert got == [
        ("Consultation", 2024, "March", 2),
        ("Lab", 2024, "March", 2),
        ("Lab", 2024, "February", 1),
        ("Xray", 2024, "February", 1),
        ("Consultation", 2024, "January", 1),
        ("Lab", 2023, "December", 1),
    ]


def test_returning_definitions_differ(t, pd_):
    assert rows(visits.returning_patient_count(pd_)) == [(5,)]
    assert rows(visits.returning_by_age_gender(pd_, t["patient"], t["person"])) == [
        ("adult", None, 1),
        ("under_five", "F", 1),
        ("under_thirteen", "F", 1),
        ("under_thirteen", "M", 1),
    ]
    assert rows(visits.visit_frequency(pd_)) == [(2, 5), (3, 1)]


def test_daily_revenue(t):
    assert rows(revenue.daily_revenue(t["order_entries"])) == [
        (date(2024, 2, 13), D("2000.00")),
        (date(2024, 3, 1), D("1000.00")),
        (date(2024, 3, 11), D("2000.00")),
        (date(2024, 3, 14), D("1500.00")),
    ]


def test_daily_visits(t, pd_):
    assert rows(visits.daily_visits(t["patient"], pd_)) == [
        (date(2024, 2, 13), 2, 0, 2),
        (date(2024, 3, 1), 1, 0, 1),
        (date(2024, 3, 11), 2, 1, 3),
        (date(2024, 3, 14), 1, 1, 2),
    ]


def test_service_balances_with_total(t):
    got = rows(
        presentation.service_balances_with_total(
            services.service_balances(t["order_entries"], t["services"], t["service_prices"])
        )
    )
    balances = rows(services.service_balances(t["order_entries"], t["services"], t["service_prices"]))
    assert got == [(*r, False) for r in balances] + [(None, None, None, D("5499.99"), D("14500.00"), 3, D("9000.01"), True)]


def test_metric_views(t):
    assert rows(presentation.registration_metrics(patients.registration_counts(t["patient"]))) == [
        ("Registered This Year", 6),
        ("Registered This Month", 4),
        ("Registered This Week", 3),
        ("Registered Today", 1),
    ]
    assert rows(presentation.payer_mix_metrics(revenue.payer_mix(t["order_entries"]))) == [
        ("Total Patients", 5),
        ("Exclusively Paying Patients", 2),
        ("Exclusively Non-Paying Patients", 1),
        ("Patients in Both Categories", 1),
    ]


def test_totals_of_returning_views(t, pd_):
    dist = rows(presentation.returning_distribution_with_total(visits.returning_by_age_gender(pd_, t["patient"], t["person"])))
    assert dist == [
        ("adult (None)", 1, False),
        ("under_five (F)", 1, False),
        ("under_thirteen (F)", 1, False),
        ("under_thirteen (M)", 1, False),
        (None, 4, True),
    ]
    freq = rows(presentation.visit_frequency_with_total(visits.visit_frequency(pd_)))
    assert freq == [(2, 5, False), (3, 1, False), (None, 6, True)]


def test_returning_patients_by_definition(t, pd_):
    got = rows(visits.returning_patients_by_definition(pd_, t["patient"], t["person"]))
    # numbered 5, registered 4, any receipt rows 6; same-day: patients 1, 3 and 99.
    assert got == [(5, 4, 6, 3)]


def test_display_views(t):
    shown = rows(presentation.daily_revenue_display(revenue.daily_revenue(t["order_entries"])))
    assert shown[0] == ("2024-02-13", "MWK 2,000.00")
    shown = rows(
        presentation.revenue_by_age_service_display(
            services.revenue_by_age_service(t["order_entries"], t["services"], t["patient"], t["person"])
        )
    )
    assert shown == [
        ("Unknown", "Xray", "MWK 2,000.00"),
        ("Unknown", "Lab", "MWK 1,200.00"),
        ("Under 5", "Consultation", "MWK 1,000.00"),
        ("18-35", "Consultation", "MWK 999.99"),
        ("6-17", "Lab", "MWK 600.00"),
        ("Unknown", "Consultation", "MWK 500.00"),
    ]
