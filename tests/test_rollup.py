"""The export's shared tables give the same sections as the direct reports."""

from __future__ import annotations

import pytest
from fixtures import golden_tables

from wardledger.operators import patients, services, visits
from wardledger.sources.tables import read_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module", params=["golden", "odd", "sf0.01"])
def tables(request, spark, data_root):
    if request.param == "golden":
        return golden_tables(spark)
    cols = {"order_entries": None}
    return read_tables(spark, f"{data_root}/{request.param}", cols)


def test_sections_from_shared_tables_equal_direct_reports(tables):
    lines, catalogue, prices = tables["order_entries"], tables["services"], tables["service_prices"]
    months = services.service_months(lines)
    assert rows(services.popular_services_from_months(months, catalogue, prices)) == rows(
        services.popular_services(lines, catalogue, prices)
    )
    assert rows(services.monthly_service_usage_from_months(months, catalogue)) == rows(
        services.monthly_service_usage(lines, catalogue)
    )
    people = patients.registered_people(tables["patient"], tables["person"])
    assert rows(services.revenue_by_age_service_from_people(lines, catalogue, people)) == rows(
        services.revenue_by_age_service(lines, catalogue, tables["patient"], tables["person"])
    )


def test_shared_people_give_the_same_age_sections(tables):
    people = patients.registered_people(tables["patient"], tables["person"])
    assert rows(patients.registrations_by_age_gender_from_people(people)) == rows(
        patients.registrations_by_age_gender(tables["patient"], tables["person"])
    )
    days = visits.patient_day_receipts(tables["receipts"])
    assert rows(visits.returning_by_age_gender_from_people(days, people)) == rows(
        visits.returning_by_age_gender(days, tables["patient"], tables["person"])
    )
