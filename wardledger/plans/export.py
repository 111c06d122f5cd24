"""The full billing report: every section computed from one set of tables and written together.

Sections, in order, with their display headers:

1.  registration metrics               Metric, Count
2.  payer mix metrics                  Metric, Count   ("Paying vs. Non-Paying Patients")
3.  service balances with total        Service ID ... Total Amount Overdue
4.  returning distribution with total  Distribution, Count, Total Patients
5.  visit frequency with total         Number of Visits, Number of Patients, Patients With More Visits
6.  registrations by age and gender    Age Group, Gender, Total Patients
7.  revenue by age and service         Age Group, Service Name, Total Amount Paid
8.  popular services                   Service Name ... Price Type
9.  monthly service usage              Service Name, Year, Month, Services Used Per Month
10. daily revenue                      Transaction Date, Total Collected
11. daily visits                       Registration Date ... Total Visits

Three shared tables are written once to the work folder and read back: the
per-patient, per-day receipt table behind sections 4, 5 and 11; the live order
lines added up per service and month behind sections 8 and 9; and registrations
joined to their person rows behind the age-band sections 4, 6 and 7. Later stages
do not recompute them after an executor loss. Sections 3 and 7 need the lines per
patient, which are nearly as many as the lines, so they read the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.periods import DEFAULT_AS_OF, ReportClock
from wardledger.operators import patients, presentation, revenue, services, visits
from wardledger.sources.parallel import run_all
from wardledger.sources.sinks import Section, write_sections

# Report sections in report order, each with its display column headers.
SECTION_HEADERS = {
    "registration_metrics": ("Metric", "Count"),
    "payer_mix_metrics": ("Metric", "Count"),
    "service_balances_with_total": (
        "Service ID",
        "Service Name",
        "Total Quantity",
        "Total Amount Paid",
        "Expected Total Amount Paid",
        "Patients With Outstanding Balance",
        "Total Amount Overdue",
    ),
    "returning_distribution_with_total": ("Distribution", "Count", "Total Patients"),
    "visit_frequency_with_total": ("Number of Visits", "Number of Patients", "Patients With More Visits"),
    "registrations_by_age_gender": ("Age Group", "Gender", "Total Patients"),
    "revenue_by_age_service": ("Age Group", "Service Name", "Total Amount Paid"),
    "popular_services": ("Service Name", "Total Quantity", "Total Amount Paid", "Service Price", "Price Type"),
    "monthly_service_usage": ("Service Name", "Year", "Month", "Services Used Per Month"),
    "daily_revenue": ("Transaction Date", "Total Collected"),
    "daily_visits": ("Registration Date", "Total Registrations", "Total Returning Patients", "Total Visits"),
}

# The title above each section; the returning patients' also names the days of its window.
SECTION_TITLES = {
    "registration_metrics": "Registered Patients",
    "payer_mix_metrics": "Paying vs. Non-Paying Patients",
    "service_balances_with_total": "Order Entries",
    "returning_distribution_with_total": "Returning Patients Distribution · {start} to {end}",
    "visit_frequency_with_total": "Frequency of The Returning Patients",
    "registrations_by_age_gender": "Registered Patient Age Groups",
    "revenue_by_age_service": "Service Profits By Age Group",
    "popular_services": "Popular Services",
    "monthly_service_usage": "Services Used Per Month",
    "daily_revenue": "Daily Money Trend",
    "daily_visits": "Daily Hospital Patient Visits",
}


def shared_patient_days(spark: SparkSession, receipts: DataFrame, work: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the windowed patient-day receipt table under ``work`` and read it back."""
    path = f"{work.rstrip('/')}/patient_day_receipts"
    visits.patient_day_receipts(receipts, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shared_service_months(spark: SparkSession, order_entries: DataFrame, work: str) -> DataFrame:
    """Write the live lines per service and month under ``work`` and read them back."""
    path = f"{work.rstrip('/')}/service_months"
    services.service_months(order_entries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def shared_people(spark: SparkSession, patient: DataFrame, person: DataFrame, work: str) -> DataFrame:
    """Write registrations joined to their person rows under ``work`` and read them back."""
    path = f"{work.rstrip('/')}/registered_people"
    patients.registered_people(patient, person).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def report_sections(
    tables: dict[str, DataFrame],
    patient_days: DataFrame,
    as_of=DEFAULT_AS_OF,
    months: DataFrame | None = None,
    people: DataFrame | None = None,
) -> list[Section]:
    """The eleven sections as lazy DataFrames, each with only its display columns.

    With ``months`` (see ``services.service_months``) and ``people`` (see
    ``patients.registered_people``) the sections they serve read those shared
    tables instead of scanning and joining the base tables each.
    """
    person, patient = tables["person"], tables["patient"]
    lines, catalogue, prices = tables["order_entries"], tables["services"], tables["service_prices"]
    balances = services.service_balances(lines, catalogue, prices)
    if months is None or people is None:
        by_age = services.revenue_by_age_service(lines, catalogue, patient, person, as_of)
        popular = services.popular_services(lines, catalogue, prices)
        monthly = services.monthly_service_usage(lines, catalogue)
        registrations = patients.registrations_by_age_gender(patient, person, as_of)
        returning = visits.returning_by_age_gender(patient_days, patient, person, as_of)
    else:
        by_age = services.revenue_by_age_service_from_people(lines, catalogue, people, as_of)
        popular = services.popular_services_from_months(months, catalogue, prices)
        monthly = services.monthly_service_usage_from_months(months, catalogue)
        registrations = patients.registrations_by_age_gender_from_people(people, as_of)
        returning = visits.returning_by_age_gender_from_people(patient_days, people, as_of)
    frames = {
        "registration_metrics": presentation.registration_metrics(patients.registration_counts(patient, as_of)),
        "payer_mix_metrics": presentation.payer_mix_metrics(revenue.payer_mix(lines, as_of)),
        "service_balances_with_total": presentation.service_balances_with_total(balances).drop("is_total"),
        "returning_distribution_with_total": presentation.total_apart(
            presentation.returning_distribution_with_total(returning)
        ),
        "visit_frequency_with_total": presentation.total_apart(
            presentation.visit_frequency_with_total(visits.visit_frequency(patient_days))
        ),
        "registrations_by_age_gender": registrations,
        "revenue_by_age_service": by_age,
        "popular_services": popular,
        "monthly_service_usage": monthly,
        "daily_revenue": revenue.daily_revenue(lines, as_of),
        "daily_visits": visits.daily_visits(patient, patient_days, as_of),
    }
    start, end = (bound.date().isoformat() for bound in ReportClock.of(as_of).calendar_window())
    return [
        Section(i, name, frames[name], SECTION_HEADERS[name], SECTION_TITLES[name].format(start=start, end=end))
        for i, name in enumerate(SECTION_HEADERS, start=1)
    ]


def export_report(
    spark: SparkSession, tables: dict[str, DataFrame], target: str, work: str, as_of=DEFAULT_AS_OF, fmt: str = "csv"
) -> DataFrame:
    """Compute and write all sections under ``target``; returns one row per section."""
    patient_days, months, people = run_all(
        [
            lambda: shared_patient_days(spark, tables["receipts"], work, as_of),
            lambda: shared_service_months(spark, tables["order_entries"], work),
            lambda: shared_people(spark, tables["patient"], tables["person"], work),
        ]
    )
    return write_sections(spark, report_sections(tables, patient_days, as_of, months, people), target, fmt)
