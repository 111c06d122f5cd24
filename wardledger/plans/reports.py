"""Runnable reports: each function reads the billing tables under ``tables_dir``
and returns the report as a lazy DataFrame.

These are the entry points a scheduler calls, one per report, with the
reporting clock ``as_of`` fixed for the run. They read only the columns a
report needs, so every scan is pruned to its ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardledger.functions.periods import DEFAULT_AS_OF
from wardledger.operators import accounts, patients, presentation, quality, revenue, services, visits
from wardledger.sources.tables import read_table, typed_table_load

_LINE_COLUMNS = ["patient_id", "service_id", "quantity", "full_price", "amount_paid", "voided", "cashier",
                 "order_date", "created_at"]


def _lines(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_entries", [*extra, *_LINE_COLUMNS])


def _t(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, name, list(columns) if columns else None)


def _patient_days(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return visits.patient_day_receipts(_t(spark, tables_dir, "receipts"), as_of)


# --- registrations -------------------------------------------------------------------------


def run_registration_counts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return patients.registration_counts(_t(spark, tables_dir, "patient"), as_of)


def run_registration_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return presentation.registration_metrics(run_registration_counts(spark, tables_dir, as_of))


def run_registrations_by_age_gender(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return patients.registrations_by_age_gender(
        _t(spark, tables_dir, "patient"), _t(spark, tables_dir, "person"), as_of
    )


def run_patient_ages(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return patients.patient_ages(_t(spark, tables_dir, "person"), as_of)


def run_monthly_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patients.monthly_registrations(_t(spark, tables_dir, "patient"))


# --- payer mix and money -------------------------------------------------------------------


def run_payer_mix(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.payer_mix(_lines(spark, tables_dir), as_of)


def run_payer_mix_metrics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return presentation.payer_mix_metrics(run_payer_mix(spark, tables_dir, as_of))


def run_daily_revenue(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.daily_revenue(_lines(spark, tables_dir), as_of)


def run_daily_revenue_display(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return presentation.daily_revenue_display(run_daily_revenue(spark, tables_dir, as_of))


def run_daily_amount_paid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.daily_amount_paid(_lines(spark, tables_dir), as_of)


def run_cashier_daily_collections(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return revenue.cashier_daily_collections(_lines(spark, tables_dir), as_of)


def run_outstanding_balance_by_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.outstanding_balance_by_patient(_lines(spark, tables_dir))


# --- services ------------------------------------------------------------------------------


def run_service_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.service_balances(
        _lines(spark, tables_dir), _t(spark, tables_dir, "services"), _t(spark, tables_dir, "service_prices")
    )


def run_service_balances_with_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presentation.service_balances_with_total(run_service_balances(spark, tables_dir))


def run_service_balances_general_price(spark: SparkSession, tables_dir: str, price_type: str = "General") -> DataFrame:
    return services.service_balances_by_price_type(
        _lines(spark, tables_dir),
        _t(spark, tables_dir, "services"),
        _t(spark, tables_dir, "service_prices"),
        price_type,
    )


def run_popular_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.popular_services(
        _lines(spark, tables_dir), _t(spark, tables_dir, "services"), _t(spark, tables_dir, "service_prices")
    )


def run_monthly_service_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.monthly_service_usage(_lines(spark, tables_dir), _t(spark, tables_dir, "services"))


def run_monthly_service_usage_folded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.monthly_service_usage_folded(_lines(spark, tables_dir), _t(spark, tables_dir, "services"))


def run_monthly_revenue_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.monthly_revenue_by_service(_lines(spark, tables_dir), _t(spark, tables_dir, "services"))


def run_revenue_by_age_service(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return services.revenue_by_age_service(
        _lines(spark, tables_dir),
        _t(spark, tables_dir, "services"),
        _t(spark, tables_dir, "patient"),
        _t(spark, tables_dir, "person"),
        as_of,
    )


def run_revenue_by_age_service_display(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return presentation.revenue_by_age_service_display(run_revenue_by_age_service(spark, tables_dir, as_of))


def run_approx_patients_with_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.approx_patients_with_balance(_lines(spark, tables_dir), _t(spark, tables_dir, "services"))


# --- receipts and returning patients -------------------------------------------------------


def run_returning_patient_count(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return visits.returning_patient_count(_patient_days(spark, tables_dir, as_of))


def run_returning_by_age_gender(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return visits.returning_by_age_gender(
        _patient_days(spark, tables_dir, as_of),
        _t(spark, tables_dir, "patient"),
        _t(spark, tables_dir, "person"),
        as_of,
    )


def run_returning_distribution_with_total(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return presentation.returning_distribution_with_total(run_returning_by_age_gender(spark, tables_dir, as_of))


def run_visit_frequency(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return visits.visit_frequency(_patient_days(spark, tables_dir, as_of))


def run_visit_frequency_with_total(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return presentation.visit_frequency_with_total(run_visit_frequency(spark, tables_dir, as_of))


def run_daily_visits(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return visits.daily_visits(_t(spark, tables_dir, "patient"), _patient_days(spark, tables_dir, as_of), as_of)


def run_returning_patients_by_definition(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return visits.returning_patients_by_definition(
        _patient_days(spark, tables_dir, as_of), _t(spark, tables_dir, "patient"), _t(spark, tables_dir, "person")
    )


def run_patient_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.patient_payment_history(
        _t(spark, tables_dir, "receipts", "patient_id", "receipt_number", "payment_stamp", "amount")
    )


def run_payment_mode_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.payment_mode_monthly(
        _t(spark, tables_dir, "receipts", "patient_id", "payment_stamp", "amount", "payment_mode")
    )


def run_approx_daily_distinct_payers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.approx_daily_distinct_payers(_t(spark, tables_dir, "receipts"))


# --- data quality --------------------------------------------------------------------------


def run_typed_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_table_load(spark, tables_dir)


def run_order_entry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_entry_duplicates(_lines(spark, tables_dir, "order_entry_id"))


def run_orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_order_lines(
        _t(spark, tables_dir, "order_entries", "order_entry_id", "patient_id", "service_id"),
        _t(spark, tables_dir, "services", "service_id"),
        _t(spark, tables_dir, "patient", "patient_id"),
    )


def run_unregistered_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unregistered_receipts(
        _t(spark, tables_dir, "receipts", "receipt_id", "patient_id", "payment_stamp"),
        _t(spark, tables_dir, "patient", "patient_id"),
        _t(spark, tables_dir, "person", "person_id"),
    )


def run_patients_without_person(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.patients_without_person(_t(spark, tables_dir, "patient"), _t(spark, tables_dir, "person", "person_id"))


def run_services_without_live_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.services_without_live_price(
        _t(spark, tables_dir, "services"),
        _t(spark, tables_dir, "service_prices"),
        _t(spark, tables_dir, "order_entries", "service_id", "voided"),
    )


def run_shared_service_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.shared_service_names(_t(spark, tables_dir, "services"))


def run_late_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_order_entries(
        _t(spark, tables_dir, "order_entries", "order_entry_id", "order_date", "created_at")
    )


def run_reprinted_receipt_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reprinted_receipt_numbers(_t(spark, tables_dir, "receipts"))


# --- prices, visits and cohorts ------------------------------------------------------------


def run_weekly_service_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.weekly_service_usage(_lines(spark, tables_dir), _t(spark, tables_dir, "services"))


def run_revenue_at_order_time_prices(spark: SparkSession, tables_dir: str, price_type: str = "General") -> DataFrame:
    return services.revenue_at_order_time_prices(
        _lines(spark, tables_dir), _t(spark, tables_dir, "services"), _t(spark, tables_dir, "price_changes"), price_type
    )


def run_services_billed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.services_billed_together(_lines(spark, tables_dir), _t(spark, tables_dir, "services"))


def run_receipt_amount_by_cashier_day(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    receipts = _t(spark, tables_dir, "receipts", "cashier", "payment_stamp", "amount")
    return revenue.receipt_amount_by_cashier_day(receipts, _lines(spark, tables_dir), as_of)


def run_visit_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.visit_reconciliation(
        _t(spark, tables_dir, "settlements"),
        _t(spark, tables_dir, "receipts", "receipt_id", "amount"),
        _t(spark, tables_dir, "order_entries", "order_entry_id", "amount_paid"),
    )


def run_registration_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.registration_cohort_retention(_t(spark, tables_dir, "patient"), _t(spark, tables_dir, "receipts"))


# --- patients' accounts --------------------------------------------------------------------


def _account_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and receipts, with the columns that accounts need."""
    lines = _t(spark, tables_dir, "order_entries", "order_entry_id", "patient_id", "order_date", "full_price", "voided")
    return lines, _t(spark, tables_dir, "receipts", "receipt_id", "patient_id", "payment_stamp", "amount")


def run_payments_to_oldest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, receipts = _account_rows(spark, tables_dir)
    return accounts.payments_to_oldest_lines(receipts, lines)


def run_monthly_patient_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.monthly_patient_statements(*_account_rows(spark, tables_dir))


def run_care_episodes(spark: SparkSession, tables_dir: str, gap_days: int = 30) -> DataFrame:
    return accounts.care_episodes(*_account_rows(spark, tables_dir), gap_days)


def run_days_until_paid(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    columns = ("order_entry_id", "service_id", "order_date", "created_at", "full_price", "voided")
    return accounts.days_until_paid(
        _t(spark, tables_dir, "order_entries", *columns),
        _t(spark, tables_dir, "services", "service_id", "department"),
        _t(spark, tables_dir, "settlements"),
        _t(spark, tables_dir, "receipts", "receipt_id", "payment_stamp"),
        as_of,
    )


# --- cubes and outliers --------------------------------------------------------------------


def run_revenue_cube(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return services.revenue_cube(
        _lines(spark, tables_dir),
        _t(spark, tables_dir, "services", "service_id", "department"),
        _t(spark, tables_dir, "patient"),
        _t(spark, tables_dir, "person"),
        as_of,
    )


def run_unusual_cashier_days(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    return revenue.unusual_cashier_days(_t(spark, tables_dir, "receipts", "cashier", "payment_stamp", "amount"), threshold)


def run_misspelled_service_names(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    return quality.misspelled_service_names(_t(spark, tables_dir, "services"), max_distance)
