"""Returning-patient and visit reports over receipts.

"Returning" has four meanings in the billing reports, all kept:

* ``numbered``: more than one receipt with a receipt number (NULL patient is a group);
* ``any_receipts``: more than one receipt row, numbered or not;
* ``registered``: the same, restricted to patients present in ``patient`` and ``person``;
* ``same_day``: more than one receipt row on one calendar date.

Every one of them derives from a single aggregate of the windowed receipts per
patient and payment date (``patient_day_receipts``). Built once, and written
as a table by the report pipeline, it replaces five scans of ``receipts``. The
partial aggregate collapses the walk-in patient before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.ages import RETURNING_BANDS, BandScheme, age_years
from wardledger.functions.periods import DEFAULT_AS_OF, in_calendar_window, is_live

PAID = "decimal(28,2)"


def patient_day_receipts(receipts: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Receipts per patient and payment date in the calendar window."""
    return (
        receipts.where(in_calendar_window("payment_stamp", as_of, days))
        .groupBy("patient_id", F.to_date("payment_stamp").alias("payment_date"))
        .agg(
            F.count(F.lit(1)).alias("receipt_rows"),
            F.count("receipt_number").alias("numbered_receipts"),
        )
    )


def per_patient_receipts(patient_days: DataFrame) -> DataFrame:
    """Window totals per patient (NULL is one group) from the patient-day table."""
    return patient_days.groupBy("patient_id").agg(
        F.sum("receipt_rows").alias("receipt_rows"),
        F.sum("numbered_receipts").alias("numbered_receipts"),
        F.max("receipt_rows").alias("busiest_day_rows"),
    )


def registered_ids(patient: DataFrame, person: DataFrame) -> DataFrame:
    """Distinct patient ids present in both ``patient`` and ``person``."""
    people = person.select(F.col("person_id").alias("patient_id"))
    return patient.select("patient_id").join(people, "patient_id", "left_semi").distinct()


def returning_patient_count(patient_days: DataFrame) -> DataFrame:
    """Patient groups (NULL one group) holding more than one numbered receipt."""
    return per_patient_receipts(patient_days).agg(
        F.count_if(F.col("numbered_receipts") > 1).alias("returning_patients")
    )


def visit_frequency(patient_days: DataFrame) -> DataFrame:
    """Histogram of receipt rows per returning patient (counts above 1).

    A count reached only by the NULL patient group appears with ``patient_count`` 0.
    """
    return (
        per_patient_receipts(patient_days)
        .where(F.col("receipt_rows") > 1)
        .groupBy(F.col("receipt_rows").alias("visit_count"))
        .agg(F.count("patient_id").alias("patient_count"))
        .orderBy("visit_count")
    )


def returning_by_age_gender(
    patient_days: DataFrame,
    patient: DataFrame,
    person: DataFrame,
    as_of=DEFAULT_AS_OF,
    scheme: BandScheme = RETURNING_BANDS,
) -> DataFrame:
    """Registered patients with more than one receipt row, by age category and gender."""
    returning = _returning_ids(patient_days).join(patient.select("patient_id"), "patient_id", "left_semi")
    people = person.select(F.col("person_id").alias("patient_id"), "birthdate", "gender")
    return _returning_bands(returning.join(people, "patient_id"), as_of, scheme)


def returning_by_age_gender_from_people(
    patient_days: DataFrame, people: DataFrame, as_of=DEFAULT_AS_OF, scheme: BandScheme = RETURNING_BANDS
) -> DataFrame:
    """``returning_by_age_gender`` from ``patients.registered_people``."""
    joined = _returning_ids(patient_days).join(people.select("patient_id", "birthdate", "gender"), "patient_id")
    return _returning_bands(joined, as_of, scheme)


def _returning_ids(patient_days: DataFrame) -> DataFrame:
    return (
        per_patient_receipts(patient_days)
        .where(F.col("patient_id").isNotNull() & (F.col("receipt_rows") > 1))
        .select("patient_id")
    )


def _returning_bands(joined: DataFrame, as_of, scheme: BandScheme) -> DataFrame:
    banded = joined.select(
        "patient_id", scheme.column(age_years("birthdate", as_of)).alias("age_category"), "gender"
    )
    return (
        banded.groupBy("age_category", "gender")
        .agg(F.count_distinct("patient_id").alias("returning_patient_count"))
        .orderBy("age_category", F.asc_nulls_first("gender"))
    )


def daily_visits(patient: DataFrame, patient_days: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per registration date: registrations, same-day repeat payers and their sum.

    Dates without a registration are absent even when they have repeat payers.
    """
    registrations = (
        patient.where(in_calendar_window("date_created", as_of, days))
        .groupBy(F.to_date("date_created").alias("registration_date"))
        .agg(F.count(F.lit(1)).alias("total_registrations"))
    )
    repeat = (
        patient_days.where(F.col("patient_id").isNotNull() & (F.col("receipt_rows") > 1))
        .groupBy(F.col("payment_date").alias("registration_date"))
        .agg(F.count_distinct("patient_id").alias("total_returning_patients"))
    )
    out = registrations.join(repeat, "registration_date", "left").select(
        "registration_date",
        "total_registrations",
        F.coalesce("total_returning_patients", F.lit(0)).alias("total_returning_patients"),
    )
    return out.withColumn(
        "total_visits", F.col("total_registrations") + F.col("total_returning_patients")
    ).orderBy("registration_date")


def returning_patients_by_definition(patient_days: DataFrame, patient: DataFrame, person: DataFrame) -> DataFrame:
    """The four meanings of returning patient side by side in one row (0 when none)."""
    flags = registered_ids(patient, person).withColumn("registered", F.lit(True))
    per_patient = per_patient_receipts(patient_days).join(flags, "patient_id", "left")
    known = F.col("patient_id").isNotNull()
    many = F.col("receipt_rows") > 1
    return per_patient.agg(
        F.count_if(F.col("numbered_receipts") > 1).alias("numbered"),
        F.count_if(known & many & F.coalesce(F.col("registered"), F.lit(False))).alias("registered"),
        F.count_if(known & many).alias("any_receipts"),
        F.count_if(known & (F.col("busiest_day_rows") > 1)).alias("same_day"),
    )


def patient_payment_history(receipts: DataFrame) -> DataFrame:
    """Per paying patient over all time: receipts, numbered ones, payment days, span and total."""
    return receipts.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count("receipt_number").alias("numbered_receipts"),
        F.count_distinct(F.to_date("payment_stamp")).alias("payment_days"),
        F.min("payment_stamp").alias("first_payment"),
        F.max("payment_stamp").alias("last_payment"),
        F.sum("amount").cast(PAID).alias("total_amount"),
    )


def approx_daily_distinct_payers(receipts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per payment date: exact receipt count and a HyperLogLog++ estimate of distinct payers."""
    return (
        receipts.where(F.col("payment_stamp").isNotNull())
        .groupBy(F.to_date("payment_stamp").alias("payment_date"))
        .agg(
            F.count(F.lit(1)).alias("receipt_rows"),
            F.approx_count_distinct("patient_id", rsd).alias("approx_payers"),
        )
        .orderBy("payment_date")
    )


def payment_mode_monthly(receipts: DataFrame) -> DataFrame:
    """Per calendar month of payment and payment mode: receipts, distinct payers and amount.

    Receipts without a stamp form the NULL month; a NULL mode is its own group.
    """
    return (
        receipts.groupBy(
            F.year("payment_stamp").alias("year"),
            F.month("payment_stamp").alias("month_number"),
            "payment_mode",
        )
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("patient_id").alias("payers"),
            F.sum("amount").cast(PAID).alias("total_amount"),
        )
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month_number"), "payment_mode")
    )


def registration_cohort_retention(patient: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per month of registration and months since: how many of its live patients held a receipt.

    Receipts are first reduced to the months each patient paid in, so a patient
    with many receipts costs one row per month.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    cohorts = patient.where(is_live()).select("patient_id", month("date_created").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    paid = receipts.where(F.col("patient_id").isNotNull() & F.col("payment_stamp").isNotNull())
    active = paid.select("patient_id", month("payment_stamp").alias("month")).distinct().join(cohorts, "patient_id")
    since = F.months_between("month", "cohort_month").cast("int")
    return (
        active.where("month >= cohort_month")
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_patients"))
        .join(sizes, "cohort_month")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_patients",
            (F.col("active_patients") / F.col("cohort_size")).alias("retention"),
        )
        .orderBy("cohort_month", "months_since")
    )
