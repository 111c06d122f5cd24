"""Registration reports over ``patient`` and ``person``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.functions.ages import REGISTRATION_BANDS, RETURNING_BANDS, REVENUE_BANDS, BandScheme, age_years
from wardledger.functions.periods import (
    DEFAULT_AS_OF,
    ReportClock,
    in_rolling_window,
    is_live,
    ntz_literal,
    on_day,
    since_period_start,
)


def registration_counts(patient: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live registrations since the start of this year, month and week, and on the report day.

    One scan and one conditional aggregate. The three period counts have no
    upper bound, so future-dated rows count and a week that starts in the
    previous year can exceed the year count. The earliest of the period starts
    is also pushed down as a scan filter.
    """
    clock = ReportClock.of(as_of)
    earliest = min(clock.period_start("year"), clock.period_start("week"))
    live = patient.where(is_live() & (F.col("date_created") >= ntz_literal(earliest)))
    return live.agg(
        F.count_if(since_period_start("date_created", clock, "year")).alias("this_year"),
        F.count_if(since_period_start("date_created", clock, "month")).alias("this_month"),
        F.count_if(since_period_start("date_created", clock, "week")).alias("this_week"),
        F.count_if(on_day("date_created", clock)).alias("today"),
    )


def registrations_by_age_gender(
    patient: DataFrame,
    person: DataFrame,
    as_of=DEFAULT_AS_OF,
    days: int = 30,
    scheme: BandScheme = REGISTRATION_BANDS,
) -> DataFrame:
    """Registrations of the rolling ``days`` x 24 h window by age band and gender.

    Voided registrations count; registrations without a person row drop out.
    Gender is taken as stored. Ordered by band, then gender with NULL last.
    """
    recent = patient.where(in_rolling_window("date_created", as_of, days)).select("patient_id")
    people = person.select(F.col("person_id").alias("patient_id"), "birthdate", "gender")
    return _by_age_gender(recent.join(people, "patient_id"), as_of, scheme)


def registered_people(patient: DataFrame, person: DataFrame) -> DataFrame:
    """Every registration joined to its person row: ``patient_id, date_created, birthdate, gender``.

    Registrations without a person drop out; a repeated id on either side
    repeats the row, as a direct join would. The report export writes this once
    and reads it for all three age-band sections, so ``patient`` and
    ``person`` are shuffled once per run.
    """
    people = person.select(F.col("person_id").alias("patient_id"), "birthdate", "gender")
    return patient.select("patient_id", "date_created").join(people, "patient_id")


def registrations_by_age_gender_from_people(
    people: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, scheme: BandScheme = REGISTRATION_BANDS
) -> DataFrame:
    """``registrations_by_age_gender`` from ``registered_people``."""
    return _by_age_gender(people.where(in_rolling_window("date_created", as_of, days)), as_of, scheme)


def _by_age_gender(rows: DataFrame, as_of, scheme: BandScheme) -> DataFrame:
    banded = rows.select(scheme.column(age_years("birthdate", as_of)).alias("age_group"), "gender")
    out = banded.groupBy("age_group", "gender").agg(F.count(F.lit(1)).alias("total_patients"))
    return out.orderBy(scheme.rank(F.col("age_group")), F.asc_nulls_last("gender")).select(
        "age_group", "gender", "total_patients"
    )


def patient_ages(person: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each person's completed age at ``as_of`` and the three age bands the reports use."""
    age = age_years("birthdate", as_of)
    return person.select(
        "person_id",
        age.alias("age"),
        REGISTRATION_BANDS.column(age).alias("registration_band"),
        REVENUE_BANDS.column(age).alias("revenue_band"),
        RETURNING_BANDS.column(age).alias("returning_band"),
    )


def monthly_registrations(patient: DataFrame) -> DataFrame:
    """Registrations per calendar month over all time, live and in total."""
    return (
        patient.groupBy(F.year("date_created").alias("year"), F.month("date_created").alias("month_number"))
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_if(is_live()).alias("live_registrations"),
        )
        .orderBy("year", "month_number")
    )
