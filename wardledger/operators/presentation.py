"""Report-shaped views: metric rows, grand totals, labels and display text.

Totals add up the finished rows: the balance total must add the per-service
distinct counts (a patient owing on two services counts twice), and a total row
must exist even when there are no rows. Every total row carries ``is_total = true``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.display import category_label, iso_date, money_text

WIDE = "decimal(38,2)"

# Display labels of the registration counts, in report order.
REGISTRATION_LABELS = (
    ("this_year", "Registered This Year"),
    ("this_month", "Registered This Month"),
    ("this_week", "Registered This Week"),
    ("today", "Registered Today"),
)

# Display labels of the payer mix, in report order.
PAYER_MIX_LABELS = (
    ("total_patients", "Total Patients"),
    ("exclusively_paying", "Exclusively Paying Patients"),
    ("exclusively_non_paying", "Exclusively Non-Paying Patients"),
    ("both_categories", "Patients in Both Categories"),
)


def to_metrics(wide: DataFrame, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Turn one wide row into ordered ``metric, count`` rows."""
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(label).alias("metric"), F.col(c).cast("bigint").alias("count"))
            for i, (c, label) in enumerate(labels)
        ]
    )
    return wide.select(F.inline(rows)).orderBy("ord").select("metric", "count")


def registration_metrics(counts: DataFrame) -> DataFrame:
    return to_metrics(counts, REGISTRATION_LABELS)


def payer_mix_metrics(mix: DataFrame) -> DataFrame:
    return to_metrics(mix, PAYER_MIX_LABELS)


def service_balances_with_total(balances: DataFrame) -> DataFrame:
    """The per-service balance rows in ``service_id`` order, then one grand-total row.

    Each balance row counts once for itself and once for the total, so the balances
    are computed once. The total skips NULLs; it is 0 when there are no rows at all.
    """
    amounts = {
        "total_amount_paid": WIDE,
        "expected_total_amount_paid": WIDE,
        "patients_with_balance": "bigint",
        "total_amount_overdue": WIDE,
    }
    twice = balances.select(
        "*", F.lit(1).alias("_rows"), F.explode(F.array(F.lit(False), F.lit(True))).alias("is_total")
    )
    # Gives the total its row where there are no balances.
    no_balance = balances.sparkSession.range(1).select(F.lit(0).alias("_rows"), F.lit(True).alias("is_total"))
    own = [F.when(~F.col("is_total"), F.col(c)).alias(c) for c in ("service_id", "service_name", "total_quantity")]
    empty = F.sum("_rows") == 0
    return (
        twice.unionByName(no_balance, allowMissingColumns=True)
        .groupBy("is_total", *own)
        .agg(*(F.when(empty, F.lit(0)).otherwise(F.sum(c)).cast(kind).alias(c) for c, kind in amounts.items()))
        .select("service_id", "service_name", "total_quantity", *amounts, "is_total")
        .orderBy("is_total", "service_id")
    )


def returning_distribution_with_total(by_age_gender: DataFrame) -> DataFrame:
    """``<category> (<gender>)`` rows with patient counts, then their total."""
    rows = by_age_gender.select(
        category_label("age_category", "gender").alias("distribution"),
        F.col("returning_patient_count").alias("count"),
        F.lit(False).alias("is_total"),
        "age_category",
        "gender",
    )
    total = by_age_gender.agg(
        F.lit(None).cast("string").alias("distribution"),
        F.coalesce(F.sum("returning_patient_count"), F.lit(0)).cast("bigint").alias("count"),
        F.lit(True).alias("is_total"),
        F.lit(None).cast("string").alias("age_category"),
        F.lit(None).cast("string").alias("gender"),
    )
    return (
        rows.unionByName(total)
        .orderBy("is_total", "age_category", F.asc_nulls_first("gender"))
        .select("distribution", "count", "is_total")
    )


def visit_frequency_with_total(frequency: DataFrame) -> DataFrame:
    """The visit histogram, then the total number of returning patients (not visits)."""
    rows = frequency.select("visit_count", "patient_count", F.lit(False).alias("is_total"))
    total = frequency.agg(
        F.lit(None).cast("bigint").alias("visit_count"),
        F.coalesce(F.sum("patient_count"), F.lit(0)).cast("bigint").alias("patient_count"),
        F.lit(True).alias("is_total"),
    )
    return rows.unionByName(total).orderBy("is_total", "visit_count")


def total_apart(with_total: DataFrame) -> DataFrame:
    """A label and its count, with the count of the total row in a column of its own."""
    label, count = with_total.columns[:2]
    total = F.col("is_total")
    return with_total.select(label, F.when(~total, F.col(count)).alias(count), F.when(total, F.col(count)).alias("total"))


def daily_revenue_display(revenue: DataFrame, currency: str = "MWK") -> DataFrame:
    """ISO date text and ``MWK 1,234.50`` amounts, in date order."""
    return revenue.orderBy("transaction_date").select(
        iso_date("transaction_date").alias("transaction_date"),
        money_text("total_collected", currency).alias("total_collected"),
    )


def revenue_by_age_service_display(revenue: DataFrame, currency: str = "MWK") -> DataFrame:
    """Amounts as MWK text, keeping the numeric order (total descending, NULL last)."""
    return revenue.orderBy(F.desc_nulls_last("total_amount_paid"), "age_group", "service_name").select(
        "age_group",
        "service_name",
        money_text("total_amount_paid", currency).alias("total_amount_paid"),
    )
