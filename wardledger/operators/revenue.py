"""Money reports over order lines: payer mix, daily takings, cashiers, patient balances."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.periods import DEFAULT_AS_OF, in_calendar_window, is_live
from wardledger.operators.services import PAID, owing

# Cashier user ids whose entries make up the daily takings, compared as exact text.
DEFAULT_CASHIERS = ("1", "8", "9")


def payer_mix(order_entries: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, paying_min=1000) -> DataFrame:
    """Patients billed in the calendar window, split by which kinds of line they have.

    A line is paying when ``full_price >= paying_min`` and non-paying when it is
    0; other and NULL prices are neither, so the classes need not add up to the
    total. Voided lines count; a NULL patient is one group. With no lines the
    result is ``(0, NULL, NULL, NULL)``.
    """
    per_patient = (
        order_entries.where(in_calendar_window("order_date", as_of, days))
        .groupBy("patient_id")
        .agg(
            F.max(F.when(F.col("full_price") >= F.lit(paying_min), 1).otherwise(0)).alias("paying"),
            F.max(F.when(F.col("full_price") == 0, 1).otherwise(0)).alias("non_paying"),
        )
    )
    p, n = F.col("paying") == 1, F.col("non_paying") == 1
    return per_patient.agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.sum(F.when(p & ~n, 1).otherwise(0)).alias("exclusively_paying"),
        F.sum(F.when(n & ~p, 1).otherwise(0)).alias("exclusively_non_paying"),
        F.sum(F.when(p & n, 1).otherwise(0)).alias("both_categories"),
    )


def _cashier_lines(order_entries: DataFrame, as_of, days: int, cashiers: Sequence[str]) -> DataFrame:
    return order_entries.where(
        F.col("cashier").isin(list(cashiers)) & in_calendar_window("created_at", as_of, days)
    )


def daily_revenue(
    order_entries: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, cashiers: Sequence[str] = DEFAULT_CASHIERS
) -> DataFrame:
    """Billed amount (``full_price``) per entry date for the chosen cashiers, voided lines included."""
    return (
        _cashier_lines(order_entries, as_of, days, cashiers)
        .groupBy(F.to_date("created_at").alias("transaction_date"))
        .agg(F.sum("full_price").cast(PAID).alias("total_collected"))
        .orderBy("transaction_date")
    )


def daily_amount_paid(
    order_entries: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30, cashiers: Sequence[str] = DEFAULT_CASHIERS
) -> DataFrame:
    """Amount actually paid per entry date for the chosen cashiers, beside the billed total."""
    return (
        _cashier_lines(order_entries, as_of, days, cashiers)
        .groupBy(F.to_date("created_at").alias("transaction_date"))
        .agg(
            F.sum("amount_paid").cast(PAID).alias("total_paid"),
            F.sum("full_price").cast(PAID).alias("total_billed"),
        )
        .orderBy("transaction_date")
    )


def cashier_daily_collections(order_entries: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per cashier (as stored) and entry date in the calendar window: lines, billed, paid."""
    return (
        order_entries.where(in_calendar_window("created_at", as_of, days))
        .groupBy("cashier", F.to_date("created_at").alias("transaction_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("full_price").cast(PAID).alias("total_billed"),
            F.sum("amount_paid").cast(PAID).alias("total_paid"),
        )
        .orderBy("cashier", "transaction_date")
    )


def receipt_amount_by_cashier_day(
    receipts: DataFrame, order_entries: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Per cashier (as stored) and date in the calendar window: receipts and lines side by side.

    Receipts count by payment date, lines by entry date. A side without rows has
    count 0 and NULL amounts.
    """
    received = (
        receipts.where(in_calendar_window("payment_stamp", as_of, days))
        .groupBy("cashier", F.to_date("payment_stamp").alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("amount").alias("total_received"))
    )
    both = received.unionByName(cashier_daily_collections(order_entries, as_of, days), allowMissingColumns=True)
    return (
        both.groupBy("cashier", "transaction_date")
        .agg(
            F.coalesce(F.sum("receipts"), F.lit(0)).alias("receipts"),
            F.sum("total_received").cast(PAID).alias("total_received"),
            F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.sum("total_billed").cast(PAID).alias("total_billed"),
            F.sum("total_paid").cast(PAID).alias("total_paid"),
        )
        .orderBy("cashier", "transaction_date")
    )


def _named_by_visits(settlements: DataFrame, key: str, money: DataFrame, count: str, amount: str) -> DataFrame:
    """Per visit: how many different ``key`` its settlements name, how many of them
    ``money`` (``key, amount``, one row per key) lacks, and the sum over the others."""
    named = settlements.where(F.col(key).isNotNull()).select("visit_id", key).distinct()
    found = named.join(money.withColumn("_found", F.lit(True)), key, "left")
    return found.groupBy("visit_id").agg(
        F.count(F.lit(1)).alias(count), F.count_if(F.col("_found").isNull()).alias("missing"), F.sum("amount").alias(amount)
    )


def visit_reconciliation(settlements: DataFrame, receipts: DataFrame, order_entries: DataFrame) -> DataFrame:
    """Per visit: the money on its receipts, the amounts paid on its lines and their difference.

    Copies of an order line count once; ``missing`` counts receipts and lines that
    the settlements name but the tables lack. Sums without a value are 0.
    """
    paid = order_entries.groupBy("order_entry_id").agg(F.max("amount_paid").alias("amount"))
    settled = settlements.groupBy("visit_id").agg(
        F.sum(F.when(F.col("receipt_id").isNotNull() & F.col("order_entry_id").isNotNull(), F.col("amount"))).alias("settled")
    )
    parts = settled.unionByName(
        _named_by_visits(settlements, "receipt_id", receipts.select("receipt_id", "amount"), "receipts", "received"),
        allowMissingColumns=True,
    ).unionByName(_named_by_visits(settlements, "order_entry_id", paid, "lines", "paid"), allowMissingColumns=True)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = parts.groupBy("visit_id").agg(
        *[total(c).cast("bigint").alias(c) for c in ("receipts", "lines", "missing")],
        *[total(c).cast(PAID).alias(c) for c in ("received", "paid", "settled")],
    )
    return sums.withColumn("difference", (F.col("received") - F.col("paid")).cast("decimal(29,2)"))


def outstanding_balance_by_patient(order_entries: DataFrame) -> DataFrame:
    """All-time billed, paid and unpaid amounts per patient over live lines."""
    out = (
        order_entries.where(is_live() & F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("full_price").cast(PAID).alias("billed"),
            F.sum("amount_paid").cast(PAID).alias("paid"),
            F.count_if(owing()).alias("lines_owing"),
        )
    )
    return out.select(
        "patient_id",
        "lines",
        "billed",
        "paid",
        (F.col("billed") - F.col("paid")).cast("decimal(29,2)").alias("balance"),
        "lines_owing",
    )


def _median(values: Column) -> Column:
    """The median of an array, the mean of the middle two for an even number; NULL if it is empty."""
    ordered, half = F.array_sort(values), (F.size(values) / 2).cast("int")
    return F.when(F.size(values) % 2 == 1, F.get(ordered, half)).otherwise((F.get(ordered, half - 1) + F.get(ordered, half)) / 2)


def unusual_cashier_days(receipts: DataFrame, threshold: float = 3.5, days: int = 30) -> DataFrame:
    """Each cashier's takings per payment date against their own in the ``days`` calendar days before.

    The measure is robust: distance from the median, in median absolute deviations, scaled by 0.6745
    to read like standard deviations. Cashiers are compared as stored; receipts without a time are left out.
    """
    per_day = (
        receipts.where(F.col("payment_stamp").isNotNull())
        .groupBy("cashier", F.to_date("payment_stamp").alias("payment_date"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_received"))
    )
    before = Window.partitionBy("cashier").orderBy(F.unix_date("payment_date")).rangeBetween(-days, -1)
    total = F.col("total_received").cast("double")
    compared = per_day.withColumn("earlier", F.collect_list(total).over(before)).withColumn("usual_amount", _median(F.col("earlier")))
    compared = compared.withColumn("spread", _median(F.transform("earlier", lambda t: F.abs(t - F.col("usual_amount")))))
    score = F.when(F.col("spread") > 0, 0.6745 * (total - F.col("usual_amount")) / F.col("spread"))
    return compared.select(
        "cashier", "payment_date", "total_received", "usual_amount", "spread", score.alias("score"), F.coalesce(F.abs(score) > threshold, F.lit(False)).alias("unusual")
    )
