"""Distinct payers over any range of dates, from one stored summary per payment date.

A summary holds the date's number of receipts and a sketch of its payers. Sketches of
several dates unite to the sketch of all their payers, so a patient who pays on many
days still counts once, and no receipt is read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2 ** SKETCH_BITS registers of 4 to 8 bits; the standard error is about 1.3 % with 12.
SKETCH_BITS = 12


def daily_payer_summaries(receipts: DataFrame) -> DataFrame:
    """payment_date, receipt_rows and the payers' sketch; receipts without a time are left out."""
    return (
        receipts.where("payment_stamp IS NOT NULL")
        .groupBy(F.to_date("payment_stamp").alias("payment_date"))
        .agg(F.count("*").alias("receipt_rows"), F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("payers"))
    )


def _united(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.coalesce(F.sum("receipt_rows"), F.lit(0)).alias("receipt_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("payers")), F.lit(0)).alias("approx_payers"),
    )


def payers_between(summaries: DataFrame, first: date | str, last: date | str) -> DataFrame:
    """One row: receipts and approximate distinct payers from ``first`` to ``last``, both included."""
    return _united(summaries.where(F.col("payment_date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date"))))


def rolling_distinct_payers(summaries: DataFrame, days: int = 31) -> DataFrame:
    """Receipts and approximate distinct payers in the ``days`` days up to each payment date."""
    dates = summaries.select("payment_date")
    reached = F.explode(F.sequence("payment_date", F.date_add("payment_date", days - 1)))
    spread = summaries.select(reached.alias("until"), "receipt_rows", "payers").withColumnRenamed("until", "payment_date")
    return _united(spread.join(dates, "payment_date", "left_semi"), "payment_date")
