"""Streaming versions of the daily and monthly reports.

Each function takes a streaming DataFrame of arriving rows, starts the query, and
returns it. The results are written to ``target``; when every row has arrived they
equal the batch report over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardledger.functions.display import month_name
from wardledger.functions.periods import is_live
from wardledger.operators.revenue import DEFAULT_CASHIERS
from wardledger.streaming.incremental import complete_aggregate, deduplicate, partial_aggregate


def daily_revenue_stream(
    lines: DataFrame, target: str, checkpoint: str, cashiers: Sequence[str] = DEFAULT_CASHIERS, **kw
) -> StreamingQuery:
    """Per entry date over all time: lines and billed total for the chosen cashiers."""
    aggregated = (
        lines.where(F.col("cashier").isin(list(cashiers)))
        .groupBy(F.to_date("created_at").alias("transaction_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("full_price").cast("decimal(28,2)").alias("total_collected"),
        )
    )
    return complete_aggregate(aggregated, target, checkpoint, **kw)


def daily_registrations_stream(patient: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Per registration date: rows and live rows (``voided = 0``)."""
    aggregated = patient.groupBy(F.to_date("date_created").alias("registration_date")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.count_if(is_live()).alias("live_registrations"),
    )
    return complete_aggregate(aggregated, target, checkpoint, **kw)


def monthly_service_usage_stream(lines: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Live lines per service id and month; names are added on reading, so no line meets the catalogue."""
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month_number")]
    aggregated = lines.where(is_live()).groupBy("service_id", *month).agg(F.count(F.lit(1)).alias("lines"))
    return complete_aggregate(aggregated, target, checkpoint, **kw)


REPEAT_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("receipt_rows", T.LongType()),
        T.StructField("payment_month", T.DateType()),
    ]
)


def _repeat_partial(batch: DataFrame) -> DataFrame:
    """Receipts of one micro-batch per patient and date, filed under the date's month."""
    day = F.to_date("payment_stamp")
    return (
        batch.where(F.col("payment_stamp").isNotNull())
        .groupBy("patient_id", day.alias("payment_date"), F.trunc(day, "month").alias("payment_month"))
        .agg(F.count(F.lit(1)).alias("receipt_rows"))
    )


def _repeat_finalize(partials: DataFrame) -> DataFrame:
    per_patient_day = partials.groupBy("payment_month", "payment_date", "patient_id").agg(
        F.sum("receipt_rows").alias("rows")
    )
    return per_patient_day.groupBy("payment_month", "payment_date").agg(
        F.sum("rows").alias("receipt_rows"),
        F.count_if(F.col("patient_id").isNotNull() & (F.col("rows") > 1)).alias("repeat_payers"),
    )


def daily_repeat_payers_stream(
    receipts: DataFrame, target: str, partials: str, checkpoint: str, **kw
) -> StreamingQuery:
    """Per payment date: receipts and patients paying more than once that date.

    Partials and results are partitioned by month, so a micro-batch rewrites
    only the months it touched and the table has one folder per month.
    """
    return partial_aggregate(
        receipts,
        _repeat_partial,
        _repeat_finalize,
        "payment_month",
        REPEAT_PARTIAL_SCHEMA,
        partials,
        target,
        checkpoint,
        **kw,
    )


def order_dedupe_stream(lines: DataFrame, target: str, checkpoint: str, **kw) -> StreamingQuery:
    """Load arriving order lines so that each ``order_entry_id`` is stored once."""
    return deduplicate(lines, "order_entry_id", target, checkpoint, **kw)


def monthly_usage_result(written: DataFrame, services: DataFrame) -> DataFrame:
    """The stored counts per service name, newest month first, with the month's English name."""
    names = services.select("service_id", F.col("name").alias("service_name"))
    named = written.join(names, "service_id").groupBy("service_name", "year", "month_number").agg(F.sum("lines").alias("services_used_per_month"))
    return named.orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month_number"), "service_name").select(
        "service_name", "year", month_name("year", "month_number").alias("month"), "services_used_per_month"
    )
