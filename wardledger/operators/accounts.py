"""Patients' accounts: what payments settled, monthly statements, episodes of care, time until paid.

One patient record, the walk-in, can hold a large share of all rows. So nothing here
sorts a patient's rows in one task. Running sums are taken within parts of a patient's
rows (an hour, a range of money, a day) and then over one row for each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.periods import DEFAULT_AS_OF, ReportClock, is_live, ntz_literal
from wardledger.operators.joins import checked_broadcast, spread

MONEY = "decimal(28,2)"


def distinct_lines(order_entries: DataFrame) -> DataFrame:
    """Live order lines, copies of a line taken once."""
    return order_entries.where(is_live()).dropDuplicates(["order_entry_id"])


def _queued(rows: DataFrame, key: str, stamp: str, amount: str) -> DataFrame:
    """Per patient, where each row's money ends when the rows are lined up oldest first: patient_id, ``key``, ``end``.

    Rows without a time come last. They are parted by ranges of their key, the others by hour.
    """
    parts = ["patient_id", "hour", "range"]
    hour = F.date_trunc("hour", stamp)
    parted = rows.select(
        "patient_id", F.col(key), F.col(stamp).alias("at"), F.col(amount).alias("money"),
        hour.alias("hour"), F.when(hour.isNull(), F.shiftright(F.col(key), 16)).otherwise(0).alias("range"),
    )
    before = Window.partitionBy("patient_id").orderBy(F.asc_nulls_last("hour"), "range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parted.groupBy(*parts)
        .agg(F.sum("money").alias("money"))
        .select(*parts, F.coalesce(F.sum("money").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy(*parts).orderBy("at", key).rowsBetween(Window.unboundedPreceding, 0)
    running = parted.withColumn("own", F.sum("money").over(within)).alias("r")
    same = (F.col("r.patient_id") == F.col("o.patient_id")) & F.col("r.hour").eqNullSafe(F.col("o.hour")) & (F.col("r.range") == F.col("o.range"))
    return running.join(offsets.alias("o"), same).select("r.patient_id", key, (F.col("own") + F.col("offset")).cast(MONEY).alias("end"))


def payments_to_oldest_lines(receipts: DataFrame, order_entries: DataFrame) -> DataFrame:
    """What each receipt pays of each line when payments settle the oldest lines first.

    Per patient, lines and receipts are two queues of money, laid side by side from
    0. Between two neighbouring ends of either queue the money belongs to one line and
    one receipt: the next to end in each. One row per such pair, with a NULL receipt
    for what is left of a line and a NULL line for what is left of a receipt. Rows
    without a patient match nothing; voided and free lines and receipts without a
    positive amount are left out, and copies of a line count once.
    """
    lines = distinct_lines(order_entries).where("full_price > 0").select("patient_id", "order_entry_id", "order_date", "full_price")
    paid = receipts.where("amount > 0").select("patient_id", "receipt_id", "payment_stamp", "amount")
    known = F.col("patient_id").isNotNull()
    ends = _queued(lines.where(known), "order_entry_id", "order_date", "full_price").unionByName(
        _queued(paid.where(known), "receipt_id", "payment_stamp", "amount"), allowMissingColumns=True
    )
    # The number of parts and the rows in one both grow with the square root of a patient's money.
    ends = ends.withColumn("part", F.floor(F.sqrt("end") / 100))
    ids = ["order_entry_id", "receipt_id"]

    parts = ends.groupBy("patient_id", "part").agg(F.max("end").alias("last"), *(F.min_by(c, F.when(F.col(c).isNotNull(), F.col("end"))).alias(c) for c in ids))
    downwards = Window.partitionBy("patient_id").orderBy(F.desc("part"))
    beyond = downwards.rowsBetween(Window.unboundedPreceding, -1)
    around = parts.select(
        "patient_id", "part", F.lead("last", 1, 0).over(downwards).alias("below"),
        *(F.last(c, ignorenulls=True).over(beyond).alias(f"later_{c}") for c in ids),
    )
    # Of equal ends, the last one downwards has seen both ids and gets all the money.
    down = Window.partitionBy("patient_id", "part").orderBy(F.desc("end"), F.col("receipt_id").isNull())
    seen = down.rowsBetween(Window.unboundedPreceding, 0)
    shares = ends.select(
        "patient_id", "part", "end", F.lead("end").over(down).alias("previous"), *(F.last(c, ignorenulls=True).over(seen).alias(c) for c in ids)
    ).join(around, ["patient_id", "part"])
    allocated = (F.col("end") - F.coalesce("previous", "below")).cast("decimal(18,2)").alias("allocated")
    matched = shares.select("patient_id", *(F.coalesce(c, f"later_{c}").alias(c) for c in ids), allocated).where("allocated > 0")
    alone = lines.where(~known).select("patient_id", "order_entry_id", F.col("full_price").alias("allocated")).unionByName(
        paid.where(~known).select("patient_id", "receipt_id", F.col("amount").alias("allocated")), allowMissingColumns=True
    )
    return matched.unionByName(alone).select("patient_id", "receipt_id", "order_entry_id", "allocated")


def _money(column: str, when: Column | None = None) -> Column:
    value = F.col(column) if when is None else F.when(when, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def monthly_patient_statements(order_entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per patient and month with an entry: opening balance, amounts billed and received, closing balance.

    Lines bill their price on the day of ordering, receipts bring in their amount when paid. Entries
    without a patient or time are left out, NULL amounts count as 0, and copies of a line count once.
    """
    billed = distinct_lines(order_entries).select("patient_id", F.col("order_date").alias("at"), F.col("full_price").alias("billed"))
    received = receipts.select("patient_id", F.col("payment_stamp").alias("at"), F.col("amount").alias("received"))
    months = (
        billed.unionByName(received, allowMissingColumns=True)
        .where("patient_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("patient_id", F.trunc("at", "month").alias("month"))
        .agg(_money("billed").alias("billed"), _money("received").alias("received"))
    )
    so_far = Window.partitionBy("patient_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("billed") - F.col("received")).over(so_far)
    balanced = months.withColumn("closing_balance", closing.cast(MONEY))
    opening = (F.col("closing_balance") - F.col("billed") + F.col("received")).cast(MONEY)
    return balanced.select("patient_id", "month", opening.alias("opening_balance"), "billed", "received", "closing_balance")


def care_episodes(order_entries: DataFrame, receipts: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's lines and receipts in episodes, parted by more than ``gap_days`` times 24 hours without any.

    Contacts are first added up per patient and day, as no gap of a day or more lies
    within one. Lines are timed by ordering, receipts by payment; rows without a
    patient or time are left out, and copies of a line count once.
    """
    if gap_days < 1:
        raise ValueError("gap_days must be at least 1")
    lines = distinct_lines(order_entries).select("patient_id", F.col("order_date").alias("at"), F.col("full_price").alias("billed"), F.lit(1).alias("line"))
    paid = receipts.select("patient_id", F.col("payment_stamp").alias("at"), F.col("amount").alias("received"), F.lit(1).alias("receipt"))
    days = (
        lines.unionByName(paid, allowMissingColumns=True)
        .where("patient_id IS NOT NULL AND at IS NOT NULL")
        .groupBy("patient_id", F.to_date("at").alias("day"))
        .agg(
            F.min("at").alias("first"), F.max("at").alias("last"), F.count("line").alias("lines"), F.count("receipt").alias("receipts"),
            _money("billed").alias("billed"), _money("received").alias("received"),
        )
    )
    in_order = Window.partitionBy("patient_id").orderBy("day")
    before = F.lag("last").over(in_order)
    starts = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {gap_days} DAYS"))
    numbered = days.withColumn("starts", starts.cast("long")).withColumn("episode_no", F.sum("starts").over(in_order))
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.count("*").alias("contact_days"),
        F.sum("lines").alias("lines"), F.sum("receipts").alias("receipts"), _money("billed").alias("billed"), _money("received").alias("received"),
    )


def days_until_paid(
    order_entries: DataFrame, services: DataFrame, settlements: DataFrame, receipts: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Per department and number of days: lines paid after so many, lines followed so long, and the share still unpaid.

    A line is paid on the first day by whose end its settled money reaches its price.
    Lines that are still open count as followed up to ``as_of``. Money is dated by its
    receipt, or by the line's entry where it has none or the receipt no time.
    """
    now = ntz_literal(ReportClock.of(as_of).as_of)
    catalogue = checked_broadcast(services.select("service_id", "department"))
    rows = order_entries.count() + settlements.count()
    lines = (
        distinct_lines(spread(order_entries, "order_entry_id", rows))
        .where((F.col("full_price") > 0) & (F.col("order_date") <= now))
        .select("order_entry_id", "service_id", "order_date", "created_at", "full_price")
        .join(catalogue, "service_id")
    )
    money = settlements.where("order_entry_id IS NOT NULL AND amount IS NOT NULL").select("order_entry_id", "receipt_id", "amount")
    stamped = receipts.select("receipt_id", "payment_stamp").where("payment_stamp IS NOT NULL")
    receipted = spread(money.where("receipt_id IS NOT NULL"), "receipt_id", rows).join(spread(stamped, "receipt_id", rows), "receipt_id", "left")
    dated = spread(receipted.unionByName(money.where("receipt_id IS NULL"), allowMissingColumns=True), "order_entry_id", rows)
    at = F.coalesce("payment_stamp", "created_at")
    line = ["order_entry_id", "department", "order_date", "full_price"]
    per_day = (
        lines.join(dated, "order_entry_id", "left")
        .groupBy(*line, F.to_date(F.when(at <= now, at)).alias("day"))
        .agg(_money("amount").alias("settled"))
    )
    so_far = Window.partitionBy("order_entry_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.sum(F.when(F.col("day").isNotNull(), F.col("settled"))).over(so_far) >= F.col("full_price")
    paid_on = per_day.withColumn("reached", reached).groupBy(*line).agg(F.min(F.when(F.col("reached"), F.col("day"))).alias("paid_on"))
    days = F.greatest(F.lit(0), F.datediff(F.coalesce("paid_on", F.to_date(now)), F.to_date("order_date")))
    followed = paid_on.groupBy("department", days.alias("days")).agg(F.count("paid_on").alias("paid"), F.count("*").alias("lines"))
    longest_first = Window.partitionBy("department").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shortest_first = Window.partitionBy("department").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    risk = followed.withColumn("at_risk", F.sum("lines").over(longest_first))
    share = F.product(1 - F.col("paid") / F.col("at_risk")).over(shortest_first)
    return risk.withColumn("still_unpaid", share).where("paid > 0").select("department", "days", "at_risk", "paid", "still_unpaid")
