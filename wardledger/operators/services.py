"""Reports over billed lines per service: balances, popularity, monthly usage, revenue.

All of these aggregate the order lines *before* joining the catalogues. The
line table is the largest by far and one service (the outpatient
consultation) carries about a tenth of it, so grouping by ``service_id`` first
lets the partial (map-side) aggregate collapse the hot key before any shuffle,
and every later join touches a few hundred rows.

Price fan-out is kept exactly: a line matched to *n* live price rows counts
*n* times. Summed over line and price pairs, ``sum(quantity)`` becomes
``n * sum(quantity)`` and ``sum(quantity * price)`` becomes
``sum(quantity) * sum(price)``, with the same NULL behaviour (a sum is NULL
only when every term is NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.ages import REVENUE_BANDS, BandScheme, age_years
from wardledger.functions.display import month_name
from wardledger.functions.periods import DEFAULT_AS_OF, is_live
from wardledger.operators.joins import DEFAULT_BROADCAST_ROWS, checked_broadcast

PAID = "decimal(28,2)"
WIDE = "decimal(38,2)"


def owing() -> Column:
    """A line still owes when less was paid than billed; NULL on either side does not owe."""
    return F.col("amount_paid") < F.col("full_price")


def live_prices(service_prices: DataFrame, price_type: str | None = None) -> DataFrame:
    prices = service_prices.where(is_live())
    if price_type is not None:
        prices = prices.where(F.col("price_type") == F.lit(price_type))
    return prices.select("service_id", "price", "price_type")


def _catalogue(services: DataFrame) -> DataFrame:
    return checked_broadcast(services.select("service_id", F.col("name").alias("service_name")))


def _line_totals_by_service(order_entries: DataFrame) -> DataFrame:
    return (
        order_entries.where(is_live())
        .groupBy("service_id")
        .agg(
            F.sum("quantity").alias("q"),
            F.sum("amount_paid").alias("paid"),
            F.count_distinct(F.when(owing(), F.col("patient_id"))).alias("owing_patients"),
        )
    )


def _balances(totals: DataFrame, services: DataFrame, prices: DataFrame) -> DataFrame:
    """Balances from per-service line totals (``service_id, q, paid, owing_patients``)."""
    per_service_prices = checked_broadcast(
        prices.groupBy("service_id").agg(F.count(F.lit(1)).alias("n_prices"), F.sum("price").alias("price_sum")),
        bounded_by=prices,
    )
    joined = totals.join(_catalogue(services), "service_id").join(per_service_prices, "service_id")
    out = joined.groupBy("service_id", "service_name").agg(
        F.sum(F.col("q") * F.col("n_prices")).alias("total_quantity"),
        F.sum(F.col("paid") * F.col("n_prices")).cast(PAID).alias("total_amount_paid"),
        F.sum(F.col("q") * F.col("price_sum")).cast(WIDE).alias("expected_total_amount_paid"),
        F.max("owing_patients").alias("patients_with_balance"),
    )
    return out.select(
        "service_id",
        "service_name",
        "total_quantity",
        "total_amount_paid",
        "expected_total_amount_paid",
        "patients_with_balance",
        (F.col("expected_total_amount_paid") - F.col("total_amount_paid")).cast(WIDE).alias("total_amount_overdue"),
    ).orderBy("service_id")


def service_balances(order_entries: DataFrame, services: DataFrame, service_prices: DataFrame) -> DataFrame:
    """Per billed service over all time: quantity, paid, expected, patients owing, overdue.

    Live lines are matched to the service and to *every* live price of it, so a
    service without a live price is absent and *n* live prices multiply
    quantity and paid by *n*. Expected is ``sum(quantity * price)``; overdue is
    expected minus paid and may be negative.
    """
    return _balances(_line_totals_by_service(order_entries), services, live_prices(service_prices))


def service_balances_by_price_type(
    order_entries: DataFrame, services: DataFrame, service_prices: DataFrame, price_type: str = "General"
) -> DataFrame:
    """``service_balances`` priced only by live prices of one price type (compared exactly)."""
    return _balances(_line_totals_by_service(order_entries), services, live_prices(service_prices, price_type))


def popular_services(order_entries: DataFrame, services: DataFrame, service_prices: DataFrame) -> DataFrame:
    """All-time quantity and amount paid per service name and live price, busiest first.

    Services sharing a name merge; each live price row of a service repeats that
    service's totals.
    """
    return _popular(_line_totals_by_service(order_entries), services, service_prices)


def _popular(totals: DataFrame, services: DataFrame, service_prices: DataFrame) -> DataFrame:
    totals = totals.select("service_id", "q", "paid")
    prices = checked_broadcast(live_prices(service_prices))
    joined = totals.join(_catalogue(services), "service_id").join(prices, "service_id")
    out = joined.groupBy("service_name", F.col("price").alias("service_price"), "price_type").agg(
        F.sum("q").alias("total_quantity"),
        F.sum("paid").cast(PAID).alias("total_amount_paid"),
    )
    return out.select(
        "service_name", "total_quantity", "total_amount_paid", "service_price", "price_type"
    ).orderBy(F.desc_nulls_last("total_quantity"), "service_name", "service_price", "price_type")


def _monthly_line_counts(order_entries: DataFrame) -> DataFrame:
    """Live lines per service and (year, month) of ordering, before naming the service."""
    return (
        order_entries.where(is_live())
        .groupBy(
            "service_id",
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month_number"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("q"),
            F.sum("full_price").alias("billed"),
            F.sum("amount_paid").alias("paid"),
        )
    )


def _order_by_month(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("year"), F.desc_nulls_last("month_number"), "service_name")


def monthly_service_usage(order_entries: DataFrame, services: DataFrame) -> DataFrame:
    """Live order lines per service name and calendar month, newest month first.

    Counts lines, not quantity. Lines without an order date form the NULL month.
    """
    return _monthly_usage(_monthly_line_counts(order_entries), services)


def _monthly_usage(counts: DataFrame, services: DataFrame) -> DataFrame:
    named = counts.join(_catalogue(services), "service_id")
    out = named.groupBy("service_name", "year", "month_number").agg(
        F.sum("lines").alias("services_used_per_month")
    )
    return _order_by_month(out).select(
        "service_name",
        "year",
        month_name("year", "month_number").alias("month"),
        "services_used_per_month",
    )


def name_fold_key(name: Column) -> list[Column]:
    """Grouping keys under which names differing only in case or accents coincide.

    Root-collation comparison (``UNICODE_CI_AI``) ignores case and accents but
    also equates a no-break space with a space; the second key, the name with
    every letter and combining mark removed, keeps blanks and punctuation
    (hyphen versus en dash) distinct.
    """
    return [
        F.collate(name, "UNICODE_CI_AI").alias("_fold"),
        F.regexp_replace(name, r"[\p{L}\p{M}]", "").alias("_skeleton"),
    ]


def monthly_service_usage_folded(order_entries: DataFrame, services: DataFrame) -> DataFrame:
    """As ``monthly_service_usage``, with names compared regardless of case and accents.

    Each group is labelled by its smallest member name in binary order.
    """
    named = _monthly_line_counts(order_entries).join(_catalogue(services), "service_id")
    out = named.groupBy(*name_fold_key(F.col("service_name")), "year", "month_number").agg(
        F.min("service_name").alias("service_name"),
        F.sum("lines").alias("services_used_per_month"),
    )
    return _order_by_month(out).select(
        "service_name",
        "year",
        month_name("year", "month_number").alias("month"),
        "services_used_per_month",
    )


def monthly_revenue_by_service(order_entries: DataFrame, services: DataFrame) -> DataFrame:
    """Per service name and month of ordering: lines, quantity, billed and paid on live lines."""
    named = _monthly_line_counts(order_entries).join(_catalogue(services), "service_id")
    out = named.groupBy("service_name", "year", "month_number").agg(
        F.sum("lines").alias("lines"),
        F.sum("q").alias("total_quantity"),
        F.sum("billed").cast(PAID).alias("total_billed"),
        F.sum("paid").cast(PAID).alias("total_amount_paid"),
    )
    return _order_by_month(out).select(
        "service_name", "year", "month_number", "lines", "total_quantity", "total_billed", "total_amount_paid"
    )


def weekly_service_usage(order_entries: DataFrame, services: DataFrame) -> DataFrame:
    """Live order lines per service name and Monday-based week of ordering, newest week first.

    Counts lines, not quantity. Lines without an order date form the NULL week.
    """
    day = F.to_date("order_date")
    per_service = (
        order_entries.where(is_live())
        .groupBy("service_id", F.date_sub(day, F.weekday(day)).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_service.join(_catalogue(services), "service_id")
        .groupBy("service_name", "week_start")
        .agg(F.sum("lines").alias("services_used_per_week"))
        .orderBy(F.desc_nulls_last("week_start"), "service_name")
    )


def price_periods(price_changes: DataFrame, price_type: str = "General") -> DataFrame:
    """``service_id, price, valid_from, valid_until``: each price until the service's next one.

    Of prices that begin together the one with the greatest id holds. The last
    price has no end. Periods of withdrawn (NULL) prices are kept.
    """
    dated = (
        price_changes.where(F.col("price_type") == F.lit(price_type))
        .groupBy("service_id", "valid_from")
        .agg(F.max_by("price", "price_change_id").alias("price"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("service_id").orderBy("valid_from"))
    return dated.withColumn("valid_until", following)


def _at_order_time(lines: DataFrame, periods: DataFrame, most_broadcast: int) -> DataFrame:
    """Lines with the ``price`` in force when they were ordered, NULL if there was none.

    A short price list is broadcast, and lines find their price where they were read. Beyond
    that, lines are first added up per service and order time, and prices are repeated for every
    month they hold in: a line meets the prices of its own month only, and a service that is
    billed all the time is spread over the months.
    """
    in_force = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("order_date") < F.col("valid_until")))
    periods = periods.withColumnRenamed("service_id", "priced_id")
    same = F.col("service_id") == F.col("priced_id")
    if periods.limit(most_broadcast + 1).count() <= most_broadcast:
        return lines.join(F.broadcast(periods), same & in_force, "left")
    summed = lines.groupBy("service_id", "order_date").agg(*(F.sum(c).alias(c) for c in ("lines", "quantity", "amount_paid")))
    last = F.lit(lines.agg(F.max("order_date")).first()[0]).cast("timestamp_ntz")
    held = F.sequence(F.trunc("valid_from", "month"), F.trunc(F.least("valid_until", last), "month"), F.expr("INTERVAL 1 MONTH"))
    monthly = periods.where(F.col("valid_from") <= last).withColumn("priced_month", F.explode(held))
    return summed.join(monthly, same & (F.trunc("order_date", "month") == F.col("priced_month")) & in_force, "left")


def revenue_at_order_time_prices(
    order_entries: DataFrame,
    services: DataFrame,
    price_changes: DataFrame,
    price_type: str = "General",
    most_broadcast: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per service and month of ordering: expected at the prices in force when ordered, paid and overdue.

    Lines ordered when no price was in force count as unpriced and add to no amount.
    Price lists of up to ``most_broadcast`` periods are broadcast.
    """
    lines = order_entries.where(is_live()).select("service_id", "order_date", "quantity", "amount_paid", F.lit(1).cast("bigint").alias("lines"))
    priced = F.col("price").isNotNull()
    totals = (
        _at_order_time(lines, price_periods(price_changes, price_type), most_broadcast)
        .groupBy("service_id", F.year("order_date").alias("year"), F.month("order_date").alias("month_number"))
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum(F.when(~priced, F.col("lines"))), F.lit(0)).alias("unpriced_lines"),
            F.sum(F.col("quantity") * F.col("price")).cast(WIDE).alias("expected_amount"),
            F.sum(F.when(priced, F.col("amount_paid"))).cast(PAID).alias("total_amount_paid"),
        )
    )
    return (
        totals.join(_catalogue(services), "service_id")
        .select(
            "service_id",
            "service_name",
            "year",
            "month_number",
            "lines",
            "unpriced_lines",
            "expected_amount",
            "total_amount_paid",
            (F.col("expected_amount") - F.col("total_amount_paid")).cast(WIDE).alias("total_amount_overdue"),
        )
        .orderBy("service_id", "year", "month_number")
    )


def services_billed_together(order_entries: DataFrame, services: DataFrame) -> DataFrame:
    """Pairs of services billed to one patient on one day, with the patient-days of both and of each.

    A patient-day's services form a set no larger than the catalogue. Equal sets
    are counted before their pairs are formed, so the pairs grow with the number
    of different sets, not with the lines.
    """
    known = order_entries.where(is_live() & F.col("patient_id").isNotNull() & F.col("order_date").isNotNull()).join(
        _catalogue(services), "service_id", "left_semi"
    )
    sets = (
        known.groupBy("patient_id", F.to_date("order_date").alias("day"))
        .agg(F.sort_array(F.collect_set("service_id")).alias("billed"))
        .groupBy("billed")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    # Each service is also paired with itself, which gives its own patient-days.
    first = sets.select("billed", "days", F.posexplode("billed").alias("at", "service_a"))
    rest = F.slice("billed", F.col("at") + 1, F.size("billed"))
    pairs = (
        first.select("days", "service_a", F.explode(rest).alias("service_b"))
        .groupBy("service_a", "service_b")
        .agg(F.sum("days").alias("patient_days"))
    )
    own = F.max(F.when(F.col("service_a") == F.col("service_b"), F.col("patient_days")))
    return (
        pairs.withColumn("patient_days_a", own.over(Window.partitionBy("service_a")))
        .withColumn("patient_days_b", own.over(Window.partitionBy("service_b")))
        .where("service_a < service_b")
        .orderBy("service_a", "service_b")
    )


def registered_bands(
    patient: DataFrame, person: DataFrame, as_of=DEFAULT_AS_OF, scheme: BandScheme = REVENUE_BANDS
) -> DataFrame:
    """``patient_id`` and age band for every registration that has a person row."""
    people = person.select(
        F.col("person_id").alias("patient_id"),
        scheme.column(age_years("birthdate", as_of)).alias("age_group"),
    )
    return patient.select("patient_id").join(people, "patient_id")


def revenue_by_age_service(
    order_entries: DataFrame,
    services: DataFrame,
    patient: DataFrame,
    person: DataFrame,
    as_of=DEFAULT_AS_OF,
    scheme: BandScheme = REVENUE_BANDS,
) -> DataFrame:
    """All-time amount paid by patient age band (at ``as_of``) and service name.

    Lines are first summed per patient and service, which collapses the walk-in
    patient's lines before the patient join shuffles on ``patient_id``.
    """
    bands = registered_bands(patient, person, as_of, scheme)
    return _revenue_by_age(_paid_by_patient_service(order_entries), services, bands)


def _paid_by_patient_service(order_entries: DataFrame) -> DataFrame:
    return order_entries.where(is_live()).groupBy("patient_id", "service_id").agg(F.sum("amount_paid").alias("paid"))


def _revenue_by_age(per_patient_service: DataFrame, services: DataFrame, bands: DataFrame) -> DataFrame:
    """Revenue per band and name from paid sums per patient and service and
    ``bands`` (``patient_id, age_group``, one row per registration with a person)."""
    banded = per_patient_service.join(bands, "patient_id")
    per_band_service = banded.groupBy("age_group", "service_id").agg(F.sum("paid").alias("paid"))
    out = per_band_service.join(_catalogue(services), "service_id").groupBy("age_group", "service_name").agg(
        F.sum("paid").cast(PAID).alias("total_amount_paid")
    )
    return out.select("age_group", "service_name", "total_amount_paid").orderBy(
        F.desc_nulls_last("total_amount_paid"), "age_group", "service_name"
    )


def approx_patients_with_balance(order_entries: DataFrame, services: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per service: exact count of owing lines and a HyperLogLog++ estimate of owing patients.

    The sketch merges map-side, so the aggregate never holds a service's
    patients in one place; ``rsd=0.01`` keeps estimates well inside 5 %.
    """
    per_service = (
        order_entries.where(is_live())
        .groupBy("service_id")
        .agg(
            F.count_if(owing()).alias("lines_owing"),
            F.approx_count_distinct(F.when(owing(), F.col("patient_id")), rsd).alias("approx_patients"),
        )
    )
    return (
        per_service.join(_catalogue(services), "service_id")
        .select("service_id", "service_name", "lines_owing", "approx_patients")
        .orderBy("service_id")
    )


def service_months(order_entries: DataFrame) -> DataFrame:
    """Live lines, quantity, billed and paid per service and month of ordering.

    A few rows per service. The report export writes them once for its popularity
    and monthly usage sections.
    """
    return _monthly_line_counts(order_entries)


def popular_services_from_months(months: DataFrame, services: DataFrame, service_prices: DataFrame) -> DataFrame:
    """``popular_services`` computed from ``service_months``."""
    totals = months.groupBy("service_id").agg(F.sum("q").alias("q"), F.sum("paid").alias("paid"))
    return _popular(totals, services, service_prices)


def monthly_service_usage_from_months(months: DataFrame, services: DataFrame) -> DataFrame:
    """``monthly_service_usage`` computed from ``service_months``."""
    return _monthly_usage(months, services)


def revenue_by_age_service_from_people(
    order_entries: DataFrame,
    services: DataFrame,
    people: DataFrame,
    as_of=DEFAULT_AS_OF,
    scheme: BandScheme = REVENUE_BANDS,
) -> DataFrame:
    """``revenue_by_age_service`` from the lines and ``patients.registered_people``."""
    bands = people.select("patient_id", scheme.column(age_years("birthdate", as_of)).alias("age_group"))
    return _revenue_by_age(_paid_by_patient_service(order_entries), services, bands)


def revenue_cube(
    order_entries: DataFrame, services: DataFrame, patient: DataFrame, person: DataFrame, as_of=DEFAULT_AS_OF, scheme: BandScheme = REVENUE_BANDS
) -> DataFrame:
    """Lines, patients and amount paid by every selection of department, age band and month, down to the grand total.

    A dimension that a row leaves out is NULL and flagged (``all_departments``, ``all_ages``,
    ``all_months``), as department and month can be NULL themselves. Lines are first added up per
    patient, service and month, so subtotals expand these sums and never the lines.
    """
    month = F.trunc("order_date", "month").alias("month")
    per_patient = (
        order_entries.where(is_live())
        .groupBy("patient_id", "service_id", month)
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount_paid").alias("paid"))
    )
    departments = checked_broadcast(services.select("service_id", "department"))
    known = per_patient.join(departments, "service_id").join(registered_bands(patient, person, as_of, scheme), "patient_id")
    flags = {"department": "all_departments", "age_group": "all_ages", "month": "all_months"}
    return known.cube(*flags).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in flags.items()),
        F.sum("lines").alias("lines"),
        F.count_distinct("patient_id").alias("patients"),
        F.sum("paid").cast(PAID).alias("total_amount_paid"),
    )
