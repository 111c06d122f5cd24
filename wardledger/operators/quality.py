"""Data-quality views: the rows that make the reports' totals disagree.

Each view names the rows a report silently drops, merges or double counts:
repeated order lines, lines and receipts of unknown patients, registrations
without a person, services without a live price, catalogue names that collide,
late entries and reprinted receipt numbers.

Membership tests against large tables first reduce the fact side to its
distinct keys (a partial aggregate, so the walk-in patient costs one row), test
those keys against the dimension, and only then join the small set of unknown
keys back to the facts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.functions.periods import is_live
from wardledger.operators.joins import checked_broadcast, looked_up
from wardledger.sources.tables import all_columns

ORDER_ENTRY_COLUMNS = all_columns("order_entries")


def distinct_order_entries(order_entries: DataFrame) -> DataFrame:
    """One row per distinct order line over all ten columns (NULL equals NULL)."""
    return order_entries.select(*ORDER_ENTRY_COLUMNS).distinct()


def order_entry_duplicates(order_entries: DataFrame) -> DataFrame:
    """Order line ids stored more than once, with whether all their copies are identical.

    Ids are counted alone first, and whole rows are compared only for the repeated
    ids. Both aggregates collapse copies before their shuffle, so even an id copied
    a billion times costs one row per task.
    """
    lines = order_entries.select(*ORDER_ENTRY_COLUMNS)
    repeated = lines.groupBy("order_entry_id").count().where("count > 1").select("order_entry_id")
    versions = (
        lines.join(checked_broadcast(repeated), "order_entry_id", "left_semi")
        .groupBy(*ORDER_ENTRY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        versions.groupBy("order_entry_id")
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
        .select("order_entry_id", "copies", (F.col("versions") == 1).alias("identical"))
    )


def _unknown_keys(fact_keys: DataFrame, key: str, known: DataFrame) -> DataFrame:
    """Distinct non-NULL ``key`` values of the facts that ``known`` lacks."""
    distinct_keys = fact_keys.select(key).where(F.col(key).isNotNull()).distinct()
    return distinct_keys.join(known.select(key), key, "left_anti")


def orphan_order_lines(order_entries: DataFrame, services: DataFrame, patient: DataFrame) -> DataFrame:
    """Lines whose service is not in the catalogue or whose patient is missing or unregistered.

    The catalogue test is a broadcast lookup. For the patient test, the distinct
    patient ids of the lines are tested against ``patient`` (one row per id, so
    the walk-in patient costs nothing), and the few unknown ids are looked up
    from the lines.
    """
    lines = order_entries.select("order_entry_id", "patient_id", "service_id")
    known_services = checked_broadcast(
        services.select("service_id").distinct().withColumn("_known_service", F.lit(True)), bounded_by=services
    )
    unknown_patients = _unknown_keys(lines, "patient_id", patient).withColumn("_unknown_patient", F.lit(True))
    flagged = looked_up(lines.join(known_services, "service_id", "left"), unknown_patients, "patient_id", "order_entry_id")
    return (
        flagged.select(
            "order_entry_id",
            "patient_id",
            "service_id",
            F.col("_known_service").isNull().alias("unknown_service"),
            (F.col("patient_id").isNull() | F.col("_unknown_patient").isNotNull()).alias("unknown_patient"),
        )
        .where("unknown_service OR unknown_patient")
        .distinct()
    )


def unregistered_receipts(receipts: DataFrame, patient: DataFrame, person: DataFrame) -> DataFrame:
    """Receipts whose patient is NULL or matches no registration, with whether a person row exists."""
    rows = receipts.select("receipt_id", "patient_id", "payment_stamp")
    unknown = _unknown_keys(rows, "patient_id", patient)
    people = person.select(F.col("person_id").alias("patient_id")).distinct().withColumn("_person", F.lit(True))
    unknown = unknown.join(people, "patient_id", "left").select(
        "patient_id", F.col("_person").isNotNull().alias("has_person")
    )
    # has_person is NULL for registered patients, and for receipts without a patient.
    found = looked_up(rows, unknown, "patient_id", "receipt_id").where("patient_id IS NULL OR has_person IS NOT NULL")
    return found.select("receipt_id", "patient_id", "payment_stamp", F.coalesce("has_person", F.lit(False)).alias("has_person"))


def patients_without_person(patient: DataFrame, person: DataFrame) -> DataFrame:
    """Registrations whose ``patient_id`` equals no ``person_id``."""
    people = person.select(F.col("person_id").alias("patient_id"))
    return patient.select("patient_id", "date_created", "voided").join(people, "patient_id", "left_anti")


def services_without_live_price(
    services: DataFrame, service_prices: DataFrame, order_entries: DataFrame
) -> DataFrame:
    """Catalogue services with no live price, and how many live lines they carry."""
    priced = service_prices.where(is_live()).select("service_id")
    unpriced = services.select("service_id", "name").join(priced, "service_id", "left_anti")
    live_lines = (
        order_entries.where(is_live()).groupBy("service_id").agg(F.count(F.lit(1)).alias("live_lines"))
    )
    return (
        unpriced.join(live_lines, "service_id", "left")
        .select("service_id", "name", F.coalesce("live_lines", F.lit(0)).alias("live_lines"))
        .orderBy("service_id")
    )


def normalized_service_name(name) -> F.Column:
    """Name without leading and trailing Unicode white space (no-break space included), lower-cased."""
    stripped = F.regexp_replace(name, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.lower(stripped)


def shared_service_names(services: DataFrame) -> DataFrame:
    """Groups of services whose names coincide after trimming blanks and ignoring case."""
    keyed = services.select("service_id", "name", normalized_service_name(F.col("name")).alias("normalized_name"))
    per_name = keyed.groupBy("normalized_name", "name").agg(
        F.collect_list("service_id").alias("ids"), F.count(F.lit(1)).alias("rows")
    )
    out = per_name.groupBy("normalized_name").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("service_ids"),
        F.array_sort(F.collect_list("name")).alias("names"),
        F.max(F.col("rows") > 1).alias("exact_duplicates"),
    )
    return (
        out.withColumn("service_count", F.size("service_ids").cast("bigint"))
        .where(F.col("service_count") > 1)
        .select("normalized_name", "service_count", "service_ids", "names", "exact_duplicates")
        .orderBy("normalized_name")
    )


def late_order_entries(order_entries: DataFrame, max_delay: timedelta = timedelta(hours=24)) -> DataFrame:
    """Lines entered more than ``max_delay`` after they were ordered, with whole days of delay."""
    limit_us = int(max_delay / timedelta(microseconds=1))
    delay_us = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("created_at"))
    late = order_entries.where(F.col("order_date").isNotNull() & (delay_us > F.lit(limit_us)))
    return late.select(
        "order_entry_id",
        "order_date",
        "created_at",
        F.floor(delay_us / F.lit(86_400_000_000)).alias("delay_days"),
    ).distinct()


def reprinted_receipt_numbers(receipts: DataFrame) -> DataFrame:
    """Receipt numbers printed on more than one receipt."""
    return (
        receipts.where(F.col("receipt_number").isNotNull())
        .groupBy("receipt_number")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.count_distinct("patient_id").alias("patients"),
            F.min("payment_stamp").alias("first_stamp"),
            F.max("payment_stamp").alias("last_stamp"),
        )
        .where(F.col("receipts") > 1)
        .orderBy("receipt_number")
    )


def misspelled_service_names(services: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs of different service names that a few typing errors turn into one another.

    Names are compared in lower case with white space made even. A pair may differ by
    ``max_distance`` single-character edits and by a fifth of the longer name's length.

    Only names that share a rare pair of neighbouring letters are compared. An edit changes at most
    two such pairs, so of any name's ``2 * d + 1`` rarest, in one order for all names, a name within
    ``d`` edits has at least one among its own: no match is missed, and common letters bring nobody together.
    """
    compared = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    names = services.groupBy(compared.alias("name")).agg(F.count(F.lit(1)).alias("services")).withColumn("length", F.length("name"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("length") - 1))
    letters = names.select("name", "services", "length", F.explode(F.transform(starts, lambda k: F.substring(F.col("name"), k, F.lit(2)))).alias("pair"))
    # The second "an" of "banana" is another pair than the first.
    numbered = letters.withColumn("nth", F.row_number().over(Window.partitionBy("name", "pair").orderBy("length")))
    rarity = numbered.groupBy("pair", "nth").agg(F.count(F.lit(1)).alias("names"))
    rarest = F.row_number().over(Window.partitionBy("name").orderBy("names", "pair", "nth"))
    # The longer name of a pair is at most max_distance longer.
    edits = F.least(F.lit(max_distance), F.floor((F.col("length") + max_distance) / 5))
    telling = numbered.join(rarity, ["pair", "nth"]).withColumn("rank", rarest).where(F.col("rank") <= 2 * edits + 1)
    side = lambda end: telling.select("pair", "nth", *(F.col(c).alias(f"{c}_{end}") for c in ("name", "services", "length")))
    longer = F.greatest("length_a", "length_b")
    pairs = side("a").join(side("b"), ["pair", "nth"]).where((F.col("name_a") < F.col("name_b")) & (F.abs(F.col("length_a") - F.col("length_b")) <= max_distance))
    return (
        pairs.drop("pair", "nth")
        .distinct()
        .withColumn("distance", F.levenshtein("name_a", "name_b"))
        .where((F.col("distance") <= max_distance) & (5 * F.col("distance") <= longer))
        .select("name_a", "name_b", "distance", "services_a", "services_b")
    )
