"""Patient history across dumps: what changed between consecutive dumps, and the merged table.

Both start from the patient tuples of every dump. Within one dump a repeated
``patient_id`` is settled by the tuple with the higher ``statement_no``, then
the later tuple in the statement. Across dumps the order is ``dumped_at``
(ties: dump name in binary order).

The ordering of dumps is computed over the dump catalogue (one row per dump),
never over the rows themselves; the row-level work is a full outer join and an
aggregate keyed by ``patient_id``, both spread over the cluster by hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardledger.operators.joins import checked_broadcast
from wardledger.sources.dumps import PATIENT_COLUMNS, dump_catalogue, dump_rows


def _patient_tuples(statements: DataFrame) -> DataFrame:
    return dump_rows(statements, "patient", PATIENT_COLUMNS).where(F.col("patient_id").isNotNull())


def patient_rows_per_dump(statements: DataFrame) -> DataFrame:
    """One patient row per dump and ``patient_id``: the dump's last tuple for that id."""
    last = _patient_tuples(statements).groupBy("dump_file", "patient_id").agg(
        F.max_by(F.struct("date_created", "voided"), F.struct("statement_no", "tuple_no")).alias("row")
    )
    return last.select("dump_file", "patient_id", "row.date_created", "row.voided")


def dump_sequence(statements: DataFrame) -> DataFrame:
    """Each dump with the dump taken just before it (NULL for the earliest)."""
    order = Window.orderBy("dumped_at", "dump_file")
    return dump_catalogue(statements).select(
        "dump_file", F.lag("dump_file").over(order).alias("previous_dump_file")
    )


def patient_changes(statements: DataFrame) -> DataFrame:
    """Patients added, removed or changed between each dump and the one before it."""
    rows = patient_rows_per_dump(statements)
    pairs = checked_broadcast(dump_sequence(statements).where(F.col("previous_dump_file").isNotNull()))
    later = rows.join(pairs, "dump_file").select(
        "dump_file", "previous_dump_file", "patient_id", F.col("date_created").alias("new_created"),
        F.col("voided").alias("new_voided"), F.lit(True).alias("in_new"),
    )
    earlier = rows.withColumnRenamed("dump_file", "previous_dump_file").join(pairs, "previous_dump_file").select(
        "dump_file", "previous_dump_file", "patient_id", F.col("date_created").alias("old_created"),
        F.col("voided").alias("old_voided"), F.lit(True).alias("in_old"),
    )
    both = later.join(earlier, ["dump_file", "previous_dump_file", "patient_id"], "full")
    differs = ~F.col("new_created").eqNullSafe(F.col("old_created")) | ~F.col("new_voided").eqNullSafe(
        F.col("old_voided")
    )
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(differs, "changed")
    )
    return (
        both.select("dump_file", "previous_dump_file", "patient_id", change.alias("change"))
        .where(F.col("change").isNotNull())
    )


def merge_patient_dumps(statements: DataFrame) -> DataFrame:
    """Upsert the patient tuples of all dumps, oldest first: the latest row per ``patient_id``."""
    dump_times = dump_catalogue(statements).select("dump_file", F.col("dumped_at").alias("dump_time"))
    key = F.struct("dump_time", "dump_file", "statement_no", "tuple_no")
    tuples = _patient_tuples(statements).join(checked_broadcast(dump_times), "dump_file")
    merged = tuples.groupBy("patient_id").agg(
        F.max_by(F.struct("date_created", "voided", F.col("dump_file").alias("source_dump")), key).alias("row")
    )
    return merged.select("patient_id", "row.date_created", "row.voided", "row.source_dump")
