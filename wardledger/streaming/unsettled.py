"""Order lines that are not fully settled yet, kept current as lines and settlements arrive.

Both tables flow into one stream that is added up per line id, so a settlement counts
however long before or after its line it arrives. The state store holds one row per
id. Each micro-batch writes the lines it changed under its own number; writing it again
after a stop replaces the same rows. At the end of a run these changes are folded into a
new version of the list, which leaves out lines that have been settled since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardledger.operators.joins import spread
from wardledger.sources.versions import publish, series_of, stored_rows
from wardledger.streaming.incremental import started

_LINE = ["patient_id", "service_id", "order_date", "full_price", "voided"]
_ROWS = (
    "order_entry_id long, patient_id long, service_id long, order_date timestamp_ntz, full_price decimal(18,2), voided int, "
    "settled decimal(28,2)"
)


def settled_lines(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Every known line with the money ``settled`` on it; works on tables and on streams.

    Copies of a line count once; settlements without a line, or of an unknown one, have no effect.
    """
    billed = lines.select("order_entry_id", F.struct(*_LINE).alias("line"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    money = settlements.where("order_entry_id IS NOT NULL").select("order_entry_id", "amount")
    rows = billed.unionByName(money, allowMissingColumns=True)
    settled = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")
    per_line = rows.groupBy("order_entry_id").agg(F.first("line", ignorenulls=True).alias("line"), settled.alias("settled"))
    return per_line.where("line IS NOT NULL").select("order_entry_id", "line.*", "settled")


def unsettled(lines: DataFrame) -> DataFrame:
    """The live lines whose settled money is below their price, with the ``open_amount``."""
    opened = lines.where((F.col("voided") == 0) & (F.col("settled") < F.col("full_price")))
    return opened.withColumn("open_amount", (F.col("full_price") - F.col("settled")).cast("decimal(29,2)")).drop("voided")


def settlement_stream(lines: DataFrame, settlements: DataFrame, changes: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write the lines that each micro-batch changed to ``changes``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = settled_lines(lines, settlements).writeStream.outputMode("update").foreachBatch(write)
    return started(writer, checkpoint, available_now)


def fold_changes(spark: SparkSession, changes: str, root: str) -> DataFrame:
    """Bring the list under ``root`` up to the last written change, and return it.

    A change replaces what is listed of its line. Only changes since the last fold are read.
    """
    versions = series_of(spark, root)
    since = int(versions[-1].label) if versions else -1
    new = stored_rows(spark, changes, f"{_ROWS}, batch_id long").where(F.col("batch_id") > since)
    last = new.agg(F.max("batch_id")).first()[0]
    known = stored_rows(spark, f"{versions[-1].folder}/lines" if versions else f"{root}/none", _ROWS)
    if last is not None:
        columns = [c for c in new.columns if c not in ("order_entry_id", "batch_id")]
        rows = new.unionByName(known.withColumn("batch_id", F.lit(-1).cast("long")))
        latest = (
            spread(rows, "order_entry_id", rows.count())
            .groupBy("order_entry_id")
            .agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
            .select("order_entry_id", "row.*")
        )
        listed = latest.where((F.col("voided") == 0) & (F.col("settled") < F.col("full_price")))
        version = publish(spark, root, lambda folder: listed.write.parquet(f"{folder}/lines"), str(last), onto=versions[-1:])
        known = spark.read.parquet(f"{version.folder}/lines")
    return unsettled(known)
