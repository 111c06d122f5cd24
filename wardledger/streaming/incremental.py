"""Structured Streaming patterns that keep report tables current as rows arrive.

No stream here uses a watermark: a line or receipt arriving long after others
of later dates is still added to its own date, so nothing is ever dropped as
late. Each pattern is exactly-once across stops and restarts through its
checkpoint, and its final result does not depend on arrival order or batch
sizes.

* ``complete_aggregate``: a streaming aggregation whose result is small (one
  row per day or per service and month). The state store holds one row per
  group; every micro-batch rewrites the result table from it.
* ``partial_aggregate``: for results whose exact computation needs a finer
  grain than the result (repeat payers need per-patient, per-day counts).
  Each micro-batch aggregates itself to that grain and writes the partial under
  its batch id, then recomputes only the result partitions (dates) it touched.
  Replaying a batch rewrites the same partial, so nothing is counted twice,
  and the work per batch follows the dates it touches, not the history.
* ``deduplicate``: ``dropDuplicates`` on the key into an append-only file sink
  whose commit log makes each micro-batch's files visible exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over a Parquet location.

    A folder is watched for new files. A single-file dataset is watched
    through a one-name glob on its folder, which the file source accepts.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    location = f"{head}/{{{name}}}" if name.endswith(".parquet") else path
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def started(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream that works off all that has arrived, or goes on once a minute."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def complete_aggregate(
    aggregated: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Rewrite ``target`` with the whole (small) aggregate after every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return started(aggregated.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def partial_aggregate(
    stream: DataFrame,
    partial: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
    key: str,
    partial_schema: T.StructType,
    partials: str,
    target: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain ``target`` (partitioned by ``key``) from per-batch partial aggregates.

    ``partial`` maps a micro-batch to rows of ``partial_schema`` (which holds
    ``key``); ``finalize`` maps all partial rows of some keys to the result
    rows for those keys.
    """

    stored_schema = T.StructType([*partial_schema.fields, T.StructField("batch_id", T.LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        rows = partial(batch).where(F.col(key).isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key, "batch_id")
            .parquet(partials)
        )
        stored = spark.read.schema(stored_schema).parquet(partials)
        touched = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select(key).distinct().collect()]
        if not touched:
            return
        (
            finalize(stored.where(F.col(key).isin(touched)).drop("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(key)
            .parquet(target)
        )

    return started(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def deduplicate(
    stream: DataFrame, key: str, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each ``key`` to ``target`` once, however often and however far apart it arrives.

    The set of seen keys lives in the state store; on a large stream use the
    RocksDB provider (``spark.sql.streaming.stateStore.providerClass``), which
    keeps state on local disk of each executor and checkpoints it.
    """
    writer = stream.dropDuplicates([key]).writeStream.format("parquet").outputMode("append").option("path", target)
    return started(writer, checkpoint, available_now)
