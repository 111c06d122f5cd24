"""Mixing sources to target weights.

Each source gets a target number of words. Its repetition rate is target over
size; every document is taken ``floor(rate)`` times, and once more where a
uniform number hashed from the document falls below the rate's fraction. The
draw depends on the document and a seed alone, so reruns take the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.tables import WORD
from wardledger.operators.joins import checked_broadcast

SHARE = 1.5
MOST_REPEATS = 2.0
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in code-point order with null last, the weights in turn."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.lit(list(weights)), (rank % len(weights)).cast("int")))


def source_targets(weighted: DataFrame, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Share ``share`` times all words among the sources by weight, in a column ``target``.

    No target exceeds ``most`` times its source's size; what is over is shared
    anew among the others. That ends where every target is the smaller of its
    limit and ``level * weight``, for one common level: with the sources in
    order of limit over weight, it is the first level that its own source's
    limit allows. ``weighted`` has one row per source, and these few rows are
    ordered in one task.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("_limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("_limit", F.col("source_size") * F.lit(most)).withColumn("_level", budget / weight_left)
    allowed = F.col("_level") <= F.col("_limit") / F.col("weight")
    level = F.min_by(F.when(allowed, F.col("_level")), F.when(allowed, F.col("_limit") / F.col("weight")))
    return (
        levels.withColumn("_common", level.over(everything))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_common") * F.col("weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def copies_taken(rate: Column, seed: int, *identity: str) -> Column:
    """How often the mix takes a document of a source with this repetition rate."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + F.when(uniform < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def plan_mix(documents: DataFrame, keep: list[str] | None = None, seed: int = 17) -> DataFrame:
    """Add to each document ``size``, ``source_size``, ``target`` and ``copies``.

    ``keep`` names the document columns to return (all by default). Null texts
    have size 0; null sources form one source, the last; repeated rows with the
    same id draw alike; an empty table gives an empty result.
    """
    keep = documents.columns if keep is None else keep
    sized = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("_row"),
        F.col("doc_id").alias("_id"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(cycled_weights(sources)).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (
        sized.join(checked_broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies_taken(rate, seed, "_id", "source", "size"))
        .select("_row", "size", "source_size", "target", "copies")
    )


def mix_documents(documents: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return plan_mix(documents, seed=seed).where("copies > 0").withColumn("_copy", repeated).select("_row.*")
