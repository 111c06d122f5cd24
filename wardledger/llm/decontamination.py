"""Benchmark passages in a training corpus, found by a positional inverted index.

The benchmark's passages are windows of 10 words. A posting of the index is one
occurrence of a term in the corpus, with its position and the terms around it.
Only the terms needed for look-up are posted: of each window, the one that is
rarest in the whole corpus. Where such a posting, moved back by the term's place
in the window, agrees with all the window's other terms, the phrase occurs; where
the terms are all near it in another order, the match is one of proximity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.tables import written
from wardledger.operators.joins import checked_broadcast

WINDOW = 10
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """A text's words with A-Z in lower case; a null text has none."""
    # Letters beyond ASCII stay as they are, which rules out lower().
    spaced = F.translate(F.coalesce(text, F.lit("")), BETWEEN + UPPER, " " * len(BETWEEN) + LOWER)
    return F.array_remove(F.split(spaced, " "), "")


def terms(text: Column) -> Column:
    """Hashes of a text's words."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (terms) with the ``items`` they come from.

    An item with fewer words than a window, but not none, is one window.
    """
    listed = benchmark.select("item_id", terms(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    return (
        listed.withColumn("start", F.explode(starts))
        .groupBy(F.slice("all", F.col("start"), window).alias("terms"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def index_windows(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``term`` and ``offset``: each window's rarest term in the corpus and its place."""
    vocabulary = windows.select(F.explode("terms").alias("term")).distinct()
    found = documents.select(F.explode_outer(terms(F.col("text"))).alias("term"))
    counts = found.join(checked_broadcast(vocabulary), "term").groupBy("term").count()
    placed = windows.withColumn("window", F.xxhash64("terms")).select("*", F.posexplode("terms").alias("offset", "term"))
    counted = placed.join(counts, "term", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = F.row_number().over(Window.partitionBy("window", "terms").orderBy("count", "offset"))
    # A term that never occurs rules its window out.
    return counted.withColumn("nth", rarest).where("nth = 1 AND count > 0").drop("nth", "count", "window")


def post(documents: DataFrame, wanted: DataFrame, window: int = WINDOW) -> DataFrame:
    """Postings (term, doc_id, position, around) of the wanted terms, positions from 0.

    ``around`` holds the terms up to ``window - 1`` places before and after, with 0 for places before the text.
    """
    before = F.least(F.col("position"), F.lit(window - 1))
    around = F.concat(
        F.array_repeat(F.lit(0).cast("long"), F.lit(window - 1) - before), F.slice("own", F.col("position") - before + 1, before + window)
    )
    # Every term passes the look-up, but only the wanted ones are given their neighbours. The outer
    # form keeps Spark from cutting each text once more, only to see whether it has words.
    own = documents.select("doc_id", terms(F.col("text")).alias("own"))
    every = own.select("doc_id", "own", F.posexplode_outer("own").alias("position", "term"))
    return every.join(checked_broadcast(wanted.select("term").distinct()), "term").select("term", "doc_id", "position", around.alias("around"))


def phrase_matches(postings: DataFrame, indexed: DataFrame, window: int = WINDOW) -> DataFrame:
    """Exact matches (doc_id, start, length, items)."""
    at = F.slice(F.col("around"), F.lit(window) - F.col("offset"), F.size("terms"))
    return (
        postings.join(checked_broadcast(indexed), "term")
        .where(at == F.col("terms"))
        .select("doc_id", (F.col("position") - F.col("offset")).alias("start"), F.size("terms").alias("length"), "items")
    )


def proximity_matches(postings: DataFrame, indexed: DataFrame) -> DataFrame:
    """Places (doc_id, position, items) that have all of a window's terms around them, in any order."""
    return (
        postings.join(checked_broadcast(indexed), "term")
        .where(F.size(F.array_except("terms", "around")) == 0)
        .select("doc_id", "position", "items")
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, any_order: bool = False) -> DataFrame:
    """Documents with benchmark passages: doc_id, ``n_hit`` words inside one, and the ``items``.

    With ``any_order``, documents also count that have all terms of a passage less than
    ``window`` words from its rarest one; ``near_items`` lists these items, exact ones included.
    Null texts have no words, null item ids are not listed; documents with the
    same id, or without one, count as one; either table may be empty.
    """
    indexed = written(index_windows(benchmark_windows(benchmark, window), documents), "benchmark-windows")
    postings = written(post(documents, indexed, window), "postings")
    # Copies that share an id match alike; each match counts once, before any document is looked at whole.
    matches = phrase_matches(postings, indexed, window).distinct()
    # Words are counted where they extend what the matches before them cover.
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max(end).over(before), F.lit(0))
    hits = matches.withColumn("new", F.greatest(F.lit(0), end - F.greatest("start", covered))).select("doc_id", "new", "items")
    listed = lambda name: F.array_distinct(F.flatten(F.collect_set(name))).alias(name)
    found = [F.sum("new").alias("n_hit"), listed("items")]
    if any_order:
        near = proximity_matches(postings, indexed).select("doc_id", F.lit(0).alias("new"), F.col("items").alias("near_items"))
        hits, found = hits.unionByName(near, allowMissingColumns=True), [*found, listed("near_items")]
    return hits.groupBy("doc_id").agg(*found)


def decontaminate(documents: DataFrame, benchmark: DataFrame, most_hit: float = 0.0) -> DataFrame:
    """The documents of which no more than a share ``most_hit`` of words lies in benchmark passages.

    What is found depends on the text alone: rows without an id, rows that share one and repeated
    rows are each judged by their own text. Null texts stay. The documents may have columns of any name.
    """
    keyed = documents.select(F.struct("*").alias("document"), "text", F.xxhash64("text").alias("key"))
    found = find_contamination(keyed.select(F.col("key").alias("doc_id"), "text"), benchmark)
    kept = keyed.join(found.select(F.col("doc_id").alias("key"), "n_hit"), "key", "left")
    share = F.col("n_hit") / F.size(words(F.col("text")))
    return kept.where(F.col("n_hit").isNull() | (share <= most_hit)).select("document.*")
