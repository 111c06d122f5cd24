"""Connected components of a graph given as links between 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.tables import written


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Add ``least``: the smallest of a node and its neighbours."""
    least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return pairs.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable id, for every linked node.

    ``links`` has columns a and b. Each round ties every node's larger neighbours,
    and then the node itself with its smaller ones, to the smallest of them, until
    all nodes hang on their component's smallest. A round's links are written to the
    shared folder, so the plan stays short. Nodes without a link are left out.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # A node without smaller neighbours is their smallest, and no link of its own is lost.
        large = large.where("a <> b").distinct()
        small = _with_smallest(large)
        ties = small.select("a", F.col("least").alias("b")).union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = written(ties.where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
