"""Shards of near-equal bytes that keep similar documents together.

A k-d tree over document metadata (size, language, source) is split again and
again at the weighted median of its widest dimension, until there are as many
leaves as shards. The weights are bytes, so all leaves hold nearly the same
number of bytes. Equal texts share one point and stay in one shard, unless
their copies alone fill a large part of a shard; such a group is dealt out by
document id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.tables import numbered, written

#: Bytes a document takes in a shard besides its text.
OVERHEAD = 16
#: A point on a dimension: 16 bits of position, then 20 bits that tell equal positions apart.
TIE_BITS = 20
DIMENSIONS = 3
#: A cut that no point reaches.
NEVER = 1 << 62
#: Bins of one histogram pass over a node's range.
BINS = 1024
#: Copies of one text are split over shards where they exceed this part of a shard.
SPLIT_PART = 0.25


@dataclass(frozen=True)
class Level:
    """The splits of one tree level, by the first shard of the node."""

    dimension: list[int]
    cut: list[int]
    step: list[int]


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (a null has none) plus the fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def _position(name: Column) -> Column:
    """A place for a category on its dimension; null comes first."""
    return F.coalesce(F.shiftright(F.crc32(name.cast("binary")), 16) + 1, F.lit(0)).cast("long")


def with_points(documents: DataFrame, copies: DataFrame, shard_bytes: float) -> DataFrame:
    """Add each document's place in the three dimensions.

    ``copies`` has, for each text, the bytes of all its copies and one language
    and source for them.
    """
    pieces = F.greatest(F.lit(1), F.ceil(F.col("_all_bytes") / F.lit(max(1.0, shard_bytes * SPLIT_PART))))
    piece = F.pmod(F.xxhash64("doc_id"), pieces.cast("long"))
    tie = F.pmod(F.xxhash64("_text_key", "_piece"), F.lit(1 << TIE_BITS))
    size = (F.log2(F.col("_size").cast("double")) * 1024).cast("long")
    dimensions = [size, _position(F.col("_lang")), _position(F.col("_source"))]
    return (
        documents.join(copies, "_text_key")
        .withColumn("_piece", piece)
        .withColumn("_tie", tie)
        .withColumn("_places", F.array(*(d * F.lit(1 << TIE_BITS) + F.col("_tie") for d in dimensions)))
        .drop("_piece", "_tie", "_lang", "_source", "_all_bytes")
    )


def descend(points: DataFrame, levels: list[Level]) -> DataFrame:
    """Add ``shard``: the leaf that each point falls into."""
    if not levels:
        return points.withColumn("shard", F.lit(0))
    table = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in vars(level).items())) for level in levels))

    def below(node: Column, level: Column) -> Column:
        beyond = F.get(F.col("_places"), F.get(level["dimension"], node)) >= F.get(level["cut"], node)
        return node + F.when(beyond, F.get(level["step"], node)).otherwise(0)

    return points.withColumn("shard", F.aggregate(table, F.lit(0), below))


def grow_tree(points: DataFrame, shards: int) -> list[Level]:
    """Split the points into ``shards`` leaves of near-equal bytes.

    Each level asks Spark for the range of every node and then for histograms
    of bytes, each pass within the bin that holds the median. The driver sees
    at most ``BINS`` sums per node.
    """
    levels: list[Level] = []
    nodes = {0: shards}
    while any(leaves > 1 for leaves in nodes.values()):
        placed = descend(points, levels)
        ranges = {
            r["shard"]: r
            for r in placed.groupBy("shard")
            .agg(
                *(F.min(F.get("_places", F.lit(d))).alias(f"low{d}") for d in range(DIMENSIONS)),
                *(F.max(F.get("_places", F.lit(d))).alias(f"high{d}") for d in range(DIMENSIONS)),
                F.sum("_size").alias("bytes"),
            )
            .collect()
        }
        dimension, low, width, goal = [0] * shards, [0] * shards, [1] * shards, [0.0] * shards
        cut, open_nodes = [NEVER] * shards, set()
        for node, leaves in nodes.items():
            if leaves > 1 and node in ranges:
                r = ranges[node]
                d = max(range(DIMENSIONS), key=lambda i: r[f"high{i}"] - r[f"low{i}"])
                dimension[node], low[node] = d, r[f"low{d}"]
                width[node] = max(1, math.ceil((r[f"high{d}"] - r[f"low{d}"] + 1) / BINS))
                goal[node] = r["bytes"] * (leaves // 2) / leaves
                open_nodes.add(node)
        while open_nodes:
            at = F.col("shard")
            place = F.get(F.col("_places"), F.get(F.lit(dimension), at))
            bin_ = F.floor((place - F.get(F.lit(low), at)) / F.get(F.lit(width), at))
            sums = (
                placed.where(at.isin(sorted(open_nodes)))
                .select("shard", "_size", place.alias("place"), bin_.alias("bin"))
                .where(F.col("bin").between(0, BINS - 1))
                .groupBy("shard", "bin")
                .agg(F.sum("_size").alias("bytes"), F.min("place").alias("first"), F.max("place").alias("last"))
                .collect()
            )
            for node in sorted(open_nodes):
                below = 0
                for r in sorted((r for r in sums if r["shard"] == node), key=lambda r: r["bin"]):
                    if below + r["bytes"] >= goal[node]:
                        if r["first"] == r["last"]:
                            closer_after = below + r["bytes"] - goal[node] < goal[node] - below
                            cut[node] = r["first"] + (1 if closer_after else 0)
                            open_nodes.discard(node)
                        else:
                            low[node], goal[node] = r["first"], goal[node] - below
                            width[node] = math.ceil((r["last"] - r["first"] + 1) / BINS)
                        break
                    below += r["bytes"]
        levels.append(Level(dimension, cut, [nodes.get(n, 1) // 2 for n in range(shards)]))
        nodes = {
            first: count
            for node, leaves in nodes.items()
            for first, count in ((node, leaves // 2), (node + leaves // 2, leaves - leaves // 2))
            if count
        }
    return levels


def shard_documents(documents: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30, keep: list[str] | None = None) -> DataFrame:
    """Put every document into a shard; add ``size``, ``shard`` and ``slot``.

    ``slot`` counts the documents of a shard from 0 without gaps. Without
    ``shards`` there are as many as make each shard ``target_bytes`` large.
    ``keep`` names the columns to return (all by default); leaving out ``text``
    saves moving it.

    Null texts have size 16; null ids, languages and sources are values of their
    own; repeated rows each get a slot; an empty table gives an empty result.
    """
    keep = keep or documents.columns
    sized = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("_row"),
        "doc_id",
        document_bytes(F.col("text")).alias("_size"),
        F.xxhash64(F.coalesce("text", F.lit("")), F.col("text").isNull()).alias("_text_key"),
        F.col("lang").alias("_own_lang"),
        F.col("source").alias("_own_source"),
    )
    meta = written(sized.drop("_row"), "document-sizes")
    total = meta.agg(F.sum("_size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    copies = meta.groupBy("_text_key").agg(
        F.sum("_size").alias("_all_bytes"), F.min("_own_lang").alias("_lang"), F.min("_own_source").alias("_source")
    )
    copies = written(copies, "copies")
    points = written(with_points(meta.drop("_own_lang", "_own_source"), copies, total / shards), "points")
    levels = grow_tree(points, shards)
    placed = descend(with_points(sized.drop("_own_lang", "_own_source"), copies, total / shards), levels)
    slotted = numbered(placed, "shard", F.struct("doc_id", "_text_key"), ["doc_id", "_text_key"], "slot")
    return slotted.select(
        *(F.col(f"_row.`{c}`").alias(c) for c in keep if c not in ("size", "shard", "slot")),
        F.col("_size").alias("size"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
    )
