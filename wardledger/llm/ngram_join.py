"""Groups of near-duplicate documents by an exact Jaccard join of word n-grams.

Two documents are linked if their sets of 5-word shingles have a Jaccard
similarity of at least 0.8. The work goes in three steps:

1. Copies with equal sets are joined. Every set posts the runs of three n-grams
   among its first 90 in hash order. A linked pair shares a run unless n-grams of
   only one set break up all of them: a chance of about 1e-14. Sets that merely have
   a passage in common seldom share one, as their other n-grams fall in between. So
   a common passage doesn't bring all of its documents to one place.
2. Sets that meet in a run and look alike by a small sketch form clusters. The
   sketch only keeps sets apart that are far from similar.
3. Each cluster's sets are stored in a trie, its most common n-grams first, so that
   what the sets share is a common path. A set is joined by walking the trie with
   the overlap so far, leaving out branches whose remaining length can't reach the
   similarity any more.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.components import components
from wardledger.llm.tables import written
from wardledger.llm.words import blocks, mixed, runs, text_bytes, word_hashes

SHINGLE = 5
#: Linked: 100 * intersection >= 80 * union, that is 9 * intersection >= 4 * (sum of sizes).
FIRST = 90
RUN = 3
BINS = 128
#: A set this much like a leader follows it and needs no comparisons of its own; sets this much
#: like a leader share its cluster. Followers are within a distance of 0.15 of their leader and
#: linked sets within 0.2 of each other, so by the triangle inequality linked sets meet.
FOLLOWS, MEETS = 0.95, 0.4
#: Larger clusters are joined in blocks of this many sets.
BLOCK_SETS = 5_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of shingle hashes, in order; A-Z count as lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    for start, end in blocks(texts):
        raw, offsets = text_bytes(texts.slice(start, end - start))
        hashes, _, words = word_hashes(raw, offsets, lower=True)
        grams = runs(hashes, SHINGLE)
        for first, last in zip(words[:-1].tolist(), words[1:].tolist(), strict=True):
            if last - first >= SHINGLE:
                yield np.unique(grams[first : last - SHINGLE + 1])
            else:
                yield runs(hashes[first:last], last - first) if last > first else np.zeros(0, np.uint64)


def _sketch(grams: np.ndarray) -> bytes:
    """One byte for each bin: of the smallest hash in it, or 0 for an empty bin."""
    again = mixed(grams)
    order = np.argsort(again)
    bins, first = np.unique(again[order] % np.uint64(BINS), return_index=True)
    sketch = np.zeros(BINS, np.uint8)
    sketch[bins.astype(int)] = (again[order][first] >> np.uint64(8)) % np.uint64(255) + np.uint64(1)
    return sketch.tobytes()


def _posted(grams: np.ndarray) -> np.ndarray:
    """Hashes of the runs under which a set can be found.

    A set that is posted whole is closed to a ring, so that one n-gram more or less
    leaves a run even in the smallest sets. Sets of up to three link with equal ones only.
    """
    if len(grams) <= RUN:
        return grams[:0]
    return runs(grams[:FIRST] if len(grams) > FIRST else np.append(grams, grams[: RUN - 1]), RUN)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, posted, sketches = [], [], [], []
        for grams in shingle_sets(batch.column("text")):
            sizes.append(len(grams))
            sets.append(int(mixed(mixed(grams ^ np.uint64(len(grams))).sum(keepdims=True)).view(np.int64)[0]) if len(grams) else None)
            posted.append(_posted(grams).view(np.int64))
            sketches.append(_sketch(grams))
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(posted, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set", "posted", "sketch"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets that share a run, from rows in order of runs. The same sets meeting in many runs are one ``meeting``."""
    rows = np.zeros((2, 0), np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            rows = np.concatenate([rows, [batch.column(k).to_numpy() for k in range(2)]], axis=1)
        begins = np.flatnonzero(np.append(True, rows[0, 1:] != rows[0, :-1])[: rows.shape[1]])
        # The last run may go on in the next batch.
        done = rows.shape[1] if batch is None or not len(begins) else begins[-1]
        ready, rows, begins = rows[1, :done], rows[:, done:], begins[begins < done]
        if len(begins):
            sizes = np.diff(begins, append=done)
            meeting = np.repeat(np.add.reduceat(mixed(ready.view(np.uint64)), begins).view(np.int64), sizes)
            shared = np.repeat(sizes > 1, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(meeting[shared]), pa.array(ready[shared])], ["meeting", "set"])


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[Iterator[dict]]:
    """Rows in order of ``key`` as one iterator for each of its values."""
    rows = (r for batch in batches for r in ({n: c[i] for n, c in zip(batch.schema.names, batch.columns, strict=True)} for i in range(batch.num_rows)))
    row = next(rows, None)

    def group(value: pa.Scalar) -> Iterator[dict]:
        nonlocal row
        while row is not None and row[key] == value:
            yield row
            row = next(rows, None)

    while row is not None:
        current = group(row[key])
        yield current
        for _ in current:
            pass


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sets that meet and look alike; only leaders are kept in memory."""
    for rows in _groups(batches, "meeting"):
        leaders, ids, found = np.zeros((8, BINS), np.uint8), [], []
        cluster = np.zeros(8, np.int64)
        for row in rows:
            sketch, own = np.frombuffer(row["sketch"].as_py(), np.uint8), row["set"].as_py()
            stored = leaders[: len(ids)]
            filled = np.maximum(((stored | sketch) > 0).sum(axis=1), 1)
            alike = ((stored == sketch) & (sketch > 0)).sum(axis=1) / filled
            near = np.flatnonzero(alike >= MEETS)
            # One link to each cluster that the set is near to; these clusters become one.
            met, one = np.unique(cluster[near], return_index=True)
            found += [(own, ids[k]) for k in near[one]]
            cluster[: len(ids)][np.isin(cluster[: len(ids)], met)] = met[0] if len(met) else 0
            if not len(near) or alike.max() < FOLLOWS:
                if len(ids) == len(leaders):
                    leaders, cluster = np.concatenate([leaders, np.zeros_like(leaders)]), np.concatenate([cluster, cluster])
                leaders[len(ids)] = sketch
                cluster[len(ids)] = met[0] if len(met) else len(ids)
                ids.append(own)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])


class Node:
    """A trie node: a run of n-grams that all sets below share, and bounds on those sets."""

    __slots__ = ("children", "deepest", "ends", "run", "smallest")

    def __init__(self, run: np.ndarray):
        self.run, self.children, self.ends = run, {}, []
        self.smallest, self.deepest = 1 << 60, 0


class Trie:
    """Sets of n-gram ranks in ascending order, sharing their beginnings."""

    def __init__(self) -> None:
        self.root = Node(np.zeros(0, np.int64))

    def add(self, ranks: np.ndarray, size: int, member: int) -> None:
        """Store a set; ``size`` also counts n-grams that no other set has."""
        node, at = self.root, 0
        while True:
            node.smallest, node.deepest = min(node.smallest, size), max(node.deepest, len(ranks) - at)
            if at == len(ranks):
                node.ends.append((member, size))
                return
            child = node.children.get(ranks[at])
            if child is None:
                child = node.children[ranks[at]] = Node(ranks[at:])
            length = min(len(child.run), len(ranks) - at)
            apart = np.flatnonzero(child.run[:length] != ranks[at : at + length])
            shared = int(apart[0]) if len(apart) else length
            if shared < len(child.run):
                upper = Node(child.run[:shared])
                upper.smallest, upper.deepest = child.smallest, child.deepest + len(child.run) - shared
                child.run = child.run[shared:]
                upper.children[child.run[0]] = child
                node.children[ranks[at]] = child = upper
            node, at = child, at + shared

    def linked(self, ranks: np.ndarray, size: int, has: np.ndarray) -> Iterator[int]:
        """Members linked with a set; ``has`` tells for every rank whether the set has it."""
        stack = [(self.root, 0, len(ranks))]
        while stack:
            node, overlap, left = stack.pop()
            if 9 * (overlap + min(left, node.deepest)) < 4 * (size + node.smallest):
                continue
            yield from (member for member, other in node.ends if 9 * overlap >= 4 * (size + other))
            for child in node.children.values():
                more = overlap + int(np.count_nonzero(has[child.run]))
                stack.append((child, more, len(ranks) - int(np.searchsorted(ranks, child.run[-1], side="right"))))


def link_sets(sets: list[np.ndarray]) -> list[int]:
    """For each set the number of a set that stands for its component."""
    grams, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(grams), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(grams))
    ends = np.cumsum([len(s) for s in sets])
    parent, apart, trie = list(range(len(sets))), 0, Trie()

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    has = np.zeros(len(grams), bool)
    for k, end in enumerate(ends.tolist()):
        mine = ranks[end - len(sets[k]) : end]
        own = np.sort(place[mine[counts[mine] > 1]])
        has[own] = True
        apart += 1
        for other in trie.linked(own, len(sets[k]), has):
            if top(other) != top(k):
                parent[top(other)] = top(k)
                apart -= 1
            if apart == 1:
                break
        has[own] = False
        trie.add(own, len(sets[k]), k)
    return [top(k) for k in range(len(sets))]


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _groups(batches, "group"):
        ids, sets = zip(*((r["set"].as_py(), r["grams"].values.to_numpy().view(np.uint64)) for r in rows), strict=True)
        roots = np.array(ids)[link_sets(list(sets))]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(roots)], ["a", "b"])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("set"), batch.column("groups"), pa.array(sets, pa.list_(pa.int64()))], ["set", "groups", "grams"])


def _linked(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Links within groups: ``members`` has set, doc_id and the ``groups`` that the set is joined in."""
    sets = texts.join(members, "doc_id").select("text", "set", "groups")
    sets = sets.mapInArrow(_gram_sets, "set long, groups array<string>, grams array<long>")
    dealt = sets.select(F.explode("groups").alias("group"), "set", "grams").repartition("group").sortWithinPartitions("group", "set")
    return written(dealt.mapInArrow(_join, "a long, b long"), "set-links")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents without words are linked with nothing, and so are rows without an id.
    """
    texts = documents.select("doc_id", "text")
    signatures = written(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set long, posted array<long>, sketch binary"), "signatures"
    )
    named = signatures.where("set IS NOT NULL AND doc_id IS NOT NULL")
    sets = named.groupBy("set").agg(F.first("posted").alias("posted"))
    posted = sets.select(F.explode("posted").alias("run"), "set").repartition("run").sortWithinPartitions("run", "set")
    meetings = posted.mapInArrow(_meetings, "meeting long, set long").distinct()
    sketched = meetings.join(named.groupBy("set").agg(F.first("sketch").alias("sketch")), "set")
    met = sketched.repartition("meeting").sortWithinPartitions("meeting", "set").mapInArrow(_meet, "a long, b long")
    clusters = components(met)
    clusters = written(clusters.select("component").distinct().select(F.col("component").alias("node"), "component").union(clusters), "clusters")

    sizes = clusters.groupBy("component").count().withColumn("blocks", F.ceil(F.col("count") / BLOCK_SETS).cast("int"))
    placed = clusters.withColumnRenamed("node", "set").join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    placed = placed.join(named.groupBy("set").agg(F.min("doc_id").alias("doc_id")), "set")
    name = lambda *parts: F.concat_ws(":", "component", *parts)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    # The cluster's first set is in all of its blocks and ties them together.
    groups = F.when(F.col("set") == F.col("component"), F.transform(every, lambda block: name(block))).otherwise(F.array(name("block")))
    links = _linked(texts, placed.select("set", "doc_id", groups.alias("groups")))
    if sizes.where("blocks > 1").limit(1).count():
        # Blocks of a cluster that isn't one component yet are joined two by two.
        found = components(links).withColumnRenamed("node", "set").withColumnRenamed("component", "found")
        large = placed.where("blocks > 1").join(found, "set", "left").withColumn("found", F.coalesce("found", "set"))
        open_ = large.groupBy("component").agg(F.min("found").alias("low"), F.max("found").alias("high")).where("low <> high")
        pairs = F.transform(every, lambda other: name(F.least(other, "block"), F.greatest(other, "block")))
        links = links.union(_linked(texts, large.join(open_, "component", "left_semi").select("set", "doc_id", pairs.alias("groups"))))

    joined = named.select("doc_id", "set").join(components(links), F.col("set") == F.col("node"), "left")
    joined = joined.select("doc_id", F.coalesce("component", "set").alias("set"))
    smallest = joined.groupBy("set").agg(F.min("doc_id").alias("component_id"))
    found = joined.join(smallest, "set").select("doc_id", "component_id").dropDuplicates(["doc_id"])
    return signatures.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id.

    Of repeated rows with one id, one stays; rows without an id all stay.
    """
    kept = near_duplicates(documents).where("doc_id = component_id").select("doc_id").distinct()
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    own = documents.select(F.struct("*").alias("_row"), "doc_id", "text")
    once = own.join(kept, "doc_id", "left_semi").withColumn("_nth", nth).where("_nth = 1").select("_row.*")
    return once.union(documents.where("doc_id IS NULL"))
