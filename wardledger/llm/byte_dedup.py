"""Repeated strings of bytes, found by ranking suffixes by longer and longer prefixes.

The suffixes of all texts are ranked by their first 50 bytes, and those that can still
repeat by their first 100, from the ranks 50 bytes apart. A suffix whose rank is unique
drops out; one whose class of 100 bytes has an earlier member begins a repeated string.

The first ranking needs only a sample: of all 50-byte strings inside a 100-byte string,
the one with the smallest hash. Equal 100-byte strings have equal samples, and
neighbouring ones mostly share theirs, which makes one row of about 25 suffixes. Rows
that are equal in every byte that their suffixes reach are settled at once.

The ranks are hashes. Before rows are dealt out by rank, each batch keeps only what
others need to know about a rank, so a string that half of all texts share is a few
rows per batch and never a large group in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.tables import written
from wardledger.llm.words import blocks, mixed, stands_earlier, substring_hashes, text_bytes

LENGTH = 100
#: Rows are known by document and place; ``spread`` deals them out.
_SAMPLES = "spread long, rank long, reach long, id long, version int, start int, suffixes int, state int"
_SUFFIXES = "spread long, rank long, id long, version int, start int, state int"
_RESULT = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"
#: What is known about a row's suffixes: nothing yet, that they repeat, that they must be ranked by all bytes.
UNKNOWN, REPEATED, OPEN = 0, 1, 2


def sampled(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For ranges of texts: rank of the sample, hash of all bytes reached, text, first suffix and suffixes of each row."""
    half = length // 2
    choices = length - half + 1
    for begin, end in blocks(texts):
        raw, offsets = text_bytes(texts.slice(begin, end - begin))
        if len(raw) < length:
            continue
        text = np.repeat(np.arange(end - begin), np.diff(offsets))
        hashed = substring_hashes(raw)
        ranks = hashed(np.arange(len(raw) - half + 1), half)
        # Half a hash and the place make up one number, so the smallest also tells where it stands.
        least = (ranks & np.uint64(0xFFFFFFFF << 32)) | np.arange(len(ranks), dtype=np.uint64)
        width = 1
        while width < choices:
            step = min(width, choices - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        suffixes = np.flatnonzero(text[: len(least)] == text[length - 1 :])
        if not len(suffixes):
            continue
        sample = (least[suffixes] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero((np.diff(sample) != 0) | (np.diff(suffixes) != 1)) + 1
        first, count = suffixes[np.append(0, cuts)], np.diff(np.concatenate([[0], cuts, [len(suffixes)]]))
        sample = sample[np.append(0, cuts)]
        reach = hashed(first, count + length - 1) ^ ((sample - first) * 1024 + count).astype(np.uint64)
        yield ranks[sample].view(np.int64), reach.view(np.int64), text[first] + begin, first - offsets[text[first]], count


def _rank_samples(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.concatenate(part) for part in zip(*sampled(batch.column("text"), length), strict=True)]
            if not found:
                continue
            rank, reach, text, start, count = found
            own, version = (batch.column(name).to_numpy()[text] for name in ("id", "version"))
            repeats = stands_earlier([rank, reach], [own, version, start])
            # Of a rank's unequal rows, two are enough to tell others that there are several.
            left = np.flatnonzero(~repeats)
            left = left[np.argsort(rank[left], kind="stable")]
            third = left[2:][rank[left[2:]] == rank[left[:-2]]]
            state = np.where(repeats, REPEATED, UNKNOWN)
            state[third] = OPEN
            spread = np.where(state == UNKNOWN, rank, reach + start)
            yield _batch(spread=spread, rank=rank, reach=reach, id=own, version=version, start=start, suffixes=count, state=state)

    return ranked


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    small = ("version", "start", "suffixes", "state")
    return pa.RecordBatch.from_pydict({name: pa.array(c.astype(np.int32 if name in small else np.int64)) for name, c in columns.items()})


def _rank_open(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rank every suffix of the open rows by two ranks of half the length."""
    half = length // 2

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            batch = whole.filter(pc.is_valid(whole.column("rows")))
            for begin, end in blocks(batch.column("text")):
                raw, offsets = text_bytes(batch.column("text").slice(begin, end - begin))
                text, start, count, state = _listed(batch.column("rows").slice(begin, end - begin))
                is_open = state == OPEN
                text, start, count = text[is_open], start[is_open], count[is_open]
                nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                text, start = np.repeat(text, count), np.repeat(start, count) + nth
                at, hashed = start + offsets[text], substring_hashes(raw)
                rank = mixed(hashed(at, half) * np.uint64(3) + hashed(at + half, length - half)).view(np.int64)
                own, version = (batch.column(name).to_numpy()[begin + text] for name in ("id", "version"))
                repeats = stands_earlier([rank], [own, version, start])
                spread = np.where(repeats, rank + start, rank)
                yield _batch(spread=spread, rank=rank, id=own, version=version, start=start, state=np.where(repeats, REPEATED, UNKNOWN))

    return ranked


def _listed(rows: pa.ListArray) -> tuple[np.ndarray, ...]:
    """The text that each listed row belongs to, and the row's fields."""
    text = np.repeat(np.arange(len(rows)), rows.value_lengths().fill_null(0).to_numpy())
    return text, *(rows.flatten().field(k).to_numpy().astype(np.int64) for k in range(rows.type.value_type.num_fields))


def _cut(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the bytes that repeated suffixes begin with."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in blocks(batch.column("text")):
                part = batch.slice(begin, end - begin)
                raw, offsets = text_bytes(part.column("text"))
                text, start, count, state = _listed(part.column("rows"))
                settled = state == REPEATED
                single, place = _listed(part.column("starts"))
                starts = np.concatenate([(start + offsets[text])[settled], place + offsets[single]])
                ends = np.concatenate([(start + count - 1 + offsets[text])[settled], place + offsets[single]]) + length
                depth = np.bincount(starts, minlength=len(raw) + 1) - np.bincount(ends, minlength=len(raw) + 1)
                covered = np.cumsum(depth[: len(raw)]) > 0
                # A removed run ends with its text.
                edge = np.zeros(len(raw) + 1, bool)
                edge[offsets] = True
                before, after = np.append(False, covered[:-1])[: len(raw)], np.append(covered[1:], False)[: len(raw)]
                first = np.flatnonzero(covered & (~before | edge[:-1]))
                last = np.flatnonzero(covered & (~after | edge[1:])) + 1
                owner = np.searchsorted(offsets, first, side="right") - 1
                runs = pa.StructArray.from_arrays([pa.array(first - offsets[owner]), pa.array(last - offsets[owner])], ["start", "end"])
                kept_before = np.append(0, np.cumsum(~covered))
                kept = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer(kept_before[offsets].astype(np.int64)), pa.py_buffer(raw[~covered])]
                )
                sizes = np.diff(offsets)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_bytes": pa.array(sizes),
                        "n_removed": pa.array(sizes - np.diff(kept_before[offsets])),
                        "removed": pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32), runs),
                        "kept": kept.cast(pa.binary()),
                    }
                )

    return cut


def remove_repeated_bytes(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, ``n_bytes``, ``n_removed``, the ``removed`` runs (start, end) and the ``kept`` bytes of every document.

    Texts are UTF-8 bytes. A byte is removed if a string of ``length`` bytes (2 to 1,000) around it
    also begins earlier: in a document with a smaller doc_id, or in the same one. Strings are judged
    on the texts as given. Rows without an id come last, and texts with one id in an order of their
    own. Rows equal in id and text count as one document and all get its result, so none erases the
    other. Null texts are empty; an empty table gives an empty result.
    """
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max).cast("long"))
    texts = documents.select("doc_id", "text", known.alias("id"), F.hash("text").alias("version"))
    in_order = lambda *keys: Window.partitionBy(*keys).orderBy("id", "version", "start")
    earlier = lambda *keys: (F.col("state") == REPEATED) | (F.rank().over(in_order("spread", "state", *keys)) > 1)

    same_rank = Window.partitionBy("spread", "state", "rank")
    several = (F.col("state") == OPEN) | (F.min("reach").over(same_rank) != F.max("reach").over(same_rank))
    samples = texts.mapInArrow(_rank_samples(length), _SAMPLES).repartition("spread")
    judged = samples.withColumn("repeated", (F.col("state") != OPEN) & earlier("rank", "reach")).withColumn("several", several)
    rows = written(
        judged.where("repeated OR several")
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("start", "suffixes", F.when(F.col("repeated"), REPEATED).otherwise(OPEN).alias("state"))).alias("rows")),
        "repeated-samples",
    )
    # Both joins deal the texts out alike, and Spark moves them once.
    listed = texts.join(rows, ["id", "version"], "left")
    suffixes = listed.mapInArrow(_rank_open(length), _SUFFIXES)
    repeated = suffixes.withColumn("repeated", earlier("rank")).where("repeated")
    starts = repeated.groupBy("id", "version").agg(F.collect_list(F.struct("start")).alias("starts"))
    return listed.join(starts, ["id", "version"], "left").mapInArrow(_cut(length), _RESULT)
