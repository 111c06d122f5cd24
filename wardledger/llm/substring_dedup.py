"""Repeated passages, found by comparing anchored windows of words.

The anchor of a 20-word window is the 10-word run in it with the smallest hash, so
equal windows have equal anchors, and neighbouring windows mostly share theirs.
Only windows whose anchor stands in the corpus more than once are compared, each by
a hash of all its words. A window that stands earlier in the corpus is repeated, and
repeated windows that overlap or touch make up one repeated passage, which therefore
ends exactly where the copied text ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardledger.llm.tables import written
from wardledger.llm.words import blocks, runs, stands_earlier, text_bytes, text_of, word_hashes

WINDOW = 20
ANCHOR = 10


def anchored_windows(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows within one text, the first words of their anchors, and all anchor hashes."""
    grams = runs(hashes, ANCHOR)
    starts = np.arange(max(0, len(hashes) - WINDOW + 1))
    text = text_of(words)
    smallest, place = grams[: len(starts)].copy(), starts.copy()
    for k in range(1, WINDOW - ANCHOR + 1):
        nearer = grams[k : k + len(starts)] < smallest
        smallest[nearer] = grams[k : k + len(starts)][nearer]
        place[nearer] = starts[nearer] + k
    inside = text[starts] == text[starts + WINDOW - 1] if len(starts) else np.zeros(0, bool)
    return starts[inside], place[inside], grams


def _placed(batch: pa.RecordBatch, words: np.ndarray, found: np.ndarray, start: int) -> tuple[np.ndarray, ...]:
    """Id and version of the texts that hold the found words, and the words' places in them."""
    row = text_of(words)[found]
    known = (batch.column(name).to_numpy()[start + row] for name in ("id", "version"))
    return *known, found - words[row]


def _dealt(key: np.ndarray, known: np.ndarray, own: np.ndarray, version: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows with their key; those of which the answer is ``known`` already get another, to be dealt out evenly."""
    columns = [np.where(known, key + own + place, key), known, own, version.astype(np.int32), place.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "known", "id", "version", "place"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with its document and place."""
    for batch in batches:
        for start, end in blocks(batch.column("text")):
            raw, offsets = text_bytes(batch.column("text").slice(start, end - start))
            hashes, _, words = word_hashes(raw, offsets)
            _, place, grams = anchored_windows(hashes, words)
            place = np.unique(place)
            anchor = grams[place].view(np.int64)
            # Two rows of an anchor are enough to tell others that it is repeated.
            by = np.argsort(anchor, kind="stable")
            known = np.zeros(len(by), bool)
            known[by[2:]] = anchor[by[2:]] == anchor[by[:-2]]
            yield _dealt(anchor, known, *_placed(batch, words, place, start))


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each document that belong to its repeated anchors."""
    for whole in batches:
        batch = whole.filter(pc.is_valid(whole.column("places")))
        for start, end in blocks(batch.column("text")):
            raw, offsets = text_bytes(batch.column("text").slice(start, end - start))
            hashes, _, words = word_hashes(raw, offsets)
            windows, place, _ = anchored_windows(hashes, words)
            lists = batch.column("places").slice(start, end - start)
            repeated = np.zeros(len(hashes) + 1, bool)
            owner = np.repeat(np.arange(end - start), lists.value_lengths().to_numpy(zero_copy_only=False))
            repeated[lists.flatten().to_numpy() + words[owner]] = True
            windows = windows[repeated[place]]
            key, placed = runs(hashes, WINDOW)[windows].view(np.int64), _placed(batch, words, windows, start)
            yield _dealt(key, stands_earlier([key], list(placed)), *placed)


_DEALT = "key long, known boolean, id long, version int, place int"


def _identified(documents: DataFrame) -> DataFrame:
    """Documents with an ``id``, the largest number where there is none, and a ``version`` that tells texts with one id apart."""
    known = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max).cast("long"))
    return documents.select("doc_id", "text", known.alias("id"), F.hash("text").alias("version"))


def _find_repeats(texts: DataFrame) -> DataFrame:
    """Each identified text that repeats an earlier one, with the ``starts`` of its repeated windows."""
    same = Window.partitionBy("key", "known")
    anchors = texts.mapInArrow(_anchors, _DEALT)
    repeated = written(
        anchors.withColumn("times", F.count("*").over(same))
        .where("known OR times > 1")
        .groupBy("id", "version")
        .agg(F.collect_list("place").alias("places")),
        "repeated-anchors",
    )
    # A left join deals the texts as remove_repeats() does, and Spark moves them once for both.
    windows = texts.join(repeated, ["id", "version"], "left").mapInArrow(_windows, _DEALT)
    return (
        windows.withColumn("nth", F.rank().over(same.orderBy("id", "version", "place")))
        .where("known OR nth > 1")
        .groupBy("id", "version")
        .agg(F.collect_list("place").alias("starts"))
    )


def passages_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The repeated passages (first word, word after the last) that repeated windows make up."""
    starts = np.unique(starts)
    if not len(starts):
        return starts, starts
    cuts = np.flatnonzero(np.diff(starts) > WINDOW)
    return starts[np.concatenate([[0], cuts + 1])], starts[np.concatenate([cuts, [len(starts) - 1]])] + WINDOW


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed``, ``kept_text`` and the removed ``passages`` of every document.

    A word is removed if it lies in a repeated passage of 20 words or more; its
    first occurrence in the corpus stays. Kept words are joined by one blank.
    Earlier means a smaller doc_id, or the same document and an earlier start. Rows
    without an id come last, and texts with one id in an order of their own. Rows equal in
    id and text count as one document and all get its result, so none erases the other.
    Null texts have no words; an empty table gives an empty result.
    """
    texts = _identified(documents)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts_kept, passages = [], [], [], []
            for text, starts in zip(batch.column("text"), batch.column("starts"), strict=True):
                words = (text.as_py() or "").translate(_BLANKS).split(" ")
                words = [w for w in words if w]
                first, last = passages_of(np.array(starts.as_py() or [], dtype=np.int64))
                kept, done = [], 0
                for a, b in zip(first.tolist(), last.tolist(), strict=True):
                    kept += words[done:a]
                    done = b
                kept += words[done:]
                counts.append(len(words))
                removed.append(len(words) - len(kept))
                texts_kept.append(" ".join(kept))
                passages.append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist(), strict=True)])
            spans = pa.array(passages, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts_kept, pa.string()), spans],
                ["doc_id", "n_words", "n_removed", "kept_text", "passages"],
            )

    return texts.join(_find_repeats(texts), ["id", "version"], "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string, passages array<struct<start: int, end: int>>"
    )


_BLANKS = dict.fromkeys(map(ord, "\t\n\v\f\r"), " ")
