"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels say whether a document is toxic, not where. A logistic score of each
sentence's words is combined by noisy-or: a document is toxic if any sentence is.
Training this combination against document labels finds the offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardledger.llm.tables import written
from wardledger.llm.words import LETTERS, blocks, text_bytes, word_hashes

#: The model is fitted on at most this many labelled documents, drawn by a hash of their id.
MOST_TRAINING_DOCUMENTS = 10_000
#: A word is a feature if this many sampled documents have it and its share of toxic ones stands out.
LEAST_DOCUMENTS, LEAST_DEVIATION = 5, 6.0
#: Probability that a document is toxic though no sentence is.
LEAK = 0.01
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


@dataclass(frozen=True)
class Model:
    """Word hashes in order, their weights, and the bias of a sentence that has any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _sentence_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By block of rows: first row, word hashes, and each word's row, sentence, place in the row, and its sentence's two ends there."""
    for start, end in blocks(texts):
        raw, offsets = text_bytes(texts.slice(start, end - start))
        hashes, begins, first = word_hashes(raw, offsets, lower=True, inside=LETTERS)
        ended = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[raw])])
        row = np.repeat(np.arange(end - start), np.diff(first))
        stops = np.concatenate([[0], np.flatnonzero(SENTENCE_ENDS[raw]) + 1, [len(raw)]])
        nth = ended[begins]
        bounds = np.stack([np.maximum(stops[nth], offsets[row]), np.minimum(stops[nth + 1], offsets[row + 1])]) - offsets[row]
        yield start, hashes, row, nth + row, begins - offsets[row], bounds


def _features(texts: DataFrame, documents: int, toxic: int) -> np.ndarray:
    """Hashes, in order, of the words that stand out in toxic texts; ``texts`` has text and toxic."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False)
            for start, hashes, row, *_ in _sentence_words(batch.column("text")):
                order = np.lexsort((row, hashes))
                word, owner = hashes[order], row[order]
                once = np.ones(len(word), bool)
                once[1:] = (word[1:] != word[:-1]) | (owner[1:] != owner[:-1])
                found, at = np.unique(word[once], return_inverse=True)
                bad = np.bincount(at, weights=label[start + owner[once]], minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(at, minlength=len(found))), pa.array(bad)], ["word", "have", "bad"])

    share = toxic / documents
    counts = texts.mapInArrow(counted, "word long, have long, bad long").groupBy("word").agg(F.sum("have").alias("have"), F.sum("bad").alias("bad"))
    deviation = (F.col("bad") - F.col("have") * share) / F.sqrt(F.col("have") * share * (1 - share))
    rows = counts.where((F.col("have") >= LEAST_DOCUMENTS) & (deviation >= LEAST_DEVIATION)).select("word").collect()
    return np.sort(np.array([r["word"] for r in rows], np.int64).view(np.uint64))


def _hits(texts: DataFrame, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words stand: number of the word, document, sentence; and the documents' labels."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.zeros((3, 0), np.int64)]
            for start, hashes, row, sentence, *_ in _sentence_words(batch.column("text")):
                at = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
                known = np.flatnonzero(words[at] == hashes) if len(words) else np.zeros(0, int)
                hits.append(np.unique(np.stack([start + row[known], sentence[known], at[known]]), axis=1))
            owner, sentence, word = np.concatenate(hits, axis=1)
            ends = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (sentence, word)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), *lists], ["toxic", "sentences", "words"])

    rows = texts.mapInArrow(found, "toxic int, sentences array<long>, words array<long>").collect()
    flat = lambda name: np.array([v for r in rows for v in r[name]], np.int64)
    document = np.repeat(np.arange(len(rows)), np.array([len(r["words"]) for r in rows], np.int64))
    return flat("words"), document, flat("sentences"), np.array([r["toxic"] for r in rows], dtype=float)


def train(documents: DataFrame, labels: DataFrame, steps: int = 300) -> Model:
    """Fit the model to ``labels`` (doc_id, toxic 0 or 1); null labels are left out.

    Words are counted where the texts are; only the places of the few that become
    features are gathered. Without labelled documents of both kinds no word is a
    feature, and every document scores ``LEAK``.
    """
    drawn = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING_DOCUMENTS)
    # The sample's bound makes it safe to broadcast.
    texts = written(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled-texts")
    size = texts.agg(F.count("*").alias("documents"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < size["toxic"] < size["documents"]:
        return Model(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    chosen = _features(texts, size["documents"], int(size["toxic"]))
    feature, document, sentence, toxic = _hits(texts, chosen)
    spots, spot = np.unique(np.stack([document, sentence]), axis=1, return_inverse=True)
    owner, spot = spots[0], spot.ravel()

    # Adam on the likelihood of the document labels.
    x = np.concatenate([np.full(len(chosen), 1.0), [-1.0]])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = np.bincount(spot, weights=x[feature], minlength=len(owner)) + x[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = (1 - LEAK) * np.exp(np.bincount(owner, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(toxic)))
        slope = p * np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-12), 1.0)[owner]
        gradient = np.concatenate([np.bincount(feature, weights=slope[spot], minlength=len(chosen)), [slope.sum()]])
        gradient = (gradient + 0.5 * np.concatenate([x[:-1], [0.0]])) / len(toxic)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return Model(chosen, x[:-1], float(x[-1]))


def score(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``worst_score``, ``worst_byte`` and ``sentences`` to documents.

    The first two after ``toxicity`` are the score of a document's worst sentence and the byte, from the
    text's start, at which its first telling word stands; null without one. Null and empty texts score ``LEAK``.
    ``sentences`` lists every sentence that scores ``threshold`` or more, in order: its first
    byte, the byte after its last, and its score.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.full(batch.num_rows, 1 - LEAK)
            worst, where = np.zeros(batch.num_rows), np.full(batch.num_rows, -1)
            listed = [np.zeros((4, 0))]
            for start, hashes, row, sentence, byte, bounds in _sentence_words(batch.column("text")):
                at = np.minimum(np.searchsorted(model.words, hashes), max(len(model.words) - 1, 0))
                known = np.flatnonzero(model.words[at] == hashes) if len(model.words) else np.zeros(0, int)
                # A word counts once in a sentence; sentences are numbered across rows.
                spots, first = np.unique(np.stack([sentence[known], at[known]]), axis=1, return_index=True)
                if not len(first):
                    continue
                own, begin = np.unique(spots[0], return_index=True)
                p = 1 / (1 + np.exp(-(np.add.reduceat(model.weights[spots[1]], begin) + model.bias)))
                owner = start + row[known[first[begin]]]
                np.multiply.at(clean, owner, 1 - p)
                listed.append(np.stack([owner, *bounds[:, known[first[begin]]], p])[:, p >= threshold])
                order = np.argsort(p, kind="stable")
                worst[owner[order]] = p[order]
                where[owner[order]] = np.minimum.reduceat(byte[known[first]], begin)[order]
            none = where < 0
            owner, begin, end, p = np.concatenate(listed, axis=1)
            spans = pa.StructArray.from_arrays([pa.array(begin.astype(np.int64)), pa.array(end.astype(np.int64)), pa.array(p)], ["start", "end", "score"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)), pa.int32()), spans)
            found = [pa.array(1 - clean), pa.array(worst, mask=none), pa.array(where, pa.int64(), mask=none), lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=names)

    added = StructType().add("toxicity", "double").add("worst_score", "double").add("worst_byte", "long")
    added = added.add("sentences", ArrayType(StructType().add("start", "long").add("end", "long").add("score", "double")))
    output = StructType([*documents.schema.fields, *added.fields])
    names = output.names
    return documents.mapInArrow(scored, output)


def remove_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity is below the threshold, with their own columns."""
    texts = documents.select("text", F.struct("*").alias("row"))
    return score(texts, train(documents, labels)).where(F.col("toxicity") < threshold).select("row.*")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))
