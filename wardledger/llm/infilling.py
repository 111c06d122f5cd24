"""Training examples with a missing middle: texts cut in three and put in another order.

A text is a sequence of units: whole ASCII words, or single other characters. Both
cuts are ranks of units, while the text itself is cut between code points. An
indexable skip list of the text's units finds the one from the other: each lane
skips over more units than the one below it, and every link knows how many units
and how many code points it passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.words import blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of a lane that one link of the lane above it passes.
STRIDE = 16
_ASCII_LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


class SkipList:
    """Units by rank: ``lanes`` of links, the lowest first, each with the code points it passes."""

    def __init__(self, points: np.ndarray):
        self.size = len(points)
        self.lanes = [points]
        while len(self.lanes[-1]) > STRIDE:
            lane = self.lanes[-1]
            self.lanes.append(np.add.reduceat(lane, np.arange(0, len(lane), STRIDE)))

    def points_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        passed, points, link = 0, 0, 0
        for level in range(len(self.lanes) - 1, -1, -1):
            lane, width = self.lanes[level], STRIDE**level
            while passed + width <= rank:
                passed, points, link = passed + width, points + int(lane[link]), link + 1
            link *= STRIDE
        return points


def unit_points(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code points of every unit, and where each text's units begin."""
    first = (raw & 0xC0) != 0x80  # of a code point's bytes
    letter = _ASCII_LETTERS[raw]
    goes_on = np.zeros(len(raw) + 1, bool)
    goes_on[1:-1] = letter[1:] & letter[:-1]
    goes_on[offsets] = False
    begins = np.flatnonzero(first & ~goes_on[:-1])
    points = np.add.reduceat(first.astype(np.int64), begins) if len(begins) else np.zeros(0, np.int64)
    return points, np.searchsorted(begins, offsets)


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Units of each text, and the code points before its two cuts."""
    for texts, one, other in batches:
        draws = np.stack([d.to_numpy(zero_copy_only=False) for d in (one, other)], axis=1)
        found = np.zeros((len(texts), 3), np.int64)
        for start, end in blocks(texts):
            points, units = unit_points(*text_bytes(texts.slice(start, end - start)))
            for k in range(end - start):
                ranks = SkipList(points[units[k] : units[k + 1]])
                cuts = sorted(int(d) % (ranks.size + 1) for d in draws[start + k])
                found[start + k] = ranks.size, *map(ranks.points_before, cuts)
        yield pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], ["units", "first", "second"])


def draws(key: Column, seed: int = 1) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone; a null key counts as an empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def cut_middles(
    documents: DataFrame, keep: list[str], seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """Every document as a training example whose middle comes last.

    Returns the caller's columns ``keep`` as a struct ``document``, so their names never clash with
    the others: ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``. The
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it
    is, for a share of the documents, empty and null texts, and texts that hold a mark themselves.
    Cuts and forms depend on doc_id and ``seed`` alone, so repeated rows are cut alike.
    """
    cuts = F.arrow_udf(_cuts, "units long, first long, second long")
    one, other, share, order = draws(F.col("doc_id"), seed)
    text = F.coalesce(F.col("text"), F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (share % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = documents.select(F.struct(*keep).alias("document"), text.alias("text"), form.alias("form"), cuts(text, one, other).alias("cut"))
    part = lambda start, length: F.substring(F.col("text"), (start + 1).cast("int"), length.cast("int"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix, middle, suffix = part(F.lit(0), first), part(first, second - first), part(second, F.length("text") - second)
    return cut.select(
        "document",
        "cut.units",
        "form",
        F.when(F.col("form") != "plain", first).alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text behind an output of ``cut_middles``; each mark stands in it once."""
    between = lambda mark, end: F.substring_index(F.substring_index(output, end, 1), mark, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
    )
