"""Scoring texts with a language model: a probabilistic suffix tree over words.

The tree holds contexts of one or more words. A context or a word after it is
admitted if it occurs a few times, however large the corpus, and a context is kept
if the words after it are distributed unlike those after its shorter suffix. Each
word of a text is scored by the longest kept context before it, mixed with what the
shorter ones say, down to word frequencies.

Texts are first encoded in blocks, stored in buckets. For runs of one word, then two,
and so on, each block asks for the counts of its distinct runs. The runs are dealt
over many parts by a remainder; a part adds up what the blocks have seen and answers in
the order it was asked. Frequent runs also get a number, small for the most frequent words.
A longer run is then a pair of numbers, its context's and its last word's, and a
sorted list of these packs into a few bytes a run. Runs whose context or ending is
rare are never asked for, as they can't be frequent. Answers are stored in the same
buckets as the blocks, so the texts themselves are never shuffled.

Questions and answers are most of what is written. Blocks are large, as a run is asked
for once in each block that has it. Words are numbered by frequency, so their counts are
sent as small steps; longer runs are numbered in the order they are asked for, so their
numbers are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.tables import bucketed
from wardledger.llm.words import blocks, text_bytes, word_hashes

#: The token after the last word of a text.
END = np.int64(-7046029254386353131)
#: Tokens in a block; a longer text is a block of its own.
BLOCK_TOKENS = 2_000_000
#: Tokens of the corpus for each part that runs are dealt to.
PART_TOKENS = 3_000_000
#: Words of a block are sorted in this many parts, one by one, to hold less at once.
SORTED_PARTS = 64
#: Packs numbers 2 % smaller than the usual level, in little more time.
ZSTD = pa.Codec("zstd", compression_level=6)
#: A context, and a word after it, must occur this many times in the learned texts.
LEAST_COUNT = 5
#: A context is kept if some word is this many times likelier or less likely than after its suffix.
DIVERGENCE = 1.05
#: Words in the longest contexts.
DEPTH = 3

ENCODED = "block long, size long, ids array<long>, learn array<boolean>, lengths array<int>, codes binary, kinds int, words binary"
ASKED = "length int, part int, block long, size int, keys binary, seen array<binary>"
ANSWERED = "length int, part int, block long, size int, found array<binary>, tokens long, kinds long, numbers long"


def encode(documents: DataFrame) -> DataFrame:
    """Blocks of encoded texts from documents (doc_id, text, learn), written to the shared folder."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        tokens, lengths, ids, learn, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            hashes = np.concatenate(tokens).view(np.uint64)
            tokens.clear()
            words, begins, codes = _dealt(hashes, SORTED_PARTS)
            words = words * np.uint64(SORTED_PARTS) + np.repeat(np.arange(SORTED_PARTS, dtype=np.uint64), np.diff(begins))
            # The most frequent words get the smallest codes, which pack best.
            order = np.lexsort([words, -np.bincount(codes)])
            rank = np.empty(len(order), np.uint32)
            rank[order] = np.arange(len(order))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            columns = [
                pa.array([number]),
                pa.array([len(codes)]),
                one(pa.concat_arrays(ids)),
                one(pa.concat_arrays(learn)),
                one(pa.array(np.concatenate(lengths), pa.int32())),
                pa.array([pack(rank[codes])]),
                pa.array([len(words)], pa.int32()),
                # Equally frequent words are in order, and most words are rare.
                pa.array([pack(np.diff(words[order], prepend=np.uint64(0)))]),
            ]
            return pa.RecordBatch.from_arrays(columns, ["block", "size", "ids", "learn", "lengths", "codes", "kinds", "words"])

        for batch in batches:
            for start, end in blocks(batch.column("text")):
                raw, offsets = text_bytes(batch.column("text").slice(start, end - start))
                hashes, _, first = word_hashes(raw, offsets, lower=True)
                if size and size + len(hashes) > BLOCK_TOKENS:
                    yield block()
                    number += 1
                    tokens, lengths, ids, learn, size = [], [], [], [], 0
                tokens.append(np.insert(hashes.view(np.int64), first[1:], END))
                lengths.append(np.diff(first) + 1)
                ids.append(batch.column("doc_id").slice(start, end - start))
                learn.append(batch.column("learn").slice(start, end - start))
                size += len(hashes)
        if tokens:
            yield block()

    known = documents.select("doc_id", "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    return bucketed(known.mapInArrow(encoded, ENCODED), "encoded_texts", "block")


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0 on, packed: all lowest bytes first, then all second ones, as far as any is needed."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + ZSTD.compress(planes.tobytes(), asbytes=True)


def unpack(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that were packed."""
    planes = np.zeros((size, 8), np.uint8)
    width = packed[0]
    planes[:, :width] = np.frombuffer(pa.decompress(packed[1:], size * width, "zstd", asbytes=True), np.uint8).reshape(width, size).T
    return planes.view("<u8").ravel()


def _each(work: Callable[[dict], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Do ``work`` for one row after another. What it holds of a row is free before the next."""

    def worked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from work({name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)})

    return worked


def pack_words(turn: np.ndarray, count: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Counts of words, packed: each word's turn, or its count if it is rare and has turn 0; then the counts of frequent ones.

    Turns go by frequency, so from the last turn on counts never fall, and the steps between them are small.
    """
    return [pack(np.where(turn > 0, turn + LEAST_COUNT - 1, count)), pack(np.diff(count[_last_turn_first(turn)], prepend=0))]


def unpack_words(packed: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The turns and counts that were packed, and no marks."""
    count = unpack(packed[0], size).view(np.int64)
    turn = np.maximum(count - (LEAST_COUNT - 1), 0)
    by = _last_turn_first(turn)
    count[by] = np.cumsum(unpack(packed[1], len(by)).view(np.int64))
    return turn, count, np.zeros(size, bool)


def pack_runs(turn: np.ndarray, count: np.ndarray, first: np.ndarray) -> list[bytes]:
    """Counts and marks of longer runs, packed, 0 for rare ones; then the steps between the turns of frequent ones, which never fall."""
    frequent = turn > 0
    return [pack(np.where(frequent, count * 2 + first, 0)), pack(np.diff(turn[frequent], prepend=0))]


def unpack_runs(packed: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The turns, counts and marks that were packed."""
    told = unpack(packed[0], size).view(np.int64)
    frequent, turn = np.flatnonzero(told), np.zeros(size, np.int64)
    turn[frequent] = np.cumsum(unpack(packed[1], len(frequent)).view(np.int64))
    return turn, told >> 1, (told & 1).astype(bool)


def _last_turn_first(turn: np.ndarray) -> np.ndarray:
    frequent = np.flatnonzero(turn)
    return frequent[np.argsort(-turn[frequent], kind="stable")]


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, ordered by part and size; where each part begins; and each key's place among the distinct ones.

    A key's part is its remainder, so only the quotient is kept; it overwrites the
    key. Parts are sorted one by one, so that little is held besides the keys.
    """
    # Few parts fit a small type, and small types are sorted in linear time.
    part = (keys % np.uint64(parts)).astype(np.min_scalar_type(parts))
    keys //= np.uint64(parts)
    by, ends = np.argsort(part, kind="stable"), _begins(part, parts)
    at, distinct, begins = np.empty(len(keys), np.int32), [], [0]
    for start, end in zip(ends[:-1], ends[1:]):
        own = by[start:end]
        found, place = np.unique(keys[own], return_inverse=True)
        at[own] = place + begins[-1]
        distinct.append(found)
        begins.append(begins[-1] + len(found))
    return np.concatenate(distinct), np.array(begins), at


def _begins(part: np.ndarray, parts: int) -> np.ndarray:
    """Where each part begins among keys in order of their parts, and where the last one ends."""
    return np.append(0, np.cumsum(np.bincount(part, minlength=parts)))


def _questions(block: int, length: int, keys: np.ndarray, begins: np.ndarray, seen: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each part that has keys of the block, with what the block has seen of each key; keys go as steps."""
    keys = _steps(keys, begins)
    ranges = [(part, a, b) for part, (a, b) in enumerate(zip(begins[:-1], begins[1:])) if b > a]
    columns = [
        pa.array([length] * len(ranges), pa.int32()),
        pa.array([part for part, _, _ in ranges], pa.int32()),
        pa.array([block] * len(ranges), pa.int64()),
        pa.array([b - a for _, a, b in ranges], pa.int32()),
        pa.array([pack(keys[a:b]) for _, a, b in ranges], pa.binary()),
        pa.array([[pack(column[a:b]) for column in seen] for _, a, b in ranges], pa.list_(pa.binary())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["length", "part", "block", "size", "keys", "seen"])


def _steps(keys: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each key less the one before it in its part: small numbers, as the keys are in order."""
    steps = np.diff(keys, prepend=keys.dtype.type(0))
    firsts = begins[:-1][begins[:-1] < begins[1:]]
    steps[firsts] = keys[firsts]
    return steps


def _answers(
    questions: DataFrame, answer: Callable[[list[np.ndarray]], list[np.ndarray]], packing: Callable[..., list[bytes]], name: str
) -> DataFrame:
    """Add up what all blocks have seen of each key, and give each block its answers: (block, ``name``, ...).

    ``answer`` takes the sums for a part's distinct keys. ``packing`` takes the answers
    to a block, and for each key a mark that only one of the blocks that asked for it gets.
    """

    def answered(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("block").combine_chunks()
        sizes, seen = asked["size"].to_pylist(), asked["seen"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(packed, n), dtype=np.uint64) for packed, n in zip(asked["keys"].to_pylist(), sizes)])
        distinct, at = np.unique(keys, return_inverse=True)
        sums = []
        for column in range(len(seen[0])):
            values = np.concatenate([unpack(packed[column], n) for packed, n in zip(seen, sizes)])
            sums.append(np.bincount(at, weights=values, minlength=len(distinct)).astype(np.int64))
        found = answer(sums)
        one = np.empty(len(distinct), np.int64)
        one[at[::-1]] = np.arange(len(at))[::-1]
        first = np.zeros(len(at), bool)
        first[one] = True
        ends = np.cumsum(sizes)
        packed = [packing(*(values[at[end - n : end]] for values in found), first[end - n : end]) for end, n in zip(ends, sizes)]
        once = lambda value: pa.array([int(value)] + [0] * (len(sizes) - 1), pa.int64())
        totals = [once(sums[0].sum()), once((sums[0] > 0).sum()), once(found[0].max())]
        kept = [asked[name] for name in ("length", "part", "block", "size")]
        return pa.table([*kept, pa.array(packed, pa.list_(pa.binary())), *totals], names=[c.split()[0] for c in ANSWERED.split(", ")])

    answers = questions.groupBy("length", "part").applyInArrow(answered, ANSWERED)
    lists = F.collect_list(F.struct("length", "part", "size", "found")).alias(name)
    return answers.groupBy("block").agg(lists, F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds"), F.max("numbers").alias("numbers"))


def _found(answers: list[dict] | None, length: int, unpacking: Callable[[dict], tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    """The answers to a block's questions about runs of one length, in the order of its keys."""
    rows = sorted((a for a in answers or [] if a["length"] == length), key=lambda a: a["part"])
    return [np.concatenate(column) for column in zip(*map(unpacking, rows))]


class Runs(NamedTuple):
    """The runs of one length in a block: which of the distinct ones ends at each token, or -1; and their keys or the answers, in the order asked."""

    at: np.ndarray
    keys: np.ndarray | None
    begins: np.ndarray
    number: np.ndarray | None = None
    count: np.ndarray | None = None
    first: np.ndarray | None = None

    def of(self, values: np.ndarray, ends: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The values of the runs that end at some tokens, or at each; 0 without one."""
        return np.append(values, values.dtype.type(0))[self.at[ends]]

    def contexts(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The frequent runs, by part and turn; their turns; and where each part begins."""
        frequent = np.flatnonzero(self.number)
        turn, part = np.divmod(self.number[frequent] - 1, parts)
        by = np.lexsort([turn, part])
        return frequent[by], turn[by], _begins(part, parts)


def _places(row: dict) -> np.ndarray:
    """Each token's place in its text."""
    lengths = row["lengths"].values.to_numpy()
    return np.arange(lengths.sum(), dtype=np.int32) - np.repeat(np.cumsum(lengths, dtype=np.int32) - lengths, lengths)


def _climb(row: dict, parts: int, words: int) -> Iterator[Runs]:
    """A block's runs of 1, 2, ... tokens, up to the first length that has no answers yet."""
    place = _places(row)
    keys, begins, at = _dealt(np.cumsum(unpack(row["words"].as_py(), row["kinds"].as_py()), dtype=np.uint64), parts)
    runs = Runs(at[unpack(row["codes"].as_py(), len(place))], keys, begins)
    del keys, at

    def counts(answer: dict) -> tuple[np.ndarray, ...]:
        turn, count, first = (unpack_words if answer["length"] == 1 else unpack_runs)(answer["found"], answer["size"])
        # All parts take turns in numbering their runs.
        return np.where(turn > 0, (turn - 1) * parts + answer["part"] + 1, 0), count, first

    single = None
    for length in range(1, DEPTH + 2):
        if length > 1:
            # Both the run without its last token and the one without its first must be frequent.
            frequent = runs.of(runs.number > 0)
            ends = (place[1:] >= length - 1) & frequent[1:] & frequent[:-1]
            # One more than a multiple of the parts, the factor spreads the runs of any word over all of them.
            # Beyond 64 bits the products wrap and act as hashes.
            keys = runs.number[runs.at[:-1][ends]].view(np.uint64)
            keys *= np.uint64(words + 1)
            keys += single.number[single.at[1:][ends]].view(np.uint64)
            keys, begins, found = _dealt(keys, parts)
            at = np.full(len(place), -1, np.int32)
            at[1:][ends] = found
            runs = Runs(at, keys, begins)
            del frequent, ends, keys, found, at
        if f"runs_{length}" not in row:
            yield runs
            return
        number, count, first = _found(row[f"runs_{length}"].as_py(), length, counts) or (np.zeros(0, np.int64),) * 3
        runs = runs._replace(keys=None, number=number, count=count, first=first.astype(bool))
        single = single or runs
        yield runs


def _joined(encoded: DataFrame, answers: list[DataFrame]) -> DataFrame:
    """The blocks with the answers they got; all are stored in the same buckets."""
    for answer in answers:
        encoded = encoded.join(answer.drop("tokens", "kinds", "numbers").hint("merge"), "block", "left")
    return encoded


def _count_runs(encoded: DataFrame, answers: list[DataFrame], parts: int, words: int) -> DataFrame:
    """The counts and numbers of runs one token longer than those answered so far."""
    length = len(answers) + 1

    def asked(row: dict) -> Iterator[pa.RecordBatch]:
        [runs] = deque(_climb(row, parts, words), maxlen=1)
        learn = np.repeat(row["learn"].values.to_numpy(zero_copy_only=False), row["lengths"].values.to_numpy())
        own = np.bincount(runs.at[learn & (runs.at >= 0)], minlength=len(runs.keys))
        yield _questions(row["block"].as_py(), length, runs.keys, runs.begins, [own])

    def answer(sums: list[np.ndarray]) -> list[np.ndarray]:
        count = sums[0]
        frequent = np.flatnonzero(count >= LEAST_COUNT)
        turn = np.zeros(len(count), np.int64)
        by = np.argsort(-count[frequent], kind="stable") if length == 1 else slice(None)
        # The longest runs are no contexts, so they needn't be told apart.
        turn[frequent[by]] = np.arange(len(frequent)) + 1 if length <= DEPTH else 1
        return [turn, count if length == 1 else np.where(turn > 0, count, 0)]

    name = f"runs_{length}"
    questions = _joined(encoded, answers).mapInArrow(_each(asked), ASKED)
    return bucketed(_answers(questions, answer, pack_words if length == 1 else pack_runs, name), name, "block")


def _contexts(encoded: DataFrame, answers: list[DataFrame], parts: int, words: int, tokens: int) -> DataFrame:
    """For each context that is kept: how many frequent words come after it, and how often; 0 for others."""

    def followed(shortest: Runs | None, shorter: Runs, runs: Runs) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        # Each run adds to its context once, in one of the blocks that have it.
        end = np.zeros(len(runs.count), np.int64)
        inside = np.flatnonzero(runs.at >= 0)
        end[runs.at[inside]] = inside
        once = runs.first & (runs.number > 0)
        end, count = end[once], runs.count[once]
        usual = shorter.of(shorter.count, end) / (shortest.of(shortest.count, end - 1) if shortest else tokens)
        diverges = np.abs(np.log(count / shorter.of(shorter.count, end - 1) / usual)) >= np.log(DIVERGENCE)
        add = lambda values: np.bincount(shorter.at[end - 1], weights=values, minlength=len(shorter.count)).astype(np.int64)
        frequent, turn, begins = shorter.contexts(parts)
        return turn, begins, [add(values)[frequent] for values in (np.ones(len(end)), count, diverges)]

    def asked(row: dict) -> Iterator[pa.RecordBatch]:
        shortest, shorter = None, None
        for length, runs in enumerate(_climb(row, parts, words)):
            if shorter:
                yield _questions(row["block"].as_py(), length, *followed(shortest, shorter, runs))
            shortest, shorter = shorter, runs

    def answer(sums: list[np.ndarray]) -> list[np.ndarray]:
        kinds, listed, diverging = sums
        return [np.where(diverging > 0, kinds, 0), np.where(diverging > 0, listed, 0)]

    packing = lambda kinds, listed, _: [pack(kinds), pack(listed)]
    questions = _joined(encoded, answers).mapInArrow(_each(asked), ASKED)
    return bucketed(_answers(questions, answer, packing, "contexts"), "contexts", "block")


def score_texts(documents: DataFrame) -> DataFrame:
    """Score all documents (doc_id, text, learn) with a model of those to ``learn`` from.

    Returns doc_id, ``learn``, ``n_tokens`` (words and the end), ``n_known`` (those in
    the learned texts), ``train_tokens``, ``base_score`` from word frequencies alone and
    ``score`` from the tree, both log10 probabilities of the text. Null texts are empty;
    a null id stays null; repeated rows are scored each; with nothing to learn from, all
    words are unknown.
    """
    encoded = encode(documents)
    parts = 1 + encoded.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // PART_TOKENS
    answers = [_count_runs(encoded, [], parts, 0)]
    totals = answers[0].agg(*(F.coalesce(f(c), F.lit(0)) for f, c in ((F.sum, "tokens"), (F.sum, "kinds"), (F.max, "numbers")))).first()
    tokens, distinct, turns = totals
    words = turns * parts
    for _ in range(DEPTH):
        answers.append(_count_runs(encoded, answers, parts, words))
    answers.append(_contexts(encoded, answers, parts, words, tokens))

    def followers(answer: dict) -> tuple[np.ndarray, ...]:
        return tuple(unpack(packed, answer["size"]).view(np.int64) for packed in answer["found"])

    def mix(chance: np.ndarray, shorter: Runs, runs: Runs, found: list[np.ndarray], ends: np.ndarray) -> None:
        """Mix what contexts of one length say of the next word into the chances of the words that end a run."""
        kinds, listed = np.zeros((2, len(shorter.count)), np.int64)
        if found:
            frequent, *_ = shorter.contexts(parts)
            kinds[frequent], listed[frequent] = found
        ends[1:] &= shorter.of(kinds > 0)[:-1]
        context = shorter.at[:-1][ends[1:]]
        total = shorter.count + kinds + 1
        # In place, as each of these arrays is as long as the block.
        mixed = chance[ends]
        mixed *= (total - listed)[context]
        mixed += runs.of(runs.count, ends)
        mixed /= total[context]
        chance[ends] = mixed

    def scored(row: dict) -> Iterator[pa.RecordBatch]:
        lengths = row["lengths"].values.to_numpy().astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        place, contexts, shorter = _places(row), row["contexts"].as_py(), None
        for length, runs in enumerate(_climb(row, parts, words)):
            if shorter is None:
                seen = np.add.reduceat(runs.of(runs.count > 0), starts, dtype=np.int64)
                chance = runs.of((runs.count + 0.5) / (tokens + 0.5 * (distinct + 1)))
                base = np.add.reduceat(np.log10(chance), starts)
            else:
                mix(chance, shorter, runs, _found(contexts, length, followers), place >= length)
            shorter = runs
        columns = [
            row["ids"].values,
            row["learn"].values,
            pa.array(lengths),
            pa.array(seen),
            pa.array(np.full(len(lengths), tokens, np.int64)),
            pa.array(base),
            pa.array(np.add.reduceat(np.log10(chance, out=chance), starts)),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return _joined(encoded, answers).mapInArrow(
        _each(scored), "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
