"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Texts stay UTF-8 bytes. All separators are ASCII, so words can be cut between
bytes, and the hash of a word is a difference of running sums: a few operations
per byte for a whole block of texts, whatever the language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
_RANDOM = np.random.default_rng(20240229)
_BASE = int(_RANDOM.integers(1 << 62, dtype=np.uint64)) * 2 + 1
_STEP = np.uint64(int(_RANDOM.integers(1 << 62, dtype=np.uint64)) * 2 + 1)
#: What each byte adds to a hash, as written and with A-Z in lower case.
_VALUES = _RANDOM.integers(1 << 63, size=256, dtype=np.uint64)
_LOWERED = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.roll(_VALUES, -32), _VALUES)
#: Bytes inside words: all but blank, tab, line feed, vertical tab, form feed, return.
NOT_BLANK = ~np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Bytes inside words without punctuation: ASCII letters, and all characters beyond ASCII.
LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) < length:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(max(length, BLOCK_BYTES), base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all 64."""
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        values = (values ^ (values >> np.uint64(33))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(
    raw: np.ndarray, offsets: np.ndarray, lower: bool = False, inside: np.ndarray = NOT_BLANK
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, their first bytes, and where each text's words begin."""
    word = inside[raw]
    before, after = np.zeros(len(raw) + 1, bool), np.zeros(len(raw) + 1, bool)
    before[1:], after[:-1] = word, word
    before[offsets] = False  # a text begins
    after[offsets] = False
    begins = np.flatnonzero(word & ~before[:-1])
    ends = np.flatnonzero(word & ~after[1:]) + 1
    up, down = _power_table(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWERED if lower else _VALUES)[raw] * up[: len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[begins]) * down[begins]) if len(begins) else np.zeros(0, np.uint64)
    return hashes, begins, np.searchsorted(begins, offsets)


def substring_hashes(raw: np.ndarray) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """A function that hashes the bytes from each of some places on, given how many."""
    up, down = _power_table(len(raw))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return lambda starts, length: mixed((sums[starts + length] - sums[starts]) * down[starts])


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``BLOCK_BYTES`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES)))
        yield start, end
        start = end


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by first word, texts not regarded."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total = hashes[: len(hashes) - length + 1].copy()
    for k in range(1, length):
        total = total * _STEP + hashes[k : len(hashes) - length + 1 + k]
    return mixed(total)


def text_of(words: np.ndarray) -> np.ndarray:
    """The number of each word's text, from where the texts' words begin."""
    return np.repeat(np.arange(len(words) - 1), np.diff(words))


def stands_earlier(keys: list[np.ndarray], order: list[np.ndarray]) -> np.ndarray:
    """Whether a row with equal keys is before each row in ``order``."""
    by = np.lexsort([*order[::-1], *keys[::-1]])
    new = np.ones(len(by), bool)
    new[1:] = np.any([k[by[1:]] != k[by[:-1]] for k in keys], axis=0)
    first = by[new][np.cumsum(new) - 1]
    repeats = np.empty(len(by), bool)
    repeats[by] = np.any([o[by] != o[first] for o in order], axis=0)
    return repeats
