"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; the hash's top bits name its bin, and a bin keeps
its smallest hash. Empty bins borrow from a full bin drawn at random for each
(optimal densification). The fingerprint packs the low 4 bits of every bin;
the share of equal bins, corrected for bins that agree by chance, estimates the
Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.llm.tables import let, words

SHINGLE = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
KEPT_BITS = 4
PER_LONG = 64 // KEPT_BITS
#: Donors tried for an empty bin before all full bins are ranked for it.
TRIES = 8
LOW_BITS = (1 << (64 - BIN_BITS)) - 1


def _shingles(hashes: Column) -> Column:
    """Hashes of all runs of 5 words, or of the whole text where it has fewer."""
    run = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(SHINGLE)))
    runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE), run)
    return F.when(F.size(hashes) >= SHINGLE, runs).otherwise(F.array(F.xxhash64(hashes)))


def _smallest_by_bin(shingles: Column) -> Column:
    """The smallest hash of every bin, in order of bins; null for an empty bin."""
    bin_of = lambda x: F.shiftright(x, 64 - BIN_BITS)
    # One mark per bin sorts behind all of the bin's hashes, so every bin has a first element.
    marks = F.lit([(b << (64 - BIN_BITS)) | LOW_BITS for b in range(-BINS // 2, BINS // 2)])
    first = lambda ordered: F.filter(ordered, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(ordered, i - 1))))
    unmarked = lambda x: F.when(x.bitwiseAND(F.lit(LOW_BITS)) != LOW_BITS, x)
    return F.transform(let(F.sort_array(F.concat(shingles, marks)), first), unmarked)


def _densified(bins: Column) -> Column:
    """Give each empty bin the hash of a full one, drawn at random for that bin."""
    numbered = F.transform(bins, lambda x, i: F.struct(i.alias("bin"), x.alias("hash")))

    def borrowed(full: Column, x: Column, i: Column) -> Column:
        tried = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
        ranked = F.transform(full, lambda b: F.struct(F.xxhash64(i, b["bin"]).alias("rank"), b["hash"].alias("hash")))
        return F.coalesce(x, *tried, F.array_min(ranked)["hash"])

    return let(
        F.filter(numbered, lambda b: b["hash"].isNotNull()),
        lambda full: F.transform(bins, lambda x, i: borrowed(full, x, i)),
    )


def _packed(bins: Column) -> Column:
    """The low bits of all bins, packed into 64-bit words.

    The bin's number is hashed in, so that bins with the same hash keep
    different bits and two short texts don't agree in all of them by chance.
    """
    mixed = F.transform(bins, lambda x, i: F.xxhash64(x, i))
    low = lambda x: x.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))
    joined = lambda part: F.aggregate(
        part, F.lit(0).cast("long"), lambda done, x: F.shiftleft(done, KEPT_BITS).bitwiseOR(low(x))
    )
    starts = F.sequence(F.lit(1), F.lit(BINS), F.lit(PER_LONG))
    return let(mixed, lambda all_bins: F.transform(starts, lambda start: joined(F.slice(all_bins, start, PER_LONG))))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint of a text, an array of 64-bit words.

    A text without words, null or empty, has an empty fingerprint.
    """
    nothing = F.expr("CAST(array() AS array<bigint>)")
    full = lambda hashes: let(_smallest_by_bin(_shingles(hashes)), lambda bins: let(_densified(bins), _packed))
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    return let(hashes, lambda h: F.when(F.size(h) > 0, full(h)).otherwise(nothing))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints, 0 to 1.

    Two empty fingerprints are alike (1); an empty and a full one are not (0).
    """
    ones = F.lit(int("1" * PER_LONG, 16))

    def unequal(x: Column, y: Column) -> Column:
        z = x.bitwiseXOR(y)
        for shift in (1, 2):
            z = z.bitwiseOR(F.shiftrightunsigned(z, shift))
        return F.bit_count(z.bitwiseAND(ones))

    apart = F.aggregate(F.zip_with(one, other, unequal), F.lit(0), lambda done, n: done + n)
    chance = 1.0 / (1 << KEPT_BITS)
    alike = F.greatest(F.lit(0.0), (1 - apart / F.lit(float(BINS)) - chance) / (1 - chance))
    return F.when(F.size(one) != F.size(other), F.lit(0.0)).when(F.size(one) == 0, F.lit(1.0)).otherwise(alike)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hex digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), PER_LONG, "0")), "")
