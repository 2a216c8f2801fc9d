"""Fingerprints of documents that ignore the order of paragraphs and can be updated in place.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its paragraphs' vectors, each place
modulo 2**60. So two documents with the same paragraphs in any order have equal fingerprints, and adding or removing a
paragraph adds or subtracts its vector. The vector has two parts:

* four 60-bit hashes of the whole paragraph, which tell documents apart;
* for each sentence of the paragraph, 120 hashed bits in lanes of 20 bits, three to a number, and a count. In the sum a lane
  counts the sentences with that bit, and the lanes of two documents correlate as far as they share sentences.

A null text is empty and has one empty paragraph. Equal texts have equal fingerprints; texts of any length are read whole
(likeness holds up to a million sentences a document).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE, LANE, LANES = 4, 20, 3
MODULUS = (1 << LANE * LANES) - 1  # as a mask
LANE_BITS = sum(1 << LANE * i for i in range(LANES))
SEEDS = (1, 2)
N_SUMS = WHOLE + 1 + LANE * len(SEEDS)


def _sum(values: Column, of) -> Column:
    """Sum of ``of(value)`` modulo 2**60; every term is below the modulus, so nothing overflows."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + of(v)).bitwiseAND(MODULUS))


def _hashed(values: Column, seed: int) -> Column:
    return F.transform(values, lambda v: F.xxhash64(F.lit(seed), v))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as an array of longs."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    whole = [_sum(_hashed(paragraphs, 10 + i), lambda h: h.bitwiseAND(MODULUS)) for i in range(WHOLE)]
    return F.concat(F.array(*whole), _sentence_lanes(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?])\x20", -1)))


def _sentence_lanes(sentences: Column) -> Column:
    """The number of sentences, then their hashed bits summed in lanes."""
    hashes = F.transform(sentences, lambda s: F.struct(*[F.xxhash64(F.lit(seed), s).alias(f"h{seed}") for seed in SEEDS]))
    zero = F.array_repeat(F.lit(0).cast("long"), LANE * len(SEEDS) + 1)

    def lanes(h: Column) -> Column:
        bits = [F.shiftrightunsigned(h[f"h{seed}"], i).bitwiseAND(LANE_BITS) for seed in SEEDS for i in range(LANE)]
        return F.array(F.lit(1).cast("long"), *bits)

    return F.aggregate(hashes, zero, lambda total, h: combine(total, lanes(h)))


def combine(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both ``a`` and ``b``."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(MODULUS))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(MODULUS))


def _signed(sums: Column) -> Column:
    """For each lane, the sentences with the bit less those without it."""
    n = F.get(sums, F.lit(WHOLE))
    lanes = F.slice(sums, WHOLE + 2, N_SUMS)
    return F.flatten(F.transform(lanes, lambda s: F.array(*[
        (F.shiftrightunsigned(s, LANE * i).bitwiseAND((1 << LANE) - 1) * 2 - n).cast("double") for i in range(LANES)])))


def likeness(a: Column, b: Column) -> Column:
    """Share of sentences that two fingerprints have in common, from 0 to 1: the correlation of their lanes."""
    terms = F.zip_with(_signed(a), _signed(b), lambda x, y: F.struct((x * y).alias("xy"), (x * x).alias("xx"), (y * y).alias("yy")))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("xy", "xx", "yy")])
    cosine = F.aggregate(terms, zero, lambda s, t: F.struct(*[(s[c] + t[c]).alias(c) for c in ("xy", "xx", "yy")]),
                         lambda s: F.coalesce(F.try_divide(s["xy"], F.sqrt(s["xx"] * s["yy"])), F.lit(0.0)))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def as_hex(sums: Column) -> Column:
    """The fingerprint as text, 15 hexadecimal digits a number."""
    return F.lower(F.array_join(F.transform(sums, lambda s: F.lpad(F.hex(s), LANE * LANES // 4, "0")), ""))
