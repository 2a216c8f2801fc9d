"""Near-duplicate documents by SimHash fingerprints and a binary trie join.

A fingerprint has 64 bits, each set when it is set in more than half of the hashes of the text's word shingles.
Documents link when their fingerprints differ in at most ``max_bits`` bits. The links come from joining a binary
trie of the distinct fingerprints with itself: pairs of nodes descend together, their differing bits add up,
and a pair is dropped once it has more than ``max_bits``.

To spread the trie over the cluster, it is built once for each of ``max_bits + 1`` rotations of the bits. In one of
them any two linked fingerprints agree on the leading block of bits, so subtrees below the leading blocks are joined
on their own and no link is lost. Subtrees with more than ``crowded`` fingerprints are dealt out once more by the same
rule on their remaining bits. A subtree's links are merged at once and leave as one link per fingerprint, so dense
groups of copies never emit all their pairs.

Nulls and texts without words have fingerprint 0, which links like any other. Repeated rows and equal texts share a
fingerprint and a component. An empty table gives no rows. All columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.operators.components import connected_components
from pointmap.session import materialize

BITS = 64
FRONTIER = 1 << 19
LEAF_PAIRS = 32


def _fingerprint(text: bytes, shingle: int, seed: int) -> int:
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    digest, votes, n = xxhash.xxh64_digest, np.zeros(BITS, np.int64), len(words) - shingle + 1
    for first in range(0, n, 1 << 16):  # bounded memory for very long texts
        own = words[first:first + (1 << 16) + shingle - 1]
        hashes = b"".join([digest(b" ".join(x), seed) for x in zip(*(own[i:] for i in range(shingle)), strict=False)])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes())


def simhash(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """The SimHash fingerprint of ``text`` as a long: XXH64 over shingles of words split at ASCII white space."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [_fingerprint(t or b"", shingle, seed) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(text)


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give the groups of ``i`` and ``j`` the smaller label, in place."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label[:] = label[label]


def trie_join(values: np.ndarray, fixed: np.ndarray, max_bits: int) -> np.ndarray:
    """Group sorted, distinct 64-bit ``values`` that link below equal ``fixed`` numbers; returns a position per group.

    ``fixed`` numbers the subtrees in which values may meet and does not decrease.
    """
    label = np.arange(len(values))
    ones = {}
    starts = np.flatnonzero(np.r_[True, fixed[1:] != fixed[:-1]]) if len(values) else np.zeros(0, np.int64)
    stops = np.r_[starts[1:], len(values)]
    wide = stops - starts > 1
    starts, stops = starts[wide], stops[wide]
    stack = [(0, np.stack([starts, stops, starts, stops, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, half:]), (bit, pairs[:, :half])]
            continue
        breaks = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        a, a_end, b, b_end, _ = pairs
        merged = (breaks[a] == breaks[a_end - 1]) & (breaks[b] == breaks[b_end - 1]) & (label[a] == label[b])
        pairs = pairs[:, ~merged]
        a, a_end, b, b_end, off = pairs
        n = (a_end - a) * (b_end - b)
        few = (n <= LEAF_PAIRS) | (bit == BITS)
        if few.any():
            a, a_end, b, b_end, n = a[few], a_end[few], b[few], b_end[few], n[few]
            k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wide = np.repeat(b_end - b, n)
            i, j = np.repeat(a, n) + k // wide, np.repeat(b, n) + k % wide
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            _merge(label, i[near], j[near])
            pairs = pairs[:, ~few]
        if not pairs.shape[1]:
            continue
        if bit not in ones:
            ones[bit] = np.r_[0, np.cumsum((values >> np.uint64(BITS - 1 - bit)) & np.uint64(1)).astype(np.int64)]
        a, a_end, b, b_end, off = pairs
        a_cut, b_cut = a_end - (ones[bit][a_end] - ones[bit][a]), b_end - (ones[bit][b_end] - ones[bit][b])
        own = (a == b) & (a_end == b_end)  # a node beside itself: its crossing pairs come once
        down = np.concatenate([
            np.stack([a, a_cut, b, b_cut, off]), np.stack([a_cut, a_end, b_cut, b_end, off]),
            np.stack([a, a_cut, b_cut, b_end, off + 1]), np.stack([a_cut, a_end, b, b_cut, off + 1])[:, ~own]], axis=1)
        keep = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= max_bits)
        keep &= ~((down[0] == down[2]) & (down[1] == down[3]) & (down[1] - down[0] == 1))
        stack.append((bit + 1, down[:, keep]))
    return label


def _join_subtrees(max_bits: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not columns:
            return
        subtree = np.concatenate([c[0] for c in columns])
        value = np.concatenate([c[1] for c in columns]).view(np.uint64)
        order = np.lexsort((value, subtree))
        subtree, value = subtree[order], value[order]
        label = trie_join(value, subtree, max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield pa.RecordBatch.from_arrays([pa.array(value[linked].view(np.int64)), pa.array(value[label[linked]].view(np.int64))],
                                         names=["a", "b"])
    return join


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3, crowded: int = 1 << 17) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprints`` (fingerprint) within ``max_bits`` bits of each other."""
    blocks = max_bits + 1

    def dealt(width: int, done: int) -> Column:
        """A subtree for each block of the bits after the ``done``-th: its number and the value of its bits."""
        size = width // blocks
        parts = [F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("turned", done + i * size), BITS - size).alias("head"))
                 for i in range(blocks)]
        return F.explode(F.array(*parts))

    rows = fingerprints.select("fingerprint", F.col("fingerprint").alias("turned")).select("fingerprint", dealt(BITS, 0).alias("k"))
    rows = rows.select("fingerprint", F.xxhash64("k.block", "k.head").alias("subtree"), "k.block")
    full = materialize(rows.groupBy("subtree").count().where(F.col("count") > crowded).select("subtree"))
    size = BITS // blocks
    # The bits outside the shared block, moved to the front, are dealt out by the same rule.
    turned = F.expr(f"shiftleft(fingerprint, cast((block + 1) * {size} as int)) | "
                    f"case when block + 1 < {blocks} then shiftrightunsigned(fingerprint, cast({BITS} - (block + 1) * {size} as int)) else fingerprint end")
    again = (rows.join(full, "subtree").withColumn("turned", turned)
             .select("fingerprint", "subtree", dealt(BITS - size, 0).alias("k"))
             .select("fingerprint", F.xxhash64("subtree", "k.block", "k.head").alias("subtree")))
    rows = rows.join(full, "subtree", "left_anti").select("fingerprint", "subtree").unionByName(again)
    return (rows.select("subtree", "fingerprint").repartition("subtree")
            .mapInArrow(_join_subtrees(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """One row per document: id, fingerprint and component_id, the smallest id of the linked documents."""
    docs = materialize(docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle).alias("fingerprint")))
    distinct = materialize(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    groups = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    lowest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = groups.join(lowest, "root").select("fingerprint", "component_id")
    groups = distinct.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return docs.join(groups, "fingerprint").select(F.col("doc_id").alias(id_col), "fingerprint", "component_id")
