"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their id. Rounds of counting find the borders between shards:
each round counts the exact bytes below a few candidate keys in every partition, adds the counts up, and looks closer
around each border until it is within the tolerance. Only then do the rows move, once. Equal texts are neighbours in
this order, and a border passes between groups of equal texts where the tolerance allows; only a group too large for
that is split.

A null text has no bytes; every document counts one byte more than its text. Repeated rows are kept, each with its own
slot. An empty table gives no rows. All columns are kept, except those named like an added one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointmap.session import materialize

WITHIN = 24  # bits of the key that order the rows of one text
TOP = 1 << 63


def document_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _key(doc_id: Column, text: Column) -> Column:
    group = F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), WITHIN + 1)
    return F.shiftleft(group, WITHIN).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 64 - WITHIN))


def _sizes_below(rows: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Bytes of the rows whose key is below each of the sorted ``probes``, and of all rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            np.add.at(total, np.searchsorted(probes, batch.column(0).to_numpy(), "right"), batch.column(1).to_numpy())
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], names=["bin", "size"])

    sums = np.zeros(len(probes) + 1, np.int64)
    for r in rows.select("key", "size").mapInArrow(count, "bin long, size long").groupBy("bin").agg(F.sum("size").alias("size")).collect():
        sums[r.bin] = r["size"]
    return np.cumsum(sums)


def find_borders(rows: DataFrame, parts: int, tolerance: float, probes: int = 32) -> np.ndarray:
    """Keys that cut ``rows`` (key, size) into ``parts`` runs of nearly equal size.

    A border is done once the bytes below it are within ``tolerance`` of a part from their aim.
    """
    total = int(_sizes_below(rows, np.zeros(0, np.int64))[-1])
    aims = [total * i / parts for i in range(1, parts)]
    near = tolerance * total / parts
    spans = [(0, TOP - 1)] * len(aims)
    borders: list[int | None] = [None] * len(aims)
    while None in borders:
        tries = set()
        for border, (low, high) in zip(borders, spans, strict=True):
            if border is None:
                step = 1 << WITHIN if (high - low) >> WITHIN > 1 else 1  # between groups first, then inside one
                tries |= {min(high, max(low, (low + (high - low) * k // probes) // step * step)) for k in range(probes + 1)}
        keys = np.array(sorted(tries), np.int64)
        below = _sizes_below(rows, keys)[:-1]
        for i, aim in enumerate(aims):
            if borders[i] is None:
                low, high = spans[i]
                own = np.flatnonzero((keys >= low) & (keys <= high))
                best = own[np.argmin(np.abs(below[own] - aim))]
                left, right = own[below[own] <= aim], own[below[own] > aim]
                closer = (int(keys[left[-1]]) if len(left) else low, int(keys[right[0]]) if len(right) else high)
                if abs(below[best] - aim) <= near or closer == spans[i] or closer[1] - closer[0] <= 1:
                    borders[i] = int(keys[best])
                spans[i] = closer
    return np.array(borders, np.int64)


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", tolerance: float = 0.01,
                    rows_per_part: int = 1_000_000, bytes_per_part: int = 32 << 20) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard counted from 0 without gaps.

    Shards of more than ``rows_per_part`` rows or ``bytes_per_part`` bytes are cut into parts, so that no task orders a whole shard.
    """
    docs = docs.drop("shard", "slot", "part")
    key = _key(F.col(id_col), F.col(text_col))
    rows = materialize(docs.select(key.alias("key"), document_size(F.col(text_col)).alias("size")))
    count, size = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    per_shard = max(1, -(-count // (shards * rows_per_part)), -(-size // (shards * bytes_per_part)))
    borders = find_borders(rows, shards * per_shard, tolerance)

    @F.arrow_udf("int")
    def part_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, keys.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    counts = np.zeros(shards * per_shard, np.int64)
    for r in rows.groupBy(part_of("key").alias("part")).count().collect():
        counts[r.part] = r["count"]
    by_shard = counts.reshape(shards, per_shard)
    offsets = (np.cumsum(by_shard, axis=1) - by_shard).ravel().tolist()
    place = F.row_number().over(Window.partitionBy("part").orderBy("shard_key", id_col)) - 1
    placed = docs.withColumn("shard_key", key).withColumn("part", part_of("shard_key"))
    slot = F.get(F.array(*[F.lit(x) for x in offsets]), F.col("part")) + place
    return placed.withColumn("slot", slot.cast("long")).withColumn(
        "shard", F.floor(F.col("part") / per_shard).cast("int")).drop("part", "shard_key")
