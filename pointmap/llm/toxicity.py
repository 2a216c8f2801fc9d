"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

Features are the distinct words, word beginnings (so that inflected forms count together), word pairs and pairs
with one word between them of a whole text, hashed into 2**bits places. Each shard of the labelled rows is learned by FTRL-proximal gradient steps: every
coordinate has its own learning rate, and the L1 term keeps most weights at exactly 0. The shards' weights
are averaged, so learning spreads over the cluster and what reaches the driver is one short vector of at
most 2**bits weights. Learning reads about ``max_rows`` labelled rows, chosen by a hash of their id; scoring reads all.

Nulls and empty texts are scored from the intercept alone. Rows without a label are not learned from; a text
labelled twice counts twice. With no labelled rows every score is 0.5. Repeated rows get equal scores, and
all columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.session import materialize
from pointmap.llm.wordhash import text_blocks, word_hashes

#: Words are runs of letters, digits and bytes of other scripts; A-Z count as a-z.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = [*range(48, 58), *range(97, 123), *range(128, 256)]
LETTERS[65:91] = range(97, 123)
#: Inflected forms share what comes before this byte.
STEM = 5
MIX = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all features of a block of texts, with the number of their text."""
    h, text, stems = word_hashes(data, offsets, LETTERS, STEM)
    kinds = [(h, text), (stems + MIX[0], text)]
    for gap in (1, 2):
        same = text[gap:] == text[:-gap]
        kinds.append(((h[:-gap] * MIX[gap] + h[gap:])[same], text[gap:][same]))
    places = np.concatenate([(k * MIX[0]) >> np.uint64(64 - bits) for k, _ in kinds]).astype(np.int64)
    return places, np.concatenate([t for _, t in kinds])


def _ftrl(rows: list[tuple[np.ndarray, int]], bits: int, epochs: int, alpha: float, beta: float, l1: float,
          l2: float) -> np.ndarray:
    """Weights after ``epochs`` passes; the last one is the intercept, which is not shrunk."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(0)
    shrink = np.full(size, l1)
    shrink[-1] = 0

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        return -np.sign(zi) * np.maximum(np.abs(zi) - shrink[at], 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, label = rows[i]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[at]
            after = before + g * g
            z[at] += g - (np.sqrt(after) - np.sqrt(before)) / alpha * w
            n[at] = after
    return weights(np.arange(size))


def fit_toxicity(labelled: DataFrame, bits: int = 20, rows_per_shard: int = 8192, epochs: int = 3, alpha: float = 1.0,
                 beta: float = 1.0, l1: float = 4.0, l2: float = 0.1) -> dict[int, float]:
    """Learn from ``labelled`` (text, label 0 or 1); returns the weights that are not 0 by place."""
    labelled = materialize(labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label")))
    shards = max(1, -(-labelled.count() // rows_per_shard))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            labels = iter(batch.column(1).to_pylist())
            for data, offsets in text_blocks(batch.column(0)):
                places, text = _features(data, offsets, bits)
                keys = np.unique((text << bits) + places)
                cuts = np.searchsorted(keys, np.arange(1, len(offsets) - 1) << bits)
                for own in np.split(keys & ((1 << bits) - 1), cuts):
                    rows.append((np.append(own, 1 << bits).astype(np.int32), next(labels)))
        if rows:
            w = _ftrl(rows, bits, epochs, alpha, beta, l1, l2)
            at = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(w[at])], names=["place", "weight"])

    parts = labelled.repartition(shards).mapInArrow(learn, "place long, weight double")
    return {r.place: r.weight for r in parts.groupBy("place").agg((F.sum("weight") / shards).alias("weight")).collect()}


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """The texts of about ``max_rows`` of the ``labels`` (doc_id, label), found without moving the other documents."""
    share = min(1.0, max_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxicity_score(text: Column, weights: dict[int, float], bits: int = 20) -> Column:
    """Probability that ``text`` is toxic."""
    at, values = np.array(list(weights), np.int64), np.array(list(weights.values()))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        w = np.zeros((1 << bits) + 1)
        w[at] = values
        for texts in batches:
            sums = []
            for data, offsets in text_blocks(texts):
                places, text = _features(data, offsets, bits)
                known = w[places] != 0
                keys = np.unique((text[known] << bits) + places[known])
                total = np.bincount(keys >> bits, w[keys & ((1 << bits) - 1)], minlength=len(offsets) - 1)
                sums.append(1 / (1 + np.exp(-np.clip(total + w[-1], -35, 35))))
            yield pa.array(np.concatenate(sums) if sums else np.zeros(0))

    return score(text)
