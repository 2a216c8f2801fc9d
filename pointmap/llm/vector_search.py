"""Nearest neighbours through a permutation index.

A vector is described by the order in which it sees a fixed set of pivots, its nearest first. The index is a table with
one row per shard of vectors, copies kept once; each row holds an inverted file for every pivot, listing the vectors that have the pivot among their nearest
and at which place. Queries are compared with all vectors by how far apart the places are, summed over the pivots (the footrule distance). The closest
``share`` of every shard by that measure is then ranked by exact inner product.

Every row is indexed; only the pivots come from a sample of bounded size. Each pair of a shard and a block of queries is
worked on alone, so neither all vectors nor all queries meet in one place. A shard is copied for each block of queries, and
is far larger than a query. Blocks are therefore as large as a task can hold, unless cores would stand idle.

Vectors that are null, all zeros, or hold null or non-finite components take no part, and neither do rows without an id. Shorter vectors count
as filled up with zeros. Of several vectors under one id, the first in order counts. Equal scores go to the smaller id. An
empty table has no neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointmap.session import materialize

#: Components and vectors held by one shard at most, and by one block of queries: what a task keeps in memory.
SHARD_VALUES = 1 << 20
SHARD_ROWS = 1 << 14
#: Queries that a task compares with its shard at a time, and the smallest block.
QUERIES_AT_ONCE = 1024
#: Places are told apart in steps of so many.
STEP = 40
SHARD_SCHEMA = "shard int, ids array<long>, id_start array<long>, vectors array<double>, pivot_start array<long>, members array<short>, places array<short>"
FOUND_SCHEMA = "query_id long, id long, score double"


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector array<double>): one finite vector that is not all zeros for each id."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).groupBy("id").agg(F.min("vector").alias("vector"))


class PivotOrder:
    """Places of a fixed set of pivots as seen from a vector.

    Vectors get one more component that makes them all equally long. The pivot seen first is then the one
    with the largest inner product whatever the lengths are. Queries have 0 there.
    """

    def __init__(self, pivots: np.ndarray, longest: float, depth: int) -> None:
        self.longest, self.depth = longest, min(depth, len(pivots))
        self.pivots = np.column_stack([pivots, self._filling(pivots)])

    def _filling(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest ** 2 - (vectors ** 2).sum(1), 0))

    def nearest(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Numbers of the nearest pivots of every vector, nearest first."""
        seen = vectors @ self.pivots[:, :-1].T
        if not query:
            seen += np.outer(self._filling(vectors), self.pivots[:, -1])
        return np.argsort(-seen, axis=1, kind="stable")[:, :self.depth]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros to ``width``."""
    column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class PermutationIndex:
    """Inverted files of pivots over all vectors of a table (id, vector), as made by ``usable_vectors``."""

    def __init__(self, vectors: DataFrame, pivots: int = 256, depth: int = 160, seed: int = 42) -> None:
        squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        size = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(squares))).first()
        self.width = size[1] or 1
        chosen = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) <= (1 << 20) * 4 * pivots / max(1, size[0])
        sample = vectors.where(chosen).groupBy("vector").agg(F.min(F.xxhash64("id", F.lit(seed))).alias("draw")).orderBy("draw").limit(pivots).toArrow()
        self.order = PivotOrder(_matrix(sample["vector"], self.width), size[2] or 1.0, depth)
        self.shard_count = self.parts(size[0])
        shard = F.pmod(F.xxhash64("id"), F.lit(self.shard_count)).cast("int")
        self.shards = materialize(vectors.withColumn("shard", shard).groupBy("shard").applyInArrow(self._post(), SHARD_SCHEMA))

    def parts(self, rows: int) -> int:
        """How many parts keep ``rows`` vectors within the limits of a task."""
        return max(1, -(-rows * self.width // SHARD_VALUES), -(-rows // SHARD_ROWS))

    def query_blocks(self, queries: int, cores: int) -> int:
        """Blocks for so many queries: no more than they need, or than keep all cores busy."""
        return max(self.parts(queries), min(-(-queries // QUERIES_AT_ONCE), -(-2 * cores // self.shard_count)))

    def _post(self):
        """Write the inverted files of one shard."""
        order, width = self.order, self.width

        def post(rows: pa.Table) -> pa.Table:
            vectors, owner = np.unique(_matrix(rows["vector"], width), axis=0, return_inverse=True)
            by_vector = np.lexsort((rows["id"].to_numpy(), owner))
            near = order.nearest(vectors)
            by_pivot = np.argsort(near.ravel(), kind="stable")
            lists = {"ids": rows["id"].to_numpy()[by_vector], "id_start": _starts(owner, len(vectors)), "vectors": vectors.ravel(),
                     "pivot_start": _starts(near.ravel(), len(order.pivots)), "members": (by_pivot // near.shape[1]).astype(np.int16),
                     "places": (by_pivot % near.shape[1]).astype(np.int16)}
            return pa.table({"shard": rows["shard"][:1], **{name: pa.array([values]) for name, values in lists.items()}})

        return post

    def search(self, queries: DataFrame, k: int = 20, share: float = 0.25) -> DataFrame:
        """(query_id, rank, id, score): for each of the ``queries`` (id, vector) the ``k`` nearest vectors with another id."""
        blocks = self.query_blocks(queries.count(), queries.sparkSession.sparkContext.defaultParallelism)
        block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
        asked = queries.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(self.shard_count - 1))))
        shards = self.shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = asked.groupBy("shard", "block").cogroup(shards.groupBy("shard", "block")).applyInArrow(self._rank(k, share), FOUND_SCHEMA)
        nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

    def _rank(self, k: int, share: float):
        """The k best of one shard for each query of one block."""
        order, width = self.order, self.width

        def rank(queries: pa.Table, shards: pa.Table) -> pa.Table:
            out = []
            if queries.num_rows and shards.num_rows:
                shard = {name: shards[name].combine_chunks().flatten().to_numpy() for name in shards.column_names if name not in ("shard", "block")}
                ids, first, vectors = shard["ids"], shard["id_start"], shard["vectors"].reshape(-1, width)
                pivot = np.repeat(np.arange(len(order.pivots)), np.diff(shard["pivot_start"]))
                codes = place_codes(shard["members"], pivot, shard["places"], (len(vectors), len(order.pivots)), order.depth)
                for at in range(0, queries.num_rows, QUERIES_AT_ONCE):
                    part = queries.slice(at, QUERIES_AT_ONCE)
                    asked = _matrix(part["vector"], width)
                    near = order.nearest(asked, query=True)
                    depth = near.shape[1]
                    own = place_codes(np.repeat(np.arange(len(asked)), depth), near.ravel(), np.tile(np.arange(depth), len(asked)),
                                      (len(asked), len(order.pivots)), depth)
                    for query, vector, agreement in zip(part["id"].to_pylist(), asked, own @ codes.T, strict=True):
                        found, scores = _best(query, vector, agreement, ids, first, vectors, k, share)
                        out.append((np.full(len(found), query), found, scores))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
            return pa.table(dict(zip(("query_id", "id", "score"), columns, strict=True)))

        return rank


def _best(query: int, vector: np.ndarray, agreement: np.ndarray, ids: np.ndarray, first: np.ndarray, vectors: np.ndarray, k: int,
          share: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows for one query, among the vectors of a shard that agree most with it."""
    n = len(vectors)
    budget = min(n, max(int(n * share), 4 * k) + 1)
    apart = np.arange(n) - agreement.astype(np.int64) * n
    close = np.flatnonzero(apart <= np.partition(apart, budget - 1)[budget - 1])
    scores = np.einsum("ij,j->i", vectors[close], vector)
    if budget > k + 1:
        high = scores >= np.partition(scores, -k - 1)[-k - 1]
        close, scores = close[high], scores[high]
    best = np.lexsort((ids[first[close]], -scores))[:k + 1]
    # Copies of these vectors share their score.
    owned = [ids[first[v]:first[v + 1]][:k + 1] for v in close[best]]
    found, scores = np.concatenate(owned), np.repeat(scores[best], [len(o) for o in owned])
    best = np.lexsort((found, -scores))
    best = best[found[best] != query][:k]
    return found[best], scores[best]


def _starts(numbers: np.ndarray, n: int) -> np.ndarray:
    """Where the entries of each of ``n`` numbers start once they are sorted, and the end."""
    return np.concatenate([[0], np.cumsum(np.bincount(numbers, minlength=n))])


def place_codes(rows: np.ndarray, pivots: np.ndarray, places: np.ndarray, shape: tuple[int, int], depth: int) -> np.ndarray:
    """One row of zeros and ones for each vector, so that products of rows give their footrule distance.

    Counted from the end of the list, a pivot's place is c (0 where it is not listed), and the vector has a one for every step
    below c. The product of two rows then sums up min(c, c') over all pivots, in steps. All lists are equally long, so
    the distance, the sum of ``|c - c'|``, is a constant less twice that sum.
    """
    codes = np.zeros((*shape, -(-depth // STEP)), np.float32)
    for step in range(codes.shape[2]):
        above = depth - places > step * STEP
        codes[rows[above], pivots[above], step] = 1
    return codes.reshape(shape[0], -1)
