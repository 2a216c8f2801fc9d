"""k-nearest-neighbour graphs of a feature matrix ``(row_id, features array<double>)``.

Rows are assigned to cells around pivot rows (a deterministic hash sample, at most
``MAX_PIVOTS`` of them, so the pivot table sent to tasks has a fixed bound). Distances are only
computed inside ``cogroup().applyInPandas`` tasks that pair the queries routed to one block of
one cell with that block's members; a cell larger than ``max_block`` is split into several
blocks and its queries are copied to each, so no task holds more than ``max_block`` members.

* Approximate search routes each query to its own cell and its ``probes`` nearest cells.
* Exact search starts the same way, takes the k-th distance found as a bound r, and then visits
  every other cell whose triangle-inequality lower bound ``d(q, pivot) - radius`` is within r.
  Cells that cannot hold a closer row are skipped, and the result equals brute force.

Ties are broken by the smaller ``dst``; reported distances are recomputed from the vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_PIVOTS = 4096
#: Numbers in the largest array of a task's search; few members may be looked up by very many queries.
HELD = 4_000_000
EDGE_SCHEMA = "src long, dst long, dist double"


def _features(pdf_col) -> np.ndarray:
    return np.vstack(pdf_col.to_numpy()).astype(np.float64) if len(pdf_col) else np.zeros((0, 0))


def _block_topk(k: int, margin: int = 8):
    """Top-k of every query among one block's members (self excluded, ties by smaller dst).

    Squared distances come from one matrix product; the ``k + margin`` smallest per query are
    re-measured exactly and sorted by (distance, dst). A query whose k-th distance is tied with
    more rows than that window holds is re-done over all of its tied rows. Queries that carry a
    ``bound`` (their k-th distance found so far) only get candidates within it.
    """

    def run(key, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"src": np.zeros(0, np.int64), "dst": np.zeros(0, np.int64), "dist": np.zeros(0)})
        if queries.empty or members.empty:
            return empty
        q = _features(queries["features"])
        m = _features(members["features"])
        qid = queries["row_id"].to_numpy(np.int64)
        mid = members["row_id"].to_numpy(np.int64)
        bounds = queries["bound"].to_numpy(np.float64) if "bound" in queries.columns else None
        m2 = (m * m).sum(axis=1)
        outs = []
        step = max(1, HELD // max(len(m), min(k + margin, len(m)) * m.shape[1]))
        for s in range(0, len(q), step):
            qb = q[s:s + step]
            ib = qid[s:s + step]
            d2 = (qb * qb).sum(axis=1)[:, None] + m2[None, :] - 2.0 * (qb @ m.T)
            np.maximum(d2, 0.0, out=d2)
            d2[ib[:, None] == mid[None, :]] = np.inf
            w = min(k + margin, d2.shape[1])
            idx = np.argpartition(d2, w - 1, axis=1)[:, :w] if w < d2.shape[1] else np.tile(np.arange(d2.shape[1]), (len(qb), 1))
            approx = np.take_along_axis(d2, idx, axis=1)
            diff = m[idx] - qb[:, None, :]
            exact = np.sqrt((diff * diff).sum(axis=2))
            exact[~np.isfinite(approx)] = np.inf
            order = np.lexsort((mid[idx], exact), axis=1)[:, :k]
            dst = np.take_along_axis(mid[idx], order, axis=1)
            dist = np.take_along_axis(exact, order, axis=1)
            kth = np.sort(approx, axis=1)[:, min(k, w) - 1]
            tol = 1e-9 * (1.0 + kth) + 1e-12
            crowded = ((d2 <= (kth + tol)[:, None]).sum(axis=1) > w) & np.isfinite(kth)
            for r in np.nonzero(crowded)[0]:
                cand = np.nonzero(d2[r] <= kth[r] + tol[r])[0]
                diff_r = m[cand] - qb[r]
                ex = np.sqrt((diff_r * diff_r).sum(axis=1))
                o = np.lexsort((mid[cand], ex))[:k]
                dst[r, : len(o)] = mid[cand][o]
                dist[r, : len(o)] = ex[o]
            keep = np.isfinite(dist)
            if bounds is not None:
                b = bounds[s:s + step][:, None]
                keep &= dist <= b * (1 + 1e-9) + 1e-12
            outs.append(pd.DataFrame({"src": np.repeat(ib, dist.shape[1])[keep.ravel()],
                                      "dst": dst.ravel()[keep.ravel()], "dist": dist.ravel()[keep.ravel()]}))
        return pd.concat(outs, ignore_index=True) if outs else empty

    return run


def _assign(pivots: np.ndarray, probes: int):
    """Own cell, distance to its pivot, and the ``probes`` nearest cells of every row."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = _features(pdf["features"])
            d2 = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1)[None, :] - 2.0 * x @ pivots.T
            np.maximum(d2, 0.0, out=d2)
            order = np.argsort(d2, axis=1, kind="stable")[:, :probes]
            own = order[:, 0]
            d_own = np.sqrt(((x - pivots[own]) ** 2).sum(axis=1))
            yield pd.DataFrame({"row_id": pdf["row_id"].to_numpy(np.int64), "features": pdf["features"],
                                "cell": own.astype(np.int32), "d_own": d_own,
                                "probe_cells": [list(map(int, o)) for o in order]})

    return run


def _extra_cells(pivots: np.ndarray, radius: np.ndarray):
    """Cells not probed yet whose lower bound is within the query's current k-th distance."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = _features(pdf["features"])
            d2 = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1)[None, :] - 2.0 * x @ pivots.T
            dist = np.sqrt(np.maximum(d2, 0.0))
            bound = pdf["bound"].to_numpy(np.float64)
            lb = dist - radius[None, :]
            ok = lb <= (bound[:, None] * (1 + 1e-9) + 1e-9)
            cells = []
            for r, probed in enumerate(pdf["probe_cells"]):
                row = ok[r].copy()
                row[list(probed)] = False
                cells.append(list(map(int, np.nonzero(row)[0])))
            yield pd.DataFrame({"row_id": pdf["row_id"].to_numpy(np.int64), "features": pdf["features"],
                                "bound": bound, "cells": cells})

    return run


def _route(queries: DataFrame, cells_col: str, blocks: list[int]) -> DataFrame:
    """One row per (query, cell, block) for every cell listed in ``cells_col``."""
    nb = F.array(*[F.lit(int(b)) for b in blocks])
    extra = ["bound"] if "bound" in queries.columns else []
    q = queries.select("row_id", "features", *extra, F.explode(cells_col).alias("cell"))
    return q.select("row_id", "features", *extra, "cell",
                    F.explode(F.sequence(F.lit(0), F.element_at(nb, F.col("cell") + 1) - 1)).alias("block"))


def _search(routed: DataFrame, members: DataFrame, k: int) -> DataFrame:
    return routed.groupBy("cell", "block").cogroup(members.groupBy("cell", "block")).applyInPandas(
        _block_topk(k), EDGE_SCHEMA)


def _rank(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("src").orderBy("dist", "dst")
    best = cands.dropDuplicates(["src", "dst"]).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return best.select("src", F.col("rank").cast("int"), "dst", "dist")


def knn_graph(matrix: DataFrame, k: int = 15, exact: bool = True, cell_size: int = 1000, probes: int = 3,
              max_block: int = 4000, seed: int = 42) -> DataFrame:
    """(src, rank, dst, dist): each row's k nearest other rows (fewer when n - 1 < k)."""
    pts = matrix.select(F.col("row_id").cast("long").alias("row_id"), "features").persist(StorageLevel.MEMORY_AND_DISK)
    n = pts.count()
    n_cells = max(1, min(MAX_PIVOTS, int(round(n / cell_size))))
    piv_rows = (pts.orderBy(F.xxhash64(F.col("row_id"), F.lit(seed)), "row_id").limit(n_cells)
                .select("features").collect())
    pivots = np.array([r["features"] for r in piv_rows], dtype=np.float64)
    n_cells = len(pivots)
    probes = max(1, min(probes, n_cells))
    assigned = pts.mapInPandas(
        _assign(pivots, probes),
        "row_id long, features array<double>, cell int, d_own double, probe_cells array<int>",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    stats = {r["cell"]: (r["n"], r["radius"]) for r in
             assigned.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("d_own").alias("radius")).collect()}
    sizes = np.array([stats.get(c, (0, 0.0))[0] for c in range(n_cells)])
    radius = np.array([stats.get(c, (0, 0.0))[1] for c in range(n_cells)], dtype=np.float64)
    blocks = [max(1, math.ceil(s / max_block)) for s in sizes]
    nb = F.array(*[F.lit(int(b)) for b in blocks])
    members = assigned.select("row_id", "features", "cell",
                              F.pmod(F.xxhash64("row_id"), F.element_at(nb, F.col("cell") + 1)).cast("int").alias("block"))
    first = _search(_route(assigned, "probe_cells", blocks), members, k).persist(StorageLevel.MEMORY_AND_DISK)
    want = min(k, n - 1)
    bound = _rank(first, k).groupBy("src").agg(F.max("dist").alias("_kth"), F.count(F.lit(1)).alias("_found"))
    bounded = assigned.join(bound, F.col("row_id") == F.col("src"), "left").select(
        "row_id", "features", "probe_cells",
        F.when(F.coalesce(F.col("_found"), F.lit(0)) >= want, F.col("_kth")).otherwise(F.lit(float("inf"))).alias("bound"))
    if not exact:
        # rows whose probed cells held fewer than k others search the remaining cells too, so
        # every row still gets min(k, n - 1) neighbours
        bounded = bounded.where(F.col("bound") == F.lit(float("inf")))
    extra = bounded.mapInPandas(_extra_cells(pivots, radius),
                                "row_id long, features array<double>, bound double, cells array<int>")
    second = _search(_route(extra, "cells", blocks), members, k)
    return _rank(first.unionByName(second), k)
