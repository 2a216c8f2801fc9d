"""Unit tests of the operators on small inputs built here, including odd rows."""

from __future__ import annotations

import csv
import io
import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pointmap.functions.values import shortest_float_text, size_text
from pointmap.operators import knn as knn_ops
from pointmap.operators import pca as pca_ops
from pointmap.operators import prepare as prep


def test_size_text(spark):
    rows = [(None,), (0,), (512,), (1024,), (1536,), (1048576,), (52428800,), (3 * 1024 ** 4,)]
    df = spark.createDataFrame(rows, "b bigint")
    got = [r[0] for r in df.select(size_text(F.col("b"))).collect()]
    assert got == [None, "0 B", "512.0 B", "1.0 KB", "1.5 KB", "1.0 MB", "50.0 MB", "3.0 TB"]


def test_float_text_matches_python_repr(spark):
    values = [1.5, 10.0, -7.666, 1e-05, 1.5e-07, 1e16, 123456789.0, 0.00015, -0.0, 0.0, 2.0, 0.001, 12345678.9]
    df = spark.createDataFrame([(v,) for v in values] + [(float("nan"),)], "v double")
    got = [r[0] for r in df.select(shortest_float_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values] + [None]


def _lines(spark, rid, texts):
    return spark.createDataFrame([(rid, i, t) for i, t in enumerate(texts)], "resource_id string, line_no long, line string")


def test_preparation_edge_cases(spark):
    rows = [(1, 1.0, 10, 0.1, None, "u", True), (2, None, 20, 0.1, None, "v", False),
            (3, 3.0, 30, 0.1, None, None, True), (4, 2.0, 40, 0.1, None, "u", False)]
    df = spark.createDataFrame(rows, "row_id long, a double, b long, const double, empty double, cat string, flag boolean")
    matrix, model = prep.feature_matrix(df, "row_id", None, None)
    assert model.names == ["a", "b", "const", "empty", "cat_u", "cat_v", "flag_False", "flag_True"]
    got = {r.row_id: r.features for r in matrix.collect()}
    s2, s5 = math.sqrt(2), math.sqrt(5)
    expect = {
        1: [-s2, -3 / s5, 0, 0, 1, -1 / math.sqrt(3), -1, 1],
        2: [0, -1 / s5, 0, 0, -1, math.sqrt(3), 1, -1],
        3: [s2, 1 / s5, 0, 0, -1, -1 / math.sqrt(3), -1, 1],
        4: [0, 3 / s5, 0, 0, 1, -1 / math.sqrt(3), 1, -1],
    }
    for k, v in expect.items():
        assert np.allclose(got[k], v)


def test_feature_errors(spark):
    only_text = spark.createDataFrame([(1, "a", "b"), (2, "c", "d")], "row_id long, a string, b string")
    with pytest.raises(prep.PreparationError):
        prep.feature_matrix(only_text, "row_id")
    one = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "row_id long, value long")
    with pytest.raises(prep.PreparationError):
        prep.feature_matrix(one, "row_id")
    inf = spark.createDataFrame([(1, 1.0, 2.0), (2, float("inf"), 3.0)], "row_id long, a double, b double")
    with pytest.raises(prep.PreparationError, match="'a'"):
        prep.feature_matrix(inf, "row_id")


def test_sample_is_exact_and_partition_free(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "row_id")
    a = sorted(r.row_id for r in prep.sample_rows(df, "row_id", 300, 7).collect())
    b = sorted(r.row_id for r in prep.sample_rows(df.repartition(13), "row_id", 300, 7).collect())
    assert len(a) == 300 and a == b
    assert prep.sample_rows(df, "row_id", 5000).count() == 2000


def test_pca_by_hand(spark):
    rows = [(1, [1.0, 1.0]), (2, [2.0, 3.0]), (3, [3.0, 2.0]), (4, [4.0, 4.0])]
    m = spark.createDataFrame(rows, "row_id long, features array<double>")
    # standardise with population std as the pipeline does
    x = np.array([r[1] for r in rows])
    z = (x - x.mean(0)) / x.std(0)
    m = spark.createDataFrame([(r[0], list(map(float, zz))) for r, zz in zip(rows, z)], "row_id long, features array<double>")
    fit = pca_ops.fit_pca(m, 2)
    assert np.allclose(fit.variances, [2.4, 0.8 / 3])
    got = {r.row_id: (r.x, r.y) for r in pca_ops.pca(m, 2).collect()}
    assert got == {1: (-1.897, 0.0), 2: (0.0, -0.632), 3: (0.0, 0.632), 4: (1.897, 0.0)}
    white = {r.row_id: (r.x, r.y) for r in pca_ops.pca(m, 2, whiten=True).collect()}
    assert white == {1: (-1.225, 0.0), 2: (0.0, -1.225), 3: (0.0, 1.225), 4: (1.225, 0.0)}


def _clusters(spark, n_per=60, dims=5, seed=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 8, size=(4, dims))
    rows, labels = [], []
    rid = 0
    for c in range(4):
        for _ in range(n_per):
            rid += 1
            rows.append((rid, list(map(float, centers[c] + rng.normal(0, 1, dims))), str(c)))
    # a duplicate row under a new id
    rows.append((rid + 1, rows[0][1], rows[0][2]))
    return spark.createDataFrame(rows, "row_id long, features array<double>, label string"), rows


def test_knn_exact_matches_brute_force(spark):
    m, rows = _clusters(spark)
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    got = knn_ops.knn_graph(m, 7, exact=True, cell_size=20, max_block=15).collect()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    by_src = {}
    for r in got:
        by_src.setdefault(r.src, []).append((r.rank, r.dst, r.dist))
    for i, v in enumerate(ids):
        order = np.lexsort((ids, d[i]))[:7]
        mine = sorted(by_src[v])
        assert [t[1] for t in mine] == list(ids[order])
        assert np.allclose([t[2] for t in mine], d[i, order])


def test_knn_approximate_recall(spark):
    m, rows = _clusters(spark)
    x = np.array([r[1] for r in rows])
    ids = np.array([r[0] for r in rows])
    got = knn_ops.knn_graph(m, 10, exact=False, cell_size=20, probes=4).collect()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(d, np.inf)
    pos = {v: i for i, v in enumerate(ids)}
    found = {}
    for r in got:
        found.setdefault(r.src, []).append(r)
    recall = []
    for i, v in enumerate(ids):
        kth = np.sort(d[i])[9]
        mine = found[v]
        assert len(mine) == 10 and len({r.dst for r in mine}) == 10 and v not in {r.dst for r in mine}
        assert all(abs(r.dist - d[i, pos[r.dst]]) < 1e-9 for r in mine)
        recall.append(sum(d[i, pos[r.dst]] <= kth + 1e-12 for r in mine) / 10)
    assert np.mean(recall) >= 0.95


def _neighbour_label_accuracy(pos, labels):
    d = ((pos[:, None] - pos[None]) ** 2).sum(-1)
    np.fill_diagonal(d, np.inf)
    nn = d.argmin(1)
    return np.mean([labels[i] == labels[nn[i]] for i in range(len(labels))])


def _divergence(y, p):
    q = 1 / (1 + ((y[:, None] - y[None]) ** 2).sum(-1))
    np.fill_diagonal(q, 0)
    q /= q.sum()
    return (p[p > 0] * np.log(p[p > 0] / q[p > 0])).sum()


def _exact_tsne(p, steps=1000, exaggerated=250):
    """Plain gradient steps over all pairs."""
    n = len(p)
    y = np.random.default_rng(0).normal(0, 1e-4, (n, 2))
    step, gains = np.zeros_like(y), np.ones_like(y)
    for t in range(steps):
        early = t < exaggerated
        apart = y[:, None] - y[None]
        u = 1 / (1 + (apart ** 2).sum(-1))
        np.fill_diagonal(u, 0)
        grad = 4 * (((12 if early else 1) * p - u / u.sum()) * u)[:, :, None] * apart
        grad = grad.sum(1)
        gains = np.maximum(np.where(np.sign(grad) == np.sign(step), gains * 0.8, gains + 0.2), 0.01)
        step = (0.5 if early else 0.8) * step - max(n / 48, 50) * gains * grad
        y = y + step
    return y


def test_knn_approximate_always_fills_k(spark):
    m, rows = _clusters(spark, n_per=10)
    got = knn_ops.knn_graph(m, 8, exact=False, cell_size=2, probes=1).collect()
    per = {}
    for r in got:
        per.setdefault(r.src, set()).add(r.dst)
    assert len(per) == len(rows)
    assert all(len(v) == 8 for v in per.values())


def test_many_queries_of_a_small_cell_take_bounded_memory():
    draw = np.random.default_rng(1)
    queries, members = (pd.DataFrame({"row_id": np.arange(n) + first, "features": list(draw.normal(size=(n, 12)))}) for n, first in ((20000, 100), (60, 0)))
    tracemalloc.start()
    try:
        found = knn_ops._block_topk(60)(None, queries, members)
        assert tracemalloc.get_traced_memory()[1] < 250e6
    finally:
        tracemalloc.stop()
    assert len(found) == 20000 * 60
