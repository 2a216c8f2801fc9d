from __future__ import annotations

import numpy as np
import pytest

from pointmap.llm import vector_search
from pointmap.llm.vector_search import PermutationIndex, usable_vectors

SCHEMA = "id long, v array<double>, shard int, score int"


def table_of(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 7, 7) for i, v in vectors], SCHEMA)


def brute_force(ids, x, query, k):
    scores = (x * x[ids == query]).sum(1)
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), float(scores[i])) for i in order if ids[i] != query][:k]


@pytest.mark.parametrize("shard_values", [1 << 20, 2048])
def test_recall_and_scores(spark, monkeypatch, shard_values):
    monkeypatch.setattr(vector_search, "SHARD_VALUES", shard_values)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1200, 16)) * rng.uniform(0.5, 2, (1200, 1))
    x[::3] = x[0]  # a third of all rows are copies
    ids = np.arange(1200)
    rows = usable_vectors(table_of(spark, zip(ids.tolist(), x, strict=True)), "id", "v")
    found = PermutationIndex(rows).search(rows.where("id % 20 = 0"), k=20).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert sorted(got) == list(range(0, 1200, 20)) and {len(g) for g in got.values()} == {20}
    hits = 0
    for query, rows in got.items():
        want = brute_force(ids, x, query, 20)
        hits += len({i for i, _ in rows} & {i for i, _ in want})
        exact = {i: s for i, s in brute_force(ids, x, query, 1200)}
        assert all(abs(exact[i] - s) < 1e-12 for i, s in rows) and rows == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert hits >= 0.95 * 20 * len(got)


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(1, None), (2, []), (3, [0, 0]), (4, [1, None]), (5, [nan, 1]), (6, [inf, 1]), (None, [1, 1]),
           (20, [1, 0]), (20, [1, 0]), (21, [2, 0]), (22, [2, 0]), (23, [-1]), (40, [0, 1])]
    rows = usable_vectors(table_of(spark, odd), "id", "v")
    found = PermutationIndex(rows).search(rows.where("id % 20 = 0")).collect()
    assert sorted((r.query_id, r.rank, r.id, r.score) for r in found) == [
        (20, 1, 21, 2.0), (20, 2, 22, 2.0), (20, 3, 40, 0.0), (20, 4, 23, -1.0),
        (40, 1, 20, 0.0), (40, 2, 21, 0.0), (40, 3, 22, 0.0), (40, 4, 23, 0.0)]
    none = rows.where("false")
    assert PermutationIndex(none).search(none).count() == 0


def test_copies_of_shards_do_not_grow_with_the_square_of_the_table(spark):
    index = PermutationIndex(usable_vectors(table_of(spark, [(1, [1.0] * 64), (2, [2.0] * 64)]), "id", "v"))
    assert index.query_blocks(3000, 12) == 3  # a single shard still keeps several cores busy
    copied = []
    for n in (300_000, 600_000):
        index.shard_count = index.parts(n)
        copied.append(index.shard_count * index.query_blocks(n // 20, 12))
    assert copied[0] <= 40 and copied[1] <= 80
