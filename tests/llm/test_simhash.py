from __future__ import annotations

import numpy as np
import pytest

from pointmap.llm.simhash import fingerprint_links, near_duplicates, trie_join
from pointmap.operators.components import connected_components


def brute_force(values, max_bits=3):
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i] ^ values[i + 1:]) <= max_bits) + i + 1:
            a, b = find(i), find(int(j))
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def fingerprints(n, seed=0):
    """Random numbers and chains of neighbours that differ in up to four bits."""
    rng = np.random.default_rng(seed)
    values = list(rng.integers(0, 1 << 63, n, dtype=np.uint64))
    for v in values[: n // 4]:
        for _ in range(6):
            v = v ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, rng.integers(1, 5), dtype=np.uint64))
            values.append(v)
    return np.unique(np.array(values, np.uint64))


def test_trie_join_equals_brute_force():
    values = fingerprints(300)
    assert trie_join(values, np.zeros(len(values), np.int64), 3).tolist() == brute_force(values)
    assert trie_join(values[:0], np.zeros(0, np.int64), 3).tolist() == []


@pytest.mark.parametrize("crowded", [1 << 17, 2])
def test_links_equal_brute_force(spark, crowded):
    values = fingerprints(200, 1)
    want = brute_force(values)
    rows = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(fingerprint_links(rows, 3, crowded)).collect()}
    groups = {}
    for v, w in zip(values.view(np.int64).tolist(), want, strict=True):
        groups.setdefault(w, set()).add(roots.get(v, v))
    assert all(len(g) == 1 for g in groups.values()) and len(set().union(*groups.values())) == len(groups)


def test_odd_rows(odd_docs, no_docs):
    out = sorted((r.doc_id, r.component_id, r.fingerprint == 0) for r in near_duplicates(odd_docs).collect())
    assert out == [(1, 1, True), (2, 1, True), (3, 3, False), (3, 3, False), (4, 3, False), (5, 5, False), (6, 1, True)]
    assert near_duplicates(no_docs).count() == 0
