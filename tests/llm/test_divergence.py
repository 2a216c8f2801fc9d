from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from pointmap.llm import divergence
from pointmap.llm.divergence import QuadTree, WordingAudit


def test_tree_equals_all_terms():
    rng = np.random.default_rng(0)
    for groups, terms, share in [(40, 70, 0.02), (3, 500, 0.3), (1, 1, 1.0), (20, 0, 0.0)]:
        unseen = rng.integers(1, 50, groups)
        counted = rng.random((groups, terms)) < share
        rates = np.where(counted, rng.integers(1, 999, (groups, terms)), unseen[:, None])
        want = np.abs(rates[:, None] - rates[None]).sum(2)
        assert (QuadTree(rates, counted, unseen).differences() == want).all()


@pytest.mark.parametrize("size", [1024, 4])
def test_many_strips_and_tiles(spark, monkeypatch, size):
    """Sources that fill several strips, with terms over several tiles, against a plain count."""
    monkeypatch.setattr(divergence, "STRIP_GROUPS", size)
    monkeypatch.setattr(divergence, "TILE_TERMS", size)
    rng = np.random.default_rng(5)
    words = [f"{chr(97 + i // 5)}{chr(97 + i % 5)}é" for i in range(20)]
    rows = [("en", f"s{rng.integers(9)}", " ".join(rng.choice(words[:15], 6))) for _ in range(60)] + [("en", "rare", " ".join(words)), ("en", None, None)] * 2
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    audit = WordingAudit(docs, min_docs=2)
    got = {(r.source, r.item): r.value for r in audit.distances().collect()}
    counts = {}
    for _, source, text in rows:
        counts.setdefault(source or "", Counter()).update((text or "").split())
    total = {s: sum(c.values()) for s, c in counts.items()}
    p = {s: [1 + 10**9 * (c[w] + 5) // (total[s] + 5 * len(words)) for w in words] for s, c in counts.items()}
    assert got == {(a, b): sum(abs(x - y) for x, y in zip(p[a], p[b], strict=True)) for a in p for b in p if a != b}


def test_odd_rows(odd_docs, no_docs):
    audit = WordingAudit(odd_docs, min_docs=3)
    found = {(r.lang, r.source, r.item): r.value for r in audit.distances().collect()}
    assert found[("en", "a", "")] == found[("en", "", "a")] == 0  # no term of this language is in three documents
    assert audit.distinctive_terms().count() == 0
    assert WordingAudit(no_docs).distances().count() == 0
