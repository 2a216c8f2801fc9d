from __future__ import annotations

import corpus_pipeline


def test_stages_take_odd_rows(spark, odd_docs, no_docs, tiny_root):
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tiny_root)
            assert out.count() <= docs.count(), name
            assert set(out.columns) == set(docs.columns) | ({"shard", "slot"} if name == "shards" else set()), name


def test_near_copies_leave_one_document(spark, odd_docs, tiny_root):
    kept = corpus_pipeline.drop_near_copies(spark, odd_docs, tiny_root)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5]
