from __future__ import annotations

import random

from pyspark.sql import functions as F

from pointmap.llm.toxicity import fit_toxicity, toxicity_score

WORDS = [f"word{i}" for i in range(200)]


def made_up(n, seed):
    """Random words; labelled texts hold one of three made-up insults in some inflected form."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words, label = rng.choices(WORDS, k=40), int(i % 4 == 0)
        if label:
            words[rng.randrange(40)] = rng.choice(["grobbel", "snurkig", "flarnt"]) + rng.choice(["", "s", "er"])
        rows.append((" ".join(words), label))
    return rows


def test_held_out_accuracy(spark, odd_docs, no_docs):
    weights = fit_toxicity(spark.createDataFrame(made_up(1200, 1) + [("unlabelled", None), (None, 0)], "text string, label int"), bits=16)
    test = spark.createDataFrame(made_up(400, 2), "text string, label int")
    right = test.where((toxicity_score(F.col("text"), weights, bits=16) >= 0.5) == (F.col("label") == 1)).count()
    assert right >= 390
    scores = [r[0] for r in odd_docs.select(toxicity_score(F.col("text"), weights, bits=16)).collect()]
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores)
    assert no_docs.select(toxicity_score(F.col("text"), weights, bits=16)).count() == 0


def test_without_labels_every_score_is_one_half(spark, odd_docs):
    assert fit_toxicity(spark.createDataFrame([], "text string, label int")) == {}
    assert {r[0] for r in odd_docs.select(toxicity_score(F.col("text"), {})).collect()} == {0.5}
