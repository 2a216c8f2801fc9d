"""Corpus jobs against DuckDB reference SQL over the same tables."""

from __future__ import annotations

import pytest

from compare import duck, frames_equal
from folders import data_root
from pointmap.llm import jobs
from pointmap.llm.sql import reference_sql

CASES = {
    "source_divergence": (jobs.source_divergence, ["lang", "source", "part", "item"]),
    "infill_examples": (jobs.infill_examples, ["doc_id"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, folder):
    job, keys = CASES[name]
    got = job(spark, data_root(folder)).toPandas()
    assert frames_equal(got, duck(data_root(folder)).execute(reference_sql(name)).df(), keys) == []
