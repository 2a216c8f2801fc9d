"""Documents made up for the tests: nulls, empty and long texts, repeated rows and a column with a clashing name."""

from __future__ import annotations

import pytest

LONG = "A long line of words that goes on. " * 20_000


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, "One two three four.\nFive six.", "en", "a"), (3, "One two three four.\nFive six.", "en", "a"),
            (4, "One two three four.\nFive six.", "de", "b"), (5, LONG, "en", None), (6, " \n\t ", None, "a")]
    schema = "doc_id long, text string, lang string, source string, spans int, n_hit int, shard int, topic int, fingerprint int"
    return spark.createDataFrame([(*r, 7, 7, 7, 7, 7) for r in rows], schema)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
