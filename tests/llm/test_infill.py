from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointmap.llm.boundaries import BoundarySet
from pointmap.llm.infill import cut_text, fill_in_middle, restore_text


@pytest.mark.parametrize("density", [0.001, 0.5, 0.999, 1.0])
def test_select_equals_flatnonzero(density):
    marks = np.random.default_rng(1).random(150_001) < density
    marks[65_536:131_072] = density > 0.9  # one container is all or nothing
    members, found = np.flatnonzero(marks), BoundarySet(marks)
    assert len(found) == len(members)
    for k in [0, len(members) - 1, *range(0, len(members), 97)]:
        assert found.select(k) == members[k]
    with pytest.raises(IndexError):
        found.select(len(members))


def test_containers_take_their_smallest_form():
    marks = np.zeros(3 << 16, bool)
    marks[:1 << 16] = True
    marks[(1 << 16) + 1] = marks[(1 << 16) + 9] = marks[(1 << 16) + 99] = True
    marks[2 << 16::3] = True
    forms = [type(c).__name__ for c in BoundarySet(marks).containers]
    assert forms == ["RunContainer", "ArrayContainer", "BitmapContainer"]


def test_units():
    text = "één twee\n  drie"
    assert cut_text(text.encode(), (1, 2), "char")["middle"] == "é"
    assert [cut_text(text.encode(), (1, 2), "word")[p] for p in ("prefix", "middle", "suffix")] == ["één ", "twee\n  ", "drie"]
    assert cut_text(text.encode(), (1, 1), "line")["prefix"] == "één twee\n"
    with pytest.raises(ValueError):
        cut_text(b"", (0, 0), "page")


@pytest.mark.parametrize("unit", ["char", "word", "line"])
def test_restored_text_is_exact(spark, odd_docs, no_docs, unit):
    # Texts with parts of a marker at every border, made up for the test.
    rows = [(i, t) for i, t in enumerate(["<P", "P><S", "<M>", "a<S>b", "<<PP>>\U0001F600" * 9, None, ""] * 20)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string")).withColumn("form", F.lit(1))
    made = fill_in_middle(docs, unit=unit, percent=100, spm_percent=50)
    assert made.columns == ["doc_id", "text", "example", "form", "units", "prefix_units", "middle_units"]
    assert made.where(restore_text(F.col("example"), F.col("form")) != F.coalesce("text", F.lit(""))).count() == 0
    forms = {r.form for r in made.where("text <> '' AND text NOT RLIKE '<[PSM]>'").select("form").distinct().collect()}
    assert forms == {"psm", "spm"}
    assert {r.form for r in made.where("text is null OR text = '' OR text RLIKE '<[PSM]>'").collect()} == {"plain"}
    assert fill_in_middle(no_docs).count() == 0
