"""Reading files, exporting and reusing stored results, on small inputs made up for these tests."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pointmap.operators import describe
from pointmap.plans import  survey

FILES = {
    "a": ("csv", ["﻿x,\"y, z\"\r", "1,2\r", "3,\"open\r", "5,6\r"]),  # a data row never closes its quotes
    "b": ("TSV", ["\"long", "name\"\tn", "1\t2", "", "NA\t\"two", "lines\""]),
    "c": ("csv", ["", "x,y"]),
    "d": ("pdf", ["x,y"]),
    "e": ("csv", ["\"never", "closed"]),
}


@pytest.fixture
def portal(spark, tmp_path):
    """A folder with the tables of the files above."""
    lines = [(name, no, line) for name, (_, texts) in FILES.items() for no, line in enumerate(texts)]
    spark.createDataFrame(lines, "resource_id string, line_no long, line string").write.parquet(f"{tmp_path}/file_lines.parquet")
    rows = [(name, fmt, "active") for name, (fmt, _) in FILES.items()]
    spark.createDataFrame(rows, "resource_id string, format string, state string").write.parquet(f"{tmp_path}/portal_resources.parquet")
    return str(tmp_path)


def test_numeric_labels_on_a_ramp(spark):
    labels = {"n": ["1", "3", "2e0", None, "-Infinity"], "same": ["5", "5.0"], "text": ["1", "x"], "none": [None]}
    pts = spark.createDataFrame([(k, i, v) for k, values in labels.items() for i, v in enumerate(values)],
                                "cache_key string, point_index int, label string")
    got = {(r.cache_key, r.point_index): (r.position, r.color) for r in describe.color_by_value(pts).collect()}
    assert got == {("n", 0): (0.0, "#d2e9f7"), ("n", 1): (1.0, "#0b62c3"), ("n", 2): (0.5, "#6fa6dd"), ("n", 3): (None, None),
                   ("n", 4): (None, None), ("same", 0): (0.5, "#6fa6dd"), ("same", 1): (0.5, "#6fa6dd"), ("none", 0): (None, None)}


def test_columns_to_colour_by(spark):
    df = spark.createDataFrame([(1, "b", 2.0, "u", None), (2, "a", float("inf"), "v", None), (3, "b", -1.0, "u", None)],
                               "row_id long, kind string, size double, site string, empty double")
    got = survey.color_candidates(df, "kind", ["size", "empty"], ["site"]).orderBy("position").collect()
    assert [tuple(r) for r in got] == [(0, "kind", "categorical", None, None, ["b", "a"]), (1, "site", "categorical", None, None, ["u", "v"]),
                                       (2, "size", "numeric", -1.0, 2.0, None)]


def _measured(spark):
    cols = [((F.col("id") * m) % 17).cast("double").alias(f"c{m}") for m in (3, 5, 7, 11, 13)]
    return spark.range(60).select(F.col("id").alias("row_id"), *cols)
