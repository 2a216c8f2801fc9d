"""Streaming jobs give the batch answer whatever the arrival order and batch sizes."""

from __future__ import annotations

import glob
import tempfile

import numpy as np
from pyspark.sql import functions as F

from folders import data_root
from pointmap.session import checkpoint_dir, table
from pointmap.streaming import changes as change_stream
from pointmap.streaming import moments as moment_stream


def _split(df, folder, parts, order_col, descending=False):
    """Write ``df`` as several Parquet files, one per slice of ``order_col``."""
    ordered = df.orderBy(F.col(order_col).desc() if descending else F.col(order_col))
    rows = ordered.collect()
    step = max(1, len(rows) // parts + 1)
    for i in range(0, len(rows), step):
        df.sparkSession.createDataFrame(rows[i:i + step], df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_moments_do_not_depend_on_batches(spark):
    root = data_root("sf0.01")
    src = table(spark, root, "measurements")
    folder = tempfile.mkdtemp(prefix="moments-in-", dir="/tmp")
    _split(src, folder + "/data", 4, "row_id", descending=True)
    run = tempfile.mkdtemp(prefix="moments-run-", dir="/tmp")
    moment_stream.run_moments(spark, folder + "/data", src.schema, run + "/out", run + "/ckpt")
    got = {r.name: r for r in change_stream.latest(spark, run, "out").collect()}
    pdf = src.toPandas()
    for name in moment_stream.numeric_columns(src.schema):
        v = pdf[name].astype(float).to_numpy()
        v = v[np.isfinite(v)]
        if len(v) == 0:
            assert name not in got
            continue
        r = got[name]
        assert r.n == len(v)
        assert np.isclose(r.mean, v.mean()) and np.isclose(r.std_pop, v.std())
        assert r.min_value == v.min() and r.max_value == v.max()


def test_jobs_over_whole_tables_read_many_files_together(spark):
    source, root = data_root("odd"), tempfile.mkdtemp(prefix="many-files-", dir="/tmp")
    for name in ("cached_results", "cached_points"):
        table(spark, source, name).write.parquet(f"{root}/{name}.parquet")
    for name in ("resource_changes", "measurements"):
        table(spark, source, name).repartition(5).write.parquet(f"{root}/{name}.parquet")
    before = set(_offsets(spark))
    change_stream.invalidate_cache_on_change(spark, root)
    moment_stream.stream_column_moments(spark, root)
    assert len(set(_offsets(spark)) - before) == 2


def _offsets(spark):
    """One file for every batch that a stream has begun."""
    folder = checkpoint_dir(spark).removeprefix("file:")
    return glob.glob(f"{folder}/pointmap-*/stream/offsets/[0-9]*")
