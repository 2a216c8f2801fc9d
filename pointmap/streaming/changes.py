"""Streaming invalidation of stored results from the resource change log.

The change log is read as a stream. A stateful aggregate keeps, per resource, the latest event
time of a change that touched the file's data; Spark keeps that state in the stream's checkpoint,
so a restarted query resumes without missing or repeating anything. Each micro-batch then
removes the stored results (and their points) made at or before that time. Deletion is decided
by event time, and a maximum does not care about order or repeats, so late and redelivered
events give the same store as in-order, once-only delivery.

The store is kept as numbered snapshots (``results/v=<n>``, ``points/v=<n>``); a batch writes
the next snapshot completely before it becomes the latest, so a stopped job leaves the previous
snapshot readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointmap.plans.catalogue import data_change_flag
from pointmap.session import checkpoint_dir, materialize, table

#: Files read together by jobs over whole tables. Every batch has costs of its own, and a batch that deletes writes the store anew.
FILES_AT_ONCE = 1000


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if name.startswith("v=") and fs.exists(done):
            out.append(int(name[2:]))
    return sorted(out)


def stream_reader(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int = 1):
    """A file stream over ``path``: a folder of Parquet files, or one Parquet file (then its folder is
    watched with a file-name filter)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def latest(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The newest complete snapshot of ``results`` or ``points`` in the store."""
    v = _versions(spark, f"{store}/{name}")
    if not v:
        raise FileNotFoundError(f"no complete snapshot of {name} under {store}")
    return spark.read.parquet(f"{store}/{name}/v={v[-1]}")


def seed_store(results: DataFrame, points: DataFrame, store: str) -> None:
    """Write snapshot 0 of a store from existing result and point tables."""
    results.write.mode("overwrite").parquet(f"{store}/results/v=0")
    points.write.mode("overwrite").parquet(f"{store}/points/v=0")


def data_change_times(changes: DataFrame) -> DataFrame:
    """(resource_id, last_change): streaming-safe aggregate of data-change event times."""
    return changes.where(data_change_flag()).groupBy("resource_id").agg(F.max("changed_at").alias("last_change"))


def _apply(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written once: every further use of the batch would go through the stream's state again.
        changed = materialize(batch.select("resource_id", "last_change"))
        if changed.isEmpty():
            return
        versions = _versions(spark, f"{store}/results")
        base = max(v for v in versions if v <= batch_id) if versions else 0
        res = spark.read.parquet(f"{store}/results/v={base}")
        pts = spark.read.parquet(f"{store}/points/v={base}")
        gone = materialize(res.join(changed, "resource_id").where(F.col("last_change") >= F.col("created_at")).select("cache_key"))
        keep = res.join(gone, "cache_key", "left_anti")
        target = batch_id + 1
        keep.write.mode("overwrite").parquet(f"{store}/results/v={target}")
        pts.join(gone, "cache_key", "left_anti").write.mode("overwrite").parquet(f"{store}/points/v={target}")
    return run


def run_invalidation(spark: SparkSession, changes_path: str, changes_schema: StructType, store: str,
                     checkpoint: str, files_per_trigger: int = 1) -> None:
    """Run the invalidation stream over every change available now, then stop."""
    stream = stream_reader(spark, changes_path, changes_schema, files_per_trigger)
    query = (data_change_times(stream).writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint).foreachBatch(_apply(store))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def invalidate_cache_on_change(spark: SparkSession, root: str) -> DataFrame:
    """Seed a fresh store from the stored results, stream the change log through it, and return
    the surviving entries (cache_key, resource_id, view_id, created_at)."""
    run = f"{checkpoint_dir(spark).rstrip('/')}/pointmap-invalidation-{uuid.uuid4().hex}"
    store = f"{run}/store"
    seed_store(table(spark, root, "cached_results"), table(spark, root, "cached_points"), store)
    changes_path = f"{root.rstrip('/')}/resource_changes.parquet"
    schema = spark.read.parquet(changes_path).schema
    run_invalidation(spark, changes_path, schema, store, f"{run}/stream", FILES_AT_ONCE)
    return latest(spark, store, "results").select("cache_key", "resource_id", "view_id", "created_at")
