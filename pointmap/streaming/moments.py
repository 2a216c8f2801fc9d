"""Running scaling statistics of numeric columns over a stream of rows.

Rows are unpivoted to (name, value) and only finite values are kept; a streaming aggregate keeps
count, mean, population standard deviation, minimum and maximum per column. Spark merges the
partial moments of every micro-batch with a numerically stable update and keeps the state in the
stream's checkpoint, so the result does not depend on arrival order or batch sizes, and a
restarted stream resumes without counting a row twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from pointmap.functions.values import is_finite
from pointmap.session import checkpoint_dir


def numeric_columns(schema: StructType, exclude=("row_id",)) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def column_moments(rows: DataFrame, cols: list[str]) -> DataFrame:
    """(name, n, mean, std_pop, min_value, max_value) over finite values; works on streams."""
    pairs = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"`{c}`").cast("double").alias("v")) for c in cols])
    long = rows.select(F.inline(pairs)).where(F.col("v").isNotNull() & is_finite(F.col("v")))
    return long.groupBy("name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_pop("v").alias("std_pop"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))


def run_moments(spark: SparkSession, path: str, schema: StructType, out: str, checkpoint: str,
                exclude=("row_id",), files_per_trigger: int = 1) -> None:
    """Stream the rows under ``path`` and keep the latest moments table at ``out``."""
    cols = numeric_columns(schema, exclude)
    from pointmap.streaming.changes import stream_reader
    stream = stream_reader(spark, path, schema, files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/v={batch_id}")

    query = (column_moments(stream, cols).writeStream.outputMode("complete")
             .option("checkpointLocation", checkpoint).foreachBatch(write)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_column_moments(spark: SparkSession, root: str) -> DataFrame:
    """Moments of every numeric survey column after streaming the whole table."""
    from pointmap.streaming.changes import FILES_AT_ONCE, latest
    run = f"{checkpoint_dir(spark).rstrip('/')}/pointmap-moments-{uuid.uuid4().hex}"
    path = f"{root.rstrip('/')}/measurements.parquet"
    schema = spark.read.parquet(path).schema
    run_moments(spark, path, schema, f"{run}/moments", f"{run}/stream", files_per_trigger=FILES_AT_ONCE)
    cols = numeric_columns(schema)
    names = spark.createDataFrame([(c,) for c in cols], "name string")
    stats = latest(spark, run, "moments")
    return names.join(stats, "name", "left").select(
        "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "mean", "std_pop", "min_value", "max_value")
