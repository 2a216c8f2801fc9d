"""Replay of preview requests: which are served from a stored result, and which have to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointmap.session import materialize, table

LIFETIME = 3600


def preview_log(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests (resource, settings, at) and file changes (resource, at), each once; an event of type ``error`` is a change."""
    known = events.where("ts is not null and user_id is not null and event_type is not null").select(
        F.floor(F.col("user_id") / 10).cast("long").alias("resource"), F.col("event_type").alias("settings"), F.col("ts").cast("timestamp_ntz").alias("at"))
    change = F.col("settings") == "error"
    return known.where(~change).distinct(), known.where(change).select("resource", "at").distinct()


def replay_requests(requests: DataFrame, changes: DataFrame, lifetime: int = LIFETIME) -> DataFrame:
    """``requests`` (resource, settings, at) with ``reused`` and ``stored_at``, the time of the result that each one gets.

    A result lives ``lifetime`` seconds and ends with the next change. Between two changes, a request that computes is followed by the first
    request after the end of its result, which computes again. These links are followed from the first request in steps that
    double in length, so a busy resource takes a few joins, not one long scan. All sorting is done within one resource and lifetime.
    """
    requests = requests.withColumn("us", F.unix_micros(F.col("at").cast("timestamp")))
    changes = changes.select("resource", F.unix_micros(F.col("at").cast("timestamp")).alias("us"))
    life = lifetime * 1_000_000
    span = F.floor(F.col("us") / life).alias("span")

    # The last change up to each request: within its span of time, else from an earlier span.
    both = requests.select("resource", "settings", "at", "us", span, F.lit(None).cast("long").alias("change")).unionByName(
        changes.select("resource", F.lit(None).cast("string").alias("settings"), F.lit(None).cast("timestamp_ntz").alias("at"), "us", span,
                       F.col("us").alias("change")))
    so_far = Window.partitionBy("resource", "span").orderBy("us").rangeBetween(Window.unboundedPreceding, 0)
    both = both.withColumn("near", F.max("change").over(so_far))
    earlier = Window.partitionBy("resource").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy("resource", "span").agg(F.max("change").alias("last")).withColumn("before", F.max("last").over(earlier))
    placed = both.where("settings is not null").join(spans.select("resource", "span", "before"), ["resource", "span"])
    placed = placed.withColumn("change", F.coalesce("near", "before", F.lit(-(1 << 62))))
    # A result stored at the very time of a change is never used again, and its request cannot reuse one either.
    placed = materialize(placed.select("resource", "settings", "at", "us", "span", "change", (F.col("us") == F.col("change")).alias("alone")))

    group = ["resource", "settings", "change"]
    rows = placed.where("not alone").drop("alone", "at")
    # The first request at or after the end of a result: in the span where it ends, else the first one of a later span.
    ends = rows.select(*group, (F.col("us") + life).alias("us"), (F.col("span") + 1).alias("span"), F.col("us").alias("start"))
    within = Window.partitionBy(*group, "span").orderBy("us").rangeBetween(0, Window.unboundedFollowing)
    found = rows.withColumns({"start": F.lit(None).cast("long"), "request": F.col("us")}).unionByName(ends.withColumn("request", F.lit(None).cast("long")))
    found = found.withColumn("next", F.min("request").over(within))
    later = Window.partitionBy(*group).orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    firsts = found.groupBy(*group, "span").agg(F.min("request").alias("first")).withColumn("later", F.min("first").over(later))
    links = found.where("start is not null").join(firsts.select(*group, "span", "later"), [*group, "span"])
    links = materialize(links.select(*group, F.col("start").alias("us"), F.coalesce("next", "later").alias("next")).where("next is not null"))

    computed = materialize(rows.groupBy(*group).agg(F.min("us").alias("us")))
    while not links.isEmpty():
        reached = computed.join(links, [*group, "us"]).select(*group, F.col("next").alias("us"))
        computed = materialize(computed.unionByName(reached).distinct())
        onward = links.select(*group, F.col("us").alias("next"), F.col("next").alias("after"))
        links = materialize(links.join(onward, [*group, "next"]).select(*group, "us", F.col("after").alias("next")))

    # The result that a request gets was stored in its own span or in the one before.
    stored = computed.withColumn("stored", F.col("us"))
    marked = rows.join(stored, [*group, "us"], "left")
    last = Window.partitionBy(*group, "span").orderBy("us").rangeBetween(Window.unboundedPreceding, 0)
    ending = marked.groupBy(*group, "span").agg(F.max("stored").alias("carried")).withColumn("span", F.col("span") + 1)
    served = marked.withColumn("own", F.max("stored").over(last)).join(ending, [*group, "span"], "left").select(
        *group, "us", F.coalesce("own", "carried").alias("stored"))
    out = placed.join(served, [*group, "us"], "left").withColumn("stored", F.coalesce("stored", "us"))
    return out.select("resource", "settings", F.col("at").alias("requested_at"), (F.col("stored") < F.col("us")).alias("reused"),
                      F.timestamp_micros("stored").cast("timestamp_ntz").alias("stored_at"))


def replay_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event log, read as a log of preview requests and file changes."""
    return replay_requests(*preview_log(table(spark, data_dir, "events")))
