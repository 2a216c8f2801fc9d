"""Summaries and plot data of embeddings: classes, ranges, ticks, pixel bins and colours.

Every function works on many embeddings at once: the input holds points
``(key, point_index, x, y[, z], label)`` and each embedding is one value of ``key`` (a stored
result's ``cache_key``, or a constant for a single run). Per-embedding statistics are partial +
final aggregates; they are joined back to the points on ``key`` only, and that side has one row
per embedding, so Spark's size-checked broadcast or its skew-split join handles a very large
embedding without sending all its points to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointmap.functions.values import hex_blend, round_half_even
from pointmap.operators.sequence import running_sum

AXES = ("x", "y", "z")
# Two-colour ramp of the interactive numeric colouring: light blue to dark blue.
RAMP_LOW = (0xD2, 0xE9, 0xF7)
RAMP_HIGH = (0x0B, 0x62, 0xC3)
# Number of colours in the static renderer's categorical palette.
STATIC_PALETTE_SIZE = 10
DEGENERATE_ABS = 1e-8
DEGENERATE_REL = 1e-5


def valid(c: Column) -> Column:
    """A coordinate that takes part in ranges: not null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def class_name(label: Column) -> Column:
    """A point's class: its label text, with null merged into the text ``None``."""
    return F.coalesce(label, F.lit("None"))


def axis_ranges(points: DataFrame, key: str = "cache_key", axes=AXES) -> DataFrame:
    """(key, <axis>_lo, <axis>_hi, <axis>_any, n_points) with NaN ignored; one row per embedding."""
    aggs = [F.count(F.lit(1)).alias("n_points")]
    for a in axes:
        if a not in points.columns:
            continue
        v = F.when(valid(F.col(a)), F.col(a))
        aggs += [F.min(v).alias(f"{a}_lo"), F.max(v).alias(f"{a}_hi"), F.max(F.col(a).isNotNull()).alias(f"{a}_any")]
    return points.groupBy(key).agg(*aggs)


def widen(lo: Column, hi: Column) -> tuple[Column, Column]:
    """Widen a nearly empty range by 0.5 each way (gap <= 1e-8 + 1e-5 * |hi|)."""
    degenerate = (hi - lo) <= (F.lit(DEGENERATE_ABS) + F.lit(DEGENERATE_REL) * F.abs(hi))
    return F.when(degenerate, lo - 0.5).otherwise(lo), F.when(degenerate, hi + 0.5).otherwise(hi)


def plot_limits(points: DataFrame, key: str = "cache_key", axes=AXES) -> DataFrame:
    """(key, <axis>_lo, <axis>_hi) after widening degenerate ranges."""
    r = axis_ranges(points, key, axes)
    cols = [F.col(key)]
    for a in axes:
        if f"{a}_lo" in r.columns:
            lo, hi = widen(F.col(f"{a}_lo"), F.col(f"{a}_hi"))
            cols += [lo.alias(f"{a}_lo"), hi.alias(f"{a}_hi")]
    return r.select(*cols)


def embedding_summary(points: DataFrame, dims: DataFrame | None = None, key: str = "cache_key") -> DataFrame:
    """(key, axis, min_value, max_value, n_points, n_dims): x and y always, z for 3-D embeddings.

    ``dims`` optionally gives ``(key, n_components)``; without it an embedding is 3-D when any
    z is present.
    """
    r = axis_ranges(points, key)
    if dims is not None:
        r = r.join(dims.select(key, F.col("n_components").alias("_nd")), key, "left")
        nd = F.coalesce(F.col("_nd"), F.when(F.col("z_any"), 3).otherwise(2))
    else:
        nd = F.when(F.col("z_any"), 3).otherwise(2)
    r = r.withColumn("n_dims", nd.cast("int"))
    rows = F.array(*[
        F.struct(F.lit(a).alias("axis"), F.col(f"{a}_lo").alias("min_value"), F.col(f"{a}_hi").alias("max_value"),
                 F.lit(i).alias("_i"))
        for i, a in enumerate(AXES)
    ])
    out = r.select(key, "n_points", "n_dims", F.inline(rows))
    return out.where(F.col("_i") < F.col("n_dims")).select(
        key, "axis", "min_value", "max_value", F.col("n_points").cast("bigint"), "n_dims")


def top_classes(points: DataFrame, key: str = "cache_key", top_n: int = 5) -> DataFrame:
    """(key, rank, class_name, count, n_classes): the largest classes, count desc then text asc.

    The rank filter is planned as a per-partition group limit before the shuffle, so an
    embedding with a huge number of classes never moves them all to one task.
    """
    counts = points.groupBy(key, class_name(F.col("label")).alias("class_name")).agg(F.count(F.lit(1)).alias("count"))
    n_classes = counts.groupBy(key).agg(F.count(F.lit(1)).alias("n_classes"))
    w = Window.partitionBy(key).orderBy(F.col("count").desc(), F.col("class_name"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    return top.join(n_classes, key).select(
        key, F.col("rank").cast("int"), "class_name", F.col("count").cast("bigint"), F.col("n_classes").cast("bigint"))


def axis_ticks(points: DataFrame, key: str = "cache_key", n: int = 5) -> DataFrame:
    """(key, axis, tick_index, tick, lo, hi): n evenly spaced ticks per axis with values."""
    r = axis_ranges(points, key)
    parts = []
    for a in AXES:
        if f"{a}_lo" not in r.columns:
            continue
        lo, hi = widen(F.col(f"{a}_lo"), F.col(f"{a}_hi"))
        parts.append(F.struct(F.lit(a).alias("axis"), lo.alias("lo"), hi.alias("hi")))
    per_axis = r.select(key, F.inline(F.array(*parts))).where(F.col("lo").isNotNull())
    ticks = per_axis.select(key, "axis", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("tick_index"))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(n - 1))
    return ticks.select(key, "axis", F.col("tick_index").cast("int"), (F.col("lo") + F.col("tick_index") * step).alias("tick"),
                        "lo", "hi")


def bin_index(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """floor((v - lo) / (hi - lo) * bins) with the top edge clamped to bins - 1."""
    return F.least(F.floor((v - lo) / (hi - lo) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")


def scatter_bins(points: DataFrame, key: str = "cache_key", bins=(500, 400), by_label: bool = True) -> DataFrame:
    """Pixel (2-D) or voxel (3-D) counts per embedding; points with a NaN coordinate are left out."""
    axes = AXES[: len(bins)]
    limits = plot_limits(points, key, axes)
    p = points.join(limits, key)
    for a in axes:
        p = p.where(valid(F.col(a)))
    idx = [bin_index(F.col(a), F.col(f"{a}_lo"), F.col(f"{a}_hi"), b).alias(f"i{a}") for a, b in zip(axes, bins)]
    group = [F.col(key), *idx] + ([F.col("label")] if by_label else [])
    return p.groupBy(*group).agg(F.count(F.lit(1)).alias("count"))


def round_coordinates(points: DataFrame, decimals: int = 3, axes=AXES) -> DataFrame:
    """Coordinates rounded half to even (``numpy.round``), -0.0 as 0.0, NaN and null kept."""
    out = points
    for a in axes:
        if a in out.columns:
            out = out.withColumn(a, round_half_even(F.col(a), decimals))
    return out


def color_by_category(points: DataFrame, key: str = "cache_key", palette_size: int = STATIC_PALETTE_SIZE) -> DataFrame:
    """(key, point_index, color_index): labels ranked by first appearance, modulo the palette.

    Null is a level of its own. Ranks come from a chunked running count of first appearances,
    never from one window over a whole embedding.
    """
    keyed = points.select(key, "point_index", F.col("label").isNull().alias("_lnull"),
                          F.coalesce(F.col("label"), F.lit("")).alias("_ltext"))
    firsts = keyed.groupBy(key, "_lnull", "_ltext").agg(F.min("point_index").alias("_first"))
    ranked = running_sum(firsts, [key], "_first", F.lit(1).cast("long"), "_rank")
    joined = keyed.join(ranked, [key, "_lnull", "_ltext"])
    return joined.select(key, "point_index",
                         F.pmod(F.col("_rank") - 1, F.lit(palette_size)).cast("int").alias("color_index"))


NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
INFINITY_PATTERN = r"(?i)^\s*[+-]?inf(inity)?\s*\z"


def color_by_value(points: DataFrame, key: str = "cache_key", low=RAMP_LOW, high=RAMP_HIGH) -> DataFrame:
    """(key, point_index, position, color) for embeddings whose labels are all numbers or infinities.

    position is (v - lo) / (hi - lo) over the embedding's range of finite labels, 0.5 for a zero-width range,
    null for a null or infinite label; color is the #rrggbb blend of the two ramp ends.
    """
    p = points.select(key, "point_index", "label")
    numeric = F.col("label").rlike(NUMBER_PATTERN)
    value = F.when(numeric, F.col("label").cast("double"))
    p = p.withColumn("_v", F.when(F.abs(value) < float("inf"), value))
    ok = p.groupBy(key).agg(
        F.count_if(~numeric & ~F.col("label").rlike(INFINITY_PATTERN)).alias("_bad"),
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    ok = ok.where(F.col("_bad") == 0).drop("_bad")
    j = p.join(ok, key)
    pos = (F.when(F.col("_v").isNull(), F.lit(None).cast("double"))
           .when(F.col("_hi") == F.col("_lo"), F.lit(0.5))
           .otherwise((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))))
    j = j.withColumn("position", pos)
    return j.select(key, "point_index", "position", hex_blend(F.col("position"), low, high).alias("color"))
