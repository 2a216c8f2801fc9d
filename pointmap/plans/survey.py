"""Jobs over a typed survey table (``measurements``): preparation steps, PCA and profiles.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the Parquet tables, and
returns a DataFrame. The survey's usual projection colours points by ``species`` and uses the
measured columns plus the habitat and wetness categories.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from pointmap.functions.values import is_finite
from pointmap.operators import pca as pca_ops
from pointmap.operators import prepare as prep
from pointmap.session import new_folder, table

SURVEY_TABLE = "measurements"
SURVEY_ID = "row_id"
SURVEY_LABEL = "species"
# The survey's projection features: measured columns, then two categories.
SURVEY_FEATURES = ["leaf_length", "leaf_width", "stem_height", "rings", "cover", "soil_ph", "probe", "habitat", "wet"]
SURVEY_NUMERIC = ["leaf_length", "leaf_width", "stem_height", "rings", "cover", "soil_ph", "probe"]
SURVEY_LEVEL_COLUMNS = ["species", "habitat", "wet", "site"]


def survey(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, SURVEY_TABLE)


def survey_matrix(spark: SparkSession, root: str, max_rows: int = 50000):
    """The survey's prepared feature matrix and its fitted model."""
    return prep.feature_matrix(survey(spark, root), SURVEY_ID, SURVEY_LABEL, SURVEY_FEATURES, max_rows=max_rows)


# --- preparation steps -------------------------------------------------------------------------


def survey_sample(spark: SparkSession, root: str, max_rows: int = 50000, seed: int = 42) -> DataFrame:
    return prep.sample_rows(survey(spark, root), SURVEY_ID, max_rows, seed)


def survey_numeric_features(spark: SparkSession, root: str, features=None) -> DataFrame:
    return prep.numeric_positions(survey(spark, root), features, exclude=(SURVEY_ID,))


def survey_categorical_features(spark: SparkSession, root: str, max_categories: int = 30) -> DataFrame:
    df = survey(spark, root)
    return prep.select_categorical(df, None, SURVEY_LABEL, max_categories, exclude=(SURVEY_ID,), prefilter=False)


def survey_label(spark: SparkSession, root: str, label: str = SURVEY_LABEL) -> DataFrame:
    return prep.attach_label(survey(spark, root), label, SURVEY_ID)


def survey_one_hot(spark: SparkSession, root: str) -> DataFrame:
    return prep.one_hot_encode(survey(spark, root), ["habitat", "wet"], id_col=SURVEY_ID)


def survey_imputed(spark: SparkSession, root: str) -> DataFrame:
    return prep.impute_mean_long(survey(spark, root), SURVEY_NUMERIC, SURVEY_ID)


def survey_standardized(spark: SparkSession, root: str) -> DataFrame:
    return prep.standardize_long(survey(spark, root), SURVEY_NUMERIC, ["habitat", "wet"], SURVEY_ID)


def survey_feature_matrix(spark: SparkSession, root: str, metadata_path: str | None = None) -> DataFrame:
    """The prepared survey; rows used and original and the feature columns are written as one JSON line to
    ``metadata_path`` (by default a new folder in the shared checkpoint folder)."""
    matrix, model = survey_matrix(spark, root)
    run = spark.createDataFrame([(json.dumps(model.metadata("prepare")["prepare_info"], sort_keys=True),)], "value string")
    run.write.text(metadata_path or new_folder(spark, "run-metadata"))
    return matrix


# --- PCA ---------------------------------------------------------------------------------------


def survey_pca_components(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    matrix, _ = survey_matrix(spark, root)
    return pca_ops.components_frame(spark, pca_ops.fit_pca(matrix, k))


def survey_pca_scores_2d(spark: SparkSession, root: str) -> DataFrame:
    matrix, _ = survey_matrix(spark, root)
    return pca_ops.pca(matrix, 2).select("row_id", "x", "y", "label")


def survey_pca_scores_3d(spark: SparkSession, root: str) -> DataFrame:
    matrix, _ = survey_matrix(spark, root)
    return pca_ops.pca(matrix, 3).select("row_id", "x", "y", "z", "label")


def survey_pca_whitened(spark: SparkSession, root: str) -> DataFrame:
    matrix, _ = survey_matrix(spark, root)
    return pca_ops.pca(matrix, 2, whiten=True).select("row_id", "x", "y")


def survey_pca_variance_fraction(spark: SparkSession, root: str, fraction: float = 0.9) -> DataFrame:
    matrix, _ = survey_matrix(spark, root)
    return pca_ops.variance_fraction_frame(spark, pca_ops.fit_pca(matrix, float(fraction)))


def survey_pca_project_all(spark: SparkSession, root: str, max_rows: int = 50000, seed: int = 42) -> DataFrame:
    """Fit on the sample, then place every row of the table on the same axes."""
    df = survey(spark, root)
    matrix, model = survey_matrix(spark, root, max_rows)
    fit = pca_ops.fit_pca(matrix, 2)
    pred = prep.sample_predicate(df, SURVEY_ID, max_rows, seed, n_rows=model.n_rows_original)
    marked = df.withColumn("in_sample", F.lit(True) if pred is None else pred)
    placed = prep.apply_model(marked, model, keep=("in_sample",))
    scores = pca_ops.pca_scores(placed, fit, keep=("row_id", "in_sample"))
    return scores.select("row_id", "x", "y", "in_sample")


# --- profiles ----------------------------------------------------------------------------------


def first_levels(df: DataFrame, cols: list[str], limit: int | None = 30, id_col: str = "row_id") -> DataFrame:
    """(column_name, rank, level): each column's first ``limit`` distinct values by smallest id.

    The rank filter becomes a per-partition group limit ahead of the shuffle, so a column with
    millions of levels sends only ``limit`` rows per partition.
    """
    base = df if id_col == "row_id" else df.withColumnRenamed(id_col, "row_id")
    lv = prep.level_counts(base, cols)
    w = Window.partitionBy("column_name").orderBy("first_id", "level")
    ranked = lv.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("column_name", F.col("rank").cast("int"), "level")


def survey_category_levels(spark: SparkSession, root: str, limit: int = 30) -> DataFrame:
    return first_levels(survey(spark, root), SURVEY_LEVEL_COLUMNS, limit)


def color_candidates(df: DataFrame, label, numeric: list[str], categorical: list[str],
                     max_categories: int = 30, id_col: str = "row_id") -> DataFrame:
    """(position, name, kind, min_value, max_value, levels) of the columns a viewer may colour by.

    Order: the label, the used categoricals, the used numerics, each once. Numerics carry the
    finite min and max and are left out without any; categoricals carry their first levels.
    """
    spark = df.sparkSession
    label_name = prep.resolve_label(df, label)
    order = []
    for c in ([label_name] if label_name else []) + categorical + numeric:
        if c not in order:
            order.append(c)
    kinds = {c: ("numeric" if isinstance(df.schema[c].dataType, NumericType) else "categorical") for c in order}
    nums = [c for c in order if kinds[c] == "numeric"]
    cats = [c for c in order if kinds[c] == "categorical"]
    ranges = {}
    if nums:
        aggs = []
        for i, c in enumerate(nums):
            v = F.col(f"`{c}`").cast("double")
            fin = F.when(is_finite(v), v)
            aggs += [F.min(fin).alias(f"lo{i}"), F.max(fin).alias(f"hi{i}")]
        row = df.agg(*aggs).collect()[0]
        ranges = {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(nums)}
    levels: dict[str, list[str]] = {c: [] for c in cats}
    if cats:
        for r in first_levels(df, cats, max_categories, id_col).collect():
            levels[r["column_name"]].append((r["rank"], r["level"]))
    rows = []
    for c in order:
        if kinds[c] == "numeric":
            lo, hi = ranges[c]
            if lo is None:
                continue
            rows.append((len(rows), c, "numeric", float(lo), float(hi), None))
        else:
            rows.append((len(rows), c, "categorical", None, None, [v for _, v in sorted(levels[c])]))
    schema = "position int, name string, kind string, min_value double, max_value double, levels array<string>"
    return spark.createDataFrame(rows, schema)


def survey_color_candidates(spark: SparkSession, root: str, max_categories: int = 30) -> DataFrame:
    df = survey(spark, root)
    numeric = prep.select_numeric(df, None, exclude=(SURVEY_ID,))
    cats = prep.select_categorical(df, None, SURVEY_LABEL, max_categories, exclude=(SURVEY_ID,))
    categorical = [r["name"] for r in cats.collect() if r["selected"]]
    return color_candidates(df, SURVEY_LABEL, numeric, categorical, max_categories, SURVEY_ID)


def infinite_features(df: DataFrame, exclude=("row_id",)) -> DataFrame:
    """(name, n_pos_inf, n_neg_inf, n_nan) for every numeric column holding an infinity."""
    spark = df.sparkSession
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    if not cols:
        return spark.createDataFrame([], "name string, n_pos_inf bigint, n_neg_inf bigint, n_nan bigint")
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count_if(v == F.lit(float("inf"))).alias(f"p{i}"),
            F.count_if(v == F.lit(float("-inf"))).alias(f"n{i}"),
            F.count_if(F.isnan(v)).alias(f"x{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    rows = [(c, int(row[f"p{i}"]), int(row[f"n{i}"]), int(row[f"x{i}"]))
            for i, c in enumerate(cols) if row[f"p{i}"] or row[f"n{i}"]]
    return spark.createDataFrame(rows, "name string, n_pos_inf bigint, n_neg_inf bigint, n_nan bigint")


def survey_infinite_features(spark: SparkSession, root: str) -> DataFrame:
    return infinite_features(survey(spark, root), exclude=(SURVEY_ID,))


def column_cardinality(df: DataFrame, exact_below: int = 100000, rsd: float = 0.02) -> DataFrame:
    """(name, n_distinct_estimate) for every column.

    One HyperLogLog++ pass estimates all columns; columns estimated at most ``exact_below`` are
    then counted exactly (their distinct values are few, so that shuffle is tiny). Doubles compare
    by value (NaN is one value, -0.0 equals 0.0); text compares exactly.
    """
    spark = df.sparkSession
    cols = df.columns
    aggs = [F.approx_count_distinct(_distinct_key(df, c), rsd).alias(f"c{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs).collect()[0]
    est = {c: int(row[f"c{i}"]) for i, c in enumerate(cols)}
    small = [c for c in cols if est[c] <= exact_below]
    if small:
        pairs = F.array(*[F.struct(F.lit(c).alias("name"), _distinct_key(df, c).alias("v")) for c in small])
        exact = (df.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct()
                 .groupBy("name").count().collect())
        for c in small:
            est[c] = 0
        est.update({r["name"]: int(r["count"]) for r in exact})
    return spark.createDataFrame([(c, est[c]) for c in cols], "name string, n_distinct_estimate bigint")


def _distinct_key(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    t = df.schema[name].dataType.typeName()
    if t in ("double", "float"):
        v = c.cast("double")
        return F.when(F.isnan(v), F.lit("NaN")).otherwise((v + F.lit(0.0)).cast("string"))
    return c.cast("string")


def survey_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return column_cardinality(survey(spark, root))
