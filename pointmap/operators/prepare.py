"""Feature preparation: row sample, label, feature choice, one-hot, imputation and z-scores.

Every statistic is an ordinary Spark aggregate (partial on each partition, merged after one
shuffle of a handful of rows). Only results whose size does not grow with the row count reach
the driver: level vocabularies (bounded by ``max_categories`` per column), means and scales.
The fitted values are kept in a :class:`FeatureModel` so that any other table with the same
columns can be placed with them (for example every row of a table that was fitted on a sample).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from pointmap.functions.values import bool_text, is_finite

CATEGORICAL_TYPES = (StringType, BooleanType, DateType, TimestampType, TimestampNTZType)


class PreparationError(ValueError):
    """The input cannot be turned into a feature matrix (no numeric column, too few features, ...)."""


# ---------------------------------------------------------------------------------------------
# feature lists


def parse_feature_list(features) -> list[str]:
    """A feature list given as a Python list, a JSON array text, or a comma separated text.

    Names in a Python list are taken as they are; white space around names in a text is dropped.
    """
    if features is None:
        return []
    if isinstance(features, (list, tuple)):
        return list(dict.fromkeys(str(f) for f in features if f is not None and f != ""))
    else:
        text = str(features).strip()
        if not text:
            return []
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        if isinstance(parsed, list):
            items = parsed
        else:
            items = text.split(",")
    out = []
    for item in items:
        if item is None:
            continue
        name = str(item).strip()
        if name and name not in out:
            out.append(name)
    return out


def _known(df: DataFrame, features, exclude=()) -> list[str]:
    listed = parse_feature_list(features)
    return [f for f in listed if f in df.columns and f not in exclude]


def is_numeric_field(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def is_categorical_field(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, CATEGORICAL_TYPES)


def select_numeric(df: DataFrame, features=None, exclude=()) -> list[str]:
    """Numeric feature columns in table order.

    Unknown names are dropped from the list first; an empty remainder means every numeric column.
    Raises :class:`PreparationError` when nothing numeric is chosen.
    """
    known = set(_known(df, features, exclude))
    chosen = [
        f.name for f in df.schema.fields
        if f.name not in exclude and isinstance(f.dataType, NumericType) and (not known or f.name in known)
    ]
    if not chosen:
        raise PreparationError("no numeric feature column to project")
    return chosen


def numeric_positions(df: DataFrame, features=None, exclude=()) -> DataFrame:
    """(position, name) of the chosen numeric columns, position being the place in the table."""
    chosen = select_numeric(df, features, exclude)
    order = {f.name: i for i, f in enumerate(c for c in df.schema.fields if c.name not in exclude)}
    rows = [(order[n], n) for n in chosen]
    return df.sparkSession.createDataFrame(rows, "position int, name string")


def _as_text(df: DataFrame, name: str) -> Column:
    """A categorical value as text; booleans spelled True / False."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, BooleanType):
        return bool_text(c)
    return c.cast("string")


def categorical_candidates(df: DataFrame, features=None, label=None, exclude=()) -> list[str]:
    """Non-numeric columns, other than the label and excluded ones, that may be one-hot encoded."""
    known = set(_known(df, features, exclude))
    return [
        f.name for f in df.schema.fields
        if f.name not in exclude and f.name != label and isinstance(f.dataType, CATEGORICAL_TYPES)
        and (not known or f.name in known)
    ]


def level_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, level, first_id) for every distinct non-null value of each column.

    One unpivot and one partial + final aggregate; ``first_id`` is the smallest ``row_id``
    where the level appears when the frame has a ``row_id`` column, else null.
    """
    if not cols:
        spark = df.sparkSession
        return spark.createDataFrame([], "column_name string, level string, first_id bigint")
    has_id = "row_id" in df.columns
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("level")) for c in cols
    ])
    exploded = df.select(
        (F.col("row_id") if has_id else F.lit(None).cast("bigint")).alias("row_id"),
        F.inline(pairs),
    ).where(F.col("level").isNotNull())
    return exploded.groupBy("column_name", "level").agg(F.min("row_id").alias("first_id"))


def distinct_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Exact number of distinct non-null values of each column (text compared exactly)."""
    if not cols:
        return {}
    rows = level_counts(df, cols).groupBy("column_name").count().collect()
    out = {c: 0 for c in cols}
    out.update({r["column_name"]: int(r["count"]) for r in rows})
    return out


def select_categorical(df: DataFrame, features=None, label=None, max_categories: int = 30,
                       exclude=(), prefilter: bool = True) -> DataFrame:
    """(name, n_distinct, selected) for each candidate column, in table order.

    A column is selected when 1 < n_distinct <= max_categories. With ``prefilter`` a cheap
    HyperLogLog pass first drops columns whose estimate is far above the limit; their exact
    count is then not computed and reported as null.
    """
    spark = df.sparkSession
    cands = categorical_candidates(df, features, label, exclude)
    if not cands:
        return spark.createDataFrame([], "name string, n_distinct bigint, selected boolean")
    exact_cols = cands
    if prefilter:
        est = estimate_distinct(df, cands)
        exact_cols = [c for c in cands if est[c] <= 3 * max_categories + 10]
    counts = distinct_counts(df, exact_cols)
    rows = []
    for c in cands:
        n = counts.get(c)
        rows.append((c, n, bool(n is not None and 1 < n <= max_categories)))
    return spark.createDataFrame(rows, "name string, n_distinct bigint, selected boolean")


def estimate_distinct(df: DataFrame, cols: list[str], rsd: float = 0.05) -> dict[str, int]:
    """HyperLogLog++ estimates of distinct non-null values, one pass, no shuffle of values."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        col = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, (NumericType,)):
            col = F.when(~F.isnan(col.cast("double")), col) if _is_floating(df, c) else col
        aggs.append(F.approx_count_distinct(col, rsd).alias(f"c{i}"))
    row = df.agg(*aggs).collect()[0]
    return {c: int(row[f"c{i}"]) for i, c in enumerate(cols)}


def _is_floating(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("double", "float")


# ---------------------------------------------------------------------------------------------
# label


def resolve_label(df: DataFrame, label) -> str | None:
    if label is None:
        return None
    name = str(label).strip()
    return name if name and name in df.columns else None


def label_columns(df: DataFrame, label) -> tuple[Column, Column]:
    """(label_text, label_num): exactly one is filled for a given label choice."""
    name = resolve_label(df, label)
    if name is None:
        return F.lit(None).cast("string"), F.lit(None).cast("double")
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, NumericType):
        num = c.cast("double")
        return F.lit(None).cast("string"), F.when(~F.isnan(num), num)
    return _as_text(df, name), F.lit(None).cast("double")


def attach_label(df: DataFrame, label, id_col: str = "row_id") -> DataFrame:
    """(row_id, label_text, label_num) for every row."""
    text, num = label_columns(df, label)
    return df.select(F.col(id_col).alias("row_id"), text.alias("label_text"), num.alias("label_num"))


def label_text(df: DataFrame, label) -> Column:
    """The label as one text column (numbers printed by Spark's cast)."""
    text, num = label_columns(df, label)
    return F.coalesce(text, num.cast("string"))


# ---------------------------------------------------------------------------------------------
# sampling


def _sample_key(id_col: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def sample_predicate(df: DataFrame, id_col: str = "row_id", max_rows: int = 0, seed: int = 42,
                     n_rows: int | None = None) -> Column | None:
    """A row filter selecting exactly ``max_rows`` rows, or None when every row is kept.

    A row's key is the md5 hex of ``"<seed>:<id>"``; the rows with the smallest keys win, ties
    to the smaller id, so the choice does not depend on partitioning. A 16-bit histogram of key
    prefixes (at most 65,536 rows on the driver) finds the prefix holding the ``max_rows``-th
    key, so only rows up to that prefix reach the ordered limit that fixes the exact boundary.
    The result is a plain comparison with the boundary (key, id), usable on any copy of the table.
    """
    if not max_rows or max_rows <= 0:
        return None
    n = df.count() if n_rows is None else n_rows
    if n <= max_rows:
        return None
    key = _sample_key(id_col, seed)
    keyed = df.select(F.col(id_col).alias("_id"), key.alias("_k")).withColumn(
        "_b", F.conv(F.substring("_k", 1, 4), 16, 10).cast("int"))
    hist = keyed.groupBy("_b").count().collect()
    total = 0
    cut = 65535
    for r in sorted(hist, key=lambda r: r["_b"]):
        total += r["count"]
        if total >= max_rows:
            cut = r["_b"]
            break
    last = (keyed.where(F.col("_b") <= cut).orderBy("_k", "_id").limit(max_rows)
            .orderBy(F.col("_k").desc(), F.col("_id").desc()).limit(1).collect()[0])
    bkey, bid = last["_k"], last["_id"]
    return (key < F.lit(bkey)) | ((key == F.lit(bkey)) & (F.col(id_col) <= F.lit(bid)))


def sample_rows(df: DataFrame, id_col: str = "row_id", max_rows: int = 0, seed: int = 42,
                n_rows: int | None = None) -> DataFrame:
    """Exactly ``max_rows`` rows, uniform without replacement, or every row of a smaller table or where it is 0."""
    pred = sample_predicate(df, id_col, max_rows, seed, n_rows)
    return df if pred is None else df.where(pred)


# ---------------------------------------------------------------------------------------------
# fitted preparation


@dataclass
class FeatureModel:
    """Everything fitted on the rows used, small enough for the driver."""

    id_col: str
    label: str | None
    numeric: list[str]
    categorical: list[str]
    levels: dict[str, list[str]]
    names: list[str] = field(default_factory=list)
    means: list[float] = field(default_factory=list)
    scales: list[float] = field(default_factory=list)
    n_rows_original: int = 0
    n_rows_used: int = 0

    @property
    def n_features(self) -> int:
        return len(self.names)

    def metadata(self, method: str | None = None) -> dict:
        info = {
            "n_rows_original": self.n_rows_original,
            "n_rows_used": self.n_rows_used,
            "numeric_columns": list(self.numeric),
            "categorical_columns": list(self.categorical),
            "n_features": self.n_features,
        }
        return {"method": method, "prepare_info": info} if method else {"prepare_info": info}


def raw_feature_columns(df: DataFrame, numeric: list[str], categorical: list[str],
                        levels: dict[str, list[str]]) -> list[tuple[str, Column]]:
    """(name, expression) of every raw feature before imputation: numerics as double with NaN as
    null, then one 0/1 indicator per level (a null value gives 0 for every level)."""
    out = []
    for c in numeric:
        v = F.col(f"`{c}`").cast("double")
        out.append((c, F.when(~F.isnan(v), v)))
    for c in categorical:
        text = _as_text(df, c)
        for lv in levels[c]:
            out.append((f"{c}_{lv}", F.when(text.eqNullSafe(F.lit(lv)), 1.0).otherwise(0.0)))
    return out


def one_hot_encode(df: DataFrame, cols: list[str], levels: dict[str, list[str]] | None = None,
                   id_col: str = "row_id") -> DataFrame:
    """Long form (row_id, feature, value) of the 0/1 indicators of ``cols``, levels sorted by text."""
    if levels is None:
        levels = category_vocabulary(df, cols)
    feats = raw_feature_columns(df, [], cols, levels)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in feats])
    return df.select(F.col(id_col).alias("row_id"), F.inline(pairs))


def category_vocabulary(df: DataFrame, cols: list[str], max_levels: int | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each column. Raises when a column exceeds ``max_levels``."""
    if not cols:
        return {}
    lv = level_counts(df.select(*[F.col(f"`{c}`") for c in cols]), cols)
    if max_levels is not None:
        # keep at most max_levels + 1 per column so an oversized column cannot flood the driver
        from pyspark.sql.window import Window
        w = Window.partitionBy("column_name").orderBy("level")
        lv = lv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_levels + 1)
    out: dict[str, list[str]] = {c: [] for c in cols}
    for r in lv.select("column_name", "level").collect():
        out[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in out.items()}


def moments(df: DataFrame, feats: list[tuple[str, Column]], indicators=()) -> list[dict]:
    """Mean, population std, min, max, counts and infinity counts of each raw feature, one pass.

    Features named in ``indicators`` are 0/1 and never missing, so one sum gives all of their
    moments; that keeps the aggregate small when there are many levels.
    """
    aggs = []
    flags = set(indicators)
    for i, (name, e) in enumerate(feats):
        if name in flags:
            aggs.append(F.sum(e).alias(f"s{i}"))
            continue
        fin = F.when(is_finite(e), e)
        aggs += [
            F.count(e).alias(f"n{i}"),
            F.avg(fin).alias(f"m{i}"),
            F.var_pop(fin).alias(f"v{i}"),
            F.min(fin).alias(f"lo{i}"),
            F.max(fin).alias(f"hi{i}"),
            F.sum(F.when(~is_finite(e), 1).otherwise(0)).alias(f"inf{i}"),
        ]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    row = df.agg(*aggs).collect()[0]
    out = []
    rows = int(row["rows"])
    for i, (name, _) in enumerate(feats):
        if name in flags:
            ones = float(row[f"s{i}"] or 0.0)
            p = ones / rows if rows else 0.0
            out.append({"name": name, "n": rows, "mean": p if rows else None, "var": p * (1.0 - p),
                        "min": 0.0 if ones < rows else 1.0, "max": 1.0 if ones > 0 else 0.0, "n_inf": 0,
                        "rows": rows})
            continue
        out.append({
            "name": name, "n": int(row[f"n{i}"] or 0), "mean": row[f"m{i}"], "var": row[f"v{i}"],
            "min": row[f"lo{i}"], "max": row[f"hi{i}"], "n_inf": int(row[f"inf{i}"] or 0),
            "rows": int(row["rows"]),
        })
    return out


def fit_scaling(stats: list[dict]) -> tuple[list[float], list[float]]:
    """Means and population scales after mean imputation; 0 scale marks a constant feature.

    Imputing the mean keeps the mean and shrinks the variance by n_observed / n, so the
    imputed column's variance comes from the same pass.
    """
    means, scales = [], []
    for s in stats:
        if s["n_inf"]:
            raise PreparationError(f"feature column {s['name']!r} holds infinite values")
        if s["n"] == 0 or s["mean"] is None:
            means.append(0.0)
            scales.append(0.0)
            continue
        mean = float(s["mean"])
        const = s["min"] == s["max"]
        var = float(s["var"] or 0.0) * s["n"] / max(s["rows"], 1)
        means.append(mean)
        scales.append(0.0 if const or var <= 0.0 else math.sqrt(var))
    return means, scales


def scaled_columns(df: DataFrame, model: FeatureModel) -> list[Column]:
    """One standardised expression per feature of the model, in feature order."""
    raw = raw_feature_columns(df, model.numeric, model.categorical, model.levels)
    cols = []
    for (_, e), mean, scale in zip(raw, model.means, model.scales):
        if scale == 0.0:
            cols.append(F.lit(0.0))
        else:
            cols.append((F.coalesce(e, F.lit(mean)) - F.lit(mean)) / F.lit(scale))
    return cols


def impute_mean_long(df: DataFrame, cols: list[str], id_col: str = "row_id") -> DataFrame:
    """(row_id, feature, value): numeric columns as double with missing values (null, NaN) set to
    the column mean over present values, or 0.0 for a column with none."""
    feats = raw_feature_columns(df, cols, [], {})
    stats = moments(df, feats)
    out = []
    for (name, e), s in zip(feats, stats):
        mean = float(s["mean"]) if s["n"] and s["mean"] is not None else 0.0
        if s["n"] and s["mean"] is None:
            # present values exist but none is finite: the mean is not a finite number
            mean = float("nan")
        out.append((name, F.coalesce(e, F.lit(mean))))
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in out])
    return df.select(F.col(id_col).alias("row_id"), F.inline(pairs))


def standardize_long(df: DataFrame, numeric: list[str], categorical: list[str],
                     id_col: str = "row_id", max_categories: int | None = None) -> DataFrame:
    """(row_id, feature, value) of z-scored imputed numerics followed by z-scored indicators."""
    levels = category_vocabulary(df, categorical, max_categories)
    model = fit_model(df, id_col, None, numeric, categorical, levels)
    cols = scaled_columns(df, model)
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in zip(model.names, cols)])
    return df.select(F.col(id_col).alias("row_id"), F.inline(pairs))


def fit_model(df: DataFrame, id_col: str, label: str | None, numeric: list[str], categorical: list[str],
              levels: dict[str, list[str]]) -> FeatureModel:
    feats = raw_feature_columns(df, numeric, categorical, levels)
    stats = moments(df, feats, indicators=[n for n, _ in feats[len(numeric):]])
    means, scales = fit_scaling(stats)
    return FeatureModel(id_col=id_col, label=label, numeric=numeric, categorical=categorical, levels=levels,
                        names=[n for n, _ in feats], means=means, scales=scales)


def feature_matrix(df: DataFrame, id_col: str = "row_id", label=None, features=None, max_rows: int = 0,
                   max_categories: int = 30, enable_categorical: bool = True, seed: int = 42,
                   persist: bool = True) -> tuple[DataFrame, FeatureModel]:
    """Prepare the projection input: sample, label, select, encode, impute and standardise.

    Returns ``(row_id, features array<double>, label string)`` and the fitted
    :class:`FeatureModel`. Types and ``n_rows_original`` come from the whole table; levels,
    means and scales from the sampled rows. A numeric label stays a feature; a categorical one
    does not. Fewer than two features, or no rows, raise :class:`PreparationError`.
    """
    label_name = resolve_label(df, label)
    exclude = (id_col,)
    numeric = select_numeric(df, features, exclude)
    cands = categorical_candidates(df, features, label_name, exclude) if enable_categorical else []
    needed = list(dict.fromkeys([id_col] + numeric + cands + ([label_name] if label_name else [])))
    base = df.select(*[F.col(f"`{c}`") for c in needed])
    n_original = base.count()
    if n_original == 0:
        raise PreparationError("the table has no rows")
    used = sample_rows(base, id_col, max_rows, seed, n_rows=n_original)
    if persist:
        used = used.persist(StorageLevel.MEMORY_AND_DISK)
    n_used = used.count() if used is not base else n_original

    categorical: list[str] = []
    levels: dict[str, list[str]] = {}
    if cands:
        est = estimate_distinct(used, cands)
        small = [c for c in cands if est[c] <= 3 * max_categories + 10]
        # the estimate already bounds every remaining column to about 3 x max_categories levels
        vocab = category_vocabulary(used.withColumnRenamed(id_col, "row_id") if id_col != "row_id" else used, small)
        for c in cands:
            lv = vocab.get(c)
            if lv is not None and 1 < len(lv) <= max_categories:
                categorical.append(c)
                levels[c] = lv
    model = fit_model(used, id_col, label_name, numeric, categorical, levels)
    model.n_rows_original = n_original
    model.n_rows_used = n_used
    if model.n_features < 2:
        raise PreparationError(f"need at least 2 features after encoding, got {model.n_features}")
    matrix = used.select(
        F.col(id_col).cast("bigint").alias("row_id"),
        F.array(*scaled_columns(used, model)).alias("features"),
        label_text(used, label_name).alias("label"),
    )
    return matrix, model


def apply_model(df: DataFrame, model: FeatureModel, keep=()) -> DataFrame:
    """Place any rows with the fitted means, scales and levels (unseen levels give zeros)."""
    return df.select(
        F.col(model.id_col).cast("bigint").alias("row_id"),
        F.array(*scaled_columns(df, model)).alias("features"),
        label_text(df, model.label).alias("label"),
        *[F.col(c) for c in keep],
    )


def expand_vector(df: DataFrame, col: str, prefix: str = "f") -> DataFrame:
    """Turn a fixed-length numeric array column into one double column per element."""
    n = df.select(F.max(F.size(col))).collect()[0][0] or 0
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, *[F.col(col)[i].cast("double").alias(f"{prefix}{i}") for i in range(n)])


__all__ = [
    "PreparationError", "FeatureModel", "parse_feature_list", "select_numeric", "numeric_positions",
    "select_categorical", "categorical_candidates", "level_counts", "distinct_counts", "estimate_distinct",
    "attach_label", "label_text", "sample_rows", "sample_predicate", "one_hot_encode", "category_vocabulary", "impute_mean_long",
    "standardize_long", "feature_matrix", "apply_model", "fit_model", "expand_vector",
]
