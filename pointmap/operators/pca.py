"""Principal component analysis of a feature matrix ``(row_id, features array<double>)``.

The covariance is the only thing gathered: each partition turns its rows into a d x d block of
cross products with one BLAS call (Arrow batches through ``mapInPandas``), Spark sums the blocks
(partial aggregation, then one shuffle of d^2 rows per partition), and the d x d result is solved
on the driver. Scores are plain column expressions, so projecting is a narrow map that stays in
the JVM's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.functions.values import round_half_even

TIE_TOLERANCE = 1e-9
NEGLIGIBLE_EIGENVALUE = 1e-12


@dataclass
class PCAFit:
    mean: np.ndarray            # (d,)
    components: np.ndarray      # (k, d) unit rows, sign-fixed
    variances: np.ndarray       # (k,) eigenvalues, descending
    total_variance: float       # trace of the covariance
    n_rows: int

    @property
    def ratios(self) -> np.ndarray:
        if self.total_variance <= 0:
            return np.zeros_like(self.variances)
        return self.variances / self.total_variance


def _gram_partials(d_hint=None):
    def run(batches):
        import pandas as pd
        count = 0
        s = None
        g = None
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
            if s is None:
                s = np.zeros(x.shape[1])
                g = np.zeros((x.shape[1], x.shape[1]))
            count += x.shape[0]
            s += x.sum(axis=0)
            g += x.T @ x
        if s is None:
            return
        d = s.shape[0]
        ii, jj = np.triu_indices(d)
        yield pd.DataFrame({
            "i": np.concatenate([ii, np.arange(d), [-1]]).astype(np.int32),
            "j": np.concatenate([jj, np.full(d, -1), [-1]]).astype(np.int32),
            "v": np.concatenate([g[ii, jj], s, [float(count)]]),
        })
    return run


def covariance(matrix: DataFrame, col: str = "features") -> tuple[np.ndarray, np.ndarray, int]:
    """Sample covariance (n - 1 denominator), mean vector and row count of an array column."""
    parts = matrix.select(col).withColumnRenamed(col, "features").mapInPandas(
        _gram_partials(), "i int, j int, v double")
    rows = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    n = 0
    entries = {}
    d = 0
    for r in rows:
        if r["i"] == -1:
            n = int(r["v"])
        else:
            entries[(r["i"], r["j"])] = r["v"]
            d = max(d, r["i"] + 1)
    if n == 0:
        raise ValueError("cannot fit PCA on an empty matrix")
    s = np.array([entries[(i, -1)] for i in range(d)])
    g = np.zeros((d, d))
    for (i, j), v in entries.items():
        if j >= 0:
            g[i, j] = v
            g[j, i] = v
    mean = s / n
    denom = max(n - 1, 1)
    cov = (g - n * np.outer(mean, mean)) / denom
    return cov, mean, n


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Make each row's loading of largest magnitude positive; near-ties go to the lowest index."""
    out = vectors.copy()
    for r in range(out.shape[0]):
        mags = np.abs(out[r])
        top = mags.max()
        idx = int(np.nonzero(mags >= top - TIE_TOLERANCE)[0][0])
        if out[r, idx] < 0:
            out[r] = -out[r]
    return out


def fit_pca(matrix: DataFrame, n_components=2, col: str = "features") -> PCAFit:
    """Leading eigenpairs of the sample covariance; see :func:`leading_components`."""
    return leading_components(*covariance(matrix, col), n_components)


def leading_components(cov: np.ndarray, mean: np.ndarray, n: int, n_components=2) -> PCAFit:
    """Leading eigenpairs of the sample covariance ``cov`` of ``n`` rows.

    ``n_components`` is a count (limited to min(n, d)) or a fraction in (0, 1): then the fewest
    components whose cumulative variance share is strictly above it.
    """
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals = np.clip(vals[order], 0.0, None)
    vecs = vecs[:, order].T
    total = float(np.trace(cov))
    d = cov.shape[0]
    if isinstance(n_components, float) and 0.0 < n_components < 1.0:
        ratios = vals / total if total > 0 else np.zeros_like(vals)
        cum = np.cumsum(ratios)
        above = np.nonzero(cum > n_components)[0]
        k = int(above[0]) + 1 if len(above) else d
    else:
        k = int(n_components)
        if k < 1:
            raise ValueError("n_components must be at least 1")
    k = min(k, n, d)
    return PCAFit(mean=mean, components=fix_signs(vecs[:k]), variances=vals[:k], total_variance=total, n_rows=n)


def dot(col: str, weights: np.ndarray, offset: float = 0.0) -> Column:
    """sum_i col[i] * weights[i] - offset, evaluated inside the JVM."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(F.col(col), w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x) - F.lit(offset)


def score_columns(fit: PCAFit, col: str = "features", whiten: bool = False) -> list[Column]:
    """One expression per component: the centred row's dot product with the loading vector."""
    out = []
    for comp, var in zip(fit.components, fit.variances):
        offset = float(fit.mean @ comp)
        if whiten:
            if var < NEGLIGIBLE_EIGENVALUE:
                out.append(F.lit(0.0))
                continue
            scale = 1.0 / np.sqrt(var)
            out.append(dot(col, comp * scale, offset * scale))
        else:
            out.append(dot(col, comp, offset))
    return out


AXES = ["x", "y", "z"]


def axis_names(k: int) -> list[str]:
    return [AXES[i] if i < 3 else f"dim_{i + 1}" for i in range(k)]


def pca_scores(matrix: DataFrame, fit: PCAFit, whiten: bool = False, decimals: int | None = 3,
               keep=("row_id", "label")) -> DataFrame:
    """Rows of ``matrix`` with one coordinate column per component (x, y, z, dim_4, ...)."""
    cols = score_columns(fit, whiten=whiten)
    if decimals is not None:
        cols = [round_half_even(c, decimals) for c in cols]
    kept = [c for c in keep if c in matrix.columns]
    return matrix.select(*kept, *[c.alias(n) for c, n in zip(cols, axis_names(len(cols)))])


def pca(matrix: DataFrame, n_components=2, whiten: bool = False, decimals: int | None = 3) -> DataFrame:
    """Fit and project in one call."""
    return pca_scores(matrix, fit_pca(matrix, n_components), whiten=whiten, decimals=decimals)


def components_frame(spark, fit: PCAFit) -> DataFrame:
    """(component, feature, loading, variance, ratio), components numbered from 1."""
    rows = []
    ratios = fit.ratios
    for c, (vec, var, ratio) in enumerate(zip(fit.components, fit.variances, ratios), start=1):
        for f, v in enumerate(vec):
            rows.append((c, f, float(v), float(var), float(ratio)))
    return spark.createDataFrame(rows, "component int, feature int, loading double, variance double, ratio double")


def variance_fraction_frame(spark, fit: PCAFit) -> DataFrame:
    """(component, ratio, cumulative) for the components kept by a variance fraction."""
    ratios = fit.ratios
    cum = np.cumsum(ratios)
    rows = [(i + 1, float(r), float(c)) for i, (r, c) in enumerate(zip(ratios, cum))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")
