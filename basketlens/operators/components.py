"""Principal components of a standardized feature array.

The covariance matrix is accumulated on the executors by Spark ML's ``PCA``
(one tree-aggregate of centred outer products, ``d x d`` per task) and
decomposed on the driver; only ``d x d`` numbers ever reach it, however many
customers there are.  The item cut keeps ``d`` at 120.

Conventions: components are ordered by falling variance (eigenvalue of the
sample covariance, divisor ``rows - 1``), numbered from 1; there are
``min(rows, d)`` of them.  Each loading vector has unit length and its largest
absolute entry positive, the lowest index winning ties within 1e-9.  Scores
are dot products of the (already centred) rows with the loadings; scores of
components with (relatively) zero variance are set to 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Components whose variance is below this share of the largest count as zero.
ZERO_VARIANCE = 1e-12
# Loadings whose absolute values agree within this are ties for the sign rule.
SIGN_TIE = 1e-9
MAX_COMPONENTS = 300


@dataclass
class PcaModel:
    """A fitted PCA: loadings ``(d, k)``, variances and ratios of ``k`` components."""

    loadings: np.ndarray
    variances: np.ndarray
    ratios: np.ndarray
    n_rows: int
    n_features: int
    ml_model: object

    @property
    def n_components(self) -> int:
        return len(self.variances)


def _sign_fix(loadings: np.ndarray) -> np.ndarray:
    out = loadings.copy()
    for j in range(out.shape[1]):
        col = out[:, j]
        a = np.abs(col)
        top = a.max() if len(a) else 0.0
        idx = int(np.flatnonzero(a >= top - SIGN_TIE)[0]) if len(a) else 0
        if col[idx] < 0:
            out[:, j] = -col
    return out


def pca_fit(scaled: DataFrame, column: str) -> PcaModel:
    """Fit a full PCA of the array column ``column``.

    One pass computes the row count and the sum of column variances (the
    total variance); ML's PCA computes the covariance and its decomposition.
    """
    vec = scaled.select(array_to_vector(F.col(column)).alias("_v"))
    summary = vec.select(Summarizer.metrics("count", "variance").summary(F.col("_v")).alias("s")).first()["s"]
    n_rows = int(summary["count"])
    variances_by_col = np.array(summary["variance"].toArray()) if n_rows > 0 else np.zeros(0)
    d = len(variances_by_col)
    if n_rows < 2 or d == 0:
        raise ValueError(f"PCA needs at least two rows and one feature; got {n_rows} x {d}")
    model = PCA(k=d, inputCol="_v", outputCol="_pc").fit(vec)
    pc = model.pc.toArray()
    ratio_all = np.array(model.explainedVariance.toArray())
    total = float(np.nansum(variances_by_col))
    k = min(n_rows, d)
    loadings = _sign_fix(pc[:, :k])
    variances = ratio_all[:k] * total
    ratios = ratio_all[:k]
    return PcaModel(loadings, variances, ratios, n_rows, d, model)


def variance_table(spark: SparkSession, model: PcaModel) -> DataFrame:
    """``(component, variance, ratio)``, one row per component."""
    rows = [(i + 1, float(v), float(r)) for i, (v, r) in enumerate(zip(model.variances, model.ratios))]
    return spark.createDataFrame(rows, "component INT, variance DOUBLE, ratio DOUBLE")


def cumulative_variance(variances: DataFrame) -> DataFrame:
    """Running sum of ``ratio`` over components 1..c.

    One row per feature at most, so the single-partition window is bounded.
    """
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return variances.select("component", "ratio", F.sum("ratio").over(w).alias("cumulative_ratio"))


def variance_at(variances: DataFrame, k: int = MAX_COMPONENTS) -> DataFrame:
    """The cumulative share at component ``k``; no row if there are fewer."""
    return (cumulative_variance(variances).filter(F.col("component") == k)
            .select("component", "cumulative_ratio"))


def loadings_table(spark: SparkSession, model: PcaModel, feature_names: list[str]) -> DataFrame:
    """``(component, feature, loading)`` for every component and feature."""
    rows = [(j + 1, feature_names[i], float(model.loadings[i, j]))
            for j in range(model.n_components) for i in range(model.n_features)]
    return spark.createDataFrame(rows, "component INT, feature STRING, loading DOUBLE")


def pca_scores(scaled: DataFrame, model: PcaModel, column: str, key: str,
               max_components: int = MAX_COMPONENTS, out: str = "scores") -> DataFrame:
    """Scores of every row on the first ``min(max_components, k)`` components.

    The array always has ``d`` entries: entries past the kept components, and
    those of zero-variance components, are 0.  The projection runs on the
    executors (ML's ``PCAModel.transform``); a per-component factor applies the
    sign rule and zeroes the dropped components in the same ``select``.
    """
    d, k = model.n_features, model.n_components
    kept = min(max_components, k)
    top = float(model.variances.max()) if k else 0.0
    raw_pc = model.ml_model.pc.toArray()
    factors = []
    for j in range(d):
        if j >= kept or model.variances[j] < ZERO_VARIANCE * top:
            factors.append(0.0)
        else:
            same = float(np.dot(raw_pc[:, j], model.loadings[:, j])) > 0
            factors.append(1.0 if same else -1.0)
    f_arr = F.array(*[F.lit(f) for f in factors])
    projected = model.ml_model.transform(
        scaled.select(key, array_to_vector(F.col(column)).alias("_v")))
    arr = vector_to_array(F.col("_pc"))
    return projected.select(key, F.zip_with(arr, f_arr, lambda x, f: x * f).alias(out))
