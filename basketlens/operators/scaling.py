"""Standardization: ``(x - mean) / population standard deviation`` per feature.

A feature is either a scalar column or one position of an array column.  All
means and deviations come from one global aggregate over the table (partial
aggregates per task, merged once), and only those ``2 x features`` numbers
reach the driver; the rescaling itself is a single narrow ``select``.

Statistics use each feature's non-null values; nulls pass through unchanged.
A constant feature becomes 0, and an array position whose variance is below
``relative_floor`` times the largest variance of that array becomes 0 too,
which keeps rounding noise in a zero-variance principal component from being
blown up when scores are whitened.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalingStats:
    """Fitted means and population deviations, by column and array position."""

    means: dict[str, float | None]
    stds: dict[str, float | None]
    array_means: dict[str, list[float | None]]
    array_stds: dict[str, list[float | None]]


def array_length(df: DataFrame, column: str) -> int:
    """Largest array length of ``column`` (0 for an empty table)."""
    n = df.agg(F.max(F.size(column))).first()[0]
    return int(n or 0)


def fit_scaling(df: DataFrame, columns: Sequence[str] = (),
                array_columns: dict[str, int] | None = None) -> ScalingStats:
    """Means and population deviations of scalar columns and array positions.

    ``array_columns`` maps an array column to its length.  Arrays must not
    hold null entries; their statistics come from Spark ML's ``Summarizer``,
    a single vector aggregate.
    """
    array_columns = array_columns or {}
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    # Array features: one vector aggregate per array instead of 2 x d scalar ones.
    for j, (a, n) in enumerate(array_columns.items()):
        if n > 0:
            vec = array_to_vector(F.col(a).cast("array<double>"))
            aggs.append(Summarizer.metrics("mean", "variance", "count").summary(vec).alias(f"v{j}"))
    if not aggs:
        return ScalingStats({}, {}, {}, {})
    row = df.agg(*aggs).first().asDict()
    means = {c: row[f"m{i}"] for i, c in enumerate(columns)}
    stds = {c: row[f"s{i}"] for i, c in enumerate(columns)}
    amean: dict[str, list[float | None]] = {}
    astd: dict[str, list[float | None]] = {}
    for j, (a, n) in enumerate(array_columns.items()):
        summary = row.get(f"v{j}")
        count = int(summary["count"]) if summary is not None else 0
        if n == 0 or count == 0:
            amean[a], astd[a] = [None] * n, [None] * n
            continue
        mean = summary["mean"].toArray()
        # Sample variance to population variance.
        var = summary["variance"].toArray() * ((count - 1) / count)
        amean[a] = [float(m) for m in mean]
        astd[a] = [float(math.sqrt(max(v, 0.0))) for v in var]
    return ScalingStats(means, stds, amean, astd)


def _scale_scalar(x: Column, mean: float | None, std: float | None) -> Column:
    if mean is None or not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x.cast("double") - F.lit(mean)) / F.lit(std)


def _usable(stds: list[float | None], relative_floor: float) -> list[bool]:
    top = max([s * s for s in stds if s] or [0.0])
    return [bool(s) and s * s >= relative_floor * top for s in stds]


def _array_scaler(m_arr: Column, s_arr: Column, k_arr: Column):
    def scale(x: Column, i: Column) -> Column:
        return F.when(x.isNull(), F.lit(None).cast("double")).when(
            ~F.element_at(k_arr, i + 1), F.lit(0.0)).otherwise(
            (x.cast("double") - F.element_at(m_arr, i + 1)) / F.element_at(s_arr, i + 1))
    return scale


def scaled_expressions(stats: ScalingStats, relative_floor: float = 0.0) -> dict[str, Column]:
    """The rescaled expression of every fitted column, by column name."""
    exprs: dict[str, Column] = {}
    for c, mean in stats.means.items():
        exprs[c] = _scale_scalar(F.col(c), mean, stats.stds[c])
    for c, means in stats.array_means.items():
        stds = stats.array_stds[c]
        keep = _usable(stds, relative_floor)
        m_arr = F.array(*[F.lit(float(m) if m is not None else 0.0) for m in means])
        s_arr = F.array(*[F.lit(float(s) if k else 1.0) for s, k in zip(stds, keep)])
        k_arr = F.array(*[F.lit(k) for k in keep])
        scale = _array_scaler(m_arr, s_arr, k_arr)
        exprs[c] = F.transform(F.col(c), scale) if means else F.col(c).cast("array<double>")
    return exprs


def apply_scaling(df: DataFrame, stats: ScalingStats, key: str | None = None,
                  relative_floor: float = 0.0,
                  rename: dict[str, str] | None = None) -> DataFrame:
    """Rescale with fitted statistics in one ``select``; other columns pass.

    ``rename`` maps array columns to output names (e.g. ``item_counts`` to
    ``item_scaled``).
    """
    rename = rename or {}
    exprs = scaled_expressions(stats, relative_floor)
    out = [exprs[c].alias(rename.get(c, c)) if c in exprs and c != key else F.col(c)
           for c in df.columns]
    return df.select(*out)


def standardize(df: DataFrame, columns: Sequence[str] = (),
                array_columns: dict[str, int] | None = None, key: str | None = None,
                relative_floor: float = 0.0,
                rename: dict[str, str] | None = None) -> DataFrame:
    """Fit and apply standardization to the named features of ``df``."""
    stats = fit_scaling(df, columns, array_columns)
    return apply_scaling(df, stats, key=key, relative_floor=relative_floor, rename=rename)
