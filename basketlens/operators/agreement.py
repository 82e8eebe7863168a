"""Chance-corrected agreement of two labellings (adjusted Rand index).

With ``c(x) = x (x - 1) / 2``, cell counts ``n_ij``, row totals ``a_i``,
column totals ``b_j`` and ``n`` labelled keys, let ``I = sum c(n_ij)``,
``A = sum c(a_i)``, ``B = sum c(b_j)`` and ``T = c(n)``.  Then
``ARI = 2 (I T - A B) / ((A + B) T - 2 A B)``, or 1 when the denominator is 0
(Hubert and Arabie, 1985).  The products outgrow 64-bit integers from about
78,000 keys, so they are computed exactly in ``DECIMAL(38,0)``.

Everything is a grouped aggregate: keys are joined once, cells are counted
by ``(label_a, label_b)`` (map-side partial counts), and the sums run over
the small contingency table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DEC = "decimal(38,0)"


def _pairs(x: Column) -> Column:
    """``c(x) = x (x - 1) / 2`` exactly, as DECIMAL(38,0)."""
    x = x.cast("long")
    return F.shiftright(x * (x - F.lit(1)), 1).cast(_DEC)


def contingency(a: DataFrame, b: DataFrame, key: str, label_a: str = "label_a",
                label_b: str = "label_b") -> DataFrame:
    """Cells ``(label_a, label_b, n)`` over keys labelled (non-null) in both."""
    left = a.select(key, F.col(label_a).alias("cluster_a")).filter(F.col("cluster_a").isNotNull())
    right = b.select(key, F.col(label_b).alias("cluster_b")).filter(F.col("cluster_b").isNotNull())
    return (left.join(right, key, "inner")
            .groupBy("cluster_a", "cluster_b").agg(F.count(F.lit(1)).alias("n")))


def ari_from_cells(cells: DataFrame, group: Sequence[str] = (),
                   cluster_a: str = "cluster_a", cluster_b: str = "cluster_b",
                   n: str = "n") -> DataFrame:
    """``(*group, n, ari)`` from contingency cells, one row per group."""
    g = list(group)
    if not g:
        cells = cells.withColumn("_all", F.lit(0))
        g = ["_all"]
    rows_a = cells.groupBy(*g, cluster_a).agg(F.sum(n).alias("_t"))
    rows_b = cells.groupBy(*g, cluster_b).agg(F.sum(n).alias("_t"))
    sum_cells = cells.groupBy(*g).agg(F.sum(_pairs(F.col(n))).alias("I"),
                                      F.sum(n).cast("long").alias("n"))
    sum_a = rows_a.groupBy(*g).agg(F.sum(_pairs(F.col("_t"))).alias("A"))
    sum_b = rows_b.groupBy(*g).agg(F.sum(_pairs(F.col("_t"))).alias("B"))
    joined = sum_cells.join(sum_a, g, "inner").join(sum_b, g, "inner")
    i, a, b = (F.col(c).cast(_DEC) for c in ("I", "A", "B"))
    t = _pairs(F.col("n"))
    num = (i * t - a * b) * F.lit(2)
    den = (a + b) * t - a * b * F.lit(2)
    ari = F.when(den == 0, F.lit(1.0)).otherwise(num.cast("double") / den.cast("double"))
    keep = [c for c in g if c != "_all"]
    return joined.select(*keep, "n", ari.alias("ari"))


def adjusted_rand_index(a: DataFrame, b: DataFrame, key: str, label_a: str = "label_a",
                        label_b: str = "label_b") -> DataFrame:
    """One row ``(n, ari)`` comparing two labellings of the same keys; 0 and 1 if they share none."""
    return (ari_from_cells(contingency(a, b, key, label_a, label_b))
            .agg(F.coalesce(F.max("n"), F.lit(0).cast("long")).alias("n"),
                 F.coalesce(F.max("ari"), F.lit(1.0)).alias("ari")))
