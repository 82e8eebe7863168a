"""Segmentation jobs: k-means on four feature sets, their agreement, reruns.

The four segmentations differ only in their features:

* ``base_items``       -- eight base measures and 120 item counts, standardized
* ``base_components``  -- eight base measures and 120 whitened component scores
* ``items``            -- the 120 item counts alone
* ``components``       -- the 120 whitened component scores alone

Each job standardizes its features, checkpoints the feature table (every
k-means iteration reads it), clusters with seeded k-means++ (k=3, seed 123),
labels every customer and writes the segment table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import agreement
from basketlens.operators import clustering as km
from basketlens.operators import items as item_ops
from basketlens.operators import labels as lab
from basketlens.operators.scaling import fit_scaling, scaled_expressions
from basketlens.plans.stages import WHITEN_FLOOR, Stages

K = 3
SEED = 123
MAX_ITER = 300
FEATURES = "_x"


@dataclass
class Segmentation:
    """Labelled customers (unscaled features + ``cluster``) and the fitted model."""

    segments: DataFrame
    result: km.KMeansResult
    feature_names: list[str]


def feature_table(stages: Stages, feature_set: str) -> tuple[DataFrame, list[str], list[str]]:
    """Unscaled columns plus the standardized feature array ``_x``."""
    if feature_set in ("base_items", "items"):
        n = stages.n_item_columns()
        names = item_ops.item_columns(n)
        src = stages.base_with_items() if feature_set == "base_items" else stages.items()
        array_col, floor = "item_counts", 0.0
    elif feature_set in ("base_components", "components"):
        n = stages.n_items
        names = [f"PC{i}" for i in range(1, n + 1)]
        src = stages.base_with_components() if feature_set == "base_components" else stages.components()
        array_col, floor = "scores", WHITEN_FLOOR
    else:
        raise ValueError(f"unknown feature set {feature_set!r}")
    scalars = list(BASE_MEASURES) if feature_set.startswith("base_") else []
    stats = fit_scaling(src, scalars, {array_col: n})
    exprs = scaled_expressions(stats, floor)
    parts = [F.array(*[exprs[m] for m in scalars])] if scalars else []
    parts.append(exprs[array_col])
    x = F.concat(*parts) if len(parts) > 1 else parts[0]
    out_cols = [CUSTOMER_ID, *scalars, array_col]
    return src.select(*out_cols, x.alias(FEATURES)), out_cols, scalars + names


def complete_rows(table: DataFrame) -> DataFrame:
    """The rows without a null feature; the others, such as customers without a cart, cannot be clustered."""
    return table.where(F.forall(FEATURES, lambda v: v.isNotNull()))


def segment(stages: Stages, feature_set: str, k: int = K, seed: int = SEED,
            init: str = "k-means++", max_iter: int = MAX_ITER) -> Segmentation:
    """Cluster the customers of ``stages`` on one feature set; those with a null feature get a null cluster."""
    table, out_cols, names = feature_table(stages, feature_set)
    every = km.spread(table, CUSTOMER_ID)
    points = complete_rows(every)
    result = km.kmeans(points, FEATURES, CUSTOMER_ID, k=k, seed=seed, init=init, max_iter=max_iter)
    left_out = every.where(~F.forall(FEATURES, lambda v: v.isNotNull())).select(*out_cols, F.lit(None).cast("int").alias("cluster"))
    labelled = km.assign(points, FEATURES, result).select(*out_cols, "cluster").union(left_out)
    return Segmentation(labelled, result, names)


def segment_table(stages: Stages, feature_set: str, name: str, **kw) -> DataFrame:
    """The segment table ``name`` of the job: segmented, written, read back.

    When resuming, a completely written segment table is reused as it is.
    """
    return stages.table(name, lambda: segment(stages, feature_set, **kw).segments)


def _job(spark: SparkSession, data_dir: str, job: str, feature_set: str, **kw) -> DataFrame:
    stages = Stages(spark, data_dir, job)
    return segment_table(stages, feature_set, "segments", **kw)


def segment_base_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments by spending, cart and top-item measures."""
    return _job(spark, data_dir, "segment_base_items", "base_items")


def segment_base_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments by spending, cart measures and whitened component scores."""
    return _job(spark, data_dir, "segment_base_components", "base_components")


def segment_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments by top-item counts alone."""
    return _job(spark, data_dir, "segment_items", "items")


def segment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments by whitened component scores alone."""
    return _job(spark, data_dir, "segment_components", "components")


def kmeans_parallel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending-and-items segments started by the parallel k-means|| method."""
    return _job(spark, data_dir, "kmeans_parallel_segments", "base_items", init="k-means||")


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids of the spending-and-items segmentation, standardized scale."""
    seg = segment(Stages(spark, data_dir, "kmeans_centroids"), "base_items")
    return km.centroid_table(spark, seg.result, seg.feature_names)


def segment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled total sales and mean cart value of every customer with its segment."""
    seg = segment_base_items(spark, data_dir)
    return seg.select(CUSTOMER_ID, "total_sales", "avg_cart_value", "cluster")


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned line with its customer's item segment and component segment.

    The two label tables have one row per customer; they are combined into one
    written ``(customer_id, threshold_cluster, pca_cluster)`` table first, so the
    lines are joined once.
    """
    stages = Stages(spark, data_dir, "label_transactions")
    items_seg = segment_table(stages, "items", "item_segments")
    pcs_seg = segment_table(stages, "components", "component_segments")
    labels = (items_seg.select(CUSTOMER_ID, F.col("cluster").alias("threshold_cluster"))
              .join(pcs_seg.select(CUSTOMER_ID, F.col("cluster").alias("pca_cluster")),
                    CUSTOMER_ID, "full"))
    both = stages.table("labels", lambda: labels)
    return stages.table("labelled_lines", lambda: lab.label_lines(stages.cleaned(), both))


def compare_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: both segmentations and their adjusted Rand agreement."""
    stages = Stages(spark, data_dir, "compare_segmentations")
    a = segment_table(stages, "base_items", "base_items_segments")
    b = segment_table(stages, "base_components", "base_components_segments")
    return agreement.adjusted_rand_index(a, b, CUSTOMER_ID, "cluster", "cluster")


def segmentation_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job, resuming from the stage tables a stopped run completed."""
    stages = Stages(spark, data_dir, "segmentation_rerun", resume=True)
    stages.cleaned()
    stages.base()
    stages.items()
    stages.components()
    a = segment_table(stages, "base_items", "base_items_segments")
    b = segment_table(stages, "base_components", "base_components_segments")
    return (a.select(CUSTOMER_ID, F.col("cluster").alias("base_items_cluster"))
            .join(b.select(CUSTOMER_ID, F.col("cluster").alias("base_components_cluster")),
                  CUSTOMER_ID, "full"))
