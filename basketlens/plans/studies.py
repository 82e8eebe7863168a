"""Jobs that help to choose a segmentation: how good past runs are, how many segments to make, and which features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import clustering as km
from basketlens.operators import labels as lab
from basketlens.operators.scaling import fit_scaling, scaled_expressions
from basketlens.operators.separation import labelling_quality
from basketlens.plans.common import write_stage
from basketlens.plans.segmentation import FEATURES, K, SEED, feature_table
from basketlens.plans.stages import Stages
from basketlens.sources import tables

SEGMENT_COUNTS = range(2, 11)


def _complete_points(stages: Stages, feature_set: str) -> DataFrame:
    """``(customer_id, _x)`` of the customers without a null feature, stored for many passes."""
    points = feature_table(stages, feature_set)[0].select(CUSTOMER_ID, FEATURES)
    return km.spread(points.where(~F.exists(FEATURES, lambda v: v.isNull())), CUSTOMER_ID)


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How compact and how well separated the segments of each catalogued run are.

    Each run is measured on its own kind of features, standardized over all
    current customers, and on the customers that it labels.
    """
    stages = Stages(spark, data_dir, "segment_quality")
    labels = write_stage(spark, lab.current_labels(tables.segment_runs(spark, data_dir)), "segment_quality", "labels")
    runs = tables.run_catalog(spark, data_dir).select("run_id", "k", "feature_set").orderBy("run_id").collect()
    points = {name: _complete_points(stages, name) for name in {r["feature_set"] for r in runs}}
    rows = []
    for run in runs:
        of_run = labels.where(F.col("run_id") == run["run_id"]).select(CUSTOMER_ID, "cluster")
        found = labelling_quality(points[run["feature_set"]].join(of_run, CUSTOMER_ID), FEATURES)
        rows.append((*run, sum(found.sizes), found.inertia, found.separation))
    return spark.createDataFrame(rows, "run_id string, k int, feature_set string, n_customers long, "
                                       "inertia double, separation double")


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending-and-items segmentations into 2 to 10 groups, measured, with the best separated one marked.

    All of them start from the same seeded centres, of which each takes as many
    as it needs, and are fitted in the same passes over the customers.  With too few distinct customers for a number of groups, that
    number is left out.
    """
    points = _complete_points(Stages(spark, data_dir, "segment_count_sweep"), "base_items")
    starts = [] if points.isEmpty() else km.kmeans_pp_starts(points, max(SEGMENT_COUNTS), SEED, CUSTOMER_ID)
    counts = [k for k in SEGMENT_COUNTS if k <= len(starts)]
    results = km.kmeans_sets(points, CUSTOMER_ID, [starts[:k] for k in counts], SEED) if counts else []
    found = {k: labelling_quality(km.assign(points, FEATURES, result), FEATURES) for k, result in zip(counts, results)}
    best = max(found, key=lambda k: (found[k].separation, -k), default=None)
    rows = [(k, cluster, size, centre, q.inertia, q.separation, k == best)
            for k, q in found.items() for cluster, size, centre in zip(q.clusters, q.sizes, q.centres)]
    return spark.createDataFrame(rows, "k int, cluster int, n_customers long, centre array<double>, "
                                       "inertia double, separation double, chosen boolean")


def _folded(text: str) -> Column:
    """The text without white space around it, in lower case; null if nothing is left."""
    bare = F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
    return F.when(bare != "", bare).alias(text)


def with_demographics(base: DataFrame, profiles: DataFrame) -> DataFrame:
    """Base-table rows with the age, region and channel that the customer gave, null without a profile."""
    return base.join(profiles.select(CUSTOMER_ID, "age", _folded("region"), _folded("channel")), CUSTOMER_ID, "left")


def demographic_features(customers: DataFrame) -> DataFrame:
    """``customers`` with the standardized features ``_x``: measures, age, and one for each region and each channel.

    Unknown measures and ages count as average, an unknown region or channel as
    none of them.  Regions and channels are short lists, which the driver reads.
    """
    flags = []
    for column in ("region", "channel"):
        known = [r[0] for r in customers.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
        flags += [F.when(F.col(column) == value, 1.0).otherwise(0.0) for value in known]
    table = customers.withColumn("_flags", F.array(*flags).cast("array<double>"))
    exprs = scaled_expressions(fit_scaling(table, [*BASE_MEASURES, "age"], {"_flags": len(flags)}))
    scalars = F.array(*[F.coalesce(exprs[c], F.lit(0.0)) for c in (*BASE_MEASURES, "age")])
    x = F.concat(scalars, exprs["_flags"]) if flags else scalars
    return table.select(*customers.columns, x.alias(FEATURES))


def segment_with_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three segments by spending and cart measures, age, region and channel."""
    base = Stages(spark, data_dir, "segment_with_demographics").base()
    customers = with_demographics(base, tables.read_table(spark, data_dir, "customer_profiles"))
    points = km.spread(demographic_features(customers), CUSTOMER_ID)
    result = km.kmeans(points, FEATURES, CUSTOMER_ID, k=K, seed=SEED)
    return write_stage(spark, km.assign(points, FEATURES, result).drop(FEATURES), "segment_with_demographics", "segments")
