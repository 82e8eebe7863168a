"""A segment model that is saved once and places customers of other sources unchanged."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import items as item_ops
from basketlens.operators import labels as lab
from basketlens.operators.clustering import squared_distances
from basketlens.operators.customers import base_table
from basketlens.operators.scaling import ScalingStats, fit_scaling, scaled_expressions
from basketlens.plans.common import write_parquet, write_stage
from basketlens.plans.files import ExportLoad
from basketlens.plans.runs import run_centres
from basketlens.plans.stages import Stages
from basketlens.sources import tables

_MODEL = ("codes array<string>, means array<double>, deviations array<double>, clusters array<int>, "
          "centres array<array<double>>")


def _features(base_with_items: DataFrame, means: list[float | None], deviations: list[float | None]) -> DataFrame:
    """``(customer_id, _x)``: measures and item counts, standardized with the given values."""
    n = len(BASE_MEASURES)
    exprs = scaled_expressions(ScalingStats(
        dict(zip(BASE_MEASURES, means)), dict(zip(BASE_MEASURES, deviations)),
        {"item_counts": means[n:]}, {"item_counts": deviations[n:]}))
    return base_with_items.select(
        CUSTOMER_ID, F.concat(F.array(*[exprs[m] for m in BASE_MEASURES]), exprs["item_counts"]).alias("_x"))


def save_model(stages: Stages, run_labels: DataFrame, path: str) -> None:
    """Write the spending-and-items model to ``path``: items, means, deviations and the centres of a labelled run.

    ``run_labels`` is ``(customer_id, run_label)``.
    """
    table = stages.base_with_items()
    stats = fit_scaling(table, BASE_MEASURES, {"item_counts": len(stages.codes())})
    means = [*(stats.means[m] for m in BASE_MEASURES), *stats.array_means["item_counts"]]
    deviations = [*(stats.stds[m] for m in BASE_MEASURES), *stats.array_stds["item_counts"]]
    complete = _features(table, means, deviations).where(~F.exists("_x", lambda v: v.isNull()))
    clusters, centres = run_centres(complete, run_labels)
    write_parquet(stages.spark.createDataFrame([(stages.codes(), means, deviations, clusters, centres)], _MODEL), path)


def score(lines: DataFrame, path: str) -> DataFrame:
    """``(customer_id, cluster, distance)`` for each customer of cleaned ``lines``, placed by the model at ``path``.

    Only the model's own means and deviations are used, so customers don't
    affect each other.  A customer without all measures gets nulls.
    """
    model = lines.sparkSession.read.parquet(path).first()
    clusters, centres = np.array(model["clusters"], np.int32), np.array(model["centres"], float)
    table = item_ops.base_with_items(base_table(lines), item_ops.item_count_arrays(lines, model["codes"]))
    points = _features(table, model["means"], model["deviations"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(centres):
                continue
            distances = squared_distances(batch.column("_x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1), centres)
            nearest = distances.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(CUSTOMER_ID), pa.array(clusters[nearest]), pa.array(np.sqrt(distances.min(axis=1)))],
                [CUSTOMER_ID, "cluster", "distance"])

    placed = (points.where(~F.exists("_x", lambda v: v.isNull()))
              .mapInArrow(place, f"{CUSTOMER_ID} long, cluster int, distance double"))
    return lines.select(CUSTOMER_ID).distinct().join(placed, CUSTOMER_ID, "left")


def score_export_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the customers of the export files in the segments of the latest spending-and-items run."""
    stages = Stages(spark, data_dir, "score_export_customers")
    run = lab.latest_run(tables.run_catalog(spark, data_dir), "base_items")
    path = stages.path("model")
    save_model(stages, lab.run_labels(tables.segment_runs(spark, data_dir), run, "run_label"), path)
    lines = write_stage(spark, ExportLoad(spark, data_dir, "score_export_customers").cleaned(), "score_export_customers", "lines")
    known = stages.base().select(CUSTOMER_ID, F.lit(False).alias("is_new"))
    return (score(lines, path).join(known, CUSTOMER_ID, "left")
            .select(CUSTOMER_ID, F.coalesce("is_new", F.lit(True)).alias("is_new"), "cluster", "distance"))
