"""How compact and how well separated the clusters of a labelling are.

The mean squared distance from a row to the members of a cluster equals its
squared distance to the cluster's mean plus the members' own mean squared
distance to that mean.  So two passes over the rows give every row's silhouette
in squared distances, without comparing rows with each other: one aggregate for
the means, and one pass that adds up the silhouettes in each task.  Only a mean
for each cluster reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.clustering import squared_distances


@dataclass
class LabellingQuality:
    """Clusters in ascending order with their sizes and means, and the measures of the whole labelling."""

    clusters: list[int]
    sizes: list[int]
    centres: list[list[float]]
    inertia: float
    separation: float | None


def silhouettes(x: np.ndarray, own: np.ndarray, centres: np.ndarray, spreads: np.ndarray,
                sizes: np.ndarray) -> np.ndarray:
    """``(b - a) / max(a, b)`` for each row of ``x``, whose cluster is the position ``own`` in the other arrays.

    ``a`` is the mean squared distance to the other members of its cluster and ``b``
    the smallest mean squared distance to another cluster; 0 for a row alone in
    its cluster or where both are 0.
    """
    rows = np.arange(len(x))
    mean = squared_distances(x, centres) + spreads
    others = sizes[own] - 1
    a = mean[rows, own] * sizes[own] / np.maximum(others, 1)
    mean[rows, own] = np.inf
    b = mean.min(axis=1)
    most = np.maximum(a, b)
    return np.where((others > 0) & (most > 0), (b - a) / np.where(most > 0, most, 1), 0.0)


def labelling_quality(members: DataFrame, column: str, cluster: str = "cluster") -> LabellingQuality:
    """Measure the labelling ``cluster`` of rows with the features ``column`` (an array without nulls).

    ``inertia`` is the sum of squared distances to the cluster means; ``separation``
    is the mean silhouette, or None with fewer than two clusters.  Without rows
    inertia is 0.  The rows are read twice.
    """
    summary = Summarizer.metrics("mean", "variance").summary(array_to_vector(F.col(column).cast("array<double>")))
    found = (members.groupBy(cluster).agg(F.count("*").alias("n"), summary.alias("s"))
             .select(cluster, "n", vector_to_array("s.mean").alias("centre"), vector_to_array("s.variance").alias("variance"))
             .orderBy(cluster).collect())
    clusters, sizes = [r[cluster] for r in found], np.array([r["n"] for r in found], np.int64)
    centres = np.array([r["centre"] for r in found])
    spreads = np.array([sum(r["variance"]) * (r["n"] - 1) / r["n"] for r in found])
    separation = None
    if len(found) > 1:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                if len(batch):
                    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                    own = np.searchsorted(clusters, batch.column("cluster").to_numpy())
                    total += float(silhouettes(x, own, centres, spreads, sizes).sum())
            yield pa.RecordBatch.from_pydict({"total": [total]})

        rows = members.select(F.col(column).cast("array<double>").alias("x"), F.col(cluster).alias("cluster"))
        separation = rows.mapInArrow(run, "total double").agg(F.sum("total")).first()[0] / int(sizes.sum())
    return LabellingQuality(clusters, sizes.tolist(), centres.tolist(), float(spreads @ sizes) if found else 0.0, separation)
