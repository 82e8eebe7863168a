"""The nearest neighbours of every customer, from random-projection trees and exact distances.

Each tree splits the customers at the median of one random projection after the other,
until its leaves are small.  Customers are compared with all others in their leaf, so close
ones are missed only if every tree parts them.  Equal customers are split at random, so
very many of them make no leaf larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID

NEIGHBOURS = 10
TREES = 16
LEAF = 2000
#: Candidates whose distances are computed without rounding errors of large features.
_CLOSE = 4


def nearest_in(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(customer, neighbour, distance)`` of the ``k`` nearest other rows of each row."""
    wanted = min(len(ids) - 1, k * _CLOSE)
    centred = x - x.mean(axis=0)
    norms = (centred ** 2).sum(axis=1)
    rough = norms[:, None] + norms - 2 * centred @ centred.T
    np.fill_diagonal(rough, np.inf)
    near = np.argpartition(rough, wanted - 1, axis=1)[:, :wanted] if wanted else np.empty((len(ids), 0), int)
    exact = np.stack([np.sqrt(((x[i] - x[n]) ** 2).sum(axis=1)) for i, n in enumerate(near)])
    best = np.take_along_axis(near, order := np.lexsort((ids[near], exact), axis=1)[:, :k], axis=1)
    return np.repeat(ids, best.shape[1]), ids[best].ravel(), np.take_along_axis(exact, order, axis=1).ravel()


def lookalikes(points: DataFrame, column: str, k: int = NEIGHBOURS, trees: int = TREES, leaf: int = LEAF,
               seed: int = 123) -> DataFrame:
    """``(customer_id, rank, neighbour_id, distance)``: the ``k`` customers most like each one.

    ``points`` has one row a customer and should be stored; it is read for each tree level.
    Distances are exact; up to ``leaf`` customers, so are the neighbours.
    """
    count = points.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / leaf))))
    trees = trees if depth else 1

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            axes = np.random.default_rng(seed).normal(size=(x.shape[1], trees * depth))
            heights = (x @ axes).reshape(len(batch) * trees, depth)
            yield pa.RecordBatch.from_arrays(
                [batch.column(CUSTOMER_ID).take(pa.array(np.repeat(np.arange(len(batch)), trees))),
                 pa.array(np.tile(np.arange(trees, dtype=np.int32), len(batch))), pa.array(list(heights), pa.list_(pa.float64()))],
                [CUSTOMER_ID, "tree", "heights"])

    placed = (points.select(CUSTOMER_ID, column).mapInArrow(project, f"{CUSTOMER_ID} long, tree int, heights array<double>")
              .withColumn("bucket", F.lit(0).cast("long")))
    for level in range(depth):
        # Ties at the median fall to either side by a hash.
        side = F.struct(F.col("heights")[level].alias("height"), F.xxhash64(CUSTOMER_ID, "tree", F.lit(level)).alias("draw"))
        placed = placed.withColumn("side", side).checkpoint()
        middle = placed.groupBy("tree", "bucket").agg(F.percentile_approx("side.height", 0.5, 1000).alias("middle"))
        above = F.when(F.col("side.height") == F.col("middle"), F.col("side.draw") > 0).otherwise(F.col("side.height") > F.col("middle"))
        placed = placed.join(middle, ["tree", "bucket"]).withColumn("bucket", F.col("bucket") * 2 + above.cast("int")).drop("middle", "side")

    def compare(table: pa.Table) -> pa.Table:
        x = table.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
        columns = nearest_in(table.column(CUSTOMER_ID).to_numpy(), x, k)
        return pa.table(dict(zip((CUSTOMER_ID, "neighbour_id", "distance"), columns)))

    found = (placed.drop("heights").join(points.select(CUSTOMER_ID, F.col(column).alias("x")), CUSTOMER_ID).groupBy("tree", "bucket")
             .applyInArrow(compare, f"{CUSTOMER_ID} long, neighbour_id long, distance double").groupBy(CUSTOMER_ID, "neighbour_id")
             .agg(F.min("distance").alias("distance")))
    rank = F.row_number().over(Window.partitionBy(CUSTOMER_ID).orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(CUSTOMER_ID, "rank", "neighbour_id", "distance")
