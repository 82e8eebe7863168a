"""Principal components of customers' counts of every item in the catalogue.

The items x items covariance of a large catalogue is never built.  A random set of
directions, a few more than wanted, is multiplied by it again and again, which turns
them towards the strongest components (randomised subspace iteration).  One product needs
one pass over the sparse counts: each task adds up its customers' share.  Directions go to
the tasks a few columns at a time, so their size is bounded whatever the catalogue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID, STOCK_CODE

COMPONENTS = 300
_EXTRA = 100
#: Multiplying stops once no sum of leading variances rises by more than this share.
_SETTLED = 1e-3
_MOST_PASSES = 40
_TASK_BYTES = 64_000_000


@dataclass(frozen=True)
class Catalogue:
    """Sparse rows ``(customer_id, items, counts)`` and the mean and deviation of each item's counts."""

    rows: DataFrame
    customers: int
    means: np.ndarray
    deviations: np.ndarray  # 0 for an item that all customers have equally often


def sparse_counts(counts: DataFrame, vocabulary: DataFrame) -> Catalogue:
    """One row a customer, from ``(customer, code, n_lines)`` with null codes kept and the numbered codes."""
    item = F.when(F.col("item_index").isNotNull(), F.struct((F.col("item_index") - 1).alias("item"), F.col("n_lines").alias("n")))
    rows = (counts.join(vocabulary, STOCK_CODE, "left").groupBy(CUSTOMER_ID).agg(F.collect_list(item).alias("found"))
            .select(CUSTOMER_ID, F.col("found.item").cast("array<long>").alias("items"), F.col("found.n").cast("array<double>").alias("counts"))
            .checkpoint())
    customers, size = rows.count(), vocabulary.count()
    sums, squares = np.zeros(size), np.zeros(size)
    pairs = rows.select(F.explode(F.arrays_zip("items", "counts")).alias("p"))
    for item_, total, square in pairs.groupBy("p.items").agg(F.sum("p.counts"), F.sum(F.col("p.counts") * F.col("p.counts"))).collect():
        sums[item_], squares[item_] = total, square
    means = sums / max(customers, 1)
    spread = squares / max(customers, 1) - means ** 2
    return Catalogue(rows, customers, means, np.sqrt(np.where(spread > 1e-12 * (means ** 2 + 1), spread, 0)))


def _dense(batch: pa.RecordBatch, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The counts of the batch's customers, some rows at a time."""
    step = max(1, _TASK_BYTES // 8 // max(size, 1))
    for start in range(0, len(batch), step):
        part = batch.slice(start, step)
        items, counts = part.column("items"), part.column("counts")
        found = np.zeros((len(part), size))
        row = np.repeat(np.arange(len(part)), items.value_lengths().to_numpy(zero_copy_only=False))
        found[row, items.flatten().to_numpy()] = counts.flatten().to_numpy()
        yield slice(start, start + len(part)), found


def _scaled(catalogue: Catalogue, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and offsets with which plain counts give the products of standardized counts and ``directions``."""
    d = catalogue.deviations[:, None]
    weights = np.divide(directions, d, out=np.zeros_like(directions), where=d > 0)
    return weights, catalogue.means @ weights


def covariance_times(catalogue: Catalogue, directions: np.ndarray) -> np.ndarray:
    """The covariance of the standardized counts times ``directions``, in one pass for each slice of columns."""
    size, columns = len(directions), max(1, _TASK_BYTES // 8 // max(len(directions), 1))
    parts = []
    for at in range(0, directions.shape[1], columns):
        weights, offsets = _scaled(catalogue, directions[:, at:at + columns])

        def share(batches: Iterator[pa.RecordBatch], weights=weights, offsets=offsets) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(weights)
            for batch in batches:
                for _, counts in _dense(batch, size):
                    total += counts.T @ (counts @ weights - offsets)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["share"])

        sums = catalogue.rows.select("items", "counts").mapInArrow(share, "share binary").rdd.map(
            lambda r: np.frombuffer(r["share"])).treeReduce(np.add)
        parts.append(_scaled(catalogue, sums.reshape(weights.shape))[0])
    return np.hstack(parts) / (catalogue.customers - 1)


def leading_directions(catalogue: Catalogue, components: int = COMPONENTS, seed: int = 123) -> tuple[np.ndarray, np.ndarray]:
    """Directions of unit length at right angles, as columns, and the variance along each, greatest first."""
    size = len(catalogue.means)
    wanted = min(components, catalogue.customers, size)
    width = min(size, wanted + _EXTRA)
    basis, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))
    before = np.zeros(wanted)
    for _ in range(_MOST_PASSES):
        product = covariance_times(catalogue, basis)
        small = basis.T @ product
        variances, axes = np.linalg.eigh((small + small.T) / 2)
        order = np.argsort(-variances)[:wanted]
        sums = np.maximum(variances[order], 0).cumsum()
        found = basis @ axes[:, order], np.maximum(variances[order], 0)
        if width == size or (sums <= before * (1 + _SETTLED)).all():
            break
        before, (basis, _) = sums, np.linalg.qr(product)
    return found


def component_scores(catalogue: Catalogue, directions: np.ndarray) -> DataFrame:
    """``(customer_id, scores)``: each customer's standardized counts along each direction."""
    weights, offsets = _scaled(catalogue, directions)
    size = len(weights)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, counts in _dense(batch, size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(CUSTOMER_ID)[rows], pa.array(list(counts @ weights - offsets), pa.list_(pa.float64()))], [CUSTOMER_ID, "scores"])

    return catalogue.rows.mapInArrow(project, f"{CUSTOMER_ID} long, scores array<double>")
