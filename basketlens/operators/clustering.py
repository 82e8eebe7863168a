"""Euclidean k-means over a feature array, run as DataFrame jobs.

Starts come from one of two seedings:

* ``k-means++`` (Arthur and Vassilvitskii, 2007), reproducible whatever the
  partitioning: each row gets a uniform draw ``u`` from an MD5 hash of the
  seed, the round and its key.  The first centre is the row with the least
  ``u``; each later centre is the row with the least ``-ln(u) / D^2`` among
  rows at positive distance ``D`` from the chosen centres, which samples rows
  with probability proportional to ``D^2``.  One pass per centre: each task
  returns its best candidate (ties by the least key) and the least of those
  is taken, so at most one row per task reaches the driver.
* ``k-means||`` (Bahmani et al., 2012), Spark ML's scalable parallel start.

Lloyd iterations then alternate assignment and per-cluster means.  Each
iteration is one pass: centroids travel in the task closure, each task finds
every row's nearest centroid under the current and the previous centroids
and emits per-cluster sums, sizes and how many rows changed cluster.  These
are added up by cluster, so only ``k x d`` numbers reach the driver.  The loop stops when no row changes
cluster, so the result is a converged partition: every centroid is the mean
of its members and every row sits in the cluster of its nearest centroid
(exact ties go to the lower number).  Clusters are finally numbered
``0 .. k-1`` by their smallest key.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import RDD, StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FEATURES = "_x"


@dataclass
class KMeansResult:
    """Centroids (numbered by smallest key), iterations run and convergence."""

    centroids: list[list[float]]
    iterations: int
    converged: bool


def check_no_nulls(features: DataFrame, column: str = _FEATURES) -> None:
    """Raise when any row has a null feature; k-means cannot place it."""
    bad = features.filter(F.col(column).isNull() | F.exists(F.col(column), lambda v: v.isNull()))
    if not bad.isEmpty():
        raise ValueError("k-means input has null features; fill or drop them first")


def _uniform(seed: int, round_no: int, key: str) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(str(round_no)), F.col(key).cast("string")))
    bits = F.conv(F.substring(h, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 52))


def _best_candidate(centres: list[list[float]], key: str, d: int):
    """Per task, the row with the least k-means++ score, ties by the least key.

    With no centres yet the score is the draw ``u`` itself; otherwise it is
    ``-ln(u) / D^2`` over the rows at positive distance ``D`` from the centres.
    """
    c = np.asarray(centres, dtype="float64") if centres else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for b in batches:
            x = _matrix(b, d)
            if len(x) == 0:
                continue
            u = b.column("_u").to_numpy(zero_copy_only=False)
            if c is None:
                score, keep = u, np.ones(len(x), bool)
            else:
                d2 = squared_distances(x, c).min(axis=1)
                keep = d2 > 0
                score = np.full(len(x), np.inf)
                score[keep] = -np.log(u[keep]) / d2[keep]
            if not keep.any():
                continue
            low = score[keep].min()
            tied = np.flatnonzero(keep & (score == low))
            keys = b.column(key).to_pylist()
            i = min(tied, key=lambda j: keys[j])
            cand = (float(low), keys[i], x[i].tolist())
            if best is None or (cand[0], cand[1]) < (best[0], best[1]):
                best = cand
        if best is not None:
            yield pa.RecordBatch.from_pylist([{"s": best[0], "k": best[1], "x": best[2]}])
    return run


def kmeans_pp_starts(points: DataFrame, k: int, seed: int, key: str,
                     chosen: list[list[float]] | None = None) -> list[list[float]]:
    """Seeded k-means++ starts, after those already ``chosen``; one pass per centre, one candidate per task."""
    d = int(points.select(F.size(_FEATURES)).first()[0])
    key_type = points.schema[key].dataType.simpleString()
    schema = f"s DOUBLE, k {key_type}, x ARRAY<DOUBLE>"
    centres = list(chosen or [])
    for r in range(len(centres), k):
        src = points.select(key, _FEATURES, _uniform(seed, r, key).alias("_u"))
        rows = src.mapInArrow(_best_candidate(centres, key, d), schema).collect()
        if not rows:  # fewer distinct points than k
            break
        centres.append(list(min(rows, key=lambda row: (row["s"], row["k"]))["x"]))
    return centres


def kmeans_parallel_starts(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Starts from Spark ML's k-means|| initialization.

    With ``maxIter=0`` the ML fit runs only the initialization, so its
    centres are the k-means|| starts; the Lloyd iterations are run here.
    """
    vec = points.select(array_to_vector(F.col(_FEATURES)).alias("_v"))
    model = KMeans(k=k, seed=seed, initMode="k-means||", maxIter=0, tol=0.0,
                   featuresCol="_v").fit(vec)
    return [list(map(float, c)) for c in model.clusterCenters()]


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each centre."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)


def nearest_np(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of the nearest centre for each row of ``x``; ties to the lower index.

    Multiplying out the squares makes this one matrix product.  Rows for which its
    rounding could decide are compared again by :func:`squared_distances`.
    """
    lengths = (centres ** 2).sum(axis=1)
    score = lengths - 2 * (x @ centres.T)
    rounding = 8 * np.finfo(float).eps * x.shape[1] * (np.einsum("ij,ij->i", x, x) + lengths.max())
    nearest = score.argmin(axis=1)
    unclear = (score > (score.min(axis=1) + rounding)[:, None]).sum(axis=1) < len(centres) - 1
    if unclear.any():
        nearest[unclear] = squared_distances(x[unclear], centres).argmin(axis=1)
    return nearest


def _matrix(batch: pa.RecordBatch, d: int) -> np.ndarray:
    """The feature arrays of an Arrow batch as an ``n x d`` matrix, without a row loop."""
    col = batch.column(_FEATURES)
    if len(col) == 0:
        return np.zeros((0, d))
    lengths = pc.list_value_length(col)
    if pc.min(lengths).as_py() != d or pc.max(lengths).as_py() != d:
        raise ValueError(f"every feature array must have {d} values")
    return col.flatten().to_numpy(zero_copy_only=False).astype("float64", copy=False).reshape(len(col), d)


def _pack(key: str, d: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                keys = pa.RecordBatch.from_arrays([b.column(key)], names=["key"])
                stream = pa.BufferOutputStream()
                with pa.ipc.new_stream(stream, keys.schema) as writer:
                    writer.write_batch(keys)
                yield pa.RecordBatch.from_pydict({"keys": [stream.getvalue().to_pybytes()], "x": [_matrix(b, d).tobytes()]})
    return run


def blocks(points: DataFrame, key: str) -> RDD:
    """``points`` as blocks ``(keys, matrix)`` of many rows, kept by the executors for many passes.

    A pass over blocks costs little more than its arithmetic.  The caller unpersists them.
    """
    first = points.select(F.size(_FEATURES)).first()
    d = int(first[0]) if first else 0

    def unpack(row) -> tuple[pa.Array, np.ndarray]:
        keys = pa.ipc.open_stream(row["keys"]).read_all().column(0).combine_chunks()
        return keys, np.frombuffer(row["x"]).reshape(len(keys), d)

    packed = points.select(key, _FEATURES).mapInArrow(_pack(key, d), "keys BINARY, x BINARY")
    return packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def _sums(steps: dict[int, tuple[np.ndarray, np.ndarray | None]]):
    """Per task, sums, sizes and moved rows of each cluster, for each of several sets of centres."""
    def run(task: int, rows: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[tuple]:
        found: dict[tuple[int, int], list] = {}
        for _, x in rows:
            for s, (centres, prev) in steps.items():
                lab = nearest_np(x, centres)
                moved = lab != nearest_np(x, prev) if prev is not None else np.ones(len(x), bool)
                order = np.argsort(lab, kind="stable")
                clusters, starts, sizes = np.unique(lab[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(x[order], starts)
                changed = np.bincount(lab[moved], minlength=len(centres))
                for c, total, n in zip(clusters.tolist(), sums, sizes.tolist()):
                    own = found.setdefault((s, c), [0.0, 0, 0])
                    own[0], own[1], own[2] = own[0] + total, own[1] + n, own[2] + int(changed[c])
        for at, own in found.items():
            yield at, (task, *own)
    return run


def _total(parts: Iterable[tuple]) -> tuple[np.ndarray, int, int]:
    """The sum over tasks, in their order, so that reruns agree to the last digit."""
    ordered = sorted(parts, key=lambda part: part[0])
    return sum(p[1] for p in ordered), sum(p[2] for p in ordered), sum(p[3] for p in ordered)


def lloyd(rows: RDD, starts: Sequence[list[list[float]]], max_iter: int = 300
          ) -> list[tuple[list[list[float]], int, bool]]:
    """Lloyd iterations over :func:`blocks` until no row changes cluster (or ``max_iter``), for each set of ``starts``.

    Each iteration is one pass for all sets that have not converged yet: every task
    assigns its rows to the nearest current centroids and adds them up, and the sums
    of each cluster are added up over the tasks before they reach the driver.  So it
    gets one row for each cluster, however many tasks there are.  An empty cluster
    keeps its centre.
    """
    found: dict[int, tuple[list[list[float]], int, bool]] = {}
    steps = {s: (np.asarray(c, dtype="float64"), None) for s, c in enumerate(starts)}
    for it in range(1, max_iter + 1):
        clusters = sum(len(c) for c, _ in steps.values())
        tasks = min(clusters, rows.context.defaultParallelism)
        totals = dict(rows.mapPartitionsWithIndex(_sums(steps)).groupByKey(tasks).mapValues(_total).collect())
        for s, (centres, prev) in list(steps.items()):
            own = {c: totals[s, c] for c in range(len(centres)) if (s, c) in totals}
            if prev is not None and not any(changed for _, _, changed in own.values()):
                found[s] = centres.tolist(), it, True
                del steps[s]
            else:
                steps[s] = np.array([own[c][0] / own[c][1] if c in own else centres[c] for c in range(len(centres))]), centres
        if not steps:
            break
    found |= {s: (centres.tolist(), max_iter, False) for s, (centres, _) in steps.items()}
    return [found[s] for s in range(len(starts))]


def _first_keys(rows: RDD, sets: Sequence[list[list[float]]]) -> list[dict[int, object]]:
    """The smallest key of each cluster that has rows, for each set of centres."""
    centres = [np.asarray(c, dtype="float64") for c in sets]

    def run(part: Iterator[tuple[pa.Array, np.ndarray]]) -> Iterator[tuple]:
        least: dict[tuple[int, int], object] = {}
        for keys, x in part:
            for s, c in enumerate(centres):
                found = pa.table({"c": nearest_np(x, c), "key": keys}).group_by("c").aggregate([("key", "min")])
                for cluster, key in zip(found["c"].to_pylist(), found["key_min"].to_pylist()):
                    least[s, cluster] = min(key, least.get((s, cluster), key))
        yield from least.items()

    found = rows.mapPartitions(run).reduceByKey(min, min(sum(map(len, sets)), rows.context.defaultParallelism)).collect()
    return [{c: key for (at, c), key in found if at == s} for s in range(len(sets))]


def _labels(centres: list[list[float]], key: str, out: str):
    c = np.asarray(centres, dtype="float64")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b, c.shape[1])
            lab = nearest_np(x, c) if len(x) else np.zeros(0, dtype="int64")
            yield pa.RecordBatch.from_arrays([b.column(key), pa.array(lab.astype("int32"))],
                                             names=[key, out])
    return run


def nearest_labels(points: DataFrame, centres: list[list[float]], key: str,
                   column: str = _FEATURES, out: str = "cluster") -> DataFrame:
    """``(key, out)``: each row's nearest centre, computed as in the iterations."""
    key_type = points.schema[key].dataType.simpleString()
    src = points.select(key, F.col(column).cast("array<double>").alias(_FEATURES))
    return src.mapInArrow(_labels(centres, key, out), f"{key} {key_type}, {out} INT")


def spread(points: DataFrame, key: str) -> DataFrame:
    """``points`` dealt out by ``key`` and checkpointed, for many passes over the same rows.

    Spark joins small partitions, since a task for a few thousand rows costs more than its
    arithmetic and every pass pays for it again.  Large tables keep a task for each core or more.
    """
    spark = points.sparkSession
    cores = spark.sparkContext.defaultParallelism
    few = int(spark.conf.get("spark.sql.shuffle.partitions")) < cores
    return (points.repartition(cores, key) if few else points.repartition(key)).checkpoint(eager=True)


def kmeans(features: DataFrame, column: str, key: str, k: int = 3, seed: int = 123,
           init: str = "k-means++", max_iter: int = 300,
           starts: list[list[float]] | None = None) -> KMeansResult:
    """Fit k-means on ``features[column]`` (ARRAY<DOUBLE>) keyed by ``key``.

    ``features`` should be persisted or checkpointed by the caller: every
    iteration reads it once.  ``starts`` are used instead of seeding, if given.
    No cluster of the result is empty; there are fewer than ``k`` only if there
    are fewer distinct rows.
    """
    points = features.select(key, F.col(column).cast("array<double>").alias(_FEATURES))
    check_no_nulls(points)
    if starts:
        pass
    elif init == "k-means++":
        starts = kmeans_pp_starts(points, k, seed, key)
    elif init == "k-means||":
        distinct = dict.fromkeys(map(tuple, kmeans_parallel_starts(points, k, seed)))
        starts = kmeans_pp_starts(points, k, seed, key, [list(c) for c in distinct])
    else:
        raise ValueError("init must be 'k-means++' or 'k-means||'")
    return kmeans_sets(points, key, [starts], seed, max_iter)[0]


def kmeans_sets(points: DataFrame, key: str, starts: Sequence[list[list[float]]], seed: int = 123,
                max_iter: int = 300) -> list[KMeansResult]:
    """One converged k-means for each set of ``starts``, all fitted in the same passes over ``points(key, _x)``."""
    rows = blocks(points, key)
    try:
        results: list[KMeansResult | None] = [None] * len(starts)
        iterations, waiting = [0] * len(starts), dict(enumerate(starts))
        while waiting:
            fits = lloyd(rows, list(waiting.values()), max_iter)
            if not all(converged for _, _, converged in fits):
                raise RuntimeError(f"k-means did not converge within {max_iter} passes")
            # Number clusters by their smallest key.
            firsts = _first_keys(rows, [centres for centres, _, _ in fits])
            for s, (centres, passes, converged), first in zip(list(waiting), fits, firsts):
                iterations[s] += passes
                order = sorted(first, key=first.get)
                if len(order) == len(centres):
                    results[s] = KMeansResult([centres[c] for c in order], iterations[s], converged)
                    del waiting[s]
                else:
                    # A cluster that lost all rows starts again from a row away from the other centres,
                    # which always brings rows closer to their centres, so this ends.
                    waiting[s] = kmeans_pp_starts(points, len(centres), seed, key, [centres[c] for c in order])
        return results
    finally:
        rows.unpersist()


def assign(features: DataFrame, column: str, result: KMeansResult, out: str = "cluster") -> DataFrame:
    """Add the nearest-centroid label as ``out`` (INT) to the rows as they pass, without a join."""
    centres = np.asarray(result.centroids, dtype="float64")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(b), -1)
            lab = nearest_np(x, centres) if len(x) else np.zeros(0, dtype="int64")
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(lab.astype("int32"))], names=[*b.schema.names, out])

    return features.mapInArrow(run, T.StructType([*features.schema.fields, T.StructField(out, T.IntegerType())]))


def centroid_table(spark, result: KMeansResult, feature_names: list[str]) -> DataFrame:
    """``(cluster, feature, centre)`` for every cluster and feature."""
    rows = [(c, feature_names[i], float(v)) for c, centre in enumerate(result.centroids)
            for i, v in enumerate(centre)]
    return spark.createDataFrame(rows, "cluster INT, feature STRING, centre DOUBLE")


def features_array(df: DataFrame, scalar_columns: list[str], array_column: str | None,
                   out: str = _FEATURES) -> Column:
    """Concatenate scalar columns and an array column into one feature array."""
    parts = [F.array(*[F.col(c).cast("double") for c in scalar_columns])] if scalar_columns else []
    if array_column:
        parts.append(F.col(array_column).cast("array<double>"))
    if len(parts) == 1:
        return parts[0].alias(out)
    return F.concat(*parts).alias(out)
