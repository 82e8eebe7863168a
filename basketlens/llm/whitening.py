"""Whitening of embeddings on Spark MLlib's block matrices.

Vectors are rounded to whole numbers, so sums over them are exact.  Each distinct
vector counts once in the statistics.  Its centred entries are packed into blocks
of rows, and the transposed block matrix times itself gives the scatter, which is
as small as the vectors are long.  Its eigenvectors, found on the driver, make the
whitening matrix; blocks of all rows are multiplied by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import stored

COMPONENTS = 16
SCALE, OFFSET = 64, 1_000_000
BLOCK_ROWS = 1024
#: Scaled entries from here on are no longer exact as doubles; their vectors take no part.
_LARGEST = float(2**53 // SCALE)
#: Components with less than this share of the largest variance are rounding noise.
_NOISE = 1e-12
#: Blocks multiplied in one task of the scatter.
_TASK_BLOCKS = 32

_PACKED = "ids array<long>, deviations array<long>, entries binary"


@dataclass(frozen=True)
class Centre:
    """Number of fitted vectors and, for each dimension, the whole part and the remainder of sum / number."""

    count: int
    whole: list[int]
    rest: list[int]

    def offsets(self, x: Column) -> Column:
        """``x`` less the whole part of the mean."""
        return F.zip_with(x, F.lit(self.whole).cast("array<long>"), lambda v, m: v - m)

    def centred(self, x: Column) -> Column:
        rest = F.lit([r / self.count for r in self.rest])
        return F.zip_with(self.offsets(x), rest, lambda v, r: v.cast("double") - r)

    def deviation(self, x: Column) -> Column:
        """The sum of ``(count * x - sum)^2``; null if it is too large for a long."""
        parts = F.zip_with(self.offsets(x), F.lit(self.rest).cast("array<long>"),
                           lambda v, r: F.try_subtract(F.try_multiply(F.lit(self.count).cast("long"), v), r))
        return F.aggregate(parts, F.lit(0).cast("long"), lambda total, v: F.try_add(total, F.try_multiply(v, v)))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in blocks of at most ``BLOCK_ROWS``, one block a row."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            entries = part.column("centred").flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.column("id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([part.column("deviation").to_pylist()], pa.list_(pa.int64())),
                 pa.array([entries.tobytes()], pa.binary())], ["ids", "deviations", "entries"])


def _numbered(rows: DataFrame) -> RDD:
    """``(number, (ids, deviations, entries))`` of the blocks of ``rows(id, deviation, centred)``."""
    blocks = stored(rows.mapInArrow(_pack, _PACKED))
    return blocks.rdd.zipWithIndex().map(lambda b: (b[1], tuple(b[0])))


def _dense(entries: bytes, dims: int) -> DenseMatrix:
    """A block's rows, filled up with rows of zeros, which add nothing to any product."""
    values = np.zeros(BLOCK_ROWS * dims)
    values[:len(entries) // 8] = np.frombuffer(entries)
    return DenseMatrix(BLOCK_ROWS, dims, values, isTransposed=True)


def scatter(blocks: RDD, count: int, dims: int) -> np.ndarray:
    """The sum of the outer products of all rows with themselves."""
    tall = BlockMatrix(blocks.map(lambda b: ((b[0], 0), _dense(b[1][2], dims))), BLOCK_ROWS, dims, count * BLOCK_ROWS, dims)
    # Only the JVM method takes the number of parts into which the sum over the blocks is split.
    product = tall.transpose()._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model,
                                                         -(-count // _TASK_BLOCKS))
    return BlockMatrix(product, dims, dims).toLocalMatrix().toArray()


def project(blocks: RDD, count: int, matrix: np.ndarray) -> RDD:
    """``(number, rows)``: the rows of each block times ``matrix``.

    Products are dealt to tasks by their block row and block column, so the blocks are laid out
    in a square, and ``matrix`` is repeated along the diagonal of the second factor.
    """
    dims, width = matrix.shape
    side = isqrt(max(count - 1, 0)) + 1
    square = BlockMatrix(blocks.map(lambda b: ((b[0] // side, b[0] % side), _dense(b[1][2], dims))),
                         BLOCK_ROWS, dims, side * BLOCK_ROWS, side * dims)
    flat = matrix.ravel(order="F")
    copies = blocks.context.parallelize(range(side)).map(lambda i: ((i, i), DenseMatrix(dims, width, flat)))
    product = square.multiply(BlockMatrix(copies, dims, width, side * dims, side * width))
    return product.blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray())).filter(lambda b: b[0] < count)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector's whitened coordinates on the components of largest variance.

    Returns ``(id, component, n, deviation, whitened, explained, identity_error)``, for
    each row and component.  Vectors that are null, empty or hold null, non-finite or
    over-large entries take no part, nor do those of another length than most (ties: the
    longer).  Repeated rows are returned as often as they occur but fitted once; null ids
    are kept.  Components without variance are left out, so equal vectors alone, or an
    empty table, give an empty result.  ``deviation`` is null where no long can hold it.
    """
    spark = vectors.sparkSession
    entries = vectors[vector_col].cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < _LARGEST)) & (F.size(entries) > 0)
    rows = vectors.where(usable).select(
        vectors[id_col].cast("long").alias("id"), F.transform(entries, lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    schema = ("id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if lengths is None:
        return spark.createDataFrame([], schema)
    dims = lengths["dims"]
    rows = rows.where(F.size("x") == dims)
    fitted = stored(rows.select("x").distinct())
    sums = (fitted.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count("*").alias("n"))
            .orderBy("pos").collect())
    n = sums[0]["n"]
    centre = Centre(n, [s["total"] // n for s in sums], [s["total"] % n for s in sums])

    def blocks(rows: DataFrame, row_id: Column) -> tuple[RDD, int]:
        found = _numbered(rows.select(row_id.alias("id"), centre.deviation(F.col("x")).alias("deviation"),
                                      centre.centred(F.col("x")).alias("centred")))
        return found, found.count()

    fit, fit_count = blocks(fitted, F.lit(None).cast("long"))
    covariance = scatter(fit, fit_count, dims) / n
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > _NOISE * max(variances.max(), 0)]
    if not len(order):
        return spark.createDataFrame([], schema)
    whitening = axes[:, order] / np.sqrt(variances[order])
    explained = (variances[order] / np.trace(covariance)).tolist()
    check = project(fit, fit_count, whitening).map(lambda b: b[1].T @ b[1]).treeReduce(np.add) / n
    error = float(np.abs(check - np.eye(len(order))).max())

    every, count = blocks(rows, F.col("id"))
    places = spark.createDataFrame(every.map(lambda b: (b[0], b[1][0], b[1][1])),
                                   "block long, ids array<long>, deviations array<long>")
    whitened = spark.createDataFrame(project(every, count, whitening).map(lambda b: (b[0], b[1].tobytes())),
                                     "block long, whitened binary")
    width = len(order)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, values in zip(*(batch.column(c) for c in ("ids", "deviations", "whitened"))):
                size = len(ids)
                row = pa.array(np.repeat(np.arange(size), width))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(row), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), size)),
                     deviations.values.take(row), pa.array(np.frombuffer(values.as_py())[:size * width])],
                    ["id", "component", "deviation", "whitened"])

    return (places.join(whitened, "block").select("ids", "deviations", "whitened")
            .mapInArrow(unpack, "id long, component int, deviation long, whitened double")
            .select("id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.element_at(F.lit(explained), F.col("component")).alias("explained"), F.lit(error).alias("identity_error")))
