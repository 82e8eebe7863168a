"""Exact search for the vectors with the largest inner products, by Fagin's threshold algorithm.

For each dimension, the vectors are listed by their component.  A query reads
all lists from the end that suits its sign, a few entries further each time,
and scores every vector it meets for the first time.  No vector that it hasn't
met can score more than the sum of the products at the places reached.  Once
that bound is below the k-th best score, the search has its exact answer.

Vectors and queries are dealt into blocks of bounded size, and each block of
queries searches each block of vectors in a task of its own.  Every query searches one
block first.  Its k-th best score there is a bound that lets it stop earlier in all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.texts import stored

#: Large blocks, since each vector is sent to every block of queries: 131,072 vectors of 64 numbers take 64 MB.
BLOCK_VECTORS = 131_072
BLOCK_QUERIES = 65_536
#: A smaller block isn't made smaller to give every core one.
LEAST_VECTORS = 4096
LOWEST = np.iinfo(np.int64).min
SCALE = 256


class SortedLists:
    """Vectors with, for each dimension, their order by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # the first of equal scores is then the smallest id
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.empty(vectors.shape, np.int32)
        for axis in range(vectors.shape[1]):
            self.rising[:, axis] = np.argsort(self.vectors[:, axis], kind="stable")

    def top(self, query: np.ndarray, k: int, own_id: int, floor: int = LOWEST) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that score ``floor`` or more, without those with ``own_id``.

        Ties go to smaller ids.
        """
        count, dims = self.vectors.shape
        scores = np.full(count, LOWEST)
        met = self.ids == own_id
        up, down, axes = query < 0, query > 0, np.arange(dims)
        depth, step = 0, 8
        while depth < count:
            end = min(count, depth + step)
            near = np.zeros(count, bool)
            near[self.rising[depth:end, up]] = True
            near[self.rising[count - end:count - depth, down]] = True
            if not (up | down).any():  # a query of zeros scores zero everywhere
                near[:] = True
            new = np.flatnonzero(near & ~met)
            scores[new], met[new] = self.vectors[new] @ query, True
            depth, step = end, step * 2
            place = np.where(up, self.rising[end - 1], self.rising[count - end])
            bound = int((self.vectors[place, axes] * query).sum())
            if met.all() or bound < floor or met.sum() > k and bound < np.partition(scores, -k)[-k]:
                break
        scored = np.flatnonzero(met & (self.ids != own_id) & (scores >= floor))
        best = scored[np.lexsort((scored, -scores[scored]))[:k]]
        return self.ids[best], scores[best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", block_vectors: int = BLOCK_VECTORS,
            block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query: ``(query_id, rank, id, score)``.

    Components ``x`` count as ``floor(256 * x)``, so scores are exact integers.
    A query never finds rows with its own id; ties go to the smaller id; fewer
    than ``k`` candidates are all returned.  Rows without an id or vector, or with
    null or non-finite components, take no part.  Vectors of different lengths
    don't meet.  Repeated rows count once.  An empty table gives an empty result.
    """
    def whole(df: DataFrame) -> DataFrame:
        x = df[vector_col].cast("array<double>")
        sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        return (df.where(df[id_col].isNotNull() & x.isNotNull() & sound & (F.size(x) > 0))
                .select(df[id_col].cast("long").alias("id"),
                        F.transform(x, lambda c: F.floor(c * SCALE)).alias("vector"), F.size(x).alias("dims"))
                .dropDuplicates(["id", "vector"]))

    vectors, queries = whole(vectors), whole(queries)
    rows, asked = vectors.count(), queries.count()
    query_blocks = -(-asked // block_queries) or 1
    for_cores = min(-(-vectors.sparkSession.sparkContext.defaultParallelism // query_blocks), -(-rows // LEAST_VECTORS))
    blocks = max(-(-rows // block_vectors), for_cores, 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    keys = ["dims", "block", "query_block"]

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            lists = SortedLists(vectors["id"].to_numpy(), _matrix(vectors["vector"]))
            asked = zip(queries["id"].to_pylist(), _matrix(queries["vector"]), queries["floor"].to_pylist())
            for query_id, query, floor in asked:
                ids, scores = lists.top(query, k, query_id, floor)
                found += zip([query_id] * len(ids), ids.tolist(), scores.tolist())
        columns = zip(*found) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns)})

    def matches(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    dealt, first_block = vectors.withColumn("block", own(blocks)), own(blocks)
    first = stored(matches(dealt.withColumn("query_block", F.lit(0)), queries.select(
        "*", F.lit(LOWEST).alias("floor"), first_block.alias("block"), F.lit(0).alias("query_block"))))
    found = first
    if blocks > 1:
        floors = ranked(first).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
        others = F.array_remove(F.sequence(F.lit(0), F.lit(blocks - 1)), first_block)
        found = first.union(matches(
            dealt.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))),
            queries.join(floors, "id", "left").select("id", "vector", "dims", F.coalesce("floor", F.lit(LOWEST)).alias("floor"),
                                                      F.explode(others).alias("block"), own(query_blocks).alias("query_block"))))
    return ranked(found).select("query_id", "rank", "id", "score")
