"""Connected components of a graph given as links between integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger, or only the smaller ones) to its smallest neighbour.

    The smallest neighbour comes from an aggregate that combines on the map
    side, so a node with very many neighbours doesn't meet them in one task.
    """
    if larger:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    least = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = near.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of ``links(a, b)``; ``root`` is the smallest node it reaches.

    Alternates between linking larger and smaller neighbours to each node's
    smallest one, until every node hangs on its root.  Each round is stored, so
    a lost executor costs one round.  Links of a node to itself are ignored.
    """
    size = F.struct(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")), F.sum(F.col("b").cast("decimal(38,0)")))
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    before, now = None, links.agg(size).first()
    while now != before:
        links = stored(_stars(stored(_stars(links, larger=True)), larger=False))
        before, now = now, links.agg(size).first()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
