"""Removing lines that many sites share: menus, notices, slogans.

How far a line spreads is the number of distinct sites that have it.  A small
HyperLogLog sketch for each line estimates that; sketches merge on the map side,
so a line on every page costs one sketch per task.  Lines whose estimate is
clear are decided at once; those near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.texts import stored, text_of

MOST_SITES = 5
_LOG_SLOTS = 10
#: Three standard errors of an estimate from 2^10 slots.
_ERROR = 3 * 1.04 / 2 ** (_LOG_SLOTS / 2)


def _line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; null for blank lines."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def shared_lines(docs: DataFrame, most_sites: int = MOST_SITES, text_col: str = "text",
                 site_col: str = "source") -> DataFrame:
    """``(line)`` hashes of the lines that stand on more than ``most_sites`` distinct sites; null is no site."""
    lines = (docs.select(docs[site_col].cast("string").alias("site"), F.explode(F.split(text_of(docs[text_col]), "\n")).alias("text"))
             .select("site", _line_hash(F.col("text")).alias("line")).where("site IS NOT NULL AND line IS NOT NULL"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(_LOG_SLOTS)))
    limit = most_sites + 1
    spread = stored(lines.groupBy("line").agg(estimate.alias("sites")).where(F.col("sites") >= limit * (1 - _ERROR) - 1))
    near = F.col("sites") <= limit * (1 + _ERROR) + 1
    # Distinct pairs first, so that a frequent line isn't counted in one task.
    exact = (lines.join(spread.where(near).select("line"), "line", "left_semi").distinct()
             .groupBy("line").count().where(F.col("count") >= limit))
    return stored(spread.where(~near).select("line").union(exact.select("line")))


def drop_shared_lines(docs: DataFrame, most_sites: int = MOST_SITES, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source") -> DataFrame:
    """Each document without the lines that more than ``most_sites`` sites share.

    Returns ``(id, text, n_lines, n_removed)``, one row for each row of ``docs``.
    Lines are compared without the white space around them; blank lines stay.
    Null texts count as empty; repeated rows stay; an empty table gives an empty
    result.
    """
    rows = docs.select(docs[id_col].alias("id"), text_of(docs[text_col]).alias("text"))
    digest = F.xxhash64("text")
    found = (rows.select("id", digest.alias("digest"), F.explode(F.split("text", "\n")).alias("part"))
             .select("id", "digest", _line_hash(F.col("part")).alias("line"))
             .join(shared_lines(docs, most_sites, text_col, site_col), "line")
             .groupBy("id", "digest").agg(F.collect_set("line").alias("shared"))
             .select(F.col("id").alias("of"), F.col("digest").alias("hash"), "shared"))
    lines = F.split("text", "\n")
    kept = F.when(F.col("shared").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(F.array_contains("shared", _line_hash(x)), F.lit(False))))
    return (rows.withColumn("digest", digest)
            .join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("hash")), "left")
            .select("id", kept.alias("kept"), F.size(lines).alias("n_lines"))
            .select("id", F.array_join("kept", "\n").alias("text"), "n_lines",
                    (F.col("n_lines") - F.size("kept")).alias("n_removed")))
