"""Mixing the sources of a corpus to target weights along a training run.

Each source has a weight schedule over training time from 0 to 1.  The
integral of the schedule is the share of the source's words needed up to each
moment.  A document's place in its source (words before it, in an order given
by a hash) is turned into the moment at which those words are due, by
inverting that integral.  Sorting all documents by that moment gives the order
of training, in which every source follows its schedule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.texts import WORD, stored, text_of

WEIGHTS = (5.0, 2.0, 1.0)
#: For each weight, how much its share rises (or falls) from the middle of training to the end.
SLOPES = (0.5, 0.0, -0.5)
SHARE = 1.5
MOST_REPEATS = 2.0
_SLICES = 4096


def word_count(column: str | Column) -> Column:
    """Number of words; 0 for null."""
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """Number the sources by code point, null last, from 0, without bringing them into one task."""
    ordered = stored(sources.orderBy(F.col("source").asc_nulls_last())
                     .select("*", F.monotonically_increasing_id().alias("place")))
    # The upper bits of a place are its partition: one row each.
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).count().orderBy("part").collect()
    before, offsets = 0, []
    for row in sizes:
        offsets.append((row["part"], before - (row["part"] << 33)))
        before += row["count"]
    offset = F.element_at(F.create_map(*[F.lit(x) for o in offsets for x in o]), part) if offsets else F.lit(0)
    return ordered.select("source", "source_size", (F.col("place") + offset).alias("rank"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, rank, target)``: the words to take from each source.

    The weights go to the sources in turn.  Targets add up to ``share`` of all
    words and follow the weights, but none exceeds ``most_repeats`` times its
    source's size: what is over goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    sources = stored(_ranked(totals).withColumns({"weight": turn, "most": most_repeats * F.col("source_size")}))
    unit, before = 0.0, -1.0  # words for each unit of weight
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while unit > before:  # each pass finds sources that are over their limit, until there are no more
        full = F.col("most") <= unit * F.col("weight")
        used, open_weight = sources.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)),
                                        F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, unit = unit, max(unit, (budget - used) / open_weight) if open_weight else unit
    return sources.select("source", "source_size", "rank", F.least("most", unit * F.col("weight")).alias("target"))


def _moment(share: Column, slope: Column) -> Column:
    """When a source has given ``share`` of its words, if its weight runs from ``1 - slope`` to ``1 + slope``.

    Up to time t it gives (1 - slope) t + slope t^2.
    """
    start = 1 - slope
    return 2 * share / (start + F.sqrt(start * start + 4 * slope * share))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES, share: float = SHARE,
        most_repeats: float = MOST_REPEATS) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns ``(id, digest, size, source_size, target, taken, passes)``, one row
    for each row of ``docs``.  A source is read in a fixed order, over again if
    its target is larger than its size, and stops at its target; the document
    at that point is cut.  ``passes`` lists each reading of the document as
    ``(position, words)``, positions running from 0 to 1 over the training run.
    Documents without words take no part; an empty table gives an empty result.
    """
    if not len(weights) == len(slopes) or max(map(abs, slopes)) >= 1:
        raise ValueError("each weight needs a slope between -1 and 1")
    digest = F.xxhash64(text_of(docs[text_col]))
    rows = stored(docs.select(docs[id_col].alias("id"), docs[source_col].alias("source"),
                              word_count(docs[text_col]).alias("size"), digest.alias("digest"))
                  .withColumn("key", F.xxhash64("id", "digest")))
    targets = source_targets(rows, weights, share, most_repeats)
    # A source's order is cut into slices, so that no task needs a whole source to know the words before a document.
    rows = rows.withColumn("slice", F.shiftright("key", 64 - _SLICES.bit_length() + 1))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("of"), F.col("slice").alias("at"),
                           F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("base"))
    inside = (Window.partitionBy("source", "slice").orderBy("key", "id", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
              .join(slices, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("at")))
              .withColumn("first", F.col("base") + F.col("inside")).drop("of", "at"))
    ends = targets.select(F.col("source").alias("of"), "source_size", "rank", "target")
    slope = F.element_at(F.array(*[F.lit(float(s)) for s in slopes]), (F.col("rank") % len(slopes) + 1).cast("int"))
    starts = [F.col("first") + k * F.col("source_size") for k in range(-int(-most_repeats // 1))]
    passes = F.filter(F.array(*[F.struct(
        _moment(F.least(F.lit(1.0), F.try_divide(s, F.col("target"))), slope).alias("position"),
        F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - s)).alias("words"))
        for s in starts]), lambda p: p["words"] > 0)
    return (placed.join(ends, F.col("source").eqNullSafe(F.col("of"))).withColumn("passes", passes)
            .select("id", "digest", "size", "source_size", "target",
                    F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("taken"), "passes"))


def first_words(text: Column, words: Column) -> Column:
    """The text up to and including its ``words``-th word and the space after it."""
    parts = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    return F.array_join(F.slice(parts, F.lit(1), (words + lead).cast("int")), "")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", position_col: str | None = None, **options) -> DataFrame:
    """``docs`` as the mix reads them: in order of training, repeated or cut as ``mix`` says.

    All columns are carried; only the text of a document at the end of its
    source's target is shortened.  ``position_col`` names a column to add, with the
    position of each reading: files don't keep the order of their rows for later steps.  Documents that the mix doesn't reach are left out;
    rows repeated with the same id and text are each read as the earliest of them.
    """
    plan = mix(docs, id_col, text_col, source_col, **options).where("taken > 0")
    plan = plan.groupBy("id", "digest").agg(F.min("passes").alias("passes"))
    text = text_of(docs[text_col])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("doc"),
                       F.xxhash64(text).alias("hash"))
    met = rows.join(plan, F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("digest")))
    read = met.select("row", F.explode("passes").alias("pass"), word_count(F.col(f"row.{text_col}")).alias("size"))
    whole = F.col("pass.words") >= F.col("size")
    cut = F.when(whole, F.col(f"row.{text_col}")).otherwise(first_words(F.col(f"row.{text_col}"), F.col("pass.words")))
    ordered = (read.select(F.col("row").withField(text_col, cut).alias("row"), F.col("pass.position").alias("position"))
               .orderBy("position"))
    return ordered.select("row.*", F.col("position").alias(position_col)) if position_col else ordered.select("row.*")
