"""Item operators: line counts per item, the top-item cut and the item matrix.

The customer x item matrix is kept long, ``(customer_id, stock_code, n_lines)``,
with zeros implicit, and is only widened after the top-N cut.  The cut itself
is a rank, not a minimum count: items are ordered by line count descending,
ties by stock code in code-point order, and the first ``n`` are kept.  The
ranked list is at most ``n`` rows, so it is the one thing collected to the
driver; from there it goes to every task, which replaces codes by ranks before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID, STOCK_CODE
from basketlens.operators.customers import item_line_counts
from basketlens.operators.profiling import ranked

TOP_ITEMS = 120


def customer_item_counts(lines: DataFrame) -> DataFrame:
    """Lines per (customer, non-null stock code); a return counts +1."""
    return item_line_counts(lines, keep_null_codes=False)


def item_popularity(lines: DataFrame) -> DataFrame:
    """Cleaned lines per non-null stock code."""
    return (lines.select(STOCK_CODE).filter(F.col(STOCK_CODE).isNotNull())
            .groupBy(STOCK_CODE).agg(F.count(F.lit(1)).alias("n_lines")))


def top_items(popularity: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """The ``n`` most frequent codes with rank 1..n, ties by code ascending."""
    return ranked(popularity, [F.desc("n_lines"), F.asc(STOCK_CODE)], n)


def collect_top_codes(top: DataFrame) -> list[str]:
    """The ranked codes of a ``top_items`` result, at most ``n`` of them."""
    rows = top.select("rank", STOCK_CODE).collect()
    return [r[STOCK_CODE] for r in sorted(rows, key=lambda r: r["rank"])]


def item_count_arrays(lines: DataFrame, codes: list[str]) -> DataFrame:
    """Per-customer counts of the given codes, as ``item_counts ARRAY<BIGINT>``.

    Every customer of ``lines`` gets a row, all zeros when it bought none of
    the codes.  Codes become ranks before the first shuffle, so at most one row
    per task, customer and rank is sent.
    """
    return item_arrays_from_counts(lines.select(CUSTOMER_ID, STOCK_CODE, F.lit(1).cast("long").alias("n_lines")), codes)


def popularity_from_counts(counts: DataFrame) -> DataFrame:
    """Lines per non-null code, from ``(customer, code, n_lines)`` counts."""
    return (counts.filter(F.col(STOCK_CODE).isNotNull())
            .groupBy(STOCK_CODE).agg(F.sum("n_lines").alias("n_lines")))


def item_arrays_from_counts(counts: DataFrame, codes: list[str]) -> DataFrame:
    """Item count arrays from ``(customer, code, n_lines)`` counts.

    The counts are pivoted on the code's rank ``1..k`` (a single aggregate
    with a ``k``-slot buffer per customer).  Codes outside the list, and the
    null code, pivot to no column but keep their customer's row.
    """
    k = len(codes)
    if k == 0:
        return (counts.select(CUSTOMER_ID).distinct()
                .select(CUSTOMER_ID, F.array().cast("array<bigint>").alias("item_counts")))
    ranks = list(range(1, k + 1))
    # As many rows as codes asked for, so they fit every task.
    rank_of = F.broadcast(counts.sparkSession.createDataFrame(list(zip(codes, ranks)), f"{STOCK_CODE} string, _rank int"))
    wide = (counts.join(rank_of, STOCK_CODE, "left").select(CUSTOMER_ID, "_rank", "n_lines")
            .groupBy(CUSTOMER_ID).pivot("_rank", ranks).agg(F.sum("n_lines")))
    arr = F.array(*[F.coalesce(F.col(f"`{r}`"), F.lit(0).cast("long")) for r in ranks])
    return wide.select(CUSTOMER_ID, arr.cast("array<bigint>").alias("item_counts"))


def top_item_matrix(lines: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Per-customer line counts of the ``n`` top items, every customer kept."""
    codes = collect_top_codes(top_items(item_popularity(lines), n))
    return item_count_arrays(lines, codes)


def item_columns(n_items: int) -> list[str]:
    """Feature names of the item matrix columns: item_001, item_002, ..."""
    return [f"item_{i:03d}" for i in range(1, n_items + 1)]


def base_with_items(base: DataFrame, items: DataFrame) -> DataFrame:
    """Base measures next to the item counts, one row per base customer."""
    return join_arrays(base, items, "left").select(CUSTOMER_ID, *BASE_MEASURES, "item_counts")


def join_arrays(base: DataFrame, arrays: DataFrame, how: str = "inner") -> DataFrame:
    """``base`` with a table of one long array per customer.

    Spark plans with one number for an array, and stored zeros take hardly any space.  It
    would take such a table for a small one and send all of it through the driver to
    every task, so a merge join is asked for.
    """
    return base.join(arrays.hint("merge"), CUSTOMER_ID, how)


def active_features(features: DataFrame, lines: DataFrame) -> DataFrame:
    """Feature rows whose customer appears among ``lines``, each kept once.

    The line side is reduced to distinct customer ids first (map-side partial
    aggregation), so a customer with a huge share of the lines sends one row
    per task into the semi-join instead of all of its lines.
    """
    customers = lines.select(CUSTOMER_ID).filter(F.col(CUSTOMER_ID).isNotNull()).distinct()
    return features.join(customers, CUSTOMER_ID, "left_semi")


def one_hot_items(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Each line with the 1-based position of its code in the sorted vocabulary.

    ``vocabulary`` is ``(stock_code, item_index)``.  A null code gives a null
    index.  The join lets adaptive execution broadcast a small vocabulary and
    split a hot item's partition when it is large.
    """
    return (lines.select(CUSTOMER_ID, STOCK_CODE)
            .join(vocabulary, STOCK_CODE, "left")
            .select(CUSTOMER_ID, STOCK_CODE, F.col("item_index").cast("int")))


def item_vocabulary(lines: DataFrame) -> DataFrame:
    """Distinct non-null codes sorted ascending, numbered from 1.

    Numbering is distributed: codes are range-partitioned and sorted, each
    partition numbers its own rows, and partition offsets (one number per
    partition) are added.  The sorted codes are checkpointed first so the
    range boundaries cannot change between the two passes.
    """
    codes = (lines.select(STOCK_CODE).filter(F.col(STOCK_CODE).isNotNull()).distinct())
    n_parts = max(1, lines.sparkSession.sparkContext.defaultParallelism)
    ordered = (codes.repartitionByRange(n_parts, F.col(STOCK_CODE))
               .sortWithinPartitions(STOCK_CODE)
               .withColumn("_part", F.spark_partition_id())
               .checkpoint(eager=True))
    sizes = {r["_part"]: r["n"] for r in ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = {}, 0
    for p in sorted(sizes):
        offsets[p] = running
        running += sizes[p]
    if offsets:
        offset_of = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
        base = F.try_element_at(offset_of, F.col("_part"))
    else:
        base = F.lit(0)
    local = F.row_number().over(Window.partitionBy("_part").orderBy(STOCK_CODE))
    return ordered.select(STOCK_CODE, (base + local).cast("int").alias("item_index"))


# ---------------------------------------------------------------- approximate

# Far more counters than asked for keep each count within 0.1% of all lines.
_TRACKED = 10_000


def approx_top_items(lines: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Approximate top-``n`` codes from Spark's frequent-items sketch, in one scan.

    Each task keeps a bounded number of counters, whatever the number of
    distinct codes, and the sketches are merged.
    """
    found = (lines.filter(F.col(STOCK_CODE).isNotNull())
             .agg(F.expr(f"approx_top_k({STOCK_CODE}, {n}, {_TRACKED})").alias("top"))
             .select(F.explode("top").alias("t"))
             .select(F.col("t.item").alias(STOCK_CODE), F.col("t.count").alias("est_lines")))
    return ranked(found, [F.desc("est_lines"), F.asc(STOCK_CODE)], n)


def approx_unique_products(lines: DataFrame) -> DataFrame:
    """Exact line counts and estimates of the distinct codes per customer.

    The sketches start small and grow with a customer's codes; few codes are
    counted nearly exactly.
    """
    sketch = F.hll_sketch_agg(STOCK_CODE, F.lit(12))
    return (lines.groupBy(CUSTOMER_ID)
            .agg(F.count(STOCK_CODE).alias("total_products"),
                 F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0).cast("long")).alias("approx_unique_products")))
