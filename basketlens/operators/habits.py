"""How often, how recently and for how much customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.columns import CUSTOMER_ID, INVOICE_TS, QUANTITY

DAY = 86_400_000_000  # microseconds
FIFTHS = (0.2, 0.4, 0.6, 0.8)
#: The class limits are off by at most one rank in this many.
ACCURACY = 10_000


def purchase_rhythm(lines: DataFrame) -> DataFrame:
    """Visits, the gaps between them and the time since the last one, for each customer who bought anything.

    A visit ends when a day passes without a purchase.  Two purchases on the same calendar
    day are always one visit, so lines are first reduced to the first and last purchase of
    each day, which keeps customers with very many lines small.
    """
    at = F.unix_micros(INVOICE_TS)
    days = (lines.where(F.col(QUANTITY) > 0).select(CUSTOMER_ID, at.alias("at"))
            .groupBy(CUSTOMER_ID, F.floor(F.col("at") / DAY).alias("day")).agg(F.min("at").alias("first"), F.max("at").alias("last")))
    before = F.lag("last").over(Window.partitionBy(CUSTOMER_ID).orderBy("day"))
    gaps = days.withColumn("gap", F.col("first") - before)
    gap = F.when(F.col("gap") >= DAY, F.col("gap"))
    latest = days.agg(F.max("last")).first()[0]
    found = gaps.groupBy(CUSTOMER_ID).agg(
        (F.count(gap) + 1).alias("n_visits"), F.min("first").alias("first"), F.max("last").alias("last"),
        (F.avg(gap) / DAY).alias("mean_gap_days"), (F.max(gap) / DAY).alias("longest_gap_days"))
    return (found.withColumn("days_since_last", (F.lit(latest).cast("long") - F.col("last")) / DAY)
            .select(CUSTOMER_ID, "n_visits", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"),
                    "mean_gap_days", "longest_gap_days", "days_since_last",
                    (F.col("days_since_last") > F.col("longest_gap_days")).alias("overdue")))


def fifths(table: DataFrame, values: dict[str, str]) -> DataFrame:
    """``table`` with a score from 1 to 5 for each of ``values`` (column to score name), 5 for the greatest values.

    The limits come from mergeable quantile sketches, one for each column, in a single pass.
    """
    limits = table.agg(*[F.percentile_approx(F.col(c), list(FIFTHS), ACCURACY).alias(c) for c in values]).first()
    scores = {name: F.lit(1) + sum(((F.col(c) > F.lit(limit)).cast("int") for limit in limits[c] or ()), F.lit(0))
              for c, name in values.items()}
    return table.withColumns(scores)


def recency_frequency_spending(lines: DataFrame, base: DataFrame) -> DataFrame:
    """Each customer of ``base`` with the time of the last line, and scores for recency, frequency and spending."""
    last = lines.groupBy(CUSTOMER_ID).agg(F.max(F.unix_micros(INVOICE_TS)).alias("last"))
    scored = fifths(base.join(last, CUSTOMER_ID), {
        "last": "recency_score", "total_transactions": "frequency_score", "total_sales": "spending_score"})
    return scored.select(CUSTOMER_ID, F.timestamp_micros("last").alias("last_ts"), "total_transactions", "total_sales",
                         "recency_score", "frequency_score", "spending_score")
