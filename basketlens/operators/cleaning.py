"""The cleaning stage: keep lines of known customers and add their sales.

Cleaning is deliberately a single filter.  Returns, cancellations, zero prices,
repeated rows and absurd quantities all stay, because every later measure
(cart values, line counts) is defined over them.  All steps are narrow
transformations, so cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    CLEANED_COLUMNS,
    CUSTOMER_ID,
    LOADED_AT,
    RAW_COLUMNS,
    SALES,
    customer_key,
    exact_sales,
    known_customer,
)


def drop_anonymous(lines: DataFrame, key: str = CUSTOMER_ID) -> DataFrame:
    """Drop lines whose customer id is null or NaN, and nothing else."""
    return lines.filter(known_customer(key))


def cast_customer_id(lines: DataFrame, key: str = CUSTOMER_ID) -> DataFrame:
    """Make the customer id a BIGINT, truncating toward zero."""
    return lines.withColumn(key, customer_key(key))


def line_sales(lines: DataFrame) -> DataFrame:
    """Add ``sales = quantity x unit_price``, exact on decimals, as DOUBLE."""
    return lines.withColumn(SALES, exact_sales().cast("double"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Cleaned invoice lines: known customers, integer key, sales added.

    Columns of the input other than the invoice-line columns pass through;
    the invoice-line columns keep their table order with ``sales`` last.
    """
    cleaned = raw.transform(drop_anonymous).transform(cast_customer_id).transform(line_sales)
    ordered = [c for c in CLEANED_COLUMNS if c in cleaned.columns]
    extra = [c for c in cleaned.columns if c not in ordered]
    return cleaned.select(*ordered, *extra)


# Copies of one line are written out in runs of this many, which bounds the memory they take.
COPY_RUN = 10_000


def drop_redelivered(lines: DataFrame, arrival: str = LOADED_AT, chunk: int = COPY_RUN) -> DataFrame:
    """Remove rows delivered again later, keeping each line's first delivery.

    Rows are grouped by every column except ``arrival``; null matches null and
    NaN matches NaN, as in Spark's grouping.  Within a group all rows with the
    earliest arrival stay, so genuine repeats delivered together remain.  Rows
    without an arrival time count as later than all others.

    Copies are counted, never moved: rows are first counted per line and
    arrival (combined map-side, so a line repeated millions of times sends
    one row per task), then each line keeps its earliest arrival with that
    arrival's count, and the count is written out as rows again.
    """
    keys = [c for c in lines.columns if c != arrival]
    per_arrival = lines.groupBy(*keys, arrival).agg(F.count(F.lit(1)).alias("_n"))
    # (line, arrival) is unique here, so the count at the earliest arrival is
    # well defined; all aggregates keep fixed-width buffers (hash aggregation).
    first = (per_arrival.groupBy(*keys)
             .agg(F.min(arrival).alias(arrival),
                  F.coalesce(F.min_by("_n", F.col(arrival)), F.max("_n")).alias("_n")))
    runs = first.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(chunk).cast("long")))
                        .alias("_from"))
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_from")).cast("int")
    return (runs.select(*[F.col(c) for c in lines.columns], F.explode(F.array_repeat(F.lit(0), size)).alias("_copy"))
            .drop("_copy"))


__all__ = [
    "RAW_COLUMNS",
    "clean_lines",
    "cast_customer_id",
    "drop_anonymous",
    "drop_redelivered",
    "line_sales",
]
