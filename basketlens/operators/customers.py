"""Per-customer spending, product and cart measures (the base table).

All money is summed as exact decimals and turned into DOUBLE only at the end;
a mean is that sum divided by its non-null count.  Lines without an invoice
number count towards sales but belong to no cart, and a customer with no cart
keeps null cart measures instead of being dropped.

The base table is built from two fine-grained aggregates, carts keyed by
``(customer_id, invoice_no)`` and item counts keyed by
``(customer_id, stock_code)``.  Both shuffle on a composite key, so one
wholesale account holding a tenth of all lines is spread over many tasks;
the second level then reduces each customer with map-side partial
aggregation, and the two per-customer results share their hash partitioning,
so their join adds no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.columns import (
    BASE_MEASURES,
    CUSTOMER_ID,
    INVOICE_NO,
    STOCK_CODE,
    decimal_mean,
    exact_sales,
)

_SALES_DEC = "_sales_dec"


def _with_exact_sales(lines: DataFrame) -> DataFrame:
    return lines.select(CUSTOMER_ID, INVOICE_NO, STOCK_CODE, exact_sales().alias(_SALES_DEC))


def invoice_counts(lines: DataFrame) -> DataFrame:
    """Distinct non-null invoice numbers per customer (0 when none)."""
    return (lines.groupBy(CUSTOMER_ID)
            .agg(F.count_distinct(INVOICE_NO).alias("total_transactions")))


def product_counts(lines: DataFrame) -> DataFrame:
    """Lines with a stock code, and distinct stock codes, per customer."""
    return (lines.groupBy(CUSTOMER_ID)
            .agg(F.count(STOCK_CODE).alias("total_products"),
                 F.count_distinct(STOCK_CODE).alias("total_unique_products")))


def sales_stats(lines: DataFrame) -> DataFrame:
    """Total sales (0 when all null) and mean sales per line, per customer."""
    s = exact_sales()
    return (lines.groupBy(CUSTOMER_ID)
            .agg(F.coalesce(F.sum(s), F.lit(0)).cast("double").alias("total_sales"),
                 decimal_mean(F.sum(s), F.count(s)).alias("avg_product_value")))


def cart_sums(lines: DataFrame) -> DataFrame:
    """Exact sales sum and non-null sales count per (customer, invoice).

    The group of lines without an invoice number is kept (its key is null),
    because its sales still count towards the customer's totals.
    """
    return (_with_exact_sales(lines)
            .groupBy(CUSTOMER_ID, INVOICE_NO)
            .agg(F.sum(_SALES_DEC).alias("_cart_sum"),
                 F.count(_SALES_DEC).alias("_n_sales")))


def cart_values(lines: DataFrame) -> DataFrame:
    """One cart per customer and non-null invoice; value 0 when all sales are null."""
    return (lines.filter(F.col(INVOICE_NO).isNotNull())
            .transform(cart_sums)
            .select(CUSTOMER_ID, INVOICE_NO,
                    F.coalesce("_cart_sum", F.lit(0)).cast("double").alias("cart_value")))


def cart_stats(lines: DataFrame) -> DataFrame:
    """Mean, smallest and largest cart value of each customer with a cart.

    Computed from the exact decimal cart sums, so the mean is the exact sum of
    cart values divided by the number of carts.
    """
    carts = cart_sums(lines.filter(F.col(INVOICE_NO).isNotNull()))
    return (customer_cart_measures(carts)
            .select(CUSTOMER_ID, "avg_cart_value", "min_cart_value", "max_cart_value"))


def customer_cart_measures(carts: DataFrame) -> DataFrame:
    in_cart = F.col(INVOICE_NO).isNotNull()
    cart_value = F.when(in_cart, F.coalesce("_cart_sum", F.lit(0)))
    total = F.sum("_cart_sum")
    return (carts.groupBy(CUSTOMER_ID)
            .agg(F.count(INVOICE_NO).alias("total_transactions"),
                 F.coalesce(total, F.lit(0)).cast("double").alias("total_sales"),
                 decimal_mean(total, F.sum("_n_sales")).alias("avg_product_value"),
                 decimal_mean(F.sum(cart_value), F.count(cart_value)).alias("avg_cart_value"),
                 F.min(cart_value).cast("double").alias("min_cart_value"),
                 F.max(cart_value).cast("double").alias("max_cart_value")))


def item_line_counts(lines: DataFrame, keep_null_codes: bool = False) -> DataFrame:
    """Lines per (customer, stock code); quantity is ignored.

    With ``keep_null_codes`` the group of lines without a code is kept so that
    every customer of the input appears at least once.
    """
    src = lines.select(CUSTOMER_ID, STOCK_CODE)
    if not keep_null_codes:
        src = src.filter(F.col(STOCK_CODE).isNotNull())
    return src.groupBy(CUSTOMER_ID, STOCK_CODE).agg(F.count(F.lit(1)).alias("n_lines"))


def customer_item_measures(item_counts: DataFrame) -> DataFrame:
    coded = F.col(STOCK_CODE).isNotNull()
    return (item_counts.groupBy(CUSTOMER_ID)
            .agg(F.coalesce(F.sum(F.when(coded, F.col("n_lines"))), F.lit(0))
                 .cast("long").alias("total_products"),
                 F.count(STOCK_CODE).alias("total_unique_products")))


def base_table(lines: DataFrame) -> DataFrame:
    """The base table: one row per customer with the eight measures.

    ``lines`` are cleaned lines (integer ``customer_id``).  Every customer of
    the input appears once; cart measures are null for a customer with no cart.
    """
    return base_table_from(cart_sums(lines), item_line_counts(lines, keep_null_codes=True))


def base_table_from(carts: DataFrame, item_counts: DataFrame) -> DataFrame:
    """The base table from its two intermediates.

    ``carts`` is :func:`cart_sums` of the lines and ``item_counts`` is
    :func:`item_line_counts` with null codes kept, so a job that keeps the
    item counts as a table for the item matrix reuses them here instead of
    reading the lines again.
    """
    joined = customer_cart_measures(carts).join(customer_item_measures(item_counts), CUSTOMER_ID, "left")
    return joined.select(CUSTOMER_ID, *BASE_MEASURES)
