"""Jobs that build per-customer measures: invoices, products, sales, carts.

``customer_base_table`` is the flagship: the eight spending and cart measures
of every customer, written as a table that later stages start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import customers as ops
from basketlens.operators import items as item_ops
from basketlens.operators import profiling
from basketlens.plans.common import cleaned_lines, write_stage
from basketlens.session import job_dir
from basketlens.sources.csv_io import read_features, write_features

# Cleaned lines with the exact decimal sales value, for the SQL statements below.
_EXACT_LINES_SQL = """
SELECT CAST(trunc(customer_id) AS BIGINT) AS customer_id, invoice_no, stock_code,
       CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,3)) AS sales_dec
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
"""

INVOICE_COUNTS_SQL = f"""
SELECT customer_id, count(DISTINCT invoice_no) AS total_transactions
FROM ({_EXACT_LINES_SQL}) l GROUP BY customer_id
"""


def invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct invoices per customer."""
    return ops.invoice_counts(cleaned_lines(spark, data_dir))


PRODUCT_COUNTS_SQL = f"""
SELECT customer_id, count(stock_code) AS total_products,
       count(DISTINCT stock_code) AS total_unique_products
FROM ({_EXACT_LINES_SQL}) l GROUP BY customer_id
"""


def product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a code and distinct codes per customer."""
    return ops.product_counts(cleaned_lines(spark, data_dir))


SALES_STATS_SQL = f"""
SELECT customer_id, CAST(coalesce(sum(sales_dec), 0) AS DOUBLE) AS total_sales,
       CAST(sum(sales_dec) AS DOUBLE) / nullif(count(sales_dec), 0) AS avg_product_value
FROM ({_EXACT_LINES_SQL}) l GROUP BY customer_id
"""


def sales_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean sales per customer."""
    return ops.sales_stats(cleaned_lines(spark, data_dir))


_CARTS_SQL = f"""
SELECT customer_id, invoice_no, coalesce(sum(sales_dec), 0) AS cart_dec
FROM ({_EXACT_LINES_SQL}) l WHERE invoice_no IS NOT NULL GROUP BY customer_id, invoice_no
"""

CART_VALUES_SQL = f"""
SELECT customer_id, invoice_no, CAST(cart_dec AS DOUBLE) AS cart_value FROM ({_CARTS_SQL}) c
"""


def cart_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cart per customer and invoice with its value."""
    return ops.cart_values(cleaned_lines(spark, data_dir))


CART_STATS_SQL = f"""
SELECT customer_id, CAST(sum(cart_dec) AS DOUBLE) / count(*) AS avg_cart_value,
       CAST(min(cart_dec) AS DOUBLE) AS min_cart_value, CAST(max(cart_dec) AS DOUBLE) AS max_cart_value
FROM ({_CARTS_SQL}) c GROUP BY customer_id
"""


def cart_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, smallest and largest cart per customer."""
    return ops.cart_stats(cleaned_lines(spark, data_dir))


CUSTOMER_BASE_TABLE_SQL = f"""
SELECT i.customer_id, i.total_transactions, p.total_products, p.total_unique_products,
       s.total_sales, s.avg_product_value, c.avg_cart_value, c.min_cart_value, c.max_cart_value
FROM ({INVOICE_COUNTS_SQL}) i
JOIN ({PRODUCT_COUNTS_SQL}) p USING (customer_id)
JOIN ({SALES_STATS_SQL}) s USING (customer_id)
LEFT JOIN ({CART_STATS_SQL}) c USING (customer_id)
"""


def base_table_of(lines: DataFrame) -> DataFrame:
    """The base table of already cleaned lines."""
    return ops.base_table(lines)


def customer_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table, written as a table (replacing earlier output) and read back."""
    base = ops.base_table(cleaned_lines(spark, data_dir))
    return write_stage(spark, base, "customer_base_table", "base")


LEADING_CUSTOMERS_BY_ID_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS rank, customer_id, total_transactions
FROM ({INVOICE_COUNTS_SQL}) i ORDER BY customer_id LIMIT 10
"""


def leading_customers_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice counts of the ten lowest customer ids."""
    return profiling.leading_customers(ops.invoice_counts(cleaned_lines(spark, data_dir)), 10, "id")


LEADING_CUSTOMERS_BY_TRANSACTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_transactions DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_transactions
FROM ({INVOICE_COUNTS_SQL}) i ORDER BY total_transactions DESC, customer_id LIMIT 10
"""


def leading_customers_by_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the most invoices."""
    counts = ops.invoice_counts(cleaned_lines(spark, data_dir))
    return profiling.leading_customers(counts, 10, "transactions")


PREVIEW_BASE_TABLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS rank, *
FROM ({CUSTOMER_BASE_TABLE_SQL}) b ORDER BY customer_id LIMIT 5
"""


def preview_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five base-table rows by customer id."""
    base = ops.base_table(cleaned_lines(spark, data_dir))
    return profiling.preview(base, 5, [CUSTOMER_ID])


EXPORT_BASE_TABLE_SQL = f"""
SELECT customer_id, {", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in BASE_MEASURES)}
FROM ({CUSTOMER_BASE_TABLE_SQL}) b
"""


def export_base_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base table as CSV, key first; read it back as a feature table."""
    path = f"{job_dir(spark, 'export_base_table', data_dir)}/analytical_base_table"
    write_features(ops.base_table(cleaned_lines(spark, data_dir)), path)
    return read_features(spark, path, key=CUSTOMER_ID)


def approx_unique_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line counts and approximate distinct codes per customer."""
    return item_ops.approx_unique_products(cleaned_lines(spark, data_dir))



