"""Jobs over the invoice lines themselves: cleaning, profiling, export.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  Jobs that must leave a table behind
write it below the session's work folder (see ``basketlens.session``).
The ``*_SQL`` constants state the same results in plain SQL over the tables,
for checking the Spark plans against an independent engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.functions.columns import CLEANED_COLUMNS, RAW_COLUMNS
from basketlens.operators import items, profiling
from basketlens.operators.cleaning import drop_redelivered
from basketlens.plans.common import cleaned_lines, raw_lines, write_parquet, write_stage
from basketlens.session import job_dir, new_dir, work_dir
from basketlens.sources.csv_io import read_cleaned_lines, write_transactions

# Cleaned lines in SQL: known customers, truncated integer key, exact sales.
CLEANED_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       CAST(trunc(customer_id) AS BIGINT) AS customer_id, country, loaded_at,
       CAST(CAST(quantity AS DECIMAL(10,0)) * CAST(unit_price AS DECIMAL(18,3)) AS DOUBLE) AS sales
FROM invoice_lines
WHERE customer_id IS NOT NULL AND NOT isnan(customer_id)
"""


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of known customers with an integer key and their sales value."""
    return cleaned_lines(spark, data_dir)


PREVIEW_CLEANED_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, invoice_no NULLS FIRST,
         stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST,
         invoice_ts NULLS FIRST, unit_price NULLS FIRST, country NULLS FIRST,
         loaded_at NULLS FIRST, sales NULLS FIRST) AS INTEGER) AS rank,
       invoice_no, stock_code, description, quantity, invoice_ts, unit_price,
       customer_id, country, loaded_at, sales
FROM ({CLEANED_LINES_SQL}) c
ORDER BY rank
LIMIT 5
"""


def preview_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five cleaned lines, ordered by every column, nulls first."""
    order = ["customer_id", "invoice_no", "stock_code", "description", "quantity",
             "invoice_ts", "unit_price", "country", "loaded_at", "sales"]
    out = profiling.preview(cleaned_lines(spark, data_dir), 5, order)
    return out.select("rank", *CLEANED_COLUMNS)


TABLE_SHAPE_SQL = f"""
SELECT 'invoice_lines' AS "table", count(*) AS n_rows, 9 AS n_cols FROM invoice_lines
UNION ALL
SELECT 'cleaned', count(*), 10 FROM ({CLEANED_LINES_SQL}) c
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw lines and of the cleaned lines."""
    return profiling.table_shapes(spark, [("invoice_lines", raw_lines(spark, data_dir)),
                                          ("cleaned", cleaned_lines(spark, data_dir))])


NULL_COUNTS_SQL = """
SELECT column_name, position, n_missing FROM (
  SELECT 'invoice_no' AS column_name, 1 AS position, count(*) FILTER (WHERE invoice_no IS NULL) AS n_missing FROM invoice_lines
  UNION ALL SELECT 'stock_code', 2, count(*) FILTER (WHERE stock_code IS NULL) FROM invoice_lines
  UNION ALL SELECT 'description', 3, count(*) FILTER (WHERE description IS NULL) FROM invoice_lines
  UNION ALL SELECT 'quantity', 4, count(*) FILTER (WHERE quantity IS NULL) FROM invoice_lines
  UNION ALL SELECT 'invoice_ts', 5, count(*) FILTER (WHERE invoice_ts IS NULL) FROM invoice_lines
  UNION ALL SELECT 'unit_price', 6, count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) FROM invoice_lines
  UNION ALL SELECT 'customer_id', 7, count(*) FILTER (WHERE customer_id IS NULL OR isnan(customer_id)) FROM invoice_lines
  UNION ALL SELECT 'country', 8, count(*) FILTER (WHERE country IS NULL) FROM invoice_lines
  UNION ALL SELECT 'loaded_at', 9, count(*) FILTER (WHERE loaded_at IS NULL) FROM invoice_lines
)
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw lines, before cleaning."""
    return profiling.null_counts(raw_lines(spark, data_dir), RAW_COLUMNS)


COUNTRY_LINE_COUNTS_SQL = """
SELECT country, count(*) AS n_lines FROM invoice_lines
WHERE country IS NOT NULL GROUP BY country
"""


def country_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per country, anonymous lines included."""
    return profiling.country_line_counts(raw_lines(spark, data_dir))


COUNTRY_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, country) AS INTEGER) AS rank, country, n_lines
FROM ({COUNTRY_LINE_COUNTS_SQL}) c
"""


def country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by raw line count."""
    return profiling.country_ranking(raw_lines(spark, data_dir))


DROP_REDELIVERED_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, loaded_at
FROM (
  SELECT *, min(loaded_at) OVER (PARTITION BY invoice_no, stock_code, description, quantity,
                                 invoice_ts, unit_price, customer_id, country) AS first_at
  FROM invoice_lines)
WHERE loaded_at = first_at
"""


def drop_redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines without their later re-deliveries, written as a table."""
    deduped = drop_redelivered(raw_lines(spark, data_dir))
    return write_parquet(deduped, f"{new_dir(spark, 'drop_redelivered_lines')}/lines")


def write_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned lines as a CSV folder with a header; read them back."""
    path = f"{job_dir(spark, 'write_cleaned_lines', data_dir)}/cleaned_lines"
    write_transactions(cleaned_lines(spark, data_dir), path)
    return read_cleaned_lines(spark, path)


COUNTRY_ALIASES_SQL = rf"""
SELECT country, n_lines, folded_country,
       CAST(sum(n_lines) OVER (PARTITION BY folded_country) AS BIGINT) AS folded_n_lines
FROM (SELECT country, n_lines, CASE WHEN name = 'eire' THEN 'ireland' ELSE name END AS folded_country
      FROM (SELECT *, lower(regexp_replace(regexp_replace(country, '^[\pZ\t-\r\x{{85}}]+|[\pZ\t-\r\x{{85}}]+$', '', 'g'),
                                           '[\pZ\t-\r\x{{85}}]+', ' ', 'g')) AS name
            FROM ({COUNTRY_LINE_COUNTS_SQL})))
"""


def country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per spelling of a country and per country with its spellings merged."""
    return profiling.country_aliases(raw_lines(spark, data_dir))


ITEM_VOCABULARY_SQL = f"""
SELECT stock_code AS code, CAST(row_number() OVER (ORDER BY stock_code) AS INTEGER) AS item_index
FROM (SELECT DISTINCT stock_code FROM ({CLEANED_LINES_SQL}) WHERE stock_code IS NOT NULL)
"""


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered list of all item codes, written as a table for one-hot jobs to reuse."""
    work_dir(spark)  # numbering the codes needs the checkpoint folder
    found = items.item_vocabulary(cleaned_lines(spark, data_dir)).withColumnRenamed("stock_code", "code")
    return write_stage(spark, found, "item_vocabulary", "codes")
