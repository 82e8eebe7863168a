"""Profiling operators: shapes, missing values, country counts, previews.

These summarize a table before and after cleaning.  Every ordered result
carries an explicit ``rank`` with a total order, so reruns agree row for row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.columns import COUNTRY, CUSTOMER_ID

_FLOATING = (T.FloatType, T.DoubleType)


def table_shapes(spark: SparkSession, tables: Sequence[tuple[str, DataFrame]],
                 key: str | None = None) -> DataFrame:
    """One row per named table: ``(table, n_rows, n_cols)``.

    ``n_cols`` counts columns other than ``key`` when the table has it.
    Rows are counted by one aggregate per table, unioned.
    """
    parts = []
    for name, df in tables:
        n_cols = len([c for c in df.columns if c != key])
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table"), "n_rows",
                             F.lit(n_cols).cast("int").alias("n_cols")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, _FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column, in column order: ``(column_name, position, n_missing)``.

    Null counts as missing in every column, NaN as well in floating columns.
    One pass: a single aggregate of ``count_if`` per column, then unpivot.
    """
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(f"_m{i}").cast("long").alias("n_missing"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(entries))


def country_line_counts(raw: DataFrame) -> DataFrame:
    """Raw lines per non-null country, anonymous and repeated lines included."""
    return (raw.filter(F.col(COUNTRY).isNotNull())
            .groupBy(COUNTRY).agg(F.count(F.lit(1)).alias("n_lines")))


def ranked(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... in ``order``; keep the first ``n`` when given.

    A limit is planned as a top-k (``TakeOrderedAndProject``), so only ``n``
    rows per partition travel; the rank is added after the cut, over at most
    ``n`` rows.  Without ``n`` the rank is a global row number.
    """
    if n is not None:
        df = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def country_ranking(raw: DataFrame) -> DataFrame:
    """Countries ranked by raw line count, ties by country in code-point order."""
    if COUNTRY not in raw.columns:
        raise ValueError(f"country_ranking needs a '{COUNTRY}' column; got {raw.columns}")
    counts = country_line_counts(raw)
    return ranked(counts, [F.desc("n_lines"), F.asc(COUNTRY)])


def leading_customers(counts: DataFrame, n: int = 10, by: str = "id") -> DataFrame:
    """The first ``n`` customers of an invoice-count table.

    ``by='id'`` takes the lowest customer ids; ``by='transactions'`` the most
    invoices, ties by customer id.
    """
    if by == "id":
        order = [F.asc(CUSTOMER_ID)]
    elif by == "transactions":
        order = [F.desc("total_transactions"), F.asc(CUSTOMER_ID)]
    else:
        raise ValueError("by must be 'id' or 'transactions'")
    return ranked(counts.select(CUSTOMER_ID, "total_transactions"), order, n)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None,
            columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in an explicit order, ascending with nulls first."""
    order = [F.asc_nulls_first(c) for c in (order_by or df.columns)]
    out = ranked(df, order, n)
    if columns:
        out = out.select("rank", *columns)
    return out


#: Other names of a country, both as ``folded_country`` writes them.
COUNTRY_ALIASES = {"eire": "ireland"}


def folded_country(country: Column, aliases: dict[str, str] | None = None) -> Column:
    """A country's name without differences of case, white space and known aliases; accents stay."""
    bare = F.regexp_replace(F.regexp_replace(country, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    found = F.lower(bare)
    for alias, name in (COUNTRY_ALIASES if aliases is None else aliases).items():
        found = F.when(found == alias, name).otherwise(found)
    return found


def country_aliases(raw: DataFrame) -> DataFrame:
    """Lines per exact spelling of a country, next to those of all its spellings together."""
    counts = country_line_counts(raw).withColumn("folded_country", folded_country(F.col(COUNTRY)))
    together = F.sum("n_lines").over(Window.partitionBy("folded_country"))
    return counts.select(COUNTRY, "n_lines", "folded_country", together.alias("folded_n_lines"))
