"""CSV readers and writers for invoice lines and per-customer feature tables.

Reading takes every field as text, turns missing-value markers into nulls and
casts by column *name*, so files whose columns come in another order, or with
extra columns, still load correctly.  Writing quotes fields that hold commas,
quotes or line breaks, doubles quotes inside them, keeps leading and trailing
blanks and writes null as an empty unquoted field, so a written folder reads
back to the same rows.  Output is a folder of part files, one per task; there
is no ``coalesce(1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import CLEANED_COLUMNS, CUSTOMER_ID
from basketlens.sources.csv_records import FILE, FIRST_LINE, parsed, records

# Text that means "missing" in exported CSV files: the default missing-value
# markers of the pandas CSV reader, matched case-sensitively.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Types of the invoice-line columns, by name.
LINE_TYPES = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp",
    "unit_price": "double",
    "customer_id": "double",
    "country": "string",
    "loaded_at": "timestamp",
    "sales": "double",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # An unquoted empty field is null; a quoted one ("") is the empty string.
    "nullValue": "\u0001",
    "emptyValue": "",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


#: The largest file that one task should read, in bytes.
LARGE_FILE = 128 * 2**20


def _null_tokens(c: Column, tokens: Sequence[str] | None) -> Column:
    if not tokens:
        return c
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def _typed(name: str, c: Column, kind: str) -> Column:
    if kind == "timestamp":
        # Both read the format alike, but without it Spark is much faster.
        return F.coalesce(F.try_to_timestamp(c),
                          F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))).alias(name)
    if kind == "string":
        return c.alias(name)
    return c.try_cast(kind).alias(name)


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a header CSV as text, with the file and the line on which each record begins.

    Large files are read in pieces by many tasks, though fields may hold line breaks.
    """
    # Read file by file, the names of folders don't count as columns.
    header = spark.read.options(**_READ_OPTIONS, recursiveFileLookup="true").csv(path).columns
    fields = {k: v for k, v in _READ_OPTIONS.items() if k not in ("header", "inferSchema", "encoding")}
    return parsed(records(spark, path), header, fields)


def read_text_csv(spark: SparkSession, path: str, large_file: int = LARGE_FILE) -> DataFrame:
    """Every column of a header CSV as text, nothing inferred.

    Spark reads a file whose fields may hold line breaks in one task.  That is fastest for many
    small files; with a file beyond ``large_file`` bytes, all are read in pieces instead.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    if (files.agg(F.max("length")).first()[0] or 0) > large_file:
        return read_numbered_csv(spark, path).drop(FILE, FIRST_LINE)
    return spark.read.options(**_READ_OPTIONS).csv(path)


def read_transactions(spark: SparkSession, path: str,
                      missing_tokens: Sequence[str] | None = MISSING_TOKENS,
                      types: dict[str, str] | None = None) -> DataFrame:
    """Invoice lines from CSV with a header, typed by column name.

    Known columns get their types (``LINE_TYPES``); other columns pass through
    as text.  Fields equal to a missing token become null before casting.
    """
    raw = read_text_csv(spark, path)
    return raw.select(*typed_columns(raw.columns, missing_tokens, types))


def typed_columns(names: Sequence[str], missing_tokens: Sequence[str] | None = MISSING_TOKENS,
                  types: dict[str, str] | None = None) -> list[Column]:
    """The named text columns with the types of invoice lines."""
    types = types or LINE_TYPES
    return [_typed(name, _null_tokens(F.col(f"`{name}`"), missing_tokens), types.get(name, "string")) for name in names]


def read_cleaned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned invoice lines written by :func:`write_transactions`.

    The customer id is read as BIGINT and every field is taken as written (no
    missing-value markers), so a written folder reads back to the same rows.
    """
    types = dict(LINE_TYPES, customer_id="long")
    return read_transactions(spark, path, missing_tokens=None, types=types).select(*CLEANED_COLUMNS)


def read_features(spark: SparkSession, path: str, key: str | None = None,
                  missing_tokens: Sequence[str] | None = None) -> DataFrame:
    """A per-customer table whose first column is the key.

    The key is read as BIGINT (through DECIMAL, so ``12347.0`` loads and no digit
    is lost) and every other column as DOUBLE.
    """
    raw = read_text_csv(spark, path)
    first, rest = raw.columns[0], raw.columns[1:]
    key_col = _null_tokens(F.col(f"`{first}`"), missing_tokens)
    return raw.select(
        key_col.try_cast("decimal(38,9)").try_cast("long").alias(key or first),
        *[_null_tokens(F.col(f"`{c}`"), missing_tokens).try_cast("double").alias(c) for c in rest],
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder, replacing earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_transactions(lines: DataFrame, path: str) -> None:
    """Write invoice lines as a header CSV folder, no row index."""
    write_csv(lines, path)


def write_features(features: DataFrame, path: str, key: str = CUSTOMER_ID,
                   array_columns: dict[str, Sequence[str]] | None = None) -> None:
    """Write a feature table, key first, arrays spread into named columns.

    ``array_columns`` maps an array column to the names of its entries, e.g.
    ``{"item_counts": ["item_001", ...]}``.
    """
    array_columns = array_columns or {}
    cols = [F.col(key)]
    for c in features.columns:
        if c == key:
            continue
        if c in array_columns:
            cols += [F.col(c)[i].alias(n) for i, n in enumerate(array_columns[c])]
        else:
            cols.append(F.col(c))
    write_csv(features.select(*cols), path)


def gather_array(df: DataFrame, names: Sequence[str], alias: str,
                 element_type: str = "double") -> Column:
    """Gather named scalar columns back into one array column, in order."""
    return F.array(*[F.col(n).cast(element_type) for n in names]).cast(
        f"array<{element_type}>").alias(alias)
