"""Parsing of raw CSV exports held one physical line per row.

Input rows are ``(file_name, line_no, line)``.  Line 1 of every file is its
header, and headers differ between files, so columns are mapped by exact
header name.  Everything runs as column expressions on the executors:

1. a leading byte-order mark and trailing carriage returns are removed;
2. each file's header is split into names and joined to the file's lines
   (one row per file, which adaptive execution broadcasts when small);
3. a line is tokenized with a regular expression that honours quoted
   fields, commas inside quotes and doubled quotes;
4. fields are mapped to the target columns by header position, missing-value
   markers become null, and numbers and dates are parsed strictly;
5. a line failing any rule keeps a ``reason`` and goes to the quarantine.

Blank lines are skipped.  Every other data line ends up either loaded or
quarantined, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.sources.csv_io import MISSING_TOKENS

# Header names of the export format, and the column each one loads into.
EXPORT_COLUMNS = (
    ("InvoiceNo", "invoice_no"),
    ("StockCode", "stock_code"),
    ("Description", "description"),
    ("Quantity", "quantity"),
    ("InvoiceDate", "invoice_ts"),
    ("UnitPrice", "unit_price"),
    ("CustomerID", "customer_id"),
    ("Country", "country"),
)
LOADED_COLUMNS = ("file_name", "line_no") + tuple(c for _, c in EXPORT_COLUMNS)

# One field after a comma: a quoted part (doubled quotes inside), text in which
# quotes are literal and come in pairs, or the one followed by the other.
_QUOTED = r'"(?:[^"]++|"")*+"'
_TEXT = r'[^,"]++(?:"[^,"]*+"[^,"]*+)*+'
_FIELD = rf"((?:{_QUOTED})?+(?:{_TEXT})?+)"
_WELL_FORMED = rf"^(?:,{_FIELD})+$"
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"

REASON_QUOTE = "unbalanced quote"
REASON_FIELDS = "wrong field count"
REASON_NO_HEADER = "file has no header"


def normalize_line(line: Column) -> Column:
    """Remove a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r+$", "")


def split_fields(line: Column) -> Column:
    """Fields of a CSV line as ARRAY<STRING>, quotes removed and unescaped."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit("," + _FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = F.regexp_extract(f, f"^{_QUOTED}", 0)
        inner = F.substring(quoted, 2, F.greatest(F.length(quoted) - 2, F.lit(0)))
        rest = F.substring(f, F.length(quoted) + 1, F.length(f))
        return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)

    return F.transform(raw, unquote)


def well_formed(line: Column) -> Column:
    """True when every quote opens or closes a quoted field properly."""
    return F.concat(F.lit(","), line).rlike(_WELL_FORMED)


def _null_tokens(c: Column) -> Column:
    return F.when(c.isin(list(MISSING_TOKENS)), F.lit(None).cast("string")).otherwise(c)


def _parse_date(c: Column) -> Column:
    part = [F.regexp_extract(c, _DATE, i).cast("int") for i in range(1, 6)]
    return F.when(c.rlike(_DATE), F.try_make_timestamp(
        part[2], part[0], part[1], part[3], part[4], F.lit(0), F.lit("UTC")))


def parse_export_lines(files: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed columns and a ``reason``.

    ``reason`` is null for a good line and names the first failed rule
    otherwise.  ``line`` is the normalized text.
    """
    lines = files.select("file_name", "line_no", normalize_line(F.col("line")).alias("line"))
    headers = (lines.filter(F.col("line_no") == 1)
               .select("file_name", split_fields(F.col("line")).alias("_header")))
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, "file_name", "left").withColumn("_fields", split_fields(F.col("line")))

    raw: dict[str, Column] = {}
    for header, name in EXPORT_COLUMNS:
        pos = F.array_position(F.col("_header"), F.lit(header)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        raw[name] = _null_tokens(value)

    q, p, c, d = raw["quantity"], raw["unit_price"], raw["customer_id"], raw["invoice_ts"]
    quantity = F.when(q.rlike(_INTEGER), q.try_cast("int"))
    price = F.when(p.rlike(_DECIMAL), p.try_cast("double"))
    customer = F.when(c.rlike(_DECIMAL), c.try_cast("double"))
    ts = _parse_date(d)

    reason = (F.when(F.col("_header").isNull(), F.lit(REASON_NO_HEADER))
              .when(~well_formed(F.col("line")), F.lit(REASON_QUOTE))
              .when(F.size("_fields") != F.size("_header"), F.lit(REASON_FIELDS))
              .when(q.isNotNull() & quantity.isNull(), F.lit("bad Quantity"))
              .when(p.isNotNull() & price.isNull(), F.lit("bad UnitPrice"))
              .when(c.isNotNull() & customer.isNull(), F.lit("bad CustomerID"))
              .when(d.isNotNull() & ts.isNull(), F.lit("bad InvoiceDate")))
    return joined.select(
        "file_name", "line_no", "line",
        raw["invoice_no"].alias("invoice_no"),
        raw["stock_code"].alias("stock_code"),
        raw["description"].alias("description"),
        quantity.alias("quantity"),
        ts.alias("invoice_ts"),
        price.alias("unit_price"),
        customer.alias("customer_id"),
        raw["country"].alias("country"),
        reason.alias("reason"),
    )


def good_lines(parsed: DataFrame) -> DataFrame:
    """Loaded lines: typed columns of lines that passed every rule."""
    return parsed.filter(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file, line number, text and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def file_summary(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: header text, data lines, loaded and rejected lines."""
    lines = files.select("file_name", "line_no", normalize_line(F.col("line")).alias("line"))
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("n_data_lines"))
    outcome = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
    return (per_file.join(outcome, "file_name", "left")
            .select("file_name", "header", F.col("n_data_lines").cast("long"),
                    F.coalesce("n_loaded", F.lit(0)).cast("long").alias("n_loaded"),
                    F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected")))
