"""Parsing of raw export lines, against hand-made lines and a brute-force parser."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from basketlens.sources import export_files as ex
from basketlens.sources.csv_io import MISSING_TOKENS

FULL = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
CORE = "InvoiceNo,StockCode,Quantity,UnitPrice,CustomerID,Country"
REORDERED = "CustomerID,Country,InvoiceNo,Quantity,StockCode,UnitPrice,InvoiceDate,Description"

# Export lines made up for the test, including broken ones.
LINES = [
    ("f1.csv", 1, "﻿" + FULL + "\r"),
    ("f1.csv", 2, '100,85123A,"BOX, ""LARGE""",2,1/3/2025 8:03,2.55,12347.0,United Kingdom\r'),
    ("f1.csv", 3, "100,POST,POSTAGE,1,1/3/2025 8:03,18.00,NA,France"),
    ("f1.csv", 4, ""),
    ("f1.csv", 5, "101,22,NOTE,three,1/3/2025 8:03,1.00,12347,France"),
    ("f1.csv", 6, "101,22,NOTE,1,1/3/2025 8:03,£2.10,12347,France"),
    ("f1.csv", 7, "101,22,NOTE,1,1/3/2025 8:03,1.00,12347"),
    ("f1.csv", 8, FULL),
    ("f1.csv", 9, '101,22,"OPEN QUOTE,1,1/3/2025 8:03,1.00,12347,France'),
    ("f1.csv", 10, "101,22,NOTE,1,13/45/2025 8:03,1.00,12347,France"),
    ("f1.csv", 11, "102,  22 ,  padded  ,-3,12/31/2026 23:59,0.001,,Côte d'Ivoire"),
    ("f1.csv", 12, '103,23,BOX "LARGE" RED,1,1/3/2025 8:03,1.00,12347,France'),
    ("f1.csv", 13, '103,23,BOX 5" RED,1,1/3/2025 8:03,1.00,12347,France'),
    ("f2.csv", 1, CORE),
    ("f2.csv", 2, "200,M,1,600,12348,Germany "),
    ("f2.csv", 3, '200,M,1,"1,25",12348,Germany'),
    ("f3.csv", 1, REORDERED),
    ("f3.csv", 2, "12349,Spain,300,5,71053,3.39,6/30/2025 10:00,WHITE METAL LANTERN"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING")
    return {(r["file_name"], r["line_no"]): r for r in ex.parse_export_lines(df).collect()}


def test_good_lines(parsed):
    r = parsed[("f1.csv", 2)]
    assert r["reason"] is None
    assert r["description"] == 'BOX, "LARGE"'
    assert r["quantity"] == 2 and r["unit_price"] == 2.55 and r["customer_id"] == 12347.0
    assert r["invoice_ts"].astimezone(dt.timezone.utc) == dt.datetime(2025, 1, 3, 8, 3, tzinfo=dt.timezone.utc)
    assert parsed[("f1.csv", 3)]["customer_id"] is None
    padded = parsed[("f1.csv", 11)]
    assert padded["reason"] is None and padded["stock_code"] == "  22 " and padded["description"] == "  padded  "
    assert padded["country"] == "Côte d'Ivoire" and padded["customer_id"] is None
    assert parsed[("f1.csv", 12)]["description"] == 'BOX "LARGE" RED'


def test_headers_map_by_name(parsed):
    core = parsed[("f2.csv", 2)]
    assert core["reason"] is None and core["description"] is None and core["invoice_ts"] is None
    assert core["country"] == "Germany " and core["unit_price"] == 600.0
    moved = parsed[("f3.csv", 2)]
    assert moved["reason"] is None and moved["invoice_no"] == "300" and moved["stock_code"] == "71053"
    assert moved["customer_id"] == 12349.0 and moved["description"] == "WHITE METAL LANTERN"


def test_bad_lines_have_reasons(parsed):
    bad = {k: r["reason"] for k, r in parsed.items() if r["reason"] is not None}
    assert set(bad) == {("f1.csv", n) for n in (5, 6, 7, 8, 9, 10, 13)} | {("f2.csv", 3)}
    assert bad[("f1.csv", 7)] == ex.REASON_FIELDS
    assert bad[("f1.csv", 9)] == ex.REASON_QUOTE
    assert ("f1.csv", 4) not in parsed and ("f1.csv", 1) not in parsed


def test_summary_law(spark):
    df = spark.createDataFrame(LINES, "file_name STRING, line_no INT, line STRING")
    summary = {r["file_name"]: r for r in ex.file_summary(df, ex.parse_export_lines(df)).collect()}
    assert summary["f1.csv"]["header"] == FULL
    for r in summary.values():
        assert r["n_loaded"] + r["n_rejected"] == r["n_data_lines"]


_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$")
_DATE = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$")


def _split(text):
    """The fields of a line, read character by character; None if a quote is unbalanced."""
    fields, at = [], 0
    while True:
        if text[at:at + 1] == '"':
            field, at = "", at + 1
            while True:
                end = text.find('"', at)
                if end < 0:
                    return None
                field, at = field + text[at:end], end + 1
                if text[at:at + 1] != '"':
                    break
                field, at = field + '"', at + 1
        else:
            field = ""
        end = text.find(",", at)
        end = len(text) if end < 0 else end
        rest, at = text[at:end], end
        if rest.count('"') % 2:
            return None
        field += rest
        fields.append(field)
        if at >= len(text):
            return fields
        at += 1


def _brute_force(rows):
    """Parse under the same rules, line by line."""
    def clean(s):
        return re.sub("\r+$", "", s[1:] if s.startswith("﻿") else s)
    headers = {f: _split(clean(line)) for f, n, line in rows if n == 1}
    out = {}
    for f, n, line in rows:
        text = clean(line)
        if n == 1 or text == "":
            continue
        fields, header = _split(text), headers[f]
        if fields is None or len(fields) != len(header):
            out[(f, n)] = None
            continue
        rec = {h: (None if v in MISSING_TOKENS else v) for h, v in zip(header, fields)}
        q, p, c, d = (rec.get(k) for k in ("Quantity", "UnitPrice", "CustomerID", "InvoiceDate"))
        ok = (q is None or (_INT.match(q) and -2**31 <= int(q) < 2**31)) and \
            (p is None or _DEC.match(p)) and (c is None or _DEC.match(c))
        if ok and d is not None:
            m = _DATE.match(d)
            try:
                ok = bool(m) and dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5])) is not None
            except ValueError:
                ok = False
        out[(f, n)] = (rec.get("InvoiceNo"), rec.get("StockCode"), rec.get("Description"),
                       int(q) if q is not None else None) if ok else None
    return out


def test_quoted_fields_agree_with_the_csv_module(spark):
    # Fields made up for the test, most of them quoted only in part.
    lines = ['"LARGE" BOX,1', '"a ""b"" c" d,2', '"x, y" z,"","q"', '"","" w', 'plain,"a" "b",3', '"a"', ',', '"" ,']
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    found = table.select("i", ex.split_fields(table.line), ex.well_formed(table.line)).orderBy("i").collect()
    assert [r[1] for r in found] == list(csv.reader(lines)) and all(r[2] for r in found)
    broken = spark.createDataFrame([('"a" b",1',), ('"a"",1',), ('a"b',), ('"a',)], "line string")
    assert broken.where(ex.well_formed(broken.line)).count() == 0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_export_tables_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = spark.read.parquet(f"{data_dir}/invoice_files.parquet")
    expected = _brute_force([tuple(r) for r in files.collect()])
    parsed = ex.parse_export_lines(files).select(
        "file_name", "line_no", "invoice_no", "stock_code", "description", "quantity", "reason").collect()
    got = {(r["file_name"], r["line_no"]): None if r["reason"] else
           (r["invoice_no"], r["stock_code"], r["description"], r["quantity"]) for r in parsed}
    assert got == expected
