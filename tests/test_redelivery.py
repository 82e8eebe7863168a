"""Dropping re-delivered lines, checked against a brute-force count per line."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from basketlens.operators.cleaning import drop_redelivered

SCHEMA = ("invoice_no STRING, stock_code STRING, description STRING, quantity INT, invoice_ts TIMESTAMP, "
          "unit_price DOUBLE, customer_id DOUBLE, country STRING, loaded_at TIMESTAMP")

T = dt.datetime(2025, 3, 1, 9, 30)
EARLY = dt.datetime(2025, 3, 2, 8, 0)
LATE = dt.datetime(2025, 3, 5, 8, 0)


def _line_key(r):
    # NaN never equals itself in Python; give it a stable stand-in for grouping.
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r[:-1])


def _brute_force(data):
    first = {}
    for r in data:
        k = _line_key(r)
        first[k] = min(first.get(k, r[-1]), r[-1])
    return Counter((_line_key(r), r[-1]) for r in data if r[-1] == first[_line_key(r)])


def _result(df):
    return Counter((_line_key(tuple(r)), r[-1]) for r in df.collect())


def _hot_and_odd_lines():
    hot = ("536365", "85123A", "WHITE HANGING HEART", 6, T, 2.55, 17850.0, "United Kingdom")
    data = [hot + (EARLY,)] * 3000 + [hot + (LATE,)] * 500
    # Nulls, NaN, blanks and case variants made up for the test; each is its own line.
    odd = [
        (None, None, None, None, None, None, None, None),
        ("536366", "22633", "hand warmer", 1, T, float("nan"), float("nan"), "France"),
        ("536366", "22633", "Hand Warmer", 1, T, float("nan"), float("nan"), "France"),
        ("536366", "22633", "hand warmer ", 1, T, -0.0, 12583.0, ""),
        ("536366", "22633", "hand warmer ", 1, T, 0.0, 12583.0, ""),
    ]
    for line in odd:
        data += [line + (LATE,), line + (EARLY,), line + (EARLY,), line + (LATE,)]
    data += [(f"5400{i}", "21730", "lantern", i, T, 4.25, 13047.0 + i % 7, "Norway", EARLY if i % 3 else LATE)
             for i in range(200)]
    return data


def test_hot_line_and_odd_values(spark):
    data = _hot_and_odd_lines()
    df = spark.createDataFrame(data, SCHEMA).repartition(6)
    out = drop_redelivered(df)
    assert out.columns == df.columns
    assert _result(out) == _brute_force(data)


def test_large_copy_counts_are_split_into_chunks(spark):
    # A chunk size of 7 sends the hot line (3000 first copies, not a multiple
    # of 7) through the chunked path; the other lines stay on the direct path.
    data = _hot_and_odd_lines()
    df = spark.createDataFrame(data, SCHEMA).repartition(6)
    out = drop_redelivered(df, chunk=7)
    assert out.columns == df.columns
    assert _result(out) == _brute_force(data)


def test_every_line_keeps_a_row(spark):
    data = [("1", "A", "x", 1, T, 1.0, 1.0, "UK", LATE), ("1", "A", "x", 1, T, 1.0, 1.0, "UK", LATE)]
    out = drop_redelivered(spark.createDataFrame(data, SCHEMA))
    assert out.count() == 2
