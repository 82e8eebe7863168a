"""Per-customer top-item count arrays, checked against counting by hand."""

from __future__ import annotations

from collections import Counter

from basketlens.operators import items

SCHEMA = "customer_id BIGINT, stock_code STRING"

# Codes chosen to sit close to each other: case, blanks and a prefix differ.
LINES = (
    [(1, "A")] * 5 + [(1, "B")] * 2 + [(1, "a")] * 3 + [(1, None)]
    + [(2, "B")] + [(2, "A ")] * 4 + [(2, "AB")]
    + [(3, None)] * 3           # a customer whose lines have no code
    + [(4, "ZZZ")] * 2          # a customer with codes outside the list only
    + [(5, "C")] * 9000         # one hot customer and item
)


def _by_hand(codes):
    counts = Counter(LINES)
    return {c: tuple(counts[(c, code)] for code in codes) for c in {r[0] for r in LINES}}


def test_counts_follow_the_code_order(spark):
    codes = ["C", "A", "B", "a", "A "]
    df = spark.createDataFrame(LINES, SCHEMA).repartition(4)
    got = {r["customer_id"]: tuple(r["item_counts"]) for r in items.item_count_arrays(df, codes).collect()}
    assert got == _by_hand(codes)


def test_no_codes_gives_empty_arrays_for_every_customer(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    out = items.item_count_arrays(df, [])
    assert dict(out.dtypes)["item_counts"] == "array<bigint>"
    got = {r["customer_id"]: tuple(r["item_counts"]) for r in out.collect()}
    assert got == {c: () for c in {r[0] for r in LINES}}


def test_top_item_matrix_ranks_by_count_then_code(spark):
    df = spark.createDataFrame(LINES, SCHEMA)
    counts = Counter(code for _, code in LINES if code is not None)
    order = sorted(counts, key=lambda code: (-counts[code], code))[:3]
    got = {r["customer_id"]: tuple(r["item_counts"]) for r in items.top_item_matrix(df, 3).collect()}
    assert got == _by_hand(order)
