"""The relational operators on a small hand-made set of invoice lines.

It covers a duplicate line, a return, a zero price, missing values, an
invoice shared by two customers, a float-formatted id, unsafe stock codes
and ties.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES
from basketlens.operators import customers, items, profiling
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.clustering import kmeans
from basketlens.operators.clustering import features_array
from basketlens.sources.csv_io import read_transactions

EDGE_CSV = """invoice_no,stock_code,quantity,unit_price,customer_id,country
1001,A,2,1.50,1,France
1001,B,1,4.00,1,France
1001,A,2,1.50,1,France
1002,A,10,1.50,1,France
1003,B,3,4.00,2,Germany
C1004,B,-1,4.00,2,Germany
1005,a,1,0.00,3,Spain
1005,,2,2.50,3,Spain
,C.1,1,7.00,3,
1006,A,5,1.50,,France
1007,C.1,,7.00,4,Germany
,,1,4.00,5,Germany
1003,A,1,1.50,6.0,Spain
1008,a,1,2.00,6,Spain
"""

EXPECTED_BASE = [
    (1, 2, 4, 2, 25.0, 6.25, 12.5, 10.0, 15.0),
    (2, 2, 2, 1, 8.0, 4.0, 4.0, -4.0, 12.0),
    (3, 1, 2, 2, 12.0, 4.0, 5.0, 5.0, 5.0),
    (4, 1, 1, 1, 0.0, None, 0.0, 0.0, 0.0),
    (5, 0, 0, 0, 4.0, 4.0, None, None, None),
    (6, 2, 2, 2, 3.5, 1.75, 1.75, 1.5, 2.0),
]


@pytest.fixture(scope="module")
def raw(spark, scratch):
    path = f"{scratch}/edge_lines.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EDGE_CSV)
    return read_transactions(spark, path)


@pytest.fixture(scope="module")
def cleaned(raw):
    return clean_lines(raw)


def test_read_and_clean_shapes(spark, raw, cleaned):
    shapes = profiling.table_shapes(spark, [("raw", raw), ("cleaned", cleaned)]).collect()
    got = {r["table"]: (r["n_rows"], r["n_cols"]) for r in shapes}
    assert got == {"raw": (14, 6), "cleaned": (13, 7)}
    assert dict(cleaned.dtypes)["customer_id"] == "bigint"


def test_null_counts_in_column_order(raw):
    got = [(r["column_name"], r["position"], r["n_missing"]) for r in
           profiling.null_counts(raw).orderBy("position").collect()]
    assert [n for _, _, n in got] == [2, 2, 1, 0, 1, 1]
    assert [p for _, p, _ in got] == [1, 2, 3, 4, 5, 6]


def test_base_table(cleaned):
    got = sorted(tuple(r) for r in customers.base_table(cleaned).collect())
    assert got == EXPECTED_BASE


def test_base_table_agrees_with_single_measures(cleaned):
    base = {r["customer_id"]: r for r in customers.base_table(cleaned).collect()}
    for r in customers.invoice_counts(cleaned).collect():
        assert base[r["customer_id"]]["total_transactions"] == r["total_transactions"]
    for r in customers.product_counts(cleaned).collect():
        assert base[r["customer_id"]]["total_unique_products"] == r["total_unique_products"]
        assert base[r["customer_id"]]["total_products"] == r["total_products"]
    for r in customers.sales_stats(cleaned).collect():
        assert base[r["customer_id"]]["total_sales"] == r["total_sales"]
        assert base[r["customer_id"]]["avg_product_value"] == r["avg_product_value"]
    carts = {r["customer_id"]: r for r in customers.cart_stats(cleaned).collect()}
    assert set(carts) == {1, 2, 3, 4, 6}
    assert carts[2]["min_cart_value"] == -4.0


def test_cart_values_skip_lines_without_invoice(cleaned):
    carts = sorted(tuple(r) for r in customers.cart_values(cleaned).collect())
    assert carts == [(1, "1001", 10.0), (1, "1002", 15.0), (2, "1003", 12.0), (2, "C1004", -4.0),
                     (3, "1005", 5.0), (4, "1007", 0.0), (6, "1003", 1.5), (6, "1008", 2.0)]


def test_country_ranking(raw):
    got = [tuple(r) for r in profiling.country_ranking(raw).orderBy("rank").collect()]
    assert got == [(1, "France", 5), (2, "Germany", 4), (3, "Spain", 4)]


def test_item_popularity_and_top_cut(cleaned):
    pop = {r["stock_code"]: r["n_lines"] for r in items.item_popularity(cleaned).collect()}
    assert pop == {"A": 4, "B": 3, "C.1": 2, "a": 2}
    top = [r["stock_code"] for r in items.top_items(items.item_popularity(cleaned), 3).orderBy("rank").collect()]
    assert top == ["A", "B", "C.1"]


def test_top_item_matrix_keeps_every_customer(cleaned):
    matrix = {r["customer_id"]: tuple(r["item_counts"]) for r in items.top_item_matrix(cleaned, 3).collect()}
    assert matrix == {1: (3, 1, 0), 2: (0, 2, 0), 3: (0, 0, 1), 4: (0, 0, 1), 5: (0, 0, 0), 6: (1, 0, 0)}


def test_one_hot_vocabulary_is_sorted(cleaned):
    vocab = {r["stock_code"]: r["item_index"] for r in items.item_vocabulary(cleaned).collect()}
    assert vocab == {"A": 1, "B": 2, "C.1": 3, "a": 4}
    marked = items.one_hot_items(cleaned, items.item_vocabulary(cleaned))
    assert marked.count() == 13
    assert marked.filter(F.col("stock_code").isNull()).filter(F.col("item_index").isNotNull()).count() == 0


def test_leading_customers(cleaned):
    counts = customers.invoice_counts(cleaned)
    by_tx = [r["customer_id"] for r in profiling.leading_customers(counts, 3, "transactions").orderBy("rank").collect()]
    assert by_tx == [1, 2, 6]
    by_id = [r["customer_id"] for r in profiling.leading_customers(counts, 10, "id").orderBy("rank").collect()]
    assert by_id == [1, 2, 3, 4, 5, 6]


def test_kmeans_rejects_null_features(cleaned):
    base = customers.base_table(cleaned)
    feats = base.select("customer_id", features_array(base, list(BASE_MEASURES), None))
    with pytest.raises(ValueError):
        kmeans(feats, "_x", "customer_id", k=2)
