"""CSV writers and readers keep every value; stage tables are reused when complete."""

from __future__ import annotations

import datetime as dt

from basketlens.functions.columns import CLEANED_COLUMNS
from basketlens.plans.stages import Stages, is_complete
from basketlens.sources.csv_io import LINE_TYPES, read_features, read_transactions, write_features, write_transactions

from helpers import rows

T = dt.datetime(2025, 3, 1, 9, 30, tzinfo=dt.timezone.utc)
L = dt.datetime(2025, 3, 1, 9, 35, 12, 345678, tzinfo=dt.timezone.utc)

# Awkward text values made up for the test.
ODD_TEXT = [
    'comma, inside', 'quote " inside', '""', '', ' leading', 'trailing ', 'line\nbreak', 'Côte d\'Ivoire',
    'NA', 'back\\slash', "x" * 9000,
]


def test_cleaned_lines_round_trip(spark, scratch):
    data = [(f"{i}", t, t, i, T, 1.25, i, t, L, 1.25 * i) for i, t in enumerate(ODD_TEXT)]
    data.append((None, None, None, None, None, None, 99, None, L, None))
    schema = ("invoice_no STRING, stock_code STRING, description STRING, quantity INT, invoice_ts TIMESTAMP, "
              "unit_price DOUBLE, customer_id BIGINT, country STRING, loaded_at TIMESTAMP, sales DOUBLE")
    df = spark.createDataFrame(data, schema)
    path = f"{scratch}/roundtrip/lines"
    write_transactions(df, path)
    write_transactions(df, path)  # a rerun replaces, never appends
    back = read_transactions(spark, path, missing_tokens=None, types=dict(LINE_TYPES, customer_id="long"))
    assert back.select(*CLEANED_COLUMNS).dtypes == df.dtypes
    assert rows(back.select(*CLEANED_COLUMNS)) == rows(df)


def test_feature_table_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 2, 0.1 + 0.2, [1, 2]), (2, None, 1e-300, [0, 0])],
                               "customer_id BIGINT, n BIGINT, v DOUBLE, item_counts ARRAY<BIGINT>")
    path = f"{scratch}/roundtrip/features"
    write_features(df, path, array_columns={"item_counts": ["item_001", "item_002"]})
    back = read_features(spark, path)
    assert back.columns == ["customer_id", "n", "v", "item_001", "item_002"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2.0, 0.1 + 0.2, 1.0, 2.0), (2, None, 1e-300, 0.0, 0.0)]


def test_stage_tables_resume(spark, tiny):
    first = Stages(spark, tiny, "resume-test", resume=True)
    base = rows(first.base())
    assert first.built == ["cleaned_lines", "item_line_counts", "base"]
    assert is_complete(spark, first.path("base"))
    again = Stages(spark, tiny, "resume-test", resume=True)
    assert rows(again.base()) == base
    assert again.reused == ["base"] and again.built == []
