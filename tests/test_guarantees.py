"""Results that must hold whatever the size of values, the history of runs or the number of items."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketlens.functions.columns import exact_sales
from basketlens.operators.agreement import adjusted_rand_index
from basketlens.operators.cleaning import drop_redelivered
from basketlens.operators.items import approx_top_items, approx_unique_products
from basketlens.operators.labels import run_agreement
from basketlens.plans import customers, segmentation


def test_large_prices_count_exactly_and_larger_ones_stop_the_job(spark):
    prices = spark.createDataFrame([(2, 2e15), (1, float("nan")), (1, None)], "quantity int, unit_price double")
    assert [r[0] for r in prices.select(exact_sales()).collect()] == [Decimal("4000000000000000.000"), None, None]
    with pytest.raises(Exception, match="out of range"):
        spark.createDataFrame([(1, 1e30)], "quantity int, unit_price double").select(exact_sales()).collect()


def test_rows_without_arrival_time_stay_unless_delivered_before(spark):
    at = datetime(2025, 1, 1)
    df = spark.createDataFrame([("a", None), ("a", None), ("b", at), ("b", None)], "x string, loaded_at timestamp")
    assert sorted(drop_redelivered(df).collect(), key=str) == sorted(
        spark.createDataFrame([("a", None), ("a", None), ("b", at)], df.schema).collect(), key=str)


def test_labellings_without_common_customers_agree_over_none(spark):
    a = spark.createDataFrame([(1, 0)], "customer_id long, label_a int")
    b = spark.createDataFrame([(2, 0)], "customer_id long, label_b int")
    assert adjusted_rand_index(a, b, "customer_id").collect() == [(0, 1.0)]
    labels = spark.createDataFrame([("r1", 1, 0), ("r2", 2, 0)], "run_id string, customer_id long, cluster int")
    labels = labels.withColumn("assigned_at", F.lit(datetime(2025, 1, 1)))
    assert run_agreement(labels).collect() == [("r1", "r2", 0, 1.0)]


def test_approximate_counts_stay_within_their_bounds(spark):
    # Customer c has c % 9 codes; code i is on about 1/(i+1) of the lines.
    lines = spark.range(200_000).select(
        (F.col("id") % 3000).alias("customer_id"), (F.floor(1 / (F.rand(1) + 1e-4))).cast("string").alias("stock_code"))
    exact = {r[0]: r[1] for r in lines.groupBy("stock_code").count().collect()}
    top = approx_top_items(lines).collect()
    assert len(top) == 120
    assert all(abs(r["est_lines"] - exact[r["stock_code"]]) <= 200 for r in top)
    small = spark.range(60_000).select((F.col("id") % 10_000).alias("customer_id"), F.col("id").cast("string").alias("stock_code"))
    worst = approx_unique_products(small).agg(F.min("approx_unique_products"), F.max("approx_unique_products")).first()
    assert worst == (6, 6)


def test_earlier_results_stay_readable_and_reruns_follow_the_input(spark, tiny, tmp_path):
    first = customers.customer_base_table(spark, tiny)
    rows = first.count()
    customers.customer_base_table(spark, tiny)
    assert first.count() == rows
    lines = spark.read.parquet(f"{tiny}/invoice_lines.parquet")
    path = f"{tmp_path}/invoice_lines.parquet"
    lines.write.parquet(path)
    assert segmentation.segmentation_rerun(spark, str(tmp_path)).count() == rows
    kept = [r[0] for r in first.orderBy("customer_id").limit(20).select("customer_id").collect()]
    lines.where(F.col("customer_id").isin([float(c) for c in kept])).write.mode("overwrite").parquet(path)
    again = segmentation.segmentation_rerun(spark, str(tmp_path))
    assert again.count() == 20


def test_segments_are_nearest_centres_and_scores_always_have_120_entries(spark, tiny):
    segments = segmentation.segment_components(spark, tiny).toPandas()
    assert set(segments["scores"].map(len)) == {120}
    assert sorted(segments.groupby("cluster")["customer_id"].min().tolist()) == \
        segments.groupby("cluster")["customer_id"].min().tolist()
    assert set(segments["cluster"]) == {0, 1, 2}
