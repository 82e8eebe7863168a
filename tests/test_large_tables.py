"""What keeps jobs over large tables from filling the driver or one task.  All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from basketlens.operators import baskets, items
from basketlens.operators import clustering as km
from basketlens.plans import runs


@pytest.fixture
def settings(spark):
    before = {}

    def put(**values) -> None:
        for name, value in values.items():
            name = "spark.sql." + name.replace("__", ".")
            before.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield put
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_arrays_are_joined_without_a_broadcast(spark, tmp_path):
    base, arrays = spark.range(50).withColumnRenamed("id", "customer_id"), f"{tmp_path}/arrays"
    base.withColumn("x", F.array_repeat(F.lit(0.0), 120)).write.parquet(arrays)
    for how in ("inner", "left"):
        joined = items.join_arrays(base, spark.read.parquet(arrays), how)
        assert joined.count() == 50
        joined.collect()
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_kmeans_sends_one_row_a_cluster_to_the_driver(spark, monkeypatch):
    points = spark.range(0, 900, 1, 30).select("id", F.array(F.col("id") % 3 * 10.0 + F.col("id") / 1000).alias("_x"))
    sent = []
    for kind in (RDD, type(points)):
        monkeypatch.setattr(kind, "collect", lambda self, f=kind.collect: sent.append(f(self)) or sent[-1])
    found = km.kmeans(points, "_x", "id", k=3, starts=[[0.0], [10.0], [20.0]])
    assert np.allclose(np.ravel(found.centroids), [0.4485, 10.4495, 20.4505])
    assert max(map(len, sent)) == 3


def test_rows_for_kmeans_have_no_more_tasks_than_they_need(spark, settings):
    settings(shuffle__partitions=200)
    spread = km.spread(spark.range(5000).select("id", F.array(F.rand(1)).alias("_x")), "id")
    assert spread.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and spread.count() == 5000
    settings(shuffle__partitions=1)
    assert km.spread(spark.range(5000), "id").rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_several_kmeans_share_their_passes(spark):
    points = spark.range(0, 400, 1, 5).select("id", F.array(F.col("id") % 7 * 1.0, F.col("id") % 11 * 2.0).alias("_x"))
    starts = km.kmeans_pp_starts(points, 5, 1, "id")
    together = km.kmeans_sets(points, "id", [starts[:k] for k in (2, 3, 5)])
    for k, found in zip((2, 3, 5), together):
        alone = km.kmeans(points, "_x", "id", k=k, starts=starts[:k])
        assert np.allclose(found.centroids, alone.centroids) and found.iterations == alone.iterations


def test_nearest_centres_are_exact_where_rounding_could_decide():
    x = np.array([[1e8 + 1.0], [1e8 + 2.0], [1e8 + 1.5]])
    assert km.nearest_np(x, np.array([[1e8 + 2.0], [1e8 + 1.0], [0.0]])).tolist() == [1, 0, 0]


def test_lines_of_a_very_large_customer_are_labelled_by_several_tasks(spark, tmp_path, settings):
    at = datetime(2025, 1, 1)
    customer = F.when(F.col("id") % 2 == 0, 1.0).otherwise((F.col("id") % 500).cast("double"))
    lines = spark.range(0, 20_000, 1, 8).select(
        F.md5(F.col("id").cast("string")).alias("invoice_no"), F.lit("A").alias("stock_code"), F.lit("a").alias("description"),
        F.lit(1).alias("quantity"), F.lit(at).alias("invoice_ts"), F.lit(1.0).alias("unit_price"), customer.alias("customer_id"),
        F.lit("x").alias("country"), F.lit(at).alias("loaded_at"))
    lines.write.parquet(f"{tmp_path}/invoice_lines.parquet")
    spark.range(500).select(F.explode(F.array(F.lit("i"), F.lit("c"))).alias("run_id"), F.col("id").alias("customer_id"),
                            (F.col("id") % 3).cast("int").alias("cluster"), F.lit(at).alias("assigned_at")).write.parquet(f"{tmp_path}/segment_runs.parquet")
    spark.createDataFrame([("i", "items", at), ("c", "components", at)], "run_id string, feature_set string, started_at timestamp").write.parquet(
        f"{tmp_path}/run_catalog.parquet")
    settings(autoBroadcastJoinThreshold="-1", adaptive__skewJoin__skewedPartitionThresholdInBytes="20000",
             adaptive__advisoryPartitionSizeInBytes="20000", files__maxPartitionBytes="100000", files__openCostInBytes="1")
    found = runs.label_lines_with_runs(spark, str(tmp_path))
    assert found.where("threshold_cluster = customer_id % 3 AND pca_cluster = customer_id % 3").count() == 20_000
    assert found.where("customer_id = 1").select(F.input_file_name()).distinct().count() > 2


def test_carts_are_made_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(code):
        read.add(1)
        return code

    lines = spark.range(60).select((F.col("id") % 3).alias("customer_id"), (F.col("id") % 20).cast("string").alias("invoice_no"),
                                   seen((F.col("id") % 4).cast("string")).alias("stock_code"))
    baskets.items_bought_together(lines).collect()
    assert read.value == 60
