"""Quality measures, demographic features and saved models, against NumPy and direct comparison of rows."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.functions.columns import BASE_MEASURES
from basketlens.operators import clustering as km
from basketlens.operators.separation import labelling_quality
from basketlens.plans import scoring, studies
from basketlens.plans.stages import Stages


def _silhouette(x, labels):
    """Compares every row with every other row."""
    distance = ((x[:, None] - x[None]) ** 2).sum(2)
    out = []
    for i, own in enumerate(labels):
        mates = np.flatnonzero((labels == own) & (np.arange(len(x)) != i))
        b = min(distance[i, labels == c].mean() for c in set(labels) - {own})
        a = distance[i, mates].mean() if len(mates) else None
        out.append(0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return np.mean(out)


@pytest.mark.parametrize("seed", range(3))
def test_quality_matches_comparing_all_rows(spark, seed):
    draw = np.random.default_rng(seed)
    x = draw.normal(size=(60, 3)).round(1)
    labels = np.r_[7, draw.integers(0, 3, 59)]  # cluster 7 has one row
    rows = spark.createDataFrame([(int(c), v.tolist()) for c, v in zip(labels, x)], "cluster int, x array<double>").repartition(4)
    found = labelling_quality(rows, "x")
    assert found.clusters == sorted(set(labels.tolist()))
    assert found.separation == pytest.approx(_silhouette(x, labels))
    assert found.inertia == pytest.approx(sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in set(labels)))


def test_quality_of_one_cluster_of_equal_rows_and_of_none(spark):
    rows = spark.createDataFrame([(0, [1.0]), (0, [1.0]), (1, [1.0]), (1, [1.0])], "cluster int, x array<double>")
    assert labelling_quality(rows, "x").separation == 0
    one = labelling_quality(rows.where("cluster = 0"), "x")
    assert (one.separation, one.inertia, one.sizes) == (None, 0, [2])
    none = labelling_quality(rows.where("cluster > 5"), "x")
    assert (none.separation, none.inertia, none.sizes) == (None, 0, [])


def test_clusters_that_lose_all_rows_start_again(spark):
    points = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate((0, 1, 10, 11, 20, 21))], "id long, x array<double>")
    found = km.kmeans(points, "x", "id", k=3, starts=[[0.0], [1e6], [2e6]])
    sizes = km.assign(points, "x", found).groupBy("cluster").count().collect()
    assert len(sizes) == 3


def test_sweep_reproduces_from_its_centres(spark, tiny):
    rows = studies.segment_count_sweep(spark, tiny).toPandas()
    points = studies._complete_points(Stages(spark, tiny, "test_sweep"), "base_items").toPandas()
    x = np.stack(points["_x"])
    for k, group in rows.groupby("k"):
        group = group.sort_values("cluster")
        labels = km.nearest_np(x, np.stack(group["centre"]))
        assert np.bincount(labels, minlength=k).tolist() == group["n_customers"].tolist() and len(group) == k
        assert group["separation"].iloc[0] == pytest.approx(_silhouette(x, labels))
        assert [points["customer_id"][labels == c].min() for c in range(k)] == sorted(points["customer_id"][labels == c].min() for c in range(k))
    assert set(rows[rows["chosen"]]["k"]) == {rows.sort_values(["separation", "k"], ascending=[False, True])["k"].iloc[0]}


def test_run_quality_covers_the_catalogue(spark, tiny):
    rows = studies.segment_quality(spark, tiny).collect()
    assert {r["run_id"] for r in rows} == {r[0] for r in spark.read.parquet(f"{tiny}/run_catalog.parquet").select("run_id").collect()}
    assert all(r["separation"] is None or -1 <= r["separation"] <= 1 for r in rows)


def test_spelling_of_region_and_channel_changes_no_feature(spark):
    base = spark.createDataFrame([(i, *[float(i * (m + 1)) for m in range(8)]) for i in range(1, 5)],
                                 "customer_id long, " + ", ".join(f"{m} double" for m in BASE_MEASURES))
    schema = "customer_id long, age int, region string, channel string"
    plain = [(1, 30, "north", "web"), (2, None, "wales", None), (3, 50, "north", None), (9, 90, "mars", "web")]
    spelt = [(1, 30, " North ", "WEB "), (2, None, "WALES", " "), (3, 50, "\tnorth", None), (9, 90, "mars", "web")]
    a, b = ({r["customer_id"]: r for r in studies.demographic_features(
        studies.with_demographics(base, spark.createDataFrame(rows, schema))).collect()} for rows in (plain, spelt))
    assert a == b and set(a) == {1, 2, 3, 4}
    assert len(a[1]["_x"]) == 8 + 1 + 2 + 1  # "mars" belongs to no customer
    assert a[4]["region"] is None and a[4]["_x"][8] == 0 and a[2]["_x"][8] == 0


def test_all_customers_get_a_segment_with_demographics(spark, odd):
    found = studies.segment_with_demographics(spark, odd).toPandas()
    assert found["customer_id"].is_unique and set(found["cluster"]) == {0, 1, 2}


def test_a_saved_model_places_its_own_customers_and_each_alone(spark, tiny, tmp_path):
    stages = Stages(spark, tiny, "test_model")
    labels = stages.base().selectExpr("customer_id", "int(customer_id % 2) * 3 AS run_label")
    scoring.save_model(stages, labels, f"{tmp_path}/model")
    lines = stages.cleaned()
    found = {r[0]: r for r in scoring.score(lines, f"{tmp_path}/model").collect()}
    points = studies._complete_points(stages, "base_items").toPandas()
    x, odd_ids = np.stack(points["_x"]), points["customer_id"] % 2 == 1
    distance = np.sqrt(km.squared_distances(x, np.stack([x[~odd_ids].mean(0), x[odd_ids].mean(0)])))
    for key, d in zip(points["customer_id"], distance):
        assert found[key]["cluster"] == (0, 3)[d.argmin()] and found[key]["distance"] == pytest.approx(d.min())
    one = points["customer_id"][0]
    assert scoring.score(lines.where(f"customer_id = {one}"), f"{tmp_path}/model").collect() == [found[one]]
