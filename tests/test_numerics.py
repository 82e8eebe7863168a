"""Standardization, principal components, k-means and the adjusted Rand index."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from basketlens.operators import agreement, clustering
from basketlens.operators import components as pca
from basketlens.operators.scaling import fit_scaling, scaled_expressions, standardize

from helpers import close


@pytest.fixture(scope="module")
def small(spark):
    rows = [(1, 1.0, 1.0, 5.0), (2, 2.0, 3.0, 5.0), (3, 3.0, 2.0, 5.0), (4, 4.0, 4.0, 5.0)]
    return spark.createDataFrame(rows, "id BIGINT, x DOUBLE, y DOUBLE, c DOUBLE")


def test_population_scaling_and_constant_column(small):
    out = {r["id"]: r for r in standardize(small, ["x", "y", "c"], key="id").collect()}
    xs = [out[i]["x"] for i in range(1, 5)]
    assert np.allclose(xs, [-1.341641, -0.447214, 0.447214, 1.341641], atol=1e-6)
    assert all(out[i]["c"] == 0.0 for i in range(1, 5))


def test_scaling_keeps_nulls(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "id BIGINT, v DOUBLE")
    out = {r["id"]: r["v"] for r in standardize(df, ["v"], key="id").collect()}
    assert out[2] is None and close(out[1], -1.0) and close(out[3], 1.0)


def _arrays(df):
    return df.select("id", F.array("x", "y", "c").alias("f"))


def test_pca_closed_form(spark, small):
    arr = _arrays(small)
    stats = fit_scaling(arr, (), {"f": 3})
    scaled = arr.select("id", scaled_expressions(stats)["f"].alias("s"))
    model = pca.pca_fit(scaled, "s")
    assert np.allclose(model.variances, [2.4, 0.266667, 0.0], atol=1e-6)
    assert np.allclose(model.ratios, [0.9, 0.1, 0.0], atol=1e-6)
    cum = [r["cumulative_ratio"] for r in
           pca.cumulative_variance(pca.variance_table(spark, model)).orderBy("component").collect()]
    assert np.allclose(cum, [0.9, 1.0, 1.0], atol=1e-9)
    scores = {r["id"]: r["scores"] for r in pca.pca_scores(scaled, model, "s", "id").collect()}
    assert np.allclose([scores[i][0] for i in range(1, 5)], [-1.897367, 0, 0, 1.897367], atol=1e-6)
    assert np.allclose([scores[i][1] for i in range(1, 5)], [0, -0.632456, 0.632456, 0], atol=1e-6)
    assert all(scores[i][2] == 0.0 for i in range(1, 5))
    assert pca.variance_at(pca.variance_table(spark, model), 300).count() == 0


def test_pca_matches_numpy_on_random_data(spark):
    rng = np.random.default_rng(7)
    x = rng.poisson(2.0, size=(60, 12)).astype(float)
    x[:, 3] = 1.0  # a constant column
    df = spark.createDataFrame([(i, x[i].tolist()) for i in range(60)], "id BIGINT, f ARRAY<DOUBLE>")
    stats = fit_scaling(df, (), {"f": 12})
    scaled = df.select("id", scaled_expressions(stats)["f"].alias("s"))
    model = pca.pca_fit(scaled, "s")
    xs = np.array([r["s"] for r in scaled.orderBy("id").collect()])
    cov = np.cov(xs, rowvar=False)
    w, _ = np.linalg.eigh(cov)
    assert np.allclose(np.sort(w)[::-1][:12], model.variances, atol=1e-8)
    assert close(float(model.variances.sum()), 11 * 60 / 59)
    for j in range(model.n_components):
        v = model.loadings[:, j]
        assert close(float(np.linalg.norm(v)), 1.0)
        top = np.argmax(np.abs(v))
        assert v[top] > 0
    scores = np.array([r["scores"] for r in pca.pca_scores(scaled, model, "s", "id").orderBy("id").collect()])
    assert np.allclose(np.linalg.norm(scores, axis=1), np.linalg.norm(xs, axis=1), atol=1e-8)
    assert np.allclose(scores.var(axis=0, ddof=1)[:11], model.variances[:11], atol=1e-8)


PLANTED = [(1 + 4 * g + j, float(cx + dx), float(cy + dy))
           for g, (cx, cy) in enumerate([(0, 0), (100, 0), (0, 100)])
           for j, (dx, dy) in enumerate([(-1, -1), (-1, 1), (1, -1), (1, 1)])]


@pytest.mark.parametrize("init", ["k-means++", "k-means||"])
def test_kmeans_recovers_planted_clusters(spark, init):
    df = spark.createDataFrame(PLANTED, "id BIGINT, x DOUBLE, y DOUBLE").select(
        "id", F.array("x", "y").alias("f"))
    result = clustering.kmeans(df, "f", "id", k=3, seed=123, init=init)
    assert result.converged
    labels = {r["id"]: r["cluster"] for r in clustering.assign(df, "f", result).collect()}
    assert [labels[i] for i in range(1, 13)] == [0] * 4 + [1] * 4 + [2] * 4
    cost = sum(min((x - cx) ** 2 + (y - cy) ** 2 for cx, cy in result.centroids) for _, x, y in PLANTED)
    assert close(cost, 24.0)


def test_kmeans_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(300, 4))
    df = spark.createDataFrame([(i, pts[i].tolist()) for i in range(300)], "id BIGINT, f ARRAY<DOUBLE>")
    a = clustering.kmeans(df.repartition(1), "f", "id", k=3, seed=123)
    b = clustering.kmeans(df.repartition(7), "f", "id", k=3, seed=123)
    la = {r["id"]: r["cluster"] for r in clustering.assign(df, "f", a).collect()}
    lb = {r["id"]: r["cluster"] for r in clustering.assign(df, "f", b).collect()}
    assert la == lb
    # Converged: every centroid is the mean of its members.
    for c in range(3):
        members = pts[[i for i in range(300) if la[i] == c]]
        assert np.allclose(members.mean(axis=0), a.centroids[c], atol=1e-9)


ARI_CASES = [
    ([0, 0, 1, 1], [1, 1, 0, 0], 1.0),
    ([0, 0, 1, 2], [0, 0, 1, 1], 4 / 7),
    ([0, 0, 1, 1], [0, 1, 0, 1], -0.5),
    ([0, 0, 0, 0], [0, 1, 2, 3], 0.0),
    ([0, 0, 0, 0], [1, 1, 1, 1], 1.0),
    ([0, 1, 2, 3], [3, 2, 1, 0], 1.0),
]


@pytest.mark.parametrize("a,b,expected", ARI_CASES)
def test_adjusted_rand_index_cases(spark, a, b, expected):
    df = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(a, b))], "id BIGINT, a INT, b INT")
    row = agreement.adjusted_rand_index(df, df, "id", "a", "b").first()
    assert row["n"] == 4 and close(row["ari"], expected, 1e-12)


def test_adjusted_rand_index_needs_exact_products(spark):
    df = spark.range(1_000_000).select(F.col("id"), (F.col("id") % 3).cast("int").alias("g"))
    row = agreement.adjusted_rand_index(df, df, "id", "g", "g").first()
    assert row["n"] == 1_000_000 and row["ari"] == 1.0


def _ari_numpy(a, b):
    from math import comb
    n = len(a)
    cells, ra, rb = {}, {}, {}
    for x, y in zip(a, b):
        cells[(x, y)] = cells.get((x, y), 0) + 1
        ra[x] = ra.get(x, 0) + 1
        rb[y] = rb.get(y, 0) + 1
    i = sum(comb(v, 2) for v in cells.values())
    sa = sum(comb(v, 2) for v in ra.values())
    sb = sum(comb(v, 2) for v in rb.values())
    t = comb(n, 2)
    den = (sa + sb) * t - 2 * sa * sb
    return 1.0 if den == 0 else 2 * (i * t - sa * sb) / den


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 4)), min_size=2, max_size=40))
def test_adjusted_rand_index_properties(spark, pairs):
    a = [p[0] for p in pairs]
    b = [p[1] for p in pairs]
    df = spark.createDataFrame([(i, x, y, 10 - y) for i, (x, y) in enumerate(pairs)],
                               "id BIGINT, a INT, b INT, b2 INT")
    ab = agreement.adjusted_rand_index(df, df, "id", "a", "b").first()["ari"]
    ba = agreement.adjusted_rand_index(df, df, "id", "b", "a").first()["ari"]
    renamed = agreement.adjusted_rand_index(df, df, "id", "a", "b2").first()["ari"]
    expected = _ari_numpy(a, b)
    assert close(ab, expected, 1e-12) and close(ba, ab, 1e-12) and close(renamed, ab, 1e-12)
