"""Nearest customers against all pairs.  The customers are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.operators.lookalikes import lookalikes


@pytest.mark.parametrize("leaf", [5000, 300])
def test_at_least_nine_in_ten_neighbours_are_right(spark, leaf):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 128))[rng.integers(0, 40, 1500)] + rng.normal(size=(1500, 128)) * rng.exponential(size=(1500, 1))
    x[:400] = x[0]  # very many equal customers
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "customer_id long, x array<double>").repartition(4).checkpoint()
    found = lookalikes(points, "x", leaf=leaf).toPandas()
    assert len(found) == 15_000 and not found.duplicated(["customer_id", "neighbour_id"]).any()
    assert (found.customer_id != found.neighbour_id).all()
    distance = np.sqrt(((x[found.customer_id] - x[found.neighbour_id]) ** 2).sum(axis=1))
    assert np.allclose(found.distance, distance)
    gram = (x ** 2).sum(axis=1)
    every = np.sqrt(np.maximum(gram[:, None] + gram - 2 * x @ x.T, 0))
    np.fill_diagonal(every, np.inf)
    tenth = np.sort(every, axis=1)[:, 9]
    right = (found.distance <= tenth[found.customer_id] * (1 + 1e-9) + 1e-6).mean()
    assert right == 1 if leaf > len(x) else right >= 0.9
    assert found.sort_values(["customer_id", "rank"]).groupby("customer_id").distance.apply(lambda d: d.is_monotonic_increasing).all()


def test_few_customers_have_fewer_neighbours(spark):
    points = spark.createDataFrame([(i, [float(i)]) for i in range(3)], "customer_id long, x array<double>")
    assert lookalikes(points, "x").count() == 6 and lookalikes(points.limit(1), "x").count() == 0 == lookalikes(points.limit(0), "x").count()
