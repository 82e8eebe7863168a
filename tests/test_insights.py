"""Returns, baskets, rhythm, scores and the tree of segments against plain loops.  All lines here are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import baskets, habits, hierarchy
from basketlens.plans import segmentation
from basketlens.plans.features import standardize_base_items

from helpers import rows

START = datetime(2025, 1, 1)
SCHEMA = "customer_id long, stock_code string, invoice_no string, invoice_ts timestamp, quantity int"


@pytest.fixture(scope="module")
def made():
    rng = np.random.default_rng(6)
    lines = [(int(c), str(s), f"{n}", START + timedelta(hours=int(n)), int(q)) for c, s, n, q in zip(
        rng.integers(1, 5, 900), rng.choice(["A", "B", "b "], 900), rng.integers(0, 300, 900), rng.integers(-6, 7, 900))]
    return lines + lines[:40] + [(9, "A", None, START, -3), (9, "A", None, START, 2), (9, None, "1", START, -1), (9, "A", "1", START, None)]


@pytest.fixture(scope="module")
def lines(spark, made):
    return spark.createDataFrame(made, SCHEMA).repartition(4)


def test_items_bought_together_are_all_sets_that_enough_carts_hold(spark):
    rng = np.random.default_rng(2)
    carts = [{f"i{x}" for x in np.flatnonzero(rng.random(12) < rng.choice([0.1, 0.4]))} for _ in range(700)]
    made = [(1, item, str(n), START, 1) for n, cart in enumerate(carts) for item in [*cart, *sorted(cart)[:1], None]]
    found = baskets.items_bought_together(spark.createDataFrame(made, SCHEMA)).collect()
    counts = Counter(s for cart in carts for k in range(1, len(cart) + 1) for s in combinations(sorted(cart), k))
    wanted = {s: n for s, n in counts.items() if n >= 7 and len(s) > 1}
    assert {tuple(r["items"]): r["n_carts"] for r in found} == wanted
    for r in found:
        chance = np.prod([counts[(i,)] / 700 for i in r["items"]])
        assert r["support"] == r["n_carts"] / 700 and r["lift"] == pytest.approx(r["support"] / chance)
    assert baskets.items_bought_together(spark.createDataFrame([(1, "a", "1", START, 1), (1, "b", "1", START, 1)], SCHEMA)).count() == 0


def test_a_visit_ends_after_a_full_day(spark):
    hours = [0, 23, 46, 70, 200]
    made = [(1, "A", "1", START + timedelta(hours=h), 1) for h in hours] + [(2, "A", "1", START, 1), (3, "A", "1", START, -1)]
    found = {r["customer_id"]: r for r in habits.purchase_rhythm(spark.createDataFrame(made, SCHEMA)).collect()}
    assert set(found) == {1, 2} and (found[1]["n_visits"], found[1]["longest_gap_days"], found[1]["overdue"]) == (3, 130 / 24, False)
    assert (found[2]["n_visits"], found[2]["mean_gap_days"], found[2]["overdue"]) == (1, None, None)


def test_tree_merges_what_adds_least(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(size=(n, 3)) + rng.normal(size=3) * 4 for n in (1, 4, 2, 6, 3, 1, 5)]
    nodes = hierarchy.ward_tree([len(g) for g in groups], [g.mean(axis=0).tolist() for g in groups])

    def spread(g):
        return ((g - g.mean(axis=0)) ** 2).sum()

    alive = dict(enumerate(groups))
    for node, left, right, size, centre, added in nodes[len(groups):]:
        costs = {(a, b): spread(np.vstack([alive[a], alive[b]])) - spread(alive[a]) - spread(alive[b]) for a, b in combinations(alive, 2)}
        assert left < right and costs[left, right] == pytest.approx(min(costs.values())) == pytest.approx(added)
        alive[node] = np.vstack([alive.pop(left), alive.pop(right)])
        assert size == len(alive[node]) and np.allclose(centre, alive[node].mean(axis=0))
    assert len(alive) == 1


@pytest.mark.parametrize("feature_set", ["base_items", "base_components", "items", "components"])
@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_segments_obey_the_law_of_k_means(spark, request, folder, feature_set):
    stages = segmentation.Stages(spark, request.getfixturevalue(folder), "segment-law")
    table, _, _ = segmentation.feature_table(stages, feature_set)
    found = segmentation.segment(stages, feature_set).segments
    joined = table.select("customer_id", F.col(segmentation.FEATURES).alias("x")).join(found.select("customer_id", "cluster"), "customer_id").toPandas()
    assert len(joined) == table.count()
    complete = joined.x.map(lambda v: not any(e is None or e != e for e in v))
    assert (joined.cluster.notna() == complete).all()
    own = joined[complete]
    x, cluster = np.array([list(map(float, v)) for v in own.x]), own.cluster.astype(int).to_numpy()
    centres = np.array([x[cluster == c].mean(axis=0) for c in range(cluster.max() + 1)])
    distance = np.sqrt(((x[:, None] - centres) ** 2).sum(axis=2))
    assert (distance[np.arange(len(x)), cluster] <= distance.min(axis=1) * (1 + 1e-6) + 1e-9).all()
    assert own.groupby("cluster").customer_id.min().is_monotonic_increasing
