"""Segments followed over successive runs, against every possible pairing and on small made-up runs."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import permutations
from time import perf_counter

from basketlens.operators import labels as lab


def test_matching_is_the_best_of_all_pairings():
    draw = random.Random(4)
    for _ in range(200):
        clusters, segments = range(draw.randint(1, 4)), draw.sample(range(7), draw.randint(1, 4))
        shared = {(c, s): draw.randint(0, 2) for c in clusters for s in segments}
        blank = [None] * max(0, len(clusters) - len(segments))
        pairings = set(permutations([*segments, *blank], len(clusters)))
        best = min(pairings, key=lambda p: (-sum(shared.get((c, s), 0) for c, s in enumerate(p)),
                                            [99 if s is None else s for s in p]))
        assert lab.match_clusters(clusters, segments, shared) == {c: s for c, s in enumerate(best) if s is not None}


def test_many_segments_are_matched_in_no_time():
    draw = random.Random(9)
    wanted = dict(zip(range(50), draw.sample(range(60), 50)))
    shared = {(c, s): 500 if wanted[c] == s else draw.randint(0, 9) for c in range(50) for s in range(60)}
    start = perf_counter()
    assert lab.match_clusters(range(50), range(60), shared) == wanted
    assert perf_counter() - start < 5


def test_customers_are_followed_over_runs(spark):
    day = lambda n: datetime(2026, 1, n)
    catalog = spark.createDataFrame([("r1", "items", day(1)), ("r2", "items", day(2)), ("r3", "items", day(3)), ("x", "other", day(2))],
                                    "run_id string, feature_set string, started_at timestamp")
    runs = {"r1": {1: 0, 2: 0, 3: 1, 4: 1}, "r2": {1: 1, 2: 1, 3: 0, 4: 2, 5: 0}, "r3": {1: 0, 3: 0, 5: 1}, "x": {1: 3}}
    labels = spark.createDataFrame([(r, c, k, day(4)) for r, of in runs.items() for c, k in of.items()],
                                   "run_id string, customer_id long, cluster int, assigned_at timestamp")
    found = {(r["run_id"], r["customer_id"]): (r["segment"], r["previous_segment"], r["moved"])
             for r in lab.segment_moves(catalog, labels).collect()}
    assert found == {
        ("r1", 1): (0, None, None), ("r1", 2): (0, None, None), ("r1", 3): (1, None, None), ("r1", 4): (1, None, None),
        ("r2", 1): (0, 0, False), ("r2", 2): (0, 0, False), ("r2", 3): (1, 1, False), ("r2", 4): (2, 1, True), ("r2", 5): (1, None, None),
        ("r3", 1): (0, 0, False), ("r3", 3): (0, 1, True), ("r3", 5): (1, 1, False), ("x", 1): (3, None, None)}
