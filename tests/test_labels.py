"""Merging the label history of segmentation runs."""

from __future__ import annotations

import datetime as dt

from basketlens.operators import labels as lab
from basketlens.sources.versioned import VersionedTable

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _t(h):
    return T0 + dt.timedelta(hours=h)


HISTORY = [
    ("r1", 1, 0, _t(0)),
    ("r1", 1, 2, _t(5)),      # correction wins by time
    ("r1", 2, 1, _t(1)),
    ("r1", 2, 1, _t(1)),      # exact repeat
    ("r1", 3, 0, _t(2)),
    ("r1", 3, 1, _t(2)),      # tie on time: greater cluster wins
    ("r1", 4, None, _t(3)),
    ("r1", 4, 2, _t(3)),      # tie on time: null loses
    ("r2", 1, None, _t(9)),   # winning null: no label
    ("r2", 1, 1, _t(4)),
    ("r2", 2, 0, _t(4)),
]


def test_latest_labels_rules(spark):
    df = spark.createDataFrame(HISTORY, "run_id STRING, customer_id BIGINT, cluster INT, assigned_at TIMESTAMP")
    got = {(r["run_id"], r["customer_id"]): r["cluster"] for r in lab.latest_labels(df).collect()}
    assert got == {("r1", 1): 2, ("r1", 2): 1, ("r1", 3): 1, ("r1", 4): 2, ("r2", 1): None, ("r2", 2): 0}
    cur = {(r["run_id"], r["customer_id"]) for r in lab.current_labels(df).collect()}
    assert ("r2", 1) not in cur and len(cur) == 5


def test_merge_is_idempotent_and_order_free(spark, scratch):
    df = spark.createDataFrame(HISTORY, "run_id STRING, customer_id BIGINT, cluster INT, assigned_at TIMESTAMP")
    once = sorted(tuple(r) for r in lab.latest_labels(df).collect())
    twice = sorted(tuple(r) for r in lab.latest_labels(lab.latest_labels(df)).collect())
    assert once == twice
    table = VersionedTable(spark, f"{scratch}/labels-merge")
    for part in (HISTORY[6:], HISTORY[:6]):
        new = spark.createDataFrame(part, df.schema)
        cur = table.current()
        rows = new if cur is None else cur.unionByName(new)
        table.commit(lab.latest_labels(rows))
    assert sorted(tuple(r) for r in table.current().collect()) == once
    assert table.versions() == [0, 1]


def test_run_overview_counts(spark):
    df = spark.createDataFrame(HISTORY, "run_id STRING, customer_id BIGINT, cluster INT, assigned_at TIMESTAMP")
    cat = spark.createDataFrame([("r1", 3, "items", _t(0), "  note "), ("r3", 3, "items", _t(1), None)],
                                "run_id STRING, k INT, feature_set STRING, started_at TIMESTAMP, note STRING")
    got = {r["run_id"]: r for r in lab.run_overview(cat, df).collect()}
    assert got["r1"]["n_labelled"] == 4 and got["r1"]["n_corrected"] == 2 and got["r1"]["note"] == "note"
    assert got["r3"]["n_labelled"] == 0 and got["r3"]["n_corrected"] == 0 and got["r3"]["note"] is None
    assert lab.latest_run(cat) == "r3"
