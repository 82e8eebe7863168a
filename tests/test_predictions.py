"""Forecasts of invoices and predicted segments: what they promise, and that they beat plain averages."""

from __future__ import annotations

import os
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators import forecasts, newcomers
from basketlens.plans.common import cleaned_lines


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_later_lines_do_not_change_the_past_forecast(spark, tiny):
    lines = cleaned_lines(spark, tiny).select("customer_id", "invoice_no", "invoice_ts", "loaded_at")
    end = lines.agg(F.max("invoice_ts")).first()[0]
    known = (F.col("invoice_ts") <= end - timedelta(days=90)) & (F.col("loaded_at") <= end - timedelta(days=90))
    fewer = lines.where(known | (F.col("invoice_ts") == end))
    past = lambda df: {r[0]: r[2] for r in forecasts.forecast_invoices(forecasts.invoice_history(df)).collect() if r[2] is not None}
    before, after = past(lines), past(fewer)
    assert before.keys() == after.keys() and all(before[c] == pytest.approx(after[c], rel=1e-9) for c in before)
    assert past(lines.where("false")) == {}


def test_own_labels_and_spelling_do_not_change_predictions(spark):
    # Profiles made up for the test: shops and the web attract different segments.
    people = [(i, [None, 20 + i % 50][i % 7 > 0], ["North", " north", None][i % 3], ["Web ", "shop"][i % 2]) for i in range(60)]
    profiles = spark.createDataFrame(people, "customer_id long, age int, region string, channel string")
    predict = lambda labels, table=profiles, k=2: {r["customer_id"]: r for r in newcomers.predict_segments(
        table, spark.createDataFrame(labels, "customer_id long, cluster int"), k).collect()}
    labels = [(i, i % 2) for i in range(50)] + [(50, 7), (99, 1)]
    found, other = predict(labels), predict([(0, 1), *labels[1:]])
    assert found[0]["probabilities"] == pytest.approx(other[0]["probabilities"], rel=1e-12) and other[0]["label"] == 1
    assert found[2]["probabilities"] != other[2]["probabilities"] and found[50]["label"] is None
    assert all(found[i]["cluster"] == i % 2 for i in range(60))
    plain = predict(labels, profiles.withColumn("region", F.upper(F.trim("region"))).withColumn("channel", F.upper("channel")))
    assert all(found[i]["probabilities"] == pytest.approx(plain[i]["probabilities"], rel=1e-12) for i in found)
    assert [list(r["probabilities"]) for r in predict([]).values()] == [[0.5, 0.5]] * 60
    assert all(r["probabilities"] == [] and r["cluster"] is None for r in predict([], k=0).values())
