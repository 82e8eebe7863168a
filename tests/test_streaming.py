"""Streaming jobs: results equal the batch jobs after a stop and restart."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators import items, labels, profiling
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.customers import base_table
from basketlens.sources import export_files as ex
from basketlens.streaming import files as stream_files
from basketlens.streaming import labels as stream_labels
from basketlens.streaming import lines as stream_lines
from basketlens.streaming.sinks import LatestRows, Sums

from helpers import rows


def _legs(spark, df, order_col, folder, start, n=4):
    """Land ``df`` as ``n`` files in ``order_col`` order; run two legs with a restart."""
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col)))
    slices = [ranked.filter(F.col("_slice") == i + 1).drop("_slice") for i in range(n)]
    half = max(1, n // 2)
    for leg in (range(0, half), range(half, n)):
        for i in leg:
            slices[i].coalesce(1).write.parquet(f"{folder}/landing/slice={i:03d}")
        stream = (spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(f"{folder}/landing"))
        start(stream).awaitTermination()


@pytest.fixture()
def folder(scratch):
    return f"{scratch}/stream-{uuid.uuid4().hex[:8]}"


def test_clean_lines_stream(spark, tiny, folder):
    raw = spark.read.parquet(f"{tiny}/invoice_lines.parquet")
    _legs(spark, raw, "loaded_at", folder,
          lambda s: stream_lines.start_clean_lines(s, f"{folder}/out", f"{folder}/ckpt"))
    assert rows(spark.read.parquet(f"{folder}/out")) == rows(clean_lines(raw))


def test_count_streams(spark, tiny, folder):
    raw = spark.read.parquet(f"{tiny}/invoice_lines.parquet")
    countries = LatestRows(spark, f"{folder}/countries", ["country"], snapshot_batches=3)
    _legs(spark, raw, "loaded_at", folder,
          lambda s: stream_lines.start_country_counts(s, countries, f"{folder}/ckpt"))
    assert rows(countries.current()) == rows(profiling.country_line_counts(raw))


def test_item_popularity_stream(spark, odd, folder):
    raw = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    table = LatestRows(spark, f"{folder}/items", ["stock_code"])
    _legs(spark, raw, "loaded_at", folder,
          lambda s: stream_lines.start_item_popularity(s, table, f"{folder}/ckpt"))
    assert rows(table.current()) == rows(items.item_popularity(clean_lines(raw)))


def test_customer_base_stream(spark, odd, folder):
    raw = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    _legs(spark, raw, "loaded_at", folder,
          lambda s: stream_lines.start_customer_base(s, f"{folder}/state", f"{folder}/ckpt"))
    got = stream_lines.customer_base(spark, f"{folder}/state")
    assert rows(got) == rows(base_table(clean_lines(raw)))


def test_batches_write_only_their_changes_and_may_run_again(spark, folder):
    table = Sums(spark, folder, ["key"], snapshot_batches=3)
    assert table.current() is None
    batches = [[("a", i), (None, 1), (f"only {i}", 2)] for i in range(8)]
    for i, batch in enumerate(batches):
        for _ in range(1 + i % 2):  # every other batch runs again, one of them with a snapshot
            table(spark.createDataFrame(batch, "key string, n long"), i)
        assert spark.read.parquet(table.changes.version_path(i)).count() == 3
    assert table.snapshots.versions() == [2, 5]
    assert {r["key"]: r["n"] for r in table.current().collect()} == {"a": 28, None: 8, **{f"only {i}": 2 for i in range(8)}}


def test_label_stream(spark, odd, folder):
    runs = spark.read.parquet(f"{odd}/segment_runs.parquet")
    table = LatestRows(spark, f"{folder}/labels", ["run_id", "customer_id"], snapshot_batches=2)
    _legs(spark, runs, "assigned_at", folder,
          lambda s: stream_labels.start_label_merge(s, table, f"{folder}/ckpt"))
    assert rows(table.current()) == rows(labels.latest_labels(runs))


def test_export_file_stream(spark, tiny, folder):
    files = spark.read.parquet(f"{tiny}/invoice_files.parquet")
    _legs(spark, files, "file_name", folder,
          lambda s: stream_files.start_export_load(s, f"{folder}/typed", f"{folder}/bad", f"{folder}/ckpt"),
          n=1)
    parsed = ex.parse_export_lines(files)
    assert rows(stream_files.read_appended(spark, f"{folder}/typed")) == rows(ex.good_lines(parsed))
