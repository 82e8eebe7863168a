"""Exactly-once tables for ``foreachBatch`` whose cost follows the batch, not the table.

Each micro-batch writes only its own changes.  Readers merge them; every
``SNAPSHOT_BATCHES`` batches the merged table is written as a snapshot, from which
later reads start.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same input.  Changes and snapshots are written under that id,
so a replay rewrites them, and nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.versioned import VersionedTable

SNAPSHOT_BATCHES = 100


class ChangeTable:
    """A table kept as the changes of each batch; call it with a batch and its id."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], snapshot_batches: int = SNAPSHOT_BATCHES):
        self.spark, self.keys, self.snapshot_batches = spark, list(keys), snapshot_batches
        self.changes, self.snapshots = VersionedTable(spark, f"{path}/changes"), VersionedTable(spark, f"{path}/snapshots")

    def merged(self, rows: DataFrame) -> DataFrame:
        """One row for each key, from rows of several batches with their ``_batch``; keys may be null."""
        raise NotImplementedError

    def _rows(self, end: int | None = None) -> DataFrame | None:
        """The latest snapshot and all later changes; with ``end``, an earlier snapshot and the changes up to that batch."""
        snapshots = [v for v in self.snapshots.versions() if end is None or v < end]
        start = snapshots[-1] if snapshots else -1
        paths = [self.snapshots.version_path(v) for v in snapshots[-1:]]
        paths += [self.changes.version_path(v) for v in self.changes.versions() if v > start and (end is None or v <= end)]
        return self.merged(self.spark.read.parquet(*paths)) if paths else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.changes.commit(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)
        if (batch_id + 1) % self.snapshot_batches == 0:
            self.snapshots.commit(self._rows(batch_id), batch_id)

    def current(self) -> DataFrame | None:
        """The table after all batches so far; None before the first."""
        rows = self._rows()
        return None if rows is None else rows.drop("_batch")


class LatestRows(ChangeTable):
    """A later batch replaces the rows of equal keys."""

    def merged(self, rows: DataFrame) -> DataFrame:
        others = F.struct(*[c for c in rows.columns if c not in self.keys])
        latest = rows.groupBy(*self.keys).agg(F.max_by(others, "_batch").alias("row"))
        return latest.select(*self.keys, "row.*")


class Sums(ChangeTable):
    """The columns beside the keys are added up over all batches."""

    def merged(self, rows: DataFrame) -> DataFrame:
        measures = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        return rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in measures], F.max("_batch").alias("_batch"))
