"""The stage tables of the segmentation job, built once and reused.

The job's stages are cleaned lines, the per-customer item line counts, the
base table, the top-item matrix and the component scores.  Each is written as a Parquet table below the job's
folder and read back, so later stages start from files on shared storage
instead of recomputing a long lineage, and a lost executor costs at most the
stage in progress.

Each run has its own folder.  With ``resume=True`` the folder belongs to the
input instead: it is named after the size and time of the files of the invoice
lines, so changed input is never answered from old tables.  A stage whose table was completely written before (its
``_SUCCESS`` marker exists) is reused instead of rebuilt; a stage stopped
half-way has no marker and is rebuilt, so no partial table is ever read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import BASE_MEASURES, CUSTOMER_ID
from basketlens.operators import components as pca_ops
from basketlens.operators import items as item_ops
from basketlens.operators.customers import base_table_from, cart_sums, item_line_counts
from basketlens.operators.scaling import fit_scaling, scaled_expressions
from basketlens.plans.common import cleaned_lines, write_parquet
from basketlens.session import job_dir, new_dir
from basketlens.sources.tables import INVOICE_LINES, table_path

WHITEN_FLOOR = 1e-12


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marker = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(marker.getFileSystem(conf).exists(marker))


def input_tag(spark: SparkSession, data_dir: str) -> str:
    """A short name that changes when the files of the invoice lines do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, INVOICE_LINES))
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in system.listStatus(path))
    return hashlib.sha1(repr(files).encode()).hexdigest()[:16]


class Stages:
    """Lazily built, written-once stage tables of one job over one dataset."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str, resume: bool = False,
                 n_items: int = item_ops.TOP_ITEMS):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = (f"{job_dir(spark, job, data_dir)}/{input_tag(spark, data_dir)}" if resume
                       else new_dir(spark, job))
        self.resume = resume
        self.n_items = n_items
        self._tables: dict[str, DataFrame] = {}
        self._pca: pca_ops.PcaModel | None = None
        self._codes: list[str] | None = None
        self._item_scaled: DataFrame | None = None
        self.built: list[str] = []
        self.reused: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._tables:
            path = self.path(name)
            if self.resume and is_complete(self.spark, path):
                self._tables[name] = self.spark.read.parquet(path)
                self.reused.append(name)
            else:
                self._tables[name] = write_parquet(build(), path)
                self.built.append(name)
        return self._tables[name]

    # ---------------------------------------------------------------- stages

    def cleaned(self) -> DataFrame:
        if self.resume:
            return self.table("cleaned_lines", lambda: cleaned_lines(self.spark, self.data_dir))
        return cleaned_lines(self.spark, self.data_dir)

    def item_line_counts(self) -> DataFrame:
        """``(customer, code, n_lines)``, null codes kept: shared by base and items.

        Where a job needs the base table and the item matrix, both derive from
        these counts, so the lines are read once for them instead of three times.
        """
        return self.table("item_line_counts",
                          lambda: item_line_counts(self.cleaned(), keep_null_codes=True))

    def base(self) -> DataFrame:
        return self.table("base", lambda: base_table_from(cart_sums(self.cleaned()),
                                                          self.item_line_counts()))

    def codes(self) -> list[str]:
        """The top item codes by rank, at most ``n_items``."""
        if self._codes is None:
            counts = self._tables.get("item_line_counts")
            popularity = (item_ops.item_popularity(self.cleaned()) if counts is None
                          else item_ops.popularity_from_counts(counts))
            self._codes = item_ops.collect_top_codes(item_ops.top_items(popularity, self.n_items))
        return self._codes

    def items(self) -> DataFrame:
        """The item matrix, from the item counts if the base table has left them, else from the lines."""
        def build() -> DataFrame:
            counts = self._tables.get("item_line_counts")
            return (item_ops.item_count_arrays(self.cleaned(), self.codes()) if counts is None
                    else item_ops.item_arrays_from_counts(counts, self.codes()))
        return self.table("items", build)

    def n_item_columns(self) -> int:
        row = self.items().agg(F.max(F.size("item_counts"))).first()
        return int(row[0] or 0)

    def item_scaled(self) -> DataFrame:
        if self._item_scaled is None:
            items = self.items()
            stats = fit_scaling(items, (), {"item_counts": self.n_item_columns()})
            expr = scaled_expressions(stats)["item_counts"]
            self._item_scaled = items.select(CUSTOMER_ID, expr.alias("item_scaled"))
        return self._item_scaled

    def pca(self) -> pca_ops.PcaModel:
        if self._pca is None:
            self._pca = pca_ops.pca_fit(self.item_scaled(), "item_scaled")
        return self._pca

    def components(self) -> DataFrame:
        """Scores of every customer; with fewer items than asked for, the missing scores are 0."""
        def build() -> DataFrame:
            scores = pca_ops.pca_scores(self.item_scaled(), self.pca(), "item_scaled", CUSTOMER_ID)
            missing = F.array_repeat(F.lit(0.0), self.n_items - self.pca().n_features)
            return scores.withColumn("scores", F.concat("scores", missing))
        return self.table("components", build)

    # ----------------------------------------------------------- joined views

    def base_with_items(self) -> DataFrame:
        return item_ops.base_with_items(self.base(), self.items())

    def base_with_components(self) -> DataFrame:
        return (item_ops.join_arrays(self.base(), self.components(), "left")
                .select(CUSTOMER_ID, *BASE_MEASURES, "scores"))
