"""Jobs over the raw CSV export lines: load, quarantine, summarize, aggregate.

The parse runs once per job and is written as one table partitioned by
outcome (``status=loaded`` / ``status=rejected``); the typed lines and the
quarantine are the two partitions, so both come from a single pass and a
single write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.columns import LINE_COLUMNS, RAW_COLUMNS
from basketlens.operators import items as item_ops
from basketlens.operators import profiling
from basketlens.operators.cleaning import clean_lines
from basketlens.operators.customers import base_table
from basketlens.plans.common import cleaned_lines, write_parquet
from basketlens.plans.stages import Stages
from basketlens.session import new_dir
from basketlens.sources import export_files as ex
from basketlens.sources import tables
from basketlens.sources.csv_io import LINE_TYPES, read_numbered_csv, read_transactions, typed_columns, write_transactions
from basketlens.sources.csv_records import FILE, FIRST_LINE


class ExportLoad:
    """The parsed export lines of one dataset, written once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_dir(spark, job)
        self._parsed: DataFrame | None = None

    def files(self) -> DataFrame:
        return tables.invoice_files(self.spark, self.data_dir)

    def parsed(self) -> DataFrame:
        if self._parsed is None:
            parsed = ex.parse_export_lines(self.files()).withColumn(
                "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")))
            path = f"{self.folder}/parsed"
            parsed.write.mode("overwrite").partitionBy("status").parquet(path)
            self._parsed = self.spark.read.parquet(path)
        return self._parsed

    def loaded(self) -> DataFrame:
        return ex.good_lines(self.parsed().filter(F.col("status") == "loaded"))

    def rejected(self) -> DataFrame:
        return ex.rejected_lines(self.parsed().filter(F.col("status") == "rejected"))

    def cleaned(self) -> DataFrame:
        """Loaded lines of known customers with integer key and sales."""
        return _clean_export(self.loaded())


def _clean_export(loaded: DataFrame) -> DataFrame:
    cleaned = clean_lines(loaded)
    return cleaned.select("file_name", "line_no", *LINE_COLUMNS, "sales")


def load_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of the export files; bad lines are quarantined alongside."""
    return ExportLoad(spark, data_dir, "load_invoice_files").loaded()


def invoice_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export lines set aside as bad, with the first rule they failed."""
    return ExportLoad(spark, data_dir, "invoice_file_rejects").rejected()


def file_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header, data lines, loaded and rejected counts."""
    load = ExportLoad(spark, data_dir, "file_load_summary")
    return ex.file_summary(load.files(), load.parsed())


def file_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per loaded column of the export lines, before cleaning."""
    loaded = ExportLoad(spark, data_dir, "file_null_counts").loaded()
    return profiling.null_counts(loaded, [c for _, c in ex.EXPORT_COLUMNS])


def clean_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded export lines of known customers with sales, written as CSV and read back."""
    load = ExportLoad(spark, data_dir, "clean_export_lines")
    path = f"{load.folder}/cleaned_lines"
    write_transactions(load.cleaned(), path)
    types = dict(LINE_TYPES, customer_id="long", line_no="int")
    back = read_transactions(spark, path, missing_tokens=None, types=types)
    return back.select("file_name", "line_no", *LINE_COLUMNS, "sales")


def base_table_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table of the export lines alone, written as a table."""
    load = ExportLoad(spark, data_dir, "base_table_from_files")
    return write_parquet(base_table(load.cleaned()), f"{load.folder}/base")


def customer_base_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One base table over the loaded invoice lines and the export lines together."""
    load = ExportLoad(spark, data_dir, "customer_base_all_sources")
    both = (cleaned_lines(spark, data_dir).select(*LINE_COLUMNS, "sales")
            .unionByName(load.cleaned().select(*LINE_COLUMNS, "sales")))
    return write_parquet(base_table(both), f"{load.folder}/base")


def active_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending-and-items feature rows of customers found in the export lines."""
    load = ExportLoad(spark, data_dir, "active_features")
    features = Stages(spark, data_dir, "active_features").base_with_items()
    return item_ops.active_features(features, load.cleaned())


def monthly_exports(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV exports in the folders ``month=...`` below ``path``, with the line on which it begins.

    Item texts may run over several lines.  All text is taken as written, so ``NA`` is a value.
    """
    lines = read_numbered_csv(spark, path)
    return lines.select(F.regexp_extract(FILE, "/month=([^/]+)/", 1).alias("month"), F.col(FIRST_LINE).alias("first_line"),
                        *typed_columns(RAW_COLUMNS, missing_tokens=None))
