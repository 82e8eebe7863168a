"""Readers for the Parquet tables a deployment keeps in one folder.

Each table is stored as ``<data_dir>/<name>.parquet``.  Reading through
``spark.read.parquet`` keeps predicate pushdown and column pruning, so a job
that needs four columns of the invoice lines only reads those four.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINES = "invoice_lines"
INVOICE_FILES = "invoice_files"
SEGMENT_RUNS = "segment_runs"
RUN_CATALOG = "run_catalog"


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_LINES)


def invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INVOICE_FILES)


def segment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SEGMENT_RUNS)


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RUN_CATALOG)
