"""Shared plumbing of the jobs: reading the tables and writing stage outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators.cleaning import clean_lines
from basketlens.session import new_dir
from basketlens.sources import tables


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.invoice_lines(spark, data_dir)


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(raw_lines(spark, data_dir))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back.

    The read-back cuts the lineage: later stages start from the written files,
    which live on shared storage and survive the loss of any executor.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_stage(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write one named output of this run of ``job``; read it back."""
    return write_parquet(df, f"{new_dir(spark, job)}/{name}")
