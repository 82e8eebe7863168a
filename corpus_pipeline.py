"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before it kept and returns those
that go on, with the columns of ``documents``; mixing adds their ``position`` in the
training run.  The last returns the places of their tokens in the training
sequences, which follow that position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.llm import exact_copies, jobs, mixing, near_copies, packing, quality, tokens
from basketlens.session import new_dir
from basketlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return quality.keep_good(docs, jobs.quality_model(spark, docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, cut and order the documents by the sources' weights over the training run."""
    return mixing.mixed_documents(docs, position_col="position")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document's tokens their places in the training sequences, in order of training."""
    packed = packing.pack_in_order(docs, tokens.tokenizer_path(jobs.BYTE_VOCABULARY))
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
