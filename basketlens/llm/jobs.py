"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm import (boilerplate, exact_copies, filter_audit, language_model, licenses, mixing, near_copies, packing,
                            passages, quality, tokens, vector_search, whitening)
from basketlens.llm.texts import stored
from basketlens.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def fold(doc_id: str | Column, folds: int) -> Column:
    """One of ``folds`` parts of the documents, by a checksum of the id."""
    return F.crc32((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string").cast("binary")) % folds


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return fold(doc_id, 5) == 0


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> quality.AdditiveModel:
    """The quality model learnt from the folder's labels, without the held-out documents."""
    return quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays, the group's size and the text's SHA-256."""
    found = exact_copies.exact_copies(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its fingerprint and the smallest id among its near copies."""
    found = near_copies.near_copies(read_table(spark, data_dir, "documents"))
    first = stored(found.groupBy("root").agg(F.min("id").alias("component_id")))
    return found.join(first, "root").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context window."""
    found = tokens.token_counts(read_table(spark, data_dir, "documents"), tokens.tokenizer_path(WORD_VOCABULARY))
    return found.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of each document and the label it predicts."""
    docs = read_table(spark, data_dir, "documents")
    found = quality.quality_scores(docs, quality_model(spark, docs, data_dir))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in the training sequences."""
    found = packing.pack(read_table(spark, data_dir, "documents"), tokens.tokenizer_path(BYTE_VOCABULARY))
    return found.withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, and when it first reads it."""
    found = mixing.mix(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken",
                        F.try_element_at("passes", F.lit(1))["position"].alias("position")).orderBy("position", "doc_id")


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the lines that many sources share."""
    return boilerplate.drop_shared_lines(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.license_matches(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and the SHA-256 of the rest."""
    found = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's coordinates on the 16 strongest components, whitened."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes in each language, in every order of the filters."""
    return filter_audit.audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of each document, learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language_model.text_scores(docs, fold("doc_id", 7) != 2)
    return found.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
