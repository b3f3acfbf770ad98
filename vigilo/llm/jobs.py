"""Corpus jobs: each reads a folder of Parquet tables and returns one result with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import collocations, decontamination, language, main_text, negatives, packing, repeats, shards, similar, token_counts, toxicity
from vigilo.llm.storage import small_batches

__all__ = ["toxicity_scores", "document_tokens", "document_languages", "document_shards", "packed_sequences", "page_texts",
           "repeated_passages", "similar_groups", "benchmark_leaks", "hard_negatives", "phrase_collocations"]

#: Equal shards that documents are dealt to.
SHARDS = 8
#: Longest document, in tokens, that fits a training context.
CONTEXT_TOKENS = 4096


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def _held_out(key: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of documents that are not held out."""
    docs = _read(spark, data_dir, "documents")
    model = toxicity.learn(docs, _read(spark, data_dir, "labels").where(~_held_out()))
    return toxicity.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a training context."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_read(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the languages of documents that are not held out."""
    docs = _read(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~_held_out()))
    return language.identify(docs, profiles).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document by its key, and where it would be with one shard more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _read(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.assign_shards(rows, "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shards.shard_of(F.col("doc_id").cast("string"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document, packed into sequences of 2,048 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(_read(spark, data_dir, "documents"), path)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return main_text.extract_main_text(_read(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return repeats.find_repeats(_read(spark, data_dir, "documents"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that each document's near copies lead to: at least 85% of four-word shingles in common."""
    return similar.similar_documents(_read(spark, data_dir, "documents"), words=4, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the passage and how well it fits."""
    return decontamination.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of another label that score close to the best rows of the same label, for every hundredth vector.

    Every seventh vector has moved on to the next of the ten labels.
    """
    items = _read(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(items.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together far more often than apart."""
    small_batches(spark)
    return collocations.collocations(_read(spark, data_dir, "documents"))
