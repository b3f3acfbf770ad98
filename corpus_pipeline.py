"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go; of near copies one stays; passages that repeat an earlier
document are cut; documents that hold benchmark items go; the rest is packed.
Null and empty texts pass every stage and end as one end-of-text token each;
an empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilo.llm import decontamination, packing, repeats, similar, toxicity
from vigilo.llm.storage import small_batches, stored


def keep_ordinary(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the toxicity models, learnt from the labels, find ordinary."""
    small_batches(spark)
    return toxicity.keep_ordinary(docs, toxicity.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: at least 80% of their five-word shingles in common."""
    small_batches(spark)
    return similar.drop_similar(docs, words=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has too, and with their new length."""
    small_batches(spark)
    return repeats.drop_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_untested(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    small_batches(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2,048 tokens."""
    small_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", keep_ordinary), ("near copies", keep_distinct), ("repeated passages", cut_repeats), ("benchmark items", keep_untested), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
