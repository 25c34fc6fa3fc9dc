"""Prepare a document collection for language-model training.

The stages run one after another, each on all that its predecessor kept: toxic
texts and those of low quality go, one document of each group of near copies
stays, documents that contain benchmark passages go, and the rest is packed into
training sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.decontaminate import find_contamination
from fundspark.llm.importance import holds_word, sample_by_importance, toxic_words
from fundspark.llm.queries import packed_with_ids, table
from fundspark.llm.simhash import without_near_duplicates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the importance sample draws, without those that hold a word of toxic texts."""
    labels = table(spark, sf_dir, "labels")
    kept = sample_by_importance(docs, labels).select(docs.columns)
    return kept.where(~holds_word(F.col("text"), toxic_words(docs, labels)))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents with close fingerprints, that of the smallest id."""
    return without_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in which no window of a benchmark item occurs."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return found.where(F.size("spans") == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token pieces with their ids, training sequence and place in it."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_with_ids(docs, tokenizer)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``.

    Each stage's result is written as Parquet to a new folder under
    ``spark.checkpoint.dir`` (the warehouse where that is unset) and read back,
    so a lost executor costs at most the running stage's lost tasks.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
