"""The operators applied to the tables of one data folder.

Each function takes the session and the folder, and returns one row per
document, page, piece or sequence with the figures that describe what the
operator did to it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.llm.decontaminate import find_contamination
from fundspark.llm.importance import sample_by_importance
from fundspark.llm.licenses import scan_licenses
from fundspark.llm.packing import pack
from fundspark.llm.ppm import score_documents
from fundspark.llm.recovery import checkpointed
from fundspark.llm.shards import write_shards
from fundspark.llm.simhash import near_duplicates
from fundspark.llm.tokens import token_pieces, word_token_ids
from fundspark.llm.url_filter import filter_urls
from fundspark.llm.whitening import whiten
from fundspark.llm.winnowing import likeness, winnow, with_next

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the quality sample keeps, with their weights."""
    kept = sample_by_importance(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return kept.select("doc_id", "log_weight", "sample_key")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    groups = near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of at most 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(document_pieces(table(spark, data_dir, "documents"), tokenizer).drop("ids"), SEQUENCE_TOKENS)


def document_pieces(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' token pieces: place in the document, length, checksum and the 32-bit little-endian ids."""
    ids = documents.select("doc_id", word_token_ids(F.col("text"), tokenizer_file).alias("ids"))
    pieces = ids.select("doc_id", F.posexplode(token_pieces(F.col("ids"), size)).alias("piece", "ids"))
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * size).alias("start"),
        (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "ids",
    )


def packed_with_ids(documents: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents' token pieces with their ids, training sequence and place in it.

    Only the pieces' lengths are sorted; the ids join them afterwards.
    """
    pieces = checkpointed(document_pieces(documents, tokenizer_file, size)).withColumn("_piece", F.monotonically_increasing_id())
    return pack(pieces.drop("ids"), size).join(pieces.select("_piece", "ids"), "_piece").drop("_piece")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the benchmark items whose ten-word windows it contains."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def winnowed_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next
    document by descending id, after the last one the first.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def hashes(text):
        return F.transform(winnow(text), lambda kept: kept["hash"])

    def written(fingerprint):
        return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")

    paired = with_next(documents, "doc_id", "text")
    length = F.length("text")
    third = F.floor(length / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - third), F.substring("next_text", F.lit(1), third))
    paired = paired.select("doc_id", length.cast("bigint").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    marked = paired.select(
        "doc_id",
        "n_chars",
        "edited",
        hashes(F.col("text")).alias("marks"),
        hashes(F.col("next_text")).alias("next_marks"),
        hashes(F.col("edited")).alias("edited_marks"),
    )
    return marked.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("marks").alias("fingerprint"),
        written("edited_marks").alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = scan_licenses(table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code lengths of all documents, learnt from nine tenths of them."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return score_documents(table(spark, data_dir, "documents"), held_out, F.col("lang"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences in training order, written to a new folder of binary shards."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return write_shards(table(spark, data_dir, "documents"), f"{folder.rstrip('/')}/shards-{uuid.uuid4().hex}", ranks)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "blocked")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 largest whitened components of every usable embedding."""
    whitened = whiten(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return whitened.withColumn("deviation", F.col("deviation").cast("bigint"))
