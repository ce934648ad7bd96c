"""The operators applied to the standard tables with production settings.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.llm.byte_bpe import decode_ids, encode_texts
from barwatch.llm.jaccard_join import similar_groups
from barwatch.llm.language_id import identify_language, train_languages
from barwatch.llm.nearest_vectors import nearest_vectors
from barwatch.llm.packing import pack_documents
from barwatch.llm.quality_classifier import score_quality, train_quality
from barwatch.llm.quality_rules import judge_quality
from barwatch.llm.sharding import shard_documents
from barwatch.llm.token_alignment import align_tokens
from barwatch.llm.token_counts import count_tokens
from barwatch.llm.token_files import read_token_files, write_token_files
from barwatch.session import work_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# The id that follows every document in packed sequences and token files.
DOCUMENT_END = 1
# Documents with more tokens are marked as over the limit.
TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A fold of the documents that depends on nothing but their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def rule_filtered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Signals of every document, the basic limits on them, and the verdict of the weighted rules."""
    judged = judge_quality(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from models trained on three of four folds."""
    docs = table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = train_languages(docs.where(~held_out))
    found = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select(
        "doc_id",
        "held_out",
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two of three folds."""
    docs = table(spark, folder, "documents")
    held_out = fold(3) == 1
    model = train_quality(docs, table(spark, folder, "labels"), ~held_out)
    scored = score_quality(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of eight shards of equal bytes, equal texts together."""
    placed = shard_documents(table(spark, folder, "documents"), 8)
    return placed.select("*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded = encode_texts(table(spark, folder, "documents"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode_ids("ids", path), 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), DOCUMENT_END)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, from a cache that starts empty."""
    counts = count_tokens(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), work_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among those that share most of its text."""
    return similar_groups(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_in_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie among those of all documents, read back from token files."""
    files = work_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), tokenizer_path(WORD_TOKENIZER), DOCUMENT_END, files)
    size = (F.octet_length("ids") / 4).cast("bigint")
    return read_token_files(spark, files).select("doc_id", "start", size.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokens(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER))
