"""Token counts of whole texts with a stored cache of digests.

Texts are known by the digest of their content and a tokenizer by the digest
of its file. Counts already stored for such a pair are looked up; only
distinct texts without one are encoded, and their counts are added to the
cache for later runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.byte_bpe import load_byte_tokenizer
from barwatch.llm.text_batches import slices, text_column
from barwatch.session import path_exists

CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """``id_column``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    A null text counts as empty. Every row is kept, also rows with equal ids
    or equal texts. Other columns are not looked at. ``tokenizer`` is the local
    path of a byte-level ``tokenizers`` file on every machine, ``cache`` a
    folder that all machines share; new counts are appended to it before the
    result is returned. A run that was stopped may have added some counts
    twice, which does no harm.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce(F.col(text_column_name), F.lit(""))
    texts = docs.select(text.alias("_text")).withColumn("content", F.unhex(F.sha2("_text", 256)))
    if path_exists(spark, cache):
        texts = texts.join(stored_counts(docs, cache, version).select("content"), "content", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_byte_tokenizer(tokenizer)
        for batch in slices(batches, "_text"):
            found = [own.count(t) for t in text_column(batch, "_text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(np.array(found, np.int64))], ["content", "n_tokens"])

    # Each map task sends a text once, however many copies it has read.
    missing = texts.groupBy("content").agg(F.first("_text").alias("_text")).select("content", "_text")
    counted = missing.mapInArrow(count, "content binary, n_tokens bigint")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)

    rows = docs.select(
        F.col(id_column).alias("_id"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("content"),
    )
    joined = rows.join(stored_counts(docs, cache, version), "content")
    return joined.select(F.col("_id").alias(id_column), "n_bytes", "n_tokens")


def stored_counts(docs: DataFrame, cache: str, version: str) -> DataFrame:
    """One row per content digest that the cache holds for a tokenizer version."""
    stored = docs.sparkSession.read.schema(CACHE_SCHEMA).parquet(cache)
    return stored.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
