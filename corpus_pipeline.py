"""From raw documents to packed training sequences.

Each stage gets what the one before it kept: bad documents go, then those in
no known language, then all but one of each group of similar texts; the rest
is packed into sequences. ``run`` applies the stages to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.llm.jaccard_join import similar_groups, stored
from barwatch.llm.language_id import identify_language, train_languages
from barwatch.llm.packing import pack_documents
from barwatch.llm.quality_classifier import score_quality, train_quality
from barwatch.llm.queries import DOCUMENT_END, WORD_TOKENIZER, table, tokenizer_path
from barwatch.session import small_batches, work_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labels in the folder, finds bad; null and empty texts are scored like any other."""
    model = train_quality(docs, table(spark, folder, "labels"), F.lit(True))
    quality = free_name(docs, "_quality")
    return score_quality(docs, model, score=quality).where(F.col(quality) >= 0.5).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those far from every language in the corpus."""
    # The verdict is a column called "language", which a document may have too.
    kept = free_name(docs, "_language")
    named = docs.withColumnsRenamed({c: kept for c in docs.columns if c.lower() == "language"})
    found = identify_language(named, train_languages(docs)).where("language.accepted").drop("language")
    return found.toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its text: the one with the smallest id.

    Rows get a key of their own for this, so ids may be missing or repeated. A
    row without an id is kept if no other of its group has one.
    """
    row = free_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_groups(rows, id_column=row).select(row, "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(smallest.alias("_first"))
    return rows.join(kept.select(f"_first.{row}"), row, "left_semi").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 2048 tokens; an empty text has its end id alone."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER), DOCUMENT_END)


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_known_languages),
    ("similar documents", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it.

    Up to packing all columns of the documents stay as they are, whatever
    their names. Null and empty texts have no language and go with the second
    stage. Empty tables give an empty result.
    """
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        with small_batches(spark):
            stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
