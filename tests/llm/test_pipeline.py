import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages could use for columns of their own.
CLASHING = ["language", "_quality", "_row", "_language", "component_id"]


@pytest.mark.parametrize("empty", [False, True])
def test_all_columns_stay_until_packing(spark, sf0001, empty):
    folder = tempfile.mkdtemp(prefix="barwatch-corpus-")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = F.when(F.col("doc_id") % 20 == 0, None).when(F.col("doc_id") % 20 == 1, "").otherwise(F.col("text"))
    docs = docs.withColumn("text", texts).withColumns({c: F.concat(F.lit(c), "doc_id") for c in CLASHING})
    (docs.where("false") if empty else docs).write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    given = kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, kept, folder).checkpoint()
        assert left.schema == given.schema, name
        assert left.exceptAll(kept).count() == 0
        kept = left
    assert kept.where("text is null or text = ''").count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in kept.collect()}
    assert (kept.count() == 0) == empty
