from pyspark.sql import functions as F

import corpus_pipeline


def characters(docs):
    return docs.agg(F.sum(F.length("text"))).first()[0]


def test_stages_keep_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, characters(docs)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns, name
        assert 0 < characters(docs) < before, name
        before = characters(docs)
    name, pack = corpus_pipeline.STAGES[-1]
    packed = pack(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_empty_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
