from pyspark.sql import functions as F

import corpus_pipeline
from rxlake.llm.insults import without_insulting_documents


def test_drops_texts_of_which_insults_are_a_notable_share(spark):
    # All texts are made up for the test.
    rows = [(1, "You IDIOT, what a moron!"), (2, "Er ist ein Trottel.\nEin Versager"), (3, "They called him an idiot once."),
            (4, "idiot moron " + "plain words " * 2000), (5, None), (6, ""), (7, "trashcan idiotproof losers2"), (None, "scum, scum")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(1)
    assert {r["doc_id"] for r in without_insulting_documents(docs).collect()} == {3, 4, 5, 6, 7}
    assert without_insulting_documents(docs.limit(0)).count() == 0


def test_first_stage_drops_abusive_prose_and_keeps_the_rest(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = corpus_pipeline.keep_good_documents(spark, docs, sf001).select("doc_id", F.lit(1).alias("kept"))
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1").join(docs.select("doc_id", "lang"), "doc_id")
    rows = labels.join(kept, "doc_id", "left").groupBy("toxic", (F.col("lang") == "en").alias("english")).agg(
        F.avg(F.coalesce("kept", F.lit(0))).alias("kept")).collect()
    share = {(r["toxic"], r["english"]): r["kept"] for r in rows}
    assert share[1, True] < 0.15 and share[0, True] > 0.97 and share[0, False] > 0.97
