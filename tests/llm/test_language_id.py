import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rxlake.llm.language_id import PLACES, fit_kernel_ridge, fit_language_model, gram_sets, identify_language
from rxlake.llm.text_arrays import text_blocks


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd_ones = F.col("doc_id") % 2 == 1
    model = fit_language_model(docs.where(odd_ones), training_rows=300)
    found = identify_language(docs.where(~odd_ones), model).join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_folded_weights_equal_the_kernel_expansion():
    texts = ["the cat sat", "le chat dort", "a dog ran far", "un chien court", "the end", "la fin de tout", "Été À LA mer"]
    langs = ["en", "fr", "en", "fr", "en", "fr", "fr"]
    sets = np.concatenate([gram_sets(block) for _, block in text_blocks(pa.array(texts), 16)])
    assert (sets == np.concatenate([gram_sets(b) for _, b in text_blocks(pa.array(texts))])).all()
    model = fit_kernel_ridge(sets, langs, landmarks=len(langs))
    scaled = sets / np.sqrt(sets.sum(axis=1, keepdims=True))
    scores = scaled @ model.weights[:PLACES] + model.weights[PLACES]
    # With all texts as landmarks this is kernel ridge regression on the kernel matrix itself.
    kernel = scaled @ scaled.T
    target = np.where(np.array(langs)[:, None] == np.array(model.languages), 1.0, -1.0)
    each = np.array([langs.count(lang) for lang in langs], float)  # every language weighs the same
    n, ones = len(langs), np.ones((len(langs), 1))
    dual = np.linalg.solve(kernel + ones @ ones.T + 1e-3 * np.diag(each), target)
    assert np.allclose((kernel + np.ones((n, n))) @ dual, scores, atol=1e-3)
    assert [model.languages[i] for i in scores.argmax(axis=1)] == langs
    small, capital = (gram_sets(next(text_blocks(pa.array([t])))[1]) for t in ("été à la mer", "ÉTÉ À LA MER"))
    assert (small == capital).all()


def test_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("clash"))
    model = fit_language_model(docs, training_rows=200)
    assert None not in model.languages
    assert identify_language(docs, model).count() == docs.count()
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "123 !? \n"), (4, "語"), (None, "the end of the")],
                                 "doc_id bigint, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify_language(rows, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0)
    assert found[4][0] != "und" and found[None][0] == "en"
    nothing = fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in identify_language(rows, nothing).collect()} == {"und"}
    assert identify_language(docs.limit(0), model).count() == 0
