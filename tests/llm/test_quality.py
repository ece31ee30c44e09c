import random
import re

from pyspark.sql import functions as F

from rxlake.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from rxlake.llm.quality_classifier import good_documents, score_quality
from rxlake.llm.quality_rules import filter_by_rules
from rxlake.llm.text_profile import text_profile


def expected_counts(text):
    """Plain Python version of the counts."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again),
        "n_upper": len(re.findall("[A-Z]", text)), "n_letters": len(re.findall("[A-Za-z]", text)),
        "n_exclaims": text.count("!"), "n_different_words": len(set(words)),
    }


def test_profile_matches_plain_python(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("n_chars < 6000").limit(250)
    made_up = [(-1, None), (-2, ""), (-3, "\n\n"), (-4, "a a a a"), (-5, "x\n\nx \nx"), (-6, "É ü\x0b##\r\nÉ ü"), (-7, "a\nb\na")]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made_up, "doc_id bigint, text string"))
    rows = docs.withColumn("n", F.monotonically_increasing_id()).cache()
    got = text_profile(rows.select(F.col("n").alias("doc_id"), "text")).collect()
    texts = {r["n"]: r["text"] for r in rows.collect()}
    assert len(got) == len(texts)
    for r in got:
        own = r.asDict()
        assert expected_counts(texts[own.pop("doc_id")]) == own


def test_label_model_finds_out_which_rules_to_trust(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(6000):
        good = rng.random() < 0.8
        kind = rng.choice("ab")  # two ways of being bad, each known to two rules
        votes = [BAD if not good and rule[0] == kind and rng.random() < 0.9 or good and rng.random() < 0.004 else GOOD
                 for rule in ("a1", "a2", "b1", "b2")]
        votes = [ABSTAIN if rng.random() < 0.1 else v for v in votes]
        rows.append((int(good), *votes))
    votes = spark.createDataFrame(rows, "good int, a1 int, a2 int, b1 int, b2 int")
    model = fit_label_model(votes, ["a1", "a2", "b1", "b2"])
    assert abs(model.shares[0] - 0.8) < 0.03
    right = votes.where((model.probability() >= 0.5).cast("int") == F.col("good")).count()
    assert right > 0.97 * len(rows)


def test_a_rule_that_accuses_at_random_is_outvoted(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(8000):
        kind = rng.choices(["good", "a", "b", "c"], [82, 6, 6, 6])[0]  # c is known to one rule alone
        votes = [BAD if rule[0] == kind and rng.random() < 0.95 else GOOD for rule in ("a1", "a2", "b1", "b2", "c1")]
        rows.append((int(kind == "good"), *votes, BAD if rng.random() < 0.1 else GOOD))
    votes = spark.createDataFrame(rows, "good int, a1 int, a2 int, b1 int, b2 int, c1 int, random int")
    model = fit_label_model(votes, votes.columns[1:])
    kept = votes.groupBy("good").agg(F.avg((model.probability() >= 0.5).cast("int"))).collect()
    kept = dict(map(tuple, kept))
    assert kept[1] > 0.99 and kept[0] < 0.05
    assert model.accuracies()["random"] < min(model.accuracies()[rule] for rule in ("a1", "b1", "c1"))


def agreement(spark, folder, decided):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = decided.join(labels, "doc_id").groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    return {r["label"]: r["kept"] for r in rows}


def test_rules_agree_with_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = agreement(spark, sf001, filter_by_rules(docs).where("not base_failed"))
    assert kept[1] > 0.98 and kept[0] < 0.05


def test_scorer_agrees_with_held_out_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = agreement(spark, sf001, score_quality(docs))
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("kept", F.lit("clash")).withColumn("symbols", F.lit(1))
    n = docs.count()
    assert filter_by_rules(docs).count() == n and score_quality(docs).count() == n
    assert filter_by_rules(docs.where("text is null")).where("kept or not base_failed").count() == 0
    assert score_quality(docs.where("text is null")).where("kept or quality > 0").count() == 0
    assert filter_by_rules(docs.limit(0)).count() == 0 and score_quality(docs.limit(0)).count() == 0
    shouts = "BUY NOW!!! $$$ ### BUY NOW!!! $$$ ### " * 30  # made up for the test
    nameless = spark.createDataFrame([(None, shouts), (None, None)], "doc_id bigint, text string")
    more = docs.select("doc_id", "text").unionByName(nameless)
    assert good_documents(more).where(F.col("text").isNull() | (F.col("text") == shouts)).count() == 0
    good = good_documents(docs)
    assert good.columns == docs.columns and 0 < good.count() < n
