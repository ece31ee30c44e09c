import random

import numpy as np
from pyspark.sql import functions as F

from rxlake.llm.decontamination import common_subsequence, find_benchmark_passages, without_benchmark_passages


def test_common_subsequence_matches_the_textbook_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_finds_all_verbatim_passages_and_nothing_else(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(docs, benchmark).collect()}
    items = {r["item_id"]: r["text"] for r in benchmark.collect()}
    want = {(r["doc_id"], i) for r in docs.collect() for i, text in items.items() if text in r["text"]}
    assert want and want <= found
    assert len(found - want) <= 0.02 * len(found) + 1


def test_reworded_passages(spark, sf001):
    docs, benchmark = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "benchmark"))
    rng = random.Random(9)
    plain = [r["text"] for r in docs.where("n_chars between 800 and 3000").orderBy("doc_id").limit(60).collect()]
    made_up = []
    for i, item in enumerate(benchmark.orderBy("item_id").limit(30).collect()):
        words = item["text"].split()
        for _ in range(len(words) // 8):  # drop or replace about an eighth of the words
            words[rng.randrange(len(words))] = rng.choice(["", "indeed"])
        reworded = " ".join(words).replace("e", "E")
        made_up.append((10**6 + i, plain[i] + " " + reworded + "\n" + plain[i + 30], item["item_id"]))
    all_docs = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([m[:2] for m in made_up], "doc_id bigint, text string"))
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(all_docs, benchmark).collect()}
    assert sum((m[0], m[2]) in found for m in made_up) >= 28


def test_odd_rows(spark):
    item = "which of these long words would name the very last answer here"
    benchmark = spark.createDataFrame([(1, item, "blue"), (1, item, "blue"), (2, None, None), (3, "", None), (4, "a b", None), (None, "x", None)],
                                      "item_id bigint, text string, answer string")
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, item + " blue", 0), (4, item + " red", 0), (None, item, 0), (6, "other words", 0), (3, item + " blue", 0)],
        "doc_id bigint, text string, share int")
    assert [(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(docs, benchmark).collect()] == [(3, 1)]
    left = without_benchmark_passages(docs, benchmark)
    assert left.columns == docs.columns and left.count() == 5
    nameless = spark.createDataFrame([(None, item + " blue", 0)], docs.schema)
    assert without_benchmark_passages(docs.unionByName(nameless), benchmark).count() == 5
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0
    assert find_benchmark_passages(docs, benchmark.drop("answer")).where(F.col("doc_id").isin(3, 4)).count() == 2


def made_up_text(rng, n_words):
    """Words made up for the tests, the first ones far more common than the last."""
    return " ".join(f"w{int(6000 ** rng.random())}" for _ in range(n_words))


def lost_copies(spark, lengths, seed):
    """The items, of these lengths in words, whose verbatim copy in a longer text is not found."""
    rng = random.Random(seed)
    items = [(i, made_up_text(rng, n)) for i, n in enumerate(lengths)]
    docs = [(i, f"{made_up_text(rng, rng.randrange(40, 80))} {text} {made_up_text(rng, 60)}") for i, text in items]
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(4),
                                    spark.createDataFrame(items, "item_id bigint, text string"))
    own = {r["item_id"] for r in found.where("doc_id = item_id and share = 1").collect()}
    return [(i, lengths[i]) for i, _ in items if i not in own]


def test_finds_every_item_of_a_large_benchmark(spark):
    assert lost_copies(spark, [30] * 1100, seed=3) == []


def test_finds_short_and_long_items(spark):
    lengths = [5, 8, 10, 12, 15, 16, 23, 24, 64, 65, 200, 220, 300]
    assert lost_copies(spark, lengths * 20, seed=5) == []
