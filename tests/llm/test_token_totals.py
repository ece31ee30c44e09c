from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxlake.llm.token_totals import TokenTotals, token_counts
from rxlake.llm.tokens import BYTE_BPE, BYTE_BPE_MULTILINGUAL, token_ids, tokenizer_file

PATHS = {"one": tokenizer_file(BYTE_BPE), "many": tokenizer_file(BYTE_BPE_MULTILINGUAL)}


def recount(docs):
    out = Counter()
    for r in docs.collect():
        for name, path in PATHS.items():
            key = r["source"], r["lang"], name
            out[(*key, "documents")] += 1
            out[(*key, "tokens")] += len(token_ids(r["text"], path))
    return out


def stored(totals):
    return Counter({(r["source"], r["lang"], r["tokenizer"], k): r[k] for r in totals.totals().collect() for k in ("documents", "tokens")})


def test_totals_follow_inserts_deletes_and_revisions(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("tokens", F.lit("clash"))
    even, odd_ones = docs.where("doc_id % 2 = 0"), docs.where("doc_id % 2 = 1")
    revised = odd_ones.withColumn("text", F.substring("text", 1, 100)).withColumn("lang", F.lit("xx"))
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert totals.totals().count() == 0
    assert totals.commit("1", added=token_counts(docs, PATHS))
    assert +stored(totals) == +recount(docs)
    assert totals.commit("2", removed=token_counts(docs.where("doc_id % 2 = 0"), PATHS))
    assert not totals.commit("2", removed=token_counts(even, PATHS))
    assert totals.commit("3", added=token_counts(revised, PATHS), removed=token_counts(odd_ones, PATHS))
    rows = docs.where("doc_id is null").unionByName(revised)
    assert +stored(TokenTotals(spark, str(tmp_path / "totals"))) == +recount(rows)


def test_a_run_that_dies_before_its_commit_leaves_no_trace(spark, tmp_path):
    docs = spark.createDataFrame([("a b", "s", "en")], "text string, source string, lang string")
    counts = token_counts(docs, PATHS)
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    broken = counts.withColumn("tokens", F.raise_error(F.lit("lost")).cast("bigint"))
    with pytest.raises(Exception, match="lost"):
        totals.commit("1", added=counts, removed=broken)
    assert totals.totals().count() == 0
    assert totals.commit("1", added=counts)
    assert stored(totals) == recount(docs)
