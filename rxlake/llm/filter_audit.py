"""Show how the filters of a text corpus work together.

A document that fails several filters is removed by whichever runs first, so what
a filter removes depends on the order.  The audit applies five filters in every
order and reports, step by step, what each removes, what it would have removed had
an earlier filter not done so, and how many good and toxic documents go with it.

Only the filter for copies needs other documents.  A left-semi join finds them: a
document fails if there is one with the same hash, the same text and a smaller
``doc_id``.  Its right side is the first document of each text that occurs more
than once, which is found before the texts are shuffled, so copies by the thousand
meet one row.  All other work is done on the number of documents for each
combination of failed filters.

Null texts count as empty, and an empty text is a copy like any other.  A document
without a ``doc_id`` is never a copy, and neither are rows that repeat a
``doc_id`` and its text.  Rows that repeat are each counted.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.session import stage_parquet

FILTERS = "ABCDE"
COPIES = "E"
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at the text alone.

    A: under 200 words; B: under half of the words are different ones; C: over 3
    percent of the characters are capitals A to Z; D: has one of ``#$%&*|``."""
    words = F.array_remove(F.split(text, _WHITE_SPACE), "")
    n_words = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * n_words.cast("bigint"),
        "C": 100 * capitals.cast("bigint") > 3 * F.length(text).cast("bigint"),
        "D": text.rlike("[#$%&*|]"),
    }


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, hash, text, ...) whose text a row with a
    smaller ``doc_id`` also has."""
    repeated = texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    # Written once, as both sides of the next join need these texts.
    candidates = stage_parquet(texts.join(repeated, "hash", "left_semi"), "repeated-texts")
    first = candidates.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"))
    a, b = candidates.alias("a"), first.alias("b")
    return a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text"))
                  & (F.col("b.first_id") < F.col("a.doc_id")), "left_semi")


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, n): documents with their language and the filters
    they fail, one bit for each letter of ``FILTERS``.  ``n`` rows are the same."""
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    failures = [F.when(fails, _bit(letter)).otherwise(0) for letter, fails in text_failures(F.col("text")).items()]
    own = texts.select("doc_id", "part", "hash", sum(failures[1:], failures[0]).alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(texts).select("doc_id", "part", "hash", F.lit(_bit(COPIES)).alias("failed"), F.lit(0).alias("n"))
    return own.unionByName(copies).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("n").alias("n")).drop("hash")


def _steps() -> Column:
    """Every step of every order: the filter, and the filters before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            steps.append(f"struct('{''.join(order)}' AS filter_order, {step} AS step, {_bit(letter)} AS own, {before} AS before)")
            before |= _bit(letter)
    return F.expr(f"inline(array({', '.join(steps)}))")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each language, order of the filters and step: the documents kept,
    removed, removed before though failing here too (``redundant``), failing
    nothing else (``unique_fails``), and of those removed the good and the toxic
    ones.  ``shapley`` is what the step's filter removes over all orders.

    ``labels`` (doc_id, quality, toxic) may cover some of the documents only; if
    it has several rows for one, any of them makes it good or toxic."""
    marks = labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    combinations = failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce(F.col("n") * F.col("good"), F.lit(0))).alias("good"),
        F.sum(F.coalesce(F.col("n") * F.col("toxic"), F.lit(0))).alias("toxic"))

    steps = combinations.select("*", _steps())
    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(of: str, where: Column) -> Column:
        return F.sum(F.when(where, F.col(of)).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "own").agg(
        total("n", ~fails & ~gone).alias("kept"), total("n", fails & ~gone).alias("removed"),
        total("n", fails & gone).alias("redundant"), total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"))
    shares = report.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return report.join(shares, ["part", "own"]).drop("own")
