"""Filter documents by rules that vote instead of rules that must all pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.label_model import fit_label_model
from rxlake.llm.text_profile import quality_votes, text_profile
from rxlake.session import stage_parquet

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def filter_by_rules(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the counts of ``text_profile``,
    base_failed, quality and kept.

    base_failed marks texts that are too short or mostly repeat themselves; they
    are never kept.  For the others the rules' votes are weighed by accuracies
    estimated over all rows, which gives ``quality``, the probability that the
    document is good, and it is kept from ``least_quality`` on.

    Null and empty texts fail.  Other columns are ignored; an empty table gives
    an empty result.
    """
    votes = quality_votes()
    counted = stage_parquet(text_profile(docs), "text-profile")
    voted = counted.withColumns(votes)
    model = fit_label_model(voted, list(votes))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed).withColumn("quality", model.probability())
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least_quality))
        .drop(*votes)
    )
