"""Approximate statistics for interactive use on large years.

Both use mergeable sketches, so each task summarises its rows and only the
small sketches cross the network: no exchange of NPIs and no sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.reports import prescriber_year_totals

# log2 of the number of HLL buckets.  2^16 buckets give a relative standard
# error near 0.4%, so 5% is more than ten standard errors.  Below a few
# thousand values the sketch keeps the hashed values themselves, so small
# counts come out exact.
HLL_LG_K = 16
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_prescribers_by_state(fct: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Rows and estimated distinct NPIs per state code and year."""
    return fct.groupBy(
        F.col("prscrbr_state_abrvtn").alias("state_code"), "report_year"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("prscrbr_npi", lg_k)).alias("est_prescribers"),
    ).select("state_code", F.col("report_year").cast("int"), "rows",
             F.col("est_prescribers").cast("bigint"))


def approx_prescriber_spend_quantiles(
    fct: DataFrame, quantiles: list[float] | None = None, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of yearly spend per prescriber, per year."""
    qs = quantiles or QUANTILES
    spend = prescriber_year_totals(fct).where(F.col("total_drug_spend").isNotNull())
    agg = spend.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.percentile_approx("total_drug_spend", qs, accuracy).alias("values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("v"))
    return agg.select("report_year", "prescribers", F.explode(pairs).alias("p")).select(
        F.col("report_year").cast("int"),
        F.col("p.q").alias("quantile"),
        F.col("prescribers").cast("bigint"),
        F.col("p.v").alias("value"),
    )
