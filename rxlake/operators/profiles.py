"""Row counts, profiles, previews and top lists over the raw prescriber table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions.measures import money_sum, money_sum_sql, ratio
from rxlake.schemas import RAW_NAMES


def raw_row_count(raw: DataFrame) -> DataFrame:
    """Rows in the table, repeats and rows with nulls counted."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def raw_year_count(raw: DataFrame, year: int = 2023) -> DataFrame:
    """Rows of one report year; 0 when the year is absent.  The year filter
    reaches the scan (partition pruning on a partitioned table)."""
    return (
        raw.where(F.col("report_year") == F.lit(int(year)))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(int(year)).cast("int").alias("report_year"), "row_count")
    )


def raw_profile(raw: DataFrame) -> DataFrame:
    """One-row profile: rows, distinct prescribers and brand names, claims, cost."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("prscrbr_npi").alias("distinct_prescribers"),
        F.count_distinct("brnd_name").alias("distinct_brand_names"),
        F.sum("tot_clms").cast("bigint").alias("total_claims"),
        money_sum("tot_drug_cst").alias("total_drug_cost"),
    )


def raw_preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the table, for a quick look; reads only what it needs."""
    return raw.select(*RAW_NAMES).limit(int(n))


def top_brands_by_cost(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brand names with the highest total cost over all years.

    Spark plans ``orderBy().limit()`` as a per-partition top-k and a merge, so
    only ``k`` rows per partition reach the final step."""
    order = [F.desc_nulls_last("total_drug_cost"), F.asc_nulls_last("brnd_name")]
    top = (
        raw.groupBy("brnd_name")
        .agg(money_sum("tot_drug_cst").alias("total_drug_cost"),
             F.sum("tot_clms").cast("bigint").alias("total_claims"))
        .orderBy(*order)
        .limit(int(k))
    )
    # ``top`` holds at most k rows, so one window over it is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "brnd_name", "total_drug_cost", "total_claims",
    )


def null_profile_raw(raw: DataFrame) -> DataFrame:
    """Per report year and each of the 22 columns after it: rows, nulls and
    the null share.  One pass: all null counts are one aggregate, then unpivoted."""
    columns = RAW_NAMES[1:]
    wide = raw.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    long = wide.unpivot(
        ["report_year", "rows"],
        [F.col(f"n{i}").alias(c) for i, c in enumerate(columns)],
        "column_name",
        "nulls",
    )
    return long.select(
        F.col("report_year").cast("int"),
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        ratio("nulls", "rows").alias("null_share"),
    )


def grain_violations(raw: DataFrame) -> DataFrame:
    """Prescriber, drug and year keys with more than one row.

    The keys are counted first, on four columns; only the rows of repeated keys
    are then read in full to tell exact repeats from other ones."""
    key = ["prscrbr_npi", "brnd_name", "gnrc_name", "report_year"]
    repeated = raw.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        *(F.col(c).alias(f"_{c}") for c in key))
    same_key = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    folded = raw.join(repeated, same_key, "left_semi").groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("copies"))
    return (
        folded.groupBy(*key)
        .agg(
            F.sum("copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.sum(F.col("tot_clms") * F.col("copies")).cast("bigint").alias("total_claims"),
        )
        .where(F.col("row_count") > 1)
        .select("prscrbr_npi", "brnd_name", "gnrc_name", F.col("report_year").cast("int"),
                "row_count", "distinct_rows", "total_claims")
    )


# Plain SQL of the same results over ``rx_prescriber_drug``.
RAW_ROW_COUNT_SQL = "SELECT COUNT(*) AS row_count FROM rx_prescriber_drug"

RAW_YEAR_COUNT_SQL = """
SELECT CAST(2023 AS INTEGER) AS report_year, COUNT(*) AS row_count
FROM rx_prescriber_drug WHERE report_year = 2023
"""

RAW_PROFILE_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(DISTINCT prscrbr_npi) AS distinct_prescribers,
       COUNT(DISTINCT brnd_name) AS distinct_brand_names,
       CAST(SUM(tot_clms) AS BIGINT) AS total_claims,
       {money_sum_sql('tot_drug_cst')} AS total_drug_cost
FROM rx_prescriber_drug
"""

TOP_BRANDS_BY_COST_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_drug_cost DESC NULLS LAST, brnd_name ASC NULLS LAST)
            AS INTEGER) AS rank,
       brnd_name, total_drug_cost, total_claims
FROM (SELECT brnd_name, {money_sum_sql('tot_drug_cst')} AS total_drug_cost,
             CAST(SUM(tot_clms) AS BIGINT) AS total_claims
      FROM rx_prescriber_drug GROUP BY brnd_name)
ORDER BY total_drug_cost DESC NULLS LAST, brnd_name ASC NULLS LAST
LIMIT 10
"""

NULL_PROFILE_RAW_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(report_year AS INTEGER) AS report_year, '{c}' AS column_name, "
    f"COUNT(*) AS rows, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS nulls, "
    f"CAST(COUNT(*) - COUNT({c}) AS DOUBLE) / COUNT(*) AS null_share "
    f"FROM rx_prescriber_drug GROUP BY report_year"
    for c in RAW_NAMES[1:]
)

GRAIN_VIOLATIONS_SQL = """
WITH keyed AS (
  SELECT prscrbr_npi, brnd_name, gnrc_name, report_year, COUNT(*) AS row_count,
         CAST(SUM(tot_clms) AS BIGINT) AS total_claims
  FROM rx_prescriber_drug GROUP BY prscrbr_npi, brnd_name, gnrc_name, report_year
  HAVING COUNT(*) > 1
), distinct_rows AS (
  SELECT prscrbr_npi, brnd_name, gnrc_name, report_year, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM rx_prescriber_drug)
  GROUP BY prscrbr_npi, brnd_name, gnrc_name, report_year
)
SELECT k.prscrbr_npi, k.brnd_name, k.gnrc_name, CAST(k.report_year AS INTEGER) AS report_year,
       k.row_count, d.distinct_rows, k.total_claims
FROM keyed k JOIN distinct_rows d
  ON k.prscrbr_npi IS NOT DISTINCT FROM d.prscrbr_npi
 AND k.brnd_name IS NOT DISTINCT FROM d.brnd_name
 AND k.gnrc_name IS NOT DISTINCT FROM d.gnrc_name
 AND k.report_year = d.report_year
"""
