"""Exact counts of distinct prescribers, over any years, from a stored summary.

Distinct counts don't add up: someone who prescribes in two years is one person.
Sets do, so the summary keeps sets.  Every NPI gets a number once, and the summary
has, per year, state and specialty, the numbers that occur as bitmaps of 32,768
bits.  Joined by OR they give the exact count for any group of years, states and
specialties without reading the fact again.

Numbers follow the prescribers' states and specialties, so that the numbers of one
group lie close together and fill few bitmaps.  NPIs that appear later are numbered
after those, and the bitmaps of years already summarized stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.functions import taxonomy
from rxlake.plans.warehouse import Warehouse
from rxlake.session import stage_parquet

SUMMARY = "prescriber_summary"
_PLACE_BITS = 33
ALL = "All"


def prescriber_numbers(wh: Warehouse, fct: DataFrame) -> DataFrame:
    """(prscrbr_npi, number) for all NPIs so far; those of ``fct`` that have no
    number yet are given one and stored."""
    wh.create_namespaces()
    table = f"{wh.db('analytics')}.prescriber_numbers"
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (prscrbr_npi STRING, number BIGINT) "
                 f"USING parquet LOCATION '{wh.table_path('prescriber_numbers')}'")
    known = wh.spark.table(table)
    order = ["state", "specialty", "prscrbr_npi"]
    new = fct.where("prscrbr_npi IS NOT NULL").groupBy("prscrbr_npi").agg(
        F.min("prscrbr_state_abrvtn").alias("state"), F.min("prscrbr_type").alias("specialty"))
    # A row's place is the number of its partition, shifted, and its place there.
    placed = stage_parquet(
        new.join(known, "prscrbr_npi", "left_anti").repartitionByRange(*order).sortWithinPartitions(*order)
        .select("prscrbr_npi", F.monotonically_increasing_id().alias("place"))
        .withColumn("slice", F.shiftright("place", _PLACE_BITS)), "numbered-prescribers")
    first, starts = 1 + (known.agg(F.max("number")).first()[0] or 0), []
    for r in sorted(placed.groupBy("slice").count().collect()):
        starts.append((r["slice"], first))
        first += r["count"]
    if starts:
        # One row per partition.
        starts = F.broadcast(wh.spark.createDataFrame(starts, "slice bigint, first bigint"))
        placed.join(starts, "slice").select(
            "prscrbr_npi", F.col("first") + F.col("place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))).write.insertInto(table)
    return wh.spark.table(table)


def summary_rows(fct: DataFrame, numbers: DataFrame) -> DataFrame:
    """The bitmaps of each year, state and specialty.  Rows without an NPI give an
    empty one, so that every year of the fact is in the summary."""
    group = ["report_year", "prscrbr_state_abrvtn", "prscrbr_type"]
    seen = fct.select(*group, "prscrbr_npi").distinct().join(numbers, "prscrbr_npi", "left")
    return seen.groupBy(
        "report_year", F.col("prscrbr_state_abrvtn").alias("state_code"), F.col("prscrbr_type").alias("specialty"),
        F.bitmap_bucket_number("number").alias("bucket"),
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("prescribers"))


def refresh_summary(wh: Warehouse, years: list[int] | None = None) -> DataFrame:
    """Build the stored summary from the raw table, or only its part for
    ``years``; the whole summary."""
    fct = wh.fact()
    if years is not None:
        fct = fct.where(F.col("report_year").isin(years))
    wh.store_by_year(summary_rows(fct, prescriber_numbers(wh, fct)), SUMMARY, years)
    return wh.model(SUMMARY)


def distinct_prescribers(summary: DataFrame, *by: str) -> DataFrame:
    """The number of different prescribers per value of the columns ``by``."""
    sets = summary.groupBy(*by, "bucket").agg(F.bitmap_or_agg("prescribers").alias("prescribers"))
    return sets.groupBy(*by).agg(F.sum(F.bitmap_count("prescribers")).alias("prescribers"))


def prescriber_counts_by_span(summary: DataFrame) -> DataFrame:
    """Distinct prescribers for every span of years, by region and specialty
    group, each also taken together as ``All``."""
    years = sorted(r["report_year"] for r in summary.select("report_year").distinct().collect())
    spans = [f"struct({first} AS first_year, {last} AS last_year)" for first in years for last in years if first <= last]
    if not spans:
        return summary.sparkSession.createDataFrame(
            [], "first_year int, last_year int, region string, specialty_group string, prescribers bigint")
    group = ["report_year", "region", "specialty_group", "bucket"]
    sets = summary.where("bucket IS NOT NULL").select(
        "report_year", taxonomy.region("state_code").alias("region"),
        taxonomy.specialty_group("specialty").alias("specialty_group"), "bucket", "prescribers",
    ).groupBy(*group).agg(F.bitmap_or_agg("prescribers").alias("prescribers"))
    spanned = sets.select("*", F.expr(
        f"inline(filter(array({', '.join(spans)}), s -> report_year BETWEEN s.first_year AND s.last_year))"))

    fixed = [F.col(c) for c in ("first_year", "last_year", "bucket")]
    region, specialty = F.col("region"), F.col("specialty_group")
    joined = spanned.groupingSets(
        [[*fixed, region, specialty], [*fixed, region], [*fixed, specialty], fixed], *fixed, region, specialty,
    ).agg(F.grouping("region").alias("all_regions"), F.grouping("specialty_group").alias("all_groups"),
          F.bitmap_or_agg("prescribers").alias("prescribers"))
    return joined.groupBy(
        "first_year", "last_year", F.when(F.col("all_regions") == 1, ALL).otherwise(region).alias("region"),
        F.when(F.col("all_groups") == 1, ALL).otherwise(specialty).alias("specialty_group"),
    ).agg(F.sum(F.bitmap_count("prescribers")).alias("prescribers")).where("prescribers > 0")
