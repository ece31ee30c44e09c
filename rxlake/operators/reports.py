"""Dashboard reports: rankings, shares, trends, segments and drill-downs.

Inputs are the fact (``models.fct_prescriptions``) or a mart.  Reports over a
mart work on its small aggregated rows; reports over the fact aggregate first
and rank or compare the aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxlake.functions import taxonomy
from rxlake.functions.measures import (
    from_minor_units,
    money_sum,
    money_sum_sql,
    ratio,
    to_minor_units,
)
from rxlake.functions.ranking import positions
from rxlake.operators.marts import (
    FACT_SQL,
    MART_BRAND_GENERIC_SUMMARY_SQL,
)

ATTRIBUTES = ["prscrbr_last_org_name", "prscrbr_first_name", "prscrbr_city",
              "prscrbr_state_abrvtn", "prscrbr_type"]


def _money_window_sum(column: str, window: Window) -> Column:
    """Exact sum of a money column over a window."""
    return from_minor_units(F.sum(to_minor_units(column)).over(window))


# ------------------------------------------------------------- dimensions


def dim_prescriber(fct: DataFrame) -> DataFrame:
    """One row per non-null NPI: attributes of its latest year, first and last
    year and the number of years it appears.

    The latest year's attributes are picked with one ``min`` over a struct
    ordered (year descending, then each attribute ascending with nulls last),
    so this is a single partial-then-final aggregate with no sort per NPI."""
    pick = F.struct((-F.col("report_year")).alias("neg_year"), *_attribute_order())
    agg = fct.where(F.col("prscrbr_npi").isNotNull()).groupBy("prscrbr_npi").agg(
        F.min(pick).alias("latest"),
        F.min("report_year").alias("first_year"),
        F.max("report_year").alias("last_year"),
        # One bit per year, which tells years less than 64 apart from each other.
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, pmod(report_year, 64))"))).alias("years_present"),
    )
    return agg.select(
        "prscrbr_npi",
        *[F.col(f"latest.{a}").alias(a) for a in ATTRIBUTES],
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
        F.col("years_present").cast("int"),
    )


def _attribute_order() -> list[Column]:
    """The attributes, as fields that sort in ascending order with nulls last."""
    return [item for a in ATTRIBUTES for item in (F.col(a).isNull().alias(f"{a}_null"), F.col(a))]


def dim_prescriber_history(fct: DataFrame) -> DataFrame:
    """One row per NPI and period of years in which its attributes stay the same.

    A year's attributes are chosen as in ``dim_prescriber``.  A period ends where
    the next begins, so years without rows belong to the period before them; the
    last one is open.  Spend and claims are those of all the NPI's rows in it."""
    yearly = fct.where(F.col("prscrbr_npi").isNotNull()).groupBy("prscrbr_npi", "report_year").agg(
        F.min(F.struct(*_attribute_order())).alias("held"),
        F.sum(to_minor_units("total_drug_cost")).alias("cents"), F.sum("total_claims").alias("claims"))
    by_year = Window.partitionBy("prscrbr_npi").orderBy("report_year")
    changed = F.when(F.col("held").eqNullSafe(F.lag("held").over(by_year)), 0).otherwise(1)
    periods = (
        yearly.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_year))
        .groupBy("prscrbr_npi", "period").agg(
            F.min("report_year").cast("int").alias("valid_from"), F.min("held").alias("held"),
            from_minor_units(F.sum("cents")).alias("total_drug_spend"), F.sum("claims").cast("bigint").alias("total_claims"))
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("prscrbr_npi").orderBy("period"))
    return periods.select(
        "prscrbr_npi", "valid_from", (next_from - 1).cast("int").alias("valid_to"),
        *[F.col(f"held.{a}").alias(a) for a in ATTRIBUTES], "total_drug_spend", "total_claims")


def with_attributes_held(fct: DataFrame, history: DataFrame) -> DataFrame:
    """The fact with the attributes that each prescriber had in the row's own
    year, in place of those written on the row; rows without an NPI keep theirs."""
    held = history.select(F.col("prscrbr_npi").alias("held_npi"), "valid_from", "valid_to",
                          *[F.col(a).alias(f"held_{a}") for a in ATTRIBUTES])
    in_period = (F.col("prscrbr_npi") == F.col("held_npi")) & (F.col("report_year") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("report_year") <= F.col("valid_to")))
    joined = fct.join(held, in_period, "left")
    return joined.select(*[
        F.when(F.col("held_npi").isNotNull(), F.col(f"held_{c}")).otherwise(F.col(c)).alias(c) if c in ATTRIBUTES else c
        for c in fct.columns])


def dim_drug(fct: DataFrame) -> DataFrame:
    """Distinct brand and generic name pairs with their label and year span."""
    return fct.groupBy("brnd_name", "gnrc_name").agg(
        F.min("report_year").cast("int").alias("first_year"),
        F.max("report_year").cast("int").alias("last_year"),
    ).select(
        "brnd_name", "gnrc_name",
        taxonomy.brand_generic("brnd_name", "gnrc_name").alias("brand_generic"),
        "first_year", "last_year",
    )


# ------------------------------------------------------- state and region


def state_spend_ranking(state_mart: DataFrame) -> DataFrame:
    """Rank of each state's spend within its year and its share of the year."""
    by_year = Window.partitionBy("report_year")
    ranked = Window.partitionBy("report_year").orderBy(F.desc_nulls_last("total_drug_spend"))
    return state_mart.select(
        "report_year", "state_code", "state_name", "region", "total_drug_spend",
        F.rank().over(ranked).cast("int").alias("spend_rank"),
        ratio("total_drug_spend", _money_window_sum("total_drug_spend", by_year)).alias("spend_share"),
    )


def spend_year_over_year(state_mart: DataFrame) -> DataFrame:
    """Change in each state's spend from the year before; the previous year
    must be exactly one year earlier."""
    cur = state_mart.select("state_code", "report_year", "total_drug_spend")
    prev = state_mart.select(
        F.col("state_code").alias("p_state"),
        (F.col("report_year") + 1).alias("p_year"),
        F.col("total_drug_spend").alias("prev_spend"),
    )
    joined = cur.join(
        prev,
        cur["state_code"].eqNullSafe(prev["p_state"]) & (cur["report_year"] == prev["p_year"]),
        "left",
    )
    change = from_minor_units(to_minor_units("total_drug_spend") - to_minor_units("prev_spend"))
    return joined.select(
        "state_code", "report_year", "total_drug_spend", "prev_spend",
        change.alias("change_abs"),
        ratio(change, "prev_spend").alias("change_pct"),
    )


def high_cost_regions(fct: DataFrame) -> DataFrame:
    """Spend, claims, prescribers and cost per claim per census region and
    year, ranked by spend within the year."""
    agg = fct.groupBy(
        taxonomy.region("prscrbr_state_abrvtn").alias("region"), "report_year"
    ).agg(
        money_sum("total_drug_cost").alias("total_drug_spend"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.count_distinct("prscrbr_npi").alias("total_prescribers"),
    )
    ranked = Window.partitionBy("report_year").orderBy(F.desc_nulls_last("total_drug_spend"))
    return agg.select(
        "region", "report_year", "total_drug_spend", "total_claims", "total_prescribers",
        ratio("total_drug_spend", "total_claims").alias("avg_cost_per_claim"),
        F.rank().over(ranked).cast("int").alias("region_rank"),
    )


# ------------------------------------------------------------- specialty


def specialty_comparison(specialty_mart: DataFrame) -> DataFrame:
    """Rank by claims within the year and cost per claim against the year's."""
    by_year = Window.partitionBy("report_year")
    ranked = Window.partitionBy("report_year").orderBy(F.desc_nulls_last("total_claims"))
    year_cpc = ratio(_money_window_sum("total_drug_spend", by_year),
                     F.sum("total_claims").over(by_year))
    return specialty_mart.select(
        "report_year", "specialty", "specialty_group", "total_claims",
        F.rank().over(ranked).cast("int").alias("claims_rank"),
        "avg_cost_per_claim",
        year_cpc.alias("year_cost_per_claim"),
    ).withColumn("cost_index", ratio("avg_cost_per_claim", "year_cost_per_claim"))


def specialty_drug_mix(fct: DataFrame, k: int = 5) -> DataFrame:
    """Per specialty and year, the ``k`` generics with the most claims and
    their share of the specialty's claims."""
    agg = fct.where(F.col("gnrc_name").isNotNull()).groupBy(
        F.col("prscrbr_type").alias("specialty"), "report_year", "gnrc_name"
    ).agg(F.sum("total_claims").cast("bigint").alias("claims"))
    group = Window.partitionBy("specialty", "report_year")
    ordered = group.orderBy(F.desc_nulls_last("claims"), F.asc("gnrc_name"))
    return (
        agg.select(
            "specialty", "report_year", "gnrc_name", "claims",
            F.row_number().over(ordered).cast("int").alias("rank"),
            ratio("claims", F.sum("claims").over(group)).alias("claims_share"),
        )
        .where(F.col("rank") <= int(k))
        .select("specialty", "report_year", "rank", "gnrc_name", "claims", "claims_share")
    )


# ------------------------------------------------------------- dashboard


def kpi_summary(
    fct: DataFrame,
    years: list[int] | None = None,
    states: list[str] | None = None,
    specialties: list[str] | None = None,
) -> DataFrame:
    """Headline totals under optional year, state and specialty filters."""
    rows = fct
    if years is not None:
        rows = rows.where(F.col("report_year").isin([int(y) for y in years]))
    if states is not None:
        rows = rows.where(F.col("prscrbr_state_abrvtn").isin(list(states)))
    if specialties is not None:
        rows = rows.where(F.col("prscrbr_type").isin(list(specialties)))
    return rows.agg(
        money_sum("total_drug_cost").alias("total_drug_spend"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("total_beneficiaries").cast("bigint").alias("total_beneficiaries"),
        F.count_distinct("prscrbr_npi").alias("distinct_prescribers"),
    ).withColumn("avg_cost_per_claim", ratio("total_drug_spend", "total_claims"))


DRILL_LEVELS = ["report_year", "region", "state_code", "specialty", "gnrc_name"]


def drill_down(fct: DataFrame) -> DataFrame:
    """Subtotals from the grand total (level 0) down to year, region, state,
    specialty and generic (level 5).

    Rows are first folded to one row per finest cell and NPI (partial
    aggregation first, so even a very busy prescriber collapses map-side).
    The folded cells are then hashed by NPI: each task holds all cells of its
    prescribers, so the rollup's per-level distinct step collapses coarser
    levels inside the task and only their distinct (level, keys, NPI) rows are
    shuffled, instead of six copies of every cell.  A prescriber has at most
    one cell per year, state, specialty and drug, which bounds that hash
    partitioning even for the busiest NPI."""
    cells = fct.select(
        "report_year",
        taxonomy.region("prscrbr_state_abrvtn").alias("region"),
        F.col("prscrbr_state_abrvtn").alias("state_code"),
        F.col("prscrbr_type").alias("specialty"),
        "gnrc_name",
        "prscrbr_npi",
        to_minor_units("total_drug_cost").alias("cents"),
        "total_claims",
    ).groupBy(*DRILL_LEVELS, "prscrbr_npi").agg(
        F.sum("cents").alias("cents"), F.sum("total_claims").alias("claims")
    ).repartition("prscrbr_npi")
    level = sum((1 - F.grouping(c) for c in DRILL_LEVELS), F.lit(0))
    return cells.rollup(*DRILL_LEVELS).agg(
        level.cast("int").alias("level"),
        from_minor_units(F.sum("cents")).alias("total_drug_spend"),
        F.sum("claims").cast("bigint").alias("total_claims"),
        F.count_distinct("prscrbr_npi").alias("total_prescribers"),
    ).select("level", F.col("report_year").cast("int"), "region", "state_code", "specialty",
             "gnrc_name", "total_drug_spend", "total_claims", "total_prescribers")


def top_generics_by_state(fct: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` generics with the highest spend per state and year."""
    agg = fct.where(
        F.col("prscrbr_state_abrvtn").isNotNull() & F.col("gnrc_name").isNotNull()
    ).groupBy(
        F.col("prscrbr_state_abrvtn").alias("state_code"), "report_year", "gnrc_name"
    ).agg(
        money_sum("total_drug_cost").alias("spend"),
        F.sum("total_claims").cast("bigint").alias("claims"),
    )
    ordered = Window.partitionBy("state_code", "report_year").orderBy(
        F.desc_nulls_last("spend"), F.asc("gnrc_name")
    )
    return (
        agg.withColumn("rank", F.row_number().over(ordered).cast("int"))
        .where(F.col("rank") <= int(k))
        .select("state_code", "report_year", "rank", "gnrc_name", "spend", "claims")
    )


# ------------------------------------------------------------ prescribers


def prescriber_year_totals(fct: DataFrame) -> DataFrame:
    """Spend, claims and beneficiaries per non-null NPI and year, across all
    of the NPI's attribute variants."""
    return fct.where(F.col("prscrbr_npi").isNotNull()).groupBy("prscrbr_npi", "report_year").agg(
        money_sum("total_drug_cost").alias("total_drug_spend"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("total_beneficiaries").cast("bigint").alias("total_beneficiaries"),
    )


MEASURES = {"spend": "total_drug_spend", "claims": "total_claims",
            "beneficiaries": "total_beneficiaries"}


def prescriber_ranking(fct: DataFrame, measure: str = "spend", k: int = 10) -> DataFrame:
    """Top ``k`` prescribers per year by spend, claims or beneficiaries.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per year in each
    partition before the exchange, so a year never lands whole in one task."""
    column = MEASURES[measure]
    ordered = Window.partitionBy("report_year").orderBy(
        F.desc_nulls_last(column), F.asc("prscrbr_npi")
    )
    return (
        prescriber_year_totals(fct)
        .withColumn("rank", F.row_number().over(ordered))
        .where(F.col("rank") <= int(k))
        .select(F.col("report_year").cast("int"), F.col("rank").cast("int"), "prscrbr_npi",
                "total_drug_spend", "total_claims", "total_beneficiaries")
    )


def prescriber_segments(
    fct: DataFrame, top: float = 0.01, next_: float = 0.10, partitions: int | None = None
) -> DataFrame:
    """Top 1 percent, next 9 percent and the rest of each year's prescribers
    by spend, with counts and spend share.

    Positions come from ``ranking.positions`` (a range-partitioned sort), so
    no task holds a whole year."""
    totals = prescriber_year_totals(fct).select("prscrbr_npi", "report_year", "total_drug_spend")
    counted = totals.groupBy("report_year").agg(F.count(F.lit(1)).alias("n"))
    ranked = positions(
        totals, ["report_year"],
        [F.desc_nulls_last("total_drug_spend"), F.asc("prscrbr_npi")],
        partitions=partitions,
    )
    # ``counted`` holds one row per year; adaptive execution broadcasts it.
    labelled = ranked.join(counted, "report_year").withColumn(
        "segment",
        F.when(F.col("position") <= F.ceil(F.col("n") * F.lit(top)), F.lit("top_1pct"))
        .when(F.col("position") <= F.ceil(F.col("n") * F.lit(next_)), F.lit("next_9pct"))
        .otherwise(F.lit("rest")),
    )
    seg = labelled.groupBy("report_year", "segment").agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.sum(to_minor_units("total_drug_spend")).alias("cents"),
    )
    year = Window.partitionBy("report_year")
    return seg.select(
        F.col("report_year").cast("int"), "segment", F.col("prescribers").cast("bigint"),
        from_minor_units("cents").alias("total_drug_spend"),
        ratio(F.col("cents"), F.sum("cents").over(year)).alias("spend_share"),
    )


def prescriber_year_over_year(fct: DataFrame) -> DataFrame:
    """Each prescriber's spend and claims against the year before.

    ``lag`` over one NPI's years (a handful of rows) replaces a self-join;
    the lagged values count only when they come from exactly one year earlier."""
    cur = prescriber_year_totals(fct).select(
        "prscrbr_npi", "report_year", F.col("total_drug_spend").alias("spend"),
        F.col("total_claims").alias("claims"),
    )
    w = Window.partitionBy("prscrbr_npi").orderBy("report_year")
    adjacent = F.lag("report_year").over(w) == F.col("report_year") - 1
    with_prev = cur.select(
        "*",
        F.when(adjacent, F.lag("spend").over(w)).alias("prev_spend"),
        F.when(adjacent, F.lag("claims").over(w)).alias("prev_claims"),
        F.coalesce(adjacent, F.lit(False)).alias("p_present"),
    )
    change = from_minor_units(to_minor_units("spend") - to_minor_units("prev_spend"))
    return with_prev.select(
        "prscrbr_npi", F.col("report_year").cast("int"), "spend", "claims", "prev_spend",
        "prev_claims", change.alias("spend_change"),
        ratio(change, "prev_spend").alias("spend_change_pct"),
        F.when(F.col("p_present"), F.lit("continuing")).otherwise(F.lit("new")).alias("status"),
    )


def new_and_departed_prescribers(fct: DataFrame) -> DataFrame:
    """Per year after the first: prescribers, retained, new and departed,
    against the year before.

    Each (NPI, year) is emitted as present in its year and as present in the
    following year's "previous" set; one aggregate per (NPI, year) then gives
    both flags, with no join between years."""
    pairs = fct.where(F.col("prscrbr_npi").isNotNull()).select("prscrbr_npi", "report_year").distinct()
    flags = pairs.select("prscrbr_npi", "report_year", F.lit(1).alias("cur"), F.lit(0).alias("prev")).unionByName(
        pairs.select("prscrbr_npi", (F.col("report_year") + 1).alias("report_year"),
                     F.lit(0).alias("cur"), F.lit(1).alias("prev"))
    ).groupBy("prscrbr_npi", "report_year").agg(F.max("cur").alias("c"), F.max("prev").alias("p"))
    counts = flags.groupBy("report_year").agg(
        F.sum("c").alias("prescribers"),
        F.sum(F.col("c") * F.col("p")).alias("retained"),
        F.sum(F.col("c") * (1 - F.col("p"))).alias("new_prescribers"),
        F.sum((1 - F.col("c")) * F.col("p")).alias("departed"),
    )
    # One row per report year present; the first year has no year before it.
    years = fct.select("report_year").distinct()
    present = years.withColumn(
        "first_year", F.min("report_year").over(Window.partitionBy(F.lit(1)))
    ).where(F.col("report_year") > F.col("first_year"))
    return present.join(counts, "report_year", "left").select(
        F.col("report_year").cast("int"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("prescribers", "retained", "new_prescribers", "departed")],
    )


def prescriber_attribute_changes(fct: DataFrame) -> DataFrame:
    """NPIs whose name, city, state or specialty varies within one year."""
    combos = fct.where(F.col("prscrbr_npi").isNotNull()).groupBy(
        "prscrbr_npi", "report_year", *ATTRIBUTES
    ).agg(F.count(F.lit(1)).alias("n"))
    return combos.groupBy("prscrbr_npi", "report_year").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        F.count_distinct("prscrbr_city").alias("cities"),
        F.count_distinct("prscrbr_state_abrvtn").alias("states"),
    ).where(F.col("variants") > 1).select(
        "prscrbr_npi", F.col("report_year").cast("int"), F.col("variants").cast("bigint"),
        F.col("rows").cast("bigint"), F.col("cities").cast("bigint"), F.col("states").cast("bigint"),
    )


# ------------------------------------------------------------------ drugs


def brand_generic_cost_split(brand_mart: DataFrame) -> DataFrame:
    """Spend and claims per Brand/Generic label and year, with shares."""
    agg = brand_mart.groupBy("report_year", "brand_generic").agg(
        F.sum(to_minor_units("total_drug_spend")).alias("cents"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
    )
    year = Window.partitionBy("report_year")
    return agg.select(
        F.col("report_year").cast("int"), "brand_generic",
        from_minor_units("cents").alias("total_drug_spend"), "total_claims",
        ratio(F.col("cents"), F.sum("cents").over(year)).alias("spend_share"),
        ratio(F.col("total_claims"), F.sum("total_claims").over(year)).alias("claims_share"),
    )


def generic_adoption_trend(brand_mart: DataFrame) -> DataFrame:
    """Generic share of claims per year and its change from the year before."""
    per_year = brand_mart.groupBy("report_year").agg(
        F.coalesce(F.sum(F.when(F.col("brand_generic") == "Generic", F.col("total_claims"))),
                   F.lit(0)).cast("bigint").alias("generic_claims"),
        F.coalesce(F.sum("total_claims"), F.lit(0)).cast("bigint").alias("total_claims"),
    ).withColumn("generic_share", ratio("generic_claims", "total_claims"))
    prev = per_year.select((F.col("report_year") + 1).alias("report_year"),
                           F.col("generic_share").alias("prev_share"))
    return per_year.join(prev, "report_year", "left").select(
        F.col("report_year").cast("int"), "generic_claims", "total_claims", "generic_share",
        (F.col("generic_share") - F.col("prev_share")).alias("share_change"),
    )


def generic_savings(brand_mart: DataFrame) -> DataFrame:
    """What brand claims would have cost at the same generic's cost per claim."""
    brand = brand_mart.where(
        (F.col("brand_generic") == "Brand") & F.col("gnrc_name").isNotNull()
    ).select("report_year", "brnd_name", "gnrc_name",
             F.col("total_drug_spend").alias("brand_spend"),
             F.col("total_claims").alias("brand_claims"))
    generic = brand_mart.where(
        (F.col("brand_generic") == "Generic") & F.col("avg_cost_per_claim").isNotNull()
    ).select(F.col("report_year").alias("g_year"), F.col("gnrc_name").alias("g_name"),
             F.col("avg_cost_per_claim").alias("generic_cost_per_claim"))
    joined = brand.join(
        generic,
        (brand["report_year"] == generic["g_year"]) & (brand["gnrc_name"] == generic["g_name"]),
        "inner",
    )
    saving = F.greatest(
        F.lit(0.0), F.col("brand_spend") - F.col("brand_claims") * F.col("generic_cost_per_claim")
    )
    return joined.select(
        F.col("report_year").cast("int"), "brnd_name", "gnrc_name", "brand_spend", "brand_claims",
        "generic_cost_per_claim",
        F.when(F.col("brand_spend").isNull() | F.col("brand_claims").isNull(), F.lit(None))
        .otherwise(saving).cast("double").alias("potential_savings"),
    )


def drug_cost_trend(fct: DataFrame) -> DataFrame:
    """Cost per claim of each generic by year and its change from the year before."""
    agg = fct.groupBy("gnrc_name", "report_year").agg(
        money_sum("total_drug_cost").alias("spend"),
        F.sum("total_claims").cast("bigint").alias("claims"),
        F.count_distinct("prscrbr_npi").alias("prescribers"),
    ).withColumn("cost_per_claim", ratio("spend", "claims"))
    prev = agg.select(F.col("gnrc_name").alias("p_name"), (F.col("report_year") + 1).alias("p_year"),
                      F.col("cost_per_claim").alias("prev_cost_per_claim"))
    joined = agg.join(
        prev, agg["gnrc_name"].eqNullSafe(prev["p_name"]) & (agg["report_year"] == prev["p_year"]),
        "left",
    )
    return joined.select(
        "gnrc_name", F.col("report_year").cast("int"), "spend", "claims", "prescribers",
        "cost_per_claim", "prev_cost_per_claim",
        (ratio("cost_per_claim", "prev_cost_per_claim") - F.lit(1.0)).alias("change_pct"),
    )


# Plain SQL of the same results over ``rx_prescriber_drug``, written the direct way (windows
# over whole years, self-joins) to test the reports above.
_NPI_YEAR_SQL = f"""
SELECT prscrbr_npi, report_year, {money_sum_sql('total_drug_cost')} AS total_drug_spend,
       CAST(SUM(total_claims) AS BIGINT) AS total_claims,
       CAST(SUM(total_beneficiaries) AS BIGINT) AS total_beneficiaries
FROM ({FACT_SQL}) WHERE prscrbr_npi IS NOT NULL GROUP BY prscrbr_npi, report_year
"""

DIM_PRESCRIBER_SQL = f"""
WITH f AS ({FACT_SQL}),
combos AS (
  SELECT DISTINCT prscrbr_npi, report_year, prscrbr_last_org_name, prscrbr_first_name,
         prscrbr_city, prscrbr_state_abrvtn, prscrbr_type
  FROM f WHERE prscrbr_npi IS NOT NULL),
span AS (
  SELECT prscrbr_npi, MIN(report_year) AS first_year, MAX(report_year) AS last_year,
         COUNT(DISTINCT report_year) AS years_present
  FROM f WHERE prscrbr_npi IS NOT NULL GROUP BY prscrbr_npi),
pick AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY prscrbr_npi ORDER BY report_year DESC,
         prscrbr_last_org_name ASC NULLS LAST, prscrbr_first_name ASC NULLS LAST,
         prscrbr_city ASC NULLS LAST, prscrbr_state_abrvtn ASC NULLS LAST,
         prscrbr_type ASC NULLS LAST) AS rn
  FROM combos)
SELECT p.prscrbr_npi, p.prscrbr_last_org_name, p.prscrbr_first_name, p.prscrbr_city,
       p.prscrbr_state_abrvtn, p.prscrbr_type, CAST(s.first_year AS INTEGER) AS first_year,
       CAST(s.last_year AS INTEGER) AS last_year, CAST(s.years_present AS INTEGER) AS years_present
FROM pick p JOIN span s ON p.prscrbr_npi = s.prscrbr_npi WHERE p.rn = 1
"""

DIM_DRUG_SQL = """
SELECT brnd_name, gnrc_name,
       CASE WHEN brnd_name = gnrc_name THEN 'Generic' ELSE 'Brand' END AS brand_generic,
       CAST(MIN(report_year) AS INTEGER) AS first_year, CAST(MAX(report_year) AS INTEGER) AS last_year
FROM rx_prescriber_drug GROUP BY brnd_name, gnrc_name
"""

# Spend of each state code and year, straight from the raw rows.
STATE_YEARS_SQL = f"""
SELECT prscrbr_state_abrvtn AS state_code, CAST(report_year AS INTEGER) AS report_year,
       {money_sum_sql('tot_drug_cst')} AS total_drug_spend, CAST(SUM(tot_clms) AS BIGINT) AS total_claims,
       COUNT(DISTINCT prscrbr_npi) AS total_providers
FROM rx_prescriber_drug GROUP BY ALL
"""

STATE_SPEND_RANKING_SQL = f"""
SELECT report_year, state_code, {taxonomy.state_name_sql('state_code')} AS state_name,
       {taxonomy.region_sql('state_code')} AS region, total_drug_spend,
       CAST(RANK() OVER (PARTITION BY report_year ORDER BY total_drug_spend DESC NULLS LAST) AS INTEGER) AS spend_rank,
       total_drug_spend / NULLIF(SUM(total_drug_spend) OVER (PARTITION BY report_year), 0) AS spend_share
FROM ({STATE_YEARS_SQL})
"""

SPEND_YEAR_OVER_YEAR_SQL = f"""
WITH m AS ({STATE_YEARS_SQL})
SELECT c.state_code, c.report_year, c.total_drug_spend, p.total_drug_spend AS prev_spend,
       c.total_drug_spend - p.total_drug_spend AS change_abs,
       (c.total_drug_spend - p.total_drug_spend) / NULLIF(p.total_drug_spend, 0) AS change_pct
FROM m c LEFT JOIN m p
  ON c.state_code IS NOT DISTINCT FROM p.state_code AND p.report_year = c.report_year - 1
"""

HIGH_COST_REGIONS_SQL = f"""
WITH g AS (
  SELECT {taxonomy.region_sql('prscrbr_state_abrvtn')} AS region, report_year,
         {money_sum_sql('total_drug_cost')} AS total_drug_spend,
         CAST(SUM(total_claims) AS BIGINT) AS total_claims,
         COUNT(DISTINCT prscrbr_npi) AS total_prescribers
  FROM ({FACT_SQL}) GROUP BY 1, report_year)
SELECT region, CAST(report_year AS INTEGER) AS report_year, total_drug_spend, total_claims,
       total_prescribers, total_drug_spend / NULLIF(total_claims, 0) AS avg_cost_per_claim,
       CAST(RANK() OVER (PARTITION BY report_year ORDER BY total_drug_spend DESC NULLS LAST) AS INTEGER) AS region_rank
FROM g
"""

SPECIALTY_COMPARISON_SQL = f"""
WITH spent AS (
  SELECT COALESCE(prscrbr_type, 'Unknown') AS specialty, CAST(report_year AS INTEGER) AS report_year,
         CAST(SUM(tot_clms) AS BIGINT) AS total_claims, {money_sum_sql('tot_drug_cst')} AS spend
  FROM rx_prescriber_drug GROUP BY ALL),
y AS (SELECT *, spend / NULLIF(total_claims, 0) AS avg_cost_per_claim,
             SUM(spend) OVER (PARTITION BY report_year)
                / NULLIF(SUM(total_claims) OVER (PARTITION BY report_year), 0) AS year_cost_per_claim
      FROM spent)
SELECT report_year, specialty, {taxonomy.specialty_group_sql('specialty')} AS specialty_group, total_claims,
       CAST(RANK() OVER (PARTITION BY report_year ORDER BY total_claims DESC NULLS LAST) AS INTEGER) AS claims_rank,
       avg_cost_per_claim, year_cost_per_claim,
       avg_cost_per_claim / NULLIF(year_cost_per_claim, 0) AS cost_index
FROM y
"""

KPI_SUMMARY_SQL = f"""
SELECT {money_sum_sql('total_drug_cost')} AS total_drug_spend,
       CAST(SUM(total_claims) AS BIGINT) AS total_claims,
       CAST(SUM(total_beneficiaries) AS BIGINT) AS total_beneficiaries,
       COUNT(DISTINCT prscrbr_npi) AS distinct_prescribers,
       {money_sum_sql('total_drug_cost')} / NULLIF(SUM(total_claims), 0) AS avg_cost_per_claim
FROM ({FACT_SQL})
"""

DRILL_DOWN_SQL = f"""
SELECT CAST(5 - (GROUPING(report_year) + GROUPING(region) + GROUPING(state_code)
                 + GROUPING(specialty) + GROUPING(gnrc_name)) AS INTEGER) AS level,
       CAST(report_year AS INTEGER) AS report_year, region, state_code, specialty, gnrc_name,
       {money_sum_sql('total_drug_cost')} AS total_drug_spend,
       CAST(SUM(total_claims) AS BIGINT) AS total_claims,
       COUNT(DISTINCT prscrbr_npi) AS total_prescribers
FROM (SELECT report_year, {taxonomy.region_sql('prscrbr_state_abrvtn')} AS region,
             prscrbr_state_abrvtn AS state_code, prscrbr_type AS specialty, gnrc_name,
             prscrbr_npi, total_drug_cost, total_claims
      FROM ({FACT_SQL}))
GROUP BY ROLLUP (report_year, region, state_code, specialty, gnrc_name)
"""

TOP_GENERICS_BY_STATE_SQL = f"""
WITH g AS (
  SELECT prscrbr_state_abrvtn AS state_code, report_year, gnrc_name,
         {money_sum_sql('total_drug_cost')} AS spend, CAST(SUM(total_claims) AS BIGINT) AS claims
  FROM ({FACT_SQL})
  WHERE prscrbr_state_abrvtn IS NOT NULL AND gnrc_name IS NOT NULL
  GROUP BY prscrbr_state_abrvtn, report_year, gnrc_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code, report_year
                                   ORDER BY spend DESC NULLS LAST, gnrc_name ASC) AS rank FROM g)
SELECT state_code, CAST(report_year AS INTEGER) AS report_year, CAST(rank AS INTEGER) AS rank,
       gnrc_name, spend, claims
FROM r WHERE rank <= 5
"""

SPECIALTY_DRUG_MIX_SQL = f"""
WITH g AS (
  SELECT prscrbr_type AS specialty, report_year, gnrc_name,
         CAST(SUM(total_claims) AS BIGINT) AS claims
  FROM ({FACT_SQL}) WHERE gnrc_name IS NOT NULL
  GROUP BY prscrbr_type, report_year, gnrc_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY specialty, report_year
                                   ORDER BY claims DESC NULLS LAST, gnrc_name ASC) AS rank,
             CAST(claims AS DOUBLE) / NULLIF(SUM(claims) OVER (PARTITION BY specialty, report_year), 0) AS claims_share
      FROM g)
SELECT specialty, CAST(report_year AS INTEGER) AS report_year, CAST(rank AS INTEGER) AS rank,
       gnrc_name, claims, claims_share
FROM r WHERE rank <= 5
"""

NEW_AND_DEPARTED_PRESCRIBERS_SQL = """
WITH s AS (SELECT DISTINCT report_year AS y, prscrbr_npi AS n FROM rx_prescriber_drug
           WHERE prscrbr_npi IS NOT NULL),
years AS (SELECT DISTINCT report_year AS y FROM rx_prescriber_drug)
SELECT CAST(yy.y AS INTEGER) AS report_year,
       CAST((SELECT COUNT(*) FROM s WHERE s.y = yy.y) AS BIGINT) AS prescribers,
       CAST((SELECT COUNT(*) FROM s a JOIN s b ON a.n = b.n AND b.y = a.y - 1 WHERE a.y = yy.y) AS BIGINT) AS retained,
       CAST((SELECT COUNT(*) FROM s a WHERE a.y = yy.y
              AND NOT EXISTS (SELECT 1 FROM s b WHERE b.n = a.n AND b.y = a.y - 1)) AS BIGINT) AS new_prescribers,
       CAST((SELECT COUNT(*) FROM s b WHERE b.y = yy.y - 1
              AND NOT EXISTS (SELECT 1 FROM s a WHERE a.n = b.n AND a.y = yy.y)) AS BIGINT) AS departed
FROM years yy WHERE yy.y > (SELECT MIN(y) FROM years)
"""

PRESCRIBER_ATTRIBUTE_CHANGES_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_SQL}) WHERE prscrbr_npi IS NOT NULL),
v AS (SELECT prscrbr_npi, report_year, COUNT(*) AS variants
      FROM (SELECT DISTINCT prscrbr_npi, report_year, prscrbr_last_org_name, prscrbr_first_name,
                   prscrbr_city, prscrbr_state_abrvtn, prscrbr_type FROM f)
      GROUP BY prscrbr_npi, report_year HAVING COUNT(*) > 1)
SELECT f.prscrbr_npi, CAST(f.report_year AS INTEGER) AS report_year, v.variants,
       COUNT(*) AS rows, COUNT(DISTINCT f.prscrbr_city) AS cities,
       COUNT(DISTINCT f.prscrbr_state_abrvtn) AS states
FROM f JOIN v ON f.prscrbr_npi = v.prscrbr_npi AND f.report_year = v.report_year
GROUP BY f.prscrbr_npi, f.report_year, v.variants
"""

PRESCRIBER_RANKING_SQL = f"""
SELECT CAST(report_year AS INTEGER) AS report_year, CAST(rank AS INTEGER) AS rank, prscrbr_npi,
       total_drug_spend, total_claims, total_beneficiaries
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY report_year
                                   ORDER BY total_drug_spend DESC NULLS LAST, prscrbr_npi) AS rank
      FROM ({_NPI_YEAR_SQL}))
WHERE rank <= 10
"""

PRESCRIBER_SEGMENTS_SQL = f"""
WITH p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY report_year
                               ORDER BY total_drug_spend DESC NULLS LAST, prscrbr_npi) AS pos,
         COUNT(*) OVER (PARTITION BY report_year) AS n
  FROM ({_NPI_YEAR_SQL})),
s AS (
  SELECT report_year,
         CASE WHEN pos <= CEIL(n * 0.01) THEN 'top_1pct'
              WHEN pos <= CEIL(n * 0.10) THEN 'next_9pct' ELSE 'rest' END AS segment,
         COUNT(*) AS prescribers, {money_sum_sql('total_drug_spend')} AS total_drug_spend
  FROM p GROUP BY 1, 2)
SELECT CAST(report_year AS INTEGER) AS report_year, segment, prescribers, total_drug_spend,
       total_drug_spend / NULLIF(SUM(total_drug_spend) OVER (PARTITION BY report_year), 0) AS spend_share
FROM s
"""

PRESCRIBER_YEAR_OVER_YEAR_SQL = f"""
WITH t AS ({_NPI_YEAR_SQL})
SELECT c.prscrbr_npi, CAST(c.report_year AS INTEGER) AS report_year, c.total_drug_spend AS spend,
       c.total_claims AS claims, p.total_drug_spend AS prev_spend, p.total_claims AS prev_claims,
       c.total_drug_spend - p.total_drug_spend AS spend_change,
       (c.total_drug_spend - p.total_drug_spend) / NULLIF(p.total_drug_spend, 0) AS spend_change_pct,
       CASE WHEN p.prscrbr_npi IS NULL THEN 'new' ELSE 'continuing' END AS status
FROM t c LEFT JOIN t p ON c.prscrbr_npi = p.prscrbr_npi AND p.report_year = c.report_year - 1
"""

BRAND_GENERIC_COST_SPLIT_SQL = f"""
WITH g AS (
  SELECT report_year, brand_generic, {money_sum_sql('total_drug_spend')} AS total_drug_spend,
         CAST(SUM(total_claims) AS BIGINT) AS total_claims
  FROM ({MART_BRAND_GENERIC_SUMMARY_SQL}) GROUP BY report_year, brand_generic)
SELECT report_year, brand_generic, total_drug_spend, total_claims,
       total_drug_spend / NULLIF(SUM(total_drug_spend) OVER (PARTITION BY report_year), 0) AS spend_share,
       CAST(total_claims AS DOUBLE) / NULLIF(SUM(total_claims) OVER (PARTITION BY report_year), 0) AS claims_share
FROM g
"""

GENERIC_ADOPTION_TREND_SQL = f"""
WITH y AS (
  SELECT report_year,
         CAST(COALESCE(SUM(CASE WHEN brand_generic = 'Generic' THEN total_claims END), 0) AS BIGINT) AS generic_claims,
         CAST(COALESCE(SUM(total_claims), 0) AS BIGINT) AS total_claims
  FROM ({MART_BRAND_GENERIC_SUMMARY_SQL}) GROUP BY report_year),
s AS (SELECT *, CAST(generic_claims AS DOUBLE) / NULLIF(total_claims, 0) AS generic_share FROM y)
SELECT c.report_year, c.generic_claims, c.total_claims, c.generic_share,
       c.generic_share - p.generic_share AS share_change
FROM s c LEFT JOIN s p ON p.report_year = c.report_year - 1
"""

GENERIC_SAVINGS_SQL = f"""
WITH m AS ({MART_BRAND_GENERIC_SUMMARY_SQL})
SELECT b.report_year, b.brnd_name, b.gnrc_name, b.total_drug_spend AS brand_spend,
       b.total_claims AS brand_claims, g.avg_cost_per_claim AS generic_cost_per_claim,
       CASE WHEN b.total_drug_spend IS NULL OR b.total_claims IS NULL THEN NULL
            ELSE GREATEST(0.0, b.total_drug_spend - b.total_claims * g.avg_cost_per_claim) END AS potential_savings
FROM m b JOIN m g
  ON g.report_year = b.report_year AND g.brnd_name = b.gnrc_name AND g.gnrc_name = b.gnrc_name
WHERE b.brand_generic = 'Brand' AND b.gnrc_name IS NOT NULL
  AND g.brand_generic = 'Generic' AND g.avg_cost_per_claim IS NOT NULL
"""

DRUG_COST_TREND_SQL = f"""
WITH g AS (
  SELECT gnrc_name, report_year, {money_sum_sql('total_drug_cost')} AS spend,
         CAST(SUM(total_claims) AS BIGINT) AS claims, COUNT(DISTINCT prscrbr_npi) AS prescribers,
         {money_sum_sql('total_drug_cost')} / NULLIF(SUM(total_claims), 0) AS cost_per_claim
  FROM ({FACT_SQL}) GROUP BY gnrc_name, report_year)
SELECT c.gnrc_name, CAST(c.report_year AS INTEGER) AS report_year, c.spend, c.claims,
       c.prescribers, c.cost_per_claim, p.cost_per_claim AS prev_cost_per_claim,
       c.cost_per_claim / NULLIF(p.cost_per_claim, 0) - 1 AS change_pct
FROM g c LEFT JOIN g p
  ON c.gnrc_name IS NOT DISTINCT FROM p.gnrc_name AND p.report_year = c.report_year - 1
"""


# ----------------------------------------------------- 65+ and day supply


def ge65_share_by_state(raw: DataFrame) -> DataFrame:
    """Per state code and year: the share of claims and spend for
    beneficiaries aged 65 and over.

    65+ figures are published only where they are not suppressed, so the
    shares are taken over rows whose 65+ claims are not flagged
    (``ge65_sprsn_flag`` null) and both figures are given;
    ``suppressed_rows`` counts the flagged ones."""
    open_rows = F.col("ge65_sprsn_flag").isNull()
    agg = raw.groupBy(F.col("prscrbr_state_abrvtn").alias("state_code"), "report_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~open_rows).alias("suppressed_rows"),
        F.sum(F.when(open_rows & F.col("ge65_tot_clms").isNotNull(), F.col("tot_clms"))).alias("open_claims"),
        F.sum(F.when(open_rows, F.col("ge65_tot_clms"))).alias("ge65_claims"),
        F.sum(F.when(open_rows & F.col("tot_clms").isNotNull(), F.col("ge65_tot_clms"))).alias("paired_claims"),
        F.sum(F.when(open_rows & F.col("ge65_tot_drug_cst").isNotNull(), to_minor_units("tot_drug_cst"))).alias("open_cents"),
        F.sum(F.when(open_rows & F.col("tot_drug_cst").isNotNull(), to_minor_units("ge65_tot_drug_cst"))).alias("paired_cents"),
        F.sum(F.when(open_rows, to_minor_units("ge65_tot_drug_cst"))).alias("ge65_cents"),
    )
    return agg.select(
        "state_code", F.col("report_year").cast("int"), F.col("rows").cast("bigint"),
        F.col("suppressed_rows").cast("bigint"),
        F.col("ge65_claims").cast("bigint"),
        from_minor_units("ge65_cents").alias("ge65_spend"),
        ratio("paired_claims", "open_claims").alias("ge65_claim_share"),
        ratio("paired_cents", "open_cents").alias("ge65_spend_share"),
    )


def day_supply_by_drug(fct_days: DataFrame) -> DataFrame:
    """Per generic name and year: days supplied, 30-day fills and spend, with
    days per claim and cost per 30-day fill.  Input: ``fct_with_day_supply``
    extended with ``tot_30day_fills`` (see ``day_supply_input``)."""
    agg = fct_days.groupBy("gnrc_name", "report_year").agg(
        F.sum("total_day_supply").cast("bigint").alias("total_day_supply"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.sum("tot_30day_fills").alias("total_30day_fills"),
        money_sum("total_drug_cost").alias("total_drug_spend"),
    )
    return agg.select(
        "gnrc_name", F.col("report_year").cast("int"), "total_day_supply", "total_claims",
        "total_30day_fills", "total_drug_spend",
        ratio("total_day_supply", "total_claims").alias("days_per_claim"),
        ratio("total_drug_spend", "total_30day_fills").alias("cost_per_30day_fill"),
    )


def day_supply_input(raw: DataFrame) -> DataFrame:
    """The fact with days supplied and 30-day fills carried along."""
    from rxlake.operators import models

    with_days = raw.withColumn("total_day_supply", F.col("tot_day_suply").cast("bigint"))
    return models.fct_prescriptions(
        models.stg_prescribers(with_days, extra=("total_day_supply", "tot_30day_fills"))
    )


GE65_SHARE_BY_STATE_SQL = f"""
SELECT prscrbr_state_abrvtn AS state_code, CAST(report_year AS INTEGER) AS report_year,
       COUNT(*) AS rows, COUNT(ge65_sprsn_flag) AS suppressed_rows,
       CAST(SUM(CASE WHEN ge65_sprsn_flag IS NULL THEN ge65_tot_clms END) AS BIGINT) AS ge65_claims,
       {money_sum_sql('CASE WHEN ge65_sprsn_flag IS NULL THEN ge65_tot_drug_cst END')} AS ge65_spend,
       CAST(SUM(CASE WHEN ge65_sprsn_flag IS NULL AND tot_clms IS NOT NULL THEN ge65_tot_clms END) AS DOUBLE)
         / NULLIF(SUM(CASE WHEN ge65_sprsn_flag IS NULL AND ge65_tot_clms IS NOT NULL THEN tot_clms END), 0) AS ge65_claim_share,
       {money_sum_sql('CASE WHEN ge65_sprsn_flag IS NULL AND tot_drug_cst IS NOT NULL THEN ge65_tot_drug_cst END')}
         / NULLIF({money_sum_sql('CASE WHEN ge65_sprsn_flag IS NULL AND ge65_tot_drug_cst IS NOT NULL THEN tot_drug_cst END')}, 0)
         AS ge65_spend_share
FROM rx_prescriber_drug GROUP BY prscrbr_state_abrvtn, report_year
"""

DAY_SUPPLY_BY_DRUG_SQL = f"""
SELECT gnrc_name, CAST(report_year AS INTEGER) AS report_year,
       CAST(SUM(tot_day_suply) AS BIGINT) AS total_day_supply,
       CAST(SUM(tot_clms) AS BIGINT) AS total_claims,
       SUM(tot_30day_fills) AS total_30day_fills,
       {money_sum_sql('tot_drug_cst')} AS total_drug_spend,
       CAST(SUM(tot_day_suply) AS DOUBLE) / NULLIF(SUM(tot_clms), 0) AS days_per_claim,
       {money_sum_sql('tot_drug_cst')} / NULLIF(SUM(tot_30day_fills), 0) AS cost_per_30day_fill
FROM rx_prescriber_drug GROUP BY gnrc_name, report_year
"""


def specialty_state_mix(fct: DataFrame) -> DataFrame:
    """Per state code, year and specialty: spend, claims, distinct
    prescribers and the specialty's share of the state's spend that year.

    A NULL state code is its own group, as in the state mart."""
    agg = fct.groupBy(
        F.col("prscrbr_state_abrvtn").alias("state_code"), "report_year",
        F.col("prscrbr_type").alias("specialty"),
    ).agg(
        F.sum(to_minor_units("total_drug_cost")).alias("cents"),
        F.sum("total_claims").cast("bigint").alias("total_claims"),
        F.count_distinct("prscrbr_npi").alias("total_prescribers"),
    )
    state_year = Window.partitionBy("state_code", "report_year")
    return agg.select(
        "state_code", F.col("report_year").cast("int"), "specialty",
        from_minor_units("cents").alias("total_drug_spend"), "total_claims", "total_prescribers",
        ratio(F.col("cents"), F.sum("cents").over(state_year)).alias("spend_share"),
    )


SPECIALTY_STATE_MIX_SQL = f"""
WITH g AS (
  SELECT prscrbr_state_abrvtn AS state_code, report_year, prscrbr_type AS specialty,
         {money_sum_sql('total_drug_cost')} AS total_drug_spend,
         CAST(SUM(total_claims) AS BIGINT) AS total_claims,
         COUNT(DISTINCT prscrbr_npi) AS total_prescribers
  FROM ({FACT_SQL}) GROUP BY prscrbr_state_abrvtn, report_year, prscrbr_type)
SELECT state_code, CAST(report_year AS INTEGER) AS report_year, specialty, total_drug_spend,
       total_claims, total_prescribers,
       total_drug_spend / NULLIF(SUM(total_drug_spend) OVER (PARTITION BY state_code, report_year), 0) AS spend_share
FROM g
"""
