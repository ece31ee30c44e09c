import math

import pytest

from rxlake.operators import profiles, reports, spellings, spending
from rxlake.plans import jobs
from rxlake.sources import hospital
from tests.oracle import assert_same, duck, duck_rows, normalise, spark_rows

CASES = [
    (jobs.raw_row_count, profiles.RAW_ROW_COUNT_SQL),
    (jobs.raw_year_count, profiles.RAW_YEAR_COUNT_SQL),
    (jobs.raw_profile, profiles.RAW_PROFILE_SQL),
    (jobs.top_brands_by_cost, profiles.TOP_BRANDS_BY_COST_SQL),
    (jobs.null_profile_raw, profiles.NULL_PROFILE_RAW_SQL),
    (jobs.grain_violations, profiles.GRAIN_VIOLATIONS_SQL),
    (jobs.dim_prescriber, reports.DIM_PRESCRIBER_SQL),
    (jobs.dim_drug, reports.DIM_DRUG_SQL),
    (jobs.state_spend_ranking, reports.STATE_SPEND_RANKING_SQL),
    (jobs.spend_year_over_year, reports.SPEND_YEAR_OVER_YEAR_SQL),
    (jobs.high_cost_regions, reports.HIGH_COST_REGIONS_SQL),
    (jobs.specialty_comparison, reports.SPECIALTY_COMPARISON_SQL),
    (jobs.kpi_summary, reports.KPI_SUMMARY_SQL),
    (jobs.drill_down, reports.DRILL_DOWN_SQL),
    (jobs.new_and_departed_prescribers, reports.NEW_AND_DEPARTED_PRESCRIBERS_SQL),
    (jobs.top_generics_by_state, reports.TOP_GENERICS_BY_STATE_SQL),
    (jobs.specialty_drug_mix, reports.SPECIALTY_DRUG_MIX_SQL),
    (jobs.prescriber_attribute_changes, reports.PRESCRIBER_ATTRIBUTE_CHANGES_SQL),
    (jobs.prescriber_ranking, reports.PRESCRIBER_RANKING_SQL),
    (jobs.prescriber_segments, reports.PRESCRIBER_SEGMENTS_SQL),
    (jobs.prescriber_year_over_year, reports.PRESCRIBER_YEAR_OVER_YEAR_SQL),
    (jobs.brand_generic_cost_split, reports.BRAND_GENERIC_COST_SPLIT_SQL),
    (jobs.generic_adoption_trend, reports.GENERIC_ADOPTION_TREND_SQL),
    (jobs.generic_savings, reports.GENERIC_SAVINGS_SQL),
    (jobs.drug_cost_trend, reports.DRUG_COST_TREND_SQL),
    (jobs.drugs_prescribed_together, spending.DRUGS_PRESCRIBED_TOGETHER_SQL),
    (jobs.standardize_names, spellings.STANDARDIZE_NAMES_SQL),
    (jobs.hospital_load, hospital.HOSPITAL_LOAD_SQL),
    (jobs.hospital_row_count, hospital.HOSPITAL_ROW_COUNT_SQL),
    (jobs.hospital_profile, hospital.HOSPITAL_PROFILE_SQL),
    (jobs.hospital_measures_by_state, hospital.HOSPITAL_MEASURES_BY_STATE_SQL),
    (jobs.hospital_quality_kpis, hospital.HOSPITAL_QUALITY_KPIS_SQL),
    (jobs.state_health_overview, hospital.STATE_HEALTH_OVERVIEW_SQL),
    (jobs.ge65_share_by_state, reports.GE65_SHARE_BY_STATE_SQL),
    (jobs.day_supply_by_drug, reports.DAY_SUPPLY_BY_DRUG_SQL),
    (jobs.specialty_state_mix, reports.SPECIALTY_STATE_MIX_SQL),
    (jobs.hospital_quality_trend, hospital.HOSPITAL_QUALITY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_plain_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_ordered_outputs_keep_their_order(spark, odd):
    got = spark_rows(jobs.hospital_measures_by_state(spark, odd))
    want = duck_rows(duck(odd), hospital.HOSPITAL_MEASURES_BY_STATE_SQL)
    assert got == want


def test_previews_are_rows_of_their_tables(spark, odd):
    con = duck(odd)
    raw = normalise(duck_rows(con, "SELECT * FROM rx_prescriber_drug"))
    preview = normalise(spark_rows(jobs.raw_preview(spark, odd)))
    assert sum(preview.values()) == 10
    assert all(raw[r] >= n for r, n in preview.items())
    table = normalise(duck_rows(con, hospital.HOSPITAL_LOAD_SQL))
    hp = normalise(spark_rows(jobs.hospital_preview(spark, odd)))
    assert sum(hp.values()) == 10 and all(table[r] >= n for r, n in hp.items())


def test_kpi_filters(spark, sf001):
    got = jobs.kpi_summary(spark, sf001, years=[2022], states=["TX", "CA"],
                           specialties=["Internal Medicine", "Unknown"]).collect()[0]
    want = duck(sf001).execute(
        "SELECT CAST(SUM(CAST(ROUND(tot_drug_cst * 100) AS BIGINT)) / 100.0 AS DOUBLE), SUM(tot_clms), "
        "COUNT(DISTINCT prscrbr_npi) FROM rx_prescriber_drug WHERE report_year = 2022 "
        "AND prscrbr_state_abrvtn IN ('TX', 'CA') "
        "AND COALESCE(prscrbr_type, 'Unknown') IN ('Internal Medicine', 'Unknown')").fetchone()
    assert want[2] > 0
    assert math.isclose(got["total_drug_spend"], want[0]) and got["total_claims"] == want[1]
    assert got["distinct_prescribers"] == want[2]


def test_positions_are_exact_across_partitions(spark):
    from pyspark.sql import functions as F

    from rxlake.functions.ranking import positions

    df = spark.range(0, 5000).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k")
    )
    got = {(r["g"], r["k"]): r["position"] for r in positions(
        df, ["g"], [F.desc("v"), F.asc("k")], partitions=7).collect()}
    rows = sorted(df.collect(), key=lambda r: (r["g"], -r["v"], r["k"]))
    expected, last, pos = {}, None, 0
    for r in rows:
        pos = pos + 1 if r["g"] == last else 1
        last = r["g"]
        expected[(r["g"], r["k"])] = pos
    assert got == expected
