import pytest

from rxlake.operators import marts, models
from rxlake.plans import jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.stg_prescribers, models.STG_PRESCRIBERS_SQL),
    (jobs.fct_prescriptions, models.FCT_PRESCRIPTIONS_SQL),
    (jobs.fct_with_day_supply, models.FCT_WITH_DAY_SUPPLY_SQL),
    (jobs.dim_geography, models.DIM_GEOGRAPHY_SQL),
    (jobs.dim_specialty, models.DIM_SPECIALTY_SQL),
    (jobs.mart_brand_generic_summary, marts.MART_BRAND_GENERIC_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_matches_plain_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_same(job(spark, folder), duck(folder), sql)


def test_marts_equal_marts_built_through_dimension_joins(spark, odd):
    from pyspark.sql import functions as F

    from tests.oracle import normalise, spark_rows

    raw = jobs.raw_input(spark, odd)
    fct = models.fact_from_raw(raw)
    star = models.join_star(fct, models.dim_geography(models.stg_prescribers(raw)), models.dim_specialty(fct))
    assert star.count() == fct.count()
    joined_state = star.groupBy(
        F.col("prscrbr_state_abrvtn").alias("state_code"), "state_name", "region", "report_year"
    ).agg(F.sum("total_claims").alias("claims"), F.count_distinct("prscrbr_npi").alias("n"))
    direct = marts.mart_drug_spend_by_state(fct).select(
        "state_code", "state_name", "region", "report_year", "total_claims", "total_providers")
    assert normalise(spark_rows(joined_state)) == normalise(spark_rows(direct))
    joined_top = star.groupBy(
        "prscrbr_npi", "prscrbr_first_name", "prscrbr_last_org_name", "prscrbr_city",
        "prscrbr_state_abrvtn", "state_name", "prscrbr_type", "specialty_group", "report_year",
    ).agg(F.sum("total_claims"))
    direct_top = marts.mart_top_prescribers(fct).select(
        "prscrbr_npi", "prscrbr_first_name", "prscrbr_last_org_name", "prscrbr_city",
        "prscrbr_state_abrvtn", "state_name", "specialty", "specialty_group", "report_year",
        "total_claims")
    assert normalise(spark_rows(joined_top)) == normalise(spark_rows(direct_top))
