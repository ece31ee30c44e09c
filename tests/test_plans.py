"""Physical-plan and invariant checks."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from rxlake.operators import marts, models, quality, reports
from rxlake.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_year_filter_prunes_partitions(spark, sf0001):
    wh = jobs.seeded_warehouse(spark, sf0001, "plan-prune")
    plan = _plan(wh.raw().where(F.col("report_year") == 2022).agg(F.count(F.lit(1))))
    assert "PartitionFilters: [isnotnull(report_year" in plan and "(report_year" in plan
    state = _plan(wh.raw().where("report_year = 2022 AND prscrbr_state_abrvtn = 'TX'"))
    assert "EqualTo(prscrbr_state_abrvtn,TX)" in state


def test_marts_read_only_the_columns_they_use(spark, sf0001):
    plan = _plan(marts.mart_drug_spend_by_state(jobs.fact_input(spark, sf0001)))
    schema = plan[plan.index("ReadSchema:"):].splitlines()[0]
    for used in ("report_year", "prscrbr_npi", "prscrbr_state_abrvtn", "tot_clms", "tot_drug_cst", "tot_benes"):
        assert used in schema
    for unused in ("prscrbr_city", "brnd_name", "ge65_tot_clms", "tot_day_suply"):
        assert unused not in schema


@pytest.mark.parametrize("name", ["mart_drug_spend_by_state", "mart_top_prescribers",
                                  "mart_brand_generic_summary", "mart_specialty_summary"])
def test_no_python_evaluation_in_marts(spark, sf0001, name):
    plan = _plan(marts.build_mart(name, jobs.fact_input(spark, sf0001)))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(reports.prescriber_ranking(jobs.fact_input(spark, sf0001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dimension_keys_are_unique(spark, odd):
    raw = jobs.raw_input(spark, odd)
    fct = models.fact_from_raw(raw)
    for dim, key in ((models.dim_geography(models.stg_prescribers(raw)), "state_code"),
                     (models.dim_specialty(fct), "specialty"),
                     (reports.dim_prescriber(fct), "prscrbr_npi")):
        assert dim.count() == dim.select(key).distinct().count()


def test_marts_agree_with_the_fact(spark, odd):
    fct = jobs.fact_input(spark, odd)
    built = {name: marts.build_mart(name, fct) for name in marts.MART_NAMES}
    rows = quality.cross_mart_consistency(fct, built).collect()
    assert rows and all(r["matches"] for r in rows)


def test_failed_replacement_keeps_the_old_year(spark, sf0001):
    wh = jobs.seeded_warehouse(spark, sf0001, "plan-fail")
    before = sorted(map(tuple, wh.raw().where("report_year = 2022").collect()), key=repr)
    failing = wh.raw().where("report_year = 2022").withColumn(
        "tot_clms", F.when(F.col("tot_clms") >= 0, F.col("tot_clms")).otherwise(
            F.raise_error(F.lit("failure injected by the test"))).cast("bigint"))
    failing = failing.unionByName(wh.raw().where("report_year = 2022").withColumn(
        "tot_clms", F.raise_error(F.lit("failure injected by the test")).cast("bigint")))
    with pytest.raises(Exception):
        wh.replace_years(failing)
    after = sorted(map(tuple, wh.raw().where("report_year = 2022").collect()), key=repr)
    assert after == before and len(before) > 0
