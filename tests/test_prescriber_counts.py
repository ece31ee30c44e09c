"""Distinct prescribers from stored bitmaps, against sets built row by row."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rxlake.plans import jobs, prescriber_counts


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_spans_equal_sets_of_prescribers(spark, request, scale):
    folder = request.getfixturevalue(scale)
    wh = jobs.attached_warehouse(spark, folder, "span-sets")
    regions = {r["state_code"]: r["region"] for r in wh.model("dim_geography").collect()}
    groups = {r["specialty"]: r["specialty_group"] for r in wh.model("dim_specialty").collect()}
    rows = wh.model("fct_prescriptions").select("report_year", "prscrbr_npi", "prscrbr_state_abrvtn", "prscrbr_type").collect()
    years, want = sorted({r[0] for r in rows}), defaultdict(set)
    for year, npi, state, specialty in rows:
        for first in years:
            for last in years:
                if first <= year <= last and npi is not None:
                    for region in (regions.get(state), "All"):
                        for group in (groups[specialty], "All"):
                            want[first, last, region, group].add(npi)
    got = jobs.prescriber_counts_by_span(spark, folder).collect()
    assert {tuple(r[:4]): r["prescribers"] for r in got} == {key: len(npis) for key, npis in want.items()}
    assert len(got) == len(want)


def test_counts_of_both_marts_come_from_one_summary(spark, sf0001):
    wh = jobs.seeded_warehouse(spark, sf0001, "one-summary")
    summary = prescriber_counts.refresh_summary(wh)
    for mart, key, count in (("mart_drug_spend_by_state", "state_code", "total_providers"),
                             ("mart_specialty_summary", "specialty", "total_prescribers")):
        want = jobs.marts.build_mart(mart, wh.fact()).select(key, "report_year", count).collect()
        got = prescriber_counts.distinct_prescribers(summary, key, "report_year").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, map(tuple, want)))


def test_loading_a_year_changes_only_its_part(spark, sf0001):
    wh = jobs.seeded_warehouse(spark, sf0001, "span-years")
    files = lambda: {f for f in prescriber_counts.refresh_summary(wh, []).inputFiles() if "report_year=2022" not in f}
    prescriber_counts.refresh_summary(wh)
    before, numbers = files(), dict(wh.spark.table(f"{wh.db('analytics')}.prescriber_numbers").collect())
    # Made-up NPIs that replace all those of 2022.
    wh.replace_years(wh.raw().where("report_year = 2022").withColumn("prscrbr_npi", F.concat(F.lit("new"), "prscrbr_npi")))
    summary = prescriber_counts.refresh_summary(wh, [2022])
    assert before and files() == before
    after = dict(wh.spark.table(f"{wh.db('analytics')}.prescriber_numbers").collect())
    assert numbers.items() < after.items() and len(set(after.values())) == len(after)
    got = {r["report_year"]: r["prescribers"] for r in prescriber_counts.distinct_prescribers(summary, "report_year").collect()}
    assert got == {r[0]: r[1] for r in wh.raw().groupBy("report_year").agg(F.count_distinct("prscrbr_npi")).collect()}
