"""Periods of prescriber attributes, against a plain walk through the years."""

from collections import defaultdict

import pytest

from rxlake.operators import reports
from rxlake.plans import jobs


def periods(fact):
    """Per NPI its periods: first year, attributes, cents and claims."""
    by_year = defaultdict(lambda: defaultdict(list))
    for r in fact:
        if r["prscrbr_npi"] is not None:
            by_year[r["prscrbr_npi"]][r["report_year"]].append(r)
    out = {}
    for npi, years in by_year.items():
        own = []
        for year in sorted(years):
            held = min((tuple(r[a] for a in reports.ATTRIBUTES) for r in years[year]),
                       key=lambda combination: [(v is None, v or "") for v in combination])
            if not own or own[-1][1] != held:
                own.append([year, held, [], []])
            own[-1][2] += [round(r["total_drug_cost"] * 100) for r in years[year] if r["total_drug_cost"] is not None]
            own[-1][3] += [r["total_claims"] for r in years[year] if r["total_claims"] is not None]
        ends = [p[0] - 1 for p in own[1:]] + [None]
        for (year, held, cents, claims), end in zip(own, ends):
            out[npi, year] = (end, *held, sum(cents) / 100 if cents else None, sum(claims) if claims else None)
    return out


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_history_equals_a_walk_through_the_years(spark, request, scale):
    fct = jobs.fact_input(spark, request.getfixturevalue(scale))
    history = reports.dim_prescriber_history(fct)
    got = {tuple(r[:2]): tuple(r[2:]) for r in history.collect()}
    assert got == periods(fct.collect()) and len(got) == history.count()
    last = {r["prscrbr_npi"]: tuple(r[3:8]) for r in history.where("valid_to IS NULL").collect()}
    assert last == {r["prscrbr_npi"]: tuple(r[1:6]) for r in reports.dim_prescriber(fct).collect()}


def test_returning_attributes_gaps_and_rows_of_their_own_time(spark):
    # Made-up moves of one prescriber between two cities, with a year missing.
    rows = [("1", year, "X", None, city, "TX", "Dentist", 1.25, 1)
            for year, city in ((2013, "A"), (2014, "B"), (2016, "B"), (2017, "A"), (2017, "C"))]
    rows.append((None, 2014, "Y", None, "Z", "TX", "Dentist", 1.0, 1))
    fct = spark.createDataFrame(rows, "prscrbr_npi string, report_year int, prscrbr_last_org_name string, prscrbr_first_name string, "
                                "prscrbr_city string, prscrbr_state_abrvtn string, prscrbr_type string, total_drug_cost double, total_claims bigint")
    history = reports.dim_prescriber_history(fct)
    assert sorted((r["valid_from"], r["valid_to"], r["prscrbr_city"], r["total_drug_spend"]) for r in history.collect()) == [
        (2013, 2013, "A", 1.25), (2014, 2016, "B", 2.5), (2017, None, "A", 2.5)]
    held = reports.with_attributes_held(fct, history)
    assert held.columns == fct.columns
    assert sorted((r["report_year"], r["prscrbr_city"]) for r in held.collect()) == [
        (2013, "A"), (2014, "B"), (2014, "Z"), (2016, "B"), (2017, "A"), (2017, "A")]


def test_no_object_aggregate_in_the_dimension(spark, sf0001):
    plan = reports.dim_prescriber(jobs.fact_input(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan
