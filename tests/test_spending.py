"""Cost index, drivers of change and standard names, against SQL and their own laws.

Amounts that come from averages are compared to the cent."""

import pytest

from rxlake.operators import spellings, spending
from rxlake.operators.models import STG_COLUMNS
from rxlake.plans import jobs
from tests.oracle import duck, duck_rows, spark_rows


def by_key(rows, key):
    return {tuple(r[i] for i in key): r for r in rows}


@pytest.mark.parametrize("job,sql,key", [
    (jobs.prescriber_cost_index, spending.PRESCRIBER_COST_INDEX_SQL, (0, 1)),
    (jobs.spend_change_drivers, spending.SPEND_CHANGE_DRIVERS_SQL, (0, 1, 2)),
], ids=["cost index", "change drivers"])
@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_amounts_equal_sql_to_the_cent(spark, request, scale, job, sql, key):
    folder = request.getfixturevalue(scale)
    rows = spark_rows(job(spark, folder))
    got, want = by_key(rows, key), by_key(duck_rows(duck(folder), sql), key)
    assert len(rows) == len(got) and got.keys() == want.keys() and got
    for k, row in got.items():
        for mine, theirs in zip(row, want[k], strict=True):
            assert mine == (pytest.approx(theirs, abs=0.005, rel=1e-9) if isinstance(theirs, float) else theirs), k


FACT = "prscrbr_npi string, gnrc_name string, report_year int, total_claims bigint, total_drug_cost double"


def test_expected_spend_adds_up_to_the_spend(spark):
    fct = spark.createDataFrame([
        ("a", "x", 2022, 10, 100.0), ("b", "x", 2022, 10, 300.0), ("b", None, 2022, 1, 7.0),
        ("a", "free", 2022, 0, 50.0), (None, "x", 2022, 5, 1.0), ("a", "x", 2022, None, 1.0)], FACT)
    rows = {r["prscrbr_npi"]: r for r in spending.prescriber_cost_index(fct).collect()}
    assert {k: (r["total_drug_spend"], r["expected_spend"]) for k, r in rows.items()} == {"a": (100, 200), "b": (307, 207)}
    assert rows["a"]["cost_index"] == 0.5


def test_change_of_each_kind_of_product(spark):
    mart = spark.createDataFrame([
        (2021, "kept", None, 100.0, 10), (2022, "kept", None, 180.0, 12), (2021, "old", "g", 5.0, 1),
        (2022, "fresh", "g", None, 1), (2021, "free", "g", 5.0, 0), (2022, "free", "g", 6.0, 2), (2024, "kept", None, 1.0, 1),
    ], "report_year int, brnd_name string, gnrc_name string, total_drug_spend double, total_claims bigint")
    got = {r["brnd_name"]: tuple(r)[3:] for r in spending.spend_change_drivers(mart).collect()}
    assert got == {
        "kept": ("continuing", 100, 180, 80, 20, 60), "old": ("dropped", 5, 0, -5, None, None),
        "fresh": ("new", 0, 0, 0, None, None), "free": ("continuing", 5, 6, 1, None, None)}


def test_the_commonest_spelling_wins_and_stays(spark):
    names = [("CA", "Été", "Zed", "Zed"), ("ca", "été", "ZED ", "zed"), ("ca ", " Été", "ZED", None), (None, "été", " ", "b")]
    stg = spark.createDataFrame(names, "prscrbr_state_abrvtn string, prscrbr_type string, brnd_name string, gnrc_name string")
    stg = stg.selectExpr(*[c if c in stg.columns else f"null as {c}" for c in STG_COLUMNS])
    replaced = spellings.replaced_spellings(stg)
    once = spellings.standardize_names(stg, replaced)
    assert sorted(once.select(*spellings.NAME_LISTS).collect(), key=str) == sorted([
        ("ca", "Été", "ZED", "ZED"), ("ca", "été", "ZED", "ZED"), ("ca", "Été", "ZED", None), (None, "été", "", "b")], key=str)
    assert {(r["spelling"], r["standard"], r["rows"]) for r in replaced.where("name_list = 'drug'").collect()} == {
        ("Zed", "ZED", 2), ("ZED ", "ZED", 1), ("zed", "ZED", 1), (" ", "", 1)}
    assert spellings.replaced_spellings(once).isEmpty()
