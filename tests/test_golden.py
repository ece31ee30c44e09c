"""Hand-made rows covering the classification and NULL rules of the models.

The prescribers, drugs and amounts below are made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from rxlake.operators import marts, models, quality, reports
from rxlake.schemas import RAW_DDL

OTHER = "Other / Territory / Unknown"

# year, npi, state, type, brand, generic, claims, benes, cost
GOLDEN = [
    (2022, "1001", "TX", "Internal Medicine", "Alphex", "Alphamide", 20, 11, 200.0),
    (2023, "1001", "TX", "Internal Medicine", "Alphex", "Alphamide", 30, 15, 450.0),
    (2023, "1001", "TX", "Internal Medicine", "Alphamide", "Alphamide", 50, None, 100.0),
    (2023, "1002", "TX", None, "ALPHAMIDE", "Alphamide", 20, None, 50.0),
    (2021, "1003", "DC", "Dentist", "Betanol", "Betanol", 16, None, 20.0),
    (2023, "1003", "DC", "Dentist", "Betanol", "Betanol", 0, 0, 25.0),
    (2023, "1004", "PR", "Cardiology", None, None, 12, 12, 120.0),
    (2023, "1005", None, "Unknown", "Betanol", "Betanol", 20, None, None),
]


def _raw(spark, rows=GOLDEN):
    full = [
        (y, npi, "Name" + npi, "First", "City" + npi, st, None, ty, "S", b, g, c, None, None,
         cost, benes, None, None, None, None, None, None, None)
        for (y, npi, st, ty, b, g, c, benes, cost) in rows
    ]
    return spark.createDataFrame(full, RAW_DDL)


@pytest.fixture(scope="module")
def fct(spark):
    return models.fact_from_raw(_raw(spark))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


def test_state_mart(fct):
    rows = {(r["state_code"], r["report_year"]): r for r in marts.mart_drug_spend_by_state(fct).collect()}
    expected = {
        ("TX", 2022): ("Texas", "South", 200, 20, 11, 1, 10, 200 / 11, 20),
        ("TX", 2023): ("Texas", "South", 600, 100, 15, 2, 6, 40, 50),
        ("DC", 2021): (OTHER, "South", 20, 16, None, 1, 1.25, None, 16),
        ("DC", 2023): (OTHER, "South", 25, 0, 0, 1, None, None, 0),
        ("PR", 2023): (OTHER, OTHER, 120, 12, 12, 1, 10, 10, 12),
        (None, 2023): (None, None, None, 20, None, 1, None, None, 20),
    }
    assert set(rows) == set(expected)
    cols = ["state_name", "region", "total_drug_spend", "total_claims", "total_beneficiaries",
            "total_providers", "avg_cost_per_claim", "cost_per_beneficiary", "claims_per_provider"]
    for key, want in expected.items():
        got = rows[key]
        for c, w in zip(cols, want):
            assert _close(got[c], w) if isinstance(w, float) else got[c] == w, (key, c, got[c], w)


def test_specialty_mart(fct):
    rows = {(r["specialty"], r["report_year"]): r for r in marts.mart_specialty_summary(fct).collect()}
    expected = {
        ("Internal Medicine", 2022): ("Primary Care", 200, 20, 11, 1, 10),
        ("Internal Medicine", 2023): ("Primary Care", 550, 80, 15, 1, 6.875),
        ("Dentist", 2021): ("Other", 20, 16, None, 1, 1.25),
        ("Dentist", 2023): ("Other", 25, 0, 0, 1, None),
        ("Cardiology", 2023): ("Specialist", 120, 12, 12, 1, 10),
        ("Unknown", 2023): ("Unknown", 50, 40, None, 2, 1.25),
    }
    assert set(rows) == set(expected)
    for key, (group, spend, claims, benes, n, cpc) in expected.items():
        r = rows[key]
        assert (r["specialty_group"], r["total_claims"], r["total_beneficiaries"], r["total_prescribers"]) == \
            (group, claims, benes, n)
        assert _close(r["total_drug_spend"], spend) and _close(r["avg_cost_per_claim"], cpc)


def test_prescriber_mart_and_split_rows(spark, fct):
    rows = {(r["prscrbr_npi"], r["report_year"]): r for r in marts.mart_top_prescribers(fct).collect()}
    expected = {
        ("1001", 2022): (200, 20, 11, 10), ("1001", 2023): (550, 80, 15, 6.875),
        ("1002", 2023): (50, 20, None, 2.5), ("1003", 2021): (20, 16, None, 1.25),
        ("1003", 2023): (25, 0, 0, None), ("1004", 2023): (120, 12, 12, 10),
        ("1005", 2023): (None, 20, None, None),
    }
    assert len(rows) == 7 and set(rows) == set(expected)
    for key, (spend, claims, benes, cpc) in expected.items():
        r = rows[key]
        assert _close(r["total_drug_spend"], spend) and r["total_claims"] == claims
        assert r["total_beneficiaries"] == benes and _close(r["avg_cost_per_claim"], cpc)
    split = _raw(spark).withColumn(
        "prscrbr_city",
        F.when(F.col("brnd_name") == "Alphamide", "Elsewhere").otherwise(F.col("prscrbr_city")))
    assert marts.mart_top_prescribers(models.fact_from_raw(split)).count() == 8


def test_brand_generic_mart(fct):
    rows = {(r["report_year"], r["brnd_name"], r["gnrc_name"]): r
            for r in marts.mart_brand_generic_summary(fct).collect()}
    expected = {
        (2021, "Betanol", "Betanol"): ("Generic", 20, 16, None, 1, 1.25, None),
        (2022, "Alphex", "Alphamide"): ("Brand", 200, 20, 11, 1, 10, 200 / 11),
        (2023, "Alphex", "Alphamide"): ("Brand", 450, 30, 15, 1, 15, 30),
        (2023, "Alphamide", "Alphamide"): ("Generic", 100, 50, None, 1, 2, None),
        (2023, "ALPHAMIDE", "Alphamide"): ("Brand", 50, 20, None, 1, 2.5, None),
        (2023, "Betanol", "Betanol"): ("Generic", 25, 20, 0, 2, 1.25, None),
        (2023, None, None): ("Brand", 120, 12, 12, 1, 10, 10),
    }
    assert set(rows) == set(expected)
    for key, (label, spend, claims, benes, n, cpc, cpb) in expected.items():
        r = rows[key]
        assert (r["brand_generic"], r["total_claims"], r["total_beneficiaries"], r["total_prescribers"]) == \
            (label, claims, benes, n)
        assert _close(r["total_drug_spend"], spend) and _close(r["avg_cost_per_claim"], cpc)
        assert _close(r["avg_cost_per_beneficiary"], cpb)


def test_planted_null_failures(spark, fct):
    stg = models.stg_prescribers(_raw(spark))
    built = {"stg_prescribers": stg, "fct_prescriptions": fct}
    built.update({name: marts.build_mart(name, fct) for name in marts.MART_NAMES})
    failed = {(r["model"], r["column_name"]) for r in quality.not_null_suite(built).collect() if not r["passed"]}
    assert failed == {
        ("stg_prescribers", "total_drug_cost"),
        ("mart_drug_spend_by_state", "state_code"),
        ("mart_drug_spend_by_state", "total_drug_spend"),
        ("mart_top_prescribers", "total_drug_spend"),
    }


def test_year_gap_and_savings(fct):
    yoy = {(r["prscrbr_npi"], r["report_year"]): r for r in reports.prescriber_year_over_year(fct).collect()}
    assert yoy[("1003", 2023)]["status"] == "new" and yoy[("1003", 2023)]["prev_spend"] is None
    assert yoy[("1001", 2023)]["status"] == "continuing" and _close(yoy[("1001", 2023)]["spend_change"], 350)
    savings = {(r["report_year"], r["brnd_name"]): r for r in
               reports.generic_savings(marts.mart_brand_generic_summary(fct)).collect()}
    # Alphex 2023: 450 - 30 claims x 2.0 generic cost per claim = 390.
    assert _close(savings[(2023, "Alphex")]["potential_savings"], 390.0)
    assert _close(savings[(2023, "ALPHAMIDE")]["potential_savings"], 10.0)
    assert (2022, "Alphex") not in savings
