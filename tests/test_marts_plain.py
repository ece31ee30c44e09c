"""The state and prescriber marts against sums worked out row by row."""

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from rxlake.plans import jobs


def summed(folder, key):
    """Cents, claims, beneficiaries (None if all are missing) and prescribers per key."""
    groups = defaultdict(lambda: [None, None, None, set()])
    for r in pq.read_table(os.path.join(folder, "rx_prescriber_drug.parquet")).to_pylist():
        own = groups[key(r)]
        cents = None if r["tot_drug_cst"] is None else round(r["tot_drug_cst"] * 100)
        for i, v in enumerate((cents, r["tot_clms"], r["tot_benes"])):
            if v is not None:
                own[i] = (own[i] or 0) + v
        if r["prscrbr_npi"] is not None:
            own[3].add(r["prscrbr_npi"])
    return groups


def share(a, b):
    return None if a is None or not b else a / b


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_state_mart(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = summed(folder, lambda r: (r["prscrbr_state_abrvtn"], r["report_year"]))
    rows = jobs.mart_drug_spend_by_state(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        cents, claims, people, providers = want[r["state_code"], r["report_year"]]
        spend = None if cents is None else cents / 100
        assert (r["total_drug_spend"], r["total_claims"], r["total_beneficiaries"], r["total_providers"]) == (
            spend, claims, people, len(providers))
        for name, value in (("avg_cost_per_claim", share(spend, claims)), ("cost_per_beneficiary", share(spend, people)),
                            ("claims_per_provider", share(claims, len(providers)))):
            assert r[name] == (value if value is None else pytest.approx(value))
    names = {r["state_code"]: (r["state_name"], r["region"]) for r in rows}
    known = {"CA": ("California", "West"), "TX": ("Texas", "South"), "NY": ("New York", "Northeast"), "OH": ("Ohio", "Midwest")}
    assert {k: names[k] for k in known if k in names} == {k: v for k, v in known.items() if k in names}


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_prescriber_mart(spark, request, scale):
    folder = request.getfixturevalue(scale)
    columns = ["prscrbr_npi", "prscrbr_first_name", "prscrbr_last_org_name", "prscrbr_city", "prscrbr_state_abrvtn"]
    want = summed(folder, lambda r: (*(r[c] for c in columns), r["prscrbr_type"] or "Unknown", r["report_year"]))
    rows = jobs.mart_top_prescribers(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        cents, claims, people, _ = want[(*(r[c] for c in columns), r["specialty"], r["report_year"])]
        assert (r["total_drug_spend"], r["total_claims"], r["total_beneficiaries"]) == (
            None if cents is None else cents / 100, claims, people)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_specialty_mart(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = summed(folder, lambda r: (r["prscrbr_type"] or "Unknown", r["report_year"]))
    rows = jobs.mart_specialty_summary(spark, folder).collect()
    assert len(rows) == len(want)
    for r in rows:
        cents, claims, people, prescribers = want[r["specialty"], r["report_year"]]
        spend = None if cents is None else cents / 100
        assert (r["total_drug_spend"], r["total_claims"], r["total_beneficiaries"], r["total_prescribers"]) == (
            spend, claims, people, len(prescribers))
        assert r["avg_cost_per_claim"] == (None if share(spend, claims) is None else pytest.approx(share(spend, claims)))
    groups = {r["specialty"]: r["specialty_group"] for r in rows}
    known = {"Family Practice": "Primary Care", "Nurse Practitioner": "Advanced Practice", "Dentist": "Other", "Unknown": "Unknown"}
    assert {k: groups[k] for k in known if k in groups} == {k: v for k, v in known.items() if k in groups}


def test_model_counts_and_checks(spark, odd):
    for r in jobs.build_models(spark, odd).collect():
        assert r["rows"] == getattr(jobs, r["model"])(spark, odd).count()
    for r in jobs.not_null_suite(spark, odd).collect():
        failures = getattr(jobs, r["model"])(spark, odd).where(f"{r['column_name']} is null").count()
        assert (r["failures"], r["passed"]) == (failures, failures == 0)
    assert all(r["matches"] for r in jobs.cross_mart_consistency(spark, odd).collect())
