import math

import numpy as np
from pyspark.sql import functions as F

from rxlake.operators import approx, clusters, models, reports
from rxlake.plans import jobs
from tests.oracle import duck


def test_distinct_estimates_are_close_and_exact_when_small(spark, sf001):
    got = {(r["state_code"], r["report_year"]): (r["rows"], r["est_prescribers"])
           for r in jobs.approx_distinct_prescribers_by_state(spark, sf001).collect()}
    exact = {(s, y): (n, d) for s, y, n, d in duck(sf001).execute(
        "SELECT prscrbr_state_abrvtn, report_year, COUNT(*), COUNT(DISTINCT prscrbr_npi) "
        "FROM rx_prescriber_drug GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    for key, (rows, est) in got.items():
        n, d = exact[key]
        assert rows == n
        assert est == d if d <= 100 else abs(est - d) <= 0.05 * d


def test_distinct_estimate_on_large_groups(spark):
    df = spark.range(0, 300_000).select(
        (F.col("id") % 2).cast("string").alias("prscrbr_state_abrvtn"),
        F.lit(2023).alias("report_year"),
        (F.col("id") % 123_457).cast("string").alias("prscrbr_npi"),
    )
    for r in approx.approx_distinct_prescribers_by_state(df).collect():
        exact = df.where(F.col("prscrbr_state_abrvtn") == r["state_code"]).select("prscrbr_npi").distinct().count()
        assert abs(r["est_prescribers"] - exact) <= 0.05 * exact


def test_quantile_positions(spark, sf001):
    fct = jobs.fact_input(spark, sf001)
    spends = {}
    for r in reports.prescriber_year_totals(fct).where("total_drug_spend IS NOT NULL").collect():
        spends.setdefault(r["report_year"], []).append(r["total_drug_spend"])
    for r in approx.approx_prescriber_spend_quantiles(fct).collect():
        values = sorted(spends[r["report_year"]])
        n = len(values)
        assert r["prescribers"] == n
        target = math.ceil(r["quantile"] * n)
        slack = round(0.01 * n)
        positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert any(abs(p - target) <= slack for p in positions), (r, target, slack)


def test_peer_clusters_assign_the_nearest_centre(spark, sf001):
    fct = models.fact_from_raw(jobs.raw_input(spark, sf001))
    profiles = clusters.prescriber_profiles(fct)
    model = clusters.fit_peer_clusters(profiles, k=5, seed=3)
    scored = model.transform(profiles).select("features", "cluster").collect()
    centres = np.array(model.stages[-1].clusterCenters())
    for row in scored:
        x = row["features"].toArray()
        assert int(np.argmin(((centres - x) ** 2).sum(axis=1))) == row["cluster"]
    out = clusters.prescriber_peer_clusters(fct, k=5, seed=3)
    assert out.count() == profiles.count() == reports.prescriber_year_totals(fct).count()
    assert out.select("cluster").distinct().count() <= 5
