"""Edge cases on small made-up inputs."""

from rxlake.plans import ingest
from rxlake.schemas import HOSPITAL_NAMES, SOURCE_NAMES
from rxlake.sources import hospital, landing


def test_headers_bom_carriage_returns_and_bad_names(spark):
    good = "﻿" + ",".join(n.upper() for n in SOURCE_NAMES) + "\r"
    bad = ",".join(SOURCE_NAMES[:-1])
    lines = spark.createDataFrame(
        [("landing/year=2024/a.csv", 1, good), ("landing/year=2024/a.csv", 2, "1,X\r"),
         ("landing/year=2024/b.csv", 1, bad), ("landing/year=2024/b.csv", 2, "2,Y")],
        "file_path string, line_number bigint, line string")
    files = spark.createDataFrame(
        [("landing/year=2024/a.csv", 10), ("landing/year=2024/b.csv", 10)], "path string, size_bytes bigint")
    heads = {r["file_path"]: r for r in landing.header_validation(files, lines).collect()}
    assert heads["landing/year=2024/a.csv"]["header_ok"] and heads["landing/year=2024/a.csv"]["header_fields"] == 22
    assert not heads["landing/year=2024/b.csv"]["header_ok"] and heads["landing/year=2024/b.csv"]["header_fields"] == 21
    recs = {r["record_number"]: r for r in landing.csv_dialect_scan(files, lines).where(
        "file_path = 'landing/year=2024/a.csv'").collect()}
    assert recs[1]["prscrbr_last_org_name"] == "X"
    raw = spark.createDataFrame([], "report_year int")
    rec = ingest.lake_reconciliation(files, lines, raw).collect()[0]
    assert (rec["landing_files"], rec["landing_records"], rec["bad_headers"], rec["difference"]) == (2, 2, 1, -2)


def test_landing_inventory_for_chosen_years(spark):
    files = spark.createDataFrame(
        [("landing/year=2030/x.CSV", 5), ("landing/year=2031/y.csv.partial", 5), ("other/z.csv", 5)],
        "path string, size_bytes bigint")
    got = {(r["year"], r["status"]) for r in landing.landing_inventory(files, [2030, 2031, 2032]).collect()}
    assert got == {(2030, "ok"), (2031, "not_csv"), (2032, "missing")}


def test_hospital_rejects_name_their_columns(spark):
    def row(**over):
        base = {n: None for n in HOSPITAL_NAMES}
        base.update(facility_id="000001", measure_id="M1", start_date="01/01/2023", end_date="12/31/2023",
                    denominator="40", lower_estimate="1.5", higher_estimate="Not Available", score="12")
        base.update(over)
        return tuple(base[n] for n in HOSPITAL_NAMES)

    feed = spark.createDataFrame(
        [row(), row(denominator="abc"), row(start_date="2023-01-01", lower_estimate="1,5"),
         row(denominator="Not Available", end_date=None)],
        ", ".join(f"{n} string" for n in HOSPITAL_NAMES))
    loaded = hospital.hospital_load(feed).collect()
    assert len(loaded) == 2 and {r["denominator"] for r in loaded} == {40, None}
    rejects = sorted(tuple(r["failing_columns"]) for r in hospital.hospital_rejects(feed).collect())
    assert rejects == [("denominator",), ("lower_estimate", "start_date")]


def test_segments_with_ties_and_null_spend(spark):
    from rxlake.operators import reports

    # Made-up fact rows: 20 prescribers in one year, equal spends and one NULL.
    spends = [100.0, 100.0, 90.0] + [10.0] * 16 + [None]
    rows = [(f"{1000 + i}", 2023, s, 1) for i, s in enumerate(spends)]
    fct = spark.createDataFrame(rows, "prscrbr_npi string, report_year int, total_drug_cost double, total_claims bigint")
    fct = fct.selectExpr("*", "CAST(NULL AS BIGINT) AS total_beneficiaries")
    got = {r["segment"]: r for r in reports.prescriber_segments(fct, partitions=3).collect()}
    # n = 20: the top 1 percent is position 1 (NPI 1000 wins the tie by NPI),
    # the next 9 percent position 2, the rest 18 prescribers.
    assert got["top_1pct"]["prescribers"] == 1 and got["top_1pct"]["total_drug_spend"] == 100.0
    assert got["next_9pct"]["prescribers"] == 1 and got["next_9pct"]["total_drug_spend"] == 100.0
    assert got["rest"]["prescribers"] == 18 and got["rest"]["total_drug_spend"] == 250.0
    assert abs(sum(r["spend_share"] for r in got.values()) - 1.0) < 1e-12


def test_ranking_by_other_measures(spark):
    import os

    from rxlake.operators import reports
    from rxlake.plans import jobs

    fct = jobs.fact_input(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    totals = [tuple(r) for r in reports.prescriber_year_totals(fct).collect()]
    for measure, idx in (("claims", 3), ("beneficiaries", 4)):
        got = [(r["report_year"], r["rank"], r["prscrbr_npi"])
               for r in reports.prescriber_ranking(fct, measure=measure, k=3).collect()]
        want = []
        for year in sorted({t[1] for t in totals}):
            ranked = sorted((t for t in totals if t[1] == year),
                            key=lambda t: (t[idx] is None, -(t[idx] or 0), t[0]))
            want += [(year, i + 1, t[0]) for i, t in enumerate(ranked[:3])]
        assert sorted(got) == sorted(want)
