from collections import Counter

import pytest
from rxlake.plans import ingest, jobs
from rxlake.schemas import RAW_NAMES, SOURCE_NAMES
from rxlake.sources import landing
from tests.csv_brute_force import parsed_records, typed_records
from tests.oracle import duck, normalise, spark_rows


def _inputs(spark, folder):
    return jobs.landing_listing(spark, folder), jobs.landing_lines(spark, folder)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
@pytest.mark.parametrize("block_lines", [5, 1 << 20])
def test_records_match_python_csv(spark, request, scale, block_lines):
    folder = request.getfixturevalue(scale)
    files, lines = _inputs(spark, folder)
    got = normalise(spark_rows(landing.csv_dialect_scan(files, lines, block_lines=block_lines)))
    assert got == normalise(parsed_records(duck(folder)))


def test_lake_round_trip(spark, odd):
    files, lines = _inputs(spark, odd)
    for year in (2022, 2024):
        got = jobs.land_year_to_lake(spark, odd, year)
        want = landing.csv_year_scan(files, lines, year)
        assert normalise(spark_rows(got)) == normalise(spark_rows(want))
        assert got.where(" OR ".join(f"{c} = ''" for c in SOURCE_NAMES)).count() == 0


def test_partition_recovery_lists_written_years(spark, sf0001):
    files, lines = _inputs(spark, sf0001)
    got = {r["report_year"]: r["rows"] for r in jobs.partition_recovery(spark, sf0001).collect()}
    counts = Counter(r[2] for r in parsed_records(duck(sf0001)))
    # The files of 2020 hold a header alone.
    assert got == {2020: 0, **counts}


def test_raw_table_create_is_idempotent(spark, sf0001):
    wh = jobs.new_warehouse(spark, "create-test")
    wh.create_raw_table()
    wh.replace_years(jobs.raw_input(spark, sf0001))
    before = normalise(spark_rows(wh.raw()))
    wh.create_raw_table()
    assert normalise(spark_rows(wh.raw())) == before
    assert before == normalise(spark_rows(jobs.raw_input(spark, sf0001)))
    schema = wh.raw_schema().collect()
    assert [r["column_name"] for r in schema] == RAW_NAMES
    assert [r["is_partition"] for r in schema] == [True] + [False] * 22


def test_reload_is_repeatable_and_local(spark, odd):
    files, lines = _inputs(spark, odd)
    wh = jobs.seeded_warehouse(spark, odd, "reload-test")
    original = spark_rows(jobs.raw_input(spark, odd))
    once = normalise(spark_rows(ingest.reload_year(wh, files, lines, 2022)))
    twice = normalise(spark_rows(ingest.reload_year(wh, files, lines, 2022)))
    assert once == twice
    good, _ = typed_records(duck(odd))
    want = normalise([r for r in original if r[0] != 2022] + [g[2:] for g in good if g[2] == 2022])
    assert once == want


def test_header_only_empties_year_and_missing_changes_nothing(spark, sf0001):
    files, lines = _inputs(spark, sf0001)
    wh = jobs.seeded_warehouse(spark, sf0001, "empty-test")
    seeded = normalise(spark_rows(wh.raw()))
    # Made-up extra rows for year 2020 so that emptying it is visible.
    extra = wh.raw().where("report_year = 2023").limit(3).selectExpr(
        "2020 AS report_year", *RAW_NAMES[1:])
    wh.replace_years(extra)
    report = ingest.ingest_year(wh, files, lines, 2020).collect()[0]
    assert report["status"] == "loaded" and report["rows_read"] == 0 and report["rows_replaced"] == 3
    assert wh.year_count(2020) == 0
    assert normalise(spark_rows(wh.raw())) == seeded
    for year in (2019, 2021):
        r = ingest.ingest_year(wh, files, lines, year).collect()[0]
        assert r["status"] == "missing"
    assert normalise(spark_rows(wh.raw())) == seeded


def test_delete_year_twice(spark, sf0001):
    wh = jobs.seeded_warehouse(spark, sf0001, "delete-test")
    total = wh.raw().count()
    n = wh.year_count(2022)
    first = ingest.delete_year(wh, 2022).collect()[0]
    assert (first["rows_deleted"], first["rows_remaining"]) == (n, total - n)
    second = ingest.delete_year(wh, 2022).collect()[0]
    assert (second["rows_deleted"], second["rows_remaining"]) == (0, total - n)


def test_lake_reconciliation(spark, odd):
    got = {r["report_year"]: tuple(r)[1:] for r in jobs.lake_reconciliation(spark, odd).collect()}
    con = duck(odd)
    records = Counter(r[2] for r in parsed_records(con))
    table = dict(con.execute("SELECT report_year, COUNT(*) FROM rx_prescriber_drug GROUP BY 1").fetchall())
    for year, (files, recs, rows, diff, bad) in got.items():
        assert recs == records.get(year, 0) and rows == table.get(year, 0) and diff == rows - recs
        assert bad == 0


def test_revision_diff(spark, odd):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.revision_diff(spark, odd).collect()}
    con = duck(odd)
    good, _ = typed_records(con)
    names = RAW_NAMES
    old = [r for r in con.execute("SELECT * FROM rx_prescriber_drug WHERE report_year = 2022").fetchall()]
    new = [g[2:] for g in good if g[2] == 2022]

    def fold(rows):
        out = {}
        for r in rows:
            k = (r[names.index("prscrbr_npi")], r[names.index("brnd_name")], r[names.index("gnrc_name")])
            n, c, cents = out.get(k, (0, None, None))
            clms, cost = r[names.index("tot_clms")], r[names.index("tot_drug_cst")]
            c = c if clms is None else (c or 0) + clms
            cents = cents if cost is None else (cents or 0) + round(cost * 100)
            out[k] = (n + 1, c, cents)
        return out

    o, n = fold(old), fold(new)
    expected = {}
    for k in set(o) | set(n):
        a, b = o.get(k), n.get(k)
        if a == b:
            continue
        change = "added" if a is None else "withdrawn" if b is None else "changed"
        expected[k] = (change, a and a[0], b and b[0], a and a[1], b and b[1],
                       a and (a[2] / 100 if a[2] is not None else None),
                       b and (b[2] / 100 if b[2] is not None else None))
    assert normalise(got.items()) == normalise(expected.items())


def test_csv_outside_year_folders_is_scanned_without_a_year(spark):
    # Made-up listing and lines for the test.
    header = ",".join(n.upper() for n in SOURCE_NAMES)
    lines = spark.createDataFrame(
        [("landing/misc/extra.CSV", 1, header), ("landing/misc/extra.CSV", 2, "9,A,B,C,TX"),
         ("landing/year=2021/notes.txt", 1, "hello")],
        "file_path string, line_number bigint, line string")
    files = spark.createDataFrame(
        [("landing/misc/extra.CSV", 40), ("landing/year=2021/notes.txt", 5)], "path string, size_bytes bigint")
    heads = landing.header_validation(files, lines).collect()
    assert [(h["file_path"], h["report_year"], h["header_ok"]) for h in heads] == \
        [("landing/misc/extra.CSV", None, True)]
    recs = landing.csv_dialect_scan(files, lines).collect()
    assert len(recs) == 1 and recs[0]["report_year"] is None and recs[0]["prscrbr_state_abrvtn"] == "TX"
    assert ingest.landing_years(files) == []


def test_refresh_agrees_with_the_single_jobs(spark, sf0001):
    from rxlake.operators import quality

    files, lines = _inputs(spark, sf0001)
    wh = jobs.seeded_warehouse(spark, sf0001, "refresh-test")
    out = {r["model"]: tuple(r) for r in ingest.refresh_end_to_end(wh, files, lines, run_id="t1").collect()}
    built = {r["model"]: r["rows"] for r in ingest.build_models(wh).collect()}
    checks = quality.not_null_suite({m: wh.model(m) for m, _ in quality.NOT_NULL_CHECKS}).collect()
    failures = Counter()
    for c in checks:
        failures[c["model"]] += c["failures"]
    assert {m: (r[2], r[3]) for m, r in out.items()} == {m: (built[m], failures.get(m, 0)) for m in built}
    stored = spark.read.parquet(f"{wh.root}/runs/t1/reconciliation")
    fresh = ingest.lake_reconciliation(files, lines, wh.raw())
    assert normalise(spark_rows(stored)) == normalise(spark_rows(fresh.select(*stored.columns)))
    again = {r["model"]: tuple(r) for r in ingest.refresh_end_to_end(wh, files, lines, run_id="t1").collect()}
    assert again == out
