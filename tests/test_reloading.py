"""Loading a year again replaces all that the load before left behind."""

import datetime

import pytest
from rxlake.plans import ingest
from rxlake.plans.warehouse import Warehouse
from rxlake.schemas import SOURCE_NAMES
from rxlake.session import new_run_folder

NOW = datetime.datetime(2024, 1, 1)


def landing_zone(spark, records):
    """Made-up landing files: per year the claims of each record, as text."""
    lines, files = [], []
    for year, claims in records.items():
        path = f"landing/year={year}/part.csv"
        rows = [",".join(SOURCE_NAMES)] + [
            ",".join({"tot_clms": c, "tot_drug_cst": "1.5", "prscrbr_npi": str(i)}.get(n, "") for n in SOURCE_NAMES)
            for i, c in enumerate(claims)]
        lines += [(path, i, row, NOW) for i, row in enumerate(rows, 1)]
        files.append((path, sum(len(r) + 1 for r in rows), NOW))
    return (spark.createDataFrame(files, "path string, size_bytes bigint, modified_at timestamp"),
            spark.createDataFrame(lines, "file_path string, line_number bigint, line string, received_at timestamp"))


def warehouse(spark, name):
    return Warehouse(spark, new_run_folder(spark, name), name)


def test_a_stopped_run_resumes_and_a_complete_one_starts_again(spark, monkeypatch):
    wh = warehouse(spark, "resuming")
    zone = landing_zone(spark, {2023: ["1", "2"], 2024: ["3"]})
    load = ingest.load_years

    # The run stops once with the table loaded and once with half of its report.
    def stops(wh, files, lines, years, *args, **kwargs):
        load(wh, files, lines, years, *args, **kwargs)
        raise RuntimeError("stopped")

    def first_year_only(wh, files, lines, years, *args, **kwargs):
        return load(wh, files, lines, years[:1], *args, **kwargs)

    monkeypatch.setattr(ingest, "load_years", stops)
    with pytest.raises(RuntimeError):
        ingest.ingest_landing_zone(wh, *zone)
    monkeypatch.setattr(ingest, "load_years", first_year_only)
    ingest.ingest_landing_zone(wh, *zone)
    monkeypatch.setattr(ingest, "load_years", load)

    def reports():
        return sorted((r["year"], r["rows_loaded"], r["rows_replaced"]) for r in ingest.ingest_landing_zone(wh, *zone).collect())

    assert reports() == [(2023, 2, 0), (2024, 1, 0)]
    ingest.delete_year(wh, 2024)
    assert reports() == [(2023, 2, 2), (2024, 1, 0)]
    assert wh.year_count(2024) == 1
    named = [sorted(map(tuple, ingest.ingest_landing_zone(wh, *zone, run_id="named").collect())) for _ in range(2)]
    assert named[0] == named[1]


def test_a_loaded_table_is_not_counted_again(spark, monkeypatch):
    wh = warehouse(spark, "counting")
    zone = landing_zone(spark, {2023: ["1", "2"], 2024: ["3", "x"]})
    seen, raw, load = [], Warehouse.raw, ingest.load_years
    monkeypatch.setattr(Warehouse, "raw", lambda self: seen.append("read") or raw(self))

    def loading(*args, **kwargs):
        report = load(*args, **kwargs)
        seen.append("loaded")
        return report

    monkeypatch.setattr(ingest, "load_years", loading)
    report = ingest.ingest_landing_zone(wh, *zone, run_id="named").collect()
    assert {r["table_rows_after"] for r in report} == {3} and seen[-1] == "loaded"
    # A run that has nothing left to load tells what the table holds now.
    wh.empty_year(2023)
    report = ingest.ingest_landing_zone(wh, *zone, run_id="named").collect()
    assert {r["table_rows_after"] for r in report} == {1} and seen[-1] == "read"
