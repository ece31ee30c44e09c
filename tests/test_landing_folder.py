"""Loading real CSV files from a folder, and loading a year step by step."""

import pytest

from rxlake.plans import ingest
from rxlake.schemas import SOURCE_NAMES
from tests.test_reloading import landing_zone, warehouse


def write_files(root, texts):
    for path, text in texts.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())


def record(npi, claims, name=""):
    return ",".join({"prscrbr_npi": npi, "tot_clms": claims, "prscrbr_last_org_name": name}.get(n, "")
                    for n in SOURCE_NAMES)


def test_files_outside_year_folders_are_an_error(spark, tmp_path):
    write_files(tmp_path, {"landing/2024/a.csv": ",".join(SOURCE_NAMES) + "\n"})
    with pytest.raises(ValueError):
        ingest.load_csv_folder(warehouse(spark, "yearless"), str(tmp_path))


def test_a_folder_replaces_the_years_found_in_it(spark, tmp_path):
    # Made-up files: a byte-order mark, carriage returns, a name with a line
    # break, a rejected record, a header alone, an empty file and other files.
    header = ",".join(SOURCE_NAMES)
    write_files(tmp_path, {
        "landing/year=2024/a.csv": "﻿" + "\r\n".join([header, record("1", "5"), record("2", "x")]) + "\r\n",
        "landing/year=2024/b.CSV": "\n".join([header, record("3", "7", '"North\nSouth"')]),
        "landing/year=2024/a.csv.partial": header + "\n" + record("9", "9"),
        "landing/year=2023/a.csv": header + "\n", "landing/year=2022/a.csv": "", "landing/notes.txt": "notes\n"})
    wh = warehouse(spark, "folder")
    ingest.ingest_landing_zone(wh, *landing_zone(spark, {2021: ["1"], 2022: ["1"], 2023: ["1"], 2024: ["1"]}))
    for _ in range(2):
        report = {r["year"]: (r["status"], r["rows_read"], r["rows_rejected"])
                  for r in ingest.load_csv_folder(wh, str(tmp_path)).collect()}
        assert report == {2022: ("missing", 0, 0), 2023: ("loaded", 0, 0), 2024: ("loaded", 3, 1)}
        rows = wh.raw().select("report_year", "prscrbr_npi", "tot_clms", "prscrbr_last_org_name").collect()
        assert sorted(map(tuple, rows), key=repr) == [
            (2021, "0", 1, None), (2022, "0", 1, None), (2024, "1", 5, None), (2024, "3", 7, "North\nSouth")]


def test_single_steps(spark):
    wh, zone = warehouse(spark, "steps"), landing_zone(spark, {2024: ["1", "x", "3"]})
    wh.create_raw_table()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest.run_steps(wh, *zone, 2024, ["load"])
    first = ingest.run_steps(wh, *zone, 2024, ["land", "register"]).collect()
    assert [tuple(r)[1:] for r in first] == [("land", "done", 3, 0), ("register", "done", 3, 0),
                                             ("create_table", "skipped", None, 0), ("load", "skipped", None, 0)]
    second = ingest.run_steps(wh, *zone, 2024, ["create_table", "load"], run=2).collect()
    assert [tuple(r)[1:] for r in second[2:]] == [("create_table", "done", None, 0), ("load", "done", 2, 2)]
    assert spark.read.parquet(wh.quarantine_path("lake_rejects")).count() == 1
