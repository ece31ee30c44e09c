"""Marts that are brought up to date year by year."""

import pytest
from pyspark.sql import functions as F

from rxlake.operators.marts import MART_NAMES, build_mart
from rxlake.plans import jobs
from rxlake.plans.warehouse import Warehouse
from rxlake.schemas import RAW_COLUMNS, RAW_TYPES


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_refreshed_marts_equal_a_full_build(spark, sf0001, monkeypatch):
    wh = jobs.seeded_warehouse(spark, sf0001, "refresh-marts")
    with pytest.raises(ValueError):
        wh.refresh_marts()
    wh.materialize_marts()
    assert wh.refresh_marts() == []
    before = {name: set(wh.model(name).where("report_year = 2021").inputFiles()) for name in MART_NAMES}

    changed = wh.raw().where("report_year = 2022").limit(50)
    wh.replace_years(changed)
    wh.empty_year(2023)

    # The first attempt stops after the first mart.
    store, done = Warehouse.store_by_year, []

    def stopping(self, df, name, years=None):
        if done:
            raise RuntimeError("stopped")
        done.append(name)
        store(self, df, name, years)

    monkeypatch.setattr(Warehouse, "store_by_year", stopping)
    with pytest.raises(RuntimeError):
        wh.refresh_marts()
    monkeypatch.setattr(Warehouse, "store_by_year", store)

    assert wh.refresh_marts() == [2022, 2023]
    for name in MART_NAMES:
        assert wh.model(name).columns == build_mart(name, wh.fact()).columns
        assert rows(wh.model(name)) == rows(build_mart(name, wh.fact()))
        assert set(wh.model(name).where("report_year = 2021").inputFiles()) == before[name]
    assert wh.refresh_marts() == []
    wh.undo_load(2023)
    assert wh.refresh_marts() == [2023]


def test_loaded_years_are_the_rebuilt_ones(spark, sf0001):
    report = jobs.refresh_changed_years(spark, sf0001).collect()
    assert {r["model"] for r in report} == set(MART_NAMES)
    loaded = {r["year"] for r in jobs.ingest_landing_zone(spark, sf0001).collect() if r["status"] == "loaded"}
    assert {r["report_year"] for r in report if r["rebuilt"]} == {y for y in loaded if y > 2020}


def test_undone_load_gives_the_old_rows_back(spark, sf0001):
    steps = {}
    for r in jobs.undo_year_load(spark, sf0001).collect():
        steps.setdefault(r["step"], set()).add(tuple(r)[1:])
    assert steps["undo"] == steps["start"] != steps["reload"]
    assert {r for r in steps["start"] if r[0] != 2022} < steps["reload"]


def test_marts_built_together_read_the_raw_table_twice(spark, monkeypatch):
    # Made up: missing keys and measures, a repeated row, halves of cents and sums near the limits of a double.
    columns = ["prscrbr_npi", "prscrbr_last_org_name", "prscrbr_city", "prscrbr_state_abrvtn", "prscrbr_type",
               "brnd_name", "gnrc_name", "tot_clms", "tot_benes", "tot_drug_cst", "report_year"]
    made = [("1", "A", "X", "TX", "Dentist", "b", "g", 11, None, 0.125, 2021), ("1", "A", "X", "TX", "Dentist", "b", "g", 11, None, 0.125, 2021),
            ("1", "A", "Y", "TX", None, "c", "g", 0, 12, 10.1, 2021), ("1", "A", "Y", "TX", "Unknown", "d", "d", None, 13, None, 2021),
            (None, None, None, None, None, None, None, None, None, None, 2022), (None, "B", "", "CA", "", "b", "g", 5, 5, -0.01, 2022),
            ("2", "C", "Z", "CA", "Dentist", "b", "g", 1, 1, 9e13, 2022), ("2", "C", "Z", "CA", "Dentist", "c", "g", 1, 1, 0.01, 2022),
            ("3", "D", "Z", "CA", "Dentist", "c", "g", 1, 1, -9e13, 2022)]
    given = spark.createDataFrame(made, ", ".join(f"{n} {RAW_TYPES[n]}" for n in columns))
    wh = jobs.new_warehouse(spark, "together")
    wh.load_raw(given.select(*[n if n in columns else F.lit(None).cast(t).alias(n) for n, t in RAW_COLUMNS]))
    read, store = [], Warehouse.store_by_year

    def noting(self, df, name, years=None):
        read.append((name, any("rx_prescriber_drug" in file for file in df.inputFiles())))
        store(self, df, name, years)

    monkeypatch.setattr(Warehouse, "store_by_year", noting)
    for years in (None, [2022]):
        built = wh.materialize_marts(years=years)
        for name in MART_NAMES:
            assert rows(built[name]) == rows(build_mart(name, wh.fact()))
    assert [name for name, raw in read if raw] == ["mart_brand_generic_summary"] * 2
