"""Replacing, undoing and restoring the years of the raw table."""

import pytest

from rxlake.plans import year_versions
from rxlake.plans.warehouse import Warehouse
from rxlake.schemas import RAW_COLUMNS
from rxlake.session import new_run_folder


def rows_of(spark, year, claims):
    """Made-up raw rows of one year that differ in their claims."""
    names = ", ".join(f"CAST({'n' if n == 'tot_clms' else year if n == 'report_year' else 'NULL'} AS {t}) AS {n}"
                      for n, t in RAW_COLUMNS)
    return spark.createDataFrame([(c,) for c in claims], "n int").selectExpr(*names.split(", "))


def content(wh):
    return sorted((r["report_year"], r["tot_clms"]) for r in wh.raw().collect())


@pytest.fixture
def wh(spark, request):
    wh = Warehouse(spark, new_run_folder(spark, "versions"), f"v{abs(hash(request.node.name))}")
    wh.load_raw(rows_of(spark, 2021, [1, 1]).unionByName(rows_of(spark, 2022, [5])))
    return wh


def test_a_load_can_be_undone_once(spark, wh):
    start = content(wh)
    old_place = wh.versions.location(2022)
    wh.replace_years(rows_of(spark, 2022, [6, 7]))
    assert content(wh) == [(2021, 1), (2021, 1), (2022, 6), (2022, 7)]
    # A query that began before the load still finds its files.
    assert [r["tot_clms"] for r in spark.read.parquet(old_place).collect()] == [5]
    assert wh.undo_load(2022) and content(wh) == start
    assert not wh.undo_load(2022) and content(wh) == start
    assert not wh.undo_load(2030)


def test_undo_of_a_new_year_and_of_an_emptied_one(spark, wh):
    start = content(wh)
    wh.replace_years(rows_of(spark, 2024, [9]))
    wh.empty_year(2021)
    assert content(wh) == [(2022, 5), (2024, 9)]
    assert wh.undo_load(2024) and wh.undo_load(2021)
    assert content(wh) == start


@pytest.mark.parametrize("stops", ["before the switch", "after the switch"])
def test_a_stopped_load_is_undone_with_the_one_that_repeats_it(spark, wh, monkeypatch, stops):
    start, show = content(wh), year_versions.show_years

    def stopping(*args):
        if stops == "after the switch":
            show(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(year_versions, "show_years", stopping)
    with pytest.raises(RuntimeError):
        wh.replace_years(rows_of(spark, 2022, [6]))
    assert content(wh) == (start if stops == "before the switch" else [(2021, 1), (2021, 1), (2022, 6)])
    monkeypatch.setattr(year_versions, "show_years", show)
    wh.replace_years(rows_of(spark, 2022, [6]))
    monkeypatch.setattr(year_versions, "show_years", stopping)
    with pytest.raises(RuntimeError):
        wh.undo_load(2022)
    monkeypatch.setattr(year_versions, "show_years", show)
    assert wh.undo_load(2022) and content(wh) == start


def test_a_lost_catalog_entry_is_restored(spark, wh):
    wh.replace_years(rows_of(spark, 2022, [6]))
    wh.undo_load(2022)
    before = content(wh)
    spark.sql(f"DROP TABLE {wh.raw_table}")
    wh.create_raw_table()
    assert content(wh) == before
