"""Records set aside for badly written numbers are repaired and loaded once."""

import pytest
from rxlake.plans import ingest
from tests.test_reloading import landing_zone, warehouse


def state(wh):
    return (sorted(tuple(r) for r in wh.raw().select("report_year", "prscrbr_npi", "tot_clms").collect()),
            sorted(tuple(r) for r in ingest.landing_rejects(wh).select("report_year", "record_number", "raw_tot_clms").collect()))


def test_repaired_records_join_their_year_once(spark, monkeypatch):
    wh = warehouse(spark, "retrying")
    # Made-up claims; a quoted field may hold commas.
    zone = landing_zone(spark, {2022: ["5"], 2023: ['"1,000"', "x"], 2024: ["1", '"2,000"', '"12,5"', '"2,000"']})
    assert ingest.retry_rejects(wh_without_loads(spark)).isEmpty()
    ingest.ingest_landing_zone(wh, *zone)
    before = state(wh)

    # Stopped after the table has changed and before the quarantine has.
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "write_by_year", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.retry_rejects(wh)
    table = [(2022, "0", 5), (2023, "0", 1000), (2024, "0", 1), (2024, "1", 2000), (2024, "3", 2000)]
    left = [(2023, 2, "x"), (2024, 3, "12,5")]
    outcome = [(2023, 1, "loaded", []), (2023, 2, "rejected", ["tot_clms"]), (2024, 2, "loaded", []),
               (2024, 3, "rejected", ["tot_clms"]), (2024, 4, "loaded", [])]
    for _ in range(2):
        assert sorted(tuple(r)[1:] for r in ingest.retry_rejects(wh).select(
            "file_path", "report_year", "record_number", "status", "failing_columns").collect()) == outcome
        assert state(wh) == (table, left)

    # A year that was loaded again has its records set aside again; an emptied one stays empty.
    wh.empty_year(2023)
    ingest.ingest_year(wh, *zone, 2024)
    assert state(wh)[0] == [r for r in before[0] if r[0] != 2023]
    ingest.retry_rejects(wh)
    assert state(wh)[0] == [r for r in table if r[0] != 2023]


def wh_without_loads(spark):
    wh = warehouse(spark, "unloaded")
    wh.create_raw_table()
    return wh
