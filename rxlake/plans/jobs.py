"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns its result as a DataFrame.

Jobs that store something (tables, views, lake files, quarantines) do so in a
fresh warehouse under the session's shared folder (``spark.checkpoint.dir``),
so runs never interfere with one another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rxlake.operators import approx, clusters, marts, models, profiles, quality, reports, spellings, spending, typed
from rxlake.plans import ingest, prescriber_counts
from rxlake.plans.warehouse import Warehouse
from rxlake.session import new_run_folder, read_table, stage_parquet
from rxlake.sources import hospital, lake, landing
from rxlake.streaming import landing_stream

PRESCRIBER_TABLE = "rx_prescriber_drug"
LANDING_FILES_TABLE = "rx_landing_files"
LANDING_LINES_TABLE = "rx_landing_lines"
HOSPITAL_FEED_TABLE = "hospital_measure_feed"


def raw_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRESCRIBER_TABLE)


def fact_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fact_from_raw(raw_input(spark, data_dir))


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    """An empty warehouse in a new folder, with its own namespaces."""
    return Warehouse(spark, new_run_folder(spark, name), prefix=f"rx_{uuid.uuid4().hex[:10]}")


def attached_warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A warehouse whose raw table is the prescriber table in ``data_dir``
    (read only), with the staging, fact and dimension views published."""
    wh = new_warehouse(spark, name)
    wh.attach_raw(f"{data_dir.rstrip('/')}/{PRESCRIBER_TABLE}.parquet")
    wh.publish_views()
    return wh


# ---------------------------------------------------------------- models


def stg_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_warehouse(spark, data_dir, "stg").model("stg_prescribers")


def fct_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_warehouse(spark, data_dir, "fct").model("fct_prescriptions")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_warehouse(spark, data_dir, "geo").model("dim_geography")


def dim_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    return attached_warehouse(spark, data_dir, "spec").model("dim_specialty")


def fct_with_day_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fct_with_day_supply(raw_input(spark, data_dir))


def _stored_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh = new_warehouse(spark, name)
    wh.attach_raw(f"{data_dir.rstrip('/')}/{PRESCRIBER_TABLE}.parquet")
    return wh.materialize_marts([name])[name]


def mart_drug_spend_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "mart_drug_spend_by_state")


def mart_specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "mart_specialty_summary")


def mart_top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "mart_top_prescribers")


def mart_brand_generic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_mart(spark, data_dir, "mart_brand_generic_summary")


# ------------------------------------------------------ profiles and checks


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.raw_row_count(raw_input(spark, data_dir))


def raw_year_count(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return profiles.raw_year_count(raw_input(spark, data_dir), year)


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.raw_profile(raw_input(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return profiles.raw_preview(raw_input(spark, data_dir), n)


def top_brands_by_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return profiles.top_brands_by_cost(raw_input(spark, data_dir), k)


def null_profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.null_profile_raw(raw_input(spark, data_dir))


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.grain_violations(raw_input(spark, data_dir))


def not_null_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The not-null checks over freshly built models."""
    wh = attached_warehouse(spark, data_dir, "checks")
    wh.materialize_marts()
    built = {name: wh.model(name) for name, _ in quality.NOT_NULL_CHECKS}
    return quality.not_null_suite(built)


def cross_mart_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = attached_warehouse(spark, data_dir, "consistency")
    built = wh.materialize_marts()
    return quality.cross_mart_consistency(wh.model("fct_prescriptions"), built)


# ------------------------------------------------------------------ reports


def dim_prescriber(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dim_prescriber(fact_input(spark, data_dir))


def dim_prescriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dim_prescriber_history(fact_input(spark, data_dir))


def prescriber_counts_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prescribers for every span of years, from a stored summary."""
    wh = attached_warehouse(spark, data_dir, "spans")
    return prescriber_counts.prescriber_counts_by_span(prescriber_counts.refresh_summary(wh))


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the classification functions and call each, in plain SQL, for every
    value in the fact."""
    wh = attached_warehouse(spark, data_dir, "functions")
    arguments = {"state_name": ["prscrbr_state_abrvtn"], "state_region": ["prscrbr_state_abrvtn"],
                 "specialty_group": ["prscrbr_type"], "brand_generic": ["brnd_name", "gnrc_name"]}
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{name}' AS function_name, {columns[0]} AS argument, "
        f"{columns[1] if len(columns) > 1 else 'CAST(NULL AS STRING)'} AS second_argument, "
        f"{function}({', '.join(columns)}) AS result "
        f"FROM (SELECT DISTINCT {', '.join(columns)} FROM {wh.model_name('fct_prescriptions')})"
        for name, function in wh.create_functions().items() for columns in [arguments[name]]))


def dim_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dim_drug(fact_input(spark, data_dir))


def state_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_spend_ranking(marts.mart_drug_spend_by_state(fact_input(spark, data_dir)))


def spend_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.spend_year_over_year(marts.mart_drug_spend_by_state(fact_input(spark, data_dir)))


def high_cost_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_cost_regions(fact_input(spark, data_dir))


def specialty_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.specialty_comparison(marts.mart_specialty_summary(fact_input(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str, years=None, states=None, specialties=None) -> DataFrame:
    return reports.kpi_summary(fact_input(spark, data_dir), years, states, specialties)


def drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drill_down(fact_input(spark, data_dir))


def new_and_departed_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_and_departed_prescribers(fact_input(spark, data_dir))


def top_generics_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.top_generics_by_state(fact_input(spark, data_dir), k)


def specialty_drug_mix(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return reports.specialty_drug_mix(fact_input(spark, data_dir), k)


def prescriber_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prescriber_attribute_changes(fact_input(spark, data_dir))


def prescriber_ranking(spark: SparkSession, data_dir: str, measure: str = "spend", k: int = 10) -> DataFrame:
    return reports.prescriber_ranking(fact_input(spark, data_dir), measure, k)


def prescriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prescriber_segments(fact_input(spark, data_dir))


def prescriber_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.prescriber_year_over_year(fact_input(spark, data_dir))


def brand_generic_cost_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_generic_cost_split(marts.mart_brand_generic_summary(fact_input(spark, data_dir)))


def generic_adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.generic_adoption_trend(marts.mart_brand_generic_summary(fact_input(spark, data_dir)))


def generic_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.generic_savings(marts.mart_brand_generic_summary(fact_input(spark, data_dir)))


def drug_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drug_cost_trend(fact_input(spark, data_dir))


def prescriber_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.prescriber_cost_index(fact_input(spark, data_dir))


def spend_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.spend_change_drivers(mart_brand_generic_summary(spark, data_dir))


def drugs_prescribed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.drugs_prescribed_together(fact_input(spark, data_dir))


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows with one spelling for each state, specialty and drug; the
    replaced spellings are kept as a table."""
    wh = attached_warehouse(spark, data_dir, "names")
    stg = wh.model("stg_prescribers")
    return spellings.standardize_names(
        stg, wh.store_table(spellings.replaced_spellings(stg), "replaced_spellings", layer="staging"))


def approx_distinct_prescribers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_prescribers_by_state(fact_input(spark, data_dir))


def approx_prescriber_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_prescriber_spend_quantiles(fact_input(spark, data_dir))


def prescriber_peer_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return clusters.prescriber_peer_clusters(fact_input(spark, data_dir), k)


# ----------------------------------------------------------------- hospital


def hospital_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HOSPITAL_FEED_TABLE)


def _hospital_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_load(hospital_feed(spark, data_dir))


def hospital_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the feed, quarantine rejected rows and store the hospital table."""
    wh = new_warehouse(spark, "hospital")
    feed = hospital_feed(spark, data_dir)
    (hospital.hospital_rejects(feed).write.mode("overwrite")
     .parquet(wh.quarantine_path("hospital_measure_rejects")))
    return wh.store_table(hospital.hospital_load(feed), "hospital_measure", layer="raw")


def hospital_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_row_count(_hospital_table(spark, data_dir))


def hospital_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_profile(_hospital_table(spark, data_dir))


def hospital_measures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_measures_by_state(_hospital_table(spark, data_dir))


def hospital_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return hospital.hospital_preview(_hospital_table(spark, data_dir), n)


def hospital_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_quality_kpis(_hospital_table(spark, data_dir))


def state_health_overview(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    state_mart = marts.mart_drug_spend_by_state(fact_input(spark, data_dir))
    return hospital.state_health_overview(state_mart, _hospital_table(spark, data_dir), year)


# ---------------------------------------------------------------- ingestion


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_FILES_TABLE)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LANDING_LINES_TABLE)


def seeded_warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    """A new warehouse whose raw table starts as a copy of the prescriber table."""
    wh = new_warehouse(spark, name)
    wh.load_raw(raw_input(spark, data_dir))
    return wh


def landing_inventory(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    return landing.landing_inventory(landing_listing(spark, data_dir), years)


def header_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.header_validation(landing_listing(spark, data_dir), landing_lines(spark, data_dir))


def csv_dialect_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.csv_dialect_scan(landing_listing(spark, data_dir), landing_lines(spark, data_dir))


def csv_year_scan(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return landing.csv_year_scan(landing_listing(spark, data_dir), landing_lines(spark, data_dir), year)


def staged_records(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Parsed landing records (of one year, if given), staged as Parquet."""
    files, lines = landing_listing(spark, data_dir), landing_lines(spark, data_dir)
    return stage_parquet(landing.csv_dialect_scan(files, lines, year), "landing-records")


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed.typed_load(staged_records(spark, data_dir))


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landing records, written to a quarantine table and read back."""
    wh = new_warehouse(spark, "rejects")
    return wh.store_table(typed.load_rejects(staged_records(spark, data_dir)),
                          "landing_rejects", layer="raw")


def land_year_to_lake(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    wh = new_warehouse(spark, "lake")
    root = ingest.lake_root(wh)
    lake.land_year(csv_year_scan(spark, data_dir, year).drop("report_year"), root, year)
    return lake.read_year(spark, root, year)


def partition_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every landing year with CSV files (one parse, one write), then
    register the lake's year folders with the catalog; rows readable per year."""
    wh = new_warehouse(spark, "recovery")
    wh.create_namespaces()
    files, lines = landing_listing(spark, data_dir), landing_lines(spark, data_dir)
    years = ingest.landing_years(files.where("size_bytes > 0"))
    if years:
        lake.land_years(landing.csv_dialect_scan(files, lines), ingest.lake_root(wh), years)
    return lake.register_lake(spark, ingest.lake_table(wh), ingest.lake_root(wh))


def raw_table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table, load it, create it again (a no-op) and report
    the schema the catalog holds."""
    wh = new_warehouse(spark, "create")
    wh.create_raw_table()
    wh.replace_years(raw_input(spark, data_dir))
    wh.create_raw_table()
    return wh.raw_schema()


def ingest_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir, "ingest")
    return ingest.ingest_year(wh, landing_listing(spark, data_dir), landing_lines(spark, data_dir), year)


def ingest_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir, "zone")
    return ingest.ingest_landing_zone(wh, landing_listing(spark, data_dir), landing_lines(spark, data_dir))


def reload_year(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir, "reload")
    return ingest.reload_year(wh, landing_listing(spark, data_dir), landing_lines(spark, data_dir), year)


def delete_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir, "delete")
    return ingest.delete_year(wh, year)


def undo_year_load(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Reload a year from its re-issued files, and take the load back."""
    wh = seeded_warehouse(spark, data_dir, "undo")
    return ingest.undo_year_load(wh, landing_listing(spark, data_dir), landing_lines(spark, data_dir), year)


def refresh_changed_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, load the landing zone and rebuild only the loaded years."""
    wh = seeded_warehouse(spark, data_dir, "changed")
    wh.materialize_marts()
    return ingest.refresh_changed_years(wh, landing_listing(spark, data_dir), landing_lines(spark, data_dir))


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.lake_reconciliation(landing_listing(spark, data_dir), landing_lines(spark, data_dir),
                                      raw_input(spark, data_dir))


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "build")
    wh.attach_raw(f"{data_dir.rstrip('/')}/{PRESCRIBER_TABLE}.parquet")
    return ingest.build_models(wh)


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = seeded_warehouse(spark, data_dir, "refresh")
    return ingest.refresh_end_to_end(wh, landing_listing(spark, data_dir), landing_lines(spark, data_dir))


def revision_diff(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    new_rows = typed.typed_load(staged_records(spark, data_dir, year))
    return ingest.revision_diff(raw_input(spark, data_dir), new_rows, year)


def streamed_landing(spark: SparkSession, data_dir: str) -> str:
    """Load all landing lines there are as a stream; the folder of its results."""
    run = new_run_folder(spark, "landing-stream")
    # A file stream reads folders or patterns; the table may be a single file.
    lines = landing_stream.read_landing_stream(spark, f"{data_dir.rstrip('/')}/{LANDING_LINES_TABLE}.parquet*")
    landing_stream.start_landing_load(lines, lambda: landing_listing(spark, data_dir), f"{run}/out",
                                      f"{run}/checkpoint", available_now=True).awaitTermination()
    return f"{run}/out"


def landing_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_stream.loaded_records(spark, streamed_landing(spark, data_dir))


def streaming_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_stream.state_totals(spark, streamed_landing(spark, data_dir))


def land_then_load(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Land a year's files in one run and load them into the warehouse in another."""
    wh = seeded_warehouse(spark, data_dir, "steps")
    zone = landing_listing(spark, data_dir), landing_lines(spark, data_dir)
    landed = ingest.run_steps(wh, *zone, year, ["land", "register"], run=1)
    return landed.unionByName(ingest.run_steps(wh, *zone, year, ["create_table", "load"], run=2))


def ge65_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ge65_share_by_state(raw_input(spark, data_dir))


def day_supply_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_supply_by_drug(reports.day_supply_input(raw_input(spark, data_dir)))


def specialty_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.specialty_state_mix(fact_input(spark, data_dir))


def hospital_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return hospital.hospital_quality_trend(_hospital_table(spark, data_dir))
