"""Loading landing years into the warehouse, and the jobs built on it.

Years are loaded together, each step one job over all of them:

1. check that each year's listed CSV files exist and are not all empty; otherwise
   nothing is written for the year and it is reported ``missing``;
2. parse the lines into records once, find those that fail typing, and stage
   all as Parquet in the warehouse's staging folder, which cuts the lineage: the
   three writes below read the staged records instead of parsing the lines again;
3. land the year-stamped text records as gzip CSV in the lake's year folders
   and register these with the catalog;
4. quarantine records that fail typing, with the failing column names;
5. replace the years in the raw table with the typed good records, in one step
   that can be undone year by year;
6. count the years and the table afterwards.

Every step replaces what an earlier run of the same years wrote, so a rerun
gives the same table.  Loading the whole landing zone keeps a small run
manifest (row counts before the run, one report row per finished year)
under the warehouse folder, so a stopped run resumes where it stopped and
reports what an uninterrupted run would.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rxlake.functions.measures import money_sum
from rxlake.operators import quality, typed
from rxlake.operators.marts import MART_NAMES
from rxlake.plans.warehouse import Warehouse
from rxlake.schemas import RAW_NAMES, SOURCE_NAMES
from rxlake.session import new_run_folder, stage_parquet
from rxlake.sources import lake, landing, landing_folder

REPORT_SCHEMA = (
    "year int, files bigint, rows_read bigint, rows_loaded bigint, rows_rejected bigint, "
    "rows_replaced bigint, year_rows_after bigint, table_rows_after bigint, status string"
)
RETRY_SCHEMA = "file_path string, record_number bigint, report_year int, status string, failing_columns array<string>"
LAKE_TABLE = "rx_prescriber_drug_lake"


def lake_root(wh: Warehouse) -> str:
    return f"{wh.root}/lake/rx_prescriber_drug"


def lake_table(wh: Warehouse) -> str:
    return f"{wh.db('raw')}.{LAKE_TABLE}"


def write_by_year(rows: DataFrame, folder: str, years: list[int], order: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as Parquet under ``folder``, replacing the folders of
    ``years``; a year without rows gets an empty one.  Each file is sorted by
    the columns of ``order``."""
    seen = Observation(f"years_{uuid.uuid4().hex}")
    counts = [F.count_if(F.col("report_year") == year).alias(f"y{year}") for year in years]
    rows.observe(seen, *counts).sortWithinPartitions("report_year", *order).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("report_year").parquet(folder)
    for year in years:
        if not seen.get.get(f"y{year}"):
            nothing = rows.sparkSession.createDataFrame([], rows.drop("report_year").schema)
            nothing.write.mode("overwrite").parquet(f"{folder}/report_year={year}")


def stage_years(wh: Warehouse, files: DataFrame, lines: DataFrame, years: list[int],
                block_lines: int = landing.DEFAULT_BLOCK_LINES) -> DataFrame:
    """Parse the non-empty CSV files of ``years`` and stage the records as Parquet.

    The few that fail typing are marked and lie together in each file, so that
    reading only them skips nearly all the rest."""
    usable = landing.csv_files(files).where((F.col("size_bytes") > 0) & F.col("report_year").isin(years))
    records = landing.csv_dialect_scan(
        files.join(usable.select(F.col("file_path").alias("path")), "path", "left_semi"), lines, block_lines=block_lines)
    write_by_year(typed.with_verdict(records), f"{wh.root}/staging/checked_records", years, order=(typed.REJECTED,))
    return staged_records(wh).where(F.col("report_year").isin(years))


def staged_records(wh: Warehouse) -> DataFrame:
    """Every landing record staged by the loads of this warehouse."""
    return wh.spark.read.schema(
        "file_path string, record_number bigint, "
        + ", ".join(f"{n} string" for n in SOURCE_NAMES) + f", {typed.REJECTED} boolean, report_year int"
    ).parquet(f"{wh.root}/staging/checked_records")


def _counts_by_year(rows: DataFrame) -> dict[int, int]:
    return {r["report_year"]: r["n"] for r in rows.groupBy("report_year").agg(F.count(F.lit(1)).alias("n")).collect()}


def load_years(wh: Warehouse, files: DataFrame, lines: DataFrame, years: list[int],
               block_lines: int = landing.DEFAULT_BLOCK_LINES, rows_before: dict[int, int] | None = None) -> DataFrame:
    """Load landing years into the raw table, each replacing its year; one report
    row per year.  ``rows_before`` tells how many rows the years had, if not as
    many as now."""
    wh.create_raw_table()
    usable = _counts_by_year(landing.csv_files(files).where("size_bytes > 0"))
    before = _counts_by_year(wh.raw()) if rows_before is None else rows_before
    present = [year for year in years if usable.get(year)]
    read, rejected = {}, {}
    if present:
        records = stage_years(wh, files, lines, present, block_lines)
        lake.land_years(records, lake_root(wh), present)
        lake.register_lake(wh.spark, lake_table(wh), lake_root(wh))
        write_by_year(typed.load_rejects(records), wh.quarantine_path("landing_rejects"), present)
        wh.replace_years(typed.typed_load(records), present, origin="landing")
        read = _counts_by_year(records)
        rejected = _counts_by_year(landing_rejects(wh))
    after = _counts_by_year(wh.raw())
    report = []
    for year in years:
        loaded = year in present
        report.append((
            year, usable[year] if loaded else 0, read.get(year, 0), after.get(year, 0) if loaded else 0,
            rejected.get(year, 0) if loaded else 0, before.get(year, 0), after.get(year, 0), sum(after.values()),
            "loaded" if loaded else "missing"))
        if loaded and read.get(year, 0) != after.get(year, 0) + rejected.get(year, 0):
            raise RuntimeError(f"year {year}: {read.get(year, 0)} records read, but {after.get(year, 0)} rows loaded "
                               f"and {rejected.get(year, 0)} rejected")
    return wh.spark.createDataFrame(report, REPORT_SCHEMA)


def landing_rejects(wh: Warehouse) -> DataFrame:
    """The records that the loads have set aside and not loaded since."""
    return wh.spark.read.schema(
        "file_path string, record_number bigint, failing_columns array<string>, raw_tot_clms string, "
        "raw_tot_drug_cst string, report_year int").parquet(wh.quarantine_path("landing_rejects"))


def retry_rejects(wh: Warehouse) -> DataFrame:
    """Load the records that were set aside for numbers with commas between
    groups of digits; one row per record set aside, with what became of it.

    Years that gain records are replaced in one step by the rows that their landing
    files gave them and all repaired records.  So each record is loaded once,
    however often this runs or is stopped, and good records are neither parsed nor
    typed again.  Loaded records leave the quarantine; the
    others stay, with the columns that still fail.  Years that were emptied, undone
    or loaded from elsewhere since are left alone.  A stopped load must be finished
    first."""
    years = wh.years_from("landing", "repair")
    if not years:
        return wh.spark.createDataFrame([], RETRY_SCHEMA)
    staged = staged_records(wh).where(F.col("report_year").isin(years))
    aside = staged.where(typed.rejected(staged))
    originals = F.struct("tot_clms", "tot_drug_cst").alias("originals")
    tried = stage_parquet(typed.with_types(typed.without_grouping(aside.select("*", originals))), "retried-records")
    loaded = F.size("failing_columns") == 0
    waiting = landing_rejects(wh).join(tried.where(loaded), ["report_year", "file_path", "record_number"], "left_semi")
    gaining = sorted(r["report_year"] for r in waiting.select("report_year").distinct().collect())
    if gaining:
        repaired = tried.where(loaded & F.col("report_year").isin(gaining)).select(*RAW_NAMES)
        wh.replace_years(wh.rows_loaded(gaining, "landing").unionByName(repaired), gaining, origin="repair")
    write_by_year(tried.where(~loaded).select(
        "file_path", "record_number", "failing_columns", F.col("originals.tot_clms").alias("raw_tot_clms"),
        F.col("originals.tot_drug_cst").alias("raw_tot_drug_cst"), "report_year"), wh.quarantine_path("landing_rejects"), years)
    return tried.select("file_path", "record_number", "report_year",
                        F.when(loaded, "loaded").otherwise("rejected").alias("status"), "failing_columns")


def ingest_year(wh: Warehouse, files: DataFrame, lines: DataFrame, year: int,
                block_lines: int = landing.DEFAULT_BLOCK_LINES) -> DataFrame:
    """Load one landing year into the raw table, replacing the year."""
    return load_years(wh, files, lines, [int(year)], block_lines)


STEPS = ["land", "register", "create_table", "load"]


def run_steps(wh: Warehouse, files: DataFrame, lines: DataFrame, year: int,
              steps: list[str] = STEPS, run: int = 1) -> DataFrame:
    """Run the chosen steps of a year's load, in their fixed order:

    * ``land`` writes the year's landing records to the lake;
    * ``register`` makes the lake folder readable through the lake table;
    * ``create_table`` creates the raw table if absent;
    * ``load`` replaces the year in the raw table by the lake's records and
      quarantines those that fail typing.  It needs no landing files, and fails
      before it changes anything if the year was never landed.

    One row per step: what it did, the rows it handled and the raw table's rows
    of the year after it."""
    if unknown := set(steps) - set(STEPS):
        raise ValueError(f"unknown steps: {sorted(unknown)}")
    wh.create_namespaces()

    def land() -> int:
        if landing.csv_files(files, year=year).where("size_bytes > 0").isEmpty():
            raise ValueError(f"no landing file with content for {year}")
        return lake.land_year(landing.csv_year_scan(files, lines, year), lake_root(wh), year)

    def register() -> int:
        readable = lake.register_lake(wh.spark, lake_table(wh), lake_root(wh)).where(F.col("report_year") == year)
        return sum(r["rows"] for r in readable.collect())

    def load() -> int:
        records = lake.read_year(wh.spark, lake_root(wh), year)
        typed.with_types(records.where(typed.rejected(records))).where("size(failing_columns) > 0").drop(
            "report_year").write.mode("overwrite").parquet(f"{wh.quarantine_path('lake_rejects')}/report_year={year}")
        wh.replace_years(typed.typed_load(records), [year])
        return wh.year_count(year)

    actions = {"land": land, "register": register, "create_table": wh.create_raw_table, "load": load}
    report = []
    for step in STEPS:
        rows = actions[step]() if step in steps else None
        report.append((run, step, "done" if step in steps else "skipped", rows,
                       wh.year_count(year) if wh.raw_exists() else 0))
    return wh.spark.createDataFrame(
        report, "run int, step string, status string, rows bigint, year_rows_after bigint")


def load_csv_folder(wh: Warehouse, folder: str) -> DataFrame:
    """Load the CSV files under ``<folder>/landing/year=YYYY/``, each year found
    there replacing its year in the raw table; the report of each year.

    The listing with each file's status and the check of the header lines are
    written to the warehouse's ``runs`` folder first."""
    files, lines = landing_folder.read_folder(wh.spark, folder, new_run_folder(wh.spark, "folder-lines"))
    if not landing_years(files) and not landing.csv_files(files).isEmpty():
        raise ValueError(f"no CSV file under {folder} lies in a folder landing/year=YYYY")
    run = f"{wh.root}/runs/{listing_fingerprint(files)}"
    landing.landing_inventory(files, landing_years(files)).write.mode("overwrite").parquet(f"{run}/inventory")
    landing.header_validation(files, lines).write.mode("overwrite").parquet(f"{run}/headers")
    return ingest_landing_zone(wh, files, lines)


def landing_years(files: DataFrame) -> list[int]:
    """Years with at least one listed CSV file."""
    years = landing.csv_files(files).where(F.col("report_year").isNotNull()).select("report_year")
    return sorted(r["report_year"] for r in years.distinct().collect())


def listing_fingerprint(files: DataFrame) -> str:
    """A short digest of the landing listing, naming a run over it.

    Order-independent and computed with plain partial aggregates: the count
    of files and two sums of 64-bit hashes of (path, size, modified time)."""
    entry = F.concat_ws("|", "path", F.col("size_bytes").cast("string"),
                        F.col("modified_at").cast("string"))
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(entry).cast("decimal(38,0)")).alias("a"),
        F.sum(F.hash(entry).cast("decimal(38,0)")).alias("b"),
    ).first()
    return hashlib.sha1(f"{row['n']}:{row['a']}:{row['b']}".encode()).hexdigest()[:16]


def _ledger(wh: Warehouse) -> tuple[str, str]:
    """The run manifest: row counts before each run, and one report row per
    year a run has finished.  Both are small catalog tables that survive a
    stopped job."""
    wh.create_namespaces()
    before = f"{wh.db('raw')}.load_runs_before"
    done = f"{wh.db('raw')}.load_runs_reports"
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {before} (run_id STRING, report_year INT, rows BIGINT) "
        f"USING parquet LOCATION '{wh.root}/runs/rows_before'"
    )
    wh.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {done} (run_id STRING, {REPORT_SCHEMA}) "
        f"USING parquet LOCATION '{wh.root}/runs/reports'"
    )
    return before, done


def ingest_landing_zone(wh: Warehouse, files: DataFrame, lines: DataFrame, run_id: str | None = None,
                        block_lines: int = landing.DEFAULT_BLOCK_LINES) -> DataFrame:
    """Load every landing year, each replacing its year.

    A run that was stopped is taken up where it ended.  It is known by a digest of
    the landing listing; once it has loaded all years it is complete, and the next
    call starts a new one.  With a ``run_id``, a call for a complete run returns
    the report it had."""
    wh.create_raw_table()
    before_table, done_table = _ledger(wh)
    spark = wh.spark
    base, years = run_id or listing_fingerprint(files), set(landing_years(files))
    runs = spark.table(done_table).where(F.col("run_id").startswith(f"{base}#")).groupBy("run_id").agg(
        F.collect_set("year").alias("years")).collect()
    complete = [r for r in runs if years <= set(r["years"])]
    run = f"{base}#{0 if run_id else len(complete)}"
    if spark.table(before_table).where(F.col("run_id") == run).isEmpty():
        counts = wh.raw().groupBy("report_year").agg(F.count(F.lit(1)).alias("rows"))
        # A row without a year tells a run that began on an empty table.
        began = spark.createDataFrame([(None, 0)], "report_year int, rows bigint")
        counts.unionByName(began).coalesce(1).select(
            F.lit(run).alias("run_id"), "report_year", "rows").write.insertInto(before_table)
    before = {r["report_year"]: r["rows"]
              for r in spark.table(before_table).where(F.col("run_id") == run).collect()}
    finished = {r["year"] for r in spark.table(done_table).where(F.col("run_id") == run)
                .select("year").collect()}
    pending = [year for year in landing_years(files) if year not in finished]
    if pending:
        report = load_years(wh, files, lines, pending, block_lines, rows_before=before)
        report.select(F.lit(run).alias("run_id"), "*").coalesce(1).write.insertInto(done_table)
    spark.sql(f"REFRESH TABLE {done_table}")
    # The load has just counted the table.
    total = report.first()["table_rows_after"] if pending else wh.raw().count()
    return spark.table(done_table).where(F.col("run_id") == run).select(
        "year", "files", "rows_read", "rows_loaded", "rows_rejected", "rows_replaced",
        "year_rows_after", F.lit(total).cast("bigint").alias("table_rows_after"), "status",
    )


def reload_year(wh: Warehouse, files: DataFrame, lines: DataFrame, year: int,
                block_lines: int = landing.DEFAULT_BLOCK_LINES) -> DataFrame:
    """Replace one year with its landing files' good records; the whole table."""
    ingest_year(wh, files, lines, year, block_lines)
    return wh.raw()


def year_contents(rows: DataFrame) -> DataFrame:
    """Rows, claims and spend per year."""
    return rows.groupBy("report_year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("tot_clms").cast("bigint").alias("total_claims"),
        money_sum("tot_drug_cst").alias("total_drug_spend"))


def undo_year_load(wh: Warehouse, files: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Reload a year from its landing files and undo that; what the raw table holds
    per year at the start and after each of the two."""
    steps = {"start": lambda: None, "reload": lambda: reload_year(wh, files, lines, year), "undo": lambda: wh.undo_load(year)}
    seen = []
    for step, action in steps.items():
        action()
        seen.append(stage_parquet(year_contents(wh.raw()), "year-contents").select(F.lit(step).alias("step"), "*"))
    return seen[0].unionByName(seen[1]).unionByName(seen[2])


def refresh_changed_years(wh: Warehouse, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load every landing year and bring the stored marts up to date by rebuilding
    only what changed; per mart and year its rows and sums, and whether it was
    rebuilt."""
    ingest_landing_zone(wh, files, lines)
    rebuilt = wh.refresh_marts()
    parts = [
        wh.model(name).groupBy("report_year").agg(
            F.count(F.lit(1)).alias("rows"), money_sum("total_drug_spend").alias("total_drug_spend"),
            F.sum("total_claims").cast("bigint").alias("total_claims"),
        ).select(F.lit(name).alias("model"), "*", F.col("report_year").isin(rebuilt).alias("rebuilt"))
        for name in MART_NAMES
    ]
    return reduce(DataFrame.unionByName, parts)


def delete_year(wh: Warehouse, year: int) -> DataFrame:
    """Remove one year; report the rows it held and the rows that remain."""
    wh.create_raw_table()
    deleted = wh.year_count(year)
    wh.empty_year(year)
    remaining = wh.raw().count()
    return wh.spark.createDataFrame(
        [(int(year), deleted, remaining)], "report_year int, rows_deleted bigint, rows_remaining bigint"
    )


def lake_reconciliation(files: DataFrame, lines: DataFrame, raw: DataFrame,
                        block_lines: int = landing.DEFAULT_BLOCK_LINES,
                        records: DataFrame | None = None) -> DataFrame:
    """Per year: landing files and records against table rows, and bad headers.

    ``records`` may pass landing records already parsed (for instance those a
    load staged) to avoid parsing the files again."""
    headers = landing.header_validation(files, lines).where(F.col("report_year").isNotNull()).groupBy(
        "report_year").agg(
        F.count(F.lit(1)).alias("landing_files"),
        F.count_if(~F.col("header_ok")).alias("bad_headers"),
    )
    parsed = records if records is not None else landing.csv_dialect_scan(
        files, lines, block_lines=block_lines)
    records = parsed.where(F.col("report_year").isNotNull()).groupBy("report_year").agg(
        F.count(F.lit(1)).alias("landing_records"))
    listed_years = landing.csv_files(files).where(F.col("report_year").isNotNull()).select(
        "report_year").distinct()
    table = raw.groupBy("report_year").agg(F.count(F.lit(1)).alias("table_rows"))
    years = listed_years.unionByName(table.select("report_year")).distinct()
    out = years.join(headers, "report_year", "left").join(records, "report_year", "left").join(
        table, "report_year", "left")
    zero = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in
            ("landing_files", "landing_records", "table_rows", "bad_headers")}
    return out.select(
        F.col("report_year").cast("int"), zero["landing_files"].alias("landing_files"),
        zero["landing_records"].alias("landing_records"), zero["table_rows"].alias("table_rows"),
        (zero["table_rows"] - zero["landing_records"]).alias("difference"),
        zero["bad_headers"].alias("bad_headers"),
    )


MODEL_KINDS = [
    ("stg_prescribers", "view"), ("fct_prescriptions", "view"), ("dim_geography", "view"),
    ("dim_specialty", "view"), ("mart_drug_spend_by_state", "table"),
    ("mart_specialty_summary", "table"), ("mart_top_prescribers", "table"),
    ("mart_brand_generic_summary", "table"),
]


def build_models(wh: Warehouse) -> DataFrame:
    """Publish the views and replace the mart tables; rows per model."""
    wh.publish_views()
    wh.materialize_marts()
    counts = [(name, kind, wh.model(name).count()) for name, kind in MODEL_KINDS]
    return wh.spark.createDataFrame(counts, "model string, kind string, rows bigint")


def refresh_end_to_end(wh: Warehouse, files: DataFrame, lines: DataFrame, run_id: str | None = None,
                       block_lines: int = landing.DEFAULT_BLOCK_LINES) -> DataFrame:
    """Check, load every landing year, rebuild the models, run the null
    checks and reconcile lake and table; rows and null failures per model."""
    run = f"{wh.root}/runs/{run_id or listing_fingerprint(files)}"
    landing.landing_inventory(
        files, years=sorted({*landing.EXPECTED_YEARS, *landing_years(files)})).write.mode("overwrite").parquet(f"{run}/inventory")
    landing.header_validation(files, lines).write.mode("overwrite").parquet(f"{run}/headers")
    ingest_landing_zone(wh, files, lines, run_id, block_lines)
    built = build_models(wh)
    checks = quality.not_null_suite({name: wh.model(name) for name, _ in quality.NOT_NULL_CHECKS})
    checks.write.mode("overwrite").parquet(f"{run}/null_checks")
    staged = None
    if landing_years(files):
        staged = staged_records(wh).join(
            landing.csv_files(files).select(F.col("file_path")), "file_path", "left_semi")
    lake_reconciliation(files, lines, wh.raw(), block_lines, records=staged).write.mode(
        "overwrite").parquet(f"{run}/reconciliation")
    failures = wh.spark.read.parquet(f"{run}/null_checks").groupBy("model").agg(
        F.sum("failures").alias("null_check_failures"))
    return built.join(failures, "model", "left").select(
        "model", "kind", "rows",
        F.coalesce(F.col("null_check_failures"), F.lit(0)).cast("bigint").alias("null_check_failures"),
    )


def revision_diff(raw: DataFrame, new_rows: DataFrame, year: int) -> DataFrame:
    """Keys (NPI, brand, generic) whose rows, claims or cost differ between
    the table's rows of ``year`` and a re-issued file's typed rows.

    Both sides are tagged and grouped together, so keys with nulls match
    null-safely and no join is needed."""
    key = ["prscrbr_npi", "brnd_name", "gnrc_name"]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("report_year") == F.lit(int(year))).select(
            *key, F.lit(name).alias("side"), "tot_clms",
            (F.round(F.col("tot_drug_cst") * 100)).cast("bigint").alias("cents"),
        )

    both = side(raw, "old").unionByName(side(new_rows, "new"))

    def agg(name: str) -> list:
        on = F.col("side") == name
        return [
            F.count_if(on).alias(f"{name}_rows"),
            F.sum(F.when(on, F.col("tot_clms"))).cast("bigint").alias(f"{name}_claims"),
            F.sum(F.when(on, F.col("cents"))).alias(f"{name}_cents"),
        ]

    g = both.groupBy(*key).agg(*agg("old"), *agg("new"))
    same = (
        (F.col("old_rows") == F.col("new_rows"))
        & F.col("old_claims").eqNullSafe(F.col("new_claims"))
        & F.col("old_cents").eqNullSafe(F.col("new_cents"))
    )
    change = (
        F.when(F.col("old_rows") == 0, F.lit("added"))
        .when(F.col("new_rows") == 0, F.lit("withdrawn"))
        .otherwise(F.lit("changed"))
    )
    return g.where(~same).select(
        *key, change.alias("change"),
        F.when(F.col("old_rows") > 0, F.col("old_rows")).cast("bigint").alias("old_rows"),
        F.when(F.col("new_rows") > 0, F.col("new_rows")).cast("bigint").alias("new_rows"),
        F.when(F.col("old_rows") > 0, F.col("old_claims")).alias("old_claims"),
        F.when(F.col("new_rows") > 0, F.col("new_claims")).alias("new_claims"),
        F.when(F.col("old_rows") > 0, F.col("old_cents") / 100.0).cast("double").alias("old_cost"),
        F.when(F.col("new_rows") > 0, F.col("new_cents") / 100.0).cast("double").alias("new_cost"),
    )


# Plain SQL of the same results over ``rx_prescriber_drug`` for deleting 2023.
DELETE_YEAR_SQL = """
SELECT CAST(2023 AS INTEGER) AS report_year,
       COUNT(*) FILTER (WHERE report_year = 2023) AS rows_deleted,
       COUNT(*) FILTER (WHERE report_year <> 2023) AS rows_remaining
FROM rx_prescriber_drug
"""
