"""The warehouse: catalog namespaces, the raw table, published views and marts.

Layout under one root folder (a path every executor can reach)::

    root/db/<prefix>_<layer>/          namespace folders
    root/tables/rx_prescriber_drug/    raw table, load=<id>/report_year=YYYY/
    root/tables/<mart>/                stored marts, by report_year
    root/quarantine/<name>/            rejected input records

Namespaces, one per layer: ``<prefix>_raw``, ``<prefix>_staging``,
``<prefix>_analytics`` and ``<prefix>_marts``.  Staging, fact and dimensions
are persistent SQL views, so they always reflect the raw table at read time;
marts are Parquet tables, built anew in full or only for the years that changed.

Replacing a year writes its rows to a new folder and then points the year's
partition there (see ``year_versions``).  A failed job leaves the table as it was,
other years are never touched, and a load can be undone.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.functions import taxonomy
from rxlake.operators import marts as mart_ops
from rxlake.operators import models
from rxlake.plans.year_versions import YearVersions, show_years, written_years
from rxlake.schemas import RAW_COLUMNS, RAW_COMMENTS, RAW_DDL, RAW_NAMES
from rxlake.session import stage_parquet

RAW_TABLE = "rx_prescriber_drug"
VIEW_LAYERS = {
    "stg_prescribers": "staging",
    "fct_prescriptions": "analytics",
    "dim_geography": "analytics",
    "dim_specialty": "analytics",
}


@dataclass
class Warehouse:
    """A prescription warehouse rooted at ``root`` with namespaces named
    ``<prefix>_<layer>`` in the session catalog."""

    spark: SparkSession
    root: str
    prefix: str = "rx"

    # ------------------------------------------------------------------ names
    def db(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    @property
    def raw_table(self) -> str:
        return f"{self.db('raw')}.{RAW_TABLE}"

    @property
    def raw_path(self) -> str:
        return f"{self.root}/tables/{RAW_TABLE}"

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def model_name(self, model: str) -> str:
        layer = VIEW_LAYERS.get(model, "marts")
        return f"{self.db(layer)}.{model}"

    # ------------------------------------------------------------- namespaces
    def create_namespaces(self) -> None:
        for layer in ("raw", "staging", "analytics", "marts"):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} "
                f"LOCATION '{self.root}/db/{self.db(layer)}'"
            )

    # -------------------------------------------------------------- raw table
    def raw_exists(self) -> bool:
        return self.spark.catalog.tableExists(self.raw_table)

    def create_raw_table(self) -> None:
        """Create the namespaces and the 23-column raw table, partitioned by
        report_year, if absent.  An existing table is left as it is."""
        self.create_namespaces()
        if self.raw_exists():
            return
        columns = ", ".join(
            f"{n} {t.upper()} COMMENT '{RAW_COMMENTS[n]}'" for n, t in RAW_COLUMNS
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.raw_table} ({columns}) "
            f"USING parquet PARTITIONED BY (report_year) LOCATION '{self.raw_path}'"
        )
        self.versions.create_log()
        self.versions.restore()

    @property
    def versions(self) -> YearVersions:
        """The stored versions of the raw table's years."""
        return YearVersions(self.spark, self.raw_table, f"{self.db('raw')}.year_changes", f"{self.root}/runs/year_changes")

    def attach_raw(self, path: str) -> None:
        """Expose existing Parquet data at ``path`` as the raw table, read only.

        Used when the models are built over a raw table kept elsewhere."""
        self.create_namespaces()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.raw_table} USING parquet LOCATION '{path}'"
        )

    def raw(self) -> DataFrame:
        """The raw table in its 23-column order."""
        return self.spark.table(self.raw_table).select(*RAW_NAMES)

    def raw_schema(self) -> DataFrame:
        """The raw table's columns as the catalog reports them, numbered in
        the table's logical column order."""
        order = {name: i + 1 for i, name in enumerate(RAW_NAMES)}
        rows = [
            (order[c.name], c.name, c.dataType, c.nullable, c.isPartition)
            for c in self.spark.catalog.listColumns(self.raw_table)
        ]
        return self.spark.createDataFrame(
            rows, "position int, column_name string, data_type string, nullable boolean, is_partition boolean"
        ).orderBy("position")

    def year_count(self, year: int) -> int:
        return self.raw().where(F.col("report_year") == F.lit(year)).count()

    def replace_years(self, rows: DataFrame, years: list[int] | None = None, origin: str = "load") -> None:
        """Replace the years present in ``rows`` (23 raw columns), and those of
        ``years``, and leave all others untouched.  On failure no year changes.
        ``origin`` says where the rows come from, for ``years_from``.

        Each task sorts its rows by year, state and NPI before writing (no
        shuffle), so Parquet min/max statistics let state and prescriber
        filters skip row groups."""
        folder = f"{self.raw_path}/load={uuid.uuid4().hex}"
        (
            rows.select(*RAW_NAMES)
            .sortWithinPartitions("report_year", "prscrbr_state_abrvtn", "prscrbr_npi")
            .write.partitionBy("report_year").parquet(folder)
        )
        if places := dict.fromkeys(years or []) | written_years(self.spark, folder):
            self.versions.replace(places, origin)

    def years_from(self, *origins: str) -> list[int]:
        """The years whose last change was a load with rows of one of these origins."""
        last = {r["report_year"]: r["kind"] for r in self.versions.changes()}
        return sorted(year for year, kind in last.items() if kind in origins)

    def rows_loaded(self, years: list[int], origin: str) -> DataFrame:
        """The rows that the last load of this origin gave to each of ``years``,
        whatever has changed the year since."""
        places = {r["report_year"]: r["location"] for r in self.versions.changes()
                  if r["kind"] == origin and r["report_year"] in years}
        # A load without good rows has left no folder.
        stored = [place for place in places.values() if place]
        if not stored:
            return self.spark.createDataFrame([], RAW_DDL)
        return self.spark.read.schema(RAW_DDL).option("basePath", self.raw_path).parquet(*stored).select(*RAW_NAMES)

    def empty_year(self, year: int) -> None:
        """Remove every row of ``year`` and the partition itself."""
        self.versions.replace({int(year): None}, "empty")

    def undo_load(self, year: int) -> bool:
        """Give ``year`` the rows it held before it was last loaded or emptied;
        whether there was such a change."""
        return self.versions.undo(int(year))

    def load_raw(self, rows: DataFrame) -> None:
        """Create the raw table if needed and replace the years in ``rows``."""
        self.create_raw_table()
        self.replace_years(rows)

    # ------------------------------------------------------------------ models
    def view_sql(self) -> dict[str, str]:
        """CREATE VIEW statements of the staging, fact and dimension models."""
        stg = self.model_name("stg_prescribers")
        fct = self.model_name("fct_prescriptions")
        return {
            "stg_prescribers": (
                f"CREATE OR REPLACE VIEW {stg} AS SELECT prscrbr_npi, prscrbr_last_org_name, "
                "prscrbr_first_name, prscrbr_type, prscrbr_city, prscrbr_state_abrvtn, brnd_name, "
                "gnrc_name, CAST(tot_clms AS BIGINT) AS total_claims, "
                "CAST(tot_benes AS BIGINT) AS total_beneficiaries, "
                "CAST(tot_drug_cst AS DOUBLE) AS total_drug_cost, "
                f"CAST(report_year AS INT) AS report_year FROM {self.raw_table}"
            ),
            "fct_prescriptions": (
                f"CREATE OR REPLACE VIEW {fct} AS SELECT prscrbr_npi, prscrbr_last_org_name, "
                "prscrbr_first_name, COALESCE(prscrbr_type, 'Unknown') AS prscrbr_type, "
                "prscrbr_city, prscrbr_state_abrvtn, brnd_name, gnrc_name, total_claims, "
                "total_beneficiaries, total_drug_cost, "
                "try_divide(total_drug_cost, CAST(total_claims AS DOUBLE)) AS avg_cost_per_claim, "
                f"report_year FROM {stg}"
            ),
            "dim_geography": (
                f"CREATE OR REPLACE VIEW {self.model_name('dim_geography')} AS SELECT state_code, "
                f"{taxonomy.state_name_sql('state_code')} AS state_name, "
                f"{taxonomy.region_sql('state_code')} AS region FROM (SELECT DISTINCT "
                f"prscrbr_state_abrvtn AS state_code FROM {stg} "
                "WHERE prscrbr_state_abrvtn IS NOT NULL)"
            ),
            "dim_specialty": (
                f"CREATE OR REPLACE VIEW {self.model_name('dim_specialty')} AS SELECT specialty, "
                f"{taxonomy.specialty_group_sql('specialty')} AS specialty_group FROM (SELECT "
                f"DISTINCT prscrbr_type AS specialty FROM {fct})"
            ),
        }

    def publish_views(self) -> None:
        """Publish staging, fact and dimensions as views, in dependency order."""
        self.create_namespaces()
        for statement in self.view_sql().values():
            self.spark.sql(statement)

    def fact(self) -> DataFrame:
        return models.fact_from_raw(self.raw())

    def store_table(self, df: DataFrame, name: str, layer: str = "marts") -> DataFrame:
        """Write ``df`` as the Parquet table ``<prefix>_<layer>.name``, fully
        replacing any previous version, and return the stored table."""
        self.create_namespaces()
        qualified = f"{self.db(layer)}.{name}"
        (
            df.write.mode("overwrite")
            .format("parquet")
            .option("path", self.table_path(name))
            .saveAsTable(qualified)
        )
        return self.spark.table(qualified)

    def store_by_year(self, rows: DataFrame, name: str, years: list[int] | None = None) -> None:
        """Write ``rows`` as the table ``<prefix>_marts.name``, partitioned by
        report_year.  With ``years``, replace only these in the table there is:
        files of other years stay, and a year without rows goes."""
        self.create_namespaces()
        table = f"{self.db('marts')}.{name}"
        if years is None:
            (rows.write.mode("overwrite").format("parquet").partitionBy("report_year")
             .option("path", self.table_path(name)).saveAsTable(table))
            return
        folder = f"{self.table_path(name)}/refresh={uuid.uuid4().hex}"
        rows.write.partitionBy("report_year").parquet(folder)
        show_years(self.spark, table, dict.fromkeys(years) | written_years(self.spark, folder))

    def create_functions(self) -> dict[str, str]:
        """Create the classification rules as SQL functions; their full names."""
        self.create_namespaces()
        names = {}
        for name, (parameters, body) in taxonomy.sql_functions().items():
            names[name] = f"{self.db('analytics')}.{name}"
            self.spark.sql(f"CREATE OR REPLACE FUNCTION {names[name]}({parameters}) RETURNS STRING RETURN {body}")
        return names

    def refresh_marts(self) -> list[int]:
        """Rebuild the marts' rows of the years that were loaded, emptied or
        undone since the marts were last built; these years.  A refresh that was
        stopped is done again from its start."""
        log = f"{self.db('marts')}.mart_refreshes"
        built = self.spark.table(log).agg(F.max("change")).first()[0] if self.spark.catalog.tableExists(log) else None
        if built is None:
            raise ValueError("the marts were never built in full")
        years = sorted({r["report_year"] for r in self.versions.changes() if r["change"] > built})
        if years:
            self.materialize_marts(years=years)
        return years

    def _note_marts_built(self, change: int) -> None:
        log = f"{self.db('marts')}.mart_refreshes"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {log} (change BIGINT) USING parquet "
                       f"LOCATION '{self.root}/runs/mart_refreshes'")
        self.spark.createDataFrame([(change,)], "change bigint").coalesce(1).write.insertInto(log)

    def materialize_marts(self, names: list[str] | None = None, years: list[int] | None = None) -> dict[str, DataFrame]:
        """Rebuild the marts from the fact as tables: all of them, or only the
        rows of ``years``."""
        # An attached raw table has no log of changes.
        logged = names is None and self.spark.catalog.tableExists(self.versions.log)
        seen = max((r["change"] for r in self.versions.changes()), default=0) if logged else None
        fct = self.fact()
        if years is not None:
            fct = fct.where(F.col("report_year").isin(years))
        chosen = names or mart_ops.MART_NAMES
        sources = dict.fromkeys(chosen, fct)
        shared = [name for name in chosen if name in mart_ops.PRESCRIBER_MARTS]
        if len(shared) > 1:
            # A prescriber has many drugs: the fact is summed up once for all these marts.
            sources |= dict.fromkeys(shared, stage_parquet(mart_ops.prescriber_totals(fct), "prescriber-totals"))
        for name, source in sources.items():
            self.store_by_year(mart_ops.build_mart(name, source), name, years)
        if logged:
            self._note_marts_built(seen)
        return {name: self.model(name) for name in chosen}

    def model(self, name: str) -> DataFrame:
        """A built model, read through the catalog, with its columns in order."""
        stored = self.spark.table(self.model_name(name))
        return stored.select(*mart_ops.build_mart(name, self.fact()).columns) if name in mart_ops.MART_NAMES else stored


# Plain SQL of the same result, used by the tests: the raw table's schema as created.
RAW_TABLE_CREATE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS column_name, '{t}' AS data_type, "
    f"TRUE AS nullable, {'TRUE' if n == 'report_year' else 'FALSE'} AS is_partition"
    for i, (n, t) in enumerate(RAW_COLUMNS)
)
