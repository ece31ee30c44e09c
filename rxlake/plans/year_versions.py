"""Stored versions of a table's years, and which of them readers see.

Every load of a year is written to a folder of its own.  The catalog then moves the
year's partition there in one step, so a query sees the year's old rows or its new
ones, and one that is running keeps reading the old files.  The version before
stays stored, and ``undo`` brings it back.

A small log table has two rows for each change, one before the partition is moved
and one after.  A load that finds the year's last load unfinished takes its place:
undoing it gives the rows from before the first attempt.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Row, SparkSession

LOG_SCHEMA = "change bigint, report_year int, kind string, location string, replaced string, finished boolean"


class YearVersions:
    """The versions of ``table``, which is partitioned by report_year; ``log``
    is the name of the log table, kept at ``log_path``."""

    def __init__(self, spark: SparkSession, table: str, log: str, log_path: str):
        self.spark, self.table, self.log, self._log_path = spark, table, log, log_path

    def create_log(self) -> None:
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.log} ({LOG_SCHEMA}) USING parquet LOCATION '{self._log_path}'")

    def changes(self) -> list[Row]:
        """One row per change, in order, with whether it was finished.  The log
        has as many as there were loads."""
        last = {}
        for row in self.spark.table(self.log).collect():
            key = row["change"], row["report_year"]
            if key not in last or row["finished"]:
                last[key] = row
        return [last[key] for key in sorted(last)]

    def location(self, year: int) -> str | None:
        """Where the rows that readers see lie; none for an absent year."""
        if self.spark.sql(f"SHOW PARTITIONS {self.table} PARTITION (report_year={int(year)})").isEmpty():
            return None
        about = self.spark.sql(f"DESCRIBE FORMATTED {self.table} PARTITION (report_year={int(year)})").collect()
        # The partition's own place comes first, then the table's.
        return next(r["data_type"] for r in about if r["col_name"] == "Location")

    def replace(self, versions: dict[int, str | None], kind: str = "load") -> None:
        """Show each year's rows at the given place, or none of them.  ``kind`` is
        noted in the log; any but ``undo`` can be undone."""
        last = {r["report_year"]: r for r in self.changes() if r["kind"] != "undo"}
        replaced = {
            year: last[year]["replaced"] if year in last and not last[year]["finished"] else self.location(year)
            for year in versions
        }
        self._change(kind, [(year, place, replaced[year]) for year, place in versions.items()])

    def undo(self, year: int) -> bool:
        """Show the rows that the year had before its last load; whether there
        was a load to undo.  Undoing twice is undoing once."""
        own = [r for r in self.changes() if r["report_year"] == year]
        loads = [r for r in own if r["kind"] != "undo"]
        if not loads or (own[-1]["kind"] == "undo" and own[-1]["finished"]):
            return False
        self._change("undo", [(year, loads[-1]["replaced"], loads[-1]["location"])])
        return True

    def restore(self) -> None:
        """Show each year's last version again, in a catalog that lost the table."""
        show_years(self.spark, self.table, {r["report_year"]: r["location"] for r in self.changes() if r["finished"]})

    def _change(self, kind: str, moves: list[tuple[int, str | None, str | None]]) -> None:
        number = max((r["change"] for r in self.changes()), default=0) + 1

        def note(finished: bool) -> None:
            self.spark.createDataFrame([(number, year, kind, place, before, finished) for year, place, before in moves],
                                       LOG_SCHEMA).coalesce(1).write.insertInto(self.log)

        note(False)
        show_years(self.spark, self.table, {year: place for year, place, _ in moves})
        note(True)


def show_years(spark: SparkSession, table: str, places: dict[int, str | None]) -> None:
    """Point the partitions of the years to other folders; without a folder, the
    year is gone from the table.  No files are changed."""
    known = {int(r[0].partition("=")[2]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    new = {year: place for year, place in places.items() if place and year not in known}
    if new:
        parts = " ".join(f"PARTITION (report_year={year}) LOCATION '{place}'" for year, place in new.items())
        spark.sql(f"ALTER TABLE {table} ADD {parts}")
    for year in places.keys() & known:
        if places[year]:
            spark.sql(f"ALTER TABLE {table} PARTITION (report_year={year}) SET LOCATION '{places[year]}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (report_year={year})")
    spark.sql(f"REFRESH TABLE {table}")


def written_years(spark: SparkSession, folder: str) -> dict[int, str]:
    """The year folders that a write partitioned by report_year has made."""
    years: Iterable[Row] = spark.read.schema("report_year int").parquet(folder).distinct().collect()
    return {r["report_year"]: f"{folder}/report_year={r['report_year']}" for r in years}
