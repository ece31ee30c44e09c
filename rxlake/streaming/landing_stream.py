"""Continuous loading of landing files, and running totals over what loads.

Landing lines arrive as Parquet files in a drop folder.  ``start_landing_load``
runs a Structured Streaming query over that folder; each micro-batch is parsed,
typed and written by the same batch code as a yearly load (``foreachBatch``).
One source file may be spread over several micro-batches: its lines wait in
``<out>/waiting`` until they add up to the size that the landing listing gives
for the file.  Only whole files are parsed:

* accepted records go to ``<out>/table``, partitioned by report_year and by
  the micro-batch that loaded them;
* rejected records go to ``<out>/quarantine`` with their failing columns;
* the batch's running-state increment goes to ``<out>/state``: rows, claims
  and exact spend per (report_year, state, NPI), partitioned by micro-batch;
* every loaded file is logged in ``<out>/files``, so a file delivered again
  later is skipped;
* the batch id is recorded in ``<out>/batches`` last.

The streaming checkpoint fixes which input files belong to which batch.  A
batch is known by its stream and its number, so that a stream with a new
checkpoint, which counts from 0 again, is not taken for the earlier one; what
the earlier one loaded is skipped by the log of files.  A batch that was
already recorded is skipped when Spark replays it after a restart; one that was
not is redone, and since each of its writes replaces exactly that batch's
partitions, a redo leaves no partial or doubled rows, in the table or in the
running state.

``state_totals`` folds the running state into totals per state and year:
accepted rows, claims, exact spend and distinct prescribers (an NPI seen in
several batches counts once).  It can be read after any batch; the state
holds one row per (year, state, NPI) and batch, far fewer than the records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxlake.functions.measures import from_minor_units, to_minor_units
from rxlake.operators import typed
from rxlake.schemas import RAW_COLUMNS, RAW_NAMES
from rxlake.sources import landing

LINES_SCHEMA = "file_path string, line_number bigint, line string, received_at timestamp"
STATE_KEYS = ["report_year", "prscrbr_state_abrvtn", "prscrbr_npi"]
STATE_SCHEMA = (
    "report_year int, prscrbr_state_abrvtn string, prscrbr_npi string, rows bigint, "
    "claims bigint, cents bigint, load_batch string"
)
QUARANTINE_SCHEMA = (
    "file_path string, record_number bigint, report_year int, failing_columns array<string>, "
    "raw_tot_clms string, raw_tot_drug_cst string, load_batch string"
)
LOADED_COLUMNS = ["file_path", "record_number", *RAW_NAMES]
WAITING_SCHEMA = "file_path string, line_number bigint, line string, load_batch string"
TABLE_SCHEMA = (
    "file_path string, record_number bigint, "
    + ", ".join(f"{n} {t}" for n, t in RAW_COLUMNS[1:])
    + ", report_year int, load_batch string"
)


def read_landing_stream(spark: SparkSession, drop_folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing lines arriving in ``drop_folder`` as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(drop_folder)


class LandingLoader:
    """The per-micro-batch work of the continuous landing load."""

    def __init__(self, out_root: str, listing: Callable[[], DataFrame], root: str = landing.LANDING_ROOT,
                 block_lines: int = landing.DEFAULT_BLOCK_LINES):
        self.out = out_root.rstrip("/")
        self.listing = listing
        self.root = root
        self.block_lines = block_lines

    def prepare(self, spark: SparkSession) -> None:
        """Create the logs, the state and the quarantine so that they can be
        read before the first batch."""
        for path, schema in ((f"{self.out}/batches", "load_batch string"),
                             (f"{self.out}/files", "file_path string, load_batch string"),
                             (f"{self.out}/state", STATE_SCHEMA),
                             (f"{self.out}/waiting", WAITING_SCHEMA),
                             (f"{self.out}/quarantine", QUARANTINE_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)

    def _done(self, spark: SparkSession, load: str) -> bool:
        log = spark.read.schema("load_batch string").parquet(f"{self.out}/batches")
        return not log.where(F.col("load_batch") == load).isEmpty()

    def _whole_files(self, lines: DataFrame) -> DataFrame:
        """The path of each file in ``lines`` and whether it is ``whole``: listed, and
        with all its lines there.  Every line counts one byte for its line break, which
        the last line may lack."""
        sizes = landing.csv_files(self.listing(), self.root).groupBy("file_path").agg(
            F.max("size_bytes").alias("size_bytes"))
        held = lines.groupBy("file_path").agg(F.sum(F.octet_length("line") + 1).alias("held_bytes"))
        return held.join(sizes, "file_path", "left").select(
            "file_path", F.coalesce(F.col("held_bytes") >= F.col("size_bytes"), F.lit(False)).alias("whole"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The stream's id is kept in its checkpoint and outlives restarts.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        load, previous = f"{stream}-{batch_id}", f"{stream}-{batch_id - 1}"
        if self._done(spark, load):
            return
        load_batch = F.lit(load).alias("load_batch")
        loaded = spark.read.schema("file_path string, load_batch string").parquet(f"{self.out}/files").where(
            F.col("load_batch") != load)
        waiting = spark.read.schema(WAITING_SCHEMA).parquet(f"{self.out}/waiting").where(
            F.col("load_batch") == previous).drop("load_batch")
        arrived_path = f"{self.out}/staging/arrived/{load}"
        (
            batch.where(landing.is_csv_name(F.col("file_path"))).select("file_path", "line_number", "line")
            .unionByName(waiting).dropDuplicates(["file_path", "line_number"])
            .join(loaded.select("file_path"), "file_path", "left_anti")
            .write.mode("overwrite").parquet(arrived_path)
        )
        arrived = spark.read.parquet(arrived_path)
        # Written once: one small row per file, so that the joins below need not count
        # the lines again, nor move them.
        files_path = f"{self.out}/staging/whole/{load}"
        self._whole_files(arrived).write.mode("overwrite").parquet(files_path)
        files = spark.read.parquet(files_path)
        whole = files.where("whole").select("file_path")
        (
            arrived.join(files.where("NOT whole"), "file_path", "left_semi").select("*", load_batch)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch").parquet(f"{self.out}/waiting")
        )
        fresh = arrived.join(whole, "file_path", "left_semi")
        records = typed.with_verdict(landing.records_from_lines(fresh, self.root, self.block_lines))
        # Stage the parsed batch once, with whether each record is rejected; the writes
        # below read it back and convert only the values that they store.
        staged_path = f"{self.out}/staging/records/{load}"
        records.write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        (
            typed.typed_load(staged, keep=("file_path", "record_number"))
            .select("file_path", "record_number", *RAW_NAMES[1:], "report_year", load_batch)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("report_year", "load_batch").parquet(f"{self.out}/table")
        )
        (
            typed.load_rejects(staged).select("*", load_batch)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch").parquet(f"{self.out}/quarantine")
        )
        (
            typed.typed_load(staged).groupBy(*STATE_KEYS).agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum("tot_clms").alias("claims"),
                F.sum(to_minor_units("tot_drug_cst")).alias("cents"),
            ).select("*", load_batch)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch").parquet(f"{self.out}/state")
        )
        (
            whole.select("*", load_batch)
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch").parquet(f"{self.out}/files")
        )
        self.commit(spark, load)

    def commit(self, spark: SparkSession, load: str) -> None:
        """Record the batch as done; only now would a replay skip it."""
        spark.createDataFrame([(load,)], "load_batch string").write.mode("append").parquet(
            f"{self.out}/batches")


def start_landing_load(lines_stream: DataFrame, listing: Callable[[], DataFrame], out_root: str, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None,
                       block_lines: int = landing.DEFAULT_BLOCK_LINES) -> StreamingQuery:
    """Start the continuous landing load of ``lines_stream`` into ``out_root``.

    ``listing`` returns the landing listing as it is now (path, size_bytes)."""
    loader = LandingLoader(out_root, listing, block_lines=block_lines)
    loader.prepare(lines_stream.sparkSession)
    writer = lines_stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def loaded_records(spark: SparkSession, out_root: str) -> DataFrame:
    """The accepted records loaded so far, in the raw column order after
    file_path and record_number."""
    return spark.read.schema(TABLE_SCHEMA).parquet(f"{out_root.rstrip('/')}/table").select(*LOADED_COLUMNS)


def quarantined_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Records the load rejected, with their failing columns."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        f"{out_root.rstrip('/')}/quarantine").drop("load_batch")


def state_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """Running totals per report year and state from the load's state."""
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{out_root.rstrip('/')}/state")
    return state.groupBy("report_year", "prscrbr_state_abrvtn").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("claims").cast("bigint").alias("total_claims"),
        from_minor_units(F.sum("cents")).alias("total_drug_spend"),
        F.count_distinct("prscrbr_npi").alias("total_prescribers"),
    ).select(F.col("report_year").cast("int"), "prscrbr_state_abrvtn", "rows", "total_claims",
             "total_drug_spend", F.col("total_prescribers").cast("bigint"))
