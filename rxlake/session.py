"""Session helpers: where jobs may write, and how inputs are located.

Jobs that store tables or cut lineage write under the shared folder the
cluster names in ``spark.checkpoint.dir``.  A folder is only invented when the
setting is absent and Spark runs in local mode (tests and laptops); on a
cluster a missing setting is an error, because a machine-local folder is not
visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``name.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared root and read
    it back.  Cuts the lineage before work that reads the rows many times;
    unlike a cache, the written copy survives the loss of executors."""
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
