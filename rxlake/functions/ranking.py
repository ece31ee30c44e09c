"""Exact positions within groups without sorting a whole group in one task.

``Window.partitionBy(g).orderBy(...)`` sends every row of a group to one task.
When a group is large (a whole report year of prescribers), positions are
computed the way a distributed sort does it instead:

1. range-partition on (group, order...) so each partition holds one
   contiguous slice of the global order, and sort within partitions;
2. number rows inside each partition (``monotonically_increasing_id`` keeps
   the row's offset within its partition in the low 33 bits);
3. count rows per (partition, group), a table with at most
   partitions x groups rows, and turn the counts into starting offsets;
4. join the offsets back and add them to the in-partition number.

The order must be total (end it with a unique key) so positions are exact and
repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33


def positions(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a 1-based position of each row inside its group, in ``order``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = [F.col(g) for g in group]
    sorted_df = (
        df.repartitionByRange(n, *group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS),
        )
    )
    # One row per (partition, group): how many rows and where they start.
    spans = sorted_df.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        "_pid", *group, "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # ``offsets`` has at most partitions x groups rows; adaptive execution
    # broadcasts it once its measured size is known.
    joined = sorted_df.join(offsets, on=["_pid", *group], how="inner")
    return joined.withColumn(
        name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    ).drop("_pid", "_local", "_first", "_offset")
