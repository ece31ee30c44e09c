"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.session import stage_parquet


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node
    it can reach.

    Every round links each node's larger neighbours to its smallest neighbour
    and then each node's smaller neighbours to it, which keeps what is
    connected connected and ends in stars, after a number of rounds that grows
    with the logarithm of a component's width.  Links that are stars already take
    no round.  Each round is written to the
    shared folder, so a lost executor repeats one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stage_parquet(edges, "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Each half is written, as the next one reads it several times.
        large = stage_parquet(_to_smallest(both, "b > a"), "links")
        edges = stage_parquet(_to_smallest(large, "true"), "links")
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node either has links to larger nodes only, or one link, to
    a smaller node."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 0 and up + down > 1").count() == 0


def _to_smallest(pairs: DataFrame, which: str) -> DataFrame:
    """Link the neighbours ``b`` of each ``a`` (those for which ``which``
    holds), and ``a`` itself, to the smallest of ``a`` and its neighbours."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    # Both sides are dealt by node already; a broadcast would pass through the driver.
    joined = pairs.join(lowest.hint("shuffle_hash"), "a").where(which)
    moved = joined.select(F.col("b").alias("x"), F.col("m").alias("y"))
    own = lowest.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return moved.unionByName(own).where("x != y").select(
        F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
