"""Put documents into shards by a consistent-hash ring with bounded loads.

Every shard owns several points on a ring, and a document belongs to the next
point clockwise from its own hash.  No shard takes more than its share of the
rows: what comes to a full shard goes on clockwise to the next one with room.
With the shares of all shards adding up to the number of rows, counts differ by
one at most, while most documents stay where they are when a shard is added.

The ring is divided into cells.  Spark counts the documents of each cell; the
loads are settled on these counts, which are as many for any corpus; and each
document finds its place by its rank in its cell.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_CELLS = 1 << 16
VIRTUAL_NODES = 128
PLACES_SCHEMA = "ring_cell int, shard int, from_rank bigint, rows bigint, first_slot bigint"


def _ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    def cell(shard: int, node: int) -> int:
        return int.from_bytes(sha256(f"{shard}/{node}".encode()).digest()[:8], "big") % RING_CELLS

    return sorted((cell(s, v), s) for s in range(shards) for v in range(VIRTUAL_NODES))


def bounded_loads(counts: dict[int, int], shards: int) -> pd.DataFrame:
    """Divide each cell's rows among the shards: rows from ``from_rank`` on go
    to ``shard``, where they take the slots from ``first_slot`` on."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ring = _ring(shards)
    points = [cell for cell, _ in ring]
    rows = []
    for cell in sorted(counts):
        at, rank, left = bisect_left(points, cell), 0, counts[cell]
        while left:
            shard = ring[at % len(ring)][1]
            here = min(left, room[shard] - used[shard])
            if here:
                rows.append((cell, shard, rank, here, used[shard]))
                used[shard] += here
                rank += here
                left -= here
            at += 1
    return pd.DataFrame(rows, columns=["ring_cell", "shard", "from_rank", "rows", "first_slot"])


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """``docs`` (doc_id, text) as doc_id, size (UTF-8 bytes of the text and 16
    for the record), text_crc32, shard and slot, its place in the shard.

    A null text counts as an empty one.  Rows without a doc_id share one point
    of the ring, and repeated rows another; both are spread like any other
    overflow.  Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select(
        "doc_id", (F.octet_length(raw) + 16).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(RING_CELLS)).cast("int").alias("ring_cell"))
    counts = {r["ring_cell"]: r["count"] for r in rows.groupBy("ring_cell").count().collect()}
    # At most a row for each cell and one more for each time a shard fills up.
    places = F.broadcast(spark.createDataFrame(bounded_loads(counts, shards), PLACES_SCHEMA))
    in_cell = Window.partitionBy("ring_cell").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    here = (ranked["ring_cell"] == places["ring_cell"]) & F.expr("rank >= from_rank and rank < from_rank + rows")
    return ranked.join(places, here).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))
