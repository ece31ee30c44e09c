"""Pack token sequences of documents into training sequences of a fixed length.

Only documents longer than a training sequence are cut.  The packing is worked
out on the number of pieces of each length, which is at most ``capacity``
numbers however large the corpus is:

1. from the longest length down, gaps are filled exactly: by one piece of the
   complementary length, else by two, else by three whose lengths add up to it,
   as often as pieces of these lengths are left;
2. what can't be completed exactly is packed best-fit: each piece, longest
   first, goes into the smallest gap that takes it.

Spark then numbers the pieces of each length, and each number has its place in
the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import text_blocks
from rxlake.llm.tokens import BYTE_BPE, block_token_ids, tokenizer_file
from rxlake.session import stage_parquet

CAPACITY = 2048
SEPARATOR_ID = 0
_TOKEN_BLOCK_BYTES = 1 << 23
_PIECES_PER_CELL = 1_000_000


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` pieces of each length; returns which lengths make
    a sequence, and how many such sequences there are."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def consume(lengths: tuple[int, ...]) -> None:
        values, uses = np.unique(lengths, return_counts=True)
        times = int((left[values] // uses).min())
        if times:
            left[values] -= times * uses
            plan.append((lengths, times))

    if left[capacity]:
        consume((capacity,))
    for length in range(capacity - 1, 0, -1):
        gap = capacity - length
        if left[length]:
            consume((length, gap))
        for parts in (_pair_sums, _triple_sums):
            while left[length] and (found := parts(left, length, gap)):
                consume((length, *found))
    return plan + _best_fit(left, capacity)


def _pair_sums(left: np.ndarray, length: int, gap: int) -> tuple[int, int] | None:
    """Two available lengths that add up to ``gap``, the first as long as can be."""
    first = np.arange(min(gap - 1, length), (gap - 1) // 2, -1)
    second = gap - first
    enough = (left[first] > (first == length)) & (left[second] > (second == first).astype(int) + (second == length))
    at = np.flatnonzero(enough)
    return (int(first[at[0]]), int(second[at[0]])) if len(at) else None


def _triple_sums(left: np.ndarray, length: int, gap: int) -> tuple[int, int, int] | None:
    """Three available lengths that add up to ``gap``, the first as long as can be."""
    for first in np.flatnonzero(left[: min(gap - 2, length) + 1])[::-1]:
        if 3 * first < gap:
            break
        if left[first] > (first == length):
            left[first] -= 1
            found = _pair_sums(left, length, gap - int(first))
            left[first] += 1
            if found:
                return (int(first), *found)
    return None


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing, with equal sequences handled together."""
    gaps: list[int] = []
    filled: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(gap: int, lengths: tuple[int, ...], times: int) -> None:
        if gap not in filled:
            insort(gaps, gap)
            filled[gap] = []
        filled[gap].append((lengths, times))

    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                lengths, times = filled[gap].pop()
                if not filled[gap]:
                    del filled[gap], gaps[at]
                here = min(n, times)
                if times > here:
                    put(gap, lengths, times - here)
                put(gap - length, (*lengths, length), here)
                n -= here
            else:
                each = min(n, capacity // length)
                put(capacity - each * length, (length,) * each, n // each)
                n %= each
    return [same for gap in gaps for same in filled[gap]]


def _runs(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For pieces of ``length`` from number ``first`` on: the sequence that the
    first of them goes to (the next one to the next sequence) and the offset."""
    used: dict[int, int] = {}
    sequence, rows = 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "first"])


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Each document's ids and a separator, cut into ``capacity`` ids if longer
    (the first piece takes what is over): doc_id, piece, start, length and the
    CRC-32 of the piece's ids as little-endian 32-bit numbers."""
    path = tokenizer_path or tokenizer_file(BYTE_BPE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in text_blocks(batch.column(1), _TOKEN_BLOCK_BYTES):
                ids, bounds = block_token_ids(block, path)
                lengths = np.diff(bounds) + 1
                pieces = -(-lengths // capacity)
                row = np.repeat(np.arange(block.rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                opening = (lengths - (pieces - 1) * capacity)[row]
                start = np.where(piece == 0, 0, opening + (piece - 1) * capacity)
                length = np.where(piece == 0, opening, capacity)
                last = piece == pieces[row] - 1
                raw = memoryview(ids.astype("<u4").tobytes())
                lo = 4 * (bounds[row] + start)
                hi = lo + 4 * (length - last)
                crc = [zlib.crc32(raw[a:b]) for a, b in zip(lo.tolist(), hi.tolist(), strict=True)]
                end = SEPARATOR_ID.to_bytes(4, "little")
                crc = [zlib.crc32(end, c) if z else c for c, z in zip(crc, last.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of ``docs`` (doc_id, text) goes: the columns of
    ``token_pieces``, sequence_id and offset.

    A null or empty text is its separator alone.  Rows that repeat, or have no
    doc_id, are packed like any other; other columns are ignored, and an empty
    table needs no sequence.
    """
    pieces = stage_parquet(token_pieces(docs, capacity, tokenizer_path), "token-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = _runs(pack_lengths(counts, capacity))
    key = runs["length"].to_numpy() << 44 | runs["first"].to_numpy()
    first, sequence, offset = (runs[c].to_numpy() for c in ("first", "sequence", "offset"))

    # Pieces of one length are numbered in cells, so that no length has to be
    # sorted in one task; a cell starts after the cells before it.
    cells = max(16, sum(counts.values()) // _PIECES_PER_CELL)
    in_cells = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = in_cells.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "cell").orderBy("doc_id", "piece")
    numbered = in_cells.withColumn("number", F.row_number().over(within) - 1).join(begins, ["length", "cell"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            at = np.searchsorted(key, length << 44 | number, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[at] + number - first[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.select(*pieces.columns, (F.col("number") + F.col("before")).cast("bigint")).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
               "sequence_id bigint, offset bigint")
