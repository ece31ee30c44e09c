"""Remove passages that repeat word for word across or within documents.

A window is ``window`` consecutive words of one document.  Every word covered
by a window that also starts earlier (in a document with a smaller id, or
earlier in the same document) is removed, so one copy of each passage stays.

Grouping every window of a corpus would shuffle about one row per word.  Two
passes over the texts avoid that:

1. Each task counts its windows in a count-min sketch, and the sketches are
   merged by adding their cells.  A window is counted under its anchor, the
   smallest hashed word run inside it: equal windows have equal anchors at
   different places, and neighbouring windows mostly share one, so a sketch
   takes about one entry per seven words.  Collisions only ever raise a count.
2. Windows whose estimate is two or more are grouped exactly, by a 128-bit
   fingerprint, for the smallest document id that holds them.  Windows that
   were estimated too high turn out to be the first of their kind and stay.

No repeated window is lost, whatever the size of the sketch.  The sketch is
bounded (``SKETCH_CELLS``), because every task reads it; on a corpus so large
that it fills up, hash slices of the windows are sketched one after the other
(at most ``MAX_SLICES``), and beyond that more windows reach the exact pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import WINDOW_BASES, TextBlock, mix64, text_blocks, window_hashes
from rxlake.session import stage_parquet

WINDOW_WORDS = 20
#: Cells in each of the sketch's two rows, at most: 2 x 16 MB once merged.
SKETCH_CELLS = 1 << 27
MAX_SLICES = 16
_ROWS = 2
_BLOCK_BITS = 20
_BYTES_PER_ANCHOR = 40


def _smallest_run(values: np.ndarray, span: int) -> np.ndarray:
    """For every start, the index of the smallest of the next ``span`` values,
    the leftmost among equals."""
    best, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[left] <= values[right], left, right)
        size += step
    return best


class _Windows:
    """The windows of a block of texts: where they start, and their anchors."""

    def __init__(self, block: TextBlock, window: int):
        self.words = block.word_hashes()
        self.rows = block.word_rows()
        run = max(1, window * 2 // 5)
        if len(self.words) < window:
            self.starts = np.empty(0, np.int64)
            self.anchor_at = self.starts
            self.anchors = np.empty(0, np.uint64)
            return
        self.starts = np.flatnonzero(self.rows[: len(self.rows) - window + 1] == self.rows[window - 1 :])
        runs = window_hashes(self.words, run)
        self.anchor_at = _smallest_run(runs, window - run + 1)[self.starts]
        self.anchors = runs[self.anchor_at]


def _cells(anchors: np.ndarray, bits: int, row: int) -> np.ndarray:
    return (anchors >> np.uint64(64 - bits if row == 0 else 8)) & np.uint64((1 << bits) - 1)


def _in_slice(anchors: np.ndarray, part: int, parts: int) -> np.ndarray:
    return (mix64(anchors) % np.uint64(parts)) == part


def _sketch(docs: DataFrame, window: int, bits: int, part: int, parts: int) -> np.ndarray:
    """Which cells of the merged sketch count two or more: one bit per cell."""
    block_bits = min(bits, _BLOCK_BITS)

    def packed(gathered):
        anchors, counts = np.unique(np.concatenate(gathered), return_counts=True)
        rows, blocks, cells = [], [], []
        for row in range(_ROWS):
            own, at = np.unique(_cells(anchors, bits, row), return_inverse=True)
            often = np.bincount(at, counts) >= 2
            block = own >> np.uint64(block_bits)
            local = (own & np.uint64((1 << block_bits) - 1)) * np.uint64(2) + often
            for cut in np.split(np.arange(len(own)), np.flatnonzero(np.diff(block)) + 1):
                if len(cut):
                    rows.append(row)
                    blocks.append(int(block[cut[0]]))
                    cells.append(local[cut].astype(np.uint32).tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(blocks, pa.int32()), pa.array(cells, pa.binary())],
            names=["row", "block", "cells"])

    def count(batches):
        gathered, held = [], 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                w = _Windows(block, window)
                own = w.anchors[np.unique(w.anchor_at, return_index=True)[1]]
                gathered.append(own if parts == 1 else own[_in_slice(own, part, parts)])
                held += len(gathered[-1])
                if held > 2_000_000:
                    yield packed(gathered)
                    gathered, held = [], 0
        if held:
            yield packed(gathered)

    def merge(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, block, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = sums.setdefault((row, block), np.zeros(1 << block_bits, np.uint8))
                cell = np.frombuffer(cells, np.uint32)
                at = cell >> 1
                own[at] = np.minimum(own[at] + 1 + (cell & 1).astype(np.uint8), 2)
        for (row, block), own in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int32()), pa.array([block], pa.int32()),
                 pa.array([np.packbits(own >= 2).tobytes()], pa.binary())],
                names=["row", "block", "cells"])

    schema = "row int, block int, cells binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("row", "block").mapInArrow(merge, schema)
    often = np.zeros((_ROWS, max(1, (1 << bits) // 8)), np.uint8)
    size = (1 << block_bits) // 8
    for r in merged.collect():
        often[r["row"], r["block"] * size : (r["block"] + 1) * size] = np.frombuffer(r["cells"], np.uint8)
    return often


def _maybe_repeated(w: _Windows, sketches: list[np.ndarray], bits: int) -> np.ndarray:
    """Whether the sketch puts each window at two or more."""
    out = np.zeros(len(w.starts), bool)
    for part, often in enumerate(sketches):
        hit = np.ones(len(w.starts), bool) if len(sketches) == 1 else _in_slice(w.anchors, part, len(sketches))
        for row in range(_ROWS):
            cell = _cells(w.anchors, bits, row).astype(np.int64)
            hit &= (often[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
        out |= hit
    return out


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS,
                             sketch_cells: int = SKETCH_CELLS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and
    ``kept_text``, the text without its removed words and the white space that
    followed them.

    Null and empty texts have no words and stay as they are.  Texts shorter
    than a window lose nothing.  Rows that share a doc_id count as one
    document; rows without a doc_id are left alone and not compared.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null and text is not null")
    n_bytes = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    anchors = max(1, n_bytes // _BYTES_PER_ANCHOR)
    bits = min(int(4 * anchors).bit_length(), sketch_cells.bit_length() - 1)
    bits = max(bits, 10)
    parts = min(MAX_SLICES, -(-anchors // (1 << (bits - 1))))
    shared = spark.sparkContext.broadcast([_sketch(known, window, bits, p, parts) for p in range(parts)])

    def repeated(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for at, block in text_blocks(batch.column(1)):
                w = _Windows(block, window)
                hit = _maybe_repeated(w, shared.value, bits)
                if hit.any():
                    starts = w.starts[hit]
                    found.append(np.stack([
                        window_hashes(w.words, window, WINDOW_BASES[0])[starts],
                        window_hashes(w.words, window, WINDOW_BASES[1])[starts],
                        ids[at + w.rows[starts]].astype(np.int64).view(np.uint64)]))
            if found:
                a, b, doc = np.concatenate(found, axis=1)
                # Only the smallest id of each window matters, so that a very
                # common passage leaves each batch as one row.
                order = np.lexsort((doc.view(np.int64), b, a))
                a, b, doc = a[order], b[order], doc[order]
                new = np.ones(len(a), bool)
                new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[new].view(np.int64)) for x in (a, b, doc)], names=["a", "b", "doc_id"])

    firsts = (
        known.select("doc_id", "text").mapInArrow(repeated, "a bigint, b bigint, doc_id bigint")
        .groupBy("a", "b").agg(F.min("doc_id").alias("first_id"))
        .groupBy("first_id").agg(F.collect_list("a").alias("first_of"))
    )

    def cut(batches):
        for batch in batches:
            ids, texts, firsts_of = batch.columns
            n_words, n_removed, kept = [], [], []
            for at, block in text_blocks(texts):
                removed = _removed_words(_Windows(block, window), ids, firsts_of, at, window, shared.value, bits)
                bounds = block.first_word
                gone = np.concatenate([[0], np.cumsum(removed)])
                n_words.append(np.diff(bounds))
                n_removed.append(gone[bounds[1:]] - gone[bounds[:-1]])
                kept += _without(block, removed, n_removed[-1])
            arrays = [np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64) for x in (n_words, n_removed)]
            missing = texts.is_null().to_pylist()
            yield pa.RecordBatch.from_arrays(
                [ids, *map(pa.array, arrays),
                 pa.array([None if gone else k for k, gone in zip(kept, missing, strict=True)], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return (
        docs.join(firsts, docs["doc_id"] == firsts["first_id"], "left").select(docs["doc_id"], "text", "first_of")
        .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )


def _removed_words(w: _Windows, ids, firsts_of, at: int, window: int, sketches, bits: int) -> np.ndarray:
    """Which words of the block are covered by a window that starts earlier."""
    edges = np.zeros(len(w.words) + 1, np.int64)
    hit = _maybe_repeated(w, sketches, bits)
    starts = w.starts[hit]
    if len(starts):
        prints = window_hashes(w.words, window)[starts].view(np.int64)
        rows = w.rows[starts]
        for own in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(rows)) + 1):
            row = at + int(rows[own[0]])
            if not ids[row].is_valid:
                continue
            later = np.ones(len(own), bool)
            if firsts_of[row].is_valid:
                values, first = np.unique(prints[own], return_index=True)
                later[first[np.isin(values, firsts_of[row].values.to_numpy())]] = False
            np.add.at(edges, starts[own[later]], 1)
            np.add.at(edges, starts[own[later]] + window, -1)
    return np.cumsum(edges[:-1]) > 0


def _without(block: TextBlock, removed: np.ndarray, n_removed: np.ndarray) -> list[bytes]:
    """Each row's text without its removed words."""
    starts, first = block.spans[0], block.first_word
    out = []
    for row in range(block.rows):
        lo, hi = block.bounds[row], block.bounds[row + 1]
        if not n_removed[row]:
            out.append(block.data[lo:hi].tobytes())
            continue
        own = slice(first[row], first[row + 1])
        lengths = np.diff(np.append(starts[own], hi))
        keep = np.repeat(~removed[own], lengths)
        out.append(block.data[starts[own][0] : hi][keep].tobytes())
    return out


def without_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``
    brought up to date.  Documents of which nothing is left are dropped."""
    cut = remove_repeated_passages(docs, window).where("n_removed > 0").select(
        F.col("doc_id").alias("_cut_id"), F.trim("kept_text").alias("_cut_text"))
    cut = stage_parquet(cut, "cut-texts")
    joined = docs.join(cut.dropDuplicates(["_cut_id"]), docs["doc_id"] == F.col("_cut_id"), "left")
    text = F.when(F.col("_cut_id").isNull(), docs["text"]).otherwise(F.col("_cut_text"))
    new = {"text": text, "n_chars": F.when(F.col("_cut_id").isNull(), docs["n_chars"]).otherwise(F.length("_cut_text"))}
    return joined.where("_cut_id is null or _cut_text != ''").select(
        *[new[c].alias(c) if c in new else docs[c] for c in docs.columns])
