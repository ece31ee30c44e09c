"""Group documents whose texts are nearly the same.

A document is the set of its distinct word shingles, lower-cased for A to Z.
Two documents are linked if their sets have a Jaccard similarity of at least
``similarity`` percent, and linked documents form a group.

Candidates come from circulant MinHash.  One permutation scatters the shingles
over a ring, a second one ranks the places on the ring, and coordinate ``k`` of
a signature is the smallest rank after turning the ring by ``k`` places, so two
permutations give every coordinate.  Signatures are cut into bands, and
documents that agree in a whole band share a bucket.

Buckets are resolved without listing all their pairs:

* documents with equal sets are one entry from the start;
* in each bucket only the smallest entry is compared with the others, on their
  full sets, and what is linked is joined into groups;
* in a bucket whose entries are not all in one group by then, each entry outside
  its largest group is compared with all others, and the links that join two
  groups are returned.

So a group of thousands of near copies gives about one row per copy, and no
link that could join two groups is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.components import connected_components
from rxlake.llm.text_arrays import TextBlock, list_column, mix64, text_blocks, window_hashes
from rxlake.session import stage_parquet

#: A pair at 0.8 agrees in at least one of 40 bands of 6 but for 5 in a million.
BANDS, BAND_ROWS = 40, 6
COORDINATES = BANDS * BAND_ROWS
_MEMBERS_PER_TASK_GROUP = 64
_BLOCK_ROWS, _BLOCK_BYTES = 1000, 4 << 20


def shingle_sets(block: TextBlock, words_each: int) -> list[np.ndarray]:
    """Per row the sorted hashes of its distinct shingles.  A text with fewer
    words than a shingle has one shingle, all its words; without words, none."""
    hashes = block.word_hashes(lower=True)
    first = block.first_word
    windows = window_hashes(hashes, words_each)
    out = []
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        if hi - lo >= words_each:
            out.append(np.unique(windows[lo : hi - words_each + 1]))
        else:
            out.append(window_hashes(hashes[lo:hi], hi - lo) if hi > lo else hashes[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The signature of each non-empty set, one row of coordinates each."""
    ring = (mix64(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((COORDINATES, len(sets)), np.uint32)
    rank, shifted = np.empty_like(ring), np.empty_like(ring)
    for turn in range(COORDINATES):
        np.add(ring, np.uint32(turn), out=rank)
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(rank, np.uint32(shift), out=shifted)
            np.bitwise_xor(rank, shifted, out=rank)
            np.multiply(rank, np.uint32(factor), out=rank)
        np.right_shift(rank, np.uint32(16), out=shifted)
        np.bitwise_xor(rank, shifted, out=rank)
        out[turn] = np.minimum.reduceat(rank, starts)
    return np.ascontiguousarray(out.T)


def _bands(signature: np.ndarray) -> np.ndarray:
    """One bucket key per band: the band's number and coordinates, hashed."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(BAND_ROWS):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, i])
    return keys


def _described(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: the size and a fingerprint of its set, and its bucket keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, keys = [], [], []
            for _, block in text_blocks(batch.column(1)):
                sets = shingle_sets(block, shingle_words)
                size = np.array([len(s) for s in sets])
                sizes.append(size)
                some = [s for s in sets if len(s)]
                print_, key = np.zeros((len(sets), 2), np.uint64), np.zeros((len(sets), BANDS), np.uint64)
                if some:
                    key[size > 0] = _bands(signatures(some))
                    print_[size > 0] = [[s.sum(), mix64(s).sum()] for s in some]
                prints.append(print_)
                keys.append(key)
            if not sizes:
                continue
            size, prints_, key = np.concatenate(sizes), np.concatenate(prints), np.concatenate(keys)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size.astype(np.int64)),
                 *(pa.array(np.ascontiguousarray(prints_[:, i]).view(np.int64)) for i in (0, 1)),
                 list_column(key.reshape(-1).view(np.int64), np.full(len(size), BANDS))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough.

    The text of ``a`` is sent once for every 64 or so of its partners, so an
    entry with very many of them is spread over many tasks, and a task holds
    one set besides the rows it is reading.
    """
    counts = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    chunked = pairs.join(counts, "a").select(
        "a", "b", F.expr(f"pmod(xxhash64(b), ceil(n / {_MEMBERS_PER_TASK_GROUP}))").cast("int").alias("chunk"))
    wanted = chunked.unionByName(chunked.select("a", F.col("a").alias("b"), "chunk").distinct())
    rows = (
        wanted.join(texts, wanted["b"] == texts["doc_id"]).select("a", "chunk", "b", "text")
        .repartition("a", "chunk").sortWithinPartitions("a", "chunk", F.col("a") != F.col("b"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            a, b = (batch.column(i).to_numpy() for i in (0, 2))
            linked = np.zeros(len(a), bool)
            for at, block in text_blocks(batch.column(3)):
                for row, other in enumerate(shingle_sets(block, shingle_words), at):
                    if a[row] == b[row]:
                        own = other
                    else:
                        both = len(np.intersect1d(own, other, assume_unique=True))
                        linked[row] = 100 * both >= similarity * (len(own) + len(other) - both)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], names=["a", "b"])

    return rows.mapInArrow(compare, "a bigint, b bigint")


def _links_between_groups(open_buckets: DataFrame, texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Links (a, b) that join different groups of the same bucket, as many as it
    takes to join them.

    Large buckets are split into blocks that meet pairwise, in separate tasks.
    """
    sized = open_buckets.join(texts.select(F.col("doc_id").alias("entry"), F.octet_length("text").alias("size")), "entry")
    blocks = sized.groupBy("key").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / _BLOCK_ROWS, F.sum("size") / _BLOCK_BYTES)).cast("int").alias("blocks"))
    blocked = (
        open_buckets.join(blocks, "key")
        .withColumn("own", F.expr("cast(pmod(xxhash64(entry), blocks) as int)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "entry", "component")
        .join(texts, F.col("entry") == F.col("doc_id"))
        .select("key", "lo", "hi", "entry", "component", "text")
    )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        entries, groups = rows["entry"].to_numpy(), pd.factorize(rows["component"])[0]
        sets = [s for _, block in text_blocks(pa.array(rows["text"], pa.string())) for s in shingle_sets(block, shingle_words)]
        sizes = np.array([len(s) for s in sets])
        starts = np.cumsum(sizes) - sizes
        shingles, names = pd.factorize(np.concatenate(sets))
        found = []
        # Nothing in the largest group is news to the rest of it.
        for i in np.flatnonzero(groups != np.bincount(groups).argmax()):
            own = np.zeros(len(names), bool)
            own[shingles[starts[i] : starts[i] + sizes[i]]] = True
            both = np.add.reduceat(own[shingles], starts, dtype=np.int64)
            linked = 100 * both >= similarity * (sizes + sizes[i] - both)
            for j in np.flatnonzero(linked & (groups != groups[i])):
                if groups[j] != groups[i]:
                    found.append((entries[i], entries[j]))
                    groups[groups == groups[j]] = groups[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return blocked.groupBy("key", "lo", "hi").applyInPandas(meet, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles (size of its
    set), component_id (smallest doc_id of its group) and kept (whether it is
    that document).

    Texts that are null, empty or without words have an empty set and stand
    alone.  Rows without a doc_id are kept, with a null component_id.  Other
    columns are ignored; an empty table gives an empty result.
    """
    described = stage_parquet(_described(docs, shingle_words), "signatures")
    # Documents with equal sets are one entry, named after the smallest.
    equal = ["set_a", "set_b", "n_shingles"]
    entries = stage_parquet(
        described.where("n_shingles > 0 and doc_id is not null").groupBy(*equal).agg(
            F.min("doc_id").alias("entry"), F.first("keys").alias("keys")),
        "entries")

    keyed = entries.select("entry", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("entry").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = stage_parquet(keyed.join(shared, "key"), "buckets")
    in_buckets = buckets.select("entry").distinct()
    texts = stage_parquet(
        docs.select("doc_id", "text").join(in_buckets, F.col("doc_id") == F.col("entry"), "left_semi")
        .dropDuplicates(["doc_id"]), "bucket-texts")

    pairs = buckets.where("entry != first").select(F.col("first").alias("a"), F.col("entry").alias("b")).distinct()
    links = stage_parquet(_confirmed(pairs, texts, shingle_words, similarity), "links")
    groups = stage_parquet(connected_components(links), "groups")
    open_buckets = stage_parquet(_open_buckets(buckets, groups), "open-buckets")
    if not open_buckets.isEmpty():
        more = stage_parquet(_links_between_groups(open_buckets, texts, shingle_words, similarity), "links")
        groups = stage_parquet(connected_components(links.unionByName(more)), "groups")

    named = entries.select(*equal, "entry").join(groups, F.col("entry") == F.col("node"), "left").select(
        *equal, F.coalesce("component", "entry").alias("component"))
    return described.select("doc_id", *equal).join(named, equal, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))


def _open_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of the buckets of three or more that still hold several groups;
    of buckets with the same entries, one."""
    grouped = buckets.where("n > 2").join(groups, F.col("entry") == F.col("node"), "left").select(
        "key", "n", "entry", F.coalesce("component", "entry").alias("component"))
    still = (
        grouped.groupBy("key", "n").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"),
            F.sum(F.xxhash64("entry").cast("decimal(38,0)")).alias("members"))
        .where("lo != hi")
        .groupBy("n", "members").agg(F.min("key").alias("key"))
    )
    return grouped.join(still.select("key"), "key").select("key", "entry", "component")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """``docs`` with one document, the smallest doc_id, of each group.

    Of rows that repeat a doc_id and its text, one is kept.  Rows without a
    doc_id are all kept.
    """
    dropped = near_duplicates(docs, shingle_words, similarity).where("not kept").select(
        F.col("doc_id").alias("_dropped_id"))
    kept = docs.join(dropped, docs["doc_id"] == F.col("_dropped_id"), "left_anti")
    repeated = stage_parquet(
        docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("_repeated_id")).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("_repeated_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    # Only rows with a repeated id are shuffled with their texts.
    again = F.col("doc_id") == F.col("_repeated_id")
    return kept.join(repeated, again, "left_anti").unionByName(
        kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
