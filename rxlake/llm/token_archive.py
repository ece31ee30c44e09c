"""Keep the token ids of a corpus in compressed files.

An archive is a folder of Parquet tables:

* ``code``: the code length of each id, from its count in the whole corpus
  (see ``huffman``);
* ``blocks``: one row per block of whole documents, in ascending ``doc_id``
  order through the files.  A block has the documents' ids and numbers of tokens,
  their coded tokens as one stream of bits, and the stream's checkpoints.  It can
  be read without any other block;
* ``files``: how many tokens lie before each file.

Rows that share a ``doc_id`` are each kept, in an order that depends on their
texts only; rows without one come first.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm.huffman import HuffmanCode, code_lengths
from rxlake.llm.text_arrays import binary_column, text_blocks
from rxlake.llm.tokens import BYTE_BPE, block_token_ids, tokenizer_file
from rxlake.session import new_run_folder

END_ID = 0
#: A block is closed once it holds so many ids.
BLOCK_IDS = 1 << 18
MAX_CODE_BITS = 20
_TEXT_BLOCK_BYTES = 1 << 23


def tokenized(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, low, high) per row of ``docs``: the lower and the upper 16 bits of
    the text's token ids and ``end_id``.  Apart from each other they take half the
    disk, as the upper ones are mostly zeros."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in text_blocks(batch["text"], _TEXT_BLOCK_BYTES):
                ids, bounds = block_token_ids(block, vocabulary)
                halves = np.insert(ids, bounds[1:], end_id).astype("<u4").view("<u2").reshape(-1, 2)
                offsets = pa.py_buffer((2 * (bounds + np.arange(len(bounds)))).astype(np.int32))
                columns = [pa.Array.from_buffers(pa.binary(), block.rows, [None, offsets, pa.py_buffer(half.copy())])
                           for half in halves.T]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, block.rows), *columns], ["doc_id", "low", "high"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, low binary, high binary")


def _joined_halves(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The ids of each row."""
    for low, high in zip(batch["low"], batch["high"]):
        ids = np.frombuffer(high.as_buffer(), "<u2").astype(np.uint32) << np.uint32(16)
        yield ids | np.frombuffer(low.as_buffer(), "<u2")


def id_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all rows of ``tokens``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in _joined_halves(batch):
                here = np.bincount(ids, minlength=len(total))
                here[: len(total)] += total
                total = here
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = tokens.select("low", "high").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r["id"] for r in rows), default=-1) + 1, np.int64)
    out[[r["id"] for r in rows]] = [r["n"] for r in rows]
    return out


def _block_rows(tokens: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Code the rows of each partition, in their order, as blocks."""
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, file = HuffmanCode(lengths), TaskContext.get().partitionId()
        start, doc_ids, pieces, size = 0, [], [], 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = code.encode(np.concatenate(pieces))
            counts = [len(p) for p in pieces]
            return pa.RecordBatch.from_pylist([{
                "file": file, "start": start, "n_ids": size, "doc_ids": doc_ids, "n_tokens": counts,
                "checkpoints": checkpoints.astype("<i8").tobytes(), "bits": bits,
            }], schema)

        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("file", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                ("doc_ids", pa.list_(batch["doc_id"].type)), ("n_tokens", pa.list_(pa.int64())),
                ("checkpoints", pa.binary()), ("bits", pa.binary())])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), _joined_halves(batch)):
                doc_ids.append(doc_id)
                pieces.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    start, doc_ids, pieces, size = start + size, [], [], 0
        if pieces:
            yield block()

    return tokens.mapInArrow(encode, f"file int, start bigint, n_ids bigint, doc_ids array<{kind}>, "
                                     "n_tokens array<bigint>, checkpoints binary, bits binary")


def write_archive(docs: DataFrame, folder: str, vocabulary: str | None = None) -> None:
    """Write the token ids of all rows of ``docs`` (doc_id, text) as a new archive."""
    spark = docs.sparkSession
    staged = new_run_folder(spark, "token-ids")
    tokenized(docs, vocabulary or tokenizer_file(BYTE_BPE)).write.option("compression", "zstd").parquet(staged)
    tokens = spark.read.parquet(staged)
    lengths = code_lengths(id_counts(tokens), MAX_CODE_BITS)
    spark.createDataFrame(
        [(i, int(n)) for i, n in enumerate(lengths) if n], "id int, code_bits int").coalesce(1).write.parquet(f"{folder}/code")

    # The digest puts rows of one doc_id in a fixed order and lets them part.
    order = ["doc_id", "digest"]
    ordered = tokens.withColumn("digest", F.xxhash64("low", "high")).repartitionByRange(*order).sortWithinPartitions(*order)
    _block_rows(ordered.drop("digest"), lengths).write.parquet(f"{folder}/blocks")

    before, files = 0, []
    totals = spark.read.parquet(f"{folder}/blocks").groupBy("file").agg(F.sum("n_ids").alias("n")).collect()
    for r in sorted(totals):
        files.append((r["file"], before))
        before += r["n"]
    spark.createDataFrame(files, "file int, tokens_before bigint").coalesce(1).write.parquet(f"{folder}/files")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document of an archive: the number of
    ids before it, its own, and these as little-endian unsigned 32-bit integers."""
    code = spark.read.parquet(f"{folder}/code").collect()
    lengths = np.zeros(max((r["id"] for r in code), default=-1) + 1, np.uint8)
    lengths[[r["id"] for r in code]] = [r["code_bits"] for r in code]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch[name][row] for name in batch.schema.names}
                counts = of["n_tokens"].values.to_numpy()
                ids = code.decode(of["bits"].as_py(), np.frombuffer(of["checkpoints"].as_buffer(), "<i8"),
                                  of["n_ids"].as_py()).astype("<u4")
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays([
                    of["doc_ids"].values, pa.array(of["first"].as_py() + ends - counts), pa.array(counts),
                    binary_column([x.tobytes() for x in np.split(ids, ends[:-1])]),
                ], ["doc_id", "start", "n_tokens", "ids"])

    # One row per file, so its size is that of a listing of the folder.
    files = F.broadcast(spark.read.parquet(f"{folder}/files"))
    blocks = spark.read.parquet(f"{folder}/blocks").join(files, "file").select(
        (F.col("tokens_before") + F.col("start")).alias("first"), "n_ids", "doc_ids", "n_tokens", "checkpoints", "bits")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(decode, f"doc_id {kind}, start bigint, n_tokens bigint, ids binary")
