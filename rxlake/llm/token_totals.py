"""Running totals of documents and tokens, kept up to date by changes alone.

Totals by source, language and tokenizer version are sums, so a change to the
corpus is a signed addition: an insert adds its counts, a delete takes them
back, and a revised document or count does both.  Each batch of changes is
summed by group before it is stored, so reading the totals never touches a
document again.

A batch is committed once.  Its sums are written to a folder of their own, and
only then is the folder entered in the log of commits; a run that dies before
leaves nothing that readers see, and a batch that is delivered again is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import text_blocks
from rxlake.llm.tokens import block_token_ids

GROUP = ["source", "lang", "tokenizer"]
_SUMS_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, attempt string"
_LOG_SCHEMA = "batch string, attempt string"
_TOKEN_BLOCK_BYTES = 1 << 23


def token_counts(docs: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """One row per document of ``docs`` (text, source, lang) and tokenizer
    (version name to vocabulary file): source, lang, tokenizer, tokens.  A null
    or empty text has no tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, path in tokenizers.items():
                counts = [np.diff(block_token_ids(block, path)[1])
                          for _, block in text_blocks(batch.column(0), _TOKEN_BLOCK_BYTES)]
                if counts:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(1), batch.column(2), pa.array([name] * len(batch.column(0))),
                         pa.array(np.concatenate(counts))], names=[*GROUP, "tokens"])

    return docs.select("text", "source", "lang").mapInArrow(
        count, "source string, lang string, tokenizer string, tokens bigint")


class TokenTotals:
    """The totals stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        for name, schema in (("sums", _SUMS_SCHEMA), ("commits", _LOG_SCHEMA)):
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{self.folder}/{name}")

    def _commits(self) -> DataFrame:
        """One attempt per batch, should two runs have committed the same one."""
        log = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.folder}/commits")
        return log.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, added: DataFrame | None = None, removed: DataFrame | None = None) -> bool:
        """Apply a batch of changes, given as rows of ``token_counts``: those
        that now hold and those that no longer do.  Returns whether the batch is
        new; one that was committed before changes nothing."""
        if not self._commits().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        signed = [rows.select(*GROUP, "tokens", F.lit(sign).alias("sign"))
                  for rows, sign in ((added, 1), (removed, -1)) if rows is not None]
        for rows in signed:
            rows.groupBy(*GROUP).agg(
                F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("tokens") * F.col("sign")).alias("tokens"),
                F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{self.folder}/sums")
        self.spark.createDataFrame([(batch, attempt)], _LOG_SCHEMA).write.mode("append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens of each group that has
        documents.  A null source or language is a group like any other."""
        sums = self.spark.read.schema(_SUMS_SCHEMA).parquet(f"{self.folder}/sums")
        return sums.join(self._commits(), "attempt", "left_semi").groupBy(*GROUP).agg(
            F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0")
