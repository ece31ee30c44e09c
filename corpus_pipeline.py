"""Turn raw documents into packed training sequences.

``STAGES`` are applied one after the other.  Each takes the documents that the
stage before kept and returns what it keeps of them, with the same columns; the
last returns where each document's tokens go in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxlake.llm import decontamination, insults, near_duplicates, packing, quality_classifier, repeated_passages
from rxlake.session import read_table, stage_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects, and those that insult people."""
    return insults.without_insulting_documents(quality_classifier.good_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each passage of 20 words or more."""
    return repeated_passages.without_repeated_passages(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that give away an item of the benchmark."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences of 2,048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read
    back, so a lost executor repeats part of one stage at most."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_parquet(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
