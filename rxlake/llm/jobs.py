"""Training-data jobs over a folder of tables.

Each job reads ``<data_dir>/documents.parquet`` (or ``pages``, ``benchmark``)
whole, applies one operator of this package with its production parameters and
returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm import (decontamination, fill_in_middle, filter_audit, language_id, near_duplicates, packing,
                        quality_classifier, quality_rules, repeated_passages, sharding, token_archive)
from rxlake.session import new_run_folder, read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word passages that already occur earlier in the corpus; per
    document the words seen, the words removed and a digest of what is kept."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), WHITE_SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 percent of their four-word
    shingles, and mark the one to keep of each group."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, similarity=80)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards whose row counts differ by one at most."""
    placed = sharding.shard_documents(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, and whether each is worth keeping."""
    return quality_classifier.score_quality(read_table(spark, data_dir, "documents"))


def rule_filtered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh the votes of quality rules on all documents; the counts behind the
    votes, the probability that a document is good, and whether it is kept."""
    return quality_rules.filter_by_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents.  A quarter of them, chosen by their
    doc_id, is held out from learning, to measure the model on."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for the passages of the benchmark in all documents: the pairs found,
    with the share of the item's words that the document has in order."""
    return decontamination.find_benchmark_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a compressed archive and read it
    back; per document where its ids lie, and their checksum."""
    folder = new_run_folder(spark, "token-archive")
    token_archive.write_archive(read_table(spark, data_dir, "documents"), folder)
    return token_archive.read_archive(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fill_in_middle_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for learning to fill in the middle; digests of the
    results and of the texts restored from them."""
    arranged = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return arranged.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(fill_in_middle.original_text("output", "form"), 256).alias("restored_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply five filters to all documents in every order, and count what each
    step removes."""
    return filter_audit.filter_interactions(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
