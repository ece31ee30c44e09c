"""Tell the language of whole texts by string kernels.

Two texts are as similar as the sets of byte n-grams in them, of one to four
bytes together (a blended spectrum, by presence): the number they share over the
geometric mean of their sizes.  A Nystrom approximation describes a text by its
similarity to a few landmark texts, and kernel ridge regression learns one
scorer per language against the rest.

The similarity to a landmark is linear in a text's own set, so landmarks,
approximation and scorers multiply out to one matrix, and texts are scored in
batches by one matrix product each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import TextBlock, text_blocks

#: N-grams are hashed to so many places.
PLACES = 1 << 14
LONGEST = 4
LANDMARKS = 256
TRAINING_ROWS = 4000
UNKNOWN = "und"
_PENALTY = 1e-3
#: Texts described at once; each takes ``PLACES`` numbers, however short it is.
_BLOCK_ROWS = 512


def _plain_bytes() -> np.ndarray:
    """Lower case for A to Z; a space for ASCII that is no letter."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_PLAIN = _plain_bytes()


def gram_sets(block: TextBlock) -> np.ndarray:
    """One row per text: which places its n-grams take."""
    data = _PLAIN[block.data]
    # Capital accented Latin letters lie 32 below the small ones.
    capital = np.flatnonzero((block.data[:-1] == 0xC3) & (block.data[1:] >= 0x80) & (block.data[1:] <= 0x9E)) + 1
    data[capital] += 32
    out = np.zeros((block.rows, PLACES), bool)
    grams = np.zeros(len(data), np.uint32)
    for size in range(1, LONGEST + 1):
        n = len(data) - size + 1
        if n <= 0:
            break
        grams = (grams[:n] << np.uint32(8)) | data[size - 1 :]
        places = ((grams + np.uint32(size)) * np.uint32(2654435761)) >> np.uint32(18)
        for row, (lo, hi) in enumerate(zip(block.bounds[:-1], block.bounds[1:] - size + 1, strict=True)):
            out[row, places[lo:hi]] = True
    return out


def _scaled(sets: np.ndarray) -> np.ndarray:
    return sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1, dtype=np.float32))


def has_letter(block: TextBlock) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum((_PLAIN[block.data] != 32) & (block.data < 128))])[block.bounds]
    found = np.diff(letters) > 0
    for row in np.flatnonzero(~found):
        text = block.data[block.bounds[row] : block.bounds[row + 1]].tobytes().decode()
        found[row] = any(map(str.isalpha, text))
    return found


@dataclass(frozen=True)
class LanguageModel:
    """The languages, and for each of them the weight of each place and, in the
    last row, the constant."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_kernel_ridge(sets: np.ndarray, languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit on rows of ``gram_sets``; the first rows serve as landmarks."""
    names, own = np.unique(languages, return_inverse=True)
    if not len(names):
        return LanguageModel((), np.zeros((PLACES + 1, 0), np.float32))
    x = _scaled(sets)
    marks = x[:landmarks]
    similar = x @ marks.T
    values, vectors = np.linalg.eigh(similar[: len(marks)].astype(np.float64))
    some = values > 1e-6 * values[-1]
    whiten = vectors[:, some] / np.sqrt(values[some])
    z = np.column_stack([similar @ whiten, np.ones(len(x))])
    target = np.where(own[:, None] == np.arange(len(names)), 1.0, -1.0)
    each = 1 / np.bincount(own)[own]  # every language weighs the same
    fit = np.linalg.solve(z.T @ (z * each[:, None]) + _PENALTY * np.eye(z.shape[1]), z.T @ (target * each[:, None]))
    weights = marks.T @ (whiten @ fit[:-1])
    return LanguageModel(tuple(names.tolist()), np.vstack([weights, fit[-1:]]).astype(np.float32))


def fit_language_model(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from ``labelled`` (text, lang), of which ``training_rows`` rows at
    most are used: equally many of each language as far as there are, chosen by
    a hash of the text.  Rows without a text or language don't count."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(row).tobytes() for _, block in text_blocks(batch.column(0), max_rows=_BLOCK_ROWS) for row in gram_sets(block)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["grams", "lang"])

    keyed = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("hash"))
    hashes = keyed.select("lang", "hash").distinct()
    counts = hashes.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    # Hashes are spread evenly, so about twice the rows needed lie below this limit
    # and no more than these are ranked, however many texts a language has.
    below = F.lit(2.0**64) * 2 * training_rows / F.col("n") - 2.0**63
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        hashes.join(counts, "lang").where((F.col("n") <= 2 * training_rows) | (F.col("hash") < below))
        .withColumn("nth", F.row_number().over(by_hash)).where(F.col("nth") <= training_rows)
        .orderBy("nth", "hash", "lang").limit(training_rows).select("lang", "hash")
    )
    texts = keyed.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).select("text", "lang")
    rows = texts.mapInArrow(described, "grams binary, lang string").toArrow()
    sets = np.frombuffer(b"".join(rows["grams"].to_pylist()), np.uint8).reshape(-1, PLACES // 8)
    order = np.random.default_rng(0).permutation(len(sets))
    languages = rows["lang"].to_pylist()
    return fit_kernel_ridge(np.unpackbits(sets[order], axis=1).astype(bool), [languages[i] for i in order])


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred and score, the
    winning language's score brought to 0 to 1.

    ``und`` with score 0 stands for texts that are null or have no letter, and
    for all texts if the model knows no language.  Other columns are ignored; an
    empty table gives an empty result.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for _, block in text_blocks(batch.column(1), max_rows=_BLOCK_ROWS):
                found = np.full((block.rows, len(names)), -1.0, np.float32)
                found[:, :-1] = _scaled(gram_sets(block)) @ model.weights[:-1] + model.weights[-1]
                winner = found[:, :-1].argmax(axis=1) if model.languages else np.full(block.rows, 0)
                known = has_letter(block) & bool(model.languages)
                best.append(np.where(known, winner, len(names) - 1))
                scores.append(np.where(known, (found[np.arange(block.rows), winner] + 1) / 2, 0).clip(0, 1))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(names[np.concatenate(best)], pa.string()),
                     pa.array(np.concatenate(scores).astype(np.float64))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")
