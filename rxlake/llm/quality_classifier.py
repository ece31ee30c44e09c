"""Score the quality of documents with a linear model that nobody labelled for.

Rules of thumb vote on every document, and a label model weighs their votes
into a probability that the document is good (see ``label_model``).  These
probabilities train a linear scorer on hashed features of the text, which then
scores all documents: unlike the rules it gives a graded score, and it also
recognises texts that resemble rejected ones without crossing a rule's limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.label_model import fit_label_model
from rxlake.llm.text_arrays import TextBlock, text_blocks
from rxlake.llm.text_profile import quality_votes, repeated_words, text_profile
from rxlake.session import stage_parquet

#: The scorer is trained on so many documents, those with the smallest hashes.
TRAINING_ROWS = 4000
FEATURES = 2048
_REPEAT_STEPS = 10
_SHAPE_LENGTH = 4
_ROUNDS = 300
_PENALTY = 1e-4


def _shapes() -> np.ndarray:
    """A class for each byte: letters by case, digits, white space and other
    characters alike; frequent punctuation marks each have their own."""
    shape = np.full(256, 15, np.uint32)
    shape[97:123], shape[65:91], shape[48:58], shape[128:] = 0, 1, 2, 3
    shape[[9, 11, 12, 13, 32]] = 4
    for i, mark in enumerate(b"\n.,!?|#$%&"):
        shape[mark] = 5 + i
    return shape


_SHAPES = _shapes()


def features(block: TextBlock) -> np.ndarray:
    """One row of unit length per text: how often each run of four byte shapes
    occurs, hashed, and how much of the text repeats itself."""
    shape = _SHAPES[block.data]
    size = max(0, len(shape) - _SHAPE_LENGTH + 1)
    runs = np.zeros(size, np.uint32)
    for i in range(_SHAPE_LENGTH):
        runs = runs * np.uint32(16) + shape[i : i + size]
    places = FEATURES - _REPEAT_STEPS - 1
    hashed = ((runs * np.uint32(2654435761)) >> np.uint32(8)) % np.uint32(places)
    out = np.zeros((block.rows, FEATURES), np.float32)
    for row, (lo, hi) in enumerate(zip(block.bounds[:-1], block.bounds[1:] - _SHAPE_LENGTH + 1, strict=True)):
        if hi > lo:
            out[row, :places] = np.sqrt(np.bincount(hashed[lo:hi], minlength=places) / (hi - lo))
    n_words = np.diff(block.first_word)
    step = (_REPEAT_STEPS * repeated_words(block) // np.maximum(n_words, 1)).clip(0, _REPEAT_STEPS - 1)
    out[np.arange(block.rows), places + step] = 1
    out[:, -1] = 1
    return out / np.sqrt(3, dtype=np.float32)


def fit_scorer(x: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities as labels, both classes weighing the
    same, by accelerated gradient descent."""
    weights = np.zeros(x.shape[1], np.float32)
    if not len(x):
        return weights
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    each = (good / share + (1 - good) / (1 - share)) / 2
    step = 4 / max(1.0, float(each.max()))
    ahead, last = weights, weights
    for i in range(_ROUNDS):
        off = each * (1 / (1 + np.exp(-(x @ ahead))) - good)
        weights = ahead - step * ((off.astype(np.float32) @ x) / len(x) + _PENALTY * ahead)
        ahead = weights + i / (i + 3) * (weights - last)
        last = weights
    return weights


def fit_quality_scorer(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """The weights of a scorer for texts like those of ``docs`` (doc_id, text).

    The rules and their accuracies cover all documents; only the scorer is
    trained on a sample, of ``training_rows`` at most.
    """
    votes = quality_votes()
    voted = stage_parquet(text_profile(docs).where("n_words > 0").select(
        "doc_id", *(vote.alias(rule) for rule, vote in votes.items())), "quality-votes")
    model = fit_label_model(voted, list(votes))
    sample = (
        voted.where("doc_id is not null").select("doc_id", model.probability().alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows).dropDuplicates(["doc_id"])
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes()
                    for _, block in text_blocks(batch.column(0)) for row in features(block)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], names=["x", "good"])

    # The sample's size is bounded, so it can go to every task and its features to one place.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    training = texts.select("text", "good").mapInArrow(described, "x binary, good double").toArrow()
    x = np.frombuffer(b"".join(training["x"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit_scorer(x, training["good"].to_numpy())


def quality(text: str, weights: np.ndarray) -> Column:
    """The quality, from 0 to 1, of the texts in the column ``text``; 0 for one
    without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [np.where(np.diff(block.first_word) > 0, 1 / (1 + np.exp(-(features(block) @ weights))), 0.0)
                 for _, block in text_blocks(texts)]
        return pa.array(np.concatenate([np.empty(0), *parts]).astype(np.float64))

    return score(text)


def score_quality(docs: DataFrame, least_quality: float = 0.5, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, quality from 0 to 1, and kept,
    whether it reaches ``least_quality``.

    A text without words has quality 0.  Rows without a doc_id are scored like
    any other; other columns are ignored, and an empty table gives an empty
    result.
    """
    weights = fit_quality_scorer(docs, training_rows)
    scored = docs.select("doc_id", quality("text", weights).alias("quality"))
    return scored.withColumn("kept", F.col("quality") >= least_quality)


def good_documents(docs: DataFrame, least_quality: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text the scorer rejects, be they with or
    without a doc_id."""
    return docs.where(quality("text", fit_quality_scorer(docs)) >= least_quality)
