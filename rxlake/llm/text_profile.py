"""Counts that describe the form of whole texts, and votes on quality by them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.label_model import ABSTAIN, BAD, GOOD
from rxlake.llm.text_arrays import TextBlock, mix64, text_blocks, window_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_letters", "n_exclaims", "n_different_words"]
_SYMBOLS = b"#*$%&|<>"




def _byte_table(test: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    return test(np.arange(256))


_IS_SYMBOL = _byte_table(lambda b: np.isin(b, np.frombuffer(_SYMBOLS, np.uint8)))
_IS_UPPER = _byte_table(lambda b: (b >= 65) & (b <= 90))
_IS_LETTER = _byte_table(lambda b: (b >= 65) & (b <= 90) | (b >= 97) & (b <= 122))
#: The first or only byte of a character that is part of a word.
_IS_WORD_CHAR = _byte_table(lambda b: (b & 0xC0 != 0x80) & (b != 32) & ((b < 9) | (b > 13)))
_IS_EXCLAIM = _byte_table(lambda b: b == 33)


def _row_salt(block: TextBlock) -> np.ndarray:
    """A number per row that is mixed into its hashes, so that the rows of a
    block can be counted together."""
    return mix64(np.arange(block.rows, dtype=np.uint64) + np.uint64(77))


def repeated_words(block: TextBlock) -> np.ndarray:
    """Per row, the words in three-word runs that occur more than once in it."""
    rows, words = block.word_rows(), block.word_hashes()
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= 3:
        starts = np.flatnonzero(rows[:-2] == rows[2:])
        runs = window_hashes(words, 3)[starts] ^ _row_salt(block)[rows[starts]]
        again = starts[pd.Series(runs).duplicated(keep=False)]
        covered[again] += 1
        np.add.at(covered, again + 3, -1)
    return np.diff(np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])[block.first_word])


def block_profile(block: TextBlock) -> np.ndarray:
    """The ``COUNTS`` of each row of the block."""
    data, bounds, first = block.data, block.bounds, block.first_word

    def bytes_where(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[bounds])

    rows = block.word_rows()
    salt = _row_salt(block)
    words = block.word_hashes()
    different = np.bincount(rows[np.flatnonzero(~pd.Series(words ^ salt[rows]).duplicated())], minlength=block.rows)

    # Lines end at a line feed or with their row; those without a word don't count.
    breaks = np.append(np.flatnonzero(data == 10), len(data))
    begin = np.union1d(breaks[:-1] + 1, bounds[:-1])
    begin = begin[begin < len(data)]
    line_rows = np.searchsorted(bounds, begin, "right") - 1
    end = np.minimum(breaks[np.searchsorted(breaks, begin)], bounds[line_rows + 1])
    some = np.searchsorted(block.spans[0], begin) < np.searchsorted(block.spans[0], end)
    begin, end, line_rows = begin[some], end[some], line_rows[some]
    lines = np.bincount(line_rows, minlength=block.rows)
    copies = pd.Series(block.span_hashes(begin, end) ^ salt[line_rows]).duplicated().to_numpy()

    return np.stack([
        np.diff(first), bytes_where(_IS_WORD_CHAR), bytes_where(_IS_SYMBOL), lines,
        np.bincount(line_rows[copies], minlength=block.rows), repeated_words(block),
        bytes_where(_IS_UPPER), bytes_where(_IS_LETTER), bytes_where(_IS_EXCLAIM), different,
    ]).astype(np.int64)


def text_profile(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text) its doc_id and the ``COUNTS``:

    * n_words, word_chars: words and the characters in them
    * n_symbols: characters that mark up or separate rather than say something
    * n_lines, n_dup_lines: lines with a word, and those equal to an earlier one
    * n_repeat_words: words in three-word runs that occur more than once
    * n_upper, n_letters, n_exclaims: A to Z, A to Z of either case, ``!``
    * n_different_words

    All are 0 for a null or empty text.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [block_profile(block) for _, block in text_blocks(batch.column(1))]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *map(pa.array, np.concatenate(parts, axis=1))], names=["doc_id", *COUNTS])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def _by_share(part: str, whole: str, bad_from: float, good_to: float) -> Column:
    """Vote on ``part`` as a share of ``whole``; abstain between the limits, or
    where there is nothing to take a share of."""
    share = F.col(part) / F.nullif(F.col(whole), F.lit(0))
    return F.when(share >= bad_from, BAD).when(share <= good_to, GOOD).otherwise(ABSTAIN)


def quality_votes() -> dict[str, Column]:
    """Rules over the columns of ``text_profile``.  Each votes ``GOOD`` or
    ``BAD`` where its evidence is clear, else ``ABSTAIN``."""
    letters_each = F.col("word_chars") / F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbols": _by_share("n_symbols", "n_words", 0.2, 0.02),
        "repeated_runs": _by_share("n_repeat_words", "n_words", 0.4, 0.15),
        "repeated_lines": F.when(F.col("n_lines") >= 3, _by_share("n_dup_lines", "n_lines", 0.4, 0.1)).otherwise(ABSTAIN),
        "capitals": _by_share("n_upper", "n_letters", 0.4, 0.1),
        "exclamation": _by_share("n_exclaims", "n_words", 0.3, 0.05),
        "vocabulary": F.when(~F.col("n_words").between(20, 2000), ABSTAIN)
        .when(F.col("n_different_words") < 0.2 * F.col("n_words"), BAD)
        .when(F.col("n_different_words") > 0.35 * F.col("n_words"), GOOD).otherwise(ABSTAIN),
        "word_length": F.when((letters_each < 2.5) | (letters_each > 14), BAD)
        .when(letters_each.between(3.5, 10), GOOD).otherwise(ABSTAIN),
    }
