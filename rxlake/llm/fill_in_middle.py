"""Rearrange documents so that a model learns to fill in their middle.

A text is cut in two places into prefix, middle and suffix.  Most texts are then
written in one of two forms, with a marker before each part, and the others stay
as they are:

* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle.

A cut lies between two units: characters, words or lines.  To find it, the texts'
bytes are divided into blocks of a fixed size, and a Fenwick tree holds the
numbers of units and of code points in them.  A descent through the tree, halving
its stride at each step, ends at the block in which the unit begins and adds up
the code points before that block; only this block is then searched.

The cuts and the form depend on the document's id and ``seed`` alone, so a lost
task gives the same result again.  A null text counts as empty, and a null id as
an empty one.  An empty text, or one that contains a marker, is left as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import TextBlock, text_blocks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("character", "word", "line")
_BLOCK_BYTES = 64


def unit_starts(block: TextBlock, unit: str) -> np.ndarray:
    """Whether a unit begins at each byte of the block.  White space belongs to
    the word before it, or to the first word at the start of a text, and a line
    break to its line; so the units of a text make up the whole text."""
    data, bounds = block.data, block.bounds
    if unit == "character":
        return data & 0xC0 != 0x80
    starts = np.zeros(len(data) + 1, bool)
    if unit == "word":
        starts[block.spans[0]] = True
        first = block.first_word
        starts[block.spans[0][first[:-1][np.diff(first) > 0]]] = False
    elif unit == "line":
        starts[1:] = data == ord("\n")
    else:
        raise ValueError(f"unit is one of {', '.join(UNITS)}, not {unit}")
    starts[bounds[:-1]] = True
    return starts[:-1]


class CutFinder:
    """Finds where units begin in a run of bytes."""

    def __init__(self, units: np.ndarray, code_points: np.ndarray):
        edges = np.arange(0, len(units), _BLOCK_BYTES)
        # A whole block of nothing at the end, for cuts behind the last unit.
        self._flags = np.zeros((2, (len(edges) + 1) * _BLOCK_BYTES), bool)
        self._flags[:, : len(units)] = units, code_points
        sums = np.zeros((2, len(edges) + 1), np.int64)
        if len(edges):
            sums[:, 1:] = np.cumsum(np.add.reduceat(self._flags[:, : len(units)].astype(np.int64), edges, axis=1), axis=1)
        # Node i holds the blocks from i without its lowest bit up to i.
        nodes = np.arange(len(edges) + 1)
        self._tree = sums - sums[:, nodes & (nodes - 1)]

    def code_points_before(self, unit: np.ndarray) -> np.ndarray:
        """The code points before each of the units, counted from 0."""
        last = self._tree.shape[1] - 1
        block, left, passed = np.zeros_like(unit), unit.copy(), np.zeros_like(unit)
        stride = 1 << last.bit_length() >> 1
        while stride:
            node = np.minimum(block + stride, last)
            go = (block + stride <= last) & (self._tree[0, node] <= left)
            block += go * stride
            left -= go * self._tree[0, node]
            passed += go * self._tree[1, node]
            stride >>= 1
        inside = block[:, None] * _BLOCK_BYTES + np.arange(_BLOCK_BYTES)
        before = np.cumsum(self._flags[0][inside], axis=1, dtype=np.int16) <= left[:, None]
        return passed + (before & self._flags[1][inside]).sum(axis=1)


def cut_block(block: TextBlock, draws: np.ndarray, unit: str) -> np.ndarray:
    """Per row the number of units, and the code points in prefix and middle.
    ``draws`` has two whole numbers per row; modulo the number of places to cut,
    they are the places."""
    starts = unit_starts(block, unit)
    total = np.concatenate([[0], np.cumsum(starts)])[block.bounds]
    n = np.diff(total)
    cuts = np.sort(draws % (n + 1), axis=0)
    finder = CutFinder(starts, block.data & 0xC0 != 0x80)
    # The rows' units are numbered through, and so are their code points.
    at = finder.code_points_before(np.concatenate([total[:-1], total[:-1] + cuts[0], total[:-1] + cuts[1]]))
    begin, first, second = at.reshape(3, -1)
    return np.stack([n, first - begin, second - first])


def _cuts(text: Column, first: Column, second: Column, unit: str) -> Column:
    """(n, prefix_chars, middle_chars) of each text."""

    @F.arrow_udf("n bigint, prefix_chars bigint, middle_chars bigint")
    def cut(text: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        draws = np.stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
        found = [cut_block(block, draws[:, at : at + block.rows], unit) for at, block in text_blocks(text)]
        columns = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "prefix_chars", "middle_chars"])

    return cut(text, first, second)


def fill_in_middle(docs: DataFrame, unit: str = "character", share: int = 90, suffix_first: int = 20,
                   seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per row of ``docs``.

    ``n`` is the number of units.  ``share`` percent of the texts are rearranged,
    ``suffix_first`` percent of these with the suffix first.  The counts of
    characters are null for texts left as they are (form ``plain``)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (draw[2] % 100 >= share), "plain")
            .when(draw[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"), _cuts(text, draw[0], draw[1], unit).alias("cut"))
    parts = cut.select("doc_id", "text", "form", "cut.*")
    prefix = F.substring("text", F.lit(1), F.col("prefix_chars").cast("int"))
    middle = F.substring("text", (F.col("prefix_chars") + 1).cast("int"), F.col("middle_chars").cast("int"))
    suffix = F.substring("text", (F.col("prefix_chars") + F.col("middle_chars") + 1).cast("int"), F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    arranged = F.col("form") != "plain"
    return parts.select("doc_id", "n", "form", F.when(arranged, F.col("prefix_chars")).alias("prefix_chars"),
                        F.when(arranged, F.col("middle_chars")).alias("middle_chars"), output.alias("output"))


def original_text(output: str, form: str) -> Column:
    """The text that the columns ``output`` and ``form`` were made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(F.col(form) == "plain", F.col(output))
            .when(F.col(form) == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))
