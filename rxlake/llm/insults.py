"""Find documents that insult people, by their words.

Well-formed prose can still be abusive, which counts of its form don't show.
So words are looked up in a list of insults in English, German, French and
Spanish.  Words that are common in another meaning, or in another of these
languages, are not in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import TextBlock, text_blocks

INSULTS = """
    arsehole asshole bastard bitch bonehead bozo braindead buffoon clown cretin dimwit dipshit douchebag dumb dumbass
    dunce fool halfwit idiot idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic morons motherfucker
    nitwit numbskull pathetic prick scum scumbag shithead simpleton stupid trash twat wanker weirdo worthless
    abschaum arschloch blödmann depp deppen drecksack dummkopf dämlich erbärmlich hurensohn hohlkopf idioten
    mistkerl missgeburt schwachkopf schwachsinnig trottel versager vollidiot vollpfosten wichser
    abruti abrutie bouffon connard connards connasse crétin crétine débile enculé enfoiré idiote idiots imbécile
    imbéciles minable ordure pathétique pourriture salaud salopard salope stupide
    bastardo cabrón escoria estúpida estúpido estúpidos gilipollas idiota idiotas imbécil imbéciles inútil
    malnacido mamarracho patético patética payaso pendejo perdedor pringado subnormal tarado
""".split()
#: A single insult may be a quotation; a long text may hold some without being abusive.
LEAST_INSULTS, LEAST_SHARE = 2, 0.002


def _letter_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of letters; a row's edge ends a run."""
    letter = (data | 32) - np.uint8(97) < 26
    letter |= data >= 128
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges], last[edges - 1] = letter[edges], letter[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _hashes_of_insults() -> np.ndarray:
    _, block = next(text_blocks(pa.array([" ".join(INSULTS)])))
    return np.unique(block.word_hashes())


_INSULT_HASHES = _hashes_of_insults()


def count_insults(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Per row, how many of its runs of letters are insults, and how many there are."""
    starts, ends = _letter_runs(block.data, block.bounds)
    hashes = block.span_hashes(starts, ends, lower=True)
    at = np.minimum(np.searchsorted(_INSULT_HASHES, hashes), len(_INSULT_HASHES) - 1)
    sums = np.concatenate([[0], np.cumsum(_INSULT_HASHES[at] == hashes)])
    first = np.searchsorted(starts, block.bounds)
    return np.diff(sums[first]), np.diff(first)


def without_insulting_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents of which insults are a notable share: two
    at least, and one in 500 words.  A null text insults nobody."""

    @F.arrow_udf("boolean")
    def insulting(texts: pa.Array) -> pa.Array:
        flags = [np.empty(0, bool)]
        for _, block in text_blocks(texts):
            found, words = count_insults(block)
            flags.append((found >= LEAST_INSULTS) & (found >= LEAST_SHARE * words))
        return pa.array(np.concatenate(flags))

    return docs.where(~insulting("text"))
