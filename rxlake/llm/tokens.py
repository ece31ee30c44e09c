"""Token ids of texts, by a byte-level BPE vocabulary given as a rank file.

``token_ids`` encodes one text.  ``block_token_ids`` encodes many at once: a
token never runs from a word into the white space after it, so the texts are
cut before each run of white space and every distinct piece is encoded once.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken

from rxlake.llm.text_arrays import TextBlock

BYTE_BPE = "byte_bpe_50k.tiktoken"
BYTE_BPE_MULTILINGUAL = "byte_bpe_multi_50k.tiktoken"

#: How byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Bytes that white space beyond ASCII starts with: NEL and no-break space,
#: ogham space, the general punctuation block, ideographic space.
_WIDE_SPACE = ((0xC2, 0x85), (0xC2, 0xA0), (0xE1, 0x9A), (0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or in the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding, and the number of bytes of each token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    name = os.path.basename(path)
    return tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a whole text; none for a null or empty one.  The names of
    special tokens are ordinary text."""
    if not text:
        return np.empty(0, np.uint32)
    if text.isspace():  # one piece for the split pattern, which can't take it if very long
        return np.array(_encoding(path)[0]._encode_single_piece(text), np.uint32)
    return _encoding(path)[0].encode_to_numpy(text, disallowed_special=())


def _pieces(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and whether it stands alone, of pieces that are encoded on
    their own and together cover the block.  A piece is white space and the
    word after it; one that doesn't have both can't follow another in a text."""
    bounds = block.bounds
    starts, ends = block.spans
    rows, first = block.word_rows(), block.first_word
    begin = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    opening = first[:-1][np.diff(first) > 0]
    begin[opening] = bounds[rows[opening]]
    tail = bounds[:-1].copy()
    some = np.diff(first) > 0
    tail[some] = ends[first[1:][some] - 1]
    rest = tail < bounds[1:]
    at = first[1:][rest]
    alone = np.insert(begin == starts, at, True)
    begin, end = np.insert(begin, at, tail[rest]), np.insert(ends, at, bounds[1:][rest])

    data = block.data
    wide = np.zeros(max(0, len(data) - 1), bool)
    for lead, second in _WIDE_SPACE:
        wide |= (data[:-1] == lead) & (data[1:] == second)
    whole = np.unique(np.searchsorted(bounds, np.flatnonzero(wide), "right") - 1)
    if len(whole):
        other = ~np.isin(np.searchsorted(bounds, begin, "right") - 1, whole)
        begin, end, alone = begin[other], end[other], alone[other]
        at = np.searchsorted(begin, bounds[whole])
        alone = np.insert(alone, at, True)
        begin, end = np.insert(begin, at, bounds[whole]), np.insert(end, at, bounds[whole + 1])
    return begin, end, alone


def block_token_ids(block: TextBlock, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rows one after the other, and where each row's begin
    (with the total at the end)."""
    begin, end, alone = _pieces(block)
    if not len(begin):
        return np.empty(0, np.uint32), np.zeros(block.rows + 1, np.int64)
    encoding, token_bytes = _encoding(path)
    data = block.data.tobytes()
    which, distinct = pd.factorize(block.span_hashes(begin, end) ^ alone.astype(np.uint64))
    at = np.empty(len(distinct), np.int64)
    at[which] = np.arange(len(which))
    # Those that can follow each other first, so that one call encodes them.
    order = np.argsort(alone[at], kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    which, at = place[which], at[order]
    joined = at[~alone[at]]
    ids = encoding.encode_to_numpy(b"".join([data[b:e] for b, e in zip(begin[joined], end[joined])]).decode(),
                                   disallowed_special=())
    sizes = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum(end[joined] - begin[joined])) + 1
    sizes = np.diff(sizes, prepend=0)
    single = [token_ids(data[begin[i] : end[i]].decode(), path) for i in at[len(joined) :]]
    ids = np.concatenate([ids, *single]).astype(np.uint32)
    sizes = np.concatenate([sizes, [len(x) for x in single]]).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes

    counts = sizes[which]
    until = np.concatenate([[0], np.cumsum(counts)])
    take = np.arange(until[-1]) + np.repeat(offsets[which] - until[:-1], counts)
    return ids[take], until[np.searchsorted(begin, block.bounds)]
