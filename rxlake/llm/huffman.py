"""Canonical Huffman codes of limited length for integer ids.

The code lengths say everything about a canonical code: ids are ordered by the
length of their code and then by value, and each takes the next free code.  So a
code is stored as one small number per id.

Decoding looks up the next ``depth`` bits in a table that gives the id and the
length of its code.  A stream keeps the bit position of every ``interval``-th id.
From these checkpoints it can be read in many places at once, and decoding
advances all of them together, one id each per step.
"""

from __future__ import annotations

import numpy as np

CHECKPOINT_INTERVAL = 256
_LENGTH_BITS = 6


def code_lengths(counts: np.ndarray, limit: int = 20) -> np.ndarray:
    """The code length of each id under the best code with at most ``limit`` bits
    an id; 0 for ids that never occur.

    The ids are bought in ``limit`` rounds of coins: a round offers each id at
    its count beside the pairs made of the round before, cheapest first.  An id's
    code is as long as the number of rounds in which it is among the goods that
    the cheapest complete code needs."""
    out = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        out[used] = 1
        return out
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids need codes of more than {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.int64)
    pairs = np.empty(0, np.int64)
    rounds = []
    for _ in range(limit):
        offer = np.concatenate([single, pairs])
        order = np.argsort(offer, kind="stable")
        rounds.append(order < len(single))
        offer = offer[order]
        pairs = offer[0 : len(offer) // 2 * 2 : 2] + offer[1::2]
    lengths, needed = np.zeros(len(used), np.uint8), 2 * len(used) - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:needed].sum())
        lengths[:singles] += 1
        needed = 2 * (needed - singles)
    out[used] = lengths
    return out


class HuffmanCode:
    """Encodes and decodes arrays of ids by the lengths of their codes."""

    def __init__(self, lengths: np.ndarray):
        used = np.flatnonzero(lengths)
        used = used[np.argsort(lengths[used], kind="stable")]
        sizes = lengths[used].astype(np.int64)
        self.depth = int(sizes.max(initial=1))
        # Each id takes the share of the table whose places begin with its code.
        share = np.int64(1) << (self.depth - sizes)
        self._lengths = lengths.astype(np.int64)
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[used] = (np.cumsum(share) - share) >> (self.depth - sizes)
        self._table = np.zeros(1 << self.depth, np.uint64)
        filled = np.repeat(used << _LENGTH_BITS | sizes, share)
        self._table[: len(filled)] = filled

    def encode(self, ids: np.ndarray, interval: int = CHECKPOINT_INTERVAL) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit position of every ``interval``-th."""
        if not len(ids):
            return b"", np.empty(0, np.int64)
        sizes = self._lengths[ids]
        if not sizes.all():
            raise ValueError("an id without a code")
        ends = np.cumsum(sizes)
        begins = ends - sizes
        # Each code lies in a window of 64 bits that begins at a multiple of 32.
        windows = begins >> 5
        placed = self._codes[ids] << (64 - (begins & 31) - sizes).astype(np.uint64)
        first = np.flatnonzero(np.diff(windows, prepend=-1))
        joined = np.bitwise_or.reduceat(placed, first)
        words = np.zeros(int(windows[-1]) + 2, np.uint64)
        words[windows[first]] |= joined >> np.uint64(32)
        words[windows[first] + 1] |= joined & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], begins[::interval]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int, interval: int = CHECKPOINT_INTERVAL) -> np.ndarray:
        """The ``n`` ids of a stream."""
        steps = min(interval, n)
        # The last checkpoint may have fewer ids behind it; it reads on in zeros.
        padding = 4 * (steps * self.depth // 32 + 3) - len(bits) % 4
        words = np.frombuffer(bits + bytes(padding), ">u4").astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        at = checkpoints.astype(np.uint64)
        out = np.empty((steps, len(at)), np.uint32)
        unused, mask = np.uint64(64 - self.depth), np.uint64((1 << self.depth) - 1)
        five, low, size = np.uint64(5), np.uint64(31), np.uint64((1 << _LENGTH_BITS) - 1)
        for step in range(steps):
            found = self._table[windows[at >> five] >> (unused - (at & low)) & mask]
            out[step] = found >> np.uint64(_LENGTH_BITS)
            at += found & size
        return out.T.reshape(-1)[:n]
