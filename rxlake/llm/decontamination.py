"""Find documents that hold passages of a benchmark, word for word or reworded.

1. Benchmark items, long ones in pieces, become TF-IDF vectors, with document
   frequencies counted over the whole corpus.  A randomised SVD, whose products
   are summed over the items' partitions, gives the leading axes of the pieces,
   half as many as there are pieces: words that occur together share an axis.
2. Documents are read as overlapping passages, about as long as the pieces they
   are held against.  A passage is a candidate for an item if its cosine with a
   piece is high enough in the latent space, where both have the length that is
   left of them there.  Passages with too little weight on words of the pieces
   are ruled out before they are projected.
3. A candidate is confirmed if the longest common subsequence of words covers
   enough of the item and also of its answer.

The benchmark is handled in blocks of pieces, so what a task holds is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.text_arrays import TextBlock, text_blocks
from rxlake.session import stage_parquet

#: Passages for pieces of at least so many words: their length and step.  Shorter
#: pieces are held against every run of words of their own length.
PASSAGES = {24: (32, 8), 16: (16, 4)}
LONGEST_PIECE = 64
PIECES_PER_BLOCK = 1000
LEAST_ITEM_WORDS = 5
LEAST_COSINE = 0.45
#: Latent axes for each piece.
AXES_SHARE = 0.5
#: The words of a block share at most so many coordinates.
PLACES = 1 << 14


@dataclass(frozen=True)
class _Search:
    """Pieces that are held against passages of the same length: the item of each,
    which words of the vocabulary they have, their directions in the latent space
    and how much of their length is left there."""

    length: int
    step: int
    items: np.ndarray
    has_word: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class _Items:
    """The items of a block: ids, words, where the answer starts, the sorted
    vocabulary with its weights, its latent axes, and the searches for their pieces."""

    ids: list[int]
    words: list[np.ndarray]
    answers: list[int]
    vocabulary: np.ndarray
    weights: np.ndarray
    unseen: float
    axes: np.ndarray
    searches: list[_Search]


def _pieces(words: np.ndarray) -> list[np.ndarray]:
    """An item's words in pieces of about equal length; none if it is too short."""
    return np.array_split(words, -(-len(words) // LONGEST_PIECE)) if len(words) >= LEAST_ITEM_WORDS else []


def _passage(n_words: int) -> tuple[int, int]:
    """Length and step of the passages for a piece of so many words."""
    return next((passage for least, passage in PASSAGES.items() if n_words >= least), (n_words, 1))


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                at, hit = _look_up(vocabulary, block.word_hashes(lower=True))
                pairs = np.unique(block.word_rows()[hit] * len(vocabulary) + at[hit])
                sums += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        own = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(sums[own])], names=["word", "n"])

    out = np.zeros(len(vocabulary), np.int64)
    for r in docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect():
        out[r["word"]] = r["n"]
    return out


def _look_up(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return at, vocabulary[at] == words


def _tf_idf(words: np.ndarray, vocabulary: np.ndarray, weights: np.ndarray) -> np.ndarray:
    at, known = _look_up(vocabulary, words)
    at = at[known]
    row = np.bincount(at % PLACES, weights[at], min(PLACES, len(vocabulary)))
    return row / max(float(np.linalg.norm(row)), 1e-12)


def _latent_axes(items: DataFrame, vocabulary: np.ndarray, weights: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of the pieces' TF-IDF matrix, by a
    randomised range finder with one power iteration."""

    places = min(PLACES, len(vocabulary))

    def summed(right: np.ndarray, both: bool) -> np.ndarray:
        """The sum of A' A right over all pieces (or of right' A' A right)."""
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((right.shape[1] if both else places, right.shape[1]))
            for batch in batches:
                for _, block in text_blocks(batch.column(0), 1 << 16):
                    hashes, first = block.word_hashes(lower=True), block.first_word
                    rows = np.array([_tf_idf(piece, vocabulary, weights) for a, b in zip(first[:-1], first[1:], strict=True)
                                     for piece in _pieces(hashes[a:b])]).reshape(-1, places)
                    found = rows @ right
                    total += (found if both else rows).T @ found
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(np.float32).tobytes()], pa.binary())], names=["sum"])

        parts = items.select("text").coalesce(4).mapInArrow(multiply, "sum binary").collect()
        return sum(np.frombuffer(p["sum"], np.float32) for p in parts).reshape(-1, right.shape[1]).astype(np.float64)

    base = np.random.default_rng(0).standard_normal((places, min(rank, places)))
    for _ in range(2):
        base = np.linalg.qr(summed(base, False))[0]
    values, vectors = np.linalg.eigh(summed(base, True))
    return (base @ vectors[:, values > 1e-6 * values[-1]]).astype(np.float32)


def _prepared(items: DataFrame, docs: DataFrame, n_docs: int) -> _Items | None:
    answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
    ids, words, answers = [], [], []
    rows = items.select("item_id", "text", answer.alias("answer")).toArrow()
    for (_, text), (_, extra) in zip(_rows_of_words(rows["text"]), _rows_of_words(rows["answer"]), strict=True):
        ids.append(rows["item_id"][len(ids)].as_py())
        words.append(np.concatenate([text, extra]))
        # Without an answer of its own, an item's closing words have to be there.
        answers.append(len(text) if len(extra) else len(text) * 2 // 3)
    some = [i for i, w in enumerate(words) if len(w) >= LEAST_ITEM_WORDS]
    if not some:
        return None
    ids, words, answers = ([x[i] for i in some] for x in (ids, words, answers))
    vocabulary = np.unique(np.concatenate(words))
    weights = np.log((2 + n_docs) / (1 + _frequencies(docs, vocabulary)))
    with_answer = items.select(F.concat_ws(" ", "text", answer).alias("text"))
    pieces = [(i, piece) for i, w in enumerate(words) for piece in _pieces(w)]
    axes = _latent_axes(with_answer, vocabulary, weights, math.ceil(AXES_SHARE * len(pieces)))
    searches = []
    for length, step in sorted({_passage(len(piece)) for _, piece in pieces}):
        own = [(i, piece) for i, piece in pieces if _passage(len(piece)) == (length, step)]
        directions = np.stack([_tf_idf(piece, vocabulary, weights) for _, piece in own]).astype(np.float32) @ axes
        has_word = np.isin(vocabulary, np.concatenate([piece for _, piece in own]))
        lengths = np.maximum(np.linalg.norm(directions, axis=1), 1e-6)
        searches.append(_Search(length, step, np.array([i for i, _ in own]), has_word, directions / lengths[:, None], lengths))
    return _Items(ids, words, answers, vocabulary, weights, math.log(2 + n_docs) * 0.8, axes, searches)


def _rows_of_words(column: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray]]:
    for at, block in text_blocks(column):
        hashes, first = block.word_hashes(lower=True), block.first_word
        yield from ((at + i, hashes[first[i] : first[i + 1]]) for i in range(block.rows))


def _candidates(block: TextBlock, words: np.ndarray, items: _Items) -> Iterator[tuple[int, int, int, int]]:
    """(row, first word, end, item) of passages whose cosine with a piece of an
    item is high."""
    at, known = _look_up(items.vocabulary, words)
    weight = np.where(known, items.weights[at], items.unseen)
    mass = np.concatenate([[0], np.cumsum(weight * weight)])
    first = block.first_word
    for search in items.searches:
        own = known & search.has_word[at]
        on_items = np.concatenate([[0], np.cumsum(np.where(own, weight * weight, 0))])
        rows = np.repeat(np.arange(block.rows), -(-np.diff(first) // search.step))
        nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
        lo = first[rows] + search.step * nth
        hi = np.minimum(lo + search.length, first[rows + 1])
        total = np.maximum(mass[hi] - mass[lo], 1e-12)
        likely = np.flatnonzero(on_items[hi] - on_items[lo] >= LEAST_COSINE**2 * total)
        rows, lo, hi, total = rows[likely], lo[likely], hi[likely], total[likely]
        # Passages overlap, so the projections are summed once along their words.
        opened, closed = (np.bincount(edge, minlength=len(words) + 1) for edge in (lo, hi))
        used = np.flatnonzero(own & (np.cumsum(opened - closed)[:-1] > 0))
        begin, end = np.searchsorted(used, lo), np.searchsorted(used, hi)
        for part in (slice(i, i + 128) for i in range(0, len(likely), 128)):
            here = used[begin[part][0] : end[part][-1]]
            sums = np.zeros((len(here) + 1, items.axes.shape[1]), np.float32)
            np.cumsum(items.axes[at[here] % PLACES] * weight[here, None].astype(np.float32), axis=0, out=sums[1:])
            latent = sums[end[part] - begin[part][0]] - sums[begin[part] - begin[part][0]]
            # A passage that mostly says other things has little length left, so a
            # piece must also weigh as much in the whole passage as in itself.
            least = np.maximum(np.linalg.norm(latent, axis=1)[:, None], np.sqrt(total[part])[:, None] * search.lengths)
            for i, piece in zip(*np.nonzero(latent @ search.directions.T >= LEAST_COSINE * least), strict=True):
                i += part.start
                yield int(rows[i]), int(lo[i]), int(hi[i]), int(search.items[piece])


def _coverage(words: np.ndarray, lo: int, hi: int, passage: tuple[int, int], item: np.ndarray, answer: int,
              least_share: float) -> tuple[float, float]:
    """The best share of an item, and there of its answer, that is found in one
    stretch of about its length around a passage of the document ``lo:hi``.
    Where too few of its words occur at all, both are 0."""
    span = len(item) * 5 // 4 + 1
    begin, end = max(lo, passage[0] - len(item)), min(hi, passage[1] + len(item))
    best = (0.0, 0.0)
    if np.isin(item, words[begin:end]).mean() < least_share:
        return best
    for start in range(begin, max(begin + 1, end - len(item) + 1), max(1, len(item) // 8)):
        part = words[start : min(start + span, end)]
        share = common_subsequence(item, part) / len(item)
        if share > best[0]:
            best = share, common_subsequence(item[answer:], part) / max(1, len(item) - answer)
    return best


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[Broadcast]:
    """The items to search for, in blocks of bounded size."""
    docs = docs.where("text is not null").select("text")
    columns = [c for c in ("item_id", "text", "answer") if c in benchmark.columns]
    benchmark = benchmark.where("item_id is not null and text is not null").select(*columns).dropDuplicates(["item_id"])
    n_pieces = benchmark.agg(F.sum(F.ceil(F.size(F.split("text", r"[\x20\x09-\x0D]+")) / LONGEST_PIECE))).first()[0] or 0
    blocks = max(1, -(-n_pieces // PIECES_PER_BLOCK))
    blocked = stage_parquet(benchmark.withColumn("_block", F.pmod(F.xxhash64("item_id"), F.lit(blocks))), "benchmark")
    n_docs = docs.count()
    for number in range(blocks):
        items = _prepared(blocked.where(F.col("_block") == number).drop("_block"), docs, n_docs)
        if items:
            yield docs.sparkSession.sparkContext.broadcast(items)


def _matches(texts: pa.Array, items: _Items, least_share: float, least_answer: float) -> dict[tuple[int, int], float]:
    """(row, item) of the items found in each text, with the best share."""
    out: dict[tuple[int, int], float] = {}
    for at, block in text_blocks(texts):
        words, first = block.word_hashes(lower=True), block.first_word
        for row, start, end, item in _candidates(block, words, items):
            before = out.get((at + row, item), 0)
            if before == 1:
                continue
            share, answer = _coverage(words, first[row], first[row + 1], (start, end), items.words[item],
                                      items.answers[item], least_share)
            if share >= max(least_share, before) and answer >= least_answer:
                out[at + row, item] = share
    return out


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.7,
                            least_answer: float = 0.5) -> DataFrame:
    """Pairs (doc_id, item_id, share) of documents (doc_id, text) and benchmark
    items (item_id, text and, if there is one, answer) found in them; share is
    how much of the item's words the document has in order, where it has most.

    Null and empty texts hold nothing, items of fewer than five words are too
    short to tell, and rows without an id are left out.  Repeated rows count
    once; other columns are ignored.  Empty tables give an empty result.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, share double")
    for items in _blocks(docs, benchmark):
        found = found.unionByName(_found(docs, items, least_share, least_answer))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _found(docs: DataFrame, shared: Broadcast, least_share: float, least_answer: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matches(batch.column(1), shared.value, least_share, least_answer)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array([row for row, _ in found], pa.int64())),
                 pa.array([shared.value.ids[item] for _, item in found], pa.int64()),
                 pa.array(list(found.values()), pa.float64())], names=["doc_id", "item_id", "share"])

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, share double")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.7,
                               least_answer: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage, be they
    with or without a doc_id."""
    def holds(shared: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def search(texts: pa.Array) -> pa.Array:
            hit = np.zeros(len(texts), bool)
            hit[[row for row, _ in _matches(texts, shared.value, least_share, least_answer)]] = True
            return pa.array(hit)

        return search("text")

    kept = docs
    for items in _blocks(docs, benchmark):
        kept = kept.where(~holds(items))
    return kept
