import heapq
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlake.llm import jobs, token_archive
from rxlake.llm.huffman import HuffmanCode, code_lengths
from rxlake.llm.tokens import BYTE_BPE, token_ids, tokenizer_file


def smallest_size(counts):
    """The bits that an unlimited Huffman code takes."""
    heap, bits = sorted(counts), 0
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        bits += pair
        heapq.heappush(heap, pair)
    return bits


def smallest_limited_size(counts, limit):
    """The same with at most ``limit`` bits an id, by trying every split of the
    code space, for ids from the rarest on."""
    best = {0: 0}
    for n in sorted(counts):
        nxt = {}
        for used, bits in best.items():
            for length in range(1, limit + 1):
                share = used + (1 << limit - length)
                if share <= 1 << limit:
                    nxt[share] = min(nxt.get(share, 1 << 60), bits + n * length)
        best = nxt
    return min(best.values())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 1000), min_size=2, max_size=12).filter(lambda x: sum(map(bool, x)) > 1))
def test_codes_are_the_shortest_possible(counts):
    counts = np.array(counts)
    used = counts[counts > 0].tolist()
    free, short = code_lengths(counts, 20), code_lengths(counts, 4)
    assert (free * counts).sum() == smallest_size(used)
    assert short.max() <= 4 and (short * counts).sum() == smallest_limited_size(used, 4)
    assert ((short > 0) == (counts > 0)).all()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=700), st.sampled_from([1, 2, 7, 256]))
def test_ids_round_trip(ids, interval):
    ids = np.array(ids, np.int64)
    code = HuffmanCode(code_lengths(np.bincount(ids, minlength=1), 6))
    bits, checkpoints = code.encode(ids, interval)
    assert len(checkpoints) == -(-len(ids) // interval)
    assert code.decode(bits, checkpoints, len(ids), interval).tolist() == ids.tolist()


def test_skewed_counts_keep_to_the_limit():
    counts = np.array([1 << min(i, 50) for i in range(60)])
    lengths = code_lengths(counts, 12)
    assert lengths.max() == 12 and sum(2.0 ** -lengths.astype(float)) <= 1
    ids = np.repeat(np.arange(60), 50)
    bits, checkpoints = HuffmanCode(lengths).encode(ids)
    assert (HuffmanCode(lengths).decode(bits, checkpoints, len(ids)) == ids).all()
    with pytest.raises(ValueError):
        code_lengths(np.ones(5), 2)
    with pytest.raises(ValueError):
        HuffmanCode(np.array([1, 0, 1])).encode(np.array([1]))


def check(spark, docs, rows, folder):
    """The archive holds every row's ids, in ascending order of ``doc_id``."""
    token_archive.write_archive(docs, folder)
    found = sorted(token_archive.read_archive(spark, folder).collect(), key=lambda r: r["start"])
    path, at = tokenizer_file(BYTE_BPE), 0
    want = Counter((doc_id, tuple([*token_ids(text, path).tolist(), 0])) for doc_id, text in rows)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found) == want
    for r in found:
        assert r["start"] == at and r["n_tokens"] == len(r["ids"]) // 4
        at += r["n_tokens"]
    order = [(r["doc_id"] is not None, r["doc_id"]) for r in found]
    assert order == sorted(order)


def test_documents_round_trip(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(token_archive, "BLOCK_IDS", 5000)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    check(spark, docs.repartition(5), rows, f"{tmp_path}/archive")
    blocks = spark.read.parquet(f"{tmp_path}/archive/blocks")
    assert blocks.count() > 8
    # One block says everything about its documents, given the code.
    plain = sum(len(r["bits"]) for r in blocks.collect())
    assert plain < sum(len((text or "").encode()) for _, text in rows) / 2


def test_odd_rows(spark, tmp_path):
    rows = [("b", None), ("a", ""), (None, "x !"), ("c", "word " * 3000), ("a", "y"), ("a", "y"), ("é", "<|endoftext|> 漢字"), (None, None)]
    docs = spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id string, text string, start int, ids int")
    check(spark, docs.repartition(3), rows, f"{tmp_path}/odd")
    check(spark, docs.limit(0), [], f"{tmp_path}/empty")
    check(spark, docs.where("doc_id = 'b'"), [("b", None)], f"{tmp_path}/one")


def test_job_gives_places_and_checksums_in_corpus_order(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    path, start, want = tokenizer_file(BYTE_BPE), 0, []
    for doc_id, text in rows:
        ids = np.append(token_ids(text, path), 0).astype("<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in jobs.archived_tokens(spark, sf0001).collect()) == want
