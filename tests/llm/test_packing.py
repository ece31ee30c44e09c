import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlake.llm.packing import pack_documents, pack_lengths
from rxlake.llm.tokens import BYTE_BPE, token_ids, tokenizer_file


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 50), max_size=30))
def test_every_piece_is_packed_once(counts):
    plan = pack_lengths(counts, 30)
    packed = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 30 and times > 0
        for length in lengths:
            packed[length] += times
    assert packed == counts
    # First-fit bound: at most one sequence is half empty or more.
    assert sum(times for lengths, times in plan if sum(lengths) <= 15) <= 1


def test_exact_complements_leave_no_gap():
    assert sorted(pack_lengths({7: 2, 3: 2, 5: 1, 4: 1, 1: 1, 6: 1, 2: 2}, 10)) == [
        ((5, 2, 2, 1), 1), ((6, 4), 1), ((7, 3), 2)]


def test_close_to_the_fewest_sequences():
    rng = random.Random(3)
    counts = Counter(min(2048, int(rng.lognormvariate(6.3, 0.9)) + 1) for _ in range(30_000))
    used = sum(times for _, times in pack_lengths(counts, 2048))
    assert used <= 1.002 * sum(k * n for k, n in counts.items()) / 2048 + 1


def check(docs, rows, capacity):
    path = tokenizer_file(BYTE_BPE)
    placed = pack_documents(docs, capacity).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in placed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    assert set(pieces) == {doc_id for doc_id, _ in rows}
    for doc_id, text in rows:
        ids, at = np.append(token_ids(text, path), 0).astype("<u4"), 0
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and len(own) == -(-len(ids) // capacity)
        for r in own:
            assert r["start"] == at
            assert r["ids_crc32"] == zlib.crc32(ids[at : at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids) and all(r["length"] == capacity for r in own[1:])
    return len(sequences)


def test_documents_round_trip(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    check(docs.repartition(5), rows, 2048)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "word " * 31), (4, "word " * 30), (5, "a b c"), (None, "x"), (7, "a b c")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, length int")
    check(docs, rows, 16)
    assert pack_documents(docs.limit(0)).count() == 0
    assert pack_documents(docs.where("doc_id = 5").unionByName(docs.where("doc_id = 5"))).count() == 2
