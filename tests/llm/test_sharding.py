import zlib
from collections import defaultdict

from rxlake.llm.sharding import RING_CELLS, bounded_loads, shard_documents


def test_counts_differ_by_one_and_slots_have_no_gap(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"].encode() for r in docs.collect()}
    slots = defaultdict(list)
    placed = shard_documents(docs.repartition(7), 40).collect()
    for r in placed:
        slots[r["shard"]].append(r["slot"])
        text = texts.pop(r["doc_id"])
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
    assert not texts and set(slots) == set(range(40))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    sizes = [len(own) for own in slots.values()]
    assert max(sizes) - min(sizes) <= 1


def test_few_documents_move_when_a_shard_is_added():
    counts = {cell: 10 for cell in range(0, RING_CELLS, 16)}

    def owner(shards):
        return {(c, rank): s for c, s, first, n, _ in bounded_loads(counts, shards).itertuples(index=False)
                for rank in range(first, first + n)}

    before, after = owner(40), owner(41)
    moved = sum(before[k] != after[k] for k in before)
    assert moved < 0.25 * len(before)  # hash modulo the number of shards would move 98 percent


def test_odd_rows(spark):
    rows = [(None, "a", 1)] * 30 + [(7, None, 2)] * 30 + [(8, "é", 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard int")
    placed = shard_documents(docs, 5).collect()
    assert len({(r["shard"], r["slot"]) for r in placed}) == len(rows)
    assert {(r["doc_id"], r["size"]) for r in placed} == {(None, 17), (7, 16), (8, 18)}
    assert shard_documents(docs.limit(0)).count() == 0
    assert shard_documents(docs.limit(3)).count() == 3
