import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxlake.llm import jobs
from rxlake.llm.fill_in_middle import UNITS, cut_block, fill_in_middle, original_text
from rxlake.llm.text_arrays import text_blocks

SPACE = "\x20\x09-\x0d"
#: Units as patterns: white space goes with the word before it or, at the start, after it.
PATTERNS = {"character": r"(?s).", "word": rf"\A[{SPACE}]*[^{SPACE}]*[{SPACE}]*|[^{SPACE}]+[{SPACE}]*", "line": r"[^\n]*\n|[^\n]+"}


def units_of(text, unit):
    return [u for u in re.findall(PATTERNS[unit], text) if u]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.text("ab é漢👩\n\t", max_size=200), st.integers(0, 1 << 32), st.integers(0, 1 << 32)), min_size=1, max_size=8),
       st.sampled_from(UNITS), st.sampled_from([1, 100, 1 << 20]))
def test_cuts_lie_where_counting_units_puts_them(rows, unit, block_bytes):
    texts, draws = [r[0] for r in rows], np.array([r[1:] for r in rows]).T
    got = np.concatenate([cut_block(b, draws[:, at : at + b.rows], unit) for at, b in text_blocks(pa.array(texts), block_bytes)], axis=1)
    for (text, one, two), found in zip(rows, got.T.tolist()):
        units = units_of(text, unit)
        assert "".join(units) == text
        low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
        assert found == [len(units), len("".join(units[:low])), len("".join(units[low:high]))]


def rearranged(doc_id, text):
    """The rules of the characters form, one text at a time."""
    text = text or ""
    draw = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not n or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((draw[0] % (n + 1), draw[1] % (n + 1)))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if draw[3] % 100 < 20:
        return n, "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_job_equals_the_rules_applied_one_by_one(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for doc_id, text in rows:
        n, form, prefix, middle, output = rearranged(doc_id, text)
        want[doc_id] = (doc_id, n, form, prefix, middle, sha(output), sha(text or ""))
    got = [tuple(r) for r in jobs.fill_in_middle_documents(spark, sf0001).collect()]
    assert len(got) == len(rows) and {r[0]: r for r in got} == want
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    texts = [None, "", "a<P>b", "<", "<S", ">", "\n", "漢" * 500, "x" * 100_000, "a <b <S <M", "P>S>M>", "same", "same"]
    rows = [(i % 11, t, "n") for i, t in enumerate(texts * 10)] + [(None, "no id", "n")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n string").repartition(3)
    out = fill_in_middle(docs, share=100)
    back = out.select("doc_id", "form", original_text("output", "form").alias("text")).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    assert all(r["form"] == "plain" for r in back if not r["text"] or "<P>" in r["text"])
    assert sum(r["form"] == "spm" for r in back) > 0
    assert fill_in_middle(docs.limit(0)).count() == 0
    words = fill_in_middle(docs, unit="word", share=100)
    assert sorted(r[0] for r in words.select(original_text("output", "form")).collect()) == sorted(t or "" for _, t, _ in rows)
