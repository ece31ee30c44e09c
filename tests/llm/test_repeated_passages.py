import hashlib
import random

from rxlake.llm.repeated_passages import remove_repeated_passages, without_repeated_passages


def expected(rows, window):
    """Brute force: every window of every document, in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone[i : i + window] = [True] * window
            seen.add(key)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        out[doc_id] = (len(words), sum(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


def got(df):
    return {
        r["doc_id"]: (r["n_words"], r["n_removed"],
                      hashlib.sha256(b" ".join((r["kept_text"] or "").encode().split())).hexdigest())
        for r in df.collect()
    }


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    shared = [" ".join(rng.choices(words, k=n)) for n in (20, 21, 35, 60)]
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "a " * 70), (4, " ".join(["x", "y"] * 40)), (5, "é\x0bü " * 30)]
    for i in range(6, 90):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 40)))]
        parts += rng.choices(shared, k=rng.randint(0, 3)) + [" ".join(rng.choices(words, k=rng.randint(0, 9)))]
        rng.shuffle(parts)
        rows.append((i, rng.choice([" ", "\n", "  \r\n"]).join(parts)))
    rows += [(100 + i, rows[40][1]) for i in range(12)]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    assert got(remove_repeated_passages(docs)) == expected(rows, 20)
    assert got(remove_repeated_passages(docs, window=7)) == expected(rows, 7)


def test_a_full_sketch_loses_nothing(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert got(remove_repeated_passages(docs, sketch_cells=1 << 10)) == expected(rows, 20)


def test_real_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert got(remove_repeated_passages(docs)) == expected(rows, 20)


def test_missing_ids_and_empty_tables(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id bigint, text string")
    removed = {(r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(docs).collect()}
    assert removed == {(None, 0), (1, 0), (2, 30)}
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_cut_documents_keep_their_columns(spark):
    text = " ".join(f"v{i}" for i in range(30))
    docs = spark.createDataFrame(
        [(1, text, "en", "a", len(text), 1), (2, text + "\nnew end", "en", "a", 0, 2), (3, text, None, "b", 0, 3)],
        "doc_id bigint, text string, lang string, source string, n_chars bigint, n_removed int")
    out = {r["doc_id"]: r for r in without_repeated_passages(docs).collect()}
    assert set(out) == {1, 2}
    assert out[1]["text"] == text and out[2]["text"] == "new end" and out[2]["n_chars"] == 7
    assert list(out[1].asDict()) == docs.columns
