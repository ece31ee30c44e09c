import random

from rxlake.llm.near_duplicates import near_duplicates, without_near_duplicates


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def expected(rows, size, similarity=80):
    """Brute force over all pairs."""
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= similarity * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                group[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def got(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def made_up_rows():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(2000)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "one two"), (4, "One TWO"), (5, "one two three four"), (6, "é É"), (7, "é é")]
    base = rng.choices(words, k=120)
    for i in range(20, 220):  # near copies on both sides of the threshold
        text = list(base)
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    chain = rng.choices(words, k=300)  # each near the next, the ends apart
    rows += [(300 + i, " ".join(chain[i * 6 : i * 6 + 150])) for i in range(20)]
    rows += [(400 + i, rows[30][1].upper()) for i in range(30)]
    rows += [(500 + i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(60)]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    assert got(near_duplicates(docs, shingle_words=4)) == expected(rows, 4)


def test_real_texts(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert got(near_duplicates(docs)) == expected(rows, 5)


def test_missing_ids_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame(
        [(None, "a b c d e f", 1), (1, "a b c d e f", 2), (2, "a b c d e f", 3), (2, "a b c d e f", 3)],
        "doc_id bigint, text string, kept int")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == [
        (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 2, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {None, 1}


def test_keeps_one_of_repeated_rows(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words stand here"), (2, "a b c d e f"), (3, None), (3, None),
            (4, "g h i j k l"), (None, "m n o p q r"), (None, "m n o p q r")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [rows[0], rows[2], rows[4], rows[6], rows[7], rows[8]], key=str)
