import re
from collections import Counter, defaultdict
from itertools import permutations

from rxlake.llm.filter_audit import filter_interactions

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(rows):
    """Per row the letters of the filters it fails, looking at all other rows."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * len(re.findall("[A-Z]", text)) > 3 * len(text)) + "D" * bool(re.search(r"[#$%&*|]", text))
        failed += "E" * (doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows))
        out.append(failed)
    return out


def audit(rows, labels):
    """The report, by running the filters in every order over the list of rows."""
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, harm in labels if harm == 1}
    report, shapley = {}, Counter()
    failed = failures(rows)
    parts = defaultdict(list)
    for (doc_id, _, lang), fails in zip(rows, failed):
        parts[lang or ""].append((doc_id, fails))
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[1]]
                kept = [d for d in left if letter not in d[1]]
                report[part, "".join(order), step] = [
                    len(kept), len(gone), sum(letter in d[1] for d in docs) - len(gone), sum(d[1] == letter for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
                shapley[part, letter] += len(gone)
                left = kept
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in report.items()}


def check(spark, docs, labels):
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    got = filter_interactions(docs, labels).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COUNTS) for r in got}
    assert len(found) == len(got)
    assert found == audit(rows, [(r["doc_id"], r["quality"], r["toxic"]) for r in labels.collect()])


def test_report_equals_running_every_order(spark, odd):
    for folder in (odd,):
        check(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


def test_odd_rows(spark):
    plain = " ".join(f"word{i}" for i in range(250))
    texts = [plain, plain, plain, "A B C", "A B C", None, "", "#" + plain, "same " * 300, "same " * 300, "x\n" + plain, "$"]
    rows = [(i, t, ["en", None, ""][i % 3], 0) for i, t in enumerate(texts)]
    rows += [(None, plain, "en", 0), (0, plain, "en", 0), (3, "A B C", "fr", 0), (3, "other", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (3, None, 1), (3, 1, None), (None, 1, 1), (99, 1, 1)],
                                   "doc_id int, quality int, toxic int")
    check(spark, docs, labels)
    assert filter_interactions(docs.limit(0), labels).count() == 0
