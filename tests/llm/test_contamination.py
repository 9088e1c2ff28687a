import hashlib
import random
import re

import numpy as np

from weekmart.llm.contamination import FMIndex, contaminated_words
from weekmart.llm.queries import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(width, len(own))
        for window in {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own and item is not None else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) == window:
                    hit.update(range(at, at + size))
                    found.add(str(item))
    return len(words), hit, found


def made_up_tables():
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "Étude", "x1", "naïve", "日本", "end"]
    items = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.randint(1, 9)))) for i in range(30)]
    items += [items[0], (40, None), (41, ""), (42, " .,! "), (None, "the of a the of"), (43, "never seen here"), (5, "a a")]
    docs = [(i, " ".join(rng.choices([*vocabulary, "other", "-", "THE"], k=rng.randint(0, 60)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "..."), (None, items[1][1]), (0, items[2][1]), docs[3], (103, " ".join(["the of"] * 30_000) + " " + items[3][1])]
    return docs, items


def test_spans_and_items_equal_a_search_of_every_window(spark):
    docs, items = made_up_tables()
    table = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, spans string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    short = [(i, t) for i, t in docs if len(t or "") < 10_000]
    for item_bytes in (1 << 20, 200):
        found = contaminated_words(table, tests, width=4, item_bytes=item_bytes).collect()
        got = sorted((repr(r.doc_id), r.n_words, sorted(w for s in r.spans for w in range(s.start, s.end)), sorted(r["items"])) for r in found if r.doc_id != 103)
        want = sorted((repr(i), n, sorted(hit), sorted(ids)) for i, t in short for n, hit, ids in [expected(t, items, 4)])
        assert got == want
        assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))
        assert [r.n_words for r in found if r.doc_id == 103] == [60_000 + len(words_of(items[3][1]))]


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    symbols = np.append(rng.integers(1, 4, 400), 0)
    index = FMIndex(symbols)
    for size in (1, 2, 5):
        for phrase in rng.integers(1, 4, (20, size)):
            low, high = index.search(phrase[None, :])
            places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
            assert places == [i for i in range(401 - size) if (symbols[i : i + size] == phrase).all()]


def test_query_columns(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, f"so {passage} it ends"), (2, "One, two three"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, passage), (9, "two three four five six seven eight nine ten eleven it"), (2, "two")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in contaminated_documents(spark, str(tmp_path)).collect()}
    def sha(ids):
        return hashlib.sha256(ids.encode()).hexdigest()

    assert rows == {1: (14, 12, 3, sha("10,2,9"), True), 2: (3, 1, 1, sha("2"), True), 3: (0, 0, 0, sha(""), False)}


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contaminated_words(docs, items).count() == 0
    assert [tuple(r) for r in contaminated_words(one, items).collect()] == [(1, 2, [], [])]
