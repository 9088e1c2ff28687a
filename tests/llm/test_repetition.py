import hashlib
import random

from weekmart.llm.queries import repetition_report
from weekmart.llm.repetition import without_repetition


def runs_of(words):
    """Every stretch with its smallest period, by comparing each word with the one each period later."""
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def made_up_texts():
    rng = random.Random(2)
    texts = []
    for _ in range(300):
        words = rng.choices(["a", "b", "Á", "dd"][: rng.randint(1, 4)], k=rng.randint(0, 70))
        at, period = rng.randrange(len(words) + 1), rng.randint(1, 15)
        for i in range(at + period, len(words) if rng.random() < 0.7 else 0):
            words[i] = words[i - period]
        texts.append(rng.choice([" ", "\n\t", "  "]).join(words + rng.choices("ab", k=rng.randint(0, 4))))
    return [*texts, None, "", " \n", texts[0], "la " * 5, "la " * 6, "  " * 7]


def test_runs_equal_a_comparison_of_all_periods(spark):
    texts = made_up_texts()
    rows = [(i if i % 50 else None, t, "own") for i, t in enumerate(texts)]
    found = without_repetition(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    got = sorted((repr(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.text) for r in found)
    want = []
    for i, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_of(words)
        want.append((repr(i), len(words), runs, collapsed(words, runs)))
    assert got == sorted(want)


def test_long_text_with_a_long_period(spark):
    rng = random.Random(4)
    phrase = [str(rng.randrange(10**9)) for _ in range(30_011)]
    words = ["before", *(phrase * 5)[:130_000], "after"]
    row = without_repetition(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 130_000, 30_011)]
    assert row.text.split() == ["before", *phrase, "after"]


def test_report_columns(spark):
    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = [(1, "x a b a b a b a b a y z z z z z z"), (2, "no runs"), (3, None)]
    rows = {r.doc_id: tuple(r)[1:] for r in repetition_report(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert rows == {1: (2, 11, 6, 1, 6000, sha("1,9,2\n11,6,1\n"), sha("x a b y z")),
                    2: (0, None, None, None, None, sha(""), sha("no runs")), 3: (0, None, None, None, None, sha(""), sha(""))}


def test_empty_table(spark):
    assert without_repetition(spark.createDataFrame([], "doc_id long, text string")).count() == 0
