import random

from weekmart.llm.passages import without_repeated_passages


def brute_force(rows, width):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = set()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < doc_id:
                gone |= set(range(i, i + width))
        out.add((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return out


def run(spark, rows, width):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return [tuple(r) for r in without_repeated_passages(df, width).select("doc_id", "n_words", "n_removed", "text").collect()]


def test_equals_comparing_every_window(spark):
    rng = random.Random(3)
    shared = [[f"s{k}x{i}" for i in range(rng.randrange(6, 30))] for k in range(6)]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(0, 6)):
            words += [rng.choice("abcé") + str(rng.randrange(30)) for _ in range(rng.randrange(0, 12))]
            words += rng.choice(shared)
        rows.append((doc_id, " \n".join(words)))
    rng.shuffle(rows)
    for width in (2, 7, 12):
        assert set(run(spark, rows, width)) == brute_force(rows, width)


def test_exactly_one_window_is_enough_and_one_word_less_is_not(spark):
    passage = [f"p{i}" for i in range(50)]
    rows = [(1, " ".join(["a", *passage, "b"])), (2, " ".join(["c", *passage, "d"])), (3, " ".join(passage[1:]))]
    assert {r[0]: r[2] for r in run(spark, rows, 50)} == {1: 0, 2: 50, 3: 0}


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b c"), (None, "a b c d"), (3, "a b c"), (4, "é x a b c")]
    out = sorted(run(spark, rows, 3), key=str)
    assert out == sorted([(1, 0, 0, ""), (2, 0, 0, ""), (3, 3, 0, "a b c"), (3, 3, 0, "a b c"), (None, 4, 3, "d"), (4, 4, 3, "é x")], key=str)
    assert run(spark, [], 50) == []
