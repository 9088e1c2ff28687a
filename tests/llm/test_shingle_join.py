import random

import pytest

from weekmart.llm.shingle_join import near_duplicates


def brute_force(rows, width=5, percent=75):
    sets = []
    for _, text in rows:
        words = [w.lower() if w.isascii() else w for w in (text or "").encode().split()]
        if len(words) >= width:
            sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)})
        else:
            sets.append({tuple(words)} if words else set())
    label = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, (a, _) in enumerate(rows):
            for j, (b, _) in enumerate(rows[:i]):
                both = len(sets[i] & sets[j])
                if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return {(i, len(s), label[i]) for (i, _), s in zip(rows, sets, strict=True)}


def result(df):
    return [(r.doc_id, r.n_shingles, r.component_id) for r in df.collect()]


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    rows = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([1, 3, 5, 40, 120]))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5) if len(copy) > 30 else 0):
                copy[rng.randrange(len(copy))] = word()
            rows.append((len(rows) + 7, " ".join(copy)))
    rng.shuffle(rows)
    out = result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(out) == len(rows)
    assert set(out) == brute_force(rows)


def test_chains_link_through_a_shared_neighbour(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(k, " ".join(words[5 * k : 5 * k + 60])) for k in range(8)]
    assert set(result(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "One Two", "x"), (5, "one  two", "x"), (6, "one two three", None), (None, "one two", "x"), (4, "One Two", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    out = sorted(result(near_duplicates(df)), key=str)
    assert out == sorted([(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4), (6, 1, 6), (None, 1, None)], key=str)


@pytest.mark.parametrize("percent", [75, 100])
def test_empty_table(spark, percent):
    assert result(near_duplicates(spark.createDataFrame([], "doc_id long, text string"), percent=percent)) == []
