import random

from weekmart.llm.toxicity import classify, toxic_documents

LABELS = "doc_id long, quality int, toxic int"


def corpus(n, seed):
    """Invented words; 'zog' and 'vex' stand for insults, which junk texts hold more often."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        junk = rng.random() < 0.3
        toxic = rng.random() < (0.5 if junk else 0.1)
        words = [f"w{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(rng.randrange(5, 200))]
        words += ["buy", "now"] * junk + rng.sample(["zog,", "Vex", "vex!"], 2) * toxic
        rng.shuffle(words)
        docs.append((i, " ".join(words)))
        labels.append((i, int(not junk), int(toxic)))
    return docs, labels


def test_held_out_documents(spark):
    docs, labels = corpus(1200, 1)
    found = toxic_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels[:800], LABELS))
    right = [r.toxic == bool(labels[r.doc_id][2]) for r in found.collect() if r.doc_id >= 800]
    assert len(right) == 400 and sum(right) >= 396


def test_odd_rows(spark):
    docs, labels = corpus(300, 2)
    docs += [(1000, None), (1001, ""), (None, "zog vex"), (1, docs[1][1])]
    labels += [(None, 1, 1), (5, None, None), (9999, 1, 0)]
    out = classify(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, LABELS)).collect()
    assert len(out) == len(docs) and all(0 <= r.toxic <= 1 and 0 <= r.quality <= 1 for r in out)
    assert [r.toxic > 0.5 for r in out if r.doc_id is None] == [True]


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "zog")], "doc_id long, text string")
    assert [r.toxic for r in toxic_documents(docs, spark.createDataFrame([], LABELS)).collect()] == [False]
    assert [r.toxic for r in toxic_documents(docs, spark.createDataFrame([(1, 1, 0)], LABELS)).collect()] == [False]
    assert toxic_documents(docs.limit(0), spark.createDataFrame([], LABELS)).collect() == []
