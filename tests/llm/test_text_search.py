import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from weekmart.llm.text_search import FREQUENT, Shard, similar_documents, term_counts


def brute_force(rows, k):
    bags = {i: Counter(re.findall(r"[a-zé]+", (t or "").lower())) for i, t in rows}
    held = Counter(w for bag in bags.values() for w in bag)
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    rarity = {w: math.log(1 + (len(bags) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    out = {}
    for q in bags:
        if q % 10:
            continue
        scores = {i: sum(n * rarity[w] * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * sum(b.values()) / mean)) for w, n in bags[q].items() if w in b) for i, b in bags.items()}
        out[q] = sorted((round(s, 9) for s in scores.values() if s > 0), reverse=True)[:k], scores
    return out


def test_same_scores_as_scoring_every_document(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 5))) for _ in range(400)]
    rows = [(i, " ".join(words[min(int(rng.expovariate(0.02)), 399)] + rng.choice(["", ",", "."]) for _ in range(rng.randrange(0, 80)))) for i in range(500)]
    rows += [(i + 500, rows[i][1]) for i in range(30)] + [(1000, None), (1010, " .")]
    found = defaultdict(list)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for r in similar_documents(df, F.col("doc_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    expected = brute_force(rows, 7)
    assert set(found) == {q for q, (best, _) in expected.items() if best}
    for q, own in found.items():
        best, scores = expected[q]
        assert [r.rank for r in own] == list(range(1, len(best) + 1))
        assert [r.score for r in own] == pytest.approx(best)
        assert all(scores[r.doc_id] == pytest.approx(r.score) for r in own)
        assert [(-r.score, r.doc_id) for r in own] == sorted((-r.score, r.doc_id) for r in own)


def test_every_term_of_a_long_document_counts(spark):
    # Each of the 200 distinct terms leads to one other document; waa occurs twice in the query.
    rows = [(0, " ".join(f"w{chr(97 + i // 20)}{chr(97 + i % 20)}" for i in range(200)) + " waa")]
    rows += [(i + 1, word) for i, word in enumerate(rows[0][1].split()[:200])]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") == 0, k=300).orderBy("rank").collect()
    assert [r.doc_id for r in found] == list(range(201))
    assert found[1].score > 1.5 * found[2].score


def test_empty_table_and_rows_without_an_id(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    rows = [(None, "a"), (1, "a b"), (1, "a b"), (2, None)]
    out = similar_documents(spark.createDataFrame(rows, schema), F.col("doc_id") == 1).collect()
    assert {r.doc_id for r in out} == {1}


def test_lists_of_common_words_are_not_read_for_each_query():
    rng = random.Random(3)
    words = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(300)]
    texts = [" ".join(words[min(int(rng.expovariate(0.03)), 299)] for _ in range(60)) for _ in range(2000)]
    found = list(term_counts(pa.chunked_array([texts])))
    asked = np.unique(np.concatenate([codes for codes, _, _ in found]))
    index = Shard(pa.table({"doc_id": range(2000), "text": texts}), asked, 60.0)
    assert np.diff(index.lists).max() <= FREQUENT * 2000
    queries = [(np.searchsorted(asked, codes), times.astype(float)) for codes, times, _ in found[:50]]
    for (terms, weights), (ids, scores) in zip(queries, index.best(queries, 5), strict=True):
        asks = dict(zip(asked[terms], weights, strict=True))
        every = [sum(asks.get(c, 0) * n * 2.2 / (n + 1.2) for c, n in zip(codes, times, strict=True)) for codes, times, _ in found]
        assert ids.tolist() == sorted(range(2000), key=lambda i: (-round(every[i], 9), i))[:5]
        assert scores == pytest.approx([every[i] for i in ids])
