import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weekmart.llm.language_model import score_texts


def test_counts_and_held_out_gain(spark):
    rng = random.Random(4)
    tongues = [[f"{a}{i}{b}" for i in range(60)] for a, b in (("k", "en"), ("t", "eau"), ("r", "ión"))]
    rows = [(i, " ".join(rng.choice(tongues[i % 3]).upper() if rng.random() < 0.1 else rng.choice(tongues[i % 3]) for _ in range(rng.randrange(1, 60)))) for i in range(2400)]
    rows += [(5000, None), (5001, ""), (5002, "unseenword"), (None, "k1en")]
    out = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 4 == 2).collect()
    fold = lambda t: [w.encode().lower() for w in (t or "").split()]
    training = [fold(t) for i, t in rows if i is None or i % 4 != 2]
    counts = Counter(w for text in training for w in text) + Counter({"end": len(training)})
    total = sum(counts.values())
    texts = dict(rows)
    assert len(out) == len(rows)
    for r in out:
        tokens = [*fold(texts[r.doc_id]), "end"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens))
        assert r.score < 0
    unseen = [r for r in out if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.2 * sum(r.n_tokens for r in unseen)


def test_empty_and_all_held_out(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), F.lit(False)).collect() == []
    (r,) = score_texts(spark.createDataFrame([(1, "a b")], schema), F.lit(True)).collect()
    assert (r.n_tokens, r.n_known, r.train_tokens) == (3, 0, 0) and math.isfinite(r.score)
