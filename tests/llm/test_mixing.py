from collections import Counter

import pytest

from weekmart.llm import mixing
from weekmart.llm.mixing import mixed_documents, sharded_documents, words_taken


def shares(sizes, weights, most=3):
    """Targets by raising everybody's share in turn until the capped ones are known."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        free = {s: weight[s] for s in names if s not in capped}
        over = {s: most * sizes[s] for s in free if left * free[s] / sum(free.values()) > most * sizes[s]}
        if not over:
            return capped | {s: left * w / sum(free.values()) for s, w in free.items()}
        capped |= over


def corpus():
    rows = []
    for i in range(900):
        source = None if i % 11 == 0 else "hot" if i % 3 == 0 else f"s{i % 7}"
        rows.append((i, " ".join(f"w{i}x{k}" for k in range(i % 90)), source, 1))
    return rows + [(1000, None, "s1", 1), (1001, "one", "tiny", 1), (1002, "", "empty", 1)]


def test_sources_meet_their_targets(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    out = {r.doc_id: r for r in words_taken(df).collect()}
    assert len(out) == len(rows)
    sizes, taken, of = Counter(), Counter(), {}
    for doc_id, text, source, _ in rows:
        assert out[doc_id].size == len((text or "").split())
        assert 0 <= out[doc_id].taken <= 3 * out[doc_id].size
        sizes[source] += out[doc_id].size
        taken[source] += out[doc_id].taken
        of[source] = out[doc_id]
    for source, target in shares(sizes, (1, 2, 3)).items():
        assert of[source].target == pytest.approx(target) and of[source].source_size == sizes[source]
        assert abs(taken[source] - target) <= 1
    assert {r.doc_id: r.taken for r in words_taken(df.repartition(7)).collect()} == {k: r.taken for k, r in out.items()}


def test_mixed_documents_hold_the_words_taken(spark):
    df = spark.createDataFrame(corpus(), "doc_id long, text string, source string, n_chars long")
    taken = {r.doc_id: r.taken for r in words_taken(df).collect()}
    texts = {r.doc_id: (r.text or "").split() for r in df.collect()}
    found = Counter()
    for r in mixed_documents(df).collect():
        words = r.text.split()
        assert set(words) <= set(texts[r.doc_id]) and words == sorted(words, key=texts[r.doc_id].index)
        assert r.n_chars == len(r.text)
        found[r.doc_id] += len(words)
    assert found == Counter({k: v for k, v in taken.items() if v})


def test_the_mix_is_dealt_into_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 8000)
    df = spark.createDataFrame(corpus(), "doc_id long, text string, source string, shard long")
    rows = sharded_documents(df).collect()
    shards = {r.shard for r in rows}
    assert shards == set(range(-(-sum(len(r.doc.text.split()) for r in rows) // 8000))) and len(shards) > 3
    assert all({r.shard for r in rows if r.doc.source == source} == shards for source in ("hot", "s1"))
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns and Counter(mixed.collect()) == Counter(r.doc for r in rows)
    assert {name.split("/shard=")[1].split("/")[0] for name in mixed.inputFiles()} == {str(s) for s in shards}


def test_a_written_table_is_mixed_without_a_copy(spark, tmp_path):
    rows = corpus() + [(1, "a b c", "x", 1)] * 3 + [(None, "a b c", "x", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, row long").repartition(3).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs").select("doc_id", "text", "source", "row")
    mixed = sharded_documents(docs, written=True)
    assert any(str(tmp_path) in name for name in mixed.inputFiles())
    taken = words_taken(docs).groupBy("doc_id").sum("taken").collect()
    words = Counter()
    for r in mixed.collect():
        words[r.doc.doc_id] += len(r.doc.text.split())
    assert words == Counter({doc_id: n for doc_id, n in taken if n})


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, source string"
    assert words_taken(spark.createDataFrame([], schema)).collect() == []
    assert mixed_documents(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (None, "d", None), (1, None, "x"), (1, None, "x")]
    out = words_taken(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 5 and sum(r.taken for r in out) == 7
