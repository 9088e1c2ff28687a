from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk int, pieces string, carried int"


def story(name, words=120):
    return " ".join(f"{name}{k}" for k in range(words))


def corpus():
    """Made-up documents; those with a doc_id below 40 hold words that the labels call toxic."""
    texts = {i: ("vile scum " if i < 40 else "kind ") + story(f"d{i}x") for i in range(160)}
    texts |= {200: texts[100], 201: texts[101] + " more",                  # an exact and a near copy
              202: "start " + story("d102x", 60) + " " + story("new"),      # a passage of another document
              203: "", 204: None, 205: " \n\t", 206: story("long", 30_000)}
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), i, "x", None) for i, t in texts.items()]
    return rows + [(None, story("nameless"), None, None, None, None, None, None)] * 2


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i < 40)) for i in range(0, 160, 2)] + [(None, 1, 1), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet")


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


EVERY = Counter(r[0] for r in corpus())


def test_toxic_documents_go(spark, docs, base):
    kept = pipeline.drop_toxic(spark, docs, base)
    assert kept.columns == docs.columns
    assert ids(kept) == EVERY - Counter(range(40))


def test_one_near_duplicate_stays(spark, docs, base):
    kept = pipeline.drop_near_duplicates(spark, docs, base)
    assert kept.columns == docs.columns
    assert ids(kept) == EVERY - Counter([200, 201])


def test_repeated_passages_go(spark, docs, base):
    kept = pipeline.drop_repeated_passages(spark, docs, base)
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == set(EVERY) - {200}
    assert rows[202].text == "start " + story("new") and rows[202].n_chars == len(rows[202].text)
    assert (rows[202].chunk, rows[202].pieces, rows[202].carried) == (202, "x", None)
    assert rows[100].text == corpus()[100][1] and rows[204].text is None and rows[205].text == " \n\t"


def test_mix_counts_each_row_on_its_own(spark, docs, base):
    few = docs.where("doc_id is null or doc_id between 50 and 60")
    mixed = pipeline.mix(spark, few, base)
    assert mixed.columns == docs.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert abs(words - sum(len(r.text.split()) for r in few.collect())) <= 2
    alone = docs.where("doc_id is null")
    assert [r.text for r in pipeline.mix(spark, alone, base).collect()] == [story("nameless")] * 2


def test_stages_take_an_empty_table(spark, docs, base):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), base).collect() == []


def test_all_stages_together(spark, base):
    packed = pipeline.run(spark, base)
    found = ids(packed)
    assert not set(found) & {*range(40), 200, 201}
    assert packed.where("length > 4096 or offset <> 0").count() == 0
    assert None in found and 206 in found
