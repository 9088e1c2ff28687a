import numpy as np
import pytest

from weekmart.llm.neighbours import hilbert_keys, nearest, ranges_beside


@pytest.mark.parametrize(("axes", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_every_cell_in_single_steps(axes, bits):
    cells = np.indices([1 << bits] * axes).reshape(axes, -1).T
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_scores_and_order(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 1.5, (1500, 1))
    x[100:140] = x[7]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = nearest(df, df.where("id % 20 = 0"), k=10).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        scores = x @ x[q]
        assert own["rank"].tolist() == list(range(1, 11)) and q not in set(own["id"])
        assert own["score"].to_numpy() == pytest.approx(scores[own["id"]])
        assert list(zip(-own["score"], own["id"])) == sorted(zip(-own["score"], own["id"]))
        hits += (own["score"] >= np.sort(np.delete(scores, q))[-10] - 1e-9).sum()
    assert found["query_id"].nunique() == 75 and hits / 750 >= 0.9


def test_copies_are_found_from_every_range(spark):
    # A third of the vectors are copies of one; the queries lie around it.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 24))
    x[:500] = x[0]
    asked = x[0] + rng.normal(size=(200, 24)) * 0.5
    df, queries = (spark.createDataFrame([(i + first, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<double>") for first, rows in ((0, x), (5000, asked)))
    found = nearest(df, queries, k=10).toPandas()
    least = np.sort(asked @ x.T, axis=1)[:, -10]
    assert (found["score"] >= least[found["query_id"] - 5000] - 1e-9).sum() >= 0.99 * 2000


def test_empty_ranges_are_passed_over():
    assert sorted(ranges_beside(2, [20, 20, 20, 20, 20], 1)) == [1, 2, 3]
    assert sorted(ranges_beside(3, [20, 40, 0, 20, 20], 1)) == [1, 3, 4]
    assert sorted(ranges_beside(2, [20, 40, 0, 20, 20], 1)) == [1, 3]
    assert sorted(ranges_beside(3, [5, 80, 5, 5, 5], 1)) == [0, 1, 2, 3, 4]
    assert ranges_beside(0, [7], 1) == [0]


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (8, [0.5, 0.5]), (9, [])]
    df = spark.createDataFrame(rows, "id long, vector array<float>")
    assert [(r["query_id"], r["rank"], r["id"], r["score"]) for r in nearest(df, df.where("id in (0, 3, 7)")).orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 8, 0.5)]
    assert nearest(df.limit(0), df).collect() == []
