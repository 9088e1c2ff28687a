"""Taking back deliveries, explaining moved reports, spotting odd deliveries; all rows are made up."""

from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

import numpy as np
import pytest

from weekmart.plans import  matching, reports
from weekmart.plans.warehouse import FACT_KEY, TRACKED


def rows(df):
    return sorted(map(repr, df.collect()))


def state(fact_or_snapshot):
    return rows(fact_or_snapshot.select(*FACT_KEY, *TRACKED))


@pytest.mark.parametrize("block", [3, 100])
def test_matches_equal_pairwise_correlations(spark, block):
    sales = np.random.default_rng(4).integers(1, 1000, size=(60, 9)).astype(float)
    sales[:, 3] = 2 * sales[:, 0]        # moves exactly alike
    sales[:, 4] = 5                      # never varies
    sales[:30, 5] = np.nan               # too few weeks
    sales[:4, 6] = np.nan
    table = [(s, datetime(2020, 1, 1).date().replace(month=1 + w // 28, day=1 + w % 28), float(sales[w, s]))
             for w in range(60) for s in range(9) if not np.isnan(sales[w, s])]
    wh = SimpleNamespace(current_sales=spark.createDataFrame(table, "store_id int, store_date date, store_weekly_sales double"))
    want = []
    for a in range(9):
        partners = []
        for b in set(range(9)) - {a, 4, 5}:
            both = ~np.isnan(sales[:, a] + sales[:, b])
            if a not in (4, 5):
                partners.append((-round(np.corrcoef(sales[both, a], sales[both, b])[0, 1], 9), b, int(both.sum())))
        want += [(a, i, b, n, -r) for i, (r, b, n) in enumerate(sorted(partners)[:4], 1)]
    got = [(r["store_id"], r["place"], r["matched_store_id"], r["common_weeks"], round(r["correlation"], 9))
           for r in matching.matched_stores(wh, k=4, block=block).collect()]
    assert sorted(got) == sorted(want)


def test_matrix_products_leave_few_stores_to_compare_and_none_of_the_best_out():
    rng = np.random.default_rng(1)
    sales = 20_000 + rng.normal(size=(200, 120)).cumsum(axis=1) * 1_000
    sales[rng.random(sales.shape) < 0.2] = np.nan
    sales[5], sales[6, :80], sales[7] = 7.0, 3.0, np.nan
    sales[20:30] = 2 * sales[30:40]
    likely = matching._likely(sales, sales, 52, 6)
    assert likely.mean() < 0.1
    for store, chosen in zip(sales, likely, strict=True):
        rows, together, _ = matching._best(store, sales, 52)
        assert chosen[rows[np.lexsort((rows, -together.round(9)))[:6]]].all()
