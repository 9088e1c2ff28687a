"""Drivers of sales, forecasts and the report pack."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekmart.plans import outlook
from weekmart.plans.warehouse import MARKDOWNS, Warehouse
from weekmart.sources.tables import load_sources
from weekmart.sources.workspace import new_run_dir

INPUTS = ["store_temperature", "fuel_price", "cpi", "unemployment"]


def store_weeks(spark, factors):
    """Made-up store-weeks: 3 stores of 12 weeks, one without a markdown value."""
    noise = np.random.default_rng(1).normal(size=36)
    table = [(i % 3, float(noise[i] + 50 * (i % 3) + factors[i].sum()), *map(float, factors[i, :4]), None, float(factors[i, 4]), bool(factors[i, 5] > 0))
             for i in range(36)]
    columns = ["week_sales", *INPUTS, *MARKDOWNS[:2]]
    df = spark.createDataFrame(table, "store_id int, " + ", ".join(f"{c} double" for c in columns) + ", is_holiday boolean")
    return df.withColumns({m: F.lit(None).cast("double") for m in MARKDOWNS[2:]})


def test_drivers_equal_a_direct_least_squares_fit(spark):
    factors = np.random.default_rng(2).normal(size=(36, 6))
    weeks = store_weeks(spark, factors)
    x = factors.copy()
    x[:, 5] = x[:, 5] > 0
    x = np.hstack([x, np.eye(3)[np.arange(36) % 3]])
    y = np.array([r["week_sales"] for r in weeks.collect()])
    fit, left, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(left[0] / (36 - 3 - 6) * np.diag(np.linalg.inv(x.T @ x)))
    got = outlook.sales_drivers(SimpleNamespace(store_weeks=weeks)).collect()
    assert [r["factor"] for r in got] == outlook.FACTORS
    assert [r["coefficient"] for r in got] == pytest.approx(fit[:6])
    assert [r["standard_error"] for r in got] == pytest.approx(errors[:6])
    assert {(r["store_weeks"], r["stores"]) for r in got} == {(36, 3)}


@pytest.mark.parametrize("spoil", ["constant", "sum of others"])
def test_drivers_are_null_where_they_are_not_unique(spark, spoil):
    factors = np.random.default_rng(3).normal(size=(36, 6))
    factors[:, 2] = 211.3 + np.arange(36) % 3 if spoil == "constant" else factors[:, 0] + factors[:, 1]
    got = outlook.sales_drivers(SimpleNamespace(store_weeks=store_weeks(spark, factors))).collect()
    assert {(r["coefficient"], r["standard_error"]) for r in got} == {(None, None)}


def test_forecasts_beat_last_year_and_do_not_look_ahead(spark, small):
    wh = Warehouse(load_sources(spark, small)).stored(new_run_dir(spark, "forecast-test"))
    key = ["store_id", "dept_id", "store_date"]
    found = outlook.forecast_weekly_sales(wh).toPandas()
    test, future = found[found.part == "test"], found[found.part == "future"]
    assert not found.duplicated(key).any() and np.isfinite(found.forecast).all()
    assert len(future) and future.actual_sales.isna().all() and future.store_date.min() > test.store_date.max()
    earlier = wh.current_sales.select("store_id", "dept_id", F.date_add("store_date", 364).alias("store_date"), "store_weekly_sales").dropna().toPandas()
    both = test.merge(earlier, on=key)
    actual = both.actual_sales.astype(float)
    assert len(both) >= 500
    assert (both.forecast - actual).abs().sum() < 0.85 * (both.store_weekly_sales.astype(float) - actual).abs().sum()

    cut = wh.current_sales.agg(F.date_sub(F.max("store_date"), 91)).scalar()
    wh.current_sales = wh.current_sales.withColumn("store_weekly_sales", F.when(F.col("store_date") > cut, 1).otherwise(F.col("store_weekly_sales")).cast("decimal(18,2)"))
    again = outlook.forecast_weekly_sales(wh).where("part = 'test'").toPandas()
    same = test.merge(again, on=key)
    assert len(same) == len(test) and (same.forecast_x == same.forecast_y).all()
