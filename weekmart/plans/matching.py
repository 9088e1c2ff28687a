"""Stores whose weekly sales move alike."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekmart.plans.warehouse import Warehouse
from weekmart.sources.workspace import new_run_dir

MATCHES = "store_id int, matched_store_id int, correlation double, common_weeks long"
# Stores compared with a whole block by one matrix product.
AT_ONCE = 128


def _table(stores: pd.DataFrame, weeks: np.ndarray) -> np.ndarray:
    """One row of sales for each store, one column for each week; NaN where a store has no sales."""
    sales = np.full((len(stores), len(weeks)), np.nan)
    for row, (days, values) in enumerate(zip(stores["days"], stores["sales"])):
        sales[row, np.searchsorted(weeks, days)] = values
    return sales


def _best(store: np.ndarray, others: np.ndarray, least_weeks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of ``others`` that qualify as matches of ``store``, with their correlations and common weeks."""
    seen = ~np.isnan(store)
    here, there = store[seen], others[:, seen]
    common = ~np.isnan(there)
    weeks = common.sum(axis=1)
    rows = np.flatnonzero(weeks >= least_weeks)
    common, weeks = common[rows], weeks[rows]
    x, y = np.where(common, here, np.nan), there[rows]
    if len(rows):
        varied = (np.nanmax(x, axis=1) > np.nanmin(x, axis=1)) & (np.nanmax(y, axis=1) > np.nanmin(y, axis=1))
        rows, weeks, x, y = rows[varied], weeks[varied], x[varied], y[varied]
    x = np.nan_to_num(x - np.nansum(x, axis=1, keepdims=True) / weeks[:, None])
    y = np.nan_to_num(y - np.nansum(y, axis=1, keepdims=True) / weeks[:, None])
    together = (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))
    return rows, np.clip(together, -1, 1), weeks


def _likely(stores: np.ndarray, others: np.ndarray, least_weeks: int, k: int) -> np.ndarray:
    """For each row of ``stores``, which rows of ``others`` can be among its ``k`` best matches.

    Correlations come from matrix products over all weeks, as sums of centred sales. These lose
    digits where the common weeks vary little, so each has a bound of its error; a pair without
    a useful bound counts as likely.
    """
    def parts(sales: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = ~np.isnan(sales)
        centred = np.where(held, sales, 0) - held * (np.nansum(sales, axis=1) / np.maximum(held.sum(axis=1), 1))[:, None]
        largest = np.abs(centred).max(axis=1, keepdims=True)
        return held.astype(float), centred / np.where(largest > 0, largest, 1)

    (held, x), (also, y) = parts(stores), parts(others)
    weeks = held @ also.T
    n = np.maximum(weeks, 1)
    sum_x, sum_y, square_x, square_y = x @ also.T, held @ y.T, (x * x) @ also.T, held @ (y * y).T
    left_x, left_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
    # Where less than a millionth of the squares is left, too few digits are.
    clear = (left_x > 1e-6 * square_x) & (left_y > 1e-6 * square_y)
    spread = np.sqrt(np.where(clear, left_x * left_y, 1))
    together = (x @ y.T - sum_x * sum_y / n) / spread
    lost = np.where(clear, square_x / np.where(clear, left_x, 1) + square_y / np.where(clear, left_y, 1), 0)
    error = 1e-9 + 8 * (x.shape[1] + 8) * np.finfo(float).eps * lost
    enough = weeks >= least_weeks
    if len(others) > k:
        least = np.partition(np.where(enough & clear, together - error, -np.inf), -k, axis=1)[:, -k, None]
        return enough & (~clear | (together + error >= least))
    return enough


def matched_stores(wh: Warehouse, k: int = 10, least_weeks: int = 52, block: int = 2048) -> DataFrame:
    """For each store, the ``k`` others whose weekly sales correlate most with its own.

    Every pair of stores counts that has ``least_weeks`` common weeks and varied sales in
    them. Stores are dealt to blocks of about ``block``, each pair of blocks is compared in
    one task and keeps ``k`` matches for each store; a store is one row of at most a few
    hundred weeks. Matrix products find the likely matches, which are then compared one by one. Correlations are compared at 9 decimal places, ties go to the smaller id.
    """
    weekly = (wh.current_sales.where("store_weekly_sales is not null").groupBy("store_id", "store_date")
              .agg(F.sum("store_weekly_sales").cast("double").alias("sales")))
    week = F.struct(F.unix_date("store_date").alias("day"), "sales")
    series = (weekly.groupBy("store_id").agg(F.array_sort(F.collect_list(week)).alias("weeks"))
              .select("store_id", F.col("weeks.day").alias("days"), F.col("weeks.sales").alias("sales")))
    # Written once, since both sides of the comparison and the number of blocks need it.
    spark = series.sparkSession
    path = f"{new_run_dir(spark, 'store_series')}/series"
    series.write.parquet(path)
    series = spark.read.schema(series.schema).parquet(path)
    blocks = series.count() // block + 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("store_id"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    sides = (dealt.select(F.col("block").alias("own"), every.alias("other"), F.lit(True).alias("asks"), *series.columns)
             .unionByName(dealt.select(every.alias("own"), F.col("block").alias("other"), F.lit(False).alias("asks"), *series.columns)))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        stores, others = both[both["asks"]], both[~both["asks"]]
        found: list[tuple[np.ndarray, ...]] = []
        if len(stores) and len(others):
            weeks = np.unique(np.concatenate([*stores["days"], *others["days"]]))
            sales, ids = _table(others, weeks), others["store_id"].to_numpy()
            for i in range(0, len(stores), AT_ONCE):
                now = stores.iloc[i : i + AT_ONCE]
                asking = _table(now, weeks)
                # One more than k, since a store is its own best match.
                for store, values, likely in zip(now["store_id"], asking, _likely(asking, sales, least_weeks, k + 1)):
                    near = np.flatnonzero(likely & (ids != store))
                    rows, together, common = _best(values, sales[near], least_weeks)
                    matched = ids[near[rows]]
                    best = np.lexsort((matched, -together.round(9)))[:k]
                    found.append((np.full(len(best), store), matched[best], together[best], common[best]))
        columns = map(np.concatenate, zip(*found)) if found else [[]] * 4
        return pd.DataFrame(dict(zip(["store_id", "matched_store_id", "correlation", "common_weeks"], columns)))

    pairs = sides.groupBy("own", "other").applyInPandas(compare, MATCHES)
    place = F.row_number().over(Window.partitionBy("store_id").orderBy(F.round("correlation", 9).desc(), "matched_store_id"))
    return pairs.withColumn("place", place).where(F.col("place") <= k).select(
        "store_id", "place", "matched_store_id", "correlation", "common_weeks")
