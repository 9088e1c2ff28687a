"""What moves weekly sales, and what the coming weeks may bring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekmart.plans.review import YEAR_DAYS
from weekmart.plans.warehouse import MARKDOWNS, SALES_KEY, STORE_WEEK, Warehouse

FACTORS = ["store_temperature", "fuel_price", "cpi", "unemployment", "markdown_total", "holiday"]
TEST_DAYS = 91


def sales_drivers(wh: Warehouse) -> DataFrame:
    """The effect of each factor on a store's weekly sales with the other factors held fixed.

    Ordinary least squares with a level for each store. Taking each store's mean from
    its values removes the levels, so Spark sums the products of the few columns and
    one row of sums is solved. Coefficients that are not unique are null.
    """
    needed = ["week_sales", "store_temperature", "fuel_price", "cpi", "unemployment", "is_holiday"]
    markdown = sum((F.coalesce(F.col(m), F.lit(0)).cast("double") for m in MARKDOWNS), F.lit(0.0))
    weeks = (wh.store_weeks.dropna(subset=needed)
             .withColumn("markdown_total", markdown).withColumn("holiday", F.col("is_holiday").cast("int")))
    columns = [*FACTORS, "week_sales"]
    store = Window.partitionBy("store_id")
    values = weeks.select("store_id", *[F.col(c).cast("double").alias(c) for c in columns])
    centred = values.select("store_id", *[(F.col(c) - F.avg(c).over(store)).alias(c) for c in columns],
                            *[(F.col(c) * F.col(c)).alias(f"{c}_squared") for c in columns])
    sums = centred.agg(
        F.count("*"), F.count_distinct("store_id"), *[F.sum(f"{c}_squared") for c in columns],
        *[F.sum(F.col(a) * F.col(b)) for a in columns for b in columns]).first()
    rows, stores, size = sums[0], sums[1], len(columns)
    products = np.array(sums[2 + size:], dtype=float).reshape(size, size)
    coefficients, errors = _least_squares(products, np.array(sums[2 : 2 + size], dtype=float), rows - stores - len(FACTORS))
    return weeks.sparkSession.createDataFrame(
        [(f, coefficients[i], errors[i], rows, stores) for i, f in enumerate(FACTORS)],
        "factor string, coefficient double, standard_error double, store_weeks bigint, stores bigint")


def _least_squares(products: np.ndarray, squares: np.ndarray, freedom: int) -> tuple[list, list]:
    """Coefficients and standard errors from the products of centred columns, the target last.

    ``squares`` are the columns' sums of squares before centring: a column whose centred
    share of them is rounding error does not vary.
    """
    none = [None] * (len(products) - 1)
    spread = np.diag(products)[:-1]
    if not np.all(spread > 1e-20 * squares[:-1]):
        return none, none
    scale = np.sqrt(spread)
    scaled = products[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < 1e-11:
        return none, none
    inverse = np.linalg.inv(scaled)
    coefficients = inverse @ (products[:-1, -1] / scale) / scale
    if freedom <= 0:
        return coefficients.tolist(), none
    left = max(products[-1, -1] - coefficients @ products[:-1, -1], 0.0)
    return coefficients.tolist(), (np.sqrt(left / freedom * np.diag(inverse)) / scale).tolist()


def _season(date: str = "store_date") -> Column:
    return F.pmod(F.unix_date(date), F.lit(YEAR_DAYS))


def _forecast(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` weeks with a forecast learned from ``known`` sales.

    A forecast is the department's median week times the season: what all departments
    sold in that week of earlier years, relative to their median weeks. Pairs that
    ``known`` does not hold are left out.
    """
    typical = (known.groupBy("store_id", "dept_id")
               .agg(F.median(F.col("store_weekly_sales").cast("double")).cast("decimal(20,3)").alias("typical")))
    seasons = (known.join(typical, ["store_id", "dept_id"]).groupBy(_season().alias("season"))
               .agg(F.sum("store_weekly_sales").cast("double").alias("sold"), F.sum("typical").cast("double").alias("usual"))
               .select("season", F.when((F.col("usual") > 0) & (F.col("sold") > 0), F.col("sold") / F.col("usual")).alias("lift")))
    return (wanted.join(typical, ["store_id", "dept_id"]).withColumn("season", _season()).join(seasons, "season", "left")
            .withColumn("forecast", F.col("typical").cast("double") * F.coalesce("lift", F.lit(1.0))))


def forecast_weekly_sales(wh: Warehouse) -> DataFrame:
    """Forecasts for weeks with store context but no sales yet, and for the last weeks with sales.

    The ``test`` part forecasts the last 91 days from the sales before them; the
    ``future`` part uses all sales, for the departments tested.
    """
    sales = wh.current_sales.where(F.col("store_weekly_sales").isNotNull()).select(*SALES_KEY, "store_weekly_sales")
    last = sales.agg(F.max("store_date")).scalar()
    held_out = F.col("store_date") > F.date_sub(last, TEST_DAYS)
    test = _forecast(sales.where(~held_out), sales.where(held_out))
    weeks = wh.current_context.where(F.col("store_date") > last).select(*STORE_WEEK)
    coming = test.select("store_id", "dept_id").distinct().join(weeks, "store_id")
    future = _forecast(sales, coming.withColumn("store_weekly_sales", F.lit(None).cast("decimal(18,2)")))
    columns = [*SALES_KEY, F.col("store_weekly_sales").alias("actual_sales"), "forecast"]
    return test.select(F.lit("test").alias("part"), *columns).unionByName(future.select(F.lit("future").alias("part"), *columns))
