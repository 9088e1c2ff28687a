"""Sales reports over the star and over store-weeks.

Department-row reports read ``Warehouse.star`` (one row per current store,
department and week). Context and markdown reports read ``Warehouse.store_weeks``
(one row per store-week), because a store-week's context repeats on every
department row and summing it there would multiply it by the department count.

All grouping is Spark's hash aggregation with partial (map-side) aggregation,
so a store holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekmart.functions.parsing import band
from weekmart.plans.warehouse import CONTEXT_VALUES, MARKDOWNS, Warehouse

TOTAL = "decimal(28,2)"
CHANGE = "decimal(29,2)"


def measures(star: DataFrame) -> list[Column]:
    """Row count, total of non-null sales, and their mean as a double.

    ``star`` has a row for each sales record, or sums over several with their number in
    ``records`` and the number of those with a value in ``valued``.
    """
    total = F.sum("store_weekly_sales").cast(TOTAL)
    summed = "records" in star.columns
    return [
        (F.sum("records") if summed else F.count("*")).alias("sales_rows"),
        total.alias("total_sales"),
        F.try_divide(total.cast("double"), F.sum("valued") if summed else F.count("store_weekly_sales")).alias("mean_sales"),
    ]


def _grouped(star: DataFrame, by: Sequence[Column | str], extra: Sequence[Column] = ()) -> DataFrame:
    return star.groupBy(*by).agg(*extra, *measures(star))


def sales_by_store_holiday(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, ["store_id", "is_holiday"])


def sales_by_temperature_year(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, [band("store_temperature", 10).alias("temperature_band"),
                              F.year("store_date").alias("year")])


def sales_by_store_size(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, ["store_size"], [F.count_distinct("store_id").alias("stores")])


def sales_by_type_month(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, ["store_type", F.month("store_date").alias("month")])


def sales_by_type(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, ["store_type"], [F.count_distinct("store_id").alias("stores")])


def sales_by_calendar(wh: Warehouse) -> DataFrame:
    """Rollup over year, month and week date with a level name per row."""
    rolled = (wh.star.rollup(F.year("store_date").alias("year"), F.month("store_date").alias("month"), "store_date")
              .agg(F.grouping_id().alias("_g"), *measures(wh.star)))
    level = (F.when(F.col("_g") == 0, "date").when(F.col("_g") == 1, "month")
             .when(F.col("_g") == 3, "year").otherwise("total"))
    return rolled.select(level.alias("level"), "year", "month", "store_date", "sales_rows", "total_sales", "mean_sales")


def sales_by_cpi(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, [band("cpi", 5).alias("cpi_band")])


def sales_by_department(wh: Warehouse) -> DataFrame:
    return _grouped(wh.star, ["dept_id"], [F.count_distinct("store_id").alias("stores")])


def sales_by_type_size(wh: Warehouse) -> DataFrame:
    """Cube of store type and size band of 50,000, told apart by ``grouping``."""
    return (wh.star.cube("store_type", band("store_size", 50000).alias("size_band"))
            .agg(F.grouping_id().cast("int").alias("grouping"), *measures(wh.star))
            .select("grouping", "store_type", "size_band", "sales_rows", "total_sales", "mean_sales"))


def department_share_by_type(wh: Warehouse) -> DataFrame:
    """Each department's share of its store type's sales, to compare assortment across types.

    The window over store type runs on the aggregated (type, department) rows,
    whose count is bounded by the store-type and department dimensions.
    """
    per_dept = (wh.star.groupBy("store_type", "dept_id")
                .agg(F.count_distinct("store_id").alias("stores"), F.count("*").alias("sales_rows"),
                     F.sum("store_weekly_sales").cast(TOTAL).alias("total_sales")))
    type_total = F.sum("total_sales").over(Window.partitionBy("store_type")).cast(TOTAL)
    return (per_dept.withColumn("type_total_sales", type_total)
            .withColumn("share", F.when(F.col("type_total_sales") != 0,
                                        F.col("total_sales").cast("double") / F.col("type_total_sales").cast("double")))
            .select("store_type", "dept_id", "stores", "sales_rows", "total_sales", "type_total_sales", "share"))


def _rank_order(total: str, tie: str) -> list[Column]:
    return [F.col(total).desc_nulls_last(), F.col(tie).asc()]


def top_stores(wh: Warehouse, k: int = 10) -> DataFrame:
    """The k stores with the highest total; ties by smaller store id, null totals last.

    Every row of a store shares its type, so the type is carried through the
    aggregation; the top k are taken per task and merged (no global sort).
    """
    per_store = _grouped(wh.star, ["store_id"], [F.max("store_type").alias("store_type")])
    top = per_store.orderBy(*_rank_order("total_sales", "store_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order("total_sales", "store_id"))))
    return ranked.select(F.col("rank").cast("int"), "store_id", "store_type", "total_sales", "sales_rows",
                         "mean_sales")


def top_departments(wh: Warehouse, k: int = 10) -> DataFrame:
    per_dept = _grouped(wh.star, ["dept_id"], [F.count_distinct("store_id").alias("stores")])
    top = per_dept.orderBy(*_rank_order("total_sales", "dept_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order("total_sales", "dept_id"))))
    return ranked.select(F.col("rank").cast("int"), "dept_id", "stores", "total_sales", "sales_rows", "mean_sales")


def top_departments_per_store(wh: Warehouse, k: int = 10, spread: int = 64) -> DataFrame:
    """Within each store, its k departments with the highest total.

    A store may have thousands of departments, so the ranking runs in two
    steps: first within (store, hash bucket of department), keeping k per
    bucket, then within the store over at most ``spread * k`` survivors.
    """
    per_pair = wh.star.groupBy("store_id", "dept_id").agg(
        F.sum("store_weekly_sales").cast(TOTAL).alias("total_sales"), F.count("*").alias("sales_rows"))
    order = _rank_order("total_sales", "dept_id")
    bucket = F.pmod(F.xxhash64("dept_id"), F.lit(spread))
    first = (per_pair.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("store_id", "_bucket").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("store_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "store_id", F.col("rank").cast("int"), "dept_id", "total_sales", "sales_rows")


def _trend(wh: Warehouse, period: Column, period_type: str) -> DataFrame:
    totals = wh.star.groupBy(period.alias("period")).agg(F.sum("store_weekly_sales").cast(TOTAL).alias("total_sales"))
    # One row per period with sales: a few hundred rows at most, ordered in one task.
    w = Window.orderBy("period")
    change = (F.col("total_sales") - F.col("previous_total")).cast(CHANGE)
    return (totals
            .withColumn("previous_period", F.lag("period").over(w).cast(period_type))
            .withColumn("previous_total", F.lag("total_sales").over(w))
            .select("period", "total_sales", "previous_period", "previous_total", change.alias("change"),
                    F.when(F.col("previous_total") != 0,
                           F.col("change").cast("double") * 100.0 / F.col("previous_total").cast("double"))
                    .alias("change_percent")))


def sales_trend_yearly(wh: Warehouse) -> DataFrame:
    return _trend(wh, F.year("store_date"), "int")


def sales_trend_monthly(wh: Warehouse) -> DataFrame:
    return _trend(wh, F.year("store_date") * 100 + F.month("store_date"), "int")


def sales_trend_weekly(wh: Warehouse) -> DataFrame:
    return _trend(wh, F.col("store_date"), "date")


def store_week_summary(wh: Warehouse) -> DataFrame:
    sw = wh.store_weeks
    return sw.select("store_id", "store_date", "departments", F.col("week_sales").cast(TOTAL).alias("week_sales"),
                     "store_type", "store_size", "is_holiday", *CONTEXT_VALUES)


def markdowns_by_year(wh: Warehouse) -> DataFrame:
    totals = [F.sum(F.coalesce(m, F.lit(0))).cast(TOTAL).alias(f"{m}_total") for m in MARKDOWNS]
    out = wh.store_weeks.groupBy(F.year("store_date").alias("year")).agg(F.count("*").alias("store_weeks"), *totals)
    all_md = F.col("markdown1_total")
    for m in MARKDOWNS[1:]:
        all_md = all_md + F.col(f"{m}_total")
    return out.withColumn("markdown_total", all_md.cast(TOTAL))


def markdown_coverage_by_year(wh: Warehouse) -> DataFrame:
    """Per year, how many store-weeks carry each markdown and what share of store-weeks that is.

    Markdowns start well after the first sales week, and the markdown totals
    read a missing markdown as zero; this report shows how much of each year
    those totals actually cover. A store-week with no context row counts as
    having no markdowns.
    """
    counts = [F.count(m).alias(f"{m}_weeks") for m in MARKDOWNS]
    any_md =F.count(F.when(F.greatest(*[F.col(m).isNotNull().cast("int") for m in MARKDOWNS]) == 1, 1))
    out = wh.store_weeks.groupBy(F.year("store_date").alias("year")).agg(
        F.count("*").alias("store_weeks"), *counts, any_md.alias("any_markdown_weeks"))
    shares = [(F.col(f"{m}_weeks") / F.col("store_weeks")).alias(f"{m}_share") for m in MARKDOWNS]
    return out.select("year", "store_weeks", *[f"{m}_weeks" for m in MARKDOWNS], "any_markdown_weeks", *shares,
                      (F.col("any_markdown_weeks") / F.col("store_weeks")).alias("any_markdown_share"))


def fuel_price_by_year(wh: Warehouse) -> DataFrame:
    return wh.store_weeks.groupBy(F.year("store_date").alias("year")).agg(
        F.count("fuel_price").alias("priced_weeks"),
        F.avg(F.col("fuel_price").cast("double")).alias("mean_fuel_price"),
        F.min("fuel_price").alias("min_fuel_price"),
        F.max("fuel_price").alias("max_fuel_price"),
    )


def _holiday_split(sw: DataFrame, by: Sequence[str]) -> DataFrame:
    kept = sw.where(F.col("is_holiday").isNotNull() & F.col("week_sales").isNotNull())
    sales = F.col("week_sales").cast("double")
    out = kept.groupBy(*by).agg(
        F.count_if(F.col("is_holiday")).alias("holiday_weeks"),
        F.avg(F.when(F.col("is_holiday"), sales)).alias("holiday_mean"),
        F.count_if(~F.col("is_holiday")).alias("ordinary_weeks"),
        F.avg(F.when(~F.col("is_holiday"), sales)).alias("ordinary_mean"),
    )
    ratio = F.when(F.col("ordinary_mean") != 0, F.col("holiday_mean") / F.col("ordinary_mean"))
    return out.withColumn("ratio", ratio)


def holiday_comparison(wh: Warehouse) -> DataFrame:
    """Holiday against ordinary store-weeks by mean store-week sales (one row, also when empty)."""
    split = _holiday_split(wh.store_weeks, [])
    return split.select("holiday_weeks", "holiday_mean", "ordinary_weeks", "ordinary_mean", "ratio")


def holiday_lift_by_type(wh: Warehouse) -> DataFrame:
    return _holiday_split(wh.store_weeks, ["store_type"]).select(
        "store_type", "holiday_weeks", "holiday_mean", "ordinary_weeks", "ordinary_mean", "ratio")


def relationship(sw: DataFrame, factors: Sequence[str], target: str = "week_sales") -> DataFrame:
    """Per factor: complete pairs, factor mean, least-squares slope and Pearson correlation.

    Factors are unpivoted to (factor, x, y) rows and aggregated in one grouped
    pass. Slope and correlation are null under two pairs or for a constant side.
    """
    long = sw.select(F.col(target).cast("double").alias("y"),
                     F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).cast("double").alias("x"))
                                        for f in factors])))
    pairs = long.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = pairs.groupBy("factor").agg(
        F.count("*").alias("pairs"),
        F.avg("x").alias("mean_factor"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    names = sw.sparkSession.createDataFrame([(f, i) for i, f in enumerate(factors)], "factor string, _ord int")
    enough = F.col("pairs") >= 2
    slope = F.when(enough & (F.col("_vx") > 0), F.col("_cov") / F.col("_vx"))
    corr = F.when(enough & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                  F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return (F.broadcast(names).join(stats, "factor", "left")
            .select("factor", F.coalesce("pairs", F.lit(0)).alias("pairs"), "mean_factor",
                    slope.alias("slope"), corr.alias("correlation")))


def markdown_relationship(wh: Warehouse) -> DataFrame:
    return relationship(wh.store_weeks, MARKDOWNS)


def context_relationship(wh: Warehouse) -> DataFrame:
    return relationship(wh.store_weeks, ["store_temperature", "fuel_price", "cpi", "unemployment"])


def approx_sales_quantiles_by_type(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of department-week sales per store type.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1 / ``accuracy``) and merges the sketches across tasks.
    """
    s = F.col("store_weekly_sales")
    q = F.percentile_approx(s, [0.25, 0.5, 0.75, 0.95], accuracy)
    out = wh.star.where(s.isNotNull()).groupBy("store_type").agg(F.count("*").alias("rows"), q.alias("_q"))
    return out.select("store_type", "rows", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                              for i, n in enumerate(["p25", "p50", "p75", "p95"])])
