"""Reviews of current sales: missing weeks, unusual values and like-for-like change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekmart.plans.reports import TOTAL
from weekmart.plans.warehouse import SALES_KEY, STORE_WEEK, Warehouse

# Whole weeks, so that a week meets the same weekday a year before.
YEAR_DAYS = 364


def department_sales_gaps(wh: Warehouse) -> DataFrame:
    """Runs of weeks in which a store reported sales but one of its departments did not.

    A store's weeks are numbered; a gap is a jump in the numbers of a department's own
    weeks. Weeks before a department's first and after its last row are no gap.
    """
    order = Window.partitionBy("store_id").orderBy("store_date")
    weeks = (wh.current_sales.select(*STORE_WEEK).distinct()
             .select(*STORE_WEEK, F.row_number().over(order).alias("week"),
                     F.lag("store_date").over(order).alias("week_before"),
                     F.lead("store_date").over(order).alias("week_after")))
    own = Window.partitionBy("store_id", "dept_id").orderBy("store_date")
    missing = F.lead("week").over(own) - F.col("week") - 1
    return (wh.current_sales.select(*SALES_KEY).join(weeks.hint("shuffle_hash"), STORE_WEEK)
            .select("store_id", "dept_id", F.col("week_after").alias("first_missing"),
                    F.lead("week_before").over(own).alias("last_missing"), missing.cast("bigint").alias("missing_weeks"))
            .where("missing_weeks > 0"))


def unusual_sales(wh: Warehouse, limit: int = 8) -> DataFrame:
    """Sales further from their department's median than ``limit`` times its usual distance.

    The usual distance is the median absolute difference from the median. Both are
    taken in cents, where halves and quarters are exact doubles, so a difference equal
    to the limit is never mistaken for a greater one.
    """
    pair = Window.partitionBy("store_id", "dept_id")
    cents = (F.col("store_weekly_sales") * 100).cast("double")
    away = F.abs(F.col("_cents") - F.col("_typical"))
    return (wh.current_sales.where(F.col("store_weekly_sales").isNotNull())
            .select(*SALES_KEY, "store_weekly_sales", "landed_at", cents.alias("_cents"))
            .withColumn("_typical", F.median("_cents").over(pair))
            .withColumn("_away", away)
            .withColumn("_spread", F.median("_away").over(pair))
            .where(F.col("_away") > limit * F.col("_spread"))
            .select(*SALES_KEY, "store_weekly_sales", (F.col("_typical") / 100).alias("typical_sales"),
                    (F.col("_spread") / 100).alias("spread"), "landed_at"))


def like_for_like_sales(wh: Warehouse) -> DataFrame:
    """Per week, sales against the same week a year before, split by stores trading in both.

    Weeks are listed where both years have sales.
    """
    now = (wh.current_sales.groupBy(*STORE_WEEK).agg(F.sum("store_weekly_sales").alias("sales"))
           .where(F.col("sales").isNotNull()))
    before = now.select("store_id", F.date_add("store_date", YEAR_DAYS).alias("store_date"),
                        F.col("sales").alias("earlier"))
    sales, earlier = F.col("sales"), F.col("earlier")
    both = sales.isNotNull() & earlier.isNotNull()

    def total(value, where):
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast(TOTAL)

    change = (F.col("comparable_sales") - F.col("comparable_earlier")).cast("double")
    return (now.join(before, STORE_WEEK, "full").groupBy("store_date")
            .agg(total(sales, sales.isNotNull()).alias("total_sales"),
                 total(earlier, earlier.isNotNull()).alias("earlier_total"),
                 F.count_if(both).alias("comparable_stores"),
                 total(sales, both).alias("comparable_sales"),
                 total(earlier, both).alias("comparable_earlier"),
                 total(sales, earlier.isNull()).alias("gained_sales"),
                 total(earlier, sales.isNull()).alias("lost_sales"),
                 F.count(sales).alias("_now"), F.count(earlier).alias("_before"))
            .where("_now > 0 and _before > 0")
            .withColumn("comparable_percent", F.try_divide(100 * change, F.col("comparable_earlier").cast("double")))
            .drop("_now", "_before"))
