"""Source profiling: counts, nulls, keys, ranges, coverage, flag consistency, joins.

Each profile is one wide aggregation per table (one scan, one partial
aggregation), reshaped to rows with ``inline`` where a long form is wanted.
``profile_sources`` gathers every metric into one long table of
``(table_name, metric, column_name, value_long, value_double, value_date)``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekmart.functions.parsing import is_missing, parse_date, percent
from weekmart.plans.staging import SPECS
from weekmart.plans.warehouse import STORE_WEEK, Warehouse
from weekmart.sources.tables import CONTEXT, SALES, STORES, TABLES

DATED = (SALES, CONTEXT)

# Declared keys per delivery, as written in reports.
KEY_COLUMNS = {
    STORES: ["store_id", "source_file"],
    SALES: ["store_id", "dept_id", "store_date", "source_file"],
    CONTEXT: ["store_id", "store_date", "source_file"],
}
GRAIN = {
    STORES: "store per delivery",
    SALES: "store, department and week per delivery",
    CONTEXT: "store and week per delivery",
}

# The columns whose distinct values each measure counts.
DISTINCT = {
    "distinct_stores": ["store_id"],
    "distinct_depts": ["dept_id"],
    "distinct_dates": ["store_date"],
    "store_dept_pairs": ["store_id", "dept_id"],
    "store_weeks": ["store_id", "store_date"],
    "store_week_flags": ["store_id", "store_date", "is_holiday"],
}


def tables_with(columns: Sequence[str]) -> list[str]:
    """The tables that have all of ``columns`` once staged."""
    return [t for t in TABLES if set(columns) <= {c.name for c in SPECS[t]}]


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def staged_columns(table: str) -> list[str]:
    """Staged output columns in order, landing columns included, ``bad_fields`` excluded."""
    return [c.name for c in SPECS[table]] + ["source_file", "landed_at"]


def null_profile(wh: Warehouse) -> DataFrame:
    frames = []
    for t in TABLES:
        cols = staged_columns(t)
        agg = wh.staged[t].agg(F.count("*").alias("_rows"),
                               *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        rows = F.array(*[F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                                  F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
        frames.append(agg.select(F.lit(t).alias("table_name"), "_rows", F.inline(rows))
                      .select("table_name", "ordinal", "column_name", "null_count",
                              percent("null_count", "_rows").alias("null_percent")))
    return union_all(frames)


def invalid_dates(wh: Warehouse) -> DataFrame:
    frames = []
    for t in DATED:
        raw = wh.raw.by_name()[t]
        missing = is_missing("Date")
        frames.append(raw.agg(
            F.count_if(missing).alias("missing_dates"),
            F.count_if(~missing & parse_date("Date").isNull()).alias("unparseable_dates"),
        ).select(F.lit(t).alias("table_name"), "missing_dates", "unparseable_dates",
                 (F.col("missing_dates") + F.col("unparseable_dates")).alias("invalid_dates")))
    return union_all(frames)


def key_check(wh: Warehouse) -> DataFrame:
    """Surplus rows on each declared key (rows minus distinct key tuples, nulls equal)."""
    frames = []
    for t in TABLES:
        key = KEY_COLUMNS[t]
        frames.append(wh.staged[t].agg(
            F.count("*").alias("rows"),
            (F.count("*") - F.count_distinct(F.struct(*key))).alias("surplus_rows"),
        ).select(F.lit(t).alias("table_name"), F.lit(", ".join(key)).alias("key_columns"), "rows", "surplus_rows",
                 F.when(F.col("surplus_rows") == 0, "PASS").otherwise("REVIEW").alias("status")))
    return union_all(frames)


def source_summary(wh: Warehouse) -> DataFrame:
    frames = []
    for t in TABLES:
        frames.append(wh.staged[t].agg(F.count("*").alias("rows")).select(
            F.lit(t).alias("table_name"), "rows", F.lit(", ".join(KEY_COLUMNS[t])).alias("key_columns"),
            F.lit(GRAIN[t]).alias("grain"), F.lit(", ".join(staged_columns(t))).alias("columns")))
    return union_all(frames)


def distinct_counts(wh: Warehouse) -> DataFrame:
    """Distinct stores, departments, weeks, pairs and store-weeks per table.

    A single column counts without nulls; of several, a null is a value like others.
    """
    def count(table: str, columns: list[str]) -> Column:
        if table not in tables_with(columns):
            return F.lit(None).cast("bigint")
        return F.count_distinct(F.struct(*columns) if len(columns) > 1 else F.col(columns[0]))

    return union_all([wh.staged[t].agg(*[count(t, columns).alias(m) for m, columns in DISTINCT.items()])
                     .select(F.lit(t).alias("table_name"), "*") for t in TABLES])


def date_ranges(wh: Warehouse) -> DataFrame:
    return union_all([wh.staged[t].agg(F.min("store_date").alias("first_date"), F.max("store_date").alias("last_date"))
                     .select(F.lit(t).alias("table_name"), "first_date", "last_date") for t in DATED])


def _sign_counts(df: DataFrame, scope: str) -> DataFrame:
    s = F.col("store_weekly_sales")
    return df.agg(F.count_if(s < 0).alias("negative_rows"), F.count_if(s == 0).alias("zero_rows"),
                  F.count_if(s.isNull()).alias("null_rows")).select(F.lit(scope).alias("scope"), "*")


def sales_sign_counts(wh: Warehouse) -> DataFrame:
    return _sign_counts(wh.staged[SALES], "staged").unionByName(_sign_counts(wh.current_sales, "current"))


def holiday_flag_groups(wh: Warehouse) -> DataFrame:
    """Per staged store-week (no null key part): rows by flag value."""
    h = F.col("is_holiday")
    return (wh.staged[SALES].where(F.col("store_id").isNotNull() & F.col("store_date").isNotNull())
            .groupBy(*STORE_WEEK).agg(F.count_if(h).alias("true_rows"), F.count_if(~h).alias("false_rows"),
                                      F.count_if(h.isNull()).alias("null_rows")))


def holiday_conflict_rows(wh: Warehouse) -> DataFrame:
    return holiday_flag_groups(wh).where((F.col("true_rows") > 0) & (F.col("false_rows") > 0))


def holiday_flag_conflicts(wh: Warehouse) -> DataFrame:
    weeks = holiday_conflict_rows(wh).agg(F.count("*").alias("conflict_store_weeks"))
    dates = (holiday_flag_groups(wh).groupBy("store_date")
             .agg(F.sum("true_rows").alias("t"), F.sum("false_rows").alias("f"))
             .agg(F.count_if((F.col("t") > 0) & (F.col("f") > 0))))
    return weeks.withColumn("conflict_dates", dates.scalar())


def store_week_coverage(wh: Warehouse) -> DataFrame:
    """Every accepted store-week of sales or context, tagged both, sales_only or context_only."""
    sales = wh.accepted[SALES].select(*STORE_WEEK).distinct().withColumn("_s", F.lit(True))
    ctx = wh.accepted[CONTEXT].select(*STORE_WEEK).distinct().withColumn("_c", F.lit(True))
    side = (F.when(F.col("_s").isNotNull() & F.col("_c").isNotNull(), "both")
            .when(F.col("_s").isNotNull(), "sales_only").otherwise("context_only"))
    return sales.join(ctx, STORE_WEEK, "full").select(*STORE_WEEK, side.alias("side"))


def coverage_counts(wh: Warehouse) -> DataFrame:
    cov = store_week_coverage(wh)
    side = F.col("side")
    only_ctx = F.when(side == "context_only", F.col("store_date"))
    return cov.agg(F.count_if(side == "both").alias("both_keys"),
                   F.count_if(side == "sales_only").alias("sales_only_keys"),
                   F.count_if(side == "context_only").alias("context_only_keys"),
                   F.min(only_ctx).alias("context_only_first"), F.max(only_ctx).alias("context_only_last"))


def holiday_flag_mismatches(wh: Warehouse) -> DataFrame:
    e = wh.enriched_full.where("has_context")
    a, b = F.col("sales_is_holiday"), F.col("context_is_holiday")
    return e.agg(F.count("*").alias("compared_rows"),
                 F.count_if(F.coalesce(a != b, F.lit(True))).alias("mismatched_rows"),
                 F.count_if(a != b).alias("plain_mismatched_rows"))


def join_audit(wh: Warehouse) -> DataFrame:
    """Rows before and after each many-to-one join, unmatched rows and null probes."""
    def rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    ctx = wh.enriched_full.agg(
        F.count("*").alias("rows_after"),
        F.count_if(~F.col("has_context")).alias("unmatched_rows"),
        F.count_if(F.col("fuel_price").isNull()).alias("null_probe_rows"),
    ).select(F.lit("sales_to_context").alias("relationship"), F.lit("store_id, store_date").alias("key_columns"), "*",
             rows(wh.current_sales).alias("rows_before"))
    pairs = wh.current_sales.select("store_id", "dept_id").distinct()
    stores = wh.current_stores.select("store_id", "store_type", F.lit(True).alias("_m"))
    st = pairs.join(stores, "store_id", "left").agg(
        F.count("*").alias("rows_after"),
        F.count_if(F.col("_m").isNull()).alias("unmatched_rows"),
        F.count_if(F.col("store_type").isNull()).alias("null_probe_rows"),
    ).select(F.lit("store_dept_to_stores").alias("relationship"), F.lit("store_id").alias("key_columns"), "*",
             rows(pairs).alias("rows_before"))
    return ctx.unionByName(st).select("relationship", "key_columns", F.lit("many-to-one").alias("cardinality"),
                                      "rows_before", "rows_after", "unmatched_rows", "null_probe_rows")


# -- long form --------------------------------------------------------------------
_LONG = "struct<table_name:string,metric:string,column_name:string,value_long:bigint,value_double:double,value_date:date>"


def _long(df: DataFrame, table: Column, metrics: Sequence[str], prefix: Column | None = None,
          column: Column | None = None) -> DataFrame:
    """Reshape metric columns of ``df`` to long rows, value placed by its type."""
    types = dict(df.dtypes)
    items = []
    for m in metrics:
        kind = types[m]
        name = F.lit(m) if prefix is None else F.concat(prefix, F.lit("." + m))
        items.append(F.struct(
            table.alias("table_name"), name.alias("metric"),
            (column if column is not None else F.lit(None).cast("string")).alias("column_name"),
            (F.col(m).cast("bigint") if kind in ("bigint", "int") else F.lit(None).cast("bigint")).alias("value_long"),
            (F.col(m).cast("double") if kind == "double" else F.lit(None).cast("double")).alias("value_double"),
            (F.col(m) if kind == "date" else F.lit(None).cast("date")).alias("value_date"),
        ).cast(_LONG))
    return df.select(F.inline(F.array(*items)))


def profile_sources(wh: Warehouse) -> DataFrame:
    """Every profile metric in one long table keyed by table, metric and column."""
    sales = F.lit(SALES)
    tn = F.col("table_name")
    nulls = null_profile(wh)
    parts = [
        _long(nulls, tn, ["null_count", "null_percent"], column=F.col("column_name")),
        _long(invalid_dates(wh), tn, ["missing_dates", "unparseable_dates", "invalid_dates"]),
        _long(key_check(wh), tn, ["surplus_rows"]),
        _long(source_summary(wh), tn, ["rows"]),
        _long(distinct_counts(wh), tn, list(DISTINCT)),
        _long(date_ranges(wh), tn, ["first_date", "last_date"]),
        _long(sales_sign_counts(wh), sales, ["negative_rows", "zero_rows", "null_rows"], prefix=F.col("scope")),
        _long(holiday_flag_conflicts(wh), sales, ["conflict_store_weeks", "conflict_dates"]),
        _long(coverage_counts(wh), sales, ["both_keys", "sales_only_keys", "context_only_keys",
                                           "context_only_first", "context_only_last"]),
        _long(holiday_flag_mismatches(wh), sales, ["compared_rows", "mismatched_rows", "plain_mismatched_rows"]),
        _long(join_audit(wh), sales, ["rows_before", "rows_after", "unmatched_rows", "null_probe_rows"],
              prefix=F.col("relationship")),
    ]
    return union_all(parts)


def publish_profile(profile: DataFrame, dest: str) -> None:
    """Write the profile under ``dest`` and make it the one that ``read_profile`` returns.

    Readers see the previous profile until the new one is whole.
    """
    version = uuid.uuid4().hex
    profile.write.parquet(f"{dest}/version={version}")
    (profile.sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("written_at"))
     .write.mode("append").parquet(f"{dest}/_published"))


def read_profile(spark: SparkSession, dest: str) -> DataFrame:
    """The profile published last under ``dest``."""
    version = spark.read.parquet(f"{dest}/_published").agg(F.max_by("version", "written_at")).first()[0]
    return spark.read.parquet(f"{dest}/version={version}")
