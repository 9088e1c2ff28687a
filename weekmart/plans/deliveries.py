"""Delivery-level views: quarantine, per-file summaries, restatements and late weeks.

All of them read the per-(key, file) groups of ``keyed.delivery_groups``, so the
staged rows are shuffled once on the business key and every later step works
on at most one row per key and file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekmart.operators.casting import failures_by_column, stage
from weekmart.operators.keyed import CONFLICT, MISSING_KEY, set_aside_rows
from weekmart.plans.profiling import KEY_COLUMNS, union_all
from weekmart.plans.staging import KEYS, SPECS
from weekmart.plans.warehouse import Warehouse
from weekmart.sources.tables import SALES, SOURCE_COLUMNS, STORES, TABLES


def quarantine_rows(wh: Warehouse, table: str, conflicts: DataFrame | None = None) -> DataFrame:
    """The staged rows of ``table`` set aside, with their reason (for the quarantine table).

    ``delivered`` holds each row's source columns as they arrived. ``conflicts`` are the
    table's conflicting keys if they are at hand.
    """
    raw = wh.raw.by_name()[table].withColumn("delivered", F.struct(*SOURCE_COLUMNS[table]))
    staged = stage(raw, SPECS[table], carry=("source_file", "landed_at", "delivered"))
    return set_aside_rows(staged, wh.conflicts[table] if conflicts is None else conflicts, KEYS[table])


def write_quarantine(wh: Warehouse, path: str) -> None:
    """Write the rows set aside of each table to a folder of its own under ``path``.

    Conflicting keys are written first. Their size is then known before the landed rows
    are read, and these are shuffled only if the conflicts are too many to send to each task.
    """
    for t in TABLES:
        found = f"{path}/_conflicts/{t}"
        wh.conflicts[t].write.parquet(found)
        conflicts = wh.raw.sales.sparkSession.read.schema(wh.conflicts[t].schema).parquet(found)
        quarantine_rows(wh, t, conflicts).write.parquet(f"{path}/{t}")


def quarantine_worklist(wh: Warehouse) -> DataFrame:
    """Set-aside rows by key and file, with what the warehouse shows for the key instead.

    ``replaced`` by an accepted row of the same or a later delivery, ``stale`` (an
    older row still stands), ``absent`` (no row stands) or ``unkeyed``. A key has one
    group for each delivery that names it, so its conflicts are gathered in one row.
    """
    frames = []
    for t in TABLES:
        key, groups = KEYS[t], wh.groups[t]
        at = F.when(F.col("reason").isNull(), F.col("landed_at"))
        aside = F.when(F.col("reason") == CONFLICT, F.struct("source_file", "landed_at", "rows"))
        conflicts = (groups.where(F.col("reason").isNull() | (F.col("reason") == CONFLICT)).groupBy(*key)
                     .agg(F.max(at).alias("accepted_at"), F.collect_list(aside).alias("aside"))
                     .select(*key, "accepted_at", F.inline("aside"), F.lit(CONFLICT).alias("reason")))
        state = (F.when(F.col("accepted_at") >= F.col("landed_at"), "replaced")
                 .when(F.col("accepted_at").isNotNull(), "stale").otherwise("absent"))
        unkeyed = groups.where(F.col("reason") == MISSING_KEY).withColumn("state", F.lit("unkeyed"))
        columns = [*key, "source_file", "reason", "landed_at", "rows", "state"]
        frames.append(conflicts.withColumn("state", state).select(columns).unionByName(unkeyed.select(columns))
                      .withColumn("table_name", F.lit(t)))
    return union_all(frames).select("table_name", "source_file", "store_id", "dept_id", "store_date", "reason",
                                    "landed_at", "rows", "state")


def quarantine_summary(wh: Warehouse) -> DataFrame:
    frames = []
    for t in TABLES:
        g = wh.groups[t].where(F.col("reason").isNotNull())
        frames.append(g.groupBy("source_file", "reason").agg(
            F.sum("rows").alias("rows"),
            F.count_if(F.col("reason") == CONFLICT).alias("keys"),
        ).select(F.lit(t).alias("table_name"), "source_file", "reason", "rows", "keys"))
    return union_all(frames)


def delivery_summary(wh: Warehouse) -> DataFrame:
    """Per delivery file: rows, exact repeats, accepted, set aside, cast failures, weeks covered."""
    frames = []
    for t in TABLES:
        raw = wh.raw.by_name()[t]
        cols = [*SOURCE_COLUMNS[t], "source_file", "landed_at"]
        # Exact repeats: rows minus distinct raw rows, per file (nulls equal).
        repeats = (raw.groupBy(*cols).agg(F.count("*").alias("_n"))
                   .groupBy("source_file", "landed_at")
                   .agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias("repeated_rows")))
        has_date = "store_date" in KEYS[t]
        week = F.when(F.col("reason").isNull(), F.col("store_date")) if has_date else F.lit(None).cast("date")
        per_file = wh.groups[t].groupBy("source_file").agg(
            F.sum(F.when(F.col("reason").isNull(), F.col("rows")).otherwise(0)).alias("accepted_rows"),
            F.sum(F.when(F.col("reason").isNotNull(), F.col("rows")).otherwise(0)).alias("set_aside_rows"),
            F.sum("bad_rows").alias("cast_failure_rows"),
            F.min(week).alias("first_week"), F.max(week).alias("last_week"),
        )
        frames.append(repeats.join(per_file, "source_file", "left").select(
            F.lit(t).alias("table_name"), "source_file", "landed_at", "rows", "repeated_rows",
            F.col("accepted_rows").cast("bigint"), F.col("set_aside_rows").cast("bigint"),
            F.col("cast_failure_rows").cast("bigint"), "first_week", "last_week"))
    return union_all(frames)


def _sales_history(wh: Warehouse) -> DataFrame:
    """Accepted sales rows with the previous accepted row of the same key (by landing)."""
    key = KEYS[SALES]
    w = Window.partitionBy(*key).orderBy("landed_at", "source_file")
    return (wh.accepted[SALES]
            .withColumn("_prev_sales", F.lag("store_weekly_sales").over(w))
            .withColumn("_seq", F.row_number().over(w)))


def restatement_audit(wh: Warehouse) -> DataFrame:
    h = _sales_history(wh)
    restated = F.col("_seq") > 1
    changed = restated & ~F.col("store_weekly_sales").eqNullSafe(F.col("_prev_sales"))
    delta = F.when(changed, F.col("store_weekly_sales") - F.col("_prev_sales"))
    return h.groupBy("source_file", "landed_at").agg(
        F.count("*").alias("keys"),
        F.count_if(restated).alias("restated_keys"),
        F.count_if(changed).alias("changed_keys"),
        F.sum(delta).cast("decimal(29,2)").alias("net_change"),
    )


def late_arrivals(wh: Warehouse) -> DataFrame:
    """Sales weeks holding keys that first arrived after the delivery covering their quarter."""
    acc = wh.accepted[SALES]
    quarter = F.concat(F.year("store_date").cast("string"), F.lit("q"), F.quarter("store_date").cast("string"))
    files = (wh.raw.sales.select("source_file", "landed_at").distinct()
             .withColumn("quarter", F.regexp_extract("source_file", r"([0-9]{4}q[1-4])", 1))
             .where(F.col("quarter") != "")
             .groupBy("quarter").agg(F.min("landed_at").alias("covering_at")))
    first = acc.groupBy(*KEYS[SALES]).agg(F.min("landed_at").alias("first_at"))
    flagged = first.withColumn("quarter", quarter).join(files, "quarter", "left")
    late = F.col("covering_at").isNotNull() & (F.col("first_at") > F.col("covering_at"))
    return (flagged.groupBy("store_date").agg(F.count_if(late).alias("late_keys"), F.count("*").alias("keys"))
            .where(F.col("late_keys") > 0)
            .withColumn("late_share", F.col("late_keys") / F.col("keys")))


def first_reported_vs_current(wh: Warehouse) -> DataFrame:
    per_key = wh.accepted[SALES].groupBy(*KEYS[SALES]).agg(
        F.min(F.struct("landed_at", "source_file", "store_weekly_sales")).alias("_first"),
        F.max(F.struct("landed_at", "source_file", "store_weekly_sales")).alias("_cur"),
        F.count("*").alias("_files"))
    out = per_key.groupBy("store_date").agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("_files") > 1).alias("restated_keys"),
        F.sum("_first.store_weekly_sales").cast("decimal(28,2)").alias("first_total"),
        F.sum("_cur.store_weekly_sales").cast("decimal(28,2)").alias("current_total"))
    return out.withColumn("difference", (F.col("current_total") - F.col("first_total")).cast("decimal(29,2)"))


def store_changes_log(wh: Warehouse) -> DataFrame:
    """Each new store and each change of type or size between store-list deliveries."""
    w = Window.partitionBy("store_id").orderBy("landed_at", "source_file")
    h = (wh.accepted[STORES]
         .withColumn("old_type", F.lag("store_type").over(w))
         .withColumn("old_size", F.lag("store_size").over(w))
         .withColumn("_seq", F.row_number().over(w)))
    is_new = F.col("_seq") == 1
    changed = (~F.col("store_type").eqNullSafe(F.col("old_type"))) | (~F.col("store_size").eqNullSafe(F.col("old_size")))
    return h.where(is_new | changed).select(
        "store_id", "source_file", "landed_at", F.when(is_new, "new").otherwise("changed").alias("change"),
        "old_type", F.col("store_type").alias("new_type"), "old_size", F.col("store_size").alias("new_size"))


def orphan_sales(wh: Warehouse) -> DataFrame:
    """Current sales of stores no store list names, per store.

    Sales are reduced to one row per store and department before the anti join
    to the listed stores, so a large store reaches the join as a few rows.
    """
    listed = wh.accepted[STORES].select("store_id").distinct()
    per_pair = wh.current_sales.groupBy("store_id", "dept_id").agg(
        F.count("*").alias("_rows"), F.min("store_date").alias("_first"), F.max("store_date").alias("_last"),
        F.sum("store_weekly_sales").alias("_total"))
    return (per_pair.join(listed, "store_id", "left_anti").groupBy("store_id").agg(
        F.sum("_rows").alias("sales_rows"), F.count("*").alias("departments"),
        F.min("_first").alias("first_date"), F.max("_last").alias("last_date"),
        F.sum("_total").cast("decimal(28,2)").alias("total_sales")))


def cpi_nulls_in_sales_range(wh: Warehouse) -> DataFrame:
    """Whether unpublished CPI and unemployment reach current sales rows, and over which weeks."""
    matched = wh.enriched_full.where("has_context")
    null_cpi = F.col("cpi").isNull()
    rows = matched.agg(
        F.count_if(null_cpi).alias("null_cpi_rows"),
        F.count_if(F.col("unemployment").isNull()).alias("null_unemployment_rows"),
        F.min(F.when(null_cpi, F.col("store_date"))).alias("first_null_cpi_date"),
        F.max(F.when(null_cpi, F.col("store_date"))).alias("last_null_cpi_date"))
    first = wh.current_sales.agg(F.min("store_date")).scalar()
    last = wh.current_sales.agg(F.max("store_date")).scalar()
    weeks = (wh.current_context.where(F.col("cpi").isNull() & F.col("store_date").between(first, last))
             .agg(F.count("*")))
    return rows.withColumn("context_null_cpi_weeks", weeks.scalar())


def duplicate_keys_detail(wh: Warehouse) -> DataFrame:
    """Every declared key held by two or more staged rows, repeats told from conflicts."""
    frames = []
    for t in TABLES:
        key = KEY_COLUMNS[t]
        values = [c.name for c in SPECS[t] if c.name not in key] + ["landed_at"]
        g = (wh.staged[t].groupBy(*key).agg(F.count("*").alias("rows"),
                                             F.count_distinct(F.struct(*values)).alias("distinct_rows"))
             .where(F.col("rows") > 1))
        frames.append(g.select(F.lit(t).alias("table_name"), *[F.col(c) for c in key], "rows", "distinct_rows",
                               (F.col("distinct_rows") > 1).alias("conflicting")))
    out = union_all(frames)
    return out.select("table_name", "store_id", F.col("dept_id").cast("int"), F.col("store_date").cast("date"),
                      "source_file", "rows", "distinct_rows", "conflicting")


def cast_failures_by_column(wh: Warehouse) -> DataFrame:
    return union_all([failures_by_column(wh.raw.by_name()[t], SPECS[t]).select(F.lit(t).alias("table_name"), "*")
                      for t in TABLES])


__all__ = [
    "quarantine_rows", "quarantine_summary", "quarantine_worklist", "delivery_summary", "restatement_audit", "late_arrivals",
    "first_reported_vs_current", "store_changes_log", "orphan_sales", "cpi_nulls_in_sales_range",
    "duplicate_keys_detail", "cast_failures_by_column", "MISSING_KEY",
]
