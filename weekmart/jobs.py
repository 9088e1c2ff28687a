"""Runnable jobs: each takes a SparkSession and the folder holding the landed tables.

``base`` is any Hadoop URI or local folder with ``store_list.parquet``,
``dept_weekly.parquet`` and ``store_context.parquet``. Every job returns a lazy
DataFrame; jobs that must persist tables (the refresh, the profile, staging)
write them under the session's shared folder first and return what they wrote.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekmart.plans import (
    changes, deliveries, drift, known, matching, outlook, profiling, publishing, quality, refresh, reports, review, sketches, versions)
from weekmart.plans.staging import STAGERS, write_staged
from weekmart.plans.warehouse import Warehouse
from weekmart.sources.tables import CONTEXT, SALES, STORES, load_sources
from weekmart.sources.workspace import new_run_dir, shared_dir

# Instant at which the as-of reads look at the warehouse.
AS_OF = datetime(2021, 1, 1, tzinfo=timezone.utc)
# The sales delivery whose run the change classification inspects.
CHANGES_FILE = "landing/sales/2020q3/dept_weekly_2020q3.csv"
# The sales delivery that is taken back.
WITHDRAWN_FILE = "landing/sales/2020q3/dept_weekly_2020q3.csv"
# The sales delivery merged into the history before it.
MERGE_FILE = "landing/sales/2021q1/dept_weekly_2021q1.csv"
# The store list merged into the dimension as it stood before 2021-07-01.
UPSERT_BEFORE = datetime(2021, 7, 1, tzinfo=timezone.utc)
UPSERT_FILE = "landing/stores/stores_20210701.csv"
# The store list whose view of the store dimension is read back.
STORES_FILE = "landing/stores/stores_20200702.csv"
# The sales year read from the year-partitioned fact.
FACT_YEAR = 2020


def warehouse(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse(load_sources(spark, base))


def _stored(spark: SparkSession, base: str, job: str) -> Warehouse:
    """The warehouse over accepted and current rows written once, for jobs that use many layers."""
    return warehouse(spark, base).stored(new_run_dir(spark, job))


def _write_read(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _staged(spark: SparkSession, base: str, table: str, job: str) -> DataFrame:
    """Write the staged table, check rows in equal rows out, return it."""
    raw = load_sources(spark, base).with_all_columns().by_name()[table]
    return write_staged(raw, STAGERS[table], f"{new_run_dir(spark, job)}/{table}")


# -- staging -------------------------------------------------------------------
def stage_stores(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base, STORES, "stage_stores")


def stage_sales(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base, SALES, "stage_sales")


def stage_store_context(spark: SparkSession, base: str) -> DataFrame:
    return _staged(spark, base, CONTEXT, "stage_store_context")


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Writes every set-aside row with its reason to a quarantine table, returns the counts."""
    wh = warehouse(spark, base)
    deliveries.write_quarantine(wh, new_run_dir(spark, "quarantine"))
    return deliveries.quarantine_summary(wh)


def quarantine_worklist(spark: SparkSession, base: str) -> DataFrame:
    """Writes every set-aside row as delivered, returns what became of each key."""
    wh = warehouse(spark, base)
    deliveries.write_quarantine(wh, new_run_dir(spark, "quarantine"))
    return deliveries.quarantine_worklist(wh)


def delivery_summary(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.delivery_summary(warehouse(spark, base))


def cast_failures_by_column(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.cast_failures_by_column(warehouse(spark, base))


def duplicate_keys_detail(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.duplicate_keys_detail(warehouse(spark, base))


# -- warehouse layers --------------------------------------------------------------
def enrich_sales(spark: SparkSession, base: str) -> DataFrame:
    return warehouse(spark, base).enrich_sales


def sales_star(spark: SparkSession, base: str) -> DataFrame:
    return warehouse(spark, base).star


def store_week_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.store_week_summary(warehouse(spark, base))


def build_date_dim(spark: SparkSession, base: str) -> DataFrame:
    """Write the date dimension, with the check that each date has one holiday flag beside it."""
    wh = warehouse(spark, base)
    dest = new_run_dir(spark, "date_dim")
    quality.holiday_check(wh).write.parquet(f"{dest}/checks")
    return _write_read(wh.date_dim, f"{dest}/date_dim")


def build_store_dim(spark: SparkSession, base: str) -> DataFrame:
    wh = warehouse(spark, base)
    return _write_read(wh.store_dim, f"{new_run_dir(spark, 'store_dim')}/store_dim")


def refresh_warehouse(spark: SparkSession, base: str, dest: str | None = None) -> DataFrame:
    """Rebuild and commit the whole warehouse under ``dest``; return the written fact.

    Without ``dest`` the warehouse gets a new folder. In a folder that holds one, landed
    data no newer than its last run is rejected.
    """
    return refresh.rebuild_warehouse(warehouse(spark, base), dest or new_run_dir(spark, "warehouse"))


def _versions(spark: SparkSession, base: str) -> tuple[DataFrame, Column]:
    """The fact's version history as written to a folder of its own, and the time of its last run."""
    wh = warehouse(spark, base)
    path = f"{new_run_dir(spark, 'history')}/fact"
    refresh.write_versions(wh.fact, path)
    return refresh.read_versions(spark, path), wh.last_run.scalar()


def current_sales_fact(spark: SparkSession, base: str) -> DataFrame:
    """Write the version history, then read the files of open versions."""
    history, last_run = _versions(spark, base)
    return refresh.published(refresh.open_versions(history), last_run)


def sales_fact_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Write the version history, then read a past instant from files that were open then."""
    history, last_run = _versions(spark, base)
    return refresh.published(refresh.versions_at(history, F.lit(AS_OF).cast("timestamp")), last_run)


def sales_fact_year(spark: SparkSession, base: str) -> DataFrame:
    """Commit the warehouse, then read one sales year from its year partitions only."""
    dest = new_run_dir(spark, "warehouse")
    refresh.rebuild_warehouse(warehouse(spark, base), dest)
    return refresh.read_fact_year(spark, dest, FACT_YEAR)


def detect_sales_changes(spark: SparkSession, base: str) -> DataFrame:
    wh = warehouse(spark, base)
    return versions.detect_sales_changes(wh, F.lit(versions.landed_at_of(wh.raw, CHANGES_FILE)).cast("timestamp"))


def upsert_store_dim(spark: SparkSession, base: str) -> DataFrame:
    raw = load_sources(spark, base)
    return versions.upsert_store_dim(raw, F.lit(UPSERT_BEFORE).cast("timestamp"),
                                     F.lit(versions.landed_at_of(raw, UPSERT_FILE)).cast("timestamp"))


def store_dim_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Write the store change history, then read the dimension of a past store list from it."""
    raw = load_sources(spark, base)
    history = _write_read(versions.store_history(Warehouse(raw)), f"{new_run_dir(spark, 'store_history')}/store_history")
    return versions.store_dim_as_of(history, raw, F.lit(versions.landed_at_of(raw, STORES_FILE)).cast("timestamp"))


def merge_sales_delivery(spark: SparkSession, base: str) -> DataFrame:
    raw = load_sources(spark, base)
    t = versions.landed_at_of(raw, MERGE_FILE)
    before = Warehouse(raw.before(F.lit(t).cast("timestamp")))
    history = _write_read(before.fact, f"{new_run_dir(spark, 'merge')}/history")
    return versions.merge_sales_delivery(history, raw, t)


def withdraw_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Commit the warehouse, take back one sales delivery a day later and return the fact."""
    raw, dest = load_sources(spark, base), new_run_dir(spark, "withdrawal")
    refresh.rebuild_warehouse(Warehouse(raw), dest)
    at = refresh.open_store(spark, dest).run.at + timedelta(days=1)
    refresh.withdraw_delivery(spark, raw, dest, WITHDRAWN_FILE, at)
    return refresh.read_fact(spark, dest)


def fact_version_counts(spark: SparkSession, base: str) -> DataFrame:
    return versions.fact_version_counts(warehouse(spark, base))


def refresh_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return versions.refresh_run_summary(warehouse(spark, base))


def sales_by_store_holiday_as_of(spark: SparkSession, base: str) -> DataFrame:
    return versions.sales_by_store_holiday_as_of(load_sources(spark, base), F.lit(AS_OF).cast("timestamp"))


# -- deliveries --------------------------------------------------------------------
def restatement_audit(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.restatement_audit(warehouse(spark, base))


def delivery_drift(spark: SparkSession, base: str) -> DataFrame:
    return drift.delivery_drift(warehouse(spark, base), new_run_dir(spark, "drift"))


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.late_arrivals(warehouse(spark, base))


def first_reported_vs_current(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.first_reported_vs_current(warehouse(spark, base))


def store_changes_log(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.store_changes_log(warehouse(spark, base))


def orphan_sales(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.orphan_sales(warehouse(spark, base))


def cpi_nulls_in_sales_range(spark: SparkSession, base: str) -> DataFrame:
    return deliveries.cpi_nulls_in_sales_range(warehouse(spark, base))


# -- profiling ---------------------------------------------------------------------
def profile_sources(spark: SparkSession, base: str) -> DataFrame:
    """Write the profile to the shared folder, replacing the last one, and return it."""
    dest = f"{shared_dir(spark)}/source_profile"
    profiling.publish_profile(profiling.profile_sources(_stored(spark, base, "profile")), dest)
    return profiling.read_profile(spark, dest)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.null_profile(warehouse(spark, base))


def invalid_dates(spark: SparkSession, base: str) -> DataFrame:
    return profiling.invalid_dates(warehouse(spark, base))


def key_check(spark: SparkSession, base: str) -> DataFrame:
    return profiling.key_check(warehouse(spark, base))


def source_summary(spark: SparkSession, base: str) -> DataFrame:
    return profiling.source_summary(warehouse(spark, base))


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.distinct_counts(warehouse(spark, base))


def approx_distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    """Estimate from sketches kept in the shared folder; only deliveries new since the last call are read."""
    dest = f"{shared_dir(spark)}/delivery_sketches/{hashlib.sha256(base.encode()).hexdigest()}"
    return sketches.approx_distinct_profile(load_sources(spark, base), dest)


def date_ranges(spark: SparkSession, base: str) -> DataFrame:
    return profiling.date_ranges(warehouse(spark, base))


def sales_sign_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.sales_sign_counts(warehouse(spark, base))


def holiday_flag_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.holiday_flag_conflicts(warehouse(spark, base))


def holiday_conflict_rows(spark: SparkSession, base: str) -> DataFrame:
    return profiling.holiday_conflict_rows(warehouse(spark, base))


def store_week_coverage(spark: SparkSession, base: str) -> DataFrame:
    return profiling.store_week_coverage(warehouse(spark, base))


def coverage_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.coverage_counts(warehouse(spark, base))


def holiday_flag_mismatches(spark: SparkSession, base: str) -> DataFrame:
    return profiling.holiday_flag_mismatches(warehouse(spark, base))


def join_audit(spark: SparkSession, base: str) -> DataFrame:
    return profiling.join_audit(warehouse(spark, base))


# -- quality -----------------------------------------------------------------------
def raw_checks(spark: SparkSession, base: str) -> DataFrame:
    return quality.raw_checks(warehouse(spark, base))


def staging_checks(spark: SparkSession, base: str) -> DataFrame:
    return quality.staging_checks(warehouse(spark, base))


def dimension_checks(spark: SparkSession, base: str) -> DataFrame:
    return quality.dimension_checks(warehouse(spark, base))


def fact_checks(spark: SparkSession, base: str) -> DataFrame:
    return quality.fact_checks(warehouse(spark, base))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_report(_stored(spark, base, "quality"))


# -- reports -----------------------------------------------------------------------
def sales_by_store_holiday(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_store_holiday(warehouse(spark, base))


def sales_by_temperature_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_temperature_year(warehouse(spark, base))


def sales_by_store_size(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_store_size(warehouse(spark, base))


def sales_by_type_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_type_month(warehouse(spark, base))


def sales_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_type(warehouse(spark, base))


def sales_by_calendar(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_calendar(warehouse(spark, base))


def sales_by_cpi(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_cpi(warehouse(spark, base))


def sales_by_department(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_department(warehouse(spark, base))


def department_share_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.department_share_by_type(warehouse(spark, base))


def markdowns_by_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.markdowns_by_year(warehouse(spark, base))


def markdown_coverage_by_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.markdown_coverage_by_year(warehouse(spark, base))


def fuel_price_by_year(spark: SparkSession, base: str) -> DataFrame:
    return reports.fuel_price_by_year(warehouse(spark, base))


def top_stores(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_stores(warehouse(spark, base))


def top_departments(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_departments(warehouse(spark, base))


def top_departments_per_store(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_departments_per_store(warehouse(spark, base))


def holiday_comparison(spark: SparkSession, base: str) -> DataFrame:
    return reports.holiday_comparison(warehouse(spark, base))


def holiday_lift_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.holiday_lift_by_type(warehouse(spark, base))


def sales_by_type_size(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_by_type_size(warehouse(spark, base))


def markdown_relationship(spark: SparkSession, base: str) -> DataFrame:
    return reports.markdown_relationship(warehouse(spark, base))


def context_relationship(spark: SparkSession, base: str) -> DataFrame:
    return reports.context_relationship(warehouse(spark, base))


def sales_trend_yearly(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_trend_yearly(warehouse(spark, base))


def sales_trend_monthly(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_trend_monthly(warehouse(spark, base))


def sales_trend_weekly(spark: SparkSession, base: str) -> DataFrame:
    return reports.sales_trend_weekly(warehouse(spark, base))


def approx_sales_quantiles_by_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_sales_quantiles_by_type(warehouse(spark, base))


def publish_reports(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild the warehouse, write the report pack from its tables and return all reports in one."""
    dest = new_run_dir(spark, "reports")
    refresh.rebuild_warehouse(warehouse(spark, base), f"{dest}/warehouse")
    return publishing.publish_reports(spark, f"{dest}/warehouse", f"{dest}/reports")


# -- review and outlook --------------------------------------------------------------
def department_sales_gaps(spark: SparkSession, base: str) -> DataFrame:
    return review.department_sales_gaps(warehouse(spark, base))


def unusual_sales(spark: SparkSession, base: str) -> DataFrame:
    return review.unusual_sales(warehouse(spark, base))


def like_for_like_sales(spark: SparkSession, base: str) -> DataFrame:
    return review.like_for_like_sales(warehouse(spark, base))


def sales_drivers(spark: SparkSession, base: str) -> DataFrame:
    return outlook.sales_drivers(warehouse(spark, base))


def forecast_weekly_sales(spark: SparkSession, base: str) -> DataFrame:
    return outlook.forecast_weekly_sales(_stored(spark, base, "forecast"))


def forecast_inputs_as_known(spark: SparkSession, base: str) -> DataFrame:
    return known.forecast_inputs_as_known(_stored(spark, base, "forecast_inputs"))


def matched_stores(spark: SparkSession, base: str) -> DataFrame:
    return matching.matched_stores(warehouse(spark, base))


def explain_report_changes(spark: SparkSession, base: str) -> DataFrame:
    return changes.explain_report_changes(_stored(spark, base, "report_changes"))
