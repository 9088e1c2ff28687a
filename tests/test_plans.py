"""Plan checks: built-in expressions only, filters reach the scan, no all-pairs joins."""

import os
import re

from weekmart import jobs
from weekmart.plans import deliveries, reports, review, warehouse
from weekmart.plans.warehouse import Warehouse
from weekmart.sources.tables import SALES, load_sources


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_and_no_cartesian_join(spark, small):
    wh = Warehouse(load_sources(spark, small))
    for build in (reports.sales_by_store_holiday, reports.markdowns_by_year, reports.top_departments_per_store):
        plan = _plan(build(wh))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan
    assert "CartesianProduct" not in _plan(wh.fact)


def test_as_of_filter_is_pushed_to_the_scan(spark, small):
    df = jobs.sales_by_store_holiday_as_of(spark, small)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(landed_at), LessThanOrEqual(landed_at" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(jobs.invalid_dates(spark, small))
    assert "ReadSchema: struct<Date:string>" in plan


def test_fact_year_reads_one_partition(spark, small):
    df = jobs.sales_fact_year(spark, small)
    plan = _plan(df)
    assert "PartitionFilters" in plan and "sales_year" in plan
    assert df.count() > 0
    assert os.path.isdir(spark.conf.get("spark.checkpoint.dir"))


def test_past_and_current_reads_prune_stored_versions(spark, small):
    for read in (jobs.sales_fact_as_of, jobs.current_sales_fact):
        scan = [line for line in _plan(read(spark, small)).splitlines() if "FileScan" in line and "vrsn_start_date" in line]
        assert len(scan) == 1 and "closed_in" in scan[0].split("PartitionFilters: [")[1].split("]")[0]


def test_sales_are_shuffled_once(spark, small):
    wh = Warehouse(load_sources(spark, small))
    assert _plan(wh.current_sales).count("Exchange ") == 1


def test_parts_follow_the_number_of_rows(spark, small, monkeypatch):
    want = reports.sales_by_type(Warehouse(load_sources(spark, small))).collect()
    monkeypatch.setattr(warehouse, "ROWS_PER_PART", 500)
    wh = Warehouse(load_sources(spark, small))
    assert wh.accepted[SALES].rdd.getNumPartitions() >= wh.raw.sales.count() / 500 > 8
    assert _plan(wh.current_sales).count("Exchange ") == 1
    assert sorted(reports.sales_by_type(wh).collect(), key=str) == sorted(want, key=str)


def test_joins_keep_the_parts_of_sales(spark, small, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_PART", 500)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert Warehouse(load_sources(spark, small)).parts == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_parts_grow_before_landed_rows_must_be_sorted(spark, small, monkeypatch):
    monkeypatch.setattr(warehouse, "ROWS_PER_PART", 10)
    wh = Warehouse(load_sources(spark, small))
    rows = wh.raw.sales.count()
    assert rows / 10 > 200 == wh.parts
    monkeypatch.setattr(warehouse, "MOST_ROWS_PER_PART", 10)
    assert Warehouse(load_sources(spark, small)).parts >= rows / 10


def test_store_weeks_are_not_broadcast(spark, small):
    wh = Warehouse(load_sources(spark, small))
    for df in (wh.enriched_full, wh.store_weeks, wh.fact):
        assert not re.search(r"BroadcastHashJoin \[store_id#\d+, store_date#\d+\]", _plan(df))


def test_missing_weeks_are_not_broadcast(spark, small):
    plan = _plan(review.department_sales_gaps(Warehouse(load_sources(spark, small))))
    assert not re.search(r"BroadcastHashJoin \[store_id#\d+, store_date#\d+\]", plan)


def test_landed_rows_are_not_shuffled_to_find_few_conflicts(spark, sample, tmp_path):
    wh = Warehouse(sample)
    deliveries.write_quarantine(wh, str(tmp_path))
    conflicts = spark.read.parquet(f"{tmp_path}/_conflicts/{SALES}")
    assert conflicts.count() == 1
    assert "hashpartitioning" not in _plan(deliveries.quarantine_rows(wh, SALES, conflicts))
    reasons = spark.read.parquet(f"{tmp_path}/{SALES}").groupBy("reason").count().collect()
    assert dict(map(tuple, reasons)) == {"conflict": 2, "missing_key": 2}
