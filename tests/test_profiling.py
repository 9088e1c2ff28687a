"""Profiles and delivery audits of a few made-up deliveries, with the results written by hand."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weekmart import jobs
from weekmart.plans import deliveries, profiling, reports, sketches
from weekmart.plans.warehouse import Warehouse
from weekmart.sources.workspace import new_run_dir

WEEK1, WEEK2 = date(2020, 1, 3), date(2020, 1, 10)


def at(day):
    return F.lit(datetime(2021, 1, day, tzinfo=timezone.utc)).cast("timestamp")


@pytest.fixture
def wh(sample):
    return Warehouse(sample)


def rows(df, *columns):
    """Result rows, sorted; landing times as the day of the month."""
    plain = lambda v: v.day if isinstance(v, datetime) else v
    return sorted((tuple(plain(v) for v in r) for r in df.select(*columns or ["*"]).collect()), key=repr)


def test_nulls_per_column(wh):
    got = rows(profiling.null_profile(wh).where("table_name = 'store_list'"), "ordinal", "column_name", "null_count")
    assert got == [(1, "store_id", 0), (2, "store_type", 0), (3, "store_size", 1), (4, "source_file", 0), (5, "landed_at", 0)]
    sizes = profiling.null_profile(wh).where("column_name = 'store_size'").first()
    assert sizes["null_percent"] == pytest.approx(100 / 3)


def test_dates_keys_and_row_counts(wh):
    assert rows(profiling.invalid_dates(wh)) == [("dept_weekly", 1, 1, 2), ("store_context", 0, 0, 0)]
    assert rows(profiling.key_check(wh), "table_name", "rows", "surplus_rows", "status") == [
        ("dept_weekly", 10, 2, "REVIEW"), ("store_context", 2, 0, "PASS"), ("store_list", 3, 0, "PASS")]
    assert rows(profiling.source_summary(wh), "table_name", "rows", "key_columns") == [
        ("dept_weekly", 10, "store_id, dept_id, store_date, source_file"),
        ("store_context", 2, "store_id, store_date, source_file"), ("store_list", 3, "store_id, source_file")]
    assert rows(profiling.date_ranges(wh)) == [("dept_weekly", WEEK1, WEEK2), ("store_context", WEEK1, WEEK2)]


def test_distinct_counts_exact_and_approximate(spark, wh):
    want = {"dept_weekly": (3, 2, 2, 4, 6, 7), "store_context": (2, None, 2, None, 2, 2), "store_list": (2, None, None, None, None, None)}
    assert {r[0]: tuple(r)[1:] for r in profiling.distinct_counts(wh).collect()} == want
    for r in sketches.approx_distinct_profile(wh.raw, f"{new_run_dir(spark, 'sketch-test')}/kept").collect():
        assert tuple(r)[1:] == pytest.approx(want[r[0]], abs=0.5)


def test_sketches_are_made_once_for_each_delivery(spark, sample):
    dest = f"{new_run_dir(spark, 'sketch-test')}/kept"
    early = sample.without(["2020q2", "s2"])
    assert sketches.keep_sketches(early, dest) == ["2020q1", "c1", "s1"]
    assert sketches.keep_sketches(early, dest) == []
    assert sketches.keep_sketches(sample, dest) == ["2020q2", "s2"]
    sketches.delivery_sketches(early).write.mode("append").parquet(dest)  # as a concurrent update would
    for raw in (sample, early, sample.without(["s1", "s2"])):
        want = {r[0]: tuple(r)[1:] for r in profiling.distinct_counts(Warehouse(raw)).collect()}
        got = {r[0]: tuple(r)[1:] for r in sketches.approx_distinct_profile(raw, dest).collect()}
        assert got == {t: pytest.approx(counts, abs=0.5) for t, counts in want.items()}


def test_sketches_stay_close_on_larger_tables(spark, small):
    want = {r["table_name"]: r.asDict() for r in jobs.distinct_counts(spark, small).fillna(-1).collect()}
    got = {r["table_name"]: r.asDict() for r in jobs.approx_distinct_profile(spark, small).fillna(-1).collect()}
    assert want.keys() == got.keys()
    for table, counts in want.items():
        del counts["table_name"]
        assert {m: got[table][m] for m in counts} == pytest.approx(counts, rel=0.05)


def test_signs_and_holiday_flags(wh):
    assert rows(profiling.sales_sign_counts(wh)) == [("current", 1, 1, 0), ("staged", 2, 1, 1)]
    assert rows(profiling.holiday_conflict_rows(wh)) == [(1, WEEK1, 2, 2, 0)]
    assert rows(profiling.holiday_flag_conflicts(wh)) == [(1, 1)]
    assert rows(profiling.holiday_flag_mismatches(wh)) == [(2, 1, 1)]


def test_coverage_and_joins(wh):
    assert rows(profiling.store_week_coverage(wh)) == [
        (1, WEEK1, "both"), (2, WEEK2, "context_only"), (2, WEEK1, "sales_only"), (3, WEEK2, "sales_only")]
    assert rows(profiling.coverage_counts(wh)) == [(1, 2, 1, WEEK2, WEEK2)]
    audit = profiling.join_audit(wh)
    assert rows(audit, "relationship", "rows_before", "rows_after", "unmatched_rows", "null_probe_rows") == [
        ("sales_to_context", 4, 4, 2, 2), ("store_dept_to_stores", 4, 4, 1, 1)]


def test_a_join_that_multiplies_rows_shows_in_the_audit(wh):
    wh.current_stores = wh.current_stores.unionByName(wh.current_stores.where("store_id = 1"))
    wh.enriched_full = wh.enriched_full.limit(0)
    assert rows(profiling.join_audit(wh), "relationship", "rows_before", "rows_after") == [
        ("sales_to_context", 4, 0), ("store_dept_to_stores", 4, 6)]


def test_set_aside_rows(wh):
    assert rows(deliveries.quarantine_summary(wh)) == [
        ("dept_weekly", "2020q1", "missing_key", 2, 0), ("dept_weekly", "2020q2", "conflict", 2, 1)]
    kept = deliveries.quarantine_rows(wh, "dept_weekly")
    assert rows(kept, "reason", "delivered.Date", "delivered.Weekly_Sales") == [
        ("conflict", "2020-01-10", "7"), ("conflict", "2020-01-10", "8"),
        ("missing_key", "2020-02-30", "5"), ("missing_key", None, "NA")]


def test_what_became_of_set_aside_keys(landed):
    row = lambda value, file, day, store="1": (store, "1", "2020-01-03", value, "FALSE", file, day)
    wh = Warehouse(landed(sales=[
        row("1", "a", 1), row("2", "b", 2), row("3", "b", 2), row("4", "c", 3),   # set aside, then replaced
        row("1", "a", 1, "2"), row("2", "b", 2, "2"), row("3", "b", 2, "2"),      # the older row still stands
        row("2", "b", 2, "3"), row("3", "b", 2, "3"),                             # nothing stands
        row("2", "b", 2, None)]))
    assert rows(deliveries.quarantine_worklist(wh), "store_id", "source_file", "landed_at", "rows", "state") == [
        (1, "b", 2, 2, "replaced"), (2, "b", 2, 2, "stale"), (3, "b", 2, 2, "absent"), (None, "b", 2, 1, "unkeyed")]


def test_delivery_summary(wh):
    assert rows(deliveries.delivery_summary(wh)) == [
        ("dept_weekly", "2020q1", 2, 6, 1, 4, 2, 1, WEEK1, WEEK1), ("dept_weekly", "2020q2", 4, 4, 0, 2, 2, 0, WEEK1, WEEK2),
        ("store_context", "c1", 2, 2, 0, 2, 0, 0, WEEK1, WEEK2),
        ("store_list", "s1", 1, 2, 0, 2, 0, 1, None, None), ("store_list", "s2", 5, 1, 0, 1, 0, 0, None, None)]


def test_failed_casts_and_repeated_keys(wh):
    assert rows(deliveries.cast_failures_by_column(wh)) == [("dept_weekly", "Date", 1, 1), ("store_list", "Size", 1, 1)]
    assert rows(deliveries.duplicate_keys_detail(wh)) == [
        ("dept_weekly", 1, 2, WEEK1, "2020q1", 2, 1, False), ("dept_weekly", 2, 1, WEEK2, "2020q2", 2, 2, True)]


def test_restated_and_late_sales(wh):
    assert rows(deliveries.restatement_audit(wh)) == [("2020q1", 2, 3, 0, 0, None), ("2020q2", 4, 2, 1, 1, Decimal("2.00"))]
    assert rows(deliveries.late_arrivals(wh)) == [(WEEK2, 1, 1, 1.0)]
    assert rows(deliveries.first_reported_vs_current(wh)) == [
        (WEEK2, 1, 0, Decimal("1.00"), Decimal("1.00"), Decimal("0.00")),
        (WEEK1, 3, 1, Decimal("-10.00"), Decimal("-8.00"), Decimal("2.00"))]


def test_stores_without_list_changes_and_unpublished_cpi(wh):
    assert rows(deliveries.orphan_sales(wh)) == [(3, 1, 1, WEEK2, WEEK2, Decimal("1.00"))]
    assert rows(deliveries.store_changes_log(wh)) == [
        (1, "s1", 1, "new", None, "A", None, 100), (2, "s1", 1, "new", None, "B", None, None),
        (2, "s2", 5, "changed", "B", "B", None, 200)]
    assert rows(deliveries.cpi_nulls_in_sales_range(wh)) == [(2, 2, WEEK1, WEEK1, 1)]


def test_a_list_that_changes_nothing_adds_no_states(landed):
    sales = [("1", "1", f"2020-01-{d:02}", "5", "FALSE", "q", 2) for d in (3, 10, 17)]
    lists = [("1", "A", "100", f"s{day}", day) for day in (1, 3, 4, 5)]
    assert Warehouse(landed(stores=lists, sales=sales)).store_week_states.count() == 3


def test_quantiles_per_store_type(wh):
    assert rows(reports.approx_sales_quantiles_by_type(wh), "store_type", "rows", "p25", "p95") == [
        ("A", 2, Decimal("-20.00"), Decimal("12.00")), ("B", 1, Decimal("0.00"), Decimal("0.00")), (None, 1, Decimal("1.00"), Decimal("1.00"))]
