"""Change history: the one-pass versions, the SCD2 merge and the SCD1 upsert."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from weekmart.operators.history import as_of, classify_changes, scd1_upsert, scd2_merge
from weekmart.plans.warehouse import FACT_COLUMNS, Warehouse
from weekmart.sources.tables import RawSources

RAW_TS = "source_file string, landed_at timestamp"


def ts(day):
    return datetime(2021, 1, day, tzinfo=timezone.utc)


def made_up_sources(spark):
    """A small made-up warehouse: two store lists, three sales files, two context files."""
    stores = spark.createDataFrame([
        ("1", "A", "100", "s1", ts(1)), ("2", "B", "200", "s1", ts(1)),
        ("1", "A", "150", "s2", ts(5)),                    # resize of store 1
        ("2", "B", "200", "s2", ts(5)),
    ], f"Store string, Type string, Size string, {RAW_TS}")
    sales = spark.createDataFrame([
        ("1", "1", "2020-01-03", "10.00", "FALSE", "q1", ts(2)),
        ("1", "2", "2020-01-03", "20.00", "FALSE", "q1", ts(2)),
        ("2", "1", "2020-01-03", "5.00", "FALSE", "q1", ts(2)),
        ("1", "1", "2020-01-03", "11.00", "FALSE", "q2", ts(4)),   # correction
        ("1", "2", "2020-01-03", "20.00", "FALSE", "q2", ts(4)),   # resent, unchanged
        ("2", "1", "2020-01-10", "7.00", "TRUE", "q2", ts(4)),
        ("3", "1", "2020-01-10", "1.00", "TRUE", "q3", ts(6)),     # store no list names
        ("2", "1", "2020-01-10", "8.00", "TRUE", "q3", ts(6)),     # conflicting rows in one file:
        ("2", "1", "2020-01-10", "9.00", "TRUE", "q3", ts(6)),     # both set aside
    ], f"Store string, Dept string, Date string, Weekly_Sales string, IsHoliday string, {RAW_TS}")
    ctx_cols = ("Store string, Date string, Temperature string, Fuel_Price string, MarkDown1 string, "
                "MarkDown2 string, MarkDown3 string, MarkDown4 string, MarkDown5 string, CPI string, "
                "Unemployment string, IsHoliday string")
    context = spark.createDataFrame([
        ("1", "2020-01-03", "40.0", "2.500", "NA", "NA", "NA", "NA", "NA", "NA", "NA", "FALSE", "c1", ts(2)),
        ("1", "2020-01-03", "40.0", "2.500", "NA", "NA", "NA", "NA", "NA", "211.5", "7.1", "FALSE", "c2", ts(4)),
        ("2", "2020-01-10", "50.0", "2.600", "5", "NA", "NA", "NA", "NA", "NA", "NA", "TRUE", "c2", ts(4)),
    ], f"{ctx_cols}, {RAW_TS}")
    return RawSources(stores=stores, sales=sales, context=context)


def _rows(df, columns=FACT_COLUMNS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_one_pass_versions_follow_the_deliveries(spark):
    fact = Warehouse(made_up_sources(spark)).fact
    key = lambda s, d, day: (F.col("store_id") == s) & (F.col("dept_id") == d) & (F.col("date_id") == day)
    v11 = fact.where(key(1, 1, 20200103)).orderBy("vrsn_start_date").collect()
    # First load at day 2; CPI arrives and sales corrected at day 4; resize at day 5.
    assert [r["vrsn_start_date"].day for r in v11] == [2, 4, 5]
    assert [r["store_weekly_sales"] for r in v11] == [Decimal("10.00"), Decimal("11.00"), Decimal("11.00")]
    assert [r["store_size"] for r in v11] == [100, 100, 150]
    assert v11[0]["cpi"] is None and v11[1]["cpi"] == Decimal("211.5000000")
    assert [r["vrsn_end_date"] is None for r in v11] == [False, False, True]
    assert v11[0]["update_date"] == v11[0]["vrsn_end_date"]
    last = v11[2]["update_date"]
    assert last.day == 6
    # The key whose later file conflicts keeps its earlier accepted row.
    v21 = fact.where(key(2, 1, 20200110)).collect()
    assert [r["store_weekly_sales"] for r in v21] == [Decimal("7.00")]
    # A store no list names still gets versions, with a null size.
    v31 = fact.where(key(3, 1, 20200110)).collect()
    assert len(v31) == 1 and v31[0]["store_size"] is None


def test_as_of_reads_a_past_state(spark):
    raw = made_up_sources(spark)
    fact = Warehouse(raw).fact
    at = F.lit(ts(4)).cast("timestamp")
    past = as_of(fact, at).drop("vrsn_end_date", "update_date")
    cut = Warehouse(raw.as_of(at)).fact.where(F.col("vrsn_end_date").isNull()).drop("vrsn_end_date", "update_date")
    assert sorted(map(tuple, past.collect()), key=repr) == sorted(map(tuple, cut.collect()), key=repr)


def test_scd2_merge_transitions(spark):
    schema = "k int, v int, vrsn_start_date timestamp, vrsn_end_date timestamp, insert_date timestamp, update_date timestamp"
    history = spark.createDataFrame([
        (1, 10, ts(1), None, ts(1), ts(1)),          # will change
        (2, 20, ts(1), None, ts(1), ts(1)),          # unchanged
        (3, 30, ts(1), None, ts(1), ts(1)),          # absent from the batch
        (1, 5, datetime(2020, 12, 31, tzinfo=timezone.utc), ts(1), ts(1), ts(1)),   # closed: never touched
    ], schema)
    batch = spark.createDataFrame([(1, 11), (2, 20), (4, None)], "k int, v int")
    run = F.lit(ts(2)).cast("timestamp")
    out = {(r["k"], r["vrsn_start_date"].month, r["vrsn_start_date"].day): r
           for r in scd2_merge(history, batch, ["k"], ["v"], run).collect()}
    assert len(out) == 6
    assert out[(1, 12, 31)]["v"] == 5 and out[(1, 12, 31)]["vrsn_end_date"].day == 1
    assert out[(1, 1, 1)]["vrsn_end_date"].day == 2 and out[(1, 1, 1)]["v"] == 10
    assert out[(1, 1, 2)]["v"] == 11 and out[(1, 1, 2)]["vrsn_end_date"] is None
    assert out[(2, 1, 1)]["update_date"].day == 2 and out[(2, 1, 1)]["vrsn_end_date"] is None
    assert out[(3, 1, 1)]["update_date"].day == 1
    assert out[(4, 1, 2)]["v"] is None and out[(4, 1, 2)]["insert_date"].day == 2


def test_null_to_value_is_a_change_and_null_to_null_is_not(spark):
    open_v = spark.createDataFrame([(1, None, 1), (2, None, None), (3, 1, None)], "k int, a int, b int")
    batch = spark.createDataFrame([(1, 5, 1), (2, None, None), (3, None, 1), (4, 1, 1)], "k int, a int, b int")
    got = {r["k"]: (r["status"], r["changed_values"]) for r in classify_changes(open_v, batch, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("changed", 1), 2: ("unchanged", 0), 3: ("changed", 2), 4: ("new", 0)}


def test_scd1_upsert_overwrites_with_nulls_and_keeps_insert(spark):
    target = spark.createDataFrame([(1, "A", ts(1), ts(1)), (2, "B", ts(1), ts(1))],
                                   "k int, t string, insert_date timestamp, update_date timestamp")
    batch = spark.createDataFrame([(1, None), (3, "C")], "k int, t string")
    run = F.lit(ts(3)).cast("timestamp")
    out = {r["k"]: r for r in scd1_upsert(target, batch, ["k"], ["t"], run).collect()}
    assert out[1]["t"] is None and out[1]["insert_date"].day == 1 and out[1]["update_date"].day == 3
    assert out[2]["update_date"].day == 1
    assert out[3]["insert_date"].day == 3
    again = {r["k"]: tuple(r) for r in scd1_upsert(
        scd1_upsert(target, batch, ["k"], ["t"], run), batch, ["k"], ["t"], run).collect()}
    assert again == {k: tuple(r) for k, r in out.items()}
