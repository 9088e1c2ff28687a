from decimal import Decimal
from datetime import date

import pytest
from pyspark.sql import functions as F

from weekmart.functions.parsing import band, date_key, is_missing, parse_bool, parse_date, parse_decimal, parse_int
from weekmart.plans.staging import stage_sales, stage_stores, write_staged


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_missing_tokens(spark):
    got = _one(spark, is_missing, [None, "", "  ", "NA", " n/a ", "NaN", "NULL", "null", "None", "0", "x"])
    assert got == [True] * 9 + [False, False]


def test_integers(spark):
    got = _one(spark, parse_int, [" 12", "+7", "-3", "1.0", "151,315", "151315.0", "99999999999", None, "NA"])
    assert got == [12, 7, -3, None, None, None, None, None, None]


def test_decimals_round_half_up_and_reject_separators(spark):
    got = _one(spark, lambda c: parse_decimal(c, 18, 2),
               ["1.005", "-1.005", "2,373.66", "24924.5", " 7 ", "1.2345", "abc", "1e3"])
    assert got == [Decimal("1.01"), Decimal("-1.01"), None, Decimal("24924.50"), Decimal("7.00"),
                   Decimal("1.23"), None, None]
    assert _one(spark, lambda c: parse_decimal(c, 6, 3), ["12345.6", "3.25"]) == [None, Decimal("3.250")]


def test_dates_are_real_calendar_days(spark):
    got = _one(spark, parse_date, ["2020-02-28", "2020-02-30", "2020-2-3", "", None, " 2019-02-01 "])
    assert got == [date(2020, 2, 28), None, None, None, None, date(2019, 2, 1)]


def test_flags(spark):
    got = _one(spark, parse_bool, ["TRUE", "False", " y ", "0", "maybe", None, "T", "no"])
    assert got == [True, False, True, False, None, None, True, False]


def test_date_key_and_band(spark):
    df = spark.createDataFrame([(date(2010, 2, 5), -3.5), (date(2019, 2, 1), 59.99)], "d date, t double")
    rows = df.select(date_key("d"), band("t", 10)).collect()
    assert [tuple(r) for r in rows] == [(20100205, -10), (20190201, 50)]


def test_staging_counts_failures_and_keeps_rows(spark):
    # Made-up delivery rows for the test, dirty on purpose.
    raw = spark.createDataFrame(
        [(" 1", "12.0", "2020-02-30", "2,373.66", "TRUE", "f1", None),
         ("1", "3", "2020-03-06", "NA", "True", "f1", None),
         ("1", "3", "2020-03-06", "NA", "True", "f1", None),
         (None, "x", None, "-5", "", "f2", None)],
        "Store string, Dept string, Date string, Weekly_Sales string, IsHoliday string, source_file string, "
        "landed_at timestamp")
    staged = stage_sales(raw).collect()
    assert len(staged) == 4
    assert [r["bad_fields"] for r in staged] == [3, 0, 0, 1]
    assert staged[3]["store_weekly_sales"] == Decimal("-5.00")


def test_store_type_trimmed_case_kept(spark):
    raw = spark.createDataFrame([(" 2", " b ", "151,315", "f", None), ("3", "NA", "100", "f", None)],
                                "Store string, Type string, Size string, source_file string, landed_at timestamp")
    rows = stage_stores(raw).collect()
    assert (rows[0]["store_id"], rows[0]["store_type"], rows[0]["store_size"], rows[0]["bad_fields"]) == (2, "b", None, 1)
    assert rows[1]["store_type"] is None and rows[1]["bad_fields"] == 0


def test_staged_rows_are_counted_while_they_are_written(spark, sample, tmp_path):
    assert write_staged(sample.sales, stage_sales, f"{tmp_path}/all").count() == sample.sales.count()
    assert write_staged(sample.sales.where("Store = 'none'"), stage_sales, f"{tmp_path}/none").count() == 0
    with pytest.raises(RuntimeError, match="staging read 10 rows but wrote 9"):
        write_staged(sample.sales, lambda raw: stage_sales(raw).where("store_date is not null or store_id <> 3"), f"{tmp_path}/fewer")
