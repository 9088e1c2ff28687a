"""Every report, trend, top list and dimension against results worked out by hand.

The made-up sample holds a store on no list, a store-week without context, a missing and
a negative sales value, and stores with equal totals.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from weekmart.plans import reports
from weekmart.plans.warehouse import Warehouse
from weekmart.sources.tables import CONTEXT

JANUARY, FEBRUARY, NEW_YEAR = date(2020, 1, 31), date(2020, 2, 7), date(2021, 1, 1)

# Rows by report, in the report's column order.
EXPECTED = {
    "sales_by_store_holiday": [
        (1, False, 2, 80, 40), (1, True, 1, 50, 50), (2, False, 1, 80, 80), (2, True, 1, None, None), (3, False, 1, 80, 80)],
    "sales_by_temperature_year": [
        (30, 2020, 3, 160, 160 / 3), (-10, 2020, 1, 50, 50), (None, 2020, 1, None, None), (None, 2021, 1, 80, 80)],
    "sales_by_store_size": [(100000, 1, 3, 130, 130 / 3), (120000, 1, 2, 80, 80), (None, 1, 1, 80, 80)],
    "sales_by_type_month": [("A", 1, 2, 80, 40), ("A", 2, 1, 50, 50), ("B", 1, 1, 80, 80), ("B", 2, 1, None, None), (None, 1, 1, 80, 80)],
    "sales_by_type": [("A", 1, 3, 130, 130 / 3), ("B", 1, 2, 80, 80), (None, 1, 1, 80, 80)],
    "sales_by_calendar": [
        ("date", 2020, 1, JANUARY, 3, 160, 160 / 3), ("date", 2020, 2, FEBRUARY, 2, 50, 50), ("date", 2021, 1, NEW_YEAR, 1, 80, 80),
        ("month", 2020, 1, None, 3, 160, 160 / 3), ("month", 2020, 2, None, 2, 50, 50), ("month", 2021, 1, None, 1, 80, 80),
        ("year", 2020, None, None, 5, 210, 52.5), ("year", 2021, None, None, 1, 80, 80), ("total", None, None, None, 6, 290, 58)],
    "sales_by_cpi": [(210, 3, 160, 160 / 3), (None, 3, 130, 65)],
    "sales_by_department": [(1, 2, 4, 230, 230 / 3), (2, 2, 2, 60, 30)],
    "sales_by_type_size": [
        (0, "A", 100000, 3, 130, 130 / 3), (0, "B", 100000, 2, 80, 80), (0, None, None, 1, 80, 80),
        (1, "A", None, 3, 130, 130 / 3), (1, "B", None, 2, 80, 80), (1, None, None, 1, 80, 80),
        (2, None, 100000, 5, 210, 52.5), (2, None, None, 1, 80, 80), (3, None, None, 6, 290, 58)],
    "department_share_by_type": [
        ("A", 1, 1, 2, 150, 130, 150 / 130), ("A", 2, 1, 1, -20, 130, -20 / 130), ("B", 1, 1, 2, 80, 80, 1), (None, 2, 1, 1, 80, 80, 1)],
    "markdowns_by_year": [(2020, 4, 15, -1, 0, 0, 0, 14), (2021, 1, 0, 0, 0, 0, 0, 0)],
    "markdown_coverage_by_year": [(2020, 4, 2, 1, 0, 0, 0, 2, 0.5, 0.25, 0, 0, 0, 0.5), (2021, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
    "fuel_price_by_year": [(2020, 3, 8.5 / 3, 2.5, 3.5), (2021, 0, None, None, None)],
    "top_stores": [(1, 1, "A", 130, 3, 130 / 3), (2, 2, "B", 80, 2, 80), (3, 3, None, 80, 1, 80)],
    "top_departments": [(1, 1, 2, 230, 4, 230 / 3), (2, 2, 2, 60, 2, 30)],
    "top_departments_per_store": [(1, 1, 1, 150, 2), (1, 2, 2, -20, 1), (2, 1, 1, 80, 2), (3, 1, 2, 80, 1)],
    "sales_trend_yearly": [(2020, 210, None, None, None, None), (2021, 80, 2020, 210, -130, -13000 / 210)],
    "sales_trend_monthly": [
        (202001, 160, None, None, None, None), (202002, 50, 202001, 160, -110, -68.75), (202101, 80, 202002, 50, 30, 60)],
    "sales_trend_weekly": [
        (JANUARY, 160, None, None, None, None), (FEBRUARY, 50, JANUARY, 160, -110, -68.75), (NEW_YEAR, 80, FEBRUARY, 50, 30, 60)],
    "store_week_summary": [
        (1, JANUARY, 2, 80, "A", 100000, False, 35, 2.5, 10, None, None, None, None, 211.5, 8),
        (1, FEBRUARY, 1, 50, "A", 100000, True, -5, 3.5, None, None, None, None, None, None, None),
        (2, JANUARY, 1, 80, "B", 120000, False, 35, 2.5, 5, -1, None, None, None, 214.9, None),
        (2, FEBRUARY, 1, None, "B", 120000, True, *[None] * 9), (3, NEW_YEAR, 1, 80, None, None, False, *[None] * 9)],
    "holiday_comparison": [(1, 50, 3, 80, 0.625)],
    "holiday_lift_by_type": [("A", 1, 50, 1, 80, 0.625), ("B", 0, None, 1, 80, None), (None, 0, None, 1, 80, None)],
    "markdown_relationship": [
        ("markdown1", 2, 7.5, 0, None), ("markdown2", 1, -1, None, None), *[(f"markdown{i}", 0, None, None, None) for i in (3, 4, 5)]],
    "context_relationship": [
        ("store_temperature", 3, 65 / 3, 0.75, 1), ("fuel_price", 3, 8.5 / 3, -30, -1), ("cpi", 2, 213.2, 0, None),
        ("unemployment", 1, 8, None, None)],
}


@pytest.fixture
def trading(landed):
    return Warehouse(landed(
        stores=[("1", "A", "100000", "s1", 1), ("2", "B", "120000", "s1", 1)],
        sales=[("1", "1", "2020-01-31", "100", "FALSE", "q1", 2),
               ("1", "2", "2020-01-31", "-20", "FALSE", "q1", 2),
               ("1", "1", "2020-02-07", "50", "TRUE", "q1", 2),
               ("2", "1", "2020-01-31", "80", "FALSE", "q1", 2),
               ("2", "1", "2020-02-07", "NA", "TRUE", "q1", 2),
               ("3", "2", "2021-01-01", "80", "FALSE", "q2", 4)],
        context=[({"Store": "1", "Date": "2020-01-31", "Temperature": "35", "Fuel_Price": "2.5", "MarkDown1": "10", "CPI": "211.5",
                   "Unemployment": "8", "IsHoliday": "FALSE"}, "c1", 2),
                 ({"Store": "1", "Date": "2020-02-07", "Temperature": "-5", "Fuel_Price": "3.5", "MarkDown1": "NA", "IsHoliday": "TRUE"}, "c1", 3),
                 ({"Store": "2", "Date": "2020-01-31", "Temperature": "35", "Fuel_Price": "2.5", "MarkDown1": "5", "MarkDown2": "-1",
                   "CPI": "214.9", "IsHoliday": "FALSE"}, "c1", 2)]))


def compare(df, expected):
    def ordered(rows):
        return sorted(rows, key=lambda row: [(v is None, str(v)) if isinstance(v, (str, date, type(None))) else (False, f"{v:020.6f}") for v in row])

    def plain(row):
        return tuple(float(v) if isinstance(v, Decimal) else v for v in row)

    got, want = ordered(map(plain, df.collect())), ordered(expected)
    assert len(got) == len(want), got
    for g, w in zip(got, want):
        assert list(g) == [pytest.approx(v) if isinstance(v, (int, float)) else v for v in w]


@pytest.mark.parametrize("name", EXPECTED)
def test_report(trading, name):
    compare(getattr(reports, name)(trading), EXPECTED[name])


def test_top_lists_are_cut_after_ties_are_settled(trading):
    assert [r["store_id"] for r in reports.top_stores(trading, 2).collect()] == [1, 2]
    assert [r["dept_id"] for r in reports.top_departments(trading, 1).collect()] == [1]
    assert {r["store_id"]: r["dept_id"] for r in reports.top_departments_per_store(trading, 1).collect()} == {1: 1, 2: 1, 3: 2}


def test_dimensions_keep_first_and_last_run(spark, trading):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    second, last = (datetime(2021, 1, day, tzinfo=timezone.utc).timestamp() for day in (2, 4))
    dates = [(r["date_id"], r["store_date"], r["is_holiday"], r["insert_date"].timestamp(), r["update_date"].timestamp())
             for r in trading.date_dim.orderBy("date_id").collect()]
    pairs = [(r["store_id"], r["dept_id"], r["store_type"], r["store_size"], r["insert_date"].timestamp(), r["update_date"].timestamp())
             for r in trading.store_dim.orderBy("store_id", "dept_id").collect()]
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert dates == [(20200131, JANUARY, False, second, last), (20200207, FEBRUARY, True, second, last), (20210101, NEW_YEAR, False, last, last)]
    assert pairs == [(1, 1, "A", 100000, second, last), (1, 2, "A", 100000, second, last), (2, 1, "B", 120000, second, last),
                     (3, 2, None, None, last, last)]


def test_staged_context_types_values_and_counts_failed_casts(landed):
    rows = landed(context=[({"Store": "7", "Date": "2020-02-30", "Temperature": "4.25", "Fuel_Price": "x", "MarkDown3": "-1.5", "CPI": "NA",
                             "Unemployment": "", "IsHoliday": "TRUE"}, "c1", 1)])
    row = Warehouse(rows).staged[CONTEXT].first()
    assert (row["store_id"], row["store_date"], row["store_temperature"], row["fuel_price"]) == (7, None, Decimal("4.25"), None)
    assert (row["markdown3"], row["cpi"], row["unemployment"], row["is_holiday"]) == (Decimal("-1.50"), None, None, True)
    # The date that does not exist and the price that is no number.
    assert row["bad_fields"] == 2
