"""Staging: the three landed tables typed by the delivery rules.

Each staged table keeps every landed row, repeats included. Text that is
missing (null, blank, NA, N/A, NaN, NULL or None) becomes null; text that is
present but fails its type also becomes null and is counted in ``bad_fields``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from weekmart.functions.parsing import parse_bool, parse_date, parse_decimal, parse_int, parse_text
from weekmart.operators.casting import TypedColumn, stage
from weekmart.sources.tables import CONTEXT, SALES, STORES


def _dec(p: int, s: int):
    return lambda c: parse_decimal(c, p, s)


STORE_SPEC = [
    TypedColumn("store_id", "Store", parse_int),
    TypedColumn("store_type", "Type", parse_text),
    TypedColumn("store_size", "Size", parse_int),
]

SALES_SPEC = [
    TypedColumn("store_id", "Store", parse_int),
    TypedColumn("dept_id", "Dept", parse_int),
    TypedColumn("store_date", "Date", parse_date),
    TypedColumn("store_weekly_sales", "Weekly_Sales", _dec(18, 2)),
    TypedColumn("is_holiday", "IsHoliday", parse_bool),
]

CONTEXT_SPEC = [
    TypedColumn("store_id", "Store", parse_int),
    TypedColumn("store_date", "Date", parse_date),
    TypedColumn("store_temperature", "Temperature", _dec(6, 2)),
    TypedColumn("fuel_price", "Fuel_Price", _dec(6, 3)),
    TypedColumn("markdown1", "MarkDown1", _dec(18, 2)),
    TypedColumn("markdown2", "MarkDown2", _dec(18, 2)),
    TypedColumn("markdown3", "MarkDown3", _dec(18, 2)),
    TypedColumn("markdown4", "MarkDown4", _dec(18, 2)),
    TypedColumn("markdown5", "MarkDown5", _dec(18, 2)),
    TypedColumn("cpi", "CPI", _dec(12, 7)),
    TypedColumn("unemployment", "Unemployment", _dec(6, 3)),
    TypedColumn("is_holiday", "IsHoliday", parse_bool),
]

SPECS = {STORES: STORE_SPEC, SALES: SALES_SPEC, CONTEXT: CONTEXT_SPEC}

# Business keys, without the delivery file.
KEYS = {
    STORES: ["store_id"],
    SALES: ["store_id", "dept_id", "store_date"],
    CONTEXT: ["store_id", "store_date"],
}


def value_columns(table: str) -> list[str]:
    """Staged value columns of a table, in output order, without landing columns."""
    return [c.name for c in SPECS[table]]


def stage_stores(raw: DataFrame) -> DataFrame:
    return stage(raw, STORE_SPEC)


def stage_sales(raw: DataFrame) -> DataFrame:
    return stage(raw, SALES_SPEC)


def stage_context(raw: DataFrame) -> DataFrame:
    return stage(raw, CONTEXT_SPEC)


STAGERS = {STORES: stage_stores, SALES: stage_sales, CONTEXT: stage_context}


def write_staged(raw: DataFrame, stage: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """Write ``stage(raw)`` to ``path`` and read it back; staging keeps every row, so unequal counts are an error.

    Rows in and out are counted by the job that writes them.
    """
    landed, staged = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    stage(raw.observe(landed, rows)).observe(staged, rows).write.parquet(path)
    if landed.get["rows"] != staged.get["rows"]:
        raise RuntimeError(f"staging read {landed.get['rows']} rows but wrote {staged.get['rows']} to {path}")
    return raw.sparkSession.read.parquet(path)
