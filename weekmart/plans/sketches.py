"""Approximate distinct counts from small sketches, one set kept for each delivery file.

A sketch of 16 KB stands for the distinct values of one file. Sketches merge, so after a
new delivery only that file is read. Merging one twice changes nothing: a repeated or
concurrent update does no harm.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekmart.plans.profiling import DISTINCT, tables_with, union_all
from weekmart.plans.warehouse import Warehouse
from weekmart.sources.tables import LANDING_COLUMNS, TABLES, RawSources

# 2**14 registers: a standard error below 1%.
PRECISION = 14
DELIVERY = ["table_name", *LANDING_COLUMNS]
SCHEMA = "table_name string, source_file string, landed_at timestamp, " + ", ".join(f"{m} binary" for m in DISTINCT)


def _hashed(columns: list[str]) -> Column:
    """One number for the values of ``columns``: null without a value if it is one column, else null is a value."""
    if len(columns) == 1:
        return F.when(F.col(columns[0]).isNotNull(), F.xxhash64(columns[0]))
    # Hashing skips nulls, so each value goes with a mark that tells whether it is there.
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def delivery_sketches(raw: RawSources) -> DataFrame:
    """Per delivery file, a sketch for each distinct count that its table has the columns for."""
    staged = Warehouse(raw).staged
    return union_all([
        staged[t].groupBy(*LANDING_COLUMNS).agg(*[
            (F.hll_sketch_agg(_hashed(columns), PRECISION) if t in tables_with(columns)
             else F.lit(None).cast("binary")).alias(measure) for measure, columns in DISTINCT.items()])
        .select(F.lit(t).alias("table_name"), "*") for t in TABLES])


def _deliveries(raw: RawSources) -> DataFrame:
    """The landed files, read from the two landing columns alone."""
    return union_all([df.select(F.lit(t).alias("table_name"), *LANDING_COLUMNS).distinct() for t, df in raw.by_name().items()])


def _kept(raw: RawSources, dest: str) -> DataFrame:
    spark = raw.sales.sparkSession
    try:
        return spark.read.schema(SCHEMA).parquet(dest)
    except AnalysisException:
        return spark.createDataFrame([], SCHEMA)


def keep_sketches(raw: RawSources, dest: str) -> list[str]:
    """Add sketches of the deliveries that ``dest`` lacks; returns their files.

    A file landed again at another time is a new delivery. The list has an entry for each
    new file, not for its rows.
    """
    new = _deliveries(raw).join(_kept(raw, dest), DELIVERY, "left_anti").select(*LANDING_COLUMNS).distinct().collect()
    files = sorted({r["source_file"] for r in new})
    if files:
        only = F.col("source_file").isin(files)
        delivery_sketches(RawSources(*(df.where(only) for df in raw.by_name().values()))).write.mode("append").parquet(dest)
    return files


def approx_distinct_profile(raw: RawSources, dest: str) -> DataFrame:
    """Distinct counts of each landed table, estimated from the sketches of its files under ``dest``.

    Files that are no longer landed don't count.
    """
    keep_sketches(raw, dest)
    merged = _kept(raw, dest).join(_deliveries(raw), DELIVERY, "left_semi").groupBy("table_name").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(m)).cast("double").alias(m) for m in DISTINCT])
    tables = raw.sales.sparkSession.createDataFrame([(t,) for t in TABLES], "table_name string")
    # A table without rows has no sketches: its counts are 0.
    return tables.join(merged, "table_name", "left").select("table_name", *[
        F.when(F.col("table_name").isin(tables_with(columns)), F.coalesce(m, F.lit(0.0))).alias(m) for m, columns in DISTINCT.items()])
