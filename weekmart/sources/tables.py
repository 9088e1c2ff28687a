"""The three landed source tables and their declared layouts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORES = "store_list"
SALES = "dept_weekly"
CONTEXT = "store_context"
TABLES = (STORES, SALES, CONTEXT)

# Source columns each delivery must carry, in delivered order.
SOURCE_COLUMNS = {
    STORES: ["Store", "Type", "Size"],
    SALES: ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"],
    CONTEXT: [
        "Store", "Date", "Temperature", "Fuel_Price",
        "MarkDown1", "MarkDown2", "MarkDown3", "MarkDown4", "MarkDown5",
        "CPI", "Unemployment", "IsHoliday",
    ],
}

LANDING_COLUMNS = ["source_file", "landed_at"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def require_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table; a missing table is an error that names it."""
    path = table_path(base, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"required source table {name!r} not found at {path}") from err


@dataclass(frozen=True)
class RawSources:
    """The landed tables of one warehouse, as read (all source columns text)."""

    stores: DataFrame
    sales: DataFrame
    context: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {STORES: self.stores, SALES: self.sales, CONTEXT: self.context}

    def with_all_columns(self) -> "RawSources":
        """The tables with every declared column; one that was not delivered is null."""
        return RawSources(*(
            df.withColumns({c: F.lit(None).cast("string") for c in SOURCE_COLUMNS[t] if c not in df.columns})
            for t, df in self.by_name().items()))

    def as_of(self, ts) -> "RawSources":
        """Only rows landed at or before ``ts`` (a timestamp Column or literal)."""
        ts = ts if not isinstance(ts, str) else F.to_timestamp(F.lit(ts))
        return RawSources(*(df.where(F.col("landed_at") <= ts) for df in (self.stores, self.sales, self.context)))

    def at(self, ts) -> "RawSources":
        """Only rows landed exactly at ``ts``."""
        return RawSources(*(df.where(F.col("landed_at") == ts) for df in (self.stores, self.sales, self.context)))

    def after(self, ts) -> "RawSources":
        """Only rows landed strictly after ``ts``."""
        return RawSources(*(df.where(F.col("landed_at") > ts) for df in (self.stores, self.sales, self.context)))

    def before(self, ts) -> "RawSources":
        """Only rows landed strictly before ``ts``."""
        return RawSources(*(df.where(F.col("landed_at") < ts) for df in (self.stores, self.sales, self.context)))

    def without(self, files: Sequence[str]) -> "RawSources":
        """All rows but those of the named delivery files."""
        if not files:
            return self
        return RawSources(*(df.where(~F.col("source_file").isin(list(files))) for df in (self.stores, self.sales, self.context)))


def load_sources(spark: SparkSession, base: str) -> RawSources:
    """Read the three landed tables under ``base``."""
    return RawSources(
        stores=require_table(spark, base, STORES),
        sales=require_table(spark, base, SALES),
        context=require_table(spark, base, CONTEXT),
    )
