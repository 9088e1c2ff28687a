"""Typing a table of text columns by a declared column specification."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekmart.functions.parsing import failed


@dataclass(frozen=True)
class TypedColumn:
    """One output column: its name, the text column it comes from and the parse rule."""

    name: str
    source: str
    parse: Callable[[Column], Column]


def stage(df: DataFrame, spec: Sequence[TypedColumn], carry: Sequence[str] = ("source_file", "landed_at"),
          bad_fields: str = "bad_fields") -> DataFrame:
    """Type every row of ``df`` by ``spec``; nothing is dropped.

    ``carry`` columns are copied unchanged. ``bad_fields`` counts the row's values
    that were present as text but became null. The result depends on each row
    alone, so this is one narrow projection with no shuffle.
    """
    typed = [(c, c.parse(F.col(c.source))) for c in spec]
    failures = [failed(F.col(c.source), expr) for c, expr in typed]
    bad = failures[0]
    for f in failures[1:]:
        bad = bad + f
    return df.select(
        *[expr.alias(c.name) for c, expr in typed],
        *[F.col(c) for c in carry],
        bad.cast("int").alias(bad_fields),
    )


def failures_by_column(df: DataFrame, spec: Sequence[TypedColumn]) -> DataFrame:
    """Per source column: present values that failed their cast, and their distinct texts.

    One row per column with at least one failure. The failed texts are exploded
    into (column, text) pairs and counted in one grouped aggregation, so a column
    with many distinct bad texts is still counted by a distributed shuffle.
    """
    pairs = F.array(*[
        F.struct(F.lit(c.source).alias("column_name"),
                 F.when(failed(F.col(c.source), c.parse(F.col(c.source))) == 1, F.col(c.source)).alias("text"))
        for c in spec
    ])
    exploded = df.select(F.inline(pairs)).where(F.col("text").isNotNull())
    return exploded.groupBy("column_name").agg(
        F.count("*").alias("failed_values"),
        F.count_distinct("text").alias("distinct_failed_texts"),
    )
