"""Keyed deliveries: repeats, in-file conflicts, accepted rows and current rows.

A delivery file may repeat a row or hold two different rows for one business
key. ``delivery_groups`` collapses a staged table to one row per key and file in
a single grouped aggregation (with map-side partial aggregation), for reports on
what was delivered:

* a group whose key has a null part is set aside as ``missing_key``;
* a group whose rows differ in any staged value is set aside as ``conflict``;
* every other group is one accepted row of that key in that file.

``accepted_rows`` gives the rows of the last kind by themselves, on which the warehouse is built.

The current row of a key is the accepted row of its latest file; a key's
history is the sequence of its accepted rows in landing order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING_KEY = "missing_key"
CONFLICT = "conflict"


def delivery_groups(staged: DataFrame, key: Sequence[str], values: Sequence[str],
                    file_col: str = "source_file", ts_col: str = "landed_at",
                    bad_col: str | None = "bad_fields") -> DataFrame:
    """One row per (key, file) with its row count, values and set-aside reason.

    Columns: key..., file, landed time, ``rows``, ``bad_rows`` (rows with a failed
    cast), ``row`` (struct of ``values``, meaningful where the row is accepted) and
    ``reason`` (null when accepted). Rows conflict when a value's least and greatest
    differ or only some rows hold it; single values aggregate by hash, structs would
    need the rows sorted.
    """
    bad = (F.col(bad_col) > 0).cast("int") if bad_col else F.lit(0)
    missing = F.lit(False)
    for k in key:
        missing = missing | F.col(k).isNull()
    grouped = staged.groupBy(*key, file_col, ts_col).agg(
        F.count("*").alias("rows"),
        F.sum(bad).alias("bad_rows"),
        *[f(v).alias(f"_{name}_{v}") for v in values for name, f in (("min", F.min), ("max", F.max), ("count", F.count))],
    )
    conflict = F.lit(False)
    for v in values:
        some = F.col(f"_count_{v}").between(1, F.col("rows") - 1)
        conflict = conflict | some | ~F.col(f"_min_{v}").eqNullSafe(F.col(f"_max_{v}"))
    reason = (F.when(missing, F.lit(MISSING_KEY))
              .when(conflict, F.lit(CONFLICT)))
    return grouped.select(*key, file_col, ts_col, "rows", "bad_rows",
                          F.struct(*[F.col(f"_min_{v}").alias(v) for v in values]).alias("row"), reason.alias("reason"))


def deal_out(df: DataFrame, deal: Sequence[str], parts: int | None = None) -> DataFrame:
    """The rows of ``df`` shuffled by ``deal`` into ``parts``, or as many as adaptive execution finds fit."""
    return df.repartition(parts, *deal) if parts else df.repartition(*deal)


def _delivered(staged: DataFrame, key: Sequence[str], values: Sequence[str], deal: Sequence[str],
               file_col: str, ts_col: str, parts: int | None) -> DataFrame:
    """Per key and file its least and greatest row, of rows dealt out by ``deal``; rows without a key are left out."""
    # Taken through ``inline``, values are typed once; a plain filter on a key would type it again.
    typed = staged.select(F.inline(F.array(F.struct(*key, file_col, ts_col, *values))))
    for k in key:
        typed = typed.where(F.col(k).isNotNull())
    row = F.struct(*values)
    return deal_out(typed, deal, parts).groupBy(*key, ts_col, file_col).agg(F.min(row).alias("row"), F.max(row).alias("_greatest"))


def accepted_rows(staged: DataFrame, key: Sequence[str], values: Sequence[str], deal: Sequence[str],
                  file_col: str = "source_file", ts_col: str = "landed_at", parts: int | None = None) -> DataFrame:
    """The accepted rows of a staged table, dealt out by ``deal``, a part of its key, into ``parts``.

    The staged rows are shuffled once. Groupings, windows and joins on ``deal`` or on the
    key then find their rows together and need no further shuffle. Rows are compared as
    structs, which sorts each partition by key and landing: ``current_rows`` and windows over
    a key's landings use that order, and no table of keys is held in memory.
    """
    grouped = _delivered(staged, key, values, deal, file_col, ts_col, parts)
    return grouped.where(F.col("row") == F.col("_greatest")).select(*key, file_col, ts_col, "row.*")


def conflicting_keys(staged: DataFrame, key: Sequence[str], values: Sequence[str], deal: Sequence[str],
                     file_col: str = "source_file", ts_col: str = "landed_at", parts: int | None = None) -> DataFrame:
    """The keys and files of which ``accepted_rows`` has no row, since the file holds different ones."""
    grouped = _delivered(staged, key, values, deal, file_col, ts_col, parts)
    return grouped.where(F.col("row") != F.col("_greatest")).select(*key, file_col)


def _latest(cols: Sequence[str], ts_col: str, file_col: str, pick) -> Column:
    return pick(F.struct(F.col(ts_col), F.col(file_col), *[F.col(c) for c in cols]))


def current_rows(accepted_rows: DataFrame, key: Sequence[str], values: Sequence[str],
                 file_col: str = "source_file", ts_col: str = "landed_at") -> DataFrame:
    """The accepted row of each key's latest file (one row per key).

    A single grouped ``max`` over (landed time, file, values) structs; partial
    aggregation keeps the shuffle at one row per key and map task.
    """
    latest = _latest(values, ts_col, file_col, F.max).alias("_cur")
    return accepted_rows.groupBy(*key).agg(latest).select(*key, "_cur.*")


def set_aside_rows(staged: DataFrame, conflicts: DataFrame, key: Sequence[str],
                   file_col: str = "source_file") -> DataFrame:
    """The staged rows that cannot enter the warehouse, each with its reason.

    ``conflicts`` holds the conflicting keys and their files.
    """
    missing = F.lit(False)
    for k in key:
        missing = missing | F.col(k).isNull()
    no_key = staged.where(missing).withColumn("reason", F.lit(MISSING_KEY))
    conflicting = staged.join(conflicts, [*key, file_col], "left_semi").withColumn("reason", F.lit(CONFLICT))
    return no_key.unionByName(conflicting)
