"""Change history: carried-forward states, versions, SCD1 upserts and SCD2 merges.

Two ways to build a versioned table are offered, and they agree:

* ``carry_forward`` + ``versions_from_states`` build every version of every
  key in one pass over the whole event history (one shuffle on the key, then
  window functions over the few events of each key);
* ``scd2_merge`` applies one batch to an existing versioned table, touching
  open versions only, as a scheduled refresh or a stream batch does.

Versions are half-open intervals ``[start, end)``; an open version has a null
end. Values are compared null-safely as structs, so a value moving to null, or
from one column to another, is a change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"


def _struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def carry_forward(events: DataFrame, key: Sequence[str], time_col: str, order: Sequence[str],
                  parts: Sequence[str]) -> DataFrame:
    """One row per key and event time with the last non-null value of each part.

    ``events`` holds sparse rows: each sets some ``parts`` (struct columns) and
    leaves the others null. ``order`` breaks ties between events of one time.
    The row kept for a time is the last of its events, so it has seen them all.
    """
    w = Window.partitionBy(*key).orderBy(time_col, *order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.select(
        *key, time_col,
        *[F.last(p, ignorenulls=True).over(running).alias(p) for p in parts],
        F.lead(time_col).over(w).alias("_next_time"),
    )
    last_of_time = F.col("_next_time").isNull() | (F.col("_next_time") != F.col(time_col))
    return carried.where(last_of_time).drop("_next_time")


def changed_states(states: DataFrame, key: Sequence[str], time_col: str, values: Sequence[str]) -> DataFrame:
    """Each key's first state and every later one whose ``values`` differ null-safely from the one before."""
    w = Window.partitionBy(*key).orderBy(time_col)
    differs = F.row_number().over(w) == 1
    for v in values:
        differs = differs | ~F.lag(v).over(w).eqNullSafe(F.col(v))
    return states.withColumn("_changed", differs).where("_changed").drop("_changed")


def versions_from_states(states: DataFrame, key: Sequence[str], time_col: str, state_col: str,
                         start: str = "vrsn_start_date", end: str = "vrsn_end_date") -> DataFrame:
    """Keep the times where a key's state differs from its previous one, as versions.

    ``states`` has one row per key and time (as ``carry_forward`` returns). The
    first state of a key opens its first version; every null-safe change opens
    the next and ends the previous one at that time.
    """
    w = Window.partitionBy(*key).orderBy(time_col)
    return changed_states(states, key, time_col, [state_col]).select(
        *key, F.col(time_col).alias(start), F.lead(time_col).over(w).alias(end), state_col,
    )


def classify_changes(open_versions: DataFrame, batch: DataFrame, key: Sequence[str],
                     tracked: Sequence[str]) -> DataFrame:
    """Per key of ``batch``: new, changed or unchanged against its open version.

    ``changed_values`` counts tracked values that differ null-safely (0 unless
    changed). Keys only in ``open_versions`` are not returned.
    """
    old = open_versions.select(*key, *[F.col(c).alias(f"_old_{c}") for c in tracked], F.lit(True).alias("_known"))
    joined = batch.select(*key, *tracked).join(old, list(key), "left")
    diffs = [(~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).cast("int") for c in tracked]
    n_diff = diffs[0]
    for d in diffs[1:]:
        n_diff = n_diff + d
    status = (F.when(F.col("_known").isNull(), F.lit(NEW))
              .when(n_diff > 0, F.lit(CHANGED)).otherwise(F.lit(UNCHANGED)))
    return joined.select(
        *key, status.alias("status"),
        F.when(F.col("_known").isNull(), F.lit(0)).otherwise(n_diff).cast("int").alias("changed_values"),
    )


def check_batch_keys(batch: DataFrame, key: Sequence[str]) -> None:
    """Raise when a batch key has a null part or occurs twice (one small job)."""
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    row = batch.agg(F.count_if(null_key).alias("nulls"),
                    (F.count("*") - F.count_distinct(_struct(key))).alias("repeats")).first()
    if row["nulls"]:
        raise ValueError(f"batch has {row['nulls']} rows with a null key part in {list(key)}")
    if row["repeats"]:
        raise ValueError(f"batch repeats {row['repeats']} keys of {list(key)}")


def scd2_merge(history: DataFrame, batch: DataFrame, key: Sequence[str], tracked: Sequence[str],
               run_ts: Column, start: str = "vrsn_start_date", end: str = "vrsn_end_date",
               insert: str = "insert_date", update: str = "update_date") -> DataFrame:
    """Apply one batch at ``run_ts`` to a versioned table; return the whole table.

    New keys open a version; a changed key's open version is ended at ``run_ts``
    (values kept) and a new open version starts; an unchanged key's open
    version only gets ``update = run_ts``. Keys absent from the batch and all
    closed versions are returned untouched, so only open versions pass through
    the join with the batch.
    """
    closed = history.where(F.col(end).isNotNull())
    open_v = history.where(F.col(end).isNull())
    old_cols = [*tracked, start, end, insert, update]
    old = open_v.select(*key, *[F.col(c).alias(f"_o_{c}") for c in old_cols], F.lit(True).alias("_in_old"))
    new = batch.select(*key, *[F.col(c).alias(f"_n_{c}") for c in tracked], F.lit(True).alias("_in_new"))
    j = old.join(new, list(key), "full")
    in_old = F.col("_in_old").isNotNull()
    in_new = F.col("_in_new").isNotNull()
    same = _struct([f"_o_{c}" for c in tracked]).eqNullSafe(_struct([f"_n_{c}" for c in tracked]))
    old_row = F.struct(*[F.col(f"_o_{c}").alias(c) for c in tracked],
                       F.col(f"_o_{start}").alias(start),
                       F.when(in_new & ~same, run_ts).otherwise(F.col(f"_o_{end}")).alias(end),
                       F.col(f"_o_{insert}").alias(insert),
                       F.when(in_new, run_ts).otherwise(F.col(f"_o_{update}")).alias(update))
    new_row = F.struct(*[F.col(f"_n_{c}").alias(c) for c in tracked],
                       run_ts.alias(start), F.lit(None).cast("timestamp").alias(end),
                       run_ts.alias(insert), run_ts.alias(update))
    rows = F.array_compact(F.array(F.when(in_old, old_row), F.when(in_new & (~in_old | ~same), new_row)))
    merged = j.select(*key, F.inline(rows))
    return closed.select(*key, *old_cols).unionByName(merged.select(*key, *old_cols))


def scd1_upsert(target: DataFrame, batch: DataFrame, key: Sequence[str], values: Sequence[str],
                run_ts: Column, insert: str = "insert_date", update: str = "update_date") -> DataFrame:
    """Overwrite known keys with the batch's values (nulls included), insert new ones.

    ``insert`` keeps the target's time or becomes ``run_ts`` for a new key;
    ``update`` becomes ``run_ts`` for every key in the batch. Keys only in the
    target are unchanged.
    """
    t = target.select(*key, *[F.col(c).alias(f"_t_{c}") for c in [*values, insert, update]],
                      F.lit(True).alias("_in_t"))
    b = batch.select(*key, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    j = t.join(b, list(key), "full")
    in_b = F.col("_in_b").isNotNull()
    return j.select(
        *key,
        *[F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in values],
        F.coalesce(F.col(f"_t_{insert}"), run_ts).alias(insert),
        F.when(in_b, run_ts).otherwise(F.col(f"_t_{update}")).alias(update),
    )


def as_of(versions: DataFrame, ts: Column, start: str = "vrsn_start_date",
          end: str = "vrsn_end_date") -> DataFrame:
    """Versions valid at ``ts``: ``start <= ts`` and (open or ``ts < end``)."""
    return versions.where((F.col(start) <= ts) & (F.col(end).isNull() | (ts < F.col(end))))


def current(versions: DataFrame, end: str = "vrsn_end_date") -> DataFrame:
    """Open versions only."""
    return versions.where(F.col(end).isNull())
