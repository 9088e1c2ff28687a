"""The warehouse: staged deliveries, current state, enrichment, dimensions and star.

``Warehouse`` wraps the three landed tables (optionally cut at an instant) and
exposes each layer as a lazy DataFrame. Layers are built from one another, so a
query that needs several of them shares the same staged scans.

Scale notes
-----------
* Staging is a narrow projection. Accepted sales and context rows are then shuffled once,
  by store-week, which every later grouping, window and join of a sales key or store-week
  can use. A store-week's rows stay together, so its share of all rows bounds a task.
  The number of parts follows the number of rows, so that each part is sorted in memory.
* Store attributes and store-week context are joined at store-week grain first
  (``store_week_context``): a store-week holds at most a few thousand department
  rows even for the busiest store, whereas joining the sales rows to stores on
  ``store_id`` alone would send a flagship store's tenth of all rows to one task.
* Tables of store-weeks grow with the sales and are joined where they lie, by hash within
  each partition (``shuffle_hash``); they are never broadcast through the driver.
* ``stored`` writes the accepted and current rows once; jobs that build several
  layers read those instead of staging the landed tables for each.
* The versioned fact is built in one pass: context and store rows become states on a
  store-week timeline, each sales row is joined to the states that held while it did, and
  window functions over each key's few states keep the changes.
* Only the one-row ``last_run`` table is broadcast by hand; adaptive execution
  may broadcast other small sides at run time from their measured sizes.
"""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekmart.functions.parsing import date_key
from weekmart.operators.history import carry_forward, changed_states, versions_from_states
from weekmart.operators.joins import join_to_one
from weekmart.operators.keyed import accepted_rows, conflicting_keys, current_rows, deal_out, delivery_groups
from weekmart.plans.staging import KEYS, STAGERS, value_columns
from weekmart.sources.tables import CONTEXT, SALES, STORES, TABLES, RawSources

SALES_KEY = ["store_id", "dept_id", "store_date"]
STORE_WEEK = ["store_id", "store_date"]
FACT_KEY = ["store_id", "dept_id", "date_id"]

CONTEXT_VALUES = [
    "store_temperature", "fuel_price", "markdown1", "markdown2", "markdown3",
    "markdown4", "markdown5", "cpi", "unemployment",
]
MARKDOWNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]

# The 11 tracked values of the versioned fact, in published column order.
TRACKED = [
    "store_size", "store_weekly_sales", "fuel_price", "store_temperature", "unemployment",
    "cpi", "markdown1", "markdown2", "markdown3", "markdown4", "markdown5",
]
VERSION_COLUMNS = ["vrsn_start_date", "vrsn_end_date", "insert_date", "update_date"]
FACT_COLUMNS = [*FACT_KEY, *TRACKED, *VERSION_COLUMNS]

ENRICHED_COLUMNS = [
    "store_id", "dept_id", "store_date", "date_id", "store_weekly_sales", "store_size",
    *CONTEXT_VALUES,
]
STAR_COLUMNS = [
    "store_id", "dept_id", "store_date", "date_id", "store_weekly_sales", "store_type",
    "store_size", "is_holiday", *CONTEXT_VALUES,
]

# The part of its key by which each table's accepted rows are dealt out.
_DEALT_BY = {STORES: ["store_id"], SALES: STORE_WEEK, CONTEXT: STORE_WEEK}
# Landed rows of a part: as a rule, and at most, which a task can still sort, join and window in memory.
ROWS_PER_PART = 500_000
MOST_ROWS_PER_PART = 1_500_000


def _non_key_values(table: str) -> list[str]:
    return [c for c in value_columns(table) if c not in KEYS[table]]


class Warehouse:
    """Lazy layers of the warehouse over one view of the landed tables."""

    def __init__(self, raw: RawSources):
        self.delivered_columns = {t: df.columns for t, df in raw.by_name().items()}
        self.raw = raw.with_all_columns()

    def stored(self, dest: str) -> Warehouse:
        """This warehouse over its accepted and current rows as written under ``dest``."""
        def written(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{dest}/{name}")
            return df.sparkSession.read.parquet(f"{dest}/{name}")

        kept = Warehouse(self.raw)
        kept.delivered_columns = self.delivered_columns
        kept.parts = self.parts
        kept.accepted = {t: deal_out(written(df, f"accepted/{t}"), _DEALT_BY[t], self._parts_of(t)) for t, df in self.accepted.items()}
        kept.current_sales = written(kept.current_sales, "current_sales")
        kept.current_context = written(kept.current_context, "current_context")
        kept.current_stores = written(kept.current_stores, "current_stores")
        return kept

    # -- staging and delivery groups ---------------------------------------
    @cached_property
    def staged(self) -> dict[str, DataFrame]:
        return {t: STAGERS[t](df) for t, df in self.raw.by_name().items()}

    @cached_property
    def groups(self) -> dict[str, DataFrame]:
        return {t: delivery_groups(self.staged[t], KEYS[t], _non_key_values(t)) for t in TABLES}

    @cached_property
    def parts(self) -> int | None:
        """How many parts store-weeks are dealt into; null leaves it to adaptive execution.

        Adaptive execution gives each core a part, but joins parts no further than to a size in
        compressed bytes. Sales compress so well that millions of rows fit, which a task can't
        sort without spilling. With fewer parts than ``spark.sql.shuffle.partitions``, joins
        would shuffle the sales again. The rows are counted from the files' metadata.

        Up to ``spark.shuffle.sort.bypassMergeThreshold`` parts are written as the rows come. For
        more, tasks sort the landed rows that they read, and spill: parts grow before they get so many.
        """
        spark = self.raw.sales.sparkSession
        rows = self.raw.sales.count()
        if rows <= ROWS_PER_PART * spark.sparkContext.defaultParallelism:
            return None
        unsorted = int(spark.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
        return max(min(ceil(rows / ROWS_PER_PART), unsorted), ceil(rows / MOST_ROWS_PER_PART),
                   int(spark.conf.get("spark.sql.shuffle.partitions")))

    def _parts_of(self, table: str) -> int | None:
        return self.parts if _DEALT_BY[table] == STORE_WEEK else None

    @cached_property
    def accepted(self) -> dict[str, DataFrame]:
        return {t: accepted_rows(self.staged[t], KEYS[t], _non_key_values(t), _DEALT_BY[t], parts=self._parts_of(t)) for t in TABLES}

    @cached_property
    def conflicts(self) -> dict[str, DataFrame]:
        """The keys and files with different rows for one key."""
        return {t: conflicting_keys(self.staged[t], KEYS[t], _non_key_values(t), _DEALT_BY[t], parts=self._parts_of(t)) for t in TABLES}

    @cached_property
    def current_sales(self) -> DataFrame:
        return self._current_with_first(SALES)

    @cached_property
    def current_context(self) -> DataFrame:
        return current_rows(self.accepted[CONTEXT], KEYS[CONTEXT], _non_key_values(CONTEXT))

    @cached_property
    def current_stores(self) -> DataFrame:
        return current_rows(self.accepted[STORES], KEYS[STORES], _non_key_values(STORES))

    def _current_with_first(self, table: str) -> DataFrame:
        # One aggregation yields both the latest row and the first landing time.
        key = KEYS[table]
        vals = _non_key_values(table)
        latest = F.max(F.struct("landed_at", "source_file", *vals)).alias("_cur")
        return (self.accepted[table].groupBy(*key)
                .agg(latest, F.min("landed_at").alias("first_landed_at"))
                .select(*key, "_cur.*", "first_landed_at"))

    # -- runs ---------------------------------------------------------------
    @cached_property
    def runs(self) -> DataFrame:
        """Distinct landing times of the three tables: one refresh run each."""
        times = [df.select("landed_at") for df in self.raw.by_name().values()]
        out = times[0]
        for t in times[1:]:
            out = out.unionByName(t)
        return out.distinct().withColumnRenamed("landed_at", "run_at")

    @cached_property
    def last_run(self) -> DataFrame:
        """One row, ``last_run``: the latest landing time of any table.

        Attached to other tables as a scalar subquery, which Spark evaluates
        once and inlines; no value passes through the driver.
        """
        return self.runs.agg(F.max("run_at").alias("last_run"))

    def _with_last_run(self, df: DataFrame) -> DataFrame:
        return df.withColumn("last_run", self.last_run.scalar())

    # -- enrichment -----------------------------------------------------------
    @cached_property
    def date_flags(self) -> DataFrame:
        """Per sales week: true if any current row says true, false if some say false."""
        return (self.current_sales.groupBy("store_date")
                .agg(F.max("is_holiday").alias("is_holiday")))

    @cached_property
    def sales_weeks(self) -> DataFrame:
        """The store-weeks that have current sales."""
        return self.accepted[SALES].select(*STORE_WEEK).distinct()

    @cached_property
    def store_week_context(self) -> DataFrame:
        """Per store-week with current sales: current context, store attributes and date flag.

        Built at store-week grain, where a store has at most one row per week, so
        the join to stores on ``store_id`` alone cannot concentrate a large store's
        department rows in one task. ``has_context`` / ``has_store`` tell a
        matched row with null values from no match.
        """
        ctx = self.current_context.select(
            *STORE_WEEK, *CONTEXT_VALUES,
            F.col("is_holiday").alias("context_is_holiday"), F.lit(True).alias("has_context"))
        stores = self.current_stores.select(
            "store_id", "store_type", "store_size", F.lit(True).alias("has_store"))
        return (join_to_one(join_to_one(self.sales_weeks, ctx, STORE_WEEK, "shuffle_hash"), stores, ["store_id"])
                .join(self.date_flags, "store_date", "left")
                .fillna(False, subset=["has_context", "has_store"]))

    @cached_property
    def enriched_full(self) -> DataFrame:
        """Current sales with every store-week attribute, before column selection.

        A context or store key that matches more than one current row fails the query.
        """
        sales = self.current_sales.select(
            *SALES_KEY, F.col("store_weekly_sales"), F.col("is_holiday").alias("sales_is_holiday"),
            "landed_at", "source_file", "first_landed_at")
        return (sales.join(self.store_week_context.hint("shuffle_hash"), STORE_WEEK, "left")
                .withColumn("date_id", date_key("store_date"))
                .fillna(False, subset=["has_context", "has_store"]))

    @cached_property
    def enrich_sales(self) -> DataFrame:
        return self.enriched_full.select(*ENRICHED_COLUMNS)

    @cached_property
    def star(self) -> DataFrame:
        """Current sales with context, store type and size, and the date's holiday flag."""
        return self.enriched_full.select(*STAR_COLUMNS)

    @cached_property
    def store_weeks(self) -> DataFrame:
        """One row per store-week of the star: summed sales and the week's shared values.

        Sales are summed per store-week before the context is attached, so the
        wide context columns never travel through the large shuffle.
        """
        shared = ["store_type", "store_size", "is_holiday", *CONTEXT_VALUES]
        sums = (self.current_sales.groupBy(*STORE_WEEK)
                .agg(F.count("*").alias("departments"),
                     F.sum("store_weekly_sales").alias("week_sales")))
        return (sums.join(self.store_week_context.select(*STORE_WEEK, *shared).hint("shuffle_hash"), STORE_WEEK, "left")
                .select(*STORE_WEEK, "departments", "week_sales", *shared))

    # -- dimensions -------------------------------------------------------------
    @cached_property
    def date_dim(self) -> DataFrame:
        """One row per sales week of the current keys, flag collapsed, audit times set.

        Every run processes every key it sees, so ``update_date`` is the last run
        and ``insert_date`` the first run that held a sales row of the week.
        """
        dates = (self.current_sales.groupBy("store_date")
                 .agg(F.max("is_holiday").alias("is_holiday"),
                      F.min("first_landed_at").alias("insert_date")))
        return self._with_last_run(dates).select(
            date_key("store_date").alias("date_id"), "store_date", "is_holiday",
            "insert_date", F.col("last_run").alias("update_date"))

    @cached_property
    def store_dim(self) -> DataFrame:
        """One row per store-department pair of the current keys, with current type and size.

        Pairs are few per store-week, so their join to stores on ``store_id``
        carries at most the store's department count per store.
        """
        pairs = (self.current_sales.groupBy("store_id", "dept_id")
                 .agg(F.min("first_landed_at").alias("insert_date")))
        stores = self.current_stores.select("store_id", "store_type", "store_size")
        return self._with_last_run(join_to_one(pairs, stores, ["store_id"])).select(
            "store_id", "dept_id", "store_type", "store_size", "insert_date",
            F.col("last_run").alias("update_date"))

    # -- versioned fact -----------------------------------------------------------
    @cached_property
    def store_week_states(self) -> DataFrame:
        """Per sales store-week, each change of the context and store size known for it.

        Context rows and changes of a store's size are events on the store-week
        timeline; each state carries the latest of each forward (``ctx`` and ``st``
        structs). A delivery that changes nothing adds no state.
        """
        weeks = self.sales_weeks.hint("shuffle_hash")
        ctx_events = (self.accepted[CONTEXT].join(weeks, STORE_WEEK, "left_semi")
                      .select(*STORE_WEEK, F.col("landed_at").alias("t"), F.lit(0).alias("kind"),
                              "source_file", F.struct(*CONTEXT_VALUES).alias("ctx"),
                              F.lit(None).cast(_STORE_STATE).alias("st")))
        sizes = carry_forward(
            self.accepted[STORES].select("store_id", F.col("landed_at").alias("t"), "source_file",
                                         F.struct("store_size").alias("st")),
            ["store_id"], "t", ["source_file"], ["st"])
        st_events = (weeks.join(changed_states(sizes, ["store_id"], "t", ["st"]).hint("shuffle_hash"), "store_id")
                     .select(*STORE_WEEK, "t", F.lit(1).alias("kind"), F.lit(None).cast("string").alias("source_file"),
                             F.lit(None).cast(_CTX_STATE).alias("ctx"), "st"))
        states = carry_forward(ctx_events.unionByName(st_events), STORE_WEEK, "t", ["kind", "source_file"],
                               ["ctx", "st"])
        return changed_states(states, STORE_WEEK, "t", ["ctx", "st"])

    @cached_property
    def sales_states(self) -> DataFrame:
        """Per current sales key, its state from its first landing on and from each time that may change it.

        Sales rows and store-week states each hold until the next; a state of the key is one
        row and one store-week state that hold at the same time. Before its first delivery
        nothing is known of a store-week.
        """
        landings = Window.partitionBy(*SALES_KEY).orderBy("landed_at", "source_file")
        sales = self.accepted[SALES].select(
            *SALES_KEY, "store_weekly_sales", F.col("landed_at").alias("_from"), F.lead("landed_at").over(landings).alias("_to"))
        unknown = self.sales_weeks.select(*STORE_WEEK, F.lit("0001-01-01").cast("timestamp").alias("t"),
                                          F.lit(None).cast(_CTX_STATE).alias("ctx"), F.lit(None).cast(_STORE_STATE).alias("st"))
        weeks = self.store_week_states.unionByName(unknown).select(
            *STORE_WEEK, "ctx", "st", F.col("t").alias("_since"),
            F.lead("t").over(Window.partitionBy(*STORE_WEEK).orderBy("t")).alias("_until")).hint("shuffle_hash")
        # Of two files landed at once the later one counts: the other's row holds for no time.
        held = sales.where(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
        together = ((F.col("_to").isNull() | (F.col("_since") < F.col("_to")))
                    & (F.col("_until").isNull() | (F.col("_until") > F.col("_from"))))
        return held.join(weeks, STORE_WEEK).where(together).select(
            *SALES_KEY, F.greatest("_from", "_since").alias("t"),
            F.struct(F.col("st.store_size").alias("store_size"), "store_weekly_sales",
                     *[F.col(f"ctx.{c}").alias(c) for c in TRACKED if c in CONTEXT_VALUES]).alias("state"))

    @cached_property
    def fact(self) -> DataFrame:
        """Every version of every sales record over all runs (the published fact).

        A key gets a version at its first run and at each run where a tracked
        value differs from the one before. ``insert_date`` is the version start;
        ``update_date`` its end, or the last run while open.
        """
        versions = versions_from_states(self.sales_states, SALES_KEY, "t", "state")
        return self._with_last_run(versions).select(
            "store_id", "dept_id", date_key("store_date").alias("date_id"),
            *[F.col(f"state.{c}").alias(c) for c in TRACKED],
            "vrsn_start_date", "vrsn_end_date", F.col("vrsn_start_date").alias("insert_date"),
            F.coalesce("vrsn_end_date", "last_run").alias("update_date"))


_STORE_STATE = "struct<store_size:int>"
_CTX_STATE = ("struct<store_temperature:decimal(6,2),fuel_price:decimal(6,3),markdown1:decimal(18,2),"
              "markdown2:decimal(18,2),markdown3:decimal(18,2),markdown4:decimal(18,2),markdown5:decimal(18,2),"
              "cpi:decimal(12,7),unemployment:decimal(6,3)>")
