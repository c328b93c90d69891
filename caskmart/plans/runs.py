"""Backfills over the build schedule: the health report and every store's
tier and status as each successful scheduled build computed them.

A run sees the lines dated from its `since` to its `as_of`. Joining every
line to every run would multiply the input by the number of runs, so the
lines are first reduced to per-day (or per-store, per-interval) partial
sums and only those are matched to runs. The work grows with the data once,
plus a term bounded by runs x days or runs x stores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskmart.functions.columns import EXACT, activity_status, month_start, revenue_tier
from caskmart.plans.deliveries import ID, delivery_dedup


def succeeded_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("status") == "succeeded")


def health_by_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """The one-row health report for every successful run, as of its date.

    Lines are reduced to one row per day first (bounded by the calendar);
    each run then sums the days in its range. The range join is between the
    small run table (broadcast) and the per-day table."""
    daily = raw.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sale_dollars") <= 0).alias("nonpos"),
        F.count_if(F.col("category_name").isNull()).alias("nocat"),
        F.count_if(F.col("store_number").isNull()).alias("nostore"))
    ok = succeeded_runs(runs).select("run_id", "as_of", "since")
    joined = F.broadcast(ok).join(
        daily, (daily["date"] >= ok["since"]) & (daily["date"] <= ok["as_of"]), "left")
    per = joined.groupBy("run_id", "as_of").agg(
        F.min("date").alias("min_data_date"), F.max("date").alias("max_data_date"),
        F.sum("rows").alias("rows"), F.sum("nonpos").alias("nonpos"),
        F.sum("nocat").alias("nocat"), F.sum("nostore").alias("nostore"))

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return per.select(
        "run_id", "as_of", "min_data_date", "max_data_date",
        F.datediff("as_of", "max_data_date").cast("long").alias("days_since_last_update"),
        zero("rows").alias("total_rows_processed"),
        zero("nonpos").alias("count_zero_or_negative_sales"),
        zero("nocat").alias("count_missing_categories"),
        zero("nostore").alias("count_missing_stores"))


def store_status_by_run(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Revenue, last order, tier and status of every named store for every
    successful run, over the lines dated from the run's since to its as_of.

    Plan: the run boundaries (each as_of and each day before a since) cut
    time into at most 2 x runs intervals. Lines are summed per store and
    interval (exact decimals, partial aggregation before the shuffle), then
    turned into running totals per store over the intervals. A run's figures
    are the running total at its as_of minus the running total at the day
    before its since. The boundary list is read from the schedule, whose size
    does not grow with the data.
    """
    ok = succeeded_runs(runs).select("run_id", "as_of", "since", "gold_threshold",
                                     "silver_threshold", "active_days")
    bounds = sorted({r[0] for r in ok.select(F.explode(F.array(
        F.col("as_of"), F.date_sub("since", 1))).alias("b")).distinct().collect()})
    if not bounds:
        return ok.select("run_id", F.lit(None).cast("string").alias("store_number"),
                         F.lit(None).cast("double").alias("revenue"),
                         F.lit(None).cast("date").alias("last_order_date"),
                         F.lit(None).cast("string").alias("store_tier"),
                         F.lit(None).cast("string").alias("store_status")).limit(0)
    edges = F.array(*[F.lit(b) for b in bounds])
    n = len(bounds)

    store_days = (raw.where(F.col("store_number").isNotNull() & F.col("date").isNotNull()
                            & (F.col("date") <= F.lit(bounds[-1])))
                  .groupBy("store_number", "date")
                  .agg(F.sum(F.col("sale_dollars").try_cast(EXACT)).alias("rev"),
                       F.count("sale_dollars").alias("nn"), F.count(F.lit(1)).alias("rows")))
    # Interval k holds the dates in (bounds[k-1], bounds[k]].
    interval = F.size(F.filter(edges, lambda b: b < F.col("date")))
    per_interval = store_days.groupBy("store_number", interval.alias("k")).agg(
        F.sum("rev").alias("rev"), F.sum("nn").alias("nn"), F.sum("rows").alias("rows"),
        F.max("date").alias("last"))
    grid = (per_interval.select("store_number").distinct()
            .select("store_number", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("k"))
            .join(per_interval, ["store_number", "k"], "left"))
    running = Window.partitionBy("store_number").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    cum = grid.select(
        "store_number", "k",
        F.coalesce(F.sum("rev").over(running), F.lit(0).cast(EXACT)).alias("rev"),
        F.coalesce(F.sum("nn").over(running), F.lit(0)).alias("nn"),
        F.coalesce(F.sum("rows").over(running), F.lit(0)).alias("rows"),
        F.max("last").over(running).alias("last"))

    runs_k = ok.select(
        "*",
        (F.array_position(edges, F.col("as_of")) - 1).cast("int").alias("k_end"),
        (F.array_position(edges, F.date_sub("since", 1)) - 1).cast("int").alias("k_start"))
    end = cum.alias("e")
    start = cum.select(F.col("store_number").alias("s_store"), F.col("k").alias("s_k"),
                       F.col("rev").alias("s_rev"), F.col("nn").alias("s_nn"), F.col("rows").alias("s_rows"))
    at_end = F.broadcast(runs_k).join(end, F.col("e.k") == F.col("k_end"))
    both = at_end.join(start, (F.col("s_store") == F.col("e.store_number")) & (F.col("s_k") == F.col("k_start")),
                       "left")
    rows_in = F.col("e.rows") - F.coalesce(F.col("s_rows"), F.lit(0))
    nn_in = F.col("e.nn") - F.coalesce(F.col("s_nn"), F.lit(0))
    rev_in = F.col("e.rev") - F.coalesce(F.col("s_rev"), F.lit(0).cast(EXACT))
    live = both.where(rows_in > 0).select(
        "run_id", F.col("e.store_number").alias("store_number"),
        F.when(nn_in > 0, rev_in).alias("_rev"), F.col("e.last").alias("last_order_date"),
        "as_of", "gold_threshold", "silver_threshold", "active_days")
    return live.select(
        "run_id", "store_number", F.col("_rev").cast("double").alias("revenue"), "last_order_date",
        revenue_tier(F.col("_rev"), F.col("gold_threshold"), F.col("silver_threshold")).alias("store_tier"),
        activity_status(F.col("last_order_date"), F.col("as_of"), F.col("active_days")).alias("store_status"))


def store_status_changes(statuses: DataFrame, runs: DataFrame) -> DataFrame:
    """Stores whose tier or status differs from the previous successful run
    (runs ordered by as_of, then run_id). The predecessor map is computed on
    the schedule table, which is small; the status tables join on
    (run, store)."""
    order = Window.orderBy("as_of", "run_id")
    prev = succeeded_runs(runs).select("run_id", F.lag("run_id").over(order).alias("prev_run_id")) \
        .where(F.col("prev_run_id").isNotNull())
    new = statuses.join(F.broadcast(prev), "run_id")
    old = statuses.select(F.col("run_id").alias("prev_run_id"), "store_number",
                          F.col("store_tier").alias("old_tier"), F.col("store_status").alias("old_status"))
    both = new.join(old, ["prev_run_id", "store_number"])
    return both.where((F.col("store_tier") != F.col("old_tier")) | (F.col("store_status") != F.col("old_status"))) \
        .select("run_id", "store_number", "old_tier", F.col("store_tier").alias("new_tier"),
                "old_status", F.col("store_status").alias("new_status"))


def revenue_as_known_by_run(base: DataFrame, deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Each month's lines and revenue as every successful run knew them, and the change from the run before.

    A run knows the source with the deliveries that arrived before it started. Each version
    of a delivered line is valid from the first run that knows it to the first that knows a
    later one. Versions only add to or take from a day's totals at these runs, so lines are
    never joined to runs: what is joined has one row per day and run at most.
    """
    ok = succeeded_runs(runs)
    starts = sorted(r[0] for r in ok.select("started_at").distinct().collect())  # one value per run
    known_by = F.size(F.filter(F.array(*[F.lit(str(s)).cast("timestamp_ntz") for s in starts]).cast("array<timestamp_ntz>"),
                               lambda start: start <= F.col("delivered_at")))
    versions = delivery_dedup(deliveries).withColumn("run", known_by)
    version = F.struct("delivered_at", "date", "sale_dollars")
    lasting = versions.where(F.col(ID).isNotNull()).groupBy(ID, "run").agg(F.max(version).alias("v"))
    until = F.lead("run").over(Window.partitionBy(ID).orderBy("run"))
    lasting = lasting.withColumn("until", until)
    first = lasting.groupBy(F.col(ID).alias("_id")).agg(F.min("run").alias("run"))

    columns = [c for c in base.columns if c != ID]
    no_id = versions.where(F.col(ID).isNull()).groupBy(*columns).agg(F.min("run").alias("run"))
    there = base.where(F.col(ID).isNull()).select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])

    def event(rows: DataFrame, sign: int, run: str | Column = "run", prefix: str = "") -> DataFrame:
        return rows.select(F.col(f"{prefix}date").alias("date"), F.col(f"{prefix}sale_dollars").alias("dollars"),
                           (F.col(run) if isinstance(run, str) else run).alias("run"), F.lit(sign).alias("sign"))

    events = [event(base, 1, F.lit(0)), event(base.join(first, base[ID] == first["_id"]), -1),
              event(lasting, 1, prefix="v."), event(lasting.where(F.col("until").isNotNull()), -1, "until", "v."),
              event(no_id.join(there, same, "left_anti"), 1)]
    days = (reduce(DataFrame.unionByName, events).where(F.col("date").isNotNull() & (F.col("dollars") > 0)).groupBy("date", "run")
            .agg(F.sum("sign").alias("lines"), F.sum(F.col("dollars").try_cast(EXACT) * F.col("sign")).alias("revenue")))
    by_day = Window.partitionBy("date").orderBy("run")
    standing = days.select("date", F.col("run").alias("from_run"), F.lead("run").over(by_day).alias("to_run"),
                           F.sum("lines").over(by_day).alias("lines"), F.sum("revenue").over(by_day).alias("revenue"))

    place = F.array_position(F.array(*[F.lit(str(s)) for s in starts]).cast("array<timestamp_ntz>"), F.col("started_at")) - 1
    order = Window.orderBy("as_of", "run_id")
    schedule = ok.select("run_id", "since", "as_of", place.alias("place"), F.lag("run_id").over(order).alias("previous"))
    known = standing.join(F.broadcast(schedule), F.col("date").between(F.col("since"), F.col("as_of"))
                          & (F.col("place") >= F.col("from_run")) & (F.col("to_run").isNull() | (F.col("place") < F.col("to_run"))))
    months = (known.groupBy("run_id", "previous", month_start("date").alias("month"))
              .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")).where(F.col("lines") > 0))
    before = months.select(F.col("run_id").alias("previous"), "month", F.col("revenue").alias("revenue_before"))
    return months.join(before, ["previous", "month"], "left").select(
        "run_id", "month", "lines", F.col("revenue").cast("double").alias("revenue"),
        (F.col("revenue") - F.col("revenue_before")).cast("double").alias("revenue_change"))
