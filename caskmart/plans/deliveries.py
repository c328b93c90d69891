"""Late and corrected deliveries: dedup, upsert into the source, incremental
maintenance of the stored fact and store dimension, and delivery audits.

A delivery restates a line by carrying its id again; the version with the
latest `delivered_at` wins. Every step is keyed by line id, so the work is
a shuffle on the id, and only ids that a delivery touches are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskmart.functions.columns import month_start
from caskmart.operators.key_match import rows_with_keys, rows_without_keys
from caskmart.params import BuildParams
from caskmart.plans import marts
from caskmart.sources.schemas import SOURCE_COLUMNS

ID = "invoice_and_item_number"


def delivery_dedup(deliveries: DataFrame) -> DataFrame:
    """One row per distinct whole delivered row (NULLs equal): replays, which
    are exact copies within a batch, count once. Idempotent."""
    return deliveries.dropDuplicates()


def latest_delivered(deliveries: DataFrame) -> DataFrame:
    """Per non-NULL id, its version with the latest delivered_at (all 26
    columns). Of several, the one with the latest date, then the highest
    revenue stands, NULLs lowest; further ties are broken by the other columns in table order.
    One aggregate over a struct, combined map-side."""
    order = F.struct("delivered_at", "date", "sale_dollars")
    row = F.struct(*[c for c in deliveries.columns if c != "delivery_id"], "delivery_id")
    best = F.max(F.struct(order.alias("order"), row.alias("row")))
    latest = deliveries.where(F.col(ID).isNotNull()).groupBy(F.col(ID).alias("_id")).agg(best.alias("_v"))
    return latest.select(*[F.col(f"_v.row.{c}").alias(c) for c in deliveries.columns])


def _null_safe_all(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def merge_parts(base: DataFrame, deliveries: DataFrame, *, read_often: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(base rows kept, latest delivered versions, new NULL-id rows). With `read_often`, all but the
    base rows that no delivery can concern are checkpointed."""
    dedup = delivery_dedup(deliveries)
    latest = latest_delivered(dedup).select(*SOURCE_COLUMNS)
    kept = rows_without_keys(base.select(*SOURCE_COLUMNS), ID, touched_ids(deliveries), read_often=read_often)
    null_id = dedup.where(F.col(ID).isNull()).select(*SOURCE_COLUMNS).distinct()
    base_null = base.where(F.col(ID).isNull()).select(*SOURCE_COLUMNS)
    new_null = null_id.join(base_null, _null_safe_all(null_id, base_null, SOURCE_COLUMNS), "left_anti")
    return (kept, latest.checkpoint(), new_null.checkpoint()) if read_often else (kept, latest, new_null)


def merged_invoice_lines(base: DataFrame, deliveries: DataFrame, *, read_often: bool = False) -> DataFrame:
    """Upsert delivered lines into the source.

    Each delivered id takes its latest delivered version and replaces every
    base row with that id; other base rows (NULL ids and ids never delivered,
    repeats included) stay as stored. Delivered rows with a NULL id are added
    once per distinct row, unless that exact row is already in the base, so
    merging the same deliveries again changes nothing.

    If several tables are built from the result, `read_often` settles once what the
    deliveries change: each table then reads the base in one scan. It needs a checkpoint
    folder (`caskmart.session.shared_dir`) with room for the delivered lines and a few of the base.
    """
    kept, latest, new_null = merge_parts(base, deliveries, read_often=read_often)
    return kept.unionByName(latest).unionByName(new_null)


def fact_of(raw: DataFrame, params: BuildParams) -> DataFrame:
    return marts.sales_fact(marts.stage_sales(raw, params.since), params.markup)


def touched_ids(deliveries: DataFrame) -> DataFrame:
    return deliveries.where(F.col(ID).isNotNull()).select(F.col(ID).alias("_id")).distinct()


def fact_delta(base: DataFrame, deliveries: DataFrame, params: BuildParams) -> tuple[DataFrame, DataFrame]:
    """(fact rows removed, fact rows added) when `deliveries` are merged into
    `base`. Only rows whose id is delivered can leave the fact, and only the
    delivered versions (and new NULL-id rows) can enter it; the rest of the
    fact is the same before and after."""
    _, latest, new_null = merge_parts(base, deliveries)
    old_rows = rows_with_keys(base, ID, touched_ids(deliveries))
    return fact_of(old_rows, params), fact_of(latest.unionByName(new_null), params)


def changed_fact_months(base: DataFrame, deliveries: DataFrame, params: BuildParams) -> DataFrame:
    """Months whose bag of fact rows differs after merging the deliveries, with
    rows and revenue before and after.

    Only rows of delivered ids can change, so the months are found from the
    removed and added rows alone (multiset difference, NULLs equal). The
    "after" figures are the "before" figures of those months plus the delta,
    so the merged fact is never built in full."""
    removed, added = fact_delta(base, deliveries, params)
    diff = removed.exceptAll(added).unionByName(added.exceptAll(removed))
    months = diff.select(month_start("order_date").alias("month")).distinct()
    rev = "wholesale_revenue_dollars"

    def per_month(fact: DataFrame, sign: int, suffix: str) -> DataFrame:
        return (fact.join(F.broadcast(months), month_start("order_date") == months["month"], "left_semi")
                .groupBy(month_start("order_date").alias("month"))
                .agg((F.count(F.lit(1)) * sign).alias(f"n_{suffix}"), (F.sum(rev) * sign).alias(f"r_{suffix}")))

    before = per_month(fact_of(base, params), 1, "before")
    delta = per_month(removed, -1, "d").unionByName(per_month(added, 1, "d")).groupBy("month").agg(
        F.sum("n_d").alias("n_d"), F.sum("r_d").alias("r_d"))
    out = months.join(before, "month", "left").join(delta, "month", "left")
    n_before = F.coalesce("n_before", F.lit(0))
    r_before = F.coalesce("r_before", F.lit(0.0))
    return out.select(
        "month",
        n_before.cast("long").alias("rows_before"),
        (n_before + F.coalesce("n_d", F.lit(0))).cast("long").alias("rows_after"),
        r_before.alias("revenue_before"),
        F.when(n_before + F.coalesce("n_d", F.lit(0)) == 0, F.lit(0.0))
        .otherwise(r_before + F.coalesce("r_d", F.lit(0.0))).alias("revenue_after"))


def touched_stores(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Stores whose lines a delivery adds, restates or moves: stores on the
    delivered rows and on the base rows of delivered ids (NULL store kept)."""
    dedup = delivery_dedup(deliveries)
    old = rows_with_keys(base.select(ID, "store_number"), ID, touched_ids(deliveries)).select("store_number")
    return old.unionByName(dedup.select("store_number")).distinct()


def delivery_profile(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: time, stored rows, distinct rows, new and restated ids,
    and the lag in days from order date to delivery (max and exact median).

    An id is new in the delivery where it first appears, when the base does
    not have it. First appearances come from one aggregate per id; base ids
    are cut down to delivered ids with a semi-join before they are
    deduplicated."""
    stats = deliveries.groupBy("delivery_id").agg(
        F.max("delivered_at").alias("delivered_at"), F.count(F.lit(1)).cast("long").alias("rows"))
    dedup = delivery_dedup(deliveries)
    lag = F.datediff(F.to_date("delivered_at"), F.col("date"))
    lags = dedup.groupBy("delivery_id").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.max(F.when(F.col("date").isNotNull(), lag)).cast("long").alias("max_lag_days"),
        F.percentile(F.when(F.col("date").isNotNull(), lag), 0.5).alias("median_lag_days"))
    per_id = dedup.where(F.col(ID).isNotNull()).select("delivery_id", "delivered_at", ID).distinct()
    first = per_id.groupBy(ID).agg(F.min("delivered_at").alias("first_at"))
    # Only delivered ids can be found in the base; matching them first keeps
    # the distinct to delivered lines instead of every source line.
    delivered = per_id.select(F.col(ID).alias("_id")).distinct()
    in_base = (base.select(F.col(ID).alias("_id"))
               .join(delivered, "_id", "left_semi").distinct())
    flags = (per_id.join(first, ID)
             .join(in_base, F.col(ID) == F.col("_id"), "left")
             .select("delivery_id",
                     ((F.col("delivered_at") == F.col("first_at")) & F.col("_id").isNull()).alias("is_new")))
    counts = flags.groupBy("delivery_id").agg(
        F.count_if("is_new").cast("long").alias("new_lines"),
        F.count_if(~F.col("is_new")).cast("long").alias("restated_lines"))
    out = stats.join(lags, "delivery_id").join(counts, "delivery_id", "left")
    return out.select("delivery_id", "delivered_at", "rows", "distinct_rows",
                      F.coalesce("new_lines", F.lit(0)).cast("long").alias("new_lines"),
                      F.coalesce("restated_lines", F.lit(0)).cast("long").alias("restated_lines"),
                      "max_lag_days", "median_lag_days")


def restatement_audit(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per id present in both tables, whose base rows are all identical: the
    original quantities and revenue against the final delivered version.
    The base is cut down to delivered ids before its rows are grouped whole,
    so only restated lines, and few others, are shuffled."""
    dedup = delivery_dedup(deliveries)
    restated = rows_with_keys(base, ID, touched_ids(deliveries))
    base_versions = (restated.groupBy(*SOURCE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(ID)))
                     .where(F.col("_versions") == 1)
                     .select(ID, F.col("bottles_sold").alias("original_bottles"),
                             F.col("sale_dollars").alias("original_revenue")))
    times = dedup.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.count_distinct("delivery_id").cast("long").alias("times_restated"))
    final = latest_delivered(dedup).select(ID, F.col("bottles_sold").alias("final_bottles"),
                                          F.col("sale_dollars").alias("final_revenue"))
    out = base_versions.join(times, ID).join(final, ID)
    return out.select(ID, "times_restated", "original_bottles", "final_bottles", "original_revenue",
                      "final_revenue", (F.col("final_revenue") - F.col("original_revenue")).alias("revenue_change"),
                      (F.col("final_bottles") == 0).alias("cancelled"))


def deliveries_in_order(deliveries: DataFrame) -> list[tuple[int, dt.datetime]]:
    """(delivery_id, delivered_at) of every delivery in arrival order. One row
    per delivery batch: bounded by the number of batches, not by lines."""
    rows = deliveries.groupBy("delivery_id").agg(F.max("delivered_at").alias("t")).orderBy("t", "delivery_id").collect()
    return [(r["delivery_id"], r["t"]) for r in rows]
