"""Incremental maintenance of stored tables as deliveries arrive.

Applied deliveries are recorded in the commit record of the table they
changed, in the same commit that publishes the change. A run that stops
before its commit leaves nothing recorded, so on restart it applies the same
deliveries again from the same stored state: each delivery takes effect
exactly once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.functions.columns import month_start
from caskmart.operators.key_match import rows_with_keys, rows_without_keys
from caskmart.params import BuildParams
from caskmart.plans import marts
from caskmart.plans.deliveries import (
    ID,
    fact_of,
    latest_delivered,
    merged_invoice_lines,
    touched_ids,
    touched_stores,
)
from caskmart.sources import tables
from caskmart.sources.schemas import FACT_CONTRACT, SOURCE_COLUMNS

APPLIED = "applied_deliveries"


def applied_deliveries(spark: SparkSession, path: str) -> set[int]:
    """Delivery ids applied to the table's current version.

    Each incremental commit records the full set applied so far, and a full
    replacement records none, so only the newest commit is read."""
    commit = tables.latest_commit(spark, path)
    if commit is None or not commit.note:
        return set()
    return set(json.loads(commit.note).get(APPLIED, []))


def pending(spark: SparkSession, path: str, deliveries: DataFrame) -> tuple[DataFrame, list[int], list[int]]:
    """Deliveries not yet applied to the table at `path`, their ids, and the
    ids applied after this batch (one entry per delivery batch)."""
    done = applied_deliveries(spark, path)
    ids = [r[0] for r in deliveries.select("delivery_id").distinct().collect() if r[0] not in done]
    return deliveries.where(F.col("delivery_id").isin(ids)), sorted(ids), sorted(done | set(ids))


def apply_deliveries_to_fact(spark: SparkSession, fact_path: str, base: DataFrame, deliveries: DataFrame,
                             params: BuildParams, note: dict | None = None) -> list[int]:
    """Merge pending deliveries into the stored month-partitioned fact, so that
    it equals the fact rebuilt from the merged lines.

    `deliveries` is the whole feed so far, and `base` the source the fact was built
    from. Rows whose id a pending delivery has leave the fact; each such id's latest
    version in the whole feed enters it, so deliveries may be applied in any order.
    A row without id enters once, unless the base or an applied delivery has it.
    Only months whose rows really change are rewritten; the commit records the
    applied deliveries, and `note` with them. Returns the delivery ids applied by this call.
    """
    todo, ids, applied = pending(spark, fact_path, deliveries)
    if not ids:
        return []
    touched = touched_ids(todo)
    latest = latest_delivered(deliveries.join(touched, deliveries[ID] == touched["_id"], "left_semi")).select(*SOURCE_COLUMNS)
    known = base.select(*SOURCE_COLUMNS).unionByName(
        deliveries.where(~F.col("delivery_id").isin(ids)).select(*SOURCE_COLUMNS))
    no_id = F.col(ID).isNull()
    new_null = todo.where(no_id).select(*SOURCE_COLUMNS).distinct().subtract(known.where(no_id))
    stored = tables.read_table(spark, fact_path)
    # As large as the deliveries; read three times below.
    added = fact_of(latest.unionByName(new_null), params).select(*stored.columns).persist()
    leaving = rows_with_keys(stored, "sales_id", touched).persist()
    changed = leaving.exceptAll(added).unionByName(added.exceptAll(leaving))
    # Month lists are bounded by the calendar, not by the number of lines.
    months = sorted(str(r[0]) for r in changed.select(month_start("order_date")).distinct().collect())
    keep = rows_without_keys(tables.read_months(spark, fact_path, only=months), "sales_id", touched)
    entering = added.where(month_start("order_date").cast("string").isin(months))
    tables.write_by_month(keep.unionByName(entering.select(*keep.columns)), fact_path, "order_date", contract=FACT_CONTRACT,
                          months=months, note=json.dumps({**(note or {}), APPLIED: applied}))
    added.unpersist()
    leaving.unpersist()
    return ids


def stored_months(spark: SparkSession, before: tables.Commit, after: tables.Commit) -> DataFrame:
    """(month, row_count, rewritten) for each month that a month-partitioned table has in its version `after`.

    A month was rewritten if the two versions keep it in different folders. Rows are counted
    where they are stored; the folder names give the month, so no column is read."""
    rewritten = [(month, (before.parts or {}).get(month) != version) for month, version in (after.parts or {}).items()]
    months = spark.createDataFrame(rewritten, "month string, rewritten boolean")
    month = F.regexp_extract(F.input_file_name(), f"{after.partition_col}=([^/]+)", 1)
    counts = tables.read_commit(spark, after).select(month.alias("month")).groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(F.broadcast(months), "month").select(F.col("month").cast("date").alias("month"), "row_count", "rewritten")


def refresh_store_dim(spark: SparkSession, store_path: str, base: DataFrame, deliveries: DataFrame,
                      params: BuildParams) -> list[int]:
    """Recompute the stored store dimension for the stores the pending
    deliveries touch, from the merged lines; other stores keep their stored
    rows. `base` is the source as of the stored dimension. Returns the
    delivery ids applied."""
    todo, ids, applied = pending(spark, store_path, deliveries)
    if not ids:
        return []
    touched = touched_stores(base, todo).select(F.col("store_number").alias("_store"))
    # Every line of a touched store, and nothing else, is needed: the merge of
    # that slice equals the slice of the full merge, because every delivered
    # row's store is touched.
    base_touched = base.join(touched, base["store_number"].eqNullSafe(touched["_store"]), "left_semi")
    merged = merged_invoice_lines(base_touched, todo)
    staged = marts.stage_sales(merged, params.since)
    staged_touched = staged.join(touched, staged["store_id"].eqNullSafe(touched["_store"]), "left_semi")
    fresh = marts.store_dim(staged_touched, params)
    stored = tables.read_table(spark, store_path)
    untouched = stored.join(touched, stored["store_id"].eqNullSafe(touched["_store"]), "left_anti")
    refreshed = untouched.unionByName(fresh)
    tables.write_clustered(refreshed, store_path, ["store_tier", "store_county"],
                           note=json.dumps({APPLIED: applied}))
    return ids
