"""Monthly revenue kept current while deliveries stream in, each correction replacing the line it corrects.

The stream keeps one version per delivered line, the one that stands: a keyed state in the
query's checkpoint folder. When a later version arrives, the old one is taken out of its
month and the new one added to its own. A line delivered for the first time takes out the
source's rows of that id. The stored totals have one row per month, and each micro-batch
changes them in one commit that also records the batch, so a restart repeats nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caskmart.functions.columns import EXACT, month_start
from caskmart.params import BuildParams
from caskmart.sources import tables
from caskmart.sources.schemas import SOURCE_COLUMNS
from caskmart.streaming.delivered import BATCH, last_batch, row_hashes

ID = "invoice_and_item_number"
#: Changes to the totals: a version added (1) or taken out (-1), or a line delivered for the first time (0).
CHANGES = "key string, sign int, day int, dollars double"


def _key() -> Column:
    """The line id, or for a row without one its content: such rows count once each."""
    row, check = row_hashes(SOURCE_COLUMNS)
    return F.coalesce(F.col(ID), F.concat_ws(" ", F.lit("\0"), row, check))


def _replace(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a line's greatest version by delivery time, date and revenue; tell what that changes."""
    old = state.get if state.exists else None
    new = max(version for rows in arrived for version in rows[["delivered", "day", "dollars"]].itertuples(index=False, name=None))
    if old is not None and new <= old:
        return
    state.update(new)
    changes = [(key[0], 1, *new[1:]), (key[0], 0, 0, 0.0) if old is None else (key[0], -1, *old[1:])]
    yield pd.DataFrame(changes, columns=["key", "sign", "day", "dollars"])


def _totals(changes: DataFrame, params: BuildParams) -> DataFrame:
    """(month, lines, revenue) that counted rows (date, dollars, sign) add up to."""
    counted = changes.where((F.col("date") >= F.lit(params.since)) & (F.col("dollars") > 0))
    return counted.groupBy(month_start("date").alias("month")).agg(
        F.sum("sign").cast("long").alias("lines"), F.sum(F.col("dollars").try_cast(EXACT) * F.col("sign")).cast("decimal(38,4)").alias("revenue"))


def start_monthly_revenue(feed: DataFrame, base: DataFrame, params: BuildParams, out_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the table at `out_path` (month, lines, revenue) equal to the totals of `base` with all
    deliveries merged in, in whatever order and pieces they arrive. Months without a counted line go.

    `feed` comes from `read_feed`. Each micro-batch looks up the first-time ids in `base`: a scan of
    three columns that the batch's ids are broadcast to while they are few. Revenue is an exact decimal.
    """
    spark = base.sparkSession
    source = base.select(ID, "date", F.col("sale_dollars").alias("dollars"), F.lit(-1).alias("sign"))
    if tables.latest_commit(spark, out_path) is None:
        tables.write_table(_totals(source.withColumn("sign", F.lit(1)), params), out_path, note=json.dumps({BATCH: -1}))

    versions = feed.select(
        _key().alias("key"), F.col("delivered_at").cast("string").alias("delivered"),
        F.coalesce(F.unix_date("date"), F.lit(-(1 << 30))).alias("day"),  # NULLs are lowest, and not counted
        F.coalesce("sale_dollars", F.lit(float("-inf"))).alias("dollars"))
    changes = versions.groupBy("key").applyInPandasWithState(
        _replace, CHANGES, "delivered string, day int, dollars double", "update", GroupStateTimeout.NoTimeout)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if last_batch(spark, out_path) >= batch_id:
            return
        batch = batch.persist()  # the state must not be computed twice
        first = batch.where("sign = 0").select("key")
        replaced = source.join(first, source[ID] == first["key"], "left_semi").drop(ID)
        no_id = base.where(F.col(ID).isNull()).withColumn("key", _key()).dropDuplicates(["key"]).join(first, "key", "left_semi")
        new = batch.where("sign <> 0").select(F.date_from_unix_date("day").alias("date"), "dollars", "sign")
        known = no_id.select("date", F.col("sale_dollars").alias("dollars"), F.lit(-1).alias("sign"))
        changed = _totals(new.unionByName(replaced).unionByName(known), params)
        totals = tables.read_table(spark, out_path).unionByName(changed).groupBy("month").agg(
            F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
        tables.write_table(totals.where("lines > 0"), out_path, note=json.dumps({BATCH: batch_id}))
        batch.unpersist()

    writer = changes.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
