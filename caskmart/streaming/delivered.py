"""Structured Streaming over the delivery feed.

The feed is read as a file stream with the declared 26-column schema.
Replays (exact copies of a row within a delivery) are removed by streaming
deduplication. It keeps two hashes of every delivered row and no watermark,
so deliveries may arrive in any order and split over any number of files.
Progress and operator state live in the query's checkpoint folder; sinks are
either Spark's exactly-once file sink or `foreachBatch` writers that record
the batch id in the same commit as the data, so a restarted query neither
loses nor repeats rows.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskmart.params import BuildParams
from caskmart.sources import tables
from caskmart.sources.schemas import DELIVERY_SCHEMA

EVENT_TIME = "_event_time"
BATCH = "batch_id"


def read_feed(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The delivery feed as a stream, as delivered.

    `path` is the feed folder; a single local Parquet file is read through
    its folder with a file-name filter.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(os.path.abspath(path))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two independent hashes of a row. The pattern of NULLs is hashed too, since hashing skips them."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.xxhash64(nulls, *columns), F.hash(*columns)


def read_delivery_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The delivery feed as a stream, replays removed. A row counts once however late its copies come."""
    stream = read_feed(spark, path, max_files)
    # The delivery time has no zone; read its fields as UTC so event time, and
    # the day windows built on it, do not depend on the session's time zone.
    d = F.col("delivered_at")
    event_time = F.make_timestamp_ltz(F.year(d), F.month(d), F.dayofmonth(d), F.hour(d), F.minute(d),
                                      F.second(d), F.lit("UTC"))
    row, check = row_hashes(stream.columns)
    hashed = stream.withColumns({EVENT_TIME: event_time, "_row": row, "_check": check})
    return hashed.dropDuplicates(["delivery_id", "_row", "_check"]).drop("_row", "_check")


def counted(stream: DataFrame, since: dt.date) -> DataFrame:
    """Rows dated on or after the cutoff with positive revenue."""
    return stream.where((F.col("date") >= F.lit(since)) & (F.col("sale_dollars") > 0))


def start_fact_ingest(stream: DataFrame, params: BuildParams, out_path: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append each valid delivered line to a stored fact of delivered lines
    through the exactly-once file sink."""
    rows = counted(stream, params.since).select(
        F.col("invoice_and_item_number").alias("sales_id"), F.col("date").alias("order_date"),
        F.col("store_number").alias("store_id"), F.col("item_number").alias("product_id"),
        F.col("vendor_number").alias("vendor_id"), F.col("bottles_sold").alias("wholesale_bottles_sold"),
        "volume_sold_liters", F.col("state_bottle_cost").alias("wholesale_bottle_cost"),
        F.col("state_bottle_retail").alias("wholesale_bottle_retail"),
        F.col("sale_dollars").alias("wholesale_revenue_dollars"),
        ((F.col("state_bottle_retail") - F.col("state_bottle_cost")) * F.col("bottles_sold"))
        .alias("wholesale_profit_dollars"),
        (F.col("sale_dollars") * F.lit(params.markup)).alias("estimated_retail_revenue_dollars"),
        "delivery_id", "delivered_at")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def last_batch(spark: SparkSession, path: str) -> int:
    commit = tables.latest_commit(spark, path)
    if commit is None or not commit.note:
        return -1
    return int(json.loads(commit.note).get(BATCH, -1))


def _publish_once(df: DataFrame, path: str, batch_id: int, extra: dict | None = None) -> bool:
    """Replace the table at `path` with `df` unless this batch was already
    published there (a replay after a restart). Returns whether it wrote."""
    if last_batch(df.sparkSession, path) >= batch_id:
        return False
    tables.write_table(df, path, note=json.dumps({BATCH: batch_id, **(extra or {})}))
    return True


def start_daily_revenue(stream: DataFrame, params: BuildParams, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Tumbling one-day windows over delivery time: lines, revenue and
    distinct deliveries. Window state is kept in the checkpoint; each
    micro-batch's updated windows replace their rows in the stored table,
    which holds one row per window."""
    day = F.to_date("delivered_at").alias("_day")
    windows = counted(stream, params.since).groupBy(F.window(EVENT_TIME, "1 day"), day).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_dollars").alias("revenue"),
        F.collect_set("delivery_id").alias("_deliveries"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():  # a batch that only advanced the watermark changes no window
            return
        updated = batch.select(
            F.col("_day").cast("timestamp_ntz").alias("window_start"),
            F.col("lines").cast("long").alias("lines"), "revenue",
            F.size("_deliveries").cast("long").alias("deliveries"))
        if tables.latest_commit(spark, out_path) is None:
            merged = updated
        else:
            stored = tables.read_table(spark, out_path)
            merged = stored.join(updated.select("window_start"), "window_start", "left_anti").unionByName(updated)
        _publish_once(merged, out_path, batch_id)

    writer = (windows.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_health(stream: DataFrame, params: BuildParams, out_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """The one-row health report over delivered rows from the cutoff on,
    kept as a running global aggregate and stored again after each batch."""
    staged = stream.where(F.col("date") >= F.lit(params.since))
    running = staged.agg(
        F.min("date").alias("min_data_date"), F.max("date").alias("max_data_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sale_dollars") <= 0).alias("nonpos"),
        F.count_if(F.col("category_name").isNull()).alias("nocat"),
        F.count_if(F.col("store_number").isNull()).alias("nostore"))
    a = F.lit(params.as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = batch.select(
            "min_data_date", "max_data_date", a.alias("execution_date"),
            F.datediff(a, F.col("max_data_date")).cast("long").alias("days_since_last_update"),
            F.col("rows").cast("long").alias("total_rows_processed"),
            F.coalesce("nonpos", F.lit(0)).cast("long").alias("count_zero_or_negative_sales"),
            F.coalesce("nocat", F.lit(0)).cast("long").alias("count_missing_categories"),
            F.coalesce("nostore", F.lit(0)).cast("long").alias("count_missing_stores"))
        _publish_once(report, out_path, batch_id)

    writer = (running.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_late_line_cutoff(stream: DataFrame, params: BuildParams, out_path: str, late_path: str,
                           checkpoint: str, lateness_days: int = 30,
                           trigger: dict | None = None) -> StreamingQuery:
    """Revenue per order date from delivered lines, setting aside lines that
    arrive more than `lateness_days` behind the delivery watermark.

    A delivery's watermark is the latest delivery date among strictly earlier
    deliveries seen so far, minus `lateness_days`. The delivery times are stored
    with the result table's commit, so the watermark survives restarts, and all
    parts of a delivery have the same one however they are split over micro-batches.
    """
    rows = counted(stream, params.since).drop(EVENT_TIME)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty() or last_batch(spark, out_path) >= batch_id:
            return
        commit = tables.latest_commit(spark, out_path)
        seen = json.loads(commit.note).get("delivery_times", []) if commit and commit.note else []
        # One time per delivery, not per line.
        arrived = [r[0].isoformat() for r in batch.select("delivered_at").distinct().collect()]
        times = sorted({*seen, *arrived})
        marks = [(t, times[bisect.bisect_left(times, t) - 1] if t != times[0] else None) for t in arrived]
        marks = spark.createDataFrame(marks, "t string, earlier string").select(
            F.col("t").cast("timestamp_ntz").alias("delivered_at"),
            F.date_sub(F.col("earlier").cast("timestamp_ntz").cast("date"), lateness_days).alias("watermark"))
        tagged = batch.join(F.broadcast(marks), "delivered_at").select(*batch.columns, "watermark")
        late = F.col("watermark").isNotNull() & (F.col("date") < F.col("watermark"))
        late_rows = tagged.where(late).drop("watermark")
        on_time = (tagged.where(~late).groupBy(F.col("date").alias("order_date"))
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("sale_dollars").alias("revenue")))
        if commit is not None:
            stored = tables.read_commit(spark, commit)
            on_time = (stored.unionByName(on_time).groupBy("order_date")
                       .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
        result = on_time.select("order_date", F.col("lines").cast("long").alias("lines"), "revenue")
        if last_batch(spark, late_path) < batch_id:
            tables.append_partition(late_rows, late_path, "batch", str(batch_id),
                                    note=json.dumps({BATCH: batch_id}))
        tables.write_table(result, out_path, note=json.dumps(
            {BATCH: batch_id, "delivery_times": times}))

    writer = (rows.writeStream.outputMode("append").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()

