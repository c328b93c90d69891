"""Runnable streaming jobs: each takes a session and the folder holding the
raw tables, runs its stream over every delivery available now, and returns
the stored result read back as a batch DataFrame.

Each run gets a fresh folder under the cluster's shared checkpoint folder
for its checkpoint and tables. To keep a stream running, call the `start_*`
functions of `caskmart.streaming.delivered` with a fixed folder and a
processing-time trigger; a restart with the same folder resumes where the
stream stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.jobs import load_params
from caskmart.session import new_run_dir
from caskmart.sources import readers, tables
from caskmart.streaming import corrections, delivered


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivered.read_delivery_stream(spark, readers.table_path(data_dir, "line_deliveries"))


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The stored table, or none of its rows if no delivered line has counted yet."""
    if tables.latest_commit(spark, path) is None:
        return spark.createDataFrame([], columns)
    return tables.read_table(spark, path)


def streaming_fact_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    root = new_run_dir(spark, "delivered_fact")
    delivered.start_fact_ingest(_feed(spark, data_dir), p, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/table")


def streaming_daily_delivered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    root = new_run_dir(spark, "daily_delivered_revenue")
    delivered.start_daily_revenue(_feed(spark, data_dir), p, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return _stored(spark, f"{root}/table", "window_start timestamp_ntz, lines long, revenue double, deliveries long")


def late_line_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    root = new_run_dir(spark, "late_line_cutoff")
    query = delivered.start_late_line_cutoff(_feed(spark, data_dir), p, f"{root}/table", f"{root}/late",
                                             f"{root}/checkpoint")
    query.awaitTermination()
    return _stored(spark, f"{root}/table", "order_date date, lines long, revenue double")


def streaming_health(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    root = new_run_dir(spark, "streaming_health")
    delivered.start_health(_feed(spark, data_dir), p, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return tables.read_table(spark, f"{root}/table")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    root = new_run_dir(spark, "monthly_revenue")
    feed = delivered.read_feed(spark, readers.table_path(data_dir, "line_deliveries"))
    corrections.start_monthly_revenue(feed, readers.invoice_lines(spark, data_dir), p, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return tables.read_table(spark, f"{root}/table").withColumn("revenue", F.col("revenue").cast("double"))
