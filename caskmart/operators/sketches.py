"""Bounded-error estimates and sampling for quick exploration.

All of them are single-pass aggregates whose partial state is small and
merged across tasks: HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for quantiles, and Bernoulli sampling in the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.functions.columns import month_start
from caskmart.sources import tables


def approx_stores_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering stores per month (HyperLogLog++, relative
    standard deviation `rsd`; 0.01 keeps estimates well within 5%)."""
    return lines.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("store_id", rsd).cast("double").alias("stores_estimate"))


def approx_sale_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact line count and approximate median, 90th and 99th percentile of
    line revenue per category code. The summary's rank error is at most
    1 / `accuracy` of the group size (0.1% at the default), inside a 1% bound,
    and every answer is a value present in the group."""
    q = F.percentile_approx("wholesale_revenue_dollars", [0.5, 0.9, 0.99], accuracy)
    agg = lines.where(F.col("product_category_code").isNotNull()).groupBy(
        F.col("product_category_code").alias("category")).agg(
        F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return agg.select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_products(lines: DataFrame, support: float = 0.01) -> DataFrame:
    """Products carrying at least `support` of all fact lines with a product.

    Counts per product are an aggregate combined map-side, so each task ships
    at most one partial count per product and a product holding a third of
    all lines is no hotter than any other; the threshold is compared with the total
    line count, computed as a scalar subquery. The counts are exact, which is within any
    stated error.
    """
    items = lines.where(F.col("product_id").isNotNull())
    per = items.groupBy(F.col("product_id").alias("item_number")).agg(F.count(F.lit(1)).alias("c"))
    total = items.agg(F.count(F.lit(1))).scalar()
    return (per.where(F.col("c") >= F.lit(support) * total)
            .select("item_number", F.col("c").cast("double").alias("lines_estimate")))


def sampled_rows(scan: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample of a file scan: each row is kept with probability
    `fraction` by a hash of the seed, its file's name and its place in the file.
    So the same seed and files give the same sample, however the files are split."""
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return scan.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))


def sampled_lines(sample: DataFrame) -> DataFrame:
    """The sampled fact lines' columns for exploration."""
    return sample.select("sales_id", "order_date", F.col("store_id").alias("store_number"),
                         F.col("wholesale_revenue_dollars").alias("sale_dollars"))


#: Size of a day's sketch of stores, as a power of two: a standard error of 0.8 %.
SKETCH_SIZE = 14


def daily_store_sketches(lines: DataFrame) -> DataFrame:
    """(order_date, stores): one mergeable distinct-count sketch of the ordering stores per day."""
    return lines.where(F.col("store_id").isNotNull()).groupBy("order_date").agg(
        F.hll_sketch_agg("store_id", F.lit(SKETCH_SIZE)).alias("stores"))


def replace_days(spark: SparkSession, path: str, lines: DataFrame, days: list[dt.date]) -> tables.Commit:
    """Store the summaries of these days anew from `lines`, which hold all lines of these days; others stay as they are."""
    months = sorted({str(day.replace(day=1)) for day in days})
    changed = F.col("order_date").isin(days)
    kept = tables.read_months(spark, path, only=months).where(~changed)
    return tables.write_by_month(kept.unionByName(daily_store_sketches(lines.where(changed))), path, "order_date", months=months)


def stores_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """`ranges` (range_end, range_days) with `stores_estimate`: about how many distinct stores ordered in the
    range_days days up to range_end. Reads one small summary per day, however many lines there are."""
    day = F.explode(F.sequence(F.date_sub("range_end", F.col("range_days").cast("int") - 1), "range_end"))
    merged = ranges.withColumn("order_date", day).join(sketches, "order_date").groupBy("range_end", "range_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("stores")).cast("double").alias("stores_estimate"))
    return ranges.join(merged, ["range_end", "range_days"], "left").select(
        "range_end", "range_days", F.coalesce("stores_estimate", F.lit(0.0)).alias("stores_estimate"))
