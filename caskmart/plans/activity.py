"""Store and product activity: churn, rolling revenue, cohorts, ordering
regularity, spikes, gaps in the calendar, product velocity, baskets,
returns, launches and year-over-year growth.

Every per-store or per-product window runs over rows already aggregated to
one per (store, day) or (store, month), so a store that holds a large share
of all lines contributes at most one row per day to its window partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskmart.functions.calendar import day_spine
from caskmart.functions.columns import exact_sum, invoice_of, month_start, upper_trim
from caskmart.plans.dashboard import BOTTLES, REV



def churned_stores(staged: DataFrame, as_of: dt.date, window_days: int = 180) -> DataFrame:
    """Named stores whose last staged line is before as_of minus the window."""
    per = staged.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.sum(REV).alias("revenue"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    a = F.lit(as_of)
    return per.where(F.col("last_order_date") < F.date_sub(a, window_days)).select(
        F.col("store_id").alias("store_number"), "last_order_date",
        F.datediff(a, F.col("last_order_date")).cast("long").alias("days_inactive"),
        "revenue", "lines")


def store_days(lines: DataFrame) -> DataFrame:
    """Fact lines of named stores reduced to one row per store and day."""
    return lines.where(F.col("store_id").isNotNull()).groupBy(
        F.col("store_id").alias("store_number"), "order_date"
    ).agg(F.sum(REV).alias("day_revenue"))


def store_rolling_revenue(lines: DataFrame, days: int = 28) -> DataFrame:
    """Daily revenue per store with the sum over the trailing `days` calendar
    days (a range frame over the day number, so gaps add nothing)."""
    daily = store_days(lines)
    frame = (Window.partitionBy("store_number").orderBy(F.unix_date("order_date"))
             .rangeBetween(-(days - 1), 0))
    return daily.select("store_number", "order_date", "day_revenue",
                        F.sum("day_revenue").over(frame).alias(f"rolling_{days}d_revenue"))


def store_abc_class(lines: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """ABC classes by place in the cumulative revenue distribution.

    Stores are ranked within bands of similar revenue, side by side; each band
    starts from the totals of the bands above it. Bands are sixteenths of a
    power of two, so their number does not grow with the stores. All totals are
    exact sums: equal revenues tie in any row order.
    """
    per = lines.where(F.col("store_id").isNotNull()).groupBy(
        F.col("store_id").alias("store_number")).agg(exact_sum(REV).alias("revenue")).withColumn(
        "_band", F.floor(16 * F.log2("revenue")))
    above = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = per.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"), F.sum("revenue").alias("_sum")).select(
        "_band",
        F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_stores_above"),
        F.coalesce(F.sum("_sum").over(above), F.lit(0)).alias("_above"),
        F.sum("_sum").over(every).alias("_total"),
    )
    order = Window.partitionBy("_band").orderBy(F.col("revenue").desc(), F.col("store_number").asc())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = per.join(F.broadcast(bands), "_band").select(
        "store_number",
        (F.col("_stores_above") + F.row_number().over(order)).cast("long").alias("rank"),
        F.col("revenue").cast("double").alias("revenue"),
        (F.col("_above") + F.coalesce(F.sum("revenue").over(before), F.lit(0))).alias("_before"),
        "_total",
    )
    share = F.try_divide(F.col("_before").cast("double"), F.col("_total").cast("double"))
    return ranked.select(
        "store_number", "rank", "revenue", share.alias("prior_share"),
        F.when(share < a_share, "A").when(share < b_share, "B").otherwise("C").alias("abc_class"))


def store_cohort_retention(lines: DataFrame) -> DataFrame:
    """Stores grouped by the month of their first fact line; per later month,
    how many of them still order."""
    months = (lines.where(F.col("store_id").isNotNull())
              .select(F.col("store_id").alias("store"), month_start("order_date").alias("month"))
              .distinct())
    cohort = months.groupBy("store").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_size"))
    active = (months.join(cohort, "store")
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("long").alias("months_since"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).cast("long").alias("active_stores")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_stores",
        (F.col("active_stores") / F.col("cohort_size")).alias("retention"))


def store_order_gaps(lines: DataFrame) -> DataFrame:
    """Per store: distinct order days, first and last, longest and mean gap."""
    days = lines.where(F.col("store_id").isNotNull()).select(
        F.col("store_id").alias("store_number"), "order_date").distinct()
    prev = F.lag("order_date").over(Window.partitionBy("store_number").orderBy("order_date"))
    gaps = days.withColumn("gap", F.datediff("order_date", prev))
    return gaps.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("long").alias("order_days"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.max("gap").cast("long").alias("max_gap_days"),
        F.avg("gap").alias("mean_gap_days"))


def store_revenue_spikes(lines: DataFrame, min_days: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Store days whose revenue exceeds the store's mean daily revenue by more
    than `sigmas` population standard deviations (stores with at least
    `min_days` order days)."""
    daily = store_days(lines)
    w = Window.partitionBy("store_number")
    stats = daily.select(
        "store_number", "order_date", "day_revenue",
        F.count(F.lit(1)).over(w).alias("_days"),
        F.avg("day_revenue").over(w).alias("store_mean"),
        F.stddev_pop("day_revenue").over(w).alias("store_stddev"))
    return stats.where((F.col("_days") >= min_days)
                       & (F.col("day_revenue") > F.col("store_mean") + F.lit(sigmas) * F.col("store_stddev"))
                       ).select("store_number", "order_date", "day_revenue", "store_mean", "store_stddev")


def days_without_sales(spark: SparkSession, lines: DataFrame, start: dt.date, as_of: dt.date) -> DataFrame:
    """Weekdays from `start` to `as_of` with no fact line. The calendar side is
    generated and bounded by the number of days; the fact side is reduced to
    its distinct dates before the anti-join."""
    cal = day_spine(spark, start, as_of, "day").where(~F.dayofweek("day").isin(1, 7))
    sold = lines.select(F.col("order_date").alias("day")).distinct()
    return cal.join(sold, "day", "left_anti").select("day", F.date_format("day", "EEEE").alias("day_name"))


def product_velocity(lines: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Bottles per product over the `days` ending on as_of, per-day rate,
    last sale in the window and distinct stores."""
    a = F.lit(as_of)
    win = lines.where(F.col("product_id").isNotNull()
                      & (F.col("order_date") > F.date_sub(a, days)) & (F.col("order_date") <= a))
    agg = win.groupBy(F.col("product_id").alias("item_number")).agg(
        F.sum(BOTTLES).cast("long").alias("bottles"),
        F.max("order_date").alias("last_sold"),
        F.count_distinct("store_id").cast("long").alias("stores"))
    return agg.select("item_number", "bottles", (F.col("bottles") / F.lit(float(days))).alias("bottles_per_day"),
                      "last_sold", "stores")


def invoice_basket_stats(lines: DataFrame) -> DataFrame:
    """Whole invoices rebuilt from their lines (the line id minus its five-digit
    line number): store, date, distinct lines, bottles and revenue."""
    inv = lines.withColumn("invoice", invoice_of("sales_id")).where(F.col("invoice").isNotNull())
    return inv.groupBy("invoice").agg(
        F.min("store_id").alias("store_number"),
        F.min("order_date").alias("order_date"),
        F.count_distinct("sales_id").cast("long").alias("lines"),
        F.sum(BOTTLES).cast("long").alias("bottles"),
        F.sum(REV).alias("revenue"))


def returns_by_store_month(staged: DataFrame) -> DataFrame:
    """Returned bottles and refunded dollars per store and month."""
    ret = staged.where(F.col(BOTTLES) < 0)
    return ret.groupBy(F.col("store_id").alias("store_number"), month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("return_lines"),
        (-F.sum(BOTTLES)).cast("long").alias("bottles_returned"),
        F.sum(REV).alias("refund_dollars"))


def new_products_by_month(raw: DataFrame) -> DataFrame:
    """Products launched per month (month of their first line, all history),
    the revenue of their lines in that month and the stores that bought them."""
    rows = raw.where(F.col("item_number").isNotNull() & F.col("date").isNotNull()).select(
        "item_number", month_start("date").alias("month"), "sale_dollars", "store_number")
    launch = rows.groupBy("item_number").agg(F.min("month").alias("month"))
    first_month = rows.join(launch, ["item_number", "month"], "left_semi")
    return first_month.groupBy("month").agg(
        F.count_distinct("item_number").cast("long").alias("new_products"),
        F.sum("sale_dollars").alias("launch_revenue"),
        F.count_distinct("store_number").cast("long").alias("stores"))


def category_yoy_growth(raw: DataFrame) -> DataFrame:
    """Revenue per category (name trimmed and upper-cased) and month, against
    the same category twelve months earlier. No cutoff, so the first staged
    year can compare with the year before."""
    cat = upper_trim("category_name")
    per = (raw.where(F.col("date").isNotNull() & (F.col("sale_dollars") > 0)
                     & F.col("category_name").isNotNull() & (cat != ""))
           .groupBy(cat.alias("category"), month_start("date").alias("month"))
           .agg(F.sum("sale_dollars").alias("revenue")))
    prior = per.select("category", F.add_months("month", 12).alias("month"),
                       F.col("revenue").alias("prior_revenue"))
    joined = per.join(prior, ["category", "month"], "left")
    growth = F.try_subtract(F.try_divide(F.col("revenue"), F.col("prior_revenue")), F.lit(1.0))
    return joined.select("category", "month", "revenue", "prior_revenue",
                         F.when(F.col("prior_revenue") != 0, growth).alias("growth"))
