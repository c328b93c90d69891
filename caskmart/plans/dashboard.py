"""Dashboard aggregates: headline totals, trends, breakdowns and rankings.

Most reports read *fact lines*: staged lines that pass the fact's rule
(dated, positive revenue) but keep every staged column, so geography and
category text as written on the line stay available. Every report is one or
two hash aggregates whose partial step runs before the shuffle; windows run
only over aggregated rows, whose count is bounded by the grouping keys
(stores, months, categories), never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskmart.functions.columns import (
    exact_sum,
    is_weekend,
    month_start,
    strip_ws,
    upper_trim,
    year_quarter,
)

REV = "wholesale_revenue_dollars"
PROFIT = "wholesale_profit_dollars"
BOTTLES = "wholesale_bottles_sold"
LITERS = "volume_sold_liters"


def fact_lines(staged: DataFrame) -> DataFrame:
    """Staged lines the sales fact keeps, with all staged columns."""
    return staged.where(F.col("order_date").isNotNull() & (F.col(REV) > 0))


def kpi_overview(lines: DataFrame, markup: float = 1.20) -> DataFrame:
    """One row: revenue, profit, estimated retail, bottles and liters over all
    fact lines, and the line count. Money and liters are summed as decimals so
    the totals do not depend on partitioning."""
    agg = lines.agg(
        exact_sum(REV).alias("r"),
        exact_sum(PROFIT).alias("p"),
        F.sum(BOTTLES).alias("b"),
        exact_sum(LITERS).alias("l"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        F.col("r").cast("double").alias("total_revenue"),
        F.col("p").cast("double").alias("total_profit"),
        (F.col("r").cast("double") * F.lit(markup)).alias("total_estimated_retail"),
        F.col("b").cast("long").alias("total_bottles"),
        F.col("l").cast("double").alias("total_liters"),
        F.col("n").cast("long").alias("fact_rows"),
    )


PERIODS = {"day": "order_date", "month": "year_month", "year_month": "year_month",
           "quarter": "year_quarter", "year_quarter": "year_quarter", "year": "year"}


def sales_trend(wide: DataFrame, period: str = "year_month") -> DataFrame:
    """Revenue, profit and lines per calendar period of the wide table (day,
    month, quarter or year). Lines past the calendar's end share a NULL period."""
    key = PERIODS[period]
    return wide.groupBy(key).agg(
        F.sum(REV).alias("revenue"),
        F.sum(PROFIT).alias("profit"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def profit_breakdown(wide: DataFrame, by: str = "product_category") -> DataFrame:
    """Revenue, profit, margin (profit / revenue) and lines per group of the
    wide table; NULL is one group, the empty string another."""
    agg = wide.groupBy(by).agg(
        F.sum(REV).alias("revenue"),
        F.sum(PROFIT).alias("profit"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )
    return agg.select(by, "revenue", "profit",
                      F.try_divide(F.col("profit"), F.col("revenue")).alias("margin"), "lines")


def sales_by_geography(lines: DataFrame) -> DataFrame:
    """Revenue, liters, distinct stores and lines per (county, city) as written."""
    return lines.groupBy(F.col("store_county").alias("county"), F.col("store_city").alias("city")).agg(
        F.sum(REV).alias("revenue"),
        F.sum(LITERS).alias("liters"),
        F.count_distinct("store_id").cast("long").alias("stores"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def monthly_revenue_by_county(lines: DataFrame) -> DataFrame:
    """Revenue, bottles and lines per county and month, county names compared
    without case or surrounding white space of any kind."""
    return lines.groupBy(
        F.upper(strip_ws("store_county")).alias("county_key"), month_start("order_date").alias("month")
    ).agg(
        F.sum(REV).alias("revenue"),
        F.sum(BOTTLES).cast("long").alias("bottles"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def top_stores_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest revenue, ties by store number as text.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one
    merge of k rows per partition, so no task ever holds all stores.
    """
    per_store = lines.where(F.col("store_id").isNotNull()).groupBy("store_id").agg(
        exact_sum(REV).alias("revenue"), F.count(F.lit(1)).cast("long").alias("lines"))
    top = per_store.orderBy(F.col("revenue").desc(), F.col("store_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"),
                      F.col("store_id").alias("store_number"), F.col("revenue").cast("double").alias("revenue"), "lines")


def top_products_per_category(lines: DataFrame, k: int = 5) -> DataFrame:
    """Per category (line's own name, trimmed and upper-cased), the k products
    with the highest revenue; ties by item number as text. The rank filter is
    planned as a group limit applied before and after the shuffle."""
    cat = upper_trim("product_category")
    per = (lines.where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull()
                       & (cat != ""))
           .groupBy(cat.alias("category"), F.col("product_id").alias("item_number"))
           .agg(exact_sum(REV).alias("revenue"), F.sum(BOTTLES).cast("long").alias("bottles")))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("item_number").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "item_number", F.col("revenue").cast("double").alias("revenue"), "bottles")


def vendor_market_share(lines: DataFrame) -> DataFrame:
    """Each vendor's revenue per month and its share of the month's revenue."""
    per = lines.groupBy(month_start("order_date").alias("month"), F.col("vendor_id").alias("vendor_number")) \
        .agg(F.sum(REV).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.select("month", "vendor_number", "revenue", F.try_divide(F.col("revenue"), total).alias("share"))


def category_mix_by_quarter(lines: DataFrame) -> DataFrame:
    """Liters per category code and quarter, and the code's share of the quarter."""
    per = (lines.where(F.col(LITERS).isNotNull())
           .groupBy(year_quarter("order_date").alias("year_quarter"),
                    F.col("product_category_code").alias("category"))
           .agg(F.sum(LITERS).alias("liters")))
    total = F.sum("liters").over(Window.partitionBy("year_quarter"))
    return per.select("year_quarter", "category", "liters", F.try_divide(F.col("liters"), total).alias("share"))


def weekend_vs_weekday(lines: DataFrame) -> DataFrame:
    """Lines, revenue and revenue per line on weekend versus weekday orders."""
    agg = lines.groupBy(is_weekend("order_date").alias("is_weekend")).agg(
        F.count(F.lit(1)).cast("long").alias("lines"), F.sum(REV).alias("revenue"))
    return agg.select("is_weekend", "lines", "revenue",
                      F.try_divide(F.col("revenue"), F.col("lines").cast("double")).alias("revenue_per_line"))


def county_revenue_rank(lines: DataFrame) -> DataFrame:
    """Counties ranked by revenue within each month (dense rank), with their
    share of the month's revenue over named counties."""
    per = (lines.where(F.col("store_county").isNotNull())
           .groupBy(month_start("order_date").alias("month"), upper_trim("store_county").alias("county_key"))
           .agg(exact_sum(REV).alias("_exact"))
           .withColumn("revenue", F.col("_exact").cast("double")))
    by_month = Window.partitionBy("month")
    return per.select(
        "month", "county_key", "revenue",
        F.dense_rank().over(by_month.orderBy(F.col("_exact").desc())).cast("long").alias("revenue_rank"),
        F.try_divide(F.col("revenue"), F.sum("revenue").over(by_month)).alias("month_share"),
    )


def year_to_date_revenue(lines: DataFrame) -> DataFrame:
    """Monthly revenue and profit with running totals within each year."""
    per = lines.groupBy(month_start("order_date").alias("month")).agg(
        F.sum(REV).alias("revenue"), F.sum(PROFIT).alias("profit"))
    ytd = (Window.partitionBy(F.year("month")).orderBy("month")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("month", "revenue", F.sum("revenue").over(ytd).alias("ytd_revenue"),
                      "profit", F.sum("profit").over(ytd).alias("ytd_profit"))


def bottle_size_mix(lines: DataFrame) -> DataFrame:
    """Lines, bottles and liters per bottle size, and each size's liter share.
    The share's window spans only the aggregated sizes (a few dozen rows)."""
    per = lines.groupBy("bottle_volume_ml").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(BOTTLES).cast("long").alias("bottles"),
        F.sum(LITERS).alias("liters"))
    total = F.sum("liters").over(Window.partitionBy(F.lit(1)))
    return per.select("bottle_volume_ml", "lines", "bottles", "liters",
                      F.try_divide(F.col("liters"), total).alias("liter_share"))


def vendor_margin(lines: DataFrame) -> DataFrame:
    """Revenue, profit, margin, distinct products and lines per vendor."""
    agg = lines.groupBy(F.col("vendor_id").alias("vendor_number")).agg(
        F.sum(REV).alias("revenue"), F.sum(PROFIT).alias("profit"),
        F.count_distinct("product_id").cast("long").alias("products"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    return agg.select("vendor_number", "revenue", "profit",
                      F.try_divide(F.col("profit"), F.col("revenue")).alias("margin"), "products", "lines")


def store_daily_summary(lines: DataFrame) -> DataFrame:
    """One row per store and day: lines, bottles, liters, revenue, profit."""
    return lines.groupBy(F.col("store_id").alias("store_number"), "order_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum(BOTTLES).cast("long").alias("bottles"),
        F.sum(LITERS).alias("liters"),
        F.sum(REV).alias("revenue"),
        F.sum(PROFIT).alias("profit"))


def store_tier_summary(stores: DataFrame) -> DataFrame:
    """Stores and their revenue per tier and activity status."""
    return stores.groupBy("store_tier", "store_status").agg(
        F.count(F.lit(1)).cast("long").alias("stores"),
        F.sum("total_wholesale_revenue").alias("revenue"))


CUBE_FILTERS = {"by_month": "year_month", "by_category": "product_category", "by_status": "store_status"}


def dashboard_cube(wide: DataFrame) -> DataFrame:
    """The key measures for every choice of the month, category and status filters: eight levels of detail.

    A row is split by an attribute where its `by_` column is true, and totalled over it
    otherwise; so a NULL value is told from a total. Lines are first summed per store, so
    that the eight levels, and their distinct stores, come from that much smaller table.
    """
    sums = {"revenue": REV, "profit": PROFIT, "estimated_retail": "estimated_retail_revenue_dollars", "liters": LITERS}
    per_store = wide.groupBy(*CUBE_FILTERS.values(), "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(BOTTLES).alias("bottles"), *[exact_sum(c).alias(name) for name, c in sums.items()])
    totals = per_store.cube(*CUBE_FILTERS.values()).agg(
        *[(F.grouping(c) == 0).alias(name) for name, c in CUBE_FILTERS.items()],
        F.sum("lines").alias("lines"), F.count_distinct("store_id").alias("stores"), F.sum("bottles").alias("bottles"),
        *[F.sum(name).cast("double").alias(name) for name in sums])
    return totals.select(*CUBE_FILTERS, *CUBE_FILTERS.values(), "lines", "stores", "revenue", "profit", "estimated_retail", "bottles", "liters")
