"""The mart's tables as DataFrame functions: staging, fact, dimensions, the
pre-joined reporting table and the health report.

Each function takes DataFrames and returns a lazy DataFrame; nothing here
reads or writes storage, so callers can compose the whole build into one
plan and Catalyst prunes columns and pushes the date cutoff into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.functions.calendar import date_dim
from caskmart.functions.columns import (
    activity_status,
    exact_sum,
    line_profit,
    revenue_tier,
)
from caskmart.operators.latest import latest_non_null, latest_per_key
from caskmart.params import BuildParams
from caskmart.sources.schemas import FACT_COLUMNS, STAGED_RENAMES

__all__ = [
    "stage_sales",
    "sales_fact",
    "date_dim",
    "store_dim",
    "product_dim",
    "vendor_dim",
    "sales_wide",
    "health_report",
    "STAGING_VIEW",
]

STAGING_VIEW = "stage_sales"

# Newest line first: by date, then by id compared as text (NULL ids lowest).
RECENCY = ["order_date", "sales_id"]


def stage_sales(raw: DataFrame, since: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Lines dated on or after `since` (NULL dates dropped), renamed to staged
    names, with line profit after revenue. No cleaning or deduplication.

    The cutoff compares the bare source column with a date literal, so it is
    pushed into the Parquet scan as a row-group filter.
    """
    kept = raw.where(F.col("date") >= F.lit(since))
    cols = []
    for src, dst in STAGED_RENAMES:
        cols.append(F.col(src).alias(dst))
        if dst == "wholesale_revenue_dollars":
            cols.append(
                line_profit("state_bottle_retail", "state_bottle_cost", "bottles_sold")
                .alias("wholesale_profit_dollars")
            )
    return kept.select(*cols)


def sales_fact(staged: DataFrame, markup: float = 1.20) -> DataFrame:
    """Dated staged lines with positive revenue: five keys, six measures and
    estimated retail revenue (revenue x markup, unrounded). Narrow: no shuffle."""
    valid = staged.where(F.col("order_date").isNotNull() & (F.col("wholesale_revenue_dollars") > 0))
    return valid.select(
        *FACT_COLUMNS[:-1],
    ).withColumn(
        "estimated_retail_revenue_dollars", F.col("wholesale_revenue_dollars") * F.lit(markup)
    )


def store_dim(staged: DataFrame, params: BuildParams) -> DataFrame:
    """Per store (a NULL id is one store): its latest non-NULL name, county,
    city and location, distinct line count, revenue over all staged lines
    (returns lower it), last order date, revenue tier and activity status.

    Line ids are counted apart from the attributes: counting distinct ids moves
    every (store, id) pair, which should carry nothing else. All other values are
    combined in each task before the shuffle, so a store holding a large share of
    lines does not skew it. The tier compares the exact decimal sum.
    """
    orders = staged.groupBy(F.col("store_id").alias("_store")).agg(F.count_distinct("sales_id").alias("total_orders"))
    agg = staged.groupBy("store_id").agg(
        latest_non_null("store_name", RECENCY).alias("store_name"),
        latest_non_null("store_county", RECENCY).alias("store_county"),
        latest_non_null("store_city", RECENCY).alias("store_city"),
        latest_non_null("store_location_geocoded", RECENCY).alias("store_location_geocoded"),
        exact_sum("wholesale_revenue_dollars").alias("_revenue"),
        F.max("order_date").alias("last_order_date"),
    ).join(orders, F.col("store_id").eqNullSafe(F.col("_store")))
    return agg.select(
        "store_id",
        "store_name",
        "store_county",
        "store_city",
        "store_location_geocoded",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("_revenue").cast("double").alias("total_wholesale_revenue"),
        "last_order_date",
        revenue_tier(F.col("_revenue"), params.gold_threshold, params.silver_threshold).alias("store_tier"),
        activity_status(F.col("last_order_date"), params.as_of, params.active_days).alias("store_status"),
    )


PRODUCT_ATTRS = [
    "product_category_code",
    "product_description",
    "product_category",
    "bottles_per_case",
    "bottle_volume_ml",
]


def product_dim(staged: DataFrame) -> DataFrame:
    """Per product (a NULL id is one product): every attribute from its latest
    staged line, NULLs included."""
    return latest_per_key(staged, "product_id", RECENCY, PRODUCT_ATTRS)


def vendor_dim(staged: DataFrame) -> DataFrame:
    """Per vendor (a NULL id is one vendor): the name on its latest staged line."""
    return latest_per_key(staged, "vendor_id", RECENCY, ["vendor_name"])


WIDE_CALENDAR = [
    "year", "quarter", "month", "month_name", "month_short", "week", "day",
    "day_name", "year_month", "year_quarter", "is_weekend",
]
WIDE_STORE = ["store_name", "store_city", "store_county", "store_status", "store_location_geocoded"]
WIDE_PRODUCT = ["product_description", "product_category", "bottles_per_case", "bottle_volume_ml"]
WIDE_MEASURES = [
    "wholesale_bottles_sold", "volume_sold_liters", "wholesale_bottle_cost",
    "wholesale_bottle_retail", "wholesale_revenue_dollars", "wholesale_profit_dollars",
    "estimated_retail_revenue_dollars",
]


def sales_wide(fact: DataFrame, stores: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Each fact row with its calendar, store and product attributes.

    Three many-to-one left joins keep the fact's row count; NULL keys never
    match. The calendar is broadcast explicitly: it has one row per day, so
    its size is bounded. The store and product sides are left to adaptive
    execution, which broadcasts them only when their measured size is under
    the broadcast threshold and otherwise shuffles both sides (splitting hot
    store keys with the skew-join rule).
    """
    d = dates.select(F.col("date_id"), *WIDE_CALENDAR)
    s = stores.select(F.col("store_id").alias("_s_id"), *WIDE_STORE)
    p = products.select(F.col("product_id").alias("_p_id"), *WIDE_PRODUCT)
    joined = (
        fact.join(F.broadcast(d), fact["order_date"] == d["date_id"], "left")
        .join(s, fact["store_id"] == s["_s_id"], "left")
        .join(p, fact["product_id"] == p["_p_id"], "left")
    )
    return joined.select(
        "sales_id", "order_date", *WIDE_CALENDAR,
        "store_id", *WIDE_STORE,
        "product_id", *WIDE_PRODUCT,
        *WIDE_MEASURES,
    )


def health_report(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """One row, even on empty input: date span, run date, staleness, staged
    row count and three anomaly counts (non-positive revenue, NULL category,
    NULL store). A NULL revenue is not counted as an anomaly."""
    a = F.lit(as_of)
    return staged.agg(
        F.min("order_date").alias("min_data_date"),
        F.max("order_date").alias("max_data_date"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("wholesale_revenue_dollars") <= 0).alias("_nonpos"),
        F.count_if(F.col("product_category").isNull()).alias("_nocat"),
        F.count_if(F.col("store_id").isNull()).alias("_nostore"),
    ).select(
        "min_data_date",
        "max_data_date",
        a.alias("execution_date"),
        F.datediff(a, F.col("max_data_date")).cast("long").alias("days_since_last_update"),
        F.col("_rows").cast("long").alias("total_rows_processed"),
        F.coalesce(F.col("_nonpos"), F.lit(0)).cast("long").alias("count_zero_or_negative_sales"),
        F.coalesce(F.col("_nocat"), F.lit(0)).cast("long").alias("count_missing_categories"),
        F.coalesce(F.col("_nostore"), F.lit(0)).cast("long").alias("count_missing_stores"),
    )


def calendar(spark: SparkSession, params: BuildParams) -> DataFrame:
    """The date dimension for a build."""
    return date_dim(spark, params.as_of, params.calendar_start)
