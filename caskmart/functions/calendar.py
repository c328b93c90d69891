"""The daily calendar and its attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.functions.columns import is_weekend, year_quarter


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_id") -> DataFrame:
    """One row per day from start to end, both included; empty if start > end.

    The spine is generated, not read, so its size is bounded by the number of
    days (a few thousand) and it is safe to broadcast.
    """
    if start > end:
        return spark.range(0).select(F.lit(None).cast("date").alias(name)).limit(0)
    days = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(days).alias(name))


def calendar_attributes(d: Column) -> list[Column]:
    """The twelve calendar attributes of a date, in the date dimension's order.

    `week` is the ISO week while `year` is the calendar year, so the first days
    of January can carry week 52 or 53.
    """
    return [
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.weekofyear(d).cast("long").alias("week"),
        F.dayofmonth(d).cast("long").alias("day"),
        F.dayofweek(d).cast("long").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        year_quarter(d).alias("year_quarter"),
    ]


def date_dim(spark: SparkSession, as_of: dt.date, start: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Calendar from `start` to the run date, one row per day, 13 columns."""
    spine = day_spine(spark, start, as_of)
    return spine.select(F.col("date_id"), *calendar_attributes(F.col("date_id")))
