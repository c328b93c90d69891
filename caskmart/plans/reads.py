"""Reading stored tables back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.sources import tables
from caskmart.sources.schemas import FACT_COLUMNS


def read_date_range(spark: SparkSession, path: str, start: dt.date, end: dt.date,
                    date_col: str = "order_date") -> DataFrame:
    """Rows of a month-partitioned table with `date_col` in [start, end]; only
    the month folders overlapping the range are listed and scanned."""
    months = tables.read_months(spark, path, start, end)
    return months.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def read_fact_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows with order_date in [start, end], both included.

    Only the month folders overlapping the range are listed and scanned; the
    date filter on the remaining rows is pushed into those scans. Returns the
    fact's 12 columns, with no partition column.
    """
    return read_date_range(spark, path, start, end).select(*FACT_COLUMNS)
