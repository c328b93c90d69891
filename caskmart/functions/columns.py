"""Scalar column expressions of the mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue tier and activity status labels.
GOLD, SILVER, BRONZE = "Gold", "Silver", "Bronze"
ACTIVE, INACTIVE = "Active", "Churned/Inactive"

# Decimal type used when a sum must not depend on row order or partitioning.
EXACT = "decimal(28,4)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_profit(retail: str | Column, cost: str | Column, bottles: str | Column) -> Column:
    """(bottle retail - bottle cost) x bottles sold; NULL if any input is."""
    return (col(retail) - col(cost)) * col(bottles)


def source_line_profit() -> Column:
    return line_profit("state_bottle_retail", "state_bottle_cost", "bottles_sold")


def exact_sum(c: str | Column) -> Column:
    """Sum as a decimal so the result is the same for any row order, then
    back to double. Rounds each input to four decimal places."""
    return F.sum(col(c).try_cast(EXACT))


def revenue_tier(exact_revenue: Column, gold: float | Column, silver: float | Column) -> Column:
    """Gold at or above `gold`, Silver at or above `silver`, else (NULL too) Bronze.
    Compares the exact decimal sum so a tier never flips with partitioning."""
    g = gold if isinstance(gold, Column) else F.lit(gold)
    s = silver if isinstance(silver, Column) else F.lit(silver)
    return (F.when(exact_revenue >= g.cast(EXACT), F.lit(GOLD))
            .when(exact_revenue >= s.cast(EXACT), F.lit(SILVER))
            .otherwise(F.lit(BRONZE)))


def activity_status(last_order: Column, as_of: dt.date | Column, days: int | Column) -> Column:
    """Active if the last order is on or after as_of minus `days`."""
    a = as_of if isinstance(as_of, Column) else F.lit(as_of)
    d = days if isinstance(days, Column) else F.lit(days)
    return F.when(last_order >= F.date_sub(a, d.cast("int")), F.lit(ACTIVE)).otherwise(F.lit(INACTIVE))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")


def year_quarter(c: str | Column) -> Column:
    d = col(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def is_weekend(c: str | Column) -> Column:
    """Saturday or Sunday (Spark numbers days Sunday = 1 .. Saturday = 7)."""
    return F.dayofweek(col(c)).isin(1, 7)


def upper_trim(c: str | Column) -> Column:
    """Case- and surrounding-space-insensitive key; NULL stays NULL."""
    return F.upper(F.trim(col(c)))


def name_key(c: str | Column) -> Column:
    """Trimmed, inner white-space runs made one space, upper-cased (Unicode)."""
    return F.upper(F.trim(F.regexp_replace(col(c), r"\s+", " ")))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


# 'POINT (x y)': case-insensitive keyword, optional spaces, two decimal numbers.
POINT_PATTERN = r"^\s*(?i:POINT)\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+))\s+([-+]?(?:\d+\.?\d*|\.\d+))\s*\)\s*$"


def point_lon(c: str | Column) -> Column:
    m = F.regexp_extract(col(c), POINT_PATTERN, 1)
    return F.when(col(c).rlike(POINT_PATTERN), m.cast("double"))


def point_lat(c: str | Column) -> Column:
    m = F.regexp_extract(col(c), POINT_PATTERN, 2)
    return F.when(col(c).rlike(POINT_PATTERN), m.cast("double"))


# Invoice line ids: 'INV-', digits, the last five being the line number.
LINE_ID_PATTERN = r"^INV-[0-9]{6,}$"


def invoice_of(line_id: str | Column) -> Column:
    """The invoice of a line id (the id without its last five characters), or
    NULL when the id is not of the expected form."""
    c = col(line_id)
    return F.when(c.rlike(LINE_ID_PATTERN), c.substr(F.lit(1), F.length(c) - F.lit(5)))
