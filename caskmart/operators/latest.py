"""Pick one row per key by recency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order_by: list[str], attrs: list[str]) -> DataFrame:
    """The attributes of each key's newest row, NULLs included.

    Rows are ranked by `order_by` descending (a struct compares field by field,
    NULL lowest), and the whole winning row supplies every attribute; rows tied
    on the ordering are broken by the attributes themselves, so the result is
    deterministic. Written as one `max` over a struct: the aggregate is
    combined map-side, so a key holding a third of all rows still sends only
    one partial row per task through the shuffle.
    """
    ranked = F.struct(*[F.col(c) for c in order_by], *[F.col(a) for a in attrs])
    best = df.groupBy(key).agg(F.max(ranked).alias("_best"))
    return best.select(F.col(key), *[F.col(f"_best.{a}").alias(a) for a in attrs])


def latest_non_null(value: str, order_by: list[str]) -> Column:
    """Aggregate: the value from the newest row where it is not NULL, so a
    column is NULL only when every row of the group is NULL."""
    v = F.col(value)
    return F.max(F.when(v.isNotNull(), F.struct(*[F.col(c) for c in order_by], v.alias("v")))).getField("v")
