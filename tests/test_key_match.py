"""Joins by a bitmap of keys: the same rows as plain joins, and most rows stay where they were read."""

import pytest
from pyspark.sql import functions as F

from caskmart.operators import key_match, quality
from caskmart.plans import deliveries as dlv
from caskmart.sources.schemas import DELIVERY_SCHEMA, SOURCE_COLUMNS


@pytest.fixture
def no_broadcast(spark):
    """As with keys too large to send to every task."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {n: spark.conf.get(n, None) for n in names}
    for n in names:
        spark.conf.set(n, "-1")
    yield
    for n, value in before.items():
        spark.conf.unset(n) if value is None else spark.conf.set(n, value)


def share_left_in_place(rows, origin: str) -> float:
    """The share of rows in partitions whose rows all come from one partition of the input."""
    parts = rows.groupBy(F.spark_partition_id().alias("p")).agg(F.count_distinct(origin).alias("origins"), F.count("*").alias("n")).collect()
    return sum(r["n"] for r in parts if r["origins"] == 1) / sum(r["n"] for r in parts)


def bag(rows) -> list:
    return sorted(map(tuple, rows.collect()), key=repr)


@pytest.mark.parametrize("least", [0, 3000, 10_000])
def test_same_rows_as_plain_joins(spark, no_broadcast, least):
    rows = spark.range(12_000).select(F.expr("if(id % 7 = 0, null, cast(id % 9000 as string))").alias("k"), (F.col("id") % 3).alias("v"))
    keys = spark.range(least, 9500, 2).select(F.col("id").cast("string").alias("key"))
    same = F.col("k") == F.col("key")
    assert bag(key_match.rows_with_keys(rows, "k", keys)) == bag(rows.join(keys, same, "left_semi"))
    assert bag(key_match.rows_without_keys(rows, "k", keys)) == bag(rows.join(keys, same, "left_anti"))


def test_each_row_leaves_as_often_as_given(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", None), (None, None), (None, None), ("b", -0.0)], "k string, v double")
    leaving = spark.createDataFrame([("a", 1.0), (None, None), ("a", 2.0), ("b", 0.0)], "k string, v double")
    for gone in (leaving, leaving.limit(0)):
        changed, others = key_match.without_rows(rows, gone)
        assert bag(changed.unionByName(others)) == bag(rows.exceptAll(gone))


def test_quarantine_leaves_lines_without_repeated_id_in_place(spark, no_broadcast):
    raw = spark.range(0, 20_000, 1, 8).select(
        F.expr("if(id % 100 = 0, 'twice' || id % 5000, 'line' || id)").alias("invoice_and_item_number"),
        F.lit(None).cast("date").alias("date"), F.spark_partition_id().cast("string").alias("store_number"))
    accepted, held = quality.line_quarantine(raw)
    assert accepted.count() == 19_800
    assert held.groupBy("reasons").count().collect() == [(["duplicate_id"], 200)]
    assert share_left_in_place(accepted, "store_number") > 0.8


def test_merge_leaves_lines_without_delivery_in_place(spark, no_broadcast):
    nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in DELIVERY_SCHEMA if f.name not in (dlv.ID, "store_number", "bottles_sold")]
    rows = spark.range(0, 20_000, 1, 8).select(
        F.concat(F.lit("line"), "id").alias(dlv.ID), F.spark_partition_id().cast("string").alias("store_number"),
        F.lit(1).cast(DELIVERY_SCHEMA["bottles_sold"].dataType).alias("bottles_sold"), *nulls)
    base = rows.select(SOURCE_COLUMNS)
    feed = (rows.where(F.expr(f"{dlv.ID} like '%77'")).withColumns({
        "delivery_id": F.lit(1).cast(DELIVERY_SCHEMA["delivery_id"].dataType), "bottles_sold": F.lit(0).cast(DELIVERY_SCHEMA["bottles_sold"].dataType),
        "delivered_at": F.lit("2024-01-01").cast(DELIVERY_SCHEMA["delivered_at"].dataType)}).select(DELIVERY_SCHEMA.names))
    merged = dlv.merged_invoice_lines(base, feed)
    assert merged.groupBy("bottles_sold").count().orderBy("bottles_sold").collect() == [(0, 200), (1, 19_800)]
    assert share_left_in_place(merged, "store_number") > 0.8
    audit = dlv.restatement_audit(base, feed)
    assert audit.groupBy("times_restated", "original_bottles", "final_bottles", "cancelled").count().collect() == [(1, 1, 0, True, 200)]
