"""Data-quality checks. Each check returns the offending rows (an empty result
is a pass) or a report table; none of them collects data to the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskmart.operators.key_match import rows_with_keys, split_by_hash
from caskmart.session import shared_dir
from caskmart.sources.tables import contract_report


def duplicate_keys(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of `col` that occur in more than one row, with counts.
    A hash aggregate: hot values are combined before the shuffle."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def null_rows(df: DataFrame, col: str, keep: list[str] | None = None) -> DataFrame:
    """Rows where `col` is NULL (the empty string is a value), as stored."""
    rows = df.where(F.col(col).isNull())
    return rows.select(*keep) if keep else rows


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, key: str,
                keep: list[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL `col` has no `key` in the parent. An anti-join;
    adaptive execution broadcasts the parent when its size allows."""
    parent_keys = parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    rows = child.where(F.col(col).isNotNull()).join(
        parent_keys, F.col(col) == F.col("_parent_key"), "left_anti")
    return rows.select(*keep) if keep else rows


REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
])


def _row(table: str, column: str, check: str, failures: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), F.coalesce(failures, F.lit(0)).cast("long").alias("failures")]


def not_null_counts(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """One aggregate pass: NULL count per column, one report row per column."""
    counts = [F.struct(*_row(table, c, "not_null", F.count_if(F.col(c).isNull()))) for c in cols]
    return df.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))


def unique_count(df: DataFrame, table: str, col: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    dup = duplicate_keys(df, col).agg(F.count(F.lit(1)).alias("n"))
    return dup.select(*_row(table, col, "unique", F.col("n")))


def relationship_count(child: DataFrame, table: str, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL key missing from the parent."""
    n = orphan_rows(child, col, parent, key).agg(F.count(F.lit(1)).alias("n"))
    return n.select(*_row(table, col, "relationships", F.col("n")))


def quality_report(source: DataFrame, fact: DataFrame, vendors: DataFrame, stores: DataFrame,
                   dates: DataFrame, products: DataFrame, wide: DataFrame) -> DataFrame:
    """The 25 declared tests as one table: (table_name, column_name,
    check_name, failures, passed). Not-null tests share one aggregate pass
    per table; uniqueness and relationships are one aggregate each."""
    parts = [
        unique_count(source, "source", "invoice_and_item_number"),
        not_null_counts(source, "source", ["invoice_and_item_number", "store_number"]),
        unique_count(fact, "sales_fact", "sales_id"),
        not_null_counts(fact, "sales_fact", ["sales_id", "order_date", "store_id", "product_id", "vendor_id"]),
        relationship_count(fact, "sales_fact", "order_date", dates, "date_id"),
        relationship_count(fact, "sales_fact", "store_id", stores, "store_id"),
        relationship_count(fact, "sales_fact", "product_id", products, "product_id"),
        relationship_count(fact, "sales_fact", "vendor_id", vendors, "vendor_id"),
        unique_count(vendors, "vendor_dim", "vendor_id"),
        not_null_counts(vendors, "vendor_dim", ["vendor_id"]),
        unique_count(stores, "store_dim", "store_id"),
        not_null_counts(stores, "store_dim", ["store_id"]),
        unique_count(dates, "date_dim", "date_id"),
        not_null_counts(dates, "date_dim", ["date_id"]),
        unique_count(products, "product_dim", "product_id"),
        not_null_counts(products, "product_dim", ["product_id"]),
        unique_count(wide, "sales_wide", "sales_id"),
        not_null_counts(wide, "sales_wide", ["sales_id", "store_id", "product_id"]),
    ]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def contract_check(spark: SparkSession, df: DataFrame, contract: T.StructType) -> DataFrame:
    """Per column of the contract or the frame: expected type, actual type and
    whether they match. Reads only the schema, never the data."""
    schema = T.StructType([
        T.StructField("column_name", T.StringType(), False),
        T.StructField("expected_type", T.StringType(), True),
        T.StructField("actual_type", T.StringType(), True),
        T.StructField("matches", T.BooleanType(), False),
    ])
    return spark.createDataFrame(contract_report(df, contract), schema)


def line_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted, quarantined). A line fails for a NULL
    id, a NULL store, or an id carried by more than one row (every copy
    fails). Quarantined rows keep id, date and store, plus the sorted
    reasons. Repeated ids are found by one aggregate, kept for both results;
    only lines that may carry one are joined with them, so that the others,
    nearly all, are written where they were read."""
    shared_dir(raw.sparkSession)
    dups = duplicate_keys(raw, "invoice_and_item_number").select(
        F.col("invoice_and_item_number").alias("_dup_id"), F.lit(True).alias("_dup")).checkpoint()
    line_id = F.when(F.col("invoice_and_item_number").isNotNull(), F.xxhash64("invoice_and_item_number"))
    possible, others = split_by_hash(raw, line_id, dups, F.xxhash64("_dup_id"))
    tagged = possible.join(dups, F.col("invoice_and_item_number") == F.col("_dup_id"), "left").unionByName(
        others.withColumns({"_dup_id": F.lit(None).cast("string"), "_dup": F.lit(None).cast("boolean")}))
    reasons = F.array_compact(F.array(
        F.when(F.col("_dup"), F.lit("duplicate_id")),
        F.when(F.col("invoice_and_item_number").isNull(), F.lit("null_id")),
        F.when(F.col("store_number").isNull(), F.lit("null_store")),
    ))
    tagged = tagged.withColumn("reasons", reasons)
    failing = F.size("reasons") > 0
    accepted = tagged.where(~failing).select(*raw.columns)
    quarantined = tagged.where(failing).select("invoice_and_item_number", "date", "store_number", "reasons")
    return accepted, quarantined


def revenue_consistency_check(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines whose revenue differs from bottles x bottle retail by more than
    `tolerance`; lines with a NULL input are not flagged."""
    expected = F.col("bottles_sold") * F.col("state_bottle_retail")
    rows = raw.where(F.col("sale_dollars").isNotNull() & F.col("bottles_sold").isNotNull()
                     & F.col("state_bottle_retail").isNotNull()).withColumn("expected_dollars", expected)
    rows = rows.where(F.abs(F.col("sale_dollars") - F.col("expected_dollars")) > tolerance)
    return rows.select("invoice_and_item_number", "date", "sale_dollars", "expected_dollars",
                       (F.col("sale_dollars") - F.col("expected_dollars")).alias("difference"))


GALLON_LITERS = 3.785411784


def volume_consistency_check(raw: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Lines whose stored liters or gallons differ from bottles x bottle size
    by more than `tolerance`, one row per line and measure."""
    ml = F.col("bottles_sold") * F.col("bottle_volume_ml")
    measures = F.array(
        F.struct(F.lit("liters").alias("measure"), F.col("volume_sold_liters").alias("stored_value"),
                 (ml / F.lit(1000.0)).alias("exact_value")),
        F.struct(F.lit("gallons").alias("measure"), F.col("volume_sold_gallons").alias("stored_value"),
                 (ml / F.lit(GALLON_LITERS * 1000.0)).alias("exact_value")),
    )
    rows = raw.where(F.col("bottles_sold").isNotNull() & F.col("bottle_volume_ml").isNotNull()) \
        .select("invoice_and_item_number", "date", F.inline(measures))
    return rows.where(F.col("stored_value").isNotNull()
                      & (F.abs(F.col("stored_value") - F.col("exact_value")) > tolerance))


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Repeated ids classified as exact copies or conflicting versions.

    Repeated ids are found first with a count per id (combined map-side);
    only rows carrying them are then grouped by the whole row (NULLs group
    together), so the wide grouping shuffles the few repeated rows rather
    than the whole source."""
    shared_dir(raw.sparkSession)
    dups = duplicate_keys(raw, "invoice_and_item_number").select(F.col("invoice_and_item_number").alias("_id")).checkpoint()
    rows = rows_with_keys(raw, "invoice_and_item_number", dups)
    versions = rows.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    per = versions.groupBy("invoice_and_item_number").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("versions"))
    return per.withColumn("kind", F.when(F.col("versions") == 1, "exact").otherwise("conflicting"))


def source_profile(raw: DataFrame) -> DataFrame:
    """Per column: rows, NULLs and distinct non-NULL values.

    Distinct counts for all columns come from one pass: each row is unpivoted
    into (column, value-as-text) pairs that are deduplicated map-side before
    the shuffle, so low-cardinality columns cost almost nothing. Doubles are
    normalised so that -0.0 and 0.0 count as one value.
    """
    cols = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    nulls = counts.select(F.col("_rows").cast("long").alias("rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls")) for c in cols])))

    def as_text(c: str) -> Column:
        dtype = raw.schema[c].dataType
        v = F.col(c) + F.lit(0.0) if isinstance(dtype, T.DoubleType) else F.col(c)
        return v.cast("string")

    pairs = raw.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), as_text(c).alias("value")) for c in cols])))
    distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("distinct_values")))
    return (nulls.join(distinct, "column_name", "left")
            .select("column_name", "rows", "nulls",
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values")))


def rejected_lines(staged: DataFrame) -> DataFrame:
    """Staged lines the fact drops, with the reason: NULL or non-positive revenue."""
    rev = F.col("wholesale_revenue_dollars")
    rows = staged.where(rev.isNull() | (rev <= 0))
    return rows.select("sales_id", "order_date", "store_id", F.col("wholesale_revenue_dollars").alias("sale_dollars"),
                       F.when(rev.isNull(), "null_revenue").otherwise("non_positive_revenue").alias("reason"))


def unusable_amounts(source: DataFrame) -> DataFrame:
    """Per floating-point column, how many values no total can include, and how many it can. One pass for all columns.

    An amount of 10^14 or more is too large to be right to the cent. NULLs count nowhere."""
    def counts(c: str) -> Column:
        value = F.col(c)
        infinite, large = F.abs(value) == float("inf"), F.abs(value) >= 1e14
        kinds = {"not_a_number": F.isnan(value), "infinite": infinite, "too_large": large & ~infinite & ~F.isnan(value),
                 "usable": ~F.isnan(value) & ~large}
        return F.struct(F.lit(c).alias("column_name"), *[F.count_if(holds).alias(name) for name, holds in kinds.items()])

    columns = [f.name for f in source.schema if isinstance(f.dataType, T.DoubleType)]
    return source.agg(F.array(*map(counts, columns)).alias("columns")).select(F.inline("columns"))
