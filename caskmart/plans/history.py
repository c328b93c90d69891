"""Attribute history that the current-state dimensions discard: product
versions, vendor and store names over time, price periods, category names
and store locations. These read all source lines, with no date cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskmart.functions.columns import name_key, point_lat, point_lon, upper_trim


VERSION_COLS = ["item_number", "item_description", "category", "category_name", "pack", "bottle_volume_ml"]


def product_versions(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of product attributes (NULL equal to
    NULL), when it was first and last seen, its line count, and whether it is
    the version on the product's latest line.

    The latest flag is decided over the aggregated versions: each carries its
    own newest (date, id), and one window per product picks the greatest.
    """
    rows = raw.where(F.col("item_number").isNotNull() & F.col("date").isNotNull())
    versions = rows.groupBy(*VERSION_COLS).agg(
        F.min("date").alias("first_seen"),
        F.max("date").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.max(F.struct("date", "invoice_and_item_number")).alias("_newest"))
    w = Window.partitionBy("item_number").orderBy(
        F.col("_newest").desc(), *[F.col(c).desc_nulls_last() for c in VERSION_COLS[1:]])
    return versions.select(*VERSION_COLS, "first_seen", "last_seen", "lines",
                           (F.row_number().over(w) == 1).alias("is_latest"))


def vendor_name_history(raw: DataFrame) -> DataFrame:
    """Each exact name a vendor has traded under, first and last seen, lines,
    and how many names the vendor has."""
    rows = raw.where(F.col("vendor_number").isNotNull() & F.col("vendor_name").isNotNull()
                     & F.col("date").isNotNull())
    per = rows.groupBy("vendor_number", "vendor_name").agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("lines"))
    return per.withColumn("names_for_vendor",
                          F.count(F.lit(1)).over(Window.partitionBy("vendor_number")).cast("long"))


def store_name_history(raw: DataFrame) -> DataFrame:
    """Each name a store has used, ignoring case and white-space differences."""
    rows = raw.where(F.col("store_number").isNotNull() & F.col("store_name").isNotNull()
                     & F.col("date").isNotNull())
    return rows.groupBy("store_number", name_key("store_name").alias("name_key")).agg(
        F.min("date").alias("first_seen"), F.max("date").alias("last_seen"),
        F.count(F.lit(1)).cast("long").alias("lines"))


def product_price_periods(raw: DataFrame) -> DataFrame:
    """Per product and bottle price: first and last date charged, lines, and
    the highest bottle cost seen with that price."""
    rows = raw.where(F.col("item_number").isNotNull() & F.col("date").isNotNull()
                     & F.col("state_bottle_retail").isNotNull())
    return rows.groupBy("item_number", "state_bottle_retail").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("long").alias("lines"), F.max("state_bottle_cost").alias("cost"))


def category_code_names(raw: DataFrame) -> DataFrame:
    """Per category code: its most used name (trimmed, upper-cased; ties to the
    smallest), distinct raw and normalised names, and lines."""
    key = upper_trim("category_name")
    rows = raw.where(F.col("category").isNotNull() & F.col("category_name").rlike(r"\S"))
    per_raw = rows.groupBy("category", "category_name").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("name_key", key)
    per_key = per_raw.groupBy("category", "name_key").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("raws"))
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("name_key"))).getField("name_key")
    return per_key.groupBy("category").agg(
        best.alias("name"),
        F.sum("raws").cast("long").alias("raw_variants"),
        F.count(F.lit(1)).cast("long").alias("key_variants"),
        F.sum("n").cast("long").alias("lines"))


def store_name_variants(raw: DataFrame) -> DataFrame:
    """Stores with more than one raw name: how many raw names, how many after
    normalising case and white space, and the raw names in code-point order.
    Names are deduplicated per store before they are collected, so each list
    holds one entry per distinct name, not per line."""
    names = raw.where(F.col("store_number").isNotNull() & F.col("store_name").isNotNull()) \
        .select("store_number", "store_name").distinct()
    per = names.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("long").alias("raw_names"),
        F.count_distinct(name_key("store_name")).cast("long").alias("normal_names"),
        F.sort_array(F.collect_list("store_name")).alias("names"))
    return per.where(F.col("raw_names") > 1)


def store_coordinates(raw: DataFrame) -> DataFrame:
    """Longitude and latitude parsed from each distinct location text, with the
    number of stores seen at it. Text that is not 'POINT (x y)' gives NULLs."""
    per = raw.where(F.col("store_location").isNotNull()).groupBy("store_location").agg(
        F.count_distinct("store_number").cast("long").alias("stores"))
    return per.select("store_location", point_lon("store_location").alias("longitude"),
                      point_lat("store_location").alias("latitude"), "stores")


STORE_ATTRS = ["store_name", "address", "city", "county", "store_location"]


def store_attribute_history(raw: DataFrame) -> DataFrame:
    """A type-2 history of each store's attributes (name, address, city,
    county, location, text compared exactly, NULL equal to NULL).

    A version is a run of consecutive order days on which the store's lines
    carry the same attributes; when a day has lines with several attribute
    sets, they are taken in text order. Each version has the first and last
    day it was seen, `valid_to` (the day before the next version starts,
    NULL for the current one), its lines, and `is_current`.

    Lines are first reduced to one row per (store, day, attributes); the
    per-store windows run over those rows, whose count is bounded by days
    times attribute sets, not by lines.
    """
    rows = raw.where(F.col("store_number").isNotNull() & F.col("date").isNotNull())
    daily = rows.groupBy("store_number", "date", *STORE_ATTRS).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("store_number").orderBy(
        "date", *[F.col(c).asc_nulls_first() for c in STORE_ATTRS])
    attrs = F.struct(*STORE_ATTRS)
    changed = ~F.coalesce(attrs.eqNullSafe(F.lag(attrs).over(order)), F.lit(False))
    numbered = daily.withColumn("_changed", changed.cast("int")).withColumn(
        "version", F.sum("_changed").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    versions = numbered.groupBy("store_number", "version", *STORE_ATTRS).agg(
        F.min("date").alias("valid_from"), F.max("date").alias("last_seen"),
        F.sum("n").cast("long").alias("lines"))
    nxt = F.lead("valid_from").over(Window.partitionBy("store_number").orderBy("version"))
    return versions.select(
        "store_number", F.col("version").cast("long").alias("version"), *STORE_ATTRS,
        "valid_from", "last_seen", F.date_sub(nxt, 1).alias("valid_to"), "lines",
        nxt.isNull().alias("is_current"))
