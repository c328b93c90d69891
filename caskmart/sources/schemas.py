"""Declared schemas: the raw invoice line, the delivery feed, the build schedule
and the sales fact's contract."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
L = T.LongType()
DBL = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 24 columns of a raw invoice line, in source order.
SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("invoice_and_item_number", S),
    ("date", D),
    ("store_number", S),
    ("store_name", S),
    ("address", S),
    ("city", S),
    ("zip_code", S),
    ("store_location", S),
    ("county_number", S),
    ("county", S),
    ("category", S),
    ("category_name", S),
    ("vendor_number", S),
    ("vendor_name", S),
    ("item_number", S),
    ("item_description", S),
    ("pack", L),
    ("bottle_volume_ml", L),
    ("state_bottle_cost", DBL),
    ("state_bottle_retail", DBL),
    ("bottles_sold", L),
    ("sale_dollars", DBL),
    ("volume_sold_liters", DBL),
    ("volume_sold_gallons", DBL),
]
SOURCE_SCHEMA = _struct(SOURCE_FIELDS)
SOURCE_COLUMNS = [n for n, _ in SOURCE_FIELDS]

# A delivered line: the source columns, then the batch id and its arrival time.
DELIVERY_SCHEMA = _struct(
    SOURCE_FIELDS + [("delivery_id", L), ("delivered_at", T.TimestampNTZType())]
)
DELIVERY_COLUMNS = [f.name for f in DELIVERY_SCHEMA.fields]

# One row per scheduled weekly build.
BUILD_RUNS_SCHEMA = _struct(
    [
        ("run_id", L),
        ("as_of", D),
        ("started_at", T.TimestampNTZType()),
        ("status", S),
        ("since", D),
        ("calendar_start", D),
        ("markup", DBL),
        ("gold_threshold", DBL),
        ("silver_threshold", DBL),
        ("active_days", L),
    ]
)

# The sales fact's declared contract: 12 columns, names and types.
FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("sales_id", S),
    ("order_date", D),
    ("store_id", S),
    ("product_id", S),
    ("vendor_id", S),
    ("wholesale_bottles_sold", L),
    ("volume_sold_liters", DBL),
    ("wholesale_bottle_cost", DBL),
    ("wholesale_bottle_retail", DBL),
    ("wholesale_revenue_dollars", DBL),
    ("wholesale_profit_dollars", DBL),
    ("estimated_retail_revenue_dollars", DBL),
]
FACT_CONTRACT = _struct(FACT_FIELDS)
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]

# Source name -> staged name, in staged column order. Line profit is
# inserted after the revenue column.
STAGED_RENAMES: list[tuple[str, str]] = [
    ("invoice_and_item_number", "sales_id"),
    ("date", "order_date"),
    ("store_number", "store_id"),
    ("store_name", "store_name"),
    ("address", "store_address"),
    ("city", "store_city"),
    ("zip_code", "store_zip_code"),
    ("store_location", "store_location_geocoded"),
    ("county_number", "store_county_number"),
    ("county", "store_county"),
    ("category", "product_category_code"),
    ("category_name", "product_category"),
    ("vendor_number", "vendor_id"),
    ("vendor_name", "vendor_name"),
    ("item_number", "product_id"),
    ("item_description", "product_description"),
    ("pack", "bottles_per_case"),
    ("bottle_volume_ml", "bottle_volume_ml"),
    ("state_bottle_cost", "wholesale_bottle_cost"),
    ("state_bottle_retail", "wholesale_bottle_retail"),
    ("bottles_sold", "wholesale_bottles_sold"),
    ("sale_dollars", "wholesale_revenue_dollars"),
    ("volume_sold_liters", "volume_sold_liters"),
    ("volume_sold_gallons", "volume_sold_gallons"),
]
