"""Reference SQL for the data-quality jobs, written for DuckDB over the raw
tables registered as views. The tests compare each job with its statement."""

from __future__ import annotations

from caskmart.plans.reference_sql import (
    CALENDAR,
    FACT,
    FACT_LINES,
    PARAMS,
    PRODUCTS,
    STAGED,
    STORES,
    WIDE,
    with_,
)
from caskmart.sources.schemas import SOURCE_COLUMNS

DUPLICATE_KEYS = """
SELECT invoice_and_item_number, count(*)::BIGINT AS occurrences FROM invoice_lines
WHERE invoice_and_item_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

NULL_ROWS = """
SELECT invoice_and_item_number, date, store_name FROM invoice_lines WHERE store_number IS NULL"""

ORPHAN_ROWS = with_(PARAMS, STAGED, FACT_LINES, FACT, CALENDAR) + """
SELECT sales_id, order_date FROM fact
WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date_id FROM cal)"""

VENDORS = """vendors AS (SELECT DISTINCT vendor_number AS vendor_id FROM staged)"""


def _unique(table: str, col: str, src: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'unique' AS check_name, "
            f"(SELECT count(*) FROM (SELECT {col} FROM {src} WHERE {col} IS NOT NULL "
            f"GROUP BY 1 HAVING count(*) > 1))::BIGINT AS failures")


def _not_null(table: str, col: str, src: str) -> str:
    return (f"SELECT '{table}', '{col}', 'not_null', "
            f"(SELECT count(*) FROM {src} WHERE {col} IS NULL)::BIGINT")


def _relationship(col: str, parent: str, key: str) -> str:
    return (f"SELECT 'sales_fact', '{col}', 'relationships', "
            f"(SELECT count(*) FROM fact WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL))::BIGINT")


_CHECKS = [
    _unique("source", "invoice_and_item_number", "invoice_lines"),
    _not_null("source", "invoice_and_item_number", "invoice_lines"),
    _not_null("source", "store_number", "invoice_lines"),
    _unique("sales_fact", "sales_id", "fact"),
    *[_not_null("sales_fact", c, "fact") for c in ["sales_id", "order_date", "store_id", "product_id", "vendor_id"]],
    _relationship("order_date", "cal", "date_id"),
    _relationship("store_id", "stores", "store_id"),
    _relationship("product_id", "products", "product_id"),
    _relationship("vendor_id", "vendors", "vendor_id"),
    _unique("vendor_dim", "vendor_id", "vendors"), _not_null("vendor_dim", "vendor_id", "vendors"),
    _unique("store_dim", "store_id", "stores"), _not_null("store_dim", "store_id", "stores"),
    _unique("date_dim", "date_id", "cal"), _not_null("date_dim", "date_id", "cal"),
    _unique("product_dim", "product_id", "products"), _not_null("product_dim", "product_id", "products"),
    _unique("sales_wide", "sales_id", "wide"),
    *[_not_null("sales_wide", c, "wide") for c in ["sales_id", "store_id", "product_id"]],
]

QUALITY_REPORT = with_(PARAMS, STAGED, FACT_LINES, FACT, CALENDAR, STORES, PRODUCTS, WIDE, VENDORS) + \
    "SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL ".join(_CHECKS) + ")"

LINE_QUARANTINE = """
WITH d AS (SELECT invoice_and_item_number FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL
           GROUP BY 1 HAVING count(*) > 1),
t AS (SELECT i.invoice_and_item_number, i.date, i.store_number,
             list_filter([CASE WHEN d.invoice_and_item_number IS NOT NULL THEN 'duplicate_id' END,
                          CASE WHEN i.invoice_and_item_number IS NULL THEN 'null_id' END,
                          CASE WHEN i.store_number IS NULL THEN 'null_store' END], lambda x: x IS NOT NULL) AS reasons
      FROM invoice_lines i LEFT JOIN d ON i.invoice_and_item_number = d.invoice_and_item_number)
SELECT * FROM t WHERE len(reasons) > 0"""

REVENUE_CONSISTENCY_CHECK = """
SELECT invoice_and_item_number, date, sale_dollars, bottles_sold * state_bottle_retail AS expected_dollars,
       sale_dollars - bottles_sold * state_bottle_retail AS difference
FROM invoice_lines
WHERE sale_dollars IS NOT NULL AND bottles_sold IS NOT NULL AND state_bottle_retail IS NOT NULL
  AND abs(sale_dollars - bottles_sold * state_bottle_retail) > 0.005"""

VOLUME_CONSISTENCY_CHECK = """
SELECT * FROM (
    SELECT invoice_and_item_number, date, 'liters' AS measure, volume_sold_liters AS stored_value,
           bottles_sold * bottle_volume_ml / 1000.0 AS exact_value FROM invoice_lines
    UNION ALL
    SELECT invoice_and_item_number, date, 'gallons', volume_sold_gallons,
           bottles_sold * bottle_volume_ml / 3785.411784 FROM invoice_lines)
WHERE stored_value IS NOT NULL AND exact_value IS NOT NULL AND abs(stored_value - exact_value) > 0.01"""

DUPLICATE_LINE_REPORT = """
SELECT invoice_and_item_number, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS versions,
       CASE WHEN count(*) = 1 THEN 'exact' ELSE 'conflicting' END AS kind
FROM (SELECT *, count(*) AS n FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(n) > 1"""

SOURCE_PROFILE = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL)::BIGINT AS nulls, "
    f"count(DISTINCT \"{c}\")::BIGINT AS distinct_values FROM invoice_lines"
    for c in SOURCE_COLUMNS
)

REJECTED_LINES = with_(PARAMS, STAGED) + """
SELECT invoice_and_item_number AS sales_id, date AS order_date, store_number AS store_id, sale_dollars,
       CASE WHEN sale_dollars IS NULL THEN 'null_revenue' ELSE 'non_positive_revenue' END AS reason
FROM staged WHERE sale_dollars IS NULL OR sale_dollars <= 0"""
