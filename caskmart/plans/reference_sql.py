"""Reference SQL for the mart's jobs, written for DuckDB over the raw tables
registered as views `invoice_lines`, `line_deliveries` and `build_runs`.

Each constant states what one job returns as plain SQL, independently of
the Spark plan, and the tests compare the two. Build parameters come from
the newest successful row of `build_runs`, as in the jobs.
"""

from __future__ import annotations

PARAMS = """p AS (
    SELECT as_of, since, calendar_start, markup, gold_threshold, silver_threshold, active_days
    FROM build_runs WHERE status = 'succeeded' ORDER BY as_of DESC, run_id DESC LIMIT 1)"""

STAGED = """staged AS (SELECT * FROM invoice_lines WHERE date >= (SELECT since FROM p))"""

FACT_LINES = """fl AS (SELECT * FROM staged WHERE sale_dollars > 0)"""

LINE_PROFIT = "(state_bottle_retail - state_bottle_cost) * bottles_sold"

FACT = f"""fact AS (
    SELECT invoice_and_item_number AS sales_id, date AS order_date, store_number AS store_id,
           item_number AS product_id, vendor_number AS vendor_id, bottles_sold AS wholesale_bottles_sold,
           volume_sold_liters, state_bottle_cost AS wholesale_bottle_cost,
           state_bottle_retail AS wholesale_bottle_retail, sale_dollars AS wholesale_revenue_dollars,
           {LINE_PROFIT} AS wholesale_profit_dollars,
           sale_dollars * (SELECT markup FROM p) AS estimated_retail_revenue_dollars
    FROM fl)"""

CALENDAR = """cal AS (
    SELECT d AS date_id, year(d)::BIGINT AS year, quarter(d)::BIGINT AS quarter, month(d)::BIGINT AS month,
           strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short, week(d)::BIGINT AS week,
           day(d)::BIGINT AS day, (dayofweek(d) + 1)::BIGINT AS day_of_week, strftime(d, '%A') AS day_name,
           dayofweek(d) IN (0, 6) AS is_weekend, strftime(d, '%Y-%m') AS year_month,
           year(d)::VARCHAR || '-Q' || quarter(d)::VARCHAR AS year_quarter
    FROM (SELECT CAST(g AS DATE) AS d FROM p,
          generate_series(CAST(p.calendar_start AS TIMESTAMP), CAST(p.as_of AS TIMESTAMP), INTERVAL 1 DAY) t(g)))"""


def store_dim_cte(source: str = "staged", name: str = "stores") -> str:
    """Store dimension over the staged lines in `source` (source column names)."""
    def latest(col: str) -> str:
        return (f"first({col} ORDER BY date DESC, invoice_and_item_number DESC NULLS LAST, {col} DESC) "
                f"FILTER (WHERE {col} IS NOT NULL)")
    return f"""{name} AS (
    SELECT store_id, store_name, store_county, store_city, store_location_geocoded, total_orders,
           rev::DOUBLE AS total_wholesale_revenue, last_order_date,
           CASE WHEN rev >= (SELECT gold_threshold FROM p) THEN 'Gold'
                WHEN rev >= (SELECT silver_threshold FROM p) THEN 'Silver' ELSE 'Bronze' END AS store_tier,
           CASE WHEN last_order_date >= (SELECT as_of - CAST(active_days AS INTEGER) FROM p) THEN 'Active'
                ELSE 'Churned/Inactive' END AS store_status
    FROM (SELECT store_number AS store_id,
                 {latest('store_name')} AS store_name,
                 {latest('county')} AS store_county,
                 {latest('city')} AS store_city,
                 {latest('store_location')} AS store_location_geocoded,
                 count(DISTINCT invoice_and_item_number)::BIGINT AS total_orders,
                 sum(CAST(sale_dollars AS DECIMAL(28, 4))) AS rev,
                 max(date) AS last_order_date
          FROM {source} GROUP BY store_number))"""


STORES = store_dim_cte()

PRODUCT_COLS = "category, item_description, category_name, pack, bottle_volume_ml"

PRODUCTS = f"""products AS (
    SELECT item_number AS product_id, category AS product_category_code,
           item_description AS product_description, category_name AS product_category,
           pack AS bottles_per_case, bottle_volume_ml
    FROM staged
    QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY date DESC,
        invoice_and_item_number DESC NULLS LAST, category DESC NULLS LAST, item_description DESC NULLS LAST,
        category_name DESC NULLS LAST, pack DESC NULLS LAST, bottle_volume_ml DESC NULLS LAST) = 1)"""

WIDE = """wide AS (
    SELECT f.sales_id, f.order_date, c.year, c.quarter, c.month, c.month_name, c.month_short, c.week, c.day,
           c.day_name, c.year_month, c.year_quarter, c.is_weekend,
           f.store_id, s.store_name, s.store_city, s.store_county, s.store_status, s.store_location_geocoded,
           f.product_id, pr.product_description, pr.product_category, pr.bottles_per_case, pr.bottle_volume_ml,
           f.wholesale_bottles_sold, f.volume_sold_liters, f.wholesale_bottle_cost, f.wholesale_bottle_retail,
           f.wholesale_revenue_dollars, f.wholesale_profit_dollars, f.estimated_retail_revenue_dollars
    FROM fact f
    LEFT JOIN cal c ON f.order_date = c.date_id
    LEFT JOIN stores s ON f.store_id = s.store_id
    LEFT JOIN products pr ON f.product_id = pr.product_id)"""


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE = with_(PARAMS, STAGED, FACT_LINES)

STAGE_SALES = with_(PARAMS, STAGED) + f"""
SELECT invoice_and_item_number AS sales_id, date AS order_date, store_number AS store_id, store_name,
       address AS store_address, city AS store_city, zip_code AS store_zip_code,
       store_location AS store_location_geocoded, county_number AS store_county_number, county AS store_county,
       category AS product_category_code, category_name AS product_category, vendor_number AS vendor_id,
       vendor_name, item_number AS product_id, item_description AS product_description,
       pack AS bottles_per_case, bottle_volume_ml, state_bottle_cost AS wholesale_bottle_cost,
       state_bottle_retail AS wholesale_bottle_retail, bottles_sold AS wholesale_bottles_sold,
       sale_dollars AS wholesale_revenue_dollars, {LINE_PROFIT} AS wholesale_profit_dollars,
       volume_sold_liters, volume_sold_gallons
FROM staged"""

SALES_FACT = with_(PARAMS, STAGED, FACT_LINES, FACT) + "SELECT * FROM fact"

FACT_DATE_RANGE = with_(PARAMS, STAGED, FACT_LINES, FACT) + \
    "SELECT * FROM fact WHERE order_date BETWEEN DATE '2024-03-10' AND DATE '2024-06-20'"

DATE_DIM = with_(PARAMS, CALENDAR) + "SELECT * FROM cal"

STORE_DIM = with_(PARAMS, STAGED, STORES) + "SELECT * FROM stores"

PRODUCT_DIM = with_(PARAMS, STAGED, PRODUCTS) + "SELECT * FROM products"

VENDOR_DIM = with_(PARAMS, STAGED) + """
SELECT vendor_number AS vendor_id, vendor_name FROM staged
QUALIFY row_number() OVER (PARTITION BY vendor_number ORDER BY date DESC,
    invoice_and_item_number DESC NULLS LAST, vendor_name DESC NULLS LAST) = 1"""

WIDE_ALL = with_(PARAMS, STAGED, FACT_LINES, FACT, CALENDAR, STORES, PRODUCTS, WIDE)

SALES_WIDE = WIDE_ALL + "SELECT * FROM wide"

HEALTH_REPORT = with_(PARAMS, STAGED) + """
SELECT min(date) AS min_data_date, max(date) AS max_data_date, (SELECT as_of FROM p) AS execution_date,
       date_diff('day', max(date), (SELECT as_of FROM p))::BIGINT AS days_since_last_update,
       count(*)::BIGINT AS total_rows_processed,
       count(*) FILTER (WHERE sale_dollars <= 0)::BIGINT AS count_zero_or_negative_sales,
       count(*) FILTER (WHERE category_name IS NULL)::BIGINT AS count_missing_categories,
       count(*) FILTER (WHERE store_number IS NULL)::BIGINT AS count_missing_stores
FROM staged"""

BUILD_MART = WIDE_ALL + """
SELECT 'stage_sales' AS table_name, (SELECT count(*) FROM staged)::BIGINT AS row_count
UNION ALL SELECT 'sales_fact', (SELECT count(*) FROM fact)::BIGINT
UNION ALL SELECT 'date_dim', (SELECT count(*) FROM cal)::BIGINT
UNION ALL SELECT 'store_dim', (SELECT count(*) FROM stores)::BIGINT
UNION ALL SELECT 'product_dim', (SELECT count(*) FROM products)::BIGINT
UNION ALL SELECT 'vendor_dim', (SELECT count(DISTINCT coalesce(vendor_number, '<null>')) FROM staged)::BIGINT
UNION ALL SELECT 'sales_wide', (SELECT count(*) FROM wide)::BIGINT
UNION ALL SELECT 'health_report', 1::BIGINT"""

# ------------------------------------------------------------------ dashboard

KPI_OVERVIEW = BASE + f"""
SELECT sum(CAST(sale_dollars AS DECIMAL(28, 4)))::DOUBLE AS total_revenue,
       sum(CAST({LINE_PROFIT} AS DECIMAL(28, 4)))::DOUBLE AS total_profit,
       sum(CAST(sale_dollars AS DECIMAL(28, 4)))::DOUBLE * (SELECT markup FROM p) AS total_estimated_retail,
       sum(bottles_sold)::BIGINT AS total_bottles,
       sum(CAST(volume_sold_liters AS DECIMAL(28, 4)))::DOUBLE AS total_liters,
       count(*)::BIGINT AS fact_rows
FROM fl"""

SALES_TREND = WIDE_ALL + """
SELECT year_month, sum(wholesale_revenue_dollars) AS revenue, sum(wholesale_profit_dollars) AS profit,
       count(*)::BIGINT AS lines
FROM wide GROUP BY year_month"""

PROFIT_BREAKDOWN = WIDE_ALL + """
SELECT product_category, revenue, profit, CASE WHEN revenue = 0 THEN NULL ELSE profit / revenue END AS margin, lines
FROM (SELECT product_category, sum(wholesale_revenue_dollars) AS revenue, sum(wholesale_profit_dollars) AS profit,
             count(*)::BIGINT AS lines FROM wide GROUP BY product_category)"""

SALES_BY_GEOGRAPHY = BASE + """
SELECT county, city, sum(sale_dollars) AS revenue, sum(volume_sold_liters) AS liters,
       count(DISTINCT store_number)::BIGINT AS stores, count(*)::BIGINT AS lines
FROM fl GROUP BY county, city"""

MONTHLY_REVENUE_BY_COUNTY = BASE + """
SELECT upper(trim(county)) AS county_key, CAST(date_trunc('month', date) AS DATE) AS month,
       sum(sale_dollars) AS revenue, sum(bottles_sold)::BIGINT AS bottles, count(*)::BIGINT AS lines
FROM fl GROUP BY 1, 2"""

TOP_STORES_BY_REVENUE = BASE + """
SELECT row_number() OVER (ORDER BY revenue DESC, store_number ASC)::BIGINT AS rank, store_number, revenue::DOUBLE AS revenue, lines
FROM (SELECT store_number, sum(TRY_CAST(sale_dollars AS DECIMAL(28,4))) AS revenue, count(*)::BIGINT AS lines
      FROM fl WHERE store_number IS NOT NULL GROUP BY store_number)
QUALIFY rank <= 10"""

TOP_PRODUCTS_PER_CATEGORY = BASE + """
SELECT category, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, item_number ASC)::BIGINT AS rank,
       item_number, revenue::DOUBLE AS revenue, bottles
FROM (SELECT upper(trim(category_name)) AS category, item_number, sum(TRY_CAST(sale_dollars AS DECIMAL(28,4))) AS revenue,
             sum(bottles_sold)::BIGINT AS bottles
      FROM fl WHERE item_number IS NOT NULL AND category_name IS NOT NULL AND trim(category_name) <> ''
      GROUP BY 1, 2)
QUALIFY rank <= 5"""

VENDOR_MARKET_SHARE = BASE + """
SELECT month, vendor_number, revenue, revenue / sum(revenue) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, vendor_number, sum(sale_dollars) AS revenue
      FROM fl GROUP BY 1, 2)"""

CATEGORY_MIX_BY_QUARTER = BASE + """
SELECT year_quarter, category, liters,
       liters / NULLIF(sum(liters) OVER (PARTITION BY year_quarter), 0) AS share
FROM (SELECT year(date)::VARCHAR || '-Q' || quarter(date)::VARCHAR AS year_quarter, category,
             sum(volume_sold_liters) AS liters
      FROM fl WHERE volume_sold_liters IS NOT NULL GROUP BY 1, 2)"""

WEEKEND_VS_WEEKDAY = BASE + """
SELECT dayofweek(date) IN (0, 6) AS is_weekend, count(*)::BIGINT AS lines, sum(sale_dollars) AS revenue,
       sum(sale_dollars) / count(*) AS revenue_per_line
FROM fl GROUP BY 1"""

COUNTY_REVENUE_RANK = BASE + """
SELECT month, county_key, revenue::DOUBLE AS revenue,
       dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC)::BIGINT AS revenue_rank,
       revenue / sum(revenue) OVER (PARTITION BY month) AS month_share
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, upper(trim(county)) AS county_key,
             sum(TRY_CAST(sale_dollars AS DECIMAL(28,4))) AS revenue
      FROM fl WHERE county IS NOT NULL GROUP BY 1, 2)"""

YEAR_TO_DATE_REVENUE = BASE + f"""
SELECT month, revenue,
       sum(revenue) OVER (PARTITION BY year(month) ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_revenue,
       profit,
       sum(profit) OVER (PARTITION BY year(month) ORDER BY month ROWS UNBOUNDED PRECEDING) AS ytd_profit
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, sum(sale_dollars) AS revenue,
             sum({LINE_PROFIT}) AS profit
      FROM fl GROUP BY 1)"""

BOTTLE_SIZE_MIX = BASE + """
SELECT bottle_volume_ml, lines, bottles, liters, liters / NULLIF(sum(liters) OVER (), 0) AS liter_share
FROM (SELECT bottle_volume_ml, count(*)::BIGINT AS lines, sum(bottles_sold)::BIGINT AS bottles,
             sum(volume_sold_liters) AS liters
      FROM fl GROUP BY 1)"""

VENDOR_MARGIN = BASE + f"""
SELECT vendor_number, revenue, profit, CASE WHEN revenue = 0 THEN NULL ELSE profit / revenue END AS margin,
       products, lines
FROM (SELECT vendor_number, sum(sale_dollars) AS revenue, sum({LINE_PROFIT}) AS profit,
             count(DISTINCT item_number)::BIGINT AS products, count(*)::BIGINT AS lines
      FROM fl GROUP BY 1)"""

STORE_DAILY_SUMMARY = BASE + f"""
SELECT store_number, date AS order_date, count(*)::BIGINT AS lines, sum(bottles_sold)::BIGINT AS bottles,
       sum(volume_sold_liters) AS liters, sum(sale_dollars) AS revenue, sum({LINE_PROFIT}) AS profit
FROM fl GROUP BY 1, 2"""

STORE_TIER_SUMMARY = with_(PARAMS, STAGED, STORES) + """
SELECT store_tier, store_status, count(*)::BIGINT AS stores, sum(total_wholesale_revenue) AS revenue
FROM stores GROUP BY 1, 2"""

# ------------------------------------------------------------------ activity

CHURNED_STORES = with_(PARAMS, STAGED) + """
SELECT store_number, last_order_date,
       date_diff('day', last_order_date, (SELECT as_of FROM p))::BIGINT AS days_inactive, revenue, lines
FROM (SELECT store_number, max(date) AS last_order_date, sum(sale_dollars) AS revenue, count(*)::BIGINT AS lines
      FROM staged WHERE store_number IS NOT NULL GROUP BY 1)
WHERE last_order_date < (SELECT as_of - CAST(active_days AS INTEGER) FROM p)"""

STORE_DAYS = """daily AS (
    SELECT store_number, date AS order_date, sum(sale_dollars) AS day_revenue
    FROM fl WHERE store_number IS NOT NULL GROUP BY 1, 2)"""

STORE_ROLLING_REVENUE = with_(PARAMS, STAGED, FACT_LINES, STORE_DAYS) + """
SELECT store_number, order_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY store_number ORDER BY order_date
                              RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS rolling_28d_revenue
FROM daily"""

STORE_ABC_CLASS = BASE + """
SELECT store_number, rank, revenue::DOUBLE AS revenue, prior_share,
       CASE WHEN prior_share < 0.80 THEN 'A' WHEN prior_share < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT store_number, row_number() OVER w::BIGINT AS rank, revenue,
             coalesce(sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               / sum(revenue) OVER () AS prior_share
      FROM (SELECT store_number, sum(TRY_CAST(sale_dollars AS DECIMAL(28,4))) AS revenue FROM fl WHERE store_number IS NOT NULL GROUP BY 1)
      WINDOW w AS (ORDER BY revenue DESC, store_number ASC))"""

STORE_COHORT_RETENTION = BASE + """,
m AS (SELECT DISTINCT store_number, CAST(date_trunc('month', date) AS DATE) AS month
      FROM fl WHERE store_number IS NOT NULL),
c AS (SELECT store_number, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month)::BIGINT AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(*)::BIGINT AS active_stores,
       count(*) / any_value(s.cohort_size) AS retention
FROM m JOIN c USING (store_number) JOIN s USING (cohort_month)
GROUP BY 1, 2"""

STORE_ORDER_GAPS = BASE + """
SELECT store_number, count(*)::BIGINT AS order_days, min(order_date) AS first_order, max(order_date) AS last_order,
       max(gap)::BIGINT AS max_gap_days, avg(gap) AS mean_gap_days
FROM (SELECT store_number, order_date,
             date_diff('day', lag(order_date) OVER (PARTITION BY store_number ORDER BY order_date), order_date) AS gap
      FROM (SELECT DISTINCT store_number, date AS order_date FROM fl WHERE store_number IS NOT NULL))
GROUP BY 1"""

STORE_REVENUE_SPIKES = with_(PARAMS, STAGED, FACT_LINES, STORE_DAYS) + """
SELECT store_number, order_date, day_revenue, store_mean, store_stddev
FROM (SELECT *, count(*) OVER w AS n, avg(day_revenue) OVER w AS store_mean,
             stddev_pop(day_revenue) OVER w AS store_stddev
      FROM daily WINDOW w AS (PARTITION BY store_number))
WHERE n >= 10 AND day_revenue > store_mean + 3 * store_stddev"""

DAYS_WITHOUT_SALES = BASE + """
SELECT d AS day, strftime(d, '%A') AS day_name
FROM (SELECT CAST(g AS DATE) AS d FROM p,
      generate_series(CAST(p.since AS TIMESTAMP), CAST(p.as_of AS TIMESTAMP), INTERVAL 1 DAY) t(g))
WHERE dayofweek(d) NOT IN (0, 6) AND d NOT IN (SELECT date FROM fl)"""

PRODUCT_VELOCITY = BASE + """
SELECT item_number, sum(bottles_sold)::BIGINT AS bottles, sum(bottles_sold) / 90.0 AS bottles_per_day,
       max(date) AS last_sold, count(DISTINCT store_number)::BIGINT AS stores
FROM fl
WHERE item_number IS NOT NULL AND date > (SELECT as_of - 90 FROM p) AND date <= (SELECT as_of FROM p)
GROUP BY 1"""

INVOICE_BASKET_STATS = BASE + """
SELECT left(invoice_and_item_number, length(invoice_and_item_number) - 5) AS invoice,
       min(store_number) AS store_number, min(date) AS order_date,
       count(DISTINCT invoice_and_item_number)::BIGINT AS lines, sum(bottles_sold)::BIGINT AS bottles,
       sum(sale_dollars) AS revenue
FROM fl WHERE regexp_full_match(invoice_and_item_number, 'INV-[0-9]{6,}')
GROUP BY 1"""

RETURNS_BY_STORE_MONTH = with_(PARAMS, STAGED) + """
SELECT store_number, CAST(date_trunc('month', date) AS DATE) AS month, count(*)::BIGINT AS return_lines,
       (-sum(bottles_sold))::BIGINT AS bottles_returned, sum(sale_dollars) AS refund_dollars
FROM staged WHERE bottles_sold < 0 GROUP BY 1, 2"""

NEW_PRODUCTS_BY_MONTH = """
WITH r AS (SELECT item_number, CAST(date_trunc('month', date) AS DATE) AS month, sale_dollars, store_number
           FROM invoice_lines WHERE item_number IS NOT NULL AND date IS NOT NULL),
l AS (SELECT item_number, min(month) AS month FROM r GROUP BY 1)
SELECT month, count(DISTINCT item_number)::BIGINT AS new_products, sum(sale_dollars) AS launch_revenue,
       count(DISTINCT store_number)::BIGINT AS stores
FROM r SEMI JOIN l USING (item_number, month)
GROUP BY 1"""

CATEGORY_YOY_GROWTH = """
WITH m AS (SELECT upper(trim(category_name)) AS category, CAST(date_trunc('month', date) AS DATE) AS month,
                  sum(sale_dollars) AS revenue
           FROM invoice_lines
           WHERE date IS NOT NULL AND sale_dollars > 0 AND category_name IS NOT NULL
             AND trim(category_name) <> ''
           GROUP BY 1, 2)
SELECT a.category, a.month, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN a.revenue / b.revenue - 1 END AS growth
FROM m a LEFT JOIN m b ON a.category = b.category AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)"""

# ------------------------------------------------------------------ history

PRODUCT_VERSIONS = """
WITH r AS (SELECT * FROM invoice_lines WHERE item_number IS NOT NULL AND date IS NOT NULL),
latest AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY item_number ORDER BY date DESC,
    invoice_and_item_number DESC NULLS LAST, item_description DESC NULLS LAST, category DESC NULLS LAST,
    category_name DESC NULLS LAST, pack DESC NULLS LAST, bottle_volume_ml DESC NULLS LAST) = 1)
SELECT v.*, (l.item_number IS NOT NULL) AS is_latest
FROM (SELECT item_number, item_description, category, category_name, pack, bottle_volume_ml,
             min(date) AS first_seen, max(date) AS last_seen, count(*)::BIGINT AS lines
      FROM r GROUP BY ALL) v
LEFT JOIN latest l ON v.item_number = l.item_number
  AND v.item_description IS NOT DISTINCT FROM l.item_description AND v.category IS NOT DISTINCT FROM l.category
  AND v.category_name IS NOT DISTINCT FROM l.category_name AND v.pack IS NOT DISTINCT FROM l.pack
  AND v.bottle_volume_ml IS NOT DISTINCT FROM l.bottle_volume_ml"""

VENDOR_NAME_HISTORY = """
SELECT vendor_number, vendor_name, min(date) AS first_seen, max(date) AS last_seen, count(*)::BIGINT AS lines,
       (count(*) OVER (PARTITION BY vendor_number))::BIGINT AS names_for_vendor
FROM invoice_lines
WHERE vendor_number IS NOT NULL AND vendor_name IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2"""

NAME_KEY = "upper(trim(regexp_replace(store_name, '\\s+', ' ', 'g')))"

STORE_NAME_HISTORY = f"""
SELECT store_number, {NAME_KEY} AS name_key, min(date) AS first_seen, max(date) AS last_seen,
       count(*)::BIGINT AS lines
FROM invoice_lines
WHERE store_number IS NOT NULL AND store_name IS NOT NULL AND date IS NOT NULL
GROUP BY 1, 2"""

PRODUCT_PRICE_PERIODS = """
SELECT item_number, state_bottle_retail, min(date) AS first_date, max(date) AS last_date,
       count(*)::BIGINT AS lines, max(state_bottle_cost) AS cost
FROM invoice_lines
WHERE item_number IS NOT NULL AND date IS NOT NULL AND state_bottle_retail IS NOT NULL
GROUP BY 1, 2"""

CATEGORY_CODE_NAMES = """
WITH r AS (SELECT category, category_name, upper(trim(category_name)) AS name_key FROM invoice_lines
           WHERE category IS NOT NULL AND regexp_matches(category_name, '\\S')),
k AS (SELECT category, name_key, count(*) AS n FROM r GROUP BY 1, 2)
SELECT category, (SELECT name_key FROM k WHERE k.category = a.category ORDER BY n DESC, name_key LIMIT 1) AS name,
       raw_variants, key_variants, lines
FROM (SELECT category, count(DISTINCT category_name)::BIGINT AS raw_variants,
             count(DISTINCT name_key)::BIGINT AS key_variants, count(*)::BIGINT AS lines
      FROM r GROUP BY 1) a"""

STORE_NAME_VARIANTS = f"""
SELECT store_number, count(DISTINCT store_name)::BIGINT AS raw_names,
       count(DISTINCT {NAME_KEY})::BIGINT AS normal_names, list_sort(list(DISTINCT store_name)) AS names
FROM invoice_lines WHERE store_number IS NOT NULL AND store_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT store_name) > 1"""

POINT = r"'^\s*(?i:POINT)\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+))\s+([-+]?(?:\d+\.?\d*|\.\d+))\s*\)\s*$'"

STORE_COORDINATES = f"""
SELECT store_location,
       CASE WHEN regexp_matches(store_location, {POINT}) THEN CAST(regexp_extract(store_location, {POINT}, 1) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_matches(store_location, {POINT}) THEN CAST(regexp_extract(store_location, {POINT}, 2) AS DOUBLE) END AS latitude,
       count(DISTINCT store_number)::BIGINT AS stores
FROM invoice_lines WHERE store_location IS NOT NULL GROUP BY 1"""

STORE_ATTRIBUTE_HISTORY = """
WITH d AS (SELECT store_number, date, store_name, address, city, county, store_location, count(*) AS n
           FROM invoice_lines WHERE store_number IS NOT NULL AND date IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CASE WHEN lag(struct_pack(store_name, address, city, county, store_location)) OVER w
                          IS NOT DISTINCT FROM struct_pack(store_name, address, city, county, store_location)
                     THEN 0 ELSE 1 END AS changed
      FROM d WINDOW w AS (PARTITION BY store_number ORDER BY date, store_name NULLS FIRST, address NULLS FIRST,
                          city NULLS FIRST, county NULLS FIRST, store_location NULLS FIRST)),
v AS (SELECT *, sum(changed) OVER (PARTITION BY store_number ORDER BY date, store_name NULLS FIRST,
                 address NULLS FIRST, city NULLS FIRST, county NULLS FIRST, store_location NULLS FIRST
                 ROWS UNBOUNDED PRECEDING) AS version FROM c),
g AS (SELECT store_number, version, store_name, address, city, county, store_location, min(date) AS valid_from,
             max(date) AS last_seen, sum(n)::BIGINT AS lines
      FROM v GROUP BY ALL)
SELECT store_number, version::BIGINT AS version, store_name, address, city, county, store_location, valid_from,
       last_seen, CAST(lead(valid_from) OVER (PARTITION BY store_number ORDER BY version) - 1 AS DATE) AS valid_to,
       lines, lead(valid_from) OVER (PARTITION BY store_number ORDER BY version) IS NULL AS is_current
FROM g"""

# ------------------------------------------------------------------ schedule backfills

RUN_LINES = """ok AS (SELECT * FROM build_runs WHERE status = 'succeeded'),
rl AS (SELECT ok.run_id, ok.as_of, ok.gold_threshold, ok.silver_threshold, ok.active_days, i.*
       FROM ok JOIN invoice_lines i ON i.date >= ok.since AND i.date <= ok.as_of)"""

HEALTH_BY_RUN = "WITH " + RUN_LINES + """
SELECT ok.run_id, ok.as_of, min(rl.date) AS min_data_date, max(rl.date) AS max_data_date,
       date_diff('day', max(rl.date), ok.as_of)::BIGINT AS days_since_last_update,
       count(rl.run_id)::BIGINT AS total_rows_processed,
       count(rl.run_id) FILTER (WHERE rl.sale_dollars <= 0)::BIGINT AS count_zero_or_negative_sales,
       count(rl.run_id) FILTER (WHERE rl.category_name IS NULL)::BIGINT AS count_missing_categories,
       count(rl.run_id) FILTER (WHERE rl.store_number IS NULL)::BIGINT AS count_missing_stores
FROM ok LEFT JOIN rl ON ok.run_id = rl.run_id
GROUP BY ok.run_id, ok.as_of"""

STATUS_BY_RUN = """sbr AS (
    SELECT run_id, store_number, rev::DOUBLE AS revenue, last_order_date,
           CASE WHEN rev >= gold THEN 'Gold' WHEN rev >= silver THEN 'Silver' ELSE 'Bronze' END AS store_tier,
           CASE WHEN last_order_date >= as_of - CAST(active_days AS INTEGER) THEN 'Active'
                ELSE 'Churned/Inactive' END AS store_status
    FROM (SELECT run_id, store_number, any_value(as_of) AS as_of, any_value(gold_threshold) AS gold,
                 any_value(silver_threshold) AS silver, any_value(active_days) AS active_days,
                 sum(CAST(sale_dollars AS DECIMAL(28, 4))) AS rev, max(date) AS last_order_date
          FROM rl WHERE store_number IS NOT NULL GROUP BY 1, 2))"""

STORE_STATUS_BY_RUN = "WITH " + RUN_LINES + ",\n" + STATUS_BY_RUN + "\nSELECT * FROM sbr"

STORE_STATUS_CHANGES = "WITH " + RUN_LINES + ",\n" + STATUS_BY_RUN + """,
prev AS (SELECT run_id, lag(run_id) OVER (ORDER BY as_of, run_id) AS prev_run_id FROM ok)
SELECT n.run_id, n.store_number, o.store_tier AS old_tier, n.store_tier AS new_tier,
       o.store_status AS old_status, n.store_status AS new_status
FROM sbr n JOIN prev USING (run_id) JOIN sbr o ON o.run_id = prev.prev_run_id AND o.store_number = n.store_number
WHERE n.store_tier <> o.store_tier OR n.store_status <> o.store_status"""

# ------------------------------------------------------------------ deliveries

DEDUP = "dd AS (SELECT DISTINCT * FROM line_deliveries)"

SRC = ("invoice_and_item_number, date, store_number, store_name, address, city, zip_code, store_location, "
       "county_number, county, category, category_name, vendor_number, vendor_name, item_number, "
       "item_description, pack, bottle_volume_ml, state_bottle_cost, state_bottle_retail, bottles_sold, "
       "sale_dollars, volume_sold_liters, volume_sold_gallons")

# Among versions delivered at the same time, the greatest whole row wins (each
# column compared descending, NULL lowest), as in the Spark job.
TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in SRC.split(", "))

MERGED = DEDUP + f""",
latest AS (SELECT {SRC} FROM dd WHERE invoice_and_item_number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY invoice_and_item_number
                                      ORDER BY delivered_at DESC, date DESC NULLS LAST, sale_dollars DESC NULLS LAST,
                                               {TIE_BREAK}, delivery_id DESC) = 1),
merged AS (
    SELECT {SRC} FROM invoice_lines
    WHERE invoice_and_item_number IS NULL
       OR invoice_and_item_number NOT IN (SELECT invoice_and_item_number FROM latest)
    UNION ALL SELECT * FROM latest
    UNION ALL (SELECT DISTINCT {SRC} FROM dd WHERE invoice_and_item_number IS NULL
               EXCEPT SELECT {SRC} FROM invoice_lines WHERE invoice_and_item_number IS NULL))"""

DELIVERY_DEDUP = "SELECT DISTINCT * FROM line_deliveries"

MERGED_INVOICE_LINES = "WITH " + MERGED + "\nSELECT * FROM merged"

MERGED_FACT = with_(PARAMS, MERGED, "staged AS (SELECT * FROM merged WHERE date >= (SELECT since FROM p))",
                    FACT_LINES, FACT)

INCREMENTAL_FACT_UPSERT = MERGED_FACT + "SELECT * FROM fact"

STORE_DIM_AFTER_DELIVERIES = with_(
    PARAMS, MERGED, "staged AS (SELECT * FROM merged WHERE date >= (SELECT since FROM p))", STORES
) + "SELECT * FROM stores"

CHANGED_FACT_MONTHS = MERGED_FACT.replace("fact AS (", "after_fact AS (", 1) + """,
before_fact AS (
    SELECT invoice_and_item_number AS sales_id, date AS order_date, store_number AS store_id,
           item_number AS product_id, vendor_number AS vendor_id, bottles_sold AS wholesale_bottles_sold,
           volume_sold_liters, state_bottle_cost AS wholesale_bottle_cost,
           state_bottle_retail AS wholesale_bottle_retail, sale_dollars AS wholesale_revenue_dollars,
           (state_bottle_retail - state_bottle_cost) * bottles_sold AS wholesale_profit_dollars,
           sale_dollars * (SELECT markup FROM p) AS estimated_retail_revenue_dollars
    FROM invoice_lines WHERE date >= (SELECT since FROM p) AND sale_dollars > 0),
diff AS ((SELECT * FROM before_fact EXCEPT ALL SELECT * FROM after_fact)
         UNION ALL (SELECT * FROM after_fact EXCEPT ALL SELECT * FROM before_fact)),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month FROM diff),
b AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n,
             sum(wholesale_revenue_dollars) AS r FROM before_fact GROUP BY 1),
a AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n,
             sum(wholesale_revenue_dollars) AS r FROM after_fact GROUP BY 1)
SELECT m.month, coalesce(b.n, 0)::BIGINT AS rows_before, coalesce(a.n, 0)::BIGINT AS rows_after,
       coalesce(b.r, 0.0) AS revenue_before, coalesce(a.r, 0.0) AS revenue_after
FROM months m LEFT JOIN b USING (month) LEFT JOIN a USING (month)"""

FACT_MONTHS_AFTER_UPSERT = CHANGED_FACT_MONTHS.rsplit("SELECT m.month", 1)[0] + """
SELECT a.month, a.n AS row_count, m.month IS NOT NULL AS rewritten FROM a LEFT JOIN months m USING (month)"""


def mart_totals(lines: str) -> str:
    """Rows and revenue per table of a mart built from `lines`."""
    staged = f"staged AS (SELECT * FROM {lines} WHERE date >= (SELECT since FROM p))"
    return with_(PARAMS, MERGED, staged, FACT_LINES) + """
SELECT 'sales_fact' AS table_name, count(*) AS n, sum(sale_dollars) AS revenue FROM fl
UNION ALL SELECT 'sales_wide', count(*), sum(sale_dollars) FROM fl
UNION ALL SELECT 'store_dim', count(DISTINCT coalesce(store_number, '')), sum(sale_dollars) FROM staged
UNION ALL SELECT 'product_dim', count(DISTINCT coalesce(item_number, '')), NULL FROM staged
UNION ALL SELECT 'vendor_dim', count(DISTINCT coalesce(vendor_number, '')), NULL FROM staged
UNION ALL SELECT 'health_report', 1, NULL
UNION ALL SELECT 'date_dim', date_diff('day', calendar_start, as_of) + 1, NULL FROM p"""


MART_REFRESH = f"""
SELECT table_name, b.n AS rows_before, a.n AS rows_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM ({mart_totals("invoice_lines")}) b JOIN ({mart_totals("merged")}) a USING (table_name)"""

# Columns in which a replaced row (o.r) differs from the new one (v.r).
DIFFERS = "[" + ", ".join(f"CASE WHEN bool_or(o.id IS NOT NULL AND o.r.{c} IS DISTINCT FROM v.r.{c}) THEN '{c}' END" for c in SRC.split(", ")) + "]"

LINE_CHANGE_LOG = f"""
WITH v AS (SELECT delivered_at, invoice_and_item_number AS id, line_deliveries AS r FROM line_deliveries WHERE invoice_and_item_number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY delivered_at, id ORDER BY date DESC NULLS LAST, sale_dollars DESC NULLS LAST, {TIE_BREAK}) = 1),
w AS (SELECT *, lag(delivered_at) OVER (PARTITION BY id ORDER BY delivered_at) AS before FROM v),
o AS (SELECT w.delivered_at, w.id, struct_pack({", ".join(f"{c} := l.{c}" for c in SRC.split(", "))}) AS r FROM w JOIN invoice_lines l
      ON l.invoice_and_item_number = w.id WHERE w.before IS NULL
      UNION ALL SELECT w.delivered_at, w.id, struct_pack({", ".join(f"{c} := p.r.{c}" for c in SRC.split(", "))}) FROM w JOIN v p
      ON p.id = w.id AND p.delivered_at = w.before)
SELECT v.delivered_at, v.id AS invoice_and_item_number, CASE WHEN count(o.id) = 0 THEN 'insert' ELSE 'update' END AS change,
       count(o.id) AS rows_before, list_filter({DIFFERS}, lambda x: x IS NOT NULL) AS changed_columns,
       sum(o.r.sale_dollars) AS revenue_before, any_value(v.r.sale_dollars) AS revenue_after
FROM v LEFT JOIN o ON o.delivered_at = v.delivered_at AND o.id = v.id GROUP BY 1, 2
HAVING rows_before <> 1 OR len(changed_columns) > 0"""

#: Delivery 2 withdrawn.
DELIVERY_WITHDRAWAL = f"""
WITH ids AS (SELECT DISTINCT invoice_and_item_number FROM line_deliveries WHERE delivery_id = 2 AND invoice_and_item_number IS NOT NULL),
b AS (FROM (WITH {MERGED} SELECT * FROM merged) WHERE invoice_and_item_number IN (FROM ids)),
a AS (FROM (WITH {MERGED.replace("FROM line_deliveries", "FROM line_deliveries WHERE delivery_id <> 2")} SELECT * FROM merged)
      WHERE invoice_and_item_number IN (FROM ids)),
changed AS (SELECT invoice_and_item_number FROM ((FROM a EXCEPT ALL FROM b) UNION ALL (FROM b EXCEPT ALL FROM a))),
n AS (SELECT invoice_and_item_number, count(*) AS rows_after, sum(sale_dollars) AS revenue_after FROM a GROUP BY 1),
o AS (SELECT invoice_and_item_number, sum(sale_dollars) AS revenue_before FROM b GROUP BY 1)
SELECT invoice_and_item_number, CASE WHEN rows_after IS NULL THEN 'removed'
       WHEN invoice_and_item_number NOT IN (FROM changed) THEN 'kept' ELSE 'restored' END AS outcome,
       coalesce(rows_after, 0) AS rows_after, revenue_before, revenue_after
FROM ids LEFT JOIN n USING (invoice_and_item_number) LEFT JOIN o USING (invoice_and_item_number)"""

DELIVERY_PROFILE = "WITH " + DEDUP + """,
ids AS (SELECT DISTINCT delivery_id, delivered_at, invoice_and_item_number FROM dd
        WHERE invoice_and_item_number IS NOT NULL),
first_at AS (SELECT invoice_and_item_number, min(delivered_at) AS first_at FROM ids GROUP BY 1),
flags AS (SELECT ids.delivery_id,
                 ids.delivered_at = f.first_at AND invoice_and_item_number NOT IN
                     (SELECT invoice_and_item_number FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL)
                   AS is_new
          FROM ids JOIN first_at f USING (invoice_and_item_number)),
c AS (SELECT delivery_id, count(*) FILTER (WHERE is_new) AS new_lines, count(*) FILTER (WHERE NOT is_new) AS restated
      FROM flags GROUP BY 1),
s AS (SELECT delivery_id, max(delivered_at) AS delivered_at, count(*) AS rows FROM line_deliveries GROUP BY 1),
l AS (SELECT delivery_id, count(*) AS distinct_rows,
             max(date_diff('day', date, CAST(delivered_at AS DATE))) AS max_lag,
             median(date_diff('day', date, CAST(delivered_at AS DATE))) AS median_lag
      FROM dd GROUP BY 1)
SELECT s.delivery_id, s.delivered_at, s.rows::BIGINT AS rows, l.distinct_rows::BIGINT AS distinct_rows,
       coalesce(c.new_lines, 0)::BIGINT AS new_lines, coalesce(c.restated, 0)::BIGINT AS restated_lines,
       l.max_lag::BIGINT AS max_lag_days, CAST(l.median_lag AS DOUBLE) AS median_lag_days
FROM s JOIN l USING (delivery_id) LEFT JOIN c USING (delivery_id)"""

RESTATEMENT_AUDIT = "WITH " + DEDUP + f""",
b AS (SELECT invoice_and_item_number, any_value(bottles_sold) AS original_bottles,
             any_value(sale_dollars) AS original_revenue
      FROM (SELECT DISTINCT {SRC} FROM invoice_lines WHERE invoice_and_item_number IS NOT NULL)
      GROUP BY 1 HAVING count(*) = 1),
t AS (SELECT invoice_and_item_number, count(DISTINCT delivery_id)::BIGINT AS times_restated FROM dd
      WHERE invoice_and_item_number IS NOT NULL GROUP BY 1),
f AS (SELECT invoice_and_item_number, bottles_sold AS final_bottles, sale_dollars AS final_revenue FROM dd
      WHERE invoice_and_item_number IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY invoice_and_item_number
                                 ORDER BY delivered_at DESC, date DESC NULLS LAST, sale_dollars DESC NULLS LAST,
                                               {TIE_BREAK}, delivery_id DESC) = 1)
SELECT invoice_and_item_number, times_restated, original_bottles, final_bottles, original_revenue, final_revenue,
       final_revenue - original_revenue AS revenue_change, final_bottles = 0 AS cancelled
FROM b JOIN t USING (invoice_and_item_number) JOIN f USING (invoice_and_item_number)"""

REVENUE_AS_KNOWN_BY_RUN = "WITH " + DEDUP + f""",
ok AS (SELECT *, lag(run_id) OVER (ORDER BY as_of, run_id) AS previous FROM build_runs WHERE status = 'succeeded'),
seen AS (SELECT ok.run_id, dd.* FROM ok JOIN dd ON dd.delivered_at < ok.started_at),
latest AS (SELECT * FROM seen WHERE invoice_and_item_number IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY run_id, invoice_and_item_number
                                      ORDER BY delivered_at DESC, date DESC NULLS LAST, sale_dollars DESC NULLS LAST) = 1),
known AS (
    SELECT ok.run_id, l.date, l.sale_dollars FROM ok CROSS JOIN invoice_lines l
    WHERE NOT EXISTS (FROM latest v WHERE v.run_id = ok.run_id AND v.invoice_and_item_number = l.invoice_and_item_number)
    UNION ALL SELECT run_id, date, sale_dollars FROM latest
    UNION ALL SELECT run_id, date, sale_dollars FROM (
        SELECT DISTINCT run_id, {SRC} FROM seen WHERE invoice_and_item_number IS NULL
        EXCEPT SELECT run_id, {SRC} FROM ok CROSS JOIN invoice_lines WHERE invoice_and_item_number IS NULL)),
m AS (SELECT run_id, previous, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS lines, sum(sale_dollars) AS revenue
      FROM known JOIN ok USING (run_id) WHERE date BETWEEN since AND as_of AND sale_dollars > 0 GROUP BY 1, 2, 3)
SELECT m.run_id, m.month, m.lines, m.revenue, round(m.revenue - b.revenue, 4) AS revenue_change
FROM m LEFT JOIN m b ON b.run_id = m.previous AND b.month = m.month"""

DASHBOARD_CUBE = f"""
SELECT grouping(year_month) = 0 AS by_month, grouping(product_category) = 0 AS by_category, grouping(store_status) = 0 AS by_status,
       year_month, product_category, store_status, count(*) AS lines, count(DISTINCT store_id) AS stores,
       sum(wholesale_revenue_dollars) AS revenue, sum(wholesale_profit_dollars) AS profit,
       sum(estimated_retail_revenue_dollars) AS estimated_retail, sum(wholesale_bottles_sold)::BIGINT AS bottles,
       sum(volume_sold_liters) AS liters
FROM ({SALES_WIDE}) GROUP BY CUBE (year_month, product_category, store_status)"""

REVENUE_CHANGE_DRIVERS = BASE + """,
s AS (SELECT year(date) * 4 + quarter(date) - 1 AS q, category, item_number, sum(sale_dollars) AS r, sum(bottles_sold) AS b
      FROM fl GROUP BY 1, 2, 3),
x AS (SELECT coalesce(n.q, o.q + 4) AS q, coalesce(n.category, o.category) AS category, coalesce(n.item_number, o.item_number) AS item,
             coalesce(n.r, 0) AS r, coalesce(o.r, 0) AS r0, coalesce(n.b, 0) AS b, coalesce(o.b, 0) AS b0
      FROM s n FULL JOIN s o ON n.q = o.q + 4 AND n.category IS NOT DISTINCT FROM o.category
                             AND n.item_number IS NOT DISTINCT FROM o.item_number),
k AS (SELECT *, item IS NOT NULL AND b > 0 AND b0 > 0 AS kept FROM x WHERE q BETWEEN 2024 * 4 AND 2025 * 4 + 1)
SELECT (q // 4)::VARCHAR || '-Q' || (q % 4 + 1)::VARCHAR AS year_quarter, category, sum(r) AS revenue, sum(r0) AS prior_revenue,
       round(coalesce(sum((b - b0) * r0 / b0) FILTER (kept), 0), 4) AS volume_effect,
       round(coalesce(sum((r / b - r0 / b0) * b) FILTER (kept), 0), 4) AS price_effect,
       round(coalesce(sum(r - r0) FILTER (NOT kept), 0), 4) AS assortment_effect
FROM k GROUP BY q, category"""

PRODUCTS_BOUGHT_TOGETHER = BASE + """,
i AS (SELECT DISTINCT left(invoice_and_item_number, length(invoice_and_item_number) - 5) AS invoice, item_number AS p
      FROM fl WHERE item_number IS NOT NULL AND regexp_full_match(invoice_and_item_number, 'INV-[0-9]{6,}')),
n AS (SELECT p, count(*) AS n FROM i GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS invoices
          FROM i a JOIN i b ON a.invoice = b.invoice AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT product_a, product_b, invoices, a.n AS invoices_a, b.n AS invoices_b,
       invoices * (SELECT count(DISTINCT invoice) FROM i) / (a.n * b.n) AS lift
FROM pairs JOIN n a ON a.p = product_a JOIN n b ON b.p = product_b"""

STORE_COMPETITION = BASE + r""",
pt AS (SELECT *, regexp_extract(store_location, '^\s*(?i:POINT)\s*\(\s*([-+]?(?:\d+\.?\d*|\.\d+))\s+([-+]?(?:\d+\.?\d*|\.\d+))\s*\)\s*$',
                                ['lon', 'lat']) AS pos FROM fl WHERE store_number IS NOT NULL),
place AS (SELECT store_number, radians(pos.lon::DOUBLE) AS lon, radians(pos.lat::DOUBLE) AS lat FROM pt
          WHERE pos.lon <> '' AND abs(pos.lon::DOUBLE) <= 180 AND abs(pos.lat::DOUBLE) <= 90
          QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY date DESC, store_location) = 1),
s AS (SELECT place.*, revenue FROM place
      JOIN (SELECT store_number, sum(sale_dollars) AS revenue FROM fl GROUP BY 1) USING (store_number)),
d AS (SELECT a.store_number, b.store_number AS other, b.revenue,
             2 * 6371 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
      FROM s a JOIN s b ON a.store_number <> b.store_number),
n AS (SELECT store_number, min({'km': km, 'other': other}) AS nearest, count(*) FILTER (km <= 20) AS stores_nearby,
             coalesce(sum(revenue) FILTER (km <= 20), 0) AS nearby FROM d GROUP BY 1)
SELECT store_number, revenue, nearest.other AS nearest_store, nearest.km AS nearest_km, coalesce(stores_nearby, 0) AS stores_nearby,
       coalesce(nearby, 0.0) AS revenue_nearby, revenue / (revenue + coalesce(nearby, 0)) AS local_share
FROM s LEFT JOIN n USING (store_number)"""

ASSORTMENT_GAPS = BASE + """,
r AS (SELECT * FROM fl WHERE date BETWEEN (SELECT as_of FROM p) - 180 AND (SELECT as_of FROM p)
                         AND store_number IS NOT NULL AND item_number IS NOT NULL),
home AS (SELECT store_number, upper(regexp_replace(county, '^\\s+|\\s+$', '', 'g')) AS county FROM r WHERE county IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY store_number ORDER BY date DESC, 2) = 1),
o AS (SELECT store_number, home.county, item_number, sum(sale_dollars) AS revenue FROM r JOIN home USING (store_number) GROUP BY ALL)
SELECT h.store_number, row_number() OVER (PARTITION BY h.store_number ORDER BY count(*) DESC, o.item_number) AS position,
       o.item_number, count(*) AS stores_ordering, sum(o.revenue) / count(*) AS typical_revenue
FROM home h JOIN o ON o.county = h.county AND NOT EXISTS (FROM o mine WHERE mine.store_number = h.store_number AND mine.item_number = o.item_number)
GROUP BY h.store_number, o.item_number QUALIFY position <= 10"""

PRICE_CHANGE_EFFECTS = BASE + """,
f AS (SELECT * FROM fl WHERE date <= (SELECT as_of FROM p)),
prices AS (SELECT item_number, date, max(state_bottle_retail) AS price, min(category) AS category FROM f
           WHERE item_number IS NOT NULL GROUP BY 1, 2 HAVING price IS NOT NULL),
c AS (SELECT *, lag(price) OVER (PARTITION BY item_number ORDER BY date) AS old_price FROM prices
      QUALIFY old_price <> price AND date BETWEEN (SELECT since FROM p) + 90 AND (SELECT as_of FROM p) - 89),
x AS (SELECT c.item_number, c.date AS change_date, old_price, price AS new_price, c.category,
             coalesce(sum(bottles_sold) FILTER (f.item_number = c.item_number AND f.date < c.date), 0)::BIGINT AS bottles_before,
             coalesce(sum(bottles_sold) FILTER (f.item_number = c.item_number AND f.date >= c.date), 0)::BIGINT AS bottles_after,
             coalesce(sum(bottles_sold) FILTER (f.category = c.category AND f.item_number IS DISTINCT FROM c.item_number AND f.date < c.date), 0)::BIGINT AS rest_before,
             coalesce(sum(bottles_sold) FILTER (f.category = c.category AND f.item_number IS DISTINCT FROM c.item_number AND f.date >= c.date), 0)::BIGINT AS rest_after
      FROM c JOIN f ON f.date BETWEEN c.date - 90 AND c.date + 89 AND (f.item_number = c.item_number OR f.category = c.category) GROUP BY ALL)
SELECT *, CASE WHEN least(bottles_before, bottles_after, rest_before, rest_after) > 0
               THEN (bottles_after / bottles_before) / (rest_after / rest_before) - 1 END AS relative_change FROM x"""

UNUSABLE_AMOUNTS = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count(*) FILTER (isnan({c})) AS not_a_number, count(*) FILTER (isinf({c})) AS infinite,
       count(*) FILTER (isfinite({c}) AND abs({c}) >= 1e14) AS too_large, count(*) FILTER (isfinite({c}) AND abs({c}) < 1e14) AS usable
FROM invoice_lines""" for c in ["state_bottle_cost", "state_bottle_retail", "sale_dollars", "volume_sold_liters", "volume_sold_gallons"])

# The exact counts that estimates must be near.
STORES_IN_DATE_RANGE = BASE + """,
e AS (SELECT unnest(generate_series(since, as_of, INTERVAL 1 DAY))::DATE AS range_end FROM p),
r AS (SELECT range_end, unnest([7, 28, 180])::BIGINT AS range_days FROM e),
d AS (SELECT DISTINCT date, store_number FROM fl WHERE store_number IS NOT NULL)
SELECT range_end, range_days, count(DISTINCT store_number)::DOUBLE AS stores_estimate
FROM r LEFT JOIN d ON d.date BETWEEN range_end - (range_days::INT - 1) AND range_end GROUP BY 1, 2"""

STREAMING_MONTHLY_REVENUE = with_(PARAMS, MERGED) + """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS lines, sum(sale_dollars) AS revenue
FROM merged WHERE date >= (SELECT since FROM p) AND sale_dollars > 0 GROUP BY 1"""

# ------------------------------------------------------------------ streaming results (batch equivalents)

STREAM_ROWS = """sr AS (SELECT DISTINCT * FROM line_deliveries WHERE date >= (SELECT since FROM p))"""

STREAMING_FACT_INGEST = with_(PARAMS, STREAM_ROWS) + f"""
SELECT invoice_and_item_number AS sales_id, date AS order_date, store_number AS store_id,
       item_number AS product_id, vendor_number AS vendor_id, bottles_sold AS wholesale_bottles_sold,
       volume_sold_liters, state_bottle_cost AS wholesale_bottle_cost,
       state_bottle_retail AS wholesale_bottle_retail, sale_dollars AS wholesale_revenue_dollars,
       {LINE_PROFIT} AS wholesale_profit_dollars,
       sale_dollars * (SELECT markup FROM p) AS estimated_retail_revenue_dollars, delivery_id, delivered_at
FROM sr WHERE sale_dollars > 0"""

STREAMING_DAILY_DELIVERED_REVENUE = with_(PARAMS, STREAM_ROWS) + """
SELECT date_trunc('day', delivered_at) AS window_start, count(*)::BIGINT AS lines, sum(sale_dollars) AS revenue,
       count(DISTINCT delivery_id)::BIGINT AS deliveries
FROM sr WHERE sale_dollars > 0 GROUP BY 1"""

LATE_LINE_CUTOFF = with_(PARAMS, STREAM_ROWS) + """,
d AS (SELECT delivery_id, max(delivered_at) AS t FROM line_deliveries GROUP BY 1),
wt AS (SELECT t, CAST(max(CAST(t AS DATE)) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                      - INTERVAL 30 DAY AS DATE) AS watermark
       FROM (SELECT DISTINCT t FROM d)),
w AS (SELECT d.delivery_id, wt.watermark FROM d JOIN wt USING (t))
SELECT date AS order_date, count(*)::BIGINT AS lines, sum(sale_dollars) AS revenue
FROM sr JOIN w USING (delivery_id)
WHERE sale_dollars > 0 AND (w.watermark IS NULL OR sr.date >= w.watermark)
GROUP BY 1"""

STREAMING_HEALTH = with_(PARAMS, STREAM_ROWS) + """
SELECT min(date) AS min_data_date, max(date) AS max_data_date, (SELECT as_of FROM p) AS execution_date,
       date_diff('day', max(date), (SELECT as_of FROM p))::BIGINT AS days_since_last_update,
       count(*)::BIGINT AS total_rows_processed,
       count(*) FILTER (WHERE sale_dollars <= 0)::BIGINT AS count_zero_or_negative_sales,
       count(*) FILTER (WHERE category_name IS NULL)::BIGINT AS count_missing_categories,
       count(*) FILTER (WHERE store_number IS NULL)::BIGINT AS count_missing_stores
FROM sr"""
