"""Boundary cases on a handful of lines built here, with expected results
worked out by hand: the cutoff day, NULL dates, tier thresholds, the activity
window edge, the string tie-break, NULL keys, returns, zero and NULL revenue,
future-dated lines and a repeated id. Names, places and prices are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from caskmart.params import BuildParams
from caskmart.plans import dashboard, marts
from caskmart.sources.schemas import SOURCE_SCHEMA

AS_OF = dt.date(2025, 8, 15)
PARAMS = BuildParams(as_of=AS_OF)


def line(id_, date, store, name, county, item, desc, cat, vendor, vname, cost, retail, bottles, dollars):
    d = dt.date.fromisoformat(date) if date else None
    return (id_, d, store, name, "1 Main St", "AMES", "50010", "POINT (-93.6 42.0)", "85", county, "1011100",
            cat, vendor, vname, item, desc, 6, 750, cost, retail, bottles, dollars, None, None)


ROWS = [
    line("INV-01", "2022-12-31", "S0", "Gone", "POLK", "P0", "Old", "GIN", "V0", "Gone Co", 10.0, 15.0, 1, 15.0),
    line("INV-02", None, "S1", "Alpha", "POLK", "P1", "Rye", "WHISKY", "V1", "Acme", 10.0, 15.0, 1, 15.0),
    line("INV-03", "2023-01-01", "S1", "Alpha", "POLK", "P1", "Rye", "WHISKY", "V1", "Acme", 15.0, 20.0, 4000, 80000.0),
    line("INV-04", "2025-02-16", "S1", "Alpha II", None, "P1", "Rye 2", None, "V1", "Acme LLC", 15.0, 20.0, 1000,
         20000.0),
    line("INV-9", "2025-02-15", "S2", "Beta", "LINN", "P2", "Nine", "RUM", "V2", "Nine Co", 6.0, 10.0, 1500, 15000.0),
    line("INV-10", "2025-02-15", "S2", "Beta", "LINN", "P2", "Ten", "RUM", "V2", "Ten Co", 6.0, 10.0, 1000, 10000.0),
    line("INV-11", "2024-12-30", "S3", "Gamma", "LINN", "P3", "Gin", "", "V3", "Cee", 6.0, 10.0, 2500, 25000.0),
    line("INV-12", "2025-03-01", "S3", "Gamma", "LINN", "P3", "Gin", "GIN", "V3", "Cee", 6.0, 10.0, -1, -10.0),
    line("INV-13", "2024-02-29", "S3", "Gamma", "LINN", "P3", "Gin", "GIN", "V3", "Cee", 6.0, 10.0, 0, 0.0),
    line("INV-14", "2024-09-07", "S4", "Delta", None, "P3", "Gin", "GIN", "V3", "Cee", 6.0, 10.0, 1, None),
    line("INV-15", "2024-09-07", None, "Nobody", "POLK", "P3", "Gin", "GIN", "V3", "Cee", None, 10.0, 3, 30.0),
    line("INV-16", "2025-08-16", "S5", "Echo", "POLK", "P3", "Gin", "GIN", "V3", "Cee", 6.0, 10.0, 2, 20.0),
    line("INV-16", "2025-08-16", "S5", "Echo", "POLK", "P3", "Gin", "GIN", "V3", "Cee", 6.0, 10.0, 2, 20.0),
]


@pytest.fixture(scope="module")
def staged(spark):
    raw = spark.createDataFrame(ROWS, SOURCE_SCHEMA)
    return marts.stage_sales(raw, PARAMS.since)


def test_staging_keeps_cutoff_day_and_drops_null_dates(staged):
    ids = sorted(r.sales_id for r in staged.collect())
    assert len(ids) == 11
    assert "INV-01" not in ids and "INV-02" not in ids and "INV-03" in ids


def test_fact_totals(staged):
    fact = marts.sales_fact(staged, PARAMS.markup)
    rows = fact.collect()
    assert len(rows) == 8
    assert sum(r.wholesale_revenue_dollars for r in rows) == pytest.approx(150070.0)
    assert sum(r.wholesale_profit_dollars for r in rows if r.wholesale_profit_dollars is not None) == \
        pytest.approx(45016.0)
    assert sum(r.estimated_retail_revenue_dollars for r in rows) == pytest.approx(180084.0)


def test_store_dimension(staged):
    got = {r.store_id: r for r in marts.store_dim(staged, PARAMS).collect()}
    expected = {
        "S1": ("Alpha II", "POLK", 2, 100000.0, dt.date(2025, 2, 16), "Gold", "Active"),
        "S2": ("Beta", "LINN", 2, 25000.0, dt.date(2025, 2, 15), "Silver", "Churned/Inactive"),
        "S3": ("Gamma", "LINN", 3, 24990.0, dt.date(2025, 3, 1), "Bronze", "Active"),
        "S4": ("Delta", None, 1, None, dt.date(2024, 9, 7), "Bronze", "Churned/Inactive"),
        "S5": ("Echo", "POLK", 1, 40.0, dt.date(2025, 8, 16), "Bronze", "Active"),
        None: ("Nobody", "POLK", 1, 30.0, dt.date(2024, 9, 7), "Bronze", "Churned/Inactive"),
    }
    assert set(got) == set(expected)
    for key, (name, county, orders, revenue, last, tier, status) in expected.items():
        r = got[key]
        assert (r.store_name, r.store_county, r.total_orders, r.last_order_date, r.store_tier, r.store_status) == \
            (name, county, orders, last, tier, status), key
        assert r.total_wholesale_revenue == (pytest.approx(revenue) if revenue is not None else None)


def test_product_and_vendor_take_the_whole_latest_line(staged):
    products = {r.product_id: r for r in marts.product_dim(staged).collect()}
    assert (products["P1"].product_description, products["P1"].product_category) == ("Rye 2", None)
    assert (products["P2"].product_description, products["P2"].product_category) == ("Nine", "RUM")
    assert (products["P3"].product_description, products["P3"].product_category) == ("Gin", "GIN")
    vendors = {r.vendor_id: r.vendor_name for r in marts.vendor_dim(staged).collect()}
    assert vendors == {"V1": "Acme LLC", "V2": "Nine Co", "V3": "Cee"}


def test_wide_table_keeps_fact_rows_and_nulls_unmatched(spark, staged):
    wide = marts.sales_wide(marts.sales_fact(staged), marts.store_dim(staged, PARAMS), marts.product_dim(staged),
                            marts.calendar(spark, PARAMS)).collect()
    assert len(wide) == 8
    by_id = {}
    for r in wide:
        by_id.setdefault(r.sales_id, []).append(r)
    assert by_id["INV-15"][0].store_name is None
    assert all(r.year is None and r.year_month is None for r in by_id["INV-16"])


def test_health_report(staged):
    r = marts.health_report(staged, AS_OF).collect()[0]
    assert tuple(r) == (dt.date(2023, 1, 1), dt.date(2025, 8, 16), AS_OF, -1, 11, 2, 1, 1)


def test_health_report_on_empty_input(staged):
    r = marts.health_report(staged.limit(0), AS_OF).collect()
    assert len(r) == 1
    assert tuple(r[0])[3:] == (None, 0, 0, 0, 0)


def test_calendar_spot_checks(spark):
    cal = {r.date_id: r for r in marts.calendar(spark, PARAMS).collect()}
    assert len(cal) == (AS_OF - dt.date(2020, 1, 1)).days + 1
    checks = {
        dt.date(2021, 1, 1): (2021, 53, 6, "Friday", False, "2021-01", "2021-Q1"),
        dt.date(2023, 1, 1): (2023, 52, 1, "Sunday", True, "2023-01", "2023-Q1"),
        dt.date(2024, 2, 29): (2024, 9, 5, "Thursday", False, "2024-02", "2024-Q1"),
        dt.date(2024, 9, 7): (2024, 36, 7, "Saturday", True, "2024-09", "2024-Q3"),
        dt.date(2024, 12, 30): (2024, 1, 2, "Monday", False, "2024-12", "2024-Q4"),
    }
    for day, want in checks.items():
        r = cal[day]
        assert (r.year, r.week, r.day_of_week, r.day_name, r.is_weekend, r.year_month, r.year_quarter) == want
    assert cal[dt.date(2024, 2, 29)].month_name == "February"
    assert cal[dt.date(2024, 2, 29)].month_short == "Feb"


def test_calendar_is_empty_when_start_follows_end(spark):
    assert marts.date_dim(spark, dt.date(2019, 1, 1), dt.date(2020, 1, 1)).count() == 0


def test_results_do_not_depend_on_partitioning(staged):
    one = dashboard.kpi_overview(dashboard.fact_lines(staged.coalesce(1))).collect()
    many = dashboard.kpi_overview(dashboard.fact_lines(staged.repartition(7))).collect()
    assert one == many


def test_store_revenue_reconciles_with_fact(staged):
    stores = marts.store_dim(staged, PARAMS).collect()
    store_total = sum(r.total_wholesale_revenue or 0.0 for r in stores)
    fact_total = sum(r.wholesale_revenue_dollars for r in marts.sales_fact(staged).collect())
    nonpositive = sum(r.wholesale_revenue_dollars for r in staged.collect()
                      if r.wholesale_revenue_dollars is not None and r.wholesale_revenue_dollars <= 0)
    assert store_total == pytest.approx(fact_total + nonpositive)


@pytest.mark.parametrize("period", ["day", "year_month", "year_quarter", "year"])
def test_trend_periods_reconcile(spark, staged, period):
    wide = marts.sales_wide(marts.sales_fact(staged), marts.store_dim(staged, PARAMS), marts.product_dim(staged),
                            marts.calendar(spark, PARAMS))
    rows = dashboard.sales_trend(wide, period).collect()
    assert sum(r.revenue for r in rows) == pytest.approx(150070.0)
    assert sum(r.lines for r in rows) == 8
    keys = [r[0] for r in rows]
    assert len(keys) == len(set(keys))


def test_equal_revenues_tie_in_any_row_order(spark):
    """Three lines of 0.1, 0.2 and 0.3 dollars add up to different doubles in different orders."""
    from caskmart.plans import activity

    rows = []
    for store, county, item, amounts in [("s2", "LINN", "p2", (0.1, 0.2, 0.3)), ("s1", "POLK", "p1", (0.3, 0.2, 0.1))]:
        for i, dollars in enumerate(amounts):
            rows.append(line(f"INV-{store}{i}", "2024-05-06", store, store, county, item, "Rye", "GIN", "V1", "Acme", 1.0, 2.0, 1, dollars))
    raw = spark.createDataFrame(rows, SOURCE_SCHEMA).coalesce(1)
    lines = dashboard.fact_lines(marts.stage_sales(raw, PARAMS.since))
    assert [r.revenue_rank for r in dashboard.county_revenue_rank(lines).collect()] == [1, 1]
    assert [r.store_number for r in dashboard.top_stores_by_revenue(lines).orderBy("rank").collect()] == ["s1", "s2"]
    assert [r.item_number for r in dashboard.top_products_per_category(lines).orderBy("rank").collect()] == ["p1", "p2"]
    assert [(r.store_number, r.prior_share) for r in activity.store_abc_class(lines).orderBy("rank").collect()] == [("s1", 0.0), ("s2", 0.5)]
