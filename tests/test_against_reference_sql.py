"""Every job against its reference SQL, run by DuckDB over the same tables,
on the smallest scale and on the copy with NULLs, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from caskmart import jobs
from caskmart.operators import reference_sql as qsql
from caskmart.plans import reference_sql as sql
from caskmart.streaming import jobs as stream_jobs
from tests.conftest import assert_same_rows, data_root, duck_for, duck_rows, spark_rows

CASES = {
    "stage_sales": (jobs.stage_sales, sql.STAGE_SALES),
    "sales_fact": (jobs.sales_fact, sql.SALES_FACT),
    "date_dim": (jobs.date_dim, sql.DATE_DIM),
    "store_dim": (jobs.store_dim, sql.STORE_DIM),
    "product_dim": (jobs.product_dim, sql.PRODUCT_DIM),
    "vendor_dim": (jobs.vendor_dim, sql.VENDOR_DIM),
    "sales_wide": (jobs.sales_wide, sql.SALES_WIDE),
    "health_report": (jobs.health_report, sql.HEALTH_REPORT),
    "build_mart": (jobs.build_mart, sql.BUILD_MART),
    "fact_date_range_read": (jobs.fact_date_range_read, sql.FACT_DATE_RANGE),
    "kpi_overview": (jobs.kpi_overview, sql.KPI_OVERVIEW),
    "sales_trend": (jobs.sales_trend, sql.SALES_TREND),
    "profit_breakdown": (jobs.profit_breakdown, sql.PROFIT_BREAKDOWN),
    "sales_by_geography": (jobs.sales_by_geography, sql.SALES_BY_GEOGRAPHY),
    "monthly_revenue_by_county": (jobs.monthly_revenue_by_county, sql.MONTHLY_REVENUE_BY_COUNTY),
    "top_stores_by_revenue": (jobs.top_stores_by_revenue, sql.TOP_STORES_BY_REVENUE),
    "top_products_per_category": (jobs.top_products_per_category, sql.TOP_PRODUCTS_PER_CATEGORY),
    "vendor_market_share": (jobs.vendor_market_share, sql.VENDOR_MARKET_SHARE),
    "category_mix_by_quarter": (jobs.category_mix_by_quarter, sql.CATEGORY_MIX_BY_QUARTER),
    "weekend_vs_weekday": (jobs.weekend_vs_weekday, sql.WEEKEND_VS_WEEKDAY),
    "county_revenue_rank": (jobs.county_revenue_rank, sql.COUNTY_REVENUE_RANK),
    "year_to_date_revenue": (jobs.year_to_date_revenue, sql.YEAR_TO_DATE_REVENUE),
    "bottle_size_mix": (jobs.bottle_size_mix, sql.BOTTLE_SIZE_MIX),
    "vendor_margin": (jobs.vendor_margin, sql.VENDOR_MARGIN),
    "store_daily_summary": (jobs.store_daily_summary, sql.STORE_DAILY_SUMMARY),
    "store_tier_summary": (jobs.store_tier_summary, sql.STORE_TIER_SUMMARY),
    "churned_stores": (jobs.churned_stores, sql.CHURNED_STORES),
    "store_rolling_revenue": (jobs.store_rolling_revenue, sql.STORE_ROLLING_REVENUE),
    "store_abc_class": (jobs.store_abc_class, sql.STORE_ABC_CLASS),
    "store_cohort_retention": (jobs.store_cohort_retention, sql.STORE_COHORT_RETENTION),
    "store_order_gaps": (jobs.store_order_gaps, sql.STORE_ORDER_GAPS),
    "store_revenue_spikes": (jobs.store_revenue_spikes, sql.STORE_REVENUE_SPIKES),
    "days_without_sales": (jobs.days_without_sales, sql.DAYS_WITHOUT_SALES),
    "product_velocity": (jobs.product_velocity, sql.PRODUCT_VELOCITY),
    "invoice_basket_stats": (jobs.invoice_basket_stats, sql.INVOICE_BASKET_STATS),
    "returns_by_store_month": (jobs.returns_by_store_month, sql.RETURNS_BY_STORE_MONTH),
    "new_products_by_month": (jobs.new_products_by_month, sql.NEW_PRODUCTS_BY_MONTH),
    "category_yoy_growth": (jobs.category_yoy_growth, sql.CATEGORY_YOY_GROWTH),
    "product_versions": (jobs.product_versions, sql.PRODUCT_VERSIONS),
    "vendor_name_history": (jobs.vendor_name_history, sql.VENDOR_NAME_HISTORY),
    "store_name_history": (jobs.store_name_history, sql.STORE_NAME_HISTORY),
    "product_price_periods": (jobs.product_price_periods, sql.PRODUCT_PRICE_PERIODS),
    "category_code_names": (jobs.category_code_names, sql.CATEGORY_CODE_NAMES),
    "store_name_variants": (jobs.store_name_variants, sql.STORE_NAME_VARIANTS),
    "store_coordinates": (jobs.store_coordinates, sql.STORE_COORDINATES),
    "store_attribute_history": (jobs.store_attribute_history, sql.STORE_ATTRIBUTE_HISTORY),
    "health_by_run": (jobs.health_by_run, sql.HEALTH_BY_RUN),
    "store_status_by_run": (jobs.store_status_by_run, sql.STORE_STATUS_BY_RUN),
    "store_status_changes": (jobs.store_status_changes, sql.STORE_STATUS_CHANGES),
    "duplicate_keys": (jobs.duplicate_keys, qsql.DUPLICATE_KEYS),
    "null_rows": (jobs.null_rows, qsql.NULL_ROWS),
    "orphan_rows": (jobs.orphan_rows, qsql.ORPHAN_ROWS),
    "quality_report": (jobs.quality_report, qsql.QUALITY_REPORT),
    "line_quarantine": (jobs.line_quarantine, qsql.LINE_QUARANTINE),
    "revenue_consistency_check": (jobs.revenue_consistency_check, qsql.REVENUE_CONSISTENCY_CHECK),
    "volume_consistency_check": (jobs.volume_consistency_check, qsql.VOLUME_CONSISTENCY_CHECK),
    "duplicate_line_report": (jobs.duplicate_line_report, qsql.DUPLICATE_LINE_REPORT),
    "source_profile": (jobs.source_profile, qsql.SOURCE_PROFILE),
    "rejected_lines": (jobs.rejected_lines, qsql.REJECTED_LINES),
    "delivery_dedup": (jobs.delivery_dedup, sql.DELIVERY_DEDUP),
    "merged_invoice_lines": (jobs.merged_invoice_lines, sql.MERGED_INVOICE_LINES),
    "incremental_fact_upsert": (jobs.incremental_fact_upsert, sql.INCREMENTAL_FACT_UPSERT),
    "store_dim_after_deliveries": (jobs.store_dim_after_deliveries, sql.STORE_DIM_AFTER_DELIVERIES),
    "delivery_profile": (jobs.delivery_profile, sql.DELIVERY_PROFILE),
    "restatement_audit": (jobs.restatement_audit, sql.RESTATEMENT_AUDIT),
    "dashboard_cube": (jobs.dashboard_cube, sql.DASHBOARD_CUBE),
    "revenue_change_drivers": (jobs.revenue_change_drivers, sql.REVENUE_CHANGE_DRIVERS),
    "products_bought_together": (jobs.products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    "store_competition": (jobs.store_competition, sql.STORE_COMPETITION),
    "revenue_as_known_by_run": (jobs.revenue_as_known_by_run, sql.REVENUE_AS_KNOWN_BY_RUN),
    "assortment_gaps": (jobs.assortment_gaps, sql.ASSORTMENT_GAPS),
    "price_change_effects": (jobs.price_change_effects, sql.PRICE_CHANGE_EFFECTS),
    "unusable_amounts": (jobs.unusable_amounts, sql.UNUSABLE_AMOUNTS),
    "line_change_log": (jobs.line_change_log, sql.LINE_CHANGE_LOG),
    "delivery_withdrawal": (jobs.delivery_withdrawal, sql.DELIVERY_WITHDRAWAL),
    "mart_refresh": (jobs.mart_refresh, sql.MART_REFRESH),
    "fact_months_after_upsert": (jobs.fact_months_after_upsert, sql.FACT_MONTHS_AFTER_UPSERT),
    "changed_fact_months": (jobs.changed_fact_months, sql.CHANGED_FACT_MONTHS),
    "streaming_fact_ingest": (stream_jobs.streaming_fact_ingest, sql.STREAMING_FACT_INGEST),
    "streaming_daily_delivered_revenue": (stream_jobs.streaming_daily_delivered_revenue,
                                          sql.STREAMING_DAILY_DELIVERED_REVENUE),
    "streaming_monthly_revenue": (stream_jobs.streaming_monthly_revenue, sql.STREAMING_MONTHLY_REVENUE),
    "late_line_cutoff": (stream_jobs.late_line_cutoff, sql.LATE_LINE_CUTOFF),
    "streaming_health": (stream_jobs.streaming_health, sql.STREAMING_HEALTH),
}

SCALES = [s for s in ["sf0.001", "odd"] if os.path.isdir(os.path.join(data_root(), s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    job, statement = CASES[name]
    actual = spark_rows(job(spark, data_dir))
    expected = duck_rows(duck_for(data_dir), statement)
    assert_same_rows(actual, expected)
