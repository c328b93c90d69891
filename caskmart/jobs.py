"""Runnable jobs: each takes a session and the folder holding the raw tables
(`invoice_lines`, `line_deliveries`, `build_runs`, one Parquet file or
folder each) and returns a DataFrame.

Build parameters (run date, cutoff, markup, tier thresholds, activity
window) come from the newest successful row of `build_runs`, so an ad-hoc
run reproduces the scheduled build. Jobs that store tables write them under
a fresh folder inside the cluster's shared checkpoint folder and return what
they stored, read back.

`build_mart` can store the mart in a folder of your choice, `mart_dir`. Jobs that
accept `mart_dir` too then read its tables instead of building them from raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.functions.calendar import day_spine
from caskmart.operators import quality, sketches
from caskmart.params import BuildParams, params_from_runs
from caskmart.plans import activity, build, changelog, dashboard, history, maintenance, market, marts, modeling, refresh, runs, withdrawal
from caskmart.plans import deliveries as dlv
from caskmart.plans.reads import read_fact_range
from caskmart.sources.schemas import FACT_CONTRACT
from caskmart.session import new_run_dir
from caskmart.sources import readers, releases, tables


def load_params(spark: SparkSession, data_dir: str) -> BuildParams:
    try:
        runs = readers.build_runs(spark, data_dir)
        runs.schema  # resolves the path now, so a missing schedule is caught here
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return params_from_runs(None)
        raise
    return params_from_runs(runs)


def staged_lines(spark: SparkSession, data_dir: str, params: BuildParams | None = None) -> DataFrame:
    p = params or load_params(spark, data_dir)
    return marts.stage_sales(readers.invoice_lines(spark, data_dir), p.since)


def fact_rows(spark: SparkSession, data_dir: str, params: BuildParams | None = None) -> DataFrame:
    """The sales fact, computed (not read from storage)."""
    p = params or load_params(spark, data_dir)
    return marts.sales_fact(staged_lines(spark, data_dir, p), p.markup)


# ---------------------------------------------------------------- table jobs


def stage_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines, published as the `stage_sales` view."""
    return tables.publish_view(staged_lines(spark, data_dir), marts.STAGING_VIEW)


def sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact, store it by month under its contract, read it back."""
    path = new_run_dir(spark, "sales_fact")
    return tables.read_commit(spark, build.publish_fact(fact_rows(spark, data_dir), path))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.calendar(spark, load_params(spark, data_dir))


def store_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, store it clustered, read it back."""
    p = load_params(spark, data_dir)
    path = new_run_dir(spark, "store_dim")
    return tables.read_commit(spark, build.publish_store_dim(marts.store_dim(staged_lines(spark, data_dir, p), p), path))


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_dim(staged_lines(spark, data_dir))


def vendor_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.vendor_dim(staged_lines(spark, data_dir))


def sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide reporting table, store it, read it back."""
    p = load_params(spark, data_dir)
    staged = staged_lines(spark, data_dir, p)
    wide = marts.sales_wide(
        marts.sales_fact(staged, p.markup),
        marts.store_dim(staged, p),
        marts.product_dim(staged),
        marts.calendar(spark, p),
    )
    path = new_run_dir(spark, "sales_wide")
    return tables.read_commit(spark, tables.write_table(wide, path))


def wide_rows(spark: SparkSession, data_dir: str, params: BuildParams | None = None) -> DataFrame:
    """The wide table, computed (not read from storage)."""
    p = params or load_params(spark, data_dir)
    staged = staged_lines(spark, data_dir, p)
    return marts.sales_wide(
        marts.sales_fact(staged, p.markup),
        marts.store_dim(staged, p),
        marts.product_dim(staged),
        marts.calendar(spark, p),
    )


def health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return marts.health_report(staged_lines(spark, data_dir, p), p.as_of)


def build_mart(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Run the whole build; rows written per table. Readers of the mart in `mart_dir`
    are switched to all new tables at once; without it a fresh folder is used."""
    p = load_params(spark, data_dir)
    return build.build_mart(spark, readers.invoice_lines(spark, data_dir), mart_dir or new_run_dir(spark, "mart"), p)


def stored(spark: SparkSession, mart_dir: str, table: str) -> DataFrame:
    """A table of the mart in `mart_dir`, as `build_mart` or `mart_refresh` last left it."""
    release = releases.current_release(spark, mart_dir)
    if release is None:
        raise FileNotFoundError(f"no mart at {mart_dir}")
    return release.read(spark, table)


def mart_refresh(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Apply all deliveries to the mart in `mart_dir`, which is built first if there is none;
    rows and revenue per table before and after. Without `mart_dir` a fresh folder is used."""
    p = load_params(spark, data_dir)
    root = mart_dir or new_run_dir(spark, "mart")
    base, feed = readers.invoice_lines(spark, data_dir), readers.line_deliveries(spark, data_dir)
    if releases.current_release(spark, root) is None:
        refresh.refresh_mart(spark, root, base, feed.limit(0), p)
    before = refresh.mart_totals(spark, root)
    refresh.refresh_mart(spark, root, base, feed, p)
    after = refresh.mart_totals(spark, root)
    return before.select("table_name", F.col("row_count").alias("rows_before"), F.col("revenue").alias("revenue_before")).join(
        after.select("table_name", F.col("row_count").alias("rows_after"), F.col("revenue").alias("revenue_after")), "table_name",
    ).select("table_name", "rows_before", "rows_after", "revenue_before", "revenue_after")


def fact_months_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact, apply the deliveries to it, and list its months with their rows and whether they were rewritten."""
    p = load_params(spark, data_dir)
    path = new_run_dir(spark, "sales_fact")
    base = readers.invoice_lines(spark, data_dir)
    before = build.publish_fact(dlv.fact_of(base, p), path)
    maintenance.apply_deliveries_to_fact(spark, path, base, readers.line_deliveries(spark, data_dir), p)
    return maintenance.stored_months(spark, before, tables.latest_commit(spark, path))


FACT_RANGE = (dt.date(2024, 3, 10), dt.date(2024, 6, 20))


def fact_date_range_read(spark: SparkSession, data_dir: str,
                         start: dt.date = FACT_RANGE[0], end: dt.date = FACT_RANGE[1]) -> DataFrame:
    """Store the fact by month, then read back [start, end] scanning only the
    overlapping month folders."""
    path = new_run_dir(spark, "sales_fact")
    build.publish_fact(fact_rows(spark, data_dir), path)
    return read_fact_range(spark, path, start, end)


# ---------------------------------------------------------------- dashboard



def fact_line_rows(spark: SparkSession, data_dir: str, params: BuildParams | None = None) -> DataFrame:
    """Fact lines with every staged column (geography, category text)."""
    return dashboard.fact_lines(staged_lines(spark, data_dir, params))


def kpi_overview(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    p = load_params(spark, data_dir)
    lines = stored(spark, mart_dir, "sales_fact") if mart_dir else fact_line_rows(spark, data_dir, p)
    return dashboard.kpi_overview(lines, p.markup)


def sales_trend(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    wide = stored(spark, mart_dir, "sales_wide") if mart_dir else wide_rows(spark, data_dir)
    return dashboard.sales_trend(wide, "year_month")


def profit_breakdown(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    wide = stored(spark, mart_dir, "sales_wide") if mart_dir else wide_rows(spark, data_dir)
    return dashboard.profit_breakdown(wide, "product_category")


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sales_by_geography(fact_line_rows(spark, data_dir))


def monthly_revenue_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_revenue_by_county(fact_line_rows(spark, data_dir))


def top_stores_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_stores_by_revenue(fact_line_rows(spark, data_dir), 10)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_products_per_category(fact_line_rows(spark, data_dir), 5)


def vendor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.vendor_market_share(fact_line_rows(spark, data_dir))


def category_mix_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.category_mix_by_quarter(fact_line_rows(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.weekend_vs_weekday(fact_line_rows(spark, data_dir))


def county_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.county_revenue_rank(fact_line_rows(spark, data_dir))


def year_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.year_to_date_revenue(fact_line_rows(spark, data_dir))


def bottle_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.bottle_size_mix(fact_line_rows(spark, data_dir))


def vendor_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.vendor_margin(fact_line_rows(spark, data_dir))


def store_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate to store-days, store by month of order_date, read back."""
    summary = dashboard.store_daily_summary(fact_line_rows(spark, data_dir))
    path = new_run_dir(spark, "store_daily_summary")
    return tables.read_commit(spark, tables.write_by_month(summary, path, "order_date"))


def store_tier_summary(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    if mart_dir:
        return dashboard.store_tier_summary(stored(spark, mart_dir, "store_dim"))
    p = load_params(spark, data_dir)
    return dashboard.store_tier_summary(marts.store_dim(staged_lines(spark, data_dir, p), p))


def dashboard_cube(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Total the stored wide table for every choice of dashboard filters; store the cube in place of the last one."""
    wide = stored(spark, mart_dir, "sales_wide") if mart_dir else sales_wide(spark, data_dir)
    path = releases.table_path(mart_dir or new_run_dir(spark, "mart"), "dashboard_cube")
    return tables.read_commit(spark, tables.write_table(dashboard.dashboard_cube(wide), path))


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return market.revenue_change_drivers(fact_line_rows(spark, data_dir, p), p.since, p.as_of)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.products_bought_together(fact_line_rows(spark, data_dir))


def store_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.store_competition(fact_line_rows(spark, data_dir))


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return market.assortment_gaps(fact_line_rows(spark, data_dir, p), p.as_of)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return market.price_change_effects(fact_line_rows(spark, data_dir, p), p.since, p.as_of)


# ---------------------------------------------------------------- activity


def churned_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return activity.churned_stores(staged_lines(spark, data_dir, p), p.as_of, p.active_days)


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.store_rolling_revenue(fact_line_rows(spark, data_dir), 28)


def store_abc_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.store_abc_class(fact_line_rows(spark, data_dir))


def store_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.store_cohort_retention(fact_line_rows(spark, data_dir))


def store_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.store_order_gaps(fact_line_rows(spark, data_dir))


def store_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.store_revenue_spikes(fact_line_rows(spark, data_dir))


def days_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return activity.days_without_sales(spark, fact_line_rows(spark, data_dir, p), p.since, p.as_of)


def product_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return activity.product_velocity(fact_line_rows(spark, data_dir, p), p.as_of, 90)


def invoice_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.invoice_basket_stats(fact_line_rows(spark, data_dir))


def returns_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.returns_by_store_month(staged_lines(spark, data_dir))


def new_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.new_products_by_month(readers.invoice_lines(spark, data_dir))


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.category_yoy_growth(readers.invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- history


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.product_versions(readers.invoice_lines(spark, data_dir))


def vendor_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.vendor_name_history(readers.invoice_lines(spark, data_dir))


def store_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.store_name_history(readers.invoice_lines(spark, data_dir))


def product_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.product_price_periods(readers.invoice_lines(spark, data_dir))


def category_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.category_code_names(readers.invoice_lines(spark, data_dir))


def store_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.store_name_variants(readers.invoice_lines(spark, data_dir))


def store_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.store_attribute_history(readers.invoice_lines(spark, data_dir))


def store_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.store_coordinates(readers.invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- schedule backfills


def health_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.health_by_run(readers.invoice_lines(spark, data_dir), readers.build_runs(spark, data_dir))


def store_status_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.store_status_by_run(readers.invoice_lines(spark, data_dir), readers.build_runs(spark, data_dir))


def store_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    schedule = readers.build_runs(spark, data_dir)
    statuses = runs.store_status_by_run(readers.invoice_lines(spark, data_dir), schedule)
    return runs.store_status_changes(statuses, schedule)


def revenue_as_known_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.revenue_as_known_by_run(readers.invoice_lines(spark, data_dir), readers.line_deliveries(spark, data_dir),
                                        readers.build_runs(spark, data_dir))


# ---------------------------------------------------------------- estimates


def approx_stores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_stores_by_month(fact_line_rows(spark, data_dir))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_sale_quantiles(fact_line_rows(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_products(fact_line_rows(spark, data_dir))


def sampled_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return sketches.sampled_lines(dlv.fact_of(sketches.sampled_rows(readers.invoice_lines(spark, data_dir), 0.01, 7), p))


def stores_in_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's stores, then answer from it for the 7, 28 and 180 days up to each calendar day."""
    p = load_params(spark, data_dir)
    path = new_run_dir(spark, "store_sketches")
    commit = tables.write_by_month(sketches.daily_store_sketches(fact_line_rows(spark, data_dir, p)), path, "order_date")
    days = day_spine(spark, p.since, p.as_of).withColumnRenamed("date_id", "range_end")
    ranges = days.withColumn("range_days", F.explode(F.array(*[F.lit(n).cast("long") for n in (7, 28, 180)])))
    return sketches.stores_in_ranges(tables.read_commit(spark, commit), ranges)


# ---------------------------------------------------------------- quality


def unusable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unusable_amounts(readers.invoice_lines(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(readers.invoice_lines(spark, data_dir), "invoice_and_item_number")


def null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_rows(readers.invoice_lines(spark, data_dir), "store_number",
                             ["invoice_and_item_number", "date", "store_name"])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return quality.orphan_rows(fact_rows(spark, data_dir, p), "order_date", marts.calendar(spark, p),
                               "date_id", ["sales_id", "order_date"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, run the 25 tests over the stored tables, store the report."""
    p = load_params(spark, data_dir)
    raw = readers.invoice_lines(spark, data_dir)
    commits = build.publish_mart(spark, raw, new_run_dir(spark, "mart"), p)
    t = {name: tables.read_commit(spark, commits[name]) for name in build.TABLES}
    report = quality.quality_report(raw, t["sales_fact"], t["vendor_dim"], t["store_dim"], t["date_dim"],
                                    t["product_dim"], t["sales_wide"])
    path = new_run_dir(spark, "quality_report")
    return tables.read_commit(spark, tables.write_table(report, path))


def fact_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact and compare the columns of its files with the contract."""
    path = new_run_dir(spark, "sales_fact")
    build.publish_fact(fact_rows(spark, data_dir), path)
    return quality.contract_check(spark, tables.stored_columns(spark, path), FACT_CONTRACT)


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw lines, store accepted and quarantined rows apart, return the
    quarantined ones."""
    accepted, held = quality.line_quarantine(readers.invoice_lines(spark, data_dir))
    root = new_run_dir(spark, "line_quarantine")
    commits = build.run_concurrently({
        "accepted": lambda: tables.write_table(accepted, f"{root}/accepted"),
        "quarantined": lambda: tables.write_table(held, f"{root}/quarantined"),
    })
    return tables.read_commit(spark, commits["quarantined"])


def revenue_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.revenue_consistency_check(readers.invoice_lines(spark, data_dir))


def volume_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.volume_consistency_check(readers.invoice_lines(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_line_report(readers.invoice_lines(spark, data_dir))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_profile(readers.invoice_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the lines the fact drops, with reasons; return them."""
    rejected = quality.rejected_lines(staged_lines(spark, data_dir))
    path = new_run_dir(spark, "rejected_lines")
    return tables.read_commit(spark, tables.write_table(rejected, path))


# ---------------------------------------------------------------- deliveries



def delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.delivery_dedup(readers.line_deliveries(spark, data_dir))


def merged_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into the source and store the merged table."""
    merged = dlv.merged_invoice_lines(readers.invoice_lines(spark, data_dir),
                                      readers.line_deliveries(spark, data_dir))
    path = new_run_dir(spark, "invoice_lines")
    return tables.read_commit(spark, tables.write_table(merged, path))


def line_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the source in parts by line id, apply the deliveries to it, and return the log of the lines they changed."""
    root = new_run_dir(spark, "source")
    changelog.store_source(spark, root, readers.invoice_lines(spark, data_dir))
    changelog.apply_and_log(spark, root, readers.line_deliveries(spark, data_dir))
    return releases.current_release(spark, root).read(spark, changelog.LOG)


def delivery_withdrawal(spark: SparkSession, data_dir: str, withdrawn: int = 2) -> DataFrame:
    """Store source and fact with all deliveries applied, withdraw one, and return what became of its lines."""
    p = load_params(spark, data_dir)
    root = new_run_dir(spark, "source")
    base, feed = readers.invoice_lines(spark, data_dir), readers.line_deliveries(spark, data_dir)
    changelog.store_source(spark, root, base)
    changelog.apply_and_log(spark, root, feed)
    withdrawal.store_fact(spark, root, p)
    withdrawal.withdraw_delivery(spark, root, base, feed, withdrawn, p)
    return releases.current_release(spark, root).read(spark, withdrawal.OUTCOMES)


def incremental_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact from the source, then apply the deliveries to it in
    place, rewriting only the months they change."""
    p = load_params(spark, data_dir)
    path = new_run_dir(spark, "sales_fact")
    base = readers.invoice_lines(spark, data_dir)
    build.publish_fact(dlv.fact_of(base, p), path)
    maintenance.apply_deliveries_to_fact(spark, path, base, readers.line_deliveries(spark, data_dir), p)
    return tables.read_table(spark, path)


def store_dim_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the store dimension, then refresh only the stores the deliveries touch."""
    p = load_params(spark, data_dir)
    base = readers.invoice_lines(spark, data_dir)
    path = new_run_dir(spark, "store_dim")
    build.publish_store_dim(marts.store_dim(marts.stage_sales(base, p.since), p), path)
    maintenance.refresh_store_dim(spark, path, base, readers.line_deliveries(spark, data_dir), p)
    return tables.read_table(spark, path)


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.delivery_profile(readers.invoice_lines(spark, data_dir), readers.line_deliveries(spark, data_dir))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return dlv.restatement_audit(readers.invoice_lines(spark, data_dir), readers.line_deliveries(spark, data_dir))


def changed_fact_months(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return dlv.changed_fact_months(readers.invoice_lines(spark, data_dir),
                                   readers.line_deliveries(spark, data_dir), p)


# ---------------------------------------------------------------- models


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.store_segments(fact_line_rows(spark, data_dir))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return modeling.monthly_revenue_forecast(fact_line_rows(spark, data_dir, p), p.as_of)


def store_churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_params(spark, data_dir)
    return modeling.store_churn_prediction(fact_line_rows(spark, data_dir, p), p.as_of, p.active_days)
