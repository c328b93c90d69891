"""The whole build: raw invoice lines to the seven stored tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caskmart.params import BuildParams
from caskmart.plans import marts
from caskmart.sources import tables
from caskmart.sources.releases import publish_release, table_path
from caskmart.sources.schemas import FACT_CONTRACT

# Stored tables in build order; the staging view is published, not stored.
TABLES = ["sales_fact", "date_dim", "store_dim", "product_dim", "vendor_dim", "sales_wide", "health_report"]


def publish_fact(fact: DataFrame, path: str, note: str | None = None) -> tables.Commit:
    """Store the fact by month of order_date after checking its contract."""
    return tables.write_by_month(fact, path, "order_date", contract=FACT_CONTRACT, note=note)


def publish_store_dim(stores: DataFrame, path: str) -> tables.Commit:
    """Store the store dimension clustered by tier, then county."""
    return tables.write_clustered(stores, path, ["store_tier", "store_county"])


def run_concurrently(steps: dict[str, Callable[[], tables.Commit]], workers: int = 4) -> dict[str, tables.Commit]:
    """Run independent publishing steps as concurrent Spark jobs.

    Each step is its own job; submitting them from a few threads lets the
    scheduler run their stages side by side instead of leaving executors
    idle while one small stage finishes. Every step publishes whole or not
    at all, so a failure in one leaves the others' tables valid; the first
    error is raised after all steps end.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
    errors = [f.exception() for f in futures.values() if f.exception() is not None]
    if errors:
        raise errors[0]
    return {name: f.result() for name, f in futures.items()}


def write_mart_tables(spark: SparkSession, raw: DataFrame, out_root: str, params: BuildParams, *,
                      store_fact: Callable[[str], tables.Commit] | None = None) -> dict[str, tables.Commit]:
    """Build the mart's tables from raw lines; return each table's commit
    (the staging view's row count is under `stage_sales`). `store_fact` may bring
    the fact at its path up to date in another way.

    Staging is published as a temporary view. The fact, the dimensions and
    the health report each read staging through their own pruned scan of the
    source (a scan of the few columns each needs is cheaper than
    materialising all 25 staged columns) and are written concurrently. The
    wide table then reads the stored fact and dimensions back, so no step
    recomputes another's plan. Row counts are observed while each table
    is written. Every table is written whole (see `caskmart.sources.tables`),
    so a build that stops part way and is run again ends with the same tables.
    """
    paths = {name: table_path(out_root, name) for name in TABLES}
    store_fact = store_fact or (lambda path: publish_fact(marts.sales_fact(staged, params.markup), path))
    staged = marts.stage_sales(raw, params.since)
    tables.publish_view(staged, marts.STAGING_VIEW)

    independent = {
        "sales_fact": lambda: store_fact(paths["sales_fact"]),
        "date_dim": lambda: tables.write_table(marts.calendar(spark, params), paths["date_dim"]),
        "store_dim": lambda: publish_store_dim(marts.store_dim(staged, params), paths["store_dim"]),
        "product_dim": lambda: tables.write_table(marts.product_dim(staged), paths["product_dim"]),
        "vendor_dim": lambda: tables.write_table(marts.vendor_dim(staged), paths["vendor_dim"]),
        "health_report": lambda: tables.write_table(marts.health_report(staged, params.as_of),
                                                    paths["health_report"]),
    }
    commits = run_concurrently(independent)
    stored = {name: tables.read_commit(spark, commits[name])
              for name in ["sales_fact", "store_dim", "product_dim", "date_dim"]}
    wide = marts.sales_wide(stored["sales_fact"], stored["store_dim"], stored["product_dim"], stored["date_dim"])
    commits["sales_wide"] = tables.write_table(wide, paths["sales_wide"])

    # The health report counts the staged rows; its one stored row gives the
    # view's size without another pass over the source.
    staged_rows = tables.read_commit(spark, commits["health_report"]).select("total_rows_processed").first()[0]
    commits[marts.STAGING_VIEW] = tables.Commit(marts.STAGING_VIEW, "", None, None, staged.schema, None,
                                                int(staged_rows))
    return commits


def publish_mart(spark: SparkSession, raw: DataFrame, out_root: str, params: BuildParams) -> dict[str, tables.Commit]:
    """Build the mart and switch its readers to all new tables at once; return each table's commit."""
    commits = write_mart_tables(spark, raw, out_root, params)
    publish_release(spark, out_root, {name: commits[name] for name in TABLES})
    return commits


def build_mart(spark: SparkSession, raw: DataFrame, out_root: str, params: BuildParams) -> DataFrame:
    """Build and publish the mart; return the rows written per table."""
    commits = publish_mart(spark, raw, out_root, params)
    counts = [(name, commits[name].rows) for name in [marts.STAGING_VIEW, *TABLES]]
    schema = T.StructType([T.StructField("table_name", T.StringType(), False),
                           T.StructField("row_count", T.LongType(), False)])
    return spark.createDataFrame(counts, schema)
