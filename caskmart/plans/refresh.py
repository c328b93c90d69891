"""Keep a stored mart current at a place of the caller's choice.

A refresh applies the deliveries that the mart does not have yet and switches all tables
in one release. The fact is maintained in place: only months whose rows change are written
anew. The other tables are small next to it or follow from it, so they are built again from
the merged lines, which are never stored as a whole.
"""

from __future__ import annotations

import dataclasses
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskmart.operators import quality
from caskmart.params import BuildParams
from caskmart.plans import build, marts
from caskmart.plans.deliveries import ID, delivery_dedup, fact_of, latest_delivered, merged_invoice_lines
from caskmart.plans.maintenance import APPLIED, applied_deliveries, apply_deliveries_to_fact
from caskmart.session import shared_dir
from caskmart.sources import releases, tables
from caskmart.sources.schemas import DELIVERY_SCHEMA, SOURCE_SCHEMA

REVENUE = {"sales_fact": "wholesale_revenue_dollars", "sales_wide": "wholesale_revenue_dollars",
           "store_dim": "total_wholesale_revenue"}
PARAMS = "params"


def _settings(params: BuildParams) -> dict[str, str]:
    return {name: str(value) for name, value in dataclasses.asdict(params).items()}


def _refresh_fact(spark: SparkSession, path: str, base: DataFrame, deliveries: DataFrame, merged: DataFrame,
                  params: BuildParams, delivery_ids: list[int]) -> tables.Commit:
    """Bring the stored fact up to date: by its deliveries if it was built with the same rules, else as a whole."""
    stored = tables.latest_commit(spark, path)
    rules = {name: _settings(params)[name] for name in ("since", "markup")}
    known = json.loads(stored.note) if stored and stored.note else {}
    if stored is None or known.get(PARAMS) != rules or not applied_deliveries(spark, path) <= set(delivery_ids):
        return build.publish_fact(fact_of(merged, params), path, note=json.dumps({APPLIED: delivery_ids, PARAMS: rules}))
    apply_deliveries_to_fact(spark, path, base, deliveries, params, note={PARAMS: rules})
    return tables.latest_commit(spark, path)


def refresh_mart(spark: SparkSession, root: str, base: DataFrame, deliveries: DataFrame, params: BuildParams) -> bool:
    """Make the mart at `root` equal to one built from `base` with all `deliveries` merged in.

    `base` is the source as first loaded and `deliveries` the whole feed so far. Stops
    before anything is written if a column of either is missing, renamed or retyped. Until
    all tables are written, readers see the mart as it was; a run that stopped is simply
    repeated, and ends with the same tables. Returns whether anything had to be done: with
    no new delivery and the same parameters, nothing is written. One refresh may run at a
    time. The results of the declared data tests are the mart's table `quality_report`.
    """
    tables.check_contract(base, SOURCE_SCHEMA)
    tables.check_contract(deliveries, DELIVERY_SCHEMA)
    # One id per delivery batch, not per line.
    delivery_ids = sorted(r[0] for r in deliveries.select("delivery_id").distinct().collect())
    note = json.dumps({APPLIED: delivery_ids, PARAMS: _settings(params)})
    current = releases.current_release(spark, root)
    if current is not None and current.note == note:
        return False

    # What the feed comes to in the end, settled once: every table below merges it.
    shared_dir(spark)
    final = latest_delivered(deliveries).unionByName(delivery_dedup(deliveries.where(F.col(ID).isNull()))).checkpoint()
    merged = merged_invoice_lines(base, final, read_often=True)
    commits = build.write_mart_tables(
        spark, merged, root, params,
        store_fact=lambda path: _refresh_fact(spark, path, base, deliveries, merged, params, delivery_ids))
    del commits[marts.STAGING_VIEW]
    t = {name: tables.read_commit(spark, commit) for name, commit in commits.items()}
    report = quality.quality_report(merged, t["sales_fact"], t["vendor_dim"], t["store_dim"], t["date_dim"],
                                    t["product_dim"], t["sales_wide"])
    commits["quality_report"] = tables.write_table(report, releases.table_path(root, "quality_report"))
    releases.publish_release(spark, root, commits, note)
    return True


def mart_totals(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count, revenue) of the mart's seven tables as readers see them; NULL revenue where a table has none."""
    release = releases.current_release(spark, root)

    def totals(name: str) -> DataFrame:
        revenue = F.sum(REVENUE[name]) if name in REVENUE else F.lit(None)
        return release.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"), revenue.cast("double").alias("revenue")).select(
            F.lit(name).alias("table_name"), "row_count", "revenue")

    return reduce(DataFrame.unionByName, [totals(name) for name in build.TABLES])
