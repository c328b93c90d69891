"""Withdraw a faulty delivery from the stored source and fact, as if it had never arrived."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caskmart.functions.columns import exact_sum, month_start
from caskmart.operators.key_match import rows_with_keys, without_rows
from caskmart.params import BuildParams
from caskmart.plans import build, changelog
from caskmart.plans.deliveries import ID, fact_of, merged_invoice_lines
from caskmart.session import shared_dir
from caskmart.sources import releases, tables
from caskmart.sources.schemas import FACT_CONTRACT, SOURCE_COLUMNS, SOURCE_SCHEMA

FACT, OUTCOMES = "sales_fact", "withdrawn_lines"


def store_fact(spark: SparkSession, root: str, params: BuildParams) -> releases.Release:
    """Build the fact from the source stored at `root` and release both together."""
    release = releases.current_release(spark, root)
    fact = build.publish_fact(fact_of(release.read(spark, changelog.SOURCE), params), releases.table_path(root, FACT))
    return releases.publish_release(spark, root, {**release.commits, FACT: fact}, release.note)


def _rewrite(spark: SparkSession, stored: tables.Commit, parts: list[str], part: Column, leaving: DataFrame, entering: DataFrame,
             contract: StructType) -> tables.Commit:
    """Store these parts without the rows `leaving` (each as often as given there), and with those `entering`."""
    kept, in_place = without_rows(tables.read_commit(spark, stored, only=parts), leaving)
    return tables.write_parts(kept.unionByName(entering), stored.path, stored.partition_col, part, contract=contract,
                              only=parts, previous=stored, in_place=in_place)


def withdraw_delivery(spark: SparkSession, root: str, base: DataFrame, deliveries: DataFrame, delivery_id: int, params: BuildParams) -> bool:
    """Take a delivery back out of the source and fact stored at `root`; False if that was done before.

    `base` is the source as first stored and `deliveries` the whole feed so far. Each line of the
    delivery falls back to its latest version in the other deliveries, or to its rows in `base`.
    Only parts and months that change are rewritten. The release records the withdrawal, so that
    a replay of the feed doesn't bring the delivery back, and what became of each line
    (table `withdrawn_lines`).
    """
    release = releases.current_release(spark, root)
    note = json.loads(release.note)
    if delivery_id in note.get(changelog.WITHDRAWN, []):
        return False
    shared_dir(spark)
    gone = F.col("delivery_id") == delivery_id
    out = [*note.get(changelog.WITHDRAWN, []), delivery_id]
    others = deliveries.where(F.col("delivery_id").isin(note[changelog.APPLIED]) & ~F.col("delivery_id").isin(out))
    ids = deliveries.where(gone & F.col(ID).isNotNull()).select(F.col(ID).alias("id")).distinct().checkpoint()

    def of_delivery(rows: DataFrame) -> DataFrame:
        return rows_with_keys(rows, ID, ids)

    source = release.commits[changelog.SOURCE]
    stored = tables.read_commit(spark, source)
    before = of_delivery(stored).checkpoint()
    # The merge uses both several times; they are as small as the delivery.
    after = merged_invoice_lines(of_delivery(base).checkpoint(), of_delivery(others).checkpoint()).select(SOURCE_COLUMNS).checkpoint()
    # Rows without id leave if only this delivery has them.
    no_id = F.col(ID).isNull()
    known = base.where(no_id).select(SOURCE_COLUMNS).unionByName(others.where(no_id).select(SOURCE_COLUMNS))
    only_here = deliveries.where(gone & no_id).select(SOURCE_COLUMNS).distinct().checkpoint()
    if not only_here.isEmpty():  # without such rows there is nothing to look up in the whole source
        only_here = only_here.subtract(known)
    leaving = before.exceptAll(after).unionByName(only_here).checkpoint()
    entering = after.exceptAll(before).checkpoint()
    changed = leaving.unionByName(entering)

    part = changelog.part_of(note[changelog.PARTS])
    parts = sorted(str(r[0]) for r in changed.select(part).distinct().collect())
    commits = dict(release.commits)
    if parts:
        commits[changelog.SOURCE] = _rewrite(spark, source, parts, part, leaving, entering, SOURCE_SCHEMA)
    old, new = fact_of(leaving, params), fact_of(entering, params)
    old, new = old.exceptAll(new), new.exceptAll(old)
    months = sorted(str(r[0]) for r in old.unionByName(new).select(month_start("order_date")).distinct().collect())
    if months:
        commits[FACT] = _rewrite(spark, release.commits[FACT], months, month_start("order_date"), old, new, FACT_CONTRACT)

    def per_id(rows: DataFrame, when: str) -> DataFrame:
        return rows.where(F.col(ID).isNotNull()).groupBy(F.col(ID).alias("id")).agg(
            F.count("*").alias(f"rows_{when}"), exact_sum("sale_dollars").cast("double").alias(f"revenue_{when}"))

    rows_after = F.coalesce("rows_after", F.lit(0))
    outcome = F.when(rows_after == 0, "removed").when(F.col("rows_changed").isNull(), "kept").otherwise("restored")
    lines = (ids.join(per_id(before, "before"), "id", "left").join(per_id(after, "after"), "id", "left").join(per_id(changed, "changed"), "id", "left")
             .select(F.col("id").alias(ID), outcome.alias("outcome"), rows_after.alias("rows_after"), "revenue_before", "revenue_after"))
    commits[OUTCOMES] = tables.write_table(lines, releases.table_path(root, OUTCOMES))
    releases.publish_release(spark, root, commits, json.dumps({**note, changelog.WITHDRAWN: out}))
    return True
