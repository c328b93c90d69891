"""Laws of delivery handling: dedup and merge are idempotent, applying
deliveries one at a time equals applying them at once, re-applying changes
nothing, and the incrementally kept fact and store dimension equal full
rebuilds over the merged lines."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caskmart import jobs
from caskmart.plans import build, deliveries, maintenance, marts
from caskmart.sources import readers, tables
from tests.conftest import data_root


def bag(df):
    return sorted(tuple("" if v is None else repr(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(request, spark):
    data = os.path.join(data_root(), request.param)
    p = jobs.load_params(spark, data)
    return data, p, readers.invoice_lines(spark, data), readers.line_deliveries(spark, data)


def test_dedup_is_idempotent(inputs):
    _, _, _, dlv = inputs
    once = deliveries.delivery_dedup(dlv)
    assert bag(deliveries.delivery_dedup(once)) == bag(once)


def test_merge_again_changes_nothing(inputs):
    _, _, base, dlv = inputs
    merged = deliveries.merged_invoice_lines(base, dlv)
    assert bag(deliveries.merged_invoice_lines(merged, dlv)) == bag(merged)


def test_merge_ignores_input_order(inputs):
    _, _, base, dlv = inputs
    a = deliveries.merged_invoice_lines(base.repartition(5), dlv.repartition(3))
    b = deliveries.merged_invoice_lines(base.coalesce(1), dlv.coalesce(1))
    assert bag(a) == bag(b)


def test_incremental_fact_one_at_a_time_equals_rebuild(spark, inputs):
    _, p, base, dlv = inputs
    path = tempfile.mkdtemp(prefix="caskmart-upsert-")
    build.publish_fact(deliveries.fact_of(base, p), path)
    order = deliveries.deliveries_in_order(dlv)
    # Newest first: an older delivery that comes later must not undo a newer version.
    sent = []
    for delivery_id, _ in reversed(order):
        sent.append(delivery_id)
        maintenance.apply_deliveries_to_fact(spark, path, base, dlv.where(F.col("delivery_id").isin(sent)), p)
    rebuilt = deliveries.fact_of(deliveries.merged_invoice_lines(base, dlv), p)
    assert bag(tables.read_table(spark, path)) == bag(rebuilt)
    before = tables.latest_commit(spark, path).version
    assert maintenance.apply_deliveries_to_fact(spark, path, base, dlv, p) == []
    assert tables.latest_commit(spark, path).version == before


def test_incremental_fact_rewrites_only_changed_months(spark, inputs):
    _, p, base, dlv = inputs
    path = tempfile.mkdtemp(prefix="caskmart-upsert-")
    first = build.publish_fact(deliveries.fact_of(base, p), path)
    maintenance.apply_deliveries_to_fact(spark, path, base, dlv, p)
    after = tables.latest_commit(spark, path)
    rewritten = {m for m, v in after.parts.items() if v != first.version}
    changed = {str(r.month) for r in deliveries.changed_fact_months(base, dlv, p).collect()}
    assert changed == rewritten
    untouched = set(first.parts) - rewritten
    assert all(after.parts[m] == first.version for m in untouched if m in after.parts)


def test_store_dim_refresh_equals_rebuild(spark, inputs):
    _, p, base, dlv = inputs
    path = tempfile.mkdtemp(prefix="caskmart-stores-")
    build.publish_store_dim(marts.store_dim(marts.stage_sales(base, p.since), p), path)
    maintenance.refresh_store_dim(spark, path, base, dlv, p)
    rebuilt = marts.store_dim(marts.stage_sales(deliveries.merged_invoice_lines(base, dlv), p.since), p)
    cols = ["store_id", "total_orders", "total_wholesale_revenue", "last_order_date", "store_tier", "store_status"]
    assert bag(tables.read_table(spark, path).select(cols)) == bag(rebuilt.select(cols))
    assert maintenance.refresh_store_dim(spark, path, base, dlv, p) == []


def test_full_republish_resets_applied_deliveries(spark, inputs):
    _, p, base, dlv = inputs
    path = tempfile.mkdtemp(prefix="caskmart-upsert-")
    build.publish_fact(deliveries.fact_of(base, p), path)
    first = maintenance.apply_deliveries_to_fact(spark, path, base, dlv, p)
    build.publish_fact(deliveries.fact_of(base, p), path)
    assert maintenance.applied_deliveries(spark, path) == set()
    assert maintenance.apply_deliveries_to_fact(spark, path, base, dlv, p) == first
    rebuilt = deliveries.fact_of(deliveries.merged_invoice_lines(base, dlv), p)
    assert bag(tables.read_table(spark, path)) == bag(rebuilt)
