"""The mart at a named place: what readers see during and after a refresh, stops, restarts and wrong sources."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from caskmart import jobs
from caskmart.plans import build, refresh
from caskmart.plans.deliveries import merged_invoice_lines
from caskmart.sources import readers, releases, tables
from tests.conftest import data_root

# The copy with NULLs, repeats and repeated keys, where there is one.
SCALE = next(s for s in ["odd", "sf0.001"] if os.path.isdir(os.path.join(data_root(), s)))


def bag(df):
    return sorted(tuple("" if v is None else f"{v:.6g}" if isinstance(v, float) else str(v) for v in r) for r in df.collect())


def contents(spark, root):
    return {name: bag(jobs.stored(spark, root, name)) for name in build.TABLES}


@pytest.fixture(scope="module")
def given(spark):
    data = os.path.join(data_root(), SCALE)
    return readers.invoice_lines(spark, data), readers.line_deliveries(spark, data), jobs.load_params(spark, data)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="caskmart-refresh-")


def test_refreshed_mart_equals_one_built_from_merged_lines(spark, given):
    base, feed, params = given
    root, rebuilt = fresh(), fresh()
    half = F.col("delivery_id") % 2 == 0
    assert refresh.refresh_mart(spark, root, base, feed.limit(0), params)
    assert refresh.refresh_mart(spark, root, base, feed.where(half), params)
    assert refresh.refresh_mart(spark, root, base, feed, params)
    build.publish_mart(spark, merged_invoice_lines(base, feed), rebuilt, params)
    assert contents(spark, root) == contents(spark, rebuilt)
    assert jobs.stored(spark, root, "quality_report").count() == 25
    versions = releases.current_release(spark, root)
    assert not refresh.refresh_mart(spark, root, base, feed, params)
    assert releases.current_release(spark, root) == versions


def test_readers_see_one_mart_while_a_refresh_runs_or_stops(spark, given, monkeypatch):
    base, feed, params = given
    root, whole = fresh(), fresh()
    refresh.refresh_mart(spark, root, base, feed.limit(0), params)
    refresh.refresh_mart(spark, whole, base, feed, params)
    before = contents(spark, root)

    def stop(*args):
        # All tables are written, and the fact is already changed in place.
        assert contents(spark, root) == before
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(releases, "publish_release", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_mart(spark, root, base, feed, params)
    assert contents(spark, root) == before
    assert refresh.refresh_mart(spark, root, base, feed, params)
    assert contents(spark, root) == contents(spark, whole) != before


def test_changed_rules_rebuild_the_fact(spark, given):
    base, feed, params = given
    root, rebuilt = fresh(), fresh()
    refresh.refresh_mart(spark, root, base, feed, params)
    changed = replace(params, markup=1.5)
    assert refresh.refresh_mart(spark, root, base, feed, changed)
    build.publish_mart(spark, merged_invoice_lines(base, feed), rebuilt, changed)
    assert contents(spark, root) == contents(spark, rebuilt)


def test_wrong_source_column_is_named_and_nothing_changes(spark, given):
    base, feed, params = given
    root = fresh()
    for wrong in (base.withColumnRenamed("sale_dollars", "sales"), base.withColumn("pack", F.col("pack").cast("string"))):
        with pytest.raises(tables.ContractError, match="sale_dollars|pack"):
            refresh.refresh_mart(spark, root, wrong, feed, params)
    assert releases.current_release(spark, root) is None
    with pytest.raises(FileNotFoundError):
        jobs.stored(spark, root, "sales_fact")
