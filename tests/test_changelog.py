"""The source stored in parts: its log, what is rewritten, replays, stops and late deliveries."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caskmart.plans import changelog
from caskmart.plans.deliveries import merged_invoice_lines
from caskmart.sources import readers, releases
from tests.conftest import data_root

DATA = "odd"


@pytest.fixture(scope="module")
def given(spark):
    data = os.path.join(data_root(), DATA)
    return readers.invoice_lines(spark, data), readers.line_deliveries(spark, data)


def bag(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_applied_in_two_runs_equals_the_merge_and_one_run(spark, given, monkeypatch):
    base, feed = given
    root, other = (tempfile.mkdtemp(prefix="caskmart-source-") for _ in range(2))
    cut = feed.agg(F.percentile_approx("delivery_id", 0.5)).first()[0]
    early = feed.where(F.col("delivery_id") <= cut)
    changelog.store_source(spark, root, base, parts=8)
    assert changelog.apply_and_log(spark, root, early)
    before = releases.current_release(spark, root)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(releases, "publish_release", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            changelog.apply_and_log(spark, root, feed)
    assert releases.current_release(spark, root) == before
    assert changelog.apply_and_log(spark, root, feed)
    done = releases.current_release(spark, root)
    assert changelog.apply_and_log(spark, root, feed) == [] and releases.current_release(spark, root) == done

    changelog.store_source(spark, other, base, parts=5)
    changelog.apply_and_log(spark, other, feed)
    once = releases.current_release(spark, other)
    assert bag(done.read(spark, changelog.SOURCE)) == bag(once.read(spark, changelog.SOURCE)) == bag(merged_invoice_lines(base, feed))
    assert bag(done.read(spark, changelog.LOG)) == bag(once.read(spark, changelog.LOG))


def test_only_parts_with_changed_lines_are_rewritten(spark, given):
    base, feed = given
    root = tempfile.mkdtemp(prefix="caskmart-source-")
    changelog.store_source(spark, root, base, parts=16)
    before = releases.current_release(spark, root).commits[changelog.SOURCE].parts
    line = base.where(F.col(changelog.ID).isNotNull()).dropDuplicates([changelog.ID]).limit(1)
    arrived = line.withColumns({"delivery_id": F.lit(900).cast("long"), "delivered_at": F.lit("2025-09-01").cast("timestamp_ntz")}).select(feed.columns)
    arrived = spark.createDataFrame(arrived.withColumn("sale_dollars", F.lit(12345.0)).collect(), feed.schema)
    changelog.apply_and_log(spark, root, arrived)
    release = releases.current_release(spark, root)
    after = release.commits[changelog.SOURCE].parts
    assert sum(before[p] != after[p] for p in before) == 1 and before.keys() == after.keys()
    assert [(r.change, r.changed_columns, r.revenue_after) for r in release.read(spark, changelog.LOG).collect()] == [
        ("update", ["sale_dollars"], 12345.0)]
    with pytest.raises(ValueError, match="older"):
        changelog.apply_and_log(spark, root, arrived.unionByName(feed))


def test_withdrawn_delivery_leaves_no_trace_and_stays_out(spark, given):
    from caskmart import jobs
    from caskmart.plans import withdrawal
    from caskmart.plans.deliveries import fact_of

    base, feed = given
    params = jobs.load_params(spark, os.path.join(data_root(), DATA))
    root = tempfile.mkdtemp(prefix="caskmart-source-")
    faulty = feed.groupBy("delivery_id").agg(F.count_if(F.col(changelog.ID).isNull()).alias("n")).orderBy(F.desc("n"), "delivery_id").first()[0]
    changelog.store_source(spark, root, base, parts=8)
    changelog.apply_and_log(spark, root, feed)
    before = withdrawal.store_fact(spark, root, params)
    assert withdrawal.withdraw_delivery(spark, root, base, feed, faulty, params)
    assert not withdrawal.withdraw_delivery(spark, root, base, feed, faulty, params)
    assert changelog.apply_and_log(spark, root, feed) == []
    after = releases.current_release(spark, root)
    expected = merged_invoice_lines(base, feed.where(F.col("delivery_id") != faulty))
    assert bag(after.read(spark, changelog.SOURCE)) == bag(expected)
    assert bag(after.read(spark, withdrawal.FACT)) == bag(fact_of(expected, params))
    old, new = (r.commits[withdrawal.FACT].parts for r in (before, after))
    assert 0 < sum(old.get(m) != new.get(m) for m in old) < len(old)
