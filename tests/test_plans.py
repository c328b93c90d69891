"""Physical plans: the cutoff reaches the Parquet scan, scans read only the
columns a job needs, the calendar is broadcast, and aggregates combine
before the shuffle."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from caskmart import jobs
from caskmart.plans import dashboard, marts
from tests.conftest import data_root


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def data():
    return os.path.join(data_root(), "sf0.001")


def test_cutoff_is_pushed_into_the_scan(spark, data):
    plan = plan_of(jobs.staged_lines(spark, data))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01)]" in plan


def test_scan_reads_only_needed_columns(spark, data):
    df = dashboard.weekend_vs_weekday(dashboard.fact_lines(jobs.staged_lines(spark, data)))
    plan = plan_of(df)
    assert "ReadSchema: struct<date:date,sale_dollars:double>" in plan


def test_calendar_join_is_broadcast(spark, data):
    p = jobs.load_params(spark, data)
    staged = jobs.staged_lines(spark, data, p)
    wide = marts.sales_wide(marts.sales_fact(staged), marts.store_dim(staged, p), marts.product_dim(staged),
                            marts.calendar(spark, p))
    assert "BroadcastHashJoin" in plan_of(wide)


def test_store_aggregate_is_partial_before_the_shuffle(spark, data):
    p = jobs.load_params(spark, data)
    plan = plan_of(marts.store_dim(jobs.staged_lines(spark, data, p), p))
    assert "partial_" in plan


def test_latest_row_per_key_is_combined_map_side(spark, data):
    plan = plan_of(marts.product_dim(jobs.staged_lines(spark, data)))
    assert "partial_max" in plan
