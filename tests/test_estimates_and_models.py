"""Estimates against exact brute-force answers, and models against their
definitions: one segment per store, least-squares trends and
probability bounds."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from caskmart import jobs
from caskmart.operators import sketches
from caskmart.plans import dashboard, deliveries
from caskmart.sources import readers
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark):
    data = os.path.join(data_root(), request.param)
    return dashboard.fact_lines(jobs.staged_lines(spark, data)).cache()


def test_distinct_store_estimates_within_five_percent(lines):
    exact = defaultdict(set)
    for r in lines.select("order_date", "store_id").collect():
        exact[r.order_date.replace(day=1)]
        if r.store_id is not None:
            exact[r.order_date.replace(day=1)].add(r.store_id)
    got = {r.month: r.stores_estimate for r in sketches.approx_stores_by_month(lines).collect()}
    assert set(got) == set(exact)
    for month, stores in exact.items():
        assert abs(got[month] - len(stores)) <= 0.05 * len(stores), month


def test_quantiles_within_rank_error(lines):
    values = defaultdict(list)
    for r in lines.select("product_category_code", "wholesale_revenue_dollars").collect():
        if r.product_category_code is not None:
            values[r.product_category_code].append(r.wholesale_revenue_dollars)
    got = {r.category: r for r in sketches.approx_sale_quantiles(lines).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].n == n
        for q, v in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            assert v in vals
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(lo <= rk <= hi for rk in ranks), (cat, q)


def test_heavy_hitters(lines):
    items = [r.product_id for r in lines.select("product_id").collect() if r.product_id is not None]
    n, counts = len(items), Counter(items)
    got = {r.item_number: r.lines_estimate for r in sketches.approx_top_products(lines).collect()}
    for item, c in counts.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.009 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.001 * n


def test_sample_is_repeatable_and_within_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    p = jobs.load_params(spark, data_dir)

    def sample():
        return sketches.sampled_lines(deliveries.fact_of(sketches.sampled_rows(readers.invoice_lines(spark, data_dir), 0.01, 11), p))

    a = sample()
    rows = sorted(map(repr, a.collect()))
    # The same rows, however the files are split.
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert sorted(map(repr, sample().collect())) == rows
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    lines = deliveries.fact_of(readers.invoice_lines(spark, data_dir), p)
    per_month = Counter(r.order_date.replace(day=1) for r in lines.select("order_date").collect())
    sampled = Counter(r.order_date.replace(day=1) for r in a.collect())
    for month, n in per_month.items():
        bound = 4 * math.sqrt(n * 0.01 * 0.99) + 1
        assert abs(sampled[month] - n * 0.01) <= bound, month
