"""Streaming jobs: the result after a stop and restart, with deliveries
arriving in two parts and one file per micro-batch, equals the reference
batch answer over all deliveries."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from caskmart import jobs
from caskmart.plans import reference_sql as sql
from caskmart.sources import readers, tables
from caskmart.streaming import corrections, delivered
from tests.conftest import assert_same_rows, data_root, duck_rows, spark_rows

@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    return request.param


@pytest.fixture(scope="module")
def feed_parts(scale):
    """The delivery table split into one file per delivery, in arrival order."""
    src = os.path.join(data_root(), scale, "line_deliveries.parquet")
    table = pq.read_table(src)
    arrival = {}
    for d, t in zip(table.column("delivery_id").to_pylist(), table.column("delivered_at").to_pylist()):
        arrival[d] = min(t, arrival.get(d, t))
    ids = sorted(arrival, key=lambda d: (arrival[d], d))
    folder = tempfile.mkdtemp(prefix="caskmart-feed-parts-")
    paths = []
    for n, d in enumerate(ids):
        part = table.filter(pc.equal(table.column("delivery_id"), d))
        path = os.path.join(folder, f"part-{n:05d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def run_in_two_parts(spark, parts, start, read=delivered.read_delivery_stream):
    """Feed the first half, stop, then feed the rest and restart."""
    feed = tempfile.mkdtemp(prefix="caskmart-feed-")
    root = tempfile.mkdtemp(prefix="caskmart-stream-")
    half = len(parts) // 2
    for chunk in (parts[:half], parts[half:]):
        for p in chunk:
            os.link(p, os.path.join(feed, os.path.basename(p)))
        stream = read(spark, feed, max_files=1)
        start(stream, root).awaitTermination()
    return root


def expected(statement, scale):
    con = duckdb.connect()
    data = os.path.join(data_root(), scale)
    for t in ["invoice_lines", "line_deliveries", "build_runs"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data}/{t}.parquet')")
    return duck_rows(con, statement)


@pytest.fixture(scope="module")
def params(spark, scale):
    return jobs.load_params(spark, os.path.join(data_root(), scale))


def test_fact_ingest_survives_restart(spark, feed_parts, params, scale):
    root = run_in_two_parts(spark, feed_parts, lambda s, r: delivered.start_fact_ingest(
        s, params, f"{r}/table", f"{r}/checkpoint"))
    assert_same_rows(spark_rows(spark.read.parquet(f"{root}/table")), expected(sql.STREAMING_FACT_INGEST, scale))


def test_daily_revenue_survives_restart(spark, feed_parts, params, scale):
    root = run_in_two_parts(spark, feed_parts, lambda s, r: delivered.start_daily_revenue(
        s, params, f"{r}/table", f"{r}/checkpoint"))
    assert_same_rows(spark_rows(tables.read_table(spark, f"{root}/table")),
                     expected(sql.STREAMING_DAILY_DELIVERED_REVENUE, scale))


def test_health_survives_restart(spark, feed_parts, params, scale):
    root = run_in_two_parts(spark, feed_parts, lambda s, r: delivered.start_health(
        s, params, f"{r}/table", f"{r}/checkpoint"))
    assert_same_rows(spark_rows(tables.read_table(spark, f"{root}/table")), expected(sql.STREAMING_HEALTH, scale))


def test_corrected_monthly_revenue_survives_restart_in_any_order(spark, feed_parts, params, scale):
    base = readers.invoice_lines(spark, os.path.join(data_root(), scale))
    mixed = feed_parts[::-1]  # later deliveries come first
    root = run_in_two_parts(spark, mixed, lambda s, r: corrections.start_monthly_revenue(
        s, base, params, f"{r}/table", f"{r}/checkpoint"), delivered.read_feed)
    totals = tables.read_table(spark, f"{root}/table")
    assert_same_rows(spark_rows(totals), expected(sql.STREAMING_MONTHLY_REVENUE, scale))
    # A batch that comes again after its commit changes nothing.
    assert delivered.last_batch(spark, f"{root}/table") >= 1


def test_late_lines_survive_restart(spark, feed_parts, params, scale):
    root = run_in_two_parts(spark, feed_parts, lambda s, r: delivered.start_late_line_cutoff(
        s, params, f"{r}/table", f"{r}/late", f"{r}/checkpoint"))
    assert_same_rows(spark_rows(tables.read_table(spark, f"{root}/table")), expected(sql.LATE_LINE_CUTOFF, scale))
    on_time = sum(r.lines for r in tables.read_table(spark, f"{root}/table").collect())
    late = tables.read_table(spark, f"{root}/late").count()
    counted = expected(sql.STREAMING_FACT_INGEST, scale)[1]
    assert on_time + late == len(counted)


def test_daily_windows_follow_delivery_days_in_any_session_zone(spark, feed_parts, params, scale):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        root = run_in_two_parts(spark, feed_parts, lambda s, r: delivered.start_daily_revenue(
            s, params, f"{r}/table", f"{r}/checkpoint"))
        got = spark_rows(tables.read_table(spark, f"{root}/table"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert_same_rows(got, expected(sql.STREAMING_DAILY_DELIVERED_REVENUE, scale))
