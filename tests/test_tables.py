"""Table sinks: round trips, replacement, month pruning, contracts, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caskmart import jobs
from caskmart.plans import build, marts
from caskmart.plans.reads import read_fact_range
from caskmart.sources import readers, tables
from caskmart.sources.schemas import FACT_CONTRACT
from tests.conftest import data_root


@pytest.fixture(scope="module")
def fact(spark):
    data = os.path.join(data_root(), "sf0.001")
    return jobs.fact_rows(spark, data).cache()


def fresh() -> str:
    return tempfile.mkdtemp(prefix="caskmart-table-")


def bag(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_month_partitioned_round_trip(spark, fact):
    path = fresh()
    commit = build.publish_fact(fact, path)
    back = tables.read_table(spark, path)
    assert back.columns == fact.columns
    assert bag(back) == bag(fact)
    assert commit.rows == fact.count()


def test_rewrite_removes_months_no_longer_present(spark, fact):
    path = fresh()
    build.publish_fact(fact, path)
    later = fact.where(F.col("order_date") >= F.lit(dt.date(2024, 1, 1)))
    build.publish_fact(later, path)
    assert bag(tables.read_table(spark, path)) == bag(later)
    assert min(tables.latest_commit(spark, path).parts) >= "2024-01-01"


def test_range_read_lists_only_overlapping_months(spark, fact):
    path = fresh()
    build.publish_fact(fact, path)
    start, end = dt.date(2024, 3, 10), dt.date(2024, 6, 20)
    got = read_fact_range(spark, path, start, end)
    expected = fact.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    assert bag(got) == bag(expected)
    assert got.columns == [f.name for f in FACT_CONTRACT.fields]
    scanned = {os.path.basename(os.path.dirname(f)) for f in got.inputFiles()}
    assert scanned <= {f"order_date_month=2024-0{m}-01" for m in (3, 4, 5, 6)}


def test_disjoint_range_reads_cover_the_fact(spark, fact):
    path = fresh()
    build.publish_fact(fact, path)
    cuts = [dt.date(2000, 1, 1), dt.date(2023, 6, 30), dt.date(2024, 8, 31), dt.date(2100, 1, 1)]
    parts = [read_fact_range(spark, path, a + dt.timedelta(days=1 if i else 0), b)
             for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert bag(union) == bag(fact.where(F.col("order_date").isNotNull()))


def test_contract_mismatch_publishes_nothing(spark, fact):
    path = fresh()
    build.publish_fact(fact, path)
    before = tables.latest_commit(spark, path).version
    with pytest.raises(tables.ContractError):
        build.publish_fact(fact.withColumn("wholesale_bottles_sold", F.col("wholesale_bottles_sold").cast("int")),
                           path)
    with pytest.raises(tables.ContractError):
        build.publish_fact(fact.drop("vendor_id"), path)
    assert tables.latest_commit(spark, path).version == before
    assert bag(tables.read_table(spark, path)) == bag(fact)


def test_unfinished_write_is_invisible(spark, fact):
    path = fresh()
    build.publish_fact(fact, path)
    # A stopped run leaves data files without a commit record.
    fact.limit(5).write.parquet(f"{path}/_data/9999999999999-stopped")
    assert bag(tables.read_table(spark, path)) == bag(fact)


def test_clustered_store_table_has_sorted_disjoint_files(spark):
    data = os.path.join(data_root(), "sf0.001")
    p = jobs.load_params(spark, data)
    stores = marts.store_dim(jobs.staged_lines(spark, data, p), p)
    path = fresh()
    build.publish_store_dim(stores, path)
    back = tables.read_table(spark, path)
    assert back.count() == stores.count()
    per_file = back.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.collect_list(F.struct("store_tier", "store_county")).alias("keys")).collect()
    ranges = []
    for r in per_file:
        keys = [(k.store_tier, k.store_county or "") for k in r.keys]
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_build_restart_gives_same_tables(spark):
    data = os.path.join(data_root(), "sf0.001")
    p = jobs.load_params(spark, data)
    raw = readers.invoice_lines(spark, data)
    root = fresh()
    first = build.publish_mart(spark, raw, root, p)
    again = build.publish_mart(spark, raw, root, p)
    for name in build.TABLES:
        assert bag(tables.read_commit(spark, first[name])) == bag(jobs.stored(spark, root, name))
        assert again[name].rows == first[name].rows


def test_build_mart_laws(spark):
    data = os.path.join(data_root(), "sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.build_mart(spark, data).collect()}
    p = jobs.load_params(spark, data)
    staged = jobs.staged_lines(spark, data, p)
    dropped = staged.where(F.col("wholesale_revenue_dollars").isNull() | (F.col("wholesale_revenue_dollars") <= 0))
    assert counts["sales_wide"] == counts["sales_fact"]
    assert counts["stage_sales"] == counts["sales_fact"] + dropped.count()
    assert counts["health_report"] == 1
    assert counts["date_dim"] == (p.as_of - p.calendar_start).days + 1
