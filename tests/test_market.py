"""Baskets, competition, change drivers, filters and known revenue on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from caskmart.plans import dashboard, market, marts, runs
from caskmart.sources import readers
from caskmart.sources.schemas import SOURCE_SCHEMA
from tests.conftest import data_root


def lines(spark, rows):
    """Fact lines from dicts of source columns; the rest is NULL or a plain default."""
    full = {f.name: None for f in SOURCE_SCHEMA} | {"date": dt.date(2024, 5, 6), "sale_dollars": 10.0, "bottles_sold": 1}
    values = [tuple((full | row)[f.name] for f in SOURCE_SCHEMA) for row in rows]
    return dashboard.fact_lines(marts.stage_sales(spark.createDataFrame(values, SOURCE_SCHEMA)))


@pytest.mark.parametrize("block", [500, 3])
def test_pairs_equal_brute_force_for_large_invoices_too(spark, monkeypatch, block):
    monkeypatch.setattr(market, "BASKET_BLOCK", block)
    rng = random.Random(4)
    invoices = {f"INV-{100000 + i}": {f"p{rng.randrange(6) * rng.randrange(5)}" for _ in range(rng.randrange(1, 20))} for i in range(40)}
    rows = [{"invoice_and_item_number": f"{inv}{n:05d}", "item_number": p} for inv, items in invoices.items() for n, p in enumerate(sorted(items))]
    rows += rows[:50] + [{"invoice_and_item_number": None, "item_number": "p1"}, {"invoice_and_item_number": "INV-10000000001"}]
    alone = Counter(p for items in invoices.values() for p in items)
    both = Counter(pair for items in invoices.values() for pair in combinations(sorted(items), 2))
    expected = {(a, b, n, alone[a], alone[b], round(n * 40 / (alone[a] * alone[b]), 9)) for (a, b), n in both.items() if n >= 10}
    found = market.products_bought_together(lines(spark, rows)).collect()
    assert {(*r[:5], round(r.lift, 9)) for r in found} == expected and len(found) == len(expected) > 5


def test_competition_equals_all_pairs_across_the_date_line_and_poles(spark):
    rng = random.Random(6)
    centres = [(179.95, 10.0), (-179.95, 10.0), (30.0, 89.95), (-150.0, 89.95), (-93.6, 42.0), (0.0, 0.0), (86.4, -42.0)]
    at = {f"s{i}": (round(lon + rng.uniform(-0.04, 0.04), 4), round(lat + rng.uniform(-0.04, 0.04), 4))
          for i, (lon, lat) in enumerate(rng.choices(centres, k=40) + [(120.0, -60.0)])}
    rows = [{"store_number": s, "store_location": f"POINT ({lon} {lat})", "sale_dollars": 1.0 + i} for i, (s, (lon, lat)) in enumerate(at.items())]
    rows += [{"store_number": "s0", "store_location": "POINT (1 1)", "date": dt.date(2023, 1, 2)}, {"store_number": "far", "store_location": "POINT (200 1)"}]
    revenue = {r["store_number"]: r["sale_dollars"] for r in rows if "sale_dollars" in r}
    revenue["s0"] += 10.0

    def km(a, b):
        (x, y), (u, v) = ((math.radians(d) for d in at[s]) for s in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2))

    found = {r.store_number: r for r in market.store_competition(lines(spark, rows)).collect()}
    assert found.keys() == at.keys()
    for s, r in found.items():
        others = {o: km(s, o) for o in at if o != s}
        near = [o for o, d in others.items() if d <= 20]
        assert r.nearest_km == pytest.approx(min(others.values())) and others[r.nearest_store] == pytest.approx(r.nearest_km)
        assert r.stores_nearby == len(near) and r.revenue_nearby == pytest.approx(sum(revenue[o] for o in near))
        assert r.local_share == pytest.approx(revenue[s] / (revenue[s] + r.revenue_nearby))
    only = market.store_competition(lines(spark, rows[:1])).collect()[0]
    assert (only.nearest_store, only.nearest_km, only.stores_nearby, only.local_share) == (None, None, 0, 1.0)


def test_effects_add_up_and_have_their_meaning(spark):
    def sold(day, item, bottles, dollars, category="10"):
        return {"date": dt.date.fromisoformat(day), "item_number": item, "bottles_sold": bottles, "sale_dollars": dollars, "category": category}

    rows = [sold("2023-02-01", "a", 10, 100.0), sold("2024-02-01", "a", 12, 144.0),  # 2 more bottles, 2 dollars dearer
            sold("2023-03-31", "gone", 1, 30.0), sold("2024-01-01", "new", 1, 50.0), sold("2024-01-01", None, 1, 5.0),
            sold("2024-04-01", "a", 1, 7.0, None), sold("2025-07-01", "a", 1, 7.0)]
    found = {(r.year_quarter, r.category): tuple(r)[2:] for r in market.revenue_change_drivers(
        lines(spark, rows), dt.date(2023, 1, 1), dt.date(2025, 8, 15)).collect()}
    assert found == {("2024-Q1", "10"): (199.0, 130.0, 20.0, 24.0, 25.0), ("2025-Q1", "10"): (0.0, 199.0, 0.0, 0.0, -199.0),
                     ("2024-Q2", None): (7.0, 0.0, 0.0, 0.0, 7.0), ("2025-Q2", None): (0.0, 7.0, 0.0, 0.0, -7.0)}


def test_every_level_of_the_cube_adds_up(spark):
    rows = [("2024-01", "GIN", "Active", "s1", 1.0), ("2024-01", None, "Active", "s1", 2.0), ("2024-02", "GIN", None, None, 4.0),
            (None, "", "Churned/Inactive", "s2", 8.0), ("2024-01", "GIN", "Active", "s1", 1.0)]
    wide = spark.createDataFrame(rows, "year_month string, product_category string, store_status string, store_id string, wholesale_revenue_dollars double")
    wide = wide.withColumns({c: F.lit(None).cast("double") for c in ("wholesale_profit_dollars", "estimated_retail_revenue_dollars", "volume_sold_liters")})
    cube = dashboard.dashboard_cube(wide.withColumn("wholesale_bottles_sold", F.lit(1).cast("long"))).collect()
    levels = Counter()
    for r in cube:
        levels[r.by_month, r.by_category, r.by_status] += r.revenue
    assert len(levels) == 8 and set(levels.values()) == {16.0}
    total = next(r for r in cube if not (r.by_month or r.by_category or r.by_status))
    assert (total.lines, total.stores, total.profit, total.bottles) == (5, 2, None, 5)
    missing = [r for r in cube if r.by_category and not r.by_month and not r.by_status and r.product_category is None]
    assert [(r.lines, r.revenue) for r in missing] == [(1, 2.0)]


def test_later_deliveries_never_change_what_a_run_knew(spark):
    data = os.path.join(data_root(), "odd")
    base, feed, schedule = readers.invoice_lines(spark, data), readers.line_deliveries(spark, data), readers.build_runs(spark, data)
    cut = sorted(r[0] for r in schedule.where("status = 'succeeded'").select("started_at").collect())[-8]
    early = schedule.where(F.col("started_at") <= F.lit(cut))

    def known(deliveries):
        rows = runs.revenue_as_known_by_run(base, deliveries, schedule).join(early.select("run_id"), "run_id").collect()
        return sorted((r.run_id, r.month, r.lines, r.revenue) for r in rows)

    assert known(feed) == known(feed.where(F.col("delivered_at") < F.lit(cut))) != known(feed.limit(0))


def test_new_days_replace_only_their_own_summaries(spark, tmp_path):
    from caskmart.operators import sketches
    from caskmart.sources import tables

    def sold(days):
        return lines(spark, [{"date": dt.date(2024, 5, d), "store_number": f"s{s}"} for d, s in days])

    path = str(tmp_path / "days")
    tables.write_by_month(sketches.daily_store_sketches(sold([(1, 1), (1, 2), (2, 2), (3, 3)])), path, "order_date")
    sketches.replace_days(spark, path, sold([(1, 9), (2, 4), (2, 5), (2, 5)]), [dt.date(2024, 5, 2)])
    ranges = spark.createDataFrame([(dt.date(2024, 5, d), n) for d, n in [(1, 1), (2, 1), (3, 1), (3, 3), (9, 2)]], "range_end date, range_days long")
    found = {(r.range_end.day, r.range_days): round(r.stores_estimate) for r in sketches.stores_in_ranges(tables.read_table(spark, path), ranges).collect()}
    assert found == {(1, 1): 2, (2, 1): 2, (3, 1): 1, (3, 3): 5, (9, 2): 0}


def test_unusable_amounts_are_counted_by_kind(spark):
    from caskmart.operators import quality

    amounts = spark.createDataFrame([(math.nan,), (math.inf,), (-math.inf,), (-2e14,), (1e14,), (0.0,), (-5.0,), (None,)], "sale_dollars double")
    assert [tuple(r) for r in quality.unusable_amounts(amounts).collect()] == [("sale_dollars", 1, 2, 2, 2)]
    assert [tuple(r) for r in quality.unusable_amounts(amounts.limit(0)).collect()] == [("sale_dollars", 0, 0, 0, 0)]
