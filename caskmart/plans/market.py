"""What sells together, where stores compete, and why a category's revenue moved."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskmart.functions.columns import exact_sum, invoice_of, point_lat, point_lon, strip_ws
from caskmart.plans.dashboard import BOTTLES, REV
from caskmart.session import shared_dir

#: Products of one invoice that are paired in one place; larger invoices are paired block by block.
BASKET_BLOCK = 500
EARTH_KM = 6371.0


def revenue_change_drivers(lines: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Each category's revenue per quarter against the same quarter a year before, and what explains the change.

    Quarters run from the first with a predecessor in the data (from `since` on) to the last that
    ended before `as_of`. A product sold in both quarters adds to `volume_effect` what its change
    in bottles is worth at last year's price, and to `price_effect` the rest. Products sold in only
    one of them, and lines without product, make the `assortment_effect`. The effects add up to the
    change. Both periods are summed in one aggregate, without a join.
    """
    def number(day: dt.date) -> int:
        return day.year * 4 + (day.month - 1) // 3

    first, last = number(since) + 4 + (since.month % 3 != 1 or since.day != 1), number(as_of) - 1
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    sold = (lines.groupBy(quarter.alias("quarter"), F.col("product_category_code").alias("category"), "product_id")
            .agg(exact_sum(REV).alias("revenue"), F.sum(BOTTLES).alias("bottles")))
    period = F.explode(F.array(F.struct(F.lit(True).alias("now"), F.col("quarter")),
                               F.struct(F.lit(False).alias("now"), (F.col("quarter") + 4).alias("quarter")))).alias("period")
    both = sold.select("category", "product_id", "revenue", "bottles", period).where(F.col("period.quarter").between(first, last))

    def of(now: bool, value: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("period.now") == now, F.col(value))), F.lit(0))

    per = both.groupBy(F.col("period.quarter").alias("quarter"), "category", "product_id").agg(
        of(True, "revenue").alias("r"), of(False, "revenue").alias("r0"), of(True, "bottles").alias("q"), of(False, "bottles").alias("q0"))
    kept = F.col("product_id").isNotNull() & (F.col("q") > 0) & (F.col("q0") > 0)
    r, r0 = F.col("r").cast("double"), F.col("r0").cast("double")
    volume = (F.col("q") - F.col("q0")) * F.try_divide(r0, F.col("q0"))

    def total(effect: Column) -> Column:
        return F.round(F.coalesce(F.sum(effect), F.lit(0.0)), 4)

    return per.groupBy("quarter", "category").agg(
        F.sum("r").cast("double").alias("revenue"), F.sum("r0").cast("double").alias("prior_revenue"),
        total(F.when(kept, volume)).alias("volume_effect"), total(F.when(kept, r - r0 - volume)).alias("price_effect"),
        total(F.when(~kept, r - r0)).alias("assortment_effect"),
    ).select(F.expr("concat(quarter div 4, '-Q', quarter % 4 + 1)").alias("year_quarter"), "category", "revenue", "prior_revenue",
             "volume_effect", "price_effect", "assortment_effect")


def products_bought_together(lines: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Pairs of products found together on at least `min_invoices` invoices, with each one's invoices and the
    lift: how many times more often than if stores chose them independently.

    A product counts once per invoice. Products on fewer invoices are dropped before pairing,
    as no pair of theirs can reach the limit. An invoice with very many products is paired block
    by block in many tasks.
    """
    baskets = (lines.select(invoice_of("sales_id").alias("invoice"), "product_id")
               .where(F.col("invoice").isNotNull() & F.col("product_id").isNotNull()).distinct())
    frequent = baskets.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_invoices)
    kept = baskets.join(frequent.select("product_id"), "product_id")
    blocks = kept.groupBy("invoice").agg(F.ceil(F.count("*") / BASKET_BLOCK).alias("blocks"))
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks"))
    members = (kept.join(blocks, "invoice").withColumn("block", block)
               .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
               .select("invoice", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "product_id"))
    cell = ["invoice", "low", "high"]
    others = members.select(*cell, F.col("block").alias("block_b"), F.col("product_id").alias("product_b"))
    pairs = (members.join(others, cell)
             .where((F.col("product_id") < F.col("product_b")) & ((F.col("low") == F.col("high")) | (F.col("block") != F.col("block_b"))))
             .groupBy(F.col("product_id").alias("product_a"), "product_b").agg(F.count("*").alias("invoices"))
             .where(F.col("invoices") >= min_invoices))
    total = baskets.select("invoice").distinct().agg(F.count("*")).scalar()
    lift = F.col("invoices") * total / (F.col("invoices_a") * F.col("invoices_b"))
    return (pairs.join(frequent.select(F.col("product_id").alias("product_a"), F.col("n").alias("invoices_a")), "product_a")
            .join(frequent.select(F.col("product_id").alias("product_b"), F.col("n").alias("invoices_b")), "product_b")
            .select("product_a", "product_b", "invoices", "invoices_a", "invoices_b", lift.alias("lift")))


def store_sites(lines: DataFrame) -> DataFrame:
    """(store_number, revenue, lon, lat) of each store with a valid point on any line: the latest one, then the smallest text."""
    place, lon, lat = F.col("store_location_geocoded"), point_lon("store_location_geocoded"), point_lat("store_location_geocoded")
    valid = lon.between(-180, 180) & lat.between(-90, 90)
    latest = F.min(F.when(valid, F.struct((-F.unix_date("order_date")).alias("age"), place.alias("place"))))
    sites = lines.where(F.col("store_id").isNotNull()).groupBy(F.col("store_id").alias("store_number")).agg(
        exact_sum(REV).alias("revenue"), latest.alias("latest")).where(F.col("latest").isNotNull())
    return sites.select("store_number", "revenue", point_lon("latest.place").alias("lon"), point_lat("latest.place").alias("lat"))


def _cubes(sites: DataFrame, km: float) -> DataFrame:
    """`sites` with the cube, `km` wide, that each lies in: a grid through the globe has no date line and no poles."""
    lon, lat = F.radians("lon"), F.radians("lat")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    return sites.withColumns({name: F.floor(EARTH_KM * axis / km) for name, axis in axes.items()})


def _neighbours(sites: DataFrame, others: DataFrame, km: float) -> DataFrame:
    """Each of `sites` with each other store at most `km` away: those lie in its own cube or one next to it."""
    steps = F.explode(F.array(*[F.struct(*[F.lit(s).alias(n) for n, s in zip("xyz", step)]) for step in product((-1, 0, 1), repeat=3)]))
    around = _cubes(sites, km).withColumn("step", steps).select(
        "store_number", "lon", "lat", *[(F.col(f"c{n}") + F.col(f"step.{n}")).alias(f"c{n}") for n in "xyz"])
    there = _cubes(others, km).select(F.col("store_number").alias("other"), F.col("revenue").alias("other_revenue"),
                                      F.radians("lon").alias("other_lon"), F.radians("lat").alias("other_lat"), "cx", "cy", "cz")
    lon, lat = F.radians("lon"), F.radians("lat")
    half = (F.pow(F.sin((F.col("other_lat") - lat) / 2), 2)
            + F.cos(lat) * F.cos("other_lat") * F.pow(F.sin((F.col("other_lon") - lon) / 2), 2))
    return (around.join(there, ["cx", "cy", "cz"]).where(F.col("store_number") != F.col("other"))
            .withColumn("km", 2 * EARTH_KM * F.asin(F.least(F.sqrt(half), F.lit(1.0)))).where(F.col("km") <= km))


def store_competition(lines: DataFrame, km: float = 20.0) -> DataFrame:
    """Each placed store's nearest other store, the stores and revenue within `km`, and its share of the local revenue.

    Stores meet only in neighbouring cubes of a grid. Those without a neighbour look again in
    a grid four times as wide, until it spans the globe. They are far apart from each other, so
    each wider round has fewer of them.
    """
    shared_dir(lines.sparkSession)
    sites = store_sites(lines).checkpoint()
    nearest = F.min(F.struct("km", "other"))
    near = _neighbours(sites, sites, km).groupBy("store_number").agg(
        nearest.alias("nearest"), F.count("*").alias("stores_nearby"), F.sum("other_revenue").alias("nearby")).checkpoint()
    found, width = near.select("store_number", "nearest"), km
    alone = sites.join(found, "store_number", "left_anti")
    while width < 2 * EARTH_KM and not alone.isEmpty():
        width *= 4
        more = _neighbours(alone, sites, width).groupBy("store_number").agg(nearest.alias("nearest")).checkpoint()
        found, alone = found.unionByName(more), alone.join(more, "store_number", "left_anti")
    nearby = F.coalesce("nearby", F.lit(0))
    return (sites.join(found, "store_number", "left").join(near.drop("nearest"), "store_number", "left").select(
        "store_number", F.col("revenue").cast("double").alias("revenue"), F.col("nearest.other").alias("nearest_store"),
        F.col("nearest.km").alias("nearest_km"), F.coalesce("stores_nearby", F.lit(0)).alias("stores_nearby"),
        nearby.cast("double").alias("revenue_nearby"),
        F.try_divide(F.col("revenue").cast("double"), (F.col("revenue") + nearby).cast("double")).alias("local_share")))


def assortment_gaps(lines: DataFrame, as_of: dt.date, days: int = 180, most: int = 10) -> DataFrame:
    """For each active store, the `most` products that most other stores of its county order and it doesn't.

    A county's products have one order of popularity for all its stores. The first gaps of a
    store with m products are among the first m + `most` of them, so only these are looked up.
    """
    recent = lines.where(F.col("order_date").between(F.lit(as_of - dt.timedelta(days)), F.lit(as_of))
                         & F.col("store_id").isNotNull() & F.col("product_id").isNotNull())
    county = F.upper(strip_ws("store_county"))
    latest = F.min(F.when(county.isNotNull(), F.struct(-F.unix_date("order_date"), county.alias("county"))))["county"]
    homes = recent.groupBy("store_id").agg(latest.alias("county")).where(F.col("county").isNotNull())
    ordered = recent.groupBy("store_id", "product_id").agg(exact_sum(REV).alias("revenue")).join(homes, "store_id")
    popular = ordered.groupBy("county", "product_id").agg(F.count("*").alias("stores_ordering"), F.sum("revenue").alias("revenue"))
    by_county = Window.partitionBy("county").orderBy(F.desc("stores_ordering"), "product_id")
    popular = popular.withColumn("place", F.row_number().over(by_county))
    looked_up = ordered.groupBy("store_id", "county").agg(F.count("*").alias("m")).select(
        "store_id", "county", F.explode(F.sequence(F.lit(1), (F.col("m") + most).cast("int"))).alias("place"))
    gaps = looked_up.join(popular, ["county", "place"]).join(ordered, ["store_id", "product_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("store_id").orderBy("place")).cast("long")
    return gaps.withColumn("position", position).where(F.col("position") <= most).select(
        F.col("store_id").alias("store_number"), "position", F.col("product_id").alias("item_number"), "stores_ordering",
        (F.col("revenue").cast("double") / F.col("stores_ordering")).alias("typical_revenue"))


def price_change_effects(lines: DataFrame, since: dt.date, as_of: dt.date, days: int = 90) -> DataFrame:
    """Bottles sold in the `days` days before and after each change of a product's bottle price, beside those of
    the rest of its category. A product's price is its highest of the day.

    Windows run over daily sums of a product or category, never over lines."""
    sold = lines.where(F.col("order_date") <= F.lit(as_of))
    daily = sold.groupBy("product_id", F.col("product_category_code").alias("category"), "order_date").agg(
        F.coalesce(F.sum(BOTTLES), F.lit(0)).alias("bottles"), F.max("wholesale_bottle_retail").alias("price"))

    def around(rows: DataFrame, *keys: str) -> DataFrame:
        """Per key and day, the bottles of the days before it and of those from it on."""
        sums = rows.groupBy(*keys, "order_date").agg(F.sum("bottles").alias("bottles"))
        by_day = Window.partitionBy(*keys).orderBy(F.unix_date("order_date"))
        return sums.select(*keys, "order_date", *[F.coalesce(F.sum("bottles").over(by_day.rangeBetween(*span)), F.lit(0)).alias(name)
                                                  for name, span in (("before", (-days, -1)), ("after", (0, days - 1)))])

    products = daily.where(F.col("product_id").isNotNull())
    prices = products.groupBy("product_id", "order_date").agg(F.max("price").alias("new_price"), F.min("category").alias("category"))
    old = F.lag("new_price").over(Window.partitionBy("product_id").orderBy("order_date"))
    changes = prices.where(F.col("new_price").isNotNull()).withColumn("old_price", old).where(
        (F.col("old_price") != F.col("new_price"))
        & F.col("order_date").between(F.lit(since + dt.timedelta(days)), F.lit(as_of - dt.timedelta(days - 1))))
    own = around(products, "product_id").withColumnsRenamed({"before": "bottles_before", "after": "bottles_after"})
    inside = around(products.where(F.col("category").isNotNull()), "product_id", "category")
    whole = around(daily.where(F.col("category").isNotNull()), "category").withColumnsRenamed({"before": "all_before", "after": "all_after"})
    met = (changes.join(own, ["product_id", "order_date"]).join(inside, ["product_id", "category", "order_date"], "left")
           .join(whole, ["category", "order_date"], "left")
           .withColumns({f"rest_{side}": F.coalesce(F.col(f"all_{side}") - F.col(side), F.lit(0)) for side in ("before", "after")}))
    sums = [F.col(c) for c in ("bottles_before", "bottles_after", "rest_before", "rest_after")]
    change = (sums[1] / sums[0]) / (sums[3] / sums[2]) - 1
    return met.select(F.col("product_id").alias("item_number"), F.col("order_date").alias("change_date"), "old_price", "new_price", "category",
                      *sums, F.when(F.least(*sums) > 0, change).alias("relative_change"))
