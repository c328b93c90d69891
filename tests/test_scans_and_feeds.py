"""Rows worked out by hand for drifted files, unordered deliveries and rows without id. All values are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from caskmart.params import BuildParams
from caskmart.plans import build, changelog, dashboard, deliveries, maintenance, marts, withdrawal
from caskmart.session import shared_dir
from caskmart.sources import readers, releases, tables
from caskmart.sources.schemas import DELIVERY_SCHEMA, SOURCE_SCHEMA
from caskmart.streaming import delivered


RUN = BuildParams(as_of=dt.date(2025, 8, 15))


def line(number, revenue=10.0, day=dt.date(2024, 3, 4), **more):
    row = dict.fromkeys(SOURCE_SCHEMA.names) | {
        "invoice_and_item_number": number, "date": day, "store_number": "1", "item_number": "7", "vendor_number": "3",
        "bottles_sold": 1, "sale_dollars": revenue, "state_bottle_cost": 1.0, "state_bottle_retail": 2.0, "volume_sold_liters": 1.0}
    return row | more


def sent(row, delivery, day):
    return row | {"delivery_id": delivery, "delivered_at": dt.datetime(2025, 1, day)}


def frame(spark, rows, schema):
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)


def write_part(spark, folder, rows):
    frame(spark, rows, DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_drifted_column_stops_the_read(spark):
    path = tempfile.mkdtemp(prefix="caskmart-drift-") + "/lines"
    frame(spark, [line("INV-1")], SOURCE_SCHEMA).withColumnRenamed("sale_dollars", "sales").write.parquet(path)
    with pytest.raises(ValueError, match="sale_dollars is missing"):
        readers.read_sales(spark, path)


def test_stored_fact_shows_its_own_columns(spark):
    path = tempfile.mkdtemp(prefix="caskmart-fact-")
    fact = deliveries.fact_of(frame(spark, [line("INV-1")], SOURCE_SCHEMA), RUN)
    tables.write_by_month(fact.withColumn("store_id", fact["store_id"].cast("int")), path, "order_date")
    assert dict(tables.stored_columns(spark, path).dtypes)["store_id"] == "int"


def test_deliveries_out_of_order_all_count(spark):
    """One file a micro-batch; the last file is the oldest delivery, and one replays a row of an earlier file."""
    feed, root = tempfile.mkdtemp(prefix="caskmart-feed-") + "/feed", tempfile.mkdtemp(prefix="caskmart-stream-")
    for rows in ([sent(line("INV-1"), 3, 20)], [sent(line("INV-2"), 4, 25)], [sent(line("INV-1"), 3, 20)], [sent(line("INV-3"), 1, 2)]):
        write_part(spark, feed, rows)
    stream = delivered.read_delivery_stream(spark, feed, max_files=1)
    delivered.start_fact_ingest(stream, RUN, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    assert sorted(r.sales_id for r in spark.read.parquet(f"{root}/table").collect()) == ["INV-1", "INV-2", "INV-3"]


def test_split_delivery_has_one_watermark(spark):
    """A line of a year ago is on time in the first delivery, also in its second part."""
    feed, root = tempfile.mkdtemp(prefix="caskmart-feed-") + "/feed", tempfile.mkdtemp(prefix="caskmart-stream-")
    for number in ("INV-1", "INV-2"):
        write_part(spark, feed, [sent(line(number), 1, 20)])
    stream = delivered.read_delivery_stream(spark, feed, max_files=1)
    delivered.start_late_line_cutoff(stream, RUN, f"{root}/table", f"{root}/late", f"{root}/checkpoint").awaitTermination()
    assert [r.lines for r in tables.read_table(spark, f"{root}/table").collect()] == [2]


def test_rows_without_id_enter_the_stored_fact_once(spark):
    p, path = RUN, tempfile.mkdtemp(prefix="caskmart-upsert-")
    known, new = line(None, 5.0), line(None, 6.0)
    base = frame(spark, [known, line("INV-1")], SOURCE_SCHEMA)
    build.publish_fact(deliveries.fact_of(base, p), path)
    feed = [sent(known, 1, 2), sent(new, 1, 2), sent(new, 2, 3)]
    for n in (2, 3):
        maintenance.apply_deliveries_to_fact(spark, path, base, frame(spark, feed[:n], DELIVERY_SCHEMA), p)
    assert sorted(r.wholesale_revenue_dollars for r in tables.read_table(spark, path).collect()) == [5.0, 6.0, 10.0]


def test_category_correction_rewrites_no_month(spark):
    p, path = RUN, tempfile.mkdtemp(prefix="caskmart-upsert-")
    base = frame(spark, [line("INV-1")], SOURCE_SCHEMA)
    first = build.publish_fact(deliveries.fact_of(base, p), path)
    feed = frame(spark, [sent(line("INV-1", category_name="Rums"), 1, 2)], DELIVERY_SCHEMA)
    assert maintenance.apply_deliveries_to_fact(spark, path, base, feed, p) == [1]
    assert tables.latest_commit(spark, path).parts == first.parts


def test_white_space_around_a_county_is_ignored(spark):
    raw = frame(spark, [line("INV-1", county="Polk"), line("INV-2", county="\tpolk ")], SOURCE_SCHEMA)
    rows = dashboard.monthly_revenue_by_county(dashboard.fact_lines(marts.stage_sales(raw, RUN.since))).collect()
    assert [(r.county_key, r.revenue) for r in rows] == [("POLK", 20.0)]


def test_store_attributes_do_not_travel_with_line_ids(spark):
    plan = marts.store_dim(marts.stage_sales(frame(spark, [line("INV-1")], SOURCE_SCHEMA), RUN.since), RUN)
    text = plan._jdf.queryExecution().executedPlan().toString()
    keyed = [x for x in text.splitlines() if "HashAggregate(keys=[store_id" in x and "sales_id" in x.split("functions")[0]]
    assert keyed and not any("store_name" in x for x in keyed)


def test_lines_merged_for_several_readers_scan_the_source_once_each(spark):
    shared_dir(spark)
    path = tempfile.mkdtemp(prefix="caskmart-merge-") + "/lines"
    no_id = line(None, 5.0)
    frame(spark, [no_id, no_id, line("INV-1"), line("INV-1"), line("INV-2"), line("INV-3"), line("INV-3")], SOURCE_SCHEMA).write.parquet(path)
    base = readers.read_sales(spark, path)
    feed = frame(spark, [sent(no_id, 1, 2), sent(line(None, 6.0), 1, 2), sent(line(None, 6.0), 2, 3),
                         sent(line("INV-1", 1.0), 1, 2), sent(line("INV-1", None), 2, 3), sent(line("INV-4", 4.0), 1, 2)], DELIVERY_SCHEMA)

    def rows(merged):
        return sorted(((r.invoice_and_item_number, r.sale_dollars) for r in merged.collect()), key=repr)

    stored = [("INV-2", 10.0), ("INV-3", 10.0), ("INV-3", 10.0), (None, 5.0), (None, 5.0)]
    for delivered_rows, expected in ((feed, [("INV-1", None), ("INV-4", 4.0), (None, 6.0), *stored]), (feed.limit(0), [("INV-1", 10.0), ("INV-1", 10.0), *stored])):
        merged = deliveries.merged_invoice_lines(base, delivered_rows, read_often=True)
        assert rows(merged) == rows(deliveries.merged_invoice_lines(base, delivered_rows)) == sorted(expected, key=repr)
        assert merged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


@pytest.mark.parametrize("number, scans", [("INV-1", 1), (None, 2)])
def test_withdrawal_reads_the_first_source_once_and_again_only_for_rows_without_id(spark, number, scans):
    seen, root = spark.sparkContext.accumulator(0), tempfile.mkdtemp(prefix="caskmart-withdrawal-")
    stored = [line("INV-1"), line("INV-1"), line(None, 5.0)]

    def counted(row):
        seen.add(1)
        return row

    base = spark.createDataFrame(spark.sparkContext.parallelize([tuple(r[c] for c in SOURCE_SCHEMA.names) for r in stored], 1).map(counted), SOURCE_SCHEMA)
    feed = frame(spark, [sent(line("INV-1", 1.0), 1, 2), sent(line(number, 7.0), 1, 2), sent(line("INV-2", 3.0), 2, 3)], DELIVERY_SCHEMA)
    changelog.store_source(spark, root, base, parts=2)
    changelog.apply_and_log(spark, root, feed)
    withdrawal.store_fact(spark, root, RUN)
    before = seen.value
    assert withdrawal.withdraw_delivery(spark, root, base, feed, 1, RUN)
    assert seen.value - before == scans * len(stored)
    left = releases.current_release(spark, root).read(spark, changelog.SOURCE).collect()
    assert sorted((str(r.invoice_and_item_number), r.sale_dollars) for r in left) == [("INV-1", 10.0), ("INV-1", 10.0), ("INV-2", 3.0), ("None", 5.0)]
