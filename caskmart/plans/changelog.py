"""The source stored in parts by line id, with a log of every line that deliveries change.

Deliveries rewrite only the parts that hold changed lines. The source and its log are
switched together in one release, which also records the deliveries applied: neither is
ever ahead of the other, and a run that stopped is repeated from where the release stands.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskmart.functions.columns import exact_sum
from caskmart.operators.key_match import rows_with_keys, without_keys
from caskmart.plans.deliveries import ID
from caskmart.plans.maintenance import APPLIED
from caskmart.session import shared_dir
from caskmart.sources import releases, tables
from caskmart.sources.schemas import DELIVERY_SCHEMA, SOURCE_COLUMNS, SOURCE_SCHEMA

SOURCE, LOG, PARTS, WITHDRAWN = "invoice_lines", "line_changes", "parts", "withdrawn"
LOG_SCHEMA = ("delivered_at timestamp_ntz, invoice_and_item_number string, change string, rows_before long, "
              "changed_columns array<string>, revenue_before double, revenue_after double")


def part_of(parts: int) -> Column:
    """The part a line belongs to: by its id, or by its whole content if it has none."""
    return F.pmod(F.coalesce(F.when(F.col(ID).isNotNull(), F.xxhash64(ID)), F.xxhash64(*SOURCE_COLUMNS)), F.lit(parts)).cast("int")


def store_source(spark: SparkSession, root: str, base: DataFrame, parts: int = 64) -> releases.Release:
    """Store the source in this many parts, with an empty log. On a large cluster, take parts of about a gigabyte."""
    source = tables.write_parts(base, releases.table_path(root, SOURCE), "part", part_of(parts), contract=SOURCE_SCHEMA)
    log = tables.write_parts(spark.createDataFrame([], LOG_SCHEMA), releases.table_path(root, LOG), "run", F.lit(0))
    return releases.publish_release(spark, root, {SOURCE: source, LOG: log}, json.dumps({APPLIED: [], PARTS: parts}))


def _versions(deliveries: DataFrame) -> DataFrame:
    """(id, delivered_at, new, old): the row that stands after each delivery time, and the one from the time before."""
    order = F.struct("date", "sale_dollars", F.struct(*SOURCE_COLUMNS).alias("row"))
    standing = deliveries.where(F.col(ID).isNotNull()).groupBy(F.col(ID).alias("id"), "delivered_at").agg(F.max(order)["row"].alias("new"))
    by_time = Window.partitionBy("id").orderBy("delivered_at")
    return standing.withColumns({"old": F.lag("new").over(by_time), "last": F.lead("new").over(by_time).isNull()})


def _changes(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The log rows of versions that differ from what they replace: stored rows for an id's first version."""
    first = versions.where(F.col("old").isNull()).select("id", "delivered_at", "new")
    stored = stored.select(F.col(ID).alias("id"), F.struct(*SOURCE_COLUMNS).alias("old"))
    later = versions.where(F.col("old").isNotNull()).select("id", "delivered_at", "new", "old")
    pairs = first.join(stored, "id", "left").unionByName(later)
    had = F.col("old").isNotNull()
    differs = {c: F.max(had & ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))) for c in SOURCE_COLUMNS}
    # Aggregated row by row: an id may have any number of stored rows.
    met = pairs.groupBy("delivered_at", "id").agg(
        F.count_if(had).alias("rows_before"), exact_sum("old.sale_dollars").cast("double").alias("revenue_before"),
        F.max("new.sale_dollars").alias("revenue_after"), F.array_compact(F.array(*[F.when(d, F.lit(c)) for c, d in differs.items()])).alias("changed_columns"))
    return met.where((F.col("rows_before") != 1) | (F.size("changed_columns") > 0)).select(
        "delivered_at", F.col("id").alias(ID), F.when(F.col("rows_before") == 0, "insert").otherwise("update").alias("change"),
        "rows_before", "changed_columns", "revenue_before", "revenue_after")


def apply_and_log(spark: SparkSession, root: str, deliveries: DataFrame) -> list[int]:
    """Apply the deliveries that the stored source does not have yet, in order of delivery time, and log each changed line.

    Of an id's rows at one time the one with the latest date, then the highest revenue, then the
    highest other columns stands (NULLs lowest), and replaces all rows of the id. Rows without id
    are added once each unless the source has them, and not logged. A delivery must not be older
    than those applied before. Returns the delivery ids applied.
    """
    tables.check_contract(deliveries, DELIVERY_SCHEMA)
    release = releases.current_release(spark, root)
    note = json.loads(release.note)
    # One row per delivery batch, not per line.
    times = {r[0]: r[1] for r in deliveries.groupBy("delivery_id").agg(F.max("delivered_at")).collect()}
    todo = sorted(set(times) - set(note[APPLIED]) - set(note.get(WITHDRAWN, [])))
    if not todo:
        return []
    if any(times[old] > min(times[new] for new in todo) for old in note[APPLIED] if old in times):
        raise ValueError(f"deliveries {todo} contain one that is older than an applied one")
    shared_dir(spark)
    arrived = deliveries.where(F.col("delivery_id").isin(todo))
    versions = _versions(arrived).checkpoint()
    source, part = release.commits[SOURCE], part_of(note[PARTS])
    stored = tables.read_commit(spark, source)
    ids = versions.where("last").select("id")
    run = len(note[APPLIED]) + len(todo)
    log = tables.write_parts(_changes(versions, rows_with_keys(stored, ID, ids)), releases.table_path(root, LOG),
                             "run", F.lit(run), only=[], previous=release.commits[LOG])
    changed = tables.read_commit(spark, log, only=[str(run)]).select(ID).distinct()
    no_id = F.col(ID).isNull()
    added = arrived.where(no_id).select(SOURCE_COLUMNS).distinct().subtract(stored.where(no_id).select(SOURCE_COLUMNS)).checkpoint()

    # Lines without id lie in parts by their content; the number of parts is fixed.
    by_id = F.pmod(F.xxhash64(ID), F.lit(note[PARTS])).cast("int")
    touched = sorted(str(r[0]) for r in changed.select(by_id).union(added.select(part)).distinct().collect())
    if touched:
        new = versions.where("last").join(changed, F.col("id") == F.col(ID), "left_semi").select("new.*")
        kept, in_place = without_keys(tables.read_commit(spark, source, only=touched), ID, changed)
        source = tables.write_parts(kept.unionByName(new).unionByName(added), source.path, "part", part, contract=SOURCE_SCHEMA,
                                    only=touched, previous=source, in_place=in_place)
    releases.publish_release(spark, root, {**release.commits, SOURCE: source, LOG: log}, json.dumps({**note, APPLIED: sorted([*note[APPLIED], *todo])}))
    return todo
