"""Joins of a large table with the few keys that concern it, without shuffling the table.

A join of two tables that are both too large to send to every task deals out all rows
of both. Where few rows have a match, most of that is for nothing. Here each key first
sets one bit of a bitmap, a few bits a key, which every task gets. Only rows whose own bit
is set take part in the join, which then decides exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one row of the bitmap, as `bitmap_construct_agg` builds them.
PAGE = 8 * 4096
BITS_A_KEY = 16
#: 64 MB. With more keys than fill it, more rows take part in the join; the result is the same.
MAX_PAGES = 1 << 14


def split_by_hash(rows: DataFrame, row_hash: Column, keys: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
    """(rows that may match one of `keys`, rows that certainly don't), by hashes that are equal where keys match.

    A NULL hash matches nothing. Counts `keys` right away, and reads `rows` once for each result.
    Without keys nothing can match: the first result is empty and reads nothing."""
    count = keys.count()
    if count == 0:
        return rows.where(F.lit(False)), rows
    pages = min(-(-count * BITS_A_KEY // PAGE), MAX_PAGES)
    place = F.expr(f"_place div {PAGE}").alias("_page")
    bitmap = (keys.select(F.pmod(key_hash, F.lit(pages * PAGE)).alias("_place")).where("_place is not null")
              .select(place, F.expr(f"_place % {PAGE}").alias("_bit"))
              .repartition("_page").groupBy("_page").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    placed = rows.withColumn("_place", F.pmod(row_hash, F.lit(pages * PAGE))).select("*", place).join(F.broadcast(bitmap), "_page", "left")
    byte = f"cast(conv(hex(substring(_bits, cast(_place % {PAGE} div 8 as int) + 1, 1)), 16, 10) as int)"
    is_set = F.expr(f"coalesce({byte} & shiftleft(1, cast(_place % 8 as int)) != 0, false)")
    return placed.where(is_set).select(rows.columns), placed.where(~is_set).select(rows.columns)


def _split(rows: DataFrame, col: str, keys: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """As `split_by_hash`, by one column, with the keys as `_key`."""
    keys = keys.select(F.col(keys.columns[0]).alias("_key"))
    return *split_by_hash(rows, F.when(F.col(col).isNotNull(), F.xxhash64(col)), keys, F.when(F.col("_key").isNotNull(), F.xxhash64("_key"))), keys


def rows_with_keys(rows: DataFrame, col: str, keys: DataFrame) -> DataFrame:
    """Rows whose `col` is among `keys`, a table of one column. NULL is never."""
    possible, _, keys = _split(rows, col, keys)
    return possible.join(keys, F.col(col) == F.col("_key"), "left_semi")


def without_keys(rows: DataFrame, col: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All other rows, those with NULL included: (few that were dealt out anew, most where they were read)."""
    possible, others, keys = _split(rows, col, keys)
    return possible.join(keys, F.col(col) == F.col("_key"), "left_anti"), others


def rows_without_keys(rows: DataFrame, col: str, keys: DataFrame, *, read_often: bool = False) -> DataFrame:
    """All rows but those of `rows_with_keys`.

    With `read_often`, the few rows that had to be compared with the keys are checkpointed, so that
    each later use of the result scans `rows` once and joins nothing but the bitmap."""
    compared, others = without_keys(rows, col, keys)
    return (compared.checkpoint() if read_often else compared).unionByName(others)


def without_rows(rows: DataFrame, leaving: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` without those of `leaving`, each as often as given there, NULLs equal; in two tables as in `without_keys`."""
    whole = F.xxhash64(*rows.columns)
    possible, others = split_by_hash(rows, whole, leaving, whole)
    return possible.exceptAll(leaving), others
