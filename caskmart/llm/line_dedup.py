"""Line deduplication with DataFrame functions alone.

Lines become pairs of hashes, dealt out by ranges of the hash and sorted within
it by document and position, so that a line's documents are counted, and its
first occurrence is seen, as its rows stream by. Each document gets back a
sparse bitmap of the lines to drop; texts never travel with the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskmart.session import shared_dir

WHITE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line's rows are dealt to so many slices by document, so that no line is too frequent for a task.
SLICES = 32


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What tells lines apart: neither ASCII case nor white space at the ends."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def repeated_lines(docs: DataFrame, *, min_documents: int, keep_first: bool) -> DataFrame:
    """(doc_id, text_hash, dropped) of each document that loses lines.

    `dropped` maps n to the bits of lines 64 n to 64 n + 63; absent parts have none."""
    shared_dir(docs.sparkSession)
    line = F.col("line.line")
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(
                F.transform(lines_of(F.col("text")), lambda x: F.struct(line_key(x).alias("line")))).alias("position", "line"))
             .where(line != "")
             # Two independent hashes: equal pairs mean equal lines at any scale.
             .select("doc_id", "text_hash", "position", F.xxhash64(line).alias("hash"), F.hash(line).alias("check"))
             .withColumn("slice", F.pmod(F.hash("doc_id", "text_hash"), F.lit(SLICES)))
             .checkpoint())
    key = ["hash", "check"]
    order = Window.partitionBy("hash", "slice").orderBy("check", "doc_id", "text_hash", "position")
    same_document = F.struct(*key, "doc_id", "text_hash")
    seen = (lines.repartitionByRange("hash", "slice")
            .withColumn("new", ~same_document.eqNullSafe(F.lag(same_document).over(order))))
    place = F.struct("doc_id", "text_hash", "position")
    frequent = (seen.groupBy(*key).agg(F.sum(F.col("new").cast("long")).alias("documents"), F.min(place).alias("first"))
                .where(F.col("documents") >= min_documents)
                .select(*key, "first", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice")))
    dropped = lines.join(frequent, [*key, "slice"])
    if keep_first:
        dropped = dropped.where(~place.eqNullSafe(F.col("first")))
    part, bit = F.floor(F.col("position") / 64).cast("int"), F.expr("shiftleft(1L, position % 64)")
    return (dropped.groupBy("doc_id", "text_hash", part.alias("part")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("doc_id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame, *, min_documents: int = 10, keep_first: bool = False,
                        whole_above: float = 1.0) -> DataFrame:
    """`docs` with `text` freed from lines that `min_documents` or more documents share.

    All their occurrences go, or with `keep_first` all but the first by id and
    position. Lines are compared without ASCII case and white space at the ends;
    blank lines stay. `n_lines` counts a text's lines, `n_dropped` those gone;
    columns of these names are replaced. Every row stays: NULL reads as the
    empty text, which is one blank line. Rows equal in id and text are one
    document, and lose the same lines. A text that would lose more than the share
    `whole_above` of its characters stays whole: it is a copy rather than a text
    with borrowed lines.
    """
    found = repeated_lines(docs, min_documents=min_documents, keep_first=keep_first)
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    here = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    lines = lines_of(F.col("text"))

    def kept(line: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("_dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, F.pmod(i, F.lit(64))) == 0

    rest = F.when(F.col("_dropped").isNull(), lines).otherwise(F.filter(lines, kept))
    if whole_above < 1:
        rest = F.when(F.length(F.array_join(rest, "\n")) >= (1 - whole_above) * F.length("text"), rest).otherwise(lines)
    joined = docs.drop("n_lines", "n_dropped").join(found, here, "left")
    return (joined.withColumns({"_rest": rest, "n_lines": F.size(lines).cast("long")})
            .withColumns({"text": F.array_join("_rest", "\n"), "n_dropped": F.col("n_lines") - F.size("_rest")})
            .drop("_id", "_hash", "_dropped", "_rest"))
