"""Quality rules: text statistics, and boilerplate lines found across the documents of a host.

A line that many documents of one host share (menus, licences, footers) says
nothing about any of them. Such lines are removed, and a document that was
mostly made of them is rejected, as is one that breaks the fixed rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskmart.llm.text_arrays import LOWER, SAME, SPACE, SpanHasher, Texts, blocks, byte_table, list_column, repeated
from caskmart.session import shared_dir

SYMBOLS = byte_table(b"#*$%&|<>")
NEWLINE = byte_table(b"\n")
#: Case and digits don't tell lines apart: "Page 3 of 10" is the same line on every page.
LINE_FORM = LOWER.copy()
LINE_FORM[48:58] = 48

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = "lines array<struct<hash: long, words: int, numbers: array<int>>>"


def text_statistics(texts: Texts) -> tuple[list[np.ndarray], pa.Array]:
    """The columns of STATISTICS for each text, and its distinct lines."""
    words = texts.spans(SPACE)
    text = words.text
    covered = np.zeros(len(words) + 2, bool)
    if len(words) > 2:
        a, b, c = (h := SpanHasher(SAME[texts.data])(words.start, words.end))[:-2], h[1:-1], h[2:]
        one_text = np.flatnonzero(text[2:] == text[:-2])
        # The text's number makes equal windows of different texts differ.
        windows = np.stack([a, b, c, text[2:].astype(np.uint64)])[:, one_text]
        factors = np.array([[3], [0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64)
        twice = one_text[repeated((windows * factors).sum(0))]
        for shift in range(3):
            covered[twice + shift] = True
    code_points = (texts.data & 0xC0 != 0x80) & ~SPACE[texts.data]

    lines = texts.spans(NEWLINE)
    in_line = np.searchsorted(words.start, np.concatenate([lines.start, lines.end]))
    begin, end = in_line[: len(lines)], in_line[len(lines) :]
    worded = np.flatnonzero(end > begin)
    owner = lines.text[worded]
    exact = SpanHasher(texts.data)(lines.start[worded], lines.end[worded])
    order = np.lexsort((exact, owner))
    again = (exact[order][1:] == exact[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    n_dup = np.bincount(owner[order][1:][again], minlength=len(texts))

    form = SpanHasher(SpanHasher(LINE_FORM[texts.data])(words.start, words.end))(begin[worded], end[worded])
    n_breaks = np.concatenate([[0], np.cumsum(NEWLINE[texts.data])])
    number = n_breaks[lines.start[worded]] - n_breaks[texts.offsets[owner]]
    order = np.lexsort((number, form, owner))
    form, owner, number, size = form[order], owner[order], number[order], (end - begin)[worded][order]
    head = np.flatnonzero(np.concatenate([[True], (form[1:] != form[:-1]) | (owner[1:] != owner[:-1])])[: len(form)])
    sizes = np.diff(np.append(head, len(form)))
    totals = np.add.reduceat(size, head) if len(head) else size
    distinct = pa.StructArray.from_arrays(
        [pa.array(form[head].view(np.int64)), pa.array(totals.astype(np.int32)), list_column(number.astype(np.int32), sizes)],
        ["hash", "words", "numbers"])
    per_text = list_column(distinct, np.bincount(owner[head], minlength=len(texts)))
    return [words.counts, texts.per_text(code_points), texts.per_text(SYMBOLS[texts.data]), n_dup,
            words.sums(covered[: len(words)].astype(np.int64))], per_text


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in STATISTICS.split(", ")]
    for batch in batches:
        for texts in blocks(batch["text"]):
            rows = batch.slice(texts.row, len(texts))
            numbers, lines = text_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["source"], *(pa.array(n.astype(np.int64)) for n in numbers), lines],
                ["doc_id", "source", *names, "lines"])


def apply_quality_rules(docs: DataFrame, *, host_limit: int = 20, max_removed: float = 0.5, min_words: int = 50,
                        max_repeated: float = 0.5) -> DataFrame:
    """Judge each row of `docs` (doc_id, text, source as host); other columns are ignored.

    Lines are compared without case, digits' values and white space. A line found
    in more than `host_limit` documents of one host is removed: `removed_lines`
    has its numbers, from 0. `base_failed`: fewer than `min_words` words, or a
    larger share than `max_repeated` of them in repeated three-word windows.
    `kept`: not so, and no larger share than `max_removed` of the words removed.

    One row results for each input row, repeated ids and NULL ids too. NULL and
    empty texts have no words and fail. Rows with a NULL source form one host.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, {STATISTICS}, {LINES}"
    shared_dir(docs.sparkSession)
    # Both the counts and the verdicts read the statistics; their texts are read once.
    measured = (docs.select("doc_id", "text", F.col("source").cast("string").alias("source"))
                .mapInArrow(_measure, schema).checkpoint()
                .withColumn("row", F.monotonically_increasing_id()))
    lines = (measured.select("row", "source", F.explode("lines").alias("line"))
             .select("row", F.xxhash64("source", "line.hash").alias("line_of_host"), "line.words", "line.numbers"))
    frequent = lines.groupBy("line_of_host").count().where(F.col("count") > host_limit).select("line_of_host")
    removed = (lines.join(frequent, "line_of_host").groupBy("row")
               .agg(F.sum("words").alias("n_removed_words"), F.array_sort(F.flatten(F.collect_list("numbers"))).alias("removed_lines")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    gone = F.coalesce("n_removed_words", F.lit(0))
    return (measured.drop("lines", "source").join(removed, "row", "left").drop("row")
            .withColumns({"base_failed": failed, "n_removed_words": gone,
                          "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>"))})
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_removed_words") <= max_removed * F.col("n_words"))))


def without_lines(text: str, numbers: str) -> F.Column:
    """The text column without the lines whose numbers the other column lists."""
    lines = F.split(F.col(text), "\n", -1)
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("i"), line.alias("line")))
    return F.array_join(F.transform(F.filter(numbered, lambda x: ~F.array_contains(numbers, x["i"])), lambda x: x["line"]), "\n")
