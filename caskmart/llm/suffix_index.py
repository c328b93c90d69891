"""Repeated passages: a logarithmic family of suffix indexes finds every long string that stands twice.

Anchors make the search local. In each string of the wanted length, the window with
the least hash is its anchor; equal strings have equal anchors at equal places. So
strings only need comparing among those with the same anchor, and an anchor that
occurs once rules out all strings around it. Where surroundings of an anchor are equal
as a whole, a hash says so. The other surroundings are cut from the texts and brought
together by anchor. There, each arriving batch gets a sorted index of its suffixes,
which is scanned against the existing levels; levels of equal size are merged.

An index holds all strings around its anchor. Where an anchor has very many surroundings,
the fingerprints of their strings are dealt out and sorted instead, so that equal ones are
neighbours and no task has to hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskmart.llm.text_arrays import SpanHasher, Texts, blocks, list_column, mixed, schema_with
from caskmart.session import shared_dir

#: Bytes that an anchor covers.
ANCHOR = 32
#: Surroundings that an anchor's index holds, at most; the strings of more are dealt out one by one.
HELD = 1 << 14
#: Strings that are dealt out at a time.
DEALT = 1 << 18


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of neighbouring strings with one anchor: its hash, that of all bytes of
    these strings, the first string's place, and how many there are."""
    data, width = texts.data, length - ANCHOR + 1
    if len(data) < length:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, int),) * 2
    hasher = SpanHasher(data)
    place = np.arange(len(data) - ANCHOR + 1, dtype=np.uint64)
    least = (hasher.prefix[ANCHOR:] - hasher.prefix[:-ANCHOR]) * (hasher.down[: len(place)] * np.uint64(0xD6E8FEB86659FD93))
    least = least & np.uint64(0xFFFFFFFF00000000) | place
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(texts.offsets)
    whole = np.maximum(sizes - length + 1, 0)
    inside = np.repeat(np.tile([True, False], len(sizes)), np.stack([whole, sizes - whole], 1).reshape(-1))[: len(at)]
    change = np.concatenate([[True], (at[1:] != at[:-1]) | (inside[1:] != inside[:-1]), [True]])
    first, last = np.flatnonzero(change[:-1] & inside), np.flatnonzero(change[1:] & inside)
    anchor = at[first]
    around = hasher(first, last + length) ^ mixed((anchor - first).astype(np.uint64))
    return hasher(anchor, anchor + ANCHOR), around, first, last - first + 1


class SuffixLevels:
    """Sorted suffix indexes of growing size over one stream of strings.

    Suffixes are sorted by the fingerprint of their first `length` bytes, which puts equal ones side by side."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, prints: np.ndarray) -> None:
        """Index a batch, and mark every string of it and of the levels that now stands twice."""
        places = np.argsort(prints, kind="stable")
        prints = prints[places]
        places += len(self.repeated)
        self.repeated = np.concatenate([self.repeated, np.zeros(len(prints), bool)])
        same = prints[1:] == prints[:-1]
        self.repeated[places[1:][same]] = self.repeated[places[:-1][same]] = True
        for old, old_places in self.levels:
            for a, a_places, b in ((prints, places, old), (old, old_places, prints)):
                if len(a) and len(b):
                    near = np.minimum(np.searchsorted(b, a), len(b) - 1)
                    self.repeated[a_places[b[near] == a]] = True
        self.levels.append((prints, places))
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            (a, a_places), (b, b_places) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([a, b])
            order = np.argsort(both, kind="stable")  # merges two sorted runs
            self.levels.append((both[order], np.concatenate([a_places, b_places])[order]))


def _runs(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each stretch between bounds, its runs of True as (first, end) counted from its start."""
    padded = np.concatenate([[False], flags, [False]])
    change = padded[1:] != padded[:-1]
    cut = np.unique(bounds[1:-1])
    cut = cut[padded[cut] & padded[cut + 1]]
    edges = np.sort(np.concatenate([np.flatnonzero(change), np.repeat(cut, 2)]))
    first, end = edges[::2], edges[1::2]
    owner = np.searchsorted(bounds, first, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array((x - bounds[owner]).astype(np.int32)) for x in (first, end)], ["first", "end"])
    return list_column(runs, np.bincount(owner, minlength=len(bounds) - 1))


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                anchor, around, first, count = anchors(texts, length)
                text = np.searchsorted(texts.offsets, first, "right") - 1
                owner = pa.array(text + texts.row)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"].take(owner), batch["check"].take(owner), pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64)),
                     pa.array((first - texts.offsets[text]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["key", "check", "anchor", "around", "first", "count"])

    return find


def _dealt(anchor: np.ndarray, around: np.ndarray, place: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
    """Strings by fingerprint. Of equal ones, one goes to meet those of other tasks; the others are
    known to stand twice and go anywhere, so that no fingerprint is too frequent for a task."""
    _, first, number, n = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
    meets = np.zeros(len(prints), bool)
    meets[first] = True
    prints = np.where(meets, prints, mixed(around + place.astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [*(pa.array(x.view(np.int64)) for x in (anchor, around, prints)), pa.array(place.astype(np.int32)), pa.array(n[number] > 1), pa.nulls(len(prints), pa.binary())],
        ["anchor", "around", "print", "place", "twice", "string"])


def _cut(length: int):
    """The bytes of each wanted surrounding, or all its strings' fingerprints where its anchor has many."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, n_held = [], 0
            for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
                data = text.as_buffer().to_pybytes()
                wanted = pa.RecordBatch.from_struct_array(wanted.values)
                many = wanted.filter(wanted["many"])
                if len(many):
                    anchor, around = (many[x].to_numpy().view(np.uint64) for x in ("anchor", "around"))
                    count = many["count"].to_numpy().astype(np.int64)
                    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    start = place + np.repeat(many["first"].to_numpy(), count)
                    anchor = np.repeat(anchor, count)
                    prints = mixed(SpanHasher(np.frombuffer(data, np.uint8))(start, start + length) + anchor)
                    held.append((anchor, np.repeat(around, count), place, prints))
                    n_held += len(place)
                    if n_held >= DEALT:
                        yield _dealt(*map(np.concatenate, zip(*held, strict=True)))
                        held, n_held = [], 0
                few = wanted.filter(pc.invert(wanted["many"]))
                strings = [data[a : a + n + length - 1] for a, n in zip(few["first"].to_pylist(), few["count"].to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [few["anchor"], few["around"], *(pa.nulls(len(few), x) for x in (pa.int64(), pa.int32(), pa.bool_())), pa.array(strings, pa.binary())],
                    ["anchor", "around", "print", "place", "twice", "string"])
            if held:
                yield _dealt(*map(np.concatenate, zip(*held, strict=True)))

    return cut


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which dealt-out strings stand twice, from rows sorted by fingerprint and anchor."""
    last = None  # the row before, which may equal the next one

    def results(rows: pa.Table, twice: np.ndarray) -> pa.RecordBatch:
        rows = rows.filter(pa.array(twice)).combine_chunks()
        place = rows["place"].to_numpy()
        runs = pa.StructArray.from_arrays([pa.array(place), pa.array(place + np.int32(1))], ["first", "end"])
        columns = [pa.array(rows[x].to_numpy()) for x in ("anchor", "around")]
        return pa.RecordBatch.from_arrays([*columns, list_column(runs, np.ones(len(rows), int))], ["anchor", "around", "runs"])

    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if last is None else [last[0], batch])
        prints, anchor = rows["print"].to_numpy(), rows["anchor"].to_numpy()
        twice = rows["twice"].to_numpy().copy()
        if last is not None:
            twice[0] = last[1]
        same = (prints[1:] == prints[:-1]) & (anchor[1:] == anchor[:-1])
        twice[1:] |= same
        twice[:-1] |= same
        yield results(rows.slice(0, len(rows) - 1), twice[:-1])
        last = batch.slice(len(batch) - 1), twice[-1]
    if last is not None:
        yield results(pa.Table.from_batches([last[0]]), np.array([last[1]]))


def _match(length: int):
    """Which strings of each surrounding stand in another surrounding of the anchor too."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, held, bounds = SuffixLevels(), [], [np.zeros(1, int)]

        def results() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([rows["anchor"], rows["around"], _runs(levels.repeated, np.concatenate(bounds))], ["anchor", "around", "runs"])

        dealt = []
        for batch in batches:
            # Surroundings come first, then strings that were dealt out.
            whole = batch["print"].null_count
            if whole < len(batch):
                dealt.append(batch.slice(whole))
            batch = batch.slice(0, whole)
            keys = batch["anchor"].to_numpy(zero_copy_only=False)
            # Up to the last anchor's first row, all surroundings of each anchor have come.
            cuts = [0, int(np.searchsorted(keys, keys[-1])), len(keys)] if len(keys) else []
            for low, high in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(low, high - low)
                if not len(part):
                    continue
                if held and part["anchor"][0].as_py() != held[-1]["anchor"][-1].as_py():
                    yield results()
                    levels, held, bounds = SuffixLevels(), [], [np.zeros(1, int)]
                texts = next(blocks(part["string"], 1 << 62))
                sizes = np.diff(texts.offsets) - length + 1
                ends = np.cumsum(sizes)
                start = np.arange(ends[-1]) + np.repeat(texts.offsets[:-1] - ends + sizes, sizes)
                anchor = np.repeat(part["anchor"].to_numpy(zero_copy_only=False).view(np.uint64), sizes)
                bounds.append(ends + len(levels.repeated))
                levels.add(mixed(SpanHasher(texts.data)(start, start + length) + anchor))
                held.append(part.select(["anchor", "around"]))
            if dealt:
                break
        if held:
            yield results()
        del levels, held, bounds
        yield from _neighbours(chain(dealt, batches))

    return match


def _remove(names: list[str], length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                rows = batch.slice(texts.row, len(texts))
                found = rows["found"].flatten()
                first, end = (found.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                owner = np.repeat(np.arange(len(texts)), np.diff(rows["found"].offsets.to_numpy()))
                depth = np.bincount(first + texts.offsets[owner], minlength=len(texts.data) + 1)
                depth -= np.bincount(end + texts.offsets[owner] + length - 1, minlength=len(texts.data) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = np.concatenate([[0], np.cumsum(~gone)])[texts.offsets]
                rest = texts.data[~gone].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [*(rows[x] for x in names), _runs(gone, texts.offsets),
                     pa.array([rest[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary())], [*names, "removed", "rest"])

    return remove


def remove_repeated_passages(docs: DataFrame, *, length: int = 200) -> DataFrame:
    """`docs` without each byte that a string of `length` bytes covers which starts anywhere else too.

    Texts are taken as UTF-8; strings never cross texts, may overlap, and are judged on
    the input. `removed` lists the removed runs as (first, end) in bytes, `rest` has the
    remaining bytes, which can begin or end within a character. Columns of these names
    are replaced. Every row stays; NULL reads as empty. Rows equal in id and text are
    two places of the text like any others, so both lose it if it is long enough.
    """
    shared_dir(docs.sparkSession)
    rest = docs.drop("removed", "rest")
    keyed = rest.select("*", F.xxhash64("doc_id", "text").alias("_key"), F.hash("text").alias("_check"))
    texts = keyed.select(F.col("_key").alias("key"), F.col("_check").alias("check"), "text")
    found = texts.mapInArrow(_find_anchors(length), "key long, check int, anchor long, around long, first int, count int")
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = found.join(twice, "anchor").checkpoint()

    place = F.struct("key", "check", "first", "count")
    around = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    differ = around.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor", (F.col("n") > HELD).alias("many"))
    wanted = (around.join(differ, "anchor").select("place.*", "anchor", "around", "many")
              .groupBy("key", "check").agg(F.collect_list(F.struct("anchor", "around", "first", "count", "many")).alias("wanted")))
    # With all columns, so that the texts are dealt out once for both joins.
    strings = keyed.join(wanted.select(F.col("key").alias("_key"), F.col("check").alias("_check"), "wanted"), ["_key", "_check"])
    matched = (strings.mapInArrow(_cut(length), "anchor long, around long, print long, place int, twice boolean, string binary")
               .repartition(F.coalesce("print", "anchor")).sortWithinPartitions(F.asc_nulls_first("print"), "anchor")
               .mapInArrow(_match(length), "anchor long, around long, runs array<struct<first: int, end: int>>")
               .groupBy("anchor", "around").agg(F.flatten(F.collect_list("runs")).alias("runs")))

    all_of_it = F.array(F.struct(F.col("first"), (F.col("first") + F.col("count")).alias("end")))
    some_of_it = F.transform("runs", lambda x: F.struct((F.col("first") + x["first"]).alias("first"), (F.col("first") + x["end"]).alias("end")))
    repeated = (found.join(around.select("anchor", "around", "n").join(matched, ["anchor", "around"], "left"), ["anchor", "around"])
                .select(F.col("key").alias("_key"), F.col("check").alias("_check"), F.when(F.col("n") > 1, all_of_it).otherwise(some_of_it).alias("found"))
                .where(F.size("found") > 0)
                .groupBy("_key", "_check").agg(F.flatten(F.collect_list("found")).alias("found")))
    none = F.array().cast("array<struct<first: int, end: int>>")
    return (keyed.join(repeated, ["_key", "_check"], "left").withColumn("found", F.coalesce("found", none))
            .mapInArrow(_remove(rest.columns, length), schema_with(rest, "removed array<struct<first: int, end: int>>, rest binary")))
