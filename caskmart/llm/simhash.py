"""Near-duplicate documents by SimHash: texts whose 64-bit fingerprints differ in few bits are linked.

Equal fingerprints are one node from the start. The others meet in cells: of three thirds
of the bits, two fingerprints that differ in two bits agree on at least one. Cells with many
members are divided again in the same way by the bits still free, so that their size has a
bound whatever the texts are. Within a cell a hierarchical index over the fingerprints in
Gray order finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskmart.llm.components import connected_components
from caskmart.llm.text_arrays import whole_groups
from caskmart.session import shared_dir

SEED = 42
#: Members of a cell that are indexed together; larger cells are divided.
MEMBERS = 4096
#: Nodes under one node of the index.
FANOUT = 8
#: Fingerprints that search the index at a time, and hashes whose bits are counted at a time.
QUERIES, HASHES = 1024, 1 << 16


def fingerprint(text: bytes, size: int = 3) -> int:
    """Bits set in more than half the hashes of a text's runs of `size` words, repeats included; 0 without words.

    Words end at white space and have no ASCII case. Fewer words count as one run."""
    words = text.lower().split()
    runs = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) > size else [b" ".join(words)]
    if not words:
        return 0
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(run, SEED) for run in runs]), np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(hashes[i : i + HASHES], axis=1).sum(0, np.int64) for i in range(0, len(hashes), HASHES))
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), signed=True)


def _fingerprints(size: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
            found = pa.array([fingerprint(text.as_py(), size) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found], ["doc_id", "fingerprint"])

    return prints


def _parts(mask: int, bits: int) -> list[int]:
    """Masks that each add one of `bits + 1` parts of the bits outside `mask` to it."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[i :: bits + 1]) for i in range(bits + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cells(prints: DataFrame, bits: int) -> DataFrame:
    """(cell, fingerprint): any two fingerprints that differ in at most `bits` bits share a cell, and none is large."""
    open_cells, masks, cells = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], None
    while True:
        finer = {mask: _parts(mask, bits) for mask in masks}
        table = F.create_map(*[x for mask, parts in finer.items() for x in (F.lit(_signed(mask)).cast("long"), F.array(*[F.lit(_signed(p)).cast("long") for p in parts]))])
        rows = open_cells.select("fingerprint", F.explode(table[F.col("mask")]).alias("mask")).withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = rows.groupBy("mask", "key").agg(F.count("*").alias("members")).where("members > 1")
        rows = rows.join(sizes, ["mask", "key"]).checkpoint()
        small = rows.where(F.col("members") <= MEMBERS).select(F.xxhash64("mask", "key").alias("cell"), "fingerprint")
        cells = small if cells is None else cells.unionByName(small)
        open_cells = rows.where(F.col("members") > MEMBERS).select("fingerprint", "mask")
        if open_cells.isEmpty():
            return cells
        masks = sorted({part for parts in finer.values() for part in parts})


def gray_rank(code: Column) -> Column:
    """The place of a 64-bit code in the Gray sequence, shifted so that signed comparison orders it."""
    for step in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, step))
    return code.bitwiseXOR(F.lit(-(1 << 63)))


class GrayIndex:
    """Fingerprints in Gray order within each cell, under nodes that state the bits all below them share.

    A node holds only the shared bits that the node above does not, so the differences of a
    query add up on the way down, and a node above the limit rules out all that it covers."""

    def __init__(self, prints: np.ndarray, bounds: np.ndarray) -> None:
        self.prints = prints
        counts, low, high = np.diff(bounds), prints, prints
        last = np.arange(len(prints))
        self.levels = [(np.arange(len(prints) + 1), low, ~np.zeros_like(prints), last)]
        while (counts > 1).any():
            first = np.cumsum(counts) - counts
            starts = np.flatnonzero((np.arange(counts.sum()) - np.repeat(first, counts)) % FANOUT == 0)
            low, high = np.bitwise_and.reduceat(low, starts), np.bitwise_or.reduceat(high, starts)
            starts = np.append(starts, counts.sum())
            last = last[starts[1:] - 1]
            self.levels.append((starts, low, ~(low ^ high), last))
            counts = -(-counts // FANOUT)
        self.root = np.repeat(np.arange(len(counts)), np.diff(bounds))

    def links(self, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of all pairs of one cell that differ in at most `most` bits."""
        found = [np.zeros((2, 0), int)]
        for begin in range(0, len(self.prints), QUERIES):
            query = np.arange(begin, min(begin + QUERIES, len(self.prints)))
            node, apart = self.root[query], np.zeros(len(query), int)
            for above, (_, pattern, shared, last) in zip(self.levels[:0:-1], self.levels[-2::-1], strict=True):
                starts, known = above[0], above[2]
                width = starts[node + 1] - starts[node]
                child = np.repeat(starts[node] - np.cumsum(width) + width, width) + np.arange(width.sum())
                query, apart, known = np.repeat(query, width), np.repeat(apart, width), np.repeat(known[node], width)
                apart = apart + np.bitwise_count((self.prints[query] ^ pattern[child]) & shared[child] & ~known)
                near = (apart <= most) & (last[child] > query)
                query, node, apart = query[near], child[near], apart[near]
            if len(self.levels) > 1:
                found.append(np.stack([query, node]))
        return tuple(np.concatenate(found, axis=1))


def _linked(bits: int):
    """For each cell, every linked fingerprint with the first one of its group there."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "cell"):
            prints = rows["fingerprint"].to_numpy()
            a, b = GrayIndex(prints.view(np.uint64), bounds).links(bits)
            first, before = np.arange(len(prints)), None
            while before is None or (first != before).any():
                before = first.copy()
                least = np.minimum(first[a], first[b])
                np.minimum.at(first, a, least)
                np.minimum.at(first, b, least)
                first = first[first]
            joined = np.flatnonzero(first != np.arange(len(first)))
            yield pa.RecordBatch.from_arrays([pa.array(prints[first[joined]]), pa.array(prints[joined])], ["a", "b"])

    return link


def simhash_groups(docs: DataFrame, *, bits: int = 2, words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs` (doc_id, text); other columns are ignored.

    Fingerprints that differ in at most `bits` bits link their documents; `component_id` is
    the smallest id reachable by links. Texts without words, NULL too, have fingerprint 0 and
    are linked like any other. A row without id joins its group but does not name it, so a group
    without any id has none.
    """
    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(_fingerprints(words), f"doc_id {kind}, fingerprint long").checkpoint()
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    cells = _cells(nodes, bits).repartition("cell").sortWithinPartitions("cell", gray_rank(F.col("fingerprint")))
    roots = connected_components(cells.mapInArrow(_linked(bits), "a long, b long").distinct())
    groups = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = groups.join(groups.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
