"""Near-duplicate documents: MinHash bands propose links, full shingle sets confirm them.

Documents with equal shingle sets are one node from the start, so exact copies
cost nothing further. Nodes that agree on a whole band of hash minima meet in a
cell. A first pass proposes for each node the likeliest partner in each cell; links
that the full sets confirm join nodes to groups. In cells where groups still meet, a
second pass compares every likely pair between two groups, so no link is lost. It
returns only links that join groups: pairs that are none, and pairs inside a group,
of which there can be very many, are never made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskmart.llm.components import connected_components
from caskmart.llm.text_arrays import LOWER, SPACE, SpanHasher, Texts, blocks, fixed_width, list_column, mixed, whole_groups
from caskmart.session import shared_dir

HASHES = 120
#: Members of a band's cell that meet in one group; larger cells meet block by block.
BLOCK = 512

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 63, HASHES, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _random.integers(0, 1 << 63, HASHES, np.int64).astype(np.uint64)


def shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's runs of `size` words, and where each text's begin.

    Words end at white space and have no ASCII case. Fewer words count as one run."""
    words = texts.spans(SPACE)
    hashes = SpanHasher(SpanHasher(LOWER[texts.data])(words.start, words.end))
    counts = np.where(words.counts >= size, words.counts - size + 1, words.counts > 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], counts)
    runs = hashes(start, start + np.minimum(size, words.counts)[text])
    order = np.lexsort((runs, text)) if len(texts) < 3 else np.argsort(runs ^ mixed(text.astype(np.uint64) + np.uint64(1)))
    ordered, owner = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    kept = np.sort(order[new])
    return runs[kept], np.searchsorted(text[kept], np.arange(len(texts) + 1))


def band_rows(similarity: float) -> int:
    """Minima a band: the most with which sets this similar share no band in one of ten thousand cases at most."""
    return next(r for r in (8, 6, 5, 4, 3, 2, 1) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= 1e-4)


def _sketches(size: int, rows: int):
    """One row a document: its set's fingerprint and size, hash minima (a byte each) and band keys."""

    bands_each = HASHES // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                sets, first = shingles(texts, size)
                full = np.flatnonzero(np.diff(first))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(sets + np.uint64(77)))])
                node = mixed(np.diff(sums[first]) + np.diff(first).astype(np.uint64))
                minima = np.empty((len(full), HASHES), np.uint64)
                for j, (factor, term) in enumerate(zip(FACTORS, TERMS, strict=True)):
                    if len(full):
                        minima[:, j] = np.minimum.reduceat(sets * factor + term, first[full])
                minima = mixed(minima)
                places = np.arange(1, rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                bands = mixed((minima.reshape(-1, bands_each, rows) * (places | np.uint64(1))).sum(2) + np.arange(bands_each, dtype=np.uint64))
                signature, keys = np.full(len(texts), None, object), np.zeros(len(texts), int)
                signature[full] = [x.tobytes() for x in minima.astype(np.uint8)]
                keys[full] = bands_each
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.row, len(texts)), batch["text_hash"].slice(texts.row, len(texts)),
                     pa.array(np.diff(first)), pa.array(node.view(np.int64)), pa.array(signature, pa.binary()),
                     list_column(bands.reshape(-1).view(np.int64), keys)],
                    ["doc_id", "text_hash", "n_shingles", "node", "signature", "bands"])

    return sketch


def _enough(similarity: float) -> float:
    """Minima that two signatures share at least if their sets are this similar, but for one pair in a million."""
    n = HASHES
    return n * similarity - 4.8 * (n * similarity * (1 - similarity)) ** 0.5


def _similar(x: np.ndarray, y: np.ndarray, similarity: float) -> bool:
    """Whether two sorted sets have at least this Jaccard similarity, in whole hundredths."""
    shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
    return 100 * shared >= round(100 * similarity) * (len(x) + len(y) - shared)


def _likely(rows: pa.Table, bounds: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of each cell, from different groups and sides, that share enough minima: (later, earlier, minima shared)."""
    group, side = rows["root"].to_numpy(), rows["side"].to_numpy()
    minima = fixed_width(rows["signature"], np.uint8, HASHES)
    place = np.arange(len(group)) - np.repeat(bounds[:-1], np.diff(bounds))
    for step in range(1, int(np.diff(bounds).max())):
        later = np.flatnonzero(place >= step)
        later = later[(group[later] != group[later - step]) & ((side[later] != side[later - step]) | (side[later] < 0))]
        same = (minima[later] == minima[later - step]).sum(1)
        likely = same >= _enough(similarity)
        yield later[likely], later[likely] - step, same[likely]


def _nearest(similarity: float):
    """Each member of a cell with its likeliest earlier partner."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "cell"):
            node = rows["node"].to_numpy()
            best, partner = np.zeros(len(node), int), np.full(len(node), -1)
            for later, earlier, same in _likely(rows, bounds, similarity):
                better = same > best[later]
                best[later[better]], partner[later[better]] = same[better], earlier[better]
            a = np.flatnonzero(partner >= 0)
            b = partner[a]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(node[a], node[b])), pa.array(np.maximum(node[a], node[b]))], ["a", "b"])

    return propose


def _confirmed(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = ([np.frombuffer(s.as_buffer(), np.uint32) for s in batch[side]] for side in ("set_a", "set_b"))
            linked = pa.array([_similar(x, y, similarity) for x, y in zip(*sets, strict=True)], pa.bool_())
            yield batch.select(["a", "b"]).filter(linked)

    return confirm


def _between(similarity: float):
    """Links that join two groups of a cell, by their full sets."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "cell"):
            node, group = rows["node"].to_numpy(), rows["root"].to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint32) for s in rows["set"]]
            joined: dict[int, int] = {}

            def root(x: int, joined: dict[int, int] = joined) -> int:
                while x in joined:
                    x = joined[x]
                return x

            found = []
            for later, earlier, _ in _likely(rows, bounds, similarity):
                for i, j in zip(later.tolist(), earlier.tolist(), strict=True):
                    x, y = root(int(group[i])), root(int(group[j]))
                    if x != y and _similar(sets[i], sets[j], similarity):
                        joined[x] = y
                        found.append((node[i], node[j]))
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return link


def _sets(size: int):
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                sets, first = shingles(texts, size)
                sets = (sets >> np.uint64(32)).astype(np.uint32)  # enough to tell the shingles of two texts apart
                values = [np.sort(sets[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["node"].slice(texts.row, len(texts)), pa.array(values, pa.binary())], ["node", "set"])

    return sets_of


def _cells(members: DataFrame, *more: str) -> DataFrame:
    """(cell, side, node, root, signature), sorted by cell: members of a band's cell, in blocks if they are many.

    Two blocks that meet have sides 0 and 1; members of one block have side -1."""
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    side = F.when(F.col("blocks") == 1, -1).when(low == high, -1).otherwise((F.col("block") > F.col("other")).cast("int"))
    return (members.withColumn("block", F.pmod(F.xxhash64("node", "band"), F.col("blocks")))
            .withColumn("other", other)
            .select(*more, F.when(F.col("blocks") == 1, F.col("band")).otherwise(F.xxhash64("band", low, high)).alias("cell"),
                    side.cast("int").alias("side"), "node", "root", "signature")
            .repartition("cell").sortWithinPartitions("cell", "node"))


def near_duplicates(docs: DataFrame, *, similarity: float = 0.8, words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `docs` (doc_id, text); other columns are ignored.

    Documents are linked if their sets of `words`-word shingles have at least this
    Jaccard `similarity`, in whole hundredths. `component_id` is the smallest id
    reachable by links, and that document is kept. A text without words, NULL too,
    is linked with nothing and kept. A row without id joins its group but is kept
    only if the group has no id at all. Rows sharing an id and a text are copies.
    """
    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = texts.mapInArrow(_sketches(words, band_rows(similarity)), f"doc_id {kind}, text_hash long, n_shingles long, node long, signature binary, bands array<long>").checkpoint()
    nodes = (rows.where("n_shingles > 0").groupBy("node")
             .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_hash")).alias("row"),
                  F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    members = nodes.select("node", "row", "signature", F.explode("bands").alias("band"))
    cells = (members.groupBy("band").count().where("count > 1")
             .select("band", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    members = members.join(cells, "band").checkpoint()

    crowded = members.groupBy("node").agg(F.first("row").alias("row"))
    mine = texts["doc_id"].eqNullSafe(F.col("row.doc_id")) & (texts["text_hash"] == F.col("row.text_hash"))
    sets = texts.join(crowded, mine).select("node", "text").mapInArrow(_sets(words), "node long, set binary").dropDuplicates(["node"]).checkpoint()

    def of(side: str) -> DataFrame:
        return sets.select(F.col("node").alias(side), F.col("set").alias(f"set_{side}"))

    likeliest = _cells(members.withColumn("root", F.col("node"))).mapInArrow(_nearest(similarity), "a long, b long").distinct()
    links = (likeliest.join(of("a"), "a").join(of("b"), "b").select("a", "b", "set_a", "set_b")
             .mapInArrow(_confirmed(similarity), "a long, b long").checkpoint())
    grouped = members.join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_cells = grouped.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    still_open = grouped.join(open_cells, "band", "left_semi").join(sets, "node")
    more = _cells(still_open, "set").mapInArrow(_between(similarity), "a long, b long")
    roots = connected_components(links.union(more))

    groups = nodes.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = groups.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = groups.join(least, "root").select("node", "component_id")
    found = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    component: Column = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
