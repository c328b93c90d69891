"""Merkle manifest: a digest of every document, of every source and of the whole table, with proofs.

Leaves are digests of documents. Each source is a tree over its leaves; a further tree
stands over the sources. A document's proof holds what its leaf is hashed with on the way
to the root, so that one document can be checked without reading any other.

The upper levels are built by a butterfly exchange. Leaves lie in aligned blocks. In each
round a block swaps its current node with the blocks that differ from it in one digit of
their number, and all of them hash the same parent. After the last round every block holds
the root and its own path to it: no pass from the root down, and no task that gathers a level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskmart.llm.text_arrays import list_column, schema_with
from caskmart.session import shared_dir

FANOUT = 16
#: Levels that a block of leaves spans by itself.
BLOCK_LEVELS = 3
PROOF = "array<struct<before: string, after: string>>"


def digest(*columns: Column) -> Column:
    """Hex SHA-256 of the values, each as `-` if NULL, else its length in bytes, a colon and the value."""
    framed = []
    for value in (c.cast("string") for c in columns):
        framed.append(F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)))
    return F.sha2(F.concat(*framed), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to. Equal to the manifest's root only if the document is unchanged."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """`rows` with `position` in their `tree` by `order`, and the tree's `size`. No task holds a whole tree."""
    rows = rows.checkpoint()  # choosing the ranges reads the rows once more
    placed = (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
              .withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)).checkpoint())
    parts = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("tree")
    parts = parts.select("tree", "_part", F.sum("_n").over(whole).alias("size"),
                         (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"))
    return placed.join(parts, ["tree", "_part"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _exchanged(blocks: DataFrame) -> DataFrame:
    """(tree, block, root, path) from (tree, block, blocks, node): the butterfly rounds."""
    rows = blocks.withColumn("path", F.array().cast(PROOF)).checkpoint()
    most, span = rows.agg(F.max("blocks")).first()[0] or 0, 1
    while span < most:
        group = F.expr(f"block - block % {span * FANOUT}")
        asks = (rows.where(F.col("blocks") > span)
                .select("tree", "block", "blocks", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("digit"), group.alias("group"))
                .withColumn("first", F.expr(f"group + digit * {span}")).where("first < blocks")
                # In an incomplete last group, the blocks that exist answer for those that don't.
                .select("tree", F.col("block").alias("asking"), "digit",
                        F.expr(f"first + (block % {span}) % least({span}, blocks - first)").alias("block")))
        run = F.array_sort(F.collect_list(F.struct("digit", "node")))
        runs = (asks.join(rows.select("tree", "block", "node"), ["tree", "block"])
                .groupBy("tree", F.col("asking").alias("block")).agg(run.alias("run")))
        own = F.expr(f"(block div {span}) % {FANOUT}")

        def joined(keep: Column) -> Column:
            return F.array_join(F.transform(keep, lambda x: x["node"]), "")

        level = F.struct(joined(F.filter("run", lambda x: x["digit"] < own)).alias("before"),
                         joined(F.filter("run", lambda x: x["digit"] > own)).alias("after"))
        met = rows.drop("node").join(runs, ["tree", "block"]).select(
            "tree", "block", "blocks", F.sha2(joined(F.col("run")), 256).alias("node"), F.concat("path", F.array(level)).alias("path"))
        rows = rows.where(F.col("blocks") <= span).unionByName(met).checkpoint()
        span *= FANOUT
    return rows.select("tree", "block", F.col("node").alias("root"), "path")


def _levels(leaves: list[str], size: int) -> list[list[str]]:
    """The nodes of one block of a tree of `size` leaves, from its leaves up to its one top node."""
    levels = [leaves]
    while len(levels) <= BLOCK_LEVELS and size > FANOUT ** (len(levels) - 1):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _sorted(rows: pa.Table) -> pa.Table:
    return rows.sort_by("position")


def _top(rows: pa.Table) -> pa.Table:
    rows = _sorted(rows)
    top = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py())[-1]
    return rows.slice(0, 1).select(["tree", "block", "size"]).append_column("node", pa.array(top))


def _prove(rows: pa.Table, path: pa.Table) -> pa.Table:
    """Each leaf of a block with its proof: the levels inside the block, then the block's own path."""
    rows = _sorted(rows)
    levels = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py())
    sides = [[("".join(nodes[i - i % FANOUT : i]), "".join(nodes[i + 1 : i - i % FANOUT + FANOUT])) for i in range(len(nodes))]
             for nodes in levels[:-1]]
    above = [(level["before"], level["after"]) for level in path["path"][0].as_py()]
    found = [side for i in range(len(rows)) for side in (*(s[i // FANOUT**n] for n, s in enumerate(sides)), *above)]
    before, after = zip(*found, strict=True) if found else ((), ())
    proof = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    out = rows.select(["given", "leaf"])
    for name in ("subroot", "root"):
        out = out.append_column(name, pa.array([path[name][0].as_py()] * len(rows), pa.string()))
    return out.append_column("proof", list_column(proof, [len(sides) + len(above)] * len(rows)))


def merkle_manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), *,
                    key: str = "doc_id", group: str = "source", keep: Sequence[str] = ()) -> DataFrame:
    """(key, *keep, leaf, subroot, root, proof) for each row of `docs`.

    `leaf` is the digest of `columns`. Per `group`, leaves ascend by `key`, NULL first and equal
    keys by leaf; while there are several nodes, each 16 in a row are hashed together. What
    remains is the group's `subroot`. The subroots, ordered by group with NULL first, give the
    `root` in the same way. `proof` lists for each level, from the leaf up, the digests before
    and after the own one; see `folded`. Equal rows have equal leaves but places of their own.
    An empty table has no rows and no root. Columns in `keep` are passed on.
    """
    shared_dir(docs.sparkSession)
    name = F.col(group).cast("string")
    tree = F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name))
    leaves = docs.select(F.struct(key, *keep).alias("given"), tree.alias("tree"), digest(*map(F.col, columns)).alias("leaf"))
    leaves = _numbered(leaves, [f"given.`{key}`", "leaf"]).withColumn("block", F.expr(f"position div {FANOUT**BLOCK_LEVELS}"))

    tops = leaves.select("tree", "block", "size", "position", "leaf").groupBy("tree", "block").applyInArrow(
        _top, "tree string, block long, size long, node string")
    blocks = tops.select("tree", "block", F.expr(f"(size - 1) div {FANOUT**BLOCK_LEVELS} + 1").alias("blocks"), "node")
    paths = _exchanged(blocks).withColumnRenamed("root", "subroot")

    groups = _numbered(paths.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "subroot"), ["group"])
    above = _exchanged(groups.select("tree", F.col("position").alias("block"), F.col("size").alias("blocks"), F.col("subroot").alias("node")))
    above = groups.join(above.withColumnRenamed("block", "position"), "position").select(F.col("group").alias("tree"), "root", F.col("path").alias("above"))
    paths = paths.join(above, "tree").select("tree", "block", "subroot", "root", F.concat("path", "above").alias("path"))

    proven = leaves.groupBy("tree", "block").cogroup(paths.groupBy("tree", "block")).applyInArrow(
        _prove, schema_with(leaves.select("given", "leaf"), f"subroot string, root string, proof {PROOF}"))
    return proven.select("given.*", "leaf", "subroot", "root", "proof")
