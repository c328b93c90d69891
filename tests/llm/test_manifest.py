"""Merkle manifest: proofs lead to the root, at any number of blocks. All texts here are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from caskmart.llm import manifest
from caskmart.llm.manifest import folded, merkle_manifest

ROWS = [(1, "a", "x"), (1, "a", "x"), (None, "b", "x"), (2, None, None), (3, "", "y"), (4, "é" * 100_000, "y"), (None, None, None)]


def H(nodes):
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def test_every_row_verifies_with_odd_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(ROWS)], "doc_id long, text string, source string, position int")
    found = merkle_manifest(docs, ["doc_id", "text"], keep=["position"]).withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.position for r in found) == list(range(len(ROWS)))
    assert len({r.root for r in found}) == 1 and all(r.again == r.root for r in found)
    assert len({r.subroot for r in found}) == 3
    by_row = {r.position: r for r in found}
    assert by_row[0].leaf == by_row[1].leaf == H(["1:11:a"]) and by_row[6].leaf == H(["--"])


def test_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert merkle_manifest(docs, ["doc_id", "text"]).collect() == []


@pytest.mark.parametrize("size", [1, 16, 17, 300, 4100])
def test_exchange_gives_every_block_the_root_and_its_path(spark, size):
    nodes = [H([str(i)]) for i in range(size)]
    blocks = spark.createDataFrame([("t", i, size, n) for i, n in enumerate(nodes)] + [("u", 0, 1, "top")],
                                   "tree string, block long, blocks long, node string")
    found = manifest._exchanged(blocks).collect()
    root = nodes
    while len(root) > 1:
        root = [H(root[i : i + 16]) for i in range(0, len(root), 16)]
    assert len(found) == size + 1
    for row in found:
        node = nodes[row.block] if row.tree == "t" else "top"
        for level in row.path:
            node = H([level.before, node, level.after])
        assert node == row.root == (root[0] if row.tree == "t" else "top")
