"""SimHash groups against all pairs. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from caskmart.llm import simhash
from caskmart.llm.simhash import GrayIndex, simhash_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    group = list(range(len(prints)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return [root(i) for i in range(len(prints))]


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(60)]
    texts = []
    for _ in range(60):
        base = rng.choices(words, k=rng.randrange(2, 400))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words).upper()
            texts.append(rng.choice([" ", "\n", " \t"]).join(copy))
    texts += ["", None, " \n", "One", "one", "one two", "a b c"]
    rng.shuffle(texts)
    prints = [plain_fingerprint(t) for t in texts]
    groups = plain_groups(prints)
    assert 10 < len(set(groups)) < len(set(prints))
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int").repartition(5)
    found = {r.doc_id: r for r in simhash_groups(docs).collect()}
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == groups


def test_odd_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "quite another text")], "doc_id long, text string")
    assert sorted((str(r.doc_id), str(r.component_id)) for r in simhash_groups(docs).collect()) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert simhash_groups(docs.limit(0)).collect() == []


def test_index_finds_every_pair():
    rng = np.random.default_rng(1)
    for _ in range(30):
        bits = rng.choice(64, 9, replace=False).astype(np.uint64)
        prints = np.unique(np.bitwise_or.reduce(rng.integers(0, 2, (200, 9)).astype(np.uint64) << bits, axis=1))
        cut = int(rng.integers(1, len(prints)))
        a, b = GrayIndex(prints, np.array([0, cut, len(prints)])).links(2)
        expected = {(i, j) for j in range(len(prints)) for i in range(j)
                    if (i < cut) == (j < cut) and int(prints[i] ^ prints[j]).bit_count() <= 2}
        assert set(zip(a.tolist(), b.tolist())) == expected and len(a) == len(expected)


def test_crowded_cells_are_divided_and_lose_no_pair(spark):
    """More fingerprints than a cell may have, alike but for 14 bits spread over the whole width."""
    bits = range(1, 64, 4)[:14]
    prints = [sum(1 << b for i, b in enumerate(bits) if x >> i & 1) for x in range(1 << 14)]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    cells = simhash._cells(rows, 2).checkpoint()
    assert cells.groupBy("cell").count().agg(F.max("count")).first()[0] <= simhash.MEMBERS
    members = {}
    for cell, p in cells.collect():
        members.setdefault(p, set()).add(cell)
    rng = random.Random(2)
    for p in rng.sample(prints, 300):
        q = p ^ 1 << rng.choice(bits) ^ 1 << rng.choice(bits)
        assert p == q or members[p] & members[q]
