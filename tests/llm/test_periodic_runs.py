"""Periodic runs against a search by definition. All texts here are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from caskmart.llm.periodic_runs import periodic_runs, runs_of


def plain_runs(words, min_length, min_exponent):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted([start, length, period] for (start, length), period in found.items())


def by_start(runs):
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_definition():
    rng = random.Random(1)
    for _ in range(1500):
        n, kinds = rng.randrange(60), rng.choice([1, 2, 3])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.5:
            first, period = rng.randrange(n), rng.randrange(1, 6)
            words = words[:first] + [words[(first + (i - first) % period) % n] for i in range(first, n)]
        for limits in ((6, 4), (2, 2)):
            assert runs_of(np.array(words, int), *limits).tolist() == by_start(plain_runs(words, *limits)), words


def test_texts_are_judged_one_by_one(spark):
    texts = [None, "", "no no no", "no no no", "no\tno no\nno no no yes", "a b " * 50_000, "x " + "a b c " * 4 + "a", "No no No no No no"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, runs string").coalesce(1)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert periodic_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    assert [[tuple(r) for r in found[i].runs] for i in range(len(texts))] == [
        [], [], [], [], [(0, 6, 1)], [(0, 100_000, 2)], [(1, 13, 3)], []]
    assert [found[i].collapsed for i in range(len(texts))] == ["", "", "no no no", "no no no", "no yes", "a b", "x a b c", "No no No no No no"]
    assert periodic_runs(docs.limit(0)).collect() == []
