"""Operators' whole results against plain Python on small rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from caskmart.llm.decontamination import mark_leaks
from caskmart.llm.line_dedup import drop_repeated_lines
from caskmart.llm.near_duplicates import near_duplicates
from caskmart.llm.quality_network import score_quality, train_quality_network
from caskmart.llm.quality_rules import apply_quality_rules
from caskmart.llm.secret_scan import find_secrets
from caskmart.llm.toxic_segments import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}
rng = random.Random(11)


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def edited(words):
    """A copy with some words replaced, dropped or doubled."""
    out = []
    share = rng.choice([0, 0.01, 0.02, 0.05])
    for word in words:
        out += rng.choice([[], ["new"], [word, word]]) if rng.random() < share else [word]
    return out


def test_near_duplicate_groups(spark):
    words = [f"W{i}" for i in range(400)]
    originals = [rng.choices(words, k=rng.choice([3, 5, 30, 120])) for _ in range(25)]
    texts = [" ".join(edited(rng.choice(originals))) for _ in range(150)] + [None, "", " \t", "w1 W2", "W1\nw2"]
    sets = []
    for text in texts:
        found = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, texts)).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("least", [2, 5])
def test_lines_that_documents_share(spark, least):
    lines = ["Menu", " menu\t", "MENÜ", "menü", "", "  ", "a b", "a  b", *(f"line {i}" for i in range(20))]
    texts = [None, "", "\n", *("\n".join(rng.choices(lines, k=rng.randrange(1, 9))) for _ in range(40))]
    keys = [[line.strip(" \t\n\v\f\r").translate(LOWER) for line in (text or "").split("\n")] for text in texts]
    documents = Counter(key for mine in keys for key in set(mine) if key)
    want = {}
    for i, text in enumerate(texts):
        kept = [line for line, key in zip((text or "").split("\n"), keys[i], strict=True) if documents[key] < least]
        want[i] = (len(keys[i]), len(keys[i]) - len(kept), "\n".join(kept))
    found = drop_repeated_lines(frame(spark, texts), min_documents=least).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == want


def test_text_statistics(spark):
    parts = ["a", "é", "b#", "<>", "*$%&|", "中文", "\U0001f600", " ", " ", "\n", "\n", "\t", " "]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(150))]
    want = {}
    for i, text in enumerate(texts):
        text, seen, repeated = text or "", set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        words = WORD.findall(text)
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated)
    found = apply_quality_rules(frame(spark, texts).selectExpr("*", "'h' as source")).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines) for r in found} == want


def test_empty_tables_give_no_rows(spark):
    none = frame(spark, ["x"]).where("doc_id < 0")
    labelled = spark.createDataFrame([], "text string, label int")
    assert not find_secrets(none).collect()
    assert not mark_leaks(none, spark.createDataFrame([(1, "an item")], "item_id long, text string")).collect()
    # Nothing was learned: every text still gets a score.
    texts = frame(spark, ["some words", "", None])
    toxicity = fit_toxicity(labelled)
    assert not score_toxicity(none, toxicity).collect() and score_toxicity(texts, toxicity).where("score < 0.5").count() == 3
    quality = train_quality_network(labelled)
    assert not score_quality(none, quality).collect() and score_quality(texts, quality).where("score between 0 and 1").count() == 3
