"""The secret scan against plain regular expressions. All secrets here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

from caskmart.llm.secret_scan import BASE_KINDS, find_secrets

PLAIN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PARTS = ["password", "Secret", "api_key", "APIKEY", "token", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH12345678", "AKIAAKIA", "0a1b2c3d4e5f",
         "deadbeef", "é", "\n", "x", "eyJ", ".", "hunter22", "-"]


def test_base_kinds_equal_plain_patterns(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(1500)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in find_secrets(docs).collect():
        expected = sorted((m.start(), BASE_KINDS.index(kind), m.end()) for kind, (pattern, holds) in PLAIN.items()
                          for m in re.finditer(pattern, row.text or "", re.ASCII) if holds(m))
        assert [(s.start, BASE_KINDS.index(s.kind), s.end) for s in row.spans if s.kind in BASE_KINDS] == expected, row.text


def test_token_starts_without_end_take_linear_time(spark):
    docs = spark.createDataFrame([(1, "eyJ" * 350_000), (2, "eyJ." * 250_000)], "doc_id int, text string").coalesce(1)
    find_secrets(docs.limit(0)).collect()
    began = time.perf_counter()
    assert [r.spans for r in find_secrets(docs).select("spans").collect()] == [[], []]
    assert time.perf_counter() - began < 15
