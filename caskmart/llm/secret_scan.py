"""Secret scan: keywords first, then anchored patterns where one stands, then checksums.

One pass of an Aho-Corasick automaton finds the keywords that every secret of a
known form starts with. The patterns are tried only at those places. Long hex
strings have no keyword: three hex digits in a row among every eighth byte show
where one can be. Tokens that carry a checksum must have it right.
"""

from __future__ import annotations

import base64
import binascii
import functools
import json
import re
import zlib
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskmart.llm.text_arrays import LOWER, Texts, blocks, byte_table, list_column, schema_with

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX = byte_table(b"0123456789abcdef")
HEX_RUN = re.compile(rb"[0-9a-f]+")
TOKEN_RUN = re.compile(rb"eyJ[A-Za-z0-9_-]*")


def _crc_suffix(match: re.Match) -> bool:
    """The token's last six characters are the CRC-32 of the thirty before, in base 62."""
    body, suffix = match[1][:-6], match[1][-6:]
    crc, digits = zlib.crc32(body), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits.encode() == suffix


def _json_header(match: re.Match) -> bool:
    """The token's first part decodes to a JSON object that names its algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(match[1] + b"=" * (-len(match[1]) % 4)))
    except (binascii.Error, ValueError):
        return False
    return isinstance(header, dict) and "alg" in header


#: Kind: the keywords (lower case) that a match starts with, its pattern, and what a match must fulfil.
KINDS: dict[str, tuple[list[str], re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (["password", "passwd", "secret", "token", "api_key", "apikey"],
               re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
               lambda m: len(m[1]) >= 6),
    "access": (["akia"], re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": ([], HEX_RUN, lambda m: len(m[0]) >= 24),
    "hosting": (["ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"],
                re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _crc_suffix),
    "web_token": (["eyj"], re.compile(rb"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), _json_header),
    "private_key": (["-----begin "], re.compile(rb"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )*PRIVATE KEY-----"),
                    lambda m: True),
}
BASE_KINDS = ["assign", "access", "hex"]
SPANS = "spans array<struct<kind: string, start: int, end: int>>"


@functools.cache
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (words, _, _) in KINDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _hex_places(data: np.ndarray) -> np.ndarray:
    """A place inside each run of 24 or more hex digits, and few others."""
    seen = HEX[data[7::8]]
    return np.flatnonzero(seen[:-2] & seen[1:-1] & seen[2:]) * 8 + 7


def secrets_in(texts: Texts) -> list[tuple[int, int, int, int]]:
    """(text, start, kind's number, end) of each secret, in bytes of the block, sorted.

    Matches of a kind never overlap; the leftmost counts, also where its check fails."""
    data = texts.data.tobytes()
    numbers = {kind: i for i, kind in enumerate(KINDS)}
    # As Latin-1, one character is one byte and offsets stay.
    places = [(end - size + 1, kind) for end, (kind, size) in _keywords().iter(LOWER[texts.data].tobytes().decode("latin-1"))]
    for place in _hex_places(texts.data).tolist():
        places.append((place, "hex"))
    places.sort()
    after = dict.fromkeys(KINDS, 0)
    found = []
    owners = np.searchsorted(texts.offsets, [p for p, _ in places], "right") - 1
    for (place, kind), text in zip(places, owners.tolist(), strict=True):
        if place < after[kind]:
            continue
        _, pattern, holds = KINDS[kind]
        if kind == "hex":
            low = max(after[kind], int(texts.offsets[text]))
            while place > low and HEX[data[place - 1]]:
                place -= 1
        match = pattern.match(data, place, int(texts.offsets[text + 1]))
        if match:
            after[kind] = match.end()
            if holds(match):
                found.append((text, match.start(), numbers[kind], match.end()))
        elif kind == "web_token" and (run := TOKEN_RUN.match(data, place, int(texts.offsets[text + 1]))):
            after[kind] = run.end()  # every start in this run ends at the same place, and so fails too
    return sorted(found)


def find_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with `spans`: each secret of the whole text with its kind, start and end in
    code points (end exclusive), by start and then kind in the order of KINDS.

    Every row gets a list; NULL and empty texts an empty one. A column `spans` is replaced."""
    rest = docs.drop("spans")
    kinds, names = np.array(list(KINDS)), [*rest.columns, "spans"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                text, start, kind, end = np.array(secrets_in(texts), int).reshape(-1, 4).T
                points = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)]) if len(text) else np.zeros(1, int)
                base = points[texts.offsets[text]] if len(text) else 0
                start, end = ((points[x] - base if len(text) else x).astype(np.int32) for x in (start, end))
                spans = pa.StructArray.from_arrays([pa.array(kinds[kind], pa.string()), pa.array(start), pa.array(end)], ["kind", "start", "end"])
                per_text = list_column(spans, np.bincount(text, minlength=len(texts)))
                yield pa.RecordBatch.from_arrays([*batch.slice(texts.row, len(texts)).columns, per_text], names)

    return rest.mapInArrow(scan, schema_with(rest, SPANS))
