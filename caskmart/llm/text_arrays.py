"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

Operators receive Arrow batches from Spark and read the text column's buffer
in place: no Python string is made for a text or a word. NULL reads as the
empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_table(members: bytes) -> np.ndarray:
    """True at each byte value in `members`."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACE = byte_table(b" \t\n\v\f\r")
SAME = np.arange(256, dtype=np.uint8)
LOWER = SAME.copy()
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's information over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> _Powers:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self


_powers = _Powers()


class SpanHasher:
    """Hashes of any spans of one sequence; equal content gives equal hashes wherever it stands."""

    def __init__(self, values: np.ndarray) -> None:
        self.down = _powers.upto(len(values) + 1).down
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers.up[: len(values)], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[end] - self.prefix[start]) * self.down[start])


@dataclass
class Texts:
    """Some texts side by side: text i is data[offsets[i]:offsets[i + 1]]."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, breaks: np.ndarray) -> Spans:
        """Longest runs of bytes outside `breaks` (a table over byte values), within texts."""
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(breaks[self.data], out=inside[1:-1])
        edge = inside[1:] != inside[:-1]
        cuts = self.offsets[1:-1]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a run that goes on in the next text
        start = np.flatnonzero(edge)
        if len(cuts):
            start = np.sort(np.concatenate([start, np.repeat(np.unique(cuts), 2)]))
        start, end = start[::2], start[1::2]
        return Spans(start, end, np.searchsorted(start, self.offsets))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Count of True per text, given one flag a byte."""
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[self.offsets])


@dataclass
class Spans:
    """Runs of bytes in text order; text i has numbers first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """Each run's text number."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value a run, per text."""
        return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[self.first])


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's texts in order, as many at a time as fit in `max_bytes`; a longer text comes alone."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield Texts(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def repeated(keys: np.ndarray) -> np.ndarray:
    """True at each key that occurs more than once."""
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.empty(len(keys), bool)
    out[order] = same[1:] | same[:-1]
    return out


def list_column(values: pa.Array | np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column whose lists take `counts` values each, in order."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def schema_with(rows: DataFrame, more: str) -> StructType:
    """The frame's schema followed by further columns."""
    return StructType([*rows.schema, *StructType.fromDDL(more)])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Batches sorted by an integer key, cut so that no group is split, and where each group begins and the last one ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[0][key][0].as_py() != keys[0]):
            first = int(np.searchsorted(keys, held[0][key][0].as_py(), "right"))
            yield _grouped(pa.Table.from_batches([*held, batch.slice(0, first)]), key)
            held = []
            if first < last:
                yield _grouped(pa.Table.from_batches([batch.slice(first, last - first)]), key)
            last = max(first, last)
        elif last:
            yield _grouped(pa.Table.from_batches([batch.slice(0, last)]), key)
        if last < len(batch):
            held.append(batch.slice(last))
    if held:
        yield _grouped(pa.Table.from_batches(held), key)


def _grouped(rows: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = rows[key].to_numpy()
    return rows, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def fixed_width(column: pa.ChunkedArray, dtype: type, width: int) -> np.ndarray:
    """A binary column whose values all hold `width` items, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width)
