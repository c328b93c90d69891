"""Periodic runs: stretches of words that repeat one block again and again, and texts without the repeats.

Every text gets an enhanced suffix array over its words. Two suffixes that start p words
apart and agree on exactly p words mark the last square of a run of period p. Such pairs
are found from the LCP intervals: of the two parts of an interval of depth p, each suffix
of the smaller one looks up whether the suffix p words before or after it lies in the
other. Squares are then rotated to the left as far as they go, which gives whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskmart.llm.text_arrays import SPACE, SpanHasher, Texts, blocks, list_column, mixed, schema_with

RUNS = "runs array<struct<start: long, length: long, period: long>>"


class SuffixArray:
    """Suffixes of a sequence in order, with ranks by their first 1, 2, 4, ... symbols.

    These ranks tell in one step whether two stretches are equal. `order[i]` is the i-th
    suffix, `place` its inverse, and `common[i]` counts the symbols that suffixes i - 1 and i share."""

    def __init__(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        self.order = np.argsort(symbols, kind="stable")
        slots = np.arange(n)
        rank = np.full(n + 1, -1)
        self._rank(rank, slots, self.order, symbols[self.order])
        self.ranks = [rank]
        while True:
            sorted_ranks = rank[self.order]
            shared = np.zeros(n + 1, bool)
            shared[1:-1] = sorted_ranks[1:] == sorted_ranks[:-1]
            slots = np.flatnonzero(shared[1:] | shared[:-1])
            if not len(slots):
                break
            # Only suffixes that still share a rank are sorted again, by twice as many symbols.
            suffixes, step = self.order[slots], 1 << len(self.ranks) - 1
            keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + step, n)] + 1
            new = np.argsort(keys, kind="stable")
            rank = rank.copy()
            self.order[slots] = suffixes[new]
            self._rank(rank, slots, suffixes[new], keys[new])
            self.ranks.append(rank)
        self.place = rank[:n]
        self.common = np.zeros(n + 1, int)
        a, b = self.order[:-1].copy(), self.order[1:].copy()
        for k in reversed(range(len(self.ranks) - 1)):
            same = np.where(self.ranks[k][a] == self.ranks[k][b], 1 << k, 0)
            self.common[1:n] += same
            a += same
            b += same

    @staticmethod
    def _rank(rank: np.ndarray, slots: np.ndarray, suffixes: np.ndarray, keys: np.ndarray) -> None:
        """Rank sorted suffixes by the first slot among those with the same key."""
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[suffixes] = np.maximum.accumulate(np.where(new, slots, 0))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches of this length (1 or more) at a and b are equal."""
        level = np.frexp(length)[1] - 1
        known = level < len(self.ranks)
        out = np.zeros(len(a), bool)
        for k in np.unique(level[known]):
            at = np.flatnonzero(level == k)
            rank, rest = self.ranks[k], length[at] - (1 << int(k))
            out[at] = (rank[a[at]] == rank[b[at]]) & (rank[a[at] + rest] == rank[b[at] + rest])
        return out

    def intervals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(low, middle, high) of each LCP interval of depth 1 or more: its parts are low to middle and middle to high.

        An interval with several children is met once for each boundary between them."""
        common = self.common.tolist()
        low, high, waiting = [0] * len(common), [0] * len(common), [0]
        for i in range(1, len(common)):
            depth = common[i]
            while common[waiting[-1]] > depth:
                high[waiting.pop()] = i
            low[i] = waiting[-1]
            if depth:
                waiting.append(i)
            else:
                waiting = [i]
        middle = np.flatnonzero(self.common)
        return np.array(low)[middle], middle, np.array(high)[middle]


def last_squares(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """(end, period) of each square that the symbol after it doesn't continue."""
    low, middle, high = suffixes.intervals()
    left = middle - low <= high - middle
    start, stop = np.where(left, low, middle), np.where(left, middle, high)
    other, other_stop = np.where(left, middle, low), np.where(left, high, middle)
    size = stop - start
    member = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
    suffix, depth = suffixes.order[member], np.repeat(suffixes.common[middle], size)
    other, other_stop = np.repeat(other, size), np.repeat(other_stop, size)
    ends, periods, n = [], [], len(suffixes.order)
    for partner, later in ((suffix + depth, 2 * depth), (suffix - depth, depth)):
        inside = np.flatnonzero((partner >= 0) & (partner < n))
        place = suffixes.place[partner[inside]]
        inside = inside[(place >= other[inside]) & (place < other_stop[inside])]
        ends.append(suffix[inside] + later[inside])
        periods.append(depth[inside])
    return np.concatenate(ends), np.concatenate(periods)


def runs_of(symbols: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """Rows (start, length, smallest period) of the runs that repeat their period this often, by start and period."""
    if not len(symbols):
        return np.zeros((0, 3), int)
    suffixes = SuffixArray(symbols)
    end, period = last_squares(suffixes)
    least = end - min_exponent * period
    enough = np.flatnonzero(least >= 0)
    end, period, least = end[enough], period[enough], least[enough]
    enough = suffixes.equal(least, least + period, end - period - least)
    end, period, high = end[enough], period[enough], least[enough]
    low = np.zeros_like(high)
    while (low < high).any():  # rotate to the left: the first start from which the period holds
        start = (low + high) // 2
        holds = suffixes.equal(start, start + period, end - period - start)
        low, high = np.where(holds, low, np.minimum(start + 1, high)), np.where(holds, start, high)
    order = np.lexsort((period, end, high))
    start, end, period = high[order], end[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])  # the others have multiples of the smallest period
    new &= end - start >= min_length
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return np.stack([start, end - start, period], axis=1)[order]


def _word_runs(texts: Texts, min_length: int, min_exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' runs, each with its text, and where each text's words begin."""
    words = texts.spans(SPACE)
    # No two texts share a symbol, so nothing goes on from one into the next.
    symbols = SpanHasher(texts.data)(words.start, words.end) ^ mixed(words.text.astype(np.uint64) + np.uint64(1))
    runs = runs_of(np.unique(symbols, return_inverse=True)[1], min_length, min_exponent)
    return runs, np.searchsorted(words.first, runs[:, 0], "right") - 1, words.first


def periodic_runs(docs: DataFrame, *, min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """`docs` with `runs` and `collapsed`; columns of these names are replaced.

    A run is a stretch of at least `min_length` words that repeats its smallest period at least
    `min_exponent` times, and that no neighbouring word continues. `runs` lists them by start
    and period, in word numbers from 0. `collapsed` holds the words, joined by one space, without
    those that a run repeats: of each run the first period stays, unless another run repeats it.
    Words end at white space and are compared byte by byte. Texts are judged whole and one by
    one, however long; NULL and empty ones have no runs and an empty `collapsed`.
    """
    rest = docs.drop("runs", "collapsed")
    names = [*rest.columns, "runs", "collapsed"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                runs, owner, first = _word_runs(texts, min_length, min_exponent)
                repeats = np.zeros(first[-1] + 1, int)
                np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
                kept, data = np.cumsum(repeats) == 0, texts.data.tobytes()
                collapsed = [data[a:b].split() for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist(), strict=True)]
                for text in np.unique(owner).tolist():
                    collapsed[text] = list(compress(collapsed[text], kept[first[text] : first[text + 1]].tolist()))
                start = runs[:, 0] - first[owner]
                spans = pa.StructArray.from_arrays([pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(texts.row, len(texts)).columns, list_column(spans, np.bincount(owner, minlength=len(texts))),
                     pa.array([b" ".join(words) for words in collapsed], pa.binary()).cast(pa.string())], names)

    return rest.mapInArrow(find, schema_with(rest, f"{RUNS}, collapsed string"))
