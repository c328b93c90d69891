"""Benchmark decontamination: documents that contain a benchmark item, also with edits.

The words of short windows take a random walk (the CGK embedding): at each step a
random bit of the current word decides whether to move on. Two windows a few
edits apart soon walk in step again, so their walks agree in most places. Samples
of these places are the hash keys; several walks with samples of their own give
the recall. Windows of an item start at every word, those of a document at every
few words, so an item's copy always has a pair that starts alike. Each find is
verified by the exact edit distance between the item and the best part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskmart.llm.text_arrays import LOWER, SpanHasher, Texts, blocks, list_column, mixed, schema_with
from caskmart.llm.toxic_segments import BREAKS

WALKS, SAMPLES = 8, 4
_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 1 << 63, (WALKS, SAMPLES + 1), np.int64).astype(np.uint64) | np.uint64(1)
_DRAWS = _random.random((WALKS, SAMPLES))


def window_shape(n_words: int) -> tuple[int, int]:
    """(size, step) of the windows that find items of this length: one always lies within the item."""
    size = 8 if n_words > 10 else (n_words + 1) // 2
    return size, min(4, n_words - size + 1)


def walk_keys(words: np.ndarray, starts: np.ndarray, size: int, walk: int) -> np.ndarray:
    """The hash key of each window of `size` words under one random walk."""
    bits = mixed(words * _FACTORS[walk, -1])
    sampled = np.sort((_DRAWS[walk] * 2 * size).astype(int))
    at, last, keys = starts.copy(), starts + size - 1, np.zeros(len(starts), np.uint64)
    for step in range(sampled[-1] + 1):
        for k in np.flatnonzero(sampled == step):
            keys += words[at] * _FACTORS[walk, k]
        at += ((bits[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(at.dtype)
        np.minimum(at, last, out=at)
    return mixed(keys)


def words_of(texts: Texts) -> tuple[np.ndarray, object]:
    spans = texts.spans(BREAKS)
    return SpanHasher(LOWER[texts.data])(spans.start, spans.end), spans


def best_part(item: np.ndarray, region: np.ndarray) -> tuple[int, int]:
    """(edits, end) of the part of `region` that is nearest to the whole item by edit distance on words."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, int)
    for word in item:
        below = row + 1
        below[1:] = np.minimum(below[1:], row[:-1] + (region != word))
        row = np.minimum.accumulate(below - places) + places
    end = int(row.argmin())
    return int(row[end]), end


@dataclass
class ItemIndex:
    """By window shape, the items' windows: for each walk the sorted keys with item, offset and words."""

    items: list[np.ndarray]
    shapes: dict[tuple[int, int], list[tuple[np.ndarray, ...]]]
    similarity: float

    @staticmethod
    def of(texts: pa.Array, similarity: float) -> ItemIndex:
        items = []
        for block in blocks(texts):
            words, spans = words_of(block)
            items += [words[a:b] for a, b in zip(spans.first[:-1], spans.first[1:], strict=True)]
        shapes: dict[tuple[int, int], list] = {}
        for shape in {window_shape(len(x)) for x in items if len(x)}:
            chosen = [i for i, x in enumerate(items) if len(x) and window_shape(len(x)) == shape]
            starts = [np.arange(len(items[i]) - shape[0] + 1) for i in chosen]
            base = np.cumsum([0, *(len(items[i]) for i in chosen)])[:-1]
            words = np.concatenate([items[i] for i in chosen])
            at = np.concatenate([s + b for s, b in zip(starts, base, strict=True)])
            owner, offset = np.repeat(chosen, [len(s) for s in starts]), np.concatenate(starts)
            shapes[shape] = []
            for walk in range(WALKS):
                keys = walk_keys(words, at, shape[0], walk)
                order = np.argsort(keys)
                shapes[shape].append((keys[order], owner[order], offset[order], words[at[order, None] + np.arange(shape[0])]))
        return ItemIndex(items, shapes, similarity)

    def proposals(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (text, item, place of the item's first word) that windows with a shared key propose.

        Windows of frequent words can share a key by chance; more than half of their words must be the same."""
        found = []
        for (size, step), walks in self.shapes.items():
            counts = np.maximum(-(-(np.diff(first) - size + 1) // step), 0)
            text = np.repeat(np.arange(len(counts)), counts)
            begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
            starts = (np.arange(len(text)) - begin[text]) * step + first[text]
            for walk, (keys, owner, offset, content) in enumerate(walks):
                mine = walk_keys(words, starts, size, walk)
                seen = np.zeros(1 << 20, bool)
                seen[keys & np.uint64(0xFFFFF)] = True
                maybe = np.flatnonzero(seen[mine & np.uint64(0xFFFFF)])
                low, high = (np.searchsorted(keys, mine[maybe], side) for side in ("left", "right"))
                n = high - low
                hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                window = np.repeat(maybe, n)
                here = words[starts[window, None] + np.arange(size)]
                alike = 2 * (content[hit][:, :, None] == here[:, None, :]).any(2).sum(1) > size
                window, hit = window[alike], hit[alike]
                found.append(np.stack([text[window], owner[hit], starts[window] - offset[hit]], 1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), int)

    def leaks(self, texts: Texts) -> list[tuple[int, int, int, int, int]]:
        """(text, item, first byte, end byte, edits) of each item's best part in each text, if near enough."""
        words, spans = words_of(texts)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        done = (-1, -1, -1)
        for text, item, place in self.proposals(words, spans.first).tolist():
            wanted = self.items[item]
            most = int(len(wanted) * (1 - self.similarity) + 1e-9)
            if (text, item) == done[:2] and place <= done[2] or best.get((text, item), (1,))[0] == 0:
                continue  # lies in the region that was just searched
            slack = 2 * most + 4
            low, high = max(place - slack, spans.first[text]), min(place + len(wanted) + 2 * slack, spans.first[text + 1])
            done = (text, item, place + slack)
            region = words[low:high]
            if np.isin(wanted, region).sum() < len(wanted) - most:
                continue
            edits, end = best_part(wanted, region)
            if edits <= min(most, best.get((text, item), (most,))[0]):
                start = end - best_part(wanted[::-1], region[:end][::-1])[1]
                best[text, item] = (edits, low + start, low + end)
        return [(text, item, int(spans.start[a]), int(spans.end[b - 1]), edits) for (text, item), (edits, a, b) in sorted(best.items())]


def mark_leaks(docs: DataFrame, benchmark: DataFrame, *, similarity: float = 0.8) -> DataFrame:
    """`docs` with `leaks`: the items of `benchmark` (item_id, text) that its whole text contains.

    An item is contained if some part of the text is at most (1 - similarity) times
    the item's words in edits away from it; words have neither case nor punctuation.
    Each leak has the item's id, the part's start and end in code points (end
    exclusive) and its edits; each item is named once a text, at its best part.
    Items without words, NULL too, are in no text. Every row stays; NULL has no
    leaks. A column `leaks` is replaced. The items and their index go to every
    task (about 10 KB an item), so a benchmark of very many items is best given in parts.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    rest = docs.drop("leaks")
    names = [*rest.columns, "leaks"]
    schema = schema_with(rest, f"leaks array<struct<item_id: {kind}, start: int, end: int, edits: int>>")

    items = benchmark.select("item_id", "text").where("text is not null").toArrow()
    ids = items["item_id"].combine_chunks()
    index = ItemIndex.of(items["text"].combine_chunks(), similarity)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                text, item, start, end, edits = np.array(index.leaks(texts), int).reshape(-1, 5).T
                points = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)]).astype(np.int32)
                base = points[texts.offsets[text]]
                leaks = pa.StructArray.from_arrays([ids.take(pa.array(item)), pa.array(points[start] - base), pa.array(points[end] - base),
                                                    pa.array(edits.astype(np.int32))], ["item_id", "start", "end", "edits"])
                per_text = list_column(leaks, np.bincount(text, minlength=len(texts)))
                yield pa.RecordBatch.from_arrays([*batch.slice(texts.row, len(texts)).columns, per_text], names)

    return rest.mapInArrow(search, schema)
