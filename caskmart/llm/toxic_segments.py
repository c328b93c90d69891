"""Toxicity: maximal-scoring passages over token log-odds.

Tokens get the log-odds of standing in toxic rather than clean text, smoothed by
a Dirichlet prior and drawn towards zero by their own uncertainty. Tokens that are not
toxic cost a little more than that. One linear scan then finds every maximal passage of a text. A passage counts by how much it exceeds what
the best passage of a clean text of that length reaches by chance, which has an
extreme-value distribution.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskmart.llm.text_arrays import LOWER, SpanHasher, Spans, Texts, blocks, list_column, schema_with

#: Tokens are runs of ASCII letters, digits and all non-ASCII bytes.
BREAKS = np.ones(256, bool)
BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

PASSAGES = "passages array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the telling tokens by sorted hash, below zero for those of clean text; `cost` of any other token.

    `decay` is the rate at which chance passages get rarer with their score."""

    tokens: np.ndarray
    weights: np.ndarray
    cost: float = 0.5
    decay: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def passages(self, texts: Texts) -> tuple[Spans, list[tuple[int, int, int, float]]]:
        """The texts' tokens, and (text, first token, last token, score) of each maximal passage."""
        spans = texts.spans(BREAKS)
        if not len(self.tokens) or not len(spans):
            return spans, []
        hashes = SpanHasher(LOWER[texts.data])(spans.start, spans.end)
        at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
        scores = np.where(self.tokens[at] == hashes, self.weights[at], -self.cost)
        found = []
        for text in np.unique(spans.text[scores > 0]).tolist():
            first = int(spans.first[text])
            found += [(text, first + a, first + b, s) for a, b, s in maximal_segments(scores[first : spans.first[text + 1]])]
        return spans, found

    def evidence(self, texts: Texts) -> tuple[np.ndarray, list[tuple[int, int, int, float]], Spans]:
        """Per text, the sum over its passages of how far each exceeds chance."""
        spans, found = self.passages(texts)
        total = np.zeros(len(texts))
        for text, _, _, score in found:
            total[text] += np.log1p(np.exp(min(self.decay * score, 500)) / (1 + spans.counts[text]))
        return total, found, spans

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.shift, -500, 500)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of a sequence: (first, last, score), in linear time."""
    places = np.flatnonzero(scores > 0)
    weights, total = scores[places], np.cumsum(scores)[places]
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, last run with a lower sum before
    for place, after, weight in zip(places.tolist(), total.tolist(), weights.tolist(), strict=True):
        first, before = place, after - weight
        while True:
            link = len(runs) - 1
            while link >= 0 and runs[link][2] >= before:
                link = runs[link][4]
            if link < 0 or runs[link][3] >= after:
                break
            first, before = runs[link][0], runs[link][2]
            del runs[link:]
        runs.append((first, place, before, after, link))
    return [(first, last, after - before) for first, last, before, after, _ in runs]


def _token_counts(sample: DataFrame) -> DataFrame:
    """(token, toxic, clean): in how many different surroundings each token stands in
    toxic texts, and how often it occurs in clean ones. Copies of a toxic text
    have the same surroundings, so they make no token look toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                spans = texts.spans(BREAKS)
                tokens = SpanHasher(LOWER[texts.data])(spans.start, spans.end)
                toxic = batch["label"].slice(texts.row, len(texts)).to_numpy(zero_copy_only=False)[spans.text] == 1
                near = np.concatenate([[0], tokens, [0]]).astype(np.uint64)
                around = (near[:-2] * np.uint64(3) + near[2:] * np.uint64(5))[toxic]
                clean, n = np.unique(tokens[~toxic], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([tokens[toxic], clean]).view(np.int64)),
                     pa.array(np.concatenate([around.view(np.int64), np.zeros(len(clean), np.int64)])),
                     pa.array(np.concatenate([np.zeros(toxic.sum(), np.int64), n]))], ["token", "around", "clean"])

    seen = sample.mapInArrow(count, "token long, around long, clean long")
    return (seen.groupBy("token", "around").agg(F.sum("clean").alias("clean"), (F.min("clean") == 0).cast("long").alias("toxic"))
            .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def fit_toxicity(sample: DataFrame, *, prior: float = 1.0, errors: float = 2.5, cost: float = 0.5) -> ToxicityModel:
    """Fit on a bounded sample of (text, label), label 1 for toxic.

    A token's weight is its log-odds under a Dirichlet prior of `prior` occurrences a token,
    drawn towards zero by that many standard `errors`. Every token whose weight is not above
    zero costs `cost` more. Without toxic rows nothing scores as toxic."""
    counts = _token_counts(sample)
    size, n_toxic, n_clean = counts.agg(F.count("*"), F.sum("toxic"), F.sum("clean")).first()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), shift=-5.0)
    a, b = F.col("toxic") + prior, F.coalesce("clean", F.lit(0)) + prior
    odds = (F.log(a / (n_toxic + prior * size - a)) - F.log(b / ((n_clean or 0) + prior * size - b)))
    certain = F.signum(odds) * (F.abs(odds) - errors * F.sqrt(1 / a + 1 / b))
    telling = (counts.select("token", F.when(F.signum(odds) * certain > 0, certain).alias("weight"), b.alias("clean"))
               .dropna().orderBy("token").toPandas())  # at most the sample's own tokens
    tokens, weights = telling["token"].to_numpy(np.int64).view(np.uint64), telling["weight"].to_numpy(float)
    order = np.argsort(tokens)
    weights = np.where(weights > 0, weights, weights - cost)[order]
    chance = telling["clean"].to_numpy(float)[order] / ((n_clean or 0) + prior * size)
    model = ToxicityModel(tokens[order], weights, cost, _decay(weights, chance, cost))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([pa.array(model.evidence(texts)[0]), batch["label"].slice(texts.row, len(texts))],
                                                 ["evidence", "label"])

    seen = sample.mapInArrow(measure, "evidence double, label int").toPandas()
    slope, shift = _logistic(seen["evidence"].to_numpy(), seen["label"].to_numpy())
    return replace(model, slope=slope, shift=shift)


def _decay(weights: np.ndarray, chance: np.ndarray, cost: float) -> float:
    """The positive x at which the mean of exp(x * score) over clean tokens is 1."""
    low, high = 0.0, 20.0
    for _ in range(60):
        x = (low + high) / 2
        mean = (chance * np.exp(x * weights)).sum() + max(1 - chance.sum(), 0) * np.exp(-x * cost)
        low, high = (x, high) if mean < 1 else (low, x)
    return max(low, 0.01)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds of y given x, lightly held towards zero."""
    design = np.stack([x, np.ones_like(x)], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        bend = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.clip(np.linalg.solve(bend, design.T @ (y - p) - 0.1 * beta), -2, 2)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `score`, the probability that the whole text is toxic, and `passages`,
    its toxic passages in code points (end exclusive) with their scores.

    Every row gets both; NULL and empty texts have no passages. Columns of those names are replaced."""
    rest = docs.drop("score", "passages")
    names = [*rest.columns, "score", "passages"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                evidence, found, spans = model.evidence(texts)
                text, first, last, value = (np.array(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 4
                points = np.concatenate([[0], np.cumsum(texts.data & 0xC0 != 0x80)]) if found else np.zeros(1, int)
                base = points[texts.offsets[text]] if found else 0
                passages = pa.StructArray.from_arrays(
                    [pa.array((points[spans.start[first]] - base if found else first).astype(np.int32)),
                     pa.array((points[spans.end[last]] - base if found else last).astype(np.int32)), pa.array(value.astype(float))],
                    ["start", "end", "score"])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(texts.row, len(texts)).columns, pa.array(model.probability(evidence)),
                     list_column(passages, np.bincount(text, minlength=len(texts)))], names)

    return rest.mapInArrow(score, schema_with(rest, f"score double, {PASSAGES}"))
