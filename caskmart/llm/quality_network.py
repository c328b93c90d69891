"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

A text is cut into overlapping chunks that cover it whole. Learned filters slide
over a chunk's bytes; the largest response of each filter in the chunk goes
through a small dense layer to the chunk's log-odds, and the document's
probability comes from the mean over its chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskmart.llm.text_arrays import Texts, blocks, schema_with

WIDTH, STEP = 8, 2  # bytes that a filter sees, and from one position to the next
HALF = 128  # a chunk is two neighbouring halves, so that chunks overlap by one half


@dataclass
class ByteNetwork:
    """filters[j, b] has each filter's weight for byte b at its j-th place."""

    filters: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def fresh(n_filters: int, n_hidden: int, rng: np.random.Generator) -> ByteNetwork:
        def draw(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return ByteNetwork(draw(WIDTH, 256, n_filters, scale=0.3), np.zeros(n_filters, np.float32),
                           draw(n_filters, n_hidden, scale=n_filters**-0.5), np.zeros(n_hidden, np.float32),
                           draw(n_hidden, scale=n_hidden**-0.5), np.zeros((), np.float32))

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's response at every STEP-th byte; `data` has WIDTH - STEP bytes more than these cover."""
        n = (len(data) - WIDTH + STEP) // STEP
        total = self.filters[0][data[: n * STEP : STEP]]
        for j in range(1, WIDTH):
            total += self.filters[j][data[j : j + (n - 1) * STEP + 1 : STEP]]
        return total

    def log_odds(self, pooled: np.ndarray) -> np.ndarray:
        """Of each chunk, from its largest responses."""
        features = np.maximum(pooled + self.bias, 0)
        return np.maximum(features @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def score(self, texts: Texts) -> np.ndarray:
        """Probability of label 1 for each text; an empty text has one chunk of zero bytes."""
        sizes = np.diff(texts.offsets)
        halves = np.maximum(-(-sizes // HALF), 2)
        first = np.concatenate([[0], np.cumsum(halves)])
        padded = np.zeros(first[-1] * HALF + WIDTH - STEP, np.uint8)
        to = np.repeat(first[:-1] * HALF - texts.offsets[:-1], sizes)
        padded[np.arange(len(texts.data)) + to] = texts.data
        # A stretch at a time, so that a very long text needs little memory.
        stretches = [padded[at * HALF : min(at + 1024, first[-1]) * HALF + WIDTH - STEP] for at in range(0, first[-1], 1024)]
        peak = np.concatenate([self.responses(x).reshape(len(x) // HALF, HALF // STEP, -1).max(1) for x in stretches])
        chunks = self.log_odds(np.maximum(peak[:-1], peak[1:]))
        inside = np.ones(first[-1], np.float64)
        inside[first[1:] - 1] = 0  # the last half of a text and the first of the next are no chunk
        sums = np.add.reduceat(np.append(chunks, 0) * inside, first[:-1])
        return 1 / (1 + np.exp(-sums / (halves - 1)))


def chunks_of(texts: Texts, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` chunks of each text, evenly spread over it, and their text's number.

    Each text adds its beginning, cut to between 16 and 255 bytes, so that short
    texts are judged by what they say and not by the padding behind it."""
    out, owner = [], []
    for i in range(len(texts)):
        data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
        n = max(-(-len(data) // HALF) - 1, 1)
        data = np.pad(data, (0, (n + 1) * HALF + WIDTH - STEP - len(data)))
        for k in np.unique(np.linspace(0, n - 1, min(n, most)).astype(int)):
            out.append(data[k * HALF : (k + 2) * HALF + WIDTH - STEP])
            owner.append(i)
        begin = data[: 2 * HALF + WIDTH - STEP].copy()
        begin[16 + 37 * int(texts.offsets[i + 1]) % 240 :] = 0
        out.append(begin)
        owner.append(i)
    return np.array(out), np.array(owner)


def fit(chunks: np.ndarray, labels: np.ndarray, *, n_filters: int = 32, n_hidden: int = 16, epochs: int = 6,
        batch: int = 256, rate: float = 0.004, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on chunks that carry their document's label. Only the place of
    a filter's largest response gets its gradient."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork.fresh(n_filters, n_hidden, rng)
    names = ["filters", "bias", "hidden", "hidden_bias", "out", "out_bias"]
    moments = {k: [np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))] for k in names}
    places = 2 * HALF // STEP
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(chunks))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, y = chunks[rows], labels[rows]
            z = net.filters[0][x[:, : places * STEP : STEP]]
            for j in range(1, WIDTH):
                z += net.filters[j][x[:, j : j + (places - 1) * STEP + 1 : STEP]]
            where = z.argmax(1)
            f = np.maximum(np.take_along_axis(z, where[:, None], 1)[:, 0] + net.bias, 0)
            h = np.maximum(f @ net.hidden + net.hidden_bias, 0)
            p = 1 / (1 + np.exp(-(h @ net.out + net.out_bias)))
            d_out = ((p - y) / len(rows)).astype(np.float32)
            d_h = d_out[:, None] * net.out * (h > 0)
            d_f = d_h @ net.hidden.T * (f > 0)
            d_filters = np.zeros_like(net.filters)
            each = np.broadcast_to(np.arange(n_filters), where.shape)
            for j in range(WIDTH):
                np.add.at(d_filters[j], (np.take_along_axis(x, where * STEP + j, 1), each), d_f)
            slopes = {"filters": d_filters, "bias": d_f.sum(0), "hidden": f.T @ d_h, "hidden_bias": d_h.sum(0),
                      "out": h.T @ d_out, "out_bias": d_out.sum()}
            step += 1
            for k in names:
                m, v = moments[k]
                m += 0.1 * (slopes[k] - m)
                v += 0.001 * (slopes[k] ** 2 - v)
                change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                setattr(net, k, (getattr(net, k) - change).astype(np.float32))
    return net


def train_quality_network(sample: DataFrame, *, chunks_per_text: int = 6) -> ByteNetwork:
    """Fit on a bounded sample of (text, label); executors cut the chunks, so a
    long text sends no more than `chunks_per_text` of them.

    Without rows, every text scores 0.5."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in blocks(batch["text"]):
                chunks, owner = chunks_of(texts, chunks_per_text)
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in chunks], pa.binary()),
                                                  batch["label"].slice(texts.row).take(pa.array(owner))], ["chunk", "label"])

    rows = sample.mapInArrow(cut, "chunk binary, label int").toArrow()
    if not len(rows):
        net = ByteNetwork.fresh(1, 1, np.random.default_rng(0))
        net.out[:] = 0
        return net
    # In a fixed order, whatever order the tasks ended in.
    rows = rows.sort_by([("chunk", "ascending"), ("label", "ascending")])
    chunks = np.frombuffer(b"".join(rows["chunk"].to_pylist()), np.uint8).reshape(len(rows), -1)
    return fit(chunks, rows["label"].to_numpy().astype(np.float32))


def score_quality(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """`docs` with a column `score`: the probability that the whole text deserves label 1.

    Every row gets one; NULL scores as the empty text. A column named `score` is replaced."""
    rest = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.score(texts) for texts in blocks(batch["text"], 1 << 18)]
            if scores:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return rest.mapInArrow(score, schema_with(rest, "score double"))
