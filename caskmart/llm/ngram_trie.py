"""Language-model scoring with an n-gram trie in compact, memory-mapped levels.

The model predicts each token from the tokens before it. Contexts of every length up
to `order - 1` weigh in by how often training has them, longer ones more, and the
token's own probability weighs as much as `prior` occurrences:

    p(w | h) = (sum of weight[k] * count(h[k] w) + prior * p(w)) / (sum of weight[k] * count(h[k]) + prior)

where h[k] are the k tokens before w. Above the line stand n-grams that end with w, below
it those that end with the token before, which are what is known once that token has been
looked up. Tokens can therefore be dealt to shards by hash: a shard builds the trie
of the n-grams that end with its tokens, read backwards, and answers every document's
questions about them; a document's score is the sum.

Frequent n-grams would make some shards large. They are few by definition, so their
counts go to every task, and their occurrences are dealt out by one more token before.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskmart.llm.text_arrays import LOWER, SPACE, SpanHasher, Texts, blocks, list_column, mixed, whole_groups
from caskmart.session import shared_dir

#: Stand for the begin and the end of a text.
BEGIN, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
ORDER = 4
SHARD_TOKENS = 1_500_000
#: An n-gram is frequent if it would fill this share of a shard.
FREQUENT_IN_SHARD = 1 / 4
#: Tokens that are sent between tasks as 16 bits, at most; others as their hash.
CODED = (1 << 16) - 2
BLOCK_BYTES = 8 << 20
#: Questions looked up at once: few enough for the processor's cache.
LOOKUPS = 1 << 15


def mapped(values: np.ndarray) -> np.ndarray:
    """A read-only copy in a nameless temporary file, which the system can page out."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(values.data)
        file.flush()
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), values.dtype)


def _select(words: np.ndarray, ranks: np.ndarray, i: np.ndarray, flip: np.uint64) -> np.ndarray:
    """Position of the i-th set bit (of the i-th clear one if `flip` is all ones); `ranks` counts them up to each word's end."""
    at = np.searchsorted(ranks, i, "right")
    word = words[at] ^ flip
    left = i + np.bitwise_count(word) - ranks[at]
    bit = np.zeros(len(i), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        n = np.bitwise_count(word & np.uint64((1 << width) - 1))
        up = left >= n
        left -= n * up
        step = up * np.uint64(width)
        word >>= step
        bit += step
    return (at.astype(np.uint64) << np.uint64(6)) + bit


class EliasFano:
    """A rising sequence of integers, read and searched as it is stored.

    Each value's low bits fill one, two or four bytes. The high bits are in unary: a set bit for
    each value, a clear one wherever they grow by one. That makes about two bits a value."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.uint64, copy=False)
        self.n = len(values)
        most = int(values[-1]) if self.n else 0
        low = next((x for x in (np.uint8, np.uint16) if most // max(self.n, 1) < 4 << 8 * x().nbytes), np.uint32)
        self.shift = np.uint64(8 * low().nbytes)
        self.low = mapped(values.astype(low))
        self.highest = np.uint64(most) >> self.shift
        bits = np.zeros((self.n + int(self.highest) + 2 + 63) // 64 * 64, bool)
        place = values >> self.shift
        place += np.arange(self.n, dtype=np.uint64)
        bits[place] = True
        del place
        self.high = mapped(np.packbits(bits, bitorder="little").view(np.uint64))
        self.ones = np.cumsum(np.bitwise_count(self.high), dtype=np.uint64)
        self.zeros = np.arange(64, len(bits) + 64, 64, dtype=np.uint64) - self.ones

    def at(self, i: np.ndarray) -> np.ndarray:
        """The i-th values."""
        i = i.astype(np.uint64)
        return (_select(self.high, self.ones, i, np.uint64(0)) - i << self.shift) | self.low[i]

    def find(self, values: np.ndarray) -> np.ndarray:
        """Each value's place in the sequence, -1 if it isn't there: a scan of those with the same high bits."""
        found = np.full(len(values), -1)
        if not self.n:
            return found
        high = np.minimum(values >> self.shift, self.highest + np.uint64(1))
        low = values.astype(self.low.dtype)
        bit = np.where(high > 0, _select(self.high, self.zeros, np.maximum(high, np.uint64(1)) - np.uint64(1), ~np.uint64(0)) + np.uint64(1), np.uint64(0))
        open_ = np.arange(len(values))
        while len(open_):
            here = (self.high[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            open_, bit, high, low = open_[here], bit[here], high[here], low[here]
            place = bit - high
            value = self.low[place]
            same = value == low
            found[open_[same]] = place[same]
            more = value < low
            open_, bit, high, low = open_[more], bit[more] + np.uint64(1), high[more], low[more]
        return found

    def decoded(self) -> np.ndarray:
        return self.at(np.arange(self.n))


class Level:
    """One level of a trie: below each node of the level above, the tokens seen before it, with a quantised value each.

    `pointers` say where a node's successors begin. A successor is stored as that place plus its token's
    hash as a fraction of the node's successors, so that values rise evenly and few share their high bits."""

    def __init__(self, n_above: int, above: np.ndarray, token: np.ndarray) -> None:
        """From each occurrence's node in the level above and 32-bit token hash."""
        # In place as far as possible: these are the largest arrays of a task.
        pairs = above.astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= token
        pairs.sort()
        head = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
        #: How often each node occurs, and the node above it; needed to set values.
        self.counts = np.diff(np.append(head, len(pairs))).astype(np.int32)
        pairs = pairs[head]
        del head
        self.above = (pairs >> np.uint64(32)).astype(np.int32)
        width = np.bincount(self.above, minlength=n_above).astype(np.uint64)
        starts = np.concatenate([np.zeros(1, np.uint64), np.cumsum(width)])
        self.pointers = EliasFano(starts)
        pairs &= np.uint64(0xFFFFFFFF)
        pairs *= width[self.above]
        pairs += starts[self.above] << np.uint64(32)
        self.tokens = EliasFano(pairs)

    def set_values(self, values: np.ndarray) -> None:
        self.least, most = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
        self.step = (most - self.least) / 65535 or 1.0
        self.codes = mapped(np.rint((values - self.least) / self.step).astype(np.uint16))

    def find(self, above: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The node of each token below a node of the level above, -1 if there is none."""
        start = self.pointers.at(above)
        width = self.pointers.at(above + 1) - start
        return np.where(width > 0, self.tokens.find((start << np.uint64(32)) + token * width), -1)

    def value(self, node: np.ndarray) -> np.ndarray:
        return self.least + self.step * self.codes[node]


def tokens_of(texts: Texts, n_before: int = ORDER - 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens in order, with `n_before` times BEGIN before each text and END behind it;
    where those to predict stand (all but BEGIN), and the text of each."""
    words = texts.spans(SPACE)
    hashes = SpanHasher(LOWER[texts.data])(words.start, words.end)
    doc = np.repeat(np.arange(len(texts)), words.counts + 1)
    at = np.arange(len(doc)) + n_before * (doc + 1)
    tokens = np.full(len(doc) + n_before * len(texts), BEGIN)
    tokens[at] = np.insert(hashes, words.first[1:], END)
    return tokens, at, doc


def longer(gram: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Hash of an n-gram with one more token before it."""
    return mixed(gram * np.uint64(31) + before)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in blocks(batch["text"], BLOCK_BYTES):
            token, n = np.unique(tokens_of(texts, 0)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(n)], ["token", "n"])


@dataclass
class Frequent:
    """Corpus totals, and the frequent n-grams of all lengths by sorted hash.

    `shorter` is the row of the n-gram without its first token, -1 for single tokens.
    `coded` are the commonest tokens by sorted hash, BEGIN among them."""

    total: int
    distinct: int
    texts: int
    grams: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    shorter: np.ndarray
    coded: np.ndarray
    codes: np.ndarray

    def rows(self, grams: np.ndarray) -> np.ndarray:
        """Each n-gram's row, -1 for all others."""
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        return np.where(self.grams[at] == grams, at, -1)

    def longest(self, tokens: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Row of the longest frequent n-gram that ends at each place, -1 for none, and the hash of the next longer n-gram."""
        gram = tokens[at]
        row = self.rows(gram)
        open_ = np.flatnonzero(row >= 0)
        for i in range(1, order):
            gram[open_] = longer(gram[open_], tokens[at[open_] - i])
            found = self.rows(gram[open_])
            open_, found = open_[found >= 0], found[found >= 0]
            row[open_] = found
        return row, gram

    def code(self, tokens: np.ndarray) -> np.ndarray:
        """Each token's code, low for common tokens; 0 for those without one."""
        at = np.minimum(np.searchsorted(self.coded, tokens), len(self.coded) - 1)
        return np.where(self.coded[at] == tokens, self.codes[at], 0).astype(np.uint16)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of tokens with these counts, one occurrence added to each and to the unknown."""
        return (counts + 1) / (self.total + self.distinct + 1)


def count_frequent(train: DataFrame, order: int = ORDER) -> Frequent:
    counts = train.mapInArrow(_count_tokens, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).persist()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    end = int(END.view(np.int64))
    least = SHARD_TOKENS * FREQUENT_IN_SHARD
    often = counts.where((F.col("n") >= least) | (F.col("token") == end)).toPandas()
    sizes = counts.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    rarest = float(sizes["n"][sizes["count"].cumsum() <= CODED].min())
    common = counts.where(F.col("n") >= rarest).toPandas().sort_values("n", ascending=False)["token"].to_numpy(np.int64).view(np.uint64)
    common = np.concatenate([[BEGIN], common])
    texts = int(often["n"][often["token"] == end].sum())
    counts.unpersist()
    tokens, n = often["token"].to_numpy(np.int64).view(np.uint64), often["n"].to_numpy(np.int64)
    if not texts:  # the end is treated alike where nothing was learned
        tokens, n = np.append(tokens, END), np.append(n, 0)
    candidates = np.append(tokens, BEGIN)

    def count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """N-grams of frequent tokens only: no other can be frequent."""
        for batch in batches:
            for texts in blocks(batch["text"], BLOCK_BYTES):
                every, at, _ = tokens_of(texts, order - 1)
                often = np.isin(every, candidates)
                at = at[often[at]]
                gram = every[at]
                for length in range(2, order + 1):
                    keep = often[at - length + 1]
                    at, shorter = at[keep], gram[keep]
                    gram = longer(shorter, every[at - length + 1])
                    distinct, first, n = np.unique(gram, return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(shorter[first].view(np.int64)),
                                                      pa.array(np.full(len(n), length)), pa.array(n)], ["gram", "shorter", "length", "n"])

    more = (train.mapInArrow(count_longer, "gram long, shorter long, length long, n long").groupBy("gram", "shorter", "length")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas())
    grams = np.concatenate([tokens, more["gram"].to_numpy(np.int64).view(np.uint64)])
    rank = np.argsort(grams)
    found = Frequent(total, distinct, texts, grams[rank], np.concatenate([n, more["n"].to_numpy(np.int64)])[rank],
                     np.concatenate([np.ones(len(n), int), more["length"].to_numpy(int)])[rank], np.full(len(grams), -1), np.sort(common), np.argsort(common) + 1)
    found.shorter[found.rows(grams[len(n):])] = found.rows(more["shorter"].to_numpy(np.int64).view(np.uint64))
    return found


class Model:
    """How counts make a score: `over` and `under` are the two sides of the fraction as far as frequent n-grams tell.

    `last` marks n-grams that end a text, which are no context of another token."""

    def __init__(self, known: Frequent, order: int, prior: float, gain: float) -> None:
        self.known, self.order, self.prior = known, order, prior
        #: By the length of the context; no context is longer than order - 1.
        self.weights = np.concatenate([[0.0], gain ** np.arange(order - 1), np.zeros(order + 1)])
        self.over, self.under = prior * known.share(known.counts), np.full(len(known.grams), prior)
        self.last = known.grams == END
        for length in range(1, order + 1):
            at = np.flatnonzero(known.lengths == length)
            if length > 1:
                shorter = known.shorter[at]
                self.over[at], self.under[at], self.last[at] = self.over[shorter], self.under[shorter], self.last[shorter]
            self.over[at] += self.weights[length - 1] * known.counts[at]
            self.under[at] += self.weights[length] * known.counts[at]
        self.opening = -np.log10(self.weights.sum() * known.texts + prior)

    @staticmethod
    def value(over: np.ndarray, under: np.ndarray, last: np.ndarray) -> np.ndarray:
        """What a token adds to the score: its own n-grams, less those that are the next token's context."""
        return np.log10(over) - np.where(last, 0.0, np.log10(under))


#: Per document: tokens, known tokens, base score, score.
SUMS = 4
#: A shard's share of a document's sums.
PART = np.dtype([("doc", "u2"), ("known", "u4"), ("base", "f8"), ("score", "f4")])


def _packed(values: np.ndarray) -> bytes:
    """Compressed with first bytes before second ones, since small numbers differ in few of them."""
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(value: pa.Scalar, dtype: np.dtype | type) -> np.ndarray:
    data = value.as_py()
    data = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T.copy().view(dtype).reshape(-1)


def _deal(model: Model, shards: int):
    """A block's questions for each shard, and what needs none.

    A question is about the shortest n-gram that isn't frequent, and the tokens before it. For each shard:
    its distinct n-grams, how often each occurs, the row of the frequent n-gram that it prolongs, and for
    each occurrence the document and the tokens before, as codes, or as hashes if they have none."""
    known, n_before = model.known, model.order - 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in blocks(batch["text"], BLOCK_BYTES):
                # A question names its document by 16 bits.
                for at in range(0, len(texts), 1 << 16):
                    stop = min(at + (1 << 16), len(texts))
                    low, high = texts.offsets[at], texts.offsets[stop]
                    some = Texts(texts.row + at, texts.data[low:high], texts.offsets[at : stop + 1] - low)
                    train = batch["train"].slice(some.row, len(some)).to_numpy(zero_copy_only=False).astype(bool)
                    tokens, place, doc = tokens_of(some, n_before)
                    row, key = known.longest(tokens, place, model.order)
                    length = np.where(row >= 0, known.lengths[row], 0)
                    sums = np.zeros((len(some), SUMS))
                    often = np.flatnonzero(length)
                    count = known.counts[known.rows(tokens[place[often]])]
                    whole = np.flatnonzero(length == model.order)
                    value = model.value(model.over[row[whole]], model.under[row[whole]], model.last[row[whole]])
                    sums[:, 0] = np.bincount(doc, minlength=len(some))
                    sums[:, 1] = np.bincount(doc[often], count > 0, len(some))
                    sums[:, 2] = np.bincount(doc[often], np.log10(known.share(count)), len(some))
                    sums[:, 3] = np.bincount(doc[whole], value, len(some)) + model.opening
                    ids = batch["doc_id"].slice(some.row, len(some))
                    yield _dealt(block, -1, ids, sums=sums.tobytes())
                    ask = np.flatnonzero(length < model.order)
                    ask = ask[np.argsort(key[ask])]
                    # Questions with as many tokens before stand together, so that the unused places compress well.
                    shard = (mixed(key[ask]) % np.uint64(shards)).astype(np.int64)
                    part = shard * model.order + length[ask]
                    order = np.argsort(part.astype(np.uint16) if shards * model.order < 1 << 16 else part, kind="stable")
                    ask, shard = ask[order], shard[order]
                    key, row, length, doc = key[ask], row[ask].astype(np.int32), length[ask], doc[ask].astype(np.uint16)
                    codes = known.code(tokens)
                    nearest = place[ask] - length
                    bounds = np.searchsorted(shard, np.arange(shards + 1))
                    for s in np.flatnonzero(np.diff(bounds)).tolist():
                        mine = slice(bounds[s], bounds[s + 1])
                        head = np.flatnonzero(np.concatenate([[True], key[mine][1:] != key[mine][:-1]]))
                        size = np.diff(np.append(head, bounds[s + 1] - bounds[s])).astype(np.int32)
                        # An n-gram has at most `order` tokens; places beyond hold BEGIN, the first text's first token.
                        before = np.concatenate([np.where(length[mine] + i <= n_before, nearest[mine] - i, 0) for i in range(1, model.order)])
                        code = codes[before]
                        yield _dealt(block, s, ids[:0], keys=key[mine][head].tobytes(), sizes=_packed(size), rows=_packed(row[mine][head]),
                                     codes=_packed(code), hashes=(tokens[before[code == 0]] >> np.uint64(32)).astype(np.uint32).tobytes(),
                                     docs=_packed(doc[mine]), train=np.packbits(train).tobytes())
                    block += 1

    def _dealt(block: int, shard: int, ids: pa.Array, **arrays: bytes) -> pa.RecordBatch:
        names = ["sums", "keys", "sizes", "rows", "codes", "hashes", "docs", "train"]
        columns = [pa.array([arrays.get(x)], pa.binary()) for x in names]
        return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([shard], pa.int32()), list_column(ids, np.array([len(ids)])), *columns],
                                          ["block", "shard", "ids", *names])

    return deal


def _answer(model: Model):
    """Build each shard's trie from the training documents, and answer its questions."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "shard"):
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                group = rows.slice(low, high - low)
                if group["shard"][0].as_py() < 0:
                    yield from group.select(["block", "ids", "sums"]).to_batches()
                else:
                    yield from _answered(group, model)

    return answer


def _answered(group: pa.Table, model: Model) -> Iterator[pa.RecordBatch]:
    def arrays(name: str, dtype: type) -> list[np.ndarray]:
        return [np.frombuffer(x.as_buffer(), dtype) for x in group[name]]

    def unpacked(name: str, dtype: np.dtype | type) -> list[np.ndarray]:
        return [_unpacked(x, dtype) for x in group[name]]

    known, docs = model.known, unpacked("docs", np.uint16)
    learn = np.concatenate([np.unpackbits(x)[d] for x, d in zip(arrays("train", np.uint8), docs, strict=True)]).astype(bool)
    distinct, first, number = np.unique(np.concatenate(arrays("keys", np.uint64)), return_index=True, return_inverse=True)
    row = np.concatenate(unpacked("rows", np.int32))[first]
    root = np.repeat(number.astype(np.int32), np.concatenate(unpacked("sizes", np.int32)))
    del number, first
    counts = np.bincount(root[learn], minlength=len(distinct))
    alone = row < 0
    length = np.where(alone, 0, known.lengths[row]).astype(np.int8)
    last = ~alone & model.last[row]
    over = np.where(alone, model.prior * known.share(counts), model.over[row]) + model.weights[length] * counts
    under = np.where(alone, model.prior, model.under[row]) + model.weights[length + 1] * counts
    base = np.where(alone, np.log10(known.share(counts)), 0)
    seen = alone & (counts > 0)
    score = model.value(over, under, last)[root]
    for score_of, node in _walk(group, model, root, learn, over, under, length, last):
        score[node] = score_of
    at = 0
    for block, doc in zip(group["block"], docs, strict=True):
        mine = slice(at, at + len(doc))
        at += len(doc)
        doc, place = np.unique(doc, return_inverse=True)
        part = np.empty(len(doc), PART)
        part["doc"] = doc
        part["known"] = np.bincount(place, seen[root[mine]])
        part["base"] = np.bincount(place, base[root[mine]])
        part["score"] = np.bincount(place, score[mine])
        yield pa.RecordBatch.from_arrays([pa.array([block.as_py()]), group["ids"].chunk(0)[:1], pa.array([_packed(part)], pa.binary())],
                                         ["block", "ids", "sums"])


def _walk(group: pa.Table, model: Model, root: np.ndarray, learn: np.ndarray, over: np.ndarray, under: np.ndarray,
          length: np.ndarray, last: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Down the trie from each question's root: the values of the nodes found, and whose they are, level by level.

    All questions go down together, so a level is built, searched and released before the next."""
    n_before = model.order - 1
    before = np.empty((n_before, len(root)), np.uint32)
    hashes = np.zeros(CODED + 2, np.uint32)
    hashes[model.known.codes] = model.known.coded >> np.uint64(32)
    at = 0
    for codes, others in zip(group["codes"], group["hashes"], strict=True):
        codes = _unpacked(codes, np.uint16)
        tokens = hashes[codes]
        tokens[codes == 0] = np.frombuffer(others.as_buffer(), np.uint32)
        tokens = tokens.reshape(n_before, -1)
        before[:, at : at + tokens.shape[1]] = tokens
        at += tokens.shape[1]
    node, asked = root, np.arange(len(root), dtype=np.int32)
    for token in before:
        # An n-gram has at most `order` tokens.
        left = length[node] < n_before
        node, asked = node[left], asked[left]
        known = learn[asked]
        level = Level(len(over), node[known], token[asked[known]])
        length, last = length[level.above] + 1, last[level.above]
        over, under = over[level.above], under[level.above]
        over += model.weights[length] * level.counts
        under += model.weights[length + 1] * level.counts
        level.set_values(model.value(over, under, last))
        below = np.empty(len(node), np.int32)
        for at in range(0, len(node), LOOKUPS):
            part = slice(at, at + LOOKUPS)
            below[part] = level.find(node[part], token[asked[part]])
        found = below >= 0
        node, asked = below[found], asked[found]
        yield level.value(node), asked


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block's parts into one row a document."""
    for rows, bounds in whole_groups(batches, "block"):
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            group = rows.slice(low, high - low)
            whole = int(np.argmax([len(x) for x in group["ids"]]))
            total = np.frombuffer(group["sums"][whole].as_py(), float).reshape(-1, SUMS).copy()
            for i, part in enumerate(group["sums"]):
                if i != whole:
                    part = _unpacked(part, PART)
                    for column, name in enumerate(PART.names[1:], 1):
                        total[part["doc"], column] += part[name]
            yield pa.RecordBatch.from_arrays([group["ids"][whole].values, pa.array(total[:, 0].astype(np.int64)), pa.array(np.rint(total[:, 1]).astype(np.int64)),
                                              pa.array(total[:, 2]), pa.array(total[:, 3])], ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame, train: Column, *, order: int = ORDER, prior: float = 1000.0, gain: float = 30.0) -> DataFrame:
    """log10 probabilities of every whole text of `docs` (doc_id, text), learned from the rows where `train` holds.

    Tokens are words without ASCII case, then one end. `base_score` adds one to each
    token's count and takes tokens alone; `score` is that of a model of n-grams up to
    `order` tokens (2 or more), where a context weighs `gain` times as much as one that is a token
    shorter, and no context as much as `prior` tokens. `n_known` counts the tokens that
    training has, `train_tokens` all of training's tokens. Other columns are ignored.

    One row results for each input row, NULL and repeated ids too. NULL scores as the
    empty text, which has the end only. Where `train` is NULL a row isn't learned from.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    known = count_frequent(rows.where("train").select("text"), order)
    model = Model(known, order, prior, gain)
    shards = max(1, -(-known.total // SHARD_TOKENS))
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = rows.mapInArrow(_deal(model, shards),
                            f"block long, shard int, ids array<{kind}>, sums binary, keys binary, sizes binary, rows binary, codes binary, hashes binary, docs binary, train binary")
    spread = F.when(F.col("shard") < 0, F.col("block")).otherwise(F.col("shard"))
    answers = (dealt.repartition(spread).sortWithinPartitions("shard")
               .mapInArrow(_answer(model), f"block long, ids array<{kind}>, sums binary"))
    return (answers.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_add_up, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(known.total).cast("long")))
