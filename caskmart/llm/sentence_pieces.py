"""SentencePiece encoding and decoding by a relational lattice.

Texts are cut wherever no piece of the model spans the cut, so the parts (words,
mostly) can be encoded alone. Each distinct word's substrings are joined with the
piece table; the matches are the edges of its lattice, and a fold over them finds
the best path: the fewest pieces, and among these paths the lowest sum of their ranks by score.
Characters that no piece has are spelled in byte pieces, so every text decodes to
itself exactly.

Long parts, such as links or scripts without spaces, would need a row for each of very
many edges. The task that reads them finds their best path instead, by the same rule.

Documents refer to words by numbers that hold within a block of texts. Only those
numbers, each block's distinct words and their pieces are shuffled, never a text.
Words that many blocks share are encoded once, up front, and every task gets their
pieces; which words these are changes what is shuffled, not the result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskmart.llm.text_arrays import SpanHasher, Texts, blocks, list_column, schema_with, whole_groups
from caskmart.session import shared_dir

#: Bytes of the longest words whose lattice is joined with the piece table; `LongWords` takes those above.
MAX_WORD = 64
#: What each piece of a path costs besides its rank: more than the ranks of a whole word.
PIECE = 1 << 24
#: The rank of a character that no piece has.
UNKNOWN = (1 << 20) - 1
MAX_PIECES = 1 << 18
BLOCK_BYTES = 8 << 20
#: Words whose pieces every task gets, at most, and the share of texts (one in so many) that they are chosen by.
COMMON_WORDS = 1 << 18
COMMON_SHARE = 8
SPACE = ord(" ")


@dataclass
class Pieces:
    """A model's pieces by falling score, with spaces as spaces, and its 256 byte pieces."""

    ids: list[int]
    texts: list[str]
    byte_ids: list[int]

    @staticmethod
    def load(path: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        if len(plain) > MAX_PIECES:
            raise ValueError(f"{path}: {len(plain)} pieces; at most {MAX_PIECES} are supported")
        return Pieces(plain, [model.id_to_piece(i).replace("▁", " ") for i in plain], [i for i in every if model.is_byte(i)])

    @property
    def numbered(self) -> np.ndarray:
        """Ids by number: pieces by rank, then the byte pieces."""
        return np.array([*self.ids, *self.byte_ids], np.int32)

    def joined(self) -> np.ndarray:
        """True at [a * 256 + b] if some piece has byte b right after byte a; no text may be cut there."""
        table = np.zeros((256, 256), bool)
        for text in self.texts:
            data = np.frombuffer(text.encode(), np.uint8)
            table[data[:-1], data[1:]] = True
        table[:, 128:192] = True  # within a character
        return table.reshape(-1)

    def table(self, spark: SparkSession) -> DataFrame:
        """(hash, number) of each piece."""
        rows = pa.table({"piece": self.texts, "number": range(len(self.texts))})
        return spark.createDataFrame(rows).select(F.xxhash64("piece").alias("hash"), "number")


class LongWords:
    """Best paths of single words of any length, in linear time and two bytes a character."""

    def __init__(self, pieces: Pieces) -> None:
        self.numbers = {text: number for number, text in reversed([*enumerate(pieces.texts)])}
        self.longest = max(map(len, pieces.texts), default=1)
        self.first_byte = len(pieces.texts)

    def path(self, word: bytes) -> bytes:
        """As `encode_words` gives it: the fewest pieces, then the lowest ranks, then the longest last piece."""
        text, find = word.decode(errors="surrogateescape"), self.numbers.get
        piece = UNKNOWN * (len(text) + 1)
        costs = [0]  # of the best paths to the last places
        sizes = array("H", [0])  # of each best path's last piece
        for end in range(1, len(text) + 1):
            size = 1
            cost = costs[-1] + find(text[end - 1], UNKNOWN)
            for more in range(2, len(costs) + 1):
                number = find(text[end - more : end])
                if number is not None and costs[-more] + number <= cost:
                    cost, size = costs[-more] + number, more
            costs.append(cost + piece)
            if len(costs) > self.longest:
                del costs[0]
            sizes.append(size)
        path, at = [], len(text)
        while at:
            part = text[at - sizes[at] : at]
            at -= sizes[at]
            number = find(part)
            path += [number] if number is not None else [self.first_byte + b for b in reversed(part.encode(errors="surrogateescape"))]
        return b"".join(number.to_bytes(3) for number in reversed(path))


@dataclass
class CommonWords:
    """Words that many blocks share, numbered from 0 in the order given."""

    hashes: np.ndarray

    def __post_init__(self) -> None:
        self.order = np.argsort(self.hashes).astype(np.int32)
        self.hashes = self.hashes[self.order]

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1."""
        place = np.searchsorted(self.hashes, hashes)
        found = (place < len(self)) & (np.append(self.hashes, np.uint64(0))[place] == hashes)
        return np.where(found, np.append(self.order, -1)[place], -1)


NO_WORDS = CommonWords(np.zeros(0, np.uint64))


def _ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... for size[i] numbers, one i after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)


def cut_words(texts: Texts, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, each with a space in front, and the start, end and text of each word."""
    filled = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][filled], SPACE)
    offsets = texts.offsets + np.concatenate([[0], np.cumsum(filled)])
    cut = np.ones(len(data) + 1, bool)
    cut[1:-1] = ~joined[data[:-1].astype(np.uint16) * 256 + data[1:]]
    cut[offsets] = True
    start = np.flatnonzero(cut)
    return data, start[:-1], start[1:], np.searchsorted(offsets, start[:-1], "right") - 1


def _word_blocks(joined: np.ndarray, common: CommonWords, long_words: LongWords | None = None):
    """Each block's distinct words but the common and the long ones, with their numbers, the frequent ones first;
    or, given `long_words`, each block's texts as such numbers, and the paths of its long words.
    The common words' numbers come before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            for large in blocks(batch["text"], BLOCK_BYTES):
                block = (batch["part"][0].as_py() << 32) + done
                done += 1
                hashes, counts, starts, sizes, chars = [], [], [], [], []
                long: dict[int, bytes | None] = {}
                read = 0
                for texts in blocks(batch["text"].slice(large.row, len(large))):
                    data, start, end, text = cut_words(texts, joined)
                    hashes.append(SpanHasher(data)(start, end))
                    counts.append(np.bincount(text, minlength=len(texts)).astype(np.int32))
                    for i in np.flatnonzero(end - start > MAX_WORD):
                        if (key := int(hashes[-1][i])) not in long:
                            long[key] = long_words and long_words.path(data[start[i] : end[i]].tobytes())
                    if not long_words:
                        starts.append((start + read).astype(np.int32))
                        sizes.append((end - start).astype(np.int32))
                        chars.append(data)
                        read += len(data)
                hashes = np.concatenate(hashes)
                order = np.argsort(hashes)
                hashes = hashes[order]
                head = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(order)]
                distinct = hashes[head]
                number = common.numbers(distinct)
                del hashes
                own = np.flatnonzero(number < 0)
                uses = np.diff(np.append(np.flatnonzero(head), len(order)))[own]
                number[own[np.argsort(-uses, kind="stable")]] = len(common) + np.arange(len(own))
                if long:
                    own = own[~np.isin(distinct[own], np.array([*long], np.uint64))]
                if long_words:
                    numbers = np.empty(len(order), np.uint32)
                    numbers[order] = number[np.cumsum(head) - 1]
                    # Byte by byte: the higher bytes of most numbers are 0 and compress well.
                    numbers = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).tobytes()
                    rows = pa.RecordBatch.from_arrays(batch.slice(large.row, len(large)).columns[2:], batch.schema.names[2:]).to_struct_array()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([-1], pa.int32()), pa.array([np.concatenate(counts).tobytes() + numbers], pa.binary()), list_column(rows, np.array([len(rows)]))],
                        ["block", "number", "path", "rows"])
                    if long:
                        keys = np.searchsorted(distinct, np.array([*long], np.uint64))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(long), block)), pa.array(number[keys].astype(np.int32)), pa.array(long.values(), pa.binary()),
                             pa.nulls(len(long), pa.list_(rows.type))], ["block", "number", "path", "rows"])
                elif len(own):
                    first = order[head][own]  # an occurrence of each word
                    start, size = np.concatenate(starts)[first], np.concatenate(sizes)[first]
                    ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                    words = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(np.concatenate(chars)[_ragged(start, size)]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), block)), pa.array(number[own].astype(np.int32)), words], ["block", "number", "word"])

    return run


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """(word, path) for each distinct `word` of at most MAX_WORD bytes: its best path as numbers in `pieces.numbered`, three bytes each.

    An edge of the lattice is one integer of three parts: the place where it ends, its cost
    (PIECE for the piece, plus its rank), and the place where it starts, in 7 bits. The best path
    to a place is one integer too: its cost, and the start of its last edge."""
    table = pieces.table(words.sparkSession)
    longest = max(map(len, pieces.texts), default=1)
    edges = (words.select("word", F.explode(F.expr("sequence(1, length(word))")).alias("start"))
             .select("word", "start", F.explode(F.expr(f"sequence(start, least(length(word), start + {longest - 1}))")).alias("end"))
             .withColumn("hash", F.expr("xxhash64(substring(word, start, end - start + 1))"))
             # The model's piece table: MAX_PIECES rows at most.
             .join(F.broadcast(table), "hash", "left").where("number is not null or start = end")
             .select("word", F.expr(f"shiftleft(cast(end as bigint), 34) + shiftleft({PIECE} + coalesce(number, {UNKNOWN}), 7) + start").alias("edge")))
    # paths[k] is the best path to place k; edges come by the place where they end.
    reached = f"(get(paths, cast(x & 127 as int) - 1) & -128) + (x & {(1 << 34) - 1})"
    paths = f"""aggregate(array_sort(collect_list(edge)), array(0L), (paths, x) ->
        if(shiftright(x, 34) = size(paths), concat(paths, array({reached})),
           if({reached} < element_at(paths, -1), concat(slice(paths, 1, size(paths) - 1), array({reached})), paths)))"""
    # Back from the last place, edge by edge: (start, number) of each. A piece's number is what its edge added to the cost.
    start = "cast(get(paths, back.at) & 127 as int)"
    back = f"""aggregate(sequence(1, length(word)), named_struct('at', length(word), 'path', cast(array() as array<struct<start: int, number: int>>)), (back, i) ->
        if(back.at = 0, back, named_struct('at', {start} - 1, 'path', concat(array(named_struct('start', {start}, 'number',
            cast(shiftright(get(paths, back.at), 7) - shiftright(get(paths, {start} - 1), 7) - {PIECE} as int))), back.path))), back -> back.path)"""
    character = "hex(substring(word, x.start, 1))"
    spelled = f"""array_join(transform(sequence(1, length({character}), 2), i ->
        lpad(hex({len(pieces.ids)} + cast(conv(substring({character}, i, 2), 16, 10) as bigint)), 6, '0')), '')"""
    packed = f"unhex(array_join(transform(path, x -> if(x.number = {UNKNOWN}, {spelled}, lpad(hex(x.number), 6, '0'))), ''))"
    return (edges.groupBy("word").agg(F.expr(paths).alias("paths")).select("word", F.expr(back).alias("path"))
            .select("word", F.expr(packed).alias("path")))


class Speller:
    """What lists of ids spell."""

    def __init__(self, pieces: Pieces) -> None:
        spelled = dict(zip(pieces.ids, (t.encode() for t in pieces.texts), strict=True)) | {i: bytes([b]) for b, i in enumerate(pieces.byte_ids)}
        self.size = np.zeros(max(spelled, default=0) + 2, np.int64)
        for i, text in spelled.items():
            self.size[i] = len(text)
        self.data = np.frombuffer(b"".join(spelled[i] for i in sorted(spelled)), np.uint8)
        self.first = np.cumsum(self.size) - self.size

    def texts(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """One text for each list, of which `ids` has all items; without the space that encoding puts in front."""
        ids = np.where((ids >= 0) & (ids < len(self.size)), ids, len(self.size) - 1)
        chars = self.data[_ragged(self.first[ids], self.size[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(self.size[ids])])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        return pa.array([chars[a:b].removeprefix(b" ").decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())


def _unpacked(paths: pa.Array, ids_by_number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of packed paths, one path after the other, and how many each path has."""
    ends = np.frombuffer(paths.buffers()[1], np.int32)[paths.offset : paths.offset + len(paths) + 1]
    packed = np.frombuffer(paths.buffers()[2], np.uint8)[ends[0] : ends[-1]].reshape(-1, 3).astype(np.int32)
    return ids_by_number[(packed[:, 0] << 16) + (packed[:, 1] << 8) + packed[:, 2]], np.diff(ends) // 3


def common_words(texts: DataFrame, pieces: Pieces) -> tuple[CommonWords, np.ndarray, np.ndarray]:
    """The words that most blocks of a share of `texts` (part, text) have, two at least, and at most COMMON_WORDS;
    their pieces' ids, one word after the other; and how many ids each word has."""
    spark, groups = texts.sparkSession, 256
    share = texts.where(F.pmod(F.xxhash64("text"), F.lit(COMMON_SHARE)) == 0).select("part", "text")
    # Each group of words gives its own best, so that no task ranks all words.
    best = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(groups))).orderBy(F.desc("blocks"), "number", "word")
    words = (share.mapInArrow(_word_blocks(pieces.joined(), NO_WORDS), "block long, number int, word string")
             .groupBy("word").agg(F.count("*").alias("blocks"), F.min("number").alias("number"))
             .where("blocks > 1")  # sending any other to every task saves nothing
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= COMMON_WORDS // groups)
             .select("word", "place").toArrow().sort_by("place"))
    if not len(words):
        return NO_WORDS, np.zeros(0, np.int32), np.zeros(0, np.int32)
    # A lattice is far more work than its word's size tells: dealt out to a fixed number of tasks.
    dealt = spark.createDataFrame(words).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "word")
    encoded = encode_words(dealt.select("word"), pieces).join(dealt, "word").select("word", "place", "path").toArrow().sort_by("place").combine_chunks()
    ids, sizes = _unpacked(encoded["path"].chunk(0), pieces.numbered)
    hashes = [SpanHasher(part.data)(part.offsets[:-1], part.offsets[1:]) for part in blocks(encoded["word"].chunk(0), 1 << 18)]
    return CommonWords(np.concatenate(hashes)), ids, sizes


def _assemble(names: list[str], ids_by_number: np.ndarray, common: tuple[np.ndarray, np.ndarray], speller: Speller | None):
    """A block's texts from its words' pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in whole_groups(batches, "block"):
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                group = rows.slice(low, high - low).combine_chunks()  # sorted by number: the texts come first
                texts, words = group["path"][0].as_py(), group["path"].chunk(0).slice(1)
                docs = pa.RecordBatch.from_struct_array(group["rows"].chunk(0)[0].values)
                counts = np.frombuffer(texts, np.int32, len(docs))
                numbers = np.frombuffer(texts, np.uint8, offset=4 * len(docs)).reshape(4, -1).T.copy().view(np.uint32).reshape(-1)
                ids, sizes = map(np.concatenate, zip(common, _unpacked(words, ids_by_number), strict=True))
                first = np.cumsum(sizes) - sizes
                word = 0
                # In parts, as the encoding can be larger than the texts.
                for at in range(0, len(docs), 500):
                    part = counts[at : at + 500]
                    mine = numbers[word : word + part.sum()]
                    word += len(mine)
                    ends = np.concatenate([[0], np.cumsum(sizes[mine])])[np.concatenate([[0], np.cumsum(part)])]
                    out = ids[_ragged(first[mine], sizes[mine])]
                    columns = [*docs.slice(at, len(part)).columns, list_column(out, np.diff(ends))]
                    if speller:
                        columns.append(speller.texts(out, np.diff(ends)))
                    yield pa.RecordBatch.from_arrays(columns, [*names, "pieces", *(["text"] if speller else [])])

    return run


def encode_texts(docs: DataFrame, pieces: Pieces, *, decoded: bool = False) -> DataFrame:
    """`docs` with `pieces`, the ids that encode each whole text, in place of `text`.
    With `decoded`, `text` holds what these ids decode to.

    The ids are those of each word's path with the fewest pieces, then the lowest ranks. They always
    decode to the text, but are not always those that the model's own encoder would choose.

    `docs` is read twice and must give the same rows in the same order both times, as a stored table
    or a checkpoint does. Every row gets a list; that of NULL and of the empty text is empty. A column
    `pieces` is replaced."""
    shared_dir(docs.sparkSession)
    rest = docs.drop("text", "pieces")
    names, joined = rest.columns, pieces.joined()
    # Both passes read the same columns, so that their blocks are the same.
    texts = docs.select(F.spark_partition_id().alias("part"), "text", *names)
    kind = f"array<{rest.schema.simpleString()}>"
    common, ids, sizes = common_words(texts, pieces)
    words = texts.mapInArrow(_word_blocks(joined, common), "block long, number int, word string").repartition("word")
    # With a use of all columns, so that the words are dealt out once for both sides of the join.
    distinct = words.groupBy("word").agg(F.max(F.struct("block", "number")).alias("last")).where("last is not null").select("word")
    numbered = words.join(encode_words(distinct, pieces), "word").select("block", "number", "path", F.lit(None).cast(kind).alias("rows"))
    blocked = texts.mapInArrow(_word_blocks(joined, common, LongWords(pieces)), f"block long, number int, path binary, rows {kind}")
    return (numbered.union(blocked).repartition("block").sortWithinPartitions("block", "number")
            .mapInArrow(_assemble(names, pieces.numbered, (ids, sizes), Speller(pieces) if decoded else None),
                        schema_with(rest, "pieces array<int>" + ", text string" * decoded)))


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """`encoded` with `text`, what its `pieces` spell. Ids that the model lacks spell nothing; bytes
    that form no character are replaced by U+FFFD."""
    speller = Speller(pieces)
    rest = encoded.drop("text")
    names = [*rest.columns, "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                lists = rows["pieces"].fill_null([])
                ids = lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([*rows.columns, speller.texts(ids, lists.value_lengths().to_numpy())], names)

    return rest.mapInArrow(decode, schema_with(rest, "text string"))
