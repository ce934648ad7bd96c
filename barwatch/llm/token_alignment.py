"""Which tokens of two tokenizers stand for the same stretches of a text.

Both tokenizers spell the same bytes, so places where a token of each ends cut
a text into groups. Mostly one token faces one token. Such stretches lie on a
diagonal of the two rows of token ends and are passed over in steps that double
as long as the rows agree; only where they part are single tokens compared,
after which the two rows run on with another shift.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barwatch.llm.byte_bpe import load_byte_tokenizer
from barwatch.llm.text_batches import group_of, slices, text_column
from barwatch.session import work_dir

SLICE_BYTES = 1_000_000
# Token ids of both vocabularies have at most this many bits, so a text of a slice and a pair of ids fit one number.
ID_BITS = 20
LARGEST_ID = (1 << ID_BITS) - 1


class Spelling:
    """Token ids of several texts in a row, with the bytes of each token."""

    def __init__(self, ids: list[np.ndarray], pieces: pa.Array):
        self.starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int64)
        self.ids = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
        spelled = pieces.take(pa.array(self.ids))
        self.sizes = pc.binary_length(spelled).to_numpy(zero_copy_only=False).astype(np.int64)
        _, ends, data = spelled.buffers()
        self.ends = np.frombuffer(ends, np.int64, len(spelled) + 1)
        self.data = memoryview(data or b"").cast("B")

    def text(self, n: int) -> memoryview:
        return self.data[self.ends[self.starts[n]] : self.ends[self.starts[n + 1]]]


class PieceTokenizer:
    """A ``sentencepiece`` model at a local path, with the bytes that each piece stands for."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.pieces = pa.array([bytes([int(p[1:-1], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces], pa.large_binary())


@functools.cache
def load_piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)


@functools.cache
def separated_ids(size: int) -> pa.Array:
    """Every id as text with a comma, then all with a bar, then all with a semicolon."""
    return pa.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)], pa.large_binary())


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two rising rows of 64-bit numbers of all values that both have.

    The last values are equal.

    >>> common_ends(np.array([2, 3, 5, 8, 9]), np.array([2, 4, 5, 6, 8, 9]))
    (array([0, 2, 3, 4]), array([0, 2, 4, 5]))
    """
    rows, others = left.tolist(), right.tolist()
    runs, end = [], len(rows)
    i = j = 0
    while i < end:
        while rows[i] != others[j]:
            if rows[i] < others[j]:
                i += 1
            else:
                j += 1
        start, other_start, step = i, j, 1
        i += 1
        j += 1
        # A stretch never passes the end: the rows would have to be equally long.
        while i < end and rows[i : i + step] == others[j : j + step]:
            i += step
            j += step
            step *= 2
        while step > 1:
            step //= 2
            if i < end and rows[i : i + step] == others[j : j + step]:
                i += step
                j += step
        runs.append((start, other_start, min(i, end) - start))
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, other, length = np.array(runs, np.int64).T
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(at, length) + within, np.repeat(other, length) + within


def count_equal(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the sum of the weights of each."""
    order = np.argsort(values)
    values, weights = values[order], weights[order]
    first = np.flatnonzero(np.concatenate([[True] * (len(values) > 0), values[1:] != values[:-1]]))
    return values[first], np.add.reduceat(weights, first) if len(first) else weights


class Alignment:
    """Groups and links of several texts that both tokenizers spell alike."""

    def __init__(self, a: Spelling, b: Spelling):
        self.a, self.b, self.texts = a, b, len(a.starts) - 1
        at, other = common_ends(np.cumsum(a.sizes), np.cumsum(b.sizes))
        self.stops = np.concatenate([[0], at + 1]), np.concatenate([[0], other + 1])
        self.text_of_group = group_of(a.starts)[at]
        self.groups = np.bincount(self.text_of_group, minlength=self.texts)

    def digests(self) -> list[str]:
        """For each text the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2,b3``."""
        size = max(self.a.ids.max(initial=0), self.b.ids.max(initial=0)) + 1
        size = 1 << int(size).bit_length()
        codes = np.empty(len(self.a.ids) + len(self.b.ids), np.int64)
        a_stops, b_stops = self.stops
        for ids, own, before, mark in ((self.a.ids, a_stops, b_stops[:-1], 1), (self.b.ids, b_stops, a_stops[1:], 2)):
            place = np.arange(len(ids)) + np.repeat(before, np.diff(own))
            codes[place] = ids
            last = place[own[1:] - 1]
            codes[last] += mark * size
        written = separated_ids(size).take(pa.array(codes))
        _, ends, data = written.buffers()
        ends = np.frombuffer(ends, np.int64, len(written) + 1)[self.a.starts + self.b.starts]
        # The last semicolon of a text is not part of it.
        return [hashlib.sha256(memoryview(data)[s : e - 1]).hexdigest() for s, e in zip(ends, ends[1:])]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair of ids in one number, and number of links, for every pair linked in a text.

        Equal tokens of a group are counted before they are paired, so a long
        run of few different tokens stays small.
        """
        counted = []
        for stops, side in zip(self.stops, (self.a, self.b)):
            codes, times = count_equal(group_of(stops) << ID_BITS | side.ids, np.ones(len(side.ids), np.int64))
            counted.append((codes >> ID_BITS, codes & LARGEST_ID, times))
        (group_a, a, n_a), (group_b, b, n_b) = counted
        facing = np.bincount(group_b, minlength=len(self.text_of_group))
        first = np.cumsum(facing) - facing
        pairs = facing[group_a]
        one = np.repeat(np.arange(len(a)), pairs)
        two = np.arange(len(one)) - np.repeat(np.cumsum(pairs) - pairs, pairs) + first[group_a[one]]
        pair = (self.text_of_group[group_a[one]] << ID_BITS | a[one]) << ID_BITS | b[two]
        codes, times = count_equal(pair, n_a[one] * n_b[two])
        return codes >> 2 * ID_BITS, codes & (1 << 2 * ID_BITS) - 1, times


def spell(texts: pa.Array, byte_tokenizer: str, piece_tokenizer: str) -> tuple[np.ndarray, Spelling, Spelling]:
    """Which texts have tokens, and the tokens of those."""
    left, right = load_byte_tokenizer(byte_tokenizer), load_piece_tokenizer(piece_tokenizer)
    values = texts.to_pylist()
    encode = functools.partial(left.encoding.encode_to_numpy, allowed_special=set(), disallowed_special=())
    a = [encode(" " + t) if t else np.zeros(0, np.int64) for t in values]
    b = [np.array(ids, np.int64) for ids in right.model.encode(values, num_threads=1)]
    every_a, every_b = Spelling(a, left.pieces), Spelling(b, right.pieces)
    spelled = [bool(t) and every_a.text(n) == every_b.text(n) == (" " + t).encode() for n, t in enumerate(values)]
    kept = np.flatnonzero(spelled)
    if len(kept) == len(values):
        return kept, every_a, every_b
    return kept, Spelling([a[n] for n in kept], left.pieces), Spelling([b[n] for n in kept], right.pieces)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """How the tokens of a byte-level and a ``sentencepiece`` tokenizer line up in every text.

    Each text is encoded with a space before it; strings of special tokens are
    plain text. Two tokens are linked if they are in one group. The count of a
    pair of ids is the number of texts that link it anywhere.

    Gives ``id_column``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``n_best`` (links whose count no other link of their left id
    exceeds), ``count_sum`` (counts added up over links) and ``groups_sha256``,
    the digest of ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and texts whose
    tokens spell something else, have zeros and an empty digest. Repeated rows
    each count. Other columns are not looked at. The tokenizer files are local
    paths on every machine.

    The links of a block of texts are kept with it. Only its distinct pairs
    are counted over the whole table, and their counts sent back to it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    pair_type = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("texts", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "_text", SLICE_BYTES)):
            rows = batch.num_rows
            kept, a, b = spell(text_column(batch, "_text"), byte_tokenizer, piece_tokenizer)
            found = Alignment(a, b)
            text, code, times = found.links()
            # Each distinct pair of the block gets a number.
            codes, pair, n_texts = np.unique(code, return_inverse=True, return_counts=True)
            sizes, values = np.zeros(rows, np.int64), np.zeros((len(COUNTS), rows), np.int64)
            sizes[kept] = np.bincount(text, minlength=len(kept))
            links = np.zeros(len(kept), np.int64)
            np.add.at(links, text, times)
            values[:, kept] = np.diff(a.starts), np.diff(b.starts), found.groups, links
            digest = np.full(rows, "", object)
            digest[kept] = found.digests()
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            pairs = pa.StructArray.from_arrays([pa.array(codes >> ID_BITS, pa.int32()), pa.array(codes & LARGEST_ID, pa.int32()), pa.array(n_texts)], fields=list(pair_type.value_type))
            # The block's first row carries its pairs.
            held = pa.ListArray.from_arrays(pa.array([0] + [len(pairs)] * rows, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_id"),
                    pa.array([part << 32 | number] * rows, pa.int64()),
                    *map(pa.array, values),
                    pa.array(digest, pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(pair, pa.int32())),
                    pa.ListArray.from_arrays(ends, pa.array(times)),
                    held,
                ],
                ["_id", "block", *COUNTS, "groups_sha256", "pair", "times", "pairs"],
            )

    path = work_dir(spark, "aligned-texts")
    texts.mapInArrow(
        align, f"_id {kind}, block bigint, {counts}, groups_sha256 string, pair array<int>, times array<bigint>, pairs array<struct<a int, b int, texts bigint>>"
    ).write.parquet(path)
    aligned, blocks = spark.read.parquet(path), spark.read.parquet(path)

    pairs = blocks.select("block", F.posexplode("pairs").alias("pair", "_p")).select("block", "pair", "_p.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("texts").alias("count"))
    # An id is linked with no more ids than the other vocabulary has.
    highest = F.max("count").over(Window.partitionBy("a"))
    rated = totals.withColumn("best", F.col("count") == highest)
    known = pairs.drop("texts").join(rated, ["a", "b"]).select("block", "pair", "count", "best")

    def add_up(block: pa.Table, numbers: pa.Table) -> pa.Table:
        numbers = numbers.sort_by("pair")
        block = block.combine_chunks()
        size = pc.list_value_length(block.column("pair")).to_numpy()
        row = np.repeat(np.arange(len(size)), size)
        pair, times = (pc.list_flatten(block.column(c)).to_numpy() for c in ("pair", "times"))
        sums = np.zeros((2, len(size)), np.int64)
        for total, column in zip(sums, ("best", "count")):
            np.add.at(total, row, numbers.column(column).to_numpy().astype(np.int64)[pair] * times)
        out = block.select(["_id", *COUNTS])
        for name, total in zip(("n_best", "count_sum"), sums):
            out = out.append_column(name, pa.array(total))
        return out.append_column("groups_sha256", block.column("groups_sha256"))

    done = aligned.drop("pairs").groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        add_up, f"_id {kind}, {counts}, n_best bigint, count_sum bigint, groups_sha256 string"
    )
    return done.withColumnRenamed("_id", id_column)
