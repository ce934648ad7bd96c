"""Byte-level byte-pair encoding and decoding of whole texts.

Long texts are cut into pieces that are encoded in parallel. The pieces are
then joined two by two, as the branches of a tree: a window around each cut is
encoded again and grown until its tokens meet those of both sides, so the
result is that of the whole text.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barwatch.llm.text_batches import slices, text_column

# The split pattern of byte-level pre-tokenization.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Where the split pattern cuts, and whether a special token begins, depends on
# no more than this many bytes on either side.
MARGIN = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """The tokenizer of a byte-level ``tokenizers`` file at a local path.

    The library reads the file and ``tiktoken`` runs its merges, which gives
    the same ids about five times faster. Special tokens of the file count as
    such inside texts. Raises ValueError for a file that changes or splits
    texts in another way, or whose ids don't follow its merges.
    """

    def __init__(self, path: str):
        settings = json.loads(Tokenizer.from_file(path).to_str())
        before = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex"):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        vocabulary = settings["model"]["vocab"]
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in settings["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} has ids that don't follow its merges")
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        characters = byte_characters()
        ranks = {bytes(characters[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        pieces = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.large_binary())
        self.sizes = np.array([len(p) for p in self.pieces.to_pylist()])

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def count(self, text: str) -> int:
        return len(self.encoding.encode_to_numpy(text, allowed_special="all"))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of every list of ids; bytes that are no UTF-8 become replacement characters."""
        spread = self.pieces.take(ids.flatten())
        _, ends, data = spread.buffers()
        ends = np.frombuffer(ends, np.int64, len(spread) + 1)
        starts = ids.offsets.to_numpy(zero_copy_only=False) - ids.offsets[0].as_py()
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends[starts]), data])
        try:
            return joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()], pa.large_string())


@functools.cache
def load_byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def join_encoded(tokenizer: ByteTokenizer, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray], window: int = 256) -> tuple[str, np.ndarray]:
    """Text and ids of two neighbouring pieces put together, exactly as if encoded at once.

    A window over the cut is encoded again. Its tokens take over where, at a
    safe distance from every end, it has the same token in the same place as
    the left piece, and hand over likewise to the right piece. A row of tokens
    is the encoding of its text if each neighbouring pair is, so one token in
    common is enough. Without one the window is doubled, up to the whole text.
    """
    (left_text, left_ids), (right_text, right_ids) = left, right
    # Ends of tokens in bytes from the cut; those of the left piece are negative or zero.
    left_ends = np.cumsum(tokenizer.sizes[left_ids]) - tokenizer.sizes[left_ids].sum()
    right_ends = np.cumsum(tokenizer.sizes[right_ids])
    while True:
        before, after = left_text[-window:], right_text[:window]
        ids = tokenizer.encode(before + after)
        first, last = -len(before.encode()), len(after.encode())
        ends = np.cumsum(tokenizer.sizes[ids]) + first
        head, tail = 0, len(ids)
        kept, rest = 0, len(right_ids)
        met_left = window >= len(left_text)
        met_right = window >= len(right_text)
        if not met_left:
            i, j = shared_tokens(left_ids, left_ends, ids, ends, first + MARGIN, -MARGIN)
            if len(i):
                met_left, kept, head = True, i[-1] + 1, j[-1] + 1
        if not met_right:
            i, j = shared_tokens(right_ids, right_ends, ids, ends, MARGIN, last - MARGIN)
            if len(i):
                met_right, rest, tail = True, i[0], j[0]
        if met_left and met_right:
            return left_text + right_text, np.concatenate([left_ids[:kept], ids[head:tail], right_ids[rest:]])
        window *= 2


def shared_tokens(ids: np.ndarray, ends: np.ndarray, others: np.ndarray, other_ends: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both rows of the tokens that are the same and end at the same place between ``low`` and ``high``."""
    _, i, j = np.intersect1d(ends, other_ends, assume_unique=True, return_indices=True)
    same = (ids[i] == others[j]) & (ends[i] <= high) & (ends[i] - low >= 0)
    return i[same], j[same]


def encode_in_pieces(tokenizer: ByteTokenizer, pieces: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Ids of a whole text from its encoded pieces, joined two by two."""
    while len(pieces) > 1:
        pairs = [join_encoded(tokenizer, *pieces[i : i + 2]) for i in range(0, len(pieces) - 1, 2)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0][1]


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column_name: str = "text", piece_chars: int = 65_536) -> DataFrame:
    """Token ids of every whole text: ``id_column`` and ``ids``, an array of integers.

    A null text counts as empty and has no ids. Rows with equal ids in
    ``id_column`` each keep their own row. Other columns are not looked at.
    ``tokenizer`` is the local path of a byte-level ``tokenizers`` file on
    every machine. Texts of more than ``piece_chars`` bytes are encoded in
    pieces of at most that many characters, on any number of executors.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column_name, F.lit("")).alias("_text"))
    long = F.octet_length("_text") > piece_chars
    kind = texts.schema["_id"].dataType.simpleString()

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_byte_tokenizer(tokenizer)
        for batch in slices(batches, "_text"):
            yield with_lists(batch.drop_columns("_text"), "ids", [own.encode(t) for t in text_column(batch, "_text").to_pylist()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            for row in batch.to_pylist():
                text = row["_text"]
                for n, start in enumerate(range(0, len(text), piece_chars)):
                    piece = {**row, "_piece": n, "_text": text[start : start + piece_chars]}
                    yield pa.RecordBatch.from_pylist([piece], pa.schema([*batch.schema, ("_piece", pa.int32())]))

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_byte_tokenizer(tokenizer)
        for batch in slices(batches, "_text"):
            yield with_lists(batch, "ids", [own.encode(t) for t in text_column(batch, "_text").to_pylist()])

    def join_pieces(table: pa.Table) -> pa.Table:
        own = load_byte_tokenizer(tokenizer)
        rows = table.sort_by("_piece").to_pylist()
        ids = encode_in_pieces(own, [(r["_text"], np.array(r["ids"], np.int32)) for r in rows])
        one = table.slice(0, 1).select(["_id"]).combine_chunks().to_batches()[0]
        return pa.Table.from_batches([with_lists(one, "ids", [ids])])

    whole = texts.where(~long).mapInArrow(encode_whole, f"_id {kind}, ids array<int>")
    # The row number keeps rows with equal ids apart.
    pieces = texts.where(long).withColumn("_row", F.monotonically_increasing_id()).mapInArrow(
        cut, f"_id {kind}, _text string, _row bigint, _piece int"
    )
    encoded = pieces.repartition("_row", "_piece").mapInArrow(
        encode_pieces, f"_id {kind}, _text string, _row bigint, _piece int, ids array<int>"
    )
    joined = encoded.groupBy("_row").applyInArrow(join_pieces, f"_id {kind}, ids array<int>")
    return whole.union(joined).withColumnRenamed("_id", id_column)


def with_lists(batch: pa.RecordBatch, name: str, values: list[np.ndarray]) -> pa.RecordBatch:
    """The batch with a column of integer lists added."""
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.int32)
    return batch.append_column(name, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32())))


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The text of a column of token ids; special tokens are written out."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return load_byte_tokenizer(tokenizer).decode(column).cast(pa.string())

    return decode(ids)
