"""Packing of tokenized documents into sequences of a fixed length.

Only the histogram of piece lengths is packed: lengths are placed longest
first, each into the emptiest open packs that have room, and packs with the
same contents are kept as one pattern with a count. The patterns are then
joined back to the pieces by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.ranks import rank_within
from barwatch.llm.text_batches import slices, text_column
from barwatch.llm.word_tokens import load_word_tokenizer

PIECE_FIELDS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def pack_histogram(counts: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of piece lengths with how often each is used; every pattern fills at most ``room``.

    >>> pack_histogram({6: 1, 4: 2, 3: 1}, 10)
    [(1, (6, 4)), (1, (4, 3))]
    """
    open_packs: defaultdict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max((s for s, packs in open_packs.items() if packs and s >= length), default=None)
            if space is None:
                open_packs[room - length].append((left, (length,)))
                break
            n, pattern = open_packs[space].pop()
            used = min(n, left)
            if used < n:
                open_packs[space].append((n - used, pattern))
            open_packs[space - length].append((used, (*pattern, length)))
            left -= used
    return [pack for space in sorted(open_packs) for pack in open_packs[space]]


def pattern_slots(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """For each place in each pattern: length, first and last rank that it takes, first sequence, offset."""
    taken: defaultdict[int, int] = defaultdict(int)
    slots, sequence = [], 0
    for n, pattern in patterns:
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], taken[length] + n - 1, sequence, offset))
            taken[length] += n
            offset += length
        sequence += n
    return slots


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int, id_column: str, text_column_name: str) -> DataFrame:
    """Every document's ids, ended by ``end_id`` and cut every ``room`` ids, as one row per piece."""
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_word_tokenizer(tokenizer)
        for batch in slices(batches, "_text"):
            ids, starts = own.encode(text_column(batch, "_text"))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            sizes = np.diff(starts)
            pieces = -(-sizes // room)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * room
            length = np.minimum(sizes[doc] - start, room)
            first = starts[doc] + start
            crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist())]
            columns = [batch.column("_id").take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in (start, length, crc, sizes[doc]))]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "start", "length", "ids_crc32", "doc_tokens"])

    return texts.mapInArrow(cut, f"_id {kind}, {PIECE_FIELDS}")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, room: int = 2048, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers, ``doc_tokens`` the
    document's length with its end id, ``sequence_id`` and ``offset`` the place.
    A null or empty text has only the end id. Rows with equal document ids are
    packed each by itself. Other columns are not looked at; an empty table
    gives no rows. ``tokenizer`` is the local path, on every machine, of a
    tokenizer that drops white space.
    """
    pieces = tokenized_pieces(docs, tokenizer, end_id, room, id_column, text_column_name)
    ranked = rank_within(pieces, "length", ["_id", "start", "ids_crc32", "doc_tokens"], "_rank").checkpoint()

    # At most one row per length up to ``room``.
    histogram = {r["length"]: r["n"] for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        pattern_slots(pack_histogram(histogram, room)),
        "_length bigint, _first bigint, _last bigint, _sequence bigint, offset bigint",
    )
    # A few thousand patterns describe any corpus, so the slots are small.
    placed = ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("_first"), F.col("_last")),
    )
    return placed.select(
        F.col("_id").alias(id_column),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        "offset",
    )
