"""Arrow and NumPy helpers that look at many whole texts at once.

Tasks get documents as Arrow batches. A few very long texts can make a batch
large, so batches are cut into slices of a few megabytes of text before any
work array is built; every text stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2_000_000


class Words(NamedTuple):
    """The words of several texts, one after the other.

    ``codes`` index ``vocabulary``; the words of text ``i`` are those from
    ``starts[i]`` to ``starts[i + 1]``.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """Column ``name`` as large strings, nulls as empty texts.

    The copy starts at offset zero, which some Arrow kernels need.
    """
    texts = pc.fill_null(batch.column(name).cast(pa.large_string()), "")
    return texts.take(pa.array(np.arange(len(texts))))


def slices(batches: Iterator[pa.RecordBatch], name: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that column ``name`` has about ``most`` bytes in each; one longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Words between ASCII white space (space and the characters 9 to 13) of every text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    kept = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))]).astype(np.int64)
    encoded = words.filter(kept).dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), before[starts], encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s) for s in strings.to_pylist()), np.uint64, len(strings))


def group_of(starts: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
