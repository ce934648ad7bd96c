"""Sets of hashed word sequences of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwatch.llm.text_batches import hash_strings, split_words

FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    for shift in (32, 29):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """For every text, a 64-bit hash of each sequence of ``width`` words in it, repeated ones included.

    Words are lower-cased in A to Z only. A text of fewer words is one
    sequence, and one without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    single = hash_strings(words.vocabulary)[words.codes]
    n = max(len(single) - width + 1, 0)
    joined = single[:n]
    for k in range(1, width):
        joined = joined * FACTOR + single[k : n + k]
    joined = mix(joined)
    found = []
    for a, b in zip(words.starts[:-1].tolist(), words.starts[1:].tolist()):
        if b - a >= width:
            found.append(joined[a : b - width + 1])
        else:
            short = np.zeros(min(b - a, 1), np.uint64)
            for word in single[a:b]:
                short = short * FACTOR + word
            found.append(mix(short + np.uint64(b - a)))
    return found
