"""Counts that describe the form of whole texts, computed for a batch of texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwatch.llm.text_batches import Words, split_words

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"


class Signals(NamedTuple):
    """One number per text for each signal."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_capitals: np.ndarray
    n_marks: np.ndarray


def byte_counts(texts: pa.Array, classes: np.ndarray, n: int) -> np.ndarray:
    """How many bytes of each class every text has: an array of texts by ``n`` classes.

    ``classes`` gives each of the 256 byte values its class.
    """
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64, len(texts) + 1)
    if data is None or not ends[-1]:
        return np.zeros((len(texts), n), np.int64)
    own = np.frombuffer(data, np.uint8)
    out = np.empty((len(texts), n), np.int64)
    for i, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
        out[i] = np.bincount(classes, np.bincount(own[a:b], minlength=256), minlength=n)[:n]
    return out


def repeated_words(words: Words, width: int = 3) -> np.ndarray:
    """For every text, the words that lie in a window of ``width`` words found twice or more in it."""
    size = max(len(words.vocabulary), 1)
    n = len(words.codes) - width + 1
    out = np.zeros(len(words.starts) - 1, np.int64)
    if n <= 0:
        return out
    windows = words.codes[:n]
    for k in range(1, width):
        if float(windows.max() + 1) * size >= 2**63:
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * size + words.codes[k : n + k]
    for i, (a, b) in enumerate(zip(words.starts[:-1].tolist(), words.starts[1:].tolist())):
        own = windows[a : b - width + 1] if b - a > width else windows[:0]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(own, twice))
            inside = np.zeros(b - a, bool)
            for k in range(width):
                inside[at + k] = True
            out[i] = inside.sum()
    return out


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word, and those among them that equal an earlier line."""
    space = WHITE_SPACE.decode()
    lines = [line for line in text.split("\n") if line.strip(space)]
    return len(lines), len(lines) - len(set(lines))


def text_signals(texts: pa.Array) -> Signals:
    """Signals of every text; an empty text has zero in each."""
    classes = np.zeros(256, np.int64)
    classes[list(WHITE_SPACE)] = 1
    classes[list(SYMBOLS)] = 2
    classes[ord("A") : ord("Z") + 1] = 3
    classes[list(b"!?")] = 4
    counts = byte_counts(texts, classes, 5)
    words = split_words(texts)
    lines = np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 2)
    return Signals(
        n_words=np.diff(words.starts),
        word_chars=pc.utf8_length(texts).to_numpy(zero_copy_only=False) - counts[:, 1],
        n_symbols=counts[:, 2],
        n_dup_lines=lines[:, 1],
        n_repeat_words=repeated_words(words),
        n_lines=lines[:, 0],
        n_capitals=counts[:, 3],
        n_marks=counts[:, 4],
    )
