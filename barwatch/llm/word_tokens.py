"""Token ids of whole texts for word-wise byte-pair tokenizers that drop white space.

Such a tokenizer encodes every word by itself, so the ids of a text are those
of its words in a row. Only the distinct words of a batch of texts are
encoded; Arrow then copies their ids to every place where the word stands.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from tokenizers import Tokenizer

from barwatch.llm.byte_bpe import byte_characters
from barwatch.llm.text_batches import split_words


class WordTokenizer:
    """Encodes batches of texts with the word-wise ``tokenizers`` file at a local path.

    A word's last token carries the file's end-of-word suffix. The merges are
    run with a space in place of that suffix, since no word holds a space.
    Words with a special token inside, or with characters beyond the Latin
    ones, on whose classes Unicode versions differ, go through the library.
    """

    LAST_LATIN = "\u024f"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(self.tokenizer.to_str())
        steps = [s["type"] for s in (settings["normalizer"] or {}).get("normalizers", [])]
        suffix = settings["model"].get("end_of_word_suffix")
        if steps != ["NFC", "Replace", "Lowercase"] or not suffix:
            raise ValueError(f"{path} is not a lower-casing tokenizer with word ends")
        self.special = [t["content"] for t in settings["added_tokens"]]
        split = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.part = regex.compile(split)
        characters = byte_characters()
        ranks = {}
        for token, rank in settings["model"]["vocab"].items():
            if token not in self.special:
                stem = token.removesuffix(suffix)
                ranks[bytes(characters[c] for c in stem) + b" " * (stem != token)] = rank
        self.line_end = ranks[b"\n"]
        self.encoding = tiktoken.Encoding("words", pat_str=r"\S+ |\n", mergeable_ranks=ranks, special_tokens={})

    def _encode_words(self, words: list[str]) -> pa.Array:
        """The ids of each word as little-endian unsigned 32-bit bytes."""
        joined = "\n".join(words) + "\n"
        odd = [] if joined.isascii() else [i for i, w in enumerate(words) if not w.isascii() and max(w) > self.LAST_LATIN]
        if any(s in joined for s in self.special):
            odd += [i for i, w in enumerate(words) if any(s in w for s in self.special)]
        lower = unicodedata.normalize("NFC", joined).lower()
        ids = self.encoding.encode_to_numpy(self.part.sub(r"\g<0> ", lower)).astype("<u4")
        stops = np.flatnonzero(ids == self.line_end)
        ends = np.concatenate([[0], stops + 1 - np.arange(1, len(stops) + 1)]).astype(np.int64) * 4
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids[ids != self.line_end])]
        )
        if odd:
            values = found.to_pylist()
            for i in odd:
                values[i] = np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, "<u4").tobytes()
            found = pa.array(values, pa.large_binary())
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where the ids of each text start (one entry more than texts)."""
        words = split_words(texts)
        if not len(words.codes):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        spread = self._encode_words(words.vocabulary.to_pylist()).take(pa.array(words.codes))
        _, ends, data = spread.buffers()
        ends = np.frombuffer(ends, np.int64, len(spread) + 1)
        return np.frombuffer(data, "<u4", ends[-1] // 4), ends[words.starts] // 4


@functools.cache
def load_word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
