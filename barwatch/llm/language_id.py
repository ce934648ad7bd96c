"""Language identification with character models.

Each language gets an interpolated Kneser-Ney model of the last of four
characters given the three before it. A text gets the language whose model
needs the fewest bits per character, and is rejected if even that one needs
far more than it does for its own language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.text_batches import slices, text_column

ORDER = 4
CODE_BITS = 15
CODE = (1 << CODE_BITS) - 1
# The work arrays take about fifty times the bytes of the text.
SLICE_BYTES = 2_000_000


@functools.cache
def letter_codes() -> np.ndarray:
    """A code of 15 bits for every letter; 0 for all other characters."""
    codes = np.arange(0x110000, dtype=np.uint32)
    codes %= CODE
    codes += 1
    codes *= np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return codes.astype(np.uint16)


def letter_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each letter or gap of all texts: a key of it and the three before it, and the number of its text.

    Letters are lower-cased; what stands between them counts as one gap.
    Characters stay in two bytes until the keys are made.
    """
    parts = [letter_codes()[np.frombuffer(t.as_py().lower().encode("utf-32-le"), np.uint32)] for t in texts]
    text = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
    codes = np.concatenate(parts) if parts else np.zeros(0, np.uint16)
    first = np.ones(len(codes), bool)
    first[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (text[1:] != text[:-1])
    codes, text = codes[first], text[first]
    keys = codes.astype(np.uint64)
    for k in range(1, ORDER):
        inside = text[k:] == text[:-k]
        keys[k:] |= np.where(inside, codes[:-k], 0).astype(np.uint64) << np.uint64(CODE_BITS * k)
    return keys, text


def lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row of each key in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


class Level(NamedTuple):
    """Probabilities of one order: sorted keys with a column per language, and for each context the weight of the next shorter one."""

    keys: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    shorter: np.ndarray


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[Level]
    unseen: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    def chances(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each key's last character in every language."""
        if order == 0:
            return np.broadcast_to(self.unseen, (len(keys), len(self.languages)))
        level = self.levels[order - 1]
        at, there = lookup(level.keys, keys)
        found = level.chances[at] if len(level.keys) else np.zeros((len(keys), len(self.languages)))
        if not there.all():
            missing = keys[~there]
            context, known = lookup(level.contexts, missing >> np.uint64(CODE_BITS))
            weight = np.where(known[:, None], level.shorter[context], 1.0)
            found[~there] = weight * self.chances(missing & np.uint64((1 << CODE_BITS * (order - 1)) - 1), order - 1)
        return found

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character in every language, and the number of characters, of each text."""
        keys, text = letter_windows(texts)
        costs = -np.log(self.chances(keys))
        sizes = np.bincount(text, minlength=len(texts))
        sums = np.stack([np.bincount(text, c, minlength=len(texts)) for c in costs.T], axis=1)
        return sums / np.maximum(sizes, 1)[:, None], sizes


def shorter_keys(language: np.ndarray, keys: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The last ``order`` characters of all keys: language number, key and how many keys end in it, and its row for each given key."""
    ends = keys & np.uint64((1 << CODE_BITS * order) - 1)
    by = np.lexsort((ends, language))
    own, ends = language[by], ends[by]
    first = np.ones(len(by), bool)
    first[1:] = (ends[1:] != ends[:-1]) | (own[1:] != own[:-1])
    row = np.empty(len(by), np.int64)
    row[by] = np.cumsum(first) - 1
    return own[first], ends[first], np.bincount(row).astype(float), row


def build_model(languages: list[str], language: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Kneser-Ney models from counts of four characters: parallel arrays of language number, key and count.

    Shorter orders count in how many different contexts a key was seen.
    """
    n = len(languages)
    per_order = [(language, keys, counts.astype(float))]
    rows = []
    for order in range(ORDER - 1, 0, -1):
        *shorter, row = shorter_keys(*per_order[0][:2], order)
        per_order.insert(0, tuple(shorter))
        rows.insert(0, row)
    unseen = np.full(n, 1.0 / (len(np.unique(per_order[0][1])) + 1))
    model = LanguageModel(languages, [], unseen, np.zeros(n), np.zeros(n))
    # The chance that each key would have if it had been seen once less: what the model gives to a new text.
    anew = unseen[per_order[0][0]]
    for order, (own, longer, seen) in enumerate(per_order, 1):
        table, at = np.unique(longer, return_inverse=True)
        contexts, context = np.unique(longer >> np.uint64(CODE_BITS), return_inverse=True)
        once = np.bincount(own[seen == 1], minlength=n)
        twice = np.bincount(own[seen == 2], minlength=n)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        cell = context * n + own
        total = np.bincount(cell, seen, len(contexts) * n).reshape(len(contexts), n)
        kinds = np.bincount(cell, minlength=len(contexts) * n).reshape(len(contexts), n)
        shorter = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        of_key = np.searchsorted(contexts, table >> np.uint64(CODE_BITS))
        below = model.chances(table & np.uint64((1 << CODE_BITS * (order - 1)) - 1), order - 1)
        others = total[context, own] - 1
        anew = anew[rows[order - 2]] if order > 1 else anew
        again = seen - 1 - discount[own] + discount[own] * kinds[context, own] * below[at, own]
        new = np.where(others > 0, discount[own] * (kinds[context, own] - 1), 1) * anew
        anew = np.where(seen > 1, again, new) / np.maximum(others, 1)
        chances = shorter[of_key] * below
        chances[at, own] += (seen - discount[own]) / total[context, own]
        model.levels.append(Level(table, chances, contexts, shorter))
    # What each language needs for characters of texts that its model was not trained on.
    costs = -np.log(anew)
    weight = np.maximum(np.bincount(language, counts, minlength=n), 1)
    usual = np.bincount(language, counts * costs, minlength=n) / weight
    spread = np.sqrt(np.maximum(np.bincount(language, counts * costs**2, minlength=n) / weight - usual**2, 0))
    return model._replace(usual=usual, spread=spread)


def train_languages(docs: DataFrame, text_column_name: str = "text", language_column: str = "lang") -> LanguageModel:
    """Models of all languages in ``language_column``, from every row with a text and a language.

    All texts are counted and every key of four characters is kept, so a model
    grows with the different keys of its language. Writing systems with many
    characters have most.
    """
    rows = docs.select(F.col(language_column).cast("string").alias("_lang"), F.col(text_column_name).alias("_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text", SLICE_BYTES):
            names = batch.column("_lang").dictionary_encode()
            of_text = names.indices.to_numpy(zero_copy_only=False)
            keys, text = letter_windows(text_column(batch, "_text"))
            for i, name in enumerate(names.dictionary):
                found, n = np.unique(keys[of_text[text] == i], return_counts=True)
                columns = [pa.repeat(name, len(found)).cast(pa.string()), pa.array(found.astype(np.int64)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["_lang", "key", "n"])

    known = rows.where(F.col("_lang").isNotNull() & F.col("_text").isNotNull())
    counts = known.mapInArrow(count, "_lang string, key bigint, n bigint").groupBy("_lang", "key").agg(F.sum("n").alias("n"))
    table = counts.toArrow().sort_by([("_lang", "ascending"), ("key", "ascending")])
    languages = sorted(table.column("_lang").unique().to_pylist())
    language = pc.index_in(table.column("_lang"), pa.array(languages, pa.string())).to_numpy().astype(np.int64)
    return build_model(languages, language, table.column("key").to_numpy().astype(np.uint64), table.column("n").to_numpy())


def identify_language(docs: DataFrame, model: LanguageModel, text_column_name: str = "text", tolerance: float = 0.5) -> DataFrame:
    """Add ``language`` to every row: a struct of ``name``, ``score`` and ``accepted``.

    ``name`` is the best language (ties: the first by name), or ``und`` for a
    null text, one without a letter, or if no language was learned. ``score``
    is that language's share of the evidence from 0 to 1. ``accepted`` is false
    for ``und``, and for a text that needs more than the usual entropy of its
    language by a share of ``tolerance`` and six standard errors. An existing
    column ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("name", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def judge(texts: pa.Array) -> pa.Array:
        own = shared.value
        letters = np.array([any(c.isalpha() for c in t) for t in texts.to_pylist()], bool)
        if not own.languages:
            letters[:] = False
        if not letters.any():
            return pa.array([{"name": "und", "score": 0.0, "accepted": False}] * len(texts), kind)
        entropy, sizes = own.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(best)), best]
        evidence = np.exp(-(entropy - least[:, None]) * np.sqrt(sizes)[:, None])
        limit = own.usual[best] * (1 + tolerance) + 6 * own.spread[best] / np.sqrt(np.maximum(sizes, 1))
        names = np.where(letters, np.array(own.languages, object)[best], "und")
        columns = [pa.array(names, pa.string()), pa.array(np.where(letters, 1 / evidence.sum(axis=1), 0.0)), pa.array(letters & (least <= limit))]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    @F.arrow_udf("struct<name: string, score: double, accepted: boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [judge(text_column(part, "text")) for part in slices(iter([batch]), "text", SLICE_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return docs.withColumn("language", identify(F.col(text_column_name)))
