"""Quality filtering by weak supervision.

Simple rules look at signals of a text, and each votes for it, against it or not
at all. How far each rule can be trusted is estimated from all documents at once
by expectation-maximisation, without labels. A document is kept if the votes
make it more likely good than bad; no single rule has to pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.llm.text_batches import slices, text_column
from barwatch.llm.text_signals import Signals, text_signals
from barwatch.session import checkpoint_root


class Rule(NamedTuple):
    """Votes for texts with a value up to ``good``, against those above ``bad``, and louder against those above ``hopeless``."""

    name: str
    value: Callable[[Signals], np.ndarray]
    good: float
    bad: float
    hopeless: float


def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


RULES = (
    Rule("symbols per word", lambda s: share(s.n_symbols, s.n_words), 0.02, 0.1, 0.3),
    Rule("exclamation and question marks per word", lambda s: share(s.n_marks, s.n_words), 0.15, 0.4, 1.0),
    Rule("capital letters", lambda s: share(s.n_capitals, s.word_chars), 0.12, 0.3, 0.6),
    Rule("repeated words", lambda s: share(s.n_repeat_words, s.n_words), 0.25, 0.75, 0.9),
    Rule("repeated lines", lambda s: share(s.n_dup_lines, s.n_lines), 0.1, 0.5, 0.8),
    Rule("length of words", lambda s: np.abs(share(s.word_chars, s.n_words) - 6), 2.5, 4, 8),
)


# How often loud and simple votes against a text and votes for it are expected to be right, and how much of that data can change.
EXPECTED = np.repeat([0.97, 0.65, 0.85], len(RULES))
TRUST = 0.4


def votes(signals: Signals, rules: tuple[Rule, ...] = RULES) -> np.ndarray:
    """A row per text: 1 where a vote is cast.

    There is a column per rule for loud votes against a text, then one per rule
    for simple votes against it, and one per rule for votes for it. A rule casts
    one vote at most. Texts without words get no votes.
    """
    values = np.stack([rule.value(signals) for rule in rules], axis=1)
    good, bad, hopeless = (np.array(limit) for limit in zip(*[rule[2:] for rule in rules]))
    cast = np.hstack([values > hopeless, (values > bad) & (values <= hopeless), values <= good])
    return (cast & (signals.n_words > 0)[:, None]).astype(np.int64)


def fit_votes(
    patterns: np.ndarray, counts: np.ndarray, expected: float | np.ndarray = 0.9, supporters: int = 1, trust: float = 1.0, rounds: int = 200
) -> np.ndarray:
    """Probability that a text is good for each row of votes, given how often each row occurs.

    The last ``supporters`` columns are votes for a text, the others against it.
    A vote is right with an unknown accuracy whenever it is cast. Starting from
    ``expected``, the accuracies and the quality of the texts are estimated in
    turn; with many votes, the estimate replaces a share of ``trust`` of what was
    expected. Good and bad texts are taken to be equally likely before the votes.
    """
    signs = np.repeat([-1.0, 1.0], [patterns.shape[1] - supporters, supporters])
    # Most values of a bad text are usual too, so all votes for a text weigh as much as one against it.
    share = np.where(signs > 0, 1 / supporters, 1)
    cast = patterns.T @ counts
    # A hundred votes of the expected accuracy stand for what is known beforehand.
    weight = trust * cast / (cast + 100)
    accuracy = expected = np.broadcast_to(expected, len(signs))
    for _ in range(rounds):
        evidence = patterns @ (signs * share * np.log(accuracy / (1 - accuracy)))
        good = 1 / (1 + np.exp(-evidence))
        right = patterns.T @ (counts * good)
        right = np.where(signs > 0, right, cast - right) / np.maximum(cast, 1)
        updated = np.clip(expected + weight * (right - expected), 0.01, 0.999)
        if np.abs(updated - accuracy).max() < 1e-9:
            break
        accuracy = updated
    return good


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Signals of every whole text and ``quality``, the probability that it is good.

    Returns ``id_column``, the counts of ``Signals`` and ``quality``. A null
    text counts as empty; a text without words has zero signals and gets no
    votes. Every row is judged by itself, also rows with equal ids. Other
    columns are not looked at.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))
    kind = texts.schema["_id"].dataType.simpleString()
    weights = 2 ** np.arange(len(EXPECTED))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            signals = text_signals(text_column(batch, "_text"))
            columns = [pa.array(c.astype(np.int64)) for c in (*signals, votes(signals) @ weights)]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), *columns], ["_id", *Signals._fields, "_votes"])

    fields = ", ".join(f"{name} bigint" for name in (*Signals._fields, "_votes"))
    seen = texts.mapInArrow(look, f"_id {kind}, {fields}").checkpoint()

    # With four outcomes a rule there are at most 4,096 different rows of votes.
    found = seen.groupBy("_votes").agg(F.count(F.lit(1)).alias("n")).orderBy("_votes").collect()
    codes = np.array([r["_votes"] for r in found], np.int64)
    patterns = codes[:, None] // weights % 2
    quality = fit_votes(patterns, np.array([r["n"] for r in found], float), EXPECTED, len(RULES), TRUST)
    table = docs.sparkSession.createDataFrame([(int(c), float(q)) for c, q in zip(codes, quality)], "_votes bigint, quality double")
    judged = seen.join(F.broadcast(table), "_votes")
    return judged.select(F.col("_id").alias(id_column), *Signals._fields, "quality")
