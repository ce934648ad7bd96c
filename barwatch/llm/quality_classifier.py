"""Document quality learned from preferences between pairs of documents.

In a Bradley-Terry model the better of two documents wins with a probability
that depends on the difference of their scores. Scores are linear in a few
features of the text, so the weights come from logistic regression on feature
differences. A quantile of the scores then separates good from bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from barwatch.functions.ranking import global_row_number
from barwatch.llm.jaccard_join import stored
from barwatch.llm.text_batches import slices, text_column
from barwatch.llm.text_signals import text_signals

# Shares are compared on a logarithmic scale that starts here.
LEAST_SHARE = 0.01
# Keeps weights finite when the features separate all good from all bad documents.
PENALTY = 1e-3


class QualityModel(NamedTuple):
    """Feature weights, and the score that separates good from bad."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of beating a document that stands on the threshold."""
        raw = ((features - self.mean) / self.spread) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.threshold - raw, -700, 700)))


def text_features(texts: pa.Array) -> np.ndarray:
    """Features of every whole text, one row each; an empty text has those of zero counts."""
    s = text_signals(texts)
    words, lines, chars = np.maximum(s.n_words, 1), np.maximum(s.n_lines, 1), np.maximum(s.word_chars, 1)
    shares = [s.n_symbols / words, s.n_marks / words, s.n_repeat_words / words, s.n_dup_lines / lines, s.n_capitals / chars]
    long_words = np.maximum(chars / words - 6, 0)
    short_words = np.maximum(4 - chars / words, 0)
    return np.stack([*(np.log(x + LEAST_SHARE) for x in shares), long_words, short_words, np.log1p(s.n_words)], axis=1)


def best_weights(sums: Callable[[np.ndarray], np.ndarray], n: int, pairs: int, penalty: float) -> np.ndarray:
    """Newton steps on the penalised logistic loss; ``sums`` gives those of ``preference_sums`` over all pairs."""
    weights = np.zeros(n)
    for _ in range(50):
        total = sums(weights) / pairs
        slope = total[:n] - penalty * weights
        bend = total[n:].reshape(n, n) + penalty * np.eye(n)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def preference_sums(gap: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Slope and curvature of the likelihood that each better document wins, added up over the pairs."""
    lost = 1 / (1 + np.exp(np.clip(gap @ weights, -700, 700)))
    return np.concatenate([gap.T @ lost, ((gap * (lost * (1 - lost))[:, None]).T @ gap).reshape(-1)])


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = 200_000, seed: int = 7, penalty: float = PENALTY) -> QualityModel:
    """Fit the weights on random pairs of one good and one bad document, all given as arrays.

    The threshold is the quantile of all scores at the share of bad documents.
    With only good or only bad documents there is nothing to prefer: all
    weights are zero, and every document counts as of the kind seen.
    """
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    scaled = (features - mean) / spread
    if good.all() or not good.any():
        return QualityModel(mean, spread, np.zeros(features.shape[1]), -1.0 if good.any() else 1.0)
    random = np.random.default_rng(seed)
    better = random.choice(np.flatnonzero(good), pairs)
    worse = random.choice(np.flatnonzero(~good), pairs)
    gap = scaled[better] - scaled[worse]
    weights = best_weights(lambda w: preference_sums(gap, w), features.shape[1], pairs, penalty)
    raw = scaled @ weights
    cut = float(np.quantile(raw, 1 - good.mean()))
    # Midway between the scores next to the quantile, so that neither stands on it.
    above, below = raw[raw > cut], raw[raw <= cut]
    return QualityModel(mean, spread, weights, float((above.min() + below.max()) / 2) if len(above) else cut)


def _matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(rows.flatten()).reshape(len(rows), -1)


def labelled_features(docs: DataFrame, labels: DataFrame, id_column: str, text_column_name: str) -> DataFrame:
    """``_good`` (1 or 0) and the features of every labelled document, numbered by ``_n`` from 0, bad ones first."""
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column_name).alias("_text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            rows = text_features(text_column(batch, "_text"))
            ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.ListArray.from_arrays(ends, rows.reshape(-1))], ["_id", "_features"])

    # Features are much smaller than texts, so it is they that move to the labels.
    schema = StructType([texts.schema["_id"], StructField("_features", ArrayType(DoubleType()))])
    known = labels.select(F.col(id_column).alias("_id"), (F.col("quality") > 0).cast("int").alias("_good"))
    found = texts.mapInArrow(describe, schema).join(known, "_id")
    return global_row_number(found, ["_good", F.xxhash64("_id"), "_features"], "_n", start=0)


def pair_gaps(rows: DataFrame, bad: int, good: int, opponents: int) -> DataFrame:
    """Feature differences (``gap``) of pairs of a good and a bad document.

    Every document of the larger kind meets ``opponents`` of the other, which
    take turns, so every document of both kinds is in a pair.
    """
    worse = rows.where("_good = 0").select(F.col("_n").alias("_place"), F.col("_features").alias("_worse"))
    better = rows.where("_good = 1").select((F.col("_n") - bad).alias("_place"), F.col("_features").alias("_better"))
    many, few = (better, worse) if good >= bad else (worse, better)
    turns = F.transform(F.sequence(F.lit(0), F.lit(opponents - 1)), lambda k: (F.col("_place") * opponents + k) % min(bad, good))
    met = many.withColumn("_place", F.explode(turns)).join(few, "_place")
    return met.select(F.zip_with("_better", "_worse", lambda x, y: x - y).alias("gap"))


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, id_column: str = "doc_id", text_column_name: str = "text", opponents: int = 8) -> QualityModel:
    """Fit the model on all labelled documents for which ``usable`` holds.

    ``labels`` has ``id_column`` and ``quality`` (1 good, 0 bad; rows with null
    are left out). The threshold is the score that as many labelled documents
    fall short of as are bad. With only one kind of label every document counts
    as of that kind, without any as good.
    """
    known = labels.where(usable & F.col("quality").isNotNull() & F.col(id_column).isNotNull())
    rows = labelled_features(docs, known, id_column, text_column_name)
    n = text_features(pa.array([""], pa.large_string())).shape[1]
    each = [F.col("_features")[i] for i in range(n)]
    counts = [F.count(F.lit(1)), F.count_if(F.col("_good") == 1)]
    total, good, *moments = rows.agg(*counts, *map(F.avg, each), *map(F.stddev_pop, each)).first()
    if good in (0, total):
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(n), 1.0 if total and not good else -1.0)
    # Rounded, as the last digits of a distributed sum depend on the order of its parts.
    mean, spread = np.round(moments[:n], 9), np.round(np.array(moments[n:]) + 1e-6, 9)
    bad = total - good
    gaps = stored(pair_gaps(rows, bad, good, opponents), "preferences")

    def sums(weights: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = sum((preference_sums(_matrix(b.column("gap")) / spread, weights) for b in batches if b.num_rows), np.zeros(n + n * n))
            yield pa.RecordBatch.from_arrays([pa.array([part.tolist()], pa.list_(pa.float64()))], ["sums"])

        return _matrix(gaps.mapInArrow(add, "sums array<double>").toArrow().column("sums").combine_chunks()).sum(axis=0)

    weights = np.round(best_weights(sums, n, max(bad, good) * opponents, PENALTY), 9)
    raw = sum(((x - float(m)) / float(s) * float(w) for x, m, s, w in zip(each, mean, spread, weights)), F.lit(0.0))
    scores = global_row_number(rows.select(raw.alias("_raw"), F.col("_n").alias("_row")), ["_raw", "_row"], "_rank")
    below = scores.where(F.col("_rank") == bad).first()["_raw"]
    above = scores.where(F.col("_raw") > below).agg(F.min("_raw")).first()[0]
    # Midway between two scores, so that no document stands on the threshold.
    return QualityModel(mean, spread, weights, below if above is None else (below + above) / 2)


def score_quality(docs: DataFrame, model: QualityModel, text_column_name: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score`` (0 to 1, good from 0.5 on) to every row; null texts count as empty.

    A column of that name that is already there is replaced.
    """
    own = docs.drop(score)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.scores(text_features(text_column(part, "text"))) for part in slices(iter([batch]), "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return own.withColumn(score, judge(F.col(text_column_name)))
