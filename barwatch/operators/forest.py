"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) fitted per symbol.

MLlib has no isolation forest, so the model is written in NumPy and run once
per symbol with ``groupBy("symbol").applyInArrow``: Spark shuffles and
schedules the symbols, and each Python task fits and scores one symbol's
bars. Only the key, the date and the standardized features cross into Python.

All trees of a forest are grown together, one depth level at a time, with
array operations over every (tree, sample) pair, so a 200-tree forest costs a
handful of NumPy calls per level rather than a Python call per node.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EULER_GAMMA = 0.5772156649
# So many lengths of series have their samples kept, each half a megabyte.
KEPT_DRAWS = 16


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a BST of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    two = m == 2
    big = m > 2
    out[two] = 1.0
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def _varied(x: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every stretch of two or more ``rows``, which columns of ``x`` hold different values in it.

    Mostly all do, which the first two rows show already; only the other
    stretches are looked at as a whole.
    """
    starts = np.cumsum(sizes) - sizes
    varied = x.take(rows[starts], axis=0) != x.take(rows[starts + 1], axis=0)
    unclear = ~np.logical_and.reduce(list(varied.T))
    if unclear.any():
        values, size = x.take(rows[np.repeat(unclear, sizes)], axis=0), sizes[unclear]
        starts = np.cumsum(size) - size
        varied[unclear] = np.maximum.reduceat(values, starts, axis=0) > np.minimum.reduceat(values, starts, axis=0)
    return varied


def _draw(n: int, n_trees: int, psi: int, seed: int, drawn: dict) -> tuple[np.ndarray, np.random.Generator]:
    """``psi`` of ``n`` row numbers for each tree, without replacement, and the generator for all later draws.

    They depend on the length of a series alone, and symbols of one exchange
    mostly have equally many bars, so ``drawn`` keeps those of a few lengths.
    """
    rng = np.random.default_rng(seed)
    key = (n, n_trees, psi, seed)
    if key not in drawn:
        # The first psi of a random permutation.
        rows = rng.permuted(np.tile(np.arange(n, dtype=np.int32), (n_trees, 1)), axis=1)[:, :psi].reshape(-1).astype(np.int64)
        if len(drawn) >= KEPT_DRAWS:
            drawn.pop(next(iter(drawn)))
        drawn[key] = rows, rng.bit_generator.state
    rows, rng.bit_generator.state = drawn[key]
    return rows, rng


def _grow(
    x: np.ndarray, rows: np.ndarray, n_trees: int, psi: int, max_depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow ``n_trees`` trees as flat arrays of nodes, each over ``psi`` of the given ``rows`` of ``x``.

    The first ``n_trees`` nodes are the roots. Returns (feature, threshold,
    below, path): rows under the threshold go on to node ``below``, others to
    the one after it. A leaf leads to itself, as no value reaches its missing
    threshold; ``path`` is its path length.
    """
    width = x.shape[1]
    sizes = np.full(n_trees, psi)
    lengths = average_path_length(np.arange(psi + 1))
    levels, known = [], 0
    for depth in range(max_depth + 1):
        feature, threshold = np.zeros(sizes.size, np.int64), np.full(sizes.size, np.nan)
        below = known + np.arange(sizes.size)
        path = depth + lengths[sizes]
        levels.append((feature, threshold, below, path))
        known += sizes.size
        several = sizes > 1
        if depth == max_depth or not several.any():
            break

        # Rows stay grouped by node, so each node is one stretch of them.
        rows = rows[np.repeat(several, sizes)]
        draws, split, sizes = rng.random((2, sizes.size))[:, several], np.flatnonzero(several), sizes[several]
        # For every node the number of its non-constant features up to each one.
        counts = [np.zeros(split.size, np.int64)]
        for column in _varied(x, rows, sizes).T:
            counts.append(counts[-1] + column)
        varied = counts[-1] > 0
        # A random non-constant feature and a uniform cut between its extremes.
        pick = np.floor(draws[0] * counts[-1])
        chosen = sum((count <= pick).astype(np.int64) for count in counts[1:-1])
        if not varied.all():
            rows = rows[np.repeat(varied, sizes)]
            split, sizes, chosen, draws = split[varied], sizes[varied], chosen[varied], draws[:, varied]
        if not split.size:
            break
        starts = np.cumsum(sizes) - sizes
        values = x.reshape(-1).take(rows * width + np.repeat(chosen, sizes), mode="clip")
        low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
        # Above the smallest value even after rounding, so that both sides hold points.
        cut = np.maximum(low + draws[1] * (high - low), np.nextafter(low, high))
        feature[split], threshold[split], path[split] = chosen, cut, 0.0
        below[split] = known + 2 * np.arange(split.size)

        # Within each split node, rows under the cut move before the others.
        under = values < np.repeat(cut, sizes)
        n_under = np.add.reduceat(under, starts, dtype=np.int64)
        sizes = np.stack([n_under, sizes - n_under], axis=1).reshape(-1)
        if depth + 1 == max_depth:
            # Nodes of the last level are never split, so only their sizes count.
            continue
        first = np.repeat(np.tile([True, False], split.size), sizes)
        order = np.empty_like(rows)
        order[np.flatnonzero(first)], order[np.flatnonzero(~first)] = np.flatnonzero(under), np.flatnonzero(~under)
        rows = rows.take(order, mode="clip")
    return tuple(np.concatenate(part) for part in zip(*levels))


def isolation_scores(
    x: np.ndarray, n_trees: int = 200, max_samples: int = 256, seed: int = 42, drawn: dict | None = None
) -> np.ndarray:
    """Anomaly score 2^(-E[h(x)] / c(psi)) of every row of ``x`` (higher is odder).

    Calls that share the dict ``drawn`` draw samples once for series of equal length.
    """
    n = x.shape[0]
    if n == 0:
        return np.zeros(0)
    psi = min(max_samples, n)
    max_depth = max(int(math.ceil(math.log2(psi))), 0) if psi > 1 else 0
    # A column with missing values has no order; like a constant one it is never chosen.
    x = np.ascontiguousarray(np.where(np.isnan(x).any(axis=0), 0.0, x))
    rows, rng = _draw(n, n_trees, psi, seed, {} if drawn is None else drawn)
    feature, threshold, below, path = _grow(x, rows, n_trees, psi, max_depth, rng)

    # Every row starts at every root and goes down one level at a time; a few
    # trees together, so that their arrays stay in the processor's cache.
    values, row = x.reshape(-1), np.arange(n) * x.shape[1]
    paths = np.empty((n_trees, n))
    several = max(1, 16_384 // n)
    for first in range(0, n_trees, several):
        node = np.repeat(np.arange(first, min(first + several, n_trees))[:, None], n, axis=1)
        for _ in range(max_depth):
            place = feature.take(node, mode="clip") + row
            node = below.take(node, mode="clip") + (values.take(place, mode="clip") >= threshold.take(node, mode="clip"))
        paths[first : first + several] = path.take(node, mode="clip")
    norm = float(average_path_length(np.array([psi]))[0])
    if norm <= 0.0:
        return np.full(n, 0.5)
    return np.power(2.0, -paths.mean(axis=0) / norm)


def flag_most_isolated(scores: np.ndarray, contamination: float = 0.04) -> np.ndarray:
    """True where the score is strictly above its (1 - contamination) percentile."""
    if scores.size == 0:
        return np.zeros(0, dtype=bool)
    cutoff = np.percentile(scores, 100.0 * (1.0 - contamination))
    return scores > cutoff


def forest_flags_for_group(
    rows: pa.Table,
    keep_cols: list[str],
    time_col: str,
    feature_cols: list[str],
    out_col: str,
    n_trees: int,
    max_samples: int,
    seed: int,
    contamination: float,
    drawn: dict | None = None,
) -> pa.Table:
    """Fit and score one symbol and return ``keep_cols`` plus the flag.

    Rows are sorted by time first, so the result never depends on how Spark
    ordered the group.
    """
    rows = rows.take(pc.sort_indices(rows.column(time_col)))
    if feature_cols:
        x = np.stack([rows.column(c).to_numpy() for c in feature_cols], axis=1)
        flags = flag_most_isolated(isolation_scores(x, n_trees, max_samples, seed, drawn), contamination)
    else:
        flags = np.zeros(rows.num_rows, dtype=bool)
    return rows.select(keep_cols).append_column(out_col, pa.array(flags))
