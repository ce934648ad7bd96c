import math

import numpy as np
from pyspark.sql import functions as F

from barwatch.operators import detectors, forest


def test_planted_outlier_is_flagged_and_count_law():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 4))
    x[123] = [9.0, -9.0, 9.0, 9.0]
    scores = forest.isolation_scores(x)
    flags = forest.flag_most_isolated(scores)
    assert flags[123]
    assert flags.sum() == math.ceil(0.04 * (500 - 1))


def test_constant_and_single_row_series_have_no_flags():
    assert not forest.flag_most_isolated(forest.isolation_scores(np.ones((40, 4)))).any()
    assert not forest.flag_most_isolated(forest.isolation_scores(np.ones((1, 4)))).any()


def test_nearly_equal_values_never_leave_a_side_empty():
    for seed in range(60):
        steps = np.random.default_rng(seed).integers(0, 3, size=(60, 4))
        x = 1.0 + steps * np.finfo(float).eps
        assert np.isfinite(forest.isolation_scores(x, n_trees=20, seed=seed)).all()


def test_rerun_gives_same_scores():
    x = np.random.default_rng(3).normal(size=(300, 3))
    assert np.array_equal(forest.isolation_scores(x), forest.isolation_scores(x))


def test_spark_flags_do_not_depend_on_row_order(spark):
    rng = np.random.default_rng(11)
    rows = []
    for sym in ("AAA", "BBB"):
        for i in range(120):
            rows.append((sym, i, float(rng.normal()), float(rng.normal()), float(rng.normal()), float(rng.normal())))
    df = spark.createDataFrame(
        rows, "symbol string, date int, daily_return_pct double, volume_ratio double, daily_range_pct double, bb_width double"
    )
    a = detectors.forest_flags(df)
    b = detectors.forest_flags(df.orderBy(F.rand(5)).repartition(7))
    assert a.exceptAll(b).count() == 0
    per = a.groupBy("symbol").agg(F.count_if("flag_iforest").alias("n")).collect()
    assert {r.n for r in per} == {math.ceil(0.04 * 119)}


def test_a_column_with_missing_values_counts_as_constant():
    x = np.random.default_rng(5).normal(size=(300, 4))
    without = x * [1.0, 1.0, 0.0, 1.0]
    x[7, 2] = np.nan
    assert np.array_equal(forest.isolation_scores(x), forest.isolation_scores(without))


def test_scores_are_those_of_trees_grown_node_by_node():
    # Many equal values, so that nodes differ in which columns they can be split by.
    x = np.random.default_rng(9).integers(0, 3, size=(90, 4)).astype(float)
    n_trees, psi, depth = 6, 64, 6
    rng = np.random.default_rng(1)
    rows = rng.permuted(np.tile(np.arange(90, dtype=np.int32), (n_trees, 1)), axis=1)[:, :psi]
    # Each node with the rows of its sample and all rows that reach it.
    level, paths = [(t, x[rows[t]], np.arange(90)) for t in range(n_trees)], np.zeros((n_trees, 90))
    for d in range(depth + 1):
        below, picks, cuts = [], rng.random(len(level)), rng.random(len(level))
        for (tree, sample, all_rows), pick, part in zip(level, picks, cuts):
            varied = np.flatnonzero(sample.max(axis=0) > sample.min(axis=0))
            if d == depth or not varied.size:
                paths[tree, all_rows] = d + forest.average_path_length(np.array([len(sample)]))
                continue
            column = varied[int(pick * varied.size)]
            low, high = sample[:, column].min(), sample[:, column].max()
            cut = max(low + part * (high - low), np.nextafter(low, high))
            for side in (np.less, np.greater_equal):
                below.append((tree, sample[side(sample[:, column], cut)], all_rows[side(x[all_rows, column], cut)]))
        level = below
    expected = 2.0 ** (-paths.mean(axis=0) / forest.average_path_length(np.array([psi])))
    assert np.allclose(forest.isolation_scores(x, n_trees, psi, seed=1), expected)


def test_samples_drawn_once_for_series_of_equal_length():
    rng = np.random.default_rng(3)
    drawn = {}
    for n in (300, 40, 300, 300, 1):
        x = rng.normal(size=(n, 4))
        assert (forest.isolation_scores(x, drawn=drawn) == forest.isolation_scores(x)).all()
    assert len(drawn) == 3
