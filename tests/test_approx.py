"""Approximate queries against brute-force exact answers on the sample tables."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barwatch.operators import approx
from barwatch.plans import catalog


def _returns(spark, base):
    per = defaultdict(list)
    for r in catalog.engineer_features(spark, base).select("symbol", "daily_return_pct").collect():
        if r.daily_return_pct is not None:
            per[r.symbol].append(r.daily_return_pct)
    return {k: sorted(v) for k, v in per.items()}


def _rank_range(values, v):
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo, hi


def _rank_distance(values, v, target):
    lo, hi = _rank_range(values, v)
    return max(lo - target, target - hi, 0)


def _near_a_fence(values, x, eps=0.001, multiplier=2.0):
    """Whether quartiles of an allowed rank can put the fence on either side of x."""
    allowed = []
    for p in (0.25, 0.75):
        off = {v: _rank_distance(values, v, p * len(values)) for v in values}
        limit = max(eps * len(values), 1)  # an exact quartile can lie between two values
        allowed.append([v for v in off if off[v] <= limit])
    lower = [a - multiplier * (b - a) for a in allowed[0] for b in allowed[1]]
    upper = [b + multiplier * (b - a) for a in allowed[0] for b in allowed[1]]
    return min(lower) <= x <= max(lower) or min(upper) <= x <= max(upper)


def test_quantiles_within_rank_error(spark, sf0001):
    rets = _returns(spark, sf0001)
    rows = catalog.approx_return_quantiles(spark, sf0001).collect()
    assert {r.symbol for r in rows} == set(rets)
    for r in rows:
        vals = rets[r.symbol]
        n = len(vals)
        assert r.n == n and r.value in vals
        off = _rank_distance(vals, r.value, r.p * n)
        # Where no value is that near, as in short series, the nearest one counts.
        assert off <= max(0.01 * n, min(_rank_distance(vals, v, r.p * n) for v in vals)) + 1e-9


@pytest.mark.parametrize("eps", [0.01, 0.001])
def test_short_and_long_series_meet_the_rank_limit(spark, eps):
    sizes = {"one": 1, "two": 2, "month": 21, "short": 997, "long": 100_000}
    rows = [spark.range(n).select(F.lit(s).alias("symbol"), (F.pmod(F.xxhash64("id"), F.lit(n)) * 1.0).alias("daily_return_pct")) for s, n in sizes.items()]
    market = rows[0]
    for r in rows[1:]:
        market = market.union(r)
    values = {r.symbol: sorted(r.v) for r in market.groupBy("symbol").agg(F.collect_list("daily_return_pct").alias("v")).collect()}
    found = approx.return_quantiles(market, eps).collect()
    assert len(found) == 7 * len(sizes)
    for r in found:
        own = values[r.symbol]
        low, high = bisect.bisect_left(own, r.value) + 1, bisect.bisect_right(own, r.value)
        target = min(max(r.p * len(own), 1), len(own))
        assert high >= low and max(low - target, target - high, 0) <= max(eps * len(own), 0.5) + 1e-9


def test_approx_fences_are_exact_up_to_the_rank_limit(spark, sf0001):
    rets = _returns(spark, sf0001)
    exact = {(r.symbol, r.date): r.flag_iqr for r in catalog.iqr_flags(spark, sf0001).collect()}
    approx = {(r.symbol, r.date): r.flag_iqr for r in catalog.approx_iqr_flags(spark, sf0001).collect()}
    market = {(r.symbol, r.date): r.daily_return_pct for r in catalog.engineer_features(spark, sf0001).collect()}
    assert exact.keys() == approx.keys()
    for (symbol, date), flagged in approx.items():
        assert flagged == exact[symbol, date] or _near_a_fence(rets[symbol], market[symbol, date])


def test_distinct_symbols_per_day_close_to_exact(spark, sf001):
    from barwatch.sources.tables import read_table

    lines = read_table(spark, sf001, "vendor_bars").where("bar_date IS NOT NULL")
    per_day = lines.select("bar_date", "symbol").distinct().groupBy("bar_date").count()
    exact = {r.bar_date: r["count"] for r in per_day.collect()}
    approx = {r.bar_date: r.symbols for r in catalog.approx_daily_symbol_count(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        assert math.fabs(approx[day] - n) <= max(1, 0.1 * n)
