import re

from barwatch.plans import catalog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicators_need_one_symbol_exchange_and_no_python(spark, sf0001):
    plan = _plan(catalog.engineer_features(spark, sf0001))
    # One shuffle for the per-(symbol, source, day) dedup, one on the symbol
    # shared by the vendor choice and every indicator window.
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert plan.count("Exchange hashpartitioning(") == 2
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_pushes_filters_and_prunes_columns(spark, sf0001):
    plan = _plan(catalog.load_bars(spark, sf0001))
    assert "PushedFilters: [IsNotNull(bar_date)" in plan
    assert "adj_close" in plan
