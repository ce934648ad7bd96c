"""Each query with reference SQL gives the same rows as DuckDB on the sample tables."""

import math

import duckdb
import pytest

from barwatch.plans import catalog, catalog_sql

TABLES = ("vendor_bars", "deliveries", "data_sources", "instruments", "download_lines", "run_history")
NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(catalog_sql)
    if n.endswith("_SQL") and n != "MARKET_COLUMNS_SQL"
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}") + 0.0
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, duck, sf001, name):
    sql = getattr(catalog_sql, f"{name.upper()}_SQL")
    df = getattr(catalog, name)(spark, sf001)
    expected = duck.execute(sql)
    expected_cols = [c[0] for c in duck.description]
    expected_rows = expected.fetchall()
    assert df.columns == expected_cols
    assert _rows(df.collect()) == _rows(expected_rows)
