import datetime as dt
import math

from pyspark.sql import functions as F

BARS_DDL = (
    "symbol string, date date, open double, high double, low double, close double, "
    "volume bigint, company string"
)


def bars_frame(spark, closes, symbol="TEST", volumes=None, start=dt.date(2024, 1, 1)):
    """Made-up daily bars: one per day from ``start``, with the given closes."""
    rows = []
    for i, c in enumerate(closes):
        vol = None if volumes is None else volumes[i]
        vol = 1000 if volumes is None else vol
        day = start + dt.timedelta(days=i)
        rows.append((symbol, day, c, c, c, c, vol, symbol))
    return spark.createDataFrame(rows, BARS_DDL)


def by_date(df, *cols):
    return [tuple(r) for r in df.orderBy("date").select(*cols).collect()]


def close_to(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def col_list(df, name, order="date"):
    return [r[0] for r in df.orderBy(order).select(F.col(name)).collect()]
