import datetime as dt

from pyspark.sql import functions as F

from barwatch.operators import deliveries as ops
from barwatch.schema import DATA_SOURCES, DELIVERIES, DOWNLOAD_LINES, VENDOR_BARS
from barwatch.sources.csv_lines import parse_download_lines

T0 = dt.datetime(2026, 1, 5, 9, 0, 0)


def test_csv_parsing_and_quarantine(spark):
    name = "s3a://landing/vendor/2026-01-05/ABC.NS.csv"
    # Made-up file lines, including the malformed kinds vendors send.
    lines = [
        (name, 1, "Date,Open,High,Low,Close,Adj Close,Volume"),
        (name, 2, "2024-01-02,10.5,11,10,10.75,10.7,1200"),
        (name, 3, "  2024-01-03,null,null,null,null,null,null\r"),
        (name, 4, "2024-01-04,10,11,9,N/A,10,900"),
        (name, 5, "2024-01-05,10,11,9,10.2,10.1"),
        (name, 6, "04/01/2024,10,11,9,10,10,5"),
        (name, 7, "0000-00-00,10,11,9,10,10,5"),
        (name, 8, ""),
        (name, 9, "<html><body>error</body></html>"),
        (name, 10, "2024-01-08,1,2,3,4,5,6,7"),
        (name, 11, "2024-01-09,abc,2,1,1,1,1"),
        (name, 12, "2024-01-10,1,2,1,1,1,1.5"),
        (name, 2, "2024-01-02,10.5,11,10,10.75,10.7,1200"),
    ]
    df = spark.createDataFrame(lines, DOWNLOAD_LINES)
    parsed, quarantine = parse_download_lines(df)
    got = {r.line_no: r for r in parsed.collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[2].symbol == "ABC.NS" and got[2].volume == 1200 and got[2].close == 10.75
    assert got[3].close is None and got[4].close is None and got[5].volume is None
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {6: "bad_date", 7: "bad_date", 9: "bad_date", 10: "too_many_fields",
                       11: "bad_price", 12: "bad_volume"}


def _tables(spark):
    deliveries = spark.createDataFrame([
        (1, 10, "X", dt.date(2023, 1, 1), dt.date(2026, 1, 5), T0, "ok", None, "a/X.csv"),
        (2, 10, "X", dt.date(2023, 1, 1), dt.date(2026, 1, 6), T0 + dt.timedelta(days=1), "ok", None, "a/X.csv"),
        (3, 20, "X", dt.date(2023, 1, 1), dt.date(2026, 1, 6), T0, "ok", None, "b/X.csv"),
        (4, 20, "Y", dt.date(2023, 1, 1), dt.date(2026, 1, 6), T0, "ok", None, "b/Y.csv"),
        (5, 10, "Y", dt.date(2023, 1, 1), dt.date(2026, 1, 6), T0, "error", "HTTP 500", "a/Y.csv"),
    ], DELIVERIES)
    sources = spark.createDataFrame([
        (10, "Primary", 1, False, T0), (20, "Backup", 5, True, T0)], DATA_SOURCES)
    d = dt.date(2026, 1, 2)
    bars = spark.createDataFrame([
        ("X", 1, d, 1.0, 1.0, 1.0, 1.0, 1.0, 100),
        ("X", 2, d, 2.0, 2.0, 2.0, 2.0, 2.0, 200),
        ("X", 2, d, 2.0, 2.0, 2.0, 2.0, 2.0, 200),
        ("X", 3, d, 3.0, 3.0, 3.0, 3.0, 3.0, 300),
        ("Y", 4, d, 4.0, 4.0, 4.0, float("nan"), 4.0, 400),
        ("Y", 9, d, 5.0, 5.0, 5.0, 5.0, 5.0, 500),
        ("X", 1, None, 1.0, 1.0, 1.0, 1.0, 1.0, 100),
    ], VENDOR_BARS)
    return bars, deliveries, sources


def test_latest_fallback_and_fallback_report(spark):
    bars, deliveries, sources = _tables(spark)
    latest = ops.latest_delivery(bars, deliveries)
    got = {(r.symbol, r.source_id): (r.close, r.delivery_id) for r in latest.collect()}
    assert got == {("X", 10): (2.0, 2), ("X", 20): (3.0, 3), ("Y", 20): (None, 4)}
    chosen = {(r.symbol, r.source_id) for r in ops.source_fallback(latest, sources).collect()}
    assert chosen == {("X", 10), ("Y", 20)}
    fb = ops.symbol_fallbacks(latest, deliveries, sources).collect()
    assert [(r.symbol, r.source_id, r.failed_deliveries) for r in fb] == [("Y", 20, 1)]


def test_validation_rules(spark):
    bars, deliveries, _ = _tables(spark)
    _, rejected = ops.validate_bars(bars, deliveries)
    reasons = sorted((r.delivery_id, r.reason) for r in rejected.collect())
    assert reasons == [(1, "null_date"), (4, "nan_price"), (9, "unknown_delivery")]


def test_restatements(spark):
    bars, deliveries, _ = _tables(spark)
    rows = ops.restated_bars(bars, deliveries).collect()
    assert [(r.symbol, r.source_id, r.versions, r.first_close, r.final_close) for r in rows] == [
        ("X", 10, 2, 1.0, 2.0)
    ]


def test_company_default_and_quote(spark):
    inst = spark.createDataFrame([("X", " Xeno Ltd "), ("Y", None)], "symbol string, company string")
    bars = spark.createDataFrame(
        [("X", dt.date(2024, 1, 1), 1.0, 5), ("X", dt.date(2024, 1, 2), None, 6),
         ("Z", dt.date(2024, 1, 1), 2.0, None)], "symbol string, date date, close double, volume bigint")
    named = {r.symbol: r.company for r in ops.attach_company(bars, inst).collect()}
    assert named == {"X": " Xeno Ltd ", "Z": "Z"}
    quotes = {r.symbol: (r.close, r.volume) for r in ops.latest_quote(bars).collect()}
    assert quotes == {"X": (1.0, 6), "Z": (2.0, None)}
