"""Reference SQL (DuckDB dialect) for the catalogue queries with exact results.

Each constant states, in plain SQL over the raw tables registered as views
under their own names, what the query of the same name in ``catalog``
returns. The tests run both and compare. The SQL is built from shared common
table expressions so that every query restates the same load and indicator
definitions. Division by zero is written ``x / NULLIF(y, 0)`` to give NULL,
as ``try_divide`` does in Spark.
"""

from __future__ import annotations

RUN_AT_LITERAL = "TIMESTAMP '2026-03-20 18:00:00'"

_PRICES = ("open", "high", "low", "close", "adj_close")


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan(v.{c}) THEN NULL ELSE v.{c} END AS {c}"


LINES_CTE = f"""
lines AS (
  SELECT v.symbol, d.source_id, v.bar_date, d.received_at, v.delivery_id,
         {", ".join(_nan_null(c) for c in _PRICES)}, v.volume
  FROM vendor_bars v JOIN deliveries d ON v.delivery_id = d.delivery_id
  WHERE v.bar_date IS NOT NULL
)"""

LATEST_CTE = LINES_CTE + """,
latest_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, source_id, bar_date
    ORDER BY received_at DESC, delivery_id DESC, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, close DESC NULLS LAST, adj_close DESC NULLS LAST,
             volume DESC NULLS LAST) AS rn
  FROM lines
),
latest AS (
  SELECT symbol, source_id, bar_date, open, high, low, close, adj_close, volume,
         delivery_id, received_at
  FROM latest_ranked WHERE rn = 1
)"""

CHOSEN_CTE = LATEST_CTE + """,
offered AS (
  SELECT DISTINCT l.symbol, l.source_id, s.priority
  FROM latest l JOIN data_sources s ON l.source_id = s.source_id
),
chosen AS (
  SELECT symbol, source_id FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY priority, source_id) AS rn
    FROM offered) WHERE rn = 1
),
fallback AS (
  SELECT l.symbol, l.bar_date, l.source_id, l.open, l.high, l.low, l.close, l.adj_close, l.volume
  FROM latest l JOIN chosen c ON l.symbol = c.symbol AND l.source_id = c.source_id
)"""

BARS_CTE = CHOSEN_CTE + """,
bars AS (
  SELECT f.symbol, f.bar_date AS date, f.open, f.high, f.low, f.close, f.volume,
         coalesce(i.company, f.symbol) AS company
  FROM fallback f LEFT JOIN instruments i ON f.symbol = i.symbol
  WHERE f.bar_date >= DATE '2023-01-01' AND f.bar_date <= current_date
)"""


def _trailing(fn: str, col: str, n: int) -> str:
    return f"CASE WHEN count({col}) OVER w{n} = {n} THEN {fn}({col}) OVER w{n} END"


INDICATORS_CTE = BARS_CTE + f""",
ind0 AS (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close FROM bars
),
ind1 AS (
  SELECT *,
    (close / NULLIF(prev_close, 0) - 1) * 100 AS daily_return_pct,
    close / NULLIF(prev_close, 0) AS ratio,
    close - prev_close AS chg
  FROM ind0
),
ind2 AS (
  SELECT *,
    CASE WHEN chg > 0 THEN chg WHEN chg <= 0 THEN 0.0 END AS gain,
    CASE WHEN chg < 0 THEN -chg WHEN chg >= 0 THEN 0.0 END AS loss
  FROM ind1
),
ind3 AS (
  SELECT *,
    CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return,
    {_trailing("avg", "close", 5)} AS ma_5,
    {_trailing("avg", "close", 20)} AS ma_20,
    {_trailing("avg", "close", 50)} AS ma_50,
    {_trailing("stddev_samp", "daily_return_pct", 20)} AS volatility_20d,
    {_trailing("avg", "gain", 14)} AS avg_gain,
    {_trailing("avg", "loss", 14)} AS avg_loss,
    {_trailing("avg", "volume", 20)} AS volume_ma20,
    (high - low) / NULLIF(close, 0) * 100 AS daily_range_pct,
    (open - prev_close) / NULLIF(prev_close, 0) * 100 AS gap_pct,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd_close
  FROM ind2
  WINDOW w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
ind AS (
  SELECT symbol, date, open, high, low, close, volume, company, daily_return_pct, log_return,
    ma_5, ma_20, ma_50, volatility_20d,
    ma_20 + 2 * volatility_20d AS bb_upper,
    ma_20 - 2 * volatility_20d AS bb_lower,
    ((ma_20 + 2 * volatility_20d) - (ma_20 - 2 * volatility_20d)) / NULLIF(ma_20, 0) AS bb_width,
    100 - 100 / (1 + avg_gain / (avg_loss + 1e-9)) AS rsi_14,
    volume_ma20,
    volume / NULLIF(volume_ma20, 0) AS volume_ratio,
    daily_range_pct, gap_pct,
    CASE WHEN ma_5 > ma_20 THEN 'Bullish' ELSE 'Bearish' END AS trend_signal,
    sd_close
  FROM ind3
)"""

MARKET_COLUMNS_SQL = (
    "symbol, date, open, high, low, close, volume, company, daily_return_pct, log_return, "
    "ma_5, ma_20, ma_50, volatility_20d, bb_upper, bb_lower, bb_width, rsi_14, volume_ma20, "
    "volume_ratio, daily_range_pct, gap_pct, trend_signal"
)

MARKET_CTE = INDICATORS_CTE + f""",
market AS (
  SELECT {MARKET_COLUMNS_SQL} FROM ind WHERE daily_return_pct IS NOT NULL
)"""

SCORED_CTE = MARKET_CTE + f""",
stats AS (
  SELECT m.*,
    avg(daily_return_pct) OVER g AS mu,
    stddev_samp(daily_return_pct) OVER g AS sd,
    quantile_cont(daily_return_pct, 0.25) OVER g AS q1,
    quantile_cont(daily_return_pct, 0.75) OVER g AS q3
  FROM market m
  WINDOW g AS (PARTITION BY symbol)
),
flagged AS (
  SELECT {MARKET_COLUMNS_SQL},
    coalesce(abs(daily_return_pct - mu) / NULLIF(sd, 0) > 2.5, false) AS flag_zscore,
    coalesce(daily_return_pct IS NOT NULL AND (daily_return_pct < q1 - 2.0 * (q3 - q1)
             OR daily_return_pct > q3 + 2.0 * (q3 - q1)), false) AS flag_iqr,
    false AS flag_iforest,
    coalesce(close IS NOT NULL AND bb_upper IS NOT NULL AND bb_lower IS NOT NULL
             AND (close > bb_upper OR close < bb_lower), false) AS flag_bb,
    coalesce(volume_ratio > 2.5, false) AS flag_volume
  FROM stats
),
scored0 AS (
  SELECT *, CAST(flag_zscore::INT + flag_iqr::INT + flag_iforest::INT + flag_bb::INT
                 + flag_volume::INT AS INTEGER) AS anomaly_score
  FROM flagged
),
scored AS (
  SELECT *, anomaly_score >= 2 AS is_anomaly,
    CASE anomaly_score WHEN 0 THEN 'Normal' WHEN 1 THEN 'Watch' WHEN 2 THEN 'Moderate'
      WHEN 3 THEN 'High' WHEN 4 THEN 'Critical' WHEN 5 THEN 'Critical' ELSE 'Normal' END AS severity,
    CASE WHEN daily_return_pct > 0 THEN 'Positive Spike'
         WHEN daily_return_pct < 0 THEN 'Negative Drop' ELSE 'Neutral' END AS anomaly_direction
  FROM scored0
)"""

ANOMALIES_CTE = SCORED_CTE + f""",
anomalies AS (
  SELECT symbol, company, date, close, daily_return_pct, volume_ratio, anomaly_score, severity,
    anomaly_direction, flag_zscore, flag_iqr, flag_iforest, flag_bb, flag_volume,
    CAST({RUN_AT_LITERAL} AS TIMESTAMP) AS detected_at
  FROM scored WHERE is_anomaly
)"""


def _signed(col: str, digits: int) -> str:
    return f"CASE WHEN {col} IS NULL THEN '+nan' ELSE printf('%+.{digits}f', {col}) END"


def _with(cte: str, body: str) -> str:
    return "WITH" + cte + "\n" + body


LOAD_BARS_SQL = _with(BARS_CTE, "SELECT * FROM bars")
LATEST_DELIVERY_SQL = _with(LATEST_CTE, "SELECT * FROM latest")
SOURCE_FALLBACK_SQL = _with(CHOSEN_CTE, "SELECT * FROM fallback")
ATTACH_COMPANY_SQL = """
SELECT s.symbol, coalesce(i.company, s.symbol) AS company
FROM (SELECT DISTINCT symbol FROM vendor_bars) s LEFT JOIN instruments i ON s.symbol = i.symbol
"""
LOAD_SUMMARY_SQL = _with(
    BARS_CTE, "SELECT count(*)::BIGINT AS rows, count(DISTINCT symbol)::BIGINT AS symbols FROM bars"
)
LATEST_QUOTE_SQL = _with(
    BARS_CTE,
    """SELECT symbol,
  arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
  arg_max(volume, date) FILTER (WHERE volume IS NOT NULL) AS volume
FROM bars GROUP BY symbol""",
)
SYMBOL_FALLBACKS_SQL = _with(
    CHOSEN_CTE,
    """, req AS (
  SELECT symbol, count(*) FILTER (WHERE status IN ('error', 'empty'))::BIGINT AS failed_deliveries
  FROM deliveries GROUP BY symbol
)
SELECT r.symbol, c.source_id, s.source_name, r.failed_deliveries
FROM req r LEFT JOIN chosen c ON r.symbol = c.symbol
LEFT JOIN data_sources s ON c.source_id = s.source_id
WHERE c.source_id IS NULL OR s.is_backup""",
)
DELIVERY_SUMMARY_SQL = """
WITH per_delivery AS (SELECT delivery_id, count(*) AS n FROM vendor_bars GROUP BY delivery_id)
SELECT d.source_id, d.status, count(*)::BIGINT AS deliveries,
       count(DISTINCT d.symbol)::BIGINT AS symbols, coalesce(sum(p.n), 0)::BIGINT AS lines
FROM deliveries d LEFT JOIN per_delivery p ON d.delivery_id = p.delivery_id
GROUP BY d.source_id, d.status
"""
VALIDATE_BARS_SQL = """
SELECT v.symbol, v.delivery_id, v.bar_date, v.open, v.high, v.low, v.close, v.volume,
  CASE
    WHEN d.delivery_id IS NULL THEN 'unknown_delivery'
    WHEN d.symbol <> v.symbol THEN 'symbol_mismatch'
    WHEN v.bar_date IS NULL THEN 'null_date'
    WHEN isodow(v.bar_date) IN (6, 7) THEN 'weekend_date'
    WHEN coalesce(isnan(v.open), false) OR coalesce(isnan(v.high), false)
      OR coalesce(isnan(v.low), false) OR coalesce(isnan(v.close), false)
      OR coalesce(isnan(v.adj_close), false) THEN 'nan_price'
    WHEN v.close IS NOT NULL AND v.close <= 0 THEN 'non_positive_close'
    WHEN v.high IS NOT NULL AND v.low IS NOT NULL AND v.high < v.low THEN 'high_below_low'
  END AS reason
FROM vendor_bars v LEFT JOIN deliveries d ON v.delivery_id = d.delivery_id
WHERE reason IS NOT NULL
"""
RESTATED_BARS_SQL = _with(
    LATEST_CTE,
    """, versions AS (
  SELECT symbol, source_id, bar_date, count(*)::BIGINT AS versions
  FROM (SELECT DISTINCT symbol, source_id, bar_date, close, volume FROM lines)
  GROUP BY ALL
),
firsts AS (
  SELECT symbol, source_id, bar_date, close AS first_close, volume AS first_volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, source_id, bar_date
      ORDER BY received_at, delivery_id, close ASC NULLS FIRST, volume ASC NULLS FIRST) AS rn
    FROM lines) WHERE rn = 1
),
changed AS (
  SELECT l.symbol, l.source_id, l.bar_date
  FROM lines l JOIN latest f
    ON l.symbol = f.symbol AND l.source_id = f.source_id AND l.bar_date = f.bar_date
  WHERE (l.received_at < f.received_at
         OR (l.received_at = f.received_at AND l.delivery_id < f.delivery_id))
    AND (l.close IS DISTINCT FROM f.close OR l.volume IS DISTINCT FROM f.volume)
  GROUP BY ALL
)
SELECT c.symbol, c.source_id, c.bar_date, v.versions, fi.first_close, fi.first_volume,
       f.close AS final_close, f.volume AS final_volume
FROM changed c
JOIN versions v USING (symbol, source_id, bar_date)
JOIN firsts fi USING (symbol, source_id, bar_date)
JOIN latest f USING (symbol, source_id, bar_date)""",
)

_CSV_CTE = """
uniq AS (
  SELECT file_name, line_no, any_value(line) AS line FROM download_lines GROUP BY file_name, line_no
),
cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(line, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS txt
  FROM uniq
),
split AS (
  SELECT *, string_split(txt, ',') AS f, len(string_split(txt, ',')) AS n
  FROM cleaned WHERE line_no > 1 AND txt <> ''
),
tok AS (
  SELECT *,
    CASE WHEN n >= 1 AND f[1] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[1] END AS t_date,
    CASE WHEN n >= 2 AND f[2] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[2] END AS t_open,
    CASE WHEN n >= 3 AND f[3] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[3] END AS t_high,
    CASE WHEN n >= 4 AND f[4] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[4] END AS t_low,
    CASE WHEN n >= 5 AND f[5] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[5] END AS t_close,
    CASE WHEN n >= 6 AND f[6] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[6] END AS t_adj,
    CASE WHEN n >= 7 AND f[7] NOT IN ('null', 'NaN', 'NA', 'N/A', '') THEN f[7] END AS t_volume
  FROM split
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS d,
    CASE WHEN regexp_full_match(t_volume, '[+-]?[0-9]+') THEN TRY_CAST(t_volume AS BIGINT) END AS vol
  FROM tok
),
checked AS (
  SELECT *,
    CASE
      WHEN n > 7 THEN 'too_many_fields'
      WHEN d IS NULL THEN 'bad_date'
      WHEN (t_open IS NOT NULL AND NOT regexp_full_match(t_open, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR (t_high IS NOT NULL AND NOT regexp_full_match(t_high, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR (t_low IS NOT NULL AND NOT regexp_full_match(t_low, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR (t_close IS NOT NULL AND NOT regexp_full_match(t_close, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        OR (t_adj IS NOT NULL AND NOT regexp_full_match(t_adj, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
        THEN 'bad_price'
      WHEN t_volume IS NOT NULL AND vol IS NULL THEN 'bad_volume'
    END AS reason
  FROM typed
),
parsed AS (
  SELECT file_name, line_no,
    regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '[.]csv$', '') AS symbol,
    d AS date, CAST(t_open AS DOUBLE) AS open, CAST(t_high AS DOUBLE) AS high,
    CAST(t_low AS DOUBLE) AS low, CAST(t_close AS DOUBLE) AS close,
    CAST(t_adj AS DOUBLE) AS adj_close, vol AS volume
  FROM checked WHERE reason IS NULL
)"""

READ_BARS_CSV_SQL = _with(_CSV_CTE, "SELECT * FROM parsed")
UNION_SOURCES_SQL = _with(
    _CSV_CTE,
    """SELECT symbol, bar_date AS date, open, high, low, close, adj_close, volume, delivery_id,
       CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
FROM vendor_bars
UNION ALL
SELECT symbol, date, open, high, low, close, adj_close, volume, CAST(NULL AS BIGINT),
       file_name, line_no
FROM parsed""",
)


def _indicator_sql(*cols: str) -> str:
    return _with(INDICATORS_CTE, f"SELECT symbol, date, {', '.join(cols)} FROM ind")


DAILY_RETURN_SQL = _indicator_sql("daily_return_pct")
LOG_RETURN_SQL = _indicator_sql("log_return")
MOVING_AVERAGES_SQL = _indicator_sql("ma_5", "ma_20", "ma_50")
ROLLING_VOLATILITY_SQL = _indicator_sql("volatility_20d")
BOLLINGER_BANDS_SQL = _indicator_sql("bb_upper", "bb_lower", "bb_width")
RSI_SQL = _indicator_sql("rsi_14")
VOLUME_RATIO_SQL = _indicator_sql("volume_ma20", "volume_ratio")
DAILY_RANGE_SQL = _indicator_sql("daily_range_pct")
OPENING_GAP_SQL = _indicator_sql("gap_pct")
TREND_SIGNAL_SQL = _indicator_sql("trend_signal")
RETURN_FILL_FORWARD_SQL = _with(
    BARS_CTE,
    """, filled AS (
  SELECT symbol, date, last_value(close IGNORE NULLS) OVER (
    PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc
  FROM bars
)
SELECT symbol, date,
  (fc / NULLIF(lag(fc) OVER (PARTITION BY symbol ORDER BY date), 0) - 1) * 100 AS daily_return_ffill
FROM filled""",
)
ENGINEER_FEATURES_SQL = _with(MARKET_CTE, "SELECT * FROM market")
TEXTBOOK_BAND_FLAGS_SQL = _with(
    INDICATORS_CTE,
    """SELECT symbol, date, ma_20 + 2 * sd_close AS bb_upper_price,
  ma_20 - 2 * sd_close AS bb_lower_price,
  coalesce(close IS NOT NULL AND sd_close IS NOT NULL AND ma_20 IS NOT NULL
    AND (close > ma_20 + 2 * sd_close OR close < ma_20 - 2 * sd_close), false) AS flag_bb_price
FROM ind WHERE daily_return_pct IS NOT NULL""",
)
ZSCORE_FLAGS_SQL = _with(SCORED_CTE, "SELECT symbol, date, flag_zscore FROM scored")
IQR_FLAGS_SQL = _with(SCORED_CTE, "SELECT symbol, date, flag_iqr FROM scored")
BOLLINGER_FLAGS_SQL = _with(SCORED_CTE, "SELECT symbol, date, flag_bb FROM scored")
VOLUME_SPIKE_FLAGS_SQL = _with(SCORED_CTE, "SELECT symbol, date, flag_volume FROM scored")
STANDARDIZE_FEATURES_SQL = _with(
    MARKET_CTE,
    """, filled AS (
  SELECT symbol, date, coalesce(daily_return_pct, 0) AS a, coalesce(volume_ratio, 0) AS b,
         coalesce(daily_range_pct, 0) AS c, coalesce(bb_width, 0) AS d
  FROM market
)
SELECT symbol, date,
  coalesce((a - avg(a) OVER g) / NULLIF(stddev_pop(a) OVER g, 0), 0) AS z_return,
  coalesce((b - avg(b) OVER g) / NULLIF(stddev_pop(b) OVER g, 0), 0) AS z_volume_ratio,
  coalesce((c - avg(c) OVER g) / NULLIF(stddev_pop(c) OVER g, 0), 0) AS z_range,
  coalesce((d - avg(d) OVER g) / NULLIF(stddev_pop(d) OVER g, 0), 0) AS z_bb_width
FROM filled WINDOW g AS (PARTITION BY symbol)""",
)
RULE_BASED_SCORING_SQL = _with(SCORED_CTE, "SELECT * FROM scored")
DETECTOR_HIT_COUNTS_SQL = _with(
    SCORED_CTE,
    """SELECT symbol, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE flag_zscore)::BIGINT AS zscore,
  count(*) FILTER (WHERE flag_iqr)::BIGINT AS iqr,
  count(*) FILTER (WHERE flag_bb)::BIGINT AS bb,
  count(*) FILTER (WHERE flag_volume)::BIGINT AS volume,
  count(*) FILTER (WHERE anomaly_score = 0)::BIGINT AS score_0,
  count(*) FILTER (WHERE anomaly_score = 1)::BIGINT AS score_1,
  count(*) FILTER (WHERE anomaly_score = 2)::BIGINT AS score_2,
  count(*) FILTER (WHERE anomaly_score = 3)::BIGINT AS score_3,
  count(*) FILTER (WHERE anomaly_score = 4)::BIGINT AS score_4
FROM scored GROUP BY symbol""",
)
DAILY_SUMMARY_SQL = _with(
    MARKET_CTE,
    """SELECT symbol, company, date, close, daily_return_pct, rsi_14, volatility_20d, volume_ratio,
  trend_signal FROM market""",
)
SYMBOL_STATS_SQL = _with(
    MARKET_CTE,
    """SELECT symbol, company, count(*)::BIGINT AS trading_days,
  round(avg(close), 2) + 0.0 AS avg_close, round(min(close), 2) + 0.0 AS min_close,
  round(max(close), 2) + 0.0 AS max_close, round(avg(daily_return_pct), 4) + 0.0 AS avg_daily_return,
  round(avg(volatility_20d), 2) + 0.0 AS avg_volatility,
  round(avg(volume_ratio), 2) + 0.0 AS avg_volume_ratio
FROM market GROUP BY symbol, company""",
)
SYMBOL_REPORT_SQL = _with(
    MARKET_CTE,
    """SELECT symbol, count(close)::BIGINT AS trading_days,
  round_even(avg(close) * 100, 0) / 100 + 0.0 AS avg_close,
  round_even(min(close) * 100, 0) / 100 + 0.0 AS min_close,
  round_even(max(close) * 100, 0) / 100 + 0.0 AS max_close,
  round_even(avg(daily_return_pct) * 100, 0) / 100 + 0.0 AS avg_daily_return,
  round_even(avg(volatility_20d) * 100, 0) / 100 + 0.0 AS avg_volatility,
  round_even(avg(volume_ratio) * 100, 0) / 100 + 0.0 AS avg_volume_ratio
FROM market GROUP BY symbol""",
)
VOLATILITY_RANKING_SQL = _with(
    MARKET_CTE,
    """, means AS (SELECT symbol, avg(volatility_20d) AS avg_volatility FROM market GROUP BY symbol)
SELECT symbol, avg_volatility,
  CAST(row_number() OVER (ORDER BY avg_volatility DESC NULLS LAST, symbol) AS INTEGER) AS rank
FROM means""",
)
RETURN_HISTOGRAM_SQL = _with(
    MARKET_CTE,
    """, r AS (SELECT symbol, daily_return_pct AS r FROM market WHERE daily_return_pct IS NOT NULL),
st AS (SELECT symbol, min(r) AS lo0, max(r) AS hi0 FROM r GROUP BY symbol),
st2 AS (
  SELECT symbol, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM st
),
st3 AS (SELECT symbol, lo, (hi - lo) / 40.0 AS w FROM st2),
b AS (
  SELECT r.symbol, least(40, CAST(floor((r.r - s.lo) / s.w) AS INTEGER) + 1) AS bin
  FROM r JOIN st3 s ON r.symbol = s.symbol
),
cnt AS (SELECT symbol, bin, count(*) AS n FROM b GROUP BY symbol, bin),
bins AS (SELECT symbol, lo, w, CAST(unnest(range(1, 41)) AS INTEGER) AS bin FROM st3)
SELECT bins.symbol, bins.bin, bins.lo + (bins.bin - 1) * bins.w AS bin_low,
  bins.lo + bins.bin * bins.w AS bin_high, coalesce(cnt.n, 0)::BIGINT AS count
FROM bins LEFT JOIN cnt ON bins.symbol = cnt.symbol AND bins.bin = cnt.bin""",
)
RETURN_BANDS_SQL = _with(
    MARKET_CTE,
    """, st AS (
  SELECT symbol, avg(daily_return_pct) AS mean_return, stddev_samp(daily_return_pct) AS std_return
  FROM market WHERE daily_return_pct IS NOT NULL GROUP BY symbol
)
SELECT symbol, replace(symbol, '.NS', '') AS short_name, mean_return, std_return,
  mean_return + 2 * std_return AS upper, mean_return - 2 * std_return AS lower
FROM st""",
)
LATEST_INDICATORS_SQL = _with(
    MARKET_CTE,
    """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM market)
WHERE rn = 1""",
)
LARGEST_MOVES_TOP_K_SQL = _with(
    MARKET_CTE,
    """SELECT symbol, CAST(rank AS INTEGER) AS rank, date, daily_return_pct, close FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY abs(daily_return_pct) DESC, date) AS rank
  FROM market WHERE daily_return_pct IS NOT NULL)
WHERE rank <= 10""",
)
ANOMALY_BREADTH_BY_DAY_SQL = _with(
    SCORED_CTE,
    """SELECT date, count(*)::BIGINT AS symbols,
  count(*) FILTER (WHERE is_anomaly)::BIGINT AS anomalous,
  count(*) FILTER (WHERE severity = 'Critical')::BIGINT AS critical,
  count(*) FILTER (WHERE is_anomaly) / count(*) AS share
FROM scored GROUP BY date""",
)
ANOMALY_RECORDS_SQL = _with(ANOMALIES_CTE, "SELECT * FROM anomalies")
SEVERITY_COUNTS_SQL = _with(
    ANOMALIES_CTE, "SELECT symbol, severity, count(*)::BIGINT AS count FROM anomalies GROUP BY ALL"
)
ANOMALY_COUNTS_SQL = _with(
    ANOMALIES_CTE,
    """SELECT symbol, arg_min(company, date) AS company, count(*)::BIGINT AS anomalies
FROM anomalies GROUP BY symbol""",
)
CRITICAL_EVENTS_SQL = _with(
    ANOMALIES_CTE,
    f"""SELECT symbol, date, {_signed("daily_return_pct", 2)} || '%' AS return_text,
  CAST(anomaly_score AS VARCHAR) || '/5' AS score_text, anomaly_direction AS direction
FROM anomalies WHERE severity = 'Critical'""",
)
ANOMALY_LISTING_SQL = _with(
    ANOMALIES_CTE,
    """SELECT symbol, company, date, close, daily_return_pct, anomaly_score, severity,
  anomaly_direction FROM anomalies""",
)
ANNOTATE_PRICES_SQL = _with(
    ANOMALIES_CTE,
    """SELECT m.*, a.anomaly_score, a.severity, coalesce(a.anomaly_score, 0) >= 2 AS is_anomaly
FROM market m LEFT JOIN anomalies a ON m.symbol = a.symbol AND m.date = a.date""",
)
PRICE_HISTORY_SQL = _with(
    ANOMALIES_CTE,
    """SELECT m.symbol, m.date, m.close, m.ma_20, coalesce(a.anomaly_score, 0) >= 2 AS is_anomaly
FROM market m LEFT JOIN anomalies a ON m.symbol = a.symbol AND m.date = a.date""",
)
ANOMALY_TIMELINE_SQL = _with(
    ANOMALIES_CTE,
    f"""SELECT symbol, date, severity,
  CAST(dense_rank() OVER (ORDER BY symbol) - 1 AS INTEGER) AS lane,
  CASE WHEN severity IN ('High', 'Critical') THEN {_signed("daily_return_pct", 1)} || '%' END AS label
FROM anomalies""",
)
ALERTS_SQL = _with(
    ANOMALIES_CTE,
    f"""SELECT 'ANOMALY_DETECTED' AS alert_type, CAST({RUN_AT_LITERAL} AS TIMESTAMP) AS timestamp,
  symbol, date, severity,
  CAST(printf('%.2f', daily_return_pct) AS DOUBLE) AS return_pct,
  CAST(anomaly_score AS VARCHAR) || '/5' AS score, anomaly_direction AS direction,
  '[' || severity || '] ' || symbol || ' moved ' || {_signed("daily_return_pct", 2)} || '% on '
    || strftime(date, '%Y-%m-%d') || '. Anomaly score: ' || CAST(anomaly_score AS VARCHAR)
    || '/5 — ' || anomaly_direction AS message
FROM anomalies WHERE severity IN ('High', 'Critical')""",
)
SECTOR_ANOMALY_BREADTH_SQL = _with(
    SCORED_CTE,
    """SELECT i.sector, s.date, count(*)::BIGINT AS symbols,
  count(*) FILTER (WHERE s.is_anomaly)::BIGINT AS anomalous,
  count(*) FILTER (WHERE s.severity = 'Critical')::BIGINT AS critical,
  count(*) FILTER (WHERE s.is_anomaly) / count(*) AS share
FROM scored s LEFT JOIN instruments i ON s.symbol = i.symbol
GROUP BY i.sector, s.date""",
)
MISSING_BAR_RANGES_SQL = _with(
    BARS_CTE,
    """, known AS (SELECT symbol, date FROM bars WHERE close IS NOT NULL),
spans AS (SELECT symbol, min(date) AS first, max(date) AS last FROM known GROUP BY symbol),
days AS (
  SELECT date, row_number() OVER (ORDER BY date) AS day_no
  FROM (SELECT date, count(*) AS present FROM known GROUP BY date) d
  WHERE isodow(date) < 6
    AND 2 * present >= (SELECT count(*) FROM spans s WHERE d.date BETWEEN s.first AND s.last)
),
missed AS (
  SELECT s.symbol, d.date, d.day_no,
    d.day_no - row_number() OVER (PARTITION BY s.symbol ORDER BY d.date) AS run
  FROM spans s JOIN days d ON d.date > s.first
  WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.symbol = s.symbol AND k.date = d.date)
)
SELECT m.symbol, min(m.date) AS first_missing, max(m.date) AS last_missing, count(*)::BIGINT AS missing_days,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM latest l
    WHERE l.symbol = m.symbol AND l.bar_date = m.date AND l.close IS NOT NULL))::BIGINT AS other_vendor_days,
  max(m.day_no) = (SELECT max(day_no) FROM days) AS to_end
FROM missed m GROUP BY m.symbol, m.run""",
)
VENDOR_DISAGREEMENT_SQL = _with(
    LATEST_CTE,
    """, ranked AS (
  SELECT l.*, row_number() OVER (
    PARTITION BY l.symbol, l.bar_date ORDER BY s.priority NULLS LAST, l.source_id) AS place
  FROM latest l LEFT JOIN data_sources s ON l.source_id = s.source_id
)
SELECT a.symbol, a.bar_date, a.source_id, b.source_id AS other_source_id, a.close, b.close AS other_close,
  b.close - a.close AS close_spread, (b.close - a.close) / NULLIF(a.close, 0) * 100 AS close_spread_pct,
  a.volume, b.volume AS other_volume, b.volume - a.volume AS volume_spread
FROM ranked a JOIN ranked b ON a.symbol = b.symbol AND a.bar_date = b.bar_date AND a.place < b.place""",
)
RETURNS_AFTER_ANOMALIES_SQL = _with(
    SCORED_CTE,
    """, later AS (
  SELECT severity, anomaly_direction, unnest([
    {'horizon': 1, 'later': (lead(close, 1) OVER w / NULLIF(close, 0) - 1) * 100},
    {'horizon': 5, 'later': (lead(close, 5) OVER w / NULLIF(close, 0) - 1) * 100},
    {'horizon': 20, 'later': (lead(close, 20) OVER w / NULLIF(close, 0) - 1) * 100}]) AS ahead
  FROM scored WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT severity, anomaly_direction, ahead.horizon AS horizon, count(*)::BIGINT AS days,
  count(ahead.later)::BIGINT AS measured, avg(ahead.later) AS mean_return,
  avg(CASE WHEN ahead.later > 0 THEN 1 WHEN ahead.later IS NOT NULL THEN 0 END) AS share_up
FROM later GROUP BY ALL""",
)

BAR_VERSION_HISTORY_SQL = _with(
    LINES_CTE,
    """, received AS (
  SELECT * FROM lines QUALIFY row_number() OVER (
    PARTITION BY symbol, source_id, bar_date, received_at
    ORDER BY delivery_id DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, adj_close DESC NULLS LAST, volume DESC NULLS LAST) = 1
),
changed AS (
  SELECT * FROM received
  WINDOW w AS (PARTITION BY symbol, source_id, bar_date ORDER BY received_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR lag(open) OVER w IS DISTINCT FROM open OR lag(high) OVER w IS DISTINCT FROM high
    OR lag(low) OVER w IS DISTINCT FROM low OR lag(close) OVER w IS DISTINCT FROM close
    OR lag(volume) OVER w IS DISTINCT FROM volume
)
SELECT symbol, source_id, bar_date, open, high, low, close, volume, delivery_id, received_at AS valid_from,
  lead(received_at) OVER (PARTITION BY symbol, source_id, bar_date ORDER BY received_at NULLS FIRST) AS valid_to
FROM changed""",
)

# Plain and adjusted bars are scored together, the adjusted ones under symbols of their own.
SPLIT_ADJUSTED_JOB_SQL = _with(
    CHOSEN_CTE
    + """,
loaded AS (
  SELECT l.symbol, l.bar_date AS date, l.open, l.high, l.low, l.close, l.volume,
         coalesce(i.company, l.symbol) AS company, l.adj_close, l.delivery_id
  FROM latest l JOIN chosen c ON l.symbol = c.symbol AND l.source_id = c.source_id
  LEFT JOIN instruments i ON l.symbol = i.symbol
  WHERE l.bar_date >= DATE '2023-01-01' AND l.bar_date <= current_date
),
usable AS (
  SELECT symbol, date, delivery_id, adj_close / close AS ratio FROM loaded WHERE close > 0 AND adj_close > 0
),
steps AS (
  SELECT symbol, date, CASE WHEN delivery_id = lag(delivery_id) OVER w THEN ratio / lag(ratio) OVER w ELSE 1 END AS step
  FROM usable WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
factors AS (
  SELECT l.*, 1 / coalesce(product(coalesce(s.step, 1)) OVER (
    PARTITION BY l.symbol ORDER BY l.date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS factor
  FROM loaded l LEFT JOIN steps s ON l.symbol = s.symbol AND l.date = s.date
),
bars AS (
  SELECT symbol, date, open, high, low, close, volume, company FROM factors
  UNION ALL
  SELECT 'adjusted ' || symbol, date, open * factor, high * factor, low * factor, close * factor, volume, company FROM factors
)"""
    + SCORED_CTE.removeprefix(BARS_CTE),
    """SELECT p.symbol, p.date, f.factor, p.daily_return_pct, p.anomaly_score, p.severity,
  a.daily_return_pct AS adjusted_return_pct, a.anomaly_score AS adjusted_score, a.severity AS adjusted_severity
FROM scored p JOIN scored a ON a.symbol = 'adjusted ' || p.symbol AND a.date = p.date
JOIN factors f ON f.symbol = p.symbol AND f.date = p.date
WHERE p.is_anomaly OR a.is_anomaly""",
)
