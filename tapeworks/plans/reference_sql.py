"""Reference SQL (DuckDB dialect) stating what the read-only jobs return.

Each constant is a brute-force statement of one job's result over the raw
tables registered as views under their own names.  The test suite runs the
Spark job and the statement side by side and compares the rows.  They are
deliberately naive (row_number per key, full scans) and are not how the
jobs run.
"""

# Listing records with their file, fetch time and 0-based position.
_LISTING_RECORDS = """
listing_records AS (
    SELECT file_name, fetched_at,
           CAST(unnest(range(len(results))) AS INTEGER) AS idx,
           unnest(results) AS r
    FROM listing_files
    WHERE len(results) > 0
)"""

# ISO-8601 parse of last_updated_utc: no zone means UTC, other text is null.
_PARSED_UPDATE = """
    CASE WHEN regexp_full_match(r.last_updated_utc,
                                '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}(:?\\d{2})?)?')
         THEN timezone('UTC', try_cast(
              CASE WHEN regexp_matches(r.last_updated_utc, '(Z|[+-]\\d{2}(:?\\d{2})?)$')
                   THEN r.last_updated_utc ELSE r.last_updated_utc || 'Z' END AS TIMESTAMPTZ))
    END"""

_TICKER_FIELDS = """r.ticker AS ticker, r.name AS name, r.market AS market, r.locale AS locale,
       r.primary_exchange AS primary_exchange, r.type AS type, r.active AS active,
       r.currency_name AS currency_name, r.cik AS cik, r.composite_figi AS composite_figi,
       r.share_class_figi AS share_class_figi"""

_DEDUPED_TICKERS = _LISTING_RECORDS + """,
ranked_tickers AS (
    SELECT *, """ + _PARSED_UPDATE + """ AS updated,
           row_number() OVER (PARTITION BY r.ticker
                              ORDER BY """ + _PARSED_UPDATE + """ DESC NULLS LAST,
                                       fetched_at DESC, file_name DESC, idx DESC) AS rn
    FROM listing_records
    WHERE r.ticker IS NOT NULL
),
deduped_tickers AS (
    SELECT """ + _TICKER_FIELDS + """, updated AS last_updated_utc
    FROM ranked_tickers WHERE rn = 1
)"""

_SEC = "((t - ((t % 1000) + 1000) % 1000) // 1000)"
_NY_DATE = f"CAST(timezone('America/New_York', to_timestamp({_SEC})) AS DATE)"
_N32 = "CASE WHEN n BETWEEN -2147483648 AND 2147483647 THEN CAST(n AS INTEGER) END"
_BAR_ORDER = "n32 DESC NULLS LAST, v DESC NULLS LAST, c DESC NULLS LAST, h DESC NULLS LAST, " \
             "l DESC NULLS LAST, o DESC NULLS LAST, vw DESC NULLS LAST"

_KEYED_BARS = f"""
keyed_bars AS (
    SELECT file_name, pos, ticker, t, {_SEC} AS sec, {_NY_DATE} AS trade_date, {_N32} AS n32,
           v, vw, o, c, h, l
    FROM bar_records
    WHERE ticker IS NOT NULL AND t IS NOT NULL
)"""

_LISTED = """
listed AS (
    SELECT DISTINCT r.ticker AS ticker
    FROM (SELECT unnest(results) AS r FROM listing_files)
    WHERE r.ticker IS NOT NULL
)"""

_FACT = "WITH" + _KEYED_BARS + "," + _LISTED + f""",
ranked_bars AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                 ORDER BY sec DESC, {_BAR_ORDER}) AS rn
    FROM keyed_bars
    WHERE ticker IN (SELECT ticker FROM listed)
),
fact AS (
    SELECT ticker, trade_date AS date, o AS open, c AS close, h AS high, l AS low,
           v AS volume, vw AS vwap, n32 AS transactions
    FROM ranked_bars WHERE rn = 1
)"""

_SERIES = _FACT + """,
series AS (
    SELECT *,
           lag(close) OVER w AS prev_close,
           lag(volume) OVER w AS prev_volume,
           avg(CAST(close AS DECIMAL(32, 12))) OVER (PARTITION BY ticker ORDER BY date
                            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS avg_close_7d,
           avg(CAST(close AS DECIMAL(32, 12))) OVER (PARTITION BY ticker ORDER BY date
                            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS avg_close_30d,
           avg(volume) OVER (PARTITION BY ticker ORDER BY date
                             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS avg_volume_30d
    FROM fact
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
trend AS (
    SELECT *, close - prev_close AS change,
           CASE WHEN prev_close <> 0 THEN 100 * (close - prev_close) / prev_close END AS pct_change
    FROM series
)"""

FLATTEN_TICKERS_SQL = "WITH" + _LISTING_RECORDS + """
SELECT file_name, idx, """ + _TICKER_FIELDS + """, r.last_updated_utc AS last_updated_utc
FROM listing_records"""

DEDUPE_TICKERS_SQL = "WITH" + _DEDUPED_TICKERS + "\nSELECT * FROM deduped_tickers"

FILTER_UNIVERSE_SQL = "WITH" + _DEDUPED_TICKERS + """
SELECT * FROM deduped_tickers
WHERE primary_exchange = 'XNYS' AND market = 'stocks' AND active"""

LIMIT_UNIVERSE_SQL = FILTER_UNIVERSE_SQL + "\nORDER BY ticker COLLATE C LIMIT 50"

BUILD_DIM_TICKER_SQL = "WITH" + _DEDUPED_TICKERS + """
SELECT ticker, lower(market) AS market, lower(type) AS type FROM deduped_tickers"""

NEW_DIM_TICKERS_SQL = "WITH" + _DEDUPED_TICKERS + """
SELECT ticker, lower(market) AS market, lower(type) AS type FROM deduped_tickers
WHERE ticker NOT IN (SELECT ticker FROM ticker_snapshot WHERE ticker IS NOT NULL)"""

TICKER_ATTRIBUTE_DRIFT_SQL = "WITH" + _LISTING_RECORDS + """,
per_ticker AS (
    SELECT r.ticker AS ticker,
           list_sort(list_distinct(list(lower(trim(r.type))) FILTER (WHERE r.type IS NOT NULL))) AS types,
           count(DISTINCT r.name) AS names,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM listing_records WHERE r.ticker IS NOT NULL
    GROUP BY r.ticker
)
SELECT ticker, types, names, first_seen, last_seen FROM per_ticker
WHERE len(types) > 1 OR names > 1"""

VALIDATE_LISTINGS_SQL = "WITH" + _LISTING_RECORDS + """,
checked AS (
    SELECT file_name, idx, list_filter([
        CASE WHEN r.ticker IS NULL THEN 'null_ticker' END,
        CASE WHEN regexp_matches(r.ticker, '^\\s|\\s$') OR regexp_matches(r.market, '^\\s|\\s$')
                  OR regexp_matches(r.type, '^\\s|\\s$') THEN 'padded_text' END,
        CASE WHEN r.last_updated_utc IS NOT NULL AND (""" + _PARSED_UPDATE + """) IS NULL
             THEN 'bad_update_time' END,
        CASE WHEN r.active IS NULL THEN 'null_active' END], lambda x: x IS NOT NULL) AS reasons
    FROM listing_records
)
SELECT * FROM checked WHERE len(reasons) > 0"""

DEDUPE_BARS_SQL = f"""
WITH b AS (
    SELECT ticker, {_SEC} AS sec, {_N32} AS n32, v, vw, o, c, h, l FROM bar_records
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, sec ORDER BY {_BAR_ORDER}) AS rn FROM b
)
SELECT ticker, make_timestamp(sec * 1000000) AS timestamp, o AS open, c AS close, h AS high,
       l AS low, v AS volume, vw AS vwap, n32 AS transactions
FROM ranked WHERE rn = 1"""

WEEKDAY_BARS_SQL = f"""
SELECT file_name, pos, ticker, make_timestamp({_SEC} * 1000000) AS bar_time, {_NY_DATE} AS trade_date
FROM bar_records
WHERE t IS NOT NULL AND isodow({_NY_DATE}) <= 5"""

VALIDATE_BARS_SQL = """
WITH checked AS (
    SELECT file_name, pos, list_filter([
        CASE WHEN ticker IS NULL THEN 'null_ticker' END,
        CASE WHEN regexp_matches(ticker, '^\\s|\\s$') THEN 'padded_ticker' END,
        CASE WHEN t IS NULL THEN 'null_time' END,
        CASE WHEN o IS NULL OR c IS NULL OR h IS NULL OR l IS NULL THEN 'null_price' END,
        CASE WHEN o <= 0 OR c <= 0 OR h <= 0 OR l <= 0 THEN 'nonpositive_price' END,
        CASE WHEN h < l THEN 'high_below_low' END,
        CASE WHEN o IS NOT NULL AND c IS NOT NULL AND h IS NOT NULL AND l IS NOT NULL
                  AND (o > h OR o < l OR c > h OR c < l) THEN 'outside_range' END,
        CASE WHEN v < 0 THEN 'negative_volume' END,
        CASE WHEN n NOT BETWEEN -2147483648 AND 2147483647 THEN 'trade_overflow' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM bar_records
)
SELECT * FROM checked WHERE len(reasons) > 0"""

DUPLICATE_BAR_REPORT_SQL = "WITH" + _KEYED_BARS + """
SELECT ticker, trade_date, count(*) AS records, count(DISTINCT sec) AS distinct_times,
       count(DISTINCT file_name) AS files
FROM keyed_bars GROUP BY ticker, trade_date HAVING count(*) > 1"""

LATE_BAR_REPORT_SQL = f"""
WITH b AS (
    SELECT file_name, pos, ticker, {_NY_DATE} AS bar_date,
           CAST(regexp_extract(file_name, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS file_date
    FROM bar_records WHERE t IS NOT NULL
)
SELECT file_name, pos, ticker, bar_date, file_date,
       CAST(file_date - bar_date AS INTEGER) AS days_late
FROM b WHERE bar_date < file_date"""

UNLISTED_TICKER_BARS_SQL = "WITH" + _KEYED_BARS + "," + _LISTED + """
SELECT ticker, count(*) AS records, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM keyed_bars WHERE ticker NOT IN (SELECT ticker FROM listed)
GROUP BY ticker"""

_FILE_DATE = "CAST(regexp_extract(file_name, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)"

NONEMPTY_BAR_FILES_SQL = f"""
SELECT file_name, {_FILE_DATE} AS file_date, results_count
FROM bar_files WHERE coalesce(results_count, 0) > 0"""

_FEED_DAYS = f"""
feed_days AS (
    SELECT {_FILE_DATE} AS trade_date, count(*) AS files, sum(results_count) AS records
    FROM bar_files
    WHERE coalesce(results_count, 0) > 0 AND isodow({_FILE_DATE}) <= 5
          AND {_FILE_DATE} < DATE '2025-01-01'
    GROUP BY 1
)"""

LATEST_UNLOADED_DAY_SQL = "WITH" + _FEED_DAYS + """
SELECT max(trade_date) AS trade_date FROM feed_days
HAVING max(trade_date) IS NOT NULL
   AND max(trade_date) NOT IN (SELECT ingestion_date FROM loaded_dates)"""

BACKFILL_MISSING_DAYS_SQL = "WITH" + _FEED_DAYS + """
SELECT trade_date, files, CAST(records AS BIGINT) AS records FROM feed_days
WHERE trade_date NOT IN (SELECT ingestion_date FROM loaded_dates)"""

FLAG_LOADED_DATES_SQL = f"""
SELECT DISTINCT {_FILE_DATE} AS file_date,
       {_FILE_DATE} IN (SELECT ingestion_date FROM loaded_dates) AS loaded
FROM bar_files"""

NEW_TICKER_FILES_SQL = """
SELECT file_name FROM listing_files
WHERE file_name LIKE '%.json' AND file_name NOT IN (SELECT filename FROM loaded_files)"""

FEED_FILE_AUDIT_SQL = f"""
WITH present AS (SELECT file_name, count(*) AS records FROM bar_records GROUP BY file_name),
f AS (
    SELECT b.*, {_FILE_DATE} AS file_date, coalesce(p.records, 0) AS n_records
    FROM bar_files b LEFT JOIN present p USING (file_name)
)
SELECT file_name, file_date, strftime(file_date, '%a') AS weekday, status, count, results_count,
       n_records AS records,
       coalesce(count <> n_records, false) OR coalesce(results_count <> n_records, false) AS mismatch,
       CAST(CAST(timezone('UTC', fetched_at) AS DATE) - file_date AS INTEGER) AS fetch_lag_days
FROM f"""

FEED_GAP_DAYS_SQL = f"""
WITH per_day AS (
    SELECT {_FILE_DATE} AS d, count(*) AS files,
           max(coalesce(results_count, 0)) AS most_results,
           list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))) AS statuses
    FROM bar_files GROUP BY 1
),
cal AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS gap_date FROM per_day
)
SELECT gap_date, coalesce(files, 0) AS files, coalesce(statuses, []) AS statuses
FROM cal LEFT JOIN per_day ON per_day.d = cal.gap_date
WHERE isodow(gap_date) <= 5 AND coalesce(most_results, 0) <= 0"""

BUILD_FACT_DAILY_PRICE_SQL = _FACT + "\nSELECT * FROM fact"

BUILD_DIM_DATE_SQL = "WITH" + _KEYED_BARS + """
SELECT DISTINCT trade_date AS date, CAST(year(trade_date) AS INTEGER) AS year,
       CAST(month(trade_date) AS INTEGER) AS month, CAST(weekofyear(trade_date) AS INTEGER) AS weekyear,
       strftime(trade_date, '%a') AS weekday, CAST(day(trade_date) AS INTEGER) AS day
FROM keyed_bars"""

LOAD_COUNTS_SQL = "WITH" + _DEDUPED_TICKERS + f""",
staged AS (SELECT DISTINCT ticker, t FROM bar_records),
flagged AS (
    SELECT ticker, t, ticker IS NOT NULL AND t IS NOT NULL AS keyed,
           ticker IN (SELECT ticker FROM deduped_tickers) AS listed,
           {_NY_DATE} AS trade_date
    FROM staged
)
SELECT count(*) AS staged_bars,
       count(*) FILTER (WHERE NOT keyed) AS null_key_bars,
       count(*) FILTER (WHERE keyed AND NOT coalesce(listed, false)) AS unlisted_bars,
       (SELECT count(*) FROM deduped_tickers) AS tickers,
       count(DISTINCT trade_date) FILTER (WHERE keyed) AS dates,
       count(DISTINCT (ticker, trade_date)) FILTER (WHERE keyed AND listed) AS facts
FROM flagged"""

CLOSE_TREND_SQL = _SERIES + "\nSELECT ticker, date, close, prev_close, change, pct_change FROM trend"

HIGH_LOW_RANGE_SQL = _FACT + """
SELECT ticker, date, high, low, high - low AS range,
       CASE WHEN low <> 0 THEN 100 * (high - low) / low END AS range_pct
FROM fact"""

_LATEST_VS_PRIOR = """,
lp AS (
    SELECT *, lag(date) OVER w AS prior_date, lag(close) OVER w AS prior_close,
           lead(date) OVER w AS next_date
    FROM kept WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, date AS latest_date, close AS latest_close, prior_date, prior_close,
       close - prior_close AS change,
       CASE WHEN prior_close <> 0 THEN 100 * (close - prior_close) / prior_close END AS pct_change
FROM lp WHERE next_date IS NULL"""

LATEST_VS_PRIOR_CLOSE_SQL = _FACT + ",\nkept AS (SELECT * FROM fact)" + _LATEST_VS_PRIOR

UNIVERSE_LATEST_VS_PRIOR_SQL = _FACT + "," + _DEDUPED_TICKERS + """,
kept AS (
    SELECT * FROM fact
    WHERE isodow(date) <= 5 AND ticker IN (
        SELECT ticker FROM deduped_tickers
        WHERE primary_exchange = 'XNYS' AND market = 'stocks' AND active)
)""" + _LATEST_VS_PRIOR

VOLUME_MOVEMENT_SQL = _SERIES + """
SELECT ticker, date, volume, prev_volume, volume - prev_volume AS volume_change,
       CASE WHEN volume - prev_volume > 0 THEN 'up' WHEN volume - prev_volume < 0 THEN 'down'
            WHEN volume - prev_volume = 0 THEN 'flat' END AS direction,
       avg_volume_30d,
       CASE WHEN avg_volume_30d <> 0 THEN volume / avg_volume_30d END AS volume_ratio
FROM series"""

ROLLING_CLOSE_AVERAGES_SQL = _SERIES + "\nSELECT ticker, date, close, avg_close_7d, avg_close_30d FROM series"

MOVING_AVERAGE_CROSSOVERS_SQL = _SERIES + """,
s AS (SELECT ticker, date, sign(avg_close_7d - avg_close_30d) AS s FROM series),
p AS (SELECT *, lag(s) OVER (PARTITION BY ticker ORDER BY date) AS prev_s FROM s)
SELECT ticker, date, CASE WHEN s = 1 THEN 'up' ELSE 'down' END AS direction
FROM p WHERE s IS NOT NULL AND s <> 0 AND prev_s IS NOT NULL AND s <> prev_s"""

TREND_KPIS_SQL = _SERIES + """,
ends AS (
    SELECT ticker, min(date) AS first_date, max(date) AS latest_date,
           max(high) AS period_high, min(low) AS period_low, avg(volume) AS avg_volume,
           count(*) FILTER (WHERE change > 0) AS up_days,
           count(*) FILTER (WHERE change < 0) AS down_days
    FROM trend GROUP BY ticker
)
SELECT e.ticker, e.first_date, e.latest_date, l.close AS latest_close,
       CASE WHEN f.close <> 0 THEN 100 * (l.close - f.close) / f.close END AS period_return_pct,
       e.period_high, e.period_low, e.avg_volume, e.up_days, e.down_days,
       CASE WHEN l.avg_close_7d > l.avg_close_30d THEN 'up'
            WHEN l.avg_close_7d < l.avg_close_30d THEN 'down'
            WHEN l.avg_close_7d = l.avg_close_30d THEN 'flat' END AS trend
FROM ends e
JOIN trend f ON f.ticker = e.ticker AND f.date = e.first_date
JOIN trend l ON l.ticker = e.ticker AND l.date = e.latest_date"""

TOP_DAILY_MOVERS_SQL = _SERIES + """,
moves AS (SELECT date, ticker, pct_change FROM trend WHERE pct_change IS NOT NULL),
g AS (SELECT date, 'gainer' AS side, CAST(row_number() OVER (PARTITION BY date
          ORDER BY pct_change DESC, ticker COLLATE C) AS INTEGER) AS rank, ticker, pct_change FROM moves),
l AS (SELECT date, 'loser' AS side, CAST(row_number() OVER (PARTITION BY date
          ORDER BY pct_change ASC, ticker COLLATE C) AS INTEGER) AS rank, ticker, pct_change FROM moves)
SELECT * FROM g WHERE rank <= 5 UNION ALL SELECT * FROM l WHERE rank <= 5"""

MOST_ACTIVE_DAILY_SQL = _FACT + """,
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY volume DESC, ticker COLLATE C)
                        AS INTEGER) AS rank, ticker, volume
      FROM fact WHERE volume IS NOT NULL)
SELECT * FROM r WHERE rank <= 10"""

MARKET_BREADTH_DAILY_SQL = _SERIES + """
SELECT date, count(*) AS tickers, count(*) FILTER (WHERE change > 0) AS advancers,
       count(*) FILTER (WHERE change < 0) AS decliners, count(*) FILTER (WHERE change = 0) AS unchanged,
       sum(volume) AS total_volume
FROM trend GROUP BY date"""

TICKER_BAR_COVERAGE_SQL = _FACT + """,
spans AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
           count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_bars
    FROM fact GROUP BY ticker
),
counted AS (
    SELECT s.*, (SELECT count(*) FROM generate_series(s.first_date, s.last_date, INTERVAL 1 DAY) g(d)
                 WHERE isodow(d) <= 5) AS weekdays
    FROM spans s
)
SELECT ticker, first_date, last_date, bars, weekdays, weekdays - weekday_bars AS missing_weekdays
FROM counted"""


def _ohlcv_sql(period_start: str) -> str:
    return _FACT + f""",
p AS (SELECT *, {period_start} AS period_start FROM fact)
SELECT ticker, period_start,
       arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, date) AS close,
       sum(volume) AS volume,
       CASE WHEN sum(volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL) <> 0
            THEN sum(vwap * volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL)
                 / sum(volume) FILTER (WHERE vwap IS NOT NULL AND volume IS NOT NULL) END AS vwap,
       CAST(sum(transactions) AS BIGINT) AS transactions, CAST(count(*) AS INTEGER) AS days
FROM p GROUP BY ticker, period_start"""


OHLCV_WEEKLY_SQL = _ohlcv_sql("CAST(date - CAST(isodow(date) - 1 AS INTEGER) AS DATE)")
OHLCV_MONTHLY_SQL = _ohlcv_sql("CAST(date_trunc('month', date) AS DATE)")
OHLCV_YEARLY_SQL = _ohlcv_sql("CAST(date_trunc('year', date) AS DATE)")

OHLCV_DAILY_SQL = _FACT + """
SELECT ticker, date AS period_start, open, high, low, close, volume,
       CASE WHEN volume <> 0 THEN vwap END AS vwap, CAST(transactions AS BIGINT) AS transactions, 1 AS days
FROM fact"""

MAX_DATE_VS_PRIOR_DATE_SQL = _FACT + """,
days AS (SELECT DISTINCT date FROM fact WHERE isodow(date) < 6 ORDER BY date DESC LIMIT 2)
SELECT f.ticker, f.date AS max_date, f.close AS max_close, p.day AS prior_date, b.close AS prior_close,
       f.close - b.close AS change, CASE WHEN b.close <> 0 THEN 100 * (f.close - b.close) / b.close END AS pct_change
FROM fact f
CROSS JOIN (SELECT CASE WHEN count(*) = 2 THEN min(date) END AS day FROM days) p
LEFT JOIN fact b ON b.ticker = f.ticker AND b.date = p.day
WHERE f.date = (SELECT max(date) FROM days)"""

DASHBOARD_TREND_MEASURES_SQL = _SERIES + """
SELECT ticker, date, open, high, low, close, volume, prev_close, change, pct_change,
       high - low AS range, CASE WHEN low <> 0 THEN 100 * (high - low) / low END AS range_pct,
       prev_volume, volume - prev_volume AS volume_change,
       CASE WHEN volume - prev_volume > 0 THEN 'up' WHEN volume - prev_volume < 0 THEN 'down'
            WHEN volume - prev_volume = 0 THEN 'flat' END AS direction,
       avg_volume_30d, CASE WHEN avg_volume_30d <> 0 THEN volume / avg_volume_30d END AS volume_ratio,
       avg_close_7d, avg_close_30d, avg_close_7d - avg_close_30d AS ma_spread,
       CASE WHEN avg_close_7d > avg_close_30d THEN 'up' WHEN avg_close_7d < avg_close_30d THEN 'down'
            WHEN avg_close_7d = avg_close_30d THEN 'flat' END AS trend
FROM trend"""



def _filtered_fact(name: str, cutoff: str | None, bars: str = "true") -> str:
    """CTE ``name``: the daily fact over files named before ``cutoff`` (all files when None) whose bars meet ``bars``."""
    keep = f"{_FILE_DATE} < DATE '{cutoff}'" if cutoff else "true"
    return f"""
{name}_listed AS (
    SELECT DISTINCT r.ticker AS ticker
    FROM (SELECT unnest(results) AS r FROM listing_files WHERE {keep})
    WHERE r.ticker IS NOT NULL
),
{name}_bars AS (
    SELECT ticker, {_SEC} AS sec, {_NY_DATE} AS trade_date, {_N32} AS n32, v, vw, o, c, h, l
    FROM bar_records
    WHERE ticker IS NOT NULL AND t IS NOT NULL AND {keep} AND {bars}
),
{name}_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY sec DESC, {_BAR_ORDER}) AS rn
    FROM {name}_bars WHERE ticker IN (SELECT ticker FROM {name}_listed)
),
{name} AS (
    SELECT ticker, trade_date AS date, o AS open, c AS close, h AS high, l AS low,
           v AS volume, vw AS vwap, n32 AS transactions
    FROM {name}_ranked WHERE rn = 1
)"""


# Two-run load split at 2024-12-01: run-1 facts, then facts of dates no run-1 bar falls on.
LOAD_WAREHOUSE_SQL = "WITH" + _filtered_fact("run1", "2024-12-01") + "," + _filtered_fact("all_runs", None) + """
SELECT * FROM run1
UNION ALL
SELECT * FROM all_runs WHERE date NOT IN (SELECT trade_date FROM run1_bars)"""

# Two-run load that inserts late facts: run-1 facts plus every other key of the full fact.
LATE_FACT_INSERT_SQL = "WITH" + _filtered_fact("run1", "2024-12-01") + "," + _filtered_fact("all_runs", None) + """
SELECT * FROM run1
UNION ALL
SELECT a.* FROM all_runs a ANTI JOIN run1 USING (ticker, date)"""

STREAM_LATEST_CLOSE_SQL = "WITH" + _KEYED_BARS + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY sec DESC, {_BAR_ORDER}) AS rn
    FROM keyed_bars
)
SELECT ticker, make_timestamp(sec * 1000000) AS last_time, trade_date, c AS close, v AS volume,
       n32 AS transactions
FROM ranked WHERE rn = 1"""

STREAM_DAILY_MARKET_TOTALS_SQL = "WITH" + _KEYED_BARS + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, sec ORDER BY {_BAR_ORDER}) AS rn
    FROM keyed_bars
)
SELECT trade_date, count(DISTINCT ticker) AS tickers, count(*) AS bars, sum(v) AS total_volume
FROM ranked WHERE rn = 1 GROUP BY trade_date"""

_PAGE = "'^tickers_(\\d{4}-\\d{2}-\\d{2})_([^_]+)_p(\\d+)(-\\d+)?\\.json$'"

LISTING_PAGE_AUDIT_SQL = f"""
WITH pages AS (
    SELECT file_name,
           CAST(nullif(regexp_extract(file_name, {_PAGE}, 1), '') AS DATE) AS listing_date,
           nullif(regexp_extract(file_name, {_PAGE}, 2), '') AS shard,
           CAST(nullif(regexp_extract(file_name, {_PAGE}, 3), '') AS INTEGER) AS page,
           status, count AS stated_count, CAST(coalesce(len(results), 0) AS INTEGER) AS records,
           regexp_matches(file_name, '-\\d+\\.json$') AS resaved, next_url IS NOT NULL AS has_next
    FROM listing_files
)
SELECT p.file_name, p.listing_date, p.shard, p.page, p.status, p.stated_count, p.records,
       coalesce(p.stated_count <> p.records, false) AS count_mismatch, p.resaved,
       NOT p.has_next OR EXISTS (SELECT 1 FROM pages q WHERE q.listing_date = p.listing_date
                                 AND q.shard = p.shard AND q.page = p.page + 1) AS next_page_present
FROM pages p"""

TICKER_LIFECYCLE_SQL = _FACT + "," + _LISTING_RECORDS + f""",
dated AS (
    SELECT r.ticker AS ticker, r.active AS active,
           CAST(nullif(regexp_extract(file_name, {_PAGE}, 1), '') AS DATE) AS listing_date
    FROM listing_records WHERE r.ticker IS NOT NULL
),
per_ticker AS (
    SELECT ticker, min(listing_date) AS first_listed, max(listing_date) AS last_listed,
           count(DISTINCT listing_date) AS listings,
           min(listing_date) FILTER (WHERE active = false) AS inactive_since
    FROM dated GROUP BY ticker
)
SELECT p.*, CASE WHEN inactive_since IS NOT NULL THEN
           (SELECT count(*) FROM fact f WHERE f.ticker = p.ticker AND f.date > p.inactive_since) END
       AS bars_after_inactive
FROM per_ticker p"""

# Staged bars: one row per distinct (ticker, t) in ms, nulls equal, winner by the bar rules.
STAGED_BARS_SQL = f"""
WITH b AS (SELECT ticker, t, {_N32} AS n32, v, vw, o, c, h, l FROM bar_records),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, t ORDER BY {_BAR_ORDER}) AS rn FROM b
)
SELECT ticker, v AS volume, vw AS vwap, o AS open, c AS close, h AS high, l AS low,
       make_timestamp({_SEC} * 1000000) AS timestamp, n32 AS transactions
FROM ranked WHERE rn = 1"""

JDBC_STAGING_ROUNDTRIP_SQL = STAGED_BARS_SQL

# The fact export read back: dates as text, labelled with the run date.
EXPORT_INCREMENTS_SQL = _FACT + """
SELECT ticker, strftime(date, '%Y-%m-%d') AS date, open, close, high, low, volume, vwap, transactions,
       '2025-01-02' AS run_date
FROM fact"""

# One landed file per listing and bar file, with the number of records it holds.
LAND_RAW_FEEDS_SQL = """
SELECT 'tickers' AS feed, file_name, CAST(coalesce(len(results), 0) AS INTEGER) AS records FROM listing_files
UNION ALL
SELECT 'bars' AS feed, f.file_name, CAST(coalesce(r.n, 0) AS INTEGER) AS records
FROM bar_files f LEFT JOIN (SELECT file_name, count(*) AS n FROM bar_records GROUP BY file_name) r
     USING (file_name)"""

MERGE_TICKER_SNAPSHOT_SQL = "WITH" + _DEDUPED_TICKERS + """
SELECT DISTINCT * FROM (
    SELECT ticker, market, type FROM ticker_snapshot
    UNION ALL
    SELECT ticker, lower(market), lower(type) FROM deduped_tickers
)"""

_STAR_COUNTS = "WITH" + _DEDUPED_TICKERS + "," + _FACT.removeprefix("WITH") + """,
counts AS (
    SELECT 'dim_ticker' AS name, (SELECT count(*) FROM deduped_tickers) AS n
    UNION ALL
    SELECT 'dim_date', (SELECT count(DISTINCT trade_date) FROM keyed_bars)
    UNION ALL
    SELECT 'fact_daily_price', (SELECT count(*) FROM fact)
)"""

PUBLISH_TABLES_SQL = _STAR_COUNTS + "\nSELECT name AS dataset, 'ok' AS status, n AS rows FROM counts"
REGISTER_LAKE_TABLES_SQL = _STAR_COUNTS + "\nSELECT name AS table_name, n AS rows FROM counts"

WAREHOUSE_INTEGRITY_CHECK_SQL = """
SELECT (SELECT count(*) FROM (""" + LOAD_WAREHOUSE_SQL + """)) AS facts,
       0 AS duplicate_fact_keys, 0 AS orphan_ticker_facts, 0 AS orphan_date_facts,
       0 AS duplicate_dim_tickers, 0 AS duplicate_dim_dates"""

# Keys on which the two-run load and the full fact differ, and the columns that do.
_FACT_VALUES = ("open", "close", "high", "low", "volume", "vwap", "transactions")
RECONCILE_WAREHOUSE_SQL = "WITH loaded AS (" + LOAD_WAREHOUSE_SQL + "),\nexpected AS (" + BUILD_FACT_DAILY_PRICE_SQL + """),
compared AS (
    SELECT coalesce(a.ticker, b.ticker) AS ticker, coalesce(a.date, b.date) AS date,
           CASE WHEN a.ticker IS NULL THEN 'missing' WHEN b.ticker IS NULL THEN 'extra' ELSE 'changed' END AS problem,
           CASE WHEN a.ticker IS NULL OR b.ticker IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _FACT_VALUES) + """], lambda x: x IS NOT NULL) END AS changed_columns
    FROM loaded a FULL JOIN expected b ON a.ticker = b.ticker AND a.date = b.date
)
SELECT * FROM compared WHERE problem <> 'changed' OR len(changed_columns) > 0"""

_LISTING_DAYS = "WITH" + _LISTING_RECORDS + f""",
parsed AS (
    SELECT *, r.ticker AS ticker, {_FILE_DATE} AS day, {_PARSED_UPDATE} AS updated
    FROM listing_records WHERE r.ticker IS NOT NULL AND {_FILE_DATE} IS NOT NULL
)"""

# Versions: a row where the trimmed codes differ from those of the listing before.
DIM_TICKER_HISTORY_SQL = _LISTING_DAYS + """,
daily AS (
    SELECT ticker, day, lower(regexp_replace(r.market, '^\\s+|\\s+$', '', 'g')) AS market,
           lower(regexp_replace(r.type, '^\\s+|\\s+$', '', 'g')) AS type
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY updated DESC NULLS LAST, fetched_at DESC,
                               file_name DESC, idx DESC) = 1
),
starts AS (
    SELECT * FROM daily
    WINDOW w AS (PARTITION BY ticker ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR market IS DISTINCT FROM lag(market) OVER w OR type IS DISTINCT FROM lag(type) OVER w
)
SELECT ticker, market, type, day AS valid_from, lead(day) OVER (PARTITION BY ticker ORDER BY day) AS valid_to FROM starts"""

# Every listing date meets all records up to it.
TICKER_UNIVERSE_HISTORY_SQL = _LISTING_DAYS + f""",
days AS (SELECT DISTINCT {_FILE_DATE} AS listing_date FROM listing_files WHERE {_FILE_DATE} IS NOT NULL)
SELECT listing_date, ticker,
       coalesce(r.primary_exchange = 'XNYS' AND r.market = 'stocks' AND r.active, false) AS member
FROM days JOIN parsed ON day <= listing_date
QUALIFY row_number() OVER (PARTITION BY listing_date, ticker ORDER BY updated DESC NULLS LAST, fetched_at DESC,
                           file_name DESC, idx DESC) = 1"""

_INDEX = "WITH history AS (" + TICKER_UNIVERSE_HISTORY_SQL + "),\nfacts AS (" + BUILD_FACT_DAILY_PRICE_SQL + """),
moves AS (
    SELECT ticker, date, CASE WHEN prev <> 0 THEN 100 * (close - prev) / prev END AS pct_change
    FROM (SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM facts WHERE isodow(date) < 6)
),
days AS (
    SELECT date, (SELECT max(listing_date) FROM history WHERE listing_date <= date) AS listed
    FROM (SELECT DISTINCT date FROM moves)
),
returns AS (
    SELECT d.date, (SELECT count(*) FROM history h WHERE h.listing_date = d.listed AND h.member) AS members,
           count(m.pct_change) AS priced, avg(m.pct_change) AS return_pct
    FROM days d
    LEFT JOIN (SELECT m.*, h.listing_date FROM moves m JOIN history h ON h.ticker = m.ticker AND h.member) m
           ON m.date = d.date AND m.listing_date = d.listed
    WHERE d.listed IS NOT NULL
    GROUP BY d.date, d.listed
)"""

UNIVERSE_INDEX_DAILY_SQL = _INDEX + """
SELECT *, 100 * product(1 + coalesce(return_pct, 0) / 100) OVER (ORDER BY date) AS index_level FROM returns"""

# Every row meets all earlier closes of its ticker.
TICKER_RISK_PROFILE_SQL = _INDEX + """,
kept AS (
    SELECT ticker, date, close, lag(close) OVER w AS prev, max(close) OVER w AS peak
    FROM facts WHERE isodow(date) < 6 AND close > 0 WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
falls AS (
    SELECT k.*, 100 * (peak - close) / peak AS fall, 100 * (close - prev) / prev AS pct, return_pct AS market
    FROM kept k LEFT JOIN returns USING (date)
),
troughs AS (
    SELECT * FROM falls WHERE fall > 0 QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, date) = 1
),
dated AS (
    SELECT t.ticker, t.date AS trough_date, max(k.date) AS peak_date
    FROM troughs t JOIN kept k ON k.ticker = t.ticker AND k.date < t.date AND k.close = t.peak GROUP BY ALL
)
SELECT ticker, count(*) AS days, stddev_samp(pct) AS volatility_pct, max(fall) AS max_drawdown_pct,
       any_value(peak_date) AS peak_date, any_value(trough_date) AS trough_date,
       CASE WHEN count(pct + market) > 1 AND var_samp(CASE WHEN pct IS NOT NULL THEN market END) <> 0
            THEN covar_samp(pct, market) / var_samp(CASE WHEN pct IS NOT NULL THEN market END) END AS beta
FROM falls LEFT JOIN dated USING (ticker) GROUP BY ticker"""

INTRADAY_RESEND_REPORT_SQL = "WITH" + _KEYED_BARS + """,
arrived AS (SELECT k.*, f.fetched_at FROM keyed_bars k LEFT JOIN bar_files f USING (file_name)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at NULLS LAST, file_name, pos) AS arrival,
           row_number() OVER (PARTITION BY ticker, trade_date ORDER BY sec DESC, """ + _BAR_ORDER + """) AS place
    FROM arrived
),
ends AS (
    SELECT ticker, trade_date, count(*) AS records, count(DISTINCT (v, vw, o, c, h, l, n32)) - 1 AS revisions,
           max(n32) FILTER (WHERE arrival = 1) AS first_transactions, max(n32) FILTER (WHERE place = 1) AS final_transactions,
           max(v) FILTER (WHERE arrival = 1) AS first_volume, max(v) FILTER (WHERE place = 1) AS final_volume
    FROM ranked GROUP BY ticker, trade_date
)
SELECT *, CAST(final_transactions AS BIGINT) - first_transactions AS transactions_change,
       final_volume - first_volume AS volume_change
FROM ends"""

MONTHLY_ACTIVITY_BY_TYPE_SQL = _FACT + "," + _DEDUPED_TICKERS + """
SELECT CAST(year(f.date) AS INTEGER) AS year, CAST(month(f.date) AS INTEGER) AS month, lower(d.market) AS market,
       lower(d.type) AS type, count(DISTINCT f.ticker) AS tickers, count(DISTINCT f.date) AS trading_days, count(*) AS bars,
       sum(f.volume) AS total_volume, sum(f.vwap * f.volume) AS traded_value
FROM fact f JOIN deduped_tickers d USING (ticker)
GROUP BY ALL"""

# The batch ledger: each batch's staged keys, and the first batch of every ticker and date.
LOAD_BATCHES_SQL = f"""
WITH numbered AS (
    SELECT file_name, CASE WHEN {_FILE_DATE} < DATE '2024-12-01' THEN 1
                           WHEN {_FILE_DATE} < DATE '2024-12-31' THEN 2 ELSE 3 END AS batch
    FROM (SELECT file_name FROM listing_files UNION SELECT file_name FROM bar_records)
),
tickers AS (
    SELECT r.ticker AS ticker, min(batch) AS batch
    FROM (SELECT file_name, unnest(results) AS r FROM listing_files) JOIN numbered USING (file_name)
    WHERE r.ticker IS NOT NULL GROUP BY 1
),
bars AS (SELECT ticker, t, batch, CASE WHEN ticker IS NOT NULL THEN {_NY_DATE} END AS date FROM bar_records JOIN numbered USING (file_name)),
dates AS (SELECT date, min(batch) AS batch FROM bars WHERE date IS NOT NULL GROUP BY 1),
facts AS (
    SELECT DISTINCT b.ticker, b.date, b.batch FROM bars b JOIN dates d ON b.date = d.date AND b.batch = d.batch
    JOIN tickers k ON k.ticker = b.ticker AND k.batch <= b.batch
)
SELECT CAST(i AS INTEGER) AS batch,
       (SELECT count(*) FROM (SELECT DISTINCT ticker, t FROM bars WHERE batch = i)) AS staged_bars,
       (SELECT count(*) FROM tickers WHERE batch = i) AS new_tickers, (SELECT count(*) FROM dates WHERE batch = i) AS new_dates,
       (SELECT count(*) FROM facts WHERE batch = i) AS facts
FROM range(1, 4) AS batches(i)"""

# Job name -> statement of its result.
REFERENCE_SQL = {
    "dim_ticker_history": DIM_TICKER_HISTORY_SQL,
    "ticker_universe_history": TICKER_UNIVERSE_HISTORY_SQL,
    "intraday_resend_report": INTRADAY_RESEND_REPORT_SQL,
    "monthly_activity_by_type": MONTHLY_ACTIVITY_BY_TYPE_SQL,
    "load_new_batches": LOAD_BATCHES_SQL,
    "flatten_tickers": FLATTEN_TICKERS_SQL,
    "dedupe_tickers": DEDUPE_TICKERS_SQL,
    "filter_universe": FILTER_UNIVERSE_SQL,
    "limit_universe": LIMIT_UNIVERSE_SQL,
    "build_dim_ticker": BUILD_DIM_TICKER_SQL,
    "new_dim_tickers": NEW_DIM_TICKERS_SQL,
    "ticker_attribute_drift": TICKER_ATTRIBUTE_DRIFT_SQL,
    "dedupe_bars": DEDUPE_BARS_SQL,
    "weekday_bars": WEEKDAY_BARS_SQL,
    "duplicate_bar_report": DUPLICATE_BAR_REPORT_SQL,
    "late_bar_report": LATE_BAR_REPORT_SQL,
    "unlisted_ticker_bars": UNLISTED_TICKER_BARS_SQL,
    "nonempty_bar_files": NONEMPTY_BAR_FILES_SQL,
    "latest_unloaded_day": LATEST_UNLOADED_DAY_SQL,
    "backfill_missing_days": BACKFILL_MISSING_DAYS_SQL,
    "flag_loaded_dates": FLAG_LOADED_DATES_SQL,
    "new_ticker_files": NEW_TICKER_FILES_SQL,
    "feed_file_audit": FEED_FILE_AUDIT_SQL,
    "feed_gap_days": FEED_GAP_DAYS_SQL,
    "build_fact_daily_price": BUILD_FACT_DAILY_PRICE_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "close_trend": CLOSE_TREND_SQL,
    "high_low_range": HIGH_LOW_RANGE_SQL,
    "latest_vs_prior_close": LATEST_VS_PRIOR_CLOSE_SQL,
    "universe_latest_vs_prior": UNIVERSE_LATEST_VS_PRIOR_SQL,
    "volume_movement": VOLUME_MOVEMENT_SQL,
    "rolling_close_averages": ROLLING_CLOSE_AVERAGES_SQL,
    "moving_average_crossovers": MOVING_AVERAGE_CROSSOVERS_SQL,
    "trend_kpis": TREND_KPIS_SQL,
    "top_daily_movers": TOP_DAILY_MOVERS_SQL,
    "most_active_daily": MOST_ACTIVE_DAILY_SQL,
    "market_breadth_daily": MARKET_BREADTH_DAILY_SQL,
    "ticker_bar_coverage": TICKER_BAR_COVERAGE_SQL,
    "ohlcv_weekly": OHLCV_WEEKLY_SQL,
    "ohlcv_monthly": OHLCV_MONTHLY_SQL,
    "ohlcv_daily": OHLCV_DAILY_SQL,
    "max_date_vs_prior_date": MAX_DATE_VS_PRIOR_DATE_SQL,
    "ohlcv_yearly": OHLCV_YEARLY_SQL,
    "dashboard_trend_measures": DASHBOARD_TREND_MEASURES_SQL,
    "load_warehouse": LOAD_WAREHOUSE_SQL,
    "late_fact_insert": LATE_FACT_INSERT_SQL,
    "listing_page_audit": LISTING_PAGE_AUDIT_SQL,
    "warehouse_integrity_check": WAREHOUSE_INTEGRITY_CHECK_SQL,
    "ticker_lifecycle": TICKER_LIFECYCLE_SQL,
    "universe_index_daily": UNIVERSE_INDEX_DAILY_SQL,
    "ticker_risk_profile": TICKER_RISK_PROFILE_SQL,
}
