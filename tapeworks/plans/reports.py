"""Read-only jobs: listings, bars, ledgers, the star schema and its measures.

Every job reads the raw tables under ``root`` and returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapeworks.operators import bars as B
from tapeworks.operators import ledgers as LG
from tapeworks.operators import listings as L
from tapeworks.operators import measures as M
from tapeworks.operators import warehouse as W
from tapeworks.session import materialize
from tapeworks.sources.tables import read_table

# Cut-off of the feed-day searches: days strictly before it are considered.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


# ---------------------------------------------------------------- listings
def listing_records(spark: SparkSession, root: str) -> DataFrame:
    """Every listing record with its file, fetch time and position."""
    return L.flatten_listings(read_table(spark, root, "listing_files"))


def flatten_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker record in the listing envelopes, keyed by file and position."""
    return L.flatten_tickers(read_table(spark, root, "listing_files"))


def dedupe_tickers(spark: SparkSession, root: str) -> DataFrame:
    """One record per ticker across all listings, the most recently updated winning."""
    return L.dedupe_tickers(listing_records(spark, root))


def filter_universe(spark: SparkSession, root: str) -> DataFrame:
    """Active stocks of the XNYS exchange from the deduplicated ticker records."""
    return L.filter_universe(dedupe_tickers(spark, root))


def limit_universe(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` universe tickers in ticker order."""
    return L.limit_universe(filter_universe(spark, root), n)


def build_dim_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Ticker dimension: one row per ticker with lower-cased market and type."""
    return L.build_dim_ticker(dedupe_tickers(spark, root))


def new_dim_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Dimension rows for tickers the earlier exported snapshot lacks."""
    return L.new_dim_tickers(build_dim_ticker(spark, root), read_table(spark, root, "ticker_snapshot"))


def ticker_attribute_drift(spark: SparkSession, root: str) -> DataFrame:
    """Tickers whose type or name changed across listings."""
    return L.ticker_attribute_drift(listing_records(spark, root))


def validate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing records failing a validation rule, with the rule names."""
    return L.validate_listings(listing_records(spark, root))


def listing_page_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per listing page: stated against present records, second saves, landed next pages."""
    return L.listing_page_audit(read_table(spark, root, "listing_files"))


def ticker_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: listing span, first inactive listing, and facts dated after it."""
    return L.ticker_lifecycle(listing_records(spark, root), fact_daily_price(spark, root))


# ---------------------------------------------------------------- bars
def bar_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw bar records."""
    return read_table(spark, root, "bar_records")


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per ticker and whole second, the bar with the most trades winning."""
    return B.dedupe_bars(bar_records(spark, root))


def weekday_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bar records whose New York trade date is Monday to Friday."""
    return B.weekday_bars(bar_records(spark, root))


def validate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bar records failing a validation rule, with the rule names."""
    return B.validate_bars(bar_records(spark, root))


def duplicate_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days that received more than one bar record."""
    return B.duplicate_bar_report(bar_records(spark, root))


def late_bar_report(spark: SparkSession, root: str) -> DataFrame:
    """Bar records delivered in a file for a later day."""
    return B.late_bar_report(bar_records(spark, root))


def unlisted_ticker_bars(spark: SparkSession, root: str) -> DataFrame:
    """Traded symbols no listing names, whose bars the load drops."""
    listed = L.listed_tickers(read_table(spark, root, "listing_files"))
    return B.unlisted_ticker_bars(bar_records(spark, root), listed)


def approx_daily_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct symbols traded per New York date."""
    return B.approx_daily_distinct_tickers(bar_records(spark, root))


# ---------------------------------------------------------------- ledgers and feed files
def nonempty_bar_files(spark: SparkSession, root: str) -> DataFrame:
    """Bar files whose feed says they hold results."""
    return LG.nonempty_bar_files(read_table(spark, root, "bar_files"))


def latest_unloaded_day(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The newest feed day before ``as_of``, unless the date ledger has it."""
    return LG.latest_unloaded_day(
        read_table(spark, root, "bar_files"), read_table(spark, root, "loaded_dates"), as_of
    )


def backfill_missing_days(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every feed day before ``as_of`` that the date ledger lacks."""
    return LG.backfill_missing_days(
        read_table(spark, root, "bar_files"), read_table(spark, root, "loaded_dates"), as_of
    )


def flag_loaded_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each feed day with whether the date ledger has it."""
    return LG.flag_loaded_dates(read_table(spark, root, "bar_files"), read_table(spark, root, "loaded_dates"))


def new_ticker_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing files the file ledger does not name yet."""
    return LG.new_ticker_files(read_table(spark, root, "listing_files"), read_table(spark, root, "loaded_files"))


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per bar file: stated counts against records present, weekday and fetch delay."""
    return LG.feed_file_audit(read_table(spark, root, "bar_files"), bar_records(spark, root))


def feed_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays in the feed's range on which no bar file holds results."""
    return LG.feed_gap_days(read_table(spark, root, "bar_files"))


# ---------------------------------------------------------------- star schema
def fact_daily_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact built straight from the raw tables."""
    listed = L.listed_tickers(read_table(spark, root, "listing_files"))
    return W.build_fact_daily_price(bar_records(spark, root), listed)


def build_fact_daily_price(spark: SparkSession, root: str) -> DataFrame:
    """Daily price fact: one deduplicated bar per listed ticker and New York date."""
    return fact_daily_price(spark, root)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Date dimension: one row per New York date that bars fall on."""
    return W.build_dim_date(bar_records(spark, root))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of a one-shot load."""
    return W.load_counts(bar_records(spark, root), build_dim_ticker(spark, root))


# ---------------------------------------------------------------- measures
def close_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily close with previous close, change and percent change."""
    return M.close_trend(fact_daily_price(spark, root))


def high_low_range(spark: SparkSession, root: str) -> DataFrame:
    """Daily high-low range, absolute and relative to the low."""
    return M.high_low_range(fact_daily_price(spark, root))


def latest_vs_prior_close(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's latest close against its previous one."""
    return M.latest_vs_prior_close(fact_daily_price(spark, root))


def universe_latest_vs_prior(spark: SparkSession, root: str) -> DataFrame:
    """Latest against previous weekday close for the active XNYS stocks."""
    return M.universe_latest_vs_prior(fact_daily_price(spark, root), filter_universe(spark, root))


def volume_movement(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume change, direction and ratio to the 30-day mean."""
    return M.volume_movement(fact_daily_price(spark, root))


def rolling_close_averages(spark: SparkSession, root: str) -> DataFrame:
    """7- and 30-calendar-day mean close."""
    return M.rolling_close_averages(fact_daily_price(spark, root))


def moving_average_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Dates where the 7-day mean close crosses the 30-day mean."""
    return M.moving_average_crossovers(fact_daily_price(spark, root))


def trend_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker trend indicators."""
    return M.trend_kpis(fact_daily_price(spark, root))


def top_daily_movers(spark: SparkSession, root: str) -> DataFrame:
    """Five biggest gainers and losers per date."""
    return M.top_daily_movers(fact_daily_price(spark, root))


def most_active_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ten highest-volume tickers per date."""
    return M.most_active_daily(fact_daily_price(spark, root))


def market_breadth_daily(spark: SparkSession, root: str) -> DataFrame:
    """Advancers, decliners, unchanged and total volume per date."""
    return M.market_breadth_daily(fact_daily_price(spark, root))


def ticker_bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: fact span and weekdays without a bar."""
    return M.ticker_bar_coverage(fact_daily_price(spark, root))


def ohlcv_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly OHLCV per ticker."""
    return M.ohlcv(fact_daily_price(spark, root), "week")


def ohlcv_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly OHLCV per ticker."""
    return M.ohlcv(fact_daily_price(spark, root), "month")


def ohlcv_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Yearly OHLCV per ticker."""
    return M.ohlcv(fact_daily_price(spark, root), "year")


def approx_volume_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile daily volume per ticker."""
    return M.approx_volume_percentiles(fact_daily_price(spark, root))


def dashboard_trend_measures(spark: SparkSession, root: str) -> DataFrame:
    """All daily dashboard trend measures in one wide table."""
    return M.dashboard_trend_measures(fact_daily_price(spark, root))


def ohlcv_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low, close, volume, trades and volume-weighted price per ticker."""
    return M.ohlcv_daily(fact_daily_price(spark, root))


def max_date_vs_prior_date(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's close on the market's newest date against the market's date before it."""
    return M.max_date_vs_prior_date(fact_daily_price(spark, root))


# ---------------------------------------------------------------- histories and activity
def dim_ticker_history(spark: SparkSession, root: str) -> DataFrame:
    """Each market and security type a ticker had, and from when to when."""
    return L.dim_ticker_history(read_table(spark, root, "listing_files"))


def ticker_universe_history(spark: SparkSession, root: str) -> DataFrame:
    """Universe membership of every ticker as of each listing date."""
    return L.ticker_universe_history(read_table(spark, root, "listing_files"))


def intraday_resend_report(spark: SparkSession, root: str) -> DataFrame:
    """How often each daily bar was revised, and how far trades and volume moved."""
    return B.intraday_resend_report(read_table(spark, root, "bar_records"), read_table(spark, root, "bar_files"))


def monthly_activity_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Monthly trading activity by market and security type."""
    return W.monthly_activity_by_type(fact_daily_price(spark, root), build_dim_ticker(spark, root), build_dim_date(spark, root))


def universe_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily index of the active XNYS stocks, each day over that day's own universe."""
    return M.universe_index_daily(fact_daily_price(spark, root), ticker_universe_history(spark, root))


def ticker_risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, deepest fall from a peak and sensitivity to the market per ticker."""
    fact = materialize(fact_daily_price(spark, root))  # the tickers and the index both read it
    return M.ticker_risk_profile(fact, M.universe_index_daily(fact, ticker_universe_history(spark, root)))
