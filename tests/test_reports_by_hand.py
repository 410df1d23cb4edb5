"""Reports over a few made-up bars, against rows worked out by hand."""

import datetime as dt

import pytest

from tapeworks.functions import file_name_date
from tapeworks.operators import measures as M
from tapeworks.schemas import FACT_DAILY_PRICE
from tapeworks.sources.lake import path_exists

THU, FRI, SAT, MON = (dt.date(2024, 3, d) for d in (7, 8, 9, 11))


def fact(spark, rows):
    """Rows of (ticker, date, close, volume, vwap); the other prices equal the close."""
    return spark.createDataFrame([(t, d, c, c, c, c, v, w, 3) for t, d, c, v, w in rows], FACT_DAILY_PRICE)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [str(x) for x in r])


def test_newest_market_date_is_the_same_for_all_tickers(spark):
    bars = fact(spark, [("A", THU, 8.0, 1.0, 8.0), ("A", FRI, 10.0, 1.0, 10.0), ("A", MON, 15.0, 1.0, 15.0),
                        ("B", THU, 5.0, 1.0, 5.0), ("B", MON, 6.0, 1.0, 6.0),  # nothing on Friday
                        ("C", FRI, 7.0, 1.0, 7.0),  # nothing on the newest date
                        ("D", FRI, 0.0, 1.0, 0.0), ("D", MON, 2.0, 1.0, 2.0), ("D", SAT, 9.0, 1.0, 9.0)])
    assert rows(M.max_date_vs_prior_date(bars)) == [
        ("A", MON, 15.0, FRI, 10.0, 5.0, 50.0), ("B", MON, 6.0, FRI, None, None, None), ("D", MON, 2.0, FRI, 0.0, 2.0, None)]


def test_a_single_market_date_has_no_prior_date(spark):
    assert rows(M.max_date_vs_prior_date(fact(spark, [("A", FRI, 1.0, 1.0, 1.0)]))) == [("A", FRI, 1.0, None, None, None, None)]
    assert rows(M.max_date_vs_prior_date(fact(spark, []))) == []


def test_day_grain_keeps_rows_and_drops_the_price_of_untraded_days(spark):
    found = M.ohlcv_daily(fact(spark, [("A", SAT, 2.0, 0.0, 2.0), ("A", MON, 3.0, 7.0, 2.9), ("B", MON, 4.0, None, 4.0)]))
    assert rows(found.select("ticker", "period_start", "close", "volume", "vwap", "days")) == [
        ("A", SAT, 2.0, 0.0, None, 1), ("A", MON, 3.0, 7.0, 2.9, 1), ("B", MON, 4.0, None, None, 1)]


def test_top_movers_break_ties_by_ticker_across_groups(spark):
    tickers = [f"T{i:03d}" for i in range(200)]
    bars = [(t, THU, 100.0, 1.0, 1.0) for t in tickers] + [(t, FRI, 101.0 if i % 2 else 99.0, 1.0, 1.0) for i, t in enumerate(tickers)]
    found = rows(M.top_daily_movers(fact(spark, bars), 2).select("side", "rank", "ticker"))
    assert found == [("gainer", 1, "T001"), ("gainer", 2, "T003"), ("loser", 1, "T000"), ("loser", 2, "T002")]


def test_file_names_without_a_date_give_null(spark):
    names = spark.createDataFrame([("daily_agg_2024-03-08_0.json",), ("notes.json",), ("daily_agg_2024-13-45_0.json",)], "n string")
    assert [r[0] for r in names.select(file_name_date("n")).collect()] == [FRI, None, None]


def test_an_unknown_file_system_is_an_error_not_a_missing_table(spark):
    with pytest.raises(Exception, match="(?i)no filesystem for scheme|UnsupportedFileSystem"):
        path_exists(spark, "nosuchscheme://bucket/table")
