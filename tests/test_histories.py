"""Histories, the resend report and monthly activity on rows worked out by hand."""

import datetime as dt

from tapeworks.operators import bars, listings
from tapeworks.operators.warehouse import dim_date_rows, fact_differences, monthly_activity_by_type
from tapeworks.schemas import BAR_RECORDS, DIM_TICKER, FACT_DAILY_PRICE, TICKER_FEED

LISTING_SCHEMA = "file_name string, fetched_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TICKER_FEED.fields)


def day(text):
    return dt.date.fromisoformat(text)


def listing(date, *records, page="p01"):
    """A listing page with (ticker, market, type, exchange, active, updated) records."""
    rows = [(t, None, m, "us", x, k, a, "usd", None, None, None, u) for t, m, k, x, a, u in records]
    return (f"tickers_{date}_000_{page}.json" if date else "tickers_latest.json", dt.datetime(2024, 1, 1), rows, "OK", "r", len(rows), None)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_are_runs_of_equal_codes(spark):
    pages = [
        listing("2024-01-01", ("A", " Stocks", "CS ", "XNYS", True, None), ("B", None, "CS", "XNYS", True, None)),
        listing("2024-01-08", ("A", "stocks", "cs", "XNYS", True, "2024-01-08T00:00:00Z"), ("A", "stocks", "etf", "XNYS", True, None)),
        listing("2024-01-15", ("A", "stocks", "etf", "XNYS", True, None), ("B", "otc", "CS", "XNYS", True, None)),
        listing("2024-01-22", ("A", "stocks", "cs", "XNYS", True, None), ("a", "stocks", "cs", "XNYS", True, None), (None, "x", "y", "z", True, None)),
        listing(None, ("A", "ignored", "cs", "XNYS", True, None)),
    ]
    found = listings.dim_ticker_history(spark.createDataFrame(pages, LISTING_SCHEMA))
    assert rows_of(found) == sorted([
        ("A", "stocks", "cs", day("2024-01-01"), day("2024-01-15")),  # case, padding and the older record change nothing
        ("A", "stocks", "etf", day("2024-01-15"), day("2024-01-22")),
        ("A", "stocks", "cs", day("2024-01-22"), None),
        ("B", None, "cs", day("2024-01-01"), day("2024-01-15")),
        ("B", "otc", "cs", day("2024-01-15"), None),
        ("a", "stocks", "cs", day("2024-01-22"), None),
    ], key=repr)


def test_membership_is_carried_forward_and_never_back(spark):
    pages = [
        listing("2024-01-01", ("A", "stocks", "CS", "XNYS", True, "2024-01-01T00:00:00Z")),
        listing("2024-01-08"),
        listing("2024-01-15", ("A", "stocks", "CS", "XNYS", False, "2024-01-15T00:00:00Z"), ("B", "stocks", "CS", "XNYS", None, None)),
        listing("2024-01-22", ("A", "stocks", "CS", "XNYS", True, "2024-01-02T00:00:00Z"), ("B", "stocks", "CS", "XNYS", True, "2024-01-22T00:00:00Z")),
    ]
    found = listings.ticker_universe_history(spark.createDataFrame(pages, LISTING_SCHEMA))
    assert rows_of(found) == sorted([
        (day("2024-01-01"), "A", True), (day("2024-01-08"), "A", True), (day("2024-01-15"), "A", False),
        (day("2024-01-22"), "A", False),  # the later page brings an older record
        (day("2024-01-15"), "B", False), (day("2024-01-22"), "B", True),
    ], key=repr)


def test_resends_are_ordered_by_arrival_and_won_by_trades(spark):
    noon = 1_704_214_800_000  # 2024-01-02 12:00 in New York

    def bar(file, pos, ticker, n, v, t=noon):
        return (file, pos, ticker, v, 1.0, 1.0, 1.0, 1.0, 1.0, t, n, None)

    records = spark.createDataFrame([
        bar("late", 0, "A", 5, 50.0), bar("early", 1, "A", 3, 30.0), bar("early", 2, "A", 9, 90.0), bar("early", 3, "A", 9, 90.0),
        bar("unknown", 0, "B", 2**31, 1.0), bar("early", 4, "B", 1, None),
        bar("early", 5, "C", 1, 1.0, None), bar("early", 6, None, 1, 1.0), bar("early", 7, "D", 7, 7.0),
    ], BAR_RECORDS)
    files = spark.createDataFrame([("early", dt.datetime(2024, 1, 3)), ("late", dt.datetime(2024, 1, 4))], "file_name string, fetched_at timestamp")
    found = {r.ticker: tuple(r)[2:] for r in bars.intraday_resend_report(records, files).collect()}
    assert found == {
        "A": (4, 2, 3, 9, 6, 30.0, 90.0, 60.0),
        "B": (2, 1, 1, 1, 0, None, None, None),  # a count beyond 32 bits is null and loses
        "D": (1, 0, 7, 7, 0, 7.0, 7.0, 0.0),
    }


def fact(ticker, date, volume=1.0, vwap=2.0, close=1.0):
    return (ticker, day(date), 1.0, close, 1.0, 1.0, volume, vwap, 1)


def test_monthly_activity_counts_each_fact_once(spark):
    facts = spark.createDataFrame([
        fact("A", "2024-01-01"), fact("A", "2024-01-31", volume=None), fact("B", "2024-01-31", vwap=None), fact("C", "2024-01-02"),
        fact("A", "2024-02-01", volume=None)], FACT_DAILY_PRICE)
    tickers = spark.createDataFrame([("A", "stocks", None), ("B", "stocks", None), ("C", "stocks ", "cs")], DIM_TICKER)
    found = monthly_activity_by_type(facts, tickers, dim_date_rows(facts.select("date")))
    assert rows_of(found) == sorted([
        (2024, 1, "stocks", None, 2, 2, 3, 2.0, 2.0), (2024, 1, "stocks ", "cs", 1, 1, 1, 1.0, 2.0),
        (2024, 2, "stocks", None, 1, 1, 1, None, None)], key=repr)


def test_differences_name_the_problem_and_the_columns(spark):
    loaded = [fact("same", "2024-01-01", volume=None), fact("changed", "2024-01-01"), fact("extra", "2024-01-01")]
    expected = [fact("same", "2024-01-01", volume=None), fact("changed", "2024-01-01", volume=None, close=3.0), fact("missing", "2024-01-01")]
    found = fact_differences(spark.createDataFrame(loaded, FACT_DAILY_PRICE), spark.createDataFrame(expected, FACT_DAILY_PRICE))
    assert {r.ticker: (r.problem, r.changed_columns) for r in found.collect()} == {
        "changed": ("changed", ["close", "volume"]), "extra": ("extra", []), "missing": ("missing", [])}
