"""The daily index and the risk profile on rows worked out by hand."""

import datetime as dt

import pytest

from tapeworks.operators.measures import ticker_risk_profile, universe_index_daily
from tapeworks.plans import reports
from tapeworks.schemas import FACT_DAILY_PRICE

HISTORY = "listing_date date, ticker string, member boolean"


def day(n):
    """The n-th day of a January that starts on a Monday."""
    return dt.date(2024, 1, n)


def facts(spark, closes):
    """Facts from {ticker: {day of January: close}}."""
    rows = [(ticker, day(n), close, close, close, close, 1.0, 1.0, 1) for ticker, series in closes.items() for n, close in series.items()]
    return spark.createDataFrame(rows, FACT_DAILY_PRICE)


def test_each_day_of_the_index_has_its_own_members(spark):
    prices = facts(spark, {
        "GONE": {1: 10.0, 2: 11.0, 3: 5.5, 6: 99.0},  # the 6th is a Saturday
        "STAYS": {1: 100.0, 2: 100.0, 3: 110.0, 5: None},
        "NEVER": {2: 1.0, 3: 9.0},
    })
    history = spark.createDataFrame([
        (day(2), "GONE", True), (day(2), "STAYS", True), (day(2), "NEVER", False),
        (day(3), "GONE", False), (day(3), "STAYS", True), (day(3), "NEVER", False)], HISTORY)
    found = [tuple(r) for r in universe_index_daily(prices, history).orderBy("date").collect()]
    assert found == [
        (day(2), 2, 2, pytest.approx(5.0), pytest.approx(105.0)),  # the 1st is before the first listing
        (day(3), 1, 1, pytest.approx(10.0), pytest.approx(115.5)),
        (day(5), 1, 0, None, pytest.approx(115.5)),
    ]
    earlier = universe_index_daily(prices, history.where("listing_date < '2024-01-03'")).orderBy("date").first()
    assert tuple(earlier) == found[0]  # a later listing changes nothing before it


def test_risk_takes_the_first_of_equal_falls_and_the_last_of_equal_peaks(spark):
    prices = facts(spark, {
        "FALLS": {1: 10.0, 2: 20.0, 3: 20.0, 4: 10.0, 5: 10.0, 6: 1.0, 8: 0.0, 9: 40.0, 10: 20.0},
        "RISES": {1: 1.0, 2: 2.0},
        "ONCE": {1: 5.0},
        "WORTHLESS": {1: 0.0, 2: None},
    })
    index = spark.createDataFrame([(day(2), 50.0), (day(3), 0.0), (day(4), -25.0), (day(5), None)], "date date, return_pct double")
    found = {r.ticker: tuple(r)[1:] for r in ticker_risk_profile(prices, index).collect()}
    assert set(found) == {"FALLS", "RISES", "ONCE"}
    assert found["ONCE"] == (1, None, 0.0, None, None, None)
    assert found["RISES"] == (2, None, 0.0, None, None, None)
    days, volatility, fall, peak, trough, beta = found["FALLS"]
    assert (days, fall, peak, trough) == (7, 50.0, day(3), day(4))
    # changes of 100, 0, -50, 0, 300 and -50 %; the market's returns are half of the first three
    assert volatility == pytest.approx(18_000**0.5)  # squared distances from their mean of 50 % add up to 90,000
    assert beta == pytest.approx(2.0)


def test_the_risk_profile_builds_the_facts_once(spark, sf0001):
    profile = reports.ticker_risk_profile(spark, sf0001)
    assert not any("bar_records" in file for file in profile.inputFiles()) and profile.count() > 0
