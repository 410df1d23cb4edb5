"""Generated bar rows (nulls, repeats, re-sent revisions) against a plain-Python statement of the rules."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tapeworks.operators import bars as B
from tapeworks.operators import warehouse as W
from tapeworks.schemas import BAR_RECORDS

NY = ZoneInfo("America/New_York")
BASE_MS = 1704171600000  # 2024-01-02 00:00 New York

tickers = st.sampled_from(["AAA", "BBB", "aaa", "AAA ", None])
times = st.one_of(st.none(), st.integers(min_value=-2, max_value=2).map(
    lambda d: BASE_MS + d * 43_200_000)).flatmap(
    lambda t: st.just(None) if t is None else st.integers(min_value=0, max_value=2500).map(lambda ms: t + ms))
prices = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.5, 2.0]))
counts = st.one_of(st.none(), st.sampled_from([0, 1, 2, 2**31, -5]))
row = st.tuples(tickers, times, prices, prices, counts)


def _records(rows):
    return [("f", i, tk, v, 1.0, 1.0, c, 2.0, 0.5, t, n, None) for i, (tk, t, v, c, n) in enumerate(rows)]


def _key(v):
    return (v is not None, v if v is not None else 0)


def _brute_fact(records, listed):
    best = {}
    for (_, _, tk, v, vw, o, c, h, lo, t, n, _) in records:
        if tk is None or t is None or tk not in listed:
            continue
        sec = t // 1000
        day = dt.datetime.fromtimestamp(sec, NY).date()
        n32 = n if n is not None and -(2**31) <= n < 2**31 else None
        order = (sec, _key(n32), _key(v), _key(c), _key(h), _key(lo), _key(o), _key(vw))
        if (tk, day) not in best or order > best[(tk, day)][0]:
            best[(tk, day)] = (order, (tk, day, o, c, h, lo, v, vw, n32))
    return sorted((value for _, value in best.values()), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=25))
def test_daily_fact_matches_plain_rules(spark, rows):
    records = _records(rows)
    df = spark.createDataFrame(records, BAR_RECORDS).repartition(3)
    listed = spark.createDataFrame([("AAA",), ("aaa",)], "ticker string")
    got = sorted((tuple(r) for r in W.build_fact_daily_price(df, listed).collect()), key=repr)
    assert got == _brute_fact(records, {"AAA", "aaa"})


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(row, min_size=1, max_size=25))
def test_dedupe_does_not_depend_on_partitioning(spark, rows):
    df = spark.createDataFrame(_records(rows), BAR_RECORDS)
    one = sorted(repr(tuple(r)) for r in B.dedupe_bars(df.coalesce(1)).collect())
    many = sorted(repr(tuple(r)) for r in B.dedupe_bars(df.repartition(7)).collect())
    assert one == many
