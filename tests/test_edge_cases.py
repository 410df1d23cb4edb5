"""Small hand-built rows for the rules that are easy to get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from tapeworks.functions import epoch_ms_to_second, epoch_second_to_date, parse_iso_timestamp, weekdays_between
from tapeworks.operators import bars as B
from tapeworks.operators import listings as L
from tapeworks.operators import measures as M
from tapeworks.operators import warehouse as W
from tapeworks.schemas import BAR_RECORDS

UTC = dt.timezone.utc


def _bars(spark, rows):
    return spark.createDataFrame(rows, BAR_RECORDS)


def _bar(ticker, t, n=10, v=100.0, c=10.0, file="daily_agg_2024-01-02_000.json", pos=0, o=10.0, h=11.0, lo=9.0):
    return (file, pos, ticker, v, 10.0, o, c, h, lo, t, n, None)


def test_iso_parsing_forms(spark):
    rows = [("2024-07-02T05:12:26.574776Z",), ("2024-07-02T05:12:26Z",), ("2024-07-02 05:12:26",),
            ("2024-07-02T07:12:26+02:00",), ("n/a",), ("",), (None,), ("2024-07-02",), ("garbage",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_iso_timestamp("s")).collect()]
    base = dt.datetime(2024, 7, 2, 5, 12, 26)
    assert got[:4] == [base.replace(microsecond=574776), base, base, base]
    assert got[4:] == [None] * 5


def test_new_york_dates_ignore_session_zone(spark):
    df = spark.createDataFrame([(1704243600000,), (1704229200999,)], "t long")  # 2024-01-03 01:00Z, 2024-01-02 21:00:00.999Z
    expr = epoch_second_to_date(epoch_ms_to_second("t"))
    for zone in ("UTC", "Asia/Kolkata", "Pacific/Kiritimati"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [r[0] for r in df.select(expr).collect()] == [dt.date(2024, 1, 2)] * 2
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dim_date_iso_weeks(spark):
    dates = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),)], "date date")
    rows = {r["date"]: r for r in W.dim_date_rows(dates).collect()}
    assert (rows[dt.date(2024, 12, 30)]["year"], rows[dt.date(2024, 12, 30)]["weekyear"]) == (2024, 1)
    assert (rows[dt.date(2021, 1, 1)]["year"], rows[dt.date(2021, 1, 1)]["weekyear"]) == (2021, 53)
    assert rows[dt.date(2024, 12, 30)]["weekday"] == "Mon"


def test_weekdays_between(spark):
    pairs = [(dt.date(2024, 1, 1), dt.date(2024, 1, 7)), (dt.date(2024, 1, 6), dt.date(2024, 1, 7)),
             (dt.date(2024, 1, 5), dt.date(2024, 1, 8)), (dt.date(1969, 12, 29), dt.date(1970, 1, 9))]
    got = [r[0] for r in spark.createDataFrame(pairs, "a date, b date").select(weekdays_between("a", "b")).collect()]
    brute = [sum(1 for k in range((b - a).days + 1) if (a + dt.timedelta(k)).weekday() < 5) for a, b in pairs]
    assert got == brute


def test_ticker_dedupe_prefers_newest_update_then_fetch(spark):
    schema = "file_name string, fetched_at timestamp, idx int, ticker string, name string, market string, " \
             "locale string, primary_exchange string, type string, active boolean, currency_name string, " \
             "cik string, composite_figi string, share_class_figi string, last_updated_utc string"
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [
        ("a.json", t0, 0, "AAA", "old", "stocks", "us", "XNYS", "CS", True, "usd", None, None, None, "2024-01-01T00:00:00Z"),
        ("b.json", t0, 0, "AAA", "new", "stocks", "us", "XNYS", "CS", True, "usd", None, None, None, "2024-02-01 00:00:00"),
        ("c.json", t0 + dt.timedelta(days=9), 0, "AAA", "junk", "stocks", "us", "XNYS", "CS", True, "usd", None,
         None, None, "n/a"),
        ("c.json", t0, 1, None, "no key", "stocks", "us", "XNYS", "CS", True, "usd", None, None, None, None),
    ]
    out = L.dedupe_tickers(spark.createDataFrame(rows, schema)).collect()
    assert [(r.ticker, r.name) for r in out] == [("AAA", "new")]


def test_fact_rules(spark):
    day = 1704171600000  # 2024-01-02 00:00 New York
    rows = [
        _bar("AAA", day, n=5, c=1.0, pos=0),
        _bar("AAA", day + 3_600_000, n=1, c=2.0, pos=1),  # an hour later the same day: wins on time
        _bar("AAA", day + 3_600_000 + 999, n=3, c=3.0, pos=2),  # same second, more trades: wins
        _bar("BBB", day, n=3_000_000_000, c=4.0, pos=3),  # trade count beyond 32 bits: null transactions
        _bar("ZZZ", day, pos=4),  # not listed
        _bar(None, day, pos=5),
        _bar("AAA", None, pos=6),
    ]
    listed = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    fact = {r.ticker: r for r in W.build_fact_daily_price(_bars(spark, rows), listed).collect()}
    assert set(fact) == {"AAA", "BBB"}
    assert fact["AAA"].close == 3.0 and fact["AAA"].transactions == 3
    assert fact["BBB"].transactions is None
    assert fact["AAA"].date == dt.date(2024, 1, 2)


def test_staging_keeps_milliseconds_apart(spark):
    rows = [_bar("AAA", 1704229200000, pos=0), _bar("AAA", 1704229200999, pos=1), _bar("AAA", 1704229200999, pos=2)]
    staged = B.stage_dedupe(_bars(spark, rows)).collect()
    assert len(staged) == 2
    assert {r.timestamp for r in staged} == {dt.datetime(2024, 1, 2, 21, 0)}


def _fact(spark, rows):
    return spark.createDataFrame(
        rows, "ticker string, date date, open double, close double, high double, low double, volume double, "
              "vwap double, transactions int")


def test_trend_measures_edges(spark):
    d = dt.date(2024, 1, 2)
    rows = [
        ("ONE", d, 1.0, 5.0, 6.0, 4.0, 10.0, 5.0, 1),
        ("ZER", d, 1.0, 0.0, 1.0, 0.0, 10.0, 5.0, 1),
        ("ZER", d + dt.timedelta(days=1), 1.0, 2.0, 2.0, 1.0, 0.0, 5.0, 1),
        ("GAP", d, 1.0, 10.0, 11.0, 9.0, 10.0, 5.0, 1),
        ("GAP", d + dt.timedelta(days=10), 1.0, 20.0, 21.0, 19.0, 10.0, 5.0, 1),
    ]
    fact = _fact(spark, rows)
    trend = {(r.ticker, r.date): r for r in M.close_trend(fact).collect()}
    assert trend[("ONE", d)].prev_close is None and trend[("ONE", d)].change is None
    z = trend[("ZER", d + dt.timedelta(days=1))]
    assert z.change == 2.0 and z.pct_change is None
    rolling = {(r.ticker, r.date): r for r in M.rolling_close_averages(fact).collect()}
    g = rolling[("GAP", d + dt.timedelta(days=10))]
    assert g.avg_close_7d == 20.0 and g.avg_close_30d == 15.0
    latest = {r.ticker: r for r in M.latest_vs_prior_close(fact).collect()}
    assert latest["ONE"].prior_date is None and latest["ZER"].pct_change is None
    rng = {(r.ticker, r.date): r for r in M.high_low_range(fact).collect()}
    assert rng[("ZER", d)].range_pct is None


def test_validation_reason_order(spark):
    rows = [
        (" AB", 1704229200000, -1.0, None, 5.0, 4.0, 6.0, 2**31),
        ("OK", 1704229200000, 1.0, 5.0, 5.0, 6.0, 4.0, 1),
        (None, None, 1.0, 7.0, 5.0, 6.0, 4.0, 1),
    ]
    df = spark.createDataFrame(
        [("f", i, t, v, 1.0, o, c, h, lo, ms, n, None) for i, (t, ms, v, o, c, h, lo, n) in enumerate(rows)],
        BAR_RECORDS)
    got = {r.pos: list(r.reasons) for r in B.validate_bars(df).collect()}
    assert got[0] == ["padded_ticker", "null_price", "high_below_low", "negative_volume", "trade_overflow"]
    assert 1 not in got
    assert got[2] == ["null_ticker", "null_time", "outside_range"]


def test_approximations_within_stated_error(spark, sf001):
    from tapeworks.plans import reports

    est = {r.trade_date: r.est_tickers for r in reports.approx_daily_distinct_tickers(spark, sf001).collect()}
    exact = {r.trade_date: r.n for r in B.keyed_bars(reports.bar_records(spark, sf001))
             .groupBy("trade_date").agg(F.count_distinct("ticker").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    fact = reports.fact_daily_price(spark, sf001).where(F.col("volume").isNotNull())
    vols = {}
    for r in fact.select("ticker", "volume").collect():
        vols.setdefault(r.ticker, []).append(r.volume)
    for r in reports.approx_volume_percentiles(spark, sf001).collect():
        values = sorted(vols[r.ticker])
        for q, got in ((0.5, r.p50_volume), (0.9, r.p90_volume)):
            exact_q = next(x for x in values if sum(v <= x for v in values) >= q * len(values))
            assert got in values
            assert abs(got - exact_q) <= 0.05 * abs(exact_q)


def test_read_only_plans_stay_on_the_jvm(spark, sf001):
    from tapeworks.plans import reports

    for job in (reports.close_trend, reports.trend_kpis, reports.build_fact_daily_price, reports.weekday_bars):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = reports.weekday_bars(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(t)]" in scan


def test_bars_are_reduced_before_they_meet_the_listed_tickers(spark, sf001):
    from tapeworks.operators.listings import flatten_listings
    from tapeworks.sources.tables import read_table

    listed = flatten_listings(read_table(spark, sf001, "listing_files")).select("ticker").dropna()
    fact = W.build_fact_daily_price(read_table(spark, sf001, "bar_records"), listed)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("SortAggregate")  # the join sits above the aggregation


def test_no_job_uses_an_unpartitioned_window_or_python_rows(spark, sf001):
    import re

    from tapeworks.plans import reports
    from tapeworks.plans.reference_sql import REFERENCE_SQL

    seen = 0
    for name in sorted(n for n in REFERENCE_SQL if hasattr(reports, n)):
        plan = getattr(reports, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
        seen += len(windows)
        assert not any("], [], [" in line for line in windows), f"{name} has a window without PARTITION BY"
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
    assert seen > 10  # the check did look at the measures' windows
