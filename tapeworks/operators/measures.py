"""Dashboard measures over the daily price fact.

The fact has one row per ``(ticker, date)``, so a ticker's series is bounded
by the number of trading days however skewed the raw bars were.  Every
per-ticker series measure shares one window ``PARTITION BY ticker ORDER BY
day`` (``day`` = days since the epoch), so Spark shuffles and sorts the fact
once for all of them; rolling means use calendar-day range frames on that
same ordering.  Per-date rankings partition by ``date`` and keep only the top
ranks, which Spark applies before the shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions import is_weekday, safe_pct, sign_label, weekdays_between

def _by_ticker() -> Window:
    """The one series window: a ticker's facts in date order."""
    return Window.partitionBy("ticker").orderBy("day")


def _trailing_days(n: int) -> Window:
    """Calendar-day frame: the current day and the ``n - 1`` days before it."""
    return _by_ticker().rangeBetween(-(n - 1), 0)


# Closes are averaged as decimals: two windows over the same closes must give
# the same mean bit for bit, or the 7- versus 30-day comparison would report
# rounding noise as a trend.
_EXACT_PRICE = "decimal(32,12)"


def _exact_mean(col: str, days: int) -> F.Column:
    return F.avg(F.col(col).cast(_EXACT_PRICE)).over(_trailing_days(days)).cast("double")


def _with_day(fact: DataFrame) -> DataFrame:
    return fact.withColumn("day", F.unix_date("date"))


def daily_measures(fact: DataFrame) -> DataFrame:
    """The fact with every per-day dashboard measure, computed in one window pass.

    Adds ``prev_close``, ``change``, ``pct_change``, ``range``, ``range_pct``,
    ``prev_volume``, ``volume_change``, ``direction``, ``avg_close_7d``,
    ``avg_close_30d``, ``avg_volume_30d``, ``volume_ratio``, ``ma_signal``
    (sign of the 7-day minus the 30-day mean) and ``ma_trend``.
    """
    df = _with_day(fact).withColumns(
        {
            "prev_close": F.lag("close").over(_by_ticker()),
            "prev_volume": F.lag("volume").over(_by_ticker()),
            "avg_close_7d": _exact_mean("close", 7),
            "avg_close_30d": _exact_mean("close", 30),
            "avg_volume_30d": F.avg("volume").over(_trailing_days(30)),
        }
    )
    return df.withColumns(
        {
            "change": F.col("close") - F.col("prev_close"),
            "pct_change": safe_pct(F.col("close") - F.col("prev_close"), "prev_close"),
            "range": F.col("high") - F.col("low"),
            "range_pct": safe_pct(F.col("high") - F.col("low"), "low"),
            "volume_change": F.col("volume") - F.col("prev_volume"),
            "direction": sign_label(F.col("volume") - F.col("prev_volume")),
            "volume_ratio": F.try_divide(F.col("volume"), F.nullif(F.col("avg_volume_30d"), F.lit(0.0))),
            "ma_signal": F.signum(F.col("avg_close_7d") - F.col("avg_close_30d")).cast("int"),
            "ma_trend": sign_label(F.col("avg_close_7d") - F.col("avg_close_30d")),
        }
    )


def close_trend(fact: DataFrame) -> DataFrame:
    """Daily close with the previous close, the change and the percent change."""
    return daily_measures(fact).select("ticker", "date", "close", "prev_close", "change", "pct_change")


def high_low_range(fact: DataFrame) -> DataFrame:
    """Daily high minus low, and that as a percentage of the low (no window needed)."""
    rng = F.col("high") - F.col("low")
    return fact.select("ticker", "date", "high", "low", rng.alias("range"), safe_pct(rng, "low").alias("range_pct"))


def volume_movement(fact: DataFrame) -> DataFrame:
    """Volume, change from the previous bar, its direction, and ratio to the 30-day mean."""
    return daily_measures(fact).select(
        "ticker", "date", "volume", "prev_volume", "volume_change", "direction",
        "avg_volume_30d", "volume_ratio",
    )


def rolling_close_averages(fact: DataFrame) -> DataFrame:
    """Mean close over the trailing 7 and 30 calendar days, the current day included."""
    return daily_measures(fact).select("ticker", "date", "close", "avg_close_7d", "avg_close_30d")


def latest_vs_prior_close(fact: DataFrame) -> DataFrame:
    """Each ticker's newest close against the close of its previous fact row."""
    df = _with_day(fact).withColumns(
        {
            "prior_date": F.lag("date").over(_by_ticker()),
            "prior_close": F.lag("close").over(_by_ticker()),
            "next_day": F.lead("day").over(_by_ticker()),
        }
    )
    change = F.col("close") - F.col("prior_close")
    return df.where(F.col("next_day").isNull()).select(
        "ticker",
        F.col("date").alias("latest_date"),
        F.col("close").alias("latest_close"),
        "prior_date",
        "prior_close",
        change.alias("change"),
        safe_pct(change, "prior_close").alias("pct_change"),
    )


def universe_latest_vs_prior(fact: DataFrame, universe: DataFrame) -> DataFrame:
    """``latest_vs_prior_close`` over weekday facts of the tickers in ``universe``."""
    kept = fact.where(is_weekday("date")).join(
        universe.select("ticker"), "ticker", "left_semi"
    )
    return latest_vs_prior_close(kept)


def moving_average_crossovers(fact: DataFrame) -> DataFrame:
    """Dates where the 7-day mean close crosses the 30-day mean, 'up' or 'down'."""
    df = daily_measures(fact).withColumn("prev_signal", F.lag("ma_signal").over(_by_ticker()))
    s = F.col("ma_signal")
    crossed = s.isNotNull() & (s != 0) & F.col("prev_signal").isNotNull() & (s != F.col("prev_signal"))
    return df.where(crossed).select(
        "ticker", "date", F.when(s == 1, "up").otherwise("down").alias("direction")
    )


def trend_kpis(fact: DataFrame) -> DataFrame:
    """Per-ticker indicators: dates, latest close, period return, high and low,
    mean volume, up and down days, and the 7- versus 30-day trend on the latest date."""
    first_close = F.min_by("close", "date")
    latest_close = F.max_by("close", "date")
    kpis = daily_measures(fact).groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("latest_date"),
        latest_close.alias("latest_close"),
        first_close.alias("first_close"),
        F.max("high").alias("period_high"),
        F.min("low").alias("period_low"),
        F.avg("volume").alias("avg_volume"),
        F.count_if(F.col("change") > 0).alias("up_days"),
        F.count_if(F.col("change") < 0).alias("down_days"),
        F.max_by("ma_trend", "date").alias("trend"),
    )
    return kpis.select(
        "ticker",
        "first_date",
        "latest_date",
        "latest_close",
        safe_pct(F.col("latest_close") - F.col("first_close"), "first_close").alias("period_return_pct"),
        "period_high",
        "period_low",
        "avg_volume",
        "up_days",
        "down_days",
        "trend",
    )


# Groups a date's tickers are ranked in before the date's ranking.
_TICKER_GROUPS = 64


def top_daily_movers(fact: DataFrame, n: int = 5) -> DataFrame:
    """Per date, the ``n`` largest percentage gainers and losers (ties: smaller ticker).

    Rows are first ranked within groups of a date's tickers, so that no task
    sorts a whole date; only each group's best and worst meet by date.
    """
    moves = close_trend(fact).where(F.col("pct_change").isNotNull()).select("date", "ticker", "pct_change")

    def extremes(rows: DataFrame, *by: str) -> DataFrame:
        group = Window.partitionBy(*by)
        return rows.withColumns(
            {
                "gain_rank": F.row_number().over(group.orderBy(F.col("pct_change").desc(), F.col("ticker"))),
                "loss_rank": F.row_number().over(group.orderBy(F.col("pct_change").asc(), F.col("ticker"))),
            }
        ).where((F.col("gain_rank") <= n) | (F.col("loss_rank") <= n))

    grouped = moves.withColumn("ticker_group", F.pmod(F.xxhash64("ticker"), F.lit(_TICKER_GROUPS)))
    ranked = extremes(extremes(grouped, "date", "ticker_group"), "date")
    sides = F.explode(
        F.array(
            F.struct(F.lit("gainer").alias("side"), F.col("gain_rank").alias("rank")),
            F.struct(F.lit("loser").alias("side"), F.col("loss_rank").alias("rank")),
        )
    )
    return (
        ranked.select("date", "ticker", "pct_change", sides.alias("s"))
        .where(F.col("s.rank") <= n)
        .select("date", F.col("s.side").alias("side"), F.col("s.rank").alias("rank"), "ticker", "pct_change")
    )


def most_active_daily(fact: DataFrame, n: int = 10) -> DataFrame:
    """Per date, the ``n`` tickers with the highest volume (ties: smaller ticker)."""
    w = Window.partitionBy("date").orderBy(F.col("volume").desc(), F.col("ticker"))
    return (
        fact.where(F.col("volume").isNotNull())
        .select("date", "ticker", "volume")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("date", "rank", "ticker", "volume")
    )


def market_breadth_daily(fact: DataFrame) -> DataFrame:
    """Per date: tickers, advancers, decliners, unchanged and total volume."""
    return (
        daily_measures(fact)
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.count_if(F.col("change") > 0).alias("advancers"),
            F.count_if(F.col("change") < 0).alias("decliners"),
            F.count_if(F.col("change") == 0).alias("unchanged"),
            F.sum("volume").alias("total_volume"),
        )
    )


def ticker_bar_coverage(fact: DataFrame) -> DataFrame:
    """Per ticker: fact date span, bars, weekdays in the span and weekdays without a bar."""
    per_ticker = fact.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if(is_weekday("date")).alias("weekday_bars"),
    )
    weekdays = weekdays_between("first_date", "last_date")
    return per_ticker.select(
        "ticker",
        "first_date",
        "last_date",
        "bars",
        weekdays.alias("weekdays"),
        (weekdays - F.col("weekday_bars")).alias("missing_weekdays"),
    )


# Period starts of the OHLCV grains.
_PERIOD_START = {
    "week": lambda d: F.date_sub(d, F.weekday(d)),
    "month": lambda d: F.trunc(d, "month"),
    "year": lambda d: F.trunc(d, "year"),
}


def ohlcv(fact: DataFrame, grain: str) -> DataFrame:
    """OHLCV bars per ticker by ``'week'`` (from Monday), ``'month'`` or ``'year'``.

    Open and close come from the period's first and last fact row, high and
    low are extremes, volume and trades are sums, and ``vwap`` weights each
    day's vwap by its volume over rows that have both.
    """
    start = _PERIOD_START[grain](F.col("date"))
    both = F.col("vwap").isNotNull() & F.col("volume").isNotNull()
    return (
        fact.withColumn("period_start", start)
        .groupBy("ticker", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum(F.when(both, F.col("vwap") * F.col("volume"))).alias("pv"),
            F.sum(F.when(both, F.col("volume"))).alias("pv_volume"),
            F.sum(F.col("transactions").cast("bigint")).alias("transactions"),
            F.count(F.lit(1)).cast("int").alias("days"),
        )
        .select(
            "ticker", "period_start", "open", "high", "low", "close", "volume",
            F.try_divide("pv", F.nullif(F.col("pv_volume"), F.lit(0.0))).alias("vwap"),
            "transactions", "days",
        )
    )


def ohlcv_daily(fact: DataFrame) -> DataFrame:
    """The fact rows in the columns of ``ohlcv``: its day grain."""
    traded = F.col("vwap").isNotNull() & (F.col("volume") != 0)
    return fact.select(
        "ticker", F.col("date").alias("period_start"), "open", "high", "low", "close", "volume",
        F.when(traded, F.col("vwap")).alias("vwap"),
        F.col("transactions").cast("bigint").alias("transactions"), F.lit(1).alias("days"),
    )


def max_date_vs_prior_date(fact: DataFrame) -> DataFrame:
    """Closes on the market's newest weekday date against the weekday date before it.

    Both dates are the same for every ticker.  Tickers without a row on the newest
    date are left out; one without a row on the prior date has no prior close.
    """
    weekdays = fact.where(is_weekday("date"))
    newest = weekdays.select("date").distinct().orderBy(F.desc("date")).limit(2)
    days = newest.agg(F.max("date").alias("max_date"), F.when(F.count("date") == 2, F.min("date")).alias("prior_date"))
    days = days.select(F.explode(F.array("max_date", "prior_date")).alias("date"), "max_date", "prior_date").where("date IS NOT NULL")
    closes = weekdays.join(F.broadcast(days), "date").groupBy("ticker", "max_date", "prior_date").agg(
        F.count_if(F.col("date") == F.col("max_date")).alias("traded"),
        F.max(F.when(F.col("date") == F.col("max_date"), F.col("close"))).alias("max_close"),
        F.max(F.when(F.col("date") == F.col("prior_date"), F.col("close"))).alias("prior_close"))
    change = F.col("max_close") - F.col("prior_close")
    return closes.where("traded > 0").select(
        "ticker", "max_date", "max_close", "prior_date", "prior_close", change.alias("change"),
        safe_pct(change, "prior_close").alias("pct_change"))


def universe_index_daily(fact: DataFrame, universe_history: DataFrame) -> DataFrame:
    """Daily index of the stocks that were in the universe on each day, starting from 100.

    A weekday takes its members from the newest listing on or before it
    (``universe_history``: ``listing_date, ticker, member``), so stocks delisted
    since still count and later listings change nothing.  ``return_pct`` is the
    plain mean of the members' ``pct_change``; a day without one keeps the level.
    """
    moves = close_trend(fact.where(is_weekday("date"))).select("ticker", "date", "pct_change")
    listings = universe_history.groupBy("listing_date").agg(F.count_if("member").alias("members"))
    # one row per calendar day from here on, few enough for one task
    known = Window.orderBy("day", "is_fact").rowsBetween(Window.unboundedPreceding, 0)
    days = (
        listings.select(F.col("listing_date").alias("day"), F.lit(0).alias("is_fact"), F.struct("listing_date", "members").alias("listing"))
        .unionByName(moves.select(F.col("date").alias("day")).distinct().withColumn("is_fact", F.lit(1)), allowMissingColumns=True)
        .withColumn("listing", F.last("listing", ignorenulls=True).over(known))
        .where("is_fact = 1 AND listing IS NOT NULL")
        .select(F.col("day").alias("date"), "listing.*")
    )
    members = universe_history.where("member").select("listing_date", "ticker")
    returns = (
        moves.where("pct_change IS NOT NULL").join(days.select("date", "listing_date"), "date")
        .join(members, ["listing_date", "ticker"], "left_semi")
        .groupBy("date").agg(F.count(F.lit(1)).alias("priced"), F.avg("pct_change").alias("return_pct"))
    )
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.product(1 + F.coalesce("return_pct", F.lit(0.0)) / 100).over(so_far)
    return days.join(returns, "date", "left").select(
        "date", "members", F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"), "return_pct", (100 * growth).alias("index_level"))


def ticker_risk_profile(fact: DataFrame, index: DataFrame) -> DataFrame:
    """Per ticker: volatility, the deepest fall from a peak with its dates, and beta.

    Only weekday rows with a close above 0 count.  ``index`` has the market's
    ``return_pct`` by ``date``.  Of equally deep falls the earliest counts, and of
    equally high closes before it the latest is the peak.
    """
    so_far = _by_ticker().rowsBetween(Window.unboundedPreceding, 0)
    rows = _with_day(close_trend(fact.where(is_weekday("date") & (F.col("close") > 0))))
    rows = rows.withColumn("peak", F.max("close").over(so_far))
    rows = rows.withColumn("peak_date", F.max(F.when(F.col("close") == F.col("peak"), F.col("date"))).over(so_far))
    rows = rows.withColumn("fall", 100 * (F.col("peak") - F.col("close")) / F.col("peak"))
    market = F.when(F.col("pct_change").isNotNull(), F.col("return_pct"))
    profile = rows.join(index.select("date", "return_pct"), "date", "left").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.stddev_samp("pct_change").alias("volatility_pct"),
        F.max("fall").alias("max_drawdown_pct"),
        F.max_by(F.struct("peak_date", "date"), F.struct("fall", -F.col("day"))).alias("deepest"),
        F.covar_samp("pct_change", "return_pct").alias("covariance"),
        F.var_samp(market).alias("variance"),
    )
    fell = F.col("max_drawdown_pct") > 0
    return profile.select(
        "ticker", "days", "volatility_pct", "max_drawdown_pct",
        F.when(fell, F.col("deepest.peak_date")).alias("peak_date"), F.when(fell, F.col("deepest.date")).alias("trough_date"),
        F.try_divide("covariance", F.nullif("variance", F.lit(0.0))).alias("beta"))


def approx_volume_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily volume per ticker.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    aggregate is combined map-side; each estimate is one of the volumes.
    """
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (
        fact.where(F.col("volume").isNotNull())
        .groupBy("ticker")
        .agg(q.alias("q"))
        .select("ticker", F.col("q")[0].alias("p50_volume"), F.col("q")[1].alias("p90_volume"))
    )


def dashboard_trend_measures(fact: DataFrame) -> DataFrame:
    """One wide row per fact row with every daily trend measure of the dashboard.

    The single table behind the close-trend, high/low-range, volume-movement
    and moving-average visuals: OHLCV, the close change, the range, the
    volume movement, the 7/30-day means with their spread and trend label.
    """
    return daily_measures(fact).select(
        "ticker", "date", "open", "high", "low", "close", "volume",
        "prev_close", "change", "pct_change", "range", "range_pct",
        "prev_volume", "volume_change", "direction", "avg_volume_30d", "volume_ratio",
        "avg_close_7d", "avg_close_30d",
        (F.col("avg_close_7d") - F.col("avg_close_30d")).alias("ma_spread"),
        F.col("ma_trend").alias("trend"),
    )
