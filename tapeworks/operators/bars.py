"""Daily-bar operators.

Bar records arrive with feed keys ``T`` (ticker), ``v``, ``vw``, ``o``, ``c``,
``h``, ``l``, ``t`` (bar start, epoch ms) and ``n`` (trade count).  One very
active symbol can carry a large share of all rows, re-sent many times a day,
so every "one bar per key" step is a ``max`` over a struct: an aggregate that
Spark combines map-side before the shuffle, which keeps a hot key from
landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions import (
    MARKET_TZ,
    epoch_ms_to_second,
    epoch_second_to_date,
    file_name_date,
    int32_or_null,
    is_weekday,
)

# Price and volume fields that break ties after the trade count, in order.
TIE_BREAK_FIELDS = ("v", "c", "h", "l", "o", "vw")


def with_bar_time(records: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Adds ``sec`` (t floored to whole seconds), ``trade_date`` (date of ``sec`` in ``tz``)
    and ``n32`` (``n`` as INT, null outside the 32-bit range)."""
    sec = epoch_ms_to_second("t")
    return records.withColumns(
        {
            "sec": sec,
            "trade_date": epoch_second_to_date(sec, tz),
            "n32": int32_or_null("n"),
        }
    )


def _winner(*leading: str) -> F.Column:
    """Struct whose maximum is the winning bar: leading keys, then most trades, then
    the largest v, c, h, l, o, vw (nulls lose in every field)."""
    return F.max(F.struct(*[F.col(c) for c in leading], F.col("n32"),
                          *[F.col(c) for c in TIE_BREAK_FIELDS])).alias("w")


def _bar_columns(prefix: str = "w.") -> list:
    return [
        F.col(f"{prefix}o").alias("open"),
        F.col(f"{prefix}c").alias("close"),
        F.col(f"{prefix}h").alias("high"),
        F.col(f"{prefix}l").alias("low"),
        F.col(f"{prefix}v").alias("volume"),
        F.col(f"{prefix}vw").alias("vwap"),
        F.col(f"{prefix}n32").alias("transactions"),
    ]


def stage_dedupe(records: DataFrame) -> DataFrame:
    """Staged bars: one row per distinct ``(ticker, t)`` in milliseconds, nulls equal.

    The winner has the most trades, then the largest v, c, h, l, o, vw.
    Rows with a null ticker or time are kept.  ``timestamp`` is ``t`` cut to
    whole seconds, so two records a few milliseconds apart stay two rows.
    """
    return (
        records.withColumn("n32", int32_or_null("n"))
        .groupBy("ticker", "t")
        .agg(_winner())
        .select(
            "ticker",
            F.col("w.v").alias("volume"),
            F.col("w.vw").alias("vwap"),
            F.col("w.o").alias("open"),
            F.col("w.c").alias("close"),
            F.col("w.h").alias("high"),
            F.col("w.l").alias("low"),
            F.timestamp_seconds(epoch_ms_to_second("t")).alias("timestamp"),
            F.col("w.n32").alias("transactions"),
        )
    )


def dedupe_bars(records: DataFrame) -> DataFrame:
    """One bar per ``(ticker, whole second)``; null ticker or time is its own group.

    Winner: most trades, then the largest v, c, h, l, o, vw; nulls last.
    """
    return (
        records.withColumns({"sec": epoch_ms_to_second("t"), "n32": int32_or_null("n")})
        .groupBy("ticker", "sec")
        .agg(_winner())
        .select("ticker", F.timestamp_seconds("sec").alias("timestamp"), *_bar_columns())
    )


def daily_winners(bars: DataFrame) -> DataFrame:
    """One bar per ``(ticker, trade_date)``: the latest second, then the bar rules.

    ``bars`` must carry ``with_bar_time`` columns and non-null keys.
    """
    return (
        bars.groupBy("ticker", "trade_date")
        .agg(_winner("sec"))
        .select("ticker", F.col("trade_date").alias("date"), *_bar_columns())
    )


def keyed_bars(records: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Records with non-null ticker and time, with ``with_bar_time`` columns."""
    return with_bar_time(
        records.where(F.col("ticker").isNotNull() & F.col("t").isNotNull()), tz
    )


def filter_weekdays(df: DataFrame, date_col: str) -> DataFrame:
    """Rows whose ``date_col`` is Monday to Friday (Saturday and Sunday dropped; no holidays)."""
    return df.where(is_weekday(date_col))


def weekday_bars(records: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Records whose New York trade date is Monday to Friday (no holiday calendar)."""
    return (
        filter_weekdays(with_bar_time(records.where(F.col("t").isNotNull()), tz), "trade_date")
        .select("file_name", "pos", "ticker", F.timestamp_seconds("sec").alias("bar_time"), "trade_date")
    )


# Rule names of bar validation, in reporting order.
BAR_RULES = (
    "null_ticker",
    "padded_ticker",
    "null_time",
    "null_price",
    "nonpositive_price",
    "high_below_low",
    "outside_range",
    "negative_volume",
    "trade_overflow",
)


def bar_failures(records: DataFrame) -> DataFrame:
    """Records with the names of the rules they fail, in rule order (empty array: valid)."""
    prices = [F.col(c) for c in ("o", "c", "h", "l")]
    o, c, h, lo = prices
    all_prices = o.isNotNull() & c.isNotNull() & h.isNotNull() & lo.isNotNull()
    checks = [
        ("null_ticker", F.col("ticker").isNull()),
        ("padded_ticker", F.col("ticker").rlike(r"^\s|\s$")),
        ("null_time", F.col("t").isNull()),
        ("null_price", ~all_prices),
        ("nonpositive_price", F.exists(F.array(*prices), lambda x: x <= 0)),
        ("high_below_low", h < lo),
        ("outside_range", all_prices & ((o > h) | (o < lo) | (c > h) | (c < lo))),
        ("negative_volume", F.col("v") < 0),
        ("trade_overflow", F.col("n").isNotNull() & int32_or_null("n").isNull()),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return records.withColumn("reasons", reasons)


def validate_bars(records: DataFrame) -> DataFrame:
    """Quarantine rows: ``file_name``, ``pos`` and the failing rule names."""
    return bar_failures(records).where(F.size("reasons") > 0).select("file_name", "pos", "reasons")


def valid_bars(records: DataFrame) -> DataFrame:
    """Records that pass every bar rule, for staging."""
    return bar_failures(records).where(F.size("reasons") == 0).drop("reasons")


def duplicate_bar_report(records: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """``(ticker, trade_date)`` pairs with more than one record: records, distinct
    whole-second times and distinct files."""
    return (
        keyed_bars(records, tz)
        .groupBy("ticker", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("sec").alias("distinct_times"),
            F.count_distinct("file_name").alias("files"),
        )
        .where(F.col("records") > 1)
    )


def intraday_resend_report(records: DataFrame, bar_files: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Per ticker and trade date: how often the bar was revised, and how far trades and volume moved.

    The first record comes from the file fetched first, then by file name and position;
    the winning one is the bar that the daily fact takes.  Both are found in one
    aggregation.  ``revisions`` counts distinct sets of values beyond the first, so exact
    copies are none.
    """
    arrival = keyed_bars(records, tz).join(bar_files.select("file_name", "fetched_at"), "file_name", "left")
    first = F.min(F.struct(F.col("fetched_at").isNull(), "fetched_at", "file_name", "pos", "n32", "v")).alias("first")
    moved = {"transactions": "n32", "volume": "v"}
    change = {name: (F.col(f"w.{c}").cast(kind) - F.col(f"first.{c}").cast(kind)).alias(f"{name}_change")
              for (name, c), kind in zip(moved.items(), ("bigint", "double"), strict=True)}
    return (
        arrival.groupBy("ticker", "trade_date")
        .agg(F.count(F.lit(1)).alias("records"),
             (F.count_distinct(F.struct("v", "vw", "o", "c", "h", "l", "n32")) - 1).alias("revisions"), first, _winner("sec"))
        .select("ticker", "trade_date", "records", "revisions",
                *[column for name, c in moved.items()
                  for column in (F.col(f"first.{c}").alias(f"first_{name}"), F.col(f"w.{c}").alias(f"final_{name}"), change[name])])
    )


def late_bar_report(records: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Records delivered in a file for a later day than their own trade date."""
    return (
        with_bar_time(records.where(F.col("t").isNotNull()), tz)
        .withColumn("file_date", file_name_date("file_name"))
        .where(F.col("trade_date") < F.col("file_date"))
        .select(
            "file_name",
            "pos",
            "ticker",
            F.col("trade_date").alias("bar_date"),
            "file_date",
            F.date_diff("file_date", "trade_date").alias("days_late"),
        )
    )


def unlisted_ticker_bars(records: DataFrame, listed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Traded symbols no listing names: record count and New York date span.

    Records are first reduced per ticker (map-side partial aggregation), so
    only one row per symbol meets the listed-ticker anti-join.
    """
    per_ticker = (
        keyed_bars(records, tz)
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    return per_ticker.join(listed, "ticker", "left_anti")


def approx_daily_distinct_tickers(records: DataFrame, rsd: float = 0.01, tz: str = MARKET_TZ) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per New York date.

    Sketches merge map-side, so no distinct ticker list is shuffled; ``rsd``
    is the relative standard deviation of the estimate.
    """
    return (
        keyed_bars(records, tz)
        .groupBy("trade_date")
        .agg(F.approx_count_distinct("ticker", rsd).cast("double").alias("est_tickers"))
    )
