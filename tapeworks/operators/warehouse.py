"""Star schema builders: ``dim_ticker``, ``dim_date`` and ``fact_daily_price``.

The fact holds one bar per listed ticker and New York date.  Bars of
symbols no listing names are dropped (and counted by ``load_counts``).  Bars are
reduced to one per ticker and day, combined before the shuffle, before they meet
the listed tickers, so a hot symbol never meets a join whole.  Joins carry no
hints: Spark broadcasts a side by its size in bytes or splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions import (
    MARKET_TZ,
    date_parts,
    epoch_ms_to_second,
    epoch_second_to_date,
    iso_week,
    weekday_name,
)
from tapeworks.operators.bars import daily_winners, keyed_bars
from tapeworks.schemas import DIM_DATE_COLUMNS, FACT_COLUMNS


def dim_date_rows(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar attributes of each distinct date: year, month, ISO week, day name, day."""
    d = F.col(date_col)
    return (
        dates.select(d.alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
        .select(
            "date",
            *date_parts("date"),
            iso_week("date").alias("weekyear"),
            weekday_name("date").alias("weekday"),
        )
        .select(*DIM_DATE_COLUMNS)
    )


def build_dim_date(records: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """One row per New York date that a keyed bar falls on; weekends stay."""
    return dim_date_rows(keyed_bars(records, tz).select(F.col("trade_date").alias("date")))


def build_fact_daily_price(records: DataFrame, listed: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """One deduplicated bar per listed ticker and New York date.

    ``listed`` holds the ``ticker`` keys to keep.  The winner per key has the
    latest second, then the most trades, then the largest v, c, h, l, o, vw.
    """
    bars = keyed_bars(records, tz).select("ticker", "trade_date", "sec", "n32", "v", "c", "h", "l", "o", "vw")
    return daily_winners(bars).join(listed.select("ticker"), "ticker", "left_semi").select(*FACT_COLUMNS)


def load_counts(records: DataFrame, dim_ticker: DataFrame, tz: str = MARKET_TZ) -> DataFrame:
    """Row counts of a one-shot load.

    ``staged_bars`` counts distinct ``(ticker, t)`` keys (the staging rule),
    ``null_key_bars`` those with a null ticker or time, ``unlisted_bars`` keyed
    ones whose ticker is not in the dimension; ``tickers``, ``dates`` and
    ``facts`` are the sizes of the dimension, the date dimension and the fact.
    All of it comes from the distinct staging keys in one aggregation.
    """
    tickers = dim_ticker.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    keys = records.select("ticker", "t").distinct()
    flagged = keys.join(
        tickers.withColumn("listed", F.lit(True)), "ticker", "left"
    ).withColumn("keyed", F.col("ticker").isNotNull() & F.col("t").isNotNull())
    flagged = flagged.withColumn(
        "date", F.when(F.col("keyed"), epoch_second_to_date(epoch_ms_to_second("t"), tz))
    )
    listed_keyed = F.col("keyed") & F.col("listed").isNotNull()
    counts = flagged.agg(
        F.count(F.lit(1)).alias("staged_bars"),
        F.count_if(~F.col("keyed")).alias("null_key_bars"),
        F.count_if(F.col("keyed") & F.col("listed").isNull()).alias("unlisted_bars"),
        F.lit(0).cast("bigint").alias("tickers"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct(
            F.when(listed_keyed, F.col("ticker")), F.when(listed_keyed, F.col("date"))
        ).alias("facts"),
    )
    dim_size = dim_ticker.agg(
        *[F.lit(0).cast("bigint").alias(c) for c in ("staged_bars", "null_key_bars", "unlisted_bars")],
        F.count(F.lit(1)).alias("tickers"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("dates", "facts")],
    )
    return _sum_rows(counts.unionByName(dim_size))


def _sum_rows(one_row_frames: DataFrame) -> DataFrame:
    """Column-wise sum of a few single-row count frames stacked by ``unionByName``."""
    return one_row_frames.agg(*[F.sum(c).cast("bigint").alias(c) for c in one_row_frames.columns])


def fact_differences(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """Keys ``(ticker, date)`` on which two fact tables differ, with the problem and the columns.

    ``problem`` is 'missing' if only ``expected`` has the key, 'extra' if only ``loaded``
    has it, else 'changed'; then ``changed_columns`` names the differing columns in table
    order.  Values compare exactly, nulls equal.
    """
    values = [c for c in FACT_COLUMNS if c not in ("ticker", "date")]

    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.select("ticker", "date", F.struct(*values).alias(name))

    changed = F.filter(F.array(*[F.when(~F.col(f"loaded.{c}").eqNullSafe(F.col(f"expected.{c}")), F.lit(c)) for c in values]),
                       lambda name: name.isNotNull())
    both = F.col("loaded").isNotNull() & F.col("expected").isNotNull()
    return (
        side(loaded, "loaded").join(side(expected, "expected"), ["ticker", "date"], "full_outer")
        .select("ticker", "date",
                F.when(F.col("loaded").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("changed").alias("problem"),
                F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
        .where((F.col("problem") != "changed") | (F.size("changed_columns") > 0))
    )


def monthly_activity_by_type(fact: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per month, market and security type: tickers, trading days, bars, volume and traded value.

    Facts are first reduced to one row per ticker and month, which meets the ticker
    dimension; the days of a month that saw a bar are bits of one number, so distinct
    days need no rows of their own.  Sums are null when no fact has the values.
    """
    per_ticker = (
        fact.join(dim_date.select("date", "year", "month", "day"), "date")
        .groupBy("ticker", "year", "month")
        .agg(F.count(F.lit(1)).alias("bars"), F.bit_or(F.expr("shiftleft(1L, day)")).alias("days"),
             F.sum("volume").alias("volume"), F.sum(F.col("vwap") * F.col("volume")).alias("value"))
    )
    return (
        per_ticker.join(dim_ticker.select("ticker", "market", "type"), "ticker")
        .groupBy("year", "month", "market", "type")
        .agg(F.count(F.lit(1)).alias("tickers"), F.bit_count(F.bit_or("days")).cast("bigint").alias("trading_days"),
             F.sum("bars").alias("bars"), F.sum("volume").alias("total_volume"), F.sum("value").alias("traded_value"))
    )


INTEGRITY_COLUMNS = (
    "facts",
    "duplicate_fact_keys",
    "orphan_ticker_facts",
    "orphan_date_facts",
    "duplicate_dim_tickers",
    "duplicate_dim_dates",
)


def _one_row(frame: DataFrame, **exprs) -> DataFrame:
    cols = [exprs.get(c, F.lit(0)).cast("bigint").alias(c) for c in INTEGRITY_COLUMNS]
    return frame.agg(*cols)


def integrity_check(fact: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row: fact count, duplicate fact keys, orphan facts per dimension and
    duplicate dimension keys.  All but ``facts`` are 0 for a correct load."""
    def duplicated_keys(df, keys):
        return df.groupBy(*keys).count().where("count > 1")

    ticker_keys = dim_ticker.select("ticker").distinct().withColumn("has_ticker", F.lit(True))
    date_keys = dim_date.select("date").distinct().withColumn("has_date", F.lit(True))
    flagged = (
        fact.select("ticker", "date")
        .join(ticker_keys, "ticker", "left")
        .join(date_keys, "date", "left")
    )
    parts = [
        _one_row(
            flagged,
            facts=F.count(F.lit(1)),
            orphan_ticker_facts=F.count_if(F.col("has_ticker").isNull()),
            orphan_date_facts=F.count_if(F.col("has_date").isNull()),
        ),
        _one_row(duplicated_keys(fact, ["ticker", "date"]), duplicate_fact_keys=F.count(F.lit(1))),
        _one_row(duplicated_keys(dim_ticker, ["ticker"]), duplicate_dim_tickers=F.count(F.lit(1))),
        _one_row(duplicated_keys(dim_date, ["date"]), duplicate_dim_dates=F.count(F.lit(1))),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return _sum_rows(stacked)

