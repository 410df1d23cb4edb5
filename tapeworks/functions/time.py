"""Time expressions: epoch milliseconds, market dates and ISO-8601 text.

A bar's trade date is the calendar date of its start time in New York.  Dates
are computed from explicit zones with day arithmetic, so results never
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone that defines a trading day.
MARKET_TZ = "America/New_York"


_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_second(ms) -> Column:
    """Epoch milliseconds truncated (floored) to whole epoch seconds, as BIGINT."""
    ms = _col(ms)
    return ((ms - F.pmod(ms, F.lit(1000))) / 1000).cast("bigint")


def epoch_ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a TIMESTAMP, dropping the milliseconds."""
    return F.timestamp_seconds(epoch_ms_to_second(ms))


def instant_to_date(ts, tz: str = MARKET_TZ) -> Column:
    """Calendar date in ``tz`` of a TIMESTAMP instant, whatever the session time zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (a pure function of the instant and ``tz``); the shifted value's
    whole days since the epoch are the local date.  ``to_date`` is avoided
    because it reads the session zone.
    """
    local_seconds = F.unix_seconds(F.from_utc_timestamp(_col(ts), tz))
    return F.date_from_unix_date(F.floor(local_seconds / 86400).cast("int"))


def trade_date(ts, tz: str = MARKET_TZ) -> Column:
    """Trading date of a bar timestamp: its calendar date in ``tz`` (New York by default)."""
    return instant_to_date(ts, tz)


def epoch_second_to_date(seconds, tz: str = MARKET_TZ) -> Column:
    """Calendar date in ``tz`` of an epoch second (session time zone ignored)."""
    return instant_to_date(F.timestamp_seconds(_col(seconds)), tz)


def parse_iso_timestamp(text) -> Column:
    """ISO-8601 text to TIMESTAMP; no zone means UTC; anything else gives null.

    Accepts ``2024-07-02T05:12:26.574776Z``, ``2024-07-02T05:12:26Z``,
    ``2024-07-02 05:12:26`` and numeric offsets.  Empty strings, ``n/a`` and
    bare dates give null instead of failing the job.
    """
    text = _col(text)
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ISO_TIMESTAMP), zoned.try_cast("timestamp"))


def file_name_date(name) -> Column:
    """The ``yyyy-MM-dd`` part of a landed file name as a DATE."""
    return F.try_to_date(F.regexp_extract(_col(name), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def is_weekday(date) -> Column:
    """True for Monday to Friday (there is no holiday calendar)."""
    return F.weekday(_col(date)) < 5


def weekday_name(date) -> Column:
    """English three-letter day name, 'Mon' to 'Sun'."""
    return F.date_format(_col(date), "E")


def iso_week(date) -> Column:
    """ISO-8601 week number (2024-12-30 is week 1 of 2025)."""
    return F.weekofyear(_col(date))


def date_parts(date) -> list[Column]:
    """Calendar year, month and day of month."""
    date = _col(date)
    return [F.year(date).alias("year"), F.month(date).alias("month"), F.dayofmonth(date).alias("day")]


def date_string(date) -> Column:
    """DATE to ``yyyy-MM-dd`` text, the export format."""
    return F.date_format(_col(date), "yyyy-MM-dd")


def _weekdays_before(days_since_monday: Column) -> Column:
    # Monday-to-Friday days in [anchor Monday, anchor + n), for any integer n.
    return F.floor(days_since_monday / 7) * 5 + F.least(F.pmod(days_since_monday, F.lit(7)), F.lit(5))


def weekdays_between(first, last) -> Column:
    """Number of Monday-to-Friday dates from ``first`` to ``last`` inclusive."""
    anchor_monday = 4  # 1970-01-05 is day 4 of the epoch and a Monday
    lo = F.unix_date(_col(first)) - anchor_monday
    hi = F.unix_date(_col(last)) - anchor_monday + 1
    return (_weekdays_before(hi) - _weekdays_before(lo)).cast("bigint")


def on_dates(date_col: str, dates: Iterable[dt.date]) -> Column:
    """Whether ``date_col`` is one of ``dates``, written as one expression: ``isin`` makes a call per value."""
    days = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return F.expr(f"`{date_col}` IN ({days})") if days else F.lit(False)
