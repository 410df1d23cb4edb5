"""Value expressions: integer narrowing, code normalisation, safe percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32_or_null(c) -> Column:
    """A 64-bit count narrowed to INT; values outside the 32-bit range become null."""
    c = _col(c)
    return F.when(c.between(_INT32_MIN, _INT32_MAX), c.cast("int"))


def normalize_code(c) -> Column:
    """Lower-cases a market or security-type code; spaces are kept."""
    return F.lower(_col(c))


def safe_pct(numerator, denominator) -> Column:
    """100 * numerator / denominator; null when either is null or the denominator is 0."""
    return F.try_divide(_col(numerator) * 100.0, F.nullif(_col(denominator), F.lit(0.0)))


def sign_label(c, up: str = "up", down: str = "down", flat: str = "flat") -> Column:
    """'up', 'down' or 'flat' by the sign of a number; null stays null."""
    c = _col(c)
    return F.when(c > 0, up).when(c < 0, down).when(c == 0, flat)
