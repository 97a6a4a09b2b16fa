"""Exact arithmetic helpers: decimal sums, exact means and half-away rounding.

Reading values are ``decimal(12,2)``; sums of them stay exact decimals.  A mean
is formed as decimal ``sum / count`` (18 fractional digits, enough to tell a
rounding tie from a near tie for any realistic count) and rounded with
decimal HALF_UP, i.e. half away from zero, before it becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_mean(total: Column | str, count: Column | str, digits: int) -> Column:
    """``total / count`` rounded half away from zero, as double; null when count is 0."""
    quotient = F.try_divide(_col(total), _col(count).cast(COUNT_DECIMAL))
    return F.round(quotient, digits).cast("double")


def round_double(c: Column | str, digits: int) -> Column:
    """Half-away rounding of a double through its decimal text, returned as double."""
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")


def pct_change(current: Column | str, base: Column | str, digits: int = 1) -> Column:
    """``100 * (current - base) / base`` rounded; null when the base is 0 or null."""
    cur, b = _col(current), _col(base)
    ratio = F.try_divide((cur - b) * F.lit(100), F.when(b != 0, b))
    return F.round(ratio, digits).cast("double")


def clip0(c: Column | str) -> Column:
    """Clip below at zero."""
    return F.greatest(_col(c), F.lit(0.0))


def grouped_digits(c: Column | str) -> Column:
    """A whole number as text with a comma between groups of three digits."""
    return F.format_number(_col(c), 0)
