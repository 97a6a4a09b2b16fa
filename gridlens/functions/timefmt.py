"""Time helpers: buckets, labels, weekday numbering and trailing-window bounds.

Everything is computed in the session time zone, which gridlens sessions pin
to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.catalog import as_of_text, ts_lit


# Ranges a dashboard user can choose, in hours.
RANGES = {"today": 24, "week": 168, "month": 720}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to its hour."""
    return F.date_trunc("hour", _col(ts))


def hour_label(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:00`` text of the hour a timestamp falls in."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:00")


def clock_label(ts: Column | str) -> Column:
    """``HH:mm`` (24-hour) of a timestamp."""
    return F.date_format(_col(ts), "HH:mm")


def hour_of_day_label(ts: Column | str) -> Column:
    """``HH:00`` of a timestamp, the forecast step label."""
    return F.date_format(_col(ts), "HH:00")


def iso_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a timestamp; fractions of a second are cut off."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def weekday_monday0(ts: Column | str) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(ts))


def since(as_of, hours: int | None = None, days: int | None = None) -> Column:
    """Lower bound ``as_of - hours`` (or days) of a trailing window, as a literal.

    The bound is computed here rather than in Spark so that it stays a plain
    literal and the filter reaches the Parquet scan.
    """
    start = dt.datetime.fromisoformat(as_of_text(as_of))
    start -= dt.timedelta(hours=hours or 0, days=days or 0)
    return ts_lit(start)


def trailing(ts: Column | str, as_of, hours: int | None = None, days: int | None = None) -> Column:
    """Predicate ``ts >= as_of - window`` with no upper bound."""
    return _col(ts) >= since(as_of, hours=hours, days=days)
