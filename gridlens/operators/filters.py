"""Row filters shared by the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.catalog import ts_lit
from gridlens.functions.timefmt import trailing


def trailing_rows(df: DataFrame, ts: str, as_of, hours: int | None = None, days: int | None = None) -> DataFrame:
    """Rows with ``ts >= as_of - window`` (inclusive lower bound, no upper bound)."""
    return df.filter(trailing(ts, as_of, hours=hours, days=days))


def maybe_eq(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows equal to ``value`` when it is given; all rows otherwise."""
    return df if value is None else df.filter(F.col(column) == F.lit(value))


def enabled_buildings(buildings: DataFrame) -> DataFrame:
    return buildings.filter(F.col("status") == 1)


def on_day(df: DataFrame, ts: str, day: str | dt.date) -> DataFrame:
    """Rows whose ``ts`` lies in the half-open UTC day ``[day, day + 1)``."""
    start = dt.date.fromisoformat(str(day)[:10])
    end = start + dt.timedelta(days=1)
    return df.filter((F.col(ts) >= ts_lit(start)) & (F.col(ts) < ts_lit(end)))
