"""Positional day and week comparisons over recorded daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.numeric import pct_change
from gridlens.operators.filters import maybe_eq, trailing_rows
from gridlens.operators.rollups import DEC_TOTAL

PERIOD_COLUMNS = ["today", "yesterday", "this_week", "last_week", "day_change_pct", "week_change_pct", "days"]


def positional_periods(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Today/yesterday and this/last week by position in each key's ordered daily list.

    ``daily`` holds (keys..., day, total) with no zero or null totals.  Days are
    positions, not calendar dates: the last row is today, the one before it
    yesterday; this week sums the last w = min(7, n) rows and last week the
    up to w rows before them.  With fewer than two rows all four are 0.  The
    list per key spans a bounded number of days, so the window stays small.
    """
    w = Window.partitionBy(*keys)
    ranked = daily.withColumn("pos", F.row_number().over(w.orderBy(F.desc("day")))).withColumn(
        "n", F.count(F.lit(1)).over(w)
    )
    width = F.least(F.col("n"), F.lit(7))
    zero = F.lit(0).cast(DEC_TOTAL)

    def total_where(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("total"))), zero).cast(DEC_TOTAL)

    agg = ranked.groupBy(*keys).agg(
        total_where(F.col("pos") == 1).alias("today"),
        total_where(F.col("pos") == 2).alias("yesterday"),
        total_where(F.col("pos") <= width).alias("this_week"),
        total_where((F.col("pos") > width) & (F.col("pos") <= 2 * width)).alias("last_week"),
        F.max("n").alias("days"),
    )
    enough = F.col("days") >= 2
    out = agg.select(
        *keys,
        *[F.when(enough, F.col(c)).otherwise(zero).alias(c) for c in ("today", "yesterday", "this_week", "last_week")],
        F.col("days").cast("bigint").alias("days"),
    )
    return out.select(
        *keys,
        "today",
        "yesterday",
        "this_week",
        "last_week",
        pct_change("today", "yesterday").alias("day_change_pct"),
        pct_change("this_week", "last_week").alias("week_change_pct"),
        "days",
    )


def _recorded_days(readings: DataFrame, as_of, days: int) -> DataFrame:
    r = trailing_rows(readings, "event_time", as_of, days=days)
    return (
        r.groupBy("building_id", F.to_date("event_time").alias("day"))
        .agg(F.sum("value").cast(DEC_TOTAL).alias("total"))
        .filter(F.col("total") != 0)
    )


def period_comparison(readings: DataFrame, as_of, building_id: str, days: int = 14) -> DataFrame:
    """The comparison for one building: always exactly one row."""
    r = maybe_eq(readings, "building_id", building_id)
    daily = _recorded_days(r, as_of, days).drop("building_id").withColumn("k", F.lit(1))
    base = readings.sparkSession.range(1).select(F.lit(1).alias("k"))
    per_key = positional_periods(daily, ["k"])
    zero = F.lit(0).cast(DEC_TOTAL)
    return base.join(per_key, "k", "left").select(
        *[F.coalesce(c, zero).alias(c) for c in ("today", "yesterday", "this_week", "last_week")],
        "day_change_pct",
        "week_change_pct",
        F.coalesce("days", F.lit(0).cast("bigint")).alias("days"),
    )


def period_comparison_all(readings: DataFrame, as_of, days: int = 14) -> DataFrame:
    """The comparison for every building with a reading in the window, in one pass."""
    window = trailing_rows(readings, "event_time", as_of, days=days)
    daily = (
        window.groupBy("building_id", F.to_date("event_time").alias("day"))
        .agg(F.sum("value").cast(DEC_TOTAL).alias("total"))
    )
    present = daily.select("building_id").distinct()
    per_key = positional_periods(daily.filter(F.col("total") != 0), ["building_id"])
    zero = F.lit(0).cast(DEC_TOTAL)
    return present.join(per_key, "building_id", "left").select(
        "building_id",
        *[F.coalesce(c, zero).alias(c) for c in ("today", "yesterday", "this_week", "last_week")],
        "day_change_pct",
        "week_change_pct",
        F.coalesce("days", F.lit(0).cast("bigint")).alias("days"),
    )
