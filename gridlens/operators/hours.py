"""Reports of several trailing windows from one pass over the readings.

The readings are summed up per building and hour once; what a window shows
then follows from these few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import labels
from gridlens.functions.numeric import exact_mean
from gridlens.functions.timefmt import hour_label, hour_start, since
from gridlens.operators.filters import trailing_rows


def hour_sums(readings: DataFrame, as_of, windows: Sequence[int]) -> DataFrame:
    """Sums per region, building and hour over the longest of the trailing windows (in hours).

    ``window`` is the shortest window that holds the row, so the rows of a
    window are those with an equal or smaller one; an hour that a window
    cuts has a row on each side of the cut.  Columns: region_id, building_id,
    hour_start, window, readings (all), n (with a value), total.
    """
    *shorter, longest = sorted(windows)
    window = F.lit(longest)
    for hours in reversed(shorter):
        window = F.when(F.col("event_time") >= since(as_of, hours=hours), hours).otherwise(window)
    rows = trailing_rows(readings, "event_time", as_of, hours=longest)
    return rows.groupBy("region_id", "building_id", hour_start("event_time").alias("hour_start"), window.alias("window")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("value").alias("n"),
        F.sum("value").alias("total"),
    )


def by_range(sums: DataFrame, ranges: Mapping[str, int]) -> DataFrame:
    """The hour sums once for every named range that holds them, with its name in ``range``."""
    named = F.array(*[F.struct(F.lit(name).alias("range"), F.lit(hours).alias("hours")) for name, hours in ranges.items()])
    return sums.select(F.explode(F.filter(named, lambda r: r["hours"] >= F.col("window"))["range"]).alias("range"), *sums.columns)


def range_trend(sums: DataFrame) -> DataFrame:
    """Mean load per range, hour bucket and building."""
    hours = sums.groupBy("range", "hour_start", "building_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    return hours.select("range", hour_label("hour_start").alias("hour_bucket"), "building_id", exact_mean("total", "n", 2).alias("avg_value"))


def range_totals(sums: DataFrame) -> DataFrame:
    """Total load per range and building."""
    return sums.groupBy("range", "building_id").agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total"))


def range_heatmap(sums: DataFrame) -> DataFrame:
    """Mean load per range, region and building."""
    cells = sums.groupBy("range", "region_id", "building_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    return cells.select("range", "region_id", "building_id", exact_mean("total", "n", 2).alias("avg_value"))


def range_peak_shares(sums: DataFrame) -> DataFrame:
    """Percent of the campus load in peak and in valley hours per range, from means per hour of day and building."""
    means = sums.groupBy("range", F.hour("hour_start").alias("hour"), "building_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    mean = F.col("total").cast("decimal(22,2)") / F.col("n").cast("decimal(20,0)")
    peak = labels.is_peak_hour("hour")
    parts = means.groupBy("range").agg(F.sum(F.when(peak, mean).otherwise(0)).alias("peak"), F.sum(F.when(~peak, mean).otherwise(0)).alias("valley"))

    def share(part: str) -> Column:
        return F.coalesce(F.round(F.try_divide(F.col(part) * 100, F.col("peak") + F.col("valley")), 1).cast("double"), F.lit(0.0))

    return parts.select("range", share("peak").alias("peak_ratio"), share("valley").alias("valley_ratio"))


def building_loads(sums: DataFrame, recent: int) -> DataFrame:
    """Per building: total, peak hourly mean and the mean of the latest hour with data in the ``recent`` window."""
    new = F.col("window") <= recent
    hours = sums.groupBy("building_id", "hour_start").agg(
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
        F.sum(F.when(new, F.col("total"))).alias("new_total"),
        F.sum(F.when(new, F.col("n"))).alias("new_n"),
    )
    latest = F.max_by(F.struct("new_total", "new_n"), F.when(F.col("new_n") > 0, F.col("hour_start")))
    return (
        hours.groupBy("building_id")
        .agg(F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("total"), F.max(exact_mean("total", "n", 2)).alias("peak"), latest.alias("latest"))
        .select("building_id", "total", "peak", exact_mean("latest.new_total", "latest.new_n", 2).alias("current_value"))
    )
