"""Aggregate reports over readings, usage rows and alerts.

Every aggregate is a plain ``groupBy``: Spark combines partial aggregates on
the map side, so a hot building costs one partial row per task rather than a
skewed shuffle.  Measures stay exact decimals until the final rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import labels
from gridlens.functions.numeric import exact_mean
from gridlens.functions.timefmt import clock_label, hour_label, hour_start, since
from gridlens.operators.filters import enabled_buildings, maybe_eq, on_day, trailing_rows
from gridlens.operators.joins import lookup_join, one_row_join

DEC_TOTAL = "decimal(22,2)"
DEC_SUMMARY = "decimal(22,4)"


def _zero(dtype: str) -> Column:
    return F.lit(0).cast(dtype)


# ---------------------------------------------------------------- readings


def hourly_trend(
    readings: DataFrame,
    as_of,
    hours: int = 24,
    building_id: str | None = None,
    digits: int = 2,
) -> DataFrame:
    """Mean load per (hour bucket, building) over a trailing window.

    Columns: hour_bucket (``yyyy-MM-dd HH:00``), building_id, avg_value.
    """
    r = maybe_eq(trailing_rows(readings, "event_time", as_of, hours=hours), "building_id", building_id)
    g = (
        r.filter(F.col("value").isNotNull())
        .groupBy(hour_start("event_time").alias("hour_start"), "building_id")
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )
    return g.select(
        hour_label("hour_start").alias("hour_bucket"),
        "building_id",
        exact_mean("total", "n", digits).alias("avg_value"),
    ).orderBy("hour_bucket", "building_id")


def building_totals(readings: DataFrame, buildings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Exact total per building over a trailing window, with the building's name."""
    totals = (
        trailing_rows(readings, "event_time", as_of, hours=hours)
        .groupBy("building_id")
        .agg(F.coalesce(F.sum("value"), _zero(DEC_TOTAL)).alias("total"))
    )
    names = buildings.select("building_id", "building_name")
    return (
        lookup_join(totals, names, "building_id", "left")
        .select(
            "building_id",
            F.coalesce("building_name", "building_id").alias("building_name"),
            F.col("total").cast(DEC_TOTAL).alias("total"),
        )
        .orderBy(F.desc("total"), "building_id")
    )


def peak_valley(readings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Campus load in peak (08:00-21:59) and valley hours, with shares in percent.

    Mean per (hour of day, building) first, so that buildings that report more
    often do not weigh more; then the means are summed by period.
    """
    means = (
        trailing_rows(readings, "event_time", as_of, hours=hours)
        .filter(F.col("value").isNotNull())
        .groupBy(F.hour("event_time").alias("hour"), "building_id")
        .agg((F.sum("value") / F.count("value").cast("decimal(20,0)")).alias("mean"))
    )
    peak_hour = labels.is_peak_hour("hour")
    sums = means.agg(
        F.coalesce(F.sum(F.when(peak_hour, F.col("mean"))), F.lit(0)).alias("peak"),
        F.coalesce(F.sum(F.when(~peak_hour, F.col("mean"))), F.lit(0)).alias("valley"),
    )
    total = F.col("peak") + F.col("valley")
    divisor = F.when(total == 0, F.lit(1)).otherwise(total)
    return sums.select(
        F.round("peak", 2).cast("double").alias("peak"),
        F.round("valley", 2).cast("double").alias("valley"),
        F.round(F.col("peak") * 100 / divisor, 1).cast("double").alias("peak_ratio"),
        F.round(F.col("valley") * 100 / divisor, 1).cast("double").alias("valley_ratio"),
    )


def region_heatmap(readings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Mean load per (region, building) over a trailing window, long form."""
    return (
        trailing_rows(readings, "event_time", as_of, hours=hours)
        .filter(F.col("value").isNotNull())
        .groupBy("region_id", "building_id")
        .agg(exact_mean(F.sum("value"), F.count("value"), 2).alias("avg_value"))
    )


def region_heatmap_wide(readings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """The heat map as a matrix: one row per region, with the mean load of each of its buildings in the map ``loads``.

    A map takes any number of buildings without their names being known
    beforehand; ``loads['B000001']`` is one cell, null where it is empty.
    """
    cells = F.array_sort(F.collect_list(F.struct("building_id", "avg_value")))
    return region_heatmap(readings, as_of, hours).groupBy("region_id").agg(F.map_from_entries(cells).alias("loads")).orderBy("region_id")


def share_of_total(readings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Each building's exact total and its share of the campus total, in percent."""
    totals = (
        trailing_rows(readings, "event_time", as_of, hours=hours)
        .groupBy("building_id")
        .agg(F.coalesce(F.sum("value"), _zero(DEC_TOTAL)).cast(DEC_TOTAL).alias("total"))
    )
    grand = totals.agg(F.sum("total").alias("grand"))
    joined = one_row_join(totals, grand)
    share = F.when(F.col("grand") == 0, F.lit(0.0)).otherwise(
        F.round(F.try_divide(F.col("total") * 100, F.col("grand")), 1).cast("double")
    )
    return joined.select("building_id", "total", share.alias("share_pct"))


def daily_totals(readings: DataFrame, as_of, building_id: str, days: int = 14) -> DataFrame:
    """Exact daily totals of one building over the trailing days; null or zero days left out."""
    r = maybe_eq(trailing_rows(readings, "event_time", as_of, days=days), "building_id", building_id)
    return _daily(r, ["building_id"]).drop("building_id").orderBy("day")


def _daily(r: DataFrame, keys: list[str]) -> DataFrame:
    return (
        r.groupBy(*keys, F.to_date("event_time").alias("day"))
        .agg(F.sum("value").cast(DEC_TOTAL).alias("total"))
        .filter(F.col("total") != 0)
    )


def recent_building_stats(readings: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Last-hour readings, mean, maximum and minimum per building (1 decimal)."""
    g = (
        trailing_rows(readings, "event_time", as_of, hours=hours)
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("reading_count"),
            F.sum("value").alias("total"),
            F.count("value").alias("n"),
            F.max("value").alias("max_value"),
            F.min("value").alias("min_value"),
        )
    )
    raw_mean = F.try_divide(F.col("total"), F.col("n").cast("decimal(20,0)"))
    return g.select(
        "building_id",
        "reading_count",
        exact_mean("total", "n", 1).alias("avg_value"),
        F.round("max_value", 1).cast("double").alias("max_value"),
        F.round("min_value", 1).cast("double").alias("min_value"),
        raw_mean.alias("_mean"),
    ).orderBy(F.desc_nulls_last("_mean"), "building_id").drop("_mean")


def latest_hour_means(readings: DataFrame, since_ts: Column) -> DataFrame:
    """Per building, the mean of its latest hour bucket with data at or after ``since_ts``.

    Columns: building_id, current_value (2 decimals).
    """
    per_hour = (
        readings.filter((F.col("event_time") >= since_ts) & F.col("value").isNotNull())
        .groupBy("building_id", hour_start("event_time").alias("hour_start"))
        .agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    )
    latest = per_hour.groupBy("building_id").agg(
        F.max_by(F.struct("total", "n"), "hour_start").alias("last")
    )
    return latest.select("building_id", exact_mean("last.total", "last.n", 2).alias("current_value"))


def building_status(readings: DataFrame, buildings: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Each enabled building with the mean of its latest hourly bucket in the last hour."""
    current = latest_hour_means(readings, since(as_of, hours=hours))
    enabled = enabled_buildings(buildings).select("building_id", "building_name", "building_type")
    value = F.coalesce("current_value", F.lit(0.0))
    return (
        enabled.join(current, "building_id", "left")
        .select("building_id", "building_name", "building_type", value.alias("current_value"))
        .withColumn("level", labels.power_level("current_value"))
    )


def load_tiers(readings: DataFrame, buildings: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Tier of every building from the peak of its hourly curve over the window."""
    peaks = hourly_trend(readings, as_of, hours=hours).groupBy("building_id").agg(F.max("avg_value").alias("peak"))
    peak = F.coalesce("peak", F.lit(0.0))
    return (
        buildings.select("building_id")
        .join(peaks, "building_id", "left")
        .select("building_id", peak.alias("peak"))
        .withColumn("tier", labels.load_tier("peak"))
    )


def building_categories(buildings: DataFrame) -> DataFrame:
    return buildings.select("building_id", "building_type", labels.building_category("building_type").alias("category"))


def _decimal_factor(factor: float) -> Column:
    text = repr(float(factor))
    scale = len(text.split(".")[1]) if "." in text else 0
    return F.lit(text).cast(f"decimal({max(scale + 4, 6)},{scale})")


def kpi_summary(
    readings: DataFrame,
    buildings: DataFrame,
    alerts: DataFrame,
    as_of,
    hours: int = 24,
    factor: float = labels.CARBON_FACTOR,
) -> DataFrame:
    """Headline figures: total load, enabled buildings, open alerts of known severity, carbon."""
    total = trailing_rows(readings, "event_time", as_of, hours=hours).agg(
        F.round(F.coalesce(F.sum("value"), _zero(DEC_TOTAL)), 2).alias("total")
    )
    n_buildings = buildings.agg(F.count_if(F.col("status") == 1).alias("building_count"))
    open_known = (F.col("status") == "open") & F.col("severity").isin(*labels.KNOWN_SEVERITIES)
    n_alerts = alerts.agg(F.count_if(open_known).alias("alert_count"))
    row = one_row_join(one_row_join(total, n_buildings), n_alerts)
    return row.select(
        F.col("total").cast("double").alias("total_energy"),
        F.col("building_count").cast("bigint"),
        F.col("alert_count").cast("bigint"),
        F.round(F.col("total") * _decimal_factor(factor), 2).cast("double").alias("carbon"),
    )


def kpi_trend_total(readings: DataFrame, as_of, hours: int = 24, factor: float = labels.TREND_CARBON_FACTOR) -> DataFrame:
    """Headline variant: energy as the sum of the hourly trend points."""
    trend = hourly_trend(readings, as_of, hours=hours)
    agg = trend.agg(
        F.round(F.coalesce(F.sum(F.col("avg_value").cast("decimal(20,2)")), _zero("decimal(20,2)")), 0).alias("total"),
        F.count(F.lit(1)).alias("points"),
    )
    return agg.select(
        F.col("total").cast("bigint").alias("total_energy"),
        F.round(F.col("total") * _decimal_factor(factor), 0).cast("bigint").alias("carbon"),
        F.col("points").cast("bigint"),
    )


def building_profile(readings: DataFrame, buildings: DataFrame, as_of, building_id: str, hours: int = 24) -> DataFrame:
    """Attributes of one building and a summary of its hourly curve; no row if unknown."""
    curve = hourly_trend(readings, as_of, hours=hours, building_id=building_id)
    dec = F.col("avg_value").cast("decimal(20,2)")
    summary = curve.agg(
        F.coalesce(F.sum(dec), _zero("decimal(30,2)")).alias("total"),
        F.coalesce(F.max(dec), _zero("decimal(20,2)")).alias("peak"),
        F.count(F.lit(1)).alias("record_count"),
    )
    row = buildings.filter(F.col("building_id") == F.lit(building_id)).select(
        "building_id",
        "building_name",
        "building_type",
        "floor_count",
        F.coalesce("build_area", _zero("decimal(12,2)")).cast("decimal(12,2)").alias("build_area"),
        "max_occupancy",
    )
    avg = F.coalesce(exact_mean("total", "record_count", 2), F.lit(0.0))
    return one_row_join(row, summary).select(
        "building_id",
        "building_name",
        "building_type",
        "floor_count",
        "build_area",
        "max_occupancy",
        F.round("total", 2).cast("double").alias("total"),
        F.round("peak", 2).cast("double").alias("peak"),
        avg.alias("avg_value"),
        F.col("record_count").cast("bigint"),
    )


# ---------------------------------------------------------------- usage rows


def sub_item_totals(usage: DataFrame, as_of, building_id: str, hours: int = 24) -> DataFrame:
    """Usage-category totals of one building, with display labels; zero totals left out."""
    r = maybe_eq(trailing_rows(usage, "event_time", as_of, hours=hours), "building_id", building_id)
    return (
        r.groupBy("sub_type")
        .agg(F.sum("value").cast(DEC_TOTAL).alias("total"))
        .filter(F.col("total") != 0)
        .select("sub_type", labels.sub_type_label("sub_type").alias("label"), "total")
    )


def sub_item_summary(usage: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Last-hour row count, total and mean per usage category (1 decimal)."""
    g = (
        trailing_rows(usage, "event_time", as_of, hours=hours)
        .groupBy("sub_type")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("total"), F.count("value").alias("n"))
    )
    return g.select(
        "sub_type",
        "row_count",
        F.round("total", 1).cast("double").alias("total"),
        exact_mean("total", "n", 1).alias("avg_value"),
    )


# ---------------------------------------------------------------- alerts


def alert_overview(alerts: DataFrame, status: str | None = None) -> DataFrame:
    """Counts per known severity (zero filled) plus the count of every selected alert."""
    r = maybe_eq(alerts, "status", status)
    counts = r.agg(
        *[F.count_if(F.col("severity") == s).alias(s) for s in labels.KNOWN_SEVERITIES],
        F.count(F.lit(1)).alias("all"),
    )
    pairs = ", ".join(f"'{s}', `{s}`" for s in (*labels.KNOWN_SEVERITIES, "all"))
    return counts.select(F.expr(f"stack(4, {pairs}) as (severity, alert_count)")).select(
        "severity", F.col("alert_count").cast("bigint")
    )


def alert_severity_stats(alerts: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Alerts of the window by stored severity: count and HH:mm of the latest trigger."""
    return (
        trailing_rows(alerts, "triggered_at", as_of, hours=hours)
        .groupBy("severity")
        .agg(F.count(F.lit(1)).alias("alert_count"), clock_label(F.max("triggered_at")).alias("last_trigger"))
        .orderBy(F.desc("alert_count"), F.asc_nulls_last("severity"))
    )


def alert_building_ranking(alerts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Buildings by alert count over the window, with how many are still open."""
    return (
        trailing_rows(alerts, "triggered_at", as_of, days=days)
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.count_if(F.col("status") == "open").cast("bigint").alias("open_count"),
        )
        .orderBy(F.desc("alert_count"), "building_id")
    )


# ---------------------------------------------------------------- daily summary


def daily_summary(readings: DataFrame, day: str | dt.date | None = None, by_date: bool = False) -> DataFrame:
    """Daily rollup per (building, energy type) from hourly sums.

    With ``day`` the rows of that UTC day; with ``by_date`` every day of the
    input.  total = sum of hourly sums, peak/valley = largest/smallest hourly
    sum, avg = their mean (2 decimals); zeros when the group has no value.
    """
    r = readings if day is None else on_day(readings, "event_time", day)
    keys = ["building_id", "energy_type"]
    date_col = F.to_date("event_time").alias("stat_date")
    hourly = r.groupBy(date_col, *keys, hour_start("event_time").alias("hour_start")).agg(
        F.sum("value").alias("hour_sum")
    )
    daily = hourly.groupBy("stat_date", *keys).agg(
        F.sum("hour_sum").alias("total"),
        F.max("hour_sum").alias("peak"),
        F.min("hour_sum").alias("valley"),
        F.count("hour_sum").alias("n"),
    )
    zero = _zero(DEC_SUMMARY)
    return daily.select(
        "stat_date",
        *keys,
        F.coalesce(F.col("total").cast(DEC_SUMMARY), zero).alias("total_value"),
        F.coalesce(F.col("peak").cast(DEC_SUMMARY), zero).alias("peak_value"),
        F.coalesce(F.col("valley").cast(DEC_SUMMARY), zero).alias("valley_value"),
        F.coalesce(
            F.round(F.try_divide(F.col("total"), F.col("n").cast("decimal(20,0)")), 2).cast(DEC_SUMMARY), zero
        ).alias("avg_value"),
        F.lit("kWh").alias("unit"),
    )

