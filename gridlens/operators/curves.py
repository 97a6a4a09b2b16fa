"""Energy from load curves: the area under the straight lines between a meter's readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.labels import PEAK_END, PEAK_START, building_category
from gridlens.operators.joins import lookup_join
from gridlens.operators.sequence import micros, rolling

HOUR = 3_600_000_000  # microseconds
CLOCK_TIME = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def load_lines(readings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """The lines of every load curve, cut at midnight UTC.

    Each building_id and meter_id has one curve through its electricity
    readings (those without a type included); of readings at the same time the
    smallest id counts.  Columns: building_id, stat_date, midnight, and the
    line's ends t0, v0, t1, v1, with times in microseconds; lines over
    several dates occur once for each.
    """
    rows = readings.where(F.col("meter_id").isNotNull() & F.col("value").isNotNull() & (F.coalesce("energy_type", F.lit("electricity")) == "electricity"))
    keys = ["building_id", "meter_id"]
    points = rows.groupBy(*keys, "event_time").agg(F.min_by("value", "id").cast("double").alias("v1"))
    lines = rolling(points, keys, ["event_time"], 1, lambda w: {"from": F.first("event_time").over(w), "v0": F.first("v1").over(w)}, micros("event_time"), rows_per_chunk)
    dates = F.explode(F.sequence(F.to_date("from"), F.to_date(F.col("event_time") - F.expr("interval 1 microsecond"))))
    dated = lines.where(F.col("from") < F.col("event_time")).select("building_id", dates.alias("stat_date"), micros("from").alias("t0"), "v0", micros("event_time").alias("t1"), "v1")
    return dated.withColumn("midnight", F.unix_micros(F.col("stat_date").cast("timestamp")))


def energy(begin: Column, end: Column) -> Column:
    """kWh of a line between two times of its date, given in microseconds after midnight."""
    a = F.greatest(F.col("midnight") + begin, F.col("t0"))
    b = F.least(F.col("midnight") + end, F.col("t1"))
    slope = (F.col("v1") - F.col("v0")) / (F.col("t1") - F.col("t0"))
    middle = F.col("v0") + slope * ((a - F.col("t0")) + (b - F.col("t0"))) / 2
    return F.when(a < b, middle * (b - a) / HOUR).otherwise(0.0)


def daily_consumption(readings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """kWh per date and building, with its parts in peak and in valley hours."""
    day, start, end = F.lit(24 * HOUR), F.lit(PEAK_START * HOUR), F.lit(PEAK_END * HOUR)
    parts = load_lines(readings, rows_per_chunk).groupBy("stat_date", "building_id").agg(
        F.sum(energy(start, end)).alias("peak_kwh"),
        F.sum(energy(F.lit(0), start) + energy(end, day)).alias("valley_kwh"),
    )
    return parts.select("stat_date", "building_id", (F.col("peak_kwh") + F.col("valley_kwh")).alias("kwh"), "peak_kwh", "valley_kwh")


def saving_report(readings: DataFrame, buildings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Energy of every building, its part outside opening hours, and its use per area beside its category.

    A building without valid opening hours has no closed_kwh.  Buildings whose
    meters never gave two readings are left out.
    """

    def after_midnight(time: str) -> Column:
        clock = F.split(time, ":")
        seconds = clock[0].cast("long") * 3600 + clock[1].cast("long") * 60 + clock[2].cast("long")
        return F.when(F.col(time).rlike(CLOCK_TIME), seconds * 1_000_000)

    hours = buildings.select("building_id", after_midnight("open_time").alias("opens"), after_midnight("close_time").alias("closes"))
    lines = lookup_join(load_lines(readings, rows_per_chunk), hours, "building_id", "inner")
    opens, closes, midnight, day = F.col("opens"), F.col("closes"), F.lit(0), F.lit(24 * HOUR)
    outer, inner = energy(midnight, F.least(opens, closes)) + energy(F.greatest(opens, closes), day), energy(F.least(opens, closes), F.greatest(opens, closes))
    known = opens.isNotNull() & closes.isNotNull()
    closed = F.when(known, F.when(opens < closes, outer).when(opens > closes, inner).otherwise(0.0))
    opened = F.when(known, F.when(opens < closes, inner).when(opens > closes, outer).otherwise(energy(midnight, day))).otherwise(energy(midnight, day))
    used = lines.groupBy("building_id").agg(F.sum(opened).alias("open_kwh"), F.sum(closed).alias("closed_kwh"))

    area = F.when(F.col("build_area") > 0, F.col("build_area").cast("double"))
    rows = buildings.join(used, "building_id").withColumn("kwh", F.col("open_kwh") + F.coalesce("closed_kwh", F.lit(0.0)))
    rows = rows.select("building_id", "building_name", building_category("building_type").alias("category"), "kwh", "closed_kwh", (F.col("kwh") / area).alias("kwh_per_m2")).checkpoint()
    medians = rows.groupBy("category").agg(F.median("kwh_per_m2").alias("category_median"))
    return rows.join(medians, "category").select(*["building_id", "building_name", "category", "kwh", "closed_kwh", "kwh_per_m2", "category_median"])
