"""Stretches of time without a long gap, or the gaps themselves, found in rows of any number.

Rows are first summed up in buckets of time as long as the gap that matters:
no such gap can lie inside a bucket, so only neighbouring buckets need
comparing, and a busy key costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.catalog import ts_lit
from gridlens.functions.labels import KNOWN_SEVERITIES


def _bucket(ts: str, gap: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(max(gap, 1))).alias("bucket")


def alert_incidents(alerts: DataFrame, gap: float = 300) -> DataFrame:
    """One row per run of a building's alerts that follow each other within ``gap`` seconds.

    Alerts are ordered by (triggered_at, alert_id).  severity is the gravest
    known one among them, null if there is none.
    """
    gap = int(gap * 1_000_000)
    severities = F.array(*[F.lit(s) for s in KNOWN_SEVERITIES])  # the gravest last
    rank = F.array_position(severities, F.col("severity"))
    buckets = alerts.groupBy("building_id", _bucket("triggered_at", gap)).agg(
        F.min(F.struct("triggered_at", "alert_id")).alias("first"),
        F.max("triggered_at").alias("last_alert_at"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("status") == "open").alias("open_alerts"),
        F.max(F.when(rank > 0, rank)).alias("rank"),
        F.max("alert_value").alias("peak_value"),
    )
    order = Window.partitionBy("building_id").orderBy("bucket")
    pause = F.unix_micros("first.triggered_at") - F.unix_micros(F.lag("last_alert_at").over(order))
    numbered = buckets.withColumn("starts", F.coalesce(pause > gap, F.lit(True)).cast("long")).withColumn("incident", F.sum("starts").over(order))
    incidents = numbered.groupBy("building_id", "incident").agg(
        F.min("first").alias("first"),
        F.max("last_alert_at").alias("last_alert_at"),
        F.sum("alerts").alias("alerts"),
        F.sum("open_alerts").alias("open_alerts"),
        F.max("rank").alias("rank"),
        F.max("peak_value").alias("peak_value"),
    )
    return incidents.select(
        F.col("first.alert_id").alias("first_alert_id"),
        "building_id",
        F.col("first.triggered_at").alias("started_at"),
        "last_alert_at",
        "alerts",
        "open_alerts",
        F.get(severities, F.col("rank").cast("int") - 1).alias("severity"),
        "peak_value",
    )


def meter_outages(readings: DataFrame, meters: DataFrame, as_of, hours: float = 1) -> DataFrame:
    """Every stretch longer than ``hours`` in which an active meter sent nothing.

    silent_to is null while a meter is still silent at ``as_of``, and both
    ends are null for one that never reported.  Readings without a value count
    as reports.
    """
    gap = int(hours * 3_600_000_000)
    now = ts_lit(as_of)
    heard = readings.where(F.col("meter_id").isNotNull() & (F.col("event_time") <= now))
    buckets = heard.groupBy("meter_id", _bucket("event_time", gap)).agg(F.min("event_time").alias("first"), F.max("event_time").alias("silent_from"))
    later = buckets.withColumn("silent_to", F.lead("first").over(Window.partitionBy("meter_id").orderBy("bucket")))
    length = F.unix_micros(F.coalesce("silent_to", now)) - F.unix_micros("silent_from")
    # The last report stays in any case, so that a meter without outages differs from one never heard.
    ends = later.withColumn("length", length).where((F.col("length") > gap) | F.col("silent_to").isNull())
    active = meters.where("status = 1").select("meter_id", "building_id")
    return (
        active.join(ends, "meter_id", "left")
        .where(F.col("length").isNull() | (F.col("length") > gap))
        .select("meter_id", "building_id", "silent_from", "silent_to", (F.col("length") / 3_600_000_000).alias("silent_hours"))
    )
