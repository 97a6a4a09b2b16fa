"""Operational health reports: late arrivals, alert resolution times, meter electrics quality, silent meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.functions.numeric import round_double
from gridlens.operators import stretches
from gridlens.plans.sqlparts import CLOCK

LATE_SECONDS = 3600

LATE_ARRIVALS_SQL = f"""
with d as (
  select building_id, (epoch_us(created_at) - epoch_us(event_time)) / 1000000.0 as delay
  from energy_readings where created_at is not null)
select building_id, count(*) as readings,
       count(*) filter (where delay > {LATE_SECONDS}) as late_readings,
       cast(round(cast(100.0 * count(*) filter (where delay > {LATE_SECONDS}) / count(*) as decimal(38,12)), 2) as double)
         as late_pct,
       cast(round(cast(max(delay) / 3600.0 as decimal(38,12)), 2) as double) as max_delay_hours
from d group by building_id
"""


def late_arrivals(spark: SparkSession, tables_dir: str, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per building: stored readings, how many were stored more than an hour after their time, worst delay."""
    r = CampusTables(spark, tables_dir).readings.filter(F.col("created_at").isNotNull())
    delay = (F.unix_micros("created_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = F.count_if(F.col("delay") > late_seconds)
    return (
        r.select("building_id", delay.alias("delay"))
        .groupBy("building_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            late.alias("late_readings"),
            round_double(F.lit(100.0) * late / F.count(F.lit(1)), 2).alias("late_pct"),
            round_double(F.max("delay") / F.lit(3600.0), 2).alias("max_delay_hours"),
        )
    )


ALERT_RESOLUTION_STATS_SQL = """
with a as (
  select severity, status,
         case when status = 'resolved' and resolved_at is not null
              then (epoch_us(resolved_at) - epoch_us(triggered_at)) / 3600000000.0 end as hours
  from alert_history)
select severity, count(*) as alerts, count(*) filter (where status = 'open') as open_alerts,
       count(hours) as resolved_timed,
       cast(round(cast(avg(hours) as decimal(38,12)), 2) as double) as mean_hours_to_resolve,
       cast(round(cast(max(hours) as decimal(38,12)), 2) as double) as max_hours_to_resolve
from a group by severity
"""


def alert_resolution_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored severity: alerts, still open, and hours from trigger to resolution."""
    alerts = CampusTables(spark, tables_dir).alerts
    hours = F.when(
        (F.col("status") == "resolved") & F.col("resolved_at").isNotNull(),
        (F.unix_micros("resolved_at") - F.unix_micros("triggered_at")) / F.lit(3_600_000_000.0),
    )
    return (
        alerts.select("severity", "status", hours.alias("hours"))
        .groupBy("severity")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.col("status") == "open").alias("open_alerts"),
            F.count("hours").alias("resolved_timed"),
            round_double(F.avg("hours"), 2).alias("mean_hours_to_resolve"),
            round_double(F.max("hours"), 2).alias("max_hours_to_resolve"),
        )
    )


METER_ELECTRICS_SQL = """
select meter_id, count(*) as readings,
       count(*) filter (where voltage is null or voltage = 0) as bad_voltage,
       count(*) filter (where value is null) as missing_value
from energy_readings where meter_id is not null
group by meter_id
"""


def meter_electrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: readings, readings with null or zero voltage, readings with no value."""
    r = CampusTables(spark, tables_dir).readings.filter(F.col("meter_id").isNotNull())
    return r.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("voltage").isNull() | (F.col("voltage") == 0)).alias("bad_voltage"),
        F.count_if(F.col("value").isNull()).alias("missing_value"),
    )


METER_OUTAGES_SQL = f"""
with t as (
  select distinct meter_id, event_time from energy_readings where meter_id is not null and event_time <= {CLOCK}),
g as (select meter_id, event_time as silent_from, lead(event_time) over (partition by meter_id order by event_time) as silent_to from t),
o as (
  select *, epoch_us(coalesce(silent_to, {CLOCK})) - epoch_us(silent_from) as length from g)
select m.meter_id, m.building_id, o.silent_from, o.silent_to, o.length / 3600000000.0 as silent_hours
from meter_info m join o on o.meter_id = m.meter_id where m.status = 1 and o.length > 3600000000
union all
select meter_id, building_id, null, null, null from meter_info m
where status = 1 and not exists (select 1 from t where t.meter_id = m.meter_id)
"""


def meter_outages(spark: SparkSession, tables_dir: str, as_of=None, hours: float = 1) -> DataFrame:
    """Stretches in which an active meter was silent for more than ``hours``, silent and never heard meters included."""
    t = CampusTables(spark, tables_dir)
    return stretches.meter_outages(t.readings, t.meters, resolve_as_of(t, as_of), hours)
