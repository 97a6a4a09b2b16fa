"""Cleaning jobs: dedup, gap filling, three-sigma filter, the full clean and rolling anomalies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.functions.timefmt import since as since_lit
from gridlens.operators import anomaly, cleaning
from gridlens.operators.joins import one_row_join
from gridlens.plans.sqlparts import since
from gridlens.sources import sinks

# Derived tables: cleaned readings of the latest full run, and per cleaning window.
CLEAN_TABLE = "clean_readings"
WINDOW_CLEAN_TABLE = "clean_reading_windows"
ANOMALY_TABLE = "anomaly_windows"
QUALITY_RUNS_TABLE = "quality_log_runs"

DEDUP_READINGS_SQL = """
select id, building_id, meter_id, value, event_time from (
  select *, row_number() over (partition by meter_id, event_time order by id) as rn
  from energy_readings where meter_id is not null)
where rn = 1
"""


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings without repeated copies of the same meter and time (first stored copy kept)."""
    r = CampusTables(spark, tables_dir).readings
    return cleaning.dedup_first(r).select("id", "building_id", "meter_id", "value", "event_time")


def gap_fill_ctes(source: str) -> str:
    """DuckDB statement of the positional fill over ``source`` (rows with meter_id)."""
    w = "partition by meter_id order by pos"
    return f"""
p as (select *, row_number() over (partition by meter_id order by event_time, id) as pos from {source}),
x as (
  select *,
    last_value(value ignore nulls) over ({w} rows between unbounded preceding and current row) as pv,
    last_value(case when value is not null then pos end ignore nulls)
      over ({w} rows between unbounded preceding and current row) as pp,
    first_value(value ignore nulls) over ({w} rows between current row and unbounded following) as nv,
    first_value(case when value is not null then pos end ignore nulls)
      over ({w} rows between current row and unbounded following) as np,
    avg(value) over (partition by meter_id) as meter_mean
  from p),
f as (
  select *,
    case when value is not null then cast(value as double)
         when pp is not null and np is not null
           then cast(pv as double) + (cast(nv as double) - cast(pv as double)) * cast(pos - pp as double) / cast(np - pp as double)
         when pp is not null then cast(pv as double)
         else meter_mean end as filled
  from x)"""


INTERPOLATE_GAPS_SQL = f"""
with src as (select * from energy_readings where meter_id is not null),
{gap_fill_ctes('src')}
select id, building_id, meter_id, event_time, filled as value from f
"""


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with null values filled by positional interpolation per meter."""
    return cleaning.interpolate_gaps(CampusTables(spark, tables_dir).readings)


SIGMA_FILTER_SQL = """
with s as (
  select *, avg(value) over (partition by meter_id) as m, stddev_samp(value) over (partition by meter_id) as sd
  from energy_readings where meter_id is not null)
select id, building_id, meter_id, event_time, value from s
where sd is not null and (sd = 0 or (value is not null and value >= m - 3 * sd and value <= m + 3 * sd))
"""


def sigma_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings within three standard deviations of their meter's mean."""
    r = CampusTables(spark, tables_dir).readings
    return cleaning.sigma_filter(r).select("id", "building_id", "meter_id", "event_time", "value")


def cleaning_ctes(source: str) -> str:
    return f"""
d as (
  select * from (select *, row_number() over (partition by meter_id, event_time order by id) as rn
                 from {source} where meter_id is not null) where rn = 1),
{gap_fill_ctes('d')},
s as (select *, avg(filled) over (partition by meter_id) as m, stddev_samp(filled) over (partition by meter_id) as sd
      from f),
c as (
  select id, building_id, region_id, meter_id, filled as value, voltage, current_val, event_time from s
  where sd is not null and (sd = 0 or (filled is not null and filled >= m - 3 * sd and filled <= m + 3 * sd)))"""


CLEAN_READINGS_SQL = f"""
with {cleaning_ctes('energy_readings')}
select * from c
"""


def clean_readings(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The cleaning job over the whole reading table; writes the cleaned table.

    The table holds the latest run, stamped with ``cleaned_at``, its processing
    time; the returned rows come without the stamp.
    """
    r = CampusTables(spark, tables_dir).readings
    path = output_path or sinks.warehouse_path(spark, CLEAN_TABLE, source=tables_dir)
    run_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    stamped = cleaning.stamp(cleaning.clean_readings(r), F.lit(run_at).cast("timestamp"))
    sinks.overwrite(stamped, path)
    return sinks.read_back(spark, path, stamped.schema).select(*cleaning.CLEAN_COLUMNS)


def band_ctes(cleaned: str) -> str:
    """CTEs ``b`` (band per row) and ``a`` (flagged rows) over the cleaned rows."""
    w = "partition by meter_id order by event_time, id rows between 11 preceding and current row"
    return f"""
b as (
  select id, meter_id, building_id, event_time, value,
         avg(value) over ({w}) as m, stddev_samp(value) over ({w}) as sd, count(value) over ({w}) as n
  from {cleaned}),
a as (
  select id, meter_id, building_id, event_time, value, m + 2.5 * sd as threshold, 'warning' as severity
  from b where n >= 3 and value > m + 2.5 * sd)"""


ROLLING_ANOMALIES_SQL = f"""
with {cleaning_ctes('energy_readings')},
{band_ctes('c')}
select * from a
"""


def rolling_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-band anomalies on the cleaned readings."""
    r = CampusTables(spark, tables_dir).readings
    cleaned, meters_fit = cleaning.clean_with_layout(r)
    return anomaly.rolling_anomalies(cleaned, meters_fit=meters_fit)


SCHEDULED_CLEANING_SQL = f"""
with src as (select * from energy_readings where event_time >= {since(hours=2)}),
{cleaning_ctes('src')},
{band_ctes('c')},
k as (select (select count(*) from src) as raw_count, (select count(*) from c) as cleaned_count,
             (select count(*) from a) as anomaly_detected)
select 'cleaning_pipeline' as check_type, 'energy_record' as target_table, raw_count, cleaned_count,
       raw_count - cleaned_count as removed, anomaly_detected, 2 as window_hours,
       raw_count - cleaned_count + anomaly_detected as issue_count,
       case when raw_count - cleaned_count + anomaly_detected > 0 then 'warn' else 'pass' end as status,
       '{{"raw_count":' || raw_count || ',"cleaned_count":' || cleaned_count || ',"removed":' ||
       (raw_count - cleaned_count) || ',"anomaly_detected":' || anomaly_detected || ',"window_hours":2}}' as detail
from k where raw_count > 0
"""


def scheduled_cleaning(
    spark: SparkSession,
    tables_dir: str,
    as_of=None,
    hours: int = 2,
    output_root: str | None = None,
) -> DataFrame:
    """One periodic cleaning run over the recent readings.

    Cleans the window, detects rolling anomalies on the cleaned rows, writes
    both as the partition of this window's end (a re-run of the same window
    replaces only its own partition), appends one summary row to the
    quality-log table and returns that row (no row when the window is empty).
    An external scheduler runs it every ten minutes.
    """
    tables = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    raw = tables.readings.filter(F.col("event_time") >= since_lit(as_of, hours=hours))

    clean_path = sinks.warehouse_path(spark, WINDOW_CLEAN_TABLE, output_root, tables_dir)
    anomaly_path = sinks.warehouse_path(spark, ANOMALY_TABLE, output_root, tables_dir)
    runs_path = sinks.warehouse_path(spark, QUALITY_RUNS_TABLE, output_root, tables_dir)

    clean_rows, meters_fit = cleaning.clean_with_layout(raw)
    window_end = F.lit(as_of[:19])
    stamped = cleaning.stamp(clean_rows).withColumn("window_end", window_end)
    sinks.replace_partition(stamped, clean_path, "window_end", as_of[:19])
    cleaned = sinks.read_back(spark, clean_path, stamped.schema).filter(F.col("window_end") == window_end).select(*cleaning.CLEAN_COLUMNS)
    found = anomaly.rolling_anomalies(cleaned, meters_fit=meters_fit).withColumn("window_end", window_end)
    sinks.replace_partition(found, anomaly_path, "window_end", as_of[:19])
    anomalies = sinks.read_back(spark, anomaly_path, found.schema).filter(F.col("window_end") == window_end)

    counts = one_row_join(
        one_row_join(raw.agg(F.count(F.lit(1)).alias("raw_count")), cleaned.agg(F.count(F.lit(1)).alias("cleaned_count"))),
        anomalies.agg(F.count(F.lit(1)).alias("anomaly_detected")),
    )
    removed = F.col("raw_count") - F.col("cleaned_count")
    issues = removed + F.col("anomaly_detected")
    detail = F.to_json(
        F.struct(
            "raw_count",
            "cleaned_count",
            removed.alias("removed"),
            "anomaly_detected",
            F.lit(hours).alias("window_hours"),
        )
    )
    summary = counts.filter(F.col("raw_count") > 0).select(
        F.lit("cleaning_pipeline").alias("check_type"),
        F.lit("energy_record").alias("target_table"),
        F.col("raw_count").cast("bigint"),
        F.col("cleaned_count").cast("bigint"),
        removed.cast("bigint").alias("removed"),
        F.col("anomaly_detected").cast("bigint"),
        F.lit(hours).cast("int").alias("window_hours"),
        issues.cast("bigint").alias("issue_count"),
        F.when(issues > 0, "warn").otherwise("pass").alias("status"),
        detail.alias("detail"),
    )
    stored = summary.withColumn("check_time", F.lit(as_of).cast("timestamp"))
    sinks.append(stored, runs_path)
    return summary
