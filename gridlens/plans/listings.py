"""Entity listings and latest-N pages, with the SQL that states each result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.functions.timefmt import since as since_lit
from gridlens.operators import listings
from gridlens.plans.sqlparts import since

BUILDING_LIST_SQL = """
select building_id, building_name, building_type, region_id, floor_count,
       cast(coalesce(build_area, 0) as decimal(12,2)) as build_area, max_occupancy
from building_info where status = 1 order by building_id
"""


def building_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled buildings with their main attributes."""
    return listings.building_list(CampusTables(spark, tables_dir).buildings)


REGION_LIST_SQL = """
select region_id, region_name, campus_name, longitude, latitude from campus_region order by region_id
"""


def region_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campus regions."""
    return listings.region_list(CampusTables(spark, tables_dir).regions)


METER_REPORT_SQL = """
with m as (select * from meter_info order by meter_id limit 100)
select m.meter_id, m.meter_name, m.meter_type, m.building_id, b.building_name, m.install_floor, m.status
from m left join building_info b on b.building_id = m.building_id
order by m.meter_id
"""


def meter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 100 meters by id with their building's name."""
    t = CampusTables(spark, tables_dir)
    return listings.meter_report(t.meters, t.buildings)


LATEST_READINGS_SQL = """
select id, building_id, meter_id, value, voltage, current_val, event_time
from energy_readings order by event_time desc, id desc limit 100
"""


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recent stored readings."""
    return listings.latest_readings(CampusTables(spark, tables_dir).readings)


LATEST_BREAKDOWN_ROWS_SQL = """
select id, building_id, sub_type, value, event_time from usage_split order by event_time desc, id desc limit 100
"""


def latest_breakdown_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recent stored usage-category rows."""
    return listings.latest_breakdown_rows(CampusTables(spark, tables_dir).usage)


LATEST_QUALITY_LOGS_SQL = """
select log_id, check_time, check_type, target_table, cast(coalesce(issue_count, 0) as integer) as issue_count,
       detail, status
from quality_log order by check_time desc, log_id desc limit 50
"""


def latest_quality_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recent quality-log entries."""
    return listings.latest_quality_logs(CampusTables(spark, tables_dir).quality_log)


ALERT_LIST_SQL = """
with a as (select * from alert_history order by alert_id desc limit 100)
select a.alert_id, a.building_id, coalesce(b.building_name, a.building_id) as building_name, a.severity, a.message,
       coalesce(a.alert_value, 0) as alert_value, coalesce(a.threshold, 0) as threshold, a.status, a.triggered_at
from a left join building_info b on b.building_id = a.building_id
order by a.alert_id desc
"""


def alert_list(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """The 100 most recent alerts, optionally for one status, with building names."""
    t = CampusTables(spark, tables_dir)
    return listings.alert_list(t.alerts, t.buildings, status)


RULE_REPORT_SQL = """
select r.rule_id, r.rule_name, r.building_id, coalesce(b.building_name, 'global') as building_name,
       r.threshold_max, r.severity, r.enabled
from alert_rule_conf r left join building_info b on b.building_id = r.building_id
order by r.rule_id
"""


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert rules with their building's name, or global."""
    t = CampusTables(spark, tables_dir)
    return listings.rule_report(t.rules, t.buildings)


ORPHAN_METERS_SQL = """
select m.meter_id, m.meter_name, m.building_id, m.status
from meter_info m
where m.building_id is null or not exists (select 1 from building_info b where b.building_id = m.building_id)
"""


def orphan_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meters whose building is missing or unset."""
    t = CampusTables(spark, tables_dir)
    return listings.orphan_meters(t.meters, t.buildings)


ADVICE_BY_PRIORITY_SQL = """
select row_number() over (order by coalesce(list_position(['high', 'medium', 'low'], priority), 0), advice_id) as position,
       advice_id, building_id, title, priority, cast(coalesce(estimated_save, 0) as decimal(8,2)) as estimated_save
from saving_advice
order by position
"""


def advice_by_priority(spark: SparkSession, tables_dir: str, building_id: str | None = None) -> DataFrame:
    """Advice in priority order high, medium, low; unknown priorities first."""
    return listings.advice_by_priority(CampusTables(spark, tables_dir).advice, building_id)


ADVICE_BY_TEXT_PRIORITY_SQL = """
select row_number() over (order by lower(priority) desc nulls last, advice_id) as position,
       advice_id, building_id, title, content, priority,
       cast(coalesce(estimated_save, 0) as decimal(8,2)) as estimated_save
from saving_advice
order by position
"""


def advice_by_text_priority(spark: SparkSession, tables_dir: str, building_id: str | None = None) -> DataFrame:
    """Advice ordered by priority text descending, as the advice page lists it."""
    return listings.advice_by_text_priority(CampusTables(spark, tables_dir).advice, building_id)


RECENT_READINGS_SQL = f"""
select id, building_id, region_id, meter_id, value, voltage, current_val, event_time
from energy_readings where event_time >= {since(hours=2)} order by event_time, id
"""


def recent_readings(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 2) -> DataFrame:
    """Readings of the last ``hours`` in time order (input of the periodic cleaning)."""
    t = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(t, as_of)
    return listings.recent_readings(t.readings, since_lit(as_of, hours=hours))
