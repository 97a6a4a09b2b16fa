"""The offline archive: every reading with its attributes, and one summary row per building and day.

Both layers are tables partitioned by date, rebuilt from the stored history with
the attributes that buildings, regions and meters have now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables
from gridlens.operators.joins import lookup_join
from gridlens.sources import sinks

READINGS_ARCHIVE = "archive_readings"
DAYS_ARCHIVE = "archive_days"
SUB_TYPES = ("lighting", "ac", "outlet")

ARCHIVE_WIDE_READINGS_SQL = """
select e.id, cast(e.event_time as date) as event_date, e.event_time, e.building_id, b.building_name, b.building_type,
       e.region_id, r.region_name, r.campus_name, e.meter_id, m.meter_name, m.meter_type, e.energy_type, e.data_type,
       e.value, e.voltage, e.current_val
from energy_readings e
left join building_info b on b.building_id = e.building_id
left join campus_region r on r.region_id = e.region_id
left join meter_info m on m.meter_id = e.meter_id
"""


def archive_wide_readings(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Rebuild the detail layer: every stored reading once, with its building, region and meter."""
    t = CampusTables(spark, tables_dir)
    rows = lookup_join(t.readings, t.buildings.select("building_id", "building_name", "building_type"), "building_id")
    rows = lookup_join(rows, t.regions.select("region_id", "region_name", "campus_name"), "region_id")
    rows = lookup_join(rows, t.meters.select("meter_id", "meter_name", "meter_type"), "meter_id")
    rows = rows.select(
        "id",
        F.to_date("event_time").alias("event_date"),
        "event_time",
        *("building_id", "building_name", "building_type"),
        *("region_id", "region_name", "campus_name"),
        *("meter_id", "meter_name", "meter_type"),
        *("energy_type", "data_type", "value", "voltage", "current_val"),
    )
    path = sinks.warehouse_path(spark, READINGS_ARCHIVE, archive_root, tables_dir)
    sinks.replace_all(rows, path, "event_date")
    return sinks.read_back(spark, path, rows.schema).select(*rows.columns)


ARCHIVE_WIDE_DAYS_SQL = """
with e as (
  select cast(event_time as date) as stat_date, building_id, count(*) as readings, sum(value) as total, max(value) as peak
  from energy_readings group by all),
u as (
  select cast(event_time as date) as stat_date, building_id,
         sum(value) filter (where sub_type = 'lighting') as lighting, sum(value) filter (where sub_type = 'ac') as ac,
         sum(value) filter (where sub_type = 'outlet') as outlet,
         sum(value) filter (where sub_type not in ('lighting', 'ac', 'outlet')) as other
  from usage_split group by all),
a as (
  select cast(triggered_at as date) as stat_date, building_id, count(*) as alerts,
         count(*) filter (where status = 'open') as open_alerts
  from alert_history group by all),
k as (select stat_date, building_id from e union select stat_date, building_id from u union select stat_date, building_id from a)
select k.stat_date, k.building_id, b.building_name, b.building_type, r.region_name, r.campus_name,
       coalesce(e.readings, 0) as readings, cast(coalesce(e.total, 0) as decimal(22,2)) as total_value, e.peak as peak_value,
       cast(coalesce(u.lighting, 0) as decimal(22,2)) as lighting, cast(coalesce(u.ac, 0) as decimal(22,2)) as ac,
       cast(coalesce(u.outlet, 0) as decimal(22,2)) as outlet, cast(coalesce(u.other, 0) as decimal(22,2)) as other_usage,
       coalesce(a.alerts, 0) as alerts, coalesce(a.open_alerts, 0) as open_alerts
from k
left join e on e.stat_date = k.stat_date and e.building_id = k.building_id
left join u on u.stat_date = k.stat_date and u.building_id = k.building_id
left join a on a.stat_date = k.stat_date and a.building_id = k.building_id
left join building_info b on b.building_id = k.building_id
left join campus_region r on r.region_id = b.region_id
"""


def archive_wide_days(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Rebuild the summary layer: load, usage by category and alerts of every building and day.

    The three histories are stacked and added up in one grouping, so their rows
    cannot multiply each other.
    """
    t = CampusTables(spark, tables_dir)
    one = F.lit(1).cast("long")
    readings = t.readings.select(
        F.to_date("event_time").alias("stat_date"), "building_id", one.alias("readings"), F.col("value").alias("total_value"), F.col("value").alias("peak_value")
    )
    usage = t.usage.select(
        F.to_date("event_time").alias("stat_date"),
        "building_id",
        *[F.when(F.col("sub_type") == name, F.col("value")).alias(name) for name in SUB_TYPES],
        F.when(~F.col("sub_type").isin(*SUB_TYPES), F.col("value")).alias("other_usage"),
    )
    alerts = t.alerts.select(
        F.to_date("triggered_at").alias("stat_date"), "building_id", one.alias("alerts"), F.when(F.col("status") == "open", one).alias("open_alerts")
    )
    stacked = readings.unionByName(usage, allowMissingColumns=True).unionByName(alerts, allowMissingColumns=True)

    def total(name: str, dtype: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(dtype).alias(name)

    days = stacked.groupBy("stat_date", "building_id").agg(
        total("readings", "long"),
        total("total_value", "decimal(22,2)"),
        F.max("peak_value").alias("peak_value"),
        *[total(name, "decimal(22,2)") for name in (*SUB_TYPES, "other_usage")],
        total("alerts", "long"),
        total("open_alerts", "long"),
    )
    regions = t.regions.select("region_id", "region_name", "campus_name")
    buildings = lookup_join(t.buildings.select("building_id", "building_name", "building_type", "region_id"), regions, "region_id")
    attributes = ["building_name", "building_type", "region_name", "campus_name"]
    rows = lookup_join(days, buildings.drop("region_id"), "building_id").select("stat_date", "building_id", *attributes, *days.columns[2:])
    path = sinks.warehouse_path(spark, DAYS_ARCHIVE, archive_root, tables_dir)
    sinks.replace_all(rows, path, "stat_date")
    return sinks.read_back(spark, path, rows.schema).select(*rows.columns)
