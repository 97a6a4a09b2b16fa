"""Quality jobs and the per-building dashboard scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of, ts_lit
from gridlens.functions import labels
from gridlens.operators import quality, rollups
from gridlens.operators.hours import building_loads, hour_sums
from gridlens.operators.joins import materialize, one_row_join
from gridlens.plans.sqlparts import CLOCK, exact_mean, since
from gridlens.sources import sinks

QUALITY_RUNS_TABLE = "quality_log_runs"

QUALITY_CHECKS_SQL = f"""
select 'missing_check' as check_type, 'energy_record' as target_table,
       cast(case when n > 0 then 0 else 1 end as integer) as issue_count,
       case when n > 0 then 'pass' else 'fail' end as status,
       '{{"recent_readings":' || n || '}}' as detail
from (select count(*) as n from energy_readings where event_time >= {since(hours=1)})
union all
select 'consistency_check', 'meter', cast(n as integer), case when n = 0 then 'pass' else 'warn' end,
       '{{"orphan_meters":' || n || '}}'
from (select count(*) as n from meter_info m
      where m.building_id is null or not exists (select 1 from building_info b where b.building_id = m.building_id))
union all
select 'delay_check', 'energy_record',
       cast(case when latest is null then 1 when d_us < 300000000 then 0 else 1 end as integer),
       case when latest is null then 'fail' when d_us < 300000000 then 'pass' else 'warn' end,
       '{{"delay_seconds":' || coalesce(cast(floor(d_us / 1000000) as bigint)::varchar, 'null') || '}}'
from (select max(event_time) as latest, epoch_us({CLOCK}) - epoch_us(max(event_time)) as d_us from energy_readings)
"""


def quality_checks(spark: SparkSession, tables_dir: str, as_of=None, log_root: str | None = None) -> DataFrame:
    """Run the missing, consistency and delay checks; append their rows to the quality log."""
    t = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(t, as_of)
    rows = quality.quality_checks(t.readings, t.meters, t.buildings, as_of)
    sinks.append(rows.withColumn("check_time", ts_lit(as_of)), sinks.warehouse_path(spark, QUALITY_RUNS_TABLE, log_root, tables_dir))
    return rows


BUILDING_SCORECARD_SQL = f"""
with tot as (
  select building_id, cast(coalesce(sum(value), 0) as decimal(22,2)) as total
  from energy_readings where event_time >= {since(hours=24)} group by 1),
g as (select sum(total) as grand from tot),
sh as (
  select building_id, total,
         case when grand = 0 then 0.0
              else cast(sign(total) * ((2 * 1000 * abs(cast(total * 100 as hugeint)) + cast(grand * 100 as hugeint))
                                       // (2 * cast(grand * 100 as hugeint))) as double) / 10 end as share_pct
  from tot, g),
hh as (
  select building_id, date_trunc('hour', event_time) as hs, sum(value) as s, count(value) as n
  from energy_readings where event_time >= {since(hours=1)} and value is not null group by 1, 2),
l as (select building_id, arg_max(s, hs) as s, arg_max(n, hs) as n from hh group by 1),
tr as (
  select building_id, {exact_mean('sum(value)', 'count(value)', 2)} as avg_value
  from energy_readings where event_time >= {since(hours=24)} and value is not null
  group by building_id, date_trunc('hour', event_time)),
pk as (select building_id, max(avg_value) as peak from tr group by 1),
al as (
  select building_id, count(*) as alerts_7d, count(*) filter (where status = 'open') as open_7d
  from alert_history where triggered_at >= {since(days=7)} group by 1),
base as (
  select b.building_id, b.building_name,
         case when contains(b.building_type, 'teach') then 'academic'
              when contains(b.building_type, 'office') then 'office'
              when contains(b.building_type, 'dorm') then 'dormitory'
              when contains(b.building_type, 'canteen') then 'canteen'
              when contains(b.building_type, 'library') then 'library'
              else 'default' end as category,
         coalesce(sh.total, cast(0 as decimal(22,2))) as total_24h, coalesce(sh.share_pct, 0.0) as share_pct,
         coalesce({exact_mean('l.s', 'l.n', 2)}, 0.0) as current_value,
         coalesce(pk.peak, 0.0) as peak,
         coalesce(al.alerts_7d, 0) as alerts_7d, coalesce(al.open_7d, 0) as open_7d
  from building_info b
  left join sh on sh.building_id = b.building_id
  left join l on l.building_id = b.building_id
  left join pk on pk.building_id = b.building_id
  left join al on al.building_id = b.building_id)
select building_id, building_name, category, total_24h, share_pct, current_value,
       case when current_value < 200 then 'normal' when current_value < 300 then 'warning' else 'critical' end as level,
       case when peak > 200 then 'high' when peak > 100 then 'medium' else 'normal' end as tier,
       cast(alerts_7d as bigint) as alerts_7d, cast(open_7d as bigint) as open_7d
from base
"""


def building_scorecard(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One dashboard row per building: recent total and share, live status, tier, category, alerts.

    The readings are scanned once, for sums per building and hour that all the
    load figures follow from.
    """
    t = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(t, as_of)
    loads = materialize(building_loads(hour_sums(t.readings, as_of, (1, 24)), recent=1))
    loads = one_row_join(loads, loads.agg(F.sum("total").alias("grand")))
    ranking = rollups.alert_building_ranking(t.alerts, as_of).select("building_id", "alert_count", "open_count")
    joined = t.buildings.join(loads, "building_id", "left").join(ranking, "building_id", "left")
    share = F.round(F.try_divide(F.col("total") * 100, F.col("grand")), 1).cast("double")
    value = F.coalesce("current_value", F.lit(0.0))
    return joined.select(
        "building_id",
        "building_name",
        labels.building_category("building_type").alias("category"),
        F.coalesce("total", F.lit(0).cast("decimal(22,2)")).alias("total_24h"),
        F.coalesce(share, F.lit(0.0)).alias("share_pct"),
        value.alias("current_value"),
        labels.power_level(value).alias("level"),
        labels.load_tier(F.coalesce("peak", F.lit(0.0))).alias("tier"),
        F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alerts_7d"),
        F.coalesce("open_count", F.lit(0)).cast("bigint").alias("open_7d"),
    )
