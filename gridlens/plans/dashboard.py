"""Dashboard and report jobs over the stored tables.

Each job takes the session and the folder holding the tables, plus the
report's parameters, and returns a lazy DataFrame.  ``as_of`` defaults to the
data clock (the midnight ending the last day with readings); single-building
reports default to the first enabled building by id.  Beside each job stands
the DuckDB statement that states the same result with the defaults applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.functions import labels
from gridlens.functions.timefmt import since as since_lit
from gridlens.operators import periods, rollups
from gridlens.operators.joins import one_row_join
from gridlens.plans.sqlparts import CLOCK, FIRST_BUILDING, exact_mean, round_dec, since


def _open(spark: SparkSession, tables_dir: str, as_of) -> tuple[CampusTables, str]:
    tables = CampusTables(spark, tables_dir)
    return tables, resolve_as_of(tables, as_of)


def default_building(tables: CampusTables, building_id: str | None) -> str | None:
    """The given building, or the first enabled building by id."""
    if building_id is not None:
        return building_id
    row = tables.buildings.filter(F.col("status") == 1).agg(F.min("building_id")).first()
    return row[0] if row else None


# ------------------------------------------------------------------ trends

HOURLY_TREND_SQL = f"""
select strftime(date_trunc('hour', event_time), '%Y-%m-%d %H:00') as hour_bucket, building_id,
       {exact_mean('sum(value)', 'count(value)', 2)} as avg_value
from energy_readings
where event_time >= {since(hours=24)} and value is not null
group by 1, 2
order by 1, 2
"""


def hourly_trend(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, building_id: str | None = None) -> DataFrame:
    """Hourly mean load per building over a trailing window (trend chart)."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.hourly_trend(tables.readings, as_of, hours=hours, building_id=building_id)


HOURLY_TREND_REPORT_SQL = f"""
select strftime(date_trunc('hour', event_time), '%Y-%m-%d %H:00') as hour_bucket, building_id,
       {exact_mean('sum(value)', 'count(value)', 1)} as avg_value
from energy_readings
where event_time >= {since(hours=24)} and value is not null
group by 1, 2
order by 1, 2
"""


def hourly_trend_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The hourly trend of the last 24 hours at one decimal, every building."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.hourly_trend(tables.readings, as_of, hours=24, digits=1)


BUILDING_TOTALS_SQL = f"""
with t as (
  select building_id, cast(coalesce(sum(value), 0) as decimal(22,2)) as total
  from energy_readings where event_time >= {since(hours=24)} group by 1)
select t.building_id, coalesce(b.building_name, t.building_id) as building_name, t.total
from t left join building_info b on b.building_id = t.building_id
order by t.total desc, t.building_id
"""


def building_totals(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Total load per building over a trailing window, largest first."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.building_totals(tables.readings, tables.buildings, as_of, hours)


_PEAK = "(h >= 8 and h < 22)"
PEAK_VALLEY_SQL = f"""
with m as (
  select hour(event_time) as h, building_id,
         (2 * cast(sum(value) * 100 as hugeint) * 10000000000000000 + count(value)) // (2 * count(value)) as mean_e18
  from energy_readings
  where event_time >= {since(hours=24)} and value is not null
  group by 1, 2),
s as (
  select coalesce(sum(case when {_PEAK} then mean_e18 end), 0) as p,
         coalesce(sum(case when not {_PEAK} then mean_e18 end), 0) as v
  from m)
select cast((2 * p + 10000000000000000) // 20000000000000000 as double) / 100 as peak,
       cast((2 * v + 10000000000000000) // 20000000000000000 as double) / 100 as valley,
       {round_dec('100 * cast(p as double) / case when p + v = 0 then 1 else cast(p + v as double) end', 1)} as peak_ratio,
       {round_dec('100 * cast(v as double) / case when p + v = 0 then 1 else cast(p + v as double) end', 1)} as valley_ratio
from s
"""


def peak_valley(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Campus load split between peak and valley hours with percentage shares."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.peak_valley(tables.readings, as_of, hours)


REGION_HEATMAP_SQL = f"""
select region_id, building_id, {exact_mean('sum(value)', 'count(value)', 2)} as avg_value
from energy_readings
where event_time >= {since(hours=24)} and value is not null
group by 1, 2
"""


def region_heatmap(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Mean load per region and building, long form (heat map)."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.region_heatmap(tables.readings, as_of, hours)


def region_heatmap_wide(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """The heat map as a region-by-building matrix."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.region_heatmap_wide(tables.readings, as_of, hours)


SHARE_OF_TOTAL_SQL = f"""
with t as (
  select building_id, cast(coalesce(sum(value), 0) as decimal(22,2)) as total
  from energy_readings where event_time >= {since(hours=24)} group by 1),
g as (select sum(total) as grand from t)
select building_id, total,
       case when grand = 0 then 0.0
            else cast(sign(total) * ((2 * 1000 * abs(cast(total * 100 as hugeint)) + cast(grand * 100 as hugeint))
                                     // (2 * cast(grand * 100 as hugeint))) as double) / 10 end as share_pct
from t, g
"""


def share_of_total(spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24) -> DataFrame:
    """Each building's share of the campus total, in percent."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.share_of_total(tables.readings, as_of, hours)


RECENT_BUILDING_STATS_SQL = f"""
select building_id, count(*) as reading_count,
       {exact_mean('sum(value)', 'count(value)', 1)} as avg_value,
       cast(round(max(value), 1) as double) as max_value,
       cast(round(min(value), 1) as double) as min_value
from energy_readings
where event_time >= {since(hours=1)}
group by building_id
order by sum(value) / count(value) desc nulls last, building_id
"""


def recent_building_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Last-hour readings, mean, maximum and minimum per building."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.recent_building_stats(tables.readings, as_of)


_LEVEL = "case when {v} < 200 then 'normal' when {v} < 300 then 'warning' else 'critical' end"
BUILDING_STATUS_SQL = f"""
with h as (
  select building_id, date_trunc('hour', event_time) as hs, sum(value) as s, count(value) as n
  from energy_readings where event_time >= {since(hours=1)} and value is not null group by 1, 2),
l as (select building_id, arg_max(s, hs) as s, arg_max(n, hs) as n from h group by 1),
c as (
  select b.building_id, b.building_name, b.building_type,
         coalesce({exact_mean('l.s', 'l.n', 2)}, 0.0) as current_value
  from building_info b left join l on l.building_id = b.building_id
  where b.status = 1)
select *, {_LEVEL.format(v='current_value')} as level from c
"""


def building_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Status card per enabled building: latest hourly mean and a tier."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.building_status(tables.readings, tables.buildings, as_of)


LOAD_TIERS_SQL = f"""
with t as (
  select building_id, {exact_mean('sum(value)', 'count(value)', 2)} as avg_value
  from energy_readings where event_time >= {since(hours=24)} and value is not null
  group by building_id, date_trunc('hour', event_time)),
p as (select building_id, max(avg_value) as peak from t group by 1)
select b.building_id, coalesce(p.peak, 0.0) as peak,
       case when coalesce(p.peak, 0.0) > 200 then 'high' when coalesce(p.peak, 0.0) > 100 then 'medium' else 'normal' end as tier
from building_info b left join p on p.building_id = b.building_id
"""


def load_tiers(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Load tier of every building from the peak of its last-24-hour curve."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.load_tiers(tables.readings, tables.buildings, as_of)


BUILDING_CATEGORIES_SQL = """
select building_id, building_type,
       case when contains(building_type, 'teach') then 'academic'
            when contains(building_type, 'office') then 'office'
            when contains(building_type, 'dorm') then 'dormitory'
            when contains(building_type, 'canteen') then 'canteen'
            when contains(building_type, 'library') then 'library'
            else 'default' end as category
from building_info
"""


def building_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display category of every building from its free-text type."""
    return rollups.building_categories(CampusTables(spark, tables_dir).buildings)


KPI_SUMMARY_SQL = f"""
with t as (select cast(coalesce(sum(value), 0) as decimal(22,2)) as total
           from energy_readings where event_time >= {since(hours=24)}),
b as (select count(*) filter (where status = 1) as building_count from building_info),
a as (select count(*) filter (where status = 'open' and severity in ('info', 'warning', 'critical')) as alert_count
      from alert_history)
select cast(round(t.total, 2) as double) as total_energy, b.building_count, a.alert_count,
       cast(round(t.total * 0.72, 2) as double) as carbon
from t, b, a
"""


def kpi_summary(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, factor: float = labels.CARBON_FACTOR
) -> DataFrame:
    """Dashboard headline: total load, enabled buildings, open alerts, carbon estimate."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.kpi_summary(tables.readings, tables.buildings, tables.alerts, as_of, hours, factor)


KPI_TREND_TOTAL_SQL = f"""
with t as (
  select {exact_mean('sum(value)', 'count(value)', 2)} as avg_value
  from energy_readings where event_time >= {since(hours=24)} and value is not null
  group by building_id, date_trunc('hour', event_time)),
s as (select round(coalesce(sum(cast(avg_value as decimal(20,2))), 0), 0) as total, count(*) as points from t)
select cast(total as bigint) as total_energy, cast(round(total * 0.785, 0) as bigint) as carbon, points from s
"""


def kpi_trend_total(
    spark: SparkSession, tables_dir: str, as_of=None, hours: int = 24, factor: float = labels.TREND_CARBON_FACTOR
) -> DataFrame:
    """Dashboard variant: energy as the sum of hourly trend points, and its carbon."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.kpi_trend_total(tables.readings, as_of, hours, factor)


BUILDING_PROFILE_SQL = f"""
with c as (
  select {exact_mean('sum(value)', 'count(value)', 2)} as v
  from energy_readings
  where building_id = {FIRST_BUILDING} and event_time >= {since(hours=24)} and value is not null
  group by date_trunc('hour', event_time)),
s as (select coalesce(sum(cast(v as decimal(20,2))), 0) as total, coalesce(max(cast(v as decimal(20,2))), 0) as peak,
             count(*) as n from c)
select b.building_id, b.building_name, b.building_type, b.floor_count,
       cast(coalesce(b.build_area, 0) as decimal(12,2)) as build_area, b.max_occupancy,
       cast(round(s.total, 2) as double) as total, cast(round(s.peak, 2) as double) as peak,
       coalesce({exact_mean('s.total', 's.n', 2)}, 0.0) as avg_value, s.n as record_count
from building_info b, s
where b.building_id = {FIRST_BUILDING}
"""


def building_profile(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Detail card of one building: attributes and its last-24-hour curve summary."""
    tables, as_of = _open(spark, tables_dir, as_of)
    building_id = default_building(tables, building_id)
    return rollups.building_profile(tables.readings, tables.buildings, as_of, building_id)


SUB_ITEM_TOTALS_SQL = f"""
select sub_type,
       case sub_type when 'lighting' then 'Lighting' when 'ac' then 'Air conditioning' when 'outlet' then 'Outlets'
            else sub_type end as label,
       cast(sum(value) as decimal(22,2)) as total
from usage_split
where building_id = {FIRST_BUILDING} and event_time >= {since(hours=24)}
group by sub_type
having sum(value) <> 0
"""


def sub_item_totals(
    spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None, hours: int = 24
) -> DataFrame:
    """Usage-category totals of one building with display labels."""
    tables, as_of = _open(spark, tables_dir, as_of)
    building_id = default_building(tables, building_id)
    return rollups.sub_item_totals(tables.usage, as_of, building_id, hours)


SUB_ITEM_SUMMARY_SQL = f"""
select sub_type, count(*) as row_count, cast(round(sum(value), 1) as double) as total,
       {exact_mean('sum(value)', 'count(value)', 1)} as avg_value
from usage_split
where event_time >= {since(hours=1)}
group by sub_type
"""


def sub_item_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Last-hour usage summary by category across all buildings."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.sub_item_summary(tables.usage, as_of)


# ------------------------------------------------------------------ days and weeks

DAILY_TOTALS_SQL = f"""
select cast(event_time as date) as day, cast(sum(value) as decimal(22,2)) as total
from energy_readings
where building_id = {FIRST_BUILDING} and event_time >= {since(days=14)}
group by 1
having sum(value) <> 0
order by 1
"""


def daily_totals(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Daily totals of one building over the last 14 days."""
    tables, as_of = _open(spark, tables_dir, as_of)
    building_id = default_building(tables, building_id)
    return rollups.daily_totals(tables.readings, as_of, building_id)


def _pct_sql(cur: str, base: str) -> str:
    num = f"cast(({cur} - {base}) * 100 as hugeint)"
    den = f"cast({base} * 100 as hugeint)"
    return (
        f"case when {base} = 0 then null else cast(sign({num}) * sign({den}) * "
        f"((2 * 1000 * abs({num}) + abs({den})) // (2 * abs({den}))) as double) / 10 end"
    )


def _periods_sql(keys: str, where: str) -> str:
    part = f"partition by {keys}" if keys else ""
    key_cols = f"{keys}, " if keys else ""
    group = f"group by {keys}" if keys else ""
    return f"""
with d as (
  select {key_cols}cast(event_time as date) as dday, cast(sum(value) as decimal(22,2)) as total
  from energy_readings where {where}
  group by {key_cols}dday having sum(value) <> 0),
r as (select {key_cols}total, row_number() over ({part} order by dday desc) as pos, count(*) over ({part}) as n from d),
a as (
  select {key_cols}coalesce(max(n), 0) as n,
         cast(coalesce(sum(total) filter (where pos = 1), 0) as decimal(22,2)) as t1,
         cast(coalesce(sum(total) filter (where pos = 2), 0) as decimal(22,2)) as t2,
         cast(coalesce(sum(total) filter (where pos <= least(n, 7)), 0) as decimal(22,2)) as w1,
         cast(coalesce(sum(total) filter (where pos > least(n, 7) and pos <= 2 * least(n, 7)), 0) as decimal(22,2)) as w2
  from r {group}),
z as (
  select {key_cols}
         case when n >= 2 then t1 else 0 end as today, case when n >= 2 then t2 else 0 end as yesterday,
         case when n >= 2 then w1 else 0 end as this_week, case when n >= 2 then w2 else 0 end as last_week, n
  from a)
select {key_cols}cast(today as decimal(22,2)) as today, cast(yesterday as decimal(22,2)) as yesterday,
       cast(this_week as decimal(22,2)) as this_week, cast(last_week as decimal(22,2)) as last_week,
       {_pct_sql('today', 'yesterday')} as day_change_pct,
       {_pct_sql('this_week', 'last_week')} as week_change_pct,
       cast(n as bigint) as days
from z
"""


PERIOD_COMPARISON_SQL = _periods_sql("", f"building_id = {FIRST_BUILDING} and event_time >= {since(days=14)}")


def period_comparison(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Today vs yesterday and this vs last week for one building, by recorded days."""
    tables, as_of = _open(spark, tables_dir, as_of)
    building_id = default_building(tables, building_id)
    return periods.period_comparison(tables.readings, as_of, building_id)


PERIOD_COMPARISON_ALL_SQL = f"""
with present as (select distinct building_id from energy_readings where event_time >= {since(days=14)}),
p as ({_periods_sql('building_id', f"event_time >= {since(days=14)}")})
select present.building_id,
       coalesce(p.today, 0) as today, coalesce(p.yesterday, 0) as yesterday,
       coalesce(p.this_week, 0) as this_week, coalesce(p.last_week, 0) as last_week,
       p.day_change_pct, p.week_change_pct, coalesce(p.days, 0) as days
from present left join p on p.building_id = present.building_id
"""


def period_comparison_all(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The day and week comparison for every building in one pass."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return periods.period_comparison_all(tables.readings, as_of)


# ------------------------------------------------------------------ alerts

ALERT_OVERVIEW_SQL = """
with c as (
  select count(*) filter (where severity = 'info') as info, count(*) filter (where severity = 'warning') as warning,
         count(*) filter (where severity = 'critical') as critical, count(*) as total
  from alert_history)
select 'info' as severity, info as alert_count from c
union all select 'warning', warning from c
union all select 'critical', critical from c
union all select 'all', total from c
"""


def alert_overview(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """Severity histogram over the known severities plus the full count."""
    return rollups.alert_overview(CampusTables(spark, tables_dir).alerts, status)


ALERT_SEVERITY_STATS_SQL = f"""
select severity, count(*) as alert_count, strftime(max(triggered_at), '%H:%M') as last_trigger
from alert_history
where triggered_at >= {since(hours=24)}
group by severity
order by alert_count desc, severity asc nulls last
"""


def alert_severity_stats(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Alerts of the last 24 hours by stored severity."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.alert_severity_stats(tables.alerts, as_of)


ALERT_BUILDING_RANKING_SQL = f"""
select building_id, count(*) as alert_count, count(*) filter (where status = 'open') as open_count
from alert_history
where triggered_at >= {since(days=7)}
group by building_id
order by alert_count desc, building_id
"""


def alert_building_ranking(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Buildings ranked by alert count over the last 7 days."""
    tables, as_of = _open(spark, tables_dir, as_of)
    return rollups.alert_building_ranking(tables.alerts, as_of)


# ------------------------------------------------------------------ overview

OVERVIEW_METRICS_SQL = f"""
select 'buildings' as metric, (select count(*) from building_info) as value
union all select 'meters', (select count(*) from meter_info)
union all select 'readings', (select count(*) from energy_readings)
union all select 'readings_24h', (select count(*) from energy_readings where event_time >= {since(hours=24)})
union all select 'alerts_24h', (select count(*) from alert_history where triggered_at >= {since(hours=24)})
union all select 'open_alerts', (select count(*) from alert_history where status = 'open')
union all select 'quality_issues_24h',
  (select count(*) from quality_log where status in ('warn', 'fail') and check_time >= {since(hours=24)})
union all select 'advice', (select count(*) from saving_advice)
union all select 'quality_logs', (select count(*) from quality_log)
"""

OVERVIEW_ORDER = (
    "buildings",
    "meters",
    "readings",
    "readings_24h",
    "alerts_24h",
    "open_alerts",
    "quality_issues_24h",
    "advice",
    "quality_logs",
)


def overview_metrics(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Nine labelled counts stacked as (metric, value); one pass per table."""
    tables, as_of = _open(spark, tables_dir, as_of)
    day = since_lit(as_of, hours=24)
    counts = [
        tables.buildings.agg(F.count(F.lit(1)).alias("buildings")),
        tables.meters.agg(F.count(F.lit(1)).alias("meters")),
        tables.readings.agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(F.col("event_time") >= day).alias("readings_24h")
        ),
        tables.alerts.agg(
            F.count_if(F.col("triggered_at") >= day).alias("alerts_24h"),
            F.count_if(F.col("status") == "open").alias("open_alerts"),
        ),
        tables.quality_log.agg(
            F.count_if(F.col("status").isin("warn", "fail") & (F.col("check_time") >= day)).alias("quality_issues_24h"),
            F.count(F.lit(1)).alias("quality_logs"),
        ),
        tables.advice.agg(F.count(F.lit(1)).alias("advice")),
    ]
    row = counts[0]
    for other in counts[1:]:
        row = one_row_join(row, other)
    pairs = ", ".join(f"'{m}', cast(`{m}` as bigint)" for m in OVERVIEW_ORDER)
    return row.select(F.expr(f"stack({len(OVERVIEW_ORDER)}, {pairs}) as (metric, value)"))


# ------------------------------------------------------------------ daily summary

DAILY_ROLLUP_TEMPLATE = """
with h as (
  select cast(event_time as date) as stat_date, building_id, energy_type, date_trunc('hour', event_time) as hs,
         sum(value) as hour_sum
  from energy_readings {where}
  group by 1, 2, 3, 4),
d as (
  select stat_date, building_id, energy_type, sum(hour_sum) as total, max(hour_sum) as peak, min(hour_sum) as valley,
         count(hour_sum) as n
  from h group by 1, 2, 3)
select stat_date, building_id, energy_type,
       cast(coalesce(total, 0) as decimal(22,4)) as total_value,
       cast(coalesce(peak, 0) as decimal(22,4)) as peak_value,
       cast(coalesce(valley, 0) as decimal(22,4)) as valley_value,
       cast(coalesce({avg}, 0) as decimal(22,4)) as avg_value{unit}
from d
"""

DAILY_SUMMARY_REPORT_SQL = (
    DAILY_ROLLUP_TEMPLATE.format(
        where=f"where event_time >= {CLOCK} - interval 7 day and event_time < {CLOCK}",
        avg=exact_mean("total", "n", 2),
        unit="",
    )
    + "order by stat_date desc, building_id asc nulls last, energy_type asc nulls last\nlimit 100\n"
)


def daily_summary_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The daily summaries of the seven days before ``as_of``, newest first, first 100 rows."""
    import datetime as dt

    tables, as_of = _open(spark, tables_dir, as_of)
    end = dt.date.fromisoformat(as_of[:10])
    start = end - dt.timedelta(days=7)
    r = tables.readings.filter((F.col("event_time") >= since_lit(start)) & (F.col("event_time") < since_lit(end)))
    summary = rollups.daily_summary(r)
    return (
        summary.drop("unit")
        .orderBy(F.desc("stat_date"), F.asc_nulls_last("building_id"), F.asc_nulls_last("energy_type"))
        .limit(100)
    )
