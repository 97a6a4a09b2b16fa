"""Energy jobs: consumption per day, and where energy can be saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.catalog import CampusTables
from gridlens.operators import curves
from gridlens.sources import sinks

CONSUMPTION_TABLE = "daily_consumption"

# Lines of the load curves per date: a0 and a1 are the ends, in hours after midnight.
_LINES = """
p as (
  select building_id, meter_id, event_time as t1, arg_min(value, id)::double as v1 from energy_readings
  where meter_id is not null and value is not null and (energy_type is null or energy_type = 'electricity') group by all),
s as (
  select *, lag(t1) over w as t0, lag(v1) over w as v0 from p window w as (partition by building_id, meter_id order by t1)),
d as (
  select *, unnest(generate_series(date_trunc('day', t0), date_trunc('day', t1), interval 1 day)) as midnight
  from s where t0 is not null),
l as (
  select building_id, midnight::date as stat_date, v0, v1, (epoch_us(t0) - epoch_us(midnight)) / 3.6e9 as a0,
         (epoch_us(t1) - epoch_us(midnight)) / 3.6e9 as a1
  from d where t1 > midnight)"""


def _area(begin: str, end: str) -> str:
    a, b = f"greatest({begin}, a0)", f"least({end}, a1)"
    return f"(case when {a} < {b} then ({b} - {a}) * (v0 + (v1 - v0) * (({a} + {b}) / 2 - a0) / (a1 - a0)) else 0 end)"


DAILY_CONSUMPTION_SQL = f"""
with {_LINES}
select stat_date, building_id, sum({_area('0', '24')}) as kwh, sum({_area('8', '22')}) as peak_kwh,
       sum({_area('0', '8')} + {_area('22', '24')}) as valley_kwh
from l group by all
"""


def daily_consumption(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Rebuild the consumption table: kWh per building and date from the load over time, in peak and valley hours."""
    rows = curves.daily_consumption(CampusTables(spark, tables_dir).readings)
    path = sinks.warehouse_path(spark, CONSUMPTION_TABLE, table_root, tables_dir)
    sinks.replace_all(rows, path, "stat_date")
    return sinks.read_back(spark, path, rows.schema).select(*rows.columns)


def _hours(column: str) -> str:
    valid = rf"regexp_full_match({column}, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
    return f"case when {valid} then epoch(try_cast({column} as time)) / 3600 end"


SAVING_REPORT_SQL = f"""
with {_LINES},
b as (
  select building_id, building_name, build_area, {_hours('open_time')} as o, {_hours('close_time')} as c,
         case when contains(building_type, 'teach') then 'academic'
              when contains(building_type, 'office') then 'office'
              when contains(building_type, 'dorm') then 'dormitory'
              when contains(building_type, 'canteen') then 'canteen'
              when contains(building_type, 'library') then 'library'
              else 'default' end as category
  from building_info),
u as (
  select b.building_id, building_name, category, sum({_area('0', '24')}) as kwh,
         sum(case when o < c then {_area('0', 'o')} + {_area('c', '24')} when o > c then {_area('c', 'o')} when o = c then 0 end) as closed_kwh,
         case when build_area > 0 then sum({_area('0', '24')}) / build_area::double end as kwh_per_m2
  from l join b on b.building_id = l.building_id group by b.building_id, building_name, category, build_area)
select *, median(kwh_per_m2) over (partition by category) as category_median from u
"""


def saving_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each building's energy outside its opening hours, and its use per area beside buildings of its category."""
    t = CampusTables(spark, tables_dir)
    return curves.saving_report(t.readings, t.buildings)
