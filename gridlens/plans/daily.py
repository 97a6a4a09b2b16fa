"""Daily summary table: nightly upsert of one day and full rebuild.

The summary is partitioned by ``stat_date``.  The nightly job replaces the
partition of its day only, so re-running it (or running it after late rows
arrived) leaves exactly one row per key for that day and other days intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.operators import rollups
from gridlens.plans.dashboard import DAILY_ROLLUP_TEMPLATE
from gridlens.plans.sqlparts import CLOCK, exact_mean
from gridlens.sources import sinks

SUMMARY_TABLE = "energy_daily_summary"
SUMMARY_COLUMNS = [
    "stat_date",
    "building_id",
    "energy_type",
    "total_value",
    "peak_value",
    "valley_value",
    "avg_value",
    "unit",
]

DAILY_ROLLUP_ALL_SQL = DAILY_ROLLUP_TEMPLATE.format(where="", avg=exact_mean("total", "n", 2), unit=",\n       'kWh' as unit")

DAILY_ROLLUP_UPSERT_SQL = DAILY_ROLLUP_TEMPLATE.format(
    where=f"where event_time >= {CLOCK} - interval 1 day and event_time < {CLOCK}",
    avg=exact_mean("total", "n", 2),
    unit=",\n       'kWh' as unit",
)


def _ordered(df: DataFrame) -> DataFrame:
    return df.select(*SUMMARY_COLUMNS)


def daily_rollup_upsert(
    spark: SparkSession,
    tables_dir: str,
    day: str | dt.date | None = None,
    summary_path: str | None = None,
    as_of=None,
) -> DataFrame:
    """Roll up one UTC day and replace that day's partition of the summary table.

    ``day`` defaults to the day before ``as_of`` (the nightly run for the
    previous day).  Returns the day's rows as stored in the table.
    """
    tables = CampusTables(spark, tables_dir)
    if day is None:
        day = dt.date.fromisoformat(resolve_as_of(tables, as_of)[:10]) - dt.timedelta(days=1)
    day = dt.date.fromisoformat(str(day)[:10])
    path = summary_path or sinks.warehouse_path(spark, SUMMARY_TABLE, source=tables_dir)
    rows = _ordered(rollups.daily_summary(tables.readings, day))
    sinks.replace_partition(rows, path, "stat_date", day.isoformat())
    stored = sinks.read_back(spark, path, rows.schema).filter(F.col("stat_date") == F.lit(day.isoformat()).cast("date"))
    return stored.select(*SUMMARY_COLUMNS)


def daily_rollup_all(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Rebuild the whole summary table from the full reading history.

    Every date with a reading is written, all others go; the rebuilt table is
    returned.
    """
    tables = CampusTables(spark, tables_dir)
    path = summary_path or sinks.warehouse_path(spark, SUMMARY_TABLE, source=tables_dir)
    rows = _ordered(rollups.daily_summary(tables.readings))
    sinks.replace_all(rows, path, "stat_date")
    return sinks.read_back(spark, path, rows.schema).select(*SUMMARY_COLUMNS)
