"""The whole dashboard prepared in one job, so that its pages need no live queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.functions import labels
from gridlens.functions.numeric import grouped_digits
from gridlens.functions.timefmt import RANGES, iso_text, since
from gridlens.operators import hours
from gridlens.operators.joins import lookup_join, materialize, one_row_join
from gridlens.plans import sqlparts
from gridlens.plans.dashboard import KPI_TREND_TOTAL_SQL, PEAK_VALLEY_SQL
from gridlens.sources import sinks

TREND_PANEL, TOTALS_PANEL, HEATMAP_PANEL = "dashboard_trend", "dashboard_totals", "dashboard_heatmap"


def _range_sql(name: str, length: int) -> str:
    """One row of the snapshot, from the statements of the single reports with a longer window."""
    start, day = sqlparts.since(hours=length), sqlparts.since(hours=24)
    return f"""
select '{name}' as range, {length} as hours, strftime({start}, '%Y-%m-%dT%H:%M:%S') as since,
       (select format('{{:,}}', count(*)) from energy_readings where event_time >= {start}) as readings,
       k.total_energy, k.carbon, p.peak_ratio, p.valley_ratio,
       (select count(*) from building_info where status = 1) as buildings, (select count(*) from alert_history) as alerts
from ({KPI_TREND_TOTAL_SQL.replace(day, start)}) k, ({PEAK_VALLEY_SQL.replace(day, start)}) p"""


DASHBOARD_SNAPSHOT_SQL = "\nunion all".join(_range_sql(name, length) for name, length in RANGES.items())


def dashboard_snapshot(spark: SparkSession, tables_dir: str, as_of=None, table_root: str | None = None) -> DataFrame:
    """Headline figures for today, this week and this month; writes the trend, totals and heat map panels of each.

    The panels are tables partitioned by range.  The readings are scanned once,
    for sums per building and hour.
    """
    t = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(t, as_of)
    sums = hours.by_range(materialize(hours.hour_sums(t.readings, as_of, tuple(RANGES.values()))), RANGES)

    def written(panel: DataFrame, name: str) -> DataFrame:
        path = sinks.warehouse_path(spark, name, table_root, tables_dir)
        sinks.replace_all(panel, path, "range")
        return sinks.read_back(spark, path, panel.schema)

    trend = written(hours.range_trend(sums), TREND_PANEL)
    totals = lookup_join(hours.range_totals(sums), t.buildings.select("building_id", "building_name"), "building_id")
    written(totals.select("range", "building_id", F.coalesce("building_name", "building_id").alias("building_name"), "total"), TOTALS_PANEL)
    written(hours.range_heatmap(sums), HEATMAP_PANEL)

    energy = trend.groupBy("range").agg(F.round(F.sum(F.col("avg_value").cast("decimal(20,2)")), 0).alias("total"))
    counts = sums.groupBy("range").agg(F.sum("readings").alias("readings"))
    named = F.array(*[F.struct(F.lit(name).alias("range"), F.lit(length).alias("hours"), iso_text(since(as_of, hours=length)).alias("since")) for name, length in RANGES.items()])
    rows = spark.range(1).select(F.inline(named))
    for part in (counts, energy, hours.range_peak_shares(sums)):
        rows = rows.join(part, "range", "left")
    rows = one_row_join(rows, t.buildings.agg(F.count_if(F.col("status") == 1).alias("buildings")))
    rows = one_row_join(rows, t.alerts.agg(F.count(F.lit(1)).alias("alerts")))
    total = F.coalesce("total", F.lit(0))
    return rows.select(
        "range",
        "hours",
        "since",
        grouped_digits(F.coalesce("readings", F.lit(0))).alias("readings"),
        total.cast("bigint").alias("total_energy"),
        F.round(total * F.lit(str(labels.TREND_CARBON_FACTOR)).cast("decimal(6,3)"), 0).cast("bigint").alias("carbon"),
        F.coalesce("peak_ratio", F.lit(0.0)).alias("peak_ratio"),
        F.coalesce("valley_ratio", F.lit(0.0)).alias("valley_ratio"),
        "buildings",
        "alerts",
    )
