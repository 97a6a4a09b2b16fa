"""Empty windows, zero totals and absent keys; filters and column pruning reach the scan."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout
from decimal import Decimal

from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of
from gridlens.operators import quality, rollups
from gridlens.plans import dashboard

SCHEMA = "id bigint, building_id string, region_id string, meter_id string, energy_type string, value decimal(12,2), event_time timestamp"
AS_OF = "2025-04-02 00:00:00"


def frame(spark, rows):
    return spark.createDataFrame(
        [(i, b, "R1", "M1", "electricity", None if v is None else Decimal(str(v)), t) for i, b, v, t in rows], SCHEMA
    )


def test_zero_and_empty_windows(spark):
    t = dt.datetime(2025, 4, 1, 12)
    zero = frame(spark, [(1, "B1", 0, t), (2, "B2", None, t)])
    shares = {r["building_id"]: r["share_pct"] for r in rollups.share_of_total(zero, AS_OF).collect()}
    assert shares == {"B1": 0.0, "B2": 0.0}
    pv = rollups.peak_valley(zero, AS_OF).collect()[0]
    assert (pv["peak"], pv["valley"], pv["peak_ratio"], pv["valley_ratio"]) == (0.0, 0.0, 0.0, 0.0)
    old = frame(spark, [(1, "B1", 5, dt.datetime(2025, 3, 1))])
    assert rollups.hourly_trend(old, AS_OF).count() == 0
    assert rollups.sub_item_totals(old.withColumn("sub_type", old.meter_id), AS_OF, "B1").count() == 0


def test_profile_of_absent_building_is_empty_and_idle_building_is_zero(spark):
    t = dt.datetime(2025, 4, 1, 12)
    readings = frame(spark, [(1, "B1", 10, t)])
    buildings = spark.createDataFrame(
        [("B1", "One", "office", 3, None, 10, 1), ("B2", "Two", "gym", 1, Decimal("5.00"), 5, 1)],
        "building_id string, building_name string, building_type string, floor_count int, build_area decimal(12,2), max_occupancy int, status int",
    )
    assert rollups.building_profile(readings, buildings, AS_OF, "B9").count() == 0
    idle = rollups.building_profile(readings, buildings, AS_OF, "B2").collect()[0]
    assert (idle["total"], idle["peak"], idle["avg_value"], idle["record_count"]) == (0.0, 0.0, 0.0, 0)
    one = rollups.building_profile(readings, buildings, AS_OF, "B1").collect()[0]
    assert (one["total"], one["record_count"], one["build_area"]) == (10.0, 1, Decimal("0.00"))


def test_daily_summary_all_null_group_is_zero(spark):
    t = dt.datetime(2025, 4, 1, 12)
    readings = frame(spark, [(1, "B1", None, t), (2, "B2", 3, t), (3, "B2", 4, t + dt.timedelta(hours=1))])
    rows = {r["building_id"]: r for r in rollups.daily_summary(readings, "2025-04-01").collect()}
    assert rows["B1"]["total_value"] == 0 and rows["B1"]["avg_value"] == 0
    b2 = rows["B2"]
    assert (b2["total_value"], b2["peak_value"], b2["valley_value"], b2["avg_value"]) == (7, 4, 3, Decimal("3.5000"))


def test_freshness_without_readings_fails(spark):
    empty = frame(spark, [])
    rows = {r["check_type"]: r for r in quality.check_delay(empty, AS_OF).collect()}
    assert rows["delay_check"]["status"] == "fail" and rows["delay_check"]["issue_count"] == 1
    missing = quality.check_missing(empty, AS_OF).collect()[0]
    assert missing["status"] == "fail" and missing["issue_count"] == 1


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trailing_filter_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(dashboard.hourly_trend(spark, tables_dir, as_of="2025-05-01 00:00:00"))
    assert "GreaterThanOrEqual(event_time,2025-04-30 00:00:00" in plan
    assert "ReadSchema: struct<building_id:string,value:decimal(12,2),event_time:timestamp>" in plan
    readings = CampusTables(spark, tables_dir).readings
    totals = _plan(rollups.building_totals(readings, CampusTables(spark, tables_dir).buildings, "2025-05-01 00:00:00"))
    assert "BroadcastHashJoin" in totals or "BroadcastExchange" in totals


def test_clock_of_date_partitioned_readings(spark, tmp_path):
    rows = [(1, "B1", 5, dt.datetime(2025, 4, 1, 23, 59)), (2, "B1", 6, dt.datetime(2025, 4, 3, 7, 0))]
    df = frame(spark, rows).withColumn("event_date", F.to_date("event_time"))
    df.write.partitionBy("event_date").parquet(str(tmp_path / "energy_readings.parquet"))
    tables = CampusTables(spark, str(tmp_path))
    assert resolve_as_of(tables, None) == "2025-04-04 00:00:00"
    assert resolve_as_of(CampusTables(spark, str(tmp_path)), "2025-04-02") == "2025-04-02 00:00:00"
