"""Consumption, savings, silent meters, incidents and the dashboard snapshot on small rows with known answers."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from gridlens.catalog import CampusTables
from gridlens.operators import curves, hours, rollups, stretches
from gridlens.plans import consumption, health, quality, snapshot
from tests.conftest import assert_matches_sql, duck_for, rows_of
from tests.test_edge_cases import T0, readings


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_consumption_is_the_area_under_the_lines(spark):
    # From 7:00 to 9:00 the load rises from 10 to 30 kW; a later copy and a missing value change nothing.
    rows = [(1, "B1", "M1", 10, 420), (2, "B1", "M1", 30, 540), (3, "B1", "M1", 99, 540), (4, "B1", "M1", None, 500), (5, "B1", None, 7, 450)]
    assert rows_of(curves.daily_consumption(readings(spark, rows))) == [(T0.date(), "B1", 40.0, 25.0, 15.0)]
    # A point on the line changes nothing either; one reading alone has no curve.
    more = [*rows, (6, "B1", "M1", 20, 480), (7, "B2", "M2", 5, 0)]
    assert rows_of(curves.daily_consumption(readings(spark, more))) == [(T0.date(), "B1", 40.0, 25.0, 15.0)]


def test_consumption_over_several_days_and_in_chunks(spark):
    # 2 kW from noon to noon two days later, in one line; the last point at midnight starts no new day.
    day = T0.date()
    found = sorted(rows_of(curves.daily_consumption(readings(spark, [(1, "B1", "M1", 2, 720), (2, "B1", "M1", 2, 720 + 2160)]))))
    assert found == [(day, "B1", 24.0, 20.0, 4.0), (day + dt.timedelta(days=1), "B1", 48.0, 28.0, 20.0)]
    many = readings(spark, [(i, "B1", f"M{i % 2}", i % 7, 37 * i) for i in range(200)])
    whole, cut = (sorted(rows_of(curves.daily_consumption(many, size))) for size in (None, 20))
    assert [r[:2] for r in whole] == [r[:2] for r in cut] and [r[2] for r in whole] == pytest.approx([r[2] for r in cut])


def test_saving_report(spark):
    rows = [(i, f"B{b}", f"M{b}", 1, minutes) for b in range(1, 6) for i, minutes in ((2 * b, 0), (2 * b + 1, 1440))]
    schema = "building_id string, building_name string, building_type string, build_area decimal(12,2), open_time string, close_time string, status int"
    buildings = [
        ("B1", "day", "lab", Decimal(10), "08:00:00", "20:00:00", 1),
        ("B2", "night", "lab", Decimal(20), "22:00:00", "06:00:00", 0),
        ("B3", "always", "lab", Decimal(0), "00:00:00", "00:00:00", 1),
        ("B4", "unknown", "teaching", None, "24:00:00", "08:00:00", 1),
        ("B5", None, "lab", Decimal(40), None, "08:00:00", 1),
        ("B6", "no meter", "lab", Decimal(1), None, None, 1),
    ]
    found = {r[0]: r[2:] for r in rows_of(curves.saving_report(readings(spark, rows), spark.createDataFrame(buildings, schema)))}
    assert found == {
        "B1": ("default", 24.0, 12.0, 2.4, 1.2),
        "B2": ("default", 24.0, 16.0, 1.2, 1.2),
        "B3": ("default", 24.0, 0.0, None, 1.2),
        "B4": ("academic", 24.0, None, None, None),
        "B5": ("default", 24.0, None, 0.6, 1.2),
    }


def test_meter_outages(spark):
    rows = [(1, "B1", "M1", 1, 0), (2, "B1", "M1", None, 60), (3, "B1", "M1", 1, 121), (4, "B1", "M1", 1, 125), (5, "B1", "M2", 1, 150), (6, "B1", "M3", 1, 900), (7, "B1", "M4", 1, 0)]
    meters = spark.createDataFrame([("M1", "B1", 1), ("M2", None, 1), ("M3", "B9", 1), ("M4", "B1", 0)], "meter_id string, building_id string, status int")
    found = sorted(rows_of(stretches.meter_outages(readings(spark, rows), meters, at(200))), key=str)
    assert found == [("M1", "B1", at(60), at(121), 61 / 60), ("M1", "B1", at(125), None, 1.25), ("M3", "B9", None, None, None)]
    # M2 reported 50 minutes ago: no outage.  With a longer limit only the meter never heard is left.
    assert [r[0] for r in rows_of(stretches.meter_outages(readings(spark, rows), meters, at(200), hours=2))] == ["M3"]


def test_alert_incidents(spark):
    def alerts(rows):
        data = [(i, b, s, status, Decimal(value), T0 + dt.timedelta(seconds=t)) for i, b, s, status, value, t in rows]
        return spark.createDataFrame(data, "alert_id long, building_id string, severity string, status string, alert_value decimal(12,4), triggered_at timestamp")

    # 300 seconds apart still belong together, 301 do not; an incident may last longer than the gap.
    rows = [(1, "B1", "info", "open", 5, 0), (2, "B1", "Warning", "open", 9, 300), (3, "B1", "warning", "resolved", 1, 600), (4, "B1", None, "open", 2, 901), (5, "B2", "critical", "open", 3, 10), (6, "B2", "info", "open", 3, 10)]
    found = {r[0]: r[1:] for r in rows_of(stretches.alert_incidents(alerts(rows)))}
    later = [T0 + dt.timedelta(seconds=s) for s in (600, 901, 10)]
    assert found == {
        1: ("B1", T0, later[0], 3, 2, "warning", 9.0),
        4: ("B1", later[1], later[1], 1, 1, None, 2.0),
        5: ("B2", later[2], later[2], 2, 2, "critical", 3.0),
    }
    assert stretches.alert_incidents(alerts([])).count() == 0


def test_windows_that_cut_an_hour(spark):
    rows = readings(spark, [(i, f"B{i % 3}", "M1", None if i % 11 == 0 else i, 7 * i) for i in range(400)])
    as_of, ranges = str(at(2800 - 17)), {"short": 1, "day": 24, "all": 40}
    sums = hours.by_range(hours.hour_sums(rows, as_of, (24, 1, 40)), ranges)
    for name, length in ranges.items():
        own = sums.where(f"range = '{name}'")
        assert sorted(rows_of(hours.range_trend(own).drop("range"))) == sorted(rows_of(rollups.hourly_trend(rows, as_of, length)))
        assert sorted(rows_of(hours.range_heatmap(own).drop("range"))) == sorted(rows_of(rollups.region_heatmap(rows, as_of, length)))
        assert rows_of(hours.range_peak_shares(own))[0][1:] == rows_of(rollups.peak_valley(rows, as_of, length))[0][2:]


def test_snapshot_panels_equal_the_single_reports(spark, tables_dir):
    t, root, as_of = CampusTables(spark, tables_dir), tempfile.mkdtemp(prefix="run-", dir="/tmp"), "2025-04-20 10:30:00"
    found = {r["range"]: r for r in snapshot.dashboard_snapshot(spark, tables_dir, as_of, root).collect()}
    assert [found[name]["since"] for name in ("today", "week", "month")] == ["2025-04-19T10:30:00", "2025-04-13T10:30:00", "2025-03-21T10:30:00"]
    expected = {
        snapshot.TREND_PANEL: rollups.hourly_trend(t.readings, as_of, 168),
        snapshot.TOTALS_PANEL: rollups.building_totals(t.readings, t.buildings, as_of, 168),
        snapshot.HEATMAP_PANEL: rollups.region_heatmap(t.readings, as_of, 168),
    }
    for name, report in expected.items():
        panel = spark.read.parquet(f"{root}/{name}").where("range = 'week'").select(report.columns)
        assert sorted(rows_of(panel)) == sorted(rows_of(report))


def test_snapshot_without_readings(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for r in snapshot.dashboard_snapshot(spark, tables_dir, "2031-01-01", root).collect():
        assert (r["readings"], r["total_energy"], r["carbon"], r["peak_ratio"], r["valley_ratio"]) == ("0", 0, 0, 0.0, 0.0) and r["alerts"] > 0


@pytest.mark.parametrize("job, sql", [
    (consumption.daily_consumption, consumption.DAILY_CONSUMPTION_SQL),
    (consumption.saving_report, consumption.SAVING_REPORT_SQL),
    (snapshot.dashboard_snapshot, snapshot.DASHBOARD_SNAPSHOT_SQL),
    (quality.building_scorecard, quality.BUILDING_SCORECARD_SQL),
    (health.meter_outages, health.METER_OUTAGES_SQL),
])
def test_tables_with_nulls_and_repeated_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck_for(odd_dir), sql)
