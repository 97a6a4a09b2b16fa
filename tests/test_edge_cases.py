"""Corner cases on small hand-built frames: the rules the reports and jobs rely on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from gridlens.operators import anomaly, breakdown, cleaning, periods, rollups

READING_SCHEMA = (
    "id bigint, building_id string, region_id string, meter_id string, energy_type string, "
    "value decimal(12,2), voltage decimal(6,1), current_val decimal(6,2), event_time timestamp"
)
T0 = dt.datetime(2025, 4, 1, 0, 0, 0)


def readings(spark, rows):
    """rows: (id, building, meter, value or None, minutes after T0)."""
    data = [
        (i, b, "R01", m, "electricity", None if v is None else Decimal(str(v)), None, None, T0 + dt.timedelta(minutes=t))
        for i, b, m, v, t in rows
    ]
    return spark.createDataFrame(data, READING_SCHEMA)


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_interpolation_example(spark):
    df = readings(spark, [(1, "B1", "M1", None, 0), (2, "B1", "M1", None, 1), (3, "B1", "M1", 10, 2),
                          (4, "B1", "M1", None, 3), (5, "B1", "M1", 20, 4), (6, "B1", "M1", None, 5)])
    expected = {1: 15.0, 2: 15.0, 3: 10.0, 4: 15.0, 5: 20.0, 6: 20.0}
    assert by_id(cleaning.interpolate_gaps(df), "value") == expected
    # The same answer when the meter is cut into chunks of two rows.
    assert by_id(cleaning.interpolate_gaps(df, rows_per_chunk=2), "value") == expected


def test_interpolation_is_positional_and_meter_without_values_stays_null(spark):
    df = readings(spark, [(1, "B1", "M1", 0, 0), (2, "B1", "M1", None, 1), (3, "B1", "M1", None, 50),
                          (4, "B1", "M1", 30, 51), (5, "B1", "M2", None, 0), (6, "B1", None, 5, 0)])
    out = by_id(cleaning.interpolate_gaps(df), "value")
    assert out == {1: 0.0, 2: 10.0, 3: 20.0, 4: 30.0, 5: None}


def test_sigma_rules(spark):
    rows = [(1, "B1", "M1", 5, 0), (2, "B1", "M1", 5, 1), (3, "B1", "M1", None, 2), (4, "B1", "M2", 7, 0)]
    rows += [(10 + i, "B1", "M3", 10, i) for i in range(20)] + [(40, "B1", "M3", 1000, 30)]
    kept = set(by_id(cleaning.sigma_filter(readings(spark, rows)), "value"))
    assert {1, 2, 3} <= kept  # deviation 0 keeps the meter's rows, the null one too
    assert 4 not in kept  # a single value has no deviation: the meter is dropped
    assert 40 not in kept and 10 in kept  # the outlier goes, the rest stays
    chunked = set(by_id(cleaning.sigma_filter(readings(spark, rows), rows_per_chunk=3), "value"))
    assert chunked == kept


def test_dedup_keeps_smallest_id_and_is_idempotent(spark):
    df = readings(spark, [(5, "B1", "M1", 1, 0), (3, "B1", "M1", 2, 0), (4, "B1", "M1", 1, 1), (6, "B1", None, 1, 0)])
    once = cleaning.dedup_first(df)
    assert sorted(r["id"] for r in once.collect()) == [3, 4]
    assert sorted(r["id"] for r in cleaning.dedup_first(once).collect()) == [3, 4]


def test_clean_pipeline_same_with_and_without_chunks(spark):
    rows = [(i, "B1", "M1" if i % 3 else "M2", None if i % 7 == 0 else 100 + (i % 5), i // 2) for i in range(1, 200)]
    rows += [(500, "B1", "M1", 100, 3)]  # a repeated (meter, time) with a larger id
    df = readings(spark, rows)
    plain = sorted(map(tuple, cleaning.clean_readings(df).select("id", "value").collect()))
    chunked = sorted(map(tuple, cleaning.clean_readings(df, rows_per_chunk=7).select("id", "value").collect()))
    assert plain == chunked
    assert 500 not in {r[0] for r in plain}


def test_rolling_band_needs_three_values_and_constant_window_never_flags(spark):
    # Eleven tens then 100: window mean 17.5, sample sd 25.98, threshold 82.45.
    rows = [(i, "B1", "M1", 10, i) for i in range(1, 12)] + [(12, "B1", "M1", 100, 12)]
    df = readings(spark, rows).withColumn("value", F.col("value").cast("double"))
    flagged = anomaly.rolling_anomalies(df).collect()
    assert [r["id"] for r in flagged] == [12]
    assert abs(flagged[0]["threshold"] - 82.452) < 0.001
    # Five tens then 100: the 100 itself widens the band (threshold 116.9), no flag.
    short = readings(spark, rows[:5] + [(12, "B1", "M1", 100, 12)]).withColumn("value", F.col("value").cast("double"))
    assert anomaly.rolling_anomalies(short).count() == 0
    two = readings(spark, [(1, "B1", "M1", 1, 0), (2, "B1", "M1", 100, 1)]).withColumn("value", F.col("value").cast("double"))
    assert anomaly.rolling_anomalies(two).count() == 0


RULES_SCHEMA = "rule_id bigint, rule_name string, energy_type string, building_id string, threshold_max decimal(12,4), severity string, enabled int"


def test_usage_split_rounds_half_away(spark):
    df = readings(spark, [(1, "B1", "M1", 1.25, 0), (2, "B2", "M1", 1.00, 0), (3, "B9", "M1", None, 0)])
    buildings = spark.createDataFrame([("B1", "teaching"), ("B2", " library")], "building_id string, building_type string")
    got = {(r["id"], r["sub_type"]): r["value"] for r in breakdown.usage_breakdown(df, buildings).collect()}
    assert got[(1, "lighting")] == Decimal("0.44")  # 1.25 * 0.35 = 0.4375
    assert got[(1, "ac")] == Decimal("0.56")  # 1.25 * 0.45 = 0.5625
    assert got[(2, "lighting")] == Decimal("0.33")  # " library" is not a known type
    assert got[(3, "outlet")] is None
    assert len(got) == 9


def test_positional_periods(spark):
    days = [("B1", dt.date(2025, 4, d), Decimal(v)) for d, v in [(1, "10"), (3, "20"), (9, "40")]]
    days += [("B2", dt.date(2025, 4, 1), Decimal("5"))]
    daily = spark.createDataFrame(days, "building_id string, day date, total decimal(22,2)")
    got = {r["building_id"]: r for r in periods.positional_periods(daily, ["building_id"]).collect()}
    b1 = got["B1"]
    assert (b1["today"], b1["yesterday"], b1["this_week"], b1["last_week"]) == (40, 20, 70, 0)
    assert b1["day_change_pct"] == 100.0 and b1["week_change_pct"] is None and b1["days"] == 3
    b2 = got["B2"]
    assert (b2["today"], b2["yesterday"], b2["days"]) == (0, 0, 1) and b2["day_change_pct"] is None


def test_mean_rounds_half_away_from_zero(spark):
    df = readings(spark, [(1, "B1", "M1", 1.00, 0), (2, "B1", "M1", 1.01, 1)])
    row = rollups.hourly_trend(df, "2025-04-01 12:00:00").collect()[0]
    assert row["avg_value"] == 1.01 and row["hour_bucket"] == "2025-04-01 00:00"


def test_wide_heatmap_round_trips_the_long_form(spark, tables_dir):
    from gridlens.catalog import CampusTables

    readings = CampusTables(spark, tables_dir).readings
    as_of = "2025-05-01 00:00:00"
    long = {(r["region_id"], r["building_id"]): r["avg_value"] for r in rollups.region_heatmap(readings, as_of).collect()}
    wide = rollups.region_heatmap_wide(readings, as_of)
    cells = {(row["region_id"], b): load for row in wide.collect() for b, load in row["loads"].items()}
    assert cells == long


def test_dedup_of_a_hot_copy_group_combines_before_the_shuffle(spark):
    import io
    from contextlib import redirect_stdout

    copies = [(1000 + i, "B1", "M1", 5, 0) for i in range(3000)] + [(7, "B1", "M1", 6, 0), (8, "B1", "M1", 1, 1)]
    df = readings(spark, copies).repartition(8)
    kept = cleaning.dedup_first(df)
    assert sorted((r["id"], r["value"]) for r in kept.collect()) == [(7, Decimal("6.00")), (8, Decimal("1.00"))]
    out = io.StringIO()
    with redirect_stdout(out):
        kept.explain()
    plan = out.getvalue()
    exchange = plan.index("Exchange hashpartitioning(meter_id")
    assert "partial_min_by" in plan[exchange:]
