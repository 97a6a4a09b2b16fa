"""Late messages, empty results, ties and stray values: small invented rows with known answers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gridlens.operators import anomaly, listings
from gridlens.plans import daily
from gridlens.sources import files, sinks
from gridlens.streaming import ingest

DAY = dt.datetime(2025, 4, 20, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    """Made-up topic rows from (partition, offset, days after DAY, payload or None for a valid one)."""
    good = {"event_time": "2025-04-20T10:00:00", "building_id": "B1", "region_id": "R1", "meter_id": "M1", "energy_type": "electricity", "data_type": "realtime", "value": 5, "unit": "kW", "voltage": 220, "current": 1}
    data = [(p, o, DAY + dt.timedelta(days=d), "t", json.dumps(good) if text is None else text) for p, o, d, text in rows]
    return spark.createDataFrame(data, "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, payload string")


@pytest.fixture
def buildings(spark):
    return spark.createDataFrame([("B1", "Library", "library", "R1", 1)], "building_id string, building_name string, building_type string, region_id string, status int")


def test_messages_days_behind_are_stored_once(spark, buildings, tmp_path):
    first = _messages(spark, [(0, i, 5, None) for i in range(5)] + [(0, 0, 5, None)])
    late = _messages(spark, [(1, i, 0, None) for i in range(7)] + [(1, 7, 0, "{"), (0, 3, 5, None)])
    for _ in range(2):  # the second pass repeats both batches
        for batch_id, batch in enumerate((first, late)):
            ingest.ingest_batch(batch, batch_id, buildings, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 12
    assert spark.read.parquet(f"{tmp_path}/usage").count() == 36
    assert [r["reason"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()] == ["not_json"]


def test_positions_have_no_gap(spark):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_003).alias("advice_id")).repartition(7)
    found = listings.with_position(rows, [F.col("advice_id")])
    ordered = [r["position"] for r in found.orderBy("advice_id").select("position").collect()]
    assert ordered == list(range(1, 200_001))


def test_constant_windows_are_not_flagged(spark):
    rows = [(i, m, "B", DAY + dt.timedelta(minutes=i), v) for m, v in (("M1", 0.10), ("M2", 5.55)) for i in range(15)]
    rows.append((99, "M1", "B", DAY + dt.timedelta(minutes=99), 9.0))
    cleaned = spark.createDataFrame(rows, "id long, meter_id string, building_id string, event_time timestamp, value double")
    assert [r["id"] for r in anomaly.rolling_anomalies(cleaned).collect()] == [99]


READING = "id long, building_id string, region_id string, meter_id string, energy_type string, data_type string, value decimal(12,2), voltage decimal(6,1), current_val decimal(6,2), event_time timestamp, created_at timestamp"


def test_daily_table_follows_the_readings(spark, tmp_path):
    def readings(days):
        rows = [(i, "B1", "R1", "M1", "electricity", "realtime", None, None, None, DAY + dt.timedelta(days=d), DAY) for i, d in enumerate(days)]
        spark.createDataFrame(rows, READING).withColumn("value", F.lit(3).cast("decimal(12,2)")).write.mode("overwrite").parquet(f"{tmp_path}/energy_readings.parquet")

    out = str(tmp_path / "summary")
    readings([0, 1])
    assert daily.daily_rollup_upsert(spark, str(tmp_path), "2025-04-25", out).count() == 0
    assert daily.daily_rollup_all(spark, str(tmp_path), out).count() == 2
    readings([1])
    assert daily.daily_rollup_upsert(spark, str(tmp_path), "2025-04-20", out).count() == 0
    assert daily.daily_rollup_all(spark, str(tmp_path), out).count() == 1


def test_records_with_a_text_as_value_are_dropped(spark, tmp_path):
    # Made-up records: a number, a gap, and a text that is no number.
    records = [{"id": i, "building_id": "B1", "meter_id": "M1", "value": v, "event_time": "2025-04-20T10:00:00"} for i, v in enumerate((1.5, None, "abc"))]
    (tmp_path / "records.json").write_text(json.dumps(records, indent=1))
    found = files.read_json_readings(spark, str(tmp_path / "records.json")).orderBy("id").collect()
    assert [(r["id"], r["value"] is None) for r in found] == [(0, False), (1, True)]


def test_replacing_a_partition_with_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2025-05-01 00:00:00")], "n int, window_end string")
    for df, expected in ((rows, 1), (rows.limit(0), 0)):
        sinks.replace_partition(df, str(tmp_path / "t"), "window_end", "2025-05-01 00:00:00")
        assert sinks.read_back(spark, str(tmp_path / "t"), rows.schema).where("window_end = '2025-05-01 00:00:00'").count() == expected
