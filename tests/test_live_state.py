"""What streams keep between batches: empty tables, backfills, late rows and the size of the state.  All rows are made up."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from gridlens.streaming import alerts, ingest, live, state_tables

DAY = dt.datetime(2025, 4, 20, tzinfo=dt.timezone.utc)
BUILDINGS = "building_id string, building_name string, building_type string, region_id string, status int"
RULES = "rule_id long, building_id string, threshold_max decimal(12,4), severity string, duration_sec int, enabled int"
READINGS = state_tables.DEDUP_SCHEMA.replace(", event_date date, batch_id long", "")
MESSAGES = "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, payload string"


def _message(offset, hours, building="B1", value=5.0, partition=0):
    payload = {"event_time": f"2025-04-{20 + hours // 24:02d}T{hours % 24:02d}:00:00", "building_id": building, "region_id": "R1", "meter_id": "M1", "value": value}
    return partition, offset, DAY + dt.timedelta(hours=hours), "t", json.dumps(payload)


@pytest.fixture
def campus(spark, tmp_path):
    """Write small tables into a folder; tables that are not given are empty."""

    def write(mode="overwrite", messages=None, readings=None, buildings=(("B1", "Library", "library", "R1", 1), ("B2", "Gym", "gym", "R1", 0))):
        for name, rows, schema in (("sensor_messages", messages, MESSAGES), ("energy_readings", readings, READINGS), ("building_info", buildings, BUILDINGS), ("alert_rule_conf", (), RULES)):
            if rows is not None or not os.path.exists(f"{tmp_path}/{name}.parquet"):
                spark.createDataFrame(list(rows or ()), schema).coalesce(1).write.mode(mode).parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_streams_over_empty_tables(spark, campus):
    folder = campus()
    for job in (ingest.ingest_messages, ingest.stream_breakdown, ingest.stream_rejected, ingest.stream_threshold_alerts, ingest.backfill_ingest, alerts.topic_alerts, alerts.stream_alerts, live.run_live_jobs, state_tables.stream_hourly, state_tables.stream_dedup):
        assert job(spark, folder).collect() == [], job
    assert [tuple(r) for r in state_tables.live_building_status(spark, folder).collect()] == [("B1", "Library", 0.0, "normal")]


def test_ingest_of_rejected_messages_alone(spark, campus):
    folder = campus(messages=[_message(0, 1, "nowhere"), _message(1, 2, "nowhere")])
    assert ingest.ingest_messages(spark, folder).collect() == [] == ingest.stream_breakdown(spark, folder).collect()
    assert [tuple(r) for r in live.run_live_jobs(spark, folder).collect()] == [(0, 2, 0, 2, 0, 0, 1)]


def test_backfill_repairs_the_tables_of_the_ingest(spark, campus):
    folder = campus(messages=[_message(i, i) for i in range(30)])

    def state():
        tables = [ingest.ingest_messages(spark, folder), ingest.stream_breakdown(spark, folder), ingest.stream_rejected(spark, folder)]
        return [sorted(r["kafka_offset"] for r in table.select("kafka_offset").distinct().collect()) for table in tables] + [tables[1].count()]

    everything = list(range(30))
    assert state() == [everything, everything, [], 90]
    part = {"start": "2025-04-20 10:00:00", "end": "2025-04-21 02:00:00"}
    campus(buildings=[("B9", "Other", None, "R1", 1)])  # no building is known any more
    for _ in range(2):
        assert ingest.backfill_ingest(spark, folder, **part).collect() == []
        rest = [*range(10), *range(26, 30)]
        assert state() == [rest, rest, list(range(10, 26)), 3 * 14]
    assert ingest.backfill_ingest(spark, folder).collect() == []
    assert state() == [[], [], everything, 0]
    campus(buildings=[("B1", "Library", "library", "R1", 1)])
    assert ingest.backfill_ingest(spark, folder, **part).count() == 16
    assert state()[:2] == [list(range(10, 26))] * 2
    assert ingest.backfill_ingest(spark, folder, "2030-01-01 00:00:00").collect() == []
    assert ingest.backfill_ingest(spark, folder).count() == 30 and state() == [everything, everything, [], 90]


def test_stream_skips_backfilled_messages(spark, campus):
    folder = campus(messages=[_message(i, i) for i in range(5)])
    assert ingest.backfill_ingest(spark, folder).count() == 5
    assert ingest.ingest_messages(spark, folder).count() == 5


def _files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_state_stays_level_over_many_batches(spark, campus, tmp_path):
    buildings = spark.createDataFrame([("B1", "Library", "library", "R1", 1)], BUILDINGS)
    sizes, out = [], str(tmp_path / "out")
    for batch_id in range(20):
        # New offsets, the previous batch once more, and one message from the first partition that was left out at first.
        rows = [_message(i, 1) for i in range(10 * batch_id - 10, 10 * batch_id + 10) if i > 0] + [_message(99 - batch_id, 1, partition=1)]
        ingest.ingest_batch(spark.createDataFrame(rows, MESSAGES), batch_id, buildings, out)
        values = [(i, "B1", "R1", "M1", None, None, None, None, None, DAY + dt.timedelta(hours=batch_id % 3, minutes=i), DAY) for i in range(6)]
        batch = spark.createDataFrame(values, READINGS).withColumn("value", (F.col("id") + batch_id).cast("decimal(12,2)"))
        for attempt in range(1 + (batch_id % 5 == 4)):  # some batches run twice
            state_tables.add_to_hours(batch, batch_id, f"{out}/hourly")
            state_tables.refresh_status(batch, batch_id, buildings, f"{out}/status")
        sizes.append((spark.read.parquet(f"{out}/seen/{batch_id % 2}").count(), _files(f"{out}/hourly"), _files(f"{out}/status")))
    assert ingest.written(spark, out, "readings").count() == 199 + 20
    assert sizes[-1][0] == 2 and max(sizes[10:]) <= max(sizes[2:10])
    hours = {r["hour_start"].hour: (float(r["total"]), r["reading_count"]) for r in state_tables.current_hourly(spark.read.schema(state_tables.HOURLY_SCHEMA).parquet(f"{out}/hourly")).collect()}
    expected = {h: (sum(6 * b + 15 for b in range(h, 20, 3)), 6 * len(range(h, 20, 3))) for h in range(3)}
    assert sorted(hours.values()) == sorted((float(total), n) for total, n in expected.values())
    # The latest hour has batches 2, 5, ...; earlier hours leave the board.
    total, n = expected[2]
    assert spark.read.parquet(f"{out}/status/status").first()["current_value"] == round(total / n, 2)
