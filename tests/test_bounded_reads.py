"""Files are read once, and the streams keep no payload that they do not need."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gridlens.sources import files
from gridlens.streaming import alerts, ingest

# Made up for these tests.
READING = {"event_time": "2025-03-01T00:00:02Z", "building_id": "B1", "region_id": "R1", "meter_id": "M1", "value": 10.25}
MESSAGES = [(0, 0, json.dumps(READING)), (0, 1, json.dumps(READING | {"value": "7"})), (0, 2, "no json")]


def _messages(spark):
    rows = spark.createDataFrame(MESSAGES, "kafka_partition int, kafka_offset long, payload string")
    return rows.withColumn("kafka_ts", F.lit("2025-03-01 00:00:03").cast("timestamp"))


def test_number_values_are_not_read_again(spark, tmp_path):
    records = [{"id": i, "building_id": "B1", "meter_id": "M1", "value": i / 4, "event_time": "2025-03-01T00:00:00Z"} for i in range(5000)]
    records += [records[0] | {"id": -1, "value": None}, records[0] | {"id": -2, "value": "2.5"}, records[0] | {"id": -3, "value": "x"}]
    path = tmp_path / "records.json"
    path.write_text(json.dumps(records))
    read = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get("file")
    before = read.getLong("bytesRead")
    found = {r["id"]: r["value"] for r in files.read_json_readings(spark, str(path)).collect()}
    assert read.getLong("bytesRead") - before < 4 * path.stat().st_size
    assert len(found) == 5002 and found[-1] is None and float(found[-2]) == 2.5 and float(found[4999]) == 1249.75


def test_ingest_keeps_the_payload_of_rejects_only(spark, tmp_path, monkeypatch):
    kept = []
    results = ingest._results
    monkeypatch.setattr(ingest, "_results", lambda validated, buildings: kept.extend(validated.select("kafka_offset", "payload").collect()) or results(validated, buildings))
    buildings = spark.createDataFrame([("B1", "office")], "building_id string, building_type string")
    ingest.ingest_batch(_messages(spark), 0, buildings, str(tmp_path))
    assert sorted(map(tuple, kept)) == [(0, None), (1, None), (2, "no json")]
    assert [r["payload"] for r in ingest.written(spark, str(tmp_path), "rejected").collect()] == ["no json"]


def test_topic_alerts_keep_no_payload(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(alerts, "alert_batch", lambda readings, *rest: kept.append((readings.columns, readings.count())))
    _messages(spark).write.parquet(f"{tmp_path}/topic")
    stream = spark.readStream.schema(spark.read.parquet(f"{tmp_path}/topic").schema).parquet(f"{tmp_path}/topic")
    buildings = spark.createDataFrame([("B1", "office")], "building_id string, building_type string")
    alerts.start_topic_alerts(stream, buildings, None, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert [count for _, count in kept] == [2]
    assert set(kept[0][0]) == {"kafka_partition", "kafka_offset", "kafka_ts", "building_id", "meter_id", "value", "event_time"}
