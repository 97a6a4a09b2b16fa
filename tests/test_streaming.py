"""Streams give the batch answer however the input is cut into batches and restarted.

The readings (and messages) are laid out as several files in arrival order;
each trigger takes one file.  The job is run on the first files, stopped, and
run again after the remaining files land, with the same checkpoint.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from gridlens.streaming import alerts as stream_alerts
from gridlens.streaming import ingest as stream_ingest
from gridlens.streaming import live, state_tables
from tests.conftest import TABLES, assert_matches_sql, data_root, duck_for

PIECES = 5


def _lay_out(spark, source_dir: str, target_dir: str, table: str, order: str, pieces: list[int]) -> None:
    """Append the given id-ordered slices of ``table`` as separate files, oldest first."""
    df = spark.read.parquet(f"{source_dir}/{table}.parquet")
    bounds = df.selectExpr(f"percentile_approx({order}, array(0.2, 0.4, 0.6, 0.8)) as q").first()["q"]
    edges = [None, *bounds, None]
    for i in pieces:
        lo, hi = edges[i], edges[i + 1]
        part = df
        if lo is not None:
            part = part.filter(F.col(order) > F.lit(lo))
        if hi is not None:
            part = part.filter(F.col(order) <= F.lit(hi))
        part.orderBy(order).coalesce(1).write.mode("append").parquet(f"{target_dir}/{table}.parquet")
        time.sleep(1.1)


@pytest.fixture()
def staged(spark):
    """A tables folder whose readings and messages arrive as files; other tables link to the originals."""
    source = f"{data_root()}/sf0.001"
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        if name not in ("energy_readings", "sensor_messages"):
            os.symlink(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    return source, target


def _first_then_rest(spark, staged, job, table, order, **kwargs):
    source, target = staged
    _lay_out(spark, source, target, table, order, [0, 1, 2])
    job(spark, target, **kwargs).collect()
    _lay_out(spark, source, target, table, order, [3, 4])
    return target, job(spark, target, **kwargs)


def test_topic_alerts_across_batches_and_restart(spark, staged):
    def job(s, d):
        return stream_alerts.topic_alerts(s, d, max_files_per_trigger=1)

    target, df = _first_then_rest(spark, staged, job, "sensor_messages", "kafka_ts")
    con = duck_for(target)
    assert_matches_sql(df, con, stream_alerts.TOPIC_ALERTS_SQL)
    limits = df.filter("kind = 'threshold'").select("kafka_partition", "kafka_offset")
    expected = stream_ingest.stream_threshold_alerts(spark, target).select("kafka_partition", "kafka_offset")
    assert sorted(limits.collect()) == sorted(expected.collect())


def test_hourly_state_across_batches_and_restart(spark, staged):
    def job(s, d):
        return state_tables.stream_hourly(s, d, max_files_per_trigger=1)

    target, df = _first_then_rest(spark, staged, job, "energy_readings", "id")
    assert_matches_sql(df, duck_for(target), state_tables.STREAM_HOURLY_SQL)


def test_dedup_across_batches_and_restart(spark, staged):
    def job(s, d):
        return state_tables.stream_dedup(s, d, max_files_per_trigger=1)

    target, df = _first_then_rest(spark, staged, job, "energy_readings", "id")
    assert_matches_sql(df, duck_for(target), state_tables.STREAM_DEDUP_SQL)


def test_alert_feed_resumes_without_repeats(spark, staged):
    source, target = staged
    os.unlink(f"{target}/alert_history.parquet")
    _lay_out(spark, source, target, "alert_history", "alert_id", [0, 1])
    first = state_tables.alert_feed(spark, target, last_id=5).count()
    _lay_out(spark, source, target, "alert_history", "alert_id", [2, 3, 4])
    df = state_tables.alert_feed(spark, target, last_id=5)
    ids = [r["alert_id"] for r in df.collect()]
    assert len(ids) == len(set(ids)) and first < len(ids)
    assert_matches_sql(df, duck_for(target), state_tables.ALERT_FEED_SQL.replace("alert_id > 0", "alert_id > 5"))


def test_live_jobs_across_batches_and_restart(spark, staged):
    def job(s, d, **kwargs):
        return live.run_live_jobs(s, d, max_files_per_trigger=1)

    target, df = _first_then_rest(spark, staged, job, "sensor_messages", "kafka_ts")
    found = df.collect()
    assert_matches_sql(df, duck_for(target), live.RUN_LIVE_JOBS_SQL)
    assert sum(r["alerts"] for r in found) > 0
    assert sorted(live.run_live_jobs(spark, target).collect()) == sorted(found)


def test_status_across_batches_and_restart(spark, staged):
    def job(s, d):
        return state_tables.live_building_status(s, d, max_files_per_trigger=1)

    target, df = _first_then_rest(spark, staged, job, "energy_readings", "id")
    assert_matches_sql(df, duck_for(target), state_tables.LIVE_BUILDING_STATUS_SQL)
