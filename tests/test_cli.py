"""The command-line runner lists the jobs and runs one with its options."""

from __future__ import annotations

from gridlens.__main__ import jobs, main
from gridlens.streaming.live import topic_status
from tests.conftest import data_root


def test_run_writes_the_result(spark, tmp_path):
    out = tmp_path / "trend"
    tables = f"{data_root()}/sf0.001"
    code = main(["run", "hourly_trend", "--tables", tables, "--as-of", "2025-05-01 00:00:00", "--building", "B000001", "--out", str(out)])
    assert code == 0
    rows = spark.read.parquet(str(out)).collect()
    assert rows and {r["building_id"] for r in rows} == {"B000001"}


def test_live_jobs_on_landed_messages(spark, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("building_info", "alert_rule_conf", "sensor_messages"):
        (tables / f"{name}.parquet").symlink_to(f"{data_root()}/sf0.001/{name}.parquet")
    landed = tmp_path / "landed"
    spark.read.parquet(f"{tables}/sensor_messages.parquet").limit(50).write.parquet(str(landed))
    assert main(["live", "--tables", str(tables), "--source", str(landed)]) == 0
    assert topic_status(spark, str(tables)).agg({"messages": "sum"}).first()[0] == spark.read.parquet(str(landed)).select("kafka_partition", "kafka_offset").distinct().count()
