"""Data-quality checks: recent data present, meters pointing at real buildings, freshness.

Each check is one aggregate that yields a single log row (check_type,
target_table, issue_count, status, detail JSON).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.catalog import ts_lit
from gridlens.functions.timefmt import since
from gridlens.operators.listings import orphan_meters

FRESHNESS_LIMIT_SECONDS = 300
LOG_COLUMNS = ["check_type", "target_table", "issue_count", "status", "detail"]


def _row(df: DataFrame, check: str, table: str, issues: Column, status: Column, detail: Column) -> DataFrame:
    return df.select(
        F.lit(check).alias("check_type"),
        F.lit(table).alias("target_table"),
        issues.cast("int").alias("issue_count"),
        status.alias("status"),
        detail.alias("detail"),
    )


def check_missing(readings: DataFrame, as_of, hours: int = 1) -> DataFrame:
    """Pass when the last hour holds at least one reading, else fail with one issue."""
    n = readings.agg(F.count_if(F.col("event_time") >= since(as_of, hours=hours)).alias("n"))
    ok = F.col("n") > 0
    return _row(
        n,
        "missing_check",
        "energy_record",
        F.when(ok, 0).otherwise(1),
        F.when(ok, "pass").otherwise("fail"),
        F.to_json(F.struct(F.col("n").cast("bigint").alias("recent_readings"))),
    )


def check_consistency(meters: DataFrame, buildings: DataFrame) -> DataFrame:
    """Orphan meters (null or unknown building): pass when none, else warn with their count."""
    n = orphan_meters(meters, buildings).agg(F.count(F.lit(1)).alias("n"))
    return _row(
        n,
        "consistency_check",
        "meter",
        F.col("n"),
        F.when(F.col("n") == 0, "pass").otherwise("warn"),
        F.to_json(F.struct(F.col("n").cast("bigint").alias("orphan_meters"))),
    )


def check_delay(readings: DataFrame, as_of, limit_seconds: int = FRESHNESS_LIMIT_SECONDS) -> DataFrame:
    """Seconds from the latest reading to as_of: pass under the limit, else warn; no data fails."""
    latest = readings.agg(F.max("event_time").alias("latest"))
    micros = F.unix_micros(ts_lit(as_of)) - F.unix_micros(F.col("latest"))
    fresh = micros < F.lit(limit_seconds * 1_000_000)
    return _row(
        latest,
        "delay_check",
        "energy_record",
        F.when(F.col("latest").isNull(), 1).when(fresh, 0).otherwise(1),
        F.when(F.col("latest").isNull(), "fail").when(fresh, "pass").otherwise("warn"),
        F.to_json(F.struct(F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"))),
    )


def quality_checks(readings: DataFrame, meters: DataFrame, buildings: DataFrame, as_of) -> DataFrame:
    """The three checks as three log rows."""
    return (
        check_missing(readings, as_of)
        .unionByName(check_consistency(meters, buildings))
        .unionByName(check_delay(readings, as_of))
    )
