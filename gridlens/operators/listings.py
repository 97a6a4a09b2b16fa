"""Entity listings and latest-N views for the dashboard pages.

Top-N views are ``orderBy(...).limit(n)``, which Spark plans as a
TakeOrderedAndProject: every task keeps its own best n and only those reach
the final merge, so the table is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import labels
from gridlens.operators.filters import enabled_buildings, maybe_eq
from gridlens.operators.joins import lookup_join


def building_list(buildings: DataFrame) -> DataFrame:
    """Enabled buildings with their main attributes, by building_id."""
    return (
        enabled_buildings(buildings)
        .select(
            "building_id",
            "building_name",
            "building_type",
            "region_id",
            "floor_count",
            F.coalesce("build_area", F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("build_area"),
            "max_occupancy",
        )
        .orderBy("building_id")
    )


def region_list(regions: DataFrame) -> DataFrame:
    return regions.select("region_id", "region_name", "campus_name", "longitude", "latitude").orderBy("region_id")


def meter_report(meters: DataFrame, buildings: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` meters by id, each with its building's name (null when unknown)."""
    first = meters.orderBy("meter_id").limit(n)
    names = buildings.select("building_id", "building_name")
    return (
        lookup_join(first, names, "building_id")
        .select("meter_id", "meter_name", "meter_type", "building_id", "building_name", "install_floor", "status")
        .orderBy("meter_id")
    )


def latest(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order``."""
    return df.orderBy(*order).limit(n)


def latest_readings(readings: DataFrame, n: int = 100) -> DataFrame:
    cols = ["id", "building_id", "meter_id", "value", "voltage", "current_val", "event_time"]
    return latest(readings.select(*cols), [F.desc("event_time"), F.desc("id")], n)


def latest_breakdown_rows(usage: DataFrame, n: int = 100) -> DataFrame:
    cols = ["id", "building_id", "sub_type", "value", "event_time"]
    return latest(usage.select(*cols), [F.desc("event_time"), F.desc("id")], n)


def latest_quality_logs(log: DataFrame, n: int = 50) -> DataFrame:
    cols = [
        "log_id",
        "check_time",
        "check_type",
        "target_table",
        F.coalesce("issue_count", F.lit(0)).cast("int").alias("issue_count"),
        "detail",
        "status",
    ]
    return latest(log.select(*cols), [F.desc("check_time"), F.desc("log_id")], n)


def alert_list(alerts: DataFrame, buildings: DataFrame, status: str | None = None, n: int = 100) -> DataFrame:
    """The ``n`` newest alerts (by alert_id), with building names falling back to the id."""
    newest = maybe_eq(alerts, "status", status).orderBy(F.desc("alert_id")).limit(n)
    names = buildings.select("building_id", "building_name")
    zero = F.lit(0).cast("decimal(12,4)")
    return (
        lookup_join(newest, names, "building_id")
        .select(
            "alert_id",
            "building_id",
            F.coalesce("building_name", "building_id").alias("building_name"),
            "severity",
            "message",
            F.coalesce("alert_value", zero).alias("alert_value"),
            F.coalesce("threshold", zero).alias("threshold"),
            "status",
            "triggered_at",
        )
        .orderBy(F.desc("alert_id"))
    )


def rule_report(rules: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every rule with its building's name, or ``global`` when it has none or it is unknown."""
    names = buildings.select("building_id", "building_name")
    return (
        lookup_join(rules, names, "building_id", "left")
        .select(
            "rule_id",
            "rule_name",
            "building_id",
            F.coalesce("building_name", F.lit("global")).alias("building_name"),
            "threshold_max",
            "severity",
            "enabled",
        )
        .orderBy("rule_id")
    )


def orphan_meters(meters: DataFrame, buildings: DataFrame) -> DataFrame:
    """Meters whose building is null or missing from the building table."""
    known = buildings.select("building_id")
    with_building = meters.filter(F.col("building_id").isNotNull())
    missing = with_building.join(known, "building_id", "left_anti")
    unassigned = meters.filter(F.col("building_id").isNull())
    return missing.unionByName(unassigned).select("meter_id", "meter_name", "building_id", "status")


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in ``order`` without moving them into one task.

    The rows are range-partitioned and sorted; each partition numbers its own
    rows and adds the count of all rows in earlier partitions (one small row
    per partition, broadcast).
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew on every run, so both uses below read one
    # stored copy with its partition ids.
    sorted_df = df.repartitionByRange(n_parts, *order).withColumn("__part", F.spark_partition_id()).checkpoint()
    local = sorted_df.withColumn(
        "__local", F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    )
    sizes = sorted_df.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.coalesce("__offset", F.lit(0)) + F.col("__local")).cast("bigint"))
        .drop("__part", "__local", "__offset")
        .orderBy(name)
    )


def _advice_columns(with_content: bool) -> list[Column | str]:
    cols: list[Column | str] = ["advice_id", "building_id", "title"]
    if with_content:
        cols.append("content")
    cols += ["priority", F.coalesce("estimated_save", F.lit(0).cast("decimal(8,2)")).cast("decimal(8,2)").alias("estimated_save")]
    return cols


def advice_by_priority(advice: DataFrame, building_id: str | None = None) -> DataFrame:
    """Advice ranked high, medium, low; unknown priorities (rank 0) come first."""
    rows = maybe_eq(advice, "building_id", building_id).select(
        *_advice_columns(False), labels.priority_rank("priority").alias("__rank")
    )
    ranked = with_position(rows, [F.col("__rank"), F.col("advice_id")]).drop("__rank")
    return ranked.select("position", "advice_id", "building_id", "title", "priority", "estimated_save")


def advice_by_text_priority(advice: DataFrame, building_id: str | None = None) -> DataFrame:
    """Advice by priority text descending ignoring case, nulls last, then advice_id."""
    rows = maybe_eq(advice, "building_id", building_id).select(*_advice_columns(True))
    order = [F.lower("priority").desc_nulls_last(), F.col("advice_id")]
    ranked = with_position(rows, order)
    return ranked.select("position", "advice_id", "building_id", "title", "content", "priority", "estimated_save")


def recent_readings(readings: DataFrame, since_ts: Column) -> DataFrame:
    cols = ["id", "building_id", "region_id", "meter_id", "value", "voltage", "current_val", "event_time"]
    return readings.filter(F.col("event_time") >= since_ts).select(*cols).orderBy("event_time", "id")
