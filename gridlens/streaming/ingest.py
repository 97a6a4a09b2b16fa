"""Streaming ingest of the raw meter topic, and its stateless alert path.

``start_ingest`` reads messages (Kafka or landed files) and, for every
micro-batch, drops copies of (partition, offset) seen before and writes accepted
readings (partitioned by event date), three usage rows per reading, and the
rejected messages with their reason.  ``start_threshold_alerts`` is the fast
path of the alert engine on the same topic: limit breaches only, stateless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, ts_lit
from gridlens.operators import alerts, breakdown
from gridlens.plans import alerting as alerting_plans
from gridlens.plans import ingest as ingest_plans
from gridlens.sources import messages as msg
from gridlens.sources import sinks
from gridlens.streaming.common import await_end, job_root, keep_state, previous_state, run_to_end, start, table_stream, write_batch

SEEN_SCHEMA = "kafka_partition int, block long, first long, last long"
BLOCK_OFFSETS = 1 << 20  # seen offsets are kept as ranges inside blocks of this length

READINGS_SCHEMA = (
    "kafka_partition int, kafka_offset long, building_id string, region_id string, meter_id string, energy_type string, data_type string, "
    "value decimal(12,2), voltage decimal(6,1), current_val decimal(6,2), event_time timestamp, kafka_ts timestamp, event_date date, batch_id long"
)
USAGE_SCHEMA = (
    "kafka_partition int, kafka_offset long, kafka_ts timestamp, building_id string, sub_type string, value decimal(12,2), "
    "event_time timestamp, event_date date, batch_id long"
)
REJECTED_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, reason string, payload string, batch_id long"


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Join ranges of offsets that touch or overlap."""
    order = Window.partitionBy("kafka_partition", "block").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.coalesce((F.col("first") > before + 1).cast("int"), F.lit(1)))
    numbered = opened.withColumn("nth", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("kafka_partition", "block", "nth").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("nth")


def _as_ranges(messages: DataFrame) -> DataFrame:
    offset = F.col("kafka_offset")
    return messages.select("kafka_partition", F.floor(offset / BLOCK_OFFSETS).alias("block"), offset.alias("first"), offset.alias("last"))


def new_messages(batch: DataFrame, batch_id: int, out_root: str) -> DataFrame:
    """The messages of a micro-batch that no earlier one held, one row per (partition, offset).

    However late a message is, it is new until its offset has been seen.  Seen
    offsets are kept as ranges: about one row for a million messages.
    """
    spark = batch.sparkSession
    seen = previous_state(spark, f"{out_root}/seen", batch_id, SEEN_SCHEMA)
    known = seen.union(sinks.read_back(spark, f"{out_root}/backfilled", SEEN_SCHEMA)).toDF("p", "b", "first", "last")
    distinct = batch.dropDuplicates(["kafka_partition", "kafka_offset"])
    same_block = (F.col("kafka_partition") == F.col("p")) & (F.floor(F.col("kafka_offset") / BLOCK_OFFSETS) == F.col("b"))
    fresh = distinct.join(known, same_block & F.col("kafka_offset").between(F.col("first"), F.col("last")), "left_anti").checkpoint()
    keep_state(_joined_ranges(seen.union(_as_ranges(fresh))), f"{out_root}/seen", batch_id)
    return fresh


def _results(validated: DataFrame, buildings: DataFrame) -> dict[str, DataFrame]:
    """The rows that validated messages add to each table."""
    good = validated.filter(F.col("reason").isNull()).select(*msg.READING_COLUMNS, "kafka_ts", F.to_date("event_time").alias("event_date"))
    usage = breakdown.explode_usage(good, buildings, ["kafka_partition", "kafka_offset", "kafka_ts"])
    return {"readings": good, "usage": usage.withColumn("event_date", F.to_date("event_time")), "rejected": msg.rejected(validated)}


TABLES = {"readings": READINGS_SCHEMA, "usage": USAGE_SCHEMA, "rejected": REJECTED_SCHEMA}


def ingest_batch(batch: DataFrame, batch_id: int, buildings: DataFrame, out_root: str) -> None:
    """Validate the new messages of a micro-batch and write their readings, usage rows and rejects."""
    validated = msg.validate_messages(new_messages(batch, batch_id, out_root), buildings)
    # Only rejects keep their payload, which is most of a message.
    validated = validated.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))).persist()
    try:
        for name, rows in _results(validated, buildings).items():
            write_batch(rows, f"{out_root}/{name}", batch_id, ["event_date"] if "event_date" in rows.columns else None)
    finally:
        validated.unpersist()


def start_ingest(
    messages: DataFrame,
    buildings: DataFrame,
    out_root: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Start the ingest query (``trigger`` e.g. ``{"processingTime": "1 second"}``)."""
    writer = messages.writeStream.foreachBatch(
        lambda df, bid: ingest_batch(df, bid, buildings, out_root)
    )
    return start(writer, checkpoint, trigger)


def ingest_root(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> str:
    """Folder of the ingest job over a tables folder: its tables lie in ``out``."""
    return job_root(spark, "ingest", tables_dir, state_root)


def _run_ingest(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> str:
    root = ingest_root(spark, tables_dir, state_root)
    messages = table_stream(spark, tables_dir, "sensor_messages")
    await_end(start_ingest(messages, CampusTables(spark, tables_dir).buildings, f"{root}/out", f"{root}/checkpoint"))
    return f"{root}/out"


def written(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A table of the ingest: readings, usage or rejected; empty if nothing was written yet."""
    return sinks.read_back(spark, f"{out_root}/{name}", TABLES[name])


def ingest_messages(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the ingest stream over the landed topic and return the accepted readings."""
    return written(spark, _run_ingest(spark, tables_dir, state_root), "readings").select(*msg.READING_COLUMNS)


def stream_breakdown(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the ingest stream and return the usage rows it wrote."""
    cols = ["kafka_partition", "kafka_offset", "building_id", "sub_type", "value", "event_time"]
    return written(spark, _run_ingest(spark, tables_dir, state_root), "usage").select(*cols)


def stream_rejected(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the ingest stream and return its dead-letter rows."""
    return written(spark, _run_ingest(spark, tables_dir, state_root), "rejected").select(*msg.REJECT_COLUMNS)


BACKFILL_BATCH = -1  # partition of backfilled rows beside those of the stream's batches


def _replace_rows(fresh: DataFrame, path: str, schema: str, replaced: Column) -> None:
    """Put fresh rows in the place of all rows that meet a condition, and keep the others.

    Only partitions with rows of either kind are written again.
    """
    spark = fresh.sparkSession
    parts = [name for name in ("event_date", "batch_id") if f"{name} " in schema]
    stored = sinks.read_back(spark, path, schema)
    fresh = fresh.withColumn("batch_id", F.lit(BACKFILL_BATCH).cast("long")).select(*stored.columns).checkpoint()
    touched = stored.filter(replaced).select(*parts).union(fresh.select(*parts)).distinct().checkpoint()
    kept = stored.filter(~replaced).join(F.broadcast(touched), parts, "left_semi").select(*stored.columns)
    result = kept.union(fresh).checkpoint()
    emptied = touched.join(result.select(*parts).distinct(), parts, "left_anti").collect()
    sinks.replace_partitions(result, path, parts)
    for row in emptied:
        folder = "/".join(f"{name}={row[name]}" for name in parts)
        sinks.overwrite(fresh.drop(*parts).limit(0), f"{path}/{folder}")


def backfill_ingest(spark: SparkSession, tables_dir: str, start=None, end=None, state_root: str | None = None) -> DataFrame:
    """Run the ingest again over the landed messages with kafka_ts in ``[start, end)``; return their accepted readings.

    In the tables that the ingest stream fills, the results replace everything
    that came from messages of the range; rows from other messages stay, also on
    the same event dates.  A second run, or one after a failed run, leaves the
    same rows.  The stream skips backfilled messages that reach it later.
    Without a range, every landed message is taken.
    """
    tables = CampusTables(spark, tables_dir)
    in_range = F.lit(True)
    if start is not None:
        in_range = in_range & (F.col("kafka_ts") >= ts_lit(start))
    if end is not None:
        in_range = in_range & (F.col("kafka_ts") < ts_lit(end))
    out = f"{ingest_root(spark, tables_dir, state_root)}/out"
    validated = msg.validate_messages(msg.distinct_messages(tables.messages.filter(in_range)), tables.buildings).checkpoint()
    sinks.append(_joined_ranges(_as_ranges(validated)), f"{out}/backfilled")
    for name, rows in _results(validated, tables.buildings).items():
        _replace_rows(rows, f"{out}/{name}", TABLES[name], in_range)
    return written(spark, out, "readings").filter(in_range).select(*msg.READING_COLUMNS)


THRESHOLD_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "building_id",
    "meter_id",
    "rule_id",
    "alert_value",
    "threshold",
    "severity",
    "event_time",
]


THRESHOLD_SCHEMA = (
    "kafka_partition int, kafka_offset long, building_id string, meter_id string, rule_id long, "
    "alert_value decimal(12,4), threshold decimal(12,4), severity string, event_time timestamp"
)


def threshold_path(messages: DataFrame, buildings: DataFrame, rules: DataFrame) -> DataFrame:
    """Accepted messages above their building's rule maximum."""
    validated = msg.validate_messages(messages, buildings)
    good = validated.filter(F.col("reason").isNull())
    joined = good.join(alerts.effective_rules(rules), "building_id", "inner")
    return joined.filter(alerts.limit_breached(F.col("value"), F.col("threshold_max"))).select(
        "kafka_partition",
        "kafka_offset",
        "building_id",
        "meter_id",
        "rule_id",
        F.col("value").cast("decimal(12,4)").alias("alert_value"),
        F.col("threshold_max").cast("decimal(12,4)").alias("threshold"),
        "severity",
        "event_time",
    )


def stream_threshold_alerts(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Run the stateless limit-alert path over the landed topic; return the alerts appended."""
    tables = CampusTables(spark, tables_dir)
    root = job_root(spark, "threshold-alerts", tables_dir, state_root)
    rules_snapshot = f"{root}/rules"
    sinks.overwrite(tables.rules, rules_snapshot)
    rules = sinks.read_back(spark, rules_snapshot)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = threshold_path(new_messages(batch, batch_id, root), tables.buildings, rules)
        write_batch(found.withColumn("status", F.lit("open")), f"{root}/alerts", batch_id)

    run_to_end(table_stream(spark, tables_dir, "sensor_messages").writeStream.foreachBatch(write), f"{root}/checkpoint")
    return sinks.read_back(spark, f"{root}/alerts", THRESHOLD_SCHEMA).select(*THRESHOLD_COLUMNS)


# What the streams must have produced once all landed messages are processed.
INGEST_MESSAGES_SQL = ingest_plans.INGEST_MESSAGES_SQL
STREAM_BREAKDOWN_SQL = ingest_plans.STREAM_BREAKDOWN_SQL
STREAM_REJECTED_SQL = ingest_plans.REJECTED_MESSAGES_SQL
BACKFILL_INGEST_SQL = ingest_plans.INGEST_MESSAGES_SQL
STREAM_THRESHOLD_ALERTS_SQL = f"""
with {ingest_plans.MESSAGE_RULES_SQL},
r as ({alerting_plans.EFFECTIVE_RULES_SQL})
select v.kafka_partition, v.kafka_offset, v.building_id, v.meter_id, r.rule_id,
       cast(v.value as decimal(12,4)) as alert_value, cast(r.threshold_max as decimal(12,4)) as threshold,
       r.severity, v.event_time
from v join r on r.building_id = v.building_id
where v.reason is null and r.threshold_max is not null and r.threshold_max <> 0 and v.value > r.threshold_max
"""
