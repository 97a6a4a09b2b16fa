"""The real-time alert engine over stored readings and over the raw meter topic.

Each building's 20-value window follows arrival; a reading enters its window,
then alerts by threshold (value above a non-zero rule maximum) or else by spike
(window of at least 5, positive mean, value above twice the mean).  Only
buildings with an active rule alert; every reading still enters its window.
Rules are read once when the query starts.

Every micro-batch is windowed together with the last 19 readings of each
building before it, using the same chunked rolling window as the batch job, so a
building with a third of the traffic is still split over many tasks.  The
carried readings are a small table with two slots: a batch reads the one that
the previous batch wrote and replaces the other, so a replayed batch finds what
it read the first time, and the state never grows with the number of batches.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables
from gridlens.functions import labels
from gridlens.operators import alerts
from gridlens.operators.anomaly import SPIKE_WINDOW, spike_window
from gridlens.plans import alerting as alerting_plans
from gridlens.plans import ingest as ingest_plans
from gridlens.sources import messages as msg
from gridlens.sources import sinks
from gridlens.streaming.common import await_end, job_root, start, table_stream, write_batch
from gridlens.streaming.ingest import new_messages


class Arrival(NamedTuple):
    """How readings of one kind are told apart and ordered."""

    keys: list[str]
    order: list[str]  # arrival order; the columns besides the keys are carried along
    clock: str  # a whole number that never falls along the order


READINGS = Arrival(["id"], ["arrival_batch", "id"], "id")
MESSAGES = Arrival(["kafka_partition", "kafka_offset"], ["kafka_ts", "kafka_partition", "kafka_offset"], "unix_micros(kafka_ts)")

ALERT_FIELDS = "building_id string, meter_id string, rule_id long, kind string, alert_value double, threshold double, severity string, triggered_at timestamp"
READING_ALERT_SCHEMA = f"id long, {ALERT_FIELDS}"
MESSAGE_ALERT_SCHEMA = f"kafka_partition int, kafka_offset long, {ALERT_FIELDS}"


def stored_alerts(batch: DataFrame) -> DataFrame:
    """New alerts as stored: open, with a message text."""
    message = labels.alert_message("building_id", "alert_value", "threshold", "kind")
    return batch.withColumn("status", F.lit("open")).withColumn("message", message)


CARRY = SPIKE_WINDOW - 1
WINDOWED = ["building_id", "meter_id", "value", "event_time"]  # all that the engine needs of a reading besides its arrival


def alert_batch(readings: DataFrame, batch_id: int, rules: DataFrame, root: str, arrival: Arrival = READINGS) -> None:
    """Window the readings of one micro-batch with the carried ones, write its alerts and the new carry."""
    columns = list(dict.fromkeys([*arrival.keys, *arrival.order, *WINDOWED]))
    fresh = readings.filter(F.col("value").isNotNull()).withColumn("arrival_batch", F.lit(int(batch_id)).cast("long")).select(*columns)
    carried = sinks.read_back(readings.sparkSession, f"{root}/window/{(batch_id - 1) % 2}", fresh.schema) if batch_id else fresh.limit(0)
    rows = fresh.withColumn("__new", F.lit(True)).unionByName(carried.withColumn("__new", F.lit(False)))
    windowed = spike_window(rows, order=arrival.order, bucket_of=F.expr(arrival.clock))
    raised = alerts.classify(windowed.filter(F.col("__new")), rules, arrival.keys)
    write_batch(stored_alerts(raised), f"{root}/alerts", batch_id)
    # The row_number limit is applied per task before the shuffle, so the hot
    # building sends 19 rows per task, not all.
    latest = Window.partitionBy("building_id").orderBy(*[F.desc(name) for name in arrival.order])
    carry = rows.withColumn("__rn", F.row_number().over(latest)).filter(F.col("__rn") <= CARRY)
    sinks.overwrite(carry.select(*columns), f"{root}/window/{batch_id % 2}")


def start_alert_engine(readings: DataFrame, rules: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the engine on a stream of stored readings; alerts go to ``<root>/alerts`` (status open, with a message)."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alert_batch(batch, batch_id, rules, root)
        batch.unpersist()

    return start(readings.writeStream.foreachBatch(process), checkpoint, trigger)


def start_topic_alerts(messages: DataFrame, buildings: DataFrame, rules: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    """Start the engine on the raw topic: every accepted message counts once, in broker order."""

    def process(batch: DataFrame, batch_id: int) -> None:
        validated = msg.validate_messages(new_messages(batch, batch_id, root), buildings)
        accepted = validated.filter(F.col("reason").isNull()).select(*MESSAGES.keys, "kafka_ts", *WINDOWED).persist()
        alert_batch(accepted, batch_id, rules, root, MESSAGES)
        accepted.unpersist()

    return start(messages.writeStream.foreachBatch(process), checkpoint, trigger)


def rules_snapshot(spark: SparkSession, tables: CampusTables, root: str) -> DataFrame:
    """Rules are read once per start: a snapshot written beside the job's state."""
    snapshot = f"{root}/rules"
    sinks.overwrite(tables.rules, snapshot)
    return sinks.read_back(spark, snapshot)


def _raised(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return sinks.read_back(spark, f"{root}/alerts", schema).select(*[field.split()[0] for field in schema.split(", ")])


def stream_alerts(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state_root: str | None = None
) -> DataFrame:
    """Run the engine over the stored readings as a stream; return every alert it raised."""
    tables = CampusTables(spark, tables_dir)
    root = job_root(spark, "alert-engine", tables_dir, state_root)
    rules = rules_snapshot(spark, tables, root)
    readings = table_stream(spark, tables_dir, "energy_readings", max_files_per_trigger)
    await_end(start_alert_engine(readings, rules, root, f"{root}/checkpoint"))
    return _raised(spark, root, READING_ALERT_SCHEMA)


def topic_root(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> str:
    """Folder of the alert job on the topic over a tables folder."""
    return job_root(spark, "topic-alerts", tables_dir, state_root)


def raised_on_topic(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Every alert that the job on the topic has raised so far."""
    return _raised(spark, topic_root(spark, tables_dir, state_root), MESSAGE_ALERT_SCHEMA)


def topic_alerts(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state_root: str | None = None
) -> DataFrame:
    """Run the engine over the raw meter topic as a stream; return every alert it raised."""
    tables = CampusTables(spark, tables_dir)
    root = topic_root(spark, tables_dir, state_root)
    rules = rules_snapshot(spark, tables, root)
    messages = table_stream(spark, tables_dir, "sensor_messages", max_files_per_trigger)
    await_end(start_topic_alerts(messages, tables.buildings, rules, root, f"{root}/checkpoint"))
    return raised_on_topic(spark, tables_dir, state_root)


# What the engine must have raised once every stored reading, or every message, has streamed through.
STREAM_ALERTS_SQL = alerting_plans.STREAM_ALERTS_SQL
TOPIC_ALERTS_SQL = f"""
with {ingest_plans.MESSAGE_RULES_SQL},
r as ({alerting_plans.EFFECTIVE_RULES_SQL}),
w as (
  select *, sum(value) over win as s, count(value) over win as n from v where reason is null
  window win as (partition by building_id order by kafka_ts, kafka_partition, kafka_offset rows between 19 preceding and current row)),
a as (
  select w.*, r.rule_id, r.severity, r.threshold_max,
         case when r.threshold_max <> 0 and w.value > r.threshold_max then 'threshold'
              when w.n >= 5 and w.s > 0 and w.value * w.n > 2 * w.s then 'spike' end as kind
  from w join r on r.building_id = w.building_id)
select kafka_partition, kafka_offset, building_id, meter_id, rule_id, kind, cast(value as double) as alert_value,
       case when kind = 'threshold' then cast(threshold_max as double) else 2 * cast(s as double) / n end as threshold,
       severity, event_time as triggered_at
from a where kind is not null
"""
