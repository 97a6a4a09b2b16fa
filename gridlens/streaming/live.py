"""The live system over the meter topic: ingest and alerts side by side.

Both jobs read the same topic, each with its own position in its checkpoint, as
separate consumer groups would.  Stopped and started again, each goes on where
it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridlens.catalog import CampusTables
from gridlens.plans import ingest as ingest_plans
from gridlens.streaming import alerts as alert_stream
from gridlens.streaming import ingest as ingest_stream
from gridlens.streaming.common import await_end, table_stream


def start_live_jobs(
    spark: SparkSession, tables_dir: str, messages: Callable[[], DataFrame], trigger: dict | None = None, state_root: str | None = None
) -> list[StreamingQuery]:
    """Start ingest and alerts on a topic.

    messages: gives a new stream of the topic on each call.  trigger: None
    takes in what is there and ends; ``{"processingTime": "1 second"}`` goes on
    until the queries are stopped.
    """
    tables = CampusTables(spark, tables_dir)
    ingest, alerts = ingest_stream.ingest_root(spark, tables_dir, state_root), alert_stream.topic_root(spark, tables_dir, state_root)
    rules = alert_stream.rules_snapshot(spark, tables, alerts)
    return [
        ingest_stream.start_ingest(messages(), tables.buildings, f"{ingest}/out", f"{ingest}/checkpoint", trigger),
        alert_stream.start_topic_alerts(messages(), tables.buildings, rules, alerts, f"{alerts}/checkpoint", trigger),
    ]


STATUS_COLUMNS = ["kafka_partition", "messages", "readings", "rejected", "usage_rows", "alerts", "last_offset"]


def topic_status(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """What the tables of the live jobs hold from each topic partition."""
    out = f"{ingest_stream.ingest_root(spark, tables_dir, state_root)}/out"
    tables = {name: ingest_stream.written(spark, out, name) for name in ("readings", "rejected", "usage")}
    tables["alerts"] = alert_stream.raised_on_topic(spark, tables_dir, state_root)
    rows = None
    for name, table in tables.items():
        own = table.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("n"), F.max("kafka_offset").alias("last")).withColumn("of", F.lit(name))
        rows = own if rows is None else rows.union(own)

    def counted(*names: str):
        return F.coalesce(F.sum(F.when(F.col("of").isin(*names), F.col("n"))), F.lit(0)).cast("long")

    found = rows.groupBy("kafka_partition").agg(
        counted("readings", "rejected").alias("messages"),
        counted("readings").alias("readings"),
        counted("rejected").alias("rejected"),
        counted("usage").alias("usage_rows"),
        counted("alerts").alias("alerts"),
        F.max("last").alias("last_offset"),
    )
    return found.select(*STATUS_COLUMNS)


def run_live_jobs(
    spark: SparkSession, tables_dir: str, trigger: dict | None = None, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run ingest and alerts over the landed topic; return one status row per topic partition."""
    queries = start_live_jobs(spark, tables_dir, lambda: table_stream(spark, tables_dir, "sensor_messages", max_files_per_trigger), trigger, state_root)
    for query in queries:
        await_end(query)
    return topic_status(spark, tables_dir, state_root)


# The counts once every landed message is processed.
RUN_LIVE_JOBS_SQL = f"""
with {ingest_plans.MESSAGE_RULES_SQL},
a as (select kafka_partition, count(*) as alerts from ({alert_stream.TOPIC_ALERTS_SQL}) group by 1),
c as (
  select m.kafka_partition, count(*) as messages, count(*) filter (where v.kafka_offset is not null and v.reason is null) as readings,
         max(m.kafka_offset) as last_offset
  from m left join v on v.kafka_partition = m.kafka_partition and v.kafka_offset = m.kafka_offset group by 1)
select c.kafka_partition, messages, readings, messages - readings as rejected, 3 * readings as usage_rows,
       coalesce(alerts, 0) as alerts, last_offset
from c left join a on a.kafka_partition = c.kafka_partition
"""
