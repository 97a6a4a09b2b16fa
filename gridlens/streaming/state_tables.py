"""Continuously maintained tables over the reading stream.

* ``stream_hourly``: mean load per (hour, building), kept as sums to which each
  micro-batch adds; readings count however late they are.
* ``stream_dedup``: first stored copy of each (meter, time).  The kept table is
  the state: a batch looks up the event dates that it touches.
* ``live_building_status``: status board refreshed on a processing-time
  trigger from the sums of the latest hour.
* ``alert_feed``: alerts newer than a consumer's last id; the checkpoint
  remembers the delivered position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, ts_lit
from gridlens.functions import labels
from gridlens.functions.numeric import exact_mean
from gridlens.functions.timefmt import hour_start
from gridlens.operators.cleaning import dedup_first
from gridlens.plans.sqlparts import exact_mean as exact_mean_sql
from gridlens.sources import sinks
from gridlens.streaming.common import job_root, keep_state, previous_state, run_to_end, table_stream, write_batch

HOURLY_COLUMNS = ["hour_start", "building_id", "avg_value", "reading_count"]
HOURLY_SCHEMA = "hour_start timestamp, building_id string, total decimal(38,2), reading_count long, batch_id long, hour_date date, slot int"


def current_hourly(stored: DataFrame) -> DataFrame:
    """The newest sums of every hour and building, with the slot that holds them."""
    latest = F.max_by(F.struct("total", "reading_count", "slot"), "batch_id")
    return stored.groupBy("hour_date", "hour_start", "building_id").agg(latest.alias("v")).select("hour_date", "hour_start", "building_id", "v.*")


def add_to_hours(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a batch's readings to the sums per hour and building, however old their hours are.

    Each date of the table has two slots.  A batch reads the newest slot of the
    dates it touches and writes all their sums to the other one, so the number of
    files does not grow with the batches, and a replayed batch adds to what it
    found the first time.
    """
    sums = batch.filter(F.col("value").isNotNull()).groupBy(hour_start("event_time").alias("hour_start"), "building_id")
    sums = sums.agg(F.sum("value").alias("total"), F.count("value").alias("reading_count")).withColumn("hour_date", F.to_date("hour_start")).checkpoint()
    dates = [r[0] for r in sums.select("hour_date").distinct().collect()]
    stored = sinks.read_back(batch.sparkSession, path, HOURLY_SCHEMA).filter(F.col("hour_date").isin(dates) & (F.col("batch_id") < batch_id))
    current = current_hourly(stored).checkpoint()
    merged = current.drop("slot").unionByName(sums).groupBy("hour_date", "hour_start", "building_id")
    merged = merged.agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("reading_count").alias("reading_count"))
    # A batch writes all sums of a date, so they share one slot.
    slots = current.groupBy("hour_date").agg((1 - F.max("slot")).alias("slot"))
    rows = merged.join(slots, "hour_date", "left").withColumn("slot", F.coalesce("slot", F.lit(0))).withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    sinks.replace_partitions(rows.checkpoint(), path, ["hour_date", "slot"])


def stream_hourly(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state_root: str | None = None
) -> DataFrame:
    """Run the hourly aggregate over the reading stream; return the current hourly table."""
    root = job_root(spark, "hourly", tables_dir, state_root)
    readings = table_stream(spark, tables_dir, "energy_readings", max_files_per_trigger).select("building_id", "event_time", "value")
    run_to_end(readings.writeStream.foreachBatch(lambda df, bid: add_to_hours(df, bid, f"{root}/hourly")), f"{root}/checkpoint")
    current = current_hourly(sinks.read_back(spark, f"{root}/hourly", HOURLY_SCHEMA))
    return current.withColumn("avg_value", exact_mean("total", "reading_count", 2)).select(*HOURLY_COLUMNS)


DEDUP_COLUMNS = [
    "id",
    "building_id",
    "region_id",
    "meter_id",
    "energy_type",
    "data_type",
    "value",
    "voltage",
    "current_val",
    "event_time",
    "created_at",
]


DEDUP_SCHEMA = (
    "id long, building_id string, region_id string, meter_id string, energy_type string, data_type string, value decimal(12,2), "
    "voltage decimal(6,1), current_val decimal(6,2), event_time timestamp, created_at timestamp, event_date date, batch_id long"
)


def _dedup_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Keep the first copies of a batch that no earlier batch kept.

    Copies share their event time, so only the dates of the batch are looked up.
    """
    firsts = dedup_first(batch).unionByName(batch.filter(F.col("meter_id").isNull())).select(*DEDUP_COLUMNS)
    firsts = firsts.withColumn("event_date", F.to_date("event_time")).checkpoint()
    dates = [r[0] for r in firsts.select("event_date").distinct().collect()]
    kept = sinks.read_back(batch.sparkSession, path, DEDUP_SCHEMA).filter(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
    new = firsts.join(kept.select("event_date", "meter_id", "event_time"), ["event_date", "meter_id", "event_time"], "left_anti")
    write_batch(new.select(*firsts.columns), path, batch_id, ["event_date"])


def stream_dedup(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None, state_root: str | None = None
) -> DataFrame:
    """Run stream dedup over the readings in arrival order; return the kept rows."""
    root = job_root(spark, "dedup", tables_dir, state_root)
    readings = table_stream(spark, tables_dir, "energy_readings", max_files_per_trigger)
    writer = readings.writeStream.foreachBatch(lambda df, bid: _dedup_batch(df, bid, f"{root}/kept"))
    run_to_end(writer, f"{root}/checkpoint")
    return sinks.read_back(spark, f"{root}/kept", DEDUP_SCHEMA).select(*DEDUP_COLUMNS)


STATUS_COLUMNS = ["building_id", "building_name", "current_value", "level"]


RECENT_SCHEMA = "building_id string, event_time timestamp, total decimal(38,2), readings long"


def status_board(recent: DataFrame, buildings: DataFrame) -> DataFrame:
    """Each enabled building with the mean of its latest hour bucket among the recent readings, 0 if it has none."""
    hours = recent.filter("readings > 0").groupBy("building_id", hour_start("event_time").alias("hour")).agg(F.sum("total").alias("total"), F.sum("readings").alias("readings"))
    latest = hours.groupBy("building_id").agg(F.max_by(F.struct("total", "readings"), "hour").alias("last"))
    current = latest.select("building_id", exact_mean("last.total", "last.readings", 2).alias("current_value"))
    enabled = buildings.filter(F.col("status") == 1).select("building_id", "building_name")
    return (
        enabled.join(current, "building_id", "left")
        .select("building_id", "building_name", F.coalesce("current_value", F.lit(0.0)).alias("current_value"))
        .withColumn("level", labels.power_level("current_value"))
    )


def refresh_status(batch: DataFrame, batch_id: int, buildings: DataFrame, root: str) -> None:
    """Take in a batch of readings and write the board again.

    Kept between batches are the sums per building and time of the last hour
    before the latest reading; the readings table itself is not read.
    """
    held = previous_state(batch.sparkSession, f"{root}/recent", batch_id, RECENT_SCHEMA)
    latest = batch.select("event_time").union(held.select("event_time")).agg(F.date_format(F.max("event_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    if latest is not None:
        since = ts_lit(latest) - F.expr("INTERVAL 1 HOUR")
        fresh = batch.filter(F.col("event_time") >= since).groupBy("building_id", "event_time").agg(F.sum("value").alias("total"), F.count("value").alias("readings"))
        both = held.filter(F.col("event_time") >= since).unionByName(fresh).groupBy("building_id", "event_time")
        held = both.agg(F.sum("total").cast("decimal(38,2)").alias("total"), F.sum("readings").alias("readings"))
    keep_state(held, f"{root}/recent", batch_id)
    sinks.overwrite(status_board(sinks.read_back(batch.sparkSession, f"{root}/recent/{batch_id % 2}", RECENT_SCHEMA), buildings), f"{root}/status")


def live_building_status(
    spark: SparkSession,
    tables_dir: str,
    trigger: dict | None = None,
    state_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the status board over the reading stream; return the board after the last refresh.

    In service it runs with ``trigger={"processingTime": "5 seconds"}``.
    """
    buildings = CampusTables(spark, tables_dir).buildings
    root = job_root(spark, "status", tables_dir, state_root)
    readings = table_stream(spark, tables_dir, "energy_readings", max_files_per_trigger).select("building_id", "event_time", "value")
    run_to_end(readings.writeStream.foreachBatch(lambda df, bid: refresh_status(df, bid, buildings, root)), f"{root}/checkpoint", trigger)
    if not sinks.exists(spark, f"{root}/status"):  # no reading yet
        return status_board(spark.createDataFrame([], RECENT_SCHEMA), buildings).select(*STATUS_COLUMNS)
    return spark.read.parquet(f"{root}/status").select(*STATUS_COLUMNS)


FEED_COLUMNS = ["alert_id", "building_id", "severity", "message", "alert_value", "threshold", "status", "triggered_at"]


def alert_feed(
    spark: SparkSession, tables_dir: str, last_id: int = 0, consumer: str = "default", state_root: str | None = None
) -> DataFrame:
    """Deliver alerts newer than ``last_id`` to a consumer; return everything delivered so far.

    The consumer's checkpoint records which alert files were delivered, so a
    restarted consumer continues where it stopped and never repeats an alert.
    """
    root = job_root(spark, f"feed-{consumer}-{int(last_id)}", tables_dir, state_root)
    alerts = table_stream(spark, tables_dir, "alert_history").filter(F.col("alert_id") > F.lit(int(last_id)))
    writer = alerts.select(*FEED_COLUMNS).writeStream.format("parquet").option("path", f"{root}/delivered")
    run_to_end(writer.outputMode("append"), f"{root}/checkpoint")
    return sinks.read_back(spark, f"{root}/delivered", alerts.select(*FEED_COLUMNS).schema).select(*FEED_COLUMNS).orderBy("alert_id")


# What the tables must hold once every stored reading or alert has streamed through.
STREAM_HOURLY_SQL = f"""
select date_trunc('hour', event_time) as hour_start, building_id,
       {exact_mean_sql('sum(value)', 'count(value)', 2)} as avg_value, count(value) as reading_count
from energy_readings where value is not null
group by 1, 2
"""

STREAM_DEDUP_SQL = """
select id, building_id, region_id, meter_id, energy_type, data_type, value, voltage, current_val, event_time, created_at
from (select *, row_number() over (partition by meter_id, event_time order by id) as rn
      from energy_readings where meter_id is not null)
where rn = 1
union all
select id, building_id, region_id, meter_id, energy_type, data_type, value, voltage, current_val, event_time, created_at
from energy_readings where meter_id is null
"""

LIVE_BUILDING_STATUS_SQL = f"""
with t as (select max(event_time) as t from energy_readings),
h as (
  select building_id, date_trunc('hour', event_time) as hs, sum(value) as s, count(value) as n
  from energy_readings, t where event_time >= t.t - interval 1 hour and value is not null group by 1, 2),
l as (select building_id, arg_max(s, hs) as s, arg_max(n, hs) as n from h group by 1),
c as (
  select b.building_id, b.building_name, coalesce({exact_mean_sql('l.s', 'l.n', 2)}, 0.0) as current_value
  from building_info b left join l on l.building_id = b.building_id where b.status = 1)
select *, case when current_value < 200 then 'normal' when current_value < 300 then 'warning' else 'critical' end as level
from c
"""

ALERT_FEED_SQL = """
select alert_id, building_id, severity, message, alert_value, threshold, status, triggered_at
from alert_history where alert_id > 0 order by alert_id
"""
