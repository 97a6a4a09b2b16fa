"""Where the campus tables live and how a job reads them.

A job receives the folder that holds the tables (``<folder>/<name>.parquet``,
a file or a partitioned directory) and reads only the columns it uses; Spark
prunes the rest at the Parquet scan and pushes row filters into it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Table names of the campus store.
REGIONS = "campus_region"
BUILDINGS = "building_info"
METERS = "meter_info"
RULES = "alert_rule_conf"
READINGS = "energy_readings"
MESSAGES = "sensor_messages"
USAGE = "usage_split"
ALERTS = "alert_history"
QUALITY_LOG = "quality_log"
ADVICE = "saving_advice"
SUPPLEMENT = "training_supplement"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class CampusTables:
    """Lazy handles on the campus tables below one folder.

    Opening the tables pins the session time zone to UTC: hour buckets,
    dates and clock labels of every job are UTC wall-clock values.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def regions(self) -> DataFrame:
        return self[REGIONS]

    @property
    def buildings(self) -> DataFrame:
        return self[BUILDINGS]

    @property
    def meters(self) -> DataFrame:
        return self[METERS]

    @property
    def rules(self) -> DataFrame:
        return self[RULES]

    @property
    def readings(self) -> DataFrame:
        return self[READINGS]

    @property
    def messages(self) -> DataFrame:
        return self[MESSAGES]

    @property
    def usage(self) -> DataFrame:
        return self[USAGE]

    @property
    def alerts(self) -> DataFrame:
        return self[ALERTS]

    @property
    def quality_log(self) -> DataFrame:
        return self[QUALITY_LOG]

    @property
    def advice(self) -> DataFrame:
        return self[ADVICE]

    @property
    def supplement(self) -> DataFrame:
        return self[SUPPLEMENT]


AsOf = str | dt.datetime | None


def as_of_text(value: str | dt.datetime) -> str:
    """Normalise a reporting instant to ``yyyy-MM-dd HH:mm:ss`` (UTC), with its fraction of a second if it has one."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    text = str(value).strip().replace("T", " ")
    return text if len(text) > 10 else text + " 00:00:00"


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal, so that filters on it reach the Parquet scan."""
    return F.lit(as_of_text(value)).cast("timestamp")


DATE_PARTITION = "event_date"


def data_clock(readings: DataFrame) -> str:
    """Default reporting instant: the midnight that ends the last day with readings.

    Reports over stored history use it when no ``as_of`` is given, so that a
    replayed table gives the same answer whenever it is run.  When the table
    is partitioned by ``event_date`` (as the ingest writes it), only the
    newest date partition is scanned; otherwise it is one aggregate over the
    ``event_time`` column.
    """
    if DATE_PARTITION in readings.columns:
        last_day = readings.agg(F.max(DATE_PARTITION)).first()[0]
        if last_day is not None:
            readings = readings.filter(F.col(DATE_PARTITION) == F.lit(last_day))
    row = readings.agg(
        F.date_format(F.date_trunc("day", F.max("event_time")) + F.expr("INTERVAL 1 DAY"), "yyyy-MM-dd HH:mm:ss")
    ).first()
    if row is None or row[0] is None:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    return row[0]


def resolve_as_of(tables: CampusTables, as_of: AsOf) -> str:
    if as_of is not None:
        return as_of_text(as_of)
    readings = tables.readings
    cols = ["event_time"] + ([DATE_PARTITION] if DATE_PARTITION in readings.columns else [])
    return data_clock(readings.select(*cols))
