"""Reading files: JSON arrays of reading records, and the file cleaning job.

A record holds id, building_id, meter_id, value (a number or null) and
event_time as ISO-8601 text.  Files are whole JSON arrays, so each file is
parsed by one task (multi-line JSON is not splittable); many files spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.operators import anomaly, cleaning
from gridlens.sources.messages import number, wall_clock_time

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("building_id", T.StringType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("value", T.VariantType()),
        T.StructField("event_time", T.StringType()),
    ]
)
FILE_COLUMNS = ["id", "building_id", "meter_id", "value", "event_time"]


def read_json_readings(spark: SparkSession, path: str) -> DataFrame:
    """Reading records from JSON array files; records whose id, time or value does not parse are dropped.

    A null value parses: it is a gap for the cleaning to fill.  Values are read
    as variants, since Spark reads a number's place in the file again to give it as text.
    """
    raw = spark.read.schema(RECORD_SCHEMA).option("multiLine", True).option("mode", "PERMISSIVE").json(path)
    typed = raw.select(
        "id",
        "building_id",
        "meter_id",
        number(F.col("value"), "decimal(12,2)", 2).alias("value"),
        wall_clock_time(F.col("event_time")).alias("event_time"),
        (F.col("value").isNull() | F.is_variant_null("value")).alias("__gap"),
    )
    parsed = F.col("id").isNotNull() & F.col("event_time").isNotNull() & (F.col("__gap") | F.col("value").isNotNull())
    return typed.filter(parsed).drop("__gap")


def anomaly_path(output_path: str) -> str:
    """The anomaly folder is named after the cleaned-rows folder."""
    return output_path.rstrip("/") + "_anomalies"


def run_file_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Read JSON array files, clean, detect rolling anomalies, write both as JSON.

    Returns the cleaned rows as written (id, building_id, meter_id, value,
    event_time).
    """
    records = read_json_readings(spark, input_path).select(
        *FILE_COLUMNS,
        F.lit(None).cast("string").alias("region_id"),
        F.lit(None).cast("decimal(6,1)").alias("voltage"),
        F.lit(None).cast("decimal(6,2)").alias("current_val"),
    )
    cleaned = cleaning.clean_readings(records).select(*FILE_COLUMNS)
    cleaned.write.mode("overwrite").json(output_path)
    stored = spark.read.schema(
        "id bigint, building_id string, meter_id string, value double, event_time timestamp"
    ).json(output_path)
    anomaly.rolling_anomalies(stored).write.mode("overwrite").json(anomaly_path(output_path))
    return stored
