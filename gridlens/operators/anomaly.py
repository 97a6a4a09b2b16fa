"""Count-based window detectors: sudden rises per building and rolling bands per meter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from gridlens.operators.sequence import micros, rolling

SPIKE_WINDOW = 20
SPIKE_MIN_ROWS = 5
SPIKE_FACTOR = 2

BAND_WINDOW = 12
BAND_MIN_ROWS = 3
BAND_K = 2.5


def spike_window(
    readings: DataFrame,
    order: list[str] | None = None,
    bucket_of: Column | None = None,
    size: int = SPIKE_WINDOW,
    rows_per_chunk: int | None = None,
) -> DataFrame:
    """Each non-null reading with its building's trailing window: ``__wsum``, ``__wn``.

    The window is the reading and up to ``size - 1`` readings before it in
    ``order`` (default event_time, id); repeated readings are separate entries.
    """
    order = order or ["event_time", "id"]
    bucket_of = bucket_of if bucket_of is not None else micros("event_time")
    rows = readings.filter(F.col("value").isNotNull())

    def measures(w: WindowSpec) -> dict[str, Column]:
        return {"__wsum": F.sum("value").over(w), "__wn": F.count("value").over(w)}

    return rolling(rows, ["building_id"], order, size - 1, measures, bucket_of, rows_per_chunk)


def is_spike(min_rows: int = SPIKE_MIN_ROWS, factor: int = SPIKE_FACTOR) -> Column:
    """value > factor x window mean, compared exactly as value * n > factor * sum."""
    return (
        (F.col("__wn") >= min_rows)
        & (F.col("__wsum") > 0)
        & (F.col("value") * F.col("__wn").cast("decimal(20,0)") > F.col("__wsum") * F.lit(factor))
    )


def window_mean() -> Column:
    return (F.col("__wsum") / F.col("__wn").cast("decimal(20,0)")).cast("double")


def spike_flags(readings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Readings above twice the mean of their building's last 20 readings."""
    w = spike_window(readings, rows_per_chunk=rows_per_chunk)
    return w.filter(is_spike()).select(
        "id",
        "building_id",
        "event_time",
        "value",
        window_mean().alias("window_mean"),
        (window_mean() * SPIKE_FACTOR).alias("threshold"),
    )


def rolling_anomalies(
    cleaned: DataFrame,
    k: float = BAND_K,
    window: int = BAND_WINDOW,
    min_rows: int = BAND_MIN_ROWS,
    rows_per_chunk: int | None = None,
    meters_fit: bool = False,
) -> DataFrame:
    """Rows above mean + k x sample std of their meter's last ``window`` rows.

    ``cleaned`` carries id, meter_id, building_id, event_time and a double
    ``value``.  Windows with fewer than ``min_rows`` values never flag.
    ``meters_fit`` tells that no meter exceeds one chunk (known after cleaning).
    """

    def measures(w: WindowSpec) -> dict[str, Column]:
        return {
            "__m": F.avg("value").over(w),
            "__sd": F.stddev_samp("value").over(w),
            "__c": F.count("value").over(w),
            "__low": F.min("value").over(w),
            "__high": F.max("value").over(w),
        }

    banded = rolling(
        cleaned, ["meter_id"], ["event_time", "id"], window - 1, measures, micros("event_time"), rows_per_chunk, meters_fit
    )
    # The mean of equal values can be rounded to just below them.
    threshold = F.when(F.col("__low") == F.col("__high"), F.col("__high")).otherwise(F.col("__m") + F.lit(k) * F.col("__sd"))
    return (
        banded.filter(F.col("__c") >= min_rows)
        .withColumn("threshold", threshold)
        .filter(F.col("value") > F.col("threshold"))
        .select(
            "id",
            "meter_id",
            "building_id",
            "event_time",
            "value",
            "threshold",
            F.lit("warning").alias("severity"),
        )
    )
