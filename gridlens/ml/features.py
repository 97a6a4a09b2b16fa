"""Forecast inputs: time features, training history, balanced sample, training set, split, horizon.

The four model features come from the hour of day and the weekday only:
is_daytime (8 <= hour < 22), is_weekend (weekday >= 5, Monday = 0) and the
cyclic encoding sin/cos(2*pi*hour/24).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.catalog import as_of_text, ts_lit
from gridlens.functions import labels
from gridlens.functions.timefmt import hour_of_day_label, since, weekday_monday0
from gridlens.operators.joins import one_row_join

FEATURES = list(labels.FEATURES)
PER_HOUR = 20
TEST_FRACTION = 0.2
SEED = 42


def feature_columns(hour: Column, weekday: Column) -> list[Column]:
    angle = F.lit(2 * math.pi) * hour.cast("double") / F.lit(24.0)
    return [
        F.when((hour >= labels.PEAK_START) & (hour < labels.PEAK_END), 1).otherwise(0).alias("is_daytime"),
        F.when(weekday >= 5, 1).otherwise(0).alias("is_weekend"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
    ]


def time_features(readings: DataFrame) -> DataFrame:
    """The four features for every reading (value as double, null kept)."""
    hour, weekday = F.hour("event_time"), weekday_monday0("event_time")
    return readings.select(
        "id", "building_id", F.col("value").cast("double").alias("value"), *feature_columns(hour, weekday)
    )


def training_history(readings: DataFrame, as_of, building_id: str | None = None, days: int = 60) -> DataFrame:
    """Readings with a value in the last ``days`` (of one building, or all): hour, weekday, value."""
    r = readings.filter((F.col("event_time") >= since(as_of, days=days)) & F.col("value").isNotNull())
    if building_id is not None:
        r = r.filter(F.col("building_id") == F.lit(building_id))
    return r.select(
        "id",
        "building_id",
        "event_time",
        F.hour("event_time").alias("hour"),
        weekday_monday0("event_time").alias("weekday"),
        F.col("value").cast("double").alias("value"),
    )


def capped_sample(history: DataFrame, per_hour: int = PER_HOUR, seed: int = SEED, keys: tuple[str, ...] = ()) -> DataFrame:
    """At most ``per_hour`` rows per (building, hour of day) and further keys, chosen by a seeded hash of the id.

    ``row_number() <= n`` lets Spark keep only the n best rows per group in
    every task before the shuffle, so even the busiest building sends at
    most n rows per hour and task across the network.
    """
    w = Window.partitionBy(*keys, "building_id", "hour").orderBy(F.xxhash64("id", F.lit(seed)), "id")
    return history.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= per_hour).drop("__rn")


def past_origins(spark: SparkSession, as_of, days: int) -> DataFrame:
    """origin: the points in time 1 to ``days`` days before as_of."""
    return spark.range(1, days + 1).select((ts_lit(as_of) - F.make_dt_interval(F.col("id").cast("int"))).alias("origin"))


def capped_samples_at(readings: DataFrame, as_of, days: int, history_days: int = 60, seed: int = SEED) -> DataFrame:
    """The capped sample of every building as it stood at each past origin, in one pass over the readings.

    Sampled rows come first in the order of a hash.  Whatever days an origin
    looks back on, its sample lies among the first rows of each single day, so
    only those are dealt out to the origins.
    """
    at = ts_lit(as_of)
    rows = training_history(readings, as_of, days=history_days + days).filter(F.col("event_time") < at)
    # Full days before as_of; an origin d days back sees the days d to d + history_days - 1.
    age = F.floor((F.unix_micros(at) - 1 - F.unix_micros("event_time")) / 86_400_000_000).cast("int")
    daily = capped_sample(rows.withColumn("age", age), seed=seed, keys=("age",))
    back = F.sequence(F.greatest(F.lit(1), F.col("age") - history_days + 1), F.least(F.lit(int(days)), F.col("age")))
    seen = daily.filter("age >= 1").withColumn("back", F.explode(back)).withColumn("origin", at - F.make_dt_interval(F.col("back")))
    return capped_sample(seen, seed=seed, keys=("origin",)).drop("age", "back")


def horizons_at(origins: DataFrame, hours: int = 24) -> DataFrame:
    """The next hours after each origin: origin, step, label, hour and weekday."""
    steps = origins.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
    ts = F.col("origin") + F.make_dt_interval(F.lit(0), F.col("step"))
    return steps.select("origin", "step", hour_of_day_label(ts).alias("label"), F.hour(ts).alias("hour"), weekday_monday0(ts).alias("weekday"))


def training_set(capped: DataFrame, supplement: DataFrame, building_id: str | None = None, origins: DataFrame | None = None) -> DataFrame:
    """Capped real rows (source real) plus the building's supplementary rows (source supplement).

    With ``origins``, capped rows belong to one each, and supplementary rows to all.

    Supplementary rows get negative row ids, numbered per building in a fixed
    order, so that every row has an identity for the split.
    """
    sup = supplement if building_id is None else supplement.filter(F.col("building_id") == F.lit(building_id))
    sw = Window.partitionBy("building_id").orderBy("hour", "weekday", "value")
    sup = sup.select(
        (-F.row_number().over(sw)).cast("long").alias("row_id"),
        "building_id",
        F.lit("supplement").alias("source"),
        F.col("hour").cast("int"),
        F.col("weekday").cast("int"),
        F.col("value").cast("double"),
    )
    keys = [] if origins is None else ["origin"]
    if origins is not None:
        sup = one_row_join(sup, origins.agg(F.collect_list("origin").alias("origins"))).withColumn("origin", F.explode("origins")).drop("origins")
    real = capped.select(
        *keys,
        F.col("id").alias("row_id"),
        "building_id",
        F.lit("real").alias("source"),
        F.col("hour").cast("int"),
        F.col("weekday").cast("int"),
        "value",
    )
    rows = real.unionByName(sup)
    return rows.select("*", *feature_columns(F.col("hour"), F.col("weekday")))


def with_split(rows: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Hold out the given share of each building's rows, in the order of a seeded hash: fixed for fixed input.

    A building's only row is for training.  Rows with an origin are held out for each one apart.
    """
    group = [name for name in ("origin", "building_id") if name in rows.columns]
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("building_id", "row_id", F.lit(seed)), "row_id", "source"))
    total = F.count(F.lit(1)).over(Window.partitionBy(*group))
    return rows.withColumn("part", F.when(place <= F.least(F.ceil(total * test_fraction), total - 1), "test").otherwise("train"))


def horizon(spark: SparkSession, as_of, hours: int = 24) -> DataFrame:
    """The next ``hours`` hourly points from as_of: step, ts, label HH:00 and features."""
    start = dt.datetime.fromisoformat(as_of_text(as_of))
    ts = ts_lit(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))
    frame = spark.range(hours).select(F.col("id").cast("int").alias("step"), ts.alias("ts"))
    hour, weekday = F.hour("ts"), weekday_monday0("ts")
    return frame.select(
        "step",
        hour_of_day_label("ts").alias("label"),
        hour.alias("hour"),
        weekday.alias("weekday"),
        *feature_columns(hour, weekday),
    )
