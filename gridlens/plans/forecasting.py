"""Forecast jobs: training inputs, the two models of one building, of all buildings, and their replay for past days.

A run is identified by (building, as_of).  Its training set with the held-out
rows, both fitted models, their held-out errors and the feature importances are
saved as tables below one folder; every later job for the same building and
as_of reads them.  One building and all buildings are fitted by the same
functions, so both give the same forecasts.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.catalog import CampusTables, resolve_as_of, ts_lit
from gridlens.functions.numeric import exact_mean, round_double
from gridlens.ml import features, models
from gridlens.plans.dashboard import default_building
from gridlens.plans.sqlparts import FIRST_BUILDING, since
from gridlens.sources import sinks

FORECAST_ROOT = "forecasts"


def _run_key(tables_dir: str, building_id: str, as_of: str) -> str:
    source = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return f"source={source}/building={building_id}/as_of={re.sub(r'[^0-9]', '', as_of)}"


def _fit(training: DataFrame, keys: list[str], path: str) -> None:
    """Fit both models of every group of training rows and save all tables of the run."""
    spark = training.sparkSession

    def saved(df: DataFrame, name: str) -> DataFrame:
        sinks.overwrite(df, f"{path}/{name}")
        return sinks.read_back(spark, f"{path}/{name}", df.schema)

    training = saved(training, "training")
    train = training.filter(F.col("part") == "train")
    forest = saved(models.fit_forest(train, keys), "forest")
    values = saved(models.slot_values(models.fit_ridge(train, keys), forest, keys), "models")
    saved(models.importances(forest, keys), "importances")
    saved(models.metrics(values, training, keys), "metrics")


class ForecastRun:
    """Inputs and saved models of one building's forecast at one as_of."""

    def __init__(
        self, spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None, root: str | None = None, seed: int = features.SEED
    ):
        self.spark = spark
        self.seed = seed
        self.tables = CampusTables(spark, tables_dir)
        self.as_of = resolve_as_of(self.tables, as_of)
        self.building_id = default_building(self.tables, building_id)
        self.path = sinks.warehouse_path(
            spark, f"{FORECAST_ROOT}/{_run_key(tables_dir, self.building_id, self.as_of)}", root
        )

    def history(self, days: int = 60) -> DataFrame:
        return features.training_history(self.tables.readings, self.as_of, self.building_id, days)

    def capped(self) -> DataFrame:
        return features.capped_sample(self.history(), seed=self.seed)

    def training(self) -> DataFrame:
        """The training set as the readings give it now, with its train/test marks."""
        return features.with_split(features.training_set(self.capped(), self.tables.supplement, self.building_id), self.seed)

    def saved(self, name: str) -> DataFrame:
        """A table of the run: training, forest, models, importances or metrics; the run is fitted if it is new."""
        if not sinks.path_exists(self.spark, f"{self.path}/metrics/_SUCCESS"):
            _fit(self.training(), ["building_id"], self.path)
        return self.spark.read.parquet(f"{self.path}/{name}")

    def forecast(self) -> DataFrame:
        horizon = features.horizon(self.spark, self.as_of).select("step", "label", "hour", "weekday")
        return models.forecasts(self.saved("models"), horizon, ["building_id"]).drop("building_id").orderBy("step")

    def metrics(self) -> DataFrame:
        return self.saved("metrics").drop("building_id")

    def importances(self) -> DataFrame:
        return self.saved("importances").drop("building_id").orderBy(F.desc("importance"), "feature")


# ------------------------------------------------------------------ inputs

TIME_FEATURES_SQL = """
select id, building_id, cast(value as double) as value,
       case when hour(event_time) >= 8 and hour(event_time) < 22 then 1 else 0 end as is_daytime,
       case when isodow(event_time) - 1 >= 5 then 1 else 0 end as is_weekend,
       sin(2 * pi() * hour(event_time) / 24) as hour_sin, cos(2 * pi() * hour(event_time) / 24) as hour_cos
from energy_readings
"""


def time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four forecast features for every reading."""
    return features.time_features(CampusTables(spark, tables_dir).readings)


TRAINING_HISTORY_SQL = f"""
select id, event_time, hour(event_time) as hour, isodow(event_time) - 1 as weekday, cast(value as double) as value
from energy_readings
where building_id = {FIRST_BUILDING} and event_time >= {since(days=60)} and value is not null
"""


def training_history(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None, days: int = 60) -> DataFrame:
    """One building's readings of the last ``days``: hour, weekday and load."""
    run = ForecastRun(spark, tables_dir, as_of, building_id)
    return run.history(days).select("id", "event_time", "hour", "weekday", "value")


def capped_training_sample(
    spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None, seed: int = features.SEED
) -> DataFrame:
    """At most 20 reproducibly random history rows per hour of day."""
    run = ForecastRun(spark, tables_dir, as_of, building_id, seed=seed)
    return run.capped().select("id", "hour", "weekday", "value")


TRAINING_OUTPUT = ["source", "hour", "weekday", "value", "is_daytime", "is_weekend", "hour_sin", "hour_cos"]


def training_set(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """The capped real sample plus the building's supplementary rows, with features."""
    return ForecastRun(spark, tables_dir, as_of, building_id).training().select(*TRAINING_OUTPUT)


def train_test_split(
    spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None, seed: int = features.SEED
) -> DataFrame:
    """Every training row marked train or test (about a fifth test), fixed for the same input and seed."""
    training = ForecastRun(spark, tables_dir, as_of, building_id, seed=seed).training()
    return training.select("source", "hour", "weekday", "value", "part")


# ------------------------------------------------------------------ models of one building


def ridge_forecast(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Next-24-hour forecast of the ridge model."""
    out = ForecastRun(spark, tables_dir, as_of, building_id).forecast()
    return out.select("step", "label", F.col("predicted_ridge").alias("predicted"))


def forest_forecast(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Next-24-hour forecast of the random forest."""
    out = ForecastRun(spark, tables_dir, as_of, building_id).forecast()
    return out.select("step", "label", F.col("predicted_forest").alias("predicted"))


def model_metrics(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Held-out MAE and R^2 of both models, with row counts and data source."""
    return ForecastRun(spark, tables_dir, as_of, building_id).metrics()


def feature_importances(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """Forest feature importances, largest first."""
    return ForecastRun(spark, tables_dir, as_of, building_id).importances()


def forecast_building(spark: SparkSession, tables_dir: str, as_of=None, building_id: str | None = None) -> DataFrame:
    """The whole forecast job for one building (models saved and reused per building and as_of)."""
    return ForecastRun(spark, tables_dir, as_of, building_id).forecast()


# ------------------------------------------------------------------ every building


def _all_path(spark: SparkSession, tables_dir: str, name: str, as_of: str, root: str | None) -> str:
    source = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]
    return sinks.warehouse_path(spark, f"{FORECAST_ROOT}/{name}/source={source}/as_of={re.sub(r'[^0-9]', '', as_of)}", root)


def forecast_all_buildings(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Forecast every building with training rows, one model pair per building, in one job.

    Saves models, metrics and importances per building, as the job for one building does.
    """
    tables = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    history = features.training_history(tables.readings, as_of)
    training = features.with_split(features.training_set(features.capped_sample(history), tables.supplement))
    path = _all_path(spark, tables_dir, "all", as_of, root)
    _fit(training, ["building_id"], path)
    horizon = features.horizon(spark, as_of).select("step", "label", "hour", "weekday")
    return models.forecasts(spark.read.parquet(f"{path}/models"), horizon, ["building_id"])


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7, root: str | None = None) -> DataFrame:
    """Replay the 24-hour forecasts of the last ``days`` days for every building and compare them with what was measured.

    Each origin's models know only the readings before it.  Also writes the mean
    absolute error per building and model.
    """
    tables = CampusTables(spark, tables_dir)
    as_of = resolve_as_of(tables, as_of)
    keys = ["origin", "building_id"]
    origins = features.past_origins(spark, as_of, days)
    capped = features.capped_samples_at(tables.readings, as_of, days)
    training = features.with_split(features.training_set(capped, tables.supplement, origins=origins))
    path = _all_path(spark, tables_dir, f"backtest-{int(days)}", as_of, root)
    _fit(training, keys, path)
    predicted = models.forecasts(spark.read.parquet(f"{path}/models"), features.horizons_at(origins), keys)

    since, until = (ts_lit(as_of) - F.make_dt_interval(F.lit(n)) for n in (int(days), 0))
    step = F.floor((F.unix_micros("event_time") - F.unix_micros(since)) / 3_600_000_000)
    measured = tables.readings.filter((F.col("event_time") >= since) & (F.col("event_time") < until) & F.col("value").isNotNull())
    hours = measured.groupBy("building_id", step.alias("hour")).agg(exact_mean(F.sum("value"), F.count("value"), 2).alias("actual"))
    actual = hours.select((since + F.make_dt_interval(F.floor(F.col("hour") / 24).cast("int"))).alias("origin"), "building_id", (F.col("hour") % 24).cast("int").alias("step"), "actual")

    sinks.overwrite(actual.join(predicted, [*keys, "step"]).select(*keys, "step", "actual", "predicted_ridge", "predicted_forest"), f"{path}/backtest")
    found = spark.read.parquet(f"{path}/backtest")
    errors = [round_double(F.avg(F.abs(F.col(f"predicted_{m}") - F.col("actual"))), 2).alias(m) for m in ("ridge", "forest")]
    sinks.overwrite(found.groupBy("building_id").agg(*errors).unpivot("building_id", ["ridge", "forest"], "model", "mae"), f"{path}/errors")
    return found
