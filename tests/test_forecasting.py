"""Forecast inputs and models: caps, split, closed-form ridge, forest against a plain one, replay of past days."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.ml import features, models
from gridlens.plans import forecasting


@pytest.fixture(scope="module")
def run(spark, tables_dir):
    return forecasting.ForecastRun(spark, tables_dir)


def test_capped_sample_keeps_min_20_per_hour_of_distinct_history_rows(run):
    history = {r["id"]: r for r in run.history().collect()}
    capped = run.capped().collect()
    ids = [r["id"] for r in capped]
    assert len(ids) == len(set(ids)) and set(ids) <= set(history)
    per_hour_hist = {}
    for r in history.values():
        per_hour_hist[r["hour"]] = per_hour_hist.get(r["hour"], 0) + 1
    per_hour = {}
    for r in capped:
        per_hour[r["hour"]] = per_hour.get(r["hour"], 0) + 1
        assert r["value"] == history[r["id"]]["value"]
    assert per_hour == {h: min(20, k) for h, k in per_hour_hist.items()}
    again = sorted(r["id"] for r in run.capped().collect())
    assert again == sorted(ids)


def test_training_set_and_split(run, spark, tables_dir):
    training = run.training()
    supplement = spark.read.parquet(f"{tables_dir}/training_supplement.parquet").filter(
        F.col("building_id") == run.building_id
    )
    counts = {r["source"]: r["count"] for r in training.groupBy("source").count().collect()}
    assert counts.get("supplement", 0) == supplement.count()
    assert counts.get("real", 0) == run.capped().count()
    parts = {r["part"]: r["count"] for r in training.groupBy("part").count().collect()}
    total = sum(parts.values())
    assert abs(parts.get("test", 0) / total - 0.2) < 0.05


@pytest.fixture(scope="module")
def saved(run):
    """The run's training rows, and ridge coefficients of their train part in closed form."""
    rows = run.saved("training").toPandas()
    train = rows[rows["part"] == "train"]
    a = np.column_stack([np.ones(len(train)), train[features.FEATURES].to_numpy(float)])
    penalty = models.RIDGE_ALPHA * np.diag([0.0, 1, 1, 1, 1])
    return rows, np.linalg.solve(a.T @ a + penalty, a.T @ train["value"].to_numpy(float))


def test_ridge_equals_closed_form(run, saved, spark):
    rows, expected = saved
    found = models.fit_ridge(run.saved("training").filter("part = 'train'"), ["building_id"]).first()
    assert np.allclose([found[name] for name in ("intercept", *features.FEATURES)], expected, rtol=1e-6, atol=1e-5)
    horizon = features.horizon(spark, run.as_of).toPandas()
    ahead = np.maximum(expected[0] + horizon[features.FEATURES].to_numpy(float) @ expected[1:], 0)
    assert np.allclose([r["predicted_ridge"] for r in run.forecast().collect()], ahead, atol=0.011)
    test = rows[rows["part"] == "test"]
    y = test["value"].to_numpy(float)
    error = expected[0] + test[features.FEATURES].to_numpy(float) @ expected[1:] - y
    row = {r["model"]: r for r in run.metrics().collect()}["ridge"]
    assert abs(row["mae"] - np.mean(np.abs(error))) <= 0.011 and abs(row["r2"] - (1 - np.sum(error**2) / np.sum((y - y.mean()) ** 2))) <= 0.0002
    assert (row["train_rows"], row["test_rows"]) == (len(rows) - len(test), len(test))


def test_forecasts_and_importances(run):
    out = run.forecast().collect()
    assert [r["step"] for r in out] == list(range(24))
    assert all(r["predicted_ridge"] >= 0 and r["predicted_forest"] >= 0 for r in out)
    values = run.saved("training").filter(F.col("part") == "train").agg(F.min("value"), F.max("value")).first()
    assert all(max(values[0], 0) - 0.01 <= r["predicted_forest"] <= values[1] + 0.01 for r in out)
    imp = run.importances().collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-3
    assert [r["importance"] for r in imp] == sorted((r["importance"] for r in imp), reverse=True)


def _plain_tree(rows, least):
    """Leaves of a regression tree over rows (slot, count, value sum), as {slot: mean}: every split tried on every row."""
    n, s = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best = (1e-9 * s * s / n, None)
    for name in features.FEATURES:
        of = {r[0]: round(models._features(r[0])[name], 9) for r in rows}
        for most in sorted(set(of.values()))[:-1]:
            left = [r for r in rows if of[r[0]] <= most]
            a, b = sum(r[1] for r in left), sum(r[2] for r in left)
            if min(a, n - a) >= least and (gain := b * b / a + (s - b) ** 2 / (n - a) - s * s / n) > best[0] * (1 + 1e-9):
                best = (gain, left)
    if best[1] is None:
        return {r[0]: s / n for r in rows}
    kept = {r[0] for r in best[1]}
    return _plain_tree(best[1], least) | _plain_tree([r for r in rows if r[0] not in kept], least)


def test_trees_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(b, i, i % 24, int(rng.integers(0, 7)), round(float(rng.normal(50 * (b == "B1") + 9 * (i % 24), 8)), 2)) for b in ("B1", "B2") for i in range(400)]
    train = spark.createDataFrame(rows, "building_id string, row_id long, hour int, weekday int, value double")
    leaves = models.fit_forest(train, ["building_id"], trees=4).collect()
    uniform = F.pmod(F.xxhash64("building_id", "row_id", "tree", F.lit(features.SEED)), F.lit(1 << 30)) / (1 << 30)
    drawn = train.crossJoin(spark.range(1, 5).select(F.col("id").cast("int").alias("tree"))).withColumn("times", models._poisson(uniform))
    slots = drawn.groupBy("building_id", "tree", models.slot(F.col("hour"), F.col("weekday")).alias("slot")).agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.col("value")).alias("s"))
    assert 0.9 < drawn.agg(F.avg("times")).first()[0] < 1.1
    for building in ("B1", "B2"):
        for tree in range(1, 5):
            own = [(r["slot"], r["n"], r["s"]) for r in slots.filter((F.col("building_id") == building) & (F.col("tree") == tree)).collect() if r["n"]]
            expected = _plain_tree(own, 10)
            found = {at: r["value"] for r in leaves if (r["building_id"], r["tree"]) == (building, tree) for at in r["slots"]}
            assert sorted(found) == list(range(48))
            assert {at: pytest.approx(found[at], rel=1e-6) for at in expected} == expected


def test_all_buildings_equal_single_building(run, spark, tables_dir):
    found = forecasting.forecast_all_buildings(spark, tables_dir, as_of=run.as_of)
    assert found.groupBy("building_id").count().filter("count != 24").count() == 0
    columns = ["step", "label", "predicted_ridge", "predicted_forest"]
    own = found.filter(F.col("building_id") == run.building_id).orderBy("step").select(columns).collect()
    assert own == run.forecast().select(columns).collect()


def test_one_row_gives_a_forecast(spark):
    train = spark.createDataFrame([("B1", 1, 5, 2, 7.5)], "building_id string, row_id long, hour int, weekday int, value double")
    values = models.slot_values(models.fit_ridge(train, ["building_id"]), models.fit_forest(train, ["building_id"]), ["building_id"]).collect()
    assert len(values) == 48 and {round(r["forest"], 6) for r in values} == {7.5} == {round(r["ridge"], 6) for r in values}


def test_backtest_knows_only_earlier_readings(spark, tmp_path):
    # Made-up hourly load of two buildings over five days, and one building with supplementary rows alone.
    start = dt.datetime(2025, 4, 20, tzinfo=dt.timezone.utc)
    as_of = "2025-04-25 00:00:00"

    def replay(name, later):
        folder = tmp_path / name
        rows = [(2 * h + b, f"B{b}", start + dt.timedelta(hours=h), 10 * b + h % 24 + (later if h >= 96 else 0)) for h in range(120) for b in (0, 1)]
        rows += [(1000, "B0", start + dt.timedelta(hours=100), None), (1001, "B2", start + dt.timedelta(hours=97, minutes=30), 5), (1002, "B2", start + dt.timedelta(hours=97, minutes=40), 6), (1003, "B3", start + dt.timedelta(hours=119), 1)]
        readings = spark.createDataFrame([(i, b, t, None if v is None else v) for i, b, t, v in rows], "id long, building_id string, event_time timestamp, value int")
        readings.withColumn("value", F.col("value").cast("decimal(12,2)")).write.parquet(f"{folder}/energy_readings.parquet")
        supplement = spark.createDataFrame([("B2", h, 0, 3.0) for h in range(24)], "building_id string, hour int, weekday int, value double")
        supplement.write.parquet(f"{folder}/training_supplement.parquet")
        found = forecasting.forecast_backtest(spark, str(folder), as_of, days=3, root=f"{folder}/out")
        return folder, {(str(r["origin"])[:10], r["building_id"], r["step"]): r for r in found.collect()}

    folder, first = replay("first", 0)
    _, second = replay("second", 500)
    assert len(first) == 3 * 48 + 1 and first.keys() == second.keys()
    assert first["2025-04-24", "B2", 1]["actual"] == 5.5 and ("2025-04-24", "B3", 23) not in first
    for key, row in first.items():
        assert row["predicted_ridge"] == second[key]["predicted_ridge"] and row["predicted_forest"] == second[key]["predicted_forest"]
        assert (row["actual"] != second[key]["actual"]) == (key[0] == "2025-04-24" and key[1] != "B2")
    # The same as a forecast from readings that end at the origin.
    readings = spark.read.parquet(f"{folder}/energy_readings.parquet").filter(F.col("event_time") < "2025-04-23 00:00:00")
    readings.write.parquet(f"{tmp_path}/cut/energy_readings.parquet")
    spark.read.parquet(f"{folder}/training_supplement.parquet").write.parquet(f"{tmp_path}/cut/training_supplement.parquet")
    for r in forecasting.forecast_all_buildings(spark, f"{tmp_path}/cut", "2025-04-23 00:00:00", root=f"{tmp_path}/cut/out").collect():
        if same := first.get(("2025-04-23", r["building_id"], r["step"])):
            assert (r["predicted_ridge"], r["predicted_forest"]) == (same["predicted_ridge"], same["predicted_forest"])


def test_forest_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 10)
    train = spark.range(400).selectExpr("concat('B', id % 50) as building_id", "id as row_id", "int(id % 24) as hour", "int(id % 7) as weekday", "double(id) as value")
    leaves = models.fit_forest(train, ["building_id"], trees=2)
    assert leaves.select(F.spark_partition_id()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
