"""Forecast models of many groups at once: ridge and random forest.

All four features follow from the hour and from whether the day is a weekend.  A
group's training rows therefore fall into 48 time slots, and a model is the load
that it gives each slot.  One building, all buildings, or every building at
several points in time are fitted by the same functions; ``keys`` name the
columns that tell the groups apart, and groups are never mixed.

Ridge: least squares with an unpenalised intercept and the penalty
``alpha * sum(coef^2)``, solved from grouped sums.

Forest: 100 trees on bootstrap samples, at least 10 rows per leaf, no other limit
of depth, every feature tried at each split.  A tree starts as one leaf that
holds all slots, and each step cuts every leaf where that lowers the squared
error most.  Values are summed as whole millionths, so that the result does not
depend on the order of the rows.  Spark draws the samples and sums them by slot;
tasks then grow many trees at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions import labels
from gridlens.functions.numeric import clip0, round_double
from gridlens.ml.features import FEATURES, SEED

RIDGE_ALPHA = 1.0
FOREST_TREES = 100
FOREST_MIN_LEAF = 10

ROWS_PER_TASK = 20_000  # training rows, each drawn once per tree
TREES_AT_ONCE = 500  # about 10 MB of leaves

UNIT = 1_000_000
SLOTS = range(48)  # hour of day, on weekends plus 24


def slot(hour: Column, weekday: Column) -> Column:
    """The time slot of an hour and weekday (Monday = 0)."""
    return (hour + F.when(weekday >= 5, 24).otherwise(0)).cast("int")


def _features(at: int) -> dict[str, float]:
    """The feature values of a slot."""
    hour, angle = at % 24, 2 * math.pi * (at % 24) / 24
    daytime = labels.PEAK_START <= hour < labels.PEAK_END
    return {"is_daytime": float(daytime), "is_weekend": float(at >= 24), "hour_sin": math.sin(angle), "hour_cos": math.cos(angle)}


def _feature(name: str) -> Column:
    """A feature as a function of the column ``slot``."""
    return F.array(*[F.lit(_features(at)[name]) for at in SLOTS])[F.col("slot")]


def _in_slots(train: DataFrame, keys: list[str], weight: Column) -> DataFrame:
    """Rows and their sum of values (in units) for each group and slot, rows counted ``weight`` times."""
    value = F.round(F.col("value") * UNIT).cast("long")
    return train.groupBy(*keys, slot(F.col("hour"), F.col("weekday")).alias("slot")).agg(F.sum(weight).alias("n"), F.sum(weight * value).alias("s"))


def fit_ridge(train: DataFrame, keys: list[str], alpha: float = RIDGE_ALPHA) -> DataFrame:
    """The keys, intercept and one coefficient column per feature, for each group of rows (hour, weekday, value)."""
    rows = _in_slots(train, keys, F.lit(1)).select(*keys, F.col("n").cast("double"), (F.col("s") / UNIT).alias("s"), *[_feature(name).alias(name) for name in FEATURES])
    size = range(len(FEATURES))
    sums = [F.sum("n").alias("n"), F.sum("s").alias("s")]
    sums += [F.sum(F.col("n") * F.col(x)).alias(f"m{i}") for i, x in enumerate(FEATURES)]
    sums += [F.sum(F.col("s") * F.col(x)).alias(f"b{i}") for i, x in enumerate(FEATURES)]
    sums += [F.sum(F.col("n") * F.col(x) * F.col(y)).alias(f"a{i}{j}") for i, x in enumerate(FEATURES) for j, y in enumerate(FEATURES)]
    state = rows.groupBy(*keys).agg(*sums)
    # Around the means the intercept drops out; the penalty makes the rest solvable without exchanging rows.
    centred = {f"b{i}": F.col(f"b{i}") - F.col(f"m{i}") * F.col("s") / F.col("n") for i in size}
    centred |= {f"a{i}{j}": F.col(f"a{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") / F.col("n") + (alpha if i == j else 0.0) for i in size for j in size}
    state = state.withColumns(centred)
    for k in size:
        others = [i for i in size if i != k]
        factor = {i: F.col(f"a{i}{k}") / F.col(f"a{k}{k}") for i in others}
        step = {f"b{i}": F.col(f"b{i}") - factor[i] * F.col(f"b{k}") for i in others}
        step |= {f"a{i}{j}": F.col(f"a{i}{j}") - factor[i] * F.col(f"a{k}{j}") for i in others for j in size if j > k}
        state = state.withColumns(step)
    coefficients = {name: F.col(f"b{i}") / F.col(f"a{i}{i}") for i, name in enumerate(FEATURES)}
    moved = sum((coefficients[name] * F.col(f"m{i}") for i, name in enumerate(FEATURES)), F.lit(0.0))
    return state.select(*keys, ((F.col("s") - moved) / F.col("n")).alias("intercept"), *[c.alias(name) for name, c in coefficients.items()])


def _cuts() -> tuple[np.ndarray, np.ndarray]:
    """Every way to cut the slots in two by one feature: the feature's number, and for each slot whether it lies on the left."""
    number, left = [], []
    for i, name in enumerate(FEATURES):
        values = np.array([round(_features(at)[name], 9) for at in SLOTS])
        for most in np.unique(values)[:-1]:
            number.append(i)
            left.append(values <= most)
    return np.array(number), np.array(left)


def _grow(n: np.ndarray, s: np.ndarray, min_leaf: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow many trees at once from the rows and sums of values (in units) of each tree and slot.

    Returns the leaves: tree, slots held, value, and the error removed so far per feature.
    """
    number, left = _cuts()
    bits = left @ (1 << np.arange(len(SLOTS)))
    sides = left.T.astype(float)

    def on_left(x: np.ndarray) -> np.ndarray:
        """Sums left of every cut; halves of the numbers keep them exact."""
        high, low = x >> 26, x & ((1 << 26) - 1)
        return ((high @ sides).astype(np.int64) << 26) + (low @ sides).astype(np.int64)

    def square(s: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (s / UNIT) * (s / UNIT) / n

    tree, held, gains = np.arange(len(n)), np.ones(n.shape, bool), np.zeros((len(n), len(FEATURES)))
    done = []
    while len(tree):
        rows, total = n.sum(1), s.sum(1)
        n_left, s_left = on_left(n), on_left(s)
        possible = (n_left >= min_leaf) & (rows[:, None] - n_left >= min_leaf)
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = square(s_left, n_left) + square(total[:, None] - s_left, rows[:, None] - n_left) - square(total, rows)[:, None]
        gain = np.where(possible, gain, -np.inf)
        best = gain.max(1)
        # Inside a leaf many cuts part the slots alike or equally well: the largest left side by its bits decides.
        inside = (held @ (1 << np.arange(len(SLOTS))))[:, None] & bits
        cut = np.where(gain == best[:, None], inside, -1).argmax(1)
        useful = best > 1e-12 * square(total, rows)
        closed = ~useful
        done.append((tree[closed], held[closed], total[closed] / rows[closed] / UNIT, gains[closed]))
        tree, held, n, s, gains, cut = (x[useful] for x in (tree, held, n, s, gains, cut))
        side = left[cut]
        own = gains.copy()
        own[np.arange(len(cut)), number[cut]] += best[useful]
        tree, gains = np.concatenate([tree, tree]), np.concatenate([own, np.zeros_like(own)])
        held, n, s = np.concatenate([held & side, held & ~side]), np.concatenate([n * side, n * ~side]), np.concatenate([s * side, s * ~side])
    return tuple(np.concatenate(x) for x in zip(*done, strict=True))


def _poisson(uniform: Column) -> Column:
    """How often a bootstrap sample draws a row: a count with mean 1 from a uniform number."""
    below, times = 0.0, F.lit(0)
    for k in range(9):
        below += math.exp(-1) / math.factorial(k)
        times = times + (uniform >= below).cast("int")
    return times


def fit_forest(train: DataFrame, keys: list[str], trees: int = FOREST_TREES, min_leaf: int = FOREST_MIN_LEAF, seed: int = SEED) -> DataFrame:
    """The leaves of each group's trees: keys, tree, slots, value and gains (error removed by the leaf's splits, per feature).

    train: building_id, row_id, hour, weekday and value besides the keys.  A
    row is drawn equally often in every group that holds it.
    """
    # Few bytes, much work: a fixed number of partitions keeps Spark from merging them.
    spark = train.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, train.count() // ROWS_PER_TASK)
    drawn = train.repartition(parts, *keys).withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees))))
    uniform = F.pmod(F.xxhash64("building_id", "row_id", "tree", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    sums = _in_slots(drawn.withColumn("times", _poisson(uniform)).where("times > 0"), [*keys, "tree"], F.col("times"))
    roots = sums.groupBy(*keys, "tree").agg(F.collect_list(F.struct("slot", "n", "s")).alias("held"))

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(low, TREES_AT_ONCE) for whole in batches for low in range(0, whole.num_rows, TREES_AT_ONCE)):
            held = batch.column("held")
            tree = np.repeat(np.arange(batch.num_rows), held.value_lengths().to_numpy(zero_copy_only=False))
            at, *filled = (x.to_numpy(zero_copy_only=False) for x in held.flatten().flatten())
            n, s = np.zeros((2, batch.num_rows, len(SLOTS)), np.int64)
            n[tree, at], s[tree, at] = filled
            tree, slots, value, gains = _grow(n, s, min_leaf)
            ends = np.append(0, np.cumsum(slots.sum(1))).astype(np.int32)
            slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(slots)[1].astype(np.int32)))
            gains = pa.ListArray.from_arrays(pa.array(np.arange(len(tree) + 1, dtype=np.int32) * len(FEATURES)), pa.array(gains.ravel()))
            named = [batch.column(name).take(pa.array(tree)) for name in [*keys, "tree"]]
            yield pa.RecordBatch.from_arrays([*named, slots, pa.array(value), gains], [*keys, "tree", "slots", "value", "gains"])

    leaf = T.StructType().add("slots", T.ArrayType(T.IntegerType())).add("value", "double").add("gains", T.ArrayType(T.DoubleType()))
    return roots.mapInArrow(grown, T.StructType([roots.schema[name] for name in [*keys, "tree"]] + leaf.fields))


def slot_values(ridge: DataFrame, leaves: DataFrame, keys: list[str]) -> DataFrame:
    """keys, slot, ridge and forest: what the two models of each group give for every slot."""
    units = F.round(F.col("value") * UNIT).cast("long")
    forest = leaves.select(*keys, F.explode("slots").alias("slot"), units.alias("units")).groupBy(*keys, "slot").agg((F.sum("units") / F.count("units") / UNIT).alias("forest"))
    linear = F.col("intercept") + sum((F.col(name) * _feature(name) for name in FEATURES), F.lit(0.0))
    return forest.join(ridge, keys).select(*keys, "slot", linear.alias("ridge"), "forest")


def forecasts(values: DataFrame, horizon: DataFrame, keys: list[str]) -> DataFrame:
    """keys, step, label and both forecasts, at least 0, for every hour of the horizon (step, label, hour, weekday and any of the keys)."""
    steps = horizon.withColumn("slot", slot(F.col("hour"), F.col("weekday"))).drop("hour", "weekday")
    on = ["slot", *[key for key in keys if key in horizon.columns]]
    both = [round_double(clip0(model), 2).alias(f"predicted_{model}") for model in ("ridge", "forest")]
    return values.join(F.broadcast(steps), on).select(*keys, "step", "label", *both)


def metrics(values: DataFrame, training: DataFrame, keys: list[str]) -> DataFrame:
    """Per group and model: held-out mean absolute error, R^2 around the held-out mean, and row counts.

    training: rows with source and part.  Without held-out rows the errors are null.
    """
    rows = training.withColumn("slot", slot(F.col("hour"), F.col("weekday"))).join(values, [*keys, "slot"])
    held_out = F.col("part") == "test"
    measures = [F.count_if(~held_out).alias("train_rows"), F.count_if(held_out).alias("test_rows")]
    measures += [F.count_if(F.col("source") == source).alias(source) for source in ("real", "supplement")]
    measures.append((F.var_pop(F.when(held_out, F.col("value"))) * F.count_if(held_out)).alias("spread"))
    for model in ("ridge", "forest"):
        error = F.when(held_out, F.col(model) - F.col("value"))
        measures += [F.avg(F.abs(error)).alias(f"{model}_mae"), F.sum(error * error).alias(f"{model}_sse")]
    models = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"{m}_mae").alias("mae"), F.col(f"{m}_sse").alias("sse")) for m in ("ridge", "forest")])
    found = rows.groupBy(*keys).agg(*measures).withColumn("m", F.explode(models))
    r2 = F.when(F.col("spread") > 0, 1 - F.try_divide(F.col("m.sse"), F.col("spread")))
    source = F.format_string("%d real rows + %d supplementary rows", "real", "supplement")
    return found.select(*keys, "m.model", round_double("m.mae", 2).alias("mae"), round_double(r2, 4).alias("r2"), "train_rows", "test_rows", source.alias("data_source"))


def importances(leaves: DataFrame, keys: list[str]) -> DataFrame:
    """keys, feature, label and importance: each feature's share of the error that the forest's splits removed."""
    # Whole units keep the sums free of the order of the rows.
    gains = [F.sum(F.col("gains")[i].cast("decimal(38,3)")).alias(name) for i, name in enumerate(FEATURES)]
    total = sum((F.col(name) for name in FEATURES), F.lit(0))
    rows = F.array(*[F.struct(F.lit(name).alias("feature"), F.lit(labels.FEATURE_LABELS[name]).alias("label"), F.col(name).alias("gain")) for name in FEATURES])
    found = leaves.groupBy(*keys).agg(*gains).select(*keys, total.alias("total"), F.explode(rows).alias("f"))
    share = F.coalesce(F.try_divide(F.col("f.gain").cast("double"), F.col("total").cast("double")), F.lit(0.0))
    return found.select(*keys, "f.feature", "f.label", round_double(share, 4).alias("importance"))
