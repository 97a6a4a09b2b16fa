"""Reading cleanup: first-copy dedup, positional gap filling and three-sigma filtering.

All three work per meter.  Gap filling is positional (by row order, not by
time) and can reach arbitrarily far back or ahead for the nearest value, so
it runs per chunk of a meter's rows (see ``sequence.add_chunks``) and patches
chunk borders from a small per-chunk summary: the last and first non-null
value of every chunk and the chunk's row count.  Copies share a meter, so when
every meter fits one partition the first-copy rule runs inside the meter's
window (one shuffle for the whole cleaning); when a meter is hot, copies are
first dropped by an aggregate with map-side combining, so a large group of
copies cannot pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import stats_join
from gridlens.operators.sequence import add_chunks, chunk_rows, deal_out, key_sizes, largest_key, micros

ORDER = ["event_time", "id"]
SIGMA_N = 3


def dedup_first(readings: DataFrame) -> DataFrame:
    """Drop rows with null meter_id; among equal (meter_id, event_time) keep the smallest id.

    An aggregate rather than a window: ``min_by`` over the whole row is
    combined map-side, so even a group of copies holding a large share of
    the table leaves each task as a single row.
    """
    cols = readings.columns
    first = F.min_by(F.struct(*cols), "id").alias("__first")
    return (
        readings.filter(F.col("meter_id").isNotNull())
        .groupBy("meter_id", "event_time")
        .agg(first)
        .select(*[F.col(f"__first.{c}").alias(c) for c in cols])
    )


def _mean_over(value: Column, w) -> Column:
    """Exact mean of non-null decimal values over a window, as double."""
    return (F.sum(value).over(w) / F.count(value).over(w).cast("decimal(20,0)")).cast("double")


def fill_gaps(
    readings: DataFrame, dedup: bool = False, rows_per_chunk: int | None = None
) -> tuple[DataFrame, list[str] | None]:
    """Per-meter positional interpolation of null values; adds double ``filled``.

    Rows with null meter_id are dropped.  With ``dedup`` the first-copy rule
    of ``dedup_first`` is applied first.  Returns
    the rows and, when every meter fitted one partition, the window partition
    columns the rows are already clustered by (else None).
    """
    rows = readings.filter(F.col("meter_id").isNotNull())
    size = chunk_rows(rows, rows_per_chunk)
    largest, total = key_sizes(rows, ["meter_id"])
    meters_fit = largest <= size
    if meters_fit:
        rows = deal_out(rows, ["meter_id"], total)
    elif dedup:
        # A hot meter: drop copies with the map-side combined aggregate first,
        # so a large group of copies never reaches one chunk.
        rows = dedup_first(rows)
    chunked = add_chunks(rows, ["meter_id"], micros("event_time"), size, keys_fit=meters_fit)
    part = chunked.part
    w = Window.partitionBy(*part).orderBy(*ORDER)
    data = chunked.df
    if dedup and meters_fit:
        # Every meter fits one partition, so its copies do too: keep the first
        # row of each (meter, time) run inside the meter's own window.
        prev_time = F.lag("event_time").over(w)
        data = (
            data.withColumn("__first", prev_time.isNull() | (prev_time != F.col("event_time")))
            .filter("__first")
            .drop("__first")
        )

    # Both neighbours use running frames (unbounded preceding .. current row),
    # which Spark evaluates incrementally; the next value is the running last
    # value in reverse order.
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    reverse = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in ORDER])
    after = reverse.rowsBetween(Window.unboundedPreceding, 0)
    nn_pos = F.when(F.col("value").isNotNull(), F.col("__pos"))
    local = data.withColumn("__pos", F.row_number().over(w)).select(
        "*",
        F.last(F.col("value"), ignorenulls=True).over(before).alias("__pv"),
        F.last(nn_pos, ignorenulls=True).over(before).alias("__pp"),
        F.last(F.col("value"), ignorenulls=True).over(after).alias("__nv"),
        F.last(nn_pos, ignorenulls=True).over(after).alias("__np"),
    )

    if not chunked.split:
        joined = local.select(
            "*",
            _mean_over(F.col("value"), Window.partitionBy(*part)).alias("__mean"),
            F.lit(0).cast("long").alias("__off"),
            F.lit(None).cast("struct<v:decimal(12,2),p:long>").alias("__prev"),
            F.lit(None).cast("struct<v:decimal(12,2),p:long>").alias("__next"),
        )
    else:
        means = data.groupBy("meter_id").agg(
            (F.sum("value") / F.count("value").cast("decimal(20,0)")).cast("double").alias("__mean")
        )
        chunks = local.groupBy(*part).agg(
            F.count(F.lit(1)).alias("__cnt"),
            F.min_by("value", nn_pos).alias("__fv"),
            F.min(nn_pos).alias("__fp"),
            F.max_by("value", nn_pos).alias("__lv"),
            F.max(nn_pos).alias("__lp"),
        )
        cw = Window.partitionBy("meter_id").orderBy("__chunk")
        offset = F.coalesce(F.sum("__cnt").over(cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        chunks = chunks.withColumn("__off", offset.cast("long"))
        last_nn = F.when(
            F.col("__lp").isNotNull(), F.struct(F.col("__lv").alias("v"), (F.col("__off") + F.col("__lp")).alias("p"))
        )
        first_nn = F.when(
            F.col("__fp").isNotNull(), F.struct(F.col("__fv").alias("v"), (F.col("__off") + F.col("__fp")).alias("p"))
        )
        chunks = chunks.select(
            *part,
            "__off",
            F.last(last_nn, ignorenulls=True).over(cw.rowsBetween(Window.unboundedPreceding, -1)).alias("__prev"),
            F.first(first_nn, ignorenulls=True).over(cw.rowsBetween(1, Window.unboundedFollowing)).alias("__next"),
        )
        joined = stats_join(stats_join(local, chunks, part, "left"), means, ["meter_id"], "left")

    gpos = F.col("__off") + F.col("__pos")
    prev_v = F.coalesce(F.col("__pv"), F.col("__prev.v")).cast("double")
    prev_p = F.coalesce(F.col("__off") + F.col("__pp"), F.col("__prev.p"))
    next_v = F.coalesce(F.col("__nv"), F.col("__next.v")).cast("double")
    next_p = F.coalesce(F.col("__off") + F.col("__np"), F.col("__next.p"))
    line = prev_v + (next_v - prev_v) * (gpos - prev_p).cast("double") / (next_p - prev_p).cast("double")
    filled = (
        F.when(F.col("value").isNotNull(), F.col("value").cast("double"))
        .when(prev_p.isNotNull() & next_p.isNotNull(), line)
        .when(prev_p.isNotNull(), prev_v)
        .otherwise(F.col("__mean"))
    )
    helper = [c for c in joined.columns if c.startswith("__")]
    return joined.withColumn("filled", filled).drop(*helper), (None if chunked.split else part)


def sigma_bounds(df: DataFrame, value: str, n: int = SIGMA_N, clustered_by: list[str] | None = None) -> DataFrame:
    """Keep rows within mean +- n sample std of their meter's non-null ``value``.

    A meter whose deviation is 0 keeps every row (nulls too); a meter with
    fewer than two values (undefined deviation) loses all rows.  When the rows
    are already clustered by meter (``clustered_by``) the statistics are a
    window over those partitions; otherwise they are one small aggregate per
    meter joined back, so a hot meter never lands in one task.
    """
    if clustered_by is not None:
        w = Window.partitionBy(*clustered_by)
        stats_df = df.select("*", F.avg(value).over(w).alias("__m"), F.stddev_samp(value).over(w).alias("__sd"))
    else:
        stats = df.groupBy("meter_id").agg(F.avg(value).alias("__m"), F.stddev_samp(value).alias("__sd"))
        stats_df = stats_join(df, stats, ["meter_id"], "left")
    v, m, sd = F.col(value), F.col("__m"), F.col("__sd")
    keep = F.when(sd == 0, F.lit(True)).otherwise(
        v.isNotNull() & (v >= m - F.lit(n) * sd) & (v <= m + F.lit(n) * sd)
    )
    return stats_df.filter(sd.isNotNull() & keep).drop("__m", "__sd")


def sigma_filter(readings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Drop readings outside three standard deviations of their meter's mean."""
    rows = readings.filter(F.col("meter_id").isNotNull())
    clustered = ["meter_id"] if largest_key(rows, ["meter_id"]) <= chunk_rows(rows, rows_per_chunk) else None
    return sigma_bounds(rows, "value", clustered_by=clustered)


def interpolate_gaps(readings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    filled, _ = fill_gaps(readings, dedup=False, rows_per_chunk=rows_per_chunk)
    return filled.select("id", "building_id", "meter_id", "event_time", F.col("filled").alias("value"))


CLEAN_COLUMNS = ["id", "building_id", "region_id", "meter_id", "value", "voltage", "current_val", "event_time"]


def clean_with_layout(readings: DataFrame, rows_per_chunk: int | None = None) -> tuple[DataFrame, bool]:
    """The cleaned rows, and whether every meter fitted one partition (no meter was chunked)."""
    filled, clustered = fill_gaps(readings, dedup=True, rows_per_chunk=rows_per_chunk)
    filled = filled.withColumn("value", F.col("filled")).drop("filled")
    return sigma_bounds(filled, "value", clustered_by=clustered).select(*CLEAN_COLUMNS), clustered is not None


def clean_readings(readings: DataFrame, rows_per_chunk: int | None = None) -> DataFrame:
    """Dedup, fill gaps, then drop three-sigma outliers per meter; value becomes double."""
    return clean_with_layout(readings, rows_per_chunk)[0]


def stamp(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Add the run's processing time as ``cleaned_at``."""
    return df.withColumn("cleaned_at", processed_at if processed_at is not None else F.current_timestamp())
