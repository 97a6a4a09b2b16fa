"""Joins against dimension tables with a checked broadcast.

Dimension tables (buildings, meters, rules) are small next to the readings,
but they still grow with the campus.  A dimension is broadcast only when its
row count is under a limit; beyond it the join falls back to a shuffle join
that adaptive execution can still split for skewed keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import checkpoint_dir

# Largest dimension (rows) shipped to every task.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    facts: DataFrame,
    dim: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to a dimension, broadcasting the dimension when it is small enough."""
    if fits_broadcast(dim, max_rows):
        dim = F.broadcast(dim)
    return facts.join(dim, on=on, how=how)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and keep it in the shared checkpoint folder.

    Per-key statistics are joined back to the rows they came from; writing
    them once as a table (which also cuts lineage) means the size check and
    the join read the stored rows instead of recomputing the upstream plan,
    and a lost executor does not lose them.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/intermediate/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stats_join(
    facts: DataFrame,
    stats: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join per-key statistics derived from ``facts`` back onto it (materialised, size-checked)."""
    return lookup_join(facts, materialize(stats), on, how, max_rows)


def one_row_join(left: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``left``.

    The single row is broadcast and matched on a constant key, so ``left``
    keeps its partitioning and no row pairs are formed.
    """
    key = "__one_row_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return left.withColumn(key, F.lit(1)).join(right, key, "inner").drop(key)
