"""Usage split: each reading fans out to lighting, air-conditioning and outlet rows.

The ratios depend on the building's type (exact text).  The type comes from a
size-checked broadcast of the building table; the ratio itself is an inline
``CASE`` over the fixed ratio table, so no second join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.labels import SUB_TYPES, usage_ratio
from gridlens.operators.joins import lookup_join


def with_building_type(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    types = buildings.select("building_id", F.col("building_type").alias("__btype"))
    return lookup_join(readings, types, "building_id", "left")


def explode_usage(readings: DataFrame, buildings: DataFrame, keys: list[str]) -> DataFrame:
    """Three rows per reading: ``keys`` + building_id, sub_type, value (2 decimals), event_time."""
    typed = with_building_type(readings, buildings)
    parts = F.array(
        *[
            F.struct(
                F.lit(sub).alias("sub_type"),
                F.round(F.col("value") * usage_ratio(F.col("__btype"), sub), 2).cast("decimal(12,2)").alias("value"),
            )
            for sub in SUB_TYPES
        ]
    )
    return typed.select(*keys, "building_id", F.inline(parts), "event_time").select(
        *keys, "building_id", "sub_type", "value", "event_time"
    )


def usage_breakdown(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Usage rows of stored readings, keyed by the reading id."""
    return explode_usage(readings, buildings, ["id"])
