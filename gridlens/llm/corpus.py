"""Access to the corpus tables and to the folder for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a new table in the shared folder and read it back: a cut in its lineage that outlives executors."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str) -> DataFrame:
    """The same as stored, with the rows of each key kept together, so that a join or grouping by it need not move them."""
    spark, name = df.sparkSession, f"{key}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", f"{checkpoint_dir(spark)}/{name}").option("compression", "zstd").saveAsTable(name)
    out = spark.table(name)
    spark.sql(f"drop table {name}")  # from the catalog only; the files stay
    return out


BROADCAST_VALUES = 1_000_000  # rows and list items together: below 100 MB


def beside_texts(lists: DataFrame, column: str | None = None, limit: int = BROADCAST_VALUES) -> DataFrame:
    """Prepare a small table for a join with texts, so that the texts need not be shuffled.

    lists: a table with at most one list column, named by ``column``.  It is
    checkpointed and counted; up to ``limit`` values it is sent to every
    executor, above that the join shuffles both sides.  The result is the same.
    """
    lists = lists.checkpoint()
    items = F.sum(F.size(column)) if column else F.lit(0)
    values = lists.agg(F.count(F.lit(1)) + F.coalesce(items, F.lit(0))).first()[0]
    return F.broadcast(lists) if values <= limit else lists
