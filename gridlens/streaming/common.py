"""Shared pieces of the streaming jobs: sources, folders, triggers and idempotent batch writes.

Every streaming job keeps its checkpoint and its output tables below
``<spark.checkpoint.dir>/streams/<job>-<source hash>``, so two jobs never
share state and a restarted job resumes exactly where it stopped.  Sinks
written from ``foreachBatch`` overwrite the partition of their own batch id,
which makes a replayed batch (after a failure) replace its earlier attempt
instead of adding rows twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridlens.catalog import table_path
from gridlens.session import checkpoint_dir
from gridlens.sources import sinks


# Version of the checkpoint and sink layout; a new layout starts new folders
# instead of resuming state written by an older one.
STATE_LAYOUT = 6


def job_root(spark: SparkSession, job: str, source: str, state_root: str | None = None) -> str:
    """Folder of one streaming job over one source: ``<state_root or checkpoint dir/streams>/<job>-<tag>``."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    base = state_root.rstrip("/") if state_root else f"{checkpoint_dir(spark)}/streams"
    return f"{base}/{job}-{digest}-v{STATE_LAYOUT}"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a stored table, with the table's own schema.

    A table that is a directory is streamed file by file as files land; a
    single-file table is addressed through a one-file glob, since the file
    source watches folders.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if _is_file(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query; ``trigger`` defaults to processing everything available, then stopping."""
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_end(query: StreamingQuery) -> None:
    """Wait for a query whose trigger ends (availableNow) and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_end(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> None:
    """Run a query until its trigger is exhausted (availableNow) and surface failures."""
    await_end(start(writer, checkpoint, trigger))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: list[str] | None = None) -> None:
    """Write one micro-batch so that a replay of the same batch id replaces it.

    Rows are first gathered by partition column, which gives few files per date.
    """
    cols = [*(partition_cols or []), "batch_id"]
    sinks.replace_partitions(df.withColumn("batch_id", F.lit(int(batch_id))), path, cols, rebalance=bool(partition_cols))


def previous_state(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """The small table that the batch before left below ``path``; empty for the first batch.

    There are two slots.  A batch reads the one that its predecessor wrote and
    replaces the other, so a replayed batch finds what it read the first time.
    """
    return sinks.read_back(spark, f"{path}/{(batch_id - 1) % 2}", schema) if batch_id else spark.createDataFrame([], schema)


def keep_state(df: DataFrame, path: str, batch_id: int) -> None:
    """Leave a small table for the next batch."""
    sinks.overwrite(df, f"{path}/{batch_id % 2}")
