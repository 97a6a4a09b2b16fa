"""Table writes: date-partitioned appends and idempotent partition replacement.

Replacing a day means overwriting exactly the ``stat_date`` / ``event_date``
partitions present in the written frame (dynamic partition overwrite); other
partitions stay untouched, and a re-run after a failure writes the same files
again instead of adding rows twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from gridlens.session import checkpoint_dir


def source_tag(tables_dir: str) -> str:
    """Short stable tag of a source tables folder, to keep derived tables of different sources apart."""
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def warehouse_path(spark: SparkSession, name: str, root: str | None = None, source: str | None = None) -> str:
    """Location of a derived table.

    ``root`` if given; else below the shared checkpoint folder, in a folder
    per source tables folder when ``source`` is given.
    """
    if root:
        return f"{root.rstrip('/')}/{name}"
    base = f"{checkpoint_dir(spark)}/tables"
    if source:
        base = f"{base}/source={source_tag(source)}"
    return f"{base}/{name}"


def replace_partitions(df: DataFrame, path: str, partition_cols: str | list[str], rebalance: bool = True) -> None:
    """Overwrite only the partitions of ``partition_cols`` present in ``df``.

    With ``rebalance`` the rows are first rebalanced by the partition columns:
    adaptive execution clusters each partition value into few tasks (merging
    small pieces and splitting large ones), so a write that spans many
    partitions produces a few files per partition rather than one per task and
    partition.  Writes that touch only a few partitions skip that shuffle.
    """
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    source = df.hint("rebalance", *cols) if rebalance else df
    (
        source.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Overwrite one partition of a table; it becomes empty when ``df`` has no rows."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value.replace(':', '%3A')}")


def replace_all(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite a whole partitioned table, so partitions that ``df`` lacks go."""
    writer = df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(partition_col).parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (file or folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def read_back(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table, with ``schema`` if given; an empty or missing table then gives an empty frame."""
    if schema is None:
        return spark.read.parquet(path)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
