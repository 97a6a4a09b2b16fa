"""Cleaning of a document corpus for training: quality rules, line and document deduplication, source mix, packing.

Each stage takes the documents that its predecessor kept.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import stages
from gridlens.llm.corpus import table
from gridlens.session import checkpoint_dir

STAGES = [
    ("quality rules", stages.passing_documents),
    ("line dedup", stages.distinct_lines),
    ("near duplicates", stages.distinct_documents),
    ("source mix", stages.mixed_documents),
    ("packing", stages.packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table, writing the result of each as a table in the shared folder."""
    docs = table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
