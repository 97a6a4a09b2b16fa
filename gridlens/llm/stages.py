"""Stages of the corpus pipeline: each takes (spark, docs, tables_dir) and returns documents with the columns of docs.

docs: doc_id, text, source, lang, n_chars and any others, which are passed on.
Every stage takes an empty table and returns one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import table
from gridlens.llm.fuzzy_lines import remove_fuzzy_lines
from gridlens.llm.mixing import count_words, cycled_weights, scheduled_documents
from gridlens.llm.near_duplicates import near_duplicate_groups
from gridlens.llm.packing import pack_documents
from gridlens.llm.quality_rules import judge_quality
from gridlens.llm.queries import tokenizer_path

STRETCH = 1024  # slots of the mix that stay together in one file


def passing_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules.

    Documents without doc_id, text or enough words go.  Of rows that share a
    doc_id, all stay if one passes.
    """
    good = judge_quality(docs, table(spark, tables_dir, "labels")).where("kept").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier line nearly equals; a document of nothing else goes.

    Different texts under one doc_id are documents of their own; equal rows
    lose the same lines.  A null text stays.
    """
    left = remove_fuzzy_lines(docs).where("n_removed > 0").select("row", F.col("text").alias("left_")).dropDuplicates(["row"]).withColumnRenamed("row", "row_")
    same = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")) == F.col("row_")
    cleaned = docs.join(left, same, "left").where(F.col("left_").isNull() | (F.trim("left_") != ""))
    text = F.coalesce("left_", "text")
    changed = F.when(F.col("left_").isNull(), F.col("n_chars")).otherwise(F.length("left_"))
    return cleaned.withColumn("n_chars", changed.cast("long")).withColumn("text", text).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest doc_id.

    Rows that share this doc_id stay together; those without doc_id go.
    """
    firsts = near_duplicate_groups(docs).where("doc_id = group_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, to the nearest whole number, in the order of its slots.

    Copies of a document lie as far apart as the mix has them.  Documents
    without words or doc_id go; a null source is a source like any other.
    """
    sized = count_words(docs)
    slots = scheduled_documents(sized, cycled_weights(sized, [5, 2, 1]), share=1.5).select(F.col("doc_id").alias("doc_"), F.col("slot").alias("slot_"))
    mixed = docs.join(slots, F.col("doc_id") == F.col("doc_")).withColumn("stretch_", F.floor(F.col("slot_") / STRETCH))
    return mixed.repartition("stretch_").sortWithinPartitions("slot_").select(docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as pieces of training sequences; a null text is an empty document."""
    return pack_documents(docs, tokenizer_path())
