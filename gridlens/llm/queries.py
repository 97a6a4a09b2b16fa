"""The training-data jobs over the corpus tables: each takes the folder of the tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.corpus import table
from gridlens.llm.fuzzy_lines import remove_fuzzy_lines
from gridlens.llm.item_search import search_items
from gridlens.llm.main_text import extract_main_text
from gridlens.llm.merkle import fold, merkle_manifest, row_hash
from gridlens.llm.mixing import count_words, cycled_weights, mix_sources
from gridlens.llm.near_duplicates import near_duplicate_groups
from gridlens.llm.near_vectors import near_vector_groups
from gridlens.llm.packing import pack_documents
from gridlens.llm.pieces import encode_pieces
from gridlens.llm.quality_rules import judge_quality
from gridlens.llm.repeated_bytes import remove_repeated_bytes
from gridlens.llm.repeated_sentences import remove_repeated_sentences
from gridlens.llm.secret_scan import KINDS, scan_secrets


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of a group is kept."""
    return near_vector_groups(table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without 400-byte strings that occur elsewhere, as counts and a digest."""
    found = remove_repeated_bytes(table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents and the number of documents each is linked with."""
    return near_duplicate_groups(table(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of plain ones by kind, a digest of their places, and all places."""
    plain = F.filter("secrets", lambda x: x["path"] == "")

    def places(found):
        return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    counts = [F.expr(f"cast(size(filter(secrets, x -> x.path = '' and x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return scan_secrets(table(spark, tables_dir, "documents")).select("doc_id", *counts, F.sha2(places(plain), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    return judge_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2048 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def without_repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return remove_repeated_sentences(table(spark, tables_dir, "documents"))


def without_fuzzy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line nearly equals."""
    return remove_fuzzy_lines(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document for a mix of half again the corpus's size, sources weighing 5, 2, 1 in turn."""
    sized = count_words(table(spark, tables_dir, "documents"))
    return mix_sources(sized, cycled_weights(sized, [5, 2, 1]), share=1.5, most=2)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and digests."""
    encoded = encode_pieces(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search_items(table(spark, tables_dir, "benchmark"), table(spark, tables_dir, "documents"), k=20)


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents by source, and which documents still verify after half of them lost their line breaks.

    The proofs are made from the documents as they are.  Documents whose id has
    an even CRC-32 are then checked without the line breaks in their text.
    """

    def leaf(text):
        return row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    docs = table(spark, tables_dir, "documents")
    rows = docs.select(F.col("source").cast("string").alias("group"), F.col("doc_id").cast("long").alias("key"), leaf(F.col("text")).alias("leaf"), leaf(changed).alias("note"))
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    found = merkle_manifest(rows).withColumn("folded_root", fold(F.col("note"), F.col("path")))
    return found.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
