"""Removal of long byte strings that occur more than once anywhere in a corpus.

Sorting every suffix of a large corpus moves many times its size.  This module
refines buckets of positions instead, as bucket-pointer suffix sorting does, and
stops as soon as a bucket is settled:

1. Every window of ``length`` bytes is put into the bucket of its anchor, the
   smallest q-gram inside it.  Equal windows have equal anchors at equal
   offsets, and neighbouring windows share an anchor, so a bucket entry stands
   for about a hundred positions.
2. An entry alone in its bucket holds no repeat.  Entries with equal
   surroundings are repeats as a whole.  Only buckets with differing
   surroundings are refined: by the bytes at later offsets, for blocks of
   neighbouring windows, one entry for each distinct surrounding.
3. Blocks that still differ are refined once more, to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.corpus import beside_texts, stored
from gridlens.llm.hashing import SLICE_BYTES, ByteHash, as_long, byte_slices, mix

ANCHOR_SHARE = 2  # an anchor has 1/2 of the window's bytes
BLOCK = 16  # neighbouring windows settled together in the second step
_U = np.uint64
_POSITION = _U((1 << 21) - 1)


def _window_pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Documents in runs of bounded size; a long document comes in pieces that overlap by one window."""
    for first, data, offsets in byte_slices(column):
        if len(data) <= SLICE_BYTES:
            yield first, 0, data, offsets
            continue
        for start in range(0, len(data) - length + 1, SLICE_BYTES):
            piece = data[start : start + SLICE_BYTES + length - 1]
            yield first, start, piece, np.array([0, len(piece)])


def _entries(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...] | None:
    """Bucket entries: anchor hash, surroundings hash, document, first window, windows, anchor's offset in the first."""
    gram = length // ANCHOR_SHARE
    span = length - gram + 1
    windows = len(data) - length + 1
    if windows <= 0:
        return None
    hashes = ByteHash(data)
    at = np.arange(len(data) - gram + 1)
    grams = hashes.of(at, at + gram)
    ranked = (grams & ~_POSITION) | at.astype(_U)
    ranked = np.concatenate([ranked, np.full(-len(ranked) % span, ~_U(0))]).reshape(-1, span)
    before = np.minimum.accumulate(ranked, axis=1).ravel()
    after = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[:windows], before[span - 1 : span - 1 + windows]) & _POSITION).astype(np.int64)

    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:windows]
    window = np.flatnonzero(offsets[doc + 1] - np.arange(windows) >= length)
    if not len(window):
        return None
    anchor = anchor[window]
    cuts = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(window) != 1)) + 1
    low, high = window[np.concatenate([[0], cuts])], window[np.concatenate([cuts, [len(window)]]) - 1]
    anchor = anchor[np.concatenate([[0], cuts])]
    around = hashes.of(low, high + length) ^ mix((anchor - low + 1).astype(_U))
    return grams[anchor], around, doc[low], low - offsets[doc[low]], high - low + 1, anchor - low


def _bucket_entries(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for first, start, data, offsets in _window_pieces(batch.column(1), length):
                if (found := _entries(data, offsets, length)) is None:
                    continue
                bucket, around, doc, low, windows, lead = found
                yield pa.RecordBatch.from_arrays(
                    [as_long(bucket), as_long(around), pa.array(rows[first + doc]), pa.array(low + start), pa.array(windows.astype(np.int32)), pa.array(lead.astype(np.int32))],
                    ["bucket", "around", "row", "low", "windows", "lead"],
                )

    return docs.mapInArrow(scan, "bucket long, around long, row long, low long, windows int, lead int")


def _refined(data: np.ndarray, entries: list[dict], length: int) -> Iterator[tuple]:
    """Blocks of windows at equal offsets from the anchor, with the hash that all their windows share."""
    hashes = ByteHash(data)
    for e in entries:
        anchor = e["low"] + e["lead"]
        window = np.arange(e["low"], e["low"] + e["windows"])
        block = (anchor - window) // BLOCK
        single = hashes.of(window, window + length)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(window)]])
        low, high = window[cuts[:-1]], window[cuts[1:] - 1]
        offset = block[cuts[:-1]] * BLOCK
        shared = hashes.of(anchor - offset, anchor - offset - BLOCK + 1 + length) ^ mix(offset.astype(_U) + _U(1))
        around = hashes.of(low, high + length) ^ mix((anchor - low + 1).astype(_U))
        for i in range(len(low)):
            yield shared[i], around[i], low[i], e["alone"], single[cuts[i] : cuts[i + 1]]


def _refine(docs: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """The windows of unsettled entries, looked at through the text: one row per block."""
    items = entries.groupBy("row").agg(F.collect_set(F.struct("low", "windows", "lead", "alone")).alias("entries"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column(1)[i].as_py().encode(), np.uint8)
                found = list(_refined(data, batch.column(2)[i].as_py(), length))
                if found:
                    shared, around, low, alone, single = zip(*found, strict=True)
                    ends = np.cumsum([0, *map(len, single)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [as_long(np.array(shared)), as_long(np.array(around)), pa.array([batch.column(0)[i].as_py()] * len(low)), pa.array(np.array(low, np.int64)), pa.array(alone), pa.ListArray.from_arrays(pa.array(ends), as_long(np.concatenate(single)))],
                        ["bucket", "around", "row", "low", "alone", "single"],
                    )

    return docs.join(beside_texts(items, "entries"), "row").select("row", "text", "entries").mapInArrow(scan, "bucket long, around long, row long, low long, alone boolean, single array<long>")


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Runs of window positions whose ``length`` bytes also start elsewhere: row, low, windows.

    docs: row (a key of the row) and text.
    """
    entries = _bucket_entries(docs, length)  # read twice: scanning again is cheaper than storing
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), (F.min("around") == F.max("around")).alias("settled")).where("n > 1")
    repeated = stored(entries.join(shared.select("bucket", "settled"), "bucket"), "byte-buckets")
    whole = repeated.where("settled").select("row", "low", "windows")

    open_entries = repeated.where("not settled")
    kinds = open_entries.groupBy("bucket", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "low", "windows", "lead")).alias("e")).checkpoint()
    copies = open_entries.join(kinds.where("n > 1").select("bucket", "around"), ["bucket", "around"]).select("row", "low", "windows")

    blocks = stored(_refine(docs, kinds.select("e.*", (F.col("n") == 1).alias("alone")), length), "byte-blocks")
    shared = blocks.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), (F.min("around") == F.max("around")).alias("settled")).where("n > 1")
    blocks = blocks.join(shared.select("bucket", "settled"), "bucket")
    equal_blocks = blocks.where("settled and alone").select("row", "low", F.size("single").alias("windows"))

    single = blocks.where("not settled").select("row", "low", "alone", F.posexplode("single").alias("step", "window"))
    known = single.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    windows = single.where("alone").join(known, "window").select("row", (F.col("low") + F.col("step")).alias("low"), F.lit(1).alias("windows"))
    return whole.unionByName(copies).unionByName(equal_blocks).unionByName(windows)


_RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _covered(runs: DataFrame, length: int) -> DataFrame:
    """row, removed: the maximal byte ranges that the windows of each document cover, end exclusive."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = []
            for found in batch.column(1).to_pylist():
                low = np.array([r["low"] for r in found])
                high = low + np.array([r["windows"] for r in found]) - 1 + length
                order = np.argsort(low, kind="stable")
                low, high = low[order], np.maximum.accumulate(high[order])
                gap = np.flatnonzero(low[1:] > high[:-1]) + 1
                ranges = zip(low[np.append(0, gap)].tolist(), high[np.append(gap, len(low)) - 1].tolist(), strict=True)
                removed.append([{"start": a, "end": b} for a, b in ranges])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, _RANGES)], ["row", "removed"])

    listed = runs.groupBy("row").agg(F.collect_set(F.struct("low", "windows")).alias("runs"))
    return listed.mapInArrow(merge, "row long, removed array<struct<start: long, end: long>>")


def remove_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string starting at two or more places of the corpus.

    docs: doc_id and text; other columns are ignored.  Texts are compared as
    UTF-8 bytes and matches never cross documents.  Returns doc_id, n_bytes,
    removed (maximal ranges, end exclusive) and kept (the remaining bytes,
    which may end inside a character).  A null text is empty.  Repeated rows
    count as places of their own, so both lose what they share.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    runs = repeated_windows(keyed.where(F.octet_length("text") >= length).select("row", "text"), length)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = batch.column(2)
            for first, data, offsets in byte_slices(batch.column(1)):
                n = len(offsets) - 1
                found = [x or [] for x in removed.slice(first, n).to_pylist()]
                kept = []
                for i, ranges in enumerate(found):
                    body = data[offsets[i] : offsets[i + 1]]
                    edges = [0, *(x[side] for x in ranges for side in ("start", "end")), len(body)]
                    kept.append(b"".join(body[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), pa.array(np.diff(offsets)), pa.array(found, _RANGES), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    joined = keyed.join(beside_texts(_covered(runs, length), "removed"), "row", "left").select("doc_id", "text", "removed")
    return joined.mapInArrow(apply, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
