"""Removal of lines that nearly repeat an earlier line of the corpus.

Lines are normalised, and each pair of neighbouring words is hashed.  A line's
key is made of the three hashes nearest to three fixed numbers, so two lines
that share most of their word pairs are likely to share a key; seven keys find
nearly all of them.  In each group of candidates, all lines are compared that
are not connected yet.  Connected lines form a class that keeps its first line.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components, in_tiles, joined_labels, whole_groups
from gridlens.llm.corpus import beside_texts, stored
from gridlens.llm.edits import Texts

MIN_WORDS = 5  # shorter lines go only where they repeat exactly
KEYS, PARTS = 7, 3  # keys of a line, and hashes in a key
TILE = 1024  # lines of a large group, or kilobytes of long ones, that are compared at a time
FULL = 2048  # pairs that are compared in full at a time
LEFT = 1 << 20  # pairs that wait for it at most, besides those of one step
PART_BYTES = 1 << 21  # text of small groups that is compared at a time
STEP = 8  # words hashed per row: fewer rows to group
# Named one by one, since Java looks single characters up in a table but tries ranges in turn.
LEFT_OUT = "".join(f"\\x{code:02x}" for code in range(127) if chr(code) not in "\t\n" and (code < 32 or chr(code) in string.punctuation))


def normalised(text: Column) -> Column:
    """Lower case, tabs as spaces, without ASCII punctuation and control characters other than the line break."""
    return F.regexp_replace(F.replace(F.lower(text), F.lit("\t"), F.lit(" ")), f"[{LEFT_OUT}]+", "")


def hashed_lines(docs: DataFrame) -> DataFrame:
    """row, at, doc_id, line (hash of the normalised line), size in bytes and keys of every line with a word; short lines have no keys.

    docs: row, doc_id, text.
    """
    lines = docs.select("row", "doc_id", F.posexplode(F.split(normalised(F.col("text")), "\n")).alias("at", "line"))
    words = lines.select("row", "doc_id", "at", F.xxhash64("line").alias("line"), F.octet_length("line").alias("size"), F.split("line", " ").alias("words"))
    words = words.select("row", "doc_id", "at", "line", "size", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(STEP))).alias("nth"))
    word = [F.expr(f"get(words, nth + {i})") for i in range(STEP + 1)]  # null beyond the last
    pairs = [F.when(word[i] != "", F.xxhash64(word[i], word[i + 1])).alias(f"pair_{i}") for i in range(STEP)]
    filled = [F.when(x != "", 1).otherwise(0) for x in word[:STEP]]
    words = words.select("row", "doc_id", "at", "line", "size", reduce(Column.__add__, filled).alias("filled"), *pairs)
    nearest = [F.min(F.least(*[F.col(f"pair_{i}").bitwiseXOR(F.xxhash64(F.lit(j))) for i in range(STEP)])).alias(f"h{j}") for j in range(KEYS * PARTS)]
    counted = words.groupBy("row", "at").agg(F.min("doc_id").alias("doc_id"), F.min("line").alias("line"), F.min("size").alias("size"), F.sum("filled").alias("n"), *nearest).where("n > 0")
    keys = F.array(*[F.xxhash64(F.lit(k), *[f"h{k * PARTS + i}" for i in range(PARTS)]) for k in range(KEYS)])
    return counted.select("row", "at", "doc_id", "line", "size", F.when(F.col("n") >= MIN_WORDS, keys).alias("keys"))


def _texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """line and its normalised text, for lines with a place (row, at) in docs."""
    wanted = places.groupBy(F.col("first.row").alias("row")).agg(F.collect_list(F.struct(F.col("first.at").alias("at"), "line")).alias("places"))
    found = docs.select("row", "text").join(beside_texts(wanted, "places"), "row").select(F.split("text", "\n").alias("lines"), F.explode("places").alias("place"))
    return found.select(F.col("place.line").alias("line"), normalised(F.expr("lines[place.at]")).alias("text")).dropDuplicates(["line"])


def _by_bytes(batch: pa.RecordBatch, keys: int, text: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows between groups, after every PART_BYTES of text."""
    key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)])
    first = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1])
    before = np.cumsum(np.append(0, pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False)))[first]
    cuts = [0, *first[1:][np.diff(before // PART_BYTES) > 0], batch.num_rows]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(low, high - low)


def _similar_links(groups: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all lines of a group whose edit distance is small against the longer one.

    groups: key, size, line, text.  Lines that are connected already are not
    compared again, so a group of near copies takes few comparisons.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in whole_groups(batches, 3) for part in _by_bytes(whole, 3, 5)):
            key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
            ids = batch.column(4).to_numpy(zero_copy_only=False)
            texts = Texts(batch.column(5))
            group = np.cumsum(np.append(0, (key[:, 1:] != key[:, :-1]).any(0)))
            last = np.searchsorted(group, group, "right")
            label, links, left = np.arange(len(ids)), [], []

            def unlinked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
                return a, b, np.floor(np.maximum(texts.length[a], texts.length[b]) * (1 - similarity)).astype(np.int64)

            def link(a: np.ndarray, b: np.ndarray) -> None:
                nonlocal label
                if len(a):
                    links.append(np.stack([ids[a], ids[b]]))
                    label = joined_labels(label, a, b)

            def compare_left() -> None:
                pairs = np.concatenate([np.zeros((2, 0), np.int64), *left], 1)
                left.clear()
                for low in range(0, pairs.shape[1], FULL):
                    a, b, allowed = unlinked(*pairs[:, low : low + FULL])
                    near = texts.lined_up(a, b, allowed)
                    link(a[near], b[near])

            # Most similar lines are quickly seen to be; of the other pairs, few are still unlinked after that.
            row, step = np.arange(len(ids)), 1
            while len(row := row[row + step < last[row]]):
                a, b, allowed = unlinked(row, row + step)
                near, maybe = texts.surely_within(a, b, allowed)
                link(a[near], b[near])
                left.append(np.stack([a[maybe], b[maybe]]))
                if sum(pairs.shape[1] for pairs in left) > LEFT:
                    compare_left()
                step += 1
            compare_left()
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(links, 1)], ["a", "b"])

    return in_tiles(groups, "key", "size", TILE, "line", "text").mapInArrow(compare, "a long, b long")


def line_classes(docs: DataFrame, found: DataFrame, similarity: float) -> DataFrame:
    """Every distinct line with its first place, its number of places and its class of similar lines."""
    lines = found.groupBy("line").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.any_value("keys").alias("keys"), F.any_value("size").alias("size"), F.count(F.lit(1)).alias("uses")).checkpoint()
    # Counted beside each row, so that the keys, most of which are held by one line only, are shuffled once.
    beside = Window.partitionBy("key")
    counts = [F.count(F.lit(1)).over(beside).alias("n"), F.bit_xor("line").over(beside).alias("members"), F.sum("size").over(beside).alias("bytes")]
    keyed = lines.select("line", "size", F.explode("keys").alias("key")).select("line", "key", *counts).where("n > 1").checkpoint()
    # The same lines often share several keys.
    groups = keyed.groupBy("n", "members").agg(F.min("key").alias("key"), F.greatest("n", F.max("bytes") / 1024).alias("size"))
    members = keyed.select("line", "key").join(groups.select("key", "size"), "key").checkpoint()
    texts = _texts(docs, lines.select("line", "first").join(members.select("line").distinct(), "line"))
    members = members.join(texts, "line")
    classes = connected_components(_similar_links(members, similarity))
    named = lines.join(classes.withColumnRenamed("node", "line"), "line", "left")
    return named.select("line", "first", "uses", F.coalesce("component", "line").alias("class"))


def remove_fuzzy_lines(docs: DataFrame, similarity: float = 0.9) -> DataFrame:
    """Keep the first line of every class of similar lines and remove the others.

    docs: doc_id, text; other columns are ignored.  Two lines are similar when
    their normalised forms differ in at most 1 - ``similarity`` of the longer
    one's characters.  Returns one row per input row: doc_id, text, n_lines,
    n_removed and row, a hash of the doc_id and text that came in.  First is the
    line with the smallest doc_id, then the highest in the text.  Lines of fewer than five words must be equal, not only similar.
    Blank lines stay.  A null text stays null.  Repeated rows lose the same lines.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    found = stored(hashed_lines(docs), "lines")
    lines = line_classes(docs, found, similarity)
    kept = lines.groupBy("class").agg(F.min("first").alias("kept"), F.sum("uses").alias("uses")).where("uses > 1").select("class", "kept")
    repeated = lines.join(kept, "class").select("line", "kept")
    dropped = found.join(repeated, "line").where(~F.struct("doc_id", "row", "at").eqNullSafe(F.col("kept")))
    dropped = dropped.groupBy("row").agg(F.collect_set("at").alias("dropped"))

    rest = F.expr("array_join(filter(split(text, '\\n'), (line, at) -> not array_contains(dropped, at)), '\\n')")
    return docs.join(beside_texts(dropped, "dropped"), "row", "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_removed"),
        "row",
    )
