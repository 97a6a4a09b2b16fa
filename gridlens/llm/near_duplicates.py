"""Near-duplicate documents: a Jaccard join on five-word runs by chosen paths.

Each document is reduced to minima of its word runs under many hash functions:
two documents share a minimum with a probability equal to their similarity.  In
every repeat, documents follow a path of such sampled runs.  A bucket of
documents on the same path is split by the next sampled run until it is small,
and small buckets are compared pair by pair.  The number of repeats follows
from the recall asked for.  Candidates found this way are then compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import connected_components, grouped_rows, in_tiles, least_labels, whole_groups
from gridlens.llm.corpus import beside_texts
from gridlens.llm.hashing import Words, as_long, byte_slices, mix

RUN_WORDS = 5
DEPTH = 3  # longest path
SMALL = 64  # a bucket up to this size is not split further
MINIMA_TILE = 2048  # documents of a large bucket whose minima are compared at a time
TILE = 256  # documents of a large candidate group compared at a time
_U = np.uint64


def word_run_sets(data: np.ndarray, offsets: np.ndarray, k: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct k-word runs of each document, as sorted (document, hash); a shorter text is one run."""
    words = Words(data, offsets)
    value, at = words.runs(k)
    doc = words.doc[at]
    count = np.diff(words.first)
    for j in np.flatnonzero((count > 0) & (count < k)):
        whole = _U(0)
        for h in words.hash[words.first[j] : words.first[j + 1]]:
            whole = mix(np.array([whole ^ h]))[0] + _U(1)
        value, doc = np.append(value, whole), np.append(doc, j)
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], value[new]


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """row, doc_id, same (equal for equal run sets) and the minima of every document; the last two are null without words."""
    seeds = mix(np.arange(1, 2 * size + 1, dtype=_U))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(2)):
                n = len(offsets) - 1
                doc, value = word_run_sets(data, offsets)
                start = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else doc
                least = np.zeros((len(start), size), np.int32)
                same = np.zeros(n, _U)
                if len(doc):
                    for j in range(size):
                        least[:, j] = (np.minimum.reduceat((value ^ seeds[2 * j]) * (seeds[2 * j + 1] | _U(1)), start) >> _U(32)).astype(np.uint32).view(np.int32)
                    same[doc[start]] = np.add.reduceat(mix(value), start)
                empty = np.ones(n, bool)
                empty[doc[start]] = False
                ends = np.concatenate([[0], np.cumsum(~empty) * size]).astype(np.int32)
                minima = pa.ListArray.from_arrays(pa.array(ends), pa.array(least.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), batch.column(1).slice(first, n), pa.array(same.view(np.int64), mask=empty), minima], ["row", "doc_id", "same", "minima"])

    return docs.mapInArrow(scan, "row long, doc_id long, same long, minima array<int>")


def repeats_for(recall: float, similarity: float) -> int:
    """Repeats after which a pair of this similarity has met in a bucket with probability ``recall``, at full path length."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def _buckets(sets: DataFrame, repeats: int) -> DataFrame:
    """node, repeat, path, size: where the path of each document ends in each repeat, unless it ends alone."""
    paths = sets.select("node", "minima", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    steps = [F.expr(f"minima[repeat * {DEPTH} + {i}]") for i in range(DEPTH)]
    rest = paths.select("node", "repeat", *[F.xxhash64("repeat", *steps[: i + 1]).alias(f"path_{i}") for i in range(DEPTH)])
    ready = []
    for i in range(DEPTH):
        sizes = rest.groupBy(f"path_{i}").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = rest.join(sizes, f"path_{i}").checkpoint()
        done = sized if i == DEPTH - 1 else sized.where(F.col("size") <= SMALL)
        ready.append(done.select("node", "repeat", F.col(f"path_{i}").alias("path"), "size"))
        rest = sized.where(F.col("size") > SMALL).drop("size")
    return reduce(DataFrame.unionByName, ready)


def candidate_links(sets: DataFrame, repeats: int, similarity: float) -> DataFrame:
    """Links (a, b) that connect all documents which look similar by their minima.

    sets: node, minima.  All documents of a bucket are compared, those of a
    bucket that stays large at full path length in tiles.
    """
    buckets = in_tiles(_buckets(sets, repeats).join(sets, "node"), "path", "size", MINIMA_TILE, "node", "minima")
    width = repeats * DEPTH
    enough = (similarity - 3 * math.sqrt(similarity * (1 - similarity) / width)) * width

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, 3):
            key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
            ids = batch.column(4).to_numpy(zero_copy_only=False)
            minima = batch.column(5).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            group = np.cumsum(np.append(0, (key[:, 1:] != key[:, :-1]).any(0)))
            last = np.searchsorted(group, group, "right")
            label, links = np.arange(len(ids)), []
            row, step = np.arange(len(ids)), 1
            while len(row := row[row + step < last[row]]):
                new = label[row] != label[row + step]
                a, b = row[new], row[new] + step
                alike = (minima[a] == minima[b]).sum(1) >= enough
                a, b = a[alike], b[alike]
                links.append(np.stack([ids[a], ids[b]]))
                label[b] = label[a]
                label = label[label]  # documents with the same label are connected already
                step += 1
            if links:
                a, b = np.concatenate(links, 1)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return buckets.mapInArrow(compare, "a long, b long")


def _overlaps(doc: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Number of shared runs for every pair of n documents."""
    _, run, uses = np.unique(value, return_inverse=True, return_counts=True)
    common = uses[run] > 1
    doc, run = doc[common], run[common]
    _, run = np.unique(run, return_inverse=True)
    out = np.zeros((n, n), np.float32)
    order = np.argsort(run, kind="stable")
    doc, run = doc[order], run[order]
    total = int(run[-1]) + 1 if len(run) else 0
    for low in range(0, total, 4096):
        a, b = np.searchsorted(run, [low, low + 4096])
        part = np.zeros((n, min(4096, total - low)), np.float32)
        part[doc[a:b], run[a:b] - low] = 1
        out += part @ part.T
    return out


def _exact_links(groups: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each candidate group: node, links (copies of all similar texts) and other (a node connected with it).

    Groups above the tile size are split into tiles; each pair counts in one tile.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, 3):
            key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
            cuts = np.concatenate([[0], np.flatnonzero((key[:, 1:] != key[:, :-1]).any(0)) + 1, [batch.num_rows]])
            own, node, copies = (batch.column(k).to_numpy(zero_copy_only=False) for k in (3, 4, 5))
            out = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                doc, value = zip(*((doc + first, value) for first, data, offsets in byte_slices(batch.column(6).slice(a, b - a)) for doc, value in [word_run_sets(data, offsets)]), strict=True)
                doc, value = np.concatenate(doc), np.concatenate(value)
                size = np.bincount(doc, minlength=b - a)
                both = _overlaps(doc, value, b - a)
                alike = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
                np.fill_diagonal(alike, False)
                label = least_labels(*np.nonzero(alike), b - a)
                if key[1, a] != key[2, a]:
                    alike &= own[a:b, None] != own[None, a:b]
                out.append(np.stack([node[a:b], alike @ copies[a:b], node[a:b][label]]))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, 1)], ["node", "links", "other"])

    tiled = in_tiles(groups, "component", "members", TILE, "node", "copies", "text")
    return tiled.mapInArrow(compare, "node long, links long, other long")


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of at least ``similarity``.

    docs: doc_id, text; other columns are ignored.  Returns one row per input
    row: doc_id, group_id (the smallest doc_id reachable over links, its own if
    there is none) and n_links (other rows linked directly, copies included).
    A text of fewer than five words is one run.  Null, empty and blank texts
    link with nothing.  A repeated row is a copy like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("row", F.xxhash64("doc_id", "text"))
    repeats = repeats_for(recall, similarity)
    sets = signatures(docs.select("row", "doc_id", "text"), repeats * DEPTH).checkpoint()
    classes = sets.where("same is not null").groupBy("same").agg(F.count(F.lit(1)).alias("copies"), F.min("row").alias("row"), F.min("doc_id").alias("least")).checkpoint()
    distinct = sets.join(classes.select("row"), "row", "left_semi").dropDuplicates(["row"]).select(F.col("same").alias("node"), "minima")

    groups = connected_components(candidate_links(distinct.checkpoint(), repeats, similarity))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    known = groups.join(sizes, "component").join(classes.select(F.col("same").alias("node"), "copies", "row"), "node")
    exact = _exact_links(docs.select("row", "text").join(beside_texts(known), "row").dropDuplicates(["node"]), similarity).checkpoint()
    return grouped_rows(sets.select("doc_id", "same"), classes, exact, "doc_id", "group_id")
