"""Groups of linked rows: connected components, and comparison of large groups in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    edges: node > other.  The large step moves a node's larger neighbours, the
    small step its smaller ones and the node itself.
    """
    if large:
        edges = edges.union(edges.select("other", "node"))
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    around = edges.join(least, "node").withColumn("least", F.least("node", "least"))
    if large:
        moved = around.where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = around.where("other > least").select(F.col("other").alias("node"), F.col("least").alias("other")).union(least)
    return moved.distinct()


def star_components(links: DataFrame) -> DataFrame:
    """node, component for every node of links (a, b); a component is named by its smallest node.

    Alternates steps that link each node's larger and smaller neighbours to the
    smallest node around it, so long chains shrink in few rounds.
    Links may be doubled, reversed or lead from a node to itself; a node with
    no link to another one is not returned.  Each round is checkpointed.  Uses
    DataFrame operations only.
    """
    edges = links.select(F.greatest("a", "b").cast("long").alias("node"), F.least("a", "b").cast("long").alias("other")).where("node > other").distinct().checkpoint()
    seen = None
    while True:
        edges = _star(_star(edges, large=True), large=False).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.hash("node", "other").cast("decimal(20)"))).first()
        if state == seen:
            return edges.select("node", F.col("other").alias("component")).union(edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        seen = state


LOCAL_LINKS = 4_000_000  # links that one task contracts at a time, about 64 MB


def connected_components(links: DataFrame, local: int = LOCAL_LINKS) -> DataFrame:
    """The same as star_components, with each partition's links contracted first.

    Every task replaces its links by stars, one link for each node at most.  If
    all stars together fit one task, another contraction ends the search;
    otherwise the rounds of star_components do.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = [np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)]) for batch in batches]
        held = np.concatenate(links, 1) if links else np.zeros((2, 0), np.int64)
        for low in range(0, held.shape[1], local):
            node, index = np.unique(held[:, low : low + local], return_inverse=True)
            a, b = index.reshape(2, -1)
            root = node[least_labels(a, b, len(node))]
            moved = node != root
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(root[moved])], ["a", "b"])

    stars = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").mapInArrow(contract, "a long, b long").checkpoint()
    if stars.count() > local:
        return star_components(stars)
    stars = stars.coalesce(1).mapInArrow(contract, "node long, component long").checkpoint()
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())


def in_tiles(rows: DataFrame, group: str, size: str, tile: int, *columns: str) -> DataFrame:
    """Deal out groups for comparing all their rows: group, low, high, own and the columns, sorted by the first three.

    A group of more than ``tile`` rows is cut into parts, and every two parts
    meet in one tile (low, high), so no task holds more than two parts at once.
    The first column names the row.
    """
    parts = F.ceil(F.col(size) / tile)
    own = F.pmod(F.xxhash64(columns[0]), parts)
    spread = rows.select(group, own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("with"), *columns)
    tiles = spread.select(group, F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"), "own", *columns)
    return tiles.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", columns[0])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that rows with equal first ``keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[-1] for k in range(keys)]
        same = np.ones(batch.num_rows, bool)
        for k in range(keys):
            same &= batch.column(k).to_numpy(zero_copy_only=False) == last[k].as_py()
        cut = int(np.argmax(same))
        if cut or (held and any(held[-1].column(k)[-1] != last[k] for k in range(keys))):
            yield from _joined([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    yield from _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [p for p in parts if p.num_rows]
    if parts:
        yield from pa.Table.from_batches(parts).combine_chunks().to_batches()


def least_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index that each of n items reaches over the links a[i] - b[i]."""
    label = np.arange(n)
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    return label


def joined_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the links a[i] - b[i]; items with the same label are connected."""
    x, y = label[a], label[b]
    label = label.copy()
    np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
    while ((flat := label[label]) != label).any():
        label = flat
    return label


def grouped_rows(rows: DataFrame, classes: DataFrame, links: DataFrame, key: str, group: str) -> DataFrame:
    """Give every row its group and its number of links from those of its class of equal rows.

    rows: key and same (null: links with nothing).  classes: same, copies,
    least (smallest key).  links: node (a class), links, other (a class in the
    same group).  Returns key, the group's smallest key and n_links.
    """
    joined = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    direct = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = classes.join(joined.withColumnRenamed("node", "same"), "same", "left").join(direct.withColumnRenamed("node", "same"), "same", "left").withColumn("component", F.coalesce("component", "same"))
    names = known.groupBy("component").agg(F.min("least").alias(group))
    found = known.join(names, "component").select("same", group, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(found, "same", "left").select(key, F.coalesce(group, key).alias(group), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
