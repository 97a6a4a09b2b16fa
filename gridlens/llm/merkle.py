"""Merkle manifest of a table: a hash per row, one root per group, one root of all, and a proof for every row.

Rows are put in order and cut into aligned blocks of equal size.  Blocks learn
the hashes above them by a butterfly exchange: in each round, blocks of
neighbouring subtrees swap the roots of these, and every block hashes the
common parent by itself.  After the last round each block knows its own way up
to the root, and nothing has to be sent down again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.corpus import stored

FANOUT = 3
LEVELS = 7  # of a block, which holds FANOUT**LEVELS rows

PATH = "array<struct<before: string, after: string>>"


def row_hash(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its length in bytes, a colon and its text, or as a dash if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's hash gives with the hashes beside its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add position (from 0) and size to rows of each group, in the given order, without gathering a group in one task."""
    ranged = rows.repartitionByRange("group", order[0]).sortWithinPartitions("group", *order)
    placed = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "merkle-rows").withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("group", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(F.col("group").alias("g"), F.col("part").alias("p"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(Window.partitionBy("group")).alias("size"))
    joined = placed.join(begins, F.col("group").eqNullSafe(F.col("g")) & (F.col("part") == F.col("p")))
    return joined.withColumn("position", F.col("at") + F.col("shift")).drop("at", "part", "g", "p", "shift")


def _places(low: Column, step: Column, begin: Column, last: Column) -> Column:
    """begin + low, begin + low + step and so on, up to begin + last."""
    found = F.transform(F.sequence(low, F.greatest(last, low), step), lambda x: x + begin)
    return F.when(low <= last, found).otherwise(F.array().cast("array<bigint>"))


def _exchange(nodes: DataFrame) -> DataFrame:
    """group, position, root, path: every node's way up to the root of its group.

    nodes: group, position (from 0 without gaps), size (nodes of the group) and node.
    """
    state = nodes.select("group", "position", "size", "node", F.array().cast(PATH).alias("path"))
    most, width = state.agg(F.max("size")).first()[0] or 0, 1
    while width < most:
        subtree = F.floor(F.col("position") / width)
        first = subtree - subtree % FANOUT
        low, own = F.col("position") % width, F.least(F.lit(width), F.col("size") - subtree * width)
        # A node sends its subtree's root to the node with its own place in each neighbouring subtree.  Where the
        # last subtree is incomplete, its nodes also stand in for the places that it lacks.
        places = [_places(low, own, (first + k) * width, F.least(F.lit(width), F.col("size") - (first + k) * width) - 1) for k in range(FANOUT)]
        sent = state.select("group", "size", "position", subtree.alias("subtree"), "node", "path", F.explode(F.flatten(F.array(*places))).alias("to"))
        swapped = sent.groupBy("group", "size", F.col("to").alias("position")).agg(
            F.array_sort(F.collect_list(F.struct("subtree", "node"))).alias("nodes"), F.max(F.when(F.col("to") == F.col("position"), F.col("path"))).alias("path")
        )
        at = F.floor(F.col("position") / width)

        def joined(keep, at=at) -> Column:
            return F.array_join(F.transform(F.filter("nodes", lambda x: keep(x["subtree"], at)), lambda x: x["node"]), "")

        step = F.array(F.struct(joined(lambda x, y: x < y).alias("before"), joined(lambda x, y: x > y).alias("after")))
        parent = F.sha2(joined(lambda x, y: F.lit(True)), 256)
        more = F.col("size") > width
        state = swapped.select("group", "position", "size", F.when(more, parent).otherwise(F.col("nodes")[0]["node"]).alias("node"), F.when(more, F.concat("path", step)).otherwise(F.col("path")).alias("path"))
        width *= FANOUT
    return state.select("group", "position", F.col("node").alias("root"), "path")


def _levels(leaves: list[str], least: int) -> list[list[str]]:
    """The hashes of a block level by level, with at least so many levels above the leaves."""
    levels = [leaves]
    while len(levels[-1]) > 1 or len(levels) <= least:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _block_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = [_levels(*block)[-1][0] for block in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(nodes)], ["group", "position", "size", "node"])


_PROOFS = f"group string, row struct<position: long, key: long, leaf: string, note: string>, subroot string, root string, path {PATH}"


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unfold blocks (group, levels, rows, subroot, root, above) into rows, each with its way up to the root."""
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    for batch in batches:
        for i in range(batch.num_rows):
            group, least, rows, subroot, root, above = (column[i] for column in batch.columns)
            rows, above = rows.values, above.as_py()
            steps = []
            for level in _levels(rows.field("leaf").to_pylist(), least.as_py())[:-1]:
                runs = [(level[j - j % FANOUT : j], level[j + 1 : j - j % FANOUT + FANOUT]) for j in range(len(level))]
                steps.append([{"before": "".join(before), "after": "".join(after)} for before, after in runs])
            paths = [[step[j // FANOUT**k] for k, step in enumerate(steps)] + above for j in range(len(rows))]
            block = [pa.repeat(value, len(rows)) for value in (group, subroot, root)]
            yield pa.RecordBatch.from_arrays([block[0], rows, *block[1:], pa.array(paths, kind)], ["group", "row", "subroot", "root", "path"])


def merkle_manifest(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The columns of rows with subroot, root and path: a proof that each row belongs to the table.

    rows: group (string), key (long), leaf (hash) and note (string, carried
    along).  Leaves of a group ascend by key, then by leaf; while several nodes
    remain, every three in a row, at the end fewer, become the hash of their
    hashes joined.  The last one is the group's subroot; subroots in the order of
    the groups give the root in the same way.  path has a step for each level,
    from the leaf up: the hashes before and after the node in its run, joined.
    A null group or key is a value like any other and comes first; repeated
    rows have a leaf each; an empty table has no rows.
    """
    placed = _numbered(rows.select("group", "key", "leaf", "note"), ["key", "leaf"])
    block_rows = FANOUT**levels
    block = F.floor(F.col("position") / block_rows)
    row = F.struct("position", "key", "leaf", "note")
    blocks = placed.groupBy("group", block.alias("position"), F.ceil(F.col("size") / block_rows).alias("size")).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    # A block among others has all levels of a full one, even if it ends in a single row.
    blocks = stored(blocks.withColumn("levels", F.when(F.col("size") > 1, levels).otherwise(0)), "merkle-blocks")

    nodes = blocks.select("group", "position", "size", F.col("rows.leaf").alias("leaves"), "levels").mapInArrow(_block_roots, "group string, position long, size long, node string")
    above = stored(_exchange(stored(nodes, "merkle-nodes")), "merkle-paths")
    subroots = above.where("position = 0").select("group", F.col("root").alias("node"))
    everything = _numbered(subroots.select(F.lit("").alias("group"), F.col("group").alias("name"), "node"), ["name"])
    top = _exchange(everything).join(everything.select("position", "name"), "position").select("name", "root", F.col("path").alias("last"))

    ways = above.withColumnRenamed("root", "subroot").join(top, F.col("group").eqNullSafe(F.col("name")))
    ways = ways.select(F.col("group").alias("g"), F.col("position").alias("p"), "subroot", "root", F.concat("path", "last").alias("above"))
    joined = blocks.join(ways, F.col("group").eqNullSafe(F.col("g")) & (F.col("position") == F.col("p")))
    proofs = joined.select("group", "levels", "rows", "subroot", "root", "above").mapInArrow(_proofs, _PROOFS)
    return proofs.select("group", "row.key", "row.leaf", "row.note", "subroot", "root", "path")
