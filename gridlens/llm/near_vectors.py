"""Near-duplicate vectors: a similarity join on subspaces.

Unit vectors are rotated and split into blocks of a few dimensions.  If two
vectors are close, then in at least one block their squared distance is at most
that block's share of the allowed one.  Only pairs within the share of a block
are compared in full and in double precision.

The vectors of a label are packed into parts of bounded size, one row each, and
parts are joined with parts.  Spark reads the stored parts for each pair of them
instead of shuffling vectors, so disk use grows with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.components import grouped_rows, least_labels

BLOCK_DIMS = 8
PART_VALUES = 1 << 20  # numbers in the vectors of a part, 4 MB
SQUARE = 512  # rows compared with as many others at a time, within a processor's cache
MOST_PAIRS = 1 << 20  # links held before they are joined to groups


@lru_cache(maxsize=8)
def _rotation(dims: int) -> np.ndarray:
    """A fixed orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def _blocks(dims: int) -> list[np.ndarray]:
    return np.array_split(np.arange(dims), max(1, dims // BLOCK_DIMS))


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _close_pairs(x: np.ndarray, y: np.ndarray, similarity: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows of x and y with this cosine, in batches; if x is y, each pair once, the smaller row first."""
    dims = x.shape[1]
    terms = []
    for block in _blocks(dims):
        a, b = x @ _rotation(dims)[:, block], y @ _rotation(dims)[:, block]
        # The product of these rows is the squared distance.
        left = np.column_stack([-2 * a, (a**2).sum(1), np.ones(len(a))]).astype(np.float32)
        right = np.column_stack([b, np.ones(len(b)), (b**2).sum(1)]).astype(np.float32)
        terms.append((left, right, np.float32((2 - 2 * similarity) * len(block) / dims + 1e-5)))
    distance, within, near = np.empty(SQUARE**2, np.float32), np.empty(SQUARE**2, bool), np.empty(SQUARE**2, bool)
    for i in range(0, len(x), SQUARE):
        for j in range(i if x is y else 0, len(y), SQUARE):
            shape = min(SQUARE, len(x) - i), min(SQUARE, len(y) - j)
            size = shape[0] * shape[1]
            near[:size] = False
            for left, right, share in terms:
                np.matmul(left[i : i + SQUARE], right[j : j + SQUARE].T, out=distance[:size].reshape(shape))
                np.less_equal(distance[:size], share, out=within[:size])
                np.logical_or(near[:size], within[:size], out=near[:size])
            a, b = np.divmod(np.flatnonzero(near[:size]), shape[1])
            a, b = a + i, b + j
            if x is y:
                a, b = a[a < b], b[a < b]
            close = np.concatenate([np.einsum("ij,ij->i", x[a[k : k + 65536]], y[b[k : k + 65536]]) for k in range(0, len(a), 65536)] or [np.zeros(0)]) >= similarity
            if close.any():
                yield a[close], b[close]


def _links(parts: list[pa.StructArray], similarity: float) -> np.ndarray:
    """node, links (copies of all close vectors) and other (a node connected with it) within one part or between two."""
    node, copies = (np.concatenate([part.field(name).to_numpy(zero_copy_only=False) for part in parts]) for name in ("node", "copies"))
    vectors = [_unit(part.field("embedding")) for part in parts]
    first = len(node) - len(vectors[-1])
    links, label, pairs, held = np.zeros(len(node), np.int64), np.arange(len(node)), [], 0
    for a, b in _close_pairs(vectors[0], vectors[-1], similarity):
        b = b + first
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        pairs.append(np.stack([a, b]))
        held += len(a)
        if held > MOST_PAIRS:
            label, pairs, held = _joined(label, pairs), [], 0
    label, found = _joined(label, pairs), links > 0
    return np.stack([node, links, node[label]])[:, found]


def _joined(label: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
    """The labels of connected items after further pairs are linked."""
    a, b = np.concatenate([np.stack([np.arange(len(label)), label]), *pairs], 1)
    return least_labels(a, b, len(label))


def near_vector_groups(vectors: DataFrame, similarity: float = 0.93, part_values: int = PART_VALUES) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``similarity``.

    vectors: vec_id, embedding, label; other columns are ignored.  Returns one
    row per input row: vec_id, component_id (the smallest vec_id reachable over
    links) and n_links (other rows linked directly).  Vectors that are null,
    empty, zero or hold a null or a non-finite component link with nothing, nor
    do those without label or of different length.  Equal vectors are compared
    once.  ``part_values`` bounds the numbers that a task holds of each of two parts.
    """
    usable = (
        F.col("label").isNotNull()
        & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<float>"))
    rows = vectors.withColumn("same", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding"))).checkpoint()
    usable_rows = rows.where("same is not null")
    classes = usable_rows.groupBy("same").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")).checkpoint()
    distinct = usable_rows.dropDuplicates(["same"]).join(classes, "same").select(F.col("same").alias("node"), "label", "embedding", "copies")

    # Vectors of a label and length go into as many parts as their size asks for.
    sizes = distinct.groupBy("label", F.size("embedding").alias("dims")).agg(F.ceil(F.count(F.lit(1)) * F.col("dims") / part_values).alias("parts"))
    dealt = distinct.withColumn("dims", F.size("embedding")).join(sizes, ["label", "dims"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    packed = dealt.groupBy("label", "dims", "part").agg(F.collect_list(F.struct("node", "copies", "embedding")).alias("held"), F.any_value("parts").alias("parts")).checkpoint()
    split = packed.where("parts > 1").select("label", "dims", "part", "held")
    # Two parts or so per partition: a task holds few pairs, however many parts there are.
    split = split.repartition(1 + split.count() // 2).checkpoint()
    same_label = (F.col("a.label") == F.col("b.label")) & (F.col("a.dims") == F.col("b.dims")) & (F.col("a.part") < F.col("b.part"))
    pairs = split.alias("a").join(split.alias("b").hint("shuffle_replicate_nl"), same_label).select(F.col("a.held").alias("held"), F.col("b.held").alias("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = _links([column.slice(i, 1).flatten() for column in batch.columns], similarity)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "links", "other"])

    schema = "node long, links long, other long"
    links = packed.select("held").mapInArrow(compare, schema).union(pairs.mapInArrow(compare, schema)).checkpoint()
    return grouped_rows(rows.select("vec_id", "same"), classes, links, "vec_id", "component_id")
