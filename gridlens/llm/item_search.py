"""Ranked lexical search turned round: the documents stream past an index of the queries.

The index of a block of items, from each term to the items that hold it, is sent
to every task.  Each task passes its documents' term counts through it and
keeps the best documents of every item; the tasks' short lists are then merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm.corpus import stored

BLOCK_CHARS = 1 << 24  # text of the items that are searched together
CELLS = 1 << 21  # scores that a task computes at a time
_NO_ID = np.iinfo(np.int64).min

# Terms are runs of ASCII letters and digits and of any characters beyond ASCII; only A-Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


def _term_counts(docs: DataFrame, index: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms, codes and counts: a text's number of terms, and how often it has each term of the index."""
    index = docs.sparkSession.sparkContext.broadcast(index)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            sizes, codes, counts = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                own = Counter(map(known.get, found))
                own.pop(None, None)
                sizes.append(len(found))
                codes.append(list(own))
                counts.append(list(own.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (codes, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n_terms", "codes", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, "doc_id long, n_terms long, codes array<int>, counts array<int>")


class _Best:
    """The k best documents of every item so far: by score, equal scores by doc_id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """scores: a row for each document, a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        item, doc, score = np.append(self.item, item), np.append(self.doc, docs[row]), np.append(self.score, scores[row, item])
        order = np.lexsort((doc, -score, item))
        first = np.searchsorted(item[order], np.arange(len(self.least)))
        rank = np.arange(len(order)) - first[item[order]]
        order = order[rank < self.k]
        self.item, self.doc, self.score = item[order], doc[order], score[order]
        last = np.flatnonzero(rank[rank < self.k] == self.k - 1)
        self.least[self.item[last]] = self.score[last]


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges [begin, begin + size), one range after another."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _search_block(items: list, docs: DataFrame, k: int) -> DataFrame:
    """item_id, doc_id, score and rank for items (item_id, text) whose index fits every task."""
    index: dict[bytes, int] = {}
    held = [Counter(index.setdefault(term, len(index)) for term in terms(text)) for _, text in items]
    matched = stored(_term_counts(docs, index), "term-counts")

    n_docs, n_terms = matched.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(index), np.int64)
    for code, n in matched.select(F.explode("codes").alias("code")).groupBy("code").count().collect():
        weights[code] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
    postings = np.array([(code, item, n) for item, own in enumerate(held) for code, n in own.items()], np.int64).reshape(-1, 3)
    postings = postings[np.argsort(postings[:, 0], kind="stable")]
    sizes = np.bincount(postings[:, 0], minlength=len(index))
    shared = docs.sparkSession.sparkContext.broadcast((pa.array([i for i, _ in items], pa.int64()), weights, postings, sizes, np.cumsum(sizes) - sizes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, weights, postings, sizes, begins = shared.value
        best = _Best(len(item_ids), k)
        for batch in batches:
            docs = batch.column(0).fill_null(_NO_ID).to_numpy()
            norm = 100 - 25 + 25 * batch.column(1).to_numpy() * n_docs // max(n_terms, 1)
            codes, counts = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            row = np.repeat(np.arange(len(docs)), np.diff(batch.column(2).offsets.to_numpy()))
            value = weights[codes] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[row]))
            step = max(1, CELLS // max(1, len(item_ids)))
            for low in range(0, len(docs), step):
                high = min(low + step, len(docs))
                scores = np.zeros((high - low, len(item_ids)), np.int64)
                a, b = np.searchsorted(row, [low, high])
                while a < b:
                    c = a + max(1, int(np.searchsorted(np.cumsum(sizes[codes[a:b]]), CELLS)))
                    own = codes[a:c]
                    found = postings[_ranges(begins[own], sizes[own])]
                    np.add.at(scores, (np.repeat(row[a:c] - low, sizes[own]), found[:, 1]), np.repeat(value[a:c], sizes[own]) * found[:, 2])
                    a = c
                best.add(docs[low:high], scores)
        doc_ids = pa.array(best.doc, mask=best.doc == _NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.item), item_ids.take(pa.array(best.item)), doc_ids, pa.array(best.score)], ["item", "item_id", "doc_id", "score"])

    found = matched.mapInArrow(search, "item long, item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_items(items: DataFrame, docs: DataFrame, k: int = 20, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """item_id, rank, doc_id and score: the k documents that match each item's text best.

    items: item_id, text.  docs: doc_id, text.  Other columns are ignored.  A
    document's score for an item sums, over the item's terms with repeats, the
    term's rarity times a share that rises with its occurrences in the document
    and falls with the document's length, all in whole numbers.  Only scores
    above 0 count; equal ones go by doc_id, null first.  An item without text,
    or that nothing matches, has no rows.  Repeated documents are ranked each;
    equal rows of items count once, and other texts under the same item_id are
    searched apart.  Items are searched in blocks of about ``block_chars``
    characters, so that a block's index fits every task.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text <> ''").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    results = [_search_block(items.where(own == block).collect(), docs, k) for block in range(blocks)]
    found = results[0]
    for other in results[1:]:
        found = found.union(other)
    return found
