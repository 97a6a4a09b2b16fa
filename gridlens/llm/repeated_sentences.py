"""Removal of passages that repeat across documents, found as runs of whole sentences.

A run is the shortest stretch of consecutive sentences with at least
``min_words`` words that begins, or ends, at a given sentence.  So every
sentence of a longer repeated passage lies in some run of that passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.hashing import BASE, INVERSE, Words, as_long, byte_slices, later_copies, mix, powers

MIN_WORDS = 25
_U = np.uint64
_STOP = np.zeros(256, bool)
_STOP[np.frombuffer(b".!?", np.uint8)] = True


class Runs:
    """Sentence runs of a slice of documents: hash, document, first and last sentence (inclusive)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_words: int):
        words = Words(data, offsets)
        n = len(words.start)
        breaks = np.flatnonzero(data == 0x0A)
        after = np.append(words.start[1:], len(data))
        last = _STOP[data[words.end - 1]] | (np.searchsorted(breaks, words.end) < np.searchsorted(breaks, after))
        last[words.first[1:][words.first[1:] > words.first[:-1]] - 1] = True
        end = np.flatnonzero(last) + 1  # word after each sentence
        begin = np.concatenate([[0], end[:-1]]) if len(end) else end
        self.byte_start, self.byte_end = words.start[begin], words.end[end - 1]
        self.sentence_doc = words.doc[begin]

        first_word, stop_word = words.first[self.sentence_doc], words.first[self.sentence_doc + 1]
        forward = np.searchsorted(end, begin + min_words)  # last sentence of the run that begins here
        fits = begin + min_words <= stop_word
        backward = np.searchsorted(begin, end - min_words, "right") - 1  # first sentence of the run that ends here
        reaches = end - min_words >= first_word
        index = np.arange(len(end))
        pairs = np.concatenate([np.stack([index[fits], forward[fits]], 1), np.stack([backward[reaches], index[reaches]], 1)])
        self.span = np.unique(pairs, axis=0) if len(pairs) else pairs.reshape(0, 2)
        prefix = np.zeros(n + 1, _U)
        np.cumsum(words.hash * powers(BASE, n), out=prefix[1:])
        a, b = begin[self.span[:, 0]], end[self.span[:, 1]]
        self.hash = mix((prefix[b] - prefix[a]) * powers(INVERSE, n + 1)[a])
        self.doc = self.sentence_doc[self.span[:, 0]]


def sentence_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every distinct sentence run of every document: run (hash), doc_id.  docs: doc_id, text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, offsets in byte_slices(batch.column(1)):
                runs = Runs(data, offsets, min_words)
                new = ~later_copies(runs.hash, runs.doc)
                yield pa.RecordBatch.from_arrays([as_long(runs.hash[new]), pa.array(ids[first + runs.doc[new]])], ["run", "doc_id"])

    return docs.mapInArrow(scan, "run long, doc_id long")


def remove_repeated_sentences(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Keep each repeated passage in its first document and cut its sentences from all later places.

    docs: doc_id and text; other columns are ignored.  The first document is
    that with the smallest doc_id, and within it the first place.  Returns
    doc_id, text (what is left; a null text stays null), n_sentences and
    n_removed.  Rows that share a doc_id count as one document.  Rows without
    doc_id are only compared with themselves.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = sentence_runs(docs.where("doc_id is not null and text is not null"), min_words)
    firsts = runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("run", "first")
    later = runs.join(firsts, "run").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(1)):
                n = len(offsets) - 1
                runs = Runs(data, offsets, min_words)
                drop = later_copies(runs.hash, runs.doc)
                listed = batch.column(2).slice(first, n)
                known = listed.flatten().to_numpy(zero_copy_only=False).view(_U)
                if len(known):
                    sizes = listed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                    owner = np.repeat(np.arange(n), sizes).astype(_U)
                    drop |= np.isin(runs.hash ^ mix(runs.doc.astype(_U) + _U(1)), known ^ mix(owner + _U(1)))
                edge = np.zeros(len(runs.byte_start) + 1, np.int64)
                np.add.at(edge, runs.span[drop, 0], 1)
                np.add.at(edge, runs.span[drop, 1] + 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                texts = batch.column(1).slice(first, n)
                left = texts if not gone.any() else pa.array(_without(data, offsets, runs, gone, texts), texts.type)
                sentence_first = np.searchsorted(runs.sentence_doc, np.arange(n + 1))
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[sentence_first])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), left, pa.array(np.diff(sentence_first)), pa.array(removed)], ["doc_id", "text", "n_sentences", "n_removed"])

    return docs.join(later, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(apply, "doc_id long, text string, n_sentences long, n_removed long")


def _without(data: np.ndarray, offsets: np.ndarray, runs: Runs, gone: np.ndarray, texts: pa.Array) -> list[str | None]:
    """Texts without the sentences marked as gone; white space after a removed sentence goes with it."""
    keep = np.ones(len(data) + 1, np.int8)
    follows = np.minimum(np.append(runs.byte_start[1:], len(data)), offsets[runs.sentence_doc + 1])
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, runs.byte_start[gone], 1)
    np.add.at(edge, follows[gone], -1)
    keep = np.cumsum(edge)[:-1] == 0
    return [
        None if not valid else data[a:b][keep[a:b]].tobytes().decode().rstrip() if not keep[a:b].all() else data[a:b].tobytes().decode()
        for a, b, valid in zip(offsets[:-1], offsets[1:], texts.is_valid().to_pylist(), strict=True)
    ]
