"""SentencePiece ids of documents, with each distinct word segmented once.

No piece of a supported model holds a space marker after another character, so
a text can be cut before every run of markers and its parts segmented apart.
Documents are held in slices: a list of distinct words and, for each word of
the text, its place in that list.  The lists are dealt out by word, every
distinct word is segmented once, and its ids return to the slices by place.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.corpus import bucketed

SLICE_CHARS = 1 << 24  # text of one slice; a longer document is a slice of its own
BUCKETS = 1024  # groups of words; a task holds the distinct words of one at a time
MARKER = "▁"
_WORD = re.compile(" *[^ ]+| +")


@lru_cache(maxsize=2)
def _processors(path: str):
    """The model as it is, the same without a marker put before a text, and whether it puts one there."""
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError(f"{path} changes texts before it segments them, or has no bytes for unknown characters")
    if any(MARKER in piece.piece.lstrip(MARKER) for piece in model.pieces):
        raise ValueError(f"{path} has pieces that go on after a space")
    whole, prefix = SentencePieceProcessor(model_proto=model.SerializeToString()), rules.add_dummy_prefix
    rules.add_dummy_prefix = False
    return whole, SentencePieceProcessor(model_proto=model.SerializeToString()), prefix


def _packed(codes: np.ndarray) -> bytes:
    """Compress 32-bit numbers, bytes of equal weight side by side."""
    return pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    with pa.input_stream(pa.py_buffer(data), compression="zstd") as stream:
        return np.frombuffer(stream.read(), np.uint8).reshape(4, -1).T.copy().view("<i4").reshape(-1)


_SLICES = "slice long, doc_ids array<long>, sizes array<int>, codes binary, bucket int, words string"


def _slices(docs: DataFrame, model: str) -> DataFrame:
    """One row per slice with its documents, and one per slice and bucket with distinct words in the order of the codes.

    The words are joined by markers, which no text holds any more.
    """
    schema = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("codes", pa.binary()), ("bucket", pa.int32()), ("words", pa.string())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix = " " if _processors(model)[2] else ""
        names = count(TaskContext.get().partitionId() << 32)
        places, doc_ids, parts, chars = defaultdict(count().__next__), [], [], 0

        def rows() -> pa.RecordBatch:
            words = list(places)
            buckets = np.fromiter((zlib.crc32(w.encode()) % BUCKETS for w in words), np.int32, len(words))
            order = np.argsort(buckets, kind="stable")
            moved = np.empty(len(words), np.int32)
            moved[order] = np.arange(len(words))
            codes = moved[np.concatenate(parts)]
            found, first = np.unique(buckets[order], return_index=True)
            lists = [MARKER.join(words[i] for i in own) for own in np.split(order, first[1:])] if len(words) else []
            head = [next(names), doc_ids, [len(x) for x in parts], _packed(codes), None, None]
            tail = [[head[0], None, None, None, int(b), own] for b, own in zip(found, lists, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(head, *tail, strict=True), schema.types, strict=True)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = (text.as_py() or "").replace(MARKER, " ")
                if chars and chars + len(text) > SLICE_CHARS:
                    yield rows()
                    places, doc_ids, parts, chars = defaultdict(count().__next__), [], [], 0
                words = _WORD.findall(prefix + text) if text else []
                parts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                doc_ids.append(doc_id)
                chars += len(text)
        if doc_ids:
            yield rows()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, _SLICES)


def _segmented(words: DataFrame, model: str) -> DataFrame:
    """slice, bucket, the ids of all its words one after another, and each word's number of ids."""

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, bucket, known = _processors(model)[1].encode, None, {}
        for batch in batches:
            ids, sizes = [], []
            for own, words in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                words = words.as_py().split(MARKER)
                if own != bucket:
                    bucket, known = own, {}
                new = [w for w in words if w not in known]
                known.update(zip(new, encode(new, num_threads=1), strict=True))
                found = [known[w] for w in words]
                sizes.append(_packed(np.fromiter(map(len, found), np.int32, len(found))))
                ids.append(_packed(np.fromiter(chain.from_iterable(found), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.binary()), pa.array(sizes, pa.binary())], ["slice", "bucket", "ids", "sizes"])

    dealt = words.select("slice", "bucket", "words").repartition("bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(segment, "slice long, bucket int, ids binary, sizes binary")


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids and decoded: the SentencePiece ids of every text and the text that the ids decode to.

    docs: doc_id, text; other columns are ignored.  model: path of a BPE model
    with byte fallback that every executor can read.  A null or empty text has
    no ids and decodes to an empty text.  Every row is encoded by itself, also
    when ids or texts repeat or doc_id is null.
    """
    slices = bucketed(_slices(docs, model), "slice")
    words = _segmented(slices.where("words is not null"), model)
    texts = slices.where("codes is not null").select("slice", "doc_ids", "sizes", "codes")

    def place(documents: pa.Table, words: pa.Table) -> pa.Table:
        decode = _processors(model)[0].decode
        words = words.sort_by("bucket")
        ids, sizes = (np.concatenate([np.zeros(0, np.int32), *map(_unpacked, words[name].to_pylist())]) for name in ("ids", "sizes"))
        begins = np.cumsum(sizes) - sizes
        out = []
        for row in documents.to_batches():
            for doc_ids, lengths, codes in zip(row["doc_ids"], row["sizes"], row["codes"], strict=True):
                lengths = lengths.values.to_numpy(zero_copy_only=False)
                codes, ends = _unpacked(codes.as_py()), np.cumsum(lengths)
                for doc_id, begin, end in zip(doc_ids.values.to_pylist(), ends - lengths, ends, strict=True):
                    own = codes[begin:end]
                    n = sizes[own]
                    at = np.repeat(begins[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    out.append((doc_id, ids[at], decode(ids[at].tolist()) if len(own) else ""))
        doc_ids, ids, decoded = zip(*out, strict=True) if out else ([], [], [])
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.string())})

    return texts.groupBy("slice").cogroup(words.groupBy("slice")).applyInArrow(place, "doc_id long, ids array<int>, decoded string")
