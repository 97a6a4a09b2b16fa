"""Packing of documents into training sequences, in order and with few cuts inside sentences.

Documents are read as one stream of tokens.  Dynamic programming chooses where
sequences end: at the end of a document, after a sentence, or, in a sentence
longer than a sequence, anywhere.  It minimises padding plus a penalty for each
document that is cut.  The best predecessor of a cut is the minimum over a
sliding window, kept in a monotone queue.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_PENALTY = 16  # a document cut after a sentence costs as much as so many tokens of padding
INSIDE_PENALTY = 512  # a sentence cut in two
CHUNK = 256  # sequences planned at a time
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    """The byte-level BPE of a tokenizer file, and for each token whether it ends a sentence."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # The file writes bytes as characters: printable Latin-1 as itself, all others in order from 256.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max(*ranks.values(), *special.values()) + 2, bool)
    ends[[i for token, i in ranks.items() if token.rstrip(b"\"')").endswith((b".", b"!", b"?", b"\n"))]] = True
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), ends


def plan_cuts(cuts: np.ndarray, penalty: np.ndarray, length: int) -> list[int]:
    """Choose the ends of sequences among possible cuts, minimising padding and penalties.

    cuts: increasing token positions from 0 to the end, at most ``length``
    apart.  Returns the chosen positions, the end included.
    """
    at, cost, back = cuts.tolist(), [0] * len(cuts), [0] * len(cuts)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + position, cut), both increasing
    for j, extra in enumerate(penalty.tolist()[1:], 1):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        best, back[j] = queue[0]
        cost[j] = best + length - here + extra
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    chosen, j = [], len(at) - 1
    while j:
        chosen.append(at[j])
        j = back[j]
    return chosen[::-1]


class _Stream:
    """Documents waiting to be packed, and the sequences made so far."""

    def __init__(self, length: int, sentence_ends: np.ndarray):
        self.length, self.sentence_ends = length, sentence_ends
        self.docs: list[tuple[object, int, int, np.ndarray]] = []  # doc_id, tokens before this part, tokens of the document, ids
        self.size, self.next_sequence = 0, TaskContext.get().partitionId() << 32

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.size += len(ids)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of planned sequences; unless it is the last call, the end stays for the next plan."""
        if not self.docs:
            return
        ids = np.concatenate([d[3] for d in self.docs])
        ends = np.cumsum([len(d[3]) for d in self.docs])
        price = np.full(len(ids) + 1, INSIDE_PENALTY)
        price[np.flatnonzero(self.sentence_ends[ids]) + 1] = SENTENCE_PENALTY
        price[ends] = price[0] = 0
        cuts = np.flatnonzero(price < INSIDE_PENALTY)
        long = np.flatnonzero(np.diff(cuts) > self.length)
        if len(long):
            cuts = np.union1d(cuts, np.concatenate([np.arange(cuts[i], cuts[i + 1], self.length) for i in long]))
        penalty = price[cuts]
        chosen = plan_cuts(cuts, penalty, self.length)
        if not last:
            chosen = chosen[: max(1, len(chosen) - 8)]
        starts = ends - [len(d[3]) for d in self.docs]
        begin = doc = 0
        for end in chosen:
            at = begin
            while at < end:
                doc_id, before, total, part = self.docs[doc]
                stop = min(end, int(ends[doc]))
                offset = at - int(starts[doc])
                yield doc_id, before + offset, stop - at, part[offset : offset + stop - at].tobytes(), total, self.next_sequence, at - begin
                at = stop
                doc += at == ends[doc]
            begin = end
            self.next_sequence += 1
        rest = self.docs[doc:]
        if rest and begin > starts[doc]:
            doc_id, before, total, part = rest[0]
            offset = begin - int(starts[doc])
            rest[0] = doc_id, before + offset, total, part[offset:].copy()
        self.docs, self.size = rest, int(ends[-1]) - begin


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    docs: doc_id, text; other columns are ignored.  tokenizer: path of a
    byte-level BPE file that every executor can read.  Each document is
    followed by ``end_id``; a null or empty text is that token alone.  Returns
    one row per piece of a document: doc_id, start (tokens of the document
    before it), length, ids (little-endian 32-bit), doc_tokens, sequence_id and
    offset in the sequence.  Every partition of docs is packed by itself, in its
    order; a special token written out in a text gets its own id.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, ends = _encoding(tokenizer)
        stream = _Stream(length, ends)

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if pieces := list(stream.pack(last)):
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*pieces, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoding.encode(text.as_py() or "", allowed_special="all")
                ids.append(end_id)
                stream.add(doc_id, np.array(ids, "<u4"))
                if stream.size >= CHUNK * length:
                    yield from rows(last=False)
        yield from rows(last=True)

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
