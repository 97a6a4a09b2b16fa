"""Secrets in texts, also behind nested encodings.

A text is scanned as it stands.  Then every part that decodes (percent escapes,
Unicode escapes, base64, compressed data) becomes a layer of its own, which is
scanned and unwrapped in turn until nothing new appears.  What is found in a
layer is mapped back to the place in the text that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
_LINE = re.compile(r"[^\n]+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# The same broken into lines, as mail does it: every further line holds nothing else.
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:\r?\n[A-Za-z0-9+/_-]++(?=={0,2}[\x20\t]*+(?:\r?\n|\Z)))++={0,2}")
_LINES = re.compile(r"[A-Za-z0-9+/_-]++(?:\r?\n[A-Za-z0-9+/_-]++)*+={0,2}")
_BREAK = re.compile(r"\r?\n")
_PIECE, _OVERLAP = 1 << 23, 1 << 16  # compressed data is read in pieces that overlap


class Layer(NamedTuple):
    text: str
    path: str  # the encodings around it, outermost first
    place: Callable[[int, int], tuple[int, int]]  # span in this layer -> span in the original text


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in the text in plain form."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _escaped(layer: Layer, name: str, code: re.Pattern, read: Callable[[str], bytes], charset: str) -> Iterator[Layer]:
    """Decode lines with escapes, remembering which source characters each decoded one comes from."""
    if not code.search(layer.text):
        return
    for line in _LINE.finditer(layer.text):
        parts, starts, at = [], array("q"), line.start()
        for run in code.finditer(layer.text, *line.span()):
            parts.append(layer.text[at : run.start()])
            starts.extend(range(at, run.start()))
            decoded = read(run[0]).decode(charset, "replace")
            parts.append(decoded)
            starts.extend(run.start() + len(run[0]) * i // max(len(decoded), 1) for i in range(len(decoded)))
            at = run.end()
        if parts:
            parts.append(layer.text[at : line.end()])
            starts.extend(range(at, line.end() + 1))
            yield Layer("".join(parts), f"{layer.path}/{name}", lambda a, b, s=starts: layer.place(s[a], max(s[b], s[b - 1] + 1)))


def _inflated(data: bytes) -> Iterator[str]:
    """Decompress zlib or gzip data piece by piece."""
    stream, carry = zlib.decompressobj(47), b""
    try:
        while not stream.eof and (piece := stream.decompress(data, _PIECE)):
            yield (carry + piece).decode("utf-8", "replace")
            data, carry = stream.unconsumed_tail, piece[-_OVERLAP:]
    except zlib.error:
        return


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] != b"" and data[0] & 0x0F == 8 and int.from_bytes(data[:2]) % 31 == 0


def _wrapped(text: str) -> Iterator[re.Match]:
    """Base64 in lines that follow each other as one.

    A word on the line above may look like a part of it, so later lines are
    tried as the beginning too: one for each way to part the characters into
    fours, and every line that begins compressed data.
    """
    for m in _WRAPPED.finditer(text):
        tried, before, at = set(), 0, m.start()
        for line in _BREAK.split(m[0]):
            head = line[:4].replace("-", "+").replace("_", "/")
            if before % 4 not in tried or len(head) == 4 and "=" not in head and _is_compressed(base64.b64decode(head)):
                tried.add(before % 4)
                if found := _LINES.match(text, at, m.end()):
                    yield found
            before += len(line)
            at += len(line) + (2 if text.startswith("\r", at + len(line)) else 1)


def _packed(layer: Layer) -> Iterator[Layer]:
    """Decode base64: each line by itself, since it may be complete, and lines that follow each other as one."""
    for m in chain(_BASE64.finditer(layer.text), _wrapped(layer.text)):
        breaks = [(x.start(), x.end() - x.start()) for x in _BREAK.finditer(m[0])]
        body = _BREAK.sub("", m[0]).rstrip("=").replace("-", "+").replace("_", "/")
        if len(body) % 4 == 1:
            if not breaks:
                continue
            body = body[:-1]  # a word on the line below was taken for the end
        data = base64.b64decode(body + "=" * (-len(body) % 4))
        if _is_compressed(data):
            for text in _inflated(data):
                yield Layer(text, f"{layer.path}/base64/compressed", lambda a, b, m=m: layer.place(*m.span()))
        text = data.decode(errors="surrogateescape")  # bytes that are no text stay one character each
        yield Layer(text, f"{layer.path}/base64", _base64_place(layer, m, breaks, text))


def _base64_place(layer: Layer, m: re.Match, breaks: list[tuple[int, int]], text: str) -> Callable[[int, int], tuple[int, int]]:
    """Map spans of decoded text to the base64 characters that hold them."""
    # Characters of base64 before each line break, and those of the breaks up to and including it.
    skipped = list(accumulate((n for _, n in breaks), initial=0))
    before = [at - n for (at, _), n in zip(breaks, skipped, strict=False)]

    @cache
    def sizes() -> list[int]:
        return list(accumulate((len(c.encode(errors="surrogateescape")) for c in text), initial=0))

    def place(a: int, b: int) -> tuple[int, int]:
        if not text.isascii():
            a, b = sizes()[a], sizes()[b]
        first, last = a * 4 // 3, -(-b * 4 // 3)
        return layer.place(m.start() + first + skipped[bisect_right(before, first)], min(m.start() + last + skipped[bisect_left(before, last)], m.end()))

    return place


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layers directly below a layer."""
    if "%" in layer.text:
        yield from _escaped(layer, "percent", _PERCENT, lambda x: bytes.fromhex(x.replace("%", "")), "utf-8")
    if "\\u" in layer.text:
        yield from _escaped(layer, "unicode", _ESCAPES, lambda x: bytes.fromhex(x.replace("\\u", "")), "utf-16-be")
    yield from _packed(layer)


def scan_text(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind index, end, path) of every secret, sorted; path is empty for those in plain form."""
    found = {(start, KINDS.index(kind), end): "" for kind, start, end in find_secrets(text)}
    # Layers are finished one by one, so only those around the current one are held.
    work, seen = [unwrap(Layer(text, "", lambda a, b: (a, b)))], set()
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = hashlib.blake2b(layer.text.encode(errors="surrogatepass"), digest_size=16).digest()
        state = (digest, layer.place(0, len(layer.text)))
        if state in seen:
            continue
        seen.add(state)
        work.append(unwrap(layer))
        for kind, start, end in find_secrets(layer.text):
            start, end = layer.place(start, end)
            found.setdefault((start, KINDS.index(kind), end), layer.path)
    return sorted((*key, path) for key, path in found.items())


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets of every whole text.

    docs: doc_id, text; other columns are ignored.  Returns doc_id and secrets:
    kind (assign, access, hex), start and end in characters of the text, end
    exclusive, and path, the encodings around the secret (empty if in plain
    form), ordered by start and kind.  Null and empty texts have none; every
    row is scanned by itself, also when ids or texts repeat.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("path", pa.string())]))
        for batch in batches:
            secrets = [[{"kind": KINDS[k], "start": a, "end": b, "path": path} for a, k, b, path in scan_text(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, kind)], ["doc_id", "secrets"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long, path: string>>")
