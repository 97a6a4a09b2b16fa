"""SentencePiece ids, search of items and Merkle proofs against plain versions, on rows made up for the tests."""

import hashlib
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridlens.llm import item_search, merkle, pieces, queries


@pytest.fixture
def library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return path, SentencePieceProcessor(model_file=path)


ODD_TEXTS = [None, "", " ", "   ", "a  b", " lead", "trail  ", "\n\n x\ty", "a▁b▁▁ c", "<s> <0x0A> <unk>", "\0 \x7f", "日本語 テスト", "é é ﬁ ²", "x y 　z", "😀 👩‍👩‍👧", "\r\n \r"]


def test_piece_ids_equal_the_library(spark, docs, prose, library, monkeypatch):
    path, processor = library
    monkeypatch.setattr(pieces, "SLICE_CHARS", 3000)
    texts = ODD_TEXTS + [prose(n) for n in (1, 50, 400, 3000)] + ["z" * 5000, "ab " * 3000, prose(50).replace(" ", "   ")] * 2
    found = {r["doc_id"]: (r["ids"], r["decoded"]) for r in pieces.encode_pieces(docs(list(enumerate(texts))), path).collect()}
    for i, text in enumerate(texts):
        ids = processor.encode(text or "")
        assert found[i] == (ids, processor.decode(ids)), text
    assert pieces.encode_pieces(docs([(None, "x"), (1, "x"), (1, "x")]), path).count() == 3
    assert pieces.encode_pieces(docs([(1, "x")]).limit(0), path).collect() == []


def _search(items, docs, k):
    """The ranking written out: scores of every item for every document."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc_id, c in counted:
            m = 100 - 25 + (25 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m)) for t in terms(text))
            scored.append((-score, doc_id))
        rows += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k]) if score < 0]
    return sorted(rows)


@pytest.mark.parametrize("block_chars", [1 << 24, 300])
def test_search_equals_plain_ranking(spark, docs, prose, monkeypatch, block_chars):
    monkeypatch.setattr(item_search, "CELLS", 50)
    common = prose(60, ends=False).split()
    texts = [prose(5) + " " + " ".join(common[i % 50 : i % 50 + 7] * (i % 4)) for i in range(120)]
    texts += ["ÄÖ Ünder_score KK", "Mixed-CASE mixed case", None, "", " .;\n", texts[3], texts[3]]
    rows = list(enumerate(texts))
    items = [(1, " ".join(common)), (2, "mixed CASE case ünder Ünder"), (3, None), (4, ""), (5, "nothing-matches-qqqq"), (6, texts[3]), (7, common[3].upper())]
    table = spark.createDataFrame([(*row, 0) for row in items + items[:1]], "item_id long, text string, rank int")
    found = sorted(map(tuple, item_search.search_items(table, docs(rows), k=5, block_chars=block_chars).collect()))
    assert found == _search(items, rows, 5)


def test_search_without_rows(spark, docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert item_search.search_items(items, docs([(1, "word")]).limit(0)).collect() == []
    assert item_search.search_items(items.limit(0), docs([(1, "word")])).collect() == []
    assert [r["doc_id"] for r in item_search.search_items(items, docs([(2, "word"), (None, "word"), (2, "word"), (3, "other x")])).collect()] == [None, 2, 2]


def _digest(texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _tree(leaves):
    """Root of hashes, and the siblings of each leaf from below to above."""
    proofs, nodes, own = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
        for leaf, at in enumerate(own):
            run = runs[at // 3]
            proofs[leaf] += run[: at % 3] + run[at % 3 + 1 :]
        nodes, own = [_digest(run) for run in runs], [at // 3 for at in own]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [0, 1, 2, 7])
def test_manifest_equals_plain_trees(spark, levels):
    sizes = {None: 1, "": 2, "a": 28, "b": 3, "ä": 10, "z": 82}
    rows = [(source, i if i else None, _digest([str(source), str(i)]), "note") for source, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])
    table = spark.createDataFrame(rows, "group string, key long, leaf string, note string").repartition(5)
    found = merkle.merkle_manifest(table, levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == len(rows)
    trees = {source: _tree([r[2] for r in sorted((r for r in rows if r[0] == source), key=lambda r: (r[1] or 0, r[2]))]) for source in sizes}
    order = sorted(sizes, key=lambda source: (source is not None, (source or "").encode()))
    root, above = _tree([trees[source][0] for source in order])
    for r in found:
        assert (r["subroot"], r["root"], r["folded"]) == (trees[r["group"]][0], root, root)
        beside = "".join(step["before"] + step["after"] for step in r["path"])
        assert beside in {"".join(proof + above[order.index(r["group"])]) for proof in trees[r["group"]][1]}
    assert merkle.merkle_manifest(table.limit(0)).collect() == []


def test_changed_documents_fail_verification(spark, tmp_path):
    rows = [(i, f"line {i}\nend" if i % 3 else "one line", "en", None if i % 5 == 0 else "s", 8) for i in range(40)] + [(None, None, None, None, None), (50, None, "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    import zlib

    found = {r["doc_id"]: r for r in queries.verified_manifest(spark, str(tmp_path)).collect()}
    for doc_id, text, lang, source, n_chars in rows:
        values = ["-" if v is None else f"{len(str(v))}:{v}" for v in (doc_id, source, lang, n_chars, text)]
        assert found[doc_id]["leaf"] == _digest(values)
        changed = doc_id is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0 and "\n" in (text or "")
        assert found[doc_id]["verified"] == (not changed)
