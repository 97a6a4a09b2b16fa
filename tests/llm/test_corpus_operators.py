"""Operators on whole corpora against brute-force versions over small invented rows."""

import itertools
import random

import numpy as np
import pyarrow as pa

from gridlens.llm import edits
from gridlens.llm.components import connected_components, star_components
from gridlens.llm.corpus import beside_texts
from gridlens.llm.edits import Texts
from gridlens.llm.fuzzy_lines import remove_fuzzy_lines
from gridlens.llm.mixing import count_words, cycled_weights, mix_pieces, mix_sources, source_schedule, source_targets
from gridlens.llm.near_duplicates import DEPTH, candidate_links, near_duplicate_groups
from gridlens.llm.near_vectors import near_vector_groups
from gridlens.llm.repeated_bytes import remove_repeated_bytes
from gridlens.llm.repeated_sentences import remove_repeated_sentences


def _groups(n, linked):
    """Smallest member of each item's component."""
    root = list(range(n))
    for a, b in linked:
        x, y = sorted((root[a], root[b]))
        root = [x if r == y else r for r in root]
    return root


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(60, 100 + i) for i in range(50)] + [(rng.randint(200, 400), rng.randint(200, 400)) for _ in range(120)] + [(5, 5), (41, 3)]
    expected = _groups(401, links)
    table = spark.createDataFrame(links, "a long, b long").repartition(5)
    for found in (connected_components(table), connected_components(table, local=20), star_components(table)):
        assert {r["node"]: r["component"] for r in found.collect()} == {i: expected[i] for i in {x for a, b in links if a != b for x in (a, b)}}
    assert connected_components(table.limit(0)).count() == star_components(table.limit(0)).count() == 0


def _repeated(texts, length):
    places = {}
    bodies = [(t or "").encode() for t in texts]
    for d, body in enumerate(bodies):
        for p in range(len(body) - length + 1):
            places.setdefault(body[p : p + length], []).append((d, p))
    out = []
    for d, body in enumerate(bodies):
        gone = np.zeros(len(body), bool)
        for found in places.values():
            if len(found) > 1:
                for _, p in (x for x in found if x[0] == d):
                    gone[p : p + length] = True
        out.append((len(body), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(body, np.uint8)[~gone])))
    return out


def test_repeated_bytes(spark, docs, prose):
    shared, other = prose(60), prose(30)
    texts = [None, "", "short", prose(50), shared, shared, f"{prose(9)} {shared} {prose(9)}", f"{prose(5)} {shared[40:]}{other}", f"{other}{shared[:-30]} {other}", "ab" * 200, "x" * 90, "ü" * 60, prose(40)]
    texts += [shared[i : i + 90 + i] + prose(3) for i in range(0, 60, 7)]
    texts += [shared[:100] + c + shared[101:230] for c in "qxy"]
    for length in (40, 64):
        found = {r["doc_id"]: r for r in remove_repeated_bytes(docs(list(enumerate(texts))), length).collect()}
        for i, expected in enumerate(_repeated(texts, length)):
            r = found[i]
            spans = r["removed"]
            assert (r["n_bytes"], sum(x["end"] - x["start"] for x in spans), len(spans), bytes(r["kept"])) == expected, (length, i)


def test_repeated_bytes_of_repeated_rows(spark, docs, prose):
    text = prose(30)
    found = remove_repeated_bytes(docs([(1, text), (1, text), (None, text + "x"), (2, prose(30))]), 50).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"]) > 60) for r in found) == [(0, False), (1, False), (1, False), (2, True)]
    assert remove_repeated_bytes(docs([]), 50).count() == 0


def test_repeated_sentences(spark, docs, prose):
    passage, own = prose(60), [prose(40) for _ in range(6)]
    rows = [(3, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]}\n{passage}\n{own[3]}"), (2, passage), (4, own[4]), (5, f"{own[5]} {passage} {passage}"), (6, None), (7, ""), (None, passage), (8, "Yes. No. Yes. No.")]
    found = {r["doc_id"]: r for r in remove_repeated_sentences(docs(rows)).collect()}
    text = {i: r["text"] for i, r in found.items()}
    assert text[1] == rows[1][1] and text[4] == own[4] and text[None] == passage and text[8] == rows[8][1]
    assert text[3] == f"{own[0]} {own[1]}" and text[2] == "" and text[5] == own[5] and text[6] is None and text[7] == ""
    assert found[2]["n_removed"] == found[2]["n_sentences"] and found[1]["n_removed"] == 0
    assert remove_repeated_sentences(docs([])).count() == 0


def _runs(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicate_groups(spark, docs, prose):
    rng = random.Random(5)
    texts = [None, "", "  ", "two words", "two words", "two  words", "words two"]
    for size in (1, 2, 5, 400):
        base = prose(120).split()
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = prose(1)
            texts.append(" ".join(copy))
    texts += [prose(80) for _ in range(40)]
    sets = [_runs(t) for t in texts]
    linked = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    degree = np.bincount(np.array(linked).ravel(), minlength=len(texts))
    expected = _groups(len(texts), linked)
    found = {r["doc_id"]: (r["group_id"], r["n_links"]) for r in near_duplicate_groups(docs(list(enumerate(texts)))).collect()}
    wrong = [i for i in range(len(texts)) if found[i] != (expected[i], degree[i])]
    assert len(wrong) <= 0.01 * len(texts), wrong
    odd = near_duplicate_groups(docs([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, None)])).collect()
    assert sorted((r["doc_id"] or 0, r["group_id"], r["n_links"]) for r in odd) == [(0, 1, 2), (1, 1, 2), (1, 1, 2), (2, 2, 0)]
    assert near_duplicate_groups(docs([])).count() == 0


def test_large_buckets_are_compared_whole(spark):
    # Made-up minima: all documents share the first path, and only pairs of them share more, but no other path.
    n, repeats, size = 2500, 7, 7 * DEPTH
    rows = [(i, [1] * DEPTH + [i if k % DEPTH == 0 else -(i // 2) - 1 for k in range(DEPTH, size)]) for i in range(n)]
    links = candidate_links(spark.createDataFrame(rows, "node long, minima array<int>").repartition(3), repeats, 0.8)
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 1) for i in range(0, n, 2)}


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    x = np.concatenate([centres[rng.integers(0, 30, 300)] + rng.standard_normal((300, 16)) * rng.uniform(0, 0.6, (300, 1)), rng.standard_normal((50, 16))]).astype(np.float32)
    x[7], x[8] = x[6], 2 * x[6]
    label = rng.integers(0, 2, len(x)).tolist()
    label[6:9] = [1, 1, 1]
    label[20] = None
    rows = [[i, v.tolist(), lab, 0] for i, (v, lab) in enumerate(zip(x, label, strict=True))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [float("inf")] * 16, [1.0, 2.0]]
    rows += [[1000 + i, v, 1, 0] for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    linked = [(a, b) for a, b in itertools.combinations(range(len(x)), 2) if label[a] is not None and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    degree, expected = np.bincount(np.array(linked).ravel(), minlength=len(x)), _groups(len(x), linked)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, copies int").repartition(3)
    assert len(linked) > 100
    for groups in (near_vector_groups(table), near_vector_groups(table, part_values=700)):  # one part per label, and several
        found = {r["vec_id"]: (r["component_id"], r["n_links"]) for r in groups.collect()}
        assert found == {i: (expected[i], degree[i]) for i in range(len(x))} | {1000 + i: (1000 + i, 0) for i in range(len(odd))}


def test_source_mix(spark, prose):
    rng = random.Random(4)
    rows = [(i, prose(rng.choice([0, 3, 40, 900])) if i % 17 else None, rng.choice(["a", "a", "a", "b", "Z", "é", None])) for i in range(400)]
    rows += [rows[3], rows[3], (None, "some words", "b")]
    corpus = count_words(spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, source string, target double"))
    weights = cycled_weights(corpus, [5, 2, 1])
    assert [r["weight"] for r in weights.orderBy("source").collect()] == [2, 5, 2, 1, 5]  # null takes its turn last and sorts first here
    found = mix_sources(corpus, weights, 1.5).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").encode().split())
    weigh = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), itertools.cycle([5, 2, 1])))
    target, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weigh[s] / sum(weigh[t] for t in free) for s in free}
        full = {s for s in free if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    got = {round(r["target"], 6) for r in found}
    assert got == {round(t, 6) for t in target.values()}
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in found)
    by_target = {}
    for r in found:
        key = r["target"], r["source_size"]
        by_target[key] = by_target.get(key, 0) + r["taken"]
    assert all(abs(taken - t) <= 1 for (t, _), taken in by_target.items())
    again = mix_sources(corpus.repartition(7), weights, 1.5).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mix_sources(corpus.limit(0), cycled_weights(corpus.limit(0), [1]), 1.5).count() == 0


def test_schedule_is_even(spark):
    targets = spark.createDataFrame([("a", 9000, 6000.0), ("b", 9000, 3000.0), (None, 9000, 1000.0), ("e", 0, 0.0)], "source string, source_size long, target double")
    slots = sorted((r["slot"], r["source"], r["nth"]) for r in source_schedule(targets, 10).collect())
    for source, share in (("a", 0.6), ("b", 0.3), (None, 0.1)):
        own = [i for i, s in enumerate(slots) if s[1] == source]
        assert [s[2] for s in slots if s[1] == source] == list(range(int(share * 1000)))
        assert all(abs(k - share * i) < 6 for k, i in enumerate(own))
    pieces = mix_pieces(spark.createDataFrame([(1, "a", 9000)], "doc_id long, source string, size long"), targets.where("source = 'a'"), 10)
    assert sorted((r["first"], r["words"]) for r in pieces.where("words > 0").collect()) == [(i * 10, 10) for i in range(600)]


def test_fuzzy_lines(spark, docs, prose):
    line = prose(60)
    other = [prose(60) for _ in range(40)]
    rows = [(2, f"{other[0]}\n{line.upper()}\n{other[1]}"), (1, f"{line}\n\nok then\n\n"), (4, f"{other[2]}\nOK, then!"), (5, None), (6, ""), (7, f"{other[3]}\n{other[3]}")]
    rows += [(10 + i, x) for i, x in enumerate(other[4:])]
    found = {r["doc_id"]: r for r in remove_fuzzy_lines(docs(rows)).collect()}
    assert found[1]["text"] == rows[1][1] and found[2]["text"] == f"{other[0]}\n{other[1]}" and found[7]["text"] == other[3] and found[4]["text"] == other[2]
    assert found[5]["text"] is None and found[6]["text"] == "" and all(found[10 + i]["text"] == x for i, x in enumerate(other[4:]))
    assert remove_fuzzy_lines(docs([])).count() == 0


def test_copies_of_any_line_go(spark, docs, prose):
    # Short lines, table rows and scripts without spaces; repeated rows lose the same lines.
    copies = ["Share", "\t".join(prose(40).split()), "这是一个没有空格的句子，它很长。", "これは長い文です"]
    rows = [(i, "\n".join([prose(12), *copies])) for i in range(50)] + [(49, "x"), (49, "x")]
    found = sorted(((r["doc_id"], r["n_removed"]) for r in remove_fuzzy_lines(docs(rows)).collect()))
    assert found == sorted([(0, 0), *[(i, 4) for i in range(1, 50)], (49, 0), (49, 0)])


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_near_equal_lines_are_found(spark, docs, prose):
    rng = random.Random(11)
    lines, expected = [], {}
    for size in (10, 12, 15, 20, 30, 50):
        for nth in range(60):
            words = prose(size, ends=False).split()
            copy = list(words)
            for _ in range(1 + (nth % 3) * size // 40):
                at = rng.randrange(size)
                copy[at : at + 1] = rng.choice([[prose(1, ends=False)], [], [copy[at], "zu"]]) if at < len(copy) else []
            a, b = " ".join(words), " ".join(copy)
            lines += [a, b]
            if a != b and _distance(a, b) <= int(max(len(a), len(b)) * 0.1 + 1e-9):
                expected.setdefault(size, []).append(len(lines) - 1)
    removed = {r["doc_id"] for r in remove_fuzzy_lines(docs(list(enumerate(lines)))).where("n_removed = 1").collect()}
    pairs = [i for own in expected.values() for i in own]
    shares = {size: sum(i in removed for i in own) / len(own) for size, own in expected.items()}
    assert removed <= set(pairs) | {i for i in range(1, len(lines), 2) if lines[i] == lines[i - 1]}
    assert len(pairs) > 200 and sum(i in removed for i in pairs) >= 0.9 * len(pairs) and min(shares.values()) > 0.8, shares


def test_lines_link_through_a_line_near_a_frequent_one(spark, docs, prose):
    # Made-up chains: the second line is near the frequent first one, the third only near the second.
    rows, last = [], []
    for chain in range(60):
        first = prose(40, ends=False).split()
        second = [*first[:30], *prose(2, ends=False).split(), *first[32:]]
        third = [*second[:35], *prose(3, ends=False).split(), *second[38:]]
        a, b, c = (" ".join(words) for words in (first, second, third))
        allowed = [int(max(len(x), len(y)) * 0.1 + 1e-9) for x, y in ((a, b), (b, c), (a, c))]
        if [_distance(x, y) <= n for (x, y), n in zip(((a, b), (b, c), (a, c)), allowed, strict=True)] == [True, True, False]:
            rows += [(1000 * chain + i, line) for i, line in enumerate([a] * 20 + [b, c])]
            last.append(1000 * chain + 21)
    removed = {r["doc_id"] for r in remove_fuzzy_lines(docs(rows)).where("n_removed = 1").collect()}
    assert len(last) > 20 and sum(i in removed for i in last) >= 0.9 * len(last)


def test_edits_within_a_limit():
    rng = random.Random(5)
    texts = ["", "a", "𝄞é"]
    for size in (3, 12, 40, 90):
        for letters in ("ab", "abcdefghij", "aé这𝄞b"):
            text = "".join(rng.choice(letters) for _ in range(size))
            texts += [text, text[: size // 2] + "b" + text[size // 2 + 1 :], text[2:] + "ab", text[: size // 3] + text[size // 2 :]]
    pairs = [(i, j) for i in range(len(texts)) for j in range(0, len(texts), 3)]
    a, b = np.array(pairs).T
    allowed = np.array([rng.randrange(12) for _ in pairs])
    found = Texts(pa.array(texts)).within(a, b, allowed)
    assert found.tolist() == [_distance(texts[i], texts[j]) <= n for i, j, n in zip(a, b, allowed, strict=True)]


def test_pairs_lined_up_at_once(monkeypatch):
    # Made-up texts with changes all over, in few and in many parts.
    rng = random.Random(3)
    for letters in ("ab", "abcdefgh ", "aé这b", "a𝄞b"):
        texts = []
        for size in [*range(12), *[60] * 12, *[150] * 8]:
            text = [rng.choice(letters) for _ in range(size)]
            copy = list(text)
            for _ in range(rng.randrange(1 + size // 5)):
                at = rng.randrange(len(copy) + 1)
                copy[at : at + rng.randrange(2)] = rng.choice(["", rng.choice(letters)])
            texts += ["".join(text), "".join(copy)]
        a = np.arange(0, len(texts), 2)
        exact = np.array([_distance(texts[i], texts[i + 1]) for i in a])
        for held in (1 << 18, 100):
            monkeypatch.setattr(edits, "REACHED", held)
            for more in (-1, 0, 3):
                allowed = np.maximum(exact + more, 0)
                assert (Texts(pa.array(texts)).lined_up(a, a + 1, allowed) == (exact <= allowed)).all()


def test_small_tables_may_be_sent_to_all_executors(spark):
    lists = spark.createDataFrame([(i, [i] * 3) for i in range(50)], "k long, v array<int>")
    texts = spark.range(60).withColumnRenamed("id", "k")
    sent, shuffled = (texts.join(beside_texts(lists, "v", limit), "k", "left") for limit in (200, 199))
    assert "BroadcastHashJoin" in sent._jdf.queryExecution().optimizedPlan().toString() or "broadcast" in sent._jdf.queryExecution().toString()
    assert sorted(sent.collect()) == sorted(shuffled.collect())
