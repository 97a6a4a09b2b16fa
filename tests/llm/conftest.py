"""Helpers for the corpus operators: frames from small rows that the tests invent."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """Build a documents table from (doc_id, text) rows, with a clashing extra column."""

    def build(rows, **columns):
        rows = [(i, text, columns.get("lang", "en"), columns.get("source", "s"), None, "row") for i, text in rows]
        return spark.createDataFrame(rows, DOCS + ", row string").repartition(3)

    return build


@pytest.fixture
def prose():
    """Made-up sentences from a seeded generator."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9))) for _ in range(3000)]

    def build(n, ends=True):
        out = rng.choices(words, k=n)
        return " ".join(w + "." if ends and i % 9 == 8 else w for i, w in enumerate(out)) + ("." if ends else "")

    return build
