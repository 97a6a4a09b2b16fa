"""Quality rules whose cutoffs come from labelled documents with a guaranteed error rate.

Every rule compares one ratio of a document with a cutoff.  For each language,
cutoffs are tightened as long as the rate of good documents that any rule rejects
is below the limit with high confidence: an exact binomial test on all labelled
good documents, corrected for all combinations of cutoffs, so that the choice may
depend on the same documents.  A language with too few labels for a guarantee
gets no cutoff, and its documents are judged by the fixed base rules alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.hashing import ByteHash, Words, byte_slices, later_copies, per_document, repeated

# A document goes when a ratio exceeds the cutoff; candidates from strict to lenient.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols_per_word": ("n_symbols / n_words", [0.05, 0.1, 0.2, 0.3, 0.4, 0.6, 1.0, 2.0]),
    "capitals_per_char": ("n_capitals / word_chars", [0.05, 0.08, 0.12, 0.2, 0.3, 0.4, 0.5]),
    "exclamations_per_word": ("n_exclamations / n_words", [0.02, 0.05, 0.1, 0.25, 0.5, 1.0]),
    "repeated_line_share": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.4, 0.5, 0.7]),
    "repeated_word_share": ("n_repeat_words / n_words", [0.02, 0.05, 0.1, 0.15]),
}

_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_exclamations long"
_SYMBOL, _CAPITAL = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True
_CAPITAL[ord("A") : ord("Z") + 1] = True
_CHAR_START = (np.arange(256) & 0xC0) != 0x80


def _count(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    hashes = ByteHash(data)
    words = Words(data, offsets, hashes)

    chars = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CHAR_START[data], out=chars[1:])
    word_chars = per_document(chars[words.end] - chars[words.start], words.first)

    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    line_doc = np.repeat(np.arange(len(offsets) - 1), 1 + np.diff(np.searchsorted(breaks, offsets)))
    filled = np.searchsorted(words.start, line_start) < np.searchsorted(words.start, line_end)
    line_start, line_end, line_doc = line_start[filled], line_end[filled], line_doc[filled]
    line_first = np.searchsorted(line_doc, np.arange(len(offsets)))
    copies = later_copies(hashes.of(line_start, line_end), line_doc)

    run, at = words.runs(5)
    begins = np.zeros(len(words.hash) + 4, bool)
    begins[at[repeated(run, words.doc[at])]] = True
    covered = begins.copy()
    for j in range(1, 5):
        covered[j:] |= begins[:-j]

    def total(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(kind), offsets))

    return [
        np.diff(words.first),
        word_chars,
        total(_SYMBOL[data]),
        per_document(copies, line_first),
        per_document(covered[: len(words.hash)], words.first),
        np.diff(line_first),
        total(_CAPITAL[data]),
        total(data == 0x21),
    ]


def quality_counts(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, over its whole text.

    Returns doc_id, lang and the counts.  A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(2)):
                n = len(offsets) - 1
                counts = [pa.array(x.astype(np.int64)) for x in _count(data, offsets)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), batch.column(1).slice(first, n), *counts], names)

    names = ["doc_id", "lang", *(x.split()[0] for x in _COUNTS.split(", "))]
    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")).mapInArrow(scan, f"doc_id long, lang string, {_COUNTS}")


def binomial_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly, by the continued fraction of the incomplete beta function."""
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1.0 - p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(p))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - front * _beta_fraction(b, a, p) / b
    return front * _beta_fraction(a, b, x) / a


def _beta_fraction(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    c, d = 1.0, 1.0 / max(1.0 - (a + b) * x / (a + 1), tiny)
    value, m = d, 0
    while True:
        m += 1
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1.0 + term * d
            c = 1.0 + term / c
            d = 1.0 / (d if abs(d) > tiny else tiny)
            c = c if abs(c) > tiny else tiny
            value *= c * d
        if abs(c * d - 1.0) < 1e-12:
            return value


def _ratio(rule: str) -> Column:
    top, bottom = RULES[rule][0].split(" / ")
    return F.col(top) / F.greatest(F.col(bottom), F.lit(1))


def tightened(levels: np.ndarray, copies: np.ndarray, most: int) -> list[int]:
    """For every rule the place of its cutoff, so that all together reject at most ``most`` good documents.

    levels: for each kind of document and rule, how many of the rule's cutoffs
    it exceeds.  copies: documents of each kind.  From no cutoffs on, the step
    that rejects the fewest further documents comes next.  A place behind the
    last cutoff means none.
    """
    places = [len(cutoffs) for _, cutoffs in RULES.values()]
    rejected = np.zeros(len(levels), bool)
    while any(places):
        steps = [(int(copies[rejected | (levels[:, i] >= place)].sum()), i) for i, place in enumerate(places) if place]
        total, i = min(steps)
        if total > most:
            break
        rejected |= levels[:, i] >= places[i]
        places[i] -= 1
    return places


def rule_cutoffs(counts: DataFrame, labels: DataFrame, limit: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """Cutoffs per language that together reject at most ``limit`` of the good documents, wrong with probability ``doubt``.

    counts: from quality_counts.  labels: doc_id and quality (1 = good); rows
    without either are left out.  Returns lang and one column per rule, null
    where the rule has no cutoff; a language without any guarantee is left out.
    """
    good = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("label_id")).distinct()
    known = counts.join(good, F.col("doc_id") == F.col("label_id"), "left_semi").withColumn("lang", F.coalesce("lang", F.lit("")))
    exceeded = [reduce(Column.__add__, [(_ratio(rule) > x).cast("long") for x in cutoffs]).alias(rule) for rule, (_, cutoffs) in RULES.items()]
    kinds = known.select("lang", *exceeded).groupBy("lang", *RULES).agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    strata = max(kinds.select("lang").distinct().count(), 1)
    chance = doubt / (math.prod(len(cutoffs) + 1 for _, cutoffs in RULES.values()) * strata)

    def choose(kinds: pd.DataFrame) -> pd.DataFrame:
        total, most = int(kinds["copies"].sum()), -1
        while binomial_at_most(most + 1, total, limit) <= chance:
            most += 1
        if most < 0:
            return pd.DataFrame(columns=["lang", *RULES])
        places = tightened(kinds[list(RULES)].to_numpy(), kinds["copies"].to_numpy(), most)
        chosen = [cutoffs[place] if place < len(cutoffs) else None for place, (_, cutoffs) in zip(places, RULES.values(), strict=True)]
        return pd.DataFrame([[kinds["lang"].iloc[0], *chosen]], columns=["lang", *RULES])

    return kinds.groupBy("lang").applyInPandas(choose, "lang string, " + ", ".join(f"{rule} double" for rule in RULES))


def judge_quality(docs: DataFrame, labels: DataFrame, limit: float = 0.05, doubt: float = 0.05) -> DataFrame:
    """Judge every document by the base rules and by the cutoffs learned from labels.

    docs: doc_id, text, lang; other columns are ignored.  Returns doc_id, the
    counts, base_failed (fewer than 10 words, or over 20 % of the words in
    repeated five-word runs), kept and lang.  Null and empty texts have no words and
    fail.  Repeated rows each get their own equal verdict.
    """
    counts = quality_counts(docs).checkpoint()
    cutoffs = rule_cutoffs(counts, labels, limit, doubt).withColumnRenamed("lang", "stratum")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(_ratio(rule) > F.col(rule), F.lit(False))
    judged = counts.join(cutoffs, F.coalesce("lang", F.lit("")) == F.col("stratum"), "left").withColumn("base_failed", failed)
    names = [name for name in counts.columns if name != "lang"]
    return judged.select(*names, "base_failed", (~F.col("base_failed") & ~over).alias("kept"), "lang")
