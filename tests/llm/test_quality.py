"""Test quality counts against plain Python, and filtering on prose and synthetic low-quality text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aquatally.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
)
from aquatally.llm.text_counts import character_histograms
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
CLEAN_DOCS = [
    (n, generate_text(n, 20 + 5 * n, lang), lang)
    for n, lang in enumerate(["en", "el"] * 40)
]
LOW_QUALITY_DOCS = [
    (100, generate_text(0, 200).upper(), "en"),
    (101, generate_text(1, 200).replace(" ", "### "), "en"),
    (102, " ".join(str(n * 7919) for n in range(200)), "en"),
    (
        103,
        " ".join(f"th th {word}" for word in split_words(generate_text(2, 200))),
        "en",
    ),
]


def reference_quality_row(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[offset:] for offset in range(8))))
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    counts = len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return doc_id, *counts, len(lines) - len(set(lines)), n_repeat_words, base_failed


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS)
    )


def test_base_counts_for_edge_case_rows(spark, references):
    rows = [
        *EDGE_CASE_ROWS,
        *LOW_QUALITY_DOCS,
        (11, "a " * 9),
        (12, "x\n \nx\n \nx\r\n<x>"),
        (13, "a " * 8),
    ]
    assessed = assess_quality(documents(spark, rows), references)
    assert_same_rows(
        assessed.select(*COUNT_COLUMNS, "base_failed"),
        (reference_quality_row(*row[:2]) for row in rows),
    )


def test_keeps_unlabelled_prose_and_drops_divergent_text(spark, references):
    assert [reference.lang for reference in references] == ["el", "en"]
    unlabelled = documents(spark, [row[:2] for row in CLEAN_DOCS + LOW_QUALITY_DOCS])
    assessed = {
        row.doc_id: row for row in assess_quality(unlabelled, references).collect()
    }
    assert all(assessed[doc_id].reference == lang for doc_id, _, lang in CLEAN_DOCS)
    assert {doc_id for doc_id, row in assessed.items() if row.diverges} == {
        row[0] for row in LOW_QUALITY_DOCS
    }
    assert_same_rows(
        drop_low_quality(unlabelled, references), unlabelled.filter("doc_id < 100")
    )


def test_fits_one_reference_per_language_at_high_cardinality(spark):
    # Synthetic languages, each with one unique word.
    rows = [(n, f"word{n} and", f"x{n:03}") for n in range(510)]
    fitted_references = fit_references(documents(spark, rows * 10))
    expected = [(lang, ["and", f"word{n}"]) for n, _, lang in rows]
    assert [
        (reference.lang, reference.common_words) for reference in fitted_references
    ] == expected


def test_skips_word_distance_for_language_without_reference(spark, references):
    rows = [
        (0, generate_text(0, 400, "fr"), "fr"),
        (1, generate_text(1, 400, "fr").upper(), "fr"),
        LOW_QUALITY_DOCS[3],
    ]
    docs = documents(spark, rows)
    assessed = assess_quality(docs, references).selectExpr(
        "doc_id", "kept", "word_distance > 0"
    )
    assert_same_rows(assessed, [(0, True, None), (1, False, None), (103, False, True)])
    assert_same_rows(drop_low_quality(docs, references), docs.filter("doc_id = 0"))


def test_skips_divergence_check_below_minimum_lengths(spark, references):
    lenient_rules = QualityRules(min_histogram_chars=10_000, min_histogram_words=1_000)
    assert (
        assess_quality(documents(spark, LOW_QUALITY_DOCS), references, lenient_rules)
        .filter("diverges")
        .isEmpty()
    )


def test_applies_only_base_rules_without_references(spark):
    assert fit_references(documents(spark, [])) == []
    assert assess_quality(documents(spark, []), []).count() == 0
    for row in assess_quality(
        documents(spark, EDGE_CASE_ROWS + LOW_QUALITY_DOCS), []
    ).collect():
        assert (row.kept, row.char_distance) == (not row.base_failed, None)


def test_distances_and_histograms_match_known_values():
    distances = jensen_shannon_distance(
        np.array([[5, 0], [0, 3], [2, 2]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    histograms = character_histograms(pa.array(["Éa語 1,#€\x00", None]))
    assert histograms.tolist() == [[2, 1, 1, 1, 1, 2, 1], [0] * 7]
