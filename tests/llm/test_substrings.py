"""Test substring deduplication against a brute-force reference that tracks every window."""

import random

import numpy as np
import pytest

from aquatally.llm.arrays import mix64
from aquatally.llm.recompression import anchor_windows
from aquatally.llm.substrings import deduplicate_substrings
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text, split_words


def brute_force_deduplicate(rows, width):
    rows, seen, results = [row[:2] for row in rows], set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start, window in enumerate(
            zip(*(words[offset:] for offset in range(width)))
        ):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results[doc_id, text] = doc_id, len(words), len(removed), cleaned_text
    return [results[row] for row in rows]


def generate_overlapping_texts(seed, vocab_size):
    """Yield documents mixing random words, runs, periodic passages and excerpts of earlier texts."""
    rng, corpus_words = random.Random(seed), []
    for doc_id in rng.sample(range(1000), 120):
        words = []
        for _ in range(rng.randrange(6)):
            new_words = [
                f"w{rng.randrange(vocab_size)}" for _ in range(rng.randrange(1, 30))
            ]
            start = rng.randrange(len(corpus_words) + 1)
            excerpt = corpus_words[start : start + rng.randrange(15, 60)]
            words += rng.choice(
                [new_words, new_words, excerpt, new_words[: rng.randint(1, 4)] * 9]
            )
        corpus_words += words
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(("vocabulary", "width"), [(2, 12), (3, 8), (6, 20)])
def test_equal_windows_get_the_same_anchor(vocabulary, width):
    text = " ".join(text for _, text in generate_overlapping_texts(0, vocabulary))
    word_hashes = mix64(np.array([int(word[1:]) + 1 for word in text.split()]))
    starts = np.arange(len(word_hashes) - width + 1)
    anchors = anchor_windows(word_hashes, starts, width)
    first_seen = {}
    for start, symbol, position, length in zip(starts, *anchors):
        assert start <= position <= start + width - length
        anchor = symbol, position - start, length
        assert (
            first_seen.setdefault(word_hashes[start : start + width].tobytes(), anchor)
            == anchor
        )
    assert len(first_seen) < 0.9 * len(starts)


def test_non_repeating_text_has_long_sparse_anchors():
    anchors = anchor_windows(mix64(np.arange(1, 10_020)), np.arange(10_000), 20)
    assert anchors.length.mean() > 5 and len(set(anchors.symbol)) < 2_500


@pytest.mark.parametrize(
    ("vocabulary", "width", "batch_rows"),
    [(2, 20, 1), (500, 20, 7), (4, 5, 1000), (30, 2, 3)],
)
def test_deduplicate_substrings_matches_brute_force(
    spark, configure, vocabulary, width, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    rows = list(generate_overlapping_texts(width, vocabulary))
    cleaned_df = deduplicate_substrings(documents(spark, rows), width)
    assert_same_rows(cleaned_df.drop("removed"), brute_force_deduplicate(rows, width))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_same_rows(
        deduplicate_substrings(documents(spark, rows)).drop("removed"),
        brute_force_deduplicate(rows, 20),
    )


def test_shared_passage_is_kept_only_in_first_document(spark):
    rows = [(n, f"before{n} {generate_text(0, 55)} after{n}") for n in range(300)]
    cleaned_rows = deduplicate_substrings(documents(spark, rows + rows[:2])).collect()
    assert len(cleaned_rows) == 302
    assert all(row.removed == ([(1, 56)] if row.doc_id else []) for row in cleaned_rows)
