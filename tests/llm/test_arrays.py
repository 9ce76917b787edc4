"""Test the array and text helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
import xxhash

from aquatally.llm import texts
from aquatally.llm.arrays import xxh64
from tests.llm.corpora import EDGE_CASE_ROWS, split_words

TEXTS = [row[1] for row in EDGE_CASE_ROWS]


def test_xxh64_matches_xxhash_for_all_slice_lengths():
    data = np.random.default_rng(0).integers(0, 256, 100, np.uint8)
    starts = np.arange(101)
    expected = [xxhash.xxh64_intdigest(data[start:].tobytes(), 42) for start in starts]
    assert xxh64(data, starts, np.full(101, 100), 42).tolist() == expected


def test_splits_words_on_ascii_whitespace_only():
    words = texts.split_words(pa.array(TEXTS)[1:])
    assert words.joined().to_pylist() == [
        " ".join(split_words(text)) for text in TEXTS[1:]
    ]


def test_normalized_words_ignore_case_and_punctuation():
    word_ids, vocabulary, counts = texts.split_normalized_words(
        pa.array(["“Été”, ÉTÉ!été", None, "a-b"])
    )
    assert vocabulary.take(word_ids).to_pylist() == ["été", "été", "été", "a", "b"]
    assert counts.tolist() == [3, 0, 2]


def test_chunking_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 300)
    chunks = list(texts.iter_chunks([pa.record_batch({"text": TEXTS})]))
    assert len(chunks) > 5
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == TEXTS
