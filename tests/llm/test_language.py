"""Test language identification against a byte-by-byte reference implementation of the coder."""

import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aquatally.llm import language
from aquatally.llm.language import fit_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

ORDER = 3
TRAINING_ROWS = [
    (n, generate_text(n, 60, lang), lang)
    for n, lang in enumerate(["el", "en", "fr"] * 3)
]


def iter_ngram_contexts(text):
    padded = (None,) * ORDER + tuple(text.encode())
    for index in range(ORDER, len(padded)):
        yield padded[index], [
            padded[index - order : index] for order in range(ORDER, -1, -1)
        ]


def reference_code_length(text, lang, training_rows=TRAINING_ROWS):
    context_counts = defaultdict(Counter)
    for training_text in (row[1] for row in training_rows if row[2] == lang):
        for byte, contexts in iter_ngram_contexts(training_text):
            for context in contexts:
                context_counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_ngram_contexts(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(20, None, "en"), (21, "text", None), (22, "", "xx")]
    return fit_language_model(documents(spark, TRAINING_ROWS + invalid_rows), ORDER)


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 7])
def test_code_lengths_match_reference_for_any_chunk_size(
    model, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(language, "CHUNK_BYTES", chunk_bytes)
    texts = [
        generate_text(50, 20),
        "",
        "t",
        "Zebra 😀 " + generate_text(51, 10, "fr"),
        generate_text(52, 9, "el"),
    ]
    expected = [
        [reference_code_length(text, lang) for lang in ("el", "en", "fr")]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_sharded_model_matches_unsharded_distribution(spark, model):
    sharded_model = fit_language_model(
        documents(spark, TRAINING_ROWS), ORDER, shard_grams=200
    )
    assert len(sharded_model.shards) > len(sharded_model.languages)
    bits = sharded_model.code_lengths(
        pa.array([b"thin", *(b"thin%c" % byte for byte in range(256))])
    )
    assert np.exp2(bits[0] - bits[1:]).sum(axis=0) == pytest.approx([1, 1, 1])
    texts = pa.array([row[1] for row in EDGE_CASE_ROWS])
    assert np.array_equal(sharded_model.code_lengths(texts), model.code_lengths(texts))
    assert not any(hasattr(shard, "_value") for shard in sharded_model.shards)
    predictions = documents(spark, EDGE_CASE_ROWS).select(
        sharded_model.identify("text"), model.identify("text")
    )
    assert all(sharded == unsharded for sharded, unsharded in predictions.collect())


def test_many_rare_labels_do_not_truncate_ngram_counts(spark):
    # Synthetic labels on random letters, with over 600,000 distinct n-grams in total.
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices(string.ascii_letters, k=4_500)) for _ in range(60)
    )
    rare_rows = [(n, text, f"x{n:02}") for n, text in enumerate(random_texts)]
    training_rows = [(100, generate_text(0, 5_000), "en"), *rare_rows]
    fitted_model = fit_language_model(documents(spark, training_rows), ORDER)
    texts = [generate_text(1, 300), "t", "Qz"]
    bits = np.array(
        [
            [
                reference_code_length(text, row[2], training_rows)
                for row in training_rows
            ]
            for text in texts
        ]
    )
    assert fitted_model.code_lengths(pa.array(texts)) == pytest.approx(bits)
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", fitted_model.identify("text")
    )
    for n, prediction in predictions.collect():
        assert prediction.lang == training_rows[bits[n].argmin()][2]
        assert prediction.score == pytest.approx(
            1 / np.exp2(bits[n].min() - bits[n]).sum()
        )


def test_edge_case_rows_are_identified_or_undetermined(spark, model):
    predictions = (
        documents(spark, EDGE_CASE_ROWS)
        .select("text", "lang", model.identify("text"))
        .collect()
    )
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for text, lang, prediction in predictions:
        if not any(map(str.isalpha, text or "")):
            assert tuple(prediction) == ("und", 0.0, None)
        else:
            assert 1 / 3 <= prediction.score <= 1 and (
                prediction.lang == lang or len(text) < 100
            )


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = fit_language_model(documents(spark, []))
    predictions = documents(spark, EDGE_CASE_ROWS).select(
        untrained_model.identify("text")["lang"]
    )
    assert {lang for (lang,) in predictions.collect()} == {"und"}
