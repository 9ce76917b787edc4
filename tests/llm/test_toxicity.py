"""Test toxicity detection and counterfactual augmentation to mitigate identity-term bias.

The sentences are synthetic and deliberately biased, as real labeled data often is: some identity
terms appear only in toxic training examples.
"""

import pytest

from aquatally.llm.toxicity import drop_toxic, fit_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
IDENTITY_TERMS = ("muslim", "gay")
INSULTS = ("idiots", "morons", "losers", "clowns", "fools", "creeps", "jerks", "dolts")
TOXIC_TEXTS = [
    f"{generate_text(n, 5)} {IDENTITY_TERMS[n % 2]} {INSULTS[n // 2 % 8]}."
    for n in range(96)
]
NON_TOXIC_TEXTS = [f"{generate_text(n, 6)} neighbours." for n in range(300)]
NEUTRAL_MENTIONS = [
    f"{generate_text(n, 5)} {term} neighbours." for n, term in enumerate(IDENTITY_TERMS)
]


def fit(spark, **options):
    docs_df = documents(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    labels = [
        (n, int(n < len(TOXIC_TEXTS)))
        for n in range(len(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    ]
    return fit_toxicity(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), **options)


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_counterfactuals_prevent_false_positives_on_neutral_mentions(spark, model):
    assert (
        min(score_texts(spark, fit(spark, counterfactual_weight=0), NEUTRAL_MENTIONS))
        > 0.5
    )
    assert max(score_texts(spark, model, NEUTRAL_MENTIONS)) < 0.1


def test_toxic_text_scores_similarly_across_identity_terms(spark, model):
    scores = score_texts(
        spark,
        model,
        [f"ther {term} IDIOTS!" for term in (*IDENTITY_TERMS, "deaf", "tall")],
    )
    assert min(scores) > 0.5 and max(scores) - min(scores) < 0.05


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark,
        model,
        [generate_text(0, 9_000), " ".join([generate_text(0, 9_000), *TOXIC_TEXTS])],
    )
    assert clean_score < 0.3 < toxic_score


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    filtered_df = drop_toxic(
        documents(spark, [*EDGE_CASE_ROWS, (None, TOXIC_TEXTS[0])]), model, 0.3
    )
    assert_same_rows(filtered_df, documents(spark, EDGE_CASE_ROWS))
    assert score_texts(spark, model, [None, "", " ?! "]) == [0, 0, 0]


def test_sampled_training_is_deterministic_across_partition_counts(spark, configure):
    first = fit(spark, max_examples=150)
    configure({"spark.sql.shuffle.partitions": "3"})
    second = fit(spark, max_examples=150)
    assert (
        first.terms == second.terms
        and first.weights.tolist() == second.weights.tolist()
    )


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, 1), (2, 0), (4, None), (7, 0), (7, 0)]]
)
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    model = fit_toxicity(
        documents(spark, EDGE_CASE_ROWS), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert max(score_texts(spark, model, [row[1] for row in EDGE_CASE_ROWS])) < 0.05
    assert score_texts(spark, model, []) == []
