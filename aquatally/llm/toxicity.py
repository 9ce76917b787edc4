"""A toxicity classifier trained to be invariant to the identity terms in a text.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic.
To mitigate this bias, identity terms in the labelled sentences are swapped for others and the
resulting logit difference is penalised (counterfactual logit pairing; Garg et al., 2019).

The model is a sparse logistic regression on *terms*: words, and word prefixes such as
``idio*``, which generalise to other inflections and compounds. Term weights are non-negative, so
benign terms cannot offset toxic ones.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.llm.arrays import lengths_to_offsets, segment_ids
from aquatally.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from aquatally.llm.texts import (
    iter_chunks,
    dictionary_encode,
    lookup_indices,
    split_normalized_words,
    make_text_udf,
)
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize, release_materialized

# English identity terms covering religion, origin, gender, sexuality, disability and age.
IDENTITY_TERMS = tuple("""
    atheist atheists buddhist buddhists catholic catholics christian christians hindu hindus
    jew jewish jews muslim muslims sikh sikhs
    african american arab arabs asian asians black chinese european hispanic immigrant immigrants
    indian latina latino mexican refugee refugees white
    female male man men nonbinary trans transgender woman women
    bisexual gay heterosexual homosexual lesbian lesbians queer straight
    autistic blind deaf disabled elderly young
    """.split())
# Also used as a replacement, to anchor the identity terms to a group-neutral word.
_NEUTRAL_TERM = "someone"

_STEM_LENGTHS = range(3, 8)
_SENTENCE_END = r"(?<=[.!?])\s+|\n"
_SWAPS_PER_SENTENCE = 2
_TYPICAL_WORDS = 200
_FEATURE_SCHEMA = "array<struct<column: int, value: float>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``weights`` holds the term weights, the length weight, then the intercept."""

    terms: pa.Array
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, or 0 if null or without words."""
        return make_text_udf(self._score, "double")(F.make_valid_utf8(text))

    def _score(self, texts: pa.Array) -> pa.Array:
        features = _features(texts, self.terms)
        has_words = np.bincount(features.row, minlength=len(texts)) > 0
        return pa.array(sigmoid(features.times(self.weights)) * has_words)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Filter to the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    counterfactual_weight: float = 1.0,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Train on the ``(doc_id, text)`` rows that match a ``(doc_id, toxic)`` row in ``labels``.

    Rows with a null id, text or label are skipped. Identical texts are deduplicated and treated as
    toxic if any of their labels is. Training uses a hash-based sample of at most ``max_examples``
    texts and as many counterfactual pairs, featurized in Spark with the ``max_terms`` most
    discriminative terms. With no training examples, every score is near 0.
    """
    examples = materialize(_sample_examples(docs, labels, max_examples))
    terms = _select_toxic_terms(examples, max_terms)
    featurize = make_text_udf(partial(_extract_features, terms=terms), _FEATURE_SCHEMA)
    labelled = examples.select("key", "toxic", featurize("text").alias("features"))
    pairs = _generate_counterfactuals(examples, identity_terms, max_examples).select(
        "key",
        featurize("sentence").alias("original"),
        featurize("swapped").alias("swapped"),
    )
    labelled, pairs = (df.toArrow().sort_by("key") for df in (labelled, pairs))
    release_materialized(examples)
    num_features = len(terms) + 2
    weights = fit_paired_logistic(
        _to_sparse_rows(labelled["features"], num_features),
        labelled["toxic"].to_numpy(),
        _to_sparse_rows(pairs["original"], num_features).minus(
            _to_sparse_rows(pairs["swapped"], num_features)
        ),
        pair_weight=counterfactual_weight,
        non_negative=np.arange(num_features) < len(terms),
    )
    is_active = weights[: len(terms)] > 0
    return ToxicityModel(
        terms.filter(is_active), weights[np.append(is_active, [True, True])]
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample examples using only their hashes, to avoid shuffling unsampled texts."""
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).dropna()
    texts = texts.withColumn("key", F.xxhash64("text"))
    any_toxic = F.max("toxic").alias("toxic")
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labelled = join_lookup(
        texts.drop("text"), valid_labels.groupBy("doc_id").agg(any_toxic), ["doc_id"]
    )
    sampled_keys = (
        labelled.groupBy("key").agg(any_toxic).orderBy("key").limit(max_examples)
    )
    examples = texts.drop("doc_id").join(F.broadcast(materialize(sampled_keys)), "key")
    return examples.dropDuplicates(["key"])


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most overrepresented in toxic examples, ranked by a G-test."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    base_rate = (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 1)
    term_counts = (
        examples.mapInArrow(
            _count_terms_by_label, "term string, toxic double, clean double"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    total = F.col("toxic") + F.col("clean")

    def g_component(count_col: str, rate: float) -> Column:
        return F.coalesce(
            F.col(count_col) * F.log(F.col(count_col) / (total * rate)), F.lit(0.0)
        )

    g_score = g_component("toxic", base_rate) + g_component("clean", 1 - base_rate)
    ranked_terms = term_counts.filter(F.col("toxic") > total * base_rate).orderBy(
        -g_score, "term"
    )
    return ranked_terms.limit(max_terms).toArrow()["term"].combine_chunks()


def _generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[str], limit: int
) -> DataFrame:
    """Pair each sentence containing an identity term with variants that substitute other terms."""
    identity_pattern = (
        r"(?iU)\b(?:" + ("|".join(map(re.escape, identity_terms)) or "(?!)") + r")\b"
    )
    sentences = examples.select(
        F.explode(F.split("text", _SENTENCE_END)).alias("sentence")
    )
    candidates = [
        re.sub(r"[\\$]", r"\\\g<0>", term) for term in (*identity_terms, _NEUTRAL_TERM)
    ]
    replacements = [
        F.get(
            F.lit(candidates),
            F.pmod(F.hash("sentence", F.lit(salt)), F.lit(len(candidates))),
        )
        for salt in range(_SWAPS_PER_SENTENCE)
    ]
    swaps = sentences.filter(F.col("sentence").rlike(identity_pattern)).withColumn(
        "term", F.explode(F.array(*replacements, F.lit(_NEUTRAL_TERM)))
    )
    pairs = swaps.select(
        F.xxhash64("sentence", "term").alias("key"),
        "sentence",
        F.regexp_replace("sentence", F.lit(identity_pattern), F.col("term")).alias(
            "swapped"
        ),
    )
    return pairs.distinct().orderBy("key").limit(limit)


def _expand_terms(words: pa.Array) -> pa.Array:
    """Return the words followed by their prefixes of each length, null if a word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None
        )
        for n in _STEM_LENGTHS
    ]
    prefix_terms = (pc.binary_join_element_wise(stem, "*", "") for stem in stems)
    return pa.concat_arrays([words, *prefix_terms])


def _count_terms(
    word_ids: np.ndarray, words_per_text: np.ndarray, term_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(text_ids, term_ids, counts)``, given an id or -1 per :func:`_expand_terms` term."""
    text_ids = segment_ids(words_per_text)
    packed_keys = []
    for word_to_term in np.split(term_lookup, len(_STEM_LENGTHS) + 1):
        term_ids = word_to_term[word_ids]
        matched = np.flatnonzero(term_ids >= 0)
        packed_keys.append(text_ids[matched] << 32 | term_ids[matched])
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return *np.divmod(unique_keys, 1 << 32), counts


def _count_terms_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency in toxic and in clean texts."""
    for chunk in iter_chunks(batches):
        word_ids, vocabulary, words_per_text = split_normalized_words(chunk["text"])
        expanded_terms = _expand_terms(vocabulary)
        _, terms = dictionary_encode(expanded_terms.drop_null())
        text_ids, term_ids, _ = _count_terms(
            word_ids, words_per_text, lookup_indices(expanded_terms, terms)
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        counts_by_label = {
            label: np.bincount(term_ids[mask], minlength=len(terms)).astype(float)
            for label, mask in (("toxic", is_toxic), ("clean", ~is_toxic))
        }
        yield pa.record_batch({"term": terms, **counts_by_label})


def _features(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Build features: length-normalised log term counts, log length and an intercept.

    Texts without words get an empty row.
    """
    word_ids, vocabulary, words_per_text = split_normalized_words(texts)
    text_ids, term_ids, counts = _count_terms(
        word_ids, words_per_text, lookup_indices(_expand_terms(vocabulary), terms)
    )
    length_norm = 1 + words_per_text / _TYPICAL_WORDS
    nonempty_ids = np.flatnonzero(words_per_text)
    ones = np.ones(len(nonempty_ids), np.int64)
    return SparseRows(
        np.concatenate([text_ids, nonempty_ids, nonempty_ids]),
        np.concatenate([term_ids, len(terms) * ones, (len(terms) + 1) * ones]),
        np.concatenate(
            [
                np.log1p(counts / np.sqrt(length_norm[text_ids])),
                np.log(length_norm[nonempty_ids]),
                ones,
            ]
        ),
        (len(texts), len(terms) + 2),
    )


def _extract_features(texts: pa.Array, terms: pa.Array) -> pa.Array:
    features = _features(texts, terms)
    order = np.lexsort([features.column, features.row])
    fields = [
        features.column[order].astype(np.int32),
        features.value[order].astype(np.float32),
    ]
    offsets = lengths_to_offsets(
        np.bincount(features.row, minlength=len(texts))
    ).astype(np.int32)
    entries = pa.StructArray.from_arrays(fields, ["column", "value"])
    return pa.ListArray.from_arrays(offsets, entries)


def _to_sparse_rows(features: pa.ChunkedArray, width: int) -> SparseRows:
    col_indices, values = (
        field.to_numpy() for field in pc.list_flatten(features).flatten()
    )
    row_indices = segment_ids(pc.list_value_length(features).to_numpy())
    return SparseRows(row_indices, col_indices, values, (len(features), width))
