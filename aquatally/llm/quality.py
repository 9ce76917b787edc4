"""Text quality rules based on repetition counts and distance from per-language distributions.

Each language's reference is fitted on the corpus itself: the median share of each character
class, which is robust to outliers, and the frequencies of its most common words. A text's
character and word histograms are compared with the nearest reference by Jensen-Shannon distance.
The word check is skipped for texts whose language has no reference, as it would be uninformative.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.llm.arrays import segment_ids
from aquatally.llm.text_counts import (
    CHARACTER_CLASSES,
    base_counts,
    character_histograms,
)
from aquatally.llm.texts import (
    iter_chunks,
    dictionary_encode,
    lookup_indices,
    split_normalized_words,
    make_text_udf,
)
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize, release_materialized

# Character class shares are quantized to multiples of 1 / _SHARE_STEPS to compute their medians.
_SHARE_STEPS = 500
_WORD_FEATURE = -1
_FEATURE_COUNT_SCHEMA = "lang string, feature long, value string, count long"
_REFERENCE_SCHEMA = "lang string, class_shares array<double>, common_words array<string>, word_shares array<double>"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "reference string, char_distance double, word_distance double, diverges boolean"
)


class LanguageReference(NamedTuple):
    """Reference distributions for one language. The last word share covers all other words."""

    lang: str
    class_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter. Distances range from 0 to 1.

    A histogram is checked only if it meets its minimum sample size. Its threshold is widened to
    allow for sampling noise at that size, so no text fails a distance check just for being short.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_histogram_chars: int = 100
    max_char_distance: float = 0.18
    min_histogram_words: int = 30
    max_word_distance: float = 0.15


def fit_references(
    docs: DataFrame, common_words: int = 16, min_documents: int = 10
) -> list[LanguageReference]:
    """Fit a reference per language on all ``(text, lang)`` rows where neither is null.

    Every language with at least ``min_documents`` rows and one word gets a reference, with no cap
    on the number of languages. Duplicate rows are counted, and word frequency ties are broken
    alphabetically.
    """
    texts = docs.select("text", F.col("lang").cast("string")).filter("lang IS NOT NULL")
    eligible_langs = (
        texts.groupBy("lang")
        .count()
        .filter(F.col("count") >= min_documents)
        .select("lang")
    )
    feature_counts = materialize(
        texts.withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(_count_features, _FEATURE_COUNT_SCHEMA)
        .groupBy("lang", "feature", "value")
        .agg(F.sum("count").alias("count"))
    )
    # Spark applies the rank limit before the shuffle, so no task receives a whole vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "value")
    )
    is_word = F.col("feature") == _WORD_FEATURE
    top_words = (
        feature_counts.filter(is_word)
        .withColumn("rank", rank)
        .filter(f"rank <= {common_words + 1}")
    )
    references = (
        join_lookup(
            feature_counts.filter(~is_word).unionByName(top_words, True),
            eligible_langs,
            ["lang"],
        )
        .groupBy("lang")
        .applyInArrow(_build_reference, _REFERENCE_SCHEMA)
        .collect()
    )
    release_materialized(feature_counts)
    return [
        LanguageReference(lang, np.array(class_shares), words, np.array(word_shares))
        for lang, class_shares, words, word_shares in sorted(references)
    ]


def assess_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return counts, distances and quality flags for each ``(doc_id, text)`` row.

    ``base_failed`` flags texts that are too short or too repetitive. ``diverges`` flags texts with
    a histogram too far from ``reference``, the nearest reference by word distance (the first, on a
    tie). ``kept`` is true if neither flag is set. A null text is treated as empty, and thus too
    short. With no references or no words, the distances are null and ``diverges`` is false.

    If a text's ``lang`` has no reference, ``word_distance`` is null and the word check is skipped.
    A text without a ``lang`` is assumed to be in the language of the nearest reference.
    """
    metrics_df = docs.select(
        "doc_id", _compute_metrics(docs, references, rules).alias("measures")
    )
    return metrics_df.select(
        "doc_id",
        "measures.*",
        _fails_base_rules(F.col("measures"), rules).alias("base_failed"),
        _passes_quality_rules(F.col("measures"), rules).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the input rows that :func:`assess_quality` marks as ``kept``, with all columns."""
    return docs.filter(
        _passes_quality_rules(_compute_metrics(docs, references, rules), rules)
    )


def jensen_shannon_distance(counts: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) of each row of counts from a shared or per-row distribution."""
    observed = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)

    def entropy(distribution: np.ndarray) -> np.ndarray:
        return -(
            distribution * np.log2(np.where(distribution > 0, distribution, 1))
        ).sum(axis=-1)

    divergence = (
        entropy((observed + shares) / 2) - (entropy(observed) + entropy(shares)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _compute_metrics(
    docs: DataFrame, references: list[LanguageReference], rules: QualityRules
) -> Column:
    metrics_fn = partial(_measures, references=references, rules=rules)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)
    return make_text_udf(metrics_fn, _METRICS_SCHEMA)(
        F.make_valid_utf8("text"), lang.cast("string")
    )


def _fails_base_rules(metrics: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    return (metrics.n_words < rules.min_words) | is_repetitive


def _passes_quality_rules(metrics: Column, rules: QualityRules) -> Column:
    return ~_fails_base_rules(metrics, rules) & ~metrics.diverges


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language word counts, word totals (null value) and text counts by class share."""
    for chunk in iter_chunks(batches):
        lang_ids, languages = dictionary_encode(chunk["lang"])
        word_ids, vocabulary, words_per_text = split_normalized_words(chunk["text"])
        word_lang_ids = np.repeat(lang_ids, words_per_text)
        yield _build_count_batch(
            languages, word_lang_ids, _WORD_FEATURE, vocabulary, word_ids
        )
        yield _build_count_batch(
            languages, word_lang_ids, _WORD_FEATURE, pa.nulls(1, pa.string()), 0
        )
        has_words = words_per_text > 0
        histograms = character_histograms(chunk["text"])[has_words]
        share_bins = np.rint(
            _SHARE_STEPS * histograms.T / histograms.sum(axis=1)
        ).astype(np.int64)
        bin_labels = pa.array(np.arange(_SHARE_STEPS + 1)).cast(pa.string())
        for feature, bin_ids in enumerate(share_bins):
            yield _build_count_batch(
                languages, lang_ids[has_words], feature, bin_labels, bin_ids
            )


def _build_count_batch(
    languages: pa.Array,
    lang_ids: np.ndarray,
    feature: int,
    values: pa.Array,
    value_ids: np.ndarray | int,
) -> pa.RecordBatch:
    packed_keys, counts = np.unique(lang_ids << 32 | value_ids, return_counts=True)
    lang_ids, value_ids = np.divmod(packed_keys, 1 << 32)
    columns = [
        languages.take(lang_ids),
        np.full(len(packed_keys), feature),
        values.take(value_ids),
        counts,
    ]
    return pa.record_batch(columns, ["lang", "feature", "value", "count"])


def _build_reference(tallies: pa.Table) -> pa.Table:
    def get_value_counts(feature: int) -> dict[str | None, int]:
        rows = tallies.filter(pc.field("feature") == feature).sort_by("rank")
        return dict(zip(rows["value"].to_pylist(), rows["count"].to_pylist()))

    def find_median_bin(feature: int) -> int:
        bin_counts = get_value_counts(feature)
        cumulative_counts = np.bincount(
            list(map(int, bin_counts)), list(bin_counts.values())
        ).cumsum()
        return np.searchsorted(cumulative_counts, cumulative_counts[-1] / 2)

    # Apply add-one smoothing to every class, since even rare classes occur in ordinary text.
    class_weights = np.array(
        [find_median_bin(feature) + 1 for feature in range(len(CHARACTER_CLASSES))]
    )
    counts_by_word = get_value_counts(_WORD_FEATURE)
    total = counts_by_word.pop(None)
    word_counts = np.array(
        [*counts_by_word.values(), total - sum(counts_by_word.values())]
    )
    common_words = pa.array([list(counts_by_word)], pa.list_(pa.string()))
    columns = [
        tallies["lang"][:1],
        [class_weights / class_weights.sum()],
        common_words,
        [word_counts / total],
    ]
    return pa.table(columns, LanguageReference._fields)


def _nearest_reference_by_words(
    texts: pa.Array, references: list[LanguageReference]
) -> tuple[np.ndarray, ...]:
    """Return each text's nearest reference index, distance to it and number of normalized words."""
    word_ids, vocabulary, words_per_text = split_normalized_words(texts)
    text_ids = segment_ids(words_per_text)
    nearest = np.zeros(len(texts), np.int64)
    min_distance = np.full(len(texts), np.inf)
    for index, reference in enumerate(references):
        n_bins = len(reference.word_shares)
        word_to_bin = (
            lookup_indices(vocabulary, pa.array(reference.common_words, pa.string()))
            % n_bins
        )
        counts = np.bincount(
            text_ids * n_bins + word_to_bin[word_ids], minlength=len(texts) * n_bins
        )
        distance = jensen_shannon_distance(
            counts.reshape(-1, n_bins), reference.word_shares
        )
        nearest[distance < min_distance] = index
        min_distance = np.minimum(min_distance, distance)
    return nearest, min_distance, words_per_text


def _exceeds_threshold(
    distance: np.ndarray,
    threshold: float,
    n_bins: np.ndarray | int,
    size: np.ndarray,
    min_size: int,
) -> np.ndarray:
    """Flag samples of at least ``min_size`` whose distance exceeds the noise-adjusted threshold.

    A sample's divergence from its source distribution is approximately chi-squared / (8 n ln 2).
    """
    chi_squared_bound = n_bins + 4 * np.sqrt(2 * n_bins)
    sampling_noise = chi_squared_bound / (8 * np.log(2) * np.maximum(size, 1))
    return (size >= max(min_size, 1)) & (distance**2 > threshold**2 + sampling_noise)


def _compute_divergences(
    texts: pa.Array,
    labels: pa.Array,
    references: list[LanguageReference],
    rules: QualityRules,
) -> dict:
    if not references:
        nulls = pa.nulls(len(texts), pa.float64())
        return {
            "reference": nulls.cast(pa.string()),
            "char_distance": nulls,
            "word_distance": nulls,
            "diverges": np.zeros(len(texts), bool),
        }
    nearest, word_distance, n_words = _nearest_reference_by_words(texts, references)
    histograms = character_histograms(texts)
    n_chars = histograms.sum(axis=1)
    n_classes = len(CHARACTER_CLASSES)
    char_distance = jensen_shannon_distance(
        histograms, np.array([r.class_shares for r in references])[nearest]
    )
    n_bins = np.array([len(r.word_shares) for r in references])[nearest]
    chars_diverge = _exceeds_threshold(
        char_distance,
        rules.max_char_distance,
        n_classes,
        n_chars,
        rules.min_histogram_chars,
    )
    words_diverge = _exceeds_threshold(
        word_distance,
        rules.max_word_distance,
        n_bins,
        n_words,
        rules.min_histogram_words,
    )
    languages = pa.array([r.lang for r in references])
    lacks_reference = labels.is_valid().to_numpy(zero_copy_only=False) & (
        lookup_indices(labels, languages) < 0
    )
    return {
        "reference": languages.take(pa.array(nearest, mask=n_chars == 0)),
        "char_distance": pa.array(char_distance, mask=n_chars == 0),
        "word_distance": pa.array(word_distance, mask=(n_words == 0) | lacks_reference),
        "diverges": chars_diverge | (words_diverge & ~lacks_reference),
    }


def _measures(
    texts: pa.Array,
    labels: pa.Array,
    references: list[LanguageReference],
    rules: QualityRules,
) -> pa.Array:
    divergences = _compute_divergences(texts, labels, references, rules)
    return pa.record_batch(
        base_counts(texts, rules.repeat_window) | divergences
    ).to_struct_array()
