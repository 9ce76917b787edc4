"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a static tree of variable-length byte contexts, counted over all of its training
texts. A byte is encoded in the longest context in which it was observed, plus an escape cost for
each longer context (method C, with exclusions). The predicted language is the one that encodes the
whole text in the fewest bits.

A *gram* is a byte n-gram packed into one integer, with the last byte in the lowest digit. Digits
are never 0, so n-grams of different lengths cannot collide and 0 represents the empty context.

Counts are never pruned. Instead, the trees are split into *shards* that a task loads one at a time.
Small languages share a shard, while a large one is partitioned by *route*, a hash of the two bytes
preceding the last. All contexts of a byte share a route, except the two shortest, which are
replicated to every partition. Each byte is therefore encoded within a single partition, with the
same result as the full tree.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.llm.arrays import lengths_to_offsets
from aquatally.llm.texts import (
    CHUNK_BYTES,
    iter_chunks,
    dictionary_encode,
    make_text_udf,
    to_bytes,
)
from aquatally.workspace import materialize, release_materialized

UNDETERMINED = "und"

_DIGIT_BITS = 9
_BEFORE_TEXT = 257
_MAX_ORDER = 6
_ROUTES = 1 << (2 * _DIGIT_BITS)
# Fibonacci hashing: an odd multiplier near _ROUTES / golden ratio spreads similar bytes evenly.
_ROUTE_FACTOR = 162_013
# Code lengths are summed as fixed-point integers so that totals are independent of batching.
_UNITS_PER_BIT = 1 << 24
_GRAM_COUNTS = "lang string, gram long, count long"
_GUESS = "lang string, score double, bits_per_byte double"


class ContextTree:
    """Static n-gram statistics for one language. ``grams`` must include every suffix of each n-gram."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_idx = np.argsort(grams)
        self.order = order
        self.grams = grams[sort_idx]
        self.counts = counts[sort_idx]
        self.contexts, starts, self.escapes = np.unique(
            self.grams >> _DIGIT_BITS, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, starts)
        # Escaping from a context excludes its bytes from the counts of the next shorter context.
        masks = np.array([_digit_mask(num_digits) for num_digits in range(order + 1)])
        suffixes = self.grams & masks[np.searchsorted(masks, self.grams) - 1]
        self.ruled_out = np.add.reduceat(
            self.counts[_search_sorted(self.grams, suffixes)[0]], starts
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each full-length n-gram."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        for num_digits in range(self.order + 1, 0, -1):
            suffixes = grams[pending] & _digit_mask(num_digits)
            context_idx, context_found = _search_sorted(
                self.contexts, suffixes >> _DIGIT_BITS
            )
            rows = pending[context_found]
            context_idx = context_idx[context_found]
            gram_idx, gram_found = _search_sorted(self.grams, suffixes[context_found])
            total = (
                self.totals[context_idx] - excluded[rows] + self.escapes[context_idx]
            )
            bits[rows] += np.log2(
                total
                / np.where(gram_found, self.counts[gram_idx], self.escapes[context_idx])
            )
            excluded[rows] = self.ruled_out[context_idx]
            pending = np.delete(pending, np.flatnonzero(context_found)[gram_found])
        bits[pending] += np.log2(max(256 - self.escapes[0], 1))
        return bits


class _TreePartition(NamedTuple):
    """The subset of a language's context tree needed to encode the n-grams in a route range."""

    lang: str
    routes: range
    tree: ContextTree


@dataclass(frozen=True)
class LanguageModel:
    """A sharded model with one context tree per language, sorted by language name."""

    order: int
    languages: list[str]
    shards: list[Broadcast]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        return (
            np.array([*self._bits_by_language(texts)])
            .reshape(len(self.languages), len(texts))
            .T
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the most likely ``lang``, its posterior ``score`` and ``bits_per_byte``.

        Ties are broken by language name. The result is ``und`` with score 0 if the text is null or
        contains no letters, or if the model has no languages.
        """
        return make_text_udf(self._identify, _GUESS)(text)

    def _bits_by_language(self, texts: pa.Array) -> Iterator[np.ndarray]:
        data, offsets = to_bytes(texts)
        chunks = []
        for start, grams in _extract_ngrams(data, offsets, self.order):
            codes, dictionary = dictionary_encode(grams)
            sorted_grams, inverse = np.unique(
                dictionary.to_numpy(), return_inverse=True
            )
            bounds = np.clip(offsets - start, 0, len(grams))
            chunks.append(
                (
                    sorted_grams,
                    _route_grams(sorted_grams),
                    inverse.astype(np.int32)[codes],
                    bounds,
                )
            )
        all_partitions = chain.from_iterable(map(_load_shard, self.shards))
        for _, partitions in groupby(all_partitions, lambda partition: partition.lang):
            scaled_bits = np.zeros(len(texts), np.int64)
            for partition in partitions:
                for grams, routes, gram_idx, bounds in chunks:
                    in_partition = (routes >= partition.routes.start) & (
                        routes < partition.routes.stop
                    )
                    cost = np.zeros(len(grams), np.int64)
                    cost[in_partition] = np.rint(
                        partition.tree.bits(grams[in_partition]) * _UNITS_PER_BIT
                    )
                    scaled_bits += np.diff(lengths_to_offsets(cost[gram_idx])[bounds])
            yield scaled_bits / _UNITS_PER_BIT

    def _identify(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_undetermined = ~has_letter.to_numpy(zero_copy_only=False) | (
            not self.languages
        )
        best_idx = np.zeros(len(texts), np.int64)
        min_bits = np.full(len(texts), np.inf)
        # Running sum of likelihoods, relative to that of the best language so far.
        likelihood_sum = np.ones(len(texts))
        for lang_idx, bits in enumerate(self._bits_by_language(texts), 1):
            best_idx[bits < min_bits] = lang_idx
            prev_min_bits = min_bits
            min_bits = np.minimum(min_bits, bits)
            likelihood_sum = likelihood_sum * np.exp2(
                min_bits - prev_min_bits
            ) + np.exp2(min_bits - bits)
        byte_lengths = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1)
        fields = [
            pa.array([UNDETERMINED, *self.languages]).take(
                np.where(is_undetermined, 0, best_idx)
            ),
            pa.array(np.where(is_undetermined, 0.0, 1 / likelihood_sum)),
            pa.array(min_bits / byte_lengths, mask=is_undetermined),
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "bits_per_byte"])


def fit_language_model(
    docs: DataFrame, order: int = 4, shard_grams: int = 500_000
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes on rows with non-null ``text`` and ``lang``.

    Rows are not deduplicated and counts are not pruned. Roughly ``shard_grams`` n-gram counts are
    collected to the driver, or loaded by a task, at a time; this setting does not affect results.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}.")
    if shard_grams < 1:
        raise ValueError("shard_grams must be positive.")
    labelled_df = docs.select("text", F.col("lang").cast("string")).dropna()
    total_count = F.sum("count").alias("count")
    suffixes = F.array(
        *(F.col("gram").bitwiseAND(_digit_mask(n)) for n in range(1, order + 2))
    )
    route = F.shiftright("gram", _DIGIT_BITS) % _ROUTES * _ROUTE_FACTOR % _ROUTES
    # Sort to enable file skipping when reading a single shard.
    counts_df = materialize(
        labelled_df.mapInArrow(partial(_count_ngrams, order=order), _GRAM_COUNTS)
        .groupBy("lang", "gram")
        .agg(total_count)
        .withColumn("gram", F.explode(suffixes))
        .groupBy("lang", "gram")
        .agg(total_count)
        .withColumn("route", F.when(F.col("gram") > _digit_mask(2), route))
        .orderBy("lang", "route")
    )
    tree_sizes = dict(sorted(counts_df.groupBy("lang").count().collect()))
    shards = [
        docs.sparkSession.sparkContext.broadcast(
            _read_shard(counts_df, languages, routes, order)
        )
        for languages, routes in _plan_shards(tree_sizes, shard_grams)
    ]
    release_materialized(counts_df)
    return LanguageModel(order, list(tree_sizes), shards)


def _plan_shards(
    tree_sizes: dict[str, int], shard_grams: int
) -> Iterator[tuple[list[str], range]]:
    """Yield each shard's languages and route range, grouping small languages and splitting large ones."""
    groups, group_size = [], shard_grams
    for lang, size in tree_sizes.items():
        if group_size + size > shard_grams:
            groups.append([])
            group_size = 0
        groups[-1].append(lang)
        group_size += size
    for languages in groups:
        num_partitions = -(-tree_sizes[languages[0]] // shard_grams)
        for start, stop in pairwise(
            _ROUTES * n // num_partitions for n in range(num_partitions + 1)
        ):
            yield languages, range(start, stop)


def _read_shard(
    counts_df: DataFrame, languages: list[str], routes: range, order: int
) -> list[_TreePartition]:
    route_filter = F.isnull("route") | F.col("route").between(
        routes.start, routes.stop - 1
    )
    shard_df = counts_df.filter(
        F.col("lang").between(languages[0], languages[-1]) & route_filter
    )
    return [
        _TreePartition(
            lang,
            routes,
            ContextTree(rows["gram"].to_numpy(), rows["count"].to_numpy(), order),
        )
        for lang, rows in _group_by_language(shard_df.drop("route").toArrow())
    ]


def _load_shard(shard: Broadcast) -> list[_TreePartition]:
    """Load a shard from its local file and evict the value the broadcast would otherwise cache."""
    partitions = shard.value
    if getattr(shard, "_path", None):
        vars(shard).pop("_value", None)
    return partitions


def _route_grams(grams: np.ndarray) -> np.ndarray:
    return (grams >> _DIGIT_BITS) % _ROUTES * _ROUTE_FACTOR % _ROUTES


def _group_by_language[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[str, Rows]]:
    for lang in sorted(pc.unique(rows["lang"]).to_pylist()):
        yield lang, rows.filter(pc.equal(rows["lang"], lang))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    language_batches = (
        rows for batch in batches for _, rows in _group_by_language(batch)
    )
    for chunk in iter_chunks(language_batches):
        for _, grams in _extract_ngrams(*to_bytes(chunk["text"]), order):
            unique_grams, counts = np.unique(grams, return_counts=True)
            lang = pa.repeat(chunk["lang"][0], len(unique_grams))
            yield pa.record_batch({"lang": lang, "gram": unique_grams, "count": counts})


def _extract_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(start offset, n-grams)`` chunks of bounded size, with one n-gram ending at each byte."""
    for start in range(0, len(data), 2 * CHUNK_BYTES):
        context_start = max(start - order, 0)
        digits = data[context_start : start + 2 * CHUNK_BYTES].astype(np.int64) + 1
        text_starts = (
            offsets[
                (offsets >= context_start) & (offsets < context_start + len(digits))
            ]
            - context_start
        )
        grams = digits.copy()
        for lag in range(1, order + 1):
            digits = np.roll(digits, 1)
            digits[text_starts] = _BEFORE_TEXT
            grams |= digits << (_DIGIT_BITS * lag)
        yield start, grams[start - context_start :]


def _digit_mask(num_digits: int) -> int:
    return (1 << (_DIGIT_BITS * num_digits)) - 1


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index for each query and a mask of the queries that were found."""
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
