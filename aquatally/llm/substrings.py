"""Substring deduplication: remove long passages that occurred earlier in a corpus.

Recompression anchors every window of words at a high-level symbol shared by identical windows.
Neighbouring windows with the same anchor form a *run*, and only runs are shuffled:

* a run whose symbol is unique contains no duplicates, which resolves most of a corpus;
* a run whose symbol occurred earlier with the same surrounding words is a duplicate in full,
  which resolves the interior of every long copied passage;
* a run whose symbol also occurs with different surrounding words is ambiguous (``_IN_DOUBT``).
  Only these runs are compared window by window, in a second shuffle.

Word sequences are considered equal when 128 bits of hashes match. Each chunk of texts is first
deduplicated locally and emits one row per symbol for global comparison, so a very frequent passage
does not cause task skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aquatally.llm.arrays import (
    changes,
    hash_combine,
    covered,
    segment_ids,
    concat_ranges,
)
from aquatally.llm.recompression import anchor_windows
from aquatally.llm.rows import sortable_id
from aquatally.llm.texts import Words, iter_chunks, split_words
from aquatally.workspace import materialize

_TEXT_KEY = ["id", "variant"]
_WINDOW_RUN_SCHEMA = "symbol long, content long, id long, variant long, start int, windows int, state byte"
_UNMATCHED, _IN_DOUBT, _REPEAT = range(3)
_CLEANED_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)


class _WindowRuns(NamedTuple):
    """Runs of word windows in a chunk. Runs with equal symbol and content have the same words."""

    symbol: np.ndarray
    content: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def deduplicate_substrings(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier.

    Earlier means under a smaller ``doc_id`` or at a lower offset in the same text, always in the
    original input. Each ``(doc_id, text)`` row yields ``doc_id``, ``n_words``, ``n_removed``, the
    remaining words joined by spaces as ``text``, and the ``removed`` half-open spans of word
    indices. A null text has no words. Null ids sort last, and different texts that share an id are
    ordered by hash. Identical rows count as one document, so they are not duplicates of each other
    and get identical results.
    """
    if window_words < 2:
        raise ValueError("A window needs at least 2 words.")
    texts = _with_text_key(docs)
    runs = materialize(_find_duplicate_runs(texts, _anchored_runs, window_words))
    ambiguous_texts = texts.join(_collect_runs_per_text(runs, _IN_DOUBT), _TEXT_KEY)
    windows = _find_duplicate_runs(ambiguous_texts, _single_window_runs, window_words)
    duplicates = _collect_runs_per_text(runs.union(windows), _REPEAT)
    remove_words = partial(_remove_covered_words, width=window_words)
    return texts.join(duplicates, _TEXT_KEY, "left").mapInArrow(
        remove_words, _CLEANED_SCHEMA
    )


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``_TEXT_KEY``. Every run carries it, so it includes a hash only if ids are not unique."""
    texts = docs.select(
        sortable_id("doc_id").alias("id"), F.col("doc_id").cast("long"), "text"
    )
    has_dup_ids = texts.groupBy("id").count().filter("count > 1").count() > 0
    return texts.withColumn(
        "variant", F.xxhash64("text") if has_dup_ids else F.lit(0).cast("long")
    )


def _find_duplicate_runs(
    texts: DataFrame, extract_runs: Callable[..., _WindowRuns], width: int
) -> DataFrame:
    """Compare the runs produced by ``extract_runs`` and return the duplicate or ambiguous ones."""

    def deduplicate_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            yield from _deduplicate_within_chunk(
                chunk, words, extract_runs(chunk, words, width)
            )

    position_cols = [*_TEXT_KEY, "start"]
    by_symbol = Window.partitionBy("symbol").orderBy("content", *position_cols)
    full_partition = by_symbol.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_prev = {
        name: F.lag(name).over(by_symbol) == F.col(name)
        for name in ["content", *position_cols]
    }
    same_position = matches_prev["id"] & matches_prev["variant"] & matches_prev["start"]
    contents_differ = F.min("content").over(full_partition) != F.max("content").over(
        full_partition
    )
    state = (
        F.when(
            (F.col("state") == _REPEAT) | matches_prev["content"] & ~same_position,
            _REPEAT,
        )
        .when(
            contents_differ | (F.max("state").over(full_partition) != _UNMATCHED),
            _IN_DOUBT,
        )
        .alias("state")
    )
    return (
        texts.mapInArrow(deduplicate_chunks, _WINDOW_RUN_SCHEMA)
        .select(*position_cols, "windows", state)
        .dropna()
    )


def _collect_runs_per_text(runs: DataFrame, state: int) -> DataFrame:
    """Collect each text's runs in the given state. A text always has fewer runs than words."""
    run_set = F.collect_set(F.struct("start", "windows")).alias("stretches")
    return runs.filter(F.col("state") == state).groupBy(*_TEXT_KEY).agg(run_set)


def _anchored_runs(chunk: pa.RecordBatch, words: Words, width: int) -> _WindowRuns:
    """Return one run per symbol occurrence, from the first window anchored there to the last."""
    word_hashes = _word_hashes(words)
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))
    anchors = anchor_windows(word_hashes, starts, width)
    occurrence_key = anchors.start * (width + 1) + anchors.length
    order = np.argsort(occurrence_key, kind="stable")
    is_run_start = changes(occurrence_key[order])
    first = order[is_run_start]
    last = order[np.roll(is_run_start, -1)]
    content_hashes = _phrase_hashes(
        word_hashes, starts[first], starts[last] + width, seed=0
    )
    return _WindowRuns(
        anchors.symbol[first], content_hashes, starts[first], last - first + 1
    )


def _single_window_runs(chunk: pa.RecordBatch, words: Words, width: int) -> _WindowRuns:
    """Expand the runs in the chunk's ``stretches`` column into one run per window."""
    word_hashes = _word_hashes(words)
    starts = np.flatnonzero(_covered_word_mask(chunk, words, 1))
    window_hashes = (
        _phrase_hashes(word_hashes, starts, starts + width, seed) for seed in (1, 2)
    )
    return _WindowRuns(*window_hashes, starts, np.ones(len(starts), np.int64))


def _deduplicate_within_chunk(
    chunk: pa.RecordBatch, words: Words, runs: _WindowRuns
) -> Iterator[pa.RecordBatch]:
    """Compare runs within a chunk, keeping the original shuffle key for only one run per symbol.

    The others are duplicate or ambiguous regardless of the rest of the corpus, so their keys are
    salted to distribute them across all tasks.
    """
    keys = {name: chunk[name].to_numpy() for name in _TEXT_KEY}
    word_to_text = segment_ids(words.counts)

    def build_batch(
        subset: _WindowRuns, state: int, keep_key: np.ndarray | bool
    ) -> pa.RecordBatch:
        text_idx = word_to_text[subset.start]
        text_key = {name: values[text_idx] for name, values in keys.items()}
        start = subset.start - words.offsets[text_idx]
        salted_symbol = hash_combine(subset.symbol, start, *text_key.values())
        columns = {
            "symbol": np.where(keep_key, subset.symbol, salted_symbol).astype(np.int64),
            "content": (subset.content * keep_key).astype(np.int64),
            **text_key,
            "start": start.astype(np.int32),
            "windows": subset.windows.astype(np.int32),
            "state": np.full(len(text_idx), state, np.int8),
        }
        return pa.record_batch(columns)

    _, text_rank = np.unique(
        np.column_stack(list(keys.values())), axis=0, return_inverse=True
    )
    text_idx = word_to_text[runs.start]
    position = text_rank.ravel()[text_idx] << 32 | (
        runs.start - words.offsets[text_idx]
    )
    order = np.lexsort([position, runs.content, runs.symbol])
    order = order[changes(runs.symbol[order], runs.content[order], position[order])]
    is_first = changes(runs.symbol[order], runs.content[order])
    first_idx = order[is_first]
    dup_idx = order[~is_first]

    is_symbol_start = changes(runs.symbol[first_idx])
    is_unique = is_symbol_start & np.roll(is_symbol_start, -1)
    yield build_batch(
        _WindowRuns(*(col[first_idx[is_unique]] for col in runs)), _UNMATCHED, True
    )
    ambiguous_runs = _WindowRuns(*(col[first_idx[~is_unique]] for col in runs))
    yield build_batch(ambiguous_runs, _IN_DOUBT, is_symbol_start[~is_unique])

    dup_mask = covered(
        runs.start[dup_idx], (runs.start + runs.windows)[dup_idx], len(word_to_text)
    )
    starts, stops = _find_marked_ranges(dup_mask, word_to_text)
    zero_hashes = np.zeros(len(starts), np.uint64)
    yield build_batch(
        _WindowRuns(zero_hashes, zero_hashes, starts, stops - starts), _REPEAT, False
    )


def _remove_covered_words(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        dup_mask = _covered_word_mask(chunk, words, width)
        word_to_text = segment_ids(words.counts)
        remaining_words = words.keep(~dup_mask)
        starts, stops = _find_marked_ranges(dup_mask, word_to_text)
        text_start = words.offsets[word_to_text[starts]]
        spans = pa.record_batch(
            {"start": starts - text_start, "end": stops - text_start}
        )
        span_offsets = np.searchsorted(starts, words.offsets).astype(np.int32)
        columns = {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - remaining_words.counts,
            "text": remaining_words.joined(),
            "removed": pa.ListArray.from_arrays(span_offsets, spans.to_struct_array()),
        }
        yield pa.record_batch(columns)


def _covered_word_mask(chunk: pa.RecordBatch, words: Words, width: int) -> np.ndarray:
    """Return a mask of the first ``width`` words of every window in the ``stretches`` column."""
    runs = chunk["stretches"].flatten()
    text_idx = segment_ids(
        pc.list_value_length(chunk["stretches"]).fill_null(0).to_numpy()
    )
    starts = words.offsets[text_idx] + runs.field("start").to_numpy()
    stops = starts + runs.field("windows").to_numpy() + width - 1
    return covered(starts, stops, len(words.values))


def _find_marked_ranges(
    mask: np.ndarray, word_to_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of contiguous ranges of marked words within each text."""
    bounds = np.flatnonzero(np.append(changes(mask, word_to_text), True))
    is_marked = mask[bounds[:-1]]
    return bounds[:-1][is_marked], bounds[1:][is_marked]


def _word_hashes(words: Words) -> np.ndarray:
    indices = np.arange(len(words.values))
    return words.hash_phrases(indices, indices + 1)


def _phrase_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Compute Karp-Rabin hashes of word ranges using prefix sums modulo 2**64."""
    base = int(hash_combine(np.array([seed]), 1)[0]) | 1

    def powers(factor: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), factor, np.uint64))

    sums = np.cumulative_sum(
        hash_combine(word_hashes, seed) * powers(base), include_initial=True
    )
    return (sums[stops] - sums[starts]) * powers(pow(base, -1, 2**64))[starts]
