"""Utilities for processing Arrow text columns inside tasks, in chunks of bounded byte size."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from aquatally.llm.arrays import changes, lengths_to_offsets, xxh64

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 21

# Non-ASCII quotation marks and other punctuation to trim from both ends of a word.
_CLINGING_MARKS = "‘’‚“”„«»‹›¡¿…–—"


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` of ``column`` each."""
    for batch in batches:
        for start, stop in _chunk_bounds(batch[column]):
            yield batch.slice(start, stop - start)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a chunk of texts to one value per text.

    Additional columns may follow the text column and are split at the same chunk boundaries.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        bounds = _chunk_bounds(columns[0])
        chunks = ([column[start:end] for column in columns] for start, end in bounds)
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return apply_in_chunks


def _chunk_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pc.binary_length(values).fill_null(0).to_numpy())
    return pairwise(
        [*np.flatnonzero(changes(ends // CHUNK_BYTES)).tolist(), len(values)]
    )


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        binary.buffers()[1], np.int64, len(binary) + 1, 8 * binary.offset
    )
    data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of :func:`to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's zero-based dictionary index, and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy().astype(np.int64)


class Words(NamedTuple):
    """The flattened words of several texts. The words of text ``i`` start at ``offsets[i]``."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def keep(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask, preserving text boundaries."""
        return Words(self.values.filter(mask), lengths_to_offsets(mask)[self.offsets])

    def joined(self) -> pa.Array:
        """Join each text's words with single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.offsets, self.values), " "
        )

    def hash_phrases(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Compute the XXH64 hash of the space-joined words in each non-empty, half-open range."""
        data, _ = to_bytes(Words(self.values, self.offsets[[0, -1]]).joined())
        word_starts = lengths_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        return xxh64(data, word_starts[starts], word_starts[stops] - 1, seed)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words matching ``WORD``. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = Words(
        parts.flatten(), lengths_to_offsets(pc.list_value_length(parts).to_numpy())
    )
    return words.keep(pc.binary_length(words.values).to_numpy() > 0)


def split_normalized_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts on whitespace and punctuation into lowercase words.

    Returns each word's vocabulary index, the vocabulary, and the word count of each text.
    """
    data, offsets = to_bytes(texts)
    punct_to_space = bytes.maketrans(
        string.punctuation.encode(), b" " * len(string.punctuation)
    )
    words = split_words(
        from_bytes(np.frombuffer(punct_to_space, np.uint8)[data], offsets)
    )
    raw_ids, raw_vocab = dictionary_encode(words.values)
    word_ids, vocab = dictionary_encode(
        pc.utf8_lower(pc.utf8_trim(raw_vocab, _CLINGING_MARKS))
    )
    return word_ids[raw_ids], vocab, words.counts
