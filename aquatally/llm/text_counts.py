"""Exact character, line and repeated n-gram counts for each text in a chunk."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquatally.llm.arrays import covered, lengths_to_offsets, segment_ids, concat_ranges
from aquatally.llm.texts import Words, dictionary_encode, split_words, to_bytes

# Characters that are common in markup and tables but rare in prose.
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)

# Maps Unicode general categories to character classes. One-letter keys match by prefix.
_CATEGORY_TO_CLASS = {
    "Lu": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
    "S": "symbol",
}


def character_histograms(texts: pa.Array) -> np.ndarray:
    """Return one row per text with its character count for each of ``CHARACTER_CLASSES``."""
    data, _ = to_bytes(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    distinct = np.flatnonzero(np.bincount(code_points))
    class_ids = np.zeros(distinct.max(initial=0) + 1, np.uint8)
    class_ids[distinct] = [
        CHARACTER_CLASSES.index(_classify_character(chr(cp))) for cp in distinct
    ]
    width = len(CHARACTER_CLASSES)
    bins = np.repeat(
        np.arange(len(texts)) * width, pc.utf8_length(texts).fill_null(0).to_numpy()
    )
    bins += class_ids[code_points]
    return np.bincount(bins, minlength=len(texts) * width).reshape(-1, width)


def base_counts(texts: pa.Array, repeat_window: int) -> dict[str, np.ndarray]:
    """Count each text's words, their code points, ``SYMBOLS``, repeated lines and repeated words.

    A repeated line contains a word and equals an earlier line. A repeated word is part of an n-gram
    of ``repeat_window`` words that occurs at least twice in the text; the first occurrence counts.
    """
    words = split_words(texts)
    data, offsets = to_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS.encode()))
    return {
        "n_words": words.counts,
        "word_chars": _segment_sums(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
        "n_dup_lines": _count_repeated_lines(texts),
        "n_repeat_words": _segment_sums(
            _count_repeated_words(words, repeat_window), words.offsets
        ),
    }


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    category = "S" if character in SYMBOLS else unicodedata.category(character)
    return _CATEGORY_TO_CLASS.get(category) or _CATEGORY_TO_CLASS.get(
        category[0], "other"
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    text_idx = segment_ids(pc.list_value_length(line_lists).to_numpy())
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    keys = np.sort((text_idx << 32 | dictionary_encode(lines)[0])[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``width`` words that repeats in its text.

    N-gram ids are built by prefix doubling, each from two shorter n-grams, which avoids hash
    collisions.
    """
    ngram_ids, _ = dictionary_encode(
        segment_ids(words.counts) << 32 | dictionary_encode(words.values)[0]
    )
    length = 1
    while length < width:
        step = min(length, width - length)
        ngram_ids, _ = dictionary_encode(ngram_ids[:-step] << 32 | ngram_ids[step:])
        length += step
    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - width + 1, 0))
    window_ids = ngram_ids[starts]
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    return covered(repeat_starts, repeat_starts + width, len(words.values))
