"""Encode texts as token ids inside a task."""

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE

from aquatally.llm.arrays import lengths_to_offsets, concat_ranges
from aquatally.llm.texts import from_bytes, dictionary_encode, lookup_indices, to_bytes

_MAX_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_SPACES = b" \n"
_PUNCTUATION = b".,;:!?"
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# Non-ASCII Unicode whitespace code points.
_WIDE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class TokenEncoder:
    """Encodes texts exactly as a ``tokenizers`` definition does, without adding special tokens.

    A plain byte-level BPE never merges across word boundaries, so each distinct word is encoded
    once and cached. Any other tokenizer encodes the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core, and the library's per-thread caches are never freed.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_byte_lengths(json.loads(tokenizer_json))
        if isinstance(self._tokenizer.model, BPE):
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. A null text has no tokens."""
        if self._token_bytes is None:
            return self._ask(texts.fill_null(""))
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            self._forget()
        data, text_offsets = to_bytes(texts)
        is_boundary = np.append(_in_byte_set(data, _SPACES + _PUNCTUATION), False)
        candidates = np.flatnonzero(is_boundary)
        is_boundary[candidates] = _is_word_boundary(data, candidates)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_ids, distinct_words = dictionary_encode(from_bytes(data, boundaries))
        cache_idx = self._learn(distinct_words)[word_ids]
        lengths = np.diff(self._offsets)[cache_idx]
        ids = self._ids[concat_ranges(self._offsets[cache_idx], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64)
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            lengths
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any new words, then return each word's cache index."""
        # It is cheaper to hash the chunk's few words and probe with the much larger cache.
        match_idx = lookup_indices(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        # Concatenate new words wherever doing so preserves the word boundary between them.
        data, offsets = to_bytes(new_words)
        starts = offsets[:-1]
        concat_mask = _is_word_boundary(data, starts)
        concat_mask[::_WORDS_PER_CALL] = False
        ids, _ = self._ask(from_bytes(data, np.append(starts[~concat_mask], len(data))))
        ends = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets[1:])
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.append(self._offsets, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
        return cache_idx


def _is_word_boundary(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check each position for whitespace after a word, or punctuation after a letter or digit."""
    space_after_word = _in_byte_set(data[positions], _SPACES) & _follows_word(
        data, positions
    )
    follows_alnum = _in_byte_set(data[positions - 1], _ALPHANUMERIC) & (positions > 0)
    return (
        space_after_word | _in_byte_set(data[positions], _PUNCTUATION) & follows_alnum
    )


def _in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


def _follows_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether the character before each position is guaranteed not to be whitespace."""
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    last_two_bytes = padded[positions].astype(np.int64) << 8 | padded[positions + 1]
    space_suffixes = [
        int.from_bytes(chr(space).encode()[-2:]) for space in _WIDE_SPACES
    ]
    return (padded[positions + 1] > ord(" ")) & ~np.isin(last_two_bytes, space_suffixes)


def _token_byte_lengths(config: dict) -> np.ndarray | None:
    """Return each token's byte length by id, or None if this is not a plain byte-level BPE."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added = config["added_tokens"]
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(token["lstrip"] or token["rstrip"] for token in added)
        and not any(
            set(token["content"].encode()) & set(_SPACES + _PUNCTUATION)
            for token in added
        )
    )
    if not is_plain_bpe:
        return None
    lengths = dict(zip(model["vocab"].values(), map(len, model["vocab"])))
    lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)
