"""Recompression (Jeż, 2015) of a word sequence to assign each window a canonical symbol.

Rounds alternate between block compression, which replaces each run of equal symbols with one
symbol, and pair compression, which merges a "left" symbol with a following "right" symbol. A new
symbol's id and its side in each round are hashes of its content, so all tasks derive the same ids
without a shared dictionary.

Words outside a window can only affect merges at its boundaries. Each round drops any
context-dependent symbol at either boundary, leaving the window's *interior*. Identical windows have
identical interiors at every level, regardless of position.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from aquatally.llm.arrays import changes, hash_combine


class Anchors(NamedTuple):
    """The id, starting word offset and length of each window's longest interior symbol."""

    symbol: np.ndarray
    start: np.ndarray
    length: np.ndarray


def anchor_windows(words: np.ndarray, starts: np.ndarray, width: int) -> Anchors:
    """Recompress word hashes and return anchors for the ``width``-word windows at ``starts``.

    Identical windows get the same symbol at the same relative offset. The sequence may concatenate
    multiple texts, since a window's interior does not depend on the surrounding words.
    """
    anchors = Anchors(words[starts], starts.copy(), np.ones(len(starts), np.int64))
    symbols, bounds = words, np.arange(len(words) + 1)
    # Track the windows with a non-empty interior, and each interior's first and last symbol index.
    window_ids = np.arange(len(starts))
    first = starts
    last = starts + width - 1
    for level in count():
        if not len(window_ids):
            return anchors
        if level % 2 == 0:
            is_group_start = changes(symbols)
            may_merge_left, may_merge_right = _find_possible_runs(
                words, bounds, neighbours_known=level > 0
            )
        else:
            may_merge_left = hash_combine(symbols, level) >> 63 == 1
            may_merge_right = ~may_merge_left
            is_group_start = np.append(
                True, ~(may_merge_right[:-1] & may_merge_left[1:])
            )
        group_ids = np.cumsum(is_group_start) - 1
        first = (group_ids + may_merge_left)[first]
        last = (group_ids - may_merge_right)[last]
        symbols, bounds = _merge(symbols, bounds, is_group_start)
        active = np.flatnonzero(first <= last)
        window_ids = window_ids[active]
        first = first[active]
        last = last[active]
        lengths = np.diff(bounds)
        for edge in (first, last):
            longer = np.flatnonzero(lengths[edge] > anchors.length[window_ids])
            for column, values in zip(anchors, (symbols, bounds, lengths)):
                column[window_ids[longer]] = values[edge[longer]]


def _find_possible_runs(
    words: np.ndarray, bounds: np.ndarray, neighbours_known: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Flag symbols that may equal their left or right neighbour, using only words in the window.

    After the first round, the word on either side of an interior belongs to the window. If that
    word does not continue the pattern, no run crosses the boundary.
    """
    if not neighbours_known:
        all_true = np.ones(len(bounds) - 1, bool)
        return all_true, all_true
    first_words = words[bounds[:-1]]
    last_words = words[bounds[1:] - 1]
    return ~changes(last_words), np.roll(~changes(first_words), -1)


def _merge(
    symbols: np.ndarray, bounds: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run or pair of symbols with a single symbol hashed from its contents."""
    group_offsets = np.flatnonzero(np.append(is_group_start, True))
    merged = symbols[group_offsets[:-1]]
    sizes = np.diff(group_offsets)
    to_merge = np.flatnonzero(sizes > 1)
    merged[to_merge] = hash_combine(
        merged[to_merge], symbols[group_offsets[to_merge + 1] - 1], sizes[to_merge]
    )
    return merged, bounds[group_offsets]
