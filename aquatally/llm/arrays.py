"""Vectorised NumPy indexing and hashing helpers for code that runs on executors."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given consecutive segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def covered(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions within any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche step, a bijection that decorrelates similar 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 33
    mixed *= _PRIME_2
    mixed ^= mixed >> 29
    mixed *= _PRIME_3
    mixed ^= mixed >> 32
    return mixed


def hash_combine(first: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine integer columns into one hash per row. The result depends on column order."""
    hashes = mix64(first)
    for column in others:
        hashes = mix64(
            hashes * _PRIME_1 + np.asarray(column).astype(np.uint64) + _PRIME_4
        )
    return hashes


def xxh64(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each slice of a byte array.

    One library call per slice would dominate text processing time, so hashing is vectorised for
    slices under 32 bytes, which covers nearly all words and shingles.
    """
    padded = data.tobytes() + bytes(8)
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = stops - starts
    acc = lengths.astype(np.uint64) + _PRIME_5 + np.uint64(seed)
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = (
            _rotate_left(uint64_view[starts[rows] + offset] * _PRIME_2, 31) * _PRIME_1
        )
        acc[rows] = _rotate_left(acc[rows] ^ lane, 27) * _PRIME_1 + _PRIME_4
    rows = np.flatnonzero(lengths & 4)
    lane = uint64_view[(stops - (lengths & 7))[rows]] & 0xFFFFFFFF
    acc[rows] = _rotate_left(acc[rows] ^ lane * _PRIME_1, 23) * _PRIME_2 + _PRIME_3
    for remaining in (3, 2, 1):
        rows = np.flatnonzero(lengths & 3 >= remaining)
        acc[rows] = (
            _rotate_left(acc[rows] ^ data[stops[rows] - remaining] * _PRIME_5, 11)
            * _PRIME_1
        )
    hashes = mix64(acc)
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    bounds = zip(starts[rows].tolist(), stops[rows].tolist())
    hashes[rows] = np.fromiter(
        (xxhash.xxh64_intdigest(padded[start:stop], seed) for start, stop in bounds),
        np.uint64,
    )
    return hashes


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
