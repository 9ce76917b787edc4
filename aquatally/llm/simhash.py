"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming distance.

Fingerprints are deduplicated first, so a large group of copies costs no more than one document.
Two fingerprints within Hamming distance ``r`` match on at least one of any ``r + 1`` disjoint bands
of bits, so only those that share a bucket need to be compared. Oversized buckets are split
recursively on the remaining bits without losing any matches. Within a bucket, fingerprints are
stored as bit planes, so each machine-word operation updates 64 distances at once.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.llm.arrays import segment_ids, concat_ranges
from aquatally.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from aquatally.llm.rows import ROW_KEY, with_row_key
from aquatally.llm.texts import split_words, make_text_udf
from aquatally.operators.joins import join_lookup
from aquatally.workspace import materialize

_SEED = 42
_BITS = _LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased first. Every occurrence of a shingle counts, and a tied bit is 0.
    A text with fewer than ``shingle_words`` words is one shingle; a text that is null or has no
    words hashes to 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Fingerprints at most ``max_distance`` bits apart are connected, and ``component_id`` is the
    smallest id in the connected component. Rows with a null id are linked like any other; a
    component with only such rows has a null id. ``bucket_rows`` limits the work per task and does
    not affect the result.
    """
    groups = _assign_groups(
        docs.select("doc_id", "text"), shingle_words, max_distance, bucket_rows
    )
    return groups.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Keep exactly one full row per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept, with ties broken by a hash of the row's values.
    """
    groups = _assign_groups(docs, shingle_words, max_distance, bucket_rows)
    leaders = groups.filter("id = leader.id AND digest = leader.digest").select(
        *ROW_KEY
    )
    return (
        with_row_key(docs)
        .dropDuplicates(ROW_KEY)
        .join(leaders, ROW_KEY, "left_semi")
        .select("row.*")
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must lie between 0 and {_BITS - 1}.")
    buckets = _assign_buckets(fingerprints, max_distance, bucket_rows)
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_buckets.mapInArrow(
        partial(_link_buckets, radius=max_distance), EDGE_SCHEMA
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the key and id of its group's ``leader``."""
    fingerprint_col = fingerprint("row.text", shingle_words).alias("fingerprint")
    rows = materialize(
        with_row_key(docs).select(*ROW_KEY, "row.doc_id", fingerprint_col)
    )
    first_row = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY, "doc_id"))
    nodes = materialize(rows.groupBy("fingerprint").agg(first_row.alias("first")))
    roots = connected_components(link_fingerprints(nodes, max_distance, bucket_rows))
    components = nodes.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    leaders = components.groupBy("root").agg(F.min("first").alias("leader"))
    leader_lookup = join_lookup(components, leaders, ["root"]).select(
        "fingerprint", "leader"
    )
    return join_lookup(rows, leader_lookup, ["fingerprint"])


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_idx = segment_ids(n_shingles)
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, words.offsets[1:][text_idx])
    hashes = words.hash_phrases(starts, stops, _SEED)
    bit_table = _unpack_bits(np.arange(256))[:, :8].astype(float)
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ bit_table
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        _words(2 * np.hstack(bit_counts) > n_shingles[:, None]).astype(np.int64)
    )


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int
) -> DataFrame:
    """Assign each fingerprint to a few bounded-size buckets so that close pairs share a bucket.

    A bucket contains the fingerprints that match on the bits selected by a ``mask``.
    """
    free_bits = f"filter(sequence(0, {_BITS - 1}), bit -> bit_get(mask, bit) = 0)"
    extended_masks = f"""transform(sequence(0, {radius}), part -> reduce(
        filter({free_bits}, (bit, place) -> place % {radius + 1} = part),
        mask,
        (bits, bit) -> bits | shiftleft(1L, bit)))"""
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    finalized = []
    while True:
        buckets = pending.selectExpr(
            "fingerprint", f"explode({extended_masks}) AS mask"
        )
        buckets = materialize(
            buckets.selectExpr("*", "xxhash64(mask, fingerprint & mask) AS bucket")
        )
        sizes = buckets.filter(f"bit_count(~mask) > {radius}").groupBy("bucket").count()
        oversized = sizes.filter(F.col("count") > bucket_rows).select("bucket")
        if oversized.count() == 0:
            return reduce(DataFrame.union, finalized, buckets).select(
                "bucket", "fingerprint"
            )
        finalized.append(join_lookup(buckets, oversized, ["bucket"], "left_anti"))
        pending = join_lookup(buckets, oversized, ["bucket"], "left_semi").distinct()


def _link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for rows sorted by bucket, buffering each batch's last bucket until complete."""

    def build_edges(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        left, right = find_close_pairs(
            values, np.searchsorted(buckets, buckets, "right"), radius
        )
        return build_star_edges(values[left], values[right])

    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffer = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield build_edges(*complete)
    yield build_edges(*buffer)


def find_close_pairs(
    values: np.ndarray, stops: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``i < j < stops[i]`` whose values are within Hamming distance ``radius``.

    Values are split into blocks of 64 lanes, and bit plane ``b`` of a block is one word holding
    bit ``b`` of every lane. Each value probes the blocks that overlap its index range. Distances
    are tracked in bit-sliced counters, one word per binary digit, initialized to overflow as soon
    as they exceed the radius.
    """
    indices = np.arange(len(values))
    padded = np.pad(values, (0, -len(values) % _LANES))
    planes = _words(_unpack_bits(padded).reshape(-1, _LANES, _BITS).transpose(2, 0, 1))
    first_block = (indices + 1) // _LANES
    block_counts = np.where(
        indices + 1 < stops, (stops - 1) // _LANES - first_block + 1, 0
    )
    probe, block = segment_ids(block_counts), concat_ranges(first_block, block_counts)

    def prefix_mask(bounds: np.ndarray) -> np.ndarray:
        return ~(
            _ALL_LANES << np.clip(bounds - block * _LANES, 0, _LANES).astype(np.uint64)
        )

    def diff_mask(bit: int) -> np.ndarray:
        return planes[bit, block] ^ (-(values[probe] >> bit & 1)).astype(np.uint64)

    rejected = prefix_mask(probe + 1) | ~prefix_mask(stops[probe])
    counters = np.zeros((max(radius.bit_length(), 1), len(probe)), np.uint64)
    counters[[digit for digit in range(len(counters)) if not radius >> digit & 1]] = (
        _ALL_LANES
    )
    for bit in range(0, _BITS, 2):
        counters[0], carry = _carry_save_add(
            counters[0], diff_mask(bit), diff_mask(bit + 1)
        )
        for digit in range(1, len(counters)):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        rejected |= carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            is_active = rejected != _ALL_LANES
            probe, block, rejected = (
                probe[is_active],
                block[is_active],
                rejected[is_active],
            )
            counters = counters[:, is_active]
    match_idx, lane = np.nonzero(_unpack_bits(~rejected))
    return probe[match_idx], block[match_idx] * _LANES + lane


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into 64-bit words; the inverse of :func:`_unpack_bits`."""
    packed = np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little"))
    return packed.view("<u8")[..., 0]
