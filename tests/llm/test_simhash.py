"""Test SimHash, bit-sliced Hamming distances and connected components against brute force."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from aquatally.llm.components import EDGE_SCHEMA, connected_components
from aquatally.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_radius(values, radius):
    values = np.array(values).astype(np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= radius


def label_connected_components(labels, adjacency):
    labels = np.array(labels)
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def random_walk(seed, steps):
    """Generate distinct fingerprints by flipping 1 to 5 of 20 fixed bits in earlier values."""
    rng = random.Random(seed)
    values = [0x0123_4567_89AB_CDEF]
    for _ in range(steps):
        flipped_bits = rng.sample([*range(0, 57, 3), 63], rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return np.unique(np.array(values, np.uint64).astype(np.int64))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 63])
def test_find_close_pairs_matches_brute_force(radius):
    values = np.tile(random_walk(radius, 150), 2)
    indices = np.arange(len(values))
    stops = np.minimum((indices // 200 + 1) * 200, len(values))
    expected = (
        within_hamming_radius(values, radius)
        & (indices[:, None] < indices)
        & (indices < stops[:, None])
    )
    assert sorted(zip(*find_close_pairs(values, stops, radius))) == sorted(
        zip(*np.nonzero(expected))
    )


@pytest.mark.parametrize("bucket_rows", [2048, 40])
def test_splitting_oversized_buckets_preserves_components(
    spark, configure, bucket_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    values = random_walk(0, 400)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": values}))
    edges_df = link_fingerprints(fingerprints_df, 2, bucket_rows)
    expected = zip(
        values.tolist(),
        label_connected_components(values, within_hamming_radius(values, 2)),
    )
    assert_same_rows(
        connected_components(edges_df),
        (pair for pair in expected if pair[0] != pair[1]),
    )


def test_chain_and_star_graphs_each_form_one_component(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in [*range(200, 260)] * 2),
        (7, 7),
    ]
    expected = [
        (node, node // 200 and 200) for node in (*range(1, 100), *range(201, 260), 999)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)), expected
    )


def test_near_duplicate_grouping_handles_edge_cases(spark):
    long_text = generate_text(9, 4_000)
    rows = [
        *EDGE_CASE_ROWS,
        (20, long_text),
        (21, long_text.upper() + " more"),
        (None, long_text),
    ]
    group_by_doc_id = {2: 1, 3: 1, 21: 20, 2**63 - 1: -9}
    null_id_group_by_text = {None: 1, long_text: 20}
    expected = [
        (
            doc_id,
            np.uint64(reference_fingerprint(text)).astype(np.int64),
            (
                null_id_group_by_text.get(text)
                if doc_id is None
                else group_by_doc_id.get(doc_id, doc_id)
            ),
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    expected = [EDGE_CASE_ROWS[index] for index in (0, 3, 4, 5, 6, 8, 10, 11, 12, 14)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, EDGE_CASE_ROWS)),
        documents(spark, expected),
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0
