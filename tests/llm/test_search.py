"""Test top-k search against a brute-force reference that sorts all scores."""

import math
import random

import pytest

from aquatally.llm.search import quantize, top_k
from tests.compare import assert_same_rows, collect_rows

SPARSE_VECTOR_SCHEMA = "vec_id long, weights map<long, long>, score string"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (
                sum(weight * query.get(term, 0) for term, weight in vector.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def search(spark, queries, candidates, k, **options):
    inputs = ([(*row, "extra") for row in rows] for rows in (queries, candidates))
    return top_k(
        *(spark.createDataFrame(rows, SPARSE_VECTOR_SCHEMA) for rows in inputs),
        k,
        **options
    )


@pytest.mark.parametrize(
    ("postings", "tile_rows", "unit"),
    [(1 << 21, 2048, 1), (1 << 21, 2, 1), (100, 4, 10**6), (300, 3, 2**31)],
)
def test_top_k_handles_ties_duplicates_and_overflow_across_block_sizes(
    spark, postings, tile_rows, unit
):
    rng = random.Random(0)
    vectors = [
        (
            vec_id,
            {
                term * 10**9: unit * rng.randint(-2, 2)
                for term in rng.sample(range(9), size)
            },
        )
        for vec_id, size in enumerate(rng.choices(range(5), k=120))
    ]
    queries = vectors[::3]
    candidates = vectors + [vectors[7]] * 60
    options = {"block_postings": postings, "tile_rows": tile_rows}
    result_df = search(spark, queries + queries[:2], candidates, 5, **options)
    assert_same_rows(result_df, brute_force_top_k(queries, candidates, 5))


def test_top_k_ignores_null_rows_and_handles_fewer_than_k_candidates(spark):
    rows = [(0, {1: 2}), (1, {1: -3, 2: None}), (2, None), (None, {1: 9})]
    assert collect_rows(search(spark, rows[:1] + rows[2:], rows, 5)) == [(0, 1, 1, -6)]
    assert (
        collect_rows(search(spark, rows, [], 5))
        == collect_rows(search(spark, [], rows, 5))
        == []
    )


def test_quantize_floors_weights_and_skips_invalid_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.001],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    df = spark.createDataFrame(
        enumerate(vectors), "vec_id long, embedding array<float>"
    )
    assert dict(quantize(df).collect()) == {
        0: {0: 128, 1: -1},
        1: {},
        6: {0: 2**63 - 1},
    }
