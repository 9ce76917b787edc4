"""Test that source mixing meets its targets, respects its caps and is deterministic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aquatally.llm.interleaving import interleave
from aquatally.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    permute,
    cyclic_weights,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, split_words

# Every word is unique, and the first source holds most of them.
NUMBERED_DOCS = [
    (n, " ".join(f"{n}.{word}" for word in range(n % 37)), "en", "aaaaabc"[n % 7])
    for n in range(210)
]
WEIGHTS = {"a": 2, "b": 5, "c": 1}


def mix_with_small_blocks(docs, weights=WEIGHTS, **options):
    return mix_sources(docs, weights, block_words=16, shard_blocks=10, **options)


@pytest.fixture(scope="module")
def mix(spark):
    return mix_with_small_blocks(documents(spark, NUMBERED_DOCS))


@pytest.mark.parametrize(
    ("weights", "caps", "expected"),
    [
        ([5, 2, 1, 1], [10, 30, 500, 0], [10, 30, 60, 0]),
        ([3, 1, 0], [500, 500, 500], [75, 25, 0]),
        ([1, 1], [10, 20], [10, 20]),
    ],
)
def test_redistributes_excess_until_no_cap_is_exceeded(spark, weights, caps, expected):
    sources = spark.range(1).select(F.inline(F.arrays_zip(F.lit(weights), F.lit(caps))))
    targets = allocate_capped_targets(sources.toDF("weight", "cap"), 100)
    assert [row.target for row in targets.collect()] == expected


@pytest.mark.parametrize("group_size", [3, 1024])
def test_interleave_fills_each_position_once_and_distributes_members_evenly(
    spark, group_size
):
    quotas = [6_000, 0, 0, 0, 0, 0, *range(1, 400, 20)]
    members = spark.range(1).select(
        F.posexplode(F.lit(quotas)).alias("member", "quota")
    )
    schedule = (
        interleave(members, 8, seed=0, group_size=group_size)
        .toArrow()
        .sort_by("position")
    )
    member, turn, position = (column.to_numpy() for column in schedule.columns)
    assert list(position) == list(range(sum(quotas)))
    for member_id, quota in enumerate(quotas):
        assert list(turn[member == member_id]) == list(range(quota))
        first_third_count = np.sum(member[: len(member) // 3] == member_id)
        assert abs(first_third_count - quota / 3) <= 3 * math.sqrt(quota)


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutations_are_complete_and_differ_by_key(size):
    permutations = [
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 7 or list(permutations[0]) != list(permutations[1])


def test_sources_meet_targets_and_word_counts_differ_by_at_most_one(mix):
    usage = mix.usage().collect()
    word_counts = Counter(
        word for row in mix.documents().collect() for word in split_words(row.text)
    )
    for source in WEIGHTS:
        rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in rows) == round(rows[0].target)
        counts = [
            word_counts[word]
            for row in NUMBERED_DOCS
            if row[3] == source
            for word in split_words(row[1])
        ]
        assert max(counts) <= min(3, min(counts) + 1)
    for row in usage:
        assert row.taken == sum(
            word_counts[word] for word in split_words(NUMBERED_DOCS[row.doc_id][1])
        )
    assert word_counts.total() == pytest.approx(sum(row.size for row in usage), abs=2)


def test_shards_are_full_and_mixed_with_contiguous_slots(mix):
    words_by_slot = Counter()
    sources_by_shard = defaultdict(set)
    for piece in mix.pieces.orderBy("offset").collect():
        assert piece.offset == words_by_slot[piece.shard, piece.slot]
        words_by_slot[piece.shard, piece.slot] += piece.length
        sources_by_shard[piece.shard].add(piece.source)
    assert sorted(words_by_slot) == [
        divmod(index, 10) for index in range(len(words_by_slot))
    ]
    assert sum(num_words != 16 for num_words in words_by_slot.values()) <= 3 * len(
        WEIGHTS
    )
    assert (
        sum(len(sources) > 1 for sources in sources_by_shard.values())
        >= len(sources_by_shard) - 2
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    reordered = documents(spark, NUMBERED_DOCS[::-1]).coalesce(1)
    assert_same_rows(
        mix_with_small_blocks(reordered).pieces.drop("row_number"),
        mix.pieces.drop("row_number"),
    )
    assert (
        mix_with_small_blocks(reordered, seed=1).usage().exceptAll(mix.usage()).count()
        > 0
    )


def test_counts_all_edge_case_rows_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = mix_with_small_blocks(docs, cyclic_weights(5, 2, 1))
    usage = mix.usage().collect()
    mixed = mix.documents()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_ROWS
    )
    assert all(row.taken == 3 * row.size for row in usage if row.source != "a")
    assert mixed.dtypes == docs.dtypes
    assert sum(len(split_words(row.text)) for row in mixed.collect()) == sum(
        row.size for row in usage
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = mix_with_small_blocks(documents(spark, rows), cyclic_weights(1))
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [
        (0.0, 0)
    ] * len(rows)
    assert mix.documents().count() == 0


def test_usage_is_independent_of_sources_per_draw(spark):
    docs = documents(spark, [(*row[:3], f"host{row[0] % 60}") for row in NUMBERED_DOCS])
    size_weight = F.sqrt("source_size")
    usage = mix_with_small_blocks(docs, size_weight, sources_per_draw=8).usage()
    assert_same_rows(usage, mix_with_small_blocks(docs, size_weight).usage())
    sources = usage.groupBy("source", "source_size", "target").sum("taken").collect()
    scale = sum(row.source_size for row in sources) / sum(
        row.source_size**0.5 for row in sources
    )
    assert len(sources) == 60
    for _, size, target, sampled_words in sources:
        assert target == pytest.approx(scale * size**0.5) and sampled_words == round(
            target
        )


def test_null_source_can_be_weighted_and_unlisted_sources_are_excluded(spark):
    usage = (
        mix_with_small_blocks(documents(spark, EDGE_CASE_ROWS), {None: 1})
        .usage()
        .collect()
    )
    assert all(
        row.taken == (3 * row.size if row.source is None else 0) for row in usage
    )


@pytest.mark.parametrize("weight", [-1, math.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="Weights"):
        mix_with_small_blocks(documents(spark, NUMBERED_DOCS), {"a": weight, "b": 1})
