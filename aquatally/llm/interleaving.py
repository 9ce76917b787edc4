"""Interleave any number of members into a single stream of slots using multinomial sampling.

Members are split into groups of bounded size. Each group's stream is divided into shards, and a
multinomial sample determines how many slots each member fills in each shard. The group streams are
then interleaved recursively until one remains, so no task holds more than one group's quotas.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.llm.arrays import segment_ids, concat_ranges

_SHARDS_PER_RUN = 256
_TURN_SCHEMA = "member long, turn long, stream long, position long"


def interleave(
    quotas_df: DataFrame, shard_slots: int, seed: int, group_size: int
) -> DataFrame:
    """Expand each ``(member, quota)`` row into ``quota`` rows of ``(member, turn, position)``.

    Member ids must be contiguous and start at 0. Output positions and each member's turns are also
    contiguous from 0, and turns increase with position. The result is independent of partitioning.
    """
    if shard_slots < 1 or group_size < 2:
        raise ValueError(
            "A shard needs at least 1 slot, and a group at least 2 members."
        )
    num_streams = quotas_df.count()
    groups_df = _group_quotas(quotas_df, group_size)
    turns_df = _interleave_groups(groups_df, shard_slots, [seed, num_streams])
    while (num_streams := math.ceil(num_streams / group_size)) > 1:
        groups_df = _group_quotas(
            groups_df.select(F.col("stream").alias("member"), "quota"), group_size
        )
        join_keys = ["inner_stream", "inner_position"]
        inner_df = turns_df.toDF("member", "turn", *join_keys)
        outer_df = _interleave_groups(groups_df, shard_slots, [seed, num_streams])
        # Force a sort-merge join: Spark estimates size from the few group rows and would broadcast.
        turns_df = inner_df.join(
            outer_df.toDF(*join_keys, "stream", "position").hint("merge"), join_keys
        ).drop(*join_keys)
    return turns_df.drop("stream")


def _group_quotas(quotas_df: DataFrame, group_size: int) -> DataFrame:
    sorted_quotas = F.sort_array(F.collect_list(F.struct("member", "quota")))
    return quotas_df.groupBy(F.expr(f"member div {group_size}").alias("stream")).agg(
        F.min("member").alias("first_member"),
        sorted_quotas["quota"].alias("quotas"),
        F.sum("quota").alias("quota"),
    )


def _interleave_groups(
    groups_df: DataFrame, shard_slots: int, seeds: list[int]
) -> DataFrame:
    """Assign member turns to positions in each group's stream, splitting long streams across tasks."""
    first_shards = F.expr(
        f"sequence(0, (quota - 1) div {shard_slots}, {_SHARDS_PER_RUN})"
    )
    runs_df = groups_df.filter("quota > 0").withColumn(
        "first_shard", F.explode(first_shards)
    )
    num_partitions = groups_df.sparkSession.sparkContext.defaultParallelism
    generate_turns = partial(_generate_turns, shard_slots=shard_slots, seeds=seeds)
    return runs_df.repartition(num_partitions, "stream", "first_shard").mapInArrow(
        generate_turns, _TURN_SCHEMA
    )


def _generate_turns(
    batches: Iterable[pa.RecordBatch], shard_slots: int, seeds: list[int]
) -> Iterator[pa.RecordBatch]:
    for run in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        stream_seeds = [*seeds, run["stream"]]
        shard_range = range(run["first_shard"], run["first_shard"] + _SHARDS_PER_RUN)
        shards = _sample_shard_counts(
            np.array(run["quotas"]), shard_range, shard_slots, stream_seeds
        )
        for shard, turn_offsets, counts in shards:
            member_idx = segment_ids(counts)
            shuffled_members = np.random.default_rng(
                [*stream_seeds, shard]
            ).permutation(member_idx)
            columns = {
                "member": run["first_member"] + member_idx,
                "turn": concat_ranges(turn_offsets, counts),
                "stream": np.full(len(member_idx), run["stream"]),
                "position": shard * shard_slots
                + np.argsort(shuffled_members, kind="stable"),
            }
            yield pa.record_batch(columns)


def _sample_shard_counts(
    quotas: np.ndarray, shard_range: range, shard_slots: int, seeds: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in ``shard_range`` with the per-member slot counts before and within it.

    The shards are bisected recursively. The left half's slots are sampled from a multinomial
    proportional to the quotas, and any that exceed a quota are resampled. Every task draws the same
    samples for a given split, so the counts sum exactly to the quotas.
    """
    stack = [(0, math.ceil(quotas.sum() / shard_slots), np.zeros_like(quotas), quotas)]
    while stack:
        low, high, turn_offsets, counts = stack.pop()
        if high <= shard_range.start or low >= shard_range.stop:
            continue
        if high - low == 1:
            yield low, turn_offsets, counts
            continue
        mid = (low + high) // 2
        rng = np.random.default_rng([*seeds, low, high])
        left_counts = np.zeros_like(counts)
        while unfilled_slots := (mid - low) * shard_slots - left_counts.sum():
            remaining = counts - left_counts
            left_counts += np.minimum(
                rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
            )
        stack += [
            (mid, high, turn_offsets + left_counts, counts - left_counts),
            (low, mid, turn_offsets, left_counts),
        ]
