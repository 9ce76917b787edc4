"""Mix the sources of a corpus according to target weights.

Each source's documents are shuffled, concatenated and split into blocks with a fixed word count.
The mixture is a sequence of shards, each with a fixed number of slots. A multinomial sample
determines how many slots each source fills in a shard, and a source's n-th slot overall is assigned
the n-th block of a pseudorandom permutation. Blocks are therefore sampled without replacement
within each epoch. They are joined to slots by block number, so a large source just has more blocks.
Source weights and targets are stored in a DataFrame, so the number of sources is not limited.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquatally.llm.arrays import hash_combine
from aquatally.llm.interleaving import interleave
from aquatally.llm.rows import ROW_KEY, with_row_key, unnest_with_text
from aquatally.llm.texts import WORD
from aquatally.operators.joins import join_lookup
from aquatally.operators.ordering import (
    partition_into_ordered_blocks,
    with_row_positions,
    with_running_total,
)
from aquatally.workspace import materialize, release_materialized

_FEISTEL_ROUNDS = 4
_SLOT_SCHEMA = "shard long, slot long, source_number long, epoch long, block long, block_taken long"

type Weights = Mapping[str | None, float] | Column


@dataclass(frozen=True)
class DataMixture:
    """An assignment of document word spans to shard slots.

    ``rows`` has one row per input row. Each row of ``pieces`` maps ``length`` words of a document,
    beginning at word ``start``, to an ``offset`` within a ``slot`` of a ``shard``, for a given
    ``epoch`` of its source.
    """

    docs: DataFrame
    rows: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and words ``taken``, with its source's size and ``target``."""
        taken_df = self.pieces.groupBy("row_number").agg(F.sum("length").alias("taken"))
        usage_df = self.rows.join(taken_df, "row_number", "left").fillna(0, "taken")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixture with the input columns, repeating each row once per epoch that samples it.

        If an epoch samples only part of a document, the text is reduced to the sampled words.
        """
        spans = F.sort_array(F.collect_list(F.struct("start", "length")))
        epoch_spans_df = self.pieces.groupBy(
            *ROW_KEY, "row_number", "size", "epoch"
        ).agg(F.when(F.sum("length") < F.col("size"), spans).alias("spans"))
        words_with_whitespace = F.regexp_extract_all(
            "row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0
        )

        def concat_spans(words: Column) -> Column:
            slices = F.transform(
                "spans", lambda span: F.slice(words, span.start + 1, span.length)
            )
            return F.array_join(F.flatten(slices), "")

        # Bind the words through a single-element array so the regex runs once rather than per span.
        partial_text = F.when(
            F.col("spans").isNotNull(),
            F.transform(F.array(words_with_whitespace), concat_spans)[0],
        )
        sampled_df = (
            with_row_key(self.docs)
            .dropDuplicates(ROW_KEY)
            .join(epoch_spans_df, ROW_KEY)
        )
        return unnest_with_text(sampled_df, F.coalesce(partial_text, "row.text"))


def cyclic_weights(*weights: float) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with null last."""
    weight_idx = (F.col("source_number") % len(weights)).cast("int")
    return F.get(F.lit([float(weight) for weight in weights]), weight_idx)


def allocate_capped_targets(sources: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that splits the budget by ``weight``, redistributing excess over ``cap``.

    Runs one aggregation over the sources per iteration, until no further source reaches its cap.
    """
    target, prev_num_uncapped = F.lit(0.0), math.inf
    while True:
        has_capacity = (target < F.col("cap")) & (F.col("weight") > 0)
        num_uncapped, uncapped_weight, allocated = sources.agg(
            F.count_if(has_capacity),
            F.sum(F.when(has_capacity, F.col("weight"))),
            F.sum(F.when(has_capacity, 0.0).otherwise(target)),
        ).first()
        if not 0 < num_uncapped < prev_num_uncapped:
            return sources.withColumn("target", target)
        target = F.least(
            "cap", (budget - allocated) * F.col("weight") / uncapped_weight
        )
        prev_num_uncapped = num_uncapped


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    sources_per_draw: int = 1024,
) -> DataMixture:
    """Sample ``(doc_id, text, source)`` rows into a mixture of ``share`` times their total word count.

    ``weights`` is either a mapping from source to weight (0 if missing) or an expression over
    ``source``, its word count ``source_size`` and its index ``source_number``, such as
    ``F.sqrt("source_size")``. Each target is capped at ``max_epochs`` times the source size and is
    met to the nearest word. A null source is treated as a regular source. Null or empty texts have
    size 0 and are never sampled. Duplicate rows and rows with a null id are included. The result is
    independent of partitioning.

    ``sources_per_draw`` bounds per-task memory. It can change the slot order, but never which
    words are sampled.
    """
    size = (
        F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row_number = F.monotonically_increasing_id().alias("row_number")
    source = F.col("row.source").cast("string").alias("source")
    doc_sizes_df = materialize(
        with_row_key(docs).select(*ROW_KEY, "row.doc_id", source, size, row_number)
    )
    targets_df = _plan_sources(doc_sizes_df, weights, share, max_epochs)

    sort_key = F.struct(F.xxhash64(*ROW_KEY, F.lit(seed)), "row_number").alias("order")
    joined_df = join_lookup(doc_sizes_df, targets_df, ["source"])
    ordered_df = partition_into_ordered_blocks(
        joined_df.select("*", sort_key), ["source_number"], "order"
    )
    offsets_df = with_running_total(ordered_df, ["source_number"], "order", "size")
    rows_df = materialize(offsets_df.select(*joined_df.columns, "before"))
    release_materialized(doc_sizes_df, ordered_df)

    word_targets_df = targets_df.selectExpr(
        "source_number AS member", "source_size", "bigint(rint(target)) words"
    )
    quotas_df = word_targets_df.select(
        "member", _slots_needed(block_words).alias("quota")
    )
    turns_df = interleave(quotas_df, shard_blocks, seed, sources_per_draw)
    assign_blocks = partial(
        _assign_blocks, block_words=block_words, shard_blocks=shard_blocks, seed=seed
    )
    # Use a left join so that Spark can only broadcast the sources, never the turns.
    slots_df = join_lookup(turns_df, word_targets_df, ["member"], "left").mapInArrow(
        assign_blocks, _SLOT_SCHEMA
    )
    return DataMixture(docs, rows_df, _join_blocks(rows_df, slots_df, block_words))


def _plan_sources(
    doc_sizes_df: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    totals_df = doc_sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered_df = with_row_positions(
        totals_df.withColumn("last", F.isnull("source")), ["last", "source"]
    )
    sources_df = materialize(
        numbered_df.selectExpr(
            "source", "source_size", "row_position - 1 AS source_number"
        )
        .withColumn("weight", _source_weight(weights).cast("double"))
        .withColumn("cap", max_epochs * F.col("source_size"))
    )
    is_valid = (F.col("weight") >= 0) & (F.col("weight") < math.inf)
    total_words, num_invalid = sources_df.agg(
        F.sum("source_size"), F.count_if(~is_valid)
    ).first()
    if num_invalid:
        raise ValueError("Weights must be finite and not negative.")
    return allocate_capped_targets(sources_df, share * (total_words or 0)).drop(
        "weight", "cap"
    )


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Column):
        return F.coalesce(weights, F.lit(0))
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = F.lit(list(weights_by_name)).cast("array<string>")
    mapped_weight = F.try_element_at(
        F.map_from_arrays(names, F.lit(list(weights_by_name.values()))), "source"
    )
    return F.when(F.isnull("source"), weights.get(None, 0)).otherwise(
        _source_weight(mapped_weight)
    )


def _slots_needed(block_words: int) -> Column:
    """Return the number of slots needed for a source's ``words``. Each epoch starts a new slot."""

    def count_blocks(words_expr: str) -> Column:
        return F.expr(f"({words_expr} + {block_words - 1}) div {block_words}")

    full_epoch_slots = F.expr("words div source_size") * count_blocks("source_size")
    return F.when(
        F.col("words") > 0, full_epoch_slots + count_blocks("words % source_size")
    ).otherwise(0)


def _join_blocks(
    rows_df: DataFrame, slots_df: DataFrame, block_words: int
) -> DataFrame:
    block_range_expr = (
        f"sequence(before div {block_words}, (before + size - 1) div {block_words})"
    )
    blocks_df = rows_df.filter("size > 0").selectExpr(
        "*", f"explode({block_range_expr}) AS block"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("before", block_start)
    stop = F.least(F.col("before") + F.col("size"), block_start + F.col("block_taken"))
    # Force a sort-merge join: Spark estimates size from the few source rows and would broadcast.
    pieces_df = blocks_df.join(
        slots_df.hint("merge"), ["source_number", "block"]
    ).filter(stop > start)
    return pieces_df.select(
        *(
            "shard",
            "slot",
            (start - block_start).alias("offset"),
            "source",
            "epoch",
            "block",
        ),
        *("doc_id", *ROW_KEY, "row_number", "size"),
        (start - F.col("before")).cast("int").alias("start"),
        (stop - start).cast("int").alias("length"),
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    Uses cycle walking: a Feistel network permutes a slightly larger range and is reapplied until
    the value is in bounds. Each index is mapped independently, so tasks need no permutation table.
    """
    half_bits = np.frexp(sizes)[1].astype(np.int64) // 2 + 1
    values = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ hash_combine(keys[pending], round_idx, right).astype(np.int64) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values


def _assign_blocks(
    batches: Iterable[pa.RecordBatch], block_words: int, shard_blocks: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Assign a source block to each slot.

    A source's partial block comes last in each epoch, and its final slot may be truncated.
    """
    for batch in batches:
        source, turn, source_size, target_words = (
            batch[name].to_numpy()
            for name in ("member", "turn", "source_size", "words")
        )
        shard, slot = np.divmod(batch["position"].to_numpy(), shard_blocks)
        epoch, turn_in_epoch = np.divmod(turn, -(-source_size // block_words))
        num_full_blocks = source_size // block_words
        block = turn_in_epoch.copy()
        is_full = turn_in_epoch < num_full_blocks
        block[is_full] = permute(
            turn_in_epoch[is_full],
            num_full_blocks[is_full],
            hash_combine(source, epoch, seed)[is_full],
        )
        epoch_words = np.minimum(source_size, target_words - epoch * source_size)
        columns = {
            "shard": shard,
            "slot": slot,
            "source_number": source,
            "epoch": epoch,
            "block": block,
            "block_taken": np.minimum(
                epoch_words - turn_in_epoch * block_words, block_words
            ),
        }
        yield pa.record_batch(columns)
