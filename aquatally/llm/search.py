"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into shards and queries into blocks, both with a bounded number of
postings. Each (block, shard) pair is processed in one task, so neither side is ever broadcast or
fully loaded into memory. The task builds an inverted index for each tile of its shard, accumulates
the query-weighted postings into dense score arrays, and selects each query's top k with a partial
sort. Results are merged across tiles within the task, and across shards by Spark.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aquatally.llm.arrays import segment_ids
from aquatally.workspace import materialize

# Number of queries scored per batch. Batching makes each posting update one contiguous row.
_LANES = 32
# Approximate memory used by a row's id and offsets, measured in postings.
_ROW_OVERHEAD = 4
_HIT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "variant", "vec_id", "score")]
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``(vec_id, embedding)`` to ``(vec_id, weights)``, a map of the non-zero components.

    A component ``x`` becomes ``floor(scale * x)``. Vectors that are null, or that contain a null or
    non-finite component, are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    quantized = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    entries = F.transform(
        quantized, lambda x, term: F.struct(term.cast("long"), x.alias("weight"))
    )
    weights = F.map_from_entries(F.filter(entries, lambda entry: entry.weight != 0))
    return embeddings.where(is_finite).select("vec_id", weights.alias("weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_postings: int = 1 << 21,
    tile_rows: int = 2048,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``weights``, a map from integer terms to integer weights; a
    missing term or null weight counts as 0. Ties go to the smaller id, and candidates with the
    query's own id are excluded. Rows with a null id or map are ignored. Duplicate candidates can
    occupy several ranks. Identical queries are deduplicated, while different queries that share an
    id are ranked separately. Scores are exact, except that they are clamped to the range of a long.

    A task holds about ``block_postings`` postings from each side, regardless of vector length;
    larger values shuffle fewer replicated rows. It scores ``tile_rows`` candidates at a time so
    that the scores stay in the CPU cache. Neither setting affects the result.
    """
    if min(k, block_postings, tile_rows) < 1:
        raise ValueError("k, block_postings and tile_rows must be at least 1.")
    queries = materialize(_prepare_vectors(queries).distinct())
    counts = (
        _prepare_vectors(candidates)
        .groupBy("vec_id", "variant", "terms", "weights")
        .count()
    )
    up_to_k_copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    candidates = materialize(counts.withColumn("count", up_to_k_copies).drop("count"))
    n_blocks, n_shards = _plan_partitions(
        queries, candidates, k, block_postings, tile_rows
    )

    def hash_mod(n_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "variant"), F.lit(n_partitions)).cast("int")

    def fan_out(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    query_df = queries.withColumn("block", hash_mod(n_blocks)).withColumn(
        "shard", fan_out(n_shards)
    )
    candidate_df = candidates.withColumn("shard", hash_mod(n_shards)).withColumn(
        "block", fan_out(n_blocks)
    )
    hits = (
        query_df.groupBy("block", "shard")
        .cogroup(candidate_df.groupBy("block", "shard"))
        .applyInArrow(
            partial(_search_shard, k=k, tile_rows=tile_rows),
            from_arrow_schema(_HIT_SCHEMA),
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return hits.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    return df.where("vec_id IS NOT NULL AND weights IS NOT NULL").select(
        F.col("vec_id").cast("long"),
        F.xxhash64(F.map_entries("weights")).alias("variant"),
        F.map_keys("weights").cast("array<long>").alias("terms"),
        F.map_values("weights").cast("array<long>").alias("weights"),
    )


def _plan_partitions(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_postings: int,
    tile_rows: int,
) -> tuple[int, int]:
    """Return the smallest block and shard counts that fit the task size and keep all cores busy."""

    def estimate_size(df: DataFrame, row_overhead: int) -> tuple[int, int]:
        n_rows, n_postings = df.agg(F.count("*"), F.sum(F.size("terms"))).first()
        return n_rows, ((n_postings or 0) + n_rows * row_overhead) // block_postings + 1

    _, n_blocks = estimate_size(queries, _ROW_OVERHEAD + k)
    n_rows, n_shards = estimate_size(candidates, _ROW_OVERHEAD)
    target_tasks = 2 * queries.sparkSession.sparkContext.defaultParallelism
    return n_blocks, max(n_shards, min(target_tasks // n_blocks, n_rows // tile_rows))


class _InvertedIndex:
    """An inverted index mapping each term to the rows that contain it and their weights."""

    def __init__(self, vectors: pa.Table) -> None:
        terms = pc.list_flatten(vectors["terms"]).to_numpy()
        term_order = np.argsort(terms, kind="stable")
        self.size = len(vectors)
        self.rows = segment_ids(pc.list_value_length(vectors["terms"]).to_numpy())[
            term_order
        ]
        self.weights = (
            pc.list_flatten(vectors["weights"]).fill_null(0).to_numpy()[term_order]
        )
        self.terms, starts = np.unique(terms[term_order], return_index=True)
        self.bounds = np.append(starts, len(terms))
        squared_norms = np.bincount(
            self.rows, self.weights.astype(float) ** 2, minlength=1
        )
        self.largest_norm = max(1.0, math.sqrt(squared_norms.max()))

    def of(self, term_idx: int, dtype: type) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list (rows and weights) for ``terms[term_idx]``."""
        span = slice(self.bounds[term_idx], self.bounds[term_idx + 1])
        return self.rows[span], self.weights[span].astype(dtype)


def _accumulate_scores(queries: _InvertedIndex, shard: _InvertedIndex) -> np.ndarray:
    """Compute all scores, one row per query, summing in the narrowest overflow-safe dtype."""
    score_bound = queries.largest_norm * shard.largest_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((shard.size, queries.size), dtype)
    _, query_indices, shard_indices = np.intersect1d(
        queries.terms, shard.terms, True, return_indices=True
    )
    for query_term_idx, shard_term_idx in zip(query_indices, shard_indices):
        query_rows, query_weights = queries.of(query_term_idx, dtype)
        dense_query_weights = np.zeros(queries.size, dtype)
        dense_query_weights[query_rows] = query_weights
        rows, weights = shard.of(shard_term_idx, dtype)
        scores[rows] += weights[:, None] * dense_query_weights
    if dtype is object:
        scores = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
    return scores.T.astype(np.int64, order="C")


def _top_k_indices(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` scores where ``mask`` is true.

    Ties go to the lowest index.
    """
    kth = max(scores.shape[1] - k, 0)
    threshold = np.partition(np.where(mask, scores, _INT64_INFO.min), kth)[:, [kth]]
    is_above = mask & (scores > threshold)
    is_tied = mask & (scores == threshold)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))


def _merge(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the top ``k`` hits per query. Each column is one ``(query_idx, vec_id, score)`` hit."""
    query_idx, vec_id, score = hits
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    hits = hits[:, np.lexsort([vec_id, ~score, query_idx])]
    return hits[:, np.arange(len(query_idx)) - np.searchsorted(hits[0], hits[0]) < k]


def _search_shard(
    queries: pa.Table, candidates: pa.Table, *, k: int, tile_rows: int
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    variants = queries["variant"].to_numpy()
    starts = range(0, len(queries), _LANES)
    query_batches = {
        start: _InvertedIndex(queries.slice(start, _LANES)) for start in starts
    }
    top_hits = np.zeros((3, 0), np.int64)
    for tile_start in range(0, len(candidates), tile_rows):
        tile = candidates.slice(tile_start, tile_rows).sort_by("vec_id")
        postings = _InvertedIndex(tile)
        ids = tile["vec_id"].to_numpy()
        hits = [top_hits]
        for start, query_batch in query_batches.items():
            scores = _accumulate_scores(query_batch, postings)
            lane, row = _top_k_indices(
                scores, query_ids[start : start + _LANES, None] != ids, k
            )
            hits.append([start + lane, ids[row], scores[lane, row]])
        top_hits = _merge(np.hstack(hits), k)
    query_idx, vec_id, score = top_hits
    return pa.table(
        [query_ids[query_idx], variants[query_idx], vec_id, score], schema=_HIT_SCHEMA
    )
