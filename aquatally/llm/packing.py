"""Pack documents into token sequences so that similar documents share a sequence.

Each document's hashed token counts are randomly projected to a few dimensions and mapped to a
Hilbert curve index. Documents are range-sorted by that key, concatenated and split into sequences.
Texts are tokenised once, and only keys and lengths are sorted.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aquatally.llm.arrays import segment_ids, concat_ranges, mix64
from aquatally.llm.texts import iter_chunks, from_bytes, to_bytes
from aquatally.llm.tokens import TokenEncoder
from aquatally.operators.ordering import (
    partition_into_ordered_blocks,
    with_running_total,
)
from aquatally.workspace import materialize

_FEATURE_BITS = 14
_KEY_BITS = 62
_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, ids binary"
)


def pack_along_curve(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_tokens: int = 2048,
    dimensions: int = 4,
    seed: int = 0,
    separate_repeats: bool = False,
) -> DataFrame:
    """Pack ``(doc_id, text)`` rows, appending ``end_id`` to each, and return one row per piece.

    A piece contains ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``. They
    are stored in ``ids`` (little-endian uint32) and placed at ``offset`` in sequence ``sequence_id``.
    Sequences are numbered from 0 and all but the last are full. A null text is treated as empty and
    produces only ``end_id``. Duplicate rows and rows with a null id are also packed. Ties on the
    curve key are broken by id and content, so the result is independent of partitioning.
    ``tokenizer_file`` is only needed on the driver.

    Duplicates of a document sort next to each other, and a sequence containing several only teaches
    a model to copy. With ``separate_repeats``, rows are sorted by their occurrence index within each
    id first, then by curve key. Rows with a null id count as duplicates if their tokens are equal.
    """
    if sequence_tokens < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"Need sequence_tokens of 1 or more and 2 to {_KEY_BITS} dimensions."
        )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    storage_dtype = np.min_scalar_type(max_token_id).newbyteorder("<")
    projection = np.random.default_rng(seed).standard_normal(
        (dimensions, 1 << _FEATURE_BITS)
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or TokenEncoder(tokenizer_json)
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(storage_dtype)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": chunk["doc_id"],
                "curve_key": _document_hilbert_keys(
                    token_ids, np.diff(offsets), projection
                ),
                "doc_tokens": np.diff(offsets),
                "ids": from_bytes(
                    token_ids, offsets * storage_dtype.itemsize, pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    tokenized_df = materialize(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(
            tokenize, "doc_id long, curve_key long, doc_tokens long, ids binary"
        )
        .withColumns(
            {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        ),
        compression="zstd",
    )
    sort_key = F.struct("curve_key", "doc_id", "content", "row").alias("order")
    keys_df = tokenized_df.select(sort_key, "doc_tokens")
    blocks_df = partition_into_ordered_blocks(
        _prepend_occurrence_index(keys_df) if separate_repeats else keys_df, [], "order"
    )
    offsets_df = with_running_total(blocks_df, [], "order", "doc_tokens").select(
        "order.row", "before"
    )
    joined_df = tokenized_df.join(offsets_df, "row").drop("row", "content")
    return joined_df.mapInArrow(
        partial(_split_into_pieces, size=sequence_tokens, stored_as=storage_dtype),
        _PIECE_SCHEMA,
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, ids, tokens, piece_offsets)`` rows.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two. The
    ``tokens`` count excludes padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    token_ids = F.reduce(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padding = F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    padded_ids = F.rpad(token_ids, sequence_tokens * _TOKEN_ID_DTYPE.itemsize, padding)
    return sequences_df.select(
        "sequence_id",
        F.when(F.bit_count("tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("ids"),
        "tokens",
        F.col("pieces.offset").alias("piece_offsets"),
    )


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``bits``-bit integer coordinates (Skilling, 2004)."""
    axes = coords.astype(np.int64)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            swap_mask = np.where(axis & level, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(axis & level, level - 1, swap_mask)
            axis ^= swap_mask
    gray_code = np.zeros(axes.shape[1], np.int64)
    for level in [*levels, 1]:
        for axis in axes:
            gray_code = gray_code << 1 | (axis & level > 0)
    for shift in (32, 16, 8, 4, 2, 1):
        gray_code ^= gray_code >> shift
    return gray_code


def _prepend_occurrence_index(keys_df: DataFrame) -> DataFrame:
    """Prefix ``order`` with the count of earlier rows for the same document, across all partitions."""
    doc_key = F.coalesce("order.doc_id", "order.content")
    keyed_df = keys_df.withColumns({"document": doc_key, "one": F.lit(1)})
    blocks_df = partition_into_ordered_blocks(keyed_df, ["document"], "order")
    indexed_df = with_running_total(blocks_df, ["document"], "order", "one")
    return indexed_df.select(F.struct("before", "order.*").alias("order"), "doc_tokens")


def _document_hilbert_keys(
    token_ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Feature-hash each document's tokens to a unit vector, project it and return its Hilbert index."""
    features = (mix64(token_ids) >> (64 - _FEATURE_BITS)).astype(np.int64)
    doc_feature_keys, counts = np.unique(
        segment_ids(lengths) << _FEATURE_BITS | features, return_counts=True
    )
    doc_idx, feature_idx = np.divmod(doc_feature_keys, 1 << _FEATURE_BITS)
    components = np.sqrt(counts / lengths[doc_idx])
    points = np.array(
        [np.bincount(doc_idx, components * axis[feature_idx]) for axis in projection]
    )
    # Coordinates are roughly standard normal, so an approximate normal CDF makes them uniform on [0, 1].
    unit_coords = (np.tanh(0.85 * points) + 1) / 2
    bits = _KEY_BITS // len(projection)
    return hilbert_keys(np.rint(unit_coords * ((1 << bits) - 1)), bits)


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], size: int, stored_as: np.dtype
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "ids"):
        data, offsets = to_bytes(chunk["ids"])
        doc_starts = chunk["before"].to_numpy()
        doc_tokens = chunk["doc_tokens"].to_numpy()
        piece_counts = (doc_starts + doc_tokens - 1) // size - doc_starts // size + 1
        doc_idx = segment_ids(piece_counts)
        sequence_id = concat_ranges(doc_starts // size, piece_counts)
        position = np.maximum(doc_starts[doc_idx], sequence_id * size)
        start = position - doc_starts[doc_idx]
        token_ids = data.view(stored_as).astype(_TOKEN_ID_DTYPE)
        piece_bounds = np.append(
            offsets[doc_idx] // stored_as.itemsize + start, len(token_ids)
        )
        columns = {
            "doc_id": chunk["doc_id"].take(doc_idx),
            "start": start,
            "length": np.diff(piece_bounds),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": sequence_id,
            "offset": position % size,
            "curve_key": chunk["curve_key"].take(doc_idx),
            "ids": from_bytes(
                token_ids, piece_bounds * _TOKEN_ID_DTYPE.itemsize, pa.binary()
            ),
        }
        yield pa.record_batch(columns)
