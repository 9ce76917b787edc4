"""Helpers for applying NumPy functions to Arrow batches and aggregating the results in Spark."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of cross-validation folds. Each system is held out in exactly one.
NUM_FOLDS = 10


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit, instead of returning an unconverged result."""


def assign_fold(key_col: str = "pwsid") -> Column:
    """Assign rows to folds by hashing their key, so that no measurement affects the assignment."""
    return F.pmod(F.xxhash64(key_col), F.lit(NUM_FOLDS))


def sum_over_batches(
    df: DataFrame, statistic: Callable[..., np.ndarray]
) -> np.ndarray | None:
    """Sum ``statistic`` over all batches into a flat array, or return None if ``df`` is empty.

    ``statistic`` receives one NumPy array per column (a matrix for array columns) and must return
    an array whose size does not depend on the number of rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            batch_result = np.ravel(statistic(*map(to_numpy, batch.columns))).astype(
                float
            )
            total = batch_result if total is None else total + batch_result
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "amount": total})

    partial_sums = df.mapInArrow(sum_partition, "place bigint, amount double")
    totals = (
        partial_sums.groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    )
    return totals.sort_by("place")["amount"].to_numpy().copy() if len(totals) else None


def map_rows(transform: Callable[..., np.ndarray], *columns: Column | str) -> Column:
    """Apply ``transform`` to each batch and return the rows of its output as an array column."""

    def transform_batch(*arrays: pa.Array) -> pa.Array:
        return to_arrow(transform(*map(to_numpy, arrays)))

    return F.arrow_udf(transform_batch, "array<double>")(*columns)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a vector, or a matrix for equal-length lists. Nulls become NaN."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_list(column.type):
        return to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.astype(float).ravel())


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances.

    Squared differences are summed axis by axis to avoid losing precision for nearby points.
    """
    total = np.zeros((len(points), len(other_points)))
    for axis in range(points.shape[1]):
        diffs = np.subtract.outer(points[:, axis], other_points[:, axis])
        total += np.square(diffs, out=diffs)
    return total
