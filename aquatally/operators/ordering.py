"""Running totals and exact quantiles for groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquatally.workspace import materialize

BLOCK_COLUMN = "_block"


def partition_into_ordered_blocks(
    df: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Range-partition rows by ``keys`` and ``order`` into numbered, evenly sized blocks.

    A large group spans many blocks. ``order`` should be unique within a group, since ties go to
    the same block. The result is materialized so that downstream steps see the same boundaries.
    """
    partitioned = df.repartitionByRange(*keys, order)
    return materialize(partitioned.withColumn(BLOCK_COLUMN, F.spark_partition_id()))


def with_running_total(
    blocks: DataFrame,
    keys: Sequence[str],
    order: str,
    amount_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add per-group sums of ``amount_col`` over preceding (``before``) and all (``total``) rows.

    ``blocks`` comes from :func:`partition_into_ordered_blocks`. Each window covers either the rows
    of one block or one subtotal per block, never the rows of a whole group.
    """
    direction = F.desc if descending else F.asc

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        ordered_window = Window.partitionBy(*partition_cols).orderBy(
            direction(order_col)
        )
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(amount_col).over(preceding_window), F.lit(0))

    block_key = [*keys, BLOCK_COLUMN]
    subtotals = blocks.groupBy(*block_key).agg(F.sum(amount_col).alias(amount_col))
    offsets = subtotals.select(
        *block_key,
        sum_preceding(keys, BLOCK_COLUMN).alias("before"),
        F.sum(amount_col).over(Window.partitionBy(*keys)).alias("total"),
    )
    preceding_total = F.col("before") + sum_preceding(block_key, order)
    return blocks.join(offsets, block_key).withColumn("before", preceding_total)


def with_row_positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Prepend ``row_position``, the 1-based row number by ``order``, which must be a unique key."""
    with_sort_key = df.select(
        "*", F.struct(*order).alias("_order"), F.lit(1).alias("_one")
    )
    numbered = with_running_total(
        partition_into_ordered_blocks(with_sort_key, [], "_order"), [], "_order", "_one"
    )
    return numbered.select((F.col("before") + 1).alias("row_position"), *df.columns)


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return each group's distinct values with their ``weight``, ``before`` and ``total``.

    Without ``weight_col`` every row has weight 1, so ``before`` is the value's lowest 0-based rank.
    """
    weight = F.sum(weight_col) if weight_col else F.count("*")
    histogram = (
        df.dropna(subset=value_col)
        .groupBy(*keys, value_col)
        .agg(weight.alias("weight"))
    )
    return with_running_total(
        partition_into_ordered_blocks(histogram, keys, value_col),
        keys,
        value_col,
        "weight",
    )


def interpolated_quantile(value_col: str, probability: float) -> Column:
    """Aggregate the output of :func:`rank_distinct_values` to a linearly interpolated quantile.

    The result is the value at rank ``probability * (n - 1)``.
    """
    rank = (F.col("total") - 1) * probability

    def value_at_rank(integer_rank: Column) -> Column:
        return F.max(F.when(F.col("before") <= integer_rank, F.col(value_col)))

    lower = value_at_rank(F.floor(rank))
    upper = value_at_rank(F.ceil(rank))
    fraction = F.max(rank - F.floor(rank))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return one row per group with the interpolated quantiles of ``value_col``.

    ``probabilities`` maps each output column name to its quantile probability.
    """
    quantiles = [
        interpolated_quantile(value_col, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return rank_distinct_values(df, keys, value_col).groupBy(*keys).agg(*quantiles)
