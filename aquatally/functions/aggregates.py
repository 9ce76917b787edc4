"""Aggregates with explicit null handling. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POPULATION = "population_served"


def first_non_null(col_name: str, order: str = "seq") -> Column:
    """Return the first non-null value by ``order``, regardless of physical row order."""
    return F.expr(f"min_by({col_name}, IF({col_name} IS NULL, NULL, {order}))")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def weighted_mean(value_col: str, weight_col: str = POPULATION) -> Column:
    """Compute the weighted mean over rows where both the value and the weight are non-null."""
    return F.expr(
        f"try_divide(sum({value_col} * {weight_col}), sum(IF({value_col} IS NULL, NULL, {weight_col})))"
    )


def strict_weighted_mean(value_col: str, weight_col: str = POPULATION) -> Column:
    """Compute the weighted mean, returning null if any value is null.

    Propagating nulls prevents missing data from being mistaken for clean water.
    """
    mean_sql = f"try_divide(sum({value_col} * {weight_col}), sum({weight_col}))"
    return F.expr(f"IF(count({value_col}) = count(*), {mean_sql}, NULL)")
