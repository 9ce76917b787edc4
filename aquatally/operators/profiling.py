"""Data profiling for any table: shape, null counts and column summary statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquatally.functions.aggregates import sum_or_zero
from aquatally.functions.values import (
    finite_or_null_sql,
    quote_identifier,
    sql_text,
    text_or_null,
)
from aquatally.operators.ordering import compute_exact_quantiles
from aquatally.workspace import materialize

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def profile_table(df: DataFrame, count_distinct: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its position, data type and null count.

    Runs in a single pass and also works on an empty table. Distinct values are counted only for
    the columns named in ``count_distinct``.
    """

    def build_profile_expr(position: int, name: str, data_type: str) -> str:
        distinct_count_sql = (
            f"count(DISTINCT {quote_identifier(name)})"
            if name in count_distinct
            else "bigint(NULL)"
        )
        return f"""struct(
            {sql_text(name)} AS column_name,
            {position}L AS column_position,
            {sql_text(data_type)} AS data_type,
            count(*) AS num_rows,
            {len(df.columns)}L AS num_columns,
            count(*) - count({quote_identifier(name)}) AS num_missing,
            {distinct_count_sql} AS num_distinct)"""

    profiles_sql = ", ".join(
        build_profile_expr(position, *column)
        for position, column in enumerate(df.dtypes, 1)
    )
    return df.selectExpr(f"array({profiles_sql}) AS described").selectExpr(
        "inline(described)"
    )


def describe_column(df: DataFrame, column_name: str) -> DataFrame:
    """Return one row with a column's count, mean, sample stddev, min, max and exact quartiles."""
    values = materialize(df.select(F.col(column_name).cast("double").alias("value")))
    basic_stats = values.agg(
        F.count("value").alias("num_rows"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = compute_exact_quantiles(values, [], "value", _QUARTILES)
    all_stats = basic_stats.unionByName(quartiles, allowMissingColumns=True)
    stat_names = ("num_rows", "mean", "std", "min", *_QUARTILES, "max")
    return all_stats.agg(
        *(F.max(stat_name).alias(stat_name) for stat_name in stat_names)
    )


def profile_raw_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, missing values and distinct values in every column of the raw tables.

    Each table is scanned once. Value counts are partially aggregated before the shuffle, so each
    distinct value is checked only once, regardless of its frequency.
    """
    column_key = ["table_name", "column_name"]
    value_counts = reduce(
        DataFrame.union, (_count_column_values(name, df) for name, df in tables.items())
    )
    has_value = F.expr("text IS NOT NULL OR real IS NOT NULL OR whole IS NOT NULL")
    cleaned = value_counts.withColumn("was_given", has_value).withColumns(
        {"text": text_or_null("text"), "real": F.expr(finite_or_null_sql("real"))}
    )
    count = F.col("count")
    return cleaned.groupBy(*column_key).agg(
        F.sum(count).alias("num_rows"),
        sum_or_zero(F.when(~has_value, count)).alias("num_missing"),
        sum_or_zero(F.when(~has_value & F.col("was_given"), count)).alias(
            "num_markers"
        ),
        F.count_if(has_value).alias("num_distinct"),
        F.max(F.length("text")).cast("long").alias("max_length"),
    )


def _count_column_values(table_name: str, df: DataFrame) -> DataFrame:
    """Compute value counts per column, adding a zero-count row so empty columns still appear."""
    num_columns = len(df.columns)
    cells_sql = ", ".join(
        _cell_struct_expr(position, *column)
        for position, column in enumerate(df.dtypes)
    )
    unpivoted = df.selectExpr(
        f"stack({num_columns}, {cells_sql}) AS (place, text, real, whole)"
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()
    positions = df.sparkSession.range(num_columns, numPartitions=1)
    padded_counts = value_counts.unionByName(
        positions.selectExpr("int(id) AS place", "0L AS count"),
        allowMissingColumns=True,
    )
    name_columns = {
        "table_name": F.lit(table_name),
        "column_name": F.get(F.lit(df.columns), "place"),
    }
    return padded_counts.withColumns(name_columns)


def _cell_struct_expr(position: int, column_name: str, data_type: str) -> str:
    """Build the ``stack`` arguments for one column: its position and three typed fields.

    The value goes in the field that holds it losslessly, so that all columns share one schema.
    """
    column = quote_identifier(column_name)
    fields = {"text": "string(NULL)", "real": "double(NULL)", "whole": "bigint(NULL)"}
    if data_type in ("float", "double"):
        fields["real"] = f"double({column})"
    elif data_type in ("int", "bigint"):
        fields["whole"] = f"bigint({column})"
    elif data_type == "timestamp_ntz":
        epoch_seconds = f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
        fields["whole"] = f"unix_micros(timestamp_seconds({epoch_seconds}))"
    else:
        fields["text"] = f"string({column})"
    return ", ".join([str(position), *fields.values()])
