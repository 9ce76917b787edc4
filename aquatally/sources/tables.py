"""Read Parquet input tables, each a ``<name>.parquet`` file or folder in the data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from aquatally.functions.values import (
    finite_or_null_sql,
    quote_identifier,
    text_or_null_sql,
)
from aquatally.sources.schemas import REAL, TABLE_SCHEMAS, TEXT

_CLEANERS = {TEXT: text_or_null_sql, REAL: finite_or_null_sql}


def normalize_missing_values(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, setting missing-value markers to null where nullable."""

    def build_select_expr(field: StructField) -> str:
        cleaner = _CLEANERS.get(field.dataType) if field.nullable else None
        return (
            f"{cleaner(field.name)} AS {quote_identifier(field.name)}"
            if cleaner
            else quote_identifier(field.name)
        )

    return df.selectExpr(*map(build_select_expr, schema))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without normalizing its values."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, predicate: Column | None = None
) -> DataFrame:
    """Read an input table with missing values normalized to null, as the operators expect.

    ``predicate`` applies to the raw values, so it can be pushed down to skip Parquet row groups. A
    filter on the result still runs in the scan stage, but only after the rows are decoded.
    """
    raw_df = read_raw_table(spark, data_dir, name)
    return normalize_missing_values(
        raw_df if predicate is None else raw_df.filter(predicate), TABLE_SCHEMAS[name]
    )
