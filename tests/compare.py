"""Helpers for comparing tables as multisets of rows, with floating-point tolerance."""

from collections.abc import Iterable

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aquatally.sources.schemas import TABLE_SCHEMAS
from aquatally.sources.tables import table_path

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>"}


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``."""
    schema = fetch_sql_rows(data_dir, f"DESCRIBE {sql}")
    expected_types = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
    ]
    assert actual.dtypes == expected_types
    assert_same_rows(actual, fetch_sql_rows(data_dir, sql))


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[tuple], rel: float = 1e-9
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_table = actual.toArrow()
    expected_table = (
        expected.toArrow()
        if isinstance(expected, DataFrame)
        else _like(actual_table, list(expected))
    )
    assert actual_table.column_names == expected_table.column_names
    actual_table = _sort_for_comparison(actual_table)
    expected_table = _sort_for_comparison(expected_table)
    min_rows = min(len(actual_table), len(expected_table))
    for name in actual_table.column_names:
        first_mismatch = np.flatnonzero(
            ~_values_match(
                actual_table[name][:min_rows], expected_table[name][:min_rows], rel
            )
        )[:1]
        assert not first_mismatch.size, (
            f"{name} differs: got {actual_table.take(first_mismatch).to_pylist()}, "
            f"expected {expected_table.take(first_mismatch).to_pylist()}"
        )
    assert len(actual_table) == len(
        expected_table
    ), f"got {len(actual_table)} rows, expected {len(expected_table)}"


def _like(template: pa.Table, rows: list[tuple]) -> pa.Table:
    assert all(len(row) == template.num_columns for row in rows)
    return pa.table(
        {
            field.name: pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(template.schema)
        }
    )


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors do not misalign rows."""
    exact = [
        _normalize_for_comparison(column)
        for column in table.columns
        if column.type != pa.float64()
    ]
    rounded = [
        pc.round(column, 9) for column in table.columns if column.type == pa.float64()
    ]
    keys = pa.table({str(i): column for i, column in enumerate(exact + rounded)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _normalize_for_comparison(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_nested(column.type):
        return pa.chunked_array([map(repr, column.to_pylist())], pa.string())
    return column


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, rel: float
) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if actual.type == pa.float64():
        return both_null | np.isclose(
            actual.to_numpy(), expected.to_numpy(), rel, rel * 1e-3
        )
    return (
        both_null
        | pc.equal(
            _normalize_for_comparison(actual), _normalize_for_comparison(expected)
        )
        .fill_null(False)
        .to_numpy()
    )
