"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlework.schema import LANDING_TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the landing tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in LANDING_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, comparing doubles within a floating-point tolerance."""
    left, right = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _get_column_types(left) == _get_column_types(right)
    assert left.num_rows == right.num_rows
    left, right = _sort_rows(left), _sort_rows(right)
    for name in left.column_names:
        mismatches = np.flatnonzero(~_compare_values(left[name], right[name]))[:3]
        assert (
            not mismatches.size
        ), f"{name}: {left.take(mismatches).to_pylist()} != {right.take(mismatches).to_pylist()}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {dtype.value_type}"
            if pa.types.is_list(dtype)
            else str(dtype).partition("[")[0]
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-floating-point columns first, so that rounding errors do not change the row order."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    """Return an element-wise equality mask. Null matches only null, and NaN never matches."""
    if not pa.types.is_floating(actual.type):
        if actual.equals(expected):
            return np.ones(len(actual), bool)
        return np.array(
            [
                a == b
                for a, b in zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            ],
            bool,
        )
    a, b = actual.to_numpy(), expected.to_numpy()
    with np.errstate(invalid="ignore", over="ignore"):
        diff = np.abs(a - b)
        tolerance = np.maximum(1e-9 * np.maximum(np.abs(a), np.abs(b)), 1e-12)
    return (
        (actual.is_null().to_numpy() & expected.is_null().to_numpy())
        | (a == b)
        | (np.isfinite(diff) & (diff <= tolerance))
    )
