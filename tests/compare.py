"""Compare query results with expected rows, tolerating floating-point error in sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.sources.tables import SCHEMAS


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to about nine significant digits."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: Path | str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_rows(expected))


def _is_close(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, int | float):
        # Amounts that cancel out leave a rounding error that depends on summation order.
        both_near_zero = abs(value) < 1e-7 and abs(other) < 1e-7
        both_nan = math.isnan(value) and math.isnan(other)
        return both_near_zero or both_nan or math.isclose(value, other, rel_tol=1e-9)
    return value == other


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so that floating-point error can't reorder rows."""
    floats = [value for value in row if isinstance(value, float)]
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [(math.isnan(x), 0 if math.isnan(x) else x) for x in floats]
