"""Compare a job's result with an expected table, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhour import catalog


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``folder``. Decimal columns are cast to doubles."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "**/*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = pa.table(connection.sql(sql))
    for n, field in enumerate(result.schema):
        if pa.types.is_decimal(field.type):
            # Casting via string gives the nearest double, which Arrow's direct cast does not.
            result = result.set_column(
                n, field.name, result[n].cast(pa.string()).cast(pa.float64())
            )
    return result


def to_row_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows as tuples, with timezone-aware UTC timestamps regardless of the system time zone."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                column.cast(_normalize_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match as multisets. Doubles use a tolerance because summation order affects rounding."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert_same_rows(to_row_tuples(actual), to_row_tuples(expected))


def assert_matches_sql_definition(
    actual: pa.Table | DataFrame, job: str, folder: str | Path
) -> None:
    """Assert that ``actual`` matches the result of running the reference SQL for ``job`` on the tables in ``folder``."""
    assert_same_table(actual, run_sql(folder, catalog.get_reference_sql(job)))


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return (
        pa.timestamp("us", "UTC")
        if pa.types.is_timestamp(data_type) and data_type.tz
        else data_type
    )


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {_normalize_type(field.type)}" for field in table.schema]


def _sort_key(row: tuple) -> list:
    exact_values = [
        (value is None, value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    null_mask = [value is None for value in row]
    return [
        null_mask,
        exact_values,
        [value for value in row if isinstance(value, float)],
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-8)
    return actual == expected
