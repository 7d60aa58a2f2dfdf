"""Compare Spark results with expected rows and with the SQL definitions."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marketmill.plans.definitions import sql_definition


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples via Arrow, which leaves timezone-naive timestamps unchanged."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Doubles are compared with a tolerance, all other values exactly."""
    actual, expected = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected, strict=False)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]}\n{mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql_definition(name))
        assert df.columns == expected.columns
        assert [data_type for _, data_type in df.dtypes] == [
            _spark_type(str(dtype)) for dtype in expected.types
        ]
        assert_same_rows(df, expected.fetchall())


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    with connect(data_dir) as connection:
        result = connection.sql(sql_definition(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _spark_type(duckdb_type: str) -> str:
    type_map = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "TIMESTAMP": "timestamp_ntz",
        "DOUBLE[]": "array<double>",
    }
    return type_map.get(duckdb_type, duckdb_type.lower())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if isinstance(value, (float, list)) else repr(value) for value in row
    ]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
