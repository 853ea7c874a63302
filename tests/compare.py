"""Helpers to compare a Spark result with a DuckDB or Spark result, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bridgeflow.sources.inputs import INPUT_SCHEMAS


def run_duckdb_query(input_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles within a tolerance."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.column_names == expected_table.column_names
    assert _type_names(actual_table) == _type_names(expected_table)
    actual_rows = _split_rows(actual_table)
    expected_rows = _split_rows(expected_table)
    actual_keys, expected_keys = (
        Counter(k for k, _ in rows) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_keys - expected_keys)
    missing = list(expected_keys - actual_keys)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus rows {extra[:2]}, {len(missing)} missing rows {missing[:2]}"
    for (key, actual_doubles), (_, expected_doubles) in zip(
        actual_rows, expected_rows, strict=True
    ):
        tolerance = 1e-12 * max(map(abs, expected_doubles), default=0)
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
            for a, b in zip(actual_doubles, expected_doubles, strict=True)
        ), f"{key}: {actual_doubles} is not {expected_doubles}"


def _type_names(table: pa.Table) -> list[str]:
    return [
        str(field.type).partition("<")[0].partition("[")[0] for field in table.schema
    ]


def _split_rows(table: pa.Table) -> list[tuple[str, list[float]]]:
    """Return sorted (repr of non-double values, list of doubles) pairs, one per row."""
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return sorted(
        (
            repr(["double" if isinstance(value, float) else value for value in row]),
            [value for value in row if isinstance(value, float)],
        )
        for row in zip(*(column.to_pylist() for column in columns), strict=True)
    )


def values(df: DataFrame, *expressions: str) -> list[tuple]:
    """Evaluate the SQL expressions and collect the rows as a sorted list of tuples."""
    return sorted(map(tuple, df.selectExpr(*expressions).collect()), key=repr)


def list_data_files(path: str) -> set[str]:
    """Return the paths of a table's Parquet files, relative to its directory."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    )


def corrupt_day_partition(base_dir: str | Path, day: str) -> None:
    """Corrupt every Parquet file in a day's partition so that any job reading it fails."""
    files = list(Path(base_dir).rglob(f"*={day}/**/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made up for the test")
