"""Shared test helpers."""

import math
import re
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, raise_error, when


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result.

    Row order is ignored. Doubles are compared with a tolerance because summation order can vary.
    """
    actual = df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert _normalize_schema(actual.schema) == _normalize_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    """Write text files to relative paths under `base_dir` and return the directory path."""
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content.encode())
    return str(base_dir)


def inject_task_failure(df: DataFrame, condition: str) -> DataFrame:
    """Pass rows through unchanged, failing any task that reaches a row matching `condition`."""
    return df.filter(when(expr(condition), raise_error("made to fail")).otherwise(True))


def _normalize_schema(schema: pa.Schema) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub("large_|_view", "", str(field.type))) for field in schema
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
