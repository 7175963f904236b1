"""Helpers for comparing query results with reference SQL, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(name)
        return pa.table(connection.sql(sql))


def _sort_key(value):
    if isinstance(value, dict):
        return [_sort_key(item) for item in value.values()]
    return f"{value + 0.0:.6f}" if isinstance(value, float) else repr(value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and all(
            _values_match(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
):
    __tracebackhide__ = True
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert (
        actual_df.schema.simpleString() == expected_schema
    ), f"\n{actual_df.schema.simpleString()}\n{expected_schema}"
    assert_same_rows(actual_df, expected.to_pylist())
