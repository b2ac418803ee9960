"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import io
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, optionally restricted to ``columns``."""
    return Counter(
        tuple(_normalize_value(row[name]) for name in columns or row)
        for row in collect_records(data)
    )


def index_by_key(df: DataFrame, key_column: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple of values for multiple columns. Keys must be unique."""
    records = collect_records(df)
    values_by_key = {
        row[key_column]: (
            tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]]
        )
        for row in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"{len(unexpected)} surplus {unexpected[:3]}, {len(missing)} missing {missing[:3]}"


def run_duckdb(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple((name, _normalize_value(field)) for name, field in value.items())
    if isinstance(value, float):
        return f"{value + 0.0:.13g}"
    return value.astimezone(UTC) if isinstance(value, datetime) else value
