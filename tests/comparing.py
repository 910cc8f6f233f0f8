"""Helpers for comparing results regardless of row order and running DuckDB queries on a directory of tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from readspark.sources.tables import SCHEMAS, table_path


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_rows(df: DataFrame) -> list[tuple]:
    return arrow_to_rows(df.toArrow())


def run_duckdb_query(
    data_dir: str, sql: str, columns: Sequence[str] | None = None
) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if Path(table_path(data_dir, name)).exists():
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
                )
        result = conn.sql(sql)
        assert columns is None or list(result.columns) == list(columns)
        return result.fetchall()


def _order(value):
    if isinstance(value, (list, tuple)):
        non_float_keys = [_order(item) for item in value if not isinstance(item, float)]
        return 1, non_float_keys, [item for item in value if isinstance(item, float)]
    return (0,) if value is None else (1, type(value).__name__, value)


def _is_close(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_order
    )
    expected = sorted(expected, key=_order)
    count_message = f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{count_message}; first difference: {actual_row} instead of {expected_row}"
    assert len(actual) == len(expected), count_message
