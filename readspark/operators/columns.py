"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def evaluate_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add SQL expressions as columns that are evaluated exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it, including
    lambda bodies, where it is re-evaluated for each array element. Generator output is never inlined,
    so the expressions are wrapped in a single-row generator.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row of a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return arrow_udf(apply, return_type)
