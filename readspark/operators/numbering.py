"""Sorting, row numbers and running totals for groups of any size.

A window partitioned by experiment, file or contig processes each group in a single task. These operators
split each group into bounded runs and pass only one summary row per run through such a window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from readspark.scratch import materialize, measure

BLOCK_BITS = 18


def salted_sort(
    rows: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally, spreading skewed keys over multiple partitions.

    Ties are salted with the source partition ID, which is stable across task retries.
    """
    salted = rows.withColumn("_origin", spark_partition_id())
    partition_args = [] if num_partitions is None else [num_partitions]
    range_partitioned = salted.repartitionByRange(*partition_args, *order_by, "_origin")
    return range_partitioned.drop("_origin").sortWithinPartitions(*order_by)


def number_presorted_rows(
    rows: DataFrame,
    run_keys: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    derived_exprs: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 in their existing order, without sorting them again.

    Rows with the same `run_keys` form a run and must be contiguous within one partition. Numbering
    continues across runs with the same `keys`, ordered by `order_by`. Both may refer to columns from
    `derived_exprs`: SQL expressions over `run_keys` that are evaluated once per run and added to the result.
    """
    materialized = materialize(rows.withColumn("_row", monotonically_increasing_id()))
    cumulative_count = F.sum("_n").over(Window.partitionBy(*keys).orderBy(*order_by))
    run_offsets = (
        materialized.groupBy(*run_keys)
        .agg(expr("count(*) AS _n"), expr("max(_row) AS _last"))
        .selectExpr("*", *derived_exprs)
        .withColumn("_shift", cumulative_count - col("_last"))
        .drop("_n", "_last")
    )
    with_offsets = materialized.join(measure(run_offsets).lookup, list(run_keys))
    return with_offsets.selectExpr("*", f"_row + _shift AS {output_col}").drop(
        "_row", "_shift"
    )


def number_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a consecutive 1-based row number within each group, ordered by `order_by`."""
    sorted_rows = salted_sort(rows, [*keys, *order_by]).withColumn(
        "_range", spark_partition_id()
    )
    return number_presorted_rows(
        sorted_rows, [*keys, "_range"], keys, ["_range"], output_col
    ).select(*rows.columns, output_col)


def with_running_totals(
    rows: DataFrame, keys: Sequence[str], position_col: str, **totals: tuple[str, str]
) -> DataFrame:
    """Add running aggregates ordered by the integer `position_col`, which should have few ties per group.

    Each total is `name=(function, expression)` with function `sum`, `min` or `max`. It covers
    the rows of the group up to and including the current row's position.
    """
    block_keys = [*keys, "_block"]
    blocked_rows = rows.selectExpr(
        "*", f"shiftright({position_col}, {BLOCK_BITS}) AS _block"
    )
    block_totals = blocked_rows.groupBy(*block_keys).agg(
        *[
            expr(f"{function}({value}) AS {name}")
            for name, (function, value) in totals.items()
        ]
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_blocks_window = f"{partition_clause} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    within_block_window = (
        f"PARTITION BY {', '.join(block_keys)} ORDER BY {position_col}"
    )
    merge_templates = {
        "sum": "{} + coalesce({}, 0)",
        "min": "least({}, {})",
        "max": "greatest({}, {})",
    }
    prefix_exprs, result_exprs = [], []
    for name, (function, value) in totals.items():
        prefix_exprs.append(
            f"{function}({name}) OVER ({preceding_blocks_window}) AS _before_{name}"
        )
        local_total = f"{function}({value}) OVER ({within_block_window})"
        result_exprs.append(
            f"{merge_templates[function].format(local_total, f'_before_{name}')} AS {name}"
        )
    prefix_totals = block_totals.selectExpr(*block_keys, *prefix_exprs).hint(
        "shuffle_hash"
    )
    return blocked_rows.join(prefix_totals, block_keys).select(
        *rows.columns, *map(expr, result_exprs)
    )


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `weight` within each group, for an arbitrary sort order."""
    sorted_rows = salted_sort(rows, [*keys, *order_by]).withColumn(
        "_row", monotonically_increasing_id()
    )
    return with_running_totals(
        materialize(sorted_rows), keys, "_row", **{output_col: ("sum", weight)}
    ).drop("_row")
