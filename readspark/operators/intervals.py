"""Interval merging, coverage depth, neighbour lookups and overlap joins, with bounded work per task.

Intervals are half-open rows with `start` and `end`. `keys` are the grouping columns that define a
coordinate space, such as experiment and contig. No operator sends a whole group to one task: groups
are split into bins, and rows are pre-aggregated to one per position before any window function runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.operators.skew import broadcast_or_salted_join, join_stream
from readspark.scratch import SizedDataFrame, measure

BIN_BITS = 18

_ISLAND_SUM_COLUMNS = ("n_intervals", "summed_len")
_JOIN_BITS = 10
_JOIN_BITS_STEP = 4


def _bin_range_sql(bits, start: str = "start", end: str = "end") -> str:
    return f"sequence(shiftright({start}, {bits}), shiftright({end} - 1, {bits}))"


def _split_at_bin_boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return intervals.selectExpr(
        *keys, "start", "end", f"explode({_bin_range_sql(BIN_BITS)}) AS _bin"
    ).selectExpr(
        *keys,
        "_bin",
        f"_bin = shiftright(start, {BIN_BITS}) AS _is_first",
        f"greatest(start, shiftleft(_bin, {BIN_BITS})) AS start",
        f"least(end, shiftleft(_bin + 1, {BIN_BITS})) AS end",
    )


def _merge_in_bins(
    binned: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)}, _bin ORDER BY start"
    max_previous_end = (
        f"max(end) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        binned.selectExpr(
            "*", f"if(start <= {max_previous_end}, NULL, start) AS _opens"
        )
        .selectExpr(
            *keys, "_bin", "end", *sum_cols, f"max(_opens) OVER ({window}) AS _run"
        )
        .groupBy(*keys, "_bin", "_run")
        .agg(
            expr("max(end) AS end"),
            *[expr(f"sum({name}) AS {name}") for name in sum_cols],
        )
        .withColumnRenamed("_run", "start")
    )


def _merge_across_bins(
    runs: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Merge runs across bins. Only runs that touch a bin boundary, at most two per bin, are regrouped."""
    at_boundary = f"pmod(start, {1 << BIN_BITS}) = 0 OR pmod(end, {1 << BIN_BITS}) = 0"
    rebinned = runs.withColumn("_bin", expr(f"if({at_boundary}, NULL, _bin)"))
    return _merge_in_bins(rebinned, keys, sum_cols).drop("_bin")


def _find_islands_in_bins(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    per_start = (
        _split_at_bin_boundaries(intervals, keys)
        .groupBy(*keys, "_bin", "start")
        .agg(
            expr("max(end) AS end"),
            expr("count_if(_is_first) AS n_intervals"),
            expr("sum(end - start) AS summed_len"),
        )
    )
    return _merge_in_bins(per_start, keys, _ISLAND_SUM_COLUMNS)


def compute_disjoint_cover(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint intervals covering the same positions. Adjacent ones may stay unmerged to save a shuffle."""
    return _find_islands_in_bins(intervals, keys).select(*keys, "start", "end")


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals.

    Returns `keys`, `start`, `end`, and the count `n_intervals` and summed length `summed_len`
    of the intervals in each island.
    """
    return _merge_across_bins(
        _find_islands_in_bins(intervals, keys), keys, _ISLAND_SUM_COLUMNS
    )


def compute_depth_steps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return disjoint intervals of constant, positive `depth`. Adjacent ones may have equal depth."""
    window = f"PARTITION BY {', '.join(keys)}, _bin ORDER BY start"
    return (
        _split_at_bin_boundaries(intervals, keys)
        .selectExpr(*keys, "_bin", "stack(2, start, 1, end, -1) AS (start, _change)")
        .groupBy(*keys, "_bin", "start")
        .agg(expr("sum(_change) AS _change"))
        .filter("_change != 0")
        .selectExpr(
            *keys,
            "start",
            f"lead(start) OVER ({window}) AS end",
            f"sum(_change) OVER ({window}) AS depth",
        )
        .filter("depth > 0")
    )


def compute_depth_runs(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximal runs of constant, positive `depth`."""
    steps = compute_depth_steps(intervals, keys).selectExpr(
        "*", f"shiftright(start, {BIN_BITS}) AS _bin"
    )
    return _merge_across_bins(steps, [*keys, "depth"], [])


def with_previous_interval(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `previous` to disjoint intervals, keeping only those with a predecessor within `max_gap` positions.

    `previous` is a struct of the predecessor's `start`, `end` and `extra_cols`. Each interval is
    replicated to the bin of its start and to every bin where a successor within `max_gap` can start.
    """
    bits = max(BIN_BITS, max_gap.bit_length() + 2)
    start_bin = f"shiftright(start, {bits})"
    candidate_bins = f"array({start_bin}, shiftright(end, {bits}), shiftright(end + {max_gap}, {bits}))"
    window = f"PARTITION BY {', '.join(keys)}, _bin ORDER BY start"
    previous = f"lag(struct({', '.join(['start', 'end', *extra_cols])})) OVER ({window}) AS previous"
    return (
        intervals.selectExpr("*", f"explode(array_distinct({candidate_bins})) AS _bin")
        .selectExpr("*", previous)
        .filter(f"_bin = {start_bin} AND start - previous.end <= {max_gap}")
        .drop("_bin")
    )


def index_intervals(targets: DataFrame) -> SizedDataFrame:
    """Build a bin index for `overlap_join`. Longer intervals use wider bins to limit row replication."""
    excess_bits = f"greatest(log2(end - start) - {_JOIN_BITS + _JOIN_BITS_STEP}, 0)"
    bits = f"int({_JOIN_BITS} + {_JOIN_BITS_STEP} * ceil({excess_bits} / {_JOIN_BITS_STEP})) AS _bits"
    binned = (
        targets.selectExpr("*", bits)
        .selectExpr("*", f"explode({_bin_range_sql('_bits')}) AS _bin")
        .withColumnsRenamed({"start": "target_start", "end": "target_end"})
    )
    return measure(binned, widths="collect_set(_bits)")


def get_indexed_intervals(index: SizedDataFrame) -> DataFrame:
    """Recover the original intervals from an index."""
    first_bins = index.rows.filter("_bin = shiftright(target_start, _bits)").drop(
        "_bits", "_bin"
    )
    return first_bins.withColumnsRenamed({"target_start": "start", "target_end": "end"})


def overlap_join(
    probes: DataFrame, index: SizedDataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each probe to every indexed interval it overlaps, using an equi-join on bins.

    Adds the target's columns, `target_start`, `target_end` and `shared_len`. A pair matches in
    every bin it shares and is deduplicated by keeping the first. `probes` may be a streaming DataFrame.
    """
    widths = ", ".join(map(str, sorted(index.facts["widths"]) or [_JOIN_BITS]))
    overlap_start = "greatest(start, target_start)"
    join_keys = [*keys, "_bits", "_bin"]
    binned = probes.selectExpr("*", f"explode(array({widths})) AS _bits")
    binned = binned.selectExpr("*", f"explode({_bin_range_sql('_bits')}) AS _bin")
    joined = (
        join_stream(binned, index, join_keys)
        if probes.isStreaming
        else broadcast_or_salted_join(binned, index, join_keys)
    )
    return (
        joined.selectExpr(
            "*", f"least(end, target_end) - {overlap_start} AS shared_len"
        )
        .filter(f"shared_len > 0 AND _bin = shiftright({overlap_start}, _bits)")
        .drop("_bits", "_bin")
    )


def _split_into_dyadic_ranges(intervals: DataFrame) -> DataFrame:
    """Decompose each interval into a minimal set of dyadic ranges (aligned, of length 2 ** `_level`)."""
    return (
        intervals.selectExpr(
            "*", "explode(sequence(0, length(bin(end - start)) - 1)) AS _level"
        )
        .selectExpr(
            "*",
            "shiftright(start - 1, _level) + 1 AS _from",
            "shiftright(end, _level) AS _to",
        )
        .filter("_from < _to")
        .selectExpr("*", "stack(2, _from, _from, _to, _to - 1) AS (_edge, _range)")
        .filter("(_edge & 1) = 1")
        .drop("_from", "_to", "_edge")
    )


def _explode_enclosing_ranges(
    df: DataFrame, position_col: str, max_length: int | None
) -> DataFrame:
    """Explode each row into one row per level in use, with the dyadic range that contains its position."""
    max_level = (max_length or 1).bit_length() - 1
    per_level = df.selectExpr("*", f"explode(sequence(0, {max_level})) AS _level")
    return per_level.selectExpr("*", f"shiftright({position_col}, _level) AS _range")


def _join_range_aggregates(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    agg_func: str,
    value_col: str,
) -> DataFrame:
    join_keys = [*keys, "_level", "_range"]
    aggregates = measure(
        targets.groupBy(*join_keys).agg(expr(f"{agg_func}({value_col}) AS _best"))
    )
    return probes.join(aggregates.lookup, join_keys).drop("_level", "_range")


def with_min_covering_value(
    points: DataFrame,
    position_col: str,
    ranges: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add to each distinct row of `points` the minimum `value_col` among the ranges that contain it.

    Points outside every range are dropped. Ranges are pre-aggregated to one value per dyadic range
    before the join, so the cost stays near-linear regardless of their nesting depth or length.
    """
    ranges = measure(ranges.filter("start < end"), longest="max(end - start)")
    probes = _explode_enclosing_ranges(points, position_col, ranges.facts["longest"])
    joined = _join_range_aggregates(
        probes, _split_into_dyadic_ranges(ranges.rows), keys, "min", value_col
    )
    return joined.groupBy(*points.columns).agg(expr(f"min(_best) AS {value_col}"))


def with_max_overlapping_value(
    intervals: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the maximum `value_col` among the distinct intervals that overlap each one.

    When two intervals overlap, one contains the other's start. Both cases are looked up through
    dyadic ranges, so the overlapping pairs are never materialized.
    """
    materialized = measure(intervals, longest="max(end - start)")
    dyadic_ranges = _split_into_dyadic_ranges(materialized.rows)
    start_ranges = _explode_enclosing_ranges(
        materialized.rows, "start", materialized.facts["longest"]
    )

    def union_cases(first: DataFrame, second: DataFrame) -> DataFrame:
        return first.selectExpr("*", "1 AS _case").unionByName(
            second.selectExpr("*", "2 AS _case")
        )

    joined = _join_range_aggregates(
        union_cases(start_ranges, dyadic_ranges),
        union_cases(dyadic_ranges, start_ranges),
        [*keys, "_case"],
        "max",
        value_col,
    )
    return joined.groupBy(*intervals.columns).agg(expr(f"max(_best) AS {output_col}"))
