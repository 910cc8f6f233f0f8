"""Hamming-distance self-join using a hierarchical index in Gray code order (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share most of their leading bits. Each node of a
tree built on that order stores a `mask` of the bits common to all its fingerprints and the
`pattern` of those bits. The distance between two nodes can only grow further down the tree, so a
node pair and its subtrees are pruned as soon as it exceeds the bound.

Pruning is most effective on the leading bits. The 64 bits are therefore split into enough fields
that near-duplicates differ by at most one bit in some field, and one tree is built per field, with
that field rotated to the front. Levels above the pages are traversed with Spark joins, and each
pair of pages is traversed within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.errors import OptionError
from readspark.llm.batches import Batches
from readspark.operators.components import union_sets
from readspark.operators.numbering import number_rows
from readspark.scratch import SizedDataFrame, materialize

PAGE_SIZE = 8192

_FAN_OUT = 64
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class _HammingBound:
    """Pruning bound for a node pair: at most `max_distance` differing bits, and at most one in the leading field."""

    max_distance: int

    @property
    def n_fields(self) -> int:
        return self.max_distance // 2 + 1

    @property
    def field_bits(self) -> int:
        return 64 // self.n_fields

    def allows(self, diff_bits: np.ndarray) -> np.ndarray:
        leading_bits = diff_bits >> np.uint64(64 - self.field_bits)
        return (np.bitwise_count(leading_bits) <= 1) & (
            np.bitwise_count(diff_bits) <= self.max_distance
        )

    def allows_sql(self, diff_expr: str) -> str:
        leading_expr = f"shiftrightunsigned({diff_expr}, {64 - self.field_bits})"
        return f"bit_count({leading_expr}) <= 1 AND bit_count({diff_expr}) <= {self.max_distance}"


def find_near_duplicate_edges(
    fingerprints: SizedDataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between the distinct fingerprints that connect all pairs within `max_distance`.

    The search is exact, so the connected components match those of an all-pairs comparison. Each
    task only links a fingerprint to the smallest one in its local component, so the number of
    edges for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance < 32 or page_size < 1:
        raise OptionError(
            "the distance must be 0 to 31 bits, and a page must hold a fingerprint"
        )
    reach = _HammingBound(max_distance)
    pages = materialize(_pages(fingerprints.rows, reach, page_size))
    pairs = _find_candidate_page_pairs(
        pages, -(-fingerprints.n_rows // page_size), reach
    )
    return _join_both_sides(pairs, pages, "entries").mapInArrow(
        partial(_find_page_edges, reach), "a long, b long"
    )


def _pages(fingerprints: DataFrame, reach: _HammingBound, page_size: int) -> DataFrame:
    rotations_expr = f"explode(sequence(0, {(reach.n_fields - 1) * reach.field_bits}, {reach.field_bits})) AS turn"
    rotated_expr = (
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    entries = fingerprints.selectExpr("fingerprint", rotations_expr).selectExpr(
        "*", f"{rotated_expr} AS code", f"{rotated_expr} AS rank"
    )
    for shift in (1, 2, 4, 8, 16, 32):
        entries = entries.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    unsigned_order = entries.withColumn("rank", expr("rank ^ shiftleft(1L, 63)"))
    return (
        number_rows(unsigned_order, ["turn"], ["rank"], "place")
        .groupBy("turn", expr(f"(place - 1) div {page_size} AS node"))
        .agg(
            expr("~(bit_and(code) ^ bit_or(code)) AS mask"),
            expr("bit_and(code) AS pattern"),
            expr(
                "sort_array(collect_list(struct(place, fingerprint))).fingerprint AS entries"
            ),
        )
    )


def _find_candidate_page_pairs(
    pages: DataFrame, n_pages: int, reach: _HammingBound
) -> DataFrame:
    levels, nodes = [], pages
    while _FAN_OUT ** len(levels) < n_pages:
        nodes = nodes.groupBy("turn", expr(f"node div {_FAN_OUT} AS parent")).agg(
            expr("collect_list(struct(node, mask, pattern)) AS children"),
            expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"),
            expr("bit_and(pattern) AS pattern"),
        )
        nodes = nodes.withColumnRenamed("parent", "node")
        levels.append(nodes)
    pairs = nodes.selectExpr("turn", "node AS a", "node AS b")
    for level in reversed(levels):
        pairs = (
            _join_both_sides(pairs, level, "children")
            .selectExpr("turn", "explode(of_a) AS a", "of_b")
            .selectExpr("turn", "a", "explode(of_b) AS b")
            .filter(
                f"a.node <= b.node AND {reach.allows_sql('(a.pattern ^ b.pattern) & a.mask & b.mask')}"
            )
            .selectExpr("turn", "a.node AS a", "b.node AS b")
        )
    return pairs


def _join_both_sides(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in "ab":
        side_df = nodes.selectExpr("turn", f"node AS {side}", f"{column} AS of_{side}")
        pairs = pairs.join(side_df.hint("merge"), ["turn", side])
    return pairs


def _find_page_edges(reach: _HammingBound, batches: Batches) -> Batches:
    for batch in batches:
        for rotation, *page_pair in zip(
            batch["turn"].to_pylist(), batch["of_a"], batch["of_b"]
        ):
            pages = [page.values.to_numpy() for page in page_pair]
            fingerprints, vertex_ids = np.unique(
                np.concatenate(pages), return_inverse=True
            )
            roots = np.arange(len(fingerprints))
            for a, b in _find_leaf_pairs(
                reach,
                *[_build_tree(page, rotation, max(map(len, pages))) for page in pages],
            ):
                union_sets(roots, vertex_ids[a], vertex_ids[len(pages[0]) + b])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
            )


def _build_tree(
    page: np.ndarray, rotation: int, capacity: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a binary tree over a page and return the masks and patterns of each level, leaves first."""
    bits = page.view(np.uint64)
    pattern = bits << np.uint64(rotation) | bits >> np.uint64(-rotation % 64)
    mask = ~np.zeros_like(pattern)
    levels = [(mask, pattern)]
    for _ in range((capacity - 1).bit_length()):
        left = np.arange(0, len(mask), 2)
        right = np.minimum(left + 1, len(mask) - 1)
        mask = mask[left] & mask[right] & ~(pattern[left] ^ pattern[right])
        pattern = pattern[left]
        levels.append((mask, pattern))
    return levels


def _find_leaf_pairs(
    reach: _HammingBound, tree_a: list, tree_b: list
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf pairs within the Hamming bound, traversing depth-first to limit memory use."""
    stack = [(len(tree_a) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        (mask_a, pattern_a), (mask_b, pattern_b) = tree_a[level], tree_b[level]
        exists = (a < len(mask_a)) & (b < len(mask_b))
        a, b = a[exists], b[exists]
        within_bound = reach.allows(
            (pattern_a[a] ^ pattern_b[b]) & mask_a[a] & mask_b[b]
        )
        a, b = a[within_bound], b[within_bound]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            children = 2 * a[chunk, None] + [0, 0, 1, 1], 2 * b[chunk, None] + [
                0,
                1,
                0,
                1,
            ]
            stack.append((level - 1, children[0].ravel(), children[1].ravel()))
