"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import measure, workbench

# A task with more edges can contract more of the graph, so partitions are coalesced up to this size.
_NODES_PER_TASK = 300_000
_BATCHES_PER_CONTRACTION = 32


def components(edges: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to its `root`, the smallest node in its component.

    Roots themselves get no row, and each group of `group_keys` is a separate graph. Every iteration
    contracts bounded batches of edges into stars, applies pointer jumping, and groups the edges by
    node, which at least halves path lengths. Edges are grouped by their child node only, so the
    root of a giant component never becomes a hot key in an aggregation.
    """
    node_keys = [*group_keys, "node"]
    adjacency = edges.where("a != b").selectExpr(
        *group_keys, "greatest(a, b) AS node", "array(least(a, b)) AS roots"
    )
    schema = adjacency.selectExpr(*node_keys, "node AS root").schema.toNullable()
    with workbench(edges.sparkSession) as scratch:
        while True:
            stars = scratch.measure(
                "stars", adjacency.mapInArrow(_contract_edges, schema)
            )
            min_roots = (
                stars.rows.groupBy(*node_keys)
                .agg(F.min("root").alias("onward"))
                .withColumnRenamed("node", "root")
            )
            node_roots = measure(
                broadcast_or_salted_join(
                    stars.rows, stars.bounding(min_roots), [*group_keys, "root"], "left"
                )
                .groupBy(*node_keys)
                .agg(
                    expr("collect_set(coalesce(onward, root)) AS roots"),
                    expr("count(onward) AS n_moved"),
                ),
                n_unsettled="count_if(n_moved > 0 OR size(roots) > 1)",
            )
            if not node_roots.facts["n_unsettled"]:
                return node_roots.rows.selectExpr(*node_keys, "roots[0] AS root")
            adjacency = node_roots.rows.select(*node_keys, "roots").coalesce(
                -(-node_roots.n_rows // _NODES_PER_TASK)
            )


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in `a` and `b` in place. `roots` maps each element to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        adjacency = pa.concat_batches(batch_group)
        sources = adjacency.drop_columns("roots").take(
            pc.list_parent_indices(adjacency["roots"])
        )
        targets = [*sources.columns[:-1], adjacency["roots"].flatten()]
        endpoints = pa.record_batch(
            [pa.concat_arrays(pair) for pair in zip(sources.columns, targets)],
            sources.column_names,
        )
        node_ids = (
            endpoints.to_pandas()
            .groupby(endpoints.column_names, dropna=False)
            .ngroup()
            .to_numpy()
        )
        first_indices = np.unique(node_ids, return_index=True)[1]
        roots = np.arange(len(first_indices))
        union_sets(roots, *node_ids.reshape(2, -1))
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield endpoints.take(first_indices[non_roots]).append_column(
            "root", endpoints["node"].take(first_indices[roots[non_roots]])
        )
