"""Connected components of similar sets that share an LSH bucket, without enumerating each bucket's pairs.

1. Each bucket member is compared with the bucket's *leader*, its most central member. This resolves
   a near-duplicate cluster of any size with a few comparisons per member.
2. A bucket is *unresolved* if its other members span multiple components. A set is pruned from all unresolved
   buckets if too few of its shingles occur in other components, as with texts that only share a passage.
3. The remaining sets are partitioned into pages of bounded size. Each set is replicated to the pages where its
   buckets contain another component and compared as a bitset. Only edges that merge components are returned.

Bucket sizes are not capped, so the result equals that of an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.llm.batches import Batches, map_sorted_groups
from readspark.operators.components import components, union_sets
from readspark.operators.numbering import with_running_sum
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import SizedDataFrame, ScratchTables

SHINGLES_PER_PAGE = 1 << 18

_MAX_SETS_PER_PAGE = 1 << 11
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class JaccardSearch:
    """Cluster sets with a Jaccard similarity of at least `min_percent`, in pages of about `page_shingles` shingles."""

    bench: ScratchTables
    min_percent: int
    page_shingles: int = SHINGLES_PER_PAGE

    def components(
        self, nodes: DataFrame, load_sets: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the `root` of each connected non-root `node`. `nodes` has `n_shingles` and bucket keys in `bands`.

        `load_sets` must return `node`, `bands` and `shingles` for the nodes passed to it.
        """
        members = self._members(nodes)
        sets = self.bench.measure("sets", load_sets(members.select("node").distinct()))
        followers = self._followers(members)
        roots = self.bench.measure(
            "roots", components(self._links_to_leaders(followers, sets))
        )

        with_roots = broadcast_or_salted_join(followers, roots, ["node"], "left")
        unresolved = self._open(
            with_roots.selectExpr(
                "bucket", "node", "n_shingles", "coalesce(root, node) AS component"
            )
        )
        if unresolved.n_rows:
            candidates = self._hopeful(unresolved.rows, sets)
            unresolved = self._open(
                unresolved.rows.join(candidates.lookup, "node", "left_semi")
            )
        if not unresolved.n_rows:
            return roots.rows
        replicated_sets = broadcast_or_salted_join(
            self._visits(unresolved.rows), sets, ["node"]
        )
        find_edges = partial(_find_cross_page_edges, self.min_percent)
        edges = self.bench.measure(
            "links",
            map_sorted_groups(
                replicated_sets, ["low", "high"], [], find_edges, "a long, b long"
            ),
        )
        return components(edges.rows.union(roots.rows)) if edges.n_rows else roots.rows

    def _members(self, nodes: DataFrame) -> DataFrame:
        """Return the members of non-singleton buckets, with their `bucket_size`."""
        postings = nodes.selectExpr("node", "n_shingles", "explode(bands) AS bucket")
        buckets = (
            postings.groupBy("bucket")
            .agg(expr("count(*) AS bucket_size"))
            .filter("bucket_size > 1")
        )
        return self.bench.store(
            "members",
            broadcast_or_salted_join(
                postings, self.bench.measure("buckets", buckets), ["bucket"]
            ),
        )

    def _followers(self, members: DataFrame) -> DataFrame:
        """Return all members except each bucket's `leader`, the node with the largest total size across its buckets."""
        with_centrality = members.selectExpr(
            "*", "sum(bucket_size) OVER (PARTITION BY node) AS company"
        )
        leaders = with_centrality.groupBy("bucket").agg(
            expr("max(struct(company, node, n_shingles)) AS best")
        )
        leaders = leaders.selectExpr(
            "bucket", "best.node AS leader", "best.n_shingles AS n_leading"
        )
        return broadcast_or_salted_join(
            members, self.bench.measure("leaders", leaders), ["bucket"]
        ).filter("node != leader")

    def _links_to_leaders(
        self, followers: DataFrame, sets: SizedDataFrame
    ) -> DataFrame:
        size_filter = f"100 * least(n_shingles, n_leading) >= {self.min_percent} * greatest(n_shingles, n_leading)"
        pairs = self.bench.store(
            "pairs", followers.filter(size_filter).select("node", "leader").distinct()
        )
        leader_sets = sets.bounding(
            sets.rows.selectExpr("node AS leader", "shingles AS leading")
        )
        verified_pairs = (
            broadcast_or_salted_join(pairs, leader_sets, ["leader"])
            .join(sets.lookup, "node")
            .withColumn(
                "n_both", expr("bigint(size(array_intersect(shingles, leading)))")
            )
            .filter(
                f"{100 + self.min_percent} * n_both >= {self.min_percent}L * (size(shingles) + size(leading))"
            )
        )
        return self.bench.store(
            "links", verified_pairs.selectExpr("node AS a", "leader AS b")
        )

    def _open(self, members: DataFrame) -> SizedDataFrame:
        """Return the members of buckets that span multiple components, with a recomputed `bucket_size`."""
        members = members.drop("bucket_size")
        buckets = members.groupBy("bucket").agg(
            expr("count(*) AS bucket_size"),
            expr("min(component) != max(component) AS is_open"),
        )
        buckets = self.bench.measure(
            "buckets", buckets.filter("is_open").drop("is_open")
        )
        return self.bench.measure(
            "open", broadcast_or_salted_join(members, buckets, ["bucket"])
        )

    def _hopeful(self, members: DataFrame, sets: SizedDataFrame) -> SizedDataFrame:
        """Return the candidate nodes, whose overlap with all other components combined meets the threshold."""
        nodes = self.bench.measure(
            "unsettled", members.select("node", "component", "n_shingles").distinct()
        )
        shingles = sets.rows.join(nodes.lookup, "node").selectExpr(
            *nodes.rows.columns, "explode(shingles) AS shingle"
        )
        shared = shingles.groupBy("shingle").agg(
            expr("min(component) != max(component) AS is_common")
        )
        shared = self.bench.measure(
            "common", shared.filter("is_common").select("shingle")
        )
        overlaps = (
            broadcast_or_salted_join(shingles, shared, ["shingle"], "left_semi")
            .groupBy("node", "n_shingles")
            .count()
        )
        candidates = overlaps.filter(f"100 * count >= {self.min_percent} * n_shingles")
        return self.bench.measure("hopeful", candidates.select("node"))

    def _visits(self, members: DataFrame) -> DataFrame:
        """Return each `node` with its `component`, its `page`, and the page pairs (`low`, `high`) to compare it in.

        Components are assigned to pages in order of their largest bucket, so that most buckets span few pages.
        """
        largest_buckets = members.groupBy("component").agg(
            expr("max(struct(bucket_size, bucket)) AS home")
        )
        nodes = members.select("node", "component", "n_shingles").distinct()
        nodes = broadcast_or_salted_join(
            nodes, self.bench.measure("homes", largest_buckets), ["component"]
        )
        weight_sql = f"greatest(n_shingles, {self.page_shingles // _MAX_SETS_PER_PAGE})"
        with_offsets = with_running_sum(
            nodes, [], ["home", "component", "node"], weight_sql, "filled"
        )
        pages = self.bench.measure(
            "pages",
            with_offsets.selectExpr("node", f"filled div {self.page_shingles} AS page"),
        )
        paged_members = members.join(pages.lookup, "node")
        only_component_sql = "if(min(component) = max(component), min(component), NULL) AS only_component"
        bucket_pages = paged_members.groupBy("bucket", expr("page AS other")).agg(
            expr(only_component_sql)
        )
        assignments = (
            broadcast_or_salted_join(
                paged_members, self.bench.measure("holdings", bucket_pages), ["bucket"]
            )
            .filter("NOT only_component <=> component")
            .selectExpr(
                "node",
                "component",
                "page",
                "least(page, other) AS low",
                "greatest(page, other) AS high",
            )
        )
        return self.bench.store("visits", assignments.distinct())


def _build_bitsets(shingles: pa.ListArray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per shingle that occurs in multiple sets."""
    _, codes, counts = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[codes]
    word, bit = np.divmod((np.cumsum(counts > 1) - 1)[codes[is_shared]], 64)
    bitsets = np.zeros((len(shingles), word.max(initial=0) + 1), np.uint64)
    set_indices = np.repeat(
        np.arange(len(shingles)), pc.list_value_length(shingles).to_numpy()
    )
    np.bitwise_or.at(
        bitsets, (set_indices[is_shared], word), np.uint64(1) << bit.astype(np.uint64)
    )
    return bitsets


def _find_cross_page_edges(min_percent: int, batches: Batches) -> Batches:
    """Yield a spanning forest of the similarity edges between the components in one page pair."""
    sets = pa.concat_batches(batches)
    component_ids, component = np.unique(
        sets["component"].to_numpy(), return_inverse=True
    )
    page = sets["page"].to_numpy()
    low = sets["low"][0].as_py()
    high = sets["high"][0].as_py()
    left = np.flatnonzero(page == low)
    right = np.flatnonzero(page == high)
    shares_bucket = np.zeros((len(left), len(right)), bool)
    for band in sets["bands"].flatten().to_numpy().reshape(len(sets), -1).T:
        shares_bucket |= band[left, None] == band[right]
    pairs = np.flatnonzero(np.triu(shares_bucket, 1) if low == high else shares_bucket)

    bitsets = _build_bitsets(sets["shingles"])
    sizes = pc.list_value_length(sets["shingles"]).to_numpy().astype(np.int64)
    root = np.arange(len(component_ids))
    for chunk in np.array_split(
        pairs, len(pairs) * bitsets.shape[1] // _WORDS_PER_BATCH + 1
    ):
        a = left[chunk // len(right)]
        b = right[chunk % len(right)]
        is_disconnected = root[component[a]] != root[component[b]]
        a, b = a[is_disconnected], b[is_disconnected]
        intersection_size = np.bitwise_count(bitsets[a] & bitsets[b]).sum(
            axis=1, dtype=np.int64
        )
        is_similar = (100 + min_percent) * intersection_size >= min_percent * (
            sizes[a] + sizes[b]
        )
        union_sets(root, component[a[is_similar]], component[b[is_similar]])
    merged = np.flatnonzero(root != np.arange(len(root)))
    yield pa.record_batch(
        {"a": component_ids[merged], "b": component_ids[root[merged]]}
    )
