"""Prefix trie over conversation turns, with the token savings from prefix sharing.

Conversations are sorted as paths of turn digests and range-partitioned into shards of bounded size. Each
shard encodes its part of the trie as balanced parentheses and computes node statistics from that encoding.
Shards overlap only along a single boundary path (the *spine*), so only spine nodes need to be merged.

A node's key is the XOR of its turns' digests, each salted with its depth. This allows a very long
conversation to be split into *tiers* of bounded depth. Each tier's path starts with its *stem*: the
key of the node it attaches to.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, length, lit, struct

from readspark.errors import OptionError
from readspark.llm.batches import Batches, concat_ranges, map_sorted_groups
from readspark.llm.parentheses import BalancedParentheses
from readspark.operators.columns import evaluate_once
from readspark.operators.numbering import number_rows, with_running_sum
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import ScratchTables, materialize, measure, workbench

_ROLE, _TEXT = (f"coalesce(string({name}), '')" for name in ("role", "text"))
_KEY_HALVES = ("high", "low")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes` has one row per distinct conversation prefix, and `endings` maps each `conv_id` to its last `node`.

    Each node has a key (`node`), a `parent` and a `depth`. `n_convs` counts the conversations with that prefix,
    `conv_id` is their minimum id, and `parent_conv_id` is the same for the parent. `n_children` counts direct
    children. `n_leaves` and `saved_tokens` count the subtree's leaves and the tokens saved by deduplicating it.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    n_tokens: Column | None = None,
    shard_turns: int = 1 << 16,
    tier_turns: int = 1 << 10,
) -> PrefixTrie:
    """Build a prefix trie from `turns`, which has the columns `conv_id`, `turn`, `role` and `text`.

    `conversations` may supply additional `conv_id`s; those without turns end at the root. `n_tokens` is a
    turn's size and must depend only on its role and text. It defaults to the text length in code points.

    A null role or text is treated as empty, a null size as 0, and a null turn sorts first. Rows with a null
    `conv_id` form one conversation, whose id is used for a node only if no other shares it. Ties on `turn` are
    broken by role, then by text digest, and duplicate rows count as separate turns. Texts and conversations
    are never truncated. Other columns are ignored, and input with no conversations produces no rows.
    """
    if min(shard_turns, tier_turns) < 1:
        raise OptionError("shards and tiers need at least one turn")
    n_tokens = length("text") if n_tokens is None else n_tokens
    with workbench(turns.sparkSession) as scratch:
        paths = materialize(_build_paths(turns, conversations, n_tokens, tier_turns))
        sharded = _sort_paths(scratch, paths).withColumn(
            "shard", expr(f"start div {shard_turns}")
        )
        id_type = paths.schema["conv_id"].dataType.simpleString()
        key_type = "struct<high: long, low: long>"
        schema = f"""node {key_type}, parent {key_type}, depth long, conv_id {id_type}, parent_conv_id {id_type},
            {', '.join(f'{name} long' for name in _SUM_COLUMNS)}, on_spine boolean"""
        shard_nodes = materialize(
            map_sorted_groups(
                sharded,
                ["shard"],
                ["start"],
                partial(_build_shard_nodes, tier_turns),
                schema,
            )
        )
    return PrefixTrie(
        _merge_spine_nodes(shard_nodes),
        paths.filter("is_last").selectExpr("conv_id", "tip AS node"),
    )


def deduplicate_turns(turns: DataFrame, trie: PrefixTrie) -> DataFrame:
    """Deduplicate `turns` to one row per trie node, with `node`, `parent`, `depth`, `n_convs`, `role` and `text`.

    Roles and texts are lossless: rebuild a conversation by following parents from its node in `trie.endings`. The root
    has no row. Each node joins only to its minimum `conv_id`, so common prefixes don't become hot keys. Nulls, ties,
    duplicate rows, long texts and other columns are handled as in `build_prefix_trie`. Empty input produces no rows.
    """
    texts = _add_turn_depth(turns, expr(f"{_TEXT} AS text"))
    nodes = trie.nodes.withColumn("conversation", struct("conv_id"))
    with_texts = nodes.join(texts.hint("merge"), ["conversation", "depth"])
    return with_texts.select("node", "parent", "depth", "n_convs", "role", "text")


def _add_turn_depth(turns: DataFrame, extra_column: Column) -> DataFrame:
    """Return each turn's `depth` within its `conversation`, along with its `role`, `digest` and the extra column."""
    hashed_turns = turns.select(
        struct("conv_id").alias("conversation"),
        "turn",
        expr(f"{_ROLE} AS role"),
        expr(f"unhex(md5(concat(length({_ROLE}), ':', {_ROLE}, {_TEXT}))) AS digest"),
        extra_column,
    )
    return number_rows(
        hashed_turns, ["conversation"], ["turn", "role", "digest"], "depth"
    )


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, n_tokens: Column, tier_turns: int
) -> DataFrame:
    """Build one `path` per conversation and `tier`, with its last node's key as `tip`. Text is dropped before any shuffle."""
    salted_hashes = ", ".join(
        f"xxhash64('{half}', depth, digest) AS {half}" for half in _KEY_HALVES
    )
    steps = _add_turn_depth(
        turns, coalesce(n_tokens.cast("long"), lit(0)).alias("n_tokens")
    ).selectExpr(
        "conversation.conv_id",
        f"(depth - 1) div {tier_turns} AS tier",
        "depth",
        f"struct({salted_hashes}, n_tokens) AS step",
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.selectExpr("conv_id", "0L AS tier"), allowMissingColumns=True
        )

    tier_window = "OVER (PARTITION BY conv_id ORDER BY tier)"
    tip_key = ", ".join(
        f"bit_xor({half}) {tier_window} AS {half}" for half in _KEY_HALVES
    )
    stem_key = ", ".join(f"tip.{half} ^ {half} AS {half}" for half in _KEY_HALVES)
    return (
        steps.groupBy("conv_id", "tier")
        .agg(
            expr(
                "sort_array(collect_list(struct(depth, step)) FILTER (WHERE depth > 0)).step AS steps"
            ),
            *[
                expr(f"coalesce(bit_xor(step.{half}), 0) AS {half}")
                for half in _KEY_HALVES
            ],
        )
        .selectExpr(
            "*",
            f"struct({tip_key}) AS tip",
            f"lead(tier) {tier_window} IS NULL AS is_last",
        )
        .withColumn(
            "path", expr(f"array_prepend(steps, struct({stem_key}, 0L AS n_tokens))")
        )
        .select("conv_id", "tier", "tip", "is_last", "path")
    )


def _sort_paths(scratch: ScratchTables, paths: DataFrame) -> DataFrame:
    """Sort the paths, adding a cumulative `start` offset and `n_shared`, the common prefix length with the previous path.

    A path that `forks` from the previous one adds a leaf, and the tokens in its shared prefix count as saved.
    A conversation's leaves and savings in deeper tiers are rolled up as `forks_below` and `saved_below`.
    """
    with_offsets = with_running_sum(
        paths.select("conv_id", "tier", "path"),
        [],
        ["path", "conv_id"],
        "size(path)",
        "stop",
    )
    with_offsets = scratch.store(
        "laid", with_offsets.withColumn("start", expr("stop - size(path)"))
    )
    first_mismatch = "array_position(array_append(zip_with(path, previous, (_a, _b) -> _a <=> _b), false), false)"
    compared = (
        with_offsets.join(
            with_offsets.selectExpr("stop AS start", "path AS previous").hint("merge"),
            "start",
            "left",
        )
        .transform(evaluate_once, n_shared=f"coalesce({first_mismatch} - 1, 0)")
        .withColumn("forks", expr("n_shared > 0 AND n_shared < size(previous)"))
        .drop("previous", "stop")
    )
    compared = scratch.store("compared", compared)
    saved_tokens = "aggregate(slice(path, 1, int(n_shared)), 0L, (_sum, _step) -> _sum + _step.n_tokens)"
    bottom_up_window = "OVER (PARTITION BY conv_id ORDER BY tier DESC)"
    deeper_tier_totals = compared.filter("tier > 0").selectExpr(
        "struct(conv_id, tier - 1 AS tier) AS above",
        f"sum(int(forks)) {bottom_up_window} AS forks_below",
        f"sum({saved_tokens}) {bottom_up_window} AS saved_below",
    )
    keyed = compared.withColumn("above", struct("conv_id", "tier"))
    with_totals = keyed.join(
        scratch.measure("below", deeper_tier_totals).lookup, "above", "left"
    ).drop("above")
    return with_totals.fillna(0, ["forks_below", "saved_below"])


def _range_sums(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    prefix_sums = np.cumulative_sum(values, include_initial=True)
    return prefix_sums[stops] - prefix_sums[starts]


def _range_min_ids(ids: pa.Array, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    order = pc.sort_indices(ids).to_numpy()
    ranks = np.r_[np.argsort(order), 0]
    return ids.take(
        order[np.minimum.reduceat(ranks, np.c_[starts, stops].ravel())[::2]]
    )


def _build_shard_nodes(tier_turns: int, batches: Batches) -> Batches:
    """Build one shard's nodes. Nodes marked `on_spine` hold partial counts: only what this shard adds to earlier shards."""
    paths = pa.concat_batches(batches)
    steps = paths["path"].flatten()
    lengths = pc.list_value_length(paths["path"]).to_numpy().astype(np.int64)
    n_inherited = paths["n_shared"][0].as_py()
    n_shared = np.r_[0, paths["n_shared"].to_numpy()[1:], 0]
    n_opened = lengths - n_shared[:-1]
    n_closed = lengths - n_shared[1:]
    bits = np.repeat(
        np.tile([True, False], len(paths)), np.c_[n_opened, n_closed].ravel()
    )
    tree = BalancedParentheses(bits)

    # Nodes are numbered in preorder, so each subtree maps to a contiguous range of nodes and of paths.
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    subtree_ranges = np.arange(len(opens)), tree.rank_open(closes)
    n_paths_before = np.cumulative_sum(
        np.bincount(np.cumsum(n_opened) - 1), include_initial=True
    )
    path_ranges = n_paths_before[subtree_ranges[0]], n_paths_before[subtree_ranges[1]]

    first_path_idx = np.repeat(np.arange(len(paths)), n_opened)
    level = n_shared[first_path_idx] + concat_ranges(n_opened)
    tier = paths["tier"].to_numpy()[first_path_idx]
    path_start = (np.cumsum(lengths) - lengths)[first_path_idx]
    is_new = subtree_ranges[0] >= n_inherited
    is_stem = level == 0
    parent = np.zeros_like(opens)
    parent[~is_stem] = tree.rank_open(tree.enclose(opens[~is_stem]))

    n_convs = path_ranges[1] - path_ranges[0]
    saved_tokens = (n_convs - is_new) * steps.field("n_tokens").to_numpy()[
        path_start + level
    ]
    leaf_already_counted = ~is_new & (not paths["forks"][0].as_py())
    n_leaves = tree.rank_leaves(closes) - tree.rank_leaves(opens) - leaf_already_counted
    forks_below, saved_below = (
        _range_sums(paths[f"{name}_below"].to_numpy(), *path_ranges)
        for name in ("forks", "saved")
    )
    prefix_xors = [
        np.bitwise_xor.accumulate(np.r_[0, steps.field(half).to_numpy()])
        for half in _KEY_HALVES
    ]
    node_keys = pa.StructArray.from_arrays(
        [xors[path_start + level + 1] ^ xors[path_start] for xors in prefix_xors],
        _KEY_HALVES,
    )
    min_conv_ids = _range_min_ids(paths["conv_id"], *path_ranges)
    parent_idx = pa.array(parent, mask=is_stem)

    # A deeper tier's stem is already counted as a node in the tier above, so it contributes only its child count.
    is_counted = ~is_stem | (tier == 0)
    yield pa.record_batch(
        {
            "node": node_keys,
            "parent": node_keys.take(parent_idx),
            "depth": tier * tier_turns + level,
            "conv_id": min_conv_ids,
            "parent_conv_id": min_conv_ids.take(parent_idx),
            "n_convs": is_counted * n_convs,
            "n_children": np.bincount(parent[is_new & ~is_stem], minlength=len(opens)),
            "n_leaves": is_counted * (n_leaves + forks_below),
            "saved_tokens": is_counted
            * (_range_sums(saved_tokens, *subtree_ranges) + saved_below),
            "on_spine": ~is_new
            | (subtree_ranges[1] == len(opens))
            | (level % tier_turns == 0),
        }
    )


def _merge_spine_nodes(shard_nodes: DataFrame) -> DataFrame:
    spine = measure(
        shard_nodes.filter("on_spine")
        .groupBy("node")
        .agg(
            *[
                F.min(name).alias(name)
                for name in ("parent", "depth", "conv_id", "parent_conv_id")
            ],
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        )
    )
    nodes = shard_nodes.filter("NOT on_spine").drop("on_spine").unionByName(spine.rows)
    parents = spine.bounding(
        spine.rows.selectExpr("node AS parent", "conv_id AS merged_id")
    )
    with_parents = broadcast_or_salted_join(nodes, parents, ["parent"], "left")
    return with_parents.withColumn(
        "parent_conv_id", coalesce("merged_id", "parent_conv_id")
    ).select(*nodes.columns)
