"""All conversation turns in these tests are synthetic."""

import random
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, size, split

from readspark.llm.digests import compute_ordered_digests
from readspark.llm.parentheses import BalancedParentheses
from readspark.llm.prefix_trie import deduplicate_turns, build_prefix_trie
from tests.comparing import assert_same_rows
from tests.llm.dialogues import (
    create_turns_df,
    group_by_conversation,
    generate_turns,
    reference_trie,
)

METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 300), st.integers(0, 300)), min_size=1, max_size=30
    )
)
def test_balanced_parentheses_match_stack_based_reference(runs):
    text = ""
    for n_opened, n_closed in runs:
        text += "(" * n_opened
        text += ")" * min(n_closed, 2 * text.count("(") - len(text))
    text += ")" * (2 * text.count("(") - len(text))
    stack, close_positions, parents = [], {}, {}
    for i, char in enumerate(text):
        if char == ")":
            close_positions[stack.pop()] = i
        else:
            parents |= {i: stack[-1]} if stack else {}
            stack.append(i)
    tree = BalancedParentheses(np.array([char == "(" for char in text]))
    nodes = np.array(sorted(close_positions))
    assert tree.find_close(nodes).tolist() == [close_positions[node] for node in nodes]
    assert tree.enclose(np.array(list(parents), int)).tolist() == list(parents.values())
    assert tree.rank_open(nodes).tolist() == list(range(len(nodes)))
    assert tree.rank_leaves(nodes).tolist() == [
        text.count("()", 0, node) for node in nodes
    ]


def generate_branching_turns() -> list[tuple]:
    """Generate conversations that copy, truncate or extend earlier ones; a third are duplicates of the longest."""
    rng, paths = random.Random(5), [[]]
    for _ in range(120):
        base_path = rng.choice(paths)
        suffix = rng.choices(
            list(product(["user", "assistant"], ["a", "bé", "😀😀😀"])),
            k=rng.randrange(4),
        )
        paths.append(
            base_path[: rng.randint(len(base_path) // 2, len(base_path) + 3)] + suffix
        )
    paths += [max(paths, key=len)] * 60
    conv_ids = rng.sample(range(1000, 2000), len(paths))
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, path in zip(conv_ids, paths)
        for i, turn in enumerate(path)
    ]


@pytest.mark.parametrize(
    ("session", "sizes"),
    [
        ("spark", {}),
        ("spark", {"shard_turns": 7}),
        ("at_scale", {"shard_turns": 20, "tier_turns": 2}),
    ],
)
def test_nodes_match_reference_trie(request, session, sizes):
    spark = request.getfixturevalue(session)
    rows = generate_turns(2, 60, 4) + generate_branching_turns()
    conversations_df = spark.createDataFrame(
        [(0,), (-9,), (-9,), (5000,)], "conv_id long"
    )
    trie = build_prefix_trie(create_turns_df(spark, rows), conversations_df, **sizes)
    endings_df = trie.endings.groupBy("node").agg(
        expr("sort_array(collect_list(conv_id)) AS ends")
    )
    actual_df = trie.nodes.join(endings_df, "node", "left").selectExpr(
        *METRIC_COLUMNS, "coalesce(ends, array())"
    )
    assert_same_rows(
        actual_df, reference_trie({-9: [], 5000: []} | group_by_conversation(rows))
    )
    nodes = {row.node: row for row in trie.nodes.collect()}
    assert all(
        nodes[row.parent].depth == row.depth - 1 for row in nodes.values() if row.depth
    )


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    tied_turns = [(0, "user", "one two"), (0, "user", "three four")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    nodes_df = build_prefix_trie(
        create_turns_df(spark, rows), n_tokens=size(split("text", " "))
    ).nodes
    assert_same_rows(
        nodes_df.select("depth", "n_convs", "saved_tokens"),
        [(0, 2, 4), (1, 2, 4), (2, 2, 2)],
    )


def test_turn_deduplication_is_lossless_and_matches_root_saved_tokens(spark):
    rows = generate_turns(2, 60, 4) + generate_branching_turns()
    turns_df = create_turns_df(spark, rows)
    trie = build_prefix_trie(turns_df)
    deduplicated = deduplicate_turns(turns_df, trie).collect()
    turn_by_node = {row.node: row for row in deduplicated}

    def reconstruct(node) -> list[tuple]:
        return (
            [*reconstruct(row.parent), (row.role, row.text)]
            if (row := turn_by_node.get(node))
            else []
        )

    expected = {
        conv_id: [turn[1:] for turn in turns]
        for conv_id, turns in group_by_conversation(rows).items()
    }
    assert {
        row.conv_id: reconstruct(row.node) for row in trie.endings.collect()
    } == expected
    n_saved = sum(len(text or "") for *_, text in rows) - sum(
        len(row.text) for row in deduplicated
    )
    assert 0 < n_saved == trie.nodes.filter("depth = 0").first().saved_tokens


def test_empty_input(spark):
    trie = build_prefix_trie(create_turns_df(spark, []))
    assert trie.nodes.isEmpty() and trie.endings.isEmpty()
    assert deduplicate_turns(create_turns_df(spark, []), trie).isEmpty()


def test_digests_preserve_sort_order_across_batches(spark):
    input_df = spark.range(45_000, numPartitions=4).selectExpr(
        "nullif(id % 2, 1) AS owner", "id"
    )
    text_col = expr("if(id % 5 = 0, NULL, string(id))")
    actual_df = compute_ordered_digests(
        input_df, "owner", -col("id"), text_col, ",", expr("if(id < 6, string(id), '')")
    )
    joined_texts = [
        ",".join(str(n) for n in range(44_998 + parity, -1, -2) if n % 5)
        for parity in (0, 1)
    ]
    even_digest, odd_digest = (
        sha256(text.encode()).hexdigest() for text in joined_texts
    )
    assert_same_rows(actual_df, [(0, even_digest, "420"), (None, odd_digest, "531")])
