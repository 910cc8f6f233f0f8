"""Synthetic edge-case conversations and pure-Python reference implementations of the conversation operators."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from pyspark.sql.functions import lit

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WHITESPACE = " \t\n\x0b\x0c\r"

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "position content initial edit cost depth node path tier digest n_tokens conversation _row a.b".split()


def generate_turns(seed: int, n_conversations: int, max_turns: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = (
        ["user"] * 6
        + ["assistant"] * 6
        + ["system"] * 2
        + ["tool", "unknown", "User", "", None]
    )
    texts = ["Hi.", "Why?\x0b\x0c", "é語😀! \n", "cut off", "", " \t\x0c", None]
    rows = []
    for conv_id in range(n_conversations):
        turn_numbers = [None, *range(-2, 2 * max_turns)]
        for turn in rng.sample(turn_numbers, rng.randint(1, max_turns)):
            text = (
                rng.choice(texts)
                if rng.random() < 0.4
                else f"Turn {turn}{rng.choice('.....,')}"
            )
            rows += [(conv_id, turn, rng.choice(roles), text)] * (
                1 + (rng.random() < 0.1)
            )
    return rows + [
        (None, 0, "user", "Who am I?"),
        (None, None, None, None),
        (-7, 1, "assistant", "long " * 50_000),
    ]


def create_turns_df(spark, rows: list[tuple]):
    return (
        spark.createDataFrame(rows, TURNS_SCHEMA)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def group_by_conversation(rows) -> dict[int | None, list[tuple]]:
    """Group rows by conversation ID into sorted lists of (turn, role, text), null turn numbers first."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, *row))
        for key, turns in grouped.items()
    }


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    def classify_turn(index: int, role: str, text: str) -> str | None:
        if not text.strip(WHITESPACE):
            return "blank"
        if any(earlier[1:] == (role, text) for earlier in turns[:index]):
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [
        classify_turn(index, role, text) for index, (_, role, text) in enumerate(turns)
    ]


def reference_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Return the cost, edit script and repaired (role, text) turns, using a full DP table over turn and last role."""
    faults = find_turn_faults(turns)

    @cache
    def solve(index: int, last_role: str, n_inserted: int) -> tuple:
        candidates = []

        def add_candidate(cost: int, edit: str, role: str, text: str) -> None:
            if role and re.fullmatch("s|u|su|ua|au", last_role + role[0]):
                suffix = (
                    solve(index, role[0], n_inserted + 1)
                    if edit == "I"
                    else solve(index + 1, role[0], 0)
                )
                candidates.append(
                    (cost + suffix[0], edit + suffix[1], ((role, text), *suffix[2]))
                )

        for role in ("user", "assistant") if n_inserted < 4 else ():
            add_candidate(2, "I", role, "")
        if index == len(turns):
            return min([*candidates, (0 if last_role in ("", "a") else 10**9, "", ())])
        if faults[index] in (None, "truncated"):
            for cost, edit, role in (
                (0, "K", turns[index][1]),
                (2, "R", "user"),
                (2, "R", "assistant"),
            ):
                add_candidate(
                    cost + (faults[index] is not None), edit, role, turns[index][2]
                )
        suffix = solve(index + 1, last_role, 0)
        return min([*candidates, (3 + suffix[0], "D" + suffix[1], suffix[2])])

    for start in reversed(range(len(turns))):
        solve(start, "", 0)
    return solve(0, "", 0)


def reference_report(turns: list[tuple]) -> tuple[int, ...]:
    """Return the counts of missing, blank, duplicate and truncated turns, invalid role transitions, and repair cost."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        n_gaps,
        *map(find_turn_faults(turns).count, ("blank", "duplicate", "truncated")),
        n_invalid,
        reference_repair(turns)[0],
    )


def reference_trie(conversations: dict[int | None, list[tuple]]) -> list[tuple]:
    """Return one row per node of the conversation prefix trie.

    Each row holds the node's lowest conversation ID, its depth, its parent's lowest conversation ID, its conversation,
    child and leaf counts, the characters saved by prefix sharing in its subtree, and the non-null IDs that end there.
    """
    conv_ids_by_node = defaultdict(list)
    for conv_id in sorted(conversations, key=lambda key: (key is None, key)):
        path = tuple(turn[1:] for turn in conversations[conv_id])
        for depth in range(len(path) + 1):
            conv_ids_by_node[path[:depth]].append(conv_id)
    children = defaultdict(list)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].append(node)

    def get_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in get_subtree(child)
            ),
        ]

    return [
        (
            conv_ids[0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in get_subtree(node)),
            sum(
                (len(conv_ids_by_node[descendant]) - 1) * len(descendant[-1][1])
                for descendant in get_subtree(node)
                if descendant
            ),
            [
                conv_id
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node) and conv_id is not None
            ],
        )
        for node, conv_ids in conv_ids_by_node.items()
    ]
