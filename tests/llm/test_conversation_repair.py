"""Tests for conversation repair. All conversation data is synthetic."""

import re
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readspark.errors import OptionError
from readspark.llm.conversation_repair import repair_conversations
from readspark.llm.edit_scripts import (
    EditCosts,
    find_min_cost_path,
    build_closing_step,
    compose_steps,
    build_turn_step,
)
from tests.comparing import assert_same_rows
from tests.llm.dialogues import (
    create_turns_df,
    group_by_conversation,
    find_turn_faults,
    generate_turns,
    reference_repair,
    reference_report,
)

KINDS = st.tuples(st.sampled_from("suuaa?"), st.sampled_from("---tbd"))
COSTS = st.builds(
    EditCosts,
    st.integers(0, 3),
    st.integers(0, 6),
    st.integers(1, 3),
    st.integers(0, 2),
)


def build_steps(kinds, costs):
    return [
        *(build_turn_step(*kind, costs) for kind in kinds),
        build_closing_step(costs),
    ]


def enumerate_edit_scripts(kinds, costs):
    """Yield (cost, script) for every edit script that gives a valid role sequence, without using the automaton."""
    insertions = [
        (len(roles) * costs.insert, "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    choices = [insertions]
    for role_code, fault in kinds:
        penalty = costs.truncated * (fault == "t")
        keep_options = [
            (penalty, "K", role_code),
            *((costs.rerole + penalty, "R", role) for role in "ua"),
        ]
        choices += [
            [(costs.delete, "D", ""), *(keep_options if fault in "-t" else ())],
            insertions,
        ]
    for script in product(*choices):
        edit_costs, ops, roles = zip(*script)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(ops)


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(KINDS, max_size=3), st.just(EditCosts()) | COSTS)
def test_edit_script_has_minimum_cost(kinds, costs):
    moves = list(find_min_cost_path(build_steps(kinds, costs)))
    script = re.sub("[ua]", "", "".join(move.label for move in moves))
    assert (sum(move.cost for move in moves), script) == min(
        enumerate_edit_scripts(kinds, costs)
    )


@settings(deadline=None, database=None)
@given(st.lists(KINDS, max_size=40), COSTS, st.integers(1, 7))
def test_chunked_path_matches_unchunked_path(kinds, costs, chunk_size):
    steps = build_steps(kinds, costs)
    chunks = [
        steps[start : start + chunk_size] for start in range(0, len(steps), chunk_size)
    ]
    chunk_path = find_min_cost_path([compose_steps(chunk) for chunk in chunks])
    merged = [
        move
        for chunk, edge in zip(chunks, chunk_path)
        for move in find_min_cost_path(chunk, edge.source, edge.target)
    ]
    assert merged == list(find_min_cost_path(steps))


@pytest.mark.parametrize(
    ("session", "piece_turns"), [("spark", 1 << 14), ("at_scale", 3)]
)
def test_repairs_match_reference_implementation(request, session, piece_turns):
    tied_rows = [
        (900, 1, role, text) for role in ("user", "assistant") for text in ("b.", "a.")
    ]
    skewed_rows = [
        (901, i // 2, ("user", "assistant", "user")[i % 3], f"Part {i % 390}.")
        for i in range(400)
    ]
    rows = generate_turns(1, 150, 9) + tied_rows + skewed_rows
    result = repair_conversations(
        create_turns_df(request.getfixturevalue(session), rows), piece_turns=piece_turns
    )
    conversations = group_by_conversation(rows)
    assert_same_rows(
        result.report,
        [(key, *reference_report(turns)) for key, turns in conversations.items()],
    )

    edits = defaultdict(list)
    for edit in sorted(
        result.edits.collect(), key=lambda row: (row.position, row.edit_no)
    ):
        edits[edit.conv_id].append(edit)
    expected = {key: reference_repair(turns) for key, turns in conversations.items()}
    for key, turns in conversations.items():
        assert (
            sum(edit.cost for edit in edits[key]),
            "".join(edit.edit for edit in edits[key]),
        ) == expected[key][:2]
        actual_turns = [
            (edit.turn, edit.old_role, edit.text, edit.fault)
            for edit in edits[key]
            if edit.edit != "I"
        ]
        assert actual_turns == [
            (*turn, fault) for turn, fault in zip(turns, find_turn_faults(turns))
        ]
    expected_rows = [
        (key, i, *turn)
        for key, (_, _, turns) in expected.items()
        for i, turn in enumerate(turns)
    ]
    assert_same_rows(result.repaired(), expected_rows)


def test_repairs_example_conversation(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("assistant", " "),
        ("user", "So"),
    ]
    result = repair_conversations(
        create_turns_df(spark, [(1, 2 * i, *turn) for i, turn in enumerate(turns)])
    )
    assert tuple(result.report.first()) == (1, 4, 1, 1, 1, 1, 9)
    assert [
        row.edit for row in result.edits.orderBy("position", "edit_no").collect()
    ] == list("KKDDR")


def test_empty_input(spark):
    result = repair_conversations(create_turns_df(spark, []))
    assert result.report.isEmpty() and result.repaired().isEmpty()


def test_rejects_zero_insert_cost():
    with pytest.raises(OptionError):
        EditCosts(insert=0)
