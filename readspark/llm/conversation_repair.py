"""Repair conversation structure with minimum-cost edits.

A well-formed conversation is either empty or has an optional system turn followed by user/assistant
turn pairs. Turns are sorted once and split into chunks of bounded length, with each turn encoded as
two characters for the search. A multi-chunk conversation is solved in three stages: each chunk is
composed into a single step, a search over those steps determines the state at every chunk boundary,
and each chunk then computes its own edits between its two boundary states. Turn text is never sent
to Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, struct

from readspark.errors import OptionError
from readspark.functions.text import concat_ordered
from readspark.llm import edit_scripts
from readspark.llm.batches import make_document_udf
from readspark.llm.edit_scripts import (
    BLANK,
    DUPLICATE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
    Step,
)
from readspark.operators.numbering import number_rows, salted_sort
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import (
    SizedDataFrame,
    ScratchTables,
    materialize,
    measure,
    workbench,
)

FAULT_NAMES = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
_UNKNOWN_ROLE = "?"


@dataclass(frozen=True)
class RepairResult:
    """The faults found in conversations and the edits that repair them.

    `report` has one row per `conv_id`, with counts of missing turn numbers (`gaps`), of `blank`, `duplicate`
    and `truncated` turns, and of `illegal` role transitions between adjacent turns, plus the total edit `cost`.

    `edits` has one row per edit, in the order given by `position` and `edit_no`. `edit` is K (keep the turn),
    R (reassign its role), D (delete it) or I (insert an empty turn). `role` and `text` are the values after
    the edit; `turn`, `old_role` and `fault` describe the input turn.
    """

    report: DataFrame
    edits: DataFrame

    def repaired(self) -> DataFrame:
        """Return the repaired conversations as `conv_id`, `turn` (consecutive from 0), `role` and `text`."""
        retained_df = self.edits.filter("edit != 'D'").withColumn(
            "conversation", struct("conv_id")
        )
        numbered_df = number_rows(
            retained_df, ["conversation"], ["position", "edit_no"], "turn_no"
        )
        return numbered_df.selectExpr("conv_id", "turn_no - 1 AS turn", "role", "text")


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), piece_turns: int = 1 << 14
) -> RepairResult:
    """Find faults and minimum-cost edits for conversations with `conv_id`, an integer `turn`, `role` and `text`.

    Each turn gets the first fault that applies: blank, duplicate (same role and text as an earlier turn)
    or truncated (does not end in `.`, `!` or `?`). Blank and duplicate turns are always deleted. Roles are
    identified by their first letter. Cost ties are broken by the lexicographic order of the edit script.

    A null role or text is treated as empty. A null turn sorts first and does not count as a turn number.
    Rows with a null `conv_id` form one conversation. Ties on `turn` are ordered by role and then text, so
    all but one of a set of identical rows are duplicates. Texts and conversations are processed in full,
    regardless of length. Other columns are ignored, and empty input produces empty output.
    """
    if piece_turns < 1:
        raise OptionError("a piece needs at least one turn")
    with workbench(turns.sparkSession) as scratch:
        sorted_df = materialize(_sort_turns(turns), "zstd")
        chunks = scratch.measure(
            "pieces",
            _split_into_chunks(scratch, sorted_df, piece_turns),
            n_partial="count_if(NOT is_last)",
        )
        solved_df = materialize(
            _add_edit_scripts(scratch, chunks, _EditScriptSolver(costs))
        )
    return RepairResult(
        _build_report(solved_df), _build_edits(sorted_df, solved_df, costs)
    )


def _sort_turns(turns: DataFrame) -> DataFrame:
    """Sort the turns, adding a monotonically increasing `position` and the features that the search needs."""
    normalized_df = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        *[f"coalesce(string({name}), '') AS {name}" for name in ("role", "text")],
    )
    return salted_sort(normalized_df, normalized_df.columns).selectExpr(
        "*",
        "monotonically_increasing_id() AS position",
        f"if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '{_UNKNOWN_ROLE}') AS initial",
        f"right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1) AS ending",
        "unhex(md5(concat(to_json(struct(conv_id, role)), text))) AS content",
    )


def _split_into_chunks(
    scratch: ScratchTables, sorted_df: DataFrame, piece_turns: int
) -> DataFrame:
    """Split each conversation into chunks, each with its `first` position and its turns' `initials` and `faults`."""
    features_df = sorted_df.drop("role", "text")
    duplicates_df = (
        features_df.groupBy("content")
        .agg(F.min("position").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    fault = f"""CASE WHEN ending = '' THEN '{BLANK}' WHEN position > original THEN '{DUPLICATE}'
        WHEN ending IN ('.', '!', '?') THEN '{SOUND}' ELSE '{TRUNCATED}' END"""
    conversation_window = "OVER (PARTITION BY conv_id ORDER BY first)"
    return (
        broadcast_or_salted_join(
            features_df,
            scratch.measure("repeated", duplicates_df.drop("n")),
            ["content"],
            "left",
        )
        .groupBy("conv_id", expr(f"position div {piece_turns} AS piece"))
        .agg(
            expr("min(position) AS first"),
            expr(f"{concat_ordered('position', 'initial')} AS initials"),
            expr(f"{concat_ordered('position', fault)} AS faults"),
            expr("min(turn) AS lowest"),
            expr("max(turn) AS highest"),
            expr("size(collect_set(turn)) AS n_numbers"),
        )
        .selectExpr(
            "*",
            f"lag(right(initials, 1), 1, '') {conversation_window} AS previous",
            f"lead(first) {conversation_window} IS NULL AS is_last",
            f"n_numbers - int((lag(highest) {conversation_window} = lowest) IS TRUE) AS n_new_numbers",
        )
    )


class _EditScriptSolver:
    """The three stages of the search, as row-level functions for use in UDFs."""

    def __init__(self, costs: EditCosts):
        turn_types = product(f"sua{_UNKNOWN_ROLE}", [SOUND, *FAULT_NAMES])
        self._steps = {
            turn_type: edit_scripts.build_turn_step(*turn_type, costs)
            for turn_type in turn_types
        }
        self._closing = edit_scripts.build_closing_step(costs)

    def _piece(self, initials: str, faults: str, is_last: bool) -> list[Step]:
        return [self._steps[turn_type] for turn_type in zip(initials, faults)] + [
            self._closing
        ] * is_last

    def summary(self, initials: str, faults: str, is_last: bool) -> list[list[int]]:
        return [
            list(transition)
            for transition in edit_scripts.compose_steps(
                self._piece(initials, faults, is_last)
            )
        ]

    def borders(self, chunks: list[dict]) -> list[tuple[int, int, int]]:
        path = edit_scripts.find_min_cost_path(
            [[Transition(*fields) for fields in chunk["moves"]] for chunk in chunks]
        )
        return [
            (chunk["first"], transition.source, transition.target)
            for chunk, transition in zip(chunks, path)
        ]

    def script(
        self,
        initials: str,
        faults: str,
        is_last: bool,
        start_state: int,
        end_state: int,
    ) -> tuple[int, list[str]]:
        """Return the total cost and each turn's edit label. Trailing insertions are appended to the last label."""
        path = list(
            edit_scripts.find_min_cost_path(
                self._piece(initials, faults, is_last), start_state, end_state
            )
        )
        labels = [transition.label for transition in path]
        last_index = len(initials) - 1
        return sum(transition.cost for transition in path), [
            *labels[:last_index],
            "".join(labels[last_index:]),
        ]


def _add_edit_scripts(
    scratch: ScratchTables, chunks: SizedDataFrame, solver: _EditScriptSolver
) -> DataFrame:
    chunk_cols = ["initials", "faults", "is_last"]
    if chunks.facts["n_partial"]:
        transitions = make_document_udf(solver.summary, "array<array<long>>")(
            *chunk_cols
        ).alias("moves")
        boundaries_udf = make_document_udf(
            solver.borders, "array<struct<first: long, entry: int, goal: int>>"
        )
        boundaries_df = (
            chunks.rows.filter("previous != '' OR NOT is_last")
            .select("conv_id", "first", transitions)
            .groupBy("conv_id")
            .agg(expr("sort_array(collect_list(struct(first, moves))) AS steps"))
            .select(inline(boundaries_udf("steps")))
        )
        chunk_states_df = chunks.rows.join(
            scratch.measure("borders", boundaries_df).lookup, "first", "left"
        )
        chunk_states_df = chunk_states_df.fillna(START, ["entry", "goal"])
    else:
        chunk_states_df = chunks.rows.selectExpr(
            "*", f"{START} AS entry", f"{START} AS goal"
        )
    script = make_document_udf(
        solver.script, "struct<cost: long, labels: array<string>>"
    )(*chunk_cols, "entry", "goal")
    return chunk_states_df.withColumn("script", script)


def _build_report(solved_df: DataFrame) -> DataFrame:
    roles = "concat(previous, initials)"
    turn_span = "cast(max(highest) AS decimal(20)) - min(lowest) + 1"
    return solved_df.groupBy("conv_id").agg(
        expr(
            f"try_cast(coalesce({turn_span} - sum(n_new_numbers), 0) AS bigint) AS gaps"
        ),
        *[
            expr(f"sum(regexp_count(faults, '{code}')) AS {name}")
            for code, name in FAULT_NAMES.items()
        ],
        expr(
            f"sum(length({roles}) - 1 - regexp_count({roles}, 's(?=u)|u(?=a)|a(?=u)')) AS illegal"
        ),
        expr("sum(script.cost) AS cost"),
    )


def _build_edits(
    sorted_df: DataFrame, solved_df: DataFrame, costs: EditCosts
) -> DataFrame:
    """Build one row per edit. The lookup table holds only faulty or edited turns; all others default to K (keep)."""
    fault_cases = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in FAULT_NAMES.items()
    )
    per_turn = "zip_with(script.labels, split(faults, ''), (label, code) -> struct(label, code))"
    flagged_turns = measure(
        solved_df.selectExpr("first", f"posexplode({per_turn}) AS (at, found)")
        .selectExpr(
            "first + at AS position",
            "found.label",
            f"CASE found.code {fault_cases} END AS fault",
        )
        .filter("label != 'K' OR fault IS NOT NULL")
    )
    truncation_penalty = (
        f"if(fault <=> '{FAULT_NAMES[TRUNCATED]}', {costs.truncated}, 0)"
    )
    cost = f"""CASE edit WHEN 'I' THEN {costs.insert} WHEN 'D' THEN {costs.delete}
        WHEN 'R' THEN {costs.rerole} + {truncation_penalty} ELSE {truncation_penalty} END"""
    return (
        sorted_df.join(flagged_turns.lookup, "position", "left")
        .selectExpr(
            "*",
            "posexplode(regexp_extract_all(coalesce(label, 'K'), '[IR].|.', 0)) AS (edit_no, code)",
        )
        .withColumn("edit", expr("left(code, 1)"))
        .selectExpr(
            "conv_id",
            "position",
            "edit_no",
            "edit",
            "CASE substr(code, 2) WHEN 'u' THEN 'user' WHEN 'a' THEN 'assistant' ELSE role END AS role",
            "if(edit = 'I', '', text) AS text",
            "if(edit = 'I', NULL, turn) AS turn",
            "if(edit = 'I', NULL, role) AS old_role",
            "if(edit = 'I', NULL, fault) AS fault",
            f"bigint({cost}) AS cost",
        )
    )
