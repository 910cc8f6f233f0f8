"""Minimum-cost edit scripts that make a sequence of turns a well-formed dialogue, in linear space (Hirschberg, 1975).

Dialogues are validated by a four-state automaton. Each turn is a *step*: a set of candidate transitions
between states. A sequence of steps can be composed into a single step, so the same search works on
both the turns of a chunk and the chunks of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from readspark.errors import OptionError

START, PRIMED, ASKED, ANSWERED = STATES = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

# Maps (current state, role initial) to the next state.
_STATE_TRANSITIONS = {
    (START, "s"): PRIMED,
    (START, "u"): ASKED,
    (PRIMED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}

# A third consecutive insertion would only return to the state reached by the first.
_MAX_INSERTIONS = 2


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise OptionError(
                "edit costs must not be negative, and an insertion must cost something"
            )


class Transition(NamedTuple):
    """A weighted state transition. For a given `source`, labels sort like the edit scripts they represent."""

    source: int
    target: int
    cost: int
    label: str | int


Step = Sequence[Transition]


def build_turn_step(role_initial: str, fault: str, costs: EditCosts) -> Step:
    """Build the transitions for one turn. Labels list the edits, with the new role's initial after each I and R."""
    transitions = []
    penalty = costs.truncated * (fault == TRUNCATED)
    for source, state, cost, insertions in _insertion_transitions(costs):
        transitions.append(
            Transition(source, state, cost + costs.delete, f"{insertions}D")
        )
        if fault in (BLANK, DUPLICATE):
            continue
        if (state, role_initial) in _STATE_TRANSITIONS:
            transitions.append(
                Transition(
                    source,
                    _STATE_TRANSITIONS[state, role_initial],
                    cost + penalty,
                    f"{insertions}K",
                )
            )
        if (expected := _expected_role(state)) != role_initial:
            transitions.append(
                Transition(
                    source,
                    _STATE_TRANSITIONS[state, expected],
                    cost + costs.rerole + penalty,
                    f"{insertions}R{expected}",
                )
            )
    return transitions


def build_closing_step(costs: EditCosts) -> Step:
    """Build the transitions for trailing insertions that complete a dialogue. All of them target START."""
    return [
        transition._replace(target=START)
        for transition in _insertion_transitions(costs)
        if transition.target in (START, ANSWERED)
    ]


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose `steps` into one step whose transitions are the optimal paths, labelled by lexicographic rank."""
    span = range(len(steps))
    return [
        Transition(source, target, *best)
        for source in STATES
        for target, best in _forward_pass(steps, span, source).items()
    ]


def find_min_cost_path(
    steps: Sequence[Step], start_state: int = START, end_state: int = START
) -> Iterator[Transition]:
    """Yield one transition per step on the minimum-cost path. Ties go to the lexicographically smallest edit script."""
    return _reconstruct_path(steps, range(len(steps)), start_state, end_state)


def _reconstruct_path(
    steps: Sequence[Step], span: range, start_state: int, end_state: int
) -> Iterator[Transition]:
    if len(span) == 1:
        yield min(
            transition
            for transition in steps[span[0]]
            if (transition.source, transition.target) == (start_state, end_state)
        )
        return
    left = span[: len(span) // 2]
    right = span[len(span) // 2 :]
    forward = _forward_pass(steps, left, start_state)
    backward = _backward_pass(steps, right, end_state)
    *_, mid_state = min(
        (cost + backward[state], rank, state)
        for state, (cost, rank) in forward.items()
        if state in backward
    )
    yield from _reconstruct_path(steps, left, start_state, mid_state)
    yield from _reconstruct_path(steps, right, mid_state, end_state)


def _forward_pass(
    steps: Sequence[Step], span: range, start_state: int
) -> dict[int, tuple[int, int]]:
    """Return the minimum cost of reaching each state and the rank of the smallest edit script with that cost.

    A turn's labels are prefix-free, so two edit scripts can be compared by their ranks before a step
    and then by their labels. The scripts themselves are never materialized.
    """
    reached = {start_state: (0, 0)}
    for i in span:
        best = {}
        for source, target, cost, label in steps[i]:
            if source in reached:
                candidate = reached[source][0] + cost, reached[source][1], label
                best[target] = min(candidate, best.get(target, candidate))
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reached = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reached


def _backward_pass(
    steps: Sequence[Step], span: range, end_state: int
) -> dict[int, int]:
    """Return the minimum cost of reaching `end_state` from each state."""
    cost_to_go = {end_state: 0}
    for i in reversed(span):
        best = {}
        for source, target, cost, _ in steps[i]:
            if target in cost_to_go:
                candidate = cost + cost_to_go[target]
                best[source] = min(candidate, best.get(source, candidate))
        cost_to_go = best
    return cost_to_go


def _expected_role(state: int) -> str:
    return "a" if state == ASKED else "u"


def _insertion_transitions(costs: EditCosts) -> Iterator[Transition]:
    for source in STATES:
        state, label = source, ""
        for n_inserted in range(_MAX_INSERTIONS + 1):
            yield Transition(source, state, n_inserted * costs.insert, label)
            state, label = (
                _STATE_TRANSITIONS[state, _expected_role(state)],
                f"{label}I{_expected_role(state)}",
            )
