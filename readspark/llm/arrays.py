"""SQL array expressions that run in near-linear time in the array length."""

from __future__ import annotations

_SCAN_BLOCK_SIZE = 128


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so that `value` is evaluated only once.

    An intermediate column is not enough: the optimizer may inline its expression into a lambda that
    references it, where it would be re-evaluated for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Return zero followed by the running results of `combine` (e.g. `{} + {}`) over a non-empty int array.

    Appending copies the array, so the results are accumulated in blocks.
    """
    step = f"(_run, _value) -> concat(_run, array({combine.format('element_at(_run, -1)', '_value')}))"
    carry = "array(element_at(element_at(_done, -1), -1))"
    block = f"aggregate(slice(_values, _at, {_SCAN_BLOCK_SIZE}), {carry}, {step}, _run -> slice(_run, 2, {_SCAN_BLOCK_SIZE}))"
    block_starts = f"sequence(1, size(_values), {_SCAN_BLOCK_SIZE})"
    blocks = f"aggregate({block_starts}, array(array(0)), (_done, _at) -> concat(_done, array({block})))"
    return let("_values", values, f"flatten({blocks})")
