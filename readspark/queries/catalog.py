"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from readspark.queries import (
    comparison,
    coverage,
    expression,
    hits,
    junctions,
    loading,
    mapping,
    reads,
    sorting,
    streams,
)

TOPIC_MODULES = (
    loading,
    reads,
    mapping,
    hits,
    sorting,
    junctions,
    coverage,
    expression,
    comparison,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def writes_files(query: Callable[..., DataFrame]) -> bool:
    """Return whether the query has an `output` parameter."""
    return "output" in inspect.signature(query).parameters
