"""SQL expressions for parsing lines of text. Whitespace here means spaces, tabs and carriage returns."""

from __future__ import annotations

from collections.abc import Iterable


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def integer(text: str, sql_type: str = "bigint") -> str:
    """Parse `text` as an integer. Return null unless it is an optional minus sign and digits that fit `sql_type`."""
    return rf"if({text} RLIKE r'^-?[0-9]+\z', try_cast({text} AS {sql_type}), NULL)"


def trim_end(text: str) -> str:
    """Strip trailing whitespace from `text`."""
    return rf"trim(TRAILING ' \t\r' FROM {text})"


def trim_both(text: str) -> str:
    """Strip leading and trailing whitespace from `text`."""
    return rf"trim(BOTH ' \t\r' FROM {text})"


def split_tabs(line: str, limit: int = -1) -> str:
    """Split `line` on tabs, keeping empty fields."""
    return rf"split({line}, '\t', {limit})"


def words(line: str) -> str:
    """Split `line` on runs of spaces and tabs."""
    return rf"regexp_extract_all({line}, r'[^ \t]+', 0)"


def join_tabs(fields: Iterable[str]) -> str:
    """Join `fields` with tabs, skipping nulls."""
    return rf"concat_ws('\t', {', '.join(fields)})"


def split_fixed_width(text: str, width: int) -> str:
    """Split `text` into consecutive chunks of `width` characters in linear time."""
    return f"regexp_extract_all({text}, '(?s).{{1,{width}}}', 0)"


def concat_ordered(position: str, text: str) -> str:
    """Return an aggregate that concatenates a group's `text` values in ascending `position` order."""
    parts = f"collect_list(named_struct('position', {position}, 'text', {text}))"
    return f"array_join(sort_array({parts}).text, '')"
