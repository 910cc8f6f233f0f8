"""The subset of CSS that determines what is visible on a desktop screen before any user interaction.

A selector is a chain of compound selectors. Elements are styled in document order, and each passes the
compound selectors it matched to its children and later siblings, so matching never walks back up the tree.
"""

from __future__ import annotations

import math
import operator
import re
from collections import defaultdict
from dataclasses import dataclass, field

from readspark.llm.html_tree import Element

VIEWPORT_WIDTH_PX = 1280

_PIXELS_PER_EM = 16
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|opacity|text-align|white-space)\s*+:\s*+([\w.-]+)\s*+(!)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_MEDIA_WIDTH = re.compile(
    r"\(\s*+(min|max)-width\s*+:\s*+([0-9]{1,9}(?:\.[0-9]++)?)(px|r?em)\s*+\)"
)

_SIMPLE_SELECTOR = r"[.#]?[\w-]++|:first-child|:root|\*"
_ATTRIBUTE_SELECTOR = (
    r"""\[\s*+([\w-]++)\s*+(?:([~^$*]?=)\s*+["']?([^\]"']*+)["']?\s*+)?\]"""
)
_SELECTOR_CONDITION = re.compile(
    rf"(:not\()?(?:({_SIMPLE_SELECTOR})|{_ATTRIBUTE_SELECTOR})(?(1)\))"
)
_COMBINATOR = re.compile(r"\s*+([>+~])\s*+|\s++")
_ATTRIBUTE_OPERATORS = {
    "": lambda value, expected: True,
    "=": operator.eq,
    "~=": lambda value, expected: expected in value.split(),
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": operator.contains,
}

# Rules are ranked by specificity, then by source order. Inline styles outrank all of them.
_INLINE_SPECIFICITY = (math.inf,)


@dataclass(eq=False)
class _CompoundSelector:
    """Conditions (`tests`) on one element. The element related to it by `combinator` must match `previous`."""

    previous: _CompoundSelector | None
    combinator: str
    tests: tuple[tuple[str, ...], ...]
    declared: dict[tuple[bool, str], tuple] = field(default_factory=dict)


class SelectorMatchState:
    """Compound selectors matched by the ancestors and earlier siblings of an element's children, keyed by combinator."""

    def __init__(
        self, ancestors: frozenset = frozenset(), parent: frozenset = frozenset()
    ):
        self.matched = {" ": ancestors, ">": parent, "~": set(), "+": frozenset()}
        self.is_first = True


class StyleSheet:
    """Rules parsed from a page's `style` elements. Unsupported selectors, such as `:hover`, never match."""

    def __init__(self, styles: list[Element]):
        self._steps: dict[tuple, _CompoundSelector] = {}
        self._by_name: dict[str, list[_CompoundSelector]] = defaultdict(list)
        css = " ".join(
            style.children[0]
            for style in styles
            if _matches_media_query(style.attributes.get("media", ""))
        )
        applies = [True]
        for rule_index, rule in enumerate(_COMMENT.sub("", css).split("}")):
            *preludes, body = rule.split("{")
            for prelude in (prelude.rpartition(";")[2].strip() for prelude in preludes):
                is_supported = prelude.startswith(
                    ("@supports", "@layer")
                ) or not prelude.startswith("@")
                applies.append(
                    applies[-1]
                    and (
                        _matches_media_query(prelude[6:])
                        if prelude[:6] == "@media"
                        else is_supported
                    )
                )
            if preludes and applies[-1] and (declarations := _parse_declarations(body)):
                for selector in preludes[-1].rpartition(";")[2].split(","):
                    self._add(selector.strip(), rule_index, declarations)
            if len(applies) > 1:
                applies.pop()

    def style(
        self, element: Element, state: SelectorMatchState
    ) -> tuple[dict[str, str], SelectorMatchState]:
        """Return the element's style and the match state for its children, updating `state` for its next sibling."""
        declarations, child_state = [], state
        if self._steps:
            matched = self._matched(element, state)
            ancestors = state.matched[" "]
            child_state = SelectorMatchState(
                ancestors if matched <= ancestors else ancestors | matched, matched
            )
            state.matched["+"], state.is_first = matched, False
            state.matched["~"] |= matched
            declarations = [
                (*key, *ranked_value)
                for compound in matched
                for key, ranked_value in compound.declared.items()
            ]
        if "style" in element.attributes:
            declarations += [
                (*key, _INLINE_SPECIFICITY, value)
                for key, value in _parse_declarations(
                    element.attributes["style"]
                ).items()
            ]
        return {
            name: value
            for _, name, _, value in sorted(declarations, key=operator.itemgetter(0, 2))
        }, child_state

    def _add(
        self, selector: str, rule_index: int, declarations: dict[tuple[bool, str], str]
    ) -> None:
        compounds, pos = [(" ", [])], 0
        while pos < len(selector):
            if token := _SELECTOR_CONDITION.match(selector, pos):
                negation, name, *attribute = token.groups("")
                compounds[-1][1].append(
                    (negation, name if name[:1] in ".#" else name.lower(), *attribute)
                )
            elif token := _COMBINATOR.match(selector, pos):
                compounds.append((token[1] or " ", []))
            else:
                return
            pos = token.end()
        if not all(conditions for _, conditions in compounds):
            return
        compound = None
        for combinator, conditions in compounds:
            if (key := (compound, combinator, tuple(conditions))) not in self._steps:
                self._steps[key] = _CompoundSelector(*key)
                names = [
                    name for negation, name, *_ in conditions if name and not negation
                ] or ["*"]
                min((self._by_name[name] for name in names), key=len).append(
                    self._steps[key]
                )
            compound = self._steps[key]
        prefixes = [
            name[:1]
            for _, conditions in compounds
            for _, name, *_ in conditions
            if name != "*"
        ]
        rank = (
            prefixes.count("#"),
            sum(prefix in ("", ".", ":") for prefix in prefixes),
            len(prefixes),
            rule_index,
        )
        compound.declared.update(
            {key: (rank, value) for key, value in declarations.items()}
        )

    def _matched(
        self, element: Element, state: SelectorMatchState
    ) -> frozenset[_CompoundSelector]:
        attributes = element.attributes
        names = {"*", element.tag, f"#{attributes.get('id', '')}"}
        names.update(f".{name}" for name in attributes.get("class", "").split())
        names.update(
            [":first-child"] * state.is_first, [":root"] * (element.tag == "html")
        )

        def matches_condition(
            negation: str, name: str, attribute: str, comparison: str, expected: str
        ) -> bool:
            value = attributes.get(attribute.lower())
            is_match = (
                name in names
                if name
                else value is not None
                and _ATTRIBUTE_OPERATORS[comparison](value, expected)
            )
            return is_match != bool(negation)

        return frozenset(
            compound
            for name in names
            for compound in self._by_name.get(name, ())
            if compound.previous is None
            or compound.previous in state.matched[compound.combinator]
            if all(matches_condition(*condition) for condition in compound.tests)
        )


def _parse_declarations(css: str) -> dict[tuple[bool, str], str]:
    return {
        (bool(important), name): value
        for name, value, important in _DECLARATION.findall(css.lower())
    }


def _matches_media_query(media: str) -> bool:
    """Return whether any of the media queries matches. Media features other than width evaluate to false."""

    def matches_condition(condition: str) -> bool:
        if not (width := _MEDIA_WIDTH.fullmatch(condition)):
            return condition in ("", "all", "screen")
        pixels = float(width[2]) * (1 if width[3] == "px" else _PIXELS_PER_EM)
        return (
            pixels <= VIEWPORT_WIDTH_PX
            if width[1] == "min"
            else VIEWPORT_WIDTH_PX <= pixels
        )

    queries = [
        " ".join(query.split()).removeprefix("only ")
        for query in media.lower().split(",")
    ]
    return any(
        all(map(matches_condition, query.removeprefix("not ").split(" and ")))
        != query.startswith("not ")
        for query in queries
    )
