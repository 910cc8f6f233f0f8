"""A lenient HTML tree builder that infers omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from copy import copy
from html import unescape

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li listing main menu nav ol p pre search section summary
    table ul xmp""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_SCOPE_TAGS = frozenset(
    "applet button caption marquee object table td template th".split()
)

# Element categories. An open element can be looked up by its tag or by any of its categories.
_TAG_CATEGORIES = {
    "#block": BLOCK_TAGS | _SCOPE_TAGS,
    "#cell": {"td", "th", "caption"},
    "#definition": {"dd", "dt"},
    "#foreign": {"svg", "math"},
    "#heading": HEADING_TAGS,
    "#list": LIST_TAGS | _SCOPE_TAGS | {"dl"},
    "#rows": {"tbody", "tfoot", "thead", "colgroup"},
    "#ruby": {"rp", "rt"},
    "#scope": _SCOPE_TAGS,
}
_LOOKUP_KEYS_BY_TAG = {
    tag: (
        tag,
        *(category for category, members in _TAG_CATEGORIES.items() if tag in members),
    )
    for tag in set().union(*_TAG_CATEGORIES.values())
}

# Elements that a start tag implicitly closes, each paired with the scope boundary where the search stops.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, [("p", "#scope")]),
    **dict.fromkeys(HEADING_TAGS, [("p", "#scope"), ("#heading", "#block")]),
    **dict.fromkeys(("dd", "dt"), [("#definition", "#list"), ("p", "#scope")]),
    **dict.fromkeys(("rp", "rt"), [("#ruby", "ruby")]),
    **dict.fromkeys(("td", "th"), [("#cell", "table")]),
    **dict.fromkeys(
        _TAG_CATEGORIES["#rows"],
        [("#cell", "table"), ("tr", "table"), ("#rows", "table")],
    ),
    "tr": [("#cell", "table"), ("tr", "table")],
    "li": [("li", "#list"), ("p", "#scope")],
    "a": [("a", "#block")],
    "option": [("option", "#block")],
    "optgroup": [("option", "#block"), ("optgroup", "#block")],
}

# The scope boundary where an end tag stops searching for its open element. Other end tags stop at any block.
_END_TAG_SCOPES = {
    **dict.fromkeys(BLOCK_TAGS | _SCOPE_TAGS, "#scope"),
    **dict.fromkeys(
        ("table", "tr", *_TAG_CATEGORIES["#cell"], *_TAG_CATEGORIES["#rows"]), "table"
    ),
    "template": "template",
    "li": "#list",
}

# Maximum number of nested elements reopened after a misnested formatting end tag. Deeper ones stay closed.
_MAX_REOPENED_ELEMENTS = 16

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Element:
    """An HTML element with its tag, attributes and children (elements or text strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attributes))
        }
        self.children: list[Element | str] = []


def decode_references(text: str) -> str:
    """Decode the HTML character references in `text`."""
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class Document:
    """An HTML document parsed from any string, with its `root` element and the style elements (`styles`) that apply."""

    def __init__(self, html: str):
        root_elements = {tag: Element(tag) for tag in ("html", "body")}
        self.root, self.styles = root_elements["html"], []
        self.root.children.append(root_elements["body"])
        self._open = [root_elements["body"]]
        self._depths = defaultdict(lambda: [0])
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._open[-1].children.append(
                    decode_references(html[pos : markup.start()])
                )
            pos, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if tag in root_elements:
                root_elements[tag].attributes |= Element(tag, attributes).attributes
            # No element is needed for <head>, since everything that belongs in it is already invisible.
            if tag in ("", "html", "head", "body"):
                continue
            if is_end_tag:
                self._end(tag)
                continue
            self._start(tag, attributes)
            if tag in _RAW_TEXT_ENDS and self._open[-1].tag == tag:
                pos = self._raw_text(tag, html, pos)
        self._open[-1].children.append(decode_references(html[pos:]))

    def _raw_text(self, tag: str, html: str, start: int) -> int:
        end_tag = _RAW_TEXT_ENDS[tag].search(html, start)
        text = html[start : end_tag.start() if end_tag else None]
        self._open[-1].children.append(
            decode_references(text) if tag == "textarea" else text
        )
        if tag == "style" and not self._depths["template"][-1]:
            self.styles.append(self._open[-1])
        return start + len(text)

    def _start(self, tag: str, attributes: str = "") -> None:
        for key, boundary in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(key, boundary)
        if tag in ("td", "th") and self._depths["table"][-1] > self._depths["tr"][-1]:
            self._start("tr")
        element = Element(tag, attributes)
        self._open[-1].children.append(element)
        is_self_closing = attributes.endswith("/") and (
            tag in _TAG_CATEGORIES["#foreign"] or self._depths["#foreign"][-1]
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._push(element)

    def _push(self, element: Element) -> None:
        for key in _LOOKUP_KEYS_BY_TAG.get(element.tag, (element.tag,)):
            self._depths[key].append(len(self._open))
        self._open.append(element)

    def _end(self, tag: str) -> None:
        closed = self._close(
            "#heading" if tag in HEADING_TAGS else tag,
            _END_TAG_SCOPES.get(tag, "#block"),
        )
        if not closed and tag in ("p", "br"):
            self._open[-1].children.append(Element(tag))
        elif (
            not closed
            and tag in _FORMATTING_TAGS
            and self._depths[tag][-1] > self._depths["#scope"][-1]
        ):
            self._end_misnested(tag)

    def _end_misnested(self, tag: str) -> None:
        """Close a formatting element that contains an open block. The block is reparented and its existing content stays formatted."""
        depth = self._depths[tag][-1]
        formatting_element, *descendants = self._open[
            depth : depth + 1 + _MAX_REOPENED_ELEMENTS
        ]
        self._close(tag, "#scope")
        for element in (formatting_element, *descendants[:-1]):
            element.children.pop()
        for element in descendants:
            wrapper = copy(formatting_element)
            wrapper.children, element.children = element.children, [wrapper]
            self._open[-1].children.append(element)
            self._push(element)

    def _close(self, key: str, boundary: str) -> bool:
        """Close the innermost element matching `key` and its descendants, unless a `boundary` element is open inside it."""
        depth = self._depths[key][-1]
        if not depth or depth < self._depths[boundary][-1]:
            return False
        while len(self._open) > depth:
            tag = self._open.pop().tag
            for lookup_key in _LOOKUP_KEYS_BY_TAG.get(tag, (tag,)):
                self._depths[lookup_key].pop()
        return True
