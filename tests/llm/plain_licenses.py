"""Brute-force reference licence scan that normalizes line by line and compares full texts instead of hashes."""

from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from hashlib import sha256
from itertools import combinations, dropwhile, groupby

from readspark.llm.license_texts import get_known_license_texts
from readspark.llm.licenses import EQUIVALENT_SPELLINGS

HOLDER_CONTINUATION_WORDS = ("and", "et", "inc", "llc", "ltd")
ALL_RIGHTS_RESERVED = "allrightsreserved"


def is_copyright_notice(line: str) -> bool:
    compact = "".join(line.split())
    year_match = re.match(r"(copyright|\(c\))[,:]*(\d{4}|[<\[{]y)", compact)
    return bool(year_match) or compact.startswith(("©", "copyright©", "copyright(c)"))


def strip_first_sentence(line: str) -> str:
    words = line.split()
    for i in range(1, len(words)):
        is_initial = len(words[i - 1]) == 2 and words[i - 1][0].isalpha()
        is_continuation = (
            words[i].strip(".,") in HOLDER_CONTINUATION_WORDS
            or not words[i][0].isalpha()
        )
        if words[i - 1].endswith(".") and not is_initial and not is_continuation:
            return " ".join(words[i:])
    return ""


def normalize_license_lines(text: str) -> list[str]:
    """Reduce each line to lowercase alphanumerics, dropping copyright notices and list markers."""
    lines, notice_only_indices = [], []
    for raw_line in text.lower().split("\n"):
        line = "".join(
            dropwhile(lambda char: not char.isalnum() and char != "©", raw_line)
        )
        if (
            is_copyright_notice(line)
            or raw_line.endswith(f"({line}")
            and is_copyright_notice(f"({line}")
        ):
            line = strip_first_sentence(line)
            notice_only_indices += [] if line else [len(lines)]
        else:
            marker, separator, rest = line.partition(" ")
            line = (
                rest
                if separator and re.fullmatch(r"(\d\d?|[a-z]|[ivx]{2,4})[.)]", marker)
                else raw_line
            )
        for variant, canonical in EQUIVALENT_SPELLINGS.items():
            line = line.replace(variant, canonical)
        lines.append("".join(filter(str.isalnum, line)))
    for notice_index in notice_only_indices:
        next_nonempty = [i for i in range(notice_index + 1, len(lines)) if lines[i]]
        if next_nonempty and "".join(lines[notice_index:]) != ALL_RIGHTS_RESERVED:
            lines[next_nonempty[0]] = lines[next_nonempty[0]].removeprefix(
                ALL_RIGHTS_RESERVED
            )
    return lines


@cache
def licenses_by_wording() -> dict[str, set[str]]:
    names_by_text = defaultdict(set)
    for name, text in get_known_license_texts():
        names_by_text["".join(normalize_license_lines(text))].add(name)
    return dict(names_by_text)


def scan(text: str, most_paragraphs: int = 8) -> tuple[str, str | None, list[tuple]]:
    """Return the normalized text's digest, its full-text licence match if any, and all (license, scope, number) matches."""
    names_by_text = licenses_by_wording()
    lines = normalize_license_lines(text)
    digest = sha256("".join(lines).encode()).hexdigest()
    if full_matches := sorted(names_by_text.get("".join(lines), ())):
        return digest, full_matches[0], [(name, "text", 1) for name in full_matches]
    candidates = [("line", number, line) for number, line in enumerate(lines, 1)]
    paragraphs = [
        list(group) for is_nonempty, group in groupby(lines, bool) if is_nonempty
    ]
    for start, stop in combinations(range(len(paragraphs) + 1), 2):
        span_lines = sum(paragraphs[start:stop], [])
        if len(span_lines) > 1 and stop - start <= most_paragraphs:
            candidates.append(("paragraph", start + 1, "".join(span_lines)))
    return (
        digest,
        None,
        sorted(
            {
                (name, *location)
                for *location, content in candidates
                for name in names_by_text.get(content, ())
            }
        ),
    )
