"""Finding and masking personal data, with built-in functions only and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms or drops them, and
words near a span raise or lower its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.llm.arrays import let, prefix_scan

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.25

# Words that announce a number which belongs to a thing rather than to a person.
_NEGATIVE_CONTEXT_WORDS = (
    "order|invoice|serial|version|isbn|sku|tracking|checksum|commit"
)

_DIGITS = "regexp_replace(found, '[^0-9]', '')"


def _has_digit_count(fewest: int, most: int) -> str:
    return f"length({_DIGITS}) BETWEEN {fewest} AND {most}"


def _digit_sum(term: str) -> str:
    """The sum of `term` over each `digit`, whose `place` is counted from the right."""
    terms = f"transform(split(reverse({_DIGITS}), ''), (digit, place) -> {term})"
    return f"aggregate({terms}, 0, (total, term) -> total + term)"


def _passes_luhn_check(fewest: int, most: int) -> str:
    term = "int(if(place % 2 = 0, digit, translate(digit, '0123456789', '0246813579')))"
    return f"if({_has_digit_count(fewest, most)}, {_digit_sum(term)} % 10 = 0, false)"


_HAS_VALID_OCTETS = r"forall(split(found, r'\.'), part -> coalesce(try_cast(part AS int) <= 255, false))"
_ROUTING_CHECKSUM = f"{_digit_sum('int(digit) * array(1, 7, 3)[place % 3]')} % 10 = 0"
_MOD_97 = """aggregate(split(replace(substr(found, 5), ' ') || left(found, 4), ''), 0,
    (rest, sign) -> (rest * if(sign <= '9', 10, 100) + int(conv(sign, 36, 10))) % 97) = 1"""


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    `pattern` proposes the leftmost matches that do not overlap. Texts without a match of the
    cheaper pattern `needs` cannot hold one and are skipped. `valid` is an SQL condition on the
    matched text `found`. `score` is raised if one of the `context` words is near. Spans that are
    `always` reported stay whatever their score is.
    """

    kind: str
    pattern: str
    valid: str
    score: float
    context: str
    needs: str = "[0-9]"
    always: bool = False


_CARD_CONTEXT_WORDS = (
    "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)
_BANK_CONTEXT_WORDS = "bank|account|konto|compte|cuenta"

# The countries by the length of their international bank account numbers (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
# A number ends at its country's length, whatever follows. That of another country goes by its groups of four.
_IBAN_PATTERNS = [
    *(
        rf"(?:{countries})..(?:\x20?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    r"....(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?",
]

# Repetitions are possessive and start only where a match can. That finds the same matches as the
# plain patterns, but in linear time and without overflowing the stack on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        0.85,
        "e-?mail|mailto|contact|kontakt|courriel|correo",
        needs="@",
        always=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _HAS_VALID_OCTETS,
        0.6,
        "ip|address|host|server|client",
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _passes_luhn_check(16, 19),
        0.75,
        _CARD_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _has_digit_count(8, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _passes_luhn_check(13, 15),
        0.4,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9(+.-])(?<![0-9)]\x20)(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-]?[0-9]{3,4}\b",
        _has_digit_count(9, 12),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_IBAN_PATTERNS)})\b",
        _MOD_97,
        0.8,
        f"iban|{_BANK_CONTEXT_WORDS}",
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        _ROUTING_CHECKSUM,
        0.3,
        f"routing|aba|{_BANK_CONTEXT_WORDS}",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "found NOT RLIKE '^(000|666|9)|-00-|0000$'",
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "secret",
        r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+",
        "found RLIKE '[0-9]' AND found RLIKE '[A-Za-z]'",
        0.3,
        "password|passwd|passwort|secret|token|key|apikey|bearer",
    ),
)


def _has_context_word(words: str) -> str:
    return rf"int(context RLIKE r'(?<!\p{{L}})(?:{words})(?!\p{{L}})')"


def _recognizer_spans_sql(recognizer: Recognizer, min_score: float) -> str:
    """SQL for the spans of one kind. Their places follow from the lengths of matches and gaps."""
    around = f"lower(right(gaps[i], {_CONTEXT_CHARACTERS}) || ' ' || left(gaps[i + 1], {_CONTEXT_CHARACTERS}))"
    adjusted = f"{recognizer.score} + {_SUPPORT} * {_has_context_word(recognizer.context)} - {_DOUBT} * {_has_context_word(_NEGATIVE_CONTEXT_WORDS)}"
    score = f"if({recognizer.valid}, {let('context', around, f'double(least({adjusted}, 1))')}, NULL)"
    span = f"""named_struct('kind', '{recognizer.kind}', 'start', ends[i + 1] - length(found),
        'end', ends[i + 1], 'score', {score})"""
    stays = (
        "span.score IS NOT NULL" if recognizer.always else f"span.score >= {min_score}"
    )
    spans = f"filter(transform(matches, (found, i) -> {span}), span -> {stays})"
    ends = prefix_scan(
        "transform(matches, (found, i) -> length(gaps[i]) + length(found))", "{} + {}"
    )
    placed = let(
        "gaps", f"split(text, r'{recognizer.pattern}', -1)", let("ends", ends, spans)
    )
    proposed = f"regexp_extract_all(text, r'{recognizer.pattern}', 0)"
    return let("matches", proposed, f"if(size(matches) > 0, {placed}, array())")


def _all_spans_sql(recognizers: Sequence[Recognizer], min_score: float) -> str:
    needs = list(dict.fromkeys(recognizer.needs for recognizer in recognizers))
    checks = ", ".join(f"text RLIKE r'{pattern}'" for pattern in needs)
    kinds = [
        f"if(possible[{needs.index(one.needs)}], {_recognizer_spans_sql(one, min_score)}, array())"
        for one in recognizers
    ]
    return let("possible", f"array({checks})", f"concat({', '.join(kinds)})")


def detect_pii(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add `pii_spans`: structs of `kind`, `start`, `end` and `score`, by recognizer and then by start.

    Places are code points from 0, and the end is excluded. Spans of different kinds may overlap.
    The context of a span reaches 40 characters each way, or to the next match of its own pattern.

    Each row is judged by its whole text alone, so ids, ties and repeated rows do not matter. A null
    or empty text has no spans. A column named `pii_spans` is replaced, and all others stay.
    """
    return documents.withColumn(
        "pii_spans", expr(_all_spans_sql(recognizers, min_score))
    )


def mask_pii(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace what `find_personal_data` finds in `text` by placeholders such as `[EMAIL]`.

    Overlapping spans give one placeholder, named after the first and then the longest. A text
    without spans stays as it is, a null one too. So do all rows and all other columns.
    """

    # In UTF-32 a place is a byte offset, so a piece is cut without walking the text before it.
    def piece(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substr(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    masked = f"if(span.start < reach[i], '', {piece('reach[i]', 'span.start')} || '[' || upper(span.kind) || ']')"
    rest = piece("element_at(reach, -1)", "length(text)")
    joined = let(
        "wide",
        "encode(text, 'UTF-32')",
        f"array_join(transform(spans, (span, i) -> {masked}), '') || {rest}",
    )
    in_order = "sort_array(transform(unordered, span -> struct(span.start, -span.end, span.kind, span.end)))"
    rewritten = let(
        "spans",
        in_order,
        let("reach", prefix_scan("spans.end", "greatest({}, {})"), joined),
    )
    text = let(
        "unordered",
        _all_spans_sql(recognizers, min_score),
        f"if(size(unordered) > 0, {rewritten}, text)",
    )
    return documents.withColumn("text", expr(text))
