"""All addresses, numbers and secrets in these tests are synthetic or published example values."""

import random
import re
from hashlib import sha256

import pytest

from readspark.llm.pii import detect_pii, mask_pii
from readspark.llm.queries import personal_data
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import ROWS, write_corpus


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 16 <= len(extract_digits(text)) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def brute_force(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_by_kind),
        sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_patterns(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"@_.- +1(\n",
        "a@b.c",
        "25",
        "256",
        "007",
        "1.2.3",
        "é😀",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)] + [
        "x@y.z é 1.1.1.1, " * 700
    ]
    rows = ROWS + [(1000 + i, text, None, None, None) for i, text in enumerate(texts)]
    expected = [brute_force(*row[:2]) for row in rows]
    assert all(sum(row[kind] > 0 for row in expected) > 10 for kind in range(1, 5))
    result_df = personal_data(spark, write_corpus(tmp_path, rows, [], []))
    assert_same_rows([row[:6] for row in collect_rows(result_df)], expected)
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_checksums_validate_matches_and_context_adjusts_scores(documents):
    cases = {
        "DE89 3704 0044 0532 0130 00": [("iban", 0.8)],
        "IBAN GB82WEST12345698765432.": [("iban", 1.0)],
        "IBAN GB83WEST12345698765432.": [],
        "IBAN BE68 5390 0754 7034 BIC GEBABEBB": [("iban", 1.0)],
        "IBAN ES91 2100 0418 4502 0005 1332 EUR 50": [("iban", 1.0)],
        "Amex 378282246310005": [("short_card", 0.75)],
        "Amex 378282246310006": [],
        "378282246310005": [],
        "Amex order 378282246310005": [("short_card", 0.5)],
        "routing 011000015": [("routing_number", 0.65)],
        "routing 011000016": [],
        "078-05-1120 is my SSN": [("ssn", 0.75)],
        "SSN 666-05-1120": [],
        "call (202) 555-0143": [("local_phone", 0.65)],
        "recall (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 0.95)],
        "version 1.2.3.4": [("ip", 0.35)],
        "password=00aa11bb22cc33dd44": [("secret", 0.65)],
        "commit 00aa11bb22cc33dd44": [],
    }
    actual = {row.text: row.pii_spans for row in detect_pii(documents(cases)).collect()}
    assert {
        text: [(span.kind, pytest.approx(span.score)) for span in spans]
        for text, spans in actual.items()
    } == cases


def test_masking_merges_overlapping_spans_and_handles_long_character_runs(documents):
    long_runs = "a" * 300_000 + " @ " + "7" * 300_000 + " " + "1 " * 100_000
    cases = {
        None: None,
        "": "",
        "\ufeff😀 a@b.c\ufeff, é 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, é [IP]",
        "root@10.0.0.1 and +44.20.79.46 09 58": "[EMAIL] and [PHONE]",
        "a@b.c é " * 20_000: "[EMAIL] é " * 20_000,
        long_runs + "x@y" + ".z" * 100_000: long_runs + "[EMAIL]",
    }
    assert_same_rows(mask_pii(documents(cases)), list(enumerate(cases.values())))


def test_overwrites_existing_output_column(spark):
    (row,) = detect_pii(spark.sql("SELECT 'a@b.c' AS text, 5 AS pii_spans")).collect()
    assert len(row) == 2 and [span.kind for span in row.pii_spans] == ["email"]


def test_empty_input(spark, empty_corpus):
    assert personal_data(spark, empty_corpus).isEmpty()
