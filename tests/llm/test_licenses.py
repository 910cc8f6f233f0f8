import random
import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from readspark.llm.license_texts import (
    FULL_TEXTS,
    LONG_TEXT_DIGESTS,
    get_known_license_texts,
)
from readspark.llm.licenses import (
    EQUIVALENT_SPELLINGS,
    compute_license_digests,
    scan_licenses,
)
from readspark.llm.queries import license_scan
from tests.comparing import assert_same_rows
from tests.llm import plain_licenses
from tests.llm.corpus import ROWS, generate_text

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
RESERVED_LICENSE_ID = "LicenseRef-All-Rights-Reserved"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_spelling_variants_but_not_modified_licenses(documents):
    # The copyright holders are fictional.
    respelled = (
        MIT.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "“")
    )
    commented = textwrap.indent(
        textwrap.fill(respelled.upper().replace(" AND ", " & "), 31), " * "
    )
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2020 Nobody Ltd.\n\n{MIT}\n": (
            "MIT",
            [("MIT", "text")],
        ),
        f"/* © Someone\r\n{commented}\n */": ("MIT", [("MIT", "text")]),
        "Copyright 1999, Anyone\nAll rights reserved.\n\n"
        + re.sub(r"(?m)^\d\.", "(a)", BSD): (
            "BSD-3-Clause",
            [("BSD-3-Clause", "text")],
        ),
        MIT.replace("without restriction", "with restriction"): (None, []),
        MIT + " Use it for good only.": (None, []),
        f"{generate_text(1, 30)}\nLicenced under CC BY-NC 4.0.\n{generate_text(2, 9)}": (
            None,
            [("CC-BY-NC-4.0", "line")],
        ),
        f"{FULL_TEXTS['MPL-2.0']}\n\n{generate_text(3, 30)}": (
            None,
            [("MPL-2.0", "paragraph")],
        ),
        "Not released under the MIT License.": (None, []),
        f"Copyright (c) 2020 Nobody. Commercial use is forbidden.\n{MIT}": (None, []),
        f"Copyright (c) 2020 J. Nobody, Co. and friends. {' '.join(MIT.split())}": (
            "MIT",
            [("MIT", "text")],
        ),
        f"Copyright 2020 Foo. All rights reserved.\n\n{BSD}": (
            "BSD-3-Clause",
            [("BSD-3-Clause", "text")],
        ),
        "Copyright 2020 Foo. Licensed under the MIT License.": (
            "MIT",
            [("MIT", "text")],
        ),
        "Copyright 2020 Foo. All rights reserved.": (
            RESERVED_LICENSE_ID,
            [(RESERVED_LICENSE_ID, "text")],
        ),
        "Copyright 2020 Foo\nAll rights reserved.\n": (
            RESERVED_LICENSE_ID,
            [(RESERVED_LICENSE_ID, "text")],
        ),
        f"{MIT}\n\nimport os": (None, [("MIT", "paragraph")]),
        textwrap.indent(FULL_TEXTS["Apache-2.0"], "# ", bool)
        + "\n\nx = 1": (None, [("Apache-2.0", "paragraph")]),
    }
    scanned_df = scan_licenses(documents(cases))
    actual = {
        row.doc_id: (row.whole_text_license, [match[:2] for match in row.matches])
        for row in scanned_df.collect()
    }
    assert actual == dict(enumerate(cases.values()))
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_matching_ignores_formatting_but_rejects_changed_words(documents):
    # The copyright holders are fictional.
    copyrights = [
        "",
        "Copyright (c) 2020 Nobody\n",
        "© Someone Ltd.\n\n",
        "Copyright 1999, A. Nyone\n",
    ]
    rng, cases = random.Random(7), {}
    for name, text in [*FULL_TEXTS.items()] * 12:
        for spelling, canonical in rng.sample(sorted(EQUIVALENT_SPELLINGS.items()), 8):
            text = text.replace(canonical, spelling)
        text = rng.choice([str.upper, str.lower, str])(text).replace(
            ",", rng.choice([",", "", " ;"])
        )
        prefix, header = rng.choice(["", "# ", " * ", "// "]), rng.choice(copyrights)
        word = rng.choice(list(re.finditer("[A-Za-z]{5,}", text)))
        modified = f"{text[: word.start()]}never{text[word.end() :]}"
        cases |= {
            textwrap.indent(header + text, prefix): name,
            textwrap.indent(header + modified, prefix): None,
        }
    scanned_df = scan_licenses(documents(cases)).select("doc_id", "whole_text_license")
    assert_same_rows(scanned_df, list(enumerate(cases.values())))


def test_mixed_documents_match_brute_force(documents):
    # The copyright holders are fictional.
    copyrights = [
        "Copyright (c) 2020 J. Nobody, Co. and friends.",
        "© Someone Ltd.",
        "(C) 1999 Anyone",
        "Copyright <year>",
    ]
    other_lines = [
        "Copyright law applies.",
        "All rights reserved.",
        "iv) x = 1",
        "Commercial use is forbidden.",
        "é語 & ²",
    ]
    rng = random.Random(11)
    notices = [text for _, text in get_known_license_texts()]

    def generate_document() -> str:
        pools = rng.choices(
            [copyrights, other_lines, notices, list(FULL_TEXTS.values())],
            k=rng.randint(1, 5),
        )
        text = "".join(
            rng.choice(pool) + rng.choice([" ", "\n", "\n", "\n\n", "\n\n", "\n--\n"])
            for pool in pools
        )
        return textwrap.indent(
            rng.choice([str, str.upper])(text), rng.choice(["", "# ", " * "])
        )

    texts = [generate_document() for _ in range(600)]
    expected = dict(enumerate(map(plain_licenses.scan, texts)))
    scanned_df = scan_licenses(documents(texts)).select(
        "doc_id", "canonical_sha256", "whole_text_license", "matches"
    )
    assert {match[1] for *_, matches in expected.values() for match in matches} == {
        "text",
        "paragraph",
        "line",
    }
    assert {
        doc_id: (*fields, list(map(tuple, matches)))
        for doc_id, *fields, matches in scanned_df.collect()
    } == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no copies of the long licences"
)
def test_long_licenses_match_with_and_without_appendix(documents):
    cases = {}
    for name in dict(LONG_TEXT_DIGESTS):
        for path in filter(
            Path.exists,
            {SYSTEM_LICENSES / name, SYSTEM_LICENSES / name.removesuffix(".0")},
        ):
            text = path.read_text()
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            cases |= {
                terms + end: name,
                textwrap.indent(text.upper(), "# "): name,
                text.replace(" not ", " "): None,
            }
    scanned_df = scan_licenses(documents(cases)).select("doc_id", "whole_text_license")
    assert {"Apache-2.0", "GPL-3.0"} <= set(cases.values())
    assert_same_rows(scanned_df, list(enumerate(cases.values())))


def test_custom_catalog_with_tied_matches(at_scale, documents):
    license_rows = [
        ("B", "Do as you wish."),
        ("A", "do as you WISH"),
        ("Empty", "..."),
        ("Null", None),
        (None, "x"),
    ]
    catalog_df = compute_license_digests(
        at_scale.createDataFrame(license_rows, "license string, text string")
    )
    scanned_df = scan_licenses(documents(["Do, as you wish!", "", "x"]), catalog_df)
    expected = [(0, "A", ["A", "B"]), (1, None, []), (2, None, [])]
    assert_same_rows(
        scanned_df.select("doc_id", "whole_text_license", "licenses"), expected
    )


def test_edge_case_rows_and_empty_input(spark, odd_corpus, empty_corpus):
    def compute_digest(text):
        return sha256(
            "".join(
                filter(str.isalnum, (text or "").lower().replace("&", "and"))
            ).encode()
        ).hexdigest()

    expected = [
        (doc_id, compute_digest(text), None, "", 0)
        for doc_id, text in {row[:2] for row in ROWS}
    ]
    assert_same_rows(license_scan(spark, odd_corpus), expected)
    assert license_scan(spark, empty_corpus).isEmpty()
