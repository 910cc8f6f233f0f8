"""A small test corpus covering edge cases. All data is synthetic, including the PII."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})

# Extra columns whose names collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row_key data document fingerprint n_words kept host spans matches piece epoch n_tokens lot train lines _bucket a.b"
).split()

_SYLLABLES = "ka lo mi ne su Ra té ñu 語 th er on".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n", "\t"]) for word in words
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(
        pattern, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


BENCHMARK_ITEMS = [
    (9, generate_text(901, 30)),
    (10, generate_text(902, 13)),
    (10, generate_text(903, 20)),
    (11, "Quite Unusual-phrase"),
    (12, generate_text(901, 30)),
    (None, generate_text(904, 15)),
    (13, None),
    (14, " ... "),
]

_TEXTS = [
    *(generate_text(seed, 30 + 7 * seed) for seed in range(40)),
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Three Short wörds",
    "three short WÖRDS here\x00too",
    generate_text(1, 37),
    generate_text(100, 1500),
    generate_text(100, 1500) + "end",
    "start " + generate_text(100, 1500),
    generate_text(101, 30_000),
    "the " * 3000,
    "a" * 400,
    "ab" * 200 + "a",
    "é" * 201,
    generate_text(102, 50) + generate_text(200, 90) + "😀" + generate_text(103, 50),
    generate_text(200, 90) + "😁" + generate_text(104, 20),
    generate_text(105, 80)
    + generate_text(201, 70)
    + generate_text(106, 900)
    + generate_text(201, 70),
    "same line here\n" * 6 + " \n \nsame line here\r\n" + generate_text(107, 200),
    "# | <b> $5 & 10% * " + generate_text(108, 20),
    generate_text(109, 100)
    + generate_text(901, 30).replace("ka", "KA")
    + generate_text(110, 50),
    generate_text(902, 13) + generate_text(111, 247),
    generate_text(902, 13) + generate_text(112, 248),
    generate_text(113, 20) + generate_text(904, 15) + "QUITE, unusual phrase!",
    generate_text(114, 20) + "quite very unusual phrase and quite unusual",
    "phrase " + generate_text(115, 20),
    generate_text(116, 40)
    + "😀 jo.doe@mail.example.org, 10.0.0.255, 4111 1111 1111 1111 or +1 (202) 555-0143 "
    + generate_text(117, 9),
]
_SOURCES = ["big", "big", "big", "big", "medium", "medium", "small", None]

ROWS = [
    *(
        (doc_id, text, "xx", _SOURCES[doc_id % 8], len(text or ""))
        for doc_id, text in enumerate(_TEXTS)
    ),
    *[(500, generate_text(118, 90), None, "small", None)] * 2,
    (501, generate_text(119, 40), "xx", "big", 1),
    (501, generate_text(120, 40), "xx", "big", 1),
    (None, generate_text(121, 40), "xx", "big", 1),
    (None, generate_text(2, 44), "xx", "big", 1),
    (None, None, None, None, None),
]


def write_corpus(
    folder: Path, documents: list[tuple], items: list[tuple], pages: list[tuple]
) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "benchmark": (BENCHMARK_SCHEMA, items),
        "pages": (PAGES_SCHEMA, pages),
    }
    for name, (schema, rows) in tables.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows[part::3]], schema
            )
            for column in CONFLICTING_COLUMNS:
                table = table.append_column(
                    column, pa.array([column] * len(table), pa.string())
                )
            pq.write_table(table, folder / f"{name}.parquet" / f"{part}.parquet")
    return str(folder)
