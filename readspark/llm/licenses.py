"""License detection by hashing canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines. It ignores case, whitespace, punctuation,
comment markers, clause numbering, copyright notices and equivalent spellings. Any other change,
even to a single word, is treated as a different license.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
)

from readspark.llm.license_texts import LONG_TEXT_DIGESTS, get_known_license_texts
from readspark.llm.rows import row_key
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import measure

# Maps equivalent spellings in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_LINE_START = r"(?md)^[^\p{L}\p{N}\n©]*+"
_YEAR = r"[ \t,:]*+(?:[0-9]{4}|[<\[{]y)"
_COPYRIGHT_PREFIX = (
    rf"(?:©|copyright[ \t]*+(?:©|\(c\))|copyright{_YEAR}|(?<=\()c\){_YEAR})"
)
# A period before another word ends the copyright notice, unless it follows an initial or the holder list continues.
_COPYRIGHT_HOLDERS = r"(?:[^.\n]++|\.(?![ \t]++\p{L})|(?<=\b\p{L})\.|\.(?=[ \t]++(?:and|et|inc|llc|ltd)\b))*+"
# "All rights reserved" on the next line is part of the copyright notice, unless it is the only remaining text.
# The capture group retains the preceding newlines so that later line numbers are preserved.
_ALL_RIGHTS_RESERVED = r"(\n[^\p{L}\p{N}]*+)all rights reserved(?![^\p{L}\p{N}]*+\z)"
_COPYRIGHT = f"{_COPYRIGHT_PREFIX}{_COPYRIGHT_HOLDERS}(?:{_ALL_RIGHTS_RESERVED})?"
_CLAUSE_NUMBER = r"(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"


def canonicalize_lines(text: Column) -> Column:
    """Reduce each line to the lowercase letters and digits used for matching, preserving newlines."""
    normalized = regexp_replace(
        lower(text), f"{_LINE_START}(?:{_COPYRIGHT}|{_CLAUSE_NUMBER})", "$1"
    )
    for spelling, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(spelling), lit(canonical))
    return regexp_replace(replace(normalized, lit(" ")), r"[^a-z\n\p{L}\p{N}]++", "")


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)


def compute_license_digests(license_texts: DataFrame) -> DataFrame:
    """Build a catalogue of distinct (`license`, `digest`) pairs from the `license` and `text` columns."""
    canonical_df = license_texts.select(
        "license", canonicalize_lines(col("text")).alias("lines")
    )
    valid_df = canonical_df.filter(r"license IS NOT NULL AND lines RLIKE '[^\n]'")
    return valid_df.select("license", _digest(col("lines")).alias("digest")).distinct()


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build the digest catalogue of common licenses, file headers and one-sentence notices."""
    licenses, texts = zip(*get_known_license_texts())
    short_digests_df = compute_license_digests(
        spark.createDataFrame(pa.table({"license": licenses, "text": texts}))
    )
    licenses, digests = zip(*LONG_TEXT_DIGESTS)
    return short_digests_df.union(
        spark.createDataFrame(pa.table({"license": licenses, "digest": digests}))
    )


def scan_licenses(
    documents: DataFrame, catalogue: DataFrame | None = None, max_paragraphs: int = 8
) -> DataFrame:
    """Return `doc_id`, `canonical_sha256`, `whole_text_license`, `licenses` and `matches` for each document.

    The whole text is looked up in `catalogue`, which defaults to the built-in one. If it has no match,
    matches on single lines and on up to `max_paragraphs` consecutive paragraphs are used instead. These
    detect a standalone notice or file header within a longer text. Each match has a `license`, a `scope`
    (`text`, `paragraph` or `line`) and the 1-based `number` of the segment where it starts.

    Null and empty texts get the digest of the empty string and never match. Long texts are not truncated.
    All licenses that share a digest match, and the first by name becomes the `whole_text_license`.
    Duplicate rows produce a single output row, and a null `doc_id` is treated like any other ID. Other
    columns are ignored, and empty input returns no rows.
    """
    sized_catalogue = measure(
        build_default_catalogue(documents.sparkSession)
        if catalogue is None
        else catalogue
    )
    lines = canonicalize_lines(expr("coalesce(string(text), '')")).alias("lines")
    scopes = {
        "text": "array(lines)",
        "paragraph": r"split(btrim(lines, '\n'), '\n\n+')",
        "line": r"split(lines, '\n')",
    }
    stack_args = ", ".join(
        f"'{name}', {split_sql}" for name, split_sql in scopes.items()
    )
    max_window_sql = f"least({max_paragraphs}, size(parts) - 1)"
    windows_sql = r"transform(sequence(1, size(parts) - n + 1), _at -> array_join(slice(parts, _at, n), '\n'))"
    segments_df = (
        documents.select("doc_id", row_key(), lines)
        .selectExpr(
            "doc_id", "row_key", f"stack({len(scopes)}, {stack_args}) AS (scope, parts)"
        )
        .filter("scope = 'text' OR size(parts) > 1")
        .selectExpr(
            "*",
            f"explode(sequence(1, if(scope = 'paragraph', {max_window_sql}, 1))) AS n",
        )
        .selectExpr(
            "doc_id",
            "row_key",
            "scope",
            f"posexplode(if(n = 1, parts, {windows_sql})) AS (place, part)",
        )
        .filter(r"scope != 'paragraph' OR contains(part, '\n')")
        .select(
            "doc_id",
            "row_key",
            "scope",
            expr("place + 1 AS number"),
            _digest(col("part")).alias("digest"),
        )
    )
    return (
        broadcast_or_salted_join(segments_df, sized_catalogue, ["digest"], "left")
        .filter("scope = 'text' OR license IS NOT NULL")
        .groupBy("doc_id", "row_key")
        .agg(
            expr("max(digest) FILTER (WHERE scope = 'text') AS canonical_sha256"),
            expr("min(license) FILTER (WHERE scope = 'text') AS whole_text_license"),
            expr(
                "sort_array(collect_set(if(license IS NULL, NULL, struct(license, scope, number)))) AS matches"
            ),
        )
        .withColumn(
            "matches",
            expr(
                "filter(matches, _match -> whole_text_license IS NULL OR _match.scope = 'text')"
            ),
        )
        .withColumn("licenses", array_distinct("matches.license"))
        .select(
            "doc_id", "canonical_sha256", "whole_text_license", "licenses", "matches"
        )
    )
