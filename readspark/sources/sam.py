"""Parsers for SAM text: alignment lines, header lines and aligner record dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from readspark.functions import sam
from readspark.functions.text import integer, split_tabs, join_tabs, words
from readspark.operators.columns import evaluate_once

# Canonical order of the tag fields (1-based positions) for dumped records, keyed by field count,
# and for lines in a sorted bin file.
DUMP_TAG_ORDER = {
    13: (12,),
    20: (18, 16, 15, 17, 13, 14, 12, 19),
    21: (18, 19, 16, 15, 17, 13, 14, 12, 20),
}
BIN_TAG_ORDER = (18, 16, 15, 17, 13, 14, 12, 20, 19)


def filter_header_lines(lines_df: DataFrame) -> DataFrame:
    """Return only the SAM header lines."""
    return lines_df.filter("startswith(line, '@')")


def parse_sam(lines_df: DataFrame) -> DataFrame:
    """Parse alignment lines into SAM columns, dropping header and empty lines.

    `reason` holds the parse error for a malformed line and is null for a valid one.
    """
    column_exprs = [
        (
            f"{integer(f'get(_fields, {i})', 'int')} AS {name}"
            if name in sam.INTEGER_FIELDS
            else f"get(_fields, {i}) AS {name}"
        )
        for i, name in enumerate(sam.FIELDS)
    ]
    error_cases = " ".join(
        f"WHEN {name} IS NULL THEN 'bad_{name}'" for name in sam.INTEGER_FIELDS
    )
    return (
        lines_df.filter("line != '' AND NOT startswith(line, '@')")
        .transform(evaluate_once, _fields=split_tabs("line"))
        .selectExpr(
            "*",
            *column_exprs,
            f"slice(_fields, {len(sam.FIELDS) + 1}, size(_fields)) AS tags",
        )
        .selectExpr(
            "*",
            f"CASE WHEN qual IS NULL THEN 'too_few_fields' {error_cases} END AS reason",
        )
        .drop("_fields")
    )


def parse_contig_lines(header_df: DataFrame) -> DataFrame:
    """Return the `@SQ` header lines with their `contig` and `contig_length`, which are null if missing."""

    def extract_field(key: str) -> str:
        return f"substr(get(filter({split_tabs('line')}, _f -> startswith(_f, '{key}:')), 0), 4)"

    return header_df.filter(r"substring_index(line, '\t', 1) = '@SQ'").selectExpr(
        "line_no",
        "line",
        f"nullif({extract_field('SN')}, '') AS contig",
        f"{integer(extract_field('LN'))} AS contig_length",
    )


def dictionary(header_df: DataFrame) -> DataFrame:
    """Build the sequence dictionary from the first `@SQ` line of each contig. `line_no` defines the contig order."""
    return (
        parse_contig_lines(header_df)
        .filter("contig IS NOT NULL")
        .groupBy("contig")
        .agg(expr("min(struct(line_no, line, contig_length)) AS entry"))
        .select("contig", "entry.*")
    )


def _reorder_tags_expr(
    tag_order: Sequence[int], strip_patterns: dict[int, str] | None = None
) -> str:
    positions = [*range(1, len(sam.FIELDS) + 1), *tag_order]
    field_exprs = {
        position: f"coalesce(get(_fields, {position - 1}), '')"
        for position in positions
    }
    for position, pattern in (strip_patterns or {}).items():
        field_exprs[position] = (
            f"regexp_replace({field_exprs[position]}, r'(?s)^(.*?){pattern}', '$1')"
        )
    return join_tabs(field_exprs.values())


def normalise_dump(lines_df: DataFrame) -> DataFrame:
    """Convert dumped aligner records to `sam_line`, which is null for lines that are not records.

    A dumped record wraps the SAM fields in `name:[ ... ]` and has its tags in storage order.
    """
    cases = " ".join(
        f"WHEN {n_fields} THEN "
        + _reorder_tags_expr(tag_order, {1: r":\[", n_fields - 1: r"\]"})
        for n_fields, tag_order in DUMP_TAG_ORDER.items()
    )
    return lines_df.selectExpr(
        "path", "line_no", f"{words('line')} AS _fields"
    ).selectExpr("path", "line_no", f"CASE size(_fields) {cases} END AS sam_line")


def parse_bin_files(lines_df: DataFrame, prefix: str = "") -> DataFrame:
    """Parse the `EXPERIMENT/CONTIG-POSITION` files under `prefix`, putting tags in canonical order.

    Returns `experiment`, `first_pos`, `path`, `line_no` and `sam_line`. The bin of unmapped
    reads and all other files are excluded.
    """
    rel_path_expr = f"substr(path, {len(prefix) + 1})"
    pattern = r"r'^([0-9]{1,18})/([^/]*)-([0-9]{1,18})\z'"
    return (
        lines_df.filter(col("path").startswith(prefix))
        .filter(
            f"{rel_path_expr} RLIKE {pattern} AND regexp_extract({rel_path_expr}, {pattern}, 2) != 'UNMAPPED'"
        )
        .selectExpr("*", f"{words('line')} AS _fields")
        .selectExpr(
            f"try_cast(regexp_extract({rel_path_expr}, {pattern}, 1) AS bigint) AS experiment",
            f"try_cast(regexp_extract({rel_path_expr}, {pattern}, 3) AS bigint) AS first_pos",
            "path",
            "line_no",
            f"{_reorder_tags_expr(BIN_TAG_ORDER)} AS sam_line",
        )
    )
