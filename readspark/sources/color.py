"""Parsers for colour-space reads, stored as FASTQ or as read files with separate integer quality files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, create_map, expr, lit, try_element_at

from readspark.functions.text import integer, trim_both
from readspark.operators.columns import evaluate_once
from readspark.operators.numbering import with_running_totals
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import materialize, measure

_MAX_QUALITY = 93


def parse_color_reads(lines_df: DataFrame) -> DataFrame:
    """Parse each complete record of four non-empty lines into `path`, `read_no`, `title`, `colors` and `qual`."""
    non_empty_df = lines_df.selectExpr(
        "path", "line_no", f"{trim_both('line')} AS line"
    ).filter("line != ''")
    field_offsets = {"title": 0, "colors": 1, "qual": 3}
    return (
        with_running_totals(non_empty_df, ["path"], "line_no", n=("sum", "1"))
        .selectExpr("path", "(n + 3) div 4 AS read_no", "(n - 1) % 4 AS field", "line")
        .groupBy("path", "read_no")
        .agg(
            *[
                expr(f"max(if(field = {i}, line, NULL)) AS {name}")
                for name, i in field_offsets.items()
            ]
        )
        .filter("qual IS NOT NULL")
    )


def _parse_entries(lines_df: DataFrame) -> DataFrame:
    """Parse each `>` entry into its `name`, `read_no` within the file and `body` lines, skipping comments."""
    trimmed_df = lines_df.selectExpr("path", "line_no", f"{trim_both('line')} AS line")
    content_df = trimmed_df.filter("left(line, 1) NOT IN ('', '#')")
    body_expr = (
        "collect_list(struct(line_no, line)) FILTER (WHERE NOT startswith(line, '>'))"
    )
    return (
        with_running_totals(
            content_df,
            ["path"],
            "line_no",
            read_no=("sum", "int(startswith(line, '>'))"),
        )
        .filter("read_no > 0")
        .groupBy("path", "read_no")
        .agg(
            expr(r"max(regexp_extract(line, r'^>([^ \t\r]*)')) AS name"),
            expr(f"sort_array({body_expr}).line AS body"),
        )
    )


def parse_color_runs(
    lines_df: DataFrame, quality_files: dict[str, str] | None = None
) -> DataFrame:
    """Parse each read file entry into `path`, `read_no`, `name`, `seq`, phred33 `qual` and `status`.

    `quality_files` maps each read file to its quality file. By default, `STEM.csfasta` is paired with
    `STEM.qual`. Each read is joined to the first quality entry with the same name, and a leading primer
    quality is dropped. The status is `bad_sequence`, `no_quality`, `bad_quality`, `length_mismatch` or `ok`.
    """
    if quality_files:
        quality_path_map = create_map(
            *[lit(path) for pair in quality_files.items() for path in pair]
        )
        quality_path_col = try_element_at(quality_path_map, "path")
    else:
        quality_path_col = expr(
            r"nullif(regexp_replace(path, r'\.csfasta\z', '.qual'), path)"
        )
    entries_df = materialize(
        _parse_entries(lines_df).withColumn("quality_path", quality_path_col)
    )
    reads_df = (
        entries_df.filter("quality_path IS NOT NULL")
        .withColumn("seq", array_join("body", ""))
        .drop("body")
    )
    qualities_df = (
        entries_df.filter("quality_path IS NULL")
        .groupBy(col("path").alias("quality_path"), "name")
        .agg(expr("min_by(array_join(body, ' '), read_no) AS written"))
    )
    scores_expr = rf"transform(regexp_extract_all(written, r'[^ \t\r]+', 0), _value -> {integer('_value', 'int')})"
    status_expr = r"""CASE WHEN seq NOT RLIKE r'^[ACGTN.][01234.N]{2,}\z' THEN 'bad_sequence'
        WHEN written IS NULL THEN 'no_quality'
        WHEN exists(values, _value -> _value IS NULL) THEN 'bad_quality'
        WHEN length(seq) - size(values) NOT IN (0, 1) THEN 'length_mismatch' ELSE 'ok' END"""
    phred33_expr = f"array_join(transform(values, _value -> char(33 + least(greatest(_value, 0), {_MAX_QUALITY}))), '')"
    qual_expr = (
        f"if(status = 'ok', right({phred33_expr}, length(seq) - 1), NULL) AS qual"
    )
    return (
        broadcast_or_salted_join(
            reads_df, measure(qualities_df), ["quality_path", "name"], "left"
        )
        .transform(evaluate_once, values=scores_expr)
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr("path", "read_no", "name", "seq", qual_expr, "status")
    )
