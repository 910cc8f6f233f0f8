"""Readers and parsers for expression study text files: FPKM tables, gene ranges and the coverage matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from readspark import files
from readspark.functions.text import integer, split_tabs
from readspark.operators.columns import evaluate_once
from readspark.scratch import measure
from readspark.sources.lines import read_lines

FPKM_FILE = "genes.fpkm_tracking"

# The columns of an FPKM table in file order.
FPKM_COLUMNS = (
    "tracking_id",
    "class_code",
    "nearest_ref_id",
    "gene_id",
    "gene_short_name",
    "tss_id",
    "locus",
    "length",
    "coverage",
    "FPKM",
    "FPKM_conf_lo",
    "FPKM_conf_hi",
    "FPKM_status",
)

_LOCUS_PATTERN = r"r'^([^:]+):([0-9]{1,18})-([0-9]{1,18})\z'"
_NUMBER_PATTERN = r"r'^[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z'"
_RANGE_PATTERN = r"r'^([0-9]{1,18})\.\.([0-9]{1,18})(\t|\z)'"


def _regex_group_expr(
    text_expr: str, pattern: str, group: int, sql_type: str = "bigint"
) -> str:
    return f"cast(nullif(regexp_extract({text_expr}, {pattern}, {group}), '') AS {sql_type})"


def read_fpkm_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the FPKM tables under `directory` as `experiment`, `line_no` and `line`.

    The experiment ID comes from each table's parent directory, named like `3` or `experiment=3`.
    """
    files.require_inputs_exist(spark, directory)
    pattern = rf"r'/(?:experiment=)?(-?[0-9]+)/\Q{FPKM_FILE}\E\z'"
    return (
        read_lines(spark, directory)
        .selectExpr(
            f"{_regex_group_expr('path', pattern, 1)} AS experiment", "line_no", "line"
        )
        .filter("experiment IS NOT NULL")
    )


def parse_fpkm(lines_df: DataFrame) -> DataFrame:
    """Parse FPKM lines into typed columns, dropping each experiment's first line (its header).

    `reason` holds the parse error for a malformed line and is null for a valid one.
    """
    locus_expr, fpkm_expr, status_expr = (
        f"get(_fields, {FPKM_COLUMNS.index(name)})"
        for name in ("locus", "FPKM", "FPKM_status")
    )
    headers = measure(
        lines_df.groupBy("experiment").agg(expr("min(line_no) AS line_no"))
    )
    return (
        lines_df.join(headers.lookup, ["experiment", "line_no"], "left_anti")
        .transform(evaluate_once, _fields=split_tabs("line"))
        .transform(
            evaluate_once,
            tracking_id="get(_fields, 0)",
            chrom=_regex_group_expr(locus_expr, _LOCUS_PATTERN, 1, "string"),
            locus_start=_regex_group_expr(locus_expr, _LOCUS_PATTERN, 2),
            locus_end=_regex_group_expr(locus_expr, _LOCUS_PATTERN, 3),
            fpkm=_regex_group_expr(fpkm_expr, _NUMBER_PATTERN, 0, "double"),
            status=status_expr,
        )
        .drop("_fields")
        .selectExpr(
            "*",
            "CASE WHEN chrom IS NULL THEN 'bad_locus' WHEN fpkm IS NULL THEN 'bad_fpkm' END AS reason",
        )
    )


def parse_ranges(lines_df: DataFrame) -> DataFrame:
    """Return each line's `gene_no`, `line` and `START..END` bounds. The bounds are null if it is malformed."""
    return lines_df.selectExpr(
        "line_no AS gene_no",
        "line",
        f"{_regex_group_expr('line', _RANGE_PATTERN, 1)} AS range_start",
        f"{_regex_group_expr('line', _RANGE_PATTERN, 2)} AS range_end",
    )


def parse_matrix(lines_df: DataFrame, n_experiments: int) -> DataFrame:
    """Parse each line into `gene_no` and `coverages`: one value per experiment, null if missing or not an integer."""
    values_expr = f"slice(concat(split(line, ' '), array_repeat('', {n_experiments})), 1, {n_experiments})"
    parsed_df = evaluate_once(
        lines_df, coverages=f"transform({values_expr}, _value -> {integer('_value')})"
    )
    return parsed_df.selectExpr("line_no AS gene_no", "coverages")


def get_experiment_ids(experiments_df: DataFrame) -> list[int]:
    """Return the experiment IDs in ascending order, which is the column order of the coverage matrix."""
    return sorted(
        row.experiment for row in experiments_df.select("experiment").collect()
    )
