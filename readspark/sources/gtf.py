"""Reader and parser for gene annotations in the nine-column GTF format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark import files
from readspark.errors import InputError
from readspark.functions.text import integer, split_tabs, join_tabs
from readspark.operators.columns import evaluate_once
from readspark.sources.lines import read_lines

MIN_FILE_BYTES = 10

# The GTF columns in file order, with their types. A dot stands for a missing value.
COLUMNS = {
    "seqname": "string",
    "source": "string",
    "feature": "string",
    "start_pos": "bigint",
    "end_pos": "bigint",
    "score": "double",
    "strand": "string",
    "frame": "int",
    "attributes": "string",
}

LINE = join_tabs(f"coalesce(string({name}), '.')" for name in COLUMNS)


def require_annotation(spark: SparkSession, path: str) -> None:
    """Raise an error if the annotation is missing or smaller than `MIN_FILE_BYTES`."""
    files.require_inputs_exist(spark, path)
    if files.size(spark, path) < MIN_FILE_BYTES:
        raise InputError(f"the annotation has under {MIN_FILE_BYTES} bytes: {path}")


def read_gtf(spark: SparkSession, path: str) -> DataFrame:
    """Read a GTF file as `line_no` and its nine columns. Fails if it is missing or smaller than `MIN_FILE_BYTES`."""
    require_annotation(spark, path)
    return parse_gtf(read_lines(spark, path))


def parse_gtf(lines_df: DataFrame) -> DataFrame:
    """Split GTF lines into typed columns, skipping comments and empty lines."""

    def cast_field(index: int, sql_type: str) -> str:
        field_expr = f"nullif(get(_fields, {index}), '.')"
        return (
            integer(field_expr, sql_type)
            if "int" in sql_type
            else f"try_cast({field_expr} AS {sql_type})"
        )

    fields_expr = split_tabs(r"trim(TRAILING '\r' FROM line)", len(COLUMNS))
    return (
        lines_df.filter(r"line RLIKE r'^[^#\r]'")
        .transform(evaluate_once, _fields=fields_expr)
        .selectExpr(
            "line_no",
            *[
                f"{cast_field(i, sql_type)} AS {name}"
                for i, (name, sql_type) in enumerate(COLUMNS.items())
            ],
        )
    )


def attribute_expr(key: str) -> str:
    """Build SQL that extracts the value of the first `key "value";` entry in `attributes`, null if missing or empty."""
    pattern = f'^(?:[^";]*+(?:"[^"]*+")?;)*? *{key} "([^"]*)"'
    return f"nullif(regexp_extract(attributes, '{pattern}', 1), '')"
