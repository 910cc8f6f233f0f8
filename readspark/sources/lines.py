"""Read text files as numbered lines, the common input of all format parsers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from readspark import files
from readspark.operators.numbering import number_presorted_rows
from readspark.session import batched_listing

MAX_COMMENT_LINES = 10

# Metadata identifying a line's input split, and the sort keys for the splits of one file (see `file_column_exprs`).
SPLIT_METADATA_EXPRS = (
    "_metadata.file_path AS _file",
    "_metadata.file_block_start AS _split",
)
SPLIT_ORDER = ("_piece", "_part", "_file", "_split")

_PART_FILE_PATTERN = r"r'(/part=[^/]*)?/part-([0-9]+)-[^/]*\z'"
_COMPRESSION_SUFFIX = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


def scan_text(
    spark: SparkSession, paths: str | Sequence[str], **options: str
) -> DataFrame:
    """Recursively read the lines of all files under `paths` as `value`, decompressing by file extension."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    with batched_listing(spark):
        return spark.read.options(**options).text(
            paths, lineSep="\n", recursiveFileLookup=True
        )


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    relative_to: str | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read text files as `path`, `line_no` (1-based within each file) and `line`.

    Large files are read in parallel. A directory of Spark part files is treated as one logical file
    named after the directory, and a directory `file=NAME` as the file NAME, so every text output of
    this library is a valid input. `path` excludes the compression suffix. `only` optionally restricts
    the read to the given file URIs.
    """
    raw_df = scan_text(spark, paths).selectExpr(*SPLIT_METADATA_EXPRS, "value AS line")
    filtered_df = (
        raw_df if only is None else raw_df.filter(col("_file").isin(list(only)))
    )
    file_exprs = file_column_exprs(spark, relative_to)
    numbered_df = number_presorted_rows(
        filtered_df, ["_file", "_split"], ["_whole"], SPLIT_ORDER, "line_no", file_exprs
    )
    return numbered_df.select("path", "line_no", "line")


def file_column_exprs(spark: SparkSession, relative_to: str | None) -> list[str]:
    """Build SQL that derives the logical file (`_whole`), its `path` and the part sort keys from the URI `_file`."""
    prefix_length = (
        len(files.get_absolute_path(spark, relative_to).rstrip("/")) + 1
        if relative_to
        else 0
    )
    return [
        f"{_logical_file_expr('_file')} AS _whole",
        f"substr(regexp_replace(_whole, r'{_COMPRESSION_SUFFIX}', ''), {prefix_length + 1}) AS path",
        f"regexp_extract(_file, {_PART_FILE_PATTERN}, 1) AS _piece",
        f"try_cast(regexp_extract(_file, {_PART_FILE_PATTERN}, 2) AS bigint) AS _part",
    ]


def get_logical_path(spark: SparkSession, path: str) -> str:
    """Return the `path` value that `read_lines` assigns to the lines of a file."""
    return re.sub(_COMPRESSION_SUFFIX, "", files.get_absolute_path(spark, path))


def _logical_file_expr(uri_expr: str) -> str:
    def percent_decode(text_expr: str) -> str:
        return f"url_decode(replace({text_expr}, '+', '%2B'))"

    path_expr = percent_decode(f"regexp_replace({uri_expr}, '^[^/]*(//[^/]*)?', '')")
    segments_expr = f"split(regexp_replace({path_expr}, {_PART_FILE_PATTERN}, ''), '/')"
    segment_name_expr = (
        f"if(startswith(_name, 'file='), {percent_decode('substr(_name, 6)')}, _name)"
    )
    return f"array_join(transform({segments_expr}, _name -> {segment_name_expr}), '/')"


def detect_sequence_formats(lines_df: DataFrame) -> DataFrame:
    """Return the `path`, `format` and `first_line` of each FASTQ or FASTA file.

    The format is inferred from the first line starting with `@` or `>` within the first
    `MAX_COMMENT_LINES` lines. Files of unknown format are omitted.
    """
    return (
        lines_df.filter(
            f"line_no <= {MAX_COMMENT_LINES} AND left(line, 1) IN ('@', '>')"
        )
        .groupBy("path")
        .agg(
            expr(
                "if(min_by(startswith(line, '@'), line_no), 'fastq', 'fasta') AS format"
            ),
            expr("min(line_no) AS first_line"),
        )
    )
