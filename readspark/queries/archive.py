"""Restore text files from archive tables that store one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from readspark.operators.numbering import number_rows
from readspark.scratch import scratch_path
from readspark.session import get_shuffle_partitions
from readspark.sinks.writers import write_text
from readspark.sources.expression import FPKM_FILE
from readspark.sources.tables import load


def load_work_file_lines(
    spark: SparkSession, tables_dir: str, pattern: str
) -> DataFrame:
    """Load the lines of the work files whose path matches the SQL LIKE `pattern`."""
    return load(spark, tables_dir, "work_files").filter(col("path").like(pattern))


def unpack(rows: DataFrame, line: str = "line", by: Sequence[str] = ()) -> str:
    """Write rows as text sorted by `line_no`, one file per value of `by`, and return the output directory."""
    spark = rows.sparkSession
    output_dir = scratch_path(spark, "unpacked")
    write_text(
        rows,
        output_dir,
        line,
        by,
        ["line_no"],
        get_shuffle_partitions(spark) if by else None,
    )
    return output_dir


def unpack_work_files(lines: DataFrame) -> str:
    """Write the work files under their paths in a scratch directory, and return that directory."""
    return unpack(lines.withColumnRenamed("path", "file"), by=["file"])


def unpack_color_runs(spark: SparkSession, tables_dir: str) -> str:
    """Write the read and quality files of the colour-space runs, and return the output directory."""
    return unpack_work_files(
        load(spark, tables_dir, "color_run_files").filter(
            "path LIKE ANY ('%.csfasta', '%.qual')"
        )
    )


def unpack_fpkm_tables(lines: DataFrame) -> str:
    """Write each experiment's FPKM table to its own subdirectory, and return the parent directory."""
    return unpack(lines.withColumn("file", lit(FPKM_FILE)), by=["experiment", "file"])


def restore_archive_line_numbers(
    rows: DataFrame, archived: DataFrame, keys: Sequence[str], column: str = "line_no"
) -> DataFrame:
    """Map the unpacked files' line numbers in `column` back to the archive's line numbers, which may have gaps."""
    is_dense = expr("min(line_no) = 1 AND max(line_no) = count(*) AS is_dense")
    if archived.groupBy(*keys).agg(is_dense).filter("NOT is_dense").isEmpty():
        return rows
    line_mapping = number_rows(
        archived.selectExpr(*keys, "line_no AS _archived"), keys, ["_archived"], column
    )
    return (
        rows.join(line_mapping, [*keys, column])
        .withColumn(column, col("_archived"))
        .select(*rows.columns)
    )
