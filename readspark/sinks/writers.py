"""Writers for sorted, partitioned text and table outputs.

Writing to an existing path fails, except in the writers that overwrite individual experiments.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from readspark import files
from readspark.operators.numbering import salted_sort
from readspark.session import get_shuffle_partitions

# Part files are numbered with five digits, so up to this many sort correctly by name.
_MAX_ORDERED_PARTS = 100_000


def arranged(
    df: DataFrame, order: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Sort `df` so that its part files, read in name order, are globally ordered by `order`."""
    if (tasks or get_shuffle_partitions(df.sparkSession)) > _MAX_ORDERED_PARTS:
        tasks = _MAX_ORDERED_PARTS
    return salted_sort(df, order, tasks)


def to_text_lines(
    df: DataFrame,
    line_expr: str,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Select the `by` columns and the SQL expression `line_expr`, sorted by `by` and `order` if `order` is given."""
    output_df = arranged(df, [*by, *order], tasks) if order else df
    return output_df.selectExpr(*by, f"{line_expr} AS _line")


def write_text(
    df: DataFrame,
    path: str,
    line_expr: str,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    tasks: int | None = None,
) -> None:
    """Write `line_expr` as one line per row, partitioned by `by` and sorted by `order` within each partition."""
    to_text_lines(df, line_expr, by, order, tasks).write.partitionBy(*by).text(path)


def write_single_file(lines_df: DataFrame, directory: str, file_name: str) -> None:
    """Write `line` to a single text file, ordered by `line_no`.

    Intended for headers, whose size does not grow with the number of reads.
    """
    spark = lines_df.sparkSession
    staging_path = f"{files.TemporaryDirectory(spark, directory, '_draft').path}/text"
    lines_df.repartition(1).sortWithinPartitions("line_no").select("line").write.text(
        staging_path
    )
    (part_file,) = files.names(spark, staging_path, "part-*")
    files.publish(spark, f"{staging_path}/{part_file}", f"{directory}/{file_name}")


def write_table(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write a Parquet table partitioned by `by` and sorted by `order` within each partition."""
    output_df = arranged(df, [*by, *order]) if order else df
    output_df.write.partitionBy(*by).parquet(path, compression=compression)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the table written from `df` to `path`, reusing the schema of `df` because the table may be empty."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_experiment_partitions(
    df: DataFrame, path: str, rerun_df: DataFrame, file_format: str = "parquet"
) -> None:
    """Write `df` partitioned by experiment, overwriting only the experiments in `rerun_df`.

    The new output is fully staged before existing data is modified. Nothing is deleted: old partitions
    are archived under `_replaced`, which readers skip. An experiment that now has no rows has no partition.
    """
    spark = df.sparkSession
    writer = df.write.partitionBy("experiment").format(file_format)
    if not files.exists(spark, path):
        writer.save(path)
        return
    staging_path = f"{files.TemporaryDirectory(spark, path, '_draft').path}/rows"
    writer.save(staging_path)
    archive_path = f"{path}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    for (experiment,) in rerun_df.select("experiment").distinct().collect():
        partition_dir = f"experiment={experiment}"
        for source, target in ((path, archive_path), (staging_path, path)):
            if files.exists(spark, f"{source}/{partition_dir}"):
                files.publish(
                    spark, f"{source}/{partition_dir}", f"{target}/{partition_dir}"
                )
