"""Queries on raw reads: filtering, conversion, segmentation and library statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark.functions import color
from readspark.operators.reads import (
    convert_qualities,
    deduplicate_reads,
    segment_color_reads,
    segment_name_sql,
    segment_reads,
)
from readspark.operators.sketches import (
    find_frequent_kmers,
    estimate_library_complexity,
)
from readspark.plans import preparation
from readspark.queries.archive import load_work_file_lines
from readspark.scratch import scratch_path
from readspark.sources.color import parse_color_reads
from readspark.sources.tables import load

COLOR_FILES = "color/%"


def prepare_reads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Filter out short, low-quality, poly-A and low-complexity reads, and number the rest consecutively."""
    return preparation.prepare_reads(
        load(spark, tables, "seq_reads"), output or scratch_path(spark, "prepared")
    )


def convert_quality_scales(spark: SparkSession, tables: str) -> DataFrame:
    """Convert base qualities to phred33 and flag reads with missing or invalid quality strings."""
    reads = deduplicate_reads(
        load(spark, tables, "seq_reads"), "experiment", "seq", "qual"
    )
    converted = convert_qualities(reads, load(spark, tables, "experiments"))
    return converted.select("read_id", "scale", "status", "qual33", "mean_quality")


def encode_color_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Convert reads from base space to color space."""
    reads = deduplicate_reads(load(spark, tables, "seq_reads"), "seq")
    return reads.selectExpr("read_id", f"{color.encode('seq')} AS colors")


def decode_color_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Convert reads from color space to base space."""
    reads = parse_color_reads(load_work_file_lines(spark, tables, COLOR_FILES))
    return reads.selectExpr(
        "path", "read_no", "title", f"{color.decode('colors')} AS bases"
    )


def split_color_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Split color-space reads into segments that each begin with their own primer base."""
    segments = segment_color_reads(
        parse_color_reads(load_work_file_lines(spark, tables, COLOR_FILES))
    )
    name_expr = f"{segment_name_sql('title')} AS seg_name"
    return segments.selectExpr(
        "path", "read_no", "seg_num", "n_segs", name_expr, "seg_seq", "seg_qual"
    )


def split_reads_into_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Split reads into the segments that are mapped during the junction search."""
    segments = segment_reads(
        deduplicate_reads(load(spark, tables, "seq_reads"), "name", "seq", "qual")
    )
    name_expr = f"{segment_name_sql('name')} AS seg_name"
    return segments.selectExpr(
        "read_id", "seg_num", "n_segs", "seg_offset", name_expr, "seg_seq", "seg_qual"
    )


def approx_distinct_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate library complexity as the number of distinct sequences, per experiment and overall."""
    return estimate_library_complexity(load(spark, tables, "seq_reads"))


def approx_frequent_kmers(spark: SparkSession, tables: str) -> DataFrame:
    """Find overrepresented 20-mers, such as adapters and poly-A."""
    return find_frequent_kmers(load(spark, tables, "seq_reads"))
