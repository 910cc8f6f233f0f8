"""Queries for sorting and binning alignments and for working with SAM headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark.functions.text import split_tabs
from readspark.operators.binning import BIN_KEYS
from readspark.operators.junctions import validate_sites
from readspark.operators.numbering import number_rows
from readspark.operators.sketches import compute_range_boundaries
from readspark.plans import regions, reports, sorting
from readspark.queries.archive import unpack_work_files, load_work_file_lines
from readspark.scratch import scratch_path
from readspark.session import get_shuffle_partitions
from readspark.sources.tables import load

BIN_SIZE = 100_000


def sort_alignments_into_bins(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sort all alignments into one SAM output per genomic bin and return a summary of the bins."""
    alignments = load(spark, tables, "alignments")
    header = load(spark, tables, "sam_header")
    return sorting.sort_into_bins(
        alignments, header, output or scratch_path(spark, "bins"), BIN_SIZE
    )


def _write_ordered_sam(
    spark: SparkSession, tables: str, output: str
) -> sorting.ExtractStats:
    alignments = load(spark, tables, "alignments")
    header = load(spark, tables, "sam_header")
    sorting.sort_into_bins(
        alignments,
        header,
        bins_path := scratch_path(spark, "bins"),
        BIN_SIZE,
        get_shuffle_partitions(spark),
    )
    return sorting.extract_ordered_sam(spark, bins_path, output)


def extract_ordered_sam(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sort alignments into bins, concatenate the bins into one sorted SAM output, and return its lines."""
    output = output or scratch_path(spark, "ordered")
    stats = _write_ordered_sam(spark, tables, output)
    fields_expr = (
        f"if(line_no > {stats.n_header_lines}, {split_tabs('line', 5)}, NULL) AS fields"
    )
    lines = regions.read_ordered_lines(spark, output).selectExpr(
        "line_no", "line", fields_expr
    )
    return lines.selectExpr(
        "line_no", "line", "fields[2] AS rname", "int(fields[3]) AS pos"
    )


def fetch_region_alignments(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the sorted SAM output and its index, then fetch the alignments overlapping each known indel."""
    output = output or scratch_path(spark, "ordered")
    _write_ordered_sam(spark, tables, output)
    indels = validate_sites(load(spark, tables, "known_sites")).filter(
        "kind != 'junction' AND reason IS NULL"
    )
    indel_regions = indels.selectExpr(
        "contig", "left_pos AS region_start", "right_pos + 1 AS region_end"
    )
    return regions.fetch_regions(output, indel_regions)


def merge_sorted_bins(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Concatenate each experiment's sorted bin files in numeric order."""
    input_dir = unpack_work_files(load_work_file_lines(spark, tables, "sort/%"))
    return sorting.merge_bin_files(
        spark, input_dir, output or scratch_path(spark, "merged"), prefix="sort/"
    )


def merge_new_alignments(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    delivered_from: str = "2024-03-06 00:00:00Z",
) -> DataFrame:
    """Store the alignments before `delivered_from`, upsert the rest, and return the rows ranked within each bin.

    The new batch is upserted twice to simulate a retry; the second upsert leaves the data unchanged.
    """
    store_path = output or scratch_path(spark, "store")
    alignments = load(spark, tables, "alignments")
    is_new = f"aligned_at >= TIMESTAMP '{delivered_from}'"
    for predicate in (f"NOT {is_new}", is_new, is_new):
        sorting.upsert_alignments(alignments.filter(predicate), store_path, BIN_SIZE)
    stored = (
        sorting.open_alignment_store(spark, store_path)
        .read()
        .select("aln_id", *BIN_KEYS, "pos", "mapq")
    )
    return number_rows(stored, BIN_KEYS, ["pos", "aln_id"], "sort_no")


def sequence_dictionary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each contig's file order, name order and alignment count, including contigs missing from the header."""
    header = load(spark, tables, "sam_header")
    alignments = load(spark, tables, "alignments")
    return reports.check_dictionary(
        header, alignments, output or scratch_path(spark, "dictionary")
    )


def build_sam_headers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build each experiment's output header from its read group and the sequence dictionary."""
    experiments = load(spark, tables, "experiments")
    header = load(spark, tables, "sam_header")
    return reports.write_headers(
        experiments, header, output or scratch_path(spark, "headers")
    )


def approx_balanced_bins(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the boundaries that partition the alignments into 100 ranges of roughly equal size."""
    return compute_range_boundaries(load(spark, tables, "alignments"))
