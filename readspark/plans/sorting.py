"""Sort alignments by coordinate into bins, a globally ordered SAM output, or an incrementally updated store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from readspark import files
from readspark.config import require
from readspark.errors import InputError
from readspark.functions import sam
from readspark.functions.text import split_tabs
from readspark.operators.binning import (
    BIN_KEYS,
    summarize_bins,
    get_latest_alignments,
    with_bin,
)
from readspark.operators.numbering import number_rows
from readspark.plans.regions import write_region_index
from readspark.reporting import log
from readspark.scratch import SizedDataFrame, measure
from readspark.session import run_concurrently
from readspark.sinks.stores import PartitionStore, list_versions
from readspark.sinks.writers import (
    arranged,
    to_text_lines,
    overwrite_experiment_partitions,
    write_single_file,
    write_text,
)
from readspark.sources.lines import read_lines, scan_text
from readspark.sources.sam import dictionary, parse_bin_files
from readspark.sources.tables import SCHEMAS

HEADER_FILE = "header.sam"
PART_LINES = 100_000

# Marker file that stores the bin size. Its presence means the bins are complete and sorted by position and line.
_SORTED_NOTE = "_sorted_bin_size"

# Sections of the sorted SAM output, in order.
_HEADER, _KNOWN, _UNKNOWN, _UNMAPPED = range(4)


def sort_into_bins(
    alignments: DataFrame,
    header: DataFrame,
    output: str,
    bin_size: int,
    tasks: int = 100,
) -> DataFrame:
    """Write position-sorted SAM output per contig and bin, and return a summary of the bins.

    Each bin is a `file=LABEL` partition directory. Rows are spread evenly across `tasks` sort tasks, so a
    skewed bin is written by several tasks as consecutive part files. Ties on position are broken by the
    SAM line, which also allows a pileup at a single position to be split across tasks.
    """
    spark = alignments.sparkSession
    require(tasks > 0, "the number of sorting tasks must be positive")
    binned = with_bin(alignments, bin_size)
    files.require_outputs_absent(spark, output)
    summary = measure(summarize_bins(binned))
    labelled = binned.join(
        summary.lookup.selectExpr(*BIN_KEYS, "label AS file"), BIN_KEYS
    )
    lines = labelled.selectExpr("file", "pos", f"{sam.LINE} AS line")
    write_text(lines, output, "line", by=["file"], order=["pos", "line"], tasks=tasks)
    write_single_file(header, output, HEADER_FILE)
    files.write_metadata_file(spark, output, _SORTED_NOTE, str(bin_size))
    return summary.rows


@dataclass(frozen=True)
class ExtractStats:
    """Counts of the header lines and rows `extract_ordered_sam` wrote, and of the rows on unknown contigs."""

    n_header_lines: int
    n_rows: int
    n_unknown_contig: int


def extract_ordered_sam(
    spark: SparkSession,
    bins: str,
    output: str,
    keep_unknown: bool = False,
    part_lines: int = PART_LINES,
) -> ExtractStats:
    """Combine the output of `sort_into_bins` into one SAM output that is globally ordered across part files.

    The header (without `@HD`) comes first, then the contigs in dictionary order, then the rows
    without a contig. Rows on contigs missing from the dictionary are counted and dropped, or
    written after the known contigs if `keep_unknown` is set.

    Bins written by `sort_into_bins` are already sorted, so they are read once without a shuffle.
    Bins from other sources may be unsorted and are re-sorted. Each part file has at most `part_lines`
    lines, and the output includes the index that `fetch_regions` requires.
    """
    require(part_lines > 0, "a part needs at least one line")
    if not files.is_directory(spark, bins):
        raise InputError(f"the sorted bins must be a folder: {bins}")
    header_files = files.names(spark, bins, f"{HEADER_FILE}*")
    if len(header_files) != 1:
        raise InputError(
            f"expected exactly one {HEADER_FILE} in {bins}, found {len(header_files)}"
        )
    files.require_outputs_absent(spark, output)

    header = read_lines(spark, f"{bins}/{header_files[0]}")
    contig_order = measure(
        dictionary(header).selectExpr("contig AS rname", "line_no AS place")
    )
    preamble = header.filter("NOT startswith(line, '@HD')")
    write_filter = "true" if keep_unknown else f"section != {_UNKNOWN}"
    build_writer = (
        _concatenate_bins
        if files.exists(spark, f"{bins}/{_SORTED_NOTE}")
        else _sort_bins
    )
    counts = Observation()
    writer = build_writer(bins, preamble, contig_order, write_filter, counts).option(
        "maxRecordsPerFile", part_lines
    )
    with files.drafted(spark, output) as staging_path:
        # Readers never see the staging directory, so tasks can safely commit their own files (committer v2).
        writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2).text(
            staging_path
        )
        write_region_index(spark, staging_path)
    stats = ExtractStats(**counts.get)
    if stats.n_unknown_contig:
        action = "kept after the known contigs" if keep_unknown else "left out"
        log.warning(
            "%d rows on contigs that the header lacks were %s",
            stats.n_unknown_contig,
            action,
        )
    return stats


def _read_bin_rows(bins: str, places: SizedDataFrame, *extra_exprs: str) -> DataFrame:
    """Read the lines of all bins with `rname`, `pos`, their output `section` and their contig's sort key `place`."""
    section_expr = f"CASE WHEN NOT {sam.HAS_CONTIG} THEN {_UNMAPPED} WHEN place IS NULL THEN {_UNKNOWN} ELSE {_KNOWN} END"
    return (
        scan_text(places.rows.sparkSession, bins, pathGlobFilter="part-*")
        .selectExpr(
            "value AS line", f"{split_tabs('value', 5)} AS fields", *extra_exprs
        )
        .selectExpr("* EXCEPT (fields)", "fields[2] AS rname", "int(fields[3]) AS pos")
        .join(places.lookup, "rname", "left")
        .withColumn("section", expr(section_expr))
    )


def _filter_and_observe_counts(
    rows: DataFrame, is_written: str, counts: Observation
) -> DataFrame:
    """Filter rows by the `is_written` predicate. After the write, `counts` holds the `ExtractStats` fields."""
    return rows.observe(
        counts,
        expr(f"count_if(section = {_HEADER}) AS n_header_lines"),
        expr(f"count_if(section != {_HEADER} AND {is_written}) AS n_rows"),
        expr(f"count_if(section = {_UNKNOWN}) AS n_unknown_contig"),
    ).filter(is_written)


def _concatenate_bins(
    bins: str,
    preamble: DataFrame,
    places: SizedDataFrame,
    is_written: str,
    counts: Observation,
) -> DataFrameWriter:
    """Return a writer that copies each input split, in the task that reads it, to partitions named in sort order."""
    bin_size = int(
        files.read_metadata_file(preamble.sparkSession, f"{bins}/{_SORTED_NOTE}")
    )
    file_no_expr = "lpad(split_part(_metadata.file_name, '-', 2), 6, '0')"
    split_expr = f"{file_no_expr} || lpad(_metadata.file_block_start, 15, '0') AS split"
    contig_expr = (
        f"if(section = {_UNKNOWN}, hex(rname), lpad(coalesce(place, 0), 10, '0'))"
    )
    part_expr = f"concat_ws('-', section, {contig_expr}, lpad({sam.genomic_bin(bin_size)} + {1 << 31}, 10, '0'), split) AS part"
    bin_rows = _read_bin_rows(
        bins, places, split_expr, "monotonically_increasing_id() AS line_no"
    )
    rows = bin_rows.selectExpr("section", part_expr, "line_no", "line").union(
        preamble.repartition(1).selectExpr(
            f"{_HEADER}", f"'{_HEADER}-header'", "line_no", "line"
        )
    )
    # Repartition only if the dictionary is too large to broadcast, as the join then shuffles each part's rows.
    colocated = rows if places.is_small else rows.repartition("part")
    sorted_rows = _filter_and_observe_counts(
        colocated, is_written, counts
    ).sortWithinPartitions("part", "line_no")
    return sorted_rows.select("part", "line").write.partitionBy("part")


def _sort_bins(
    bins: str,
    preamble: DataFrame,
    places: SizedDataFrame,
    is_written: str,
    counts: Observation,
) -> DataFrameWriter:
    """Return a writer that globally sorts the rows of bins that are not known to be sorted."""
    # Dropped rows only need to be counted, so null out their payload before the sort.
    rows = _read_bin_rows(bins, places).withColumns(
        {
            name: expr(f"if({is_written}, {name}, NULL)")
            for name in ("rname", "pos", "line")
        }
    )
    header_rows = preamble.selectExpr(
        "line", "line_no AS place", f"{_HEADER} AS section"
    )
    sorted_rows = arranged(
        rows.unionByName(header_rows, allowMissingColumns=True),
        ["section", "place", "rname", "pos", "line"],
    )
    return (
        _filter_and_observe_counts(sorted_rows, is_written, counts).select("line").write
    )


def merge_bin_files(
    spark: SparkSession, folder: str, output: str, prefix: str = ""
) -> DataFrame:
    """Concatenate each experiment's bin files into one SAM output, ordered by their first position.

    Overwrites any existing output for the same experiment. Returns the lines with their `merged_no`.
    """
    files.require_inputs_exist(spark, folder)
    lines = parse_bin_files(read_lines(spark, folder, relative_to=folder), prefix)
    sort_keys = ["first_pos", "path", "line_no"]
    numbered, _ = run_concurrently(
        spark,
        lambda: number_rows(lines, ["experiment"], sort_keys, "merged_no"),
        lambda: overwrite_experiment_partitions(
            to_text_lines(lines, "sam_line", ["experiment"], sort_keys),
            output,
            lines,
            "text",
        ),
    )
    return numbered.select("experiment", "merged_no", "path", "sam_line")


def open_alignment_store(spark: SparkSession, path: str) -> PartitionStore:
    """Open the alignment table that `upsert_alignments` maintains, partitioned by contig and bin."""
    return PartitionStore(
        spark, path, StructType.fromDDL(f"{SCHEMAS['alignments']}, bin int"), BIN_KEYS
    )


def upsert_alignments(updates: DataFrame, path: str, bin_size: int) -> int:
    """Upsert alignments into the sorted store at `path`, and return the number of changed bins.

    An incoming alignment replaces the stored version if it is newer. Change detection reads only the
    key columns of the affected bins, and only the bins that change are rewritten.
    """
    spark = updates.sparkSession
    binned = with_bin(updates, bin_size)
    if not files.exists(spark, f"{path}/_bin_size"):
        files.write_metadata_file(spark, path, "_bin_size", str(bin_size))
    stored_bin_size = files.read_metadata_file(spark, f"{path}/_bin_size")
    require(
        stored_bin_size == str(bin_size),
        f"the store at {path} has bin size {stored_bin_size}",
    )

    store = open_alignment_store(spark, path)

    def merge_updates(bins: SizedDataFrame) -> DataFrame:
        existing = store.read(bins.rows).selectExpr("*", "false AS is_new")
        incoming = binned.join(bins.lookup, BIN_KEYS, "left_semi").selectExpr(
            "*", "true AS is_new"
        )
        return get_latest_alignments(existing.unionByName(incoming), "is_new")

    changed_bins = measure(binned.select(*BIN_KEYS).distinct())
    if list_versions(spark, path):
        changed_bins = measure(
            merge_updates(changed_bins).filter("is_new").select(*BIN_KEYS).distinct()
        )
    if changed_bins.n_rows:
        store.replace(merge_updates(changed_bins), changed_bins.rows, ["pos", "aln_id"])
    return changed_bins.n_rows
