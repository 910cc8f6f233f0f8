"""Load sequencing text files into typed tables, quarantining and reporting invalid records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readspark import files
from readspark.config import require
from readspark.operators.read_files import (
    check_files,
    experiment_status,
    judge_files,
    mate_files,
)
from readspark.operators.transcripts import (
    describe_transcripts,
    extract_exon_rows,
    explode_exons,
    validate_transcripts,
)
from readspark.reporting import log, quarantine_rows
from readspark.scratch import materialize, measure
from readspark.session import run_concurrently
from readspark.sinks.writers import (
    read_back,
    overwrite_experiment_partitions,
    write_table,
    write_text,
)
from readspark.sources import sam
from readspark.sources.color import parse_color_runs
from readspark.sources.expression import parse_fpkm, read_fpkm_lines
from readspark.sources.fasta import fasta_chunks, fasta_records, locate_lines
from readspark.sources.fastq import FastqFiles, read_fastq
from readspark.sources.gtf import read_gtf
from readspark.sources.lines import get_logical_path, read_lines

UNUSABLE_FILE_CONDITION = "format = 'unknown' OR mixed"


def _validate_paths(
    spark: SparkSession, paths: str | Sequence[str], output: str
) -> tuple[list[str], str | None]:
    """Check that the inputs exist and the output does not, and return the input paths and their root."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files.require_inputs_exist(spark, *paths)
    files.require_outputs_absent(spark, output)
    return paths, _get_input_root(spark, paths)


def _get_input_root(spark: SparkSession, paths: list[str]) -> str | None:
    """Return the root for relative file names: the input if it is a single directory, otherwise None."""
    return paths[0] if len(paths) == 1 and files.is_directory(spark, paths[0]) else None


def _open(spark: SparkSession, paths: str | Sequence[str], output: str) -> DataFrame:
    return read_lines(spark, *_validate_paths(spark, paths, output))


def load_fastq(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    compress: bool = False,
    codec: str = "gzip",
) -> DataFrame:
    """Write the valid reads from FASTQ files to a table, and return all records, including parse errors.

    Each malformed file is listed in `_faults` with the record number and the reason.
    """
    fastq = read_fastq(spark, *_validate_paths(spark, paths, output))
    write_table(fastq.reads, output, compression=codec if compress else "none")
    quarantine_rows(
        fastq.faults,
        f"{output}/_faults",
        "FASTQ files that stop at a fault",
        logging.ERROR,
    )
    return read_back(fastq.reads, output).unionByName(
        fastq.faults, allowMissingColumns=True
    )


def load_experiment_reads(
    fastq: FastqFiles, prefix: str = "", allow_single_end: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the status of each experiment in paired read files, and the reads of those with status `ok`.

    With `allow_single_end`, mates are not reported as missing if the input has no mate 2 files at all.
    """
    selected_files = measure(
        mate_files(fastq.files, prefix), n_second="count_if(mate = 2)"
    )
    is_paired = selected_files.facts["n_second"] > 0 or not allow_single_end
    status = measure(experiment_status(selected_files.rows, fastq.files, is_paired))
    ready_files = status.lookup.filter("status = 'ok'").selectExpr(
        "run", "experiment", "stack(2, 1, path1, 2, path2) AS (mate, path)"
    )
    return status.rows, fastq.reads.join(ready_files, "path").drop("path")


def load_experiments(
    spark: SparkSession, folder: str, output: str, prefix: str = ""
) -> DataFrame:
    """Write the reads of all complete experiments in `folder` to one table, and return each experiment's status."""
    status, reads = load_experiment_reads(
        read_fastq(spark, *_validate_paths(spark, folder, output)), prefix
    )
    write_table(reads, output, by=["experiment", "mate"])
    quarantine_rows(
        status.filter("status != 'ok'"),
        f"{output}/_not_ready",
        "experiments that are not ready",
    )
    return status


def load_read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    mate2_paths: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Load single-end or paired-end FASTQ files, possibly several per mate, into one table that all aligners accept.

    `paths` is either a directory of `RUN/E.M.fq` files or a list of mate 1 files for experiment 1, with
    the mate 2 files in `mate2_paths`. A non-FASTQ or malformed file is skipped entirely and listed in
    `_left_out`. `read_no` is sequential across the files of an experiment and mate, ordered by path.
    """
    if isinstance(paths, str):
        fastq = read_fastq(spark, *_validate_paths(spark, paths, output))
        selected_files = measure(mate_files(fastq.files, prefix).drop("run"))
    else:
        files.require_inputs_exist(spark, *paths, *mate2_paths)
        files.require_outputs_absent(spark, output)
        fastq = read_fastq(spark, [*paths, *mate2_paths])
        file_rows = [
            (1, mate, get_logical_path(spark, path))
            for mate, mate_paths in enumerate((paths, mate2_paths), 1)
            for path in mate_paths
        ]
        selected_files = measure(
            spark.createDataFrame(
                file_rows, "experiment bigint, mate int, path string"
            ).distinct()
        )
    validated_files = measure(judge_files(selected_files.rows, fastq.files))
    reads = fastq.reads.join(
        validated_files.lookup.filter("reason IS NULL"), "path"
    ).selectExpr(
        "ids_before + read_no AS read_id",
        "n_before + read_no AS read_no",
        *"experiment mate path name descr seq qual".split(),
    )
    write_table(reads, output)
    skipped_files = validated_files.rows.filter("reason IS NOT NULL").select(
        "experiment", "mate", "path", "reason"
    )
    quarantine_rows(
        skipped_files,
        f"{output}/_left_out",
        "read files that are left out",
        logging.ERROR,
    )
    return read_back(reads, output)


def read_color_runs(
    spark: SparkSession, paths: str | Sequence[str], quality_paths: Sequence[str] = ()
) -> DataFrame:
    """Run `parse_color_runs` on a directory, or on a list of read files paired one-to-one with `quality_paths`."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    files.require_inputs_exist(spark, *paths, *quality_paths)
    if not quality_paths:
        return parse_color_runs(read_lines(spark, paths, _get_input_root(spark, paths)))
    require(
        len(paths) == len(quality_paths),
        "there must be as many quality files as read files",
    )
    read_to_quality_path = {
        get_logical_path(spark, path): get_logical_path(spark, quality_path)
        for path, quality_path in zip(paths, quality_paths)
    }
    return parse_color_runs(
        read_lines(spark, [*paths, *quality_paths]), read_to_quality_path
    )


def load_color_runs(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    quality_paths: Sequence[str] = (),
) -> DataFrame:
    """Load colour-space reads and their separate quality files into a table, listing invalid reads in `_rejected`."""
    files.require_outputs_absent(spark, output)
    reads = materialize(read_color_runs(spark, paths, quality_paths))
    write_table(reads.filter("status = 'ok'").drop("status"), output)
    rejected_reads = reads.filter("status != 'ok'").select("path", "read_no", "status")
    quarantine_rows(rejected_reads, f"{output}/_rejected", "unusable colour reads")
    return reads


def check_read_files(
    spark: SparkSession, folder: str, output: str, suffix: str = ".fq"
) -> DataFrame:
    """Validate read files before a run. Unknown and mixed formats are errors; short reads are warnings."""
    paths_and_root = _validate_paths(spark, folder, output)
    fastq = read_fastq(spark, *paths_and_root)
    fasta_locations = [
        location
        for row in fastq.files.filter("format = 'fasta'").collect()
        for location in row.locations
    ]
    checked_files = measure(
        check_files(
            fastq, read_lines(spark, *paths_and_root, only=fasta_locations), suffix
        )
    ).rows
    invalid_files = checked_files.filter(UNUSABLE_FILE_CONDITION)
    run_concurrently(
        spark,
        lambda: quarantine_rows(
            invalid_files,
            f"{output}/errors",
            "read files of unknown or mixed format",
            logging.ERROR,
        ),
        lambda: quarantine_rows(
            checked_files.filter("n_short > 0"),
            f"{output}/warnings",
            "files with very short reads",
        ),
    )
    return checked_files


def load_fasta(
    spark: SparkSession,
    paths: str | Sequence[str],
    output: str,
    step: int = 1000,
    overlap: int = 100,
) -> DataFrame:
    """Write FASTA records as a table of overlapping `chunks`, and quarantine invalid records in `rejected`."""
    located_lines = materialize(locate_lines(_open(spark, paths, output)))
    records = fasta_records(located_lines)
    rejected_records = records.filter("reason IS NOT NULL").drop("letters_before")
    chunks = fasta_chunks(located_lines, records, step, overlap)
    run_concurrently(
        spark,
        lambda: write_table(chunks, f"{output}/chunks"),
        lambda: quarantine_rows(
            rejected_records, f"{output}/rejected", "rejected FASTA records"
        ),
    )
    return read_back(chunks, f"{output}/chunks")


def load_sam(spark: SparkSession, paths: str | Sequence[str], output: str) -> DataFrame:
    """Load SAM files into the `alignments`, `headers` and `damaged` tables, and return the alignments."""
    lines = _open(spark, paths, output)
    parsed_rows = sam.parse_sam(lines)
    valid_rows = parsed_rows.filter("reason IS NULL").drop("line", "reason")
    malformed_lines = parsed_rows.filter("reason IS NOT NULL").select(
        "path", "line_no", "reason", "line"
    )
    run_concurrently(
        spark,
        lambda: write_table(valid_rows, f"{output}/alignments"),
        lambda: write_table(sam.filter_header_lines(lines), f"{output}/headers"),
        lambda: quarantine_rows(
            malformed_lines, f"{output}/damaged", "damaged SAM lines"
        ),
    )
    return read_back(valid_rows, f"{output}/alignments")


def normalise_dumps(
    spark: SparkSession, paths: str | Sequence[str], output: str
) -> DataFrame:
    """Write each text dump of aligner records as SAM text, and log how many non-record lines were dropped."""
    normalised_lines = sam.normalise_dump(_open(spark, paths, output))
    normalised_lines = measure(normalised_lines, n_dropped="count_if(sam_line IS NULL)")
    records = normalised_lines.rows.filter("sam_line IS NOT NULL")
    write_text(
        records.withColumnRenamed("path", "file"),
        output,
        "sam_line",
        by=["file"],
        order=["line_no"],
    )
    if normalised_lines.facts["n_dropped"]:
        log.warning(
            "%d lines of the dumps are no records and were dropped",
            normalised_lines.facts["n_dropped"],
        )
    return records


def load_annotation(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a GTF file into the `transcripts` and `exons` tables, quarantining invalid exons and transcripts."""
    files.require_outputs_absent(spark, output)
    annotation = read_gtf(spark, path)
    validation_results = measure(validate_transcripts(annotation)).rows
    valid_transcripts = validation_results.filter("reason IS NULL").drop("reason")
    transcripts = describe_transcripts(valid_transcripts)
    invalid_exons = extract_exon_rows(annotation).filter("reason IS NOT NULL")
    run_concurrently(
        spark,
        lambda: write_table(transcripts, f"{output}/transcripts"),
        lambda: write_table(explode_exons(valid_transcripts), f"{output}/exons"),
        lambda: quarantine_rows(
            invalid_exons, f"{output}/unusable_exons", "unusable exon rows"
        ),
        lambda: quarantine_rows(
            validation_results.filter("reason IS NOT NULL"),
            f"{output}/broken_transcripts",
            "broken transcripts",
        ),
    )
    return transcripts


def load_fpkm_tables(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Recursively load the FPKM tables in `folder` into the `fpkm` table, and return the full table.

    Reloading an experiment overwrites only that experiment's partitions in `fpkm` and `malformed`.
    """
    lines = read_fpkm_lines(spark, folder)
    parsed = measure(parse_fpkm(lines), n_malformed="count(reason)")
    valid_rows = parsed.rows.filter("reason IS NULL").drop("line", "reason")
    malformed_lines = parsed.rows.filter("reason IS NOT NULL").select(
        "experiment", "line_no", "reason", "line"
    )
    run_concurrently(
        spark,
        lambda: overwrite_experiment_partitions(valid_rows, f"{output}/fpkm", lines),
        lambda: overwrite_experiment_partitions(
            malformed_lines, f"{output}/malformed", lines
        ),
    )
    if parsed.facts["n_malformed"]:
        log.warning(
            "malformed FPKM lines: %d, listed in %s/malformed",
            parsed.facts["n_malformed"],
            output,
        )
    return read_back(valid_rows, f"{output}/fpkm")
