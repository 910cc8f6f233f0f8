"""Expression jobs: compute FPKM from alignments or raw reads, compute coverage, and compare the two."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from readspark import files
from readspark.config import require
from readspark.functions.text import join_tabs
from readspark.operators import comparison, genes
from readspark.operators.hits import extract_hits
from readspark.operators.transcripts import build_transcript_models
from readspark.plans import spliced
from readspark.reporting import quarantine_rows
from readspark.scratch import measure
from readspark.session import run_concurrently
from readspark.sinks.formats import write_delimited, write_fpkm_tables
from readspark.sinks.writers import read_back, write_table, write_text
from readspark.sources.expression import (
    parse_fpkm,
    parse_matrix,
    parse_ranges,
    read_fpkm_lines,
)
from readspark.sources.lines import read_lines


def _write_expression(
    hits: DataFrame, transcripts: DataFrame, output: str
) -> DataFrame:
    expression = measure(
        genes.compute_gene_fpkm(hits, genes.index_genes(transcripts))
    ).rows
    write_fpkm_tables(expression, output)
    return expression.drop("locus")


def quantify(alignments: DataFrame, annotation: DataFrame, output: str) -> DataFrame:
    """Write each experiment's FPKM table to a subdirectory of the new directory `output`."""
    files.require_outputs_absent(alignments.sparkSession, output)
    return _write_expression(
        extract_hits(alignments), build_transcript_models(annotation), output
    )


@dataclass(frozen=True)
class ExpressionResult:
    """FPKM per gene and experiment, and the number of failed experiments."""

    expression: DataFrame
    n_failed: int


def analyse(
    spark: SparkSession,
    job: spliced.SplicedJob,
    alignment_output: str,
    expression_output: str,
    n_experiments: int = 0,
) -> ExpressionResult:
    """Align the reads of all experiments in one run and quantify gene expression.

    An experiment fails if it produces no alignments, whether due to missing or unreadable files or
    to invalid reads. Experiments 1 to `n_experiments` are expected even if they have no reads.
    Failed experiments are listed in `_failed` and do not stop the others from completing.
    """
    require(job.annotation is not None, "quantifying genes needs an annotation")
    job.check_inputs(spark)
    files.require_outputs_absent(spark, alignment_output, expression_output)
    alignment_run = spliced.align(
        spark, job, alignment_output, stop_after="map_spliced"
    )
    unaligned_experiments = (
        alignment_run.summary()
        .select("experiment", "n_in", "n_kept", "n_alignments")
        .union(spark.range(1, n_experiments + 1).selectExpr("id", "0", "0", "0"))
        .groupBy("experiment")
        .agg(
            *[
                expr(f"sum({name}) AS {name}")
                for name in ("n_in", "n_kept", "n_alignments")
            ]
        )
        .filter("n_alignments = 0")
    )
    expression, failed_experiments, _ = run_concurrently(
        spark,
        lambda: _write_expression(
            alignment_run.hits(), alignment_run.transcripts, expression_output
        ),
        lambda: measure(unaligned_experiments).rows,
        lambda: alignment_run.advance("report"),
    )
    return ExpressionResult(
        expression,
        quarantine_rows(
            failed_experiments,
            f"{expression_output}/_failed",
            "failed experiments",
            logging.ERROR,
        ),
    )


def write_coverage_matrix(
    alignments: DataFrame, annotation: DataFrame, experiments: DataFrame, output: str
) -> DataFrame:
    """Write `matrix.txt` (one row per gene, one column per experiment) and `genes.txt` in the same row order."""
    spark = alignments.sparkSession
    files.require_outputs_absent(spark, output)
    gene_index = genes.index_genes(build_transcript_models(annotation))
    coverage = measure(
        genes.compute_gene_coverage(alignments, gene_index, experiments)
    ).rows
    matrix_rows = coverage.groupBy("gene_id").agg(
        expr("sort_array(collect_list(struct(experiment, coverage))) AS row")
    )
    gene_line_sql = join_tabs(["gene_id", "locus", "gene_length"])
    run_concurrently(
        spark,
        lambda: write_text(
            matrix_rows,
            f"{output}/matrix.txt",
            "array_join(row.coverage, ' ')",
            order=["gene_id"],
        ),
        lambda: write_text(
            genes.summarize_genes(gene_index),
            f"{output}/genes.txt",
            gene_line_sql,
            order=["gene_id"],
        ),
    )
    return coverage


def compare_coverage(
    spark: SparkSession,
    experiments: int | Sequence[int],
    fpkm_folder: str,
    matrix_file: str,
    range_file: str,
    output: str,
) -> DataFrame:
    """Write coverage and FPKM per experiment and gene to `points`, and quarantine invalid lines in `malformed`.

    `experiments` is either a count, if the IDs start at 1, or the IDs of the matrix columns. Line
    n of the matrix corresponds to line n of the range file.
    """
    if isinstance(experiments, int):
        require(experiments > 0, "the number of experiments must be positive")
        experiments = range(1, experiments + 1)
    files.require_inputs_exist(spark, fpkm_folder, matrix_file, range_file)
    files.require_outputs_absent(spark, output)
    fpkm_rows, matrix, ranges = run_concurrently(
        spark,
        lambda: parse_fpkm(read_fpkm_lines(spark, fpkm_folder)),
        lambda: parse_matrix(read_lines(spark, matrix_file), len(experiments)),
        lambda: parse_ranges(read_lines(spark, range_file)),
    )
    malformed_lines = (
        fpkm_rows.filter("reason IS NOT NULL")
        .selectExpr("'fpkm' AS input", "experiment", "line_no", "reason")
        .union(
            ranges.filter("range_start IS NULL").selectExpr(
                "'ranges'", "NULL", "gene_no", "'bad_range'"
            )
        )
        .union(
            matrix.filter("exists(coverages, _value -> _value IS NULL)").selectExpr(
                "'matrix'", "NULL", "gene_no", "'bad_value'"
            )
        )
    )

    def write_points() -> DataFrame:
        points = measure(
            comparison.build_coverage_points(ranges, matrix, fpkm_rows, experiments)
        ).rows
        write_delimited(points, f"{output}/points", ["gene_no"], by=["experiment"])
        return points

    points, _ = run_concurrently(
        spark,
        write_points,
        lambda: quarantine_rows(
            malformed_lines, f"{output}/malformed", "malformed lines"
        ),
    )
    return points


def write_expression_vectors(points: DataFrame, output: str) -> DataFrame:
    """Write each experiment's coverage and FPKM vectors, then read them back and return them."""
    chunks = comparison.build_vector_chunks(points)
    write_table(chunks, output, by=["experiment"])
    return comparison.merge_vector_chunks(read_back(chunks, output))
