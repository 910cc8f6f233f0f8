"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from readspark.operators.binning import summarize_bins
from readspark.operators.genes import index_genes
from readspark.operators.transcripts import build_transcript_models
from readspark.scratch import scratch_path
from readspark.sources.tables import load
from readspark.streaming import jobs
from readspark.streaming.arrivals import backfill

BIN_SIZE = 10_000_000


def _run(
    spark: SparkSession, tables: str, table: str, job: Callable, output: str | None
) -> str:
    output = output or scratch_path(spark, "stream")
    backfill(load(spark, tables, table), table, partial(job, output=output))
    return output


def stream_read_preparation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Filter incoming reads and incrementally update each experiment's read summary."""
    return jobs.read_summary_table(
        _run(spark, tables, "seq_reads", jobs.prepare_reads, output)
    ).read(spark)


def stream_alignments_into_bins(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each incoming alignment to its genomic bin exactly once and return a summary of the bins."""
    output = _run(
        spark,
        tables,
        "alignments",
        partial(jobs.bin_alignments, bin_size=BIN_SIZE),
        output,
    )
    last_aligned_at = expr("max(aligned_at) AS last_aligned_at")
    summary = summarize_bins(
        jobs.read_binned_alignments(spark, output), last_aligned_at
    )
    return summary.select(
        "rname", "bin", "n_rows", "first_pos", "last_pos", "last_aligned_at"
    )


def stream_mate_matching(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Pair the alignments of mates that arrive separately."""
    return jobs.read_matched_mates(
        spark, _run(spark, tables, "alignments", jobs.match_mates, output)
    )


def stream_junction_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert junction support counts as alignments arrive."""
    return jobs.junction_table(
        _run(spark, tables, "alignments", jobs.count_junctions, output)
    ).read(spark)


def stream_gene_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally update per-gene fragment counts while experiments are still being aligned."""
    job = partial(
        jobs.count_genes,
        genes=index_genes(build_transcript_models(load(spark, tables, "annotation"))),
    )
    return jobs.gene_count_table(_run(spark, tables, "alignments", job, output)).read(
        spark
    )


def stream_mapping_rate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute each experiment's mapping rate over sliding time windows."""
    return jobs.mapping_rate_table(
        _run(spark, tables, "alignments", jobs.watch_mapping_rate, output)
    ).read(spark)
