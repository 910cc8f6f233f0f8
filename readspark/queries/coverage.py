"""Queries for genome coverage and expressed regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark.operators import assembly, coverage, loci
from readspark.operators.transcripts import build_transcript_models
from readspark.plans import reports
from readspark.scratch import scratch_path
from readspark.sources.tables import load


def coverage_islands(spark: SparkSession, tables: str) -> DataFrame:
    """Find the intervals of contiguous read coverage for each experiment and contig."""
    return coverage.find_coverage_islands(load(spark, tables, "alignments"))


def coverage_junction_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Find candidate introns between adjacent coverage islands, for reads too short to split into segments."""
    return coverage.find_island_gaps(load(spark, tables, "alignments"))


def depth_track(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute the run-length encoded, genome-wide read depth across all experiments."""
    return reports.report_depth(
        load(spark, tables, "alignments"), output or scratch_path(spark, "depth")
    )


def unannotated_expressed_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find covered regions that overlap no annotated exon, along with the nearest gene."""
    transcripts = build_transcript_models(load(spark, tables, "annotation"))
    return coverage.find_unannotated_regions(
        load(spark, tables, "alignments"), transcripts
    )


def transcribed_loci(spark: SparkSession, tables: str) -> DataFrame:
    """Find expressed loci by linking coverage islands through spliced reads and mates."""
    return loci.transcribed_loci(load(spark, tables, "alignments"))


def assemble_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble each experiment's isoforms from its alignments, and estimate their abundance."""
    return assembly.assemble_transcripts(load(spark, tables, "alignments"))
