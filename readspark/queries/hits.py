"""Queries that filter, rank, pair and validate the rows of the alignments table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from readspark.config import MinScoreFunction
from readspark.functions.sequence import format_fastq_record
from readspark.operators import hits, mates, models
from readspark.operators.ambiguity import compute_multihit_weights
from readspark.operators.genome import tile_genome
from readspark.operators.sketches import estimate_inner_distance_quantiles
from readspark.plans import reports
from readspark.scratch import scratch_path
from readspark.sources.tables import load

# The default threshold, the realignment threshold, and one rule of each type that depends on read length.
SCORE_RULES = ("C,-14,0", "C,-15,0", "L,-0.6,-0.6", "S,1,-1.25", "G,0,-1.5")


def compile_accepted_hits(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select the best accepted hits per read from the candidate alignments and write the final outputs."""
    alignments = load(spark, tables, "alignments")
    header = load(spark, tables, "sam_header")
    return reports.compile_accepted_hits(
        alignments, header, output or scratch_path(spark, "accepted")
    )


def filter_hits_by_score(
    spark: SparkSession, tables: str, rules: Sequence[str] = SCORE_RULES
) -> DataFrame:
    """For each rule, return the hits that meet the minimum score for their read length."""
    return hits.filter_by_score(
        load(spark, tables, "alignments"), [MinScoreFunction(rule) for rule in rules]
    )


def best_hits_per_read(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 hits per read, marking the primary hit and flagging reads over the limit."""
    return hits.select_best_hits(load(spark, tables, "alignments"))


def prefilter_multihit_reads(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Split reads into mapped, unmapped and those exceeding the multi-hit limit."""
    return reports.split_multihit_reads(
        load(spark, tables, "alignments"), output or scratch_path(spark, "split")
    )


def alignment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mapping statistics per experiment and mate."""
    return hits.summarize_mapping(load(spark, tables, "alignments"))


def recount_alignment_edits(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute each hit's mismatches and gaps against the genome, and flag stale NM tags."""
    return hits.recount_edits(
        load(spark, tables, "alignments"), tile_genome(load(spark, tables, "genome"))
    )


def export_unmapped_fastq(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export unmapped rows to two FASTQ files per experiment, alternating between mates 1 and 2."""
    numbered_reads = reports.export_unmapped(
        load(spark, tables, "alignments"), output or scratch_path(spark, "unmapped")
    )
    record_expr = format_fastq_record("qname", "mate", "seq", "qual")
    return numbered_reads.selectExpr(
        "experiment", "sort_no", "qname", "mate", f"{record_expr} AS record"
    )


def pair_unmapped_by_name(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Pair unmapped rows by read name, so that an orphan read cannot put later pairs out of sync."""
    return reports.export_unmapped_pairs(
        load(spark, tables, "alignments"), output or scratch_path(spark, "unmapped")
    )


def pair_mates(
    spark: SparkSession, tables: str, discordant: bool = True, mixed: bool = True
) -> DataFrame:
    """Select and classify the best hit pair per fragment, optionally excluding discordant or mixed pairs."""
    alignments = load(spark, tables, "alignments")
    experiments = load(spark, tables, "experiments")
    return mates.select_best_pairs(
        alignments, experiments, discordant=discordant, mixed=mixed
    )


def approx_inner_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate mate inner distance percentiles, for validating each experiment's declared value."""
    return estimate_inner_distance_quantiles(load(spark, tables, "alignments"))


def reweight_multihit_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Weight each multi-mapped read's locations in proportion to local read support."""
    return compute_multihit_weights(load(spark, tables, "alignments"))


def learn_base_error_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a model of mismatch probability from reported quality and cycle, and score held-out base calls."""
    tiles = tile_genome(load(spark, tables, "genome"))
    return models.predict_error_rates(
        models.count_base_calls(load(spark, tables, "alignments"), tiles)
    )
