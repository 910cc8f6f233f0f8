"""Queries for splice junctions, indels and fusions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from readspark.config import FusionRules
from readspark.operators import junctions, models
from readspark.operators.genome import tile_genome
from readspark.operators.mates import find_closure_candidates
from readspark.operators.segments import chain_segments
from readspark.operators.transcripts import build_transcript_models
from readspark.plans import reports
from readspark.queries.archive import unpack
from readspark.scratch import scratch_path
from readspark.session import run_concurrently
from readspark.sources import sites
from readspark.sources.tables import load


def annotation_junctions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Derive the known splice junctions from the exons of the annotated transcripts."""
    annotation = load(spark, tables, "annotation")
    return reports.list_annotation_junctions(
        annotation, output or scratch_path(spark, "junctions")
    )


def segment_gap_candidates(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find candidate junctions, indels and fusions from the gaps between adjacent segment hits."""
    gaps = reports.report_segment_gaps(
        load(spark, tables, "mapper_hits"), output or scratch_path(spark, "gaps")
    )
    return gaps.select(
        "left_hit_id",
        "right_hit_id",
        "experiment",
        "kind",
        "left_end",
        "right_start",
        "gap",
    )


def chain_segment_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Chain each read's segment hits into full-length alignments with introns and indels."""
    return chain_segments(load(spark, tables, "mapper_hits"))


def fusion_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report well-supported fusion breakpoints, excluding the mitochondrial contig."""
    rules = FusionRules(ignored_contigs=("chrM",))
    return reports.report_fusions(
        load(spark, tables, "mapper_hits"),
        output or scratch_path(spark, "fusions"),
        rules,
    )


def junction_database(
    spark: SparkSession, tables: str, output: str | None = None, **switches: bool
) -> DataFrame:
    """Merge and deduplicate annotated, user-supplied and discovered junctions and indels."""
    known_sites = load(spark, tables, "known_sites")
    site_list_paths = run_concurrently(
        spark,
        *[
            partial(unpack, known_sites.filter(f"kind = '{kind}'"), sites.LINE)
            for kind in sites.KINDS
        ],
    )
    return reports.build_site_database(
        load(spark, tables, "annotation"),
        sites.read_site_lists(spark, dict(zip(sites.KINDS, site_list_paths))),
        load(spark, tables, "mapper_hits"),
        output or scratch_path(spark, "sites"),
        **switches,
    )


def closure_junction_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Find candidate introns between mates that exceed the library's expected inner distance."""
    return find_closure_candidates(
        load(spark, tables, "alignments"), load(spark, tables, "experiments")
    )


def closure_search_junctions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find the exact introns of every splice-site chain that gives distant mates the expected inner distance."""
    inputs = [
        load(spark, tables, name) for name in ("alignments", "genome", "experiments")
    ]
    return reports.search_closures(*inputs, output or scratch_path(spark, "closures"))


def junction_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report each experiment's splice junctions with their read support and anchor lengths."""
    return reports.report_junctions(
        load(spark, tables, "alignments"), output or scratch_path(spark, "junctions")
    )


def filter_junctions(spark: SparkSession, tables: str) -> DataFrame:
    """Filter out spurious junctions by intron length, anchors and read support relative to overlapping junctions."""
    return junctions.find_credible_junctions(
        load(spark, tables, "alignments"), tile_genome(load(spark, tables, "genome"))
    )


def indel_report(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Report each experiment's short insertions and deletions with their read support."""
    return reports.report_indels(
        load(spark, tables, "alignments"), output or scratch_path(spark, "indels")
    )


def classify_novel_junctions(spark: SparkSession, tables: str) -> DataFrame:
    """Classify observed junctions against the annotation and user-supplied sites, and add their splice motifs."""
    return junctions.classify_junctions(
        load(spark, tables, "alignments"),
        build_transcript_models(load(spark, tables, "annotation")),
        load(spark, tables, "known_sites"),
        tile_genome(load(spark, tables, "genome")),
    )


def learn_splice_site_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train a splice donor classifier on the annotation and score every GT site within a transcript."""
    transcripts = build_transcript_models(load(spark, tables, "annotation"))
    return models.score_donor_sites(
        models.extract_donor_sites(
            transcripts, tile_genome(load(spark, tables, "genome"))
        )
    )
