"""Queries that quantify annotated genes and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark.operators import ambiguity, genes
from readspark.operators.hits import extract_hits
from readspark.operators.transcripts import build_transcript_models
from readspark.plans import expression
from readspark.scratch import SizedDataFrame, scratch_path
from readspark.sources.tables import load


def _load_gene_index(spark: SparkSession, tables: str) -> SizedDataFrame:
    return genes.index_genes(build_transcript_models(load(spark, tables, "annotation")))


def quantify_gene_fpkm(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute FPKM per gene and experiment."""
    alignments = load(spark, tables, "alignments")
    annotation = load(spark, tables, "annotation")
    return expression.quantify(
        alignments, annotation, output or scratch_path(spark, "fpkm")
    )


def approx_fpkm_from_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate gene FPKM from a deterministic 10% sample of the fragments."""
    sampled_fpkm = genes.compute_gene_fpkm(
        extract_hits(load(spark, tables, "alignments")),
        _load_gene_index(spark, tables),
        sample_one_in=10,
    )
    return sampled_fpkm.selectExpr(
        *genes.EXPERIMENT_GENE_KEYS,
        "gene_length",
        "n_fragments AS est_fragments",
        "total_fragments AS est_total",
        "fpkm AS est_fpkm",
    )


def assign_hits_to_genes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the genes whose exons overlap each hit, with the overlap length."""
    return genes.find_gene_overlaps(
        load(spark, tables, "alignments"), _load_gene_index(spark, tables)
    )


def gene_coverage_matrix(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute mean read depth per gene and experiment, and write it as a matrix."""
    inputs = [
        load(spark, tables, name)
        for name in ("alignments", "annotation", "experiments")
    ]
    return expression.write_coverage_matrix(
        *inputs, output or scratch_path(spark, "coverage")
    )


def stranded_gene_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count sense and antisense fragments per gene, based on the experiment's library type."""
    transcripts = build_transcript_models(load(spark, tables, "annotation"))
    return genes.count_stranded_fragments(
        load(spark, tables, "alignments"),
        transcripts,
        load(spark, tables, "experiments"),
    )


def isoform_abundance(spark: SparkSession, tables: str) -> DataFrame:
    """Allocate ambiguous fragments to compatible isoforms and compute FPKM per transcript."""
    transcripts = build_transcript_models(load(spark, tables, "annotation"))
    return ambiguity.estimate_isoform_abundance(
        load(spark, tables, "mapper_hits"), transcripts
    )


def ambiguous_gene_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group genes that cannot be quantified separately because they share reads."""
    return ambiguity.group_linked_genes(
        load(spark, tables, "alignments"), _load_gene_index(spark, tables)
    )
