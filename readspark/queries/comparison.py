"""Queries that compare coverage with FPKM and analyse expression patterns across experiments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark.operators import comparison, profiles
from readspark.plans import expression
from readspark.queries.archive import (
    restore_archive_line_numbers,
    unpack,
    unpack_fpkm_tables,
)
from readspark.scratch import scratch_path
from readspark.session import run_concurrently
from readspark.sources.expression import (
    get_experiment_ids,
    parse_fpkm,
    parse_matrix,
    parse_ranges,
)
from readspark.sources.tables import load


def _load_coverage_matrix(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, list[int]]:
    experiment_ids = get_experiment_ids(load(spark, tables, "experiments"))
    return (
        parse_matrix(load(spark, tables, "coverage_matrix"), len(experiment_ids)),
        experiment_ids,
    )


def _load_coverage_points(spark: SparkSession, tables: str) -> DataFrame:
    matrix, experiment_ids = _load_coverage_matrix(spark, tables)
    ranges = parse_ranges(load(spark, tables, "gene_ranges"))
    return comparison.build_coverage_points(
        ranges, matrix, parse_fpkm(load(spark, tables, "fpkm_tracking")), experiment_ids
    )


def coverage_vs_fpkm(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Join each gene's coverage with its FPKM in every experiment, reading from the study's text files."""
    genes = load(spark, tables, "gene_ranges").join(
        load(spark, tables, "coverage_matrix").withColumnRenamed("line", "coverages"),
        "line_no",
        "left",
    )
    inputs = run_concurrently(
        spark,
        lambda: get_experiment_ids(load(spark, tables, "experiments")),
        lambda: unpack_fpkm_tables(load(spark, tables, "fpkm_tracking")),
        lambda: unpack(genes, "coverages"),
        lambda: unpack(load(spark, tables, "gene_ranges")),
    )
    points = expression.compare_coverage(
        spark, *inputs, output or scratch_path(spark, "points")
    )
    return restore_archive_line_numbers(
        points, load(spark, tables, "gene_ranges"), [], "gene_no"
    )


def expression_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each experiment's coverage and FPKM as two aligned vectors in gene order."""
    return expression.write_expression_vectors(
        _load_coverage_points(spark, tables), output or scratch_path(spark, "vectors")
    )


def coverage_fpkm_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between coverage and FPKM for each experiment."""
    return comparison.compute_correlations(
        _load_coverage_points(spark, tables), load(spark, tables, "experiments")
    )


def fit_fpkm_from_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a log-log regression of FPKM on coverage for each experiment, and flag outlier genes."""
    return comparison.fit_trends(_load_coverage_points(spark, tables))


def cluster_gene_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster genes by their expression profiles across experiments."""
    matrix, _ = _load_coverage_matrix(spark, tables)
    return profiles.cluster_profiles(profiles.build_gene_profiles(matrix))


def experiment_principal_components(spark: SparkSession, tables: str) -> DataFrame:
    """Run PCA on the experiments to help detect outliers and sample swaps."""
    matrix, experiment_ids = _load_coverage_matrix(spark, tables)
    return profiles.compute_principal_components(
        profiles.build_gene_profiles(matrix), experiment_ids
    )
