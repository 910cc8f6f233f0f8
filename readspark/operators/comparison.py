"""Compare two measures of gene expression: coverage and FPKM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.operators.intervals import with_min_covering_value
from readspark.operators.numbering import with_running_sum
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import measure

POINT_KEYS = ["experiment", "gene_no"]

_CHUNK_BITS = 16


def build_coverage_points(
    ranges: DataFrame,
    matrix: DataFrame,
    fpkm_rows: DataFrame,
    experiments: Sequence[int],
) -> DataFrame:
    """Return the `coverage` and `fpkm` of every gene range in every experiment, from the parsed files.

    Each FPKM row is assigned to the first range that contains its locus start. If several rows of
    an experiment match a range, the last one is used. Ranges with no matching row get FPKM 0.
    """
    genes = ranges.filter("range_start IS NOT NULL").drop("line")
    valid_rows = measure(
        fpkm_rows.filter("reason IS NULL").select(
            "experiment", "line_no", "locus_start", "fpkm"
        )
    ).rows
    gene_intervals = genes.selectExpr(
        "gene_no", "range_start AS start", "range_end AS end"
    )
    locus_genes = measure(
        with_min_covering_value(
            valid_rows.select("locus_start").distinct(),
            "locus_start",
            gene_intervals,
            "gene_no",
        )
    )
    gene_fpkms = (
        broadcast_or_salted_join(valid_rows, locus_genes, ["locus_start"])
        .groupBy(*POINT_KEYS)
        .agg(expr("max_by(fpkm, line_no) AS fpkm"))
    )
    experiments_expr = (
        f"cast(array({', '.join(map(str, experiments))}) AS array<bigint>)"
    )
    return (
        genes.join(matrix, "gene_no", "left")
        .selectExpr("*", f"posexplode({experiments_expr}) AS (i, experiment)")
        .selectExpr(
            *POINT_KEYS, "range_start", "range_end", "get(coverages, i) AS coverage"
        )
        .join(gene_fpkms.hint("merge"), POINT_KEYS, "left")
        .fillna({"fpkm": 0.0})
    )


def build_vector_chunks(points: DataFrame) -> DataFrame:
    """Collect each experiment's `coverages` and `fpkms` in gene order into numbered chunks of bounded size."""
    return (
        points.groupBy(
            "experiment", expr(f"shiftright(gene_no, {_CHUNK_BITS}) AS chunk")
        )
        .agg(expr("sort_array(collect_list(struct(gene_no, coverage, fpkm))) AS genes"))
        .selectExpr(
            "experiment", "chunk", "genes.coverage AS coverages", "genes.fpkm AS fpkms"
        )
    )


def merge_vector_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate the output of `build_vector_chunks` into one pair of vectors per experiment, for plotting."""
    return (
        chunks.groupBy("experiment")
        .agg(
            expr("sum(size(fpkms)) AS n_genes"),
            expr("sort_array(collect_list(struct(chunk, coverages, fpkms))) AS chunks"),
        )
        .selectExpr(
            "experiment",
            "n_genes",
            "flatten(chunks.coverages) AS coverages",
            "flatten(chunks.fpkms) AS fpkms",
        )
    )


def compute_correlations(points: DataFrame, experiments: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of coverage and FPKM per experiment, null if undefined.

    Ranks are derived from a cumulative count over the distinct values, so ties add no extra work.
    """
    valid_points = measure(
        points.filter("coverage IS NOT NULL").select("experiment", "coverage", "fpkm")
    ).rows
    value_counts = (
        valid_points.selectExpr(
            "experiment",
            "stack(2, 'coverage', coverage, 0D, 'fpkm', 0L, fpkm) AS (axis, coverage, fpkm)",
        )
        .groupBy("experiment", "axis", "coverage", "fpkm")
        .agg(expr("count(*) AS n"))
    )
    cumulative_counts = with_running_sum(
        value_counts, ["experiment", "axis"], ["coverage", "fpkm"], "n", "through"
    )
    ranked = valid_points
    for axis in ("coverage", "fpkm"):
        ranks = cumulative_counts.filter(f"axis = '{axis}'").selectExpr(
            "experiment", axis, f"through - (n - 1) / 2 AS {axis}_rank"
        )
        ranked = ranked.join(measure(ranks).lookup, ["experiment", axis])

    def correlation_expr(x: str, y: str) -> str:
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"if({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"

    correlations = ranked.groupBy("experiment").agg(
        expr("count(*) AS n_genes"),
        expr(f"{correlation_expr('coverage', 'fpkm')} AS pearson"),
        expr(f"{correlation_expr('coverage_rank', 'fpkm_rank')} AS spearman"),
    )
    return (
        experiments.select("experiment")
        .join(correlations, "experiment", "left")
        .fillna({"n_genes": 0})
    )


def fit_trends(points: DataFrame, outlier_deviations: float = 3.0) -> DataFrame:
    """Fit a linear regression of log FPKM on log coverage per experiment, and flag outlier genes."""
    log_points = measure(
        points.filter("coverage > 0 AND fpkm > 0").selectExpr(
            *POINT_KEYS, "ln(coverage) AS x", "ln(fpkm) AS y"
        )
    ).rows
    regressions = measure(
        log_points.groupBy("experiment")
        .agg(
            expr("count(*) >= 3 AND min(x) < max(x) AS is_determined"),
            expr("try_divide(covar_pop(x, y), var_pop(x)) AS slope"),
            expr("struct(avg(x) AS x, avg(y) AS y) AS mean"),
            expr("struct(var_pop(x) AS x, var_pop(y) AS y) AS variance"),
        )
        .filter("is_determined")
        .selectExpr(
            "experiment",
            "slope",
            "mean.y - slope * mean.x AS intercept",
            "sqrt(greatest(variance.y - slope * slope * variance.x, 0)) AS spread",
        )
    )
    return log_points.join(regressions.lookup, "experiment").selectExpr(
        *POINT_KEYS,
        "slope",
        "exp(intercept + slope * x) AS predicted_fpkm",
        f"abs(y - intercept - slope * x) > greatest(1e-6, {outlier_deviations} * spread) AS is_outlier",
    )
