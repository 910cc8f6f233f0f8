"""Cross-experiment analysis: k-means clustering of genes and PCA of experiments."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.operators.columns import evaluate_once
from readspark.reporting import log
from readspark.scratch import SizedDataFrame, measure

_SEEDING_PASSES = 5
_SEEDING_TRIES = 10
_SEEDING_STEPS = 20
_CONVERGENCE_FRACTION = 0.005
_SQ_DISTANCE_TOLERANCE = 1e-18

_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "experiment": pa.int64(),
        "loading": pa.float64(),
        "eigenvalue": pa.float64(),
        "variance_share": pa.float64(),
    }
)


def build_gene_profiles(matrix: DataFrame) -> DataFrame:
    """Return the mean-centred log coverages (`profile`) of each gene with a coverage value in every experiment."""
    complete_df = matrix.filter(
        "size(coverages) > 0 AND forall(coverages, _value -> (_value >= 0) IS TRUE)"
    )
    return (
        complete_df.transform(
            evaluate_once, logs="transform(coverages, _value -> ln(1D + _value))"
        )
        .transform(
            evaluate_once,
            mean="aggregate(logs, 0D, (_sum, _value) -> _sum + _value) / size(logs)",
        )
        .selectExpr("gene_no", "transform(logs, _value -> _value - mean) AS profile")
    )


def _squared_distance_sql(centroid: Sequence[float]) -> str:
    values = ", ".join(f"{value!r}D" for value in centroid)
    squares = f"zip_with(profile, array({values}), (_a, _b) -> (_a - _b) * (_a - _b))"
    return f"aggregate({squares}, 0D, (_sum, _square) -> _sum + _square)"


def _nearest_centroid_sql(centroids: dict[int, Sequence[float]]) -> str:
    structs = [
        f"struct({_squared_distance_sql(centroid)} AS distance, {i} AS cluster)"
        for i, centroid in centroids.items()
    ]
    return f"array_min(array({', '.join(structs)}))"


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 6, max_iterations: int = 200
) -> DataFrame:
    """Run k-means and return each gene's `cluster_id` and `sq_distance` to its centroid.

    The `cluster_id` is the lowest `gene_no` in the cluster. Each iteration aggregates all genes and
    collects only per-cluster summaries to the driver. An empty cluster is reinitialized at the gene
    farthest from its assigned centroid. Iteration stops once the fraction of genes that would change
    cluster is at most `_CONVERGENCE_FRACTION`, or with a warning after `max_iterations`.
    """
    genes = measure(profiles)
    if not genes.n_rows:
        return genes.rows.selectExpr(
            "gene_no", "gene_no AS cluster_id", "0D AS sq_distance"
        )
    centroids = dict(
        enumerate(
            _init_centroids(
                *_sample_candidate_centroids(genes, n_clusters), n_clusters
            ).tolist()
        )
    )
    # Round to remove floating-point differences caused by the order in which partition sums are merged.
    mean_sql = f"array({', '.join(f'round(avg(profile[{i}]), 12)' for i in range(len(centroids[0])))}) AS mean"
    agg_exprs = (
        mean_sql,
        "min(gene_no) AS name",
        "max(struct(distance, profile)) AS outlier",
    )

    for _ in range(max_iterations):
        assigned_df = evaluate_once(
            genes.spread, nearest=_nearest_centroid_sql(centroids)
        ).select("*", "nearest.*")
        clusters = assigned_df.groupBy("cluster").agg(*map(expr, agg_exprs)).collect()
        centroids = {row.cluster: row.mean for row in clusters}
        outlier = max(row.outlier for row in clusters)
        if len(centroids) < n_clusters and outlier.distance > _SQ_DISTANCE_TOLERANCE:
            centroids[max(centroids) + 1] = outlier.profile
        elif (
            assigned_df.filter(
                f"cluster != {_nearest_centroid_sql(centroids)}.cluster"
            ).count()
            <= _CONVERGENCE_FRACTION * genes.n_rows
        ):
            break
    else:
        log.warning(
            "the gene clusters had not settled after %d iterations", max_iterations
        )

    id_cases = " ".join(f"WHEN {row.cluster} THEN {row.name}L" for row in clusters)
    distance_cases = " ".join(
        f"WHEN {row.cluster} THEN {_squared_distance_sql(row.mean)}" for row in clusters
    )
    return assigned_df.selectExpr(
        "gene_no",
        f"CASE cluster {id_cases} END AS cluster_id",
        f"CASE cluster {distance_cases} END AS sq_distance",
    )


def _sample_candidate_centroids(
    genes: SizedDataFrame, n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate centroids and the number of genes nearest to each, using k-means|| (Bahmani et al., 2012).

    Each pass samples from all genes, weighted by squared distance to the nearest existing candidate.
    The sampling keys are derived from hashes, so the result does not depend on partitioning.
    """
    candidates, scored_df = [], genes.spread.selectExpr(
        "*", "struct(1D AS distance, -1 AS cluster) AS nearest"
    )
    for pass_no in range(_SEEDING_PASSES):
        sample_keys = [
            f"-ln(1 - shiftrightunsigned(xxhash64(gene_no, {pass_no}, {i}), 11) / 9.1e15)"
            for i in range(n_clusters)
        ]
        sample_aggs = [
            expr(f"min_by(profile, {key} / nearest.distance)") for key in sample_keys
        ]
        samples = (
            scored_df.filter(f"nearest.distance > {_SQ_DISTANCE_TOLERANCE}")
            .agg(*sample_aggs)
            .first()
        )
        if not (
            new_candidates := sorted({tuple(profile) for profile in samples if profile})
        ):
            break
        nearest_new_sql = _nearest_centroid_sql(
            dict(enumerate(new_candidates, len(candidates)))
        )
        nearest_sql = (
            f"least(nearest, {nearest_new_sql})" if candidates else nearest_new_sql
        )
        scored_df = measure(scored_df.withColumn("nearest", expr(nearest_sql))).rows
        candidates += new_candidates
    sizes = sorted(scored_df.groupBy("nearest.cluster").count().collect())
    return np.array([candidates[index] for index, _ in sizes]), np.array(
        [size for _, size in sizes]
    )


def _init_centroids(
    candidates: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the best of several k-means++ runs on weighted candidates, each refined by Lloyd iterations."""
    rng = np.random.default_rng(0)

    def compute_costs(centroids) -> np.ndarray:
        return np.stack(
            [
                weights * ((candidates - centroid) ** 2).sum(axis=1)
                for centroid in centroids
            ]
        )

    def run_trial() -> np.ndarray:
        centroids = [rng.choice(candidates)]
        while (
            len(centroids) < n_clusters
            and (min_costs := compute_costs(centroids).min(axis=0)).any()
        ):
            centroids.append(rng.choice(candidates, p=min_costs / min_costs.sum()))
        for _ in range(_SEEDING_STEPS):
            nearest = compute_costs(centroids).argmin(axis=0)
            centroids = [
                np.average(candidates, axis=0, weights=weights * (nearest == i))
                for i in np.unique(nearest)
            ]
        return np.array(centroids)

    return min(
        (run_trial() for _ in range(_SEEDING_TRIES)),
        key=lambda centroids: compute_costs(centroids).min(axis=0).sum(),
    )


def compute_principal_components(
    profiles: DataFrame, experiments: Sequence[int], n_components: int = 3
) -> DataFrame:
    """Return the leading eigenvectors of the covariance matrix of experiments, with genes as observations.

    Spark aggregates the genes into that matrix, whose size depends only on the number of experiments.
    The result is empty if there are too few genes or experiments.
    """
    covariances_sql = ", ".join(
        f"covar_samp(value, profile[{j}])" for j in range(len(experiments))
    )
    covariance_rows = sorted(
        profiles.selectExpr("profile", "posexplode(profile) AS (i, value)")
        .groupBy("i")
        .agg(
            expr("count(*) AS n_genes"),
            expr(f"array({covariances_sql}) AS covariances"),
        )
        .collect()
    )
    loadings = []
    if (
        len(covariance_rows) > n_components
        and covariance_rows[0].n_genes > n_components
    ):
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.array([row.covariances for row in covariance_rows])
        )
        for component in range(1, n_components + 1):
            eigenvector, eigenvalue = eigenvectors[:, -component], float(
                eigenvalues[-component]
            )
            eigenvector = eigenvector * np.sign(
                eigenvector[np.abs(eigenvector).round(12).argmax()]
            )
            variance_share = (
                eigenvalue / float(eigenvalues.sum()) if eigenvalues.sum() else None
            )
            loadings += [
                (component, *entry, eigenvalue, variance_share)
                for entry in zip(experiments, eigenvector.tolist())
            ]
    table = pa.Table.from_pylist(
        [dict(zip(_LOADINGS_SCHEMA.names, row)) for row in loadings], _LOADINGS_SCHEMA
    )
    return profiles.sparkSession.createDataFrame(table)
