"""Test that sketches, samples and models stay within their stated error bounds relative to exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from readspark.operators.profiles import cluster_profiles, build_gene_profiles
from readspark.queries import comparison, expression, hits, junctions, reads, sorting
from readspark.queries.common_sql import EXONS_CTE, HITS_CTE, GENOME_BASES_CTE
from readspark.queries.expression_sql import QUANTIFY_GENE_FPKM
from readspark.queries.loading_sql import LOAD_ANNOTATION
from tests.brute_force import reverse_complement
from tests.comparing import assert_same_rows


def test_bin_boundaries_split_alignments_evenly(any_lab):
    rows = sorted(any_lab.sql("SELECT rname, pos FROM alignments WHERE rname <> '*'"))
    boundaries = sorted(any_lab.run(sorting.approx_balanced_bins).rows)
    assert [boundary.border_no for boundary in boundaries] == (
        list(range(1, 100)) if rows else []
    )
    assert [boundary[1:] for boundary in boundaries] == sorted(
        boundary[1:] for boundary in boundaries
    )
    for percentile, *locus in boundaries:
        assert bisect_left(rows, tuple(locus)) <= (percentile / 100 + 0.002) * len(rows)
        assert bisect_right(rows, tuple(locus)) >= (percentile / 100 - 0.002) * len(
            rows
        )


def test_approx_distinct_reads_is_within_five_percent(any_lab):
    exact_rows = any_lab.sql(
        """SELECT coalesce(experiment::varchar, 'all'), count(DISTINCT read_id), count(DISTINCT upper(seq))
        FROM seq_reads GROUP BY ROLLUP (experiment)"""
    )
    for actual, (*exact_fields, n_distinct) in zip(
        sorted(any_lab.run(reads.approx_distinct_reads).rows),
        sorted(exact_rows),
        strict=True,
    ):
        assert list(actual[:2]) == exact_fields
        assert abs(actual.approx_distinct - n_distinct) <= max(3, 0.05 * n_distinct)


def test_frequent_kmers_are_counted_exactly(any_lab):
    kmers = (
        read[3][i : i + 20]
        for read in any_lab.expected.reads
        for i in range(len(read[3]) - 19)
    )
    counts = Counter(kmer for kmer in kmers if set(kmer) <= set("ACGT"))
    threshold = max(counts.total() / 20_000, 5)
    assert_same_rows(
        any_lab.run(reads.approx_frequent_kmers).rows,
        [c for c in counts.items() if c[1] >= threshold],
    )


def test_inner_distance_percentiles_are_within_one_percent(any_lab):
    distances = dict(
        any_lab.sql(
            f"""WITH {HITS_CTE} SELECT experiment, list(inner_dist ORDER BY inner_dist) FROM mate_pairs
            SEMI JOIN (SELECT experiment, qname FROM hits GROUP BY ALL HAVING count(*) = 2) USING (experiment, qname)
            WHERE inner_dist IS NOT NULL AND NOT a.spliced AND NOT b.spliced GROUP BY experiment"""
        )
    )
    rows = any_lab.run(hits.approx_inner_distance).rows
    assert sorted(row[:2] for row in rows) == [
        (e, pct) for e in sorted(distances) for pct in (5, 25, 50, 75, 95)
    ]
    for experiment, pct, n_pairs, value in rows:
        exact = distances[experiment]
        assert n_pairs == len(exact) and value in exact
        assert 100 * bisect_left(exact, value) <= (pct + 1) * n_pairs
        assert 100 * bisect_right(exact, value) >= (pct - 1) * n_pairs


def test_sampled_fpkm_approximates_exact_counts(any_lab):
    sampled = sorted(any_lab.run(expression.approx_fpkm_from_sample).rows)
    for actual, exact in zip(
        sampled, sorted(any_lab.sql(QUANTIFY_GENE_FPKM)), strict=True
    ):
        assert actual[:3] == exact[:3]
        for estimate, n in zip(actual[3:5], exact[3:5]):
            assert estimate % 10 == 0 and abs(estimate - n) <= (
                20 * math.sqrt(n) + 30 if n else 0
            )
        assert actual.est_fpkm * actual.gene_length * actual.est_total == pytest.approx(
            1e9 * actual.est_fragments
        )


def get_expression_profiles(lab) -> pd.DataFrame:
    experiments = sorted(
        experiment for (experiment,) in lab.sql("SELECT experiment FROM experiments")
    )
    rows = {
        gene_no: line.split(" ")[: len(experiments)]
        for gene_no, line in lab.sql("FROM coverage_matrix")
    }
    valid_rows = {
        gene_no: row
        for gene_no, row in rows.items()
        if len(row) == len(experiments) and all(map(str.isdigit, row))
    }
    log_coverage = np.log1p(
        pd.DataFrame.from_dict(valid_rows, orient="index", columns=experiments).astype(
            float
        )
    )
    return log_coverage.sub(log_coverage.mean(axis=1), axis=0)


@pytest.mark.parametrize("name", ["made_up", "sample"])
def test_clusters_are_compact_and_converged(request, name):
    lab = request.getfixturevalue(name)
    profiles = get_expression_profiles(lab).sort_index()
    result = lab.run(comparison.cluster_gene_profiles)
    assignments = (
        pd.DataFrame(result.rows, columns=result.columns)
        .set_index("gene_no")
        .sort_index()
    )
    assert list(assignments.index) == list(profiles.index)
    assert all(
        cluster == genes.index.min()
        for cluster, genes in assignments.groupby("cluster_id")
    )

    centroids = profiles.groupby(assignments.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster: ((profiles - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assert len(centroids) == 6
    assert list(assignments.sq_distance) == pytest.approx(
        [distances.at[item] for item in assignments.cluster_id.items()], abs=1e-9
    )
    assert (distances.idxmin(axis=1) == assignments.cluster_id).mean() >= 0.98
    assert (
        assignments.sq_distance.sum()
        <= 0.4 * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


def test_clusters_do_not_depend_on_partitioning(made_up, shuffled):
    assert_same_rows(
        *(lab.run(comparison.cluster_gene_profiles).rows for lab in (made_up, shuffled))
    )


def test_empty_input_returns_no_clusters(empty):
    assert empty.run(comparison.cluster_gene_profiles).rows == []


def test_principal_components_match_numpy_svd(any_lab):
    profiles = get_expression_profiles(any_lab)
    expected = []
    if min(profiles.shape) >= 4:
        _, singular_values, components = np.linalg.svd(
            profiles - profiles.mean(), full_matrices=False
        )
        variances = singular_values**2 / (len(profiles) - 1)
        for i, component in enumerate(components[:3]):
            loadings = component * np.sign(max(component, key=abs))
            expected += [
                (i + 1, *entry, variances[i], variances[i] / variances.sum())
                for entry in zip(profiles.columns, loadings)
            ]
    assert_same_rows(
        any_lab.run(comparison.experiment_principal_components).rows, expected
    )


def test_every_gt_site_in_a_transcript_is_scored_by_sequence_context(any_lab):
    donors = set(
        any_lab.sql(
            f"WITH {EXONS_CTE} SELECT contig, if(strand = '+', intron_start, intron_end - 1), strand FROM annotated"
        )
    )
    contexts = {}
    for _, _, contig, strand, start, end, *_ in any_lab.sql(LOAD_ANNOTATION):
        for position in range(start, end):
            window = any_lab.expected.genome.fetch(contig, position - 10, 21) or ""
            context = window if strand == "+" else reverse_complement(window)
            if context[10:12] == "GT":
                contexts[contig, position, strand] = context
    rows = any_lab.run(junctions.learn_splice_site_scores).rows
    assert_same_rows(
        [row[:5] for row in rows],
        [(*site, site in donors, site[1] % 5 == 0) for site in contexts],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(contexts[row[:3]], row.score) for row in rows}) == len(
        set(contexts.values())
    )


def test_donor_scores_separate_held_out_sites(sample):
    scores = defaultdict(list)
    for row in sample.run(junctions.learn_splice_site_scores).rows:
        if row.held_out:
            scores[row.is_donor].append(row.score)
    assert len(scores[True]) >= 30
    assert np.greater.outer(scores[True], scores[False]).mean() >= 0.8


BASE_CALLS_SQL = f"""WITH {HITS_CTE}, {GENOME_BASES_CTE}
SELECT pos % 5 = 0, unicode(qual[i]) - 33, if(strand = '+', i, length(seq) + 1 - i), count(*),
    count(*) FILTER (upper(seq[i]) <> letter)
FROM (SELECT *, unnest(range(1, length(seq) + 1)) AS i FROM hits
      WHERE NOT secondary AND regexp_full_match(cigar, '[0-9]+M') AND qual <> '*'
          AND length(seq) = read_len AND length(qual) = read_len)
JOIN letters ON contig = rname AND p = s + i - 1
WHERE contains('ACGT', letter) AND contains('ACGT', upper(seq[i])) GROUP BY ALL"""


def test_held_out_base_calls_are_counted_exactly(any_lab):
    rows = any_lab.run(hits.learn_base_error_rates).rows
    assert_same_rows(
        [row[:4] for row in rows],
        [group[1:] for group in any_lab.sql(BASE_CALLS_SQL) if group[0]],
    )
    assert all(0 < row.p_error < 1 for row in rows)


def test_error_model_beats_baseline_rate_on_held_out_calls(sample):
    n_train_calls, n_train_errors = np.sum(
        [group[3:] for group in sample.sql(BASE_CALLS_SQL) if not group[0]], axis=0
    )
    _, _, calls, errors, predicted = np.array(
        sample.run(hits.learn_base_error_rates).rows
    ).T

    def log_loss(p_error):
        return -(errors * np.log(p_error) + (calls - errors) * np.log1p(-p_error)).sum()

    assert log_loss(predicted) <= 0.9 * log_loss(n_train_errors / n_train_calls)


def test_rare_gene_groups_form_separate_clusters(spark):
    coverage_expr = (
        "if(id < 20 AND id div 4 = _i, 1000000000, 980 + pmod(xxhash64(id, _i), 40))"
    )
    coverages_expr = f"transform(sequence(0, 11), _i -> {coverage_expr}) AS coverages"
    matrix_df = spark.range(20_000).selectExpr("id AS gene_no", coverages_expr)
    cluster_sizes_df = (
        cluster_profiles(build_gene_profiles(matrix_df)).groupBy("cluster_id").count()
    )
    assert_same_rows(
        cluster_sizes_df, [(0, 4), (4, 4), (8, 4), (12, 4), (16, 4), (20, 19_980)]
    )
