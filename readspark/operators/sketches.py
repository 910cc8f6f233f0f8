"""Fast summary statistics for reads and alignments that shuffle sketches instead of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from readspark.functions import sam
from readspark.operators.mates import compute_unique_pair_distances
from readspark.operators.numbering import with_running_sum
from readspark.operators.reads import deduplicate_reads
from readspark.scratch import measure

_QUANTILE_STEPS = 1000
_HLL_BITS = 14
_BUCKETS_PER_FREQUENT_WORD = 8


def compute_range_boundaries(alignments: DataFrame, n_ranges: int = 100) -> DataFrame:
    """Return the (`rname`, `pos`) boundaries that split alignments with a contig into roughly equal ranges.

    A single pass computes each contig's row count and approximate position quantiles. The counts
    determine a boundary's contig and its quantile within that contig, to within 0.1% of the rows.
    """
    fractions = f"array({', '.join(f'{i / _QUANTILE_STEPS}D' for i in range(_QUANTILE_STEPS + 1))})"
    contig_stats = measure(
        alignments.filter(sam.HAS_CONTIG)
        .groupBy("rname")
        .agg(
            expr("count(*) AS n"),
            expr(f"percentile_approx(pos, {fractions}) AS quantiles"),
        ),
        total="coalesce(sum(n), 1)",
    )
    total = contig_stats.facts["total"]
    contig_fraction_sql = f"(border_no * {total}D / {n_ranges} - (through - n)) / n"
    return (
        with_running_sum(contig_stats.rows, [], ["rname"], "n", "through")
        .selectExpr(
            "*",
            f"int((through - n) * {n_ranges} div {total}) + 1 AS first_border",
            f"int(least(through * {n_ranges} div {total}, {n_ranges - 1})) AS last_border",
        )
        .filter("first_border <= last_border")
        .selectExpr("*", "explode(sequence(first_border, last_border)) AS border_no")
        .selectExpr(
            "border_no",
            "rname",
            f"quantiles[int(round({contig_fraction_sql} * {_QUANTILE_STEPS}))] AS pos",
        )
    )


def estimate_library_complexity(reads: DataFrame) -> DataFrame:
    """Return the exact `n_reads` and approximate distinct sequence count, per experiment and overall (scope `all`)."""
    hashed = deduplicate_reads(
        reads.selectExpr("*", "xxhash64(upper(seq)) AS digest"), "experiment", "digest"
    )
    sketches = measure(
        hashed.groupBy(expr("string(experiment) AS scope")).agg(
            expr("count(*) AS n_reads"),
            expr(f"hll_sketch_agg(digest, {_HLL_BITS}) AS sketch"),
        )
    ).rows
    overall = sketches.selectExpr(
        "'all'", "coalesce(sum(n_reads), 0)", "hll_union_agg(sketch)"
    )
    return sketches.union(overall).selectExpr(
        "scope", "n_reads", "hll_sketch_estimate(sketch) AS approx_distinct"
    )


def estimate_inner_distance_quantiles(
    alignments: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of the inner distance between uniquely mapped mates, per experiment."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        compute_unique_pair_distances(alignments)
        .groupBy("experiment")
        .agg(
            expr("count(*) AS n_pairs"),
            expr(f"percentile_approx(inner_dist, array({fractions})) AS found"),
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(map(str, percentiles))})) AS (i, pct)"
        )
        .selectExpr("experiment", "pct", "n_pairs", "found[i] AS inner_dist")
    )


def find_frequent_kmers(
    reads: DataFrame, k: int = 20, inverse_frequency: int = 20_000, min_count: int = 5
) -> DataFrame:
    """Find the k-mers of called bases that make up at least 1 / `inverse_frequency` of all such k-mers.

    The first pass counts a fixed number of hash buckets. A frequent k-mer can only fall in a frequent
    bucket, of which there are at most `inverse_frequency`, and the second pass counts only the k-mers
    in those buckets. The counts are therefore exact, although most rare k-mers are never shuffled.
    """
    called_runs_sql = (
        f"explode(regexp_extract_all(upper(seq), '[ACGT]{{{k},}}', 0)) AS stretch"
    )
    kmers = (
        measure(deduplicate_reads(reads, "seq").selectExpr(called_runs_sql))
        .spread.selectExpr("binary(stretch) AS stretch")
        .selectExpr("stretch", f"explode(sequence(1, length(stretch) - {k - 1})) AS i")
        .selectExpr(f"substr(stretch, i, {k}) AS kmer")
        .selectExpr(
            "kmer",
            f"pmod(xxhash64(kmer), {inverse_frequency * _BUCKETS_PER_FREQUENT_WORD}) AS bucket",
        )
    )
    bucket_counts = measure(
        kmers.groupBy("bucket").agg(expr("count(*) AS n")), total="coalesce(sum(n), 0)"
    )
    threshold = max(-(-bucket_counts.facts["total"] // inverse_frequency), min_count)
    return (
        kmers.join(
            broadcast(bucket_counts.rows.filter(f"n >= {threshold}")),
            "bucket",
            "left_semi",
        )
        .groupBy(expr("string(kmer) AS kmer"))
        .agg(expr("count(*) AS approx_count"))
        .filter(f"approx_count >= {threshold}")
    )
