"""Test the generic operators against plain Python references, with skewed keys and optimizations disabled."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from readspark import files
from readspark.functions.sequence import GAP_MARKER
from readspark.operators import intervals, numbering, skew
from readspark.operators.ambiguity import build_gene_edges, allocate_reads_em
from readspark.operators.components import components
from readspark.operators.genome import tile_genome, with_short_reference_bases
from readspark.operators.transcripts import lift_to_genome
from readspark.scratch import materialize, measure, workbench
from readspark.session import BROADCAST_BYTES_KEY, overridden
from tests.comparing import assert_same_rows, collect_rows

BIN_SIZE = 1 << intervals.BIN_BITS


def largest_partition_share(df) -> float:
    sizes = [
        row["count"]
        for row in df.select(spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def spans(n: int) -> list[tuple]:
    """Generate distinct intervals of varying length, clustered around bin boundaries."""
    rng = random.Random(n)
    starts = (rng.randrange(-2, 30) * BIN_SIZE + rng.randrange(-6, 6) for _ in range(n))
    lengths = [1, 2, 3, 6] * 20 + [BIN_SIZE, 2 * BIN_SIZE + 3]
    return sorted(
        {(rng.choice("ab"), start, start + rng.choice(lengths)) for start in starts}
    )


def frame(spark, rows, schema="k string, start bigint, end bigint"):
    return spark.createDataFrame(rows, schema)


def test_salted_sort_spreads_duplicate_keys_across_partitions(at_scale):
    df = at_scale.range(0, 8000, 1, 16).selectExpr("if(id % 4 = 0, id, 5) AS k")
    sorted_df = numbering.salted_sort(df, ["k"])
    assert largest_partition_share(sorted_df) < 0.25
    assert collect_rows(sorted_df) == sorted(collect_rows(df))


def test_row_numbers_continue_across_partitions(at_scale):
    df = at_scale.range(0, 900, 1, 7).selectExpr(
        "least(id % 7, 2) AS k", "id * 37 % 50 AS v"
    )
    groups = groupby(sorted(collect_rows(df)), key=lambda row: row[0])
    expected = [(*row, n) for _, group in groups for n, row in enumerate(group, 1)]
    assert_same_rows(numbering.number_rows(df, ["k"], ["v"], "n"), expected)


def test_running_totals_continue_across_blocks(spark):
    values = [random.Random(i).randrange(99) for i in range(60)]
    df = frame(
        spark,
        [(100_000 * (i - 9), value) for i, value in enumerate(values)],
        "at bigint, v int",
    )
    totals_df = numbering.with_running_totals(
        df, [], "at", total=("sum", "v"), low=("min", "v"), high=("max", "v")
    )
    expected = zip(
        values, accumulate(values), accumulate(values, min), accumulate(values, max)
    )
    assert_same_rows(totals_df.drop("at"), expected)


def test_merged_intervals_and_depth_runs_span_bins(at_scale):
    rows = spans(150)
    expected_merged = []
    expected_runs = []
    for key, start, end in rows:
        if (
            expected_merged
            and expected_merged[-1][0] == key
            and start <= expected_merged[-1][2]
        ):
            _, prev_start, prev_end, n, total_length = expected_merged.pop()
            expected_merged.append(
                (key, prev_start, max(prev_end, end), n + 1, total_length + end - start)
            )
        else:
            expected_merged.append((key, start, end, 1, end - start))
    for key in "ab":
        boundaries = sorted({boundary for row in rows for boundary in row[1:]})
        for depth, segments in groupby(
            pairwise(boundaries),
            lambda segment: sum(k == key and s <= segment[0] < e for k, s, e in rows),
        ):
            segments = list(segments)
            expected_runs += (
                [(key, depth, segments[0][0], segments[-1][1])] if depth else []
            )
    assert_same_rows(
        intervals.merge_intervals(frame(at_scale, rows), ["k"]), expected_merged
    )
    assert_same_rows(
        intervals.compute_depth_runs(frame(at_scale, rows), ["k"]), expected_runs
    )


def test_previous_interval_is_found_across_bins(spark):
    rows = [
        ("a", i * BIN_SIZE + offset, i * BIN_SIZE + offset + 2)
        for i in range(9)
        for offset in (-9, i - 4)
    ]
    result_df = intervals.with_previous_interval(frame(spark, rows), ["k"], 7).select(
        "start", "previous.start"
    )
    assert_same_rows(
        result_df, [(b[1], a[1]) for a, b in pairwise(rows) if b[1] - a[2] <= 7]
    )


def test_overlap_join_finds_each_pair_once(at_scale):
    probes = spans(80)
    targets = [*spans(90), ("a", 0, 10**15)]
    index = intervals.index_intervals(frame(at_scale, targets))
    assert index.n_rows < 18 * len(targets)
    expected = [
        (k, s, e, ts, te, min(e, te) - max(s, ts))
        for k, s, e in probes
        for tk, ts, te in targets
        if k == tk and s < te and ts < e
    ]
    assert_same_rows(
        intervals.overlap_join(frame(at_scale, probes), index, ["k"]), expected
    )


def test_max_overlapping_value(spark):
    rows = [
        (*span, random.Random(i).randrange(500)) for i, span in enumerate(spans(200))
    ]
    result_df = intervals.with_max_overlapping_value(
        frame(spark, rows, "k string, start bigint, end bigint, v int"),
        ["k"],
        "v",
        "top",
    )
    expected = [
        (
            k,
            s,
            e,
            v,
            max(row[3] for row in rows if row[0] == k and row[1] < e and s < row[2]),
        )
        for k, s, e, v in rows
    ]
    assert_same_rows(result_df, expected)


def test_min_covering_value_avoids_quadratic_join_on_nested_ranges(spark):
    n = 50_000
    ranges_df = spark.range(n).selectExpr(
        "id AS gene", f"{n} - id AS start", f"{n} + id + 1 AS end"
    )
    result_df = intervals.with_min_covering_value(
        spark.range(2 * n + 5).toDF("at"), "at", ranges_df, "gene"
    )
    assert tuple(
        result_df.selectExpr("count(*)", f"count_if(gene = abs(at - {n}))").first()
    ) == (2 * n - 1, 2 * n - 1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_and_matches_plain_join(at_scale, how):
    left_df = at_scale.range(900).selectExpr("if(id % 3 = 0, 7, id) AS k", "id AS l")
    right_df = at_scale.range(300).selectExpr("if(id % 3 = 0, 7, id) AS k", "id AS r")
    joined_df = skew.salted_join(left_df, right_df, ["k"], how)
    assert_same_rows(joined_df, collect_rows(left_df.join(right_df, "k", how)))
    assert largest_partition_share(left_df.join(right_df, "k", how)) > 0.9
    assert largest_partition_share(joined_df) < 0.3


def test_aqe_splits_skewed_partition_in_large_lookup_join(at_scale):
    df = at_scale.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "md5(string(id)) AS payload"
    )
    lookup_df = measure(at_scale.range(1000).toDF("k")).lookup
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "500k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500k",
    }
    with overridden(at_scale, low_skew_thresholds):
        joined_df = df.join(lookup_df, "k").agg(F.max("payload"))
        joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    measured = measure(spark.range(100).selectExpr("id", "repeat('x', 1000) AS text"))
    assert measured.n_rows == 100 and measured.n_bytes > 100_000
    for limit, strategy in ((200_000, "BroadcastHashJoin"), (100_000, "SortMergeJoin")):
        with overridden(spark, {BROADCAST_BYTES_KEY: str(limit)}):
            assert (
                strategy
                in spark.range(5)
                .join(measured.lookup, "id")
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS key")
    filtered_df = skew.bitmap_prefilter(df, df.filter("id < 500"), "key", 500)
    n_kept, n_matches = filtered_df.selectExpr("count(*)", "count_if(id < 500)").first()
    assert n_matches == 500 and n_kept < 5000


def test_connected_components_of_path_and_star_graphs(at_scale):
    path = random.Random(1).sample(range(100, 140), 40)
    edges = (
        [(1, *edge) for edge in pairwise(path)]
        + [(1, 9, leaf) for leaf in range(3, 30)]
        + [(2, 5, 4), (2, 8, 8)]
    )
    result_df = components(
        frame(at_scale, edges, "scope int, a int, b int").repartition(8), ["scope"]
    )
    expected = (
        [(1, node, 100) for node in range(101, 140)]
        + [(1, node, 3) for node in range(4, 30)]
        + [(2, 5, 4)]
    )
    assert_same_rows(result_df, expected)


def test_connected_components_without_grouping_keys(at_scale):
    result_df = components(
        frame(at_scale, [("b", "a"), ("c", "b"), ("é", "z")], "a string, b string"), []
    )
    assert_same_rows(result_df, [("b", "a"), ("c", "a"), ("é", "z")])


def test_em_allocation_matches_python_reference(spark):
    rng = random.Random(3)
    rows = [
        (experiment, f"{experiment}-{i}", i % 3 + 1, i + 1, target, 1 / (target + 1))
        for experiment, n_sets in ((1, 30), (2, 3))
        for i in range(n_sets)
        for target in rng.sample(range(8 if i % 3 else 12), i % 3 + 1)
    ]
    candidates_df = frame(
        spark,
        rows,
        "experiment bigint, set_id string, set_size int, n_owners bigint, target int, affinity double",
    )
    abundances = defaultdict(lambda: 1.0)
    for _ in range(3):
        totals, allocated = Counter(), Counter()
        for experiment, set_id, _, _, target, affinity in rows:
            totals[set_id] += abundances[experiment, target] * affinity
        for experiment, set_id, _, n_owners, target, affinity in rows:
            allocated[experiment, target] += (
                n_owners * abundances[experiment, target] * affinity / totals[set_id]
            )
        abundances = allocated
    result_df = allocate_reads_em(candidates_df, ["target"], 3).drop("n_fitting")
    assert_same_rows(
        result_df, [(*key, abundance) for key, abundance in abundances.items()]
    )


def test_edges_of_large_equivalence_classes_are_counted_not_enumerated(spark):
    rng = random.Random(4)
    reads = [
        rng.sample(range(200), size) for size in [150, 120, 120, 40] + [2, 3, 5] * 40
    ]
    reads += reads[3:20]
    pair_counts = Counter(
        pair for genes in reads for pair in combinations(sorted(genes), 2)
    )
    expected_degrees = Counter(
        gene for pair, n in pair_counts.items() if n >= 2 for gene in pair
    )

    read_genes_df = frame(
        spark,
        [(i, gene) for i, genes in enumerate(reads) for gene in genes],
        "read int, gene_id int",
    )
    edges = collect_rows(
        build_gene_edges(
            skew.build_equivalence_classes(read_genes_df, [], ["read"]),
            min_reads=2,
            widest_listed=8,
        )
    )
    degrees = defaultdict(int)
    for gene, _, n_edges in edges:
        degrees[gene] += n_edges
    assert {gene: n for gene, n in degrees.items() if n} == expected_degrees
    assert all(a == b or pair_counts[min(a, b), max(a, b)] >= 2 for a, b, _ in edges)
    assert len(edges) < expected_degrees.total() / 10


def test_workbench_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(3))
    with workbench(spark) as scratch:
        first_df = scratch.store("numbers", spark.range(5))
        second_df = scratch.store("numbers", first_df.filter("id > 1"))
        assert second_df.count() == 3 and not files.exists(
            spark, first_df.inputFiles()[0]
        )
    assert (
        not files.exists(spark, second_df.inputFiles()[0]) and external_df.count() == 3
    )


def test_reference_lookup_spreads_hot_tile_across_partitions(at_scale):
    bases = "".join(random.Random(5).choices("ACGT", k=20_000))
    tiles = tile_genome(
        at_scale.range(1).selectExpr(
            "'a' AS contig", "0L AS piece_start", f"'{bases}' AS bases"
        )
    )
    df = at_scale.range(3000).selectExpr(
        "id", "'a' AS contig", "if(id % 3 = 0, 7 * id, 100) AS start"
    )
    result_df = with_short_reference_bases(df, tiles, "start", 30, "letters")
    starts = [100 if i % 3 else 7 * i for i in range(3000)]
    assert_same_rows(
        result_df,
        [
            (i, "a", pos, bases[pos : pos + 30].ljust(30, GAP_MARKER))
            for i, pos in enumerate(starts)
        ],
    )
    assert largest_partition_share(result_df) < 0.4


def test_lift_to_genome_spreads_hot_transcript_across_partitions(at_scale):
    exons_expr = (
        "array(named_struct('start', 1000 * id, 'end', 1000 * id + 100)) AS exons"
    )
    transcripts_df = at_scale.range(60).selectExpr(
        "string(id) AS transcript_id", "'a' AS contig", "'+' AS strand", exons_expr
    )
    transcript_id_expr = "string(if(id % 3 = 0, id % 60, 1)) AS transcript_id"
    hits_df = at_scale.range(3000).selectExpr(
        "id", transcript_id_expr, "5L AS hit_start", "20 AS hit_len", "'+' AS strand"
    )
    lifted_df = lift_to_genome(hits_df, transcripts_df)
    expected = [(i, 1000 * (1 if i % 3 else i % 60) + 5, "20M") for i in range(3000)]
    assert_same_rows(lifted_df.select("id", "span_start", "cigar"), expected)
    assert largest_partition_share(lifted_df) < 0.4
