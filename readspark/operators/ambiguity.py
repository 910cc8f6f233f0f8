"""Allocate multi-mapping reads by supporting evidence and group the genes they link."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from readspark.operators.components import components
from readspark.operators.genes import fpkm, summarize_genes, touches
from readspark.operators.hits import READ_KEYS, extract_hits
from readspark.operators.skew import (
    build_equivalence_classes,
    fingerprint,
    broadcast_or_salted_join,
    salted_join,
)
from readspark.operators.transcripts import TRANSCRIPT_LENGTH_SQL
from readspark.scratch import SizedDataFrame, measure, measure_afresh


def allocate_reads_em(
    candidates: DataFrame, target_cols: Sequence[str], iterations: int
) -> DataFrame:
    """Estimate the `mass` of each experiment's targets with `iterations` rounds of expectation maximization.

    Each row of `candidates` states that the `n_owners` reads of equivalence class `set_id` are compatible
    with one of its `set_size` targets, with a given `affinity`. All masses start at 1. In each iteration,
    every read distributes a weight of 1 across its targets in proportion to mass times affinity, and a
    target's total weight becomes its new mass. `n_fitting` counts all reads compatible with the target.

    Equivalent reads are already collapsed into one class. Uniquely mapped reads contribute a constant
    weight (`sure`), so only multi-mapping reads are iterated over. The loop identifies their classes and
    targets by numeric surrogate keys instead of their long names.
    """
    target_keys = ["experiment", *target_cols]
    candidates = measure(candidates).rows
    unique_counts = measure(
        candidates.filter("set_size = 1")
        .groupBy(*target_keys)
        .agg(expr("sum(n_owners) AS sure"))
    )
    ambiguous = candidates.filter("set_size > 1")
    target_counts = (
        ambiguous.groupBy(*target_keys)
        .agg(expr("sum(n_owners) AS n_sharing"))
        .join(unique_counts.lookup, target_keys, "left")
    )
    targets = measure(
        target_counts.fillna({"sure": 0}).withColumn(
            "target_no", monotonically_increasing_id()
        )
    )
    target_ids = targets.bounding(
        targets.rows.select(struct(*target_keys).alias("name"), "target_no", "sure")
    )
    indexed_candidates = measure(
        broadcast_or_salted_join(
            ambiguous.select(
                struct(*target_keys).alias("name"), "set_id", "n_owners", "affinity"
            ),
            target_ids,
            ["name"],
        )
        .drop("name")
        .repartition("set_id")
        .withColumn("choice_no", monotonically_increasing_id())
        .selectExpr(
            "* EXCEPT (set_id, choice_no)",
            "min(choice_no) OVER (PARTITION BY set_id) AS set_no",
        )
    )
    share_expr = "n_owners * mass * affinity / sum(mass * affinity) OVER (PARTITION BY set_no) AS share"
    masses = targets.bounding(targets.rows.selectExpr("target_no", "1D AS mass"))
    for _ in range(iterations if indexed_candidates.n_rows else 0):
        shares_by_target = (
            indexed_candidates.rows.join(masses.lookup, "target_no")
            .selectExpr("*", share_expr)
            .groupBy("target_no")
        )
        masses = measure_afresh(
            shares_by_target.agg(expr("max(sure) + sum(share) AS mass"))
        )
    estimates = targets.rows.join(masses.lookup, "target_no").selectExpr(
        *target_keys, "sure + n_sharing AS n_fitting", "mass"
    )
    unique_only = unique_counts.rows.join(targets.lookup, target_keys, "left_anti")
    return estimates.union(unique_only.selectExpr(*target_keys, "sure", "double(sure)"))


def estimate_transcript_abundance(
    equivalence_classes: DataFrame, iterations: int = 20
) -> DataFrame:
    """Estimate each transcript's `est_fragments` and `fpkm`, allocating multi-mapping fragments by EM.

    `equivalence_classes` is the per-experiment output of `build_equivalence_classes` over the
    `transcript_id` and `tx_length` of each fragment's compatible transcripts.
    """
    candidates = equivalence_classes.selectExpr("*", "1 / tx_length AS affinity")
    masses = measure(
        allocate_reads_em(candidates, ["transcript_id", "tx_length"], iterations)
    ).rows
    totals = masses.groupBy("experiment").agg(expr("round(sum(mass)) AS total"))
    return masses.join(measure(totals).lookup, "experiment").selectExpr(
        "experiment",
        "transcript_id",
        "tx_length",
        "n_fitting AS n_fragments",
        "mass AS est_fragments",
        f"{fpkm('mass', 'tx_length', 'total')} AS fpkm",
    )


def estimate_isoform_abundance(
    mapper_hits: DataFrame, transcripts: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run `estimate_transcript_abundance` on the read hits to annotated transcripts."""
    lengths = measure(
        transcripts.selectExpr("transcript_id", f"{TRANSCRIPT_LENGTH_SQL} AS tx_length")
    )
    transcript_hits = (
        mapper_hits.filter("map_type = 'transcript'")
        .selectExpr("experiment", "read_no AS fragment", "target AS transcript_id")
        .distinct()
    )
    equivalence_classes = build_equivalence_classes(
        transcript_hits.join(lengths.lookup, "transcript_id"),
        ["experiment"],
        ["fragment"],
    )
    return estimate_transcript_abundance(equivalence_classes, iterations)


def compute_multihit_weights(
    alignments: DataFrame, window_size: int = 200, iterations: int = 10
) -> DataFrame:
    """Compute a `weight` for each location of a multi-mapping read from the read support in its genomic window."""
    window_keys = ["experiment", "rname", "window"]
    locations = extract_hits(alignments).selectExpr(
        *READ_KEYS, "rname", "pos", f"hit_start div {window_size} AS window"
    )
    locations = measure(locations.distinct()).rows
    multihit_reads = measure(
        locations.groupBy(*READ_KEYS)
        .agg(expr("count(*) AS n_places"))
        .filter("n_places > 1")
    )
    multihit_locations = measure(
        broadcast_or_salted_join(locations, multihit_reads, READ_KEYS)
    ).rows

    window_hits = multihit_locations.groupBy(*READ_KEYS, "rname", "window").agg(
        expr("count(*) AS affinity")
    )
    unique_classes = (
        broadcast_or_salted_join(locations, multihit_reads, READ_KEYS, "left_anti")
        .groupBy(*window_keys)
        .agg(expr("count(*) AS n_owners"))
        .selectExpr(
            "*",
            f"concat_ws(' ', {', '.join(window_keys)}) AS set_id",
            "1L AS set_size",
            "1L AS affinity",
        )
    )
    candidates = build_equivalence_classes(
        window_hits, ["experiment"], ["qname", "mate"]
    ).unionByName(unique_classes)
    masses = measure(
        allocate_reads_em(candidates, ["rname", "window"], iterations).drop("n_fitting")
    )
    with_mass = broadcast_or_salted_join(multihit_locations, masses, window_keys)
    totals = measure(with_mass.groupBy(*READ_KEYS).agg(expr("sum(mass) AS total")))
    return broadcast_or_salted_join(with_mass, totals, READ_KEYS).selectExpr(
        *READ_KEYS, "rname", "pos", "n_places", "mass / total AS weight"
    )


def group_linked_genes(
    alignments: DataFrame, genes: SizedDataFrame, min_reads: int = 2
) -> DataFrame:
    """Group genes into connected components, linking two genes when at least `min_reads` reads overlap both."""
    read_genes = (
        touches(extract_hits(alignments), genes, *READ_KEYS)
        .select(*READ_KEYS, "gene_id")
        .distinct()
    )
    edges = measure(
        build_gene_edges(
            build_equivalence_classes(read_genes, [], READ_KEYS), min_reads
        )
    ).rows
    degrees = edges.groupBy(expr("a AS gene_id")).agg(expr("sum(n_links) AS n_links"))
    gene_groups = measure(
        summarize_genes(genes)
        .join(degrees, "gene_id", "left")
        .join(
            components(edges, []).withColumnRenamed("node", "gene_id"),
            "gene_id",
            "left",
        )
        .selectExpr(
            "gene_id",
            "coalesce(root, gene_id) AS group_id",
            "coalesce(n_links, 0) AS n_links",
        )
    ).rows
    group_sizes = measure(
        gene_groups.groupBy("group_id").agg(expr("count(*) AS group_size"))
    )
    return gene_groups.join(group_sizes.lookup, "group_id").select(
        "gene_id", "group_id", "group_size", "n_links"
    )


def build_gene_edges(
    equivalence_classes: DataFrame, min_reads: int, widest_listed: int = 64
) -> DataFrame:
    """Build edges (`a`, `b`) connecting genes linked by equivalence classes; `n_links` sums to the degree of `a`.

    Only classes of up to `widest_listed` genes are expanded pairwise. Genes that belong to the same
    wider classes are interchangeable within them, so one representative (`leader`) replaces them and their
    links are counted rather than enumerated. A read from a repeat region can therefore hit any number of genes.
    """
    members = measure(
        equivalence_classes.filter("set_size > 1").selectExpr(
            "*", f"set_size > {widest_listed} AS is_wide"
        )
    ).rows
    signatures = (
        members.filter("is_wide")
        .groupBy("gene_id")
        .agg(expr(f"{fingerprint('set_id')} AS kind"))
    )
    leaders = signatures.groupBy("kind").agg(
        expr("min(gene_id) AS leader"), expr("count(*) AS n_alike")
    )
    gene_leaders = signatures.join(measure(leaders).lookup, "kind").drop("kind")

    representatives = measure(
        members.join(gene_leaders, "gene_id", "left").filter(
            "NOT is_wide OR gene_id = leader"
        )
    ).rows
    neighbors = representatives.selectExpr(
        "set_id", "gene_id AS b", "leader AS b_leader", "n_alike AS b_alike"
    )
    pair_counts = measure(
        salted_join(representatives, neighbors, ["set_id"])
        .groupBy("is_wide", expr("gene_id AS a"), "b", "leader", "b_leader", "b_alike")
        .agg(expr("sum(n_owners) AS n_reads"))
    ).rows
    wide_counts = pair_counts.filter("is_wide").selectExpr(
        "leader", "b_leader", "n_reads AS n_wide"
    )
    pairwise_edges = (
        pair_counts.filter("NOT is_wide AND a != b")
        .join(wide_counts, ["leader", "b_leader"], "left")
        .filter(f"{min_reads} - coalesce(n_wide, 0) BETWEEN 1 AND n_reads")
        .selectExpr("a", "b", "1L AS n_links")
    )
    leader_edges = pair_counts.filter(f"is_wide AND n_reads >= {min_reads}")
    leader_degrees = leader_edges.groupBy("leader").agg(
        expr("sum(b_alike) - 1 AS n_links")
    )
    gene_to_leader_edges = gene_leaders.join(leader_degrees, "leader").select(
        "gene_id", "leader", "n_links"
    )
    return pairwise_edges.union(gene_to_leader_edges).union(
        leader_edges.selectExpr("a", "b", "0L")
    )
