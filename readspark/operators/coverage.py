"""Read coverage of the genome: islands, depth, gaps between islands, and unannotated regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.functions import cigar
from readspark.operators.hits import FRAGMENT_KEYS, explode_blocks, extract_hits
from readspark.operators.intervals import (
    compute_depth_runs,
    index_intervals,
    get_indexed_intervals,
    merge_intervals,
    overlap_join,
    with_previous_interval,
)
from readspark.operators.numbering import with_running_totals
from readspark.operators.transcripts import explode_exons
from readspark.scratch import measure

CONTIG_KEYS = ["experiment", "contig"]


def get_distinct_blocks(hits: DataFrame) -> DataFrame:
    """Deduplicate the hits and return their aligned blocks with `experiment`."""
    distinct_hits = hits.select("aln_id", *CONTIG_KEYS, "hit_start", "cigar").distinct()
    return explode_blocks(distinct_hits, "experiment")


def find_coverage_islands(alignments: DataFrame) -> DataFrame:
    """Return each experiment's contiguous covered intervals, with `n_blocks` and `mean_depth`."""
    return merge_intervals(
        get_distinct_blocks(extract_hits(alignments)), CONTIG_KEYS
    ).selectExpr(
        *CONTIG_KEYS,
        "start AS island_start",
        "end AS island_end",
        "n_intervals AS n_blocks",
        "summed_len / (end - start) AS mean_depth",
    )


def find_island_gaps(
    alignments: DataFrame, min_intron: int = 50, max_intron: int = 20_000
) -> DataFrame:
    """Return the intron-sized gaps between adjacent islands of unspliced hits."""
    unspliced = extract_hits(alignments).filter(f"NOT {cigar.has_intron('cigar')}")
    adjacent_islands = with_previous_interval(
        merge_intervals(get_distinct_blocks(unspliced), CONTIG_KEYS),
        CONTIG_KEYS,
        max_intron,
        ["n_intervals"],
    )
    return adjacent_islands.filter(f"start - previous.end >= {min_intron}").selectExpr(
        *CONTIG_KEYS,
        "previous.end AS gap_start",
        "start AS gap_end",
        "previous.n_intervals AS left_blocks",
        "n_intervals AS right_blocks",
    )


def compute_depth_track(alignments: DataFrame) -> DataFrame:
    """Compute the depth of primary hits across all experiments, as runs of constant depth."""
    runs = compute_depth_runs(
        get_distinct_blocks(extract_hits(alignments, secondary=False)), ["contig"]
    )
    return runs.selectExpr("contig", "start AS run_start", "end AS run_end", "depth")


def find_unannotated_regions(
    alignments: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Return regions covered by primary hits that overlap no exon, with support counts and the nearest gene."""
    region_keys = ["contig", "start", "end"]
    blocks = explode_blocks(extract_hits(alignments, secondary=False), *FRAGMENT_KEYS)
    exons = index_intervals(
        explode_exons(transcripts).select("gene_id", *region_keys).distinct()
    )
    covered = measure(merge_intervals(blocks, ["contig"]).select(*region_keys)).rows
    unannotated = index_intervals(
        covered.join(overlap_join(covered, exons, ["contig"]), region_keys, "left_anti")
    )
    support = (
        overlap_join(blocks, unannotated, ["contig"])
        .groupBy("contig", expr("target_start AS start"), "experiment")
        .agg(expr("count(DISTINCT qname) AS n"))
        .groupBy("contig", "start")
        .agg(expr("sum(n) AS n_fragments"), expr("count(*) AS n_experiments"))
    )
    nearest = _find_nearest_exons(
        get_indexed_intervals(unannotated), get_indexed_intervals(exons)
    )
    return support.join(nearest, ["contig", "start"]).selectExpr(
        "contig",
        "start AS region_start",
        "end AS region_end",
        "n_fragments",
        "n_experiments",
        "nearest.*",
    )


def _find_nearest_exons(regions: DataFrame, exons: DataFrame) -> DataFrame:
    """Find each region's nearest exon by sweeping each contig in both directions, forward-filling the last exon."""
    exon_events = (
        exons.selectExpr(
            "contig", "gene_id", "stack(2, 1, end, -1, -start) AS (direction, at)"
        )
        .groupBy("contig", "direction", "at")
        .agg(expr("struct(at, min(gene_id) AS gene_id) AS exon"))
    )
    region_events = regions.selectExpr(
        "*", "stack(2, 1, start, -1, -end) AS (direction, at)"
    )
    events = region_events.unionByName(exon_events, allowMissingColumns=True)
    candidate = "if(last IS NULL, NULL, struct(at - last.at AS distance, last.gene_id AS nearest_gene))"
    return (
        with_running_totals(events, ["contig", "direction"], "at", last=("max", "exon"))
        .filter("exon IS NULL")
        .groupBy(*regions.columns)
        .agg(expr(f"min({candidate}) AS found"))
        .selectExpr(
            *regions.columns, "struct(found.nearest_gene, found.distance) AS nearest"
        )
    )
