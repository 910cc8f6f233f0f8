"""Detect fusion breakpoints at single-base resolution from split reads and spanning mate pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from readspark.config import FusionPairs, FusionRules, Library, MateRules
from readspark.functions.sam import fragment_name
from readspark.functions.sequence import GAP_MARKER
from readspark.operators.columns import evaluate_once
from readspark.operators.hits import FRAGMENT_KEYS
from readspark.operators.mates import inner_distance
from readspark.operators.read_ends import EndSearch
from readspark.operators.records import with_library
from readspark.operators.skew import (
    top_n_per_group,
    join_shuffled_rows,
    broadcast_or_salted_join,
)
from readspark.scratch import SizedDataFrame, measure

BREAKPOINT_KEYS = [
    f"{name}{side}" for side in (1, 2) for name in ("contig", "pos", "dir")
]

_MAX_SPLITS = 2
_ORIENTATION_KEYS = ["experiment", "contig1", "dir1", "contig2", "dir2"]
_GRID_CELL_KEYS = [*_ORIENTATION_KEYS, "cell1", "cell2"]


def find_fusion_breakpoints(
    reads: DataFrame, tiles: SizedDataFrame, rules: FusionRules = FusionRules()
) -> DataFrame:
    """Return each experiment's breakpoints with `n_reads` and `n_fragments`, from distinct `mappable` reads.

    Each side has the `contig` and `pos` of the base next to the breakpoint, and the `dir` in which
    its segment extends. A read that can be split into two nearby segments is not fusion evidence
    and is ignored. Any other read supports its splits with the fewest mismatches, provided there
    are at most two such splits. If the split position is ambiguous, the lowest `pos1` is reported.
    """
    return (
        _find_split_reads(reads, tiles, rules)
        .groupBy("experiment", *BREAKPOINT_KEYS)
        .agg(expr("count(*) AS n_reads"), expr("count(DISTINCT qname) AS n_fragments"))
        .filter(
            f"n_reads >= {rules.min_reads} AND n_fragments >= {rules.min_fragments}"
        )
    )


def count_fusion_support(
    ranked_reads: DataFrame,
    experiments: DataFrame,
    tiles: SizedDataFrame,
    rules: FusionRules = FusionRules(),
    pair_limits: FusionPairs = FusionPairs(),
    mate_rules: MateRules = MateRules(),
) -> DataFrame:
    """Return split-read breakpoints with `n_split`, `n_spanning` and the distinct total `n_fragments`.

    `ranked_reads` is the output of `map_reads` and must retain at least `pair_limits.max_pairs + 1` hits for
    reads that have that many. A fragment spans a breakpoint if each mate faces one side and their distances
    to the two sides sum to at most the library's maximum inner distance. Among breakpoints that are close
    on both sides, one is reported only if no neighbour has more split fragments.
    """
    split_reads = measure(
        _find_split_reads(ranked_reads.filter("hit_rank = 0"), tiles, rules).distinct()
    )
    candidates = with_library(
        split_reads.rows.drop("qname").distinct(), experiments, Library(), mate_rules
    )
    pairs = _find_discordant_pairs(
        ranked_reads.filter("hit_rank > 0"), experiments, pair_limits, mate_rules
    )
    evidence = split_reads.rows.selectExpr("*", "true AS is_split").unionByName(
        _find_spanning_fragments(pairs, candidates)
    )
    support_counts = measure(
        evidence.groupBy(*FRAGMENT_KEYS, *BREAKPOINT_KEYS)
        .agg(
            expr("bool_or(is_split) AS splits"), expr("bool_or(NOT is_split) AS spans")
        )
        .groupBy("experiment", *BREAKPOINT_KEYS)
        .agg(
            *map(
                expr,
                (
                    "count_if(splits) AS n_split",
                    "count_if(spans) AS n_spanning",
                    "count(*) AS n_fragments",
                ),
            )
        )
    )
    supported = support_counts.rows.filter(f"n_fragments >= {rules.min_fragments}")
    return (
        _filter_local_maxima(supported, support_counts, pair_limits.rival_distance)
        if pair_limits.resolve_rivals
        else supported
    )


def _find_split_reads(
    reads: DataFrame, tiles: SizedDataFrame, rules: FusionRules
) -> DataFrame:
    """Return one row per read and supported breakpoint, with the fragment's `experiment` and `qname`."""
    ignored_contigs = list(rules.ignored_contigs)
    breakpoints = _select_best_splits(_align_read_ends(reads, tiles, rules), rules)
    breakpoints = breakpoints.filter(
        ~col("contig1").isin(ignored_contigs) & ~col("contig2").isin(ignored_contigs)
    )
    fragment_reads = reads.selectExpr(
        "experiment", f"{fragment_name('name')} AS qname", "letters"
    )
    return broadcast_or_salted_join(
        fragment_reads, measure(breakpoints), ["letters"]
    ).drop("letters")


def _find_discordant_pairs(
    hits: DataFrame,
    experiments: DataFrame,
    pair_limits: FusionPairs,
    mate_rules: MateRules,
) -> DataFrame:
    """Return the hit pairs of fragments that have at most `max_pairs` pairs, none of them concordant.

    Each pair is emitted in both orders as `side1` and `side2`.
    """
    inner_end = "if(strand = '+', hit_start + length(letters), hit_start) AS inner_end"
    location_expr = (
        f"struct(contig, strand, {inner_end}, length(letters) AS size) AS place"
    )
    locations = hits.selectExpr(
        "experiment", f"{fragment_name('name')} AS qname", "mate", location_expr
    ).distinct()
    is_concordant = (
        f"({inner_distance('_one', '_two')} BETWEEN nearest AND farthest) IS TRUE"
    )
    return (
        top_n_per_group(
            locations, [*FRAGMENT_KEYS, "mate"], ["place"], pair_limits.max_pairs + 1
        )
        .groupBy(*FRAGMENT_KEYS)
        .agg(
            *[
                expr(
                    f"collect_list(place) FILTER (WHERE mate = {mate}) AS places{mate}"
                )
                for mate in (1, 2)
            ]
        )
        .filter(f"size(places1) * size(places2) BETWEEN 1 AND {pair_limits.max_pairs}")
        .transform(with_library, experiments, Library(), mate_rules)
        .filter(
            f"NOT exists(places1, _one -> exists(places2, _two -> {is_concordant}))"
        )
        .selectExpr("*", "explode(places1) AS one")
        .selectExpr("*", "explode(places2) AS two")
        .selectExpr(
            *FRAGMENT_KEYS, "farthest", "stack(2, one, two, two, one) AS (side1, side2)"
        )
    )


def _find_spanning_fragments(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match the fragments in `pairs` to the breakpoints they span, using a two-dimensional range join.

    Breakpoints are binned into square grid cells as wide as the library's maximum inner distance,
    so each pair only needs to probe four cells.
    """
    cell_width = "greatest(farthest, 1)"
    cells = [f"pos{n} div {cell_width} AS cell{n}" for n in (1, 2)]
    for n in (1, 2):
        is_forward = f"side{n}.strand = '+'"
        cell = f"tip{n} div {cell_width}"
        pairs = pairs.selectExpr(
            "*",
            f"side{n}.contig AS contig{n}",
            f"if({is_forward}, 'left', 'right') AS dir{n}",
            f"side{n}.inner_end - int({is_forward}) AS tip{n}",
        ).selectExpr(
            "*", f"explode(array({cell}, {cell} + if({is_forward}, 1, -1))) AS cell{n}"
        )
    distance1, distance2 = (
        f"if(dir{n} = 'left', pos{n} - tip{n}, tip{n} - pos{n})" for n in (1, 2)
    )
    joined = broadcast_or_salted_join(
        pairs,
        measure(candidates.selectExpr("experiment", *BREAKPOINT_KEYS, *cells)),
        _GRID_CELL_KEYS,
    )
    spanning = joined.filter(
        f"least({distance1}, {distance2}) >= 0 AND {distance1} + {distance2} <= farthest"
    )
    return spanning.selectExpr(*FRAGMENT_KEYS, *BREAKPOINT_KEYS, "false AS is_split")


def _filter_local_maxima(
    breakpoints: DataFrame, candidates: SizedDataFrame, distance: int
) -> DataFrame:
    """Keep breakpoints that have the most split fragments among candidates under `distance` away on both sides.

    Each grid cell holds few candidates, which limits the join's fan-out.
    """
    sort_key = "struct(-n_split AS weakness, pos1, pos2)"
    cells = [f"pos{n} div {distance} AS cell{n}" for n in (1, 2)]
    binned_candidates = candidates.bounding(
        candidates.rows.selectExpr(*_ORIENTATION_KEYS, *cells, f"{sort_key} AS rival")
    )
    probe_cells = [
        f"explode(sequence(pos{n} div {distance} - 1, pos{n} div {distance} + 1)) AS cell{n}"
        for n in (1, 2)
    ]
    return (
        broadcast_or_salted_join(
            breakpoints.selectExpr("*", probe_cells[0]).selectExpr("*", probe_cells[1]),
            binned_candidates,
            _GRID_CELL_KEYS,
        )
        .filter(
            f"greatest(abs(pos1 - rival.pos1), abs(pos2 - rival.pos2)) < {distance}"
        )
        .groupBy(*breakpoints.columns)
        .agg(expr("min(rival) AS strongest"))
        .filter(f"strongest = {sort_key}")
        .drop("strongest")
    )


def _align_read_ends(
    reads: DataFrame, tiles: SizedDataFrame, rules: FusionRules
) -> SizedDataFrame:
    """Return candidate positions (`tip`) of each read's first or last base, and the extension direction (`step`).

    `reach[k]` is the length of the longest segment from that position with k mismatches. Alignments
    that differ only in `tip` are binned by the minimum distance, and only the outermost two per bin
    are kept. This bounds the rows for reads in repeats; `has_more` records that others were dropped.
    """
    gap_free_length = (
        f"length(substring_index(under, '{GAP_MARKER}', if(is_left, 1, -1)))"
    )
    mismatch_offset = "if(is_left, get(misses, _k), length(read) - 1 - get(misses, _k))"
    max_length = (
        f"least({mismatch_offset}, {gap_free_length}, length(read) - {rules.anchor})"
    )
    group_keys = ["read", "is_head", "contig", "step", "reach"]
    placements = EndSearch(tiles, rules.anchor, rules.anchor, rules.mismatches).placed(
        reads
    )
    bins = placements.loci.rows.groupBy(
        "locus_class", "contig", expr(f"floor(origin / {rules.min_distance}) AS band")
    )
    bins = bins.agg(
        *map(
            expr,
            ("min(origin) AS lowest", "max(origin) AS highest", "count(*) AS n_places"),
        )
    )
    read_ends = (
        evaluate_once(
            placements.matches,
            reach=f"transform(sequence(0, {rules.mismatches}), _k -> {max_length})",
        )
        .filter(f"element_at(reach, -1) >= {rules.anchor}")
        .selectExpr(
            "read",
            "locus_class",
            "reach",
            "is_left = (strand = '+') AS is_head",
            "if(is_left, 1, -1) AS step",
            "if(is_left, 0, length(read) - 1) AS to_tip",
        )
    )
    outermost_positions = (
        "array_distinct(array(min(lowest + to_tip), max(highest + to_tip))) AS tips"
    )
    return measure(
        join_shuffled_rows(read_ends, placements.loci.deriving(bins), ["locus_class"])
        .groupBy(*group_keys, "band")
        .agg(expr(outermost_positions), expr("sum(n_places) AS n_places"))
        .selectExpr(
            *group_keys, "n_places > size(tips) AS has_more", "explode(tips) AS tip"
        )
    )


def _select_best_splits(read_ends: SizedDataFrame, rules: FusionRules) -> DataFrame:
    """Return the breakpoints supported by each distinct read sequence (`letters`)."""
    end_struct = "struct(contig, tip, step, reach, has_more)"
    heads = read_ends.rows.filter("is_head").selectExpr("read", f"{end_struct} AS head")
    tails = read_ends.rows.filter("NOT is_head").selectExpr(
        "read", f"{end_struct} AS tail"
    )
    segment_lengths = {"head": "_cut", "tail": "length(read) - _cut"}
    mismatch_count = " + ".join(
        f"size(filter({end}.reach, _reach -> _reach < {size}))"
        for end, size in segment_lengths.items()
    )
    sides = ", ".join(
        f"""named_struct('contig', {end}.contig, 'pos', {end}.tip + {end}.step * ({size} - 1),
            'dir', if({end}.step > 0, 'left', 'right'))"""
        for end, size in segment_lengths.items()
    )
    min_split_pos = "length(read) - element_at(tail.reach, -1)"
    max_split_pos = "element_at(head.reach, -1)"
    candidate_splits = f"""transform(sequence({min_split_pos}, {max_split_pos}),
        _cut -> named_struct('mismatches', {mismatch_count}, 'sides', sort_array(array({sides}))))"""
    is_near = f"""exists(splits, _split -> _split.sides[0].contig = _split.sides[1].contig
        AND _split.sides[1].pos - _split.sides[0].pos < {rules.min_distance})"""
    paired = (
        broadcast_or_salted_join(heads, read_ends.bounding(tails), ["read"])
        .filter(f"{min_split_pos} <= {max_split_pos}")
        .transform(
            evaluate_once,
            splits=f"filter({candidate_splits}, _split -> _split.mismatches <= {rules.mismatches})",
        )
        .filter("size(splits) > 0")
        .selectExpr(
            "read",
            f"{is_near} AS is_near",
            "head.has_more OR tail.has_more AS has_more",
            "array_min(splits) AS best",
        )
        .select("read", "is_near", "has_more", "best.*")
    )
    ranked = top_n_per_group(
        paired,
        ["read"],
        ["is_near DESC", "mismatches", "has_more DESC"],
        _MAX_SPLITS + 1,
    )
    breakpoint_cols = [
        f"sides[{side}].{name} AS {name}{side + 1}"
        for side in (0, 1)
        for name in ("contig", "pos", "dir")
    ]
    return (
        ranked.selectExpr("*", "min(mismatches) OVER (PARTITION BY read) AS fewest")
        .filter("is_near OR mismatches = fewest")
        .groupBy("read")
        .agg(
            expr("collect_list(sides) AS kept"),
            expr("bool_or(is_near OR has_more) AS is_void"),
        )
        .filter(f"NOT is_void AND size(kept) <= {_MAX_SPLITS}")
        .selectExpr("read AS letters", "explode(array_distinct(kept)) AS sides")
        .selectExpr("letters", *breakpoint_cols)
    )
