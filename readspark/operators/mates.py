"""Pair the two mates of each fragment, whether mapped or unmapped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from readspark.config import ClosureSearch, MateRules
from readspark.functions import cigar, sam
from readspark.operators.hits import FRAGMENT_KEYS, READ_KEYS, extract_hits
from readspark.operators.numbering import number_rows
from readspark.operators.skew import (
    top_n_per_group,
    broadcast_or_salted_join,
    salted_join,
)
from readspark.scratch import measure

# The end of a hit that faces its mate.
INNER_END_SQL = "if(strand = '+', hit_end, hit_start)"


def inner_distance(first: str, second: str) -> str:
    """Build SQL for the inner distance of two (contig, strand, inner_end) structs; null unless opposite strands of one contig."""
    return f"""if({first}.contig = {second}.contig AND {first}.strand != {second}.strand,
        if({first}.strand = '+', 1, -1) * ({second}.inner_end - {first}.inner_end), NULL)"""


def _with_library_params(
    hits: DataFrame, experiments: DataFrame, rules: MateRules
) -> DataFrame:
    library_params = experiments.select("experiment", "mate_inner_dist", "mate_std_dev")
    return hits.join(library_params, "experiment", "left").selectExpr(
        *hits.columns,
        f"bigint(coalesce(mate_inner_dist, {rules.inner_distance})) AS expected",
        f"bigint(coalesce(mate_std_dev, {rules.std_dev})) AS std_dev",
    )


def _join_inward_facing_mates(
    hits: DataFrame, min_distance: str, max_distance: str
) -> DataFrame:
    """Join `+` hits (`plus`) to the other mate's `-` hits (`minus`) within the given inner distance range.

    Positions are binned by the width of the range, so a fragment with many hits only produces
    candidate pairs that are roughly the right distance apart.
    """
    join_keys = [*FRAGMENT_KEYS, "contig"]
    band_width = f"greatest(({max_distance}) - ({min_distance}) + 1, 1)"
    bands = f"sequence((inner_end + {min_distance}) div {band_width}, (inner_end + {max_distance}) div {band_width})"
    plus_hits = hits.filter("strand = '+'").selectExpr(
        *join_keys,
        "3 - mate AS minus_mate",
        "struct(*) AS plus",
        f"{min_distance} AS nearest",
        f"{max_distance} AS farthest",
        f"explode({bands}) AS band",
    )
    minus_hits = hits.filter("strand = '-'").selectExpr(
        *join_keys,
        "mate AS minus_mate",
        "struct(*) AS minus",
        f"inner_end div {band_width} AS band",
    )
    pairs = salted_join(plus_hits, minus_hits, [*join_keys, "minus_mate", "band"])
    return pairs.filter("minus.inner_end - plus.inner_end BETWEEN nearest AND farthest")


def select_best_pairs(
    alignments: DataFrame,
    experiments: DataFrame,
    rules: MateRules = MateRules(),
    discordant: bool = True,
    mixed: bool = True,
) -> DataFrame:
    """Return each fragment's best pair of hits, classified as `concordant`, `discordant` or `mixed`.

    Pairs are ranked by concordance, then summed score, then lowest IDs. Only concordant pairs are
    enumerated; a fragment with none falls back to each mate's best hit. Pairs with a missing score
    are ranked by ID alone, so the aggregations track both the best-scoring and the lowest-ID hit.
    """
    hit_positions = (
        extract_hits(alignments)
        .groupBy(*READ_KEYS, "contig", "strand", expr(f"{INNER_END_SQL} AS inner_end"))
        .agg(
            expr(
                "min(struct(score IS NULL AS unscored, -bigint(score) AS cost, aln_id)) AS best"
            ),
            expr("min(aln_id) AS first_id"),
        )
    )
    hit_positions = measure(
        _with_library_params(hit_positions, experiments, rules)
    ).rows
    pair_class = """CASE WHEN pair IS NOT NULL THEN 'concordant'
        WHEN hit1 IS NULL OR hit2 IS NULL THEN 'mixed' ELSE 'discordant' END"""
    excluded_classes = [
        name
        for name, is_included in (("discordant", discordant), ("mixed", mixed))
        if not is_included
    ]
    return (
        _select_best_hit_per_mate(hit_positions)
        .join(
            _select_best_concordant_pair(hit_positions, rules).hint("merge"),
            FRAGMENT_KEYS,
            "left",
        )
        .selectExpr(
            *FRAGMENT_KEYS,
            f"{pair_class} AS pair_class",
            "coalesce(pair.aln_id1, hit1.aln_id) AS aln_id1",
            "coalesce(pair.aln_id2, hit2.aln_id) AS aln_id2",
            f"coalesce(pair.inner_dist, {inner_distance('hit1', 'hit2')}) AS inner_dist",
        )
        .filter(~col("pair_class").isin(excluded_classes))
    )


def _select_best_concordant_pair(
    hit_positions: DataFrame, rules: MateRules
) -> DataFrame:
    tolerance = f"{rules.tolerated_std_devs} * std_dev"
    best_pair = f"""min(struct(cost IS NULL AS unscored, cost,
        if(cost IS NULL, one.first_id, one.best.aln_id) AS aln_id1,
        if(cost IS NULL, two.first_id, two.best.aln_id) AS aln_id2,
        {inner_distance('one', 'two')} AS inner_dist))"""
    return (
        _join_inward_facing_mates(
            hit_positions, f"expected - {tolerance}", f"expected + {tolerance}"
        )
        .selectExpr(
            *FRAGMENT_KEYS,
            "if(minus_mate = 2, plus, minus) AS one",
            "if(minus_mate = 2, minus, plus) AS two",
            "plus.best.cost + minus.best.cost AS cost",
        )
        .groupBy(*FRAGMENT_KEYS)
        .agg(expr(f"{best_pair} AS pair"))
    )


def _select_best_hit_per_mate(hit_positions: DataFrame) -> DataFrame:
    rankings = {
        "best": "best.unscored, best.cost, best.aln_id",
        "first": "true AS unscored, 0L AS cost, first_id AS aln_id",
    }
    top_hit_aggs = [
        expr(
            f"min(struct({ranking}, contig, strand, inner_end)) FILTER (WHERE mate = {mate}) AS {name}{mate}"
        )
        for name, ranking in rankings.items()
        for mate in (1, 2)
    ]
    selected_hits = [
        f"if(best1.unscored OR best2.unscored, first{mate}, best{mate}) AS hit{mate}"
        for mate in (1, 2)
    ]
    return (
        hit_positions.groupBy(*FRAGMENT_KEYS)
        .agg(*top_hit_aggs)
        .selectExpr(*FRAGMENT_KEYS, *selected_hits)
    )


def find_closure_candidates(
    alignments: DataFrame,
    experiments: DataFrame,
    rules: MateRules = MateRules(),
    min_intron: int = 50,
    max_intron: int = 5000,
) -> DataFrame:
    """Return pairs of unspliced mate hits whose inner distance exceeds the expected one by an intron's length."""
    hits = (
        extract_hits(alignments)
        .filter(f"NOT {cigar.has_intron('cigar')}")
        .selectExpr(
            "aln_id",
            *FRAGMENT_KEYS,
            "mate",
            "contig",
            "strand",
            f"{INNER_END_SQL} AS inner_end",
        )
        .distinct()
    )
    hits = measure(_with_library_params(hits, experiments, rules)).rows
    pairs = _join_inward_facing_mates(
        hits, f"expected + {min_intron}", f"expected + {max_intron}"
    )
    return pairs.selectExpr(
        "if(minus_mate = 2, plus.aln_id, minus.aln_id) AS aln_id1",
        "if(minus_mate = 2, minus.aln_id, plus.aln_id) AS aln_id2",
        "experiment",
        "contig",
        "plus.inner_end AS gap_start",
        "minus.inner_end AS gap_end",
        "gap_end - gap_start - plus.expected AS intron_len",
    )


def find_mate_gaps(
    hits: DataFrame, experiments: DataFrame, rules: MateRules, search: ClosureSearch
) -> DataFrame:
    """Return the distinct gaps between unspliced mate hits, for fragments with no concordant pair.

    Each row has the fragment keys, `contig`, `gap_start`, `gap_end`, and the bounds `fewest` and `most` on
    the gap's exonic length. Gaps that no chain of introns could shorten to that range are dropped.
    """
    inner_ends = hits.selectExpr(
        *READ_KEYS,
        "contig",
        "strand",
        f"{INNER_END_SQL} AS inner_end",
        f"{cigar.has_intron('cigar')} AS is_spliced",
    )
    inner_ends = measure(
        _with_library_params(inner_ends.distinct(), experiments, rules)
    ).rows
    min_distance, max_distance = (
        f"(expected {sign} {rules.tolerated_std_devs} * std_dev)" for sign in "-+"
    )
    concordant = measure(
        _join_inward_facing_mates(inner_ends, min_distance, max_distance)
        .select(*FRAGMENT_KEYS)
        .distinct()
    )
    candidates = inner_ends.filter(
        f"NOT is_spliced AND {max_distance} >= greatest({min_distance}, 0)"
    )
    max_gap = f"{max_distance} + {search.max_intron} * ({max_distance} div {search.min_exon} + 1)"
    return (
        _join_inward_facing_mates(
            broadcast_or_salted_join(
                candidates, concordant, FRAGMENT_KEYS, "left_anti"
            ),
            str(search.min_intron),
            max_gap,
        )
        .selectExpr("plus.*", "minus.inner_end AS gap_end")
        .selectExpr(
            *FRAGMENT_KEYS,
            "contig",
            "inner_end AS gap_start",
            "gap_end",
            f"{min_distance} AS fewest",
            f"{max_distance} AS most",
        )
        .distinct()
    )


def compute_unique_pair_distances(alignments: DataFrame) -> DataFrame:
    """Return `inner_dist` for fragments whose mates each have one hit, unspliced and on opposite strands of one contig."""
    is_unique_pair = """min(aln_id) FILTER (WHERE mate = 1) = max(aln_id) FILTER (WHERE mate = 1)
        AND min(aln_id) FILTER (WHERE mate = 2) = max(aln_id) FILTER (WHERE mate = 2)
        AND min(contig) = max(contig) AND NOT bool_or(has_intron)"""
    distance = "max(hit_start) FILTER (WHERE strand = '-') - max(hit_end) FILTER (WHERE strand = '+')"
    return (
        extract_hits(alignments)
        .selectExpr("*", f"{cigar.has_intron('cigar')} AS has_intron")
        .groupBy(*FRAGMENT_KEYS)
        .agg(expr(f"if({is_unique_pair}, {distance}, NULL) AS inner_dist"))
        .filter("inner_dist IS NOT NULL")
    )


def pair_unmapped_by_order(alignments: DataFrame) -> DataFrame:
    """Sort records without a contig by SAM line (`sort_no`) and label them alternately as mate 1 and mate 2.

    This is only correct if every read's mate is also present; `pair_by_name` is the safe alternative.
    """
    unmapped = alignments.filter(f"NOT {sam.HAS_CONTIG}")
    lines = unmapped.selectExpr(
        "experiment", "qname", "seq", "qual", f"{sam.LINE} AS line"
    )
    return number_rows(lines, ["experiment"], ["line"], "sort_no").selectExpr(
        "experiment", "sort_no", "qname", "int(2 - sort_no % 2) AS mate", "seq", "qual"
    )


def get_unmapped_records(alignments: DataFrame) -> DataFrame:
    """Return the distinct records that have no contig."""
    unmapped = alignments.filter(f"NOT {sam.HAS_CONTIG}")
    return unmapped.selectExpr(
        *FRAGMENT_KEYS, f"{sam.MATE_NUMBER} AS mate", "flag", "seq", "qual"
    ).distinct()


def pair_by_name(records: DataFrame) -> DataFrame:
    """Pair each fragment's first two `get_unmapped_records` rows, with a `status` of `orphan`, `pair` or `excess`."""
    counts = records.groupBy(*FRAGMENT_KEYS).agg(expr("count(*) AS n_records"))
    pivot_fields = [(name, rank) for rank in (1, 2) for name in ("seq", "qual")]
    return (
        top_n_per_group(
            records, FRAGMENT_KEYS, ["mate", "flag", "seq", "qual"], 2, "rank"
        )
        .groupBy(*FRAGMENT_KEYS)
        .agg(
            *[
                expr(f"max(if(rank = {rank}, {name}, NULL)) AS {name}{rank}")
                for name, rank in pivot_fields
            ]
        )
        .join(counts.hint("merge"), FRAGMENT_KEYS)
        .selectExpr(
            *FRAGMENT_KEYS,
            "n_records",
            "CASE n_records WHEN 1 THEN 'orphan' WHEN 2 THEN 'pair' ELSE 'excess' END AS status",
            *[f"{name}{rank}" for name, rank in pivot_fields],
        )
    )
