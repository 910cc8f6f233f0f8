"""Derive gaps, full-length alignments and fusions from the hits of a read's segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from readspark.config import FusionRules, GapRules, HitLimits, Segments
from readspark.functions.text import let
from readspark.operators.columns import evaluate_once
from readspark.operators.skew import top_n_with_overflow_flag
from readspark.session import get_shuffle_partitions

_READ_KEYS = ["experiment", "read_no", "mate"]
_CHAINS_PER_BATCH = 1024


def _filter_usable_hits(mapper_hits: DataFrame, options: Segments) -> DataFrame:
    """Return distinct segment hits within the mismatch limit, dropping segments with too many hits as uninformative."""
    valid_hits = (
        mapper_hits.filter(
            f"map_type = 'segment' AND seg_num IS NOT NULL AND mismatches <= {options.mismatches}"
        )
        .drop("map_type", "seg_offset")
        .distinct()
    )
    return top_n_with_overflow_flag(
        valid_hits, [*_READ_KEYS, "seg_num"], ["hit_id"], options.max_hits
    ).filter("NOT crowded")


def _gap_kind_sql(gap: str, rules: GapRules) -> str:
    return f"""CASE WHEN {gap} = 0 THEN 'contiguous'
        WHEN {gap} >= 1 AND {gap} <= {rules.max_deletion} THEN 'deletion'
        WHEN {gap} <= -1 AND {gap} >= {-rules.max_insertion} THEN 'insertion'
        WHEN {gap} >= {rules.min_intron} AND {gap} <= {rules.max_intron} THEN 'junction'
        WHEN {gap} IS NULL OR abs({gap}) >= {rules.min_fusion_distance} THEN 'fusion' END"""


def classify_segment_gaps(
    mapper_hits: DataFrame, options: Segments = Segments(), rules: GapRules = GapRules()
) -> DataFrame:
    """Classify the gap between each pair of same-strand hits of adjacent segments, in column `kind`.

    Left and right refer to genome order, so they swap on strand `-`. `gap` is null for hits on
    different contigs. The segment hit limit bounds the number of pairs per read.
    """
    hit_struct = "struct(hit_id, target, hit_start, hit_len, mismatches)"
    join_keys = [*_READ_KEYS, "strand"]
    hits = _filter_usable_hits(mapper_hits, options)
    earlier = hits.selectExpr(
        *join_keys, "seg_num + 1L AS joint", f"{hit_struct} AS earlier"
    )
    later = hits.selectExpr(
        *join_keys, "seg_num + 0L AS joint", f"{hit_struct} AS later"
    )
    return (
        earlier.join(later.hint("merge"), [*join_keys, "joint"])
        .selectExpr(
            *_READ_KEYS,
            "if(strand = '+', earlier, later) AS l",
            "if(strand = '+', later, earlier) AS r",
        )
        .selectExpr(
            *_READ_KEYS,
            "l.hit_id AS left_hit_id",
            "r.hit_id AS right_hit_id",
            "l.target AS left_contig",
            "r.target AS right_contig",
            "l.hit_start + l.hit_len AS left_end",
            "r.hit_start AS right_start",
            "least(l.hit_len, r.hit_len) AS anchor",
            "l.mismatches + r.mismatches AS mismatches",
            "if(left_contig = right_contig, right_start - left_end, NULL) AS gap",
            f"{_gap_kind_sql('gap', rules)} AS kind",
        )
        .filter("kind IS NOT NULL")
    )


def chain_segments(
    mapper_hits: DataFrame,
    options: Segments = Segments(),
    rules: GapRules = GapRules(),
    limits: HitLimits = HitLimits(),
) -> DataFrame:
    """Return every full-length alignment that chains one hit per segment across introns and indels.

    A read's hits on one contig and strand are bounded by its segment count times the hit limit,
    but its chains are not. Chains are therefore only counted in the read's row. The count is then
    exploded into chain indices, which are repartitioned and decoded independently without backtracking.
    """
    # `run` is the length of the current M operation, which has not been emitted yet.
    cigar_sql = """aggregate(
        zip_with(slice(chain, 2, n_segs), slice(chain, 1, n_segs - 1), (_hit, _prior) ->
            named_struct('gap', _hit.hit_start - _prior.hit_start - _prior.hit_len, 'len', _hit.hit_len)),
        named_struct('text', '', 'run', bigint(chain[0].hit_len)),
        (_so_far, _next) -> named_struct(
            'text', if(_next.gap = 0, _so_far.text, concat(_so_far.text, _so_far.run, 'M', abs(_next.gap),
                CASE WHEN _next.gap < 0 THEN 'I' WHEN _next.gap < {min_intron} THEN 'D' ELSE 'N' END)),
            'run', if(_next.gap = 0, _so_far.run, least(_next.gap, 0)) + _next.len),
        _so_far -> concat(_so_far.text, _so_far.run, 'M'))""".format(
        min_intron=rules.min_intron
    )
    batch_size_sql = f"greatest({_CHAINS_PER_BATCH}, bigint(sqrt(n_chains)))"
    return (
        _filter_usable_hits(mapper_hits, options)
        .filter("n_segs >= 2 AND seg_num >= 0 AND seg_num < n_segs")
        .selectExpr("*", "if(strand = '+', seg_num, n_segs - 1 - seg_num) AS step")
        .groupBy(*_READ_KEYS, "n_segs", "target", "strand")
        .agg(
            expr(
                "sort_array(collect_list(struct(step, hit_id, hit_start, hit_len, mismatches))) AS hits"
            )
        )
        .filter("size(hits) >= n_segs")
        .transform(evaluate_once, layers=_layer_counts_sql(rules, limits.mismatches))
        .transform(
            evaluate_once,
            n_chains=f"bigint({_chain_count_sql('layers[0]', limits.mismatches)})",
        )
        .filter("n_chains > 0")
        .selectExpr(
            "*", f"explode(sequence(0L, n_chains - 1, {batch_size_sql})) AS first_chain"
        )
        .drop("hits")
        .repartition(
            get_shuffle_partitions(mapper_hits.sparkSession), *_READ_KEYS, "first_chain"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_chain, least(first_chain + {batch_size_sql}, n_chains) - 1)) AS number",
        )
        .transform(evaluate_once, chain=_nth_chain_sql(rules, limits.mismatches))
        .selectExpr(
            "array_join(if(strand = '+', chain.hit_id, reverse(chain.hit_id)), ',') AS hit_ids",
            *_READ_KEYS,
            "target AS contig",
            "strand",
            "chain[0].hit_start AS span_start",
            f"{cigar_sql} AS cigar",
            "aggregate(chain, 0, (_sum, _hit) -> _sum + _hit.mismatches) AS mismatches",
        )
    )


def _can_chain_sql(earlier: str, later: str, rules: GapRules) -> str:
    return f"{_gap_kind_sql(f'({later}.hit_start - {earlier}.hit_start - {earlier}.hit_len)', rules)} != 'fusion'"


def _chain_count_sql(candidates: str, mismatch_budget: str | int) -> str:
    return f"aggregate({candidates}, 0D, (_sum, _choice) -> _sum + coalesce(get(_choice.ways, {mismatch_budget}), 0))"


def _layer_counts_sql(rules: GapRules, max_mismatches: int) -> str:
    """Build SQL that groups `hits` by step; `ways[b]` counts the chains from a hit to the end with at most b mismatches."""
    successors = (
        f"filter(get(_later, 0), _next -> {_can_chain_sql('_hit', '_next.hit', rules)})"
    )
    chain_count = f"if(_step = n_segs - 1, double(_b >= _hit.mismatches), {_chain_count_sql('_onward', '_b - _hit.mismatches')})"
    counts_by_budget = let(
        "_onward",
        successors,
        f"transform(sequence(0, {max_mismatches}), _b -> {chain_count})",
    )
    layer = f"transform(filter(hits, _hit -> _hit.step = _step), _hit -> named_struct('hit', _hit, 'ways', {counts_by_budget}))"
    empty_layers = (
        "slice(array(array(named_struct('hit', hits[0], 'ways', array(0D)))), 1, 0)"
    )
    return f"aggregate(sequence(n_segs - 1, 0), {empty_layers}, (_later, _step) -> concat(array({layer}), _later))"


def _nth_chain_sql(rules: GapRules, max_mismatches: int) -> str:
    """Build SQL for the hits of the chain at index `number`, using each layer's counts to skip the preceding chains."""
    candidates = f"filter(_layer, _next -> _next.hit.step = 0 OR {_can_chain_sql('_walk.chain[0]', '_next.hit', rules)})"
    chain_count = "_choice.ways[_walk.budget]"
    selected_state = f"""named_struct('chain', concat(array(_choice.hit), _walk.chain), 'skip', _try.skip,
        'budget', least(_walk.budget - _choice.hit.mismatches, {max_mismatches}))"""
    skipped_state = f"named_struct('chain', _try.chain, 'skip', _try.skip - {chain_count}, 'budget', _try.budget)"
    case_prefix = f"CASE WHEN size(_try.chain) > size(_walk.chain) THEN _try WHEN _try.skip < {chain_count} THEN {selected_state} ELSE"
    initial_state = f"named_struct('chain', slice(layers[0].hit, 1, 0), 'skip', double(number), 'budget', {max_mismatches})"
    next_state = f"aggregate({candidates}, _walk, (_try, _choice) -> {case_prefix} {skipped_state} END)"
    return f"aggregate(layers, {initial_state}, (_walk, _layer) -> {next_state}, _walk -> reverse(_walk.chain))"


def fusions(gaps: DataFrame, rules: FusionRules = FusionRules()) -> DataFrame:
    """Return the fusion breakpoints from `classify_segment_gaps` with enough read and fragment support in an experiment."""
    ignored_contigs = list(rules.ignored_contigs)
    breakpoint_key = [
        "experiment",
        "left_contig",
        "left_end",
        "right_contig",
        "right_start",
    ]
    return (
        gaps.filter(
            f"kind = 'fusion' AND anchor >= {rules.anchor} AND mismatches <= {rules.mismatches}"
        )
        .filter(
            ~col("left_contig").isin(ignored_contigs)
            & ~col("right_contig").isin(ignored_contigs)
        )
        .groupBy(*breakpoint_key, "read_no")
        .agg(expr("size(collect_set(mate)) AS n_mates"))
        .groupBy(*breakpoint_key)
        .agg(expr("sum(n_mates) AS n_reads"), expr("count(*) AS n_fragments"))
        .filter(
            f"n_reads >= {rules.min_reads} AND n_fragments >= {rules.min_fragments}"
        )
    )
