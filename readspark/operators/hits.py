"""Select, count and validate the hits in a DataFrame of SAM records.

A hit is a mapped record with a position and a valid CIGAR. A read is keyed by experiment, name
and mate; a fragment comprises both mates. Rows with the same `aln_id` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.config import HitLimits, MinScoreFunction
from readspark.functions import cigar, sam
from readspark.functions.sequence import (
    orient_to_strand,
    normalize_bases,
    is_gap_free,
    mismatches,
)
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import (
    split_into_short_intervals,
    with_short_reference_bases,
)
from readspark.operators.skew import top_n_per_group
from readspark.scratch import SizedDataFrame

FRAGMENT_KEYS = ["experiment", "qname"]
READ_KEYS = [*FRAGMENT_KEYS, "mate"]

_HIT_RANK_ORDER = ["score DESC NULLS LAST", "rname", "pos", "aln_id"]


def extract_hits(alignments: DataFrame, secondary: bool = True) -> DataFrame:
    """Filter to hits and add `mate`, `strand`, `contig`, the 0-based span `hit_start` to `hit_end`, and `score`."""
    records = alignments if secondary else alignments.filter(sam.IS_PRIMARY)
    return records.filter(sam.IS_MAPPED).selectExpr(
        "*",
        f"{sam.MATE_NUMBER} AS mate",
        f"{sam.STRAND} AS strand",
        "rname AS contig",
        "pos - 1L AS hit_start",
        f"pos - 1L + {cigar.total_length('cigar', cigar.REFERENCE_CONSUMING_OPS)} AS hit_end",
        f"{sam.int_tag('AS')} AS score",
    )


def explode_blocks(hits: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per aligned block, with `keep_cols`, `contig`, `start`, `end` and `read_offset`."""
    return hits.selectExpr(
        *keep_cols, "contig", f"inline({cigar.blocks('cigar', 'hit_start')})"
    )


def introns_of(hits: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per intron of each hit, with `keep_cols`, `contig`, `intron_start` and `intron_end`."""
    spliced = hits.filter(cigar.has_intron("cigar"))
    return spliced.selectExpr(
        *keep_cols, "contig", f"inline({cigar.introns('cigar', 'hit_start')})"
    )


def filter_by_score(
    alignments: DataFrame, rules: Sequence[MinScoreFunction]
) -> DataFrame:
    """Return one row per hit and `score_rule` where the score meets the rule's `min_score` for that `read_len`."""
    thresholds = ", ".join(
        f"'{rule.text}', {rule.minimum('read_len')}" for rule in rules
    )
    return (
        extract_hits(alignments)
        .selectExpr(
            "aln_id",
            f"{cigar.total_length('cigar', cigar.QUERY_CONSUMING_OPS)} AS read_len",
            "score",
        )
        .distinct()
        .selectExpr(
            "*", f"stack({len(rules)}, {thresholds}) AS (score_rule, min_score)"
        )
        .filter("score >= min_score")
        .select("aln_id", "score_rule", "read_len", "score", "min_score")
    )


def select_best_hits(
    alignments: DataFrame, max_hits: int = 20, suppress: bool = False
) -> DataFrame:
    """Return each read's top `max_hits` hits by score. With `suppress`, drop reads that exceed the limit."""
    hits = (
        extract_hits(alignments)
        .select("aln_id", *READ_KEYS, "score", "rname", "pos")
        .distinct()
    )
    counts = hits.groupBy(*READ_KEYS).agg(expr("count(*) AS n_hits"))
    ranked = top_n_per_group(hits, READ_KEYS, _HIT_RANK_ORDER, max_hits).join(
        counts.hint("merge"), READ_KEYS
    )
    flagged = ranked.selectExpr(
        "aln_id",
        *READ_KEYS,
        "score",
        "hit_rank",
        "n_hits",
        "hit_rank = 1 AS is_primary",
        f"n_hits > {max_hits} AS suppressed",
    )
    return flagged.filter("NOT suppressed") if suppress else flagged


def accepted_hits(
    alignments: DataFrame, limits: HitLimits = HitLimits(), lower_scores: bool = False
) -> DataFrame:
    """Return each read's deduplicated top-scoring hits within the edit limits, as full SAM records.

    Adds `mate`, `n_hits` and `is_primary`, and updates the secondary flag and NH tag to match. With
    `lower_scores`, hits that score less than the read's best are accepted too.
    """
    other_fields = [
        name for name in sam.FIELDS if name not in ("qname", "rname", "pos", "cigar")
    ]
    read_window = f"PARTITION BY {', '.join(READ_KEYS)}"
    valid_hits = (
        extract_hits(alignments)
        .filter(
            f"{sam.int_tag('XM')} <= {limits.mismatches} AND {sam.int_tag('NM')} <= {limits.edit_distance}"
        )
        .filter(f"{cigar.total_length('cigar', 'ID')} <= {limits.gap_length}")
        .groupBy(*READ_KEYS, "score", "rname", "pos", "strand", "cigar")
        .agg(
            expr(
                f"min_by(struct(aln_id, tags, {', '.join(other_fields)}), aln_id) AS kept"
            )
        )
        .select(*READ_KEYS, "score", "rname", "pos", "cigar", "kept.*")
    )
    return (
        top_n_per_group(valid_hits, READ_KEYS, _HIT_RANK_ORDER, limits.max_hits)
        .selectExpr("*", f"max(score) OVER ({read_window}) AS top_score")
        .filter(f"{lower_scores} OR score <=> top_score")
        .selectExpr(
            "*",
            f"int(count(*) OVER ({read_window})) AS n_hits",
            "hit_rank = 1 AS is_primary",
        )
        .withColumns(
            {
                "flag": expr(
                    f"(flag & ~{sam.FLAG_SECONDARY}) | if(is_primary, 0, {sam.FLAG_SECONDARY})"
                ),
                "tags": expr(
                    "array_append(filter(tags, _tag -> NOT startswith(_tag, 'NH:')), concat('NH:i:', n_hits))"
                ),
            }
        )
        .select(
            "aln_id", "experiment", *sam.FIELDS, "tags", "mate", "n_hits", "is_primary"
        )
    )


def restore_read_orientation(records: DataFrame) -> DataFrame:
    """Deduplicate SAM records to one row per read, with `seq` and `qual` in their sequenced orientation."""
    record_priority = f"struct(seq = '*', NOT {sam.IS_PRIMARY}, aln_id)"
    return (
        records.groupBy(*FRAGMENT_KEYS, expr(f"{sam.MATE_NUMBER} AS mate"))
        .agg(
            expr(
                f"min_by(struct({sam.STRAND} AS strand, seq, qual), {record_priority}) AS row"
            )
        )
        .selectExpr(
            *READ_KEYS,
            f"{orient_to_strand('row.strand', 'row.seq')} AS seq",
            "if(row.strand = '+', row.qual, reverse(row.qual)) AS qual",
        )
    )


def classify_reads(alignments: DataFrame, max_hits: int = 20) -> DataFrame:
    """Return each read's `n_places`, `is_spliced` and `status` (`unmapped`, `mapped` or `multihit`)."""
    status = f"CASE WHEN n_places = 0 THEN 'unmapped' WHEN n_places > {max_hits} THEN 'multihit' ELSE 'mapped' END"
    return (
        alignments.selectExpr(
            *FRAGMENT_KEYS,
            f"{sam.MATE_NUMBER} AS mate",
            f"{sam.IS_MAPPED} AS is_hit",
            "rname",
            "pos",
            f"{sam.STRAND} AS strand",
            f"{cigar.has_intron('cigar')} AS has_intron",
        )
        .groupBy(*READ_KEYS, "is_hit", "rname", "pos", "strand")
        .agg(expr("bool_or(has_intron) AS has_intron"))
        .groupBy(*READ_KEYS)
        .agg(
            expr("count_if(is_hit) AS n_places"),
            expr("bool_or(is_hit AND has_intron) AS is_spliced"),
        )
        .selectExpr("*", f"{status} AS status")
    )


def summarize_mapping(alignments: DataFrame, max_hits: int = 20) -> DataFrame:
    """Count mapped, multi-mapped and spliced reads, and those with both mates mapped, per experiment and mate."""
    both_mapped = f"count_if(n_places > 0) OVER (PARTITION BY {', '.join(FRAGMENT_KEYS)}) = 2 AS both_mapped"
    return (
        classify_reads(alignments, max_hits)
        .selectExpr("*", both_mapped)
        .groupBy("experiment", "mate")
        .agg(
            expr("count(*) AS n_reads"),
            expr("count_if(n_places > 0) AS n_mapped"),
            expr("count_if(n_places > 1) AS n_multi"),
            expr("count_if(status = 'multihit') AS n_over_limit"),
            expr("count_if(is_spliced) AS n_spliced"),
            expr("count_if(both_mapped) AS n_both_mapped"),
        )
        .selectExpr("*", "n_mapped / n_reads AS mapped_rate")
    )


def recount_edits(
    alignments: DataFrame, tiles: SizedDataFrame, limits: HitLimits = HitLimits()
) -> DataFrame:
    """Recompute each hit's `gap_len` and `mismatches` against the reference, and validate its NM tag."""
    has_valid_seq = f"seq != '*' AND length(seq) = {cigar.total_length('cigar', cigar.QUERY_CONSUMING_OPS)}"
    blocks = (
        extract_hits(alignments)
        .selectExpr(
            "aln_id",
            "contig",
            "hit_start",
            "cigar",
            "seq",
            f"{sam.int_tag('NM')} AS stated",
        )
        .distinct()
        .transform(
            evaluate_once,
            letters=normalize_bases("seq"),
            gap_len=cigar.total_length("cigar", "ID"),
        )
        .selectExpr(
            "*",
            f"inline_outer(if({has_valid_seq}, {cigar.blocks('cigar', 'hit_start')}, NULL))",
        )
    )
    status = """CASE WHEN mismatches IS NULL THEN 'uncheckable' WHEN stated IS NULL THEN 'untagged'
        WHEN stated = mismatches + gap_len THEN 'agrees' ELSE 'differs' END AS status"""
    total_mismatches = (
        f"if(bool_and({is_gap_free('under')}), int(sum(n)), NULL) AS mismatches"
    )
    return (
        with_short_reference_bases(
            split_into_short_intervals(blocks), tiles, "part_start", "part_len", "under"
        )
        .selectExpr(
            "*",
            "substr(letters, int(read_offset + part_start - start) + 1, part_len) AS part",
        )
        .transform(evaluate_once, n=mismatches("part", "under"))
        .groupBy("aln_id", "gap_len", "stated")
        .agg(expr(total_mismatches))
        .selectExpr(
            "aln_id",
            "gap_len",
            "mismatches",
            f"mismatches + gap_len <= {limits.edit_distance} AS within_limits",
            status,
        )
    )
