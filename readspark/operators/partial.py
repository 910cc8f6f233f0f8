"""Local alignment of reads that match only in part because of an adapter, an intron or a fusion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.config import HitLimits, Scoring
from readspark.functions.sequence import orient_to_strand, is_gap_free, mismatch_offsets
from readspark.operators.columns import evaluate_once
from readspark.operators.gapped import classes_with_run
from readspark.operators.placement import (
    PLACEMENT_KEYS,
    READ_DIGEST_SQL,
    join_by_digest,
)
from readspark.operators.skew import (
    top_n_per_group,
    join_shuffled_rows,
    broadcast_or_salted_join,
)
from readspark.scratch import SizedDataFrame, measure


def align_partially(
    reads: DataFrame,
    tiles: SizedDataFrame,
    limits: HitLimits = HitLimits(),
    scoring: Scoring = Scoring(),
    match_reward: int = 2,
) -> DataFrame:
    """Return ranked ungapped local alignments of each read's `letters`, keeping the best per candidate placement.

    An alignment contains `scoring.exact_run` consecutive matches and at most `limits.mismatches` mismatches.
    Its `score` is `match_reward` per match minus the penalty per mismatch, with ties broken by the lowest end
    position on the genome. `read_start` and `read_end` are its bounds in the read as sequenced, and its `cigar`
    soft-clips the rest. Both exons of a spliced read can therefore be hits. Unaligned reads are dropped.
    """
    locus_classes = classes_with_run(reads, tiles, scoring.exact_run, margin=0)
    distinct_sequences = measure(
        reads.select("letters").distinct().selectExpr("*", READ_DIGEST_SQL)
    )
    run_boundaries = f"concat(array(-1), {mismatch_offsets(orient_to_strand('strand', 'letters'), 'under')}, array(length(letters)))"
    seed_runs = f"filter(sequence(1, size(borders) - 1), _i -> borders[_i] - borders[_i - 1] > {scoring.exact_run})"
    negated_score = f"{match_reward + scoring.mismatch} * mismatches - {match_reward} * (stop - first)"
    local_alignments = (
        broadcast_or_salted_join(
            measure(locus_classes.matches).spread, distinct_sequences, ["digest"]
        )
        .transform(evaluate_once, borders=run_boundaries)
        .selectExpr("*", f"explode({seed_runs}) AS core")
        .selectExpr("*", f"explode(sequence(0, {limits.mismatches})) AS mismatches")
        .selectExpr("*", "explode(sequence(core, core + mismatches)) AS last_run")
        .selectExpr(
            "*",
            "get(borders, last_run - mismatches - 1) + 1 AS first",
            "get(borders, last_run) AS stop",
        )
        .filter(is_gap_free("substr(under, first + 1, stop - first)"))
        .groupBy("digest", expr("length(letters) AS size"), "strand", "locus_class")
        .agg(
            expr(
                f"min(struct({negated_score} AS loss, stop, first, mismatches)) AS best"
            )
        )
        .selectExpr(
            "digest",
            "size",
            "strand",
            "locus_class",
            "best.*",
            "size - best.stop AS rest",
        )
    )
    hits = join_shuffled_rows(
        local_alignments, locus_classes.first_loci(limits.max_hits), ["locus_class"]
    ).selectExpr(
        "digest",
        "contig",
        "origin + first AS hit_start",
        "strand",
        "concat_ws('', nullif(first, 0) || 'S', (stop - first) || 'M', nullif(rest, 0) || 'S') AS cigar",
        "if(strand = '+', first, rest) AS read_start",
        "size - if(strand = '+', rest, first) AS read_end",
        "mismatches",
        "-loss AS score",
    )
    top_hits = top_n_per_group(
        hits, ["digest"], ["score DESC", *PLACEMENT_KEYS, "read_start"], limits.max_hits
    )
    return join_by_digest(reads, measure(top_hits))
