"""Small models of splice donors and base-calling errors, trained on genome-wide counts.

Spark aggregates the training data into a fixed-size table of counts. The model is fitted on the driver
and applied to the data as a SQL expression. Every fifth position is held out of training.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.functions.sequence import (
    orient_to_strand,
    normalize_bases,
    is_gap_free,
    mismatch_offsets,
)
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import (
    TILE_SIZE,
    TILE_BITS,
    split_into_short_intervals,
    with_short_reference_bases,
)
from readspark.operators.hits import extract_hits
from readspark.operators.intervals import compute_disjoint_cover
from readspark.operators.transcripts import extract_annotated_introns
from readspark.scratch import SizedDataFrame, materialize, measure
from readspark.session import get_shuffle_partitions

HOLD_OUT_EVERY = 5
FLANK = 10

_CONTEXT_WIDTH = 2 * FLANK + 1
_MAX_QUALITY = 93
_RIDGE_PENALTY = 1.0


def extract_donor_sites(transcripts: DataFrame, tiles: SizedDataFrame) -> DataFrame:
    """Return each sense-strand GT within a transcript, with its `context`, `is_donor` and `held_out`."""
    transcripts = measure(transcripts).rows
    spans = transcripts.selectExpr(
        "contig",
        "strand",
        "exons[0].start AS start",
        "element_at(exons, -1).end AS end",
    )
    donors = extract_annotated_introns(transcripts).selectExpr(
        "contig",
        "if(strand = '+', intron_start, intron_end - 1) AS site_pos",
        "strand",
        "true AS is_donor",
    )
    # `i` is the offset in the tile at which a site's context begins.
    offsets = f"sequence(int(greatest(first - tile * {TILE_SIZE}, 0)), int(least(last - tile * {TILE_SIZE}, {TILE_SIZE - 1})))"
    has_donor_motif = f"""if(strand = '+',
        substr(bytes, i + {FLANK + 1}, 2) = binary('GT'), substr(bytes, i + {FLANK}, 2) = binary('AC'))"""
    return (
        compute_disjoint_cover(spans, ["contig", "strand"])
        .selectExpr(
            "contig",
            "strand",
            f"start - {FLANK} AS first",
            f"end - {FLANK + 1} AS last",
        )
        .selectExpr(
            "*",
            f"explode(sequence(shiftright(first, {TILE_BITS}), shiftright(last, {TILE_BITS}))) AS tile",
        )
        .repartition(get_shuffle_partitions(transcripts.sparkSession), "contig", "tile")
        .join(tiles.lookup, ["contig", "tile"])
        .selectExpr(
            "contig", "strand", "tile", "binary(tile_letters) AS bytes", "first", "last"
        )
        .selectExpr("*", f"explode({offsets}) AS i")
        .filter(has_donor_motif)
        .selectExpr(
            "contig",
            f"tile * {TILE_SIZE} + i + {FLANK} AS site_pos",
            "strand",
            f"string(substr(bytes, i + 1, {_CONTEXT_WIDTH})) AS around",
        )
        .filter(is_gap_free("around"))
        .join(
            measure(donors.distinct()).lookup, ["contig", "site_pos", "strand"], "left"
        )
        .selectExpr(
            "contig",
            "site_pos",
            "strand",
            "is_donor IS TRUE AS is_donor",
            f"site_pos % {HOLD_OUT_EVERY} = 0 AS held_out",
            f"{orient_to_strand('strand', 'around')} AS context",
        )
    )


def score_donor_sites(sites: DataFrame) -> DataFrame:
    """Replace `context` with `score`, the probability of being a donor under a position weight matrix."""
    base_code_exprs = [
        f"instr('ACGT', substr(context, {i + 1}, 1))" for i in range(_CONTEXT_WIDTH)
    ]
    sites = materialize(sites)
    counts = Counter(
        {
            (row.is_donor, row.i, row.letter): row.n
            for row in sites.filter("NOT held_out")
            .selectExpr(
                "is_donor",
                f"posexplode(array({', '.join(base_code_exprs)})) AS (i, letter)",
            )
            .groupBy("is_donor", "i", "letter")
            .agg(expr("count(*) AS n"))
            .collect()
        }
    )
    codes = range(5)
    class_sizes = {
        label: sum(counts[label, 0, code] for code in codes) for label in (False, True)
    }

    def log_odds(i: int, code: int) -> float:
        background_freq = (counts[False, i, code] + 1) / (
            class_sizes[False] + len(codes)
        )
        donor_freq = (counts[True, i, code] + len(codes) * background_freq) / (
            class_sizes[True] + len(codes)
        )
        return math.log(donor_freq / background_freq)

    terms = [f"{math.log((class_sizes[True] + 1) / (class_sizes[False] + 1))!r}D"] + [
        f"array({', '.join(f'{log_odds(i, code)!r}D' for code in codes)})[{code_expr}]"
        for i, code_expr in enumerate(base_code_exprs)
    ]
    return sites.selectExpr(
        "*", f"1 / (1 + exp(-({' + '.join(terms)}))) AS score"
    ).drop("context")


def count_base_calls(alignments: DataFrame, tiles: SizedDataFrame) -> DataFrame:
    """Count `n_calls` and `n_errors` in ungapped, unclipped primary hits by `quality`, `cycle` and `held_out`."""
    hits = (
        extract_hits(alignments, secondary=False)
        .filter(
            r"try_cast(regexp_substr(cigar, r'^[0-9]+(?=M\z)') AS int) = length(seq)"
        )
        .filter("length(qual) = length(seq) AND seq != '*' AND qual != '*'")
        .select("aln_id", "contig", "hit_start", "strand", "seq", "qual")
        .distinct()
        .selectExpr("*", "hit_start + length(seq) AS hit_end")
    )
    intervals = with_short_reference_bases(
        split_into_short_intervals(hits, "hit_start", "hit_end"),
        tiles,
        "part_start",
        "part_len",
        "under",
    )

    def slice_sql(column: str) -> str:
        return f"substr({column}, int(part_start - hit_start) + 1, part_len)"

    # Count every offset as a call. The few mismatching offsets are emitted a second time, either to
    # record an error or to cancel the call if one of the bases is not A, C, G or T.
    is_valid_call = " AND ".join(
        f"contains('ACGT', substr({column}, i + 1, 1))"
        for column in ("called", "under")
    )
    offsets = (
        f"concat(sequence(0, part_len - 1), {mismatch_offsets('called', 'under')})"
    )
    quality = "if(length(bytes) = part_len, string(substr(bytes, i + 1, 1)), substr(reported, i + 1, 1))"
    return (
        evaluate_once(
            intervals,
            called=normalize_bases(slice_sql("seq")),
            reported=slice_sql("qual"),
        )
        .transform(evaluate_once, offsets=offsets, bytes="binary(reported)")
        .selectExpr("*", "posexplode(offsets) AS (entry, i)")
        .selectExpr(
            f"(hit_start + 1) % {HOLD_OUT_EVERY} = 0 AS held_out",
            f"ascii({quality}) - 33 AS quality",
            "int(if(strand = '+', part_start + i - hit_start + 1, hit_end - part_start - i)) AS cycle",
            f"CASE WHEN entry < part_len THEN 1 WHEN {is_valid_call} THEN 0 ELSE -1 END AS calls",
        )
        .groupBy("held_out", "quality", "cycle")
        .agg(expr("sum(calls) AS n_calls"), expr("count_if(calls = 0) AS n_errors"))
        .filter("n_calls > 0")
    )


def predict_error_rates(counts: DataFrame) -> DataFrame:
    """Predict `p_error` for the held-out rows of `count_base_calls` by logistic regression on the other rows.

    The log odds are piecewise linear in quality and in the logarithm of the cycle.
    """
    quality = f"least(greatest(quality, 0), {_MAX_QUALITY})"
    log_cycle = "round(4 * log2(cycle)) / 4"
    features = [
        "1D",
        *[f"greatest({quality} - {knot}, 0) / 10" for knot in (0, 10, 20, 30)],
        *[f"greatest(least({log_cycle}, 8) - {knot}, 0)" for knot in (0, 4, 6)],
    ]
    featurized = measure(
        counts.selectExpr("*", f"array({', '.join(features)}) AS features")
    ).rows
    training_rows = sorted(
        featurized.filter("NOT held_out")
        .groupBy("features")
        .sum("n_calls", "n_errors")
        .collect()
    )
    weights = (
        _fit_logistic(*map(np.array, zip(*training_rows)))
        if training_rows
        else np.zeros(len(features))
    )
    log_odds = " + ".join(
        f"{weight!r}D * features[{i}]" for i, weight in enumerate(weights.tolist())
    )
    return featurized.filter("held_out").selectExpr(
        "quality",
        "cycle",
        "n_calls",
        "n_errors",
        f"1 / (1 + exp(-least(greatest({log_odds}, -20), 20))) AS p_error",
    )


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit a ridge-penalised binomial regression using Newton steps, damped to change any log odds by at most 1."""
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (successes - trials * probs) - _RIDGE_PENALTY * weights
        neg_hessian = (
            features.T * (trials * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(neg_hessian, gradient)
        max_change = np.abs(features @ step).max()
        weights += step / max(max_change, 1)
        if max_change < 1e-9:
            break
    return weights
