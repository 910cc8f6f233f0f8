"""Base composition and hit counts for the contiguous stretches of a genome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.operators.intervals import index_intervals, merge_intervals, overlap_join


def summarize_stretches(pieces: DataFrame, **hits_by_name: DataFrame) -> DataFrame:
    """Return each maximal stretch's bounds, `n_gc`, `n_unknown`, `n_NAME_hits` per named hit set, and `sum_mismatches`.

    Each DataFrame in `hits_by_name` has the output schema of `map_reads`.
    """
    pieces = pieces.filter("bases != ''").selectExpr(
        "contig", "piece_start AS start", "upper(bases) AS bases"
    )
    stretches = merge_intervals(
        pieces.selectExpr("*", "start + length(bases) AS end"), ["contig"]
    )
    counts = pieces.selectExpr(
        "contig",
        "start",
        "length(bases) - length(translate(bases, 'GC', '')) AS n_gc",
        "length(translate(bases, 'ACGT', '')) AS n_unknown",
    )
    for name, hits in hits_by_name.items():
        hit_exprs = (
            "contig",
            "hit_start AS start",
            f"1 AS n_{name}_hits",
            "mismatches AS sum_mismatches",
        )
        counts = counts.unionByName(
            hits.filter("hit_rank > 0").selectExpr(*hit_exprs), allowMissingColumns=True
        )
    sum_cols = [
        "n_gc",
        "n_unknown",
        *(f"n_{name}_hits" for name in hits_by_name),
        "sum_mismatches",
    ]
    return (
        overlap_join(
            counts.selectExpr("*", "start + 1 AS end"),
            index_intervals(stretches),
            ["contig"],
        )
        .groupBy(
            "contig",
            expr("target_start AS stretch_start"),
            expr("target_end AS stretch_end"),
        )
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols])
    )
