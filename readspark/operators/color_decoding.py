"""Viterbi decoding of aligned color-space reads into bases against the reference genome.

A miscalled color can be distinguished from a true substitution: the former changes a single color, while
the latter changes two adjacent colors consistently. Decoding weighs the color quality scores against a
fixed penalty for each base that differs from the reference.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from readspark.config import MAX_BASE_QUALITY, require
from readspark.functions import cigar
from readspark.operators.genome import with_block_reference_bases
from readspark.scratch import SizedDataFrame

SUBSTITUTION_COST = 30

_BASES = np.frombuffer(b"ACGT", np.uint8)
_COLORS = np.frombuffer(b"0123", np.uint8)
_TRANSITION_COLORS = _COLORS[np.arange(4)[:, None] ^ np.arange(4)]


def decode_hits(
    hits: DataFrame, tiles: SizedDataFrame, substitution_cost: int = SUBSTITUTION_COST
) -> DataFrame:
    """Add `bases` (in reference orientation), `cost` and `n_substitutions` to distinct hits with `colors` and `qual`.

    Correcting a called color costs its quality score. Ties in cost are broken by fewest substitutions,
    then by lexicographic order. The primer base and the first color are ignored.
    """
    require(substitution_cost >= 0, "the cost of a substitution must not be negative")

    def decode_batch(
        references: pa.Array, colors: pa.Array, qualities: pa.Array
    ) -> pa.Array:
        lengths = pc.binary_length(references).to_numpy()
        decoded = [None] * len(references)
        for row_indices in (
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ):
            inputs = [
                column.take(row_indices).to_pylist()
                for column in (references, colors, qualities)
            ]
            for row_index, result in zip(
                row_indices, decode_min_cost_bases(*inputs, substitution_cost)
            ):
                decoded[row_index] = result
        return pa.array(
            decoded,
            pa.struct(
                {
                    "bases": pa.string(),
                    "cost": pa.int32(),
                    "n_substitutions": pa.int32(),
                }
            ),
        )

    n_colors = "length(colors) - 2"
    qualities = f"regexp_replace(right(coalesce(qual, ''), {n_colors}), '[^!-~]', '!')"
    read_exprs = (
        "substr(colors, 3)",
        f"lpad({qualities}, {n_colors}, '{chr(33 + MAX_BASE_QUALITY)}')",
    )
    oriented_cols = [
        F.expr(f"if(strand = '+', {expr}, reverse({expr}))") for expr in read_exprs
    ]
    decode_udf = arrow_udf(
        decode_batch, "struct<bases: string, cost: int, n_substitutions: int>"
    )
    with_reference = with_block_reference_bases(
        hits, tiles, cigar.blocks("cigar", "hit_start"), "under"
    )
    return with_reference.withColumn(
        "decoded", decode_udf("under", *oriented_cols)
    ).select(*hits.columns, "decoded.*")


def decode_min_cost_bases(
    references: Sequence[str],
    colors: Sequence[str],
    qualities: Sequence[str],
    substitution_cost: int,
) -> list[tuple[str, int, int]]:
    """Decode equal-length hits in one vectorized batch, returning the bases, cost and substitution count of each.

    A backward pass accumulates the costs so that a forward pass can select the bases from left to right.
    """
    reference_matrix, color_matrix, quality_matrix = (
        np.frombuffer("".join(strings).encode(), np.uint8).reshape(len(strings), -1).T
        for strings in (references, colors, qualities)
    )
    # Scale costs so that the substitution count stays below one cost unit and acts only as a tie-breaker.
    cost_scale = len(reference_matrix) + 1
    correction_costs = (
        cost_scale
        * (quality_matrix.astype(np.int64) - 33)
        * np.isin(color_matrix, _COLORS)
    )
    suffix_costs = (reference_matrix[:, :, None] != _BASES) * (
        cost_scale * substitution_cost + 1
    )
    for pos in reversed(range(len(color_matrix))):
        transition_costs = (
            color_matrix[pos, :, None, None] != _TRANSITION_COLORS
        ) * correction_costs[pos, :, None, None]
        suffix_costs[pos] += (transition_costs + suffix_costs[pos + 1, :, None, :]).min(
            axis=2
        )
    best_path = [suffix_costs[0].argmin(axis=1)]
    for pos in range(len(color_matrix)):
        transition_costs = (
            color_matrix[pos, :, None] != _TRANSITION_COLORS[best_path[-1]]
        ) * correction_costs[pos, :, None]
        best_path.append((transition_costs + suffix_costs[pos + 1]).argmin(axis=1))
    totals = suffix_costs[0].min(axis=1).tolist()
    return [
        (bases.tobytes().decode(), *divmod(total, cost_scale))
        for bases, total in zip(_BASES[np.array(best_path).T], totals)
    ]
