"""Split a genome into fixed-size, overlapping tiles so that reference base lookups are equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from readspark.functions.sequence import GAP_MARKER
from readspark.functions.text import concat_ordered
from readspark.operators.columns import evaluate_once
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import SizedDataFrame, measure

TILE_BITS = 9
TILE_SIZE = 1 << TILE_BITS
TILE_OVERLAP = 256

# Either genome pieces (`contig`, `piece_start`, `bases`) or genome tiles, e.g. from a stored index.
type Genome = DataFrame | SizedDataFrame


def tile_genome(genome: Genome) -> SizedDataFrame:
    """Return the genome's tiles, normalized to upper-case ASCII."""
    if isinstance(genome, SizedDataFrame):
        return genome
    cleaned = evaluate_once(
        genome, letters="upper(regexp_replace(bases, '[^ -~]', 'N'))"
    )
    return tile_pieces(cleaned.selectExpr("contig", "piece_start", "letters AS bases"))


def get_genome_pieces(genome: Genome) -> DataFrame:
    """Return the genome's pieces. For a tiled genome, these are the gap-free runs of bases in each tile."""
    if not isinstance(genome, SizedDataFrame):
        return genome
    runs = f"regexp_extract_all(rtrim('{GAP_MARKER}', left(tile_letters, {TILE_SIZE})), '{GAP_MARKER}*[^{GAP_MARKER}]+', 0)"
    return (
        evaluate_once(genome.rows, runs=runs)
        .selectExpr(
            "*",
            f"posexplode(transform(runs, _run -> ltrim('{GAP_MARKER}', _run))) AS (i, bases)",
        )
        .selectExpr(
            "*",
            f"tile * {TILE_SIZE} + length(array_join(slice(runs, 1, i + 1), '')) AS piece_end",
        )
        .selectExpr("contig", "piece_end - length(bases) AS piece_start", "bases")
    )


def tile_pieces(pieces: DataFrame) -> SizedDataFrame:
    """Build tiles with `contig`, `tile`, `tile_letters` and a unique `tile_no`, plus the `n_letters` statistic.

    Each tile holds TILE_SIZE positions plus the next TILE_OVERLAP, so any interval no longer than
    TILE_OVERLAP fits entirely in the tile where it starts. Missing bases are padded with GAP_MARKER.
    """
    first_tile = f"shiftright(piece_start - {TILE_OVERLAP}, {TILE_BITS})"
    last_tile = f"shiftright(piece_start + length(bases) - 1, {TILE_BITS})"
    padded_bases = f"""rpad(aggregate(sort_array(collect_list(struct(at, text))), '',
        (_done, _part) -> concat(rpad(_done, _part.at, '{GAP_MARKER}'), _part.text)),
        {TILE_SIZE + TILE_OVERLAP}, '{GAP_MARKER}')"""
    tiles = (
        pieces.filter("bases != ''")
        .selectExpr(
            "contig",
            "piece_start",
            "bases",
            f"explode(sequence({first_tile}, {last_tile})) AS tile",
        )
        .selectExpr(
            "contig", "tile", "bases", f"int(piece_start - tile * {TILE_SIZE}) AS shift"
        )
        .selectExpr(
            "contig",
            "tile",
            "greatest(shift, 0) AS at",
            f"substr(bases, 1 - least(shift, 0), {TILE_SIZE + TILE_OVERLAP} - greatest(shift, 0)) AS text",
        )
        .groupBy("contig", "tile")
        .agg(expr(f"{padded_bases} AS tile_letters"))
        .withColumn("tile_no", monotonically_increasing_id())
    )
    base_count = f"length(replace(left(tile_letters, {TILE_SIZE}), '{GAP_MARKER}', ''))"
    return measure(tiles, n_letters=f"coalesce(sum({base_count}), 0)")


def with_short_reference_bases(
    df: DataFrame, tiles: SizedDataFrame, start: str, length: str | int, output_col: str
) -> DataFrame:
    """Add `output_col` with `length` reference bases (at most TILE_OVERLAP) from `start` on each row's `contig`.

    Rows on a skewed tile, such as one in a highly expressed gene, are spread across several tasks.
    """
    bases = f"substr(tile_letters, int(pmod({start}, {TILE_SIZE})) + 1, int({length}))"
    keyed = df.selectExpr("*", f"shiftright(bigint({start}), {TILE_BITS}) AS tile")
    joined = broadcast_or_salted_join(keyed, tiles, ["contig", "tile"], "left")
    return joined.selectExpr(
        *df.columns,
        f"coalesce({bases}, repeat('{GAP_MARKER}', int({length}))) AS {output_col}",
    )


def split_into_short_intervals(
    df: DataFrame, start: str = "start", end: str = "end"
) -> DataFrame:
    """Split each row's interval into rows of `part_start` and `part_len` for `with_short_reference_bases`."""
    starts = (
        f"explode_outer(sequence({start}, {end} - 1, {TILE_OVERLAP})) AS part_start"
    )
    length = f"int(least({end} - part_start, {TILE_OVERLAP})) AS part_len"
    return df.selectExpr("*", starts).selectExpr("*", length)


def with_block_reference_bases(
    df: DataFrame, tiles: SizedDataFrame, blocks: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the reference bases of an array of (start, end) blocks, concatenated in genome order.

    Blocks may have any length. Input rows must be distinct.
    """
    parts = split_into_short_intervals(
        df.selectExpr("*", f"explode({blocks}) AS _block"), "_block.start", "_block.end"
    )
    parts_with_bases = with_short_reference_bases(
        parts, tiles, "part_start", "part_len", "_text"
    )
    return parts_with_bases.groupBy(*df.columns).agg(
        expr(f"{concat_ordered('part_start', '_text')} AS {output_col}")
    )


def with_reference_bases(
    df: DataFrame,
    tiles: SizedDataFrame,
    start: str,
    length: str,
    output_col: str,
    max_length: int | None = None,
) -> DataFrame:
    """Add `output_col` with `length` reference bases from `start`. Input rows must be distinct.

    Only intervals longer than TILE_OVERLAP need an aggregation. Pass `max_length`, if known, to
    avoid a second scan of the input when no interval is that long.
    """
    if max_length is not None and max_length <= TILE_OVERLAP:
        return with_short_reference_bases(df, tiles, start, length, output_col)
    block = f"array(named_struct('start', {start}, 'end', {start} + {length}))"
    short_df = with_short_reference_bases(
        df.filter(f"{length} <= {TILE_OVERLAP}"), tiles, start, length, output_col
    )
    return short_df.union(
        with_block_reference_bases(
            df.filter(f"{length} > {TILE_OVERLAP}"), tiles, block, output_col
        )
    )
