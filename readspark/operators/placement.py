"""Exhaustive ungapped mapping of reads and segments to genomes, transcripts and junctions.

Sequences are deduplicated before mapping and ranking, and the results are joined back to the reads,
so duplicate reads add no alignment cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from readspark.config import MIN_MAPPABLE_LENGTH, HitLimits, Segments
from readspark.functions import color
from readspark.functions.sequence import normalize_bases, is_gap_free, mismatch_offsets
from readspark.functions.space import (
    BASES,
    COLORS,
    SequenceSpace,
    normalize_colors,
    mismatch_score,
)
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import TILE_SIZE, tile_pieces
from readspark.operators.genome_index import IndexedGenome
from readspark.operators.junctions import (
    INTRON_KEYS,
    MIN_FLANK,
    extract_flank_sequences,
)
from readspark.operators.reads import segment_reads
from readspark.operators.seeds import (
    LocusClasses,
    find_candidate_classes,
    find_candidate_windows,
)
from readspark.operators.skew import (
    top_n_per_group,
    top_n_with_overflow_flag,
    join_shuffled_rows,
    broadcast_or_salted_join,
    join_on_text,
    anti_join_by_key,
)
from readspark.operators.transcripts import lift_to_genome
from readspark.scratch import SizedDataFrame, measure

PLACEMENT_KEYS = ["contig", "hit_start", "strand"]
PLACEMENT_RANK_ORDER = ["mismatches", *PLACEMENT_KEYS]
READ_DIGEST_SQL = "unhex(md5(letters)) AS digest"


def mappable(reads: DataFrame) -> DataFrame:
    """Keep the reads that are long enough to map and add their normalized sequence as `letters`."""
    long_enough = reads.filter(f"length(seq) >= {MIN_MAPPABLE_LENGTH}")
    return long_enough.selectExpr("*", f"{normalize_bases('seq')} AS letters")


def _verify_candidates(
    candidates: DataFrame, max_mismatches: int, space: SequenceSpace = BASES
) -> DataFrame:
    """Keep the candidates within `max_mismatches` of the reference (`under`), adding `mismatches` and `score`."""
    return (
        evaluate_once(candidates, laid=space.laid("strand", "letters"))
        .transform(evaluate_once, misses=mismatch_offsets("laid", "under"))
        .filter(f"size(misses) <= {max_mismatches}")
        .selectExpr(
            "*",
            "size(misses) AS mismatches",
            f"{mismatch_score('misses', 'laid', 'under')} AS score",
        )
    )


def align_to_locus_classes(
    sequences: DataFrame,
    tiles: SizedDataFrame,
    max_mismatches: int,
    min_length: int,
    key_expr: str = "letters",
) -> LocusClasses:
    """Align each distinct `letters` value to gap-free locus classes, with its `mismatches` and `score`.

    Sequences are identified in the result by the SQL expression `key_expr`, such as `READ_DIGEST_SQL`.
    """
    candidates = find_candidate_classes(
        sequences.select("letters").distinct(),
        tiles,
        max_mismatches,
        min_length,
        once=False,
    )
    verified = _verify_candidates(
        candidates.matches.filter(is_gap_free("under")), max_mismatches
    )
    matches = verified.selectExpr(
        key_expr, "locus_class", "strand", "mismatches", "score"
    ).distinct()
    return LocusClasses(matches, candidates.loci.deriving(candidates.loci.rows))


def place(
    sequences: DataFrame,
    tiles: SizedDataFrame,
    max_mismatches: int,
    min_length: int = MIN_MAPPABLE_LENGTH,
) -> DataFrame:
    """Return all placements of each distinct `letters` value on gap-free reference, with `mismatches` and `score`."""
    locus_classes = align_to_locus_classes(sequences, tiles, max_mismatches, min_length)
    placements = join_shuffled_rows(
        locus_classes.matches, locus_classes.loci, ["locus_class"]
    ).withColumnRenamed("origin", "hit_start")
    return placements.select("letters", *PLACEMENT_KEYS, "mismatches", "score")


def find_best_placements(
    sequences: DataFrame,
    tiles: SizedDataFrame,
    max_mismatches: int,
    max_hits: int,
    min_length: int = MIN_MAPPABLE_LENGTH,
    space: SequenceSpace = BASES,
) -> SizedDataFrame:
    """Return the top `max_hits` placements of each distinct `letters` value, with `hit_rank` and `crowded`.

    `crowded` flags sequences with more than `max_hits` placements. Repeat copies that cannot rank
    in the top hits are pruned early, which does not change the result.
    """
    distinct_sequences = sequences.select("letters").distinct()
    windows = find_candidate_windows(
        distinct_sequences,
        tiles,
        max_mismatches,
        min_length,
        max_hits + 1,
        not space.is_color,
        once=False,
    )
    placements = (
        _verify_candidates(windows, max_mismatches, space)
        .selectExpr("letters", "inline(places)", "strand", "mismatches", "score")
        .repartition("letters")
        .distinct()
    )
    return measure(
        top_n_with_overflow_flag(
            placements, ["letters"], PLACEMENT_RANK_ORDER, max_hits
        )
    )


def map_reads(
    reads: DataFrame, tiles: SizedDataFrame, limits: HitLimits = HitLimits()
) -> DataFrame:
    """Return the ranked genome placements of `mappable` reads. An unmapped read has one row of rank 0."""
    placements = find_best_placements(reads, tiles, limits.mismatches, limits.max_hits)
    return join_on_text(reads, placements, "letters", "left").fillna(
        {"hit_rank": 0, "crowded": False}
    )


def unplaced(
    reads: DataFrame, tiles: SizedDataFrame, limits: HitLimits = HitLimits()
) -> DataFrame:
    """Return the `mappable` reads that have no ungapped placement, checkpointed for the next stage."""
    distinct_sequences = reads.select("letters").distinct()
    windows = find_candidate_windows(
        distinct_sequences, tiles, limits.mismatches, MIN_MAPPABLE_LENGTH, 1, once=False
    )
    mapped_digests = measure(
        _verify_candidates(windows, limits.mismatches)
        .selectExpr(READ_DIGEST_SQL)
        .distinct()
    )
    if mapped_digests.is_small:
        return measure(join_by_digest(reads, mapped_digests, "left_anti")).rows
    unmapped_reads = anti_join_by_key(
        reads.selectExpr("*", READ_DIGEST_SQL), mapped_digests.rows, "digest"
    )
    return measure(
        unmapped_reads.select("letters", *reads.drop("letters").columns)
    ).rows


def join_by_digest(
    reads: DataFrame, results: SizedDataFrame, how: str = "inner"
) -> DataFrame:
    """Join `reads` to `results` keyed by `READ_DIGEST_SQL`, equivalent to joining on `letters`."""
    keyed_reads = reads.select("letters", *reads.drop("letters").columns).selectExpr(
        "*", READ_DIGEST_SQL
    )
    return broadcast_or_salted_join(keyed_reads, results, ["digest"], how).drop(
        "digest"
    )


def split_reads_for_mapping(reads: DataFrame, options: Segments) -> DataFrame:
    """Split reads into segments with `read_id`, `seg_num`, `n_segs`, `seg_offset` and `letters`."""
    segments = segment_reads(reads, options, ["letters"]).drop("letters")
    return segments.withColumnRenamed("seg_letters", "letters")


def map_segments(
    segments: DataFrame, tiles: SizedDataFrame, options: Segments = Segments()
) -> DataFrame:
    """Return the ranked genome placements of segments, with a `status`.

    A segment with no placement is `unmapped`, and one with too many is `suppressed`. Either has
    a single row of rank 0 with null coordinates.
    """
    placements = find_best_placements(
        segments, tiles, options.mismatches, options.max_hits, options.min_remainder
    )
    return (
        broadcast_or_salted_join(segments, placements, ["letters"], "left")
        .filter("crowded IS NOT TRUE OR hit_rank = 1")
        .selectExpr(
            *segments.columns,
            "if(NOT crowded, hit_rank, 0) AS hit_rank",
            "CASE crowded WHEN false THEN 'mapped' WHEN true THEN 'suppressed' ELSE 'unmapped' END AS status",
            *[
                f"if(crowded, NULL, {column}) AS {column}"
                for column in (*PLACEMENT_KEYS, "mismatches")
            ],
        )
    )


def map_segments_to_junctions(
    segments: DataFrame,
    introns: DataFrame,
    tiles: SizedDataFrame,
    options: Segments = Segments(),
) -> DataFrame:
    """Return all alignments of segments across the given introns, with `left_len` bases before the junction.

    The flanks of all introns are concatenated into one synthetic contig, separated by gaps, which is
    used as the reference. Segments with too many junction hits are dropped.
    """
    flank_length = options.length + options.min_remainder - 1 - MIN_FLANK
    stride = 2 * flank_length + 1
    flanks = measure(
        extract_flank_sequences(introns, tiles, flank_length).withColumn(
            "flank_no", monotonically_increasing_id()
        )
    )
    synthetic_contig = flanks.rows.selectExpr(
        "'' AS contig", f"flank_no * {stride} AS piece_start", "seq AS bases"
    )
    locus_classes = align_to_locus_classes(
        segments,
        tile_pieces(synthetic_contig),
        options.mismatches,
        options.min_remainder,
    )
    spanning_loci = (
        locus_classes.loci.rows.selectExpr(
            "locus_class", "span", "origin", f"origin div {stride} AS flank_no"
        )
        .join(flanks.lookup, "flank_no")
        .withColumn("left_len", expr(f"int(left_len - origin % {stride})"))
        .filter(f"left_len BETWEEN {MIN_FLANK} AND span - {MIN_FLANK}")
        .select("locus_class", *INTRON_KEYS, "left_len")
    )
    capped_loci = top_n_per_group(
        spanning_loci, ["locus_class"], [*INTRON_KEYS, "left_len"], options.max_hits + 1
    ).drop("hit_rank")
    junction_hits = join_shuffled_rows(
        locus_classes.matches, measure(capped_loci), ["locus_class"]
    ).drop("locus_class", "score")
    filtered_hits = top_n_with_overflow_flag(
        junction_hits, ["letters"], ["mismatches"], options.max_hits
    ).filter("NOT crowded")
    return broadcast_or_salted_join(
        segments, measure(filtered_hits.drop("hit_rank", "crowded")), ["letters"]
    )


def map_to_transcriptome(
    reads: DataFrame, transcriptome: DataFrame, limits: HitLimits = HitLimits()
) -> DataFrame:
    """Return the ranked hits of `mappable` reads on transcript sequences, in genome coordinates.

    Isoform hits with the same genomic alignment are merged into one row and counted in `n_transcripts`.
    `gene_strand` is their strand, or null if they disagree. An unmapped read has one row of rank 0.
    """
    targets = transcriptome.selectExpr(
        "transcript_id AS contig", "0L AS piece_start", "seq AS bases"
    )
    locus_classes = align_to_locus_classes(
        reads,
        tile_pieces(targets),
        limits.mismatches,
        MIN_MAPPABLE_LENGTH,
        READ_DIGEST_SQL,
    )
    transcript_loci = locus_classes.loci.rows.selectExpr(
        "locus_class",
        "contig AS transcript_id",
        "origin AS hit_start",
        "span AS hit_len",
        "'+' AS strand",
    )
    genome_loci = (
        lift_to_genome(transcript_loci, transcriptome)
        .groupBy(
            "locus_class",
            expr("strand AS gene_strand"),
            "contig",
            expr("span_start AS hit_start"),
            "cigar",
        )
        .agg(expr("count(*) AS n_transcripts"))
    )
    order_by = ["contig", "hit_start", "cigar"]
    capped_loci = top_n_per_group(
        genome_loci,
        ["locus_class", "gene_strand"],
        order_by,
        limits.max_transcriptome_hits,
    ).drop("hit_rank")
    genome_hits = (
        join_shuffled_rows(locus_classes.matches, measure(capped_loci), ["locus_class"])
        .withColumn("strand", expr("if(strand = gene_strand, '+', '-')"))
        .repartition("digest")
        .groupBy("digest", *PLACEMENT_KEYS, "cigar", "mismatches", "score")
        .agg(
            expr("int(sum(n_transcripts)) AS n_transcripts"),
            expr(
                "if(min(gene_strand) = max(gene_strand), min(gene_strand), NULL) AS gene_strand"
            ),
        )
    )
    top_hits = top_n_per_group(
        genome_hits,
        ["digest"],
        [*PLACEMENT_RANK_ORDER, "cigar"],
        limits.max_transcriptome_hits,
    )
    return join_by_digest(reads, measure(top_hits), "left").fillna({"hit_rank": 0})


def in_color(tiles: SizedDataFrame) -> SizedDataFrame:
    """Convert the genome to color space, reusing the index's color tiles if available."""
    if isinstance(tiles, IndexedGenome) and tiles.colors:
        return tiles.colors
    colors_sql = COLORS.spelled(f"left(tile_letters, {TILE_SIZE + 1})")
    return tile_pieces(
        evaluate_once(tiles.spread, piece_start=f"tile * {TILE_SIZE}", bases=colors_sql)
    )


def filter_mappable_color_reads(reads: DataFrame) -> DataFrame:
    """Keep the reads whose `colors` are valid and long enough to map, adding the normalized colors as `letters`."""
    valid_reads = reads.filter(
        f"{color.is_valid('colors')} AND length(colors) - 2 >= {MIN_MAPPABLE_LENGTH}"
    )
    return valid_reads.selectExpr("*", f"{normalize_colors('colors')} AS letters")


def map_color_reads(
    reads: DataFrame, tiles: SizedDataFrame, limits: HitLimits = HitLimits()
) -> DataFrame:
    """Return the ranked placements of color-space reads, aligned directly to the color-space genome.

    A miscalled color then costs one mismatch, whereas decoding to bases would corrupt the rest of the read.
    Reads with too many placements are dropped.
    """
    mappable_reads = measure(filter_mappable_color_reads(reads)).rows
    placements = find_best_placements(
        mappable_reads,
        in_color(tiles),
        limits.mismatches,
        limits.max_hits,
        space=COLORS,
    )
    return (
        broadcast_or_salted_join(mappable_reads, placements, ["letters"])
        .filter("NOT crowded")
        .drop("crowded", "letters")
    )
