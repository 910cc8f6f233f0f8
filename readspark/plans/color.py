"""Spliced alignment of colour-space reads, which are decoded to bases only after they are aligned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from readspark import files
from readspark.config import HitLimits, Segments, Splicing
from readspark.functions import sam
from readspark.functions.space import COLORS
from readspark.operators.color_decoding import SUBSTITUTION_COST, decode_hits
from readspark.operators.discovery import discover_junctions
from readspark.operators.genome import Genome, tile_genome
from readspark.operators.headers import genome_header
from readspark.operators.junctions import INTRON_KEYS, get_known_introns
from readspark.operators.placement import (
    PLACEMENT_KEYS,
    find_best_placements,
    in_color,
    filter_mappable_color_reads,
)
from readspark.operators.skew import broadcast_or_salted_join
from readspark.operators.spliced import align_spliced
from readspark.operators.transcripts import (
    extract_annotated_introns,
    build_transcript_models,
)
from readspark.plans.spliced import junctions_used
from readspark.scratch import materialize, write_and_read_back
from readspark.session import run_concurrently
from readspark.sinks.formats import write_alignments, write_junction_bed
from readspark.sinks.writers import write_table

DECODED_COLUMNS = ["bases", "cost", "n_substitutions"]

_READ_KEY = ["path", "read_no"]
_READ_COLUMNS = [*_READ_KEY, "name", "colors", "qual"]
_HIT_COLUMNS = ["hit_rank", *PLACEMENT_KEYS, "cigar", "mismatches"]


def align_colors(
    reads: DataFrame,
    genome: Genome,
    annotation: DataFrame,
    known_sites: DataFrame,
    output: str,
    limits: HitLimits = HitLimits(),
    splicing_options: Splicing = Splicing(),
    segment_options: Segments = Segments(),
    keep_colors: bool = False,
    substitution_cost: int = SUBSTITUTION_COST,
) -> DataFrame:
    """Map colour-space reads end to end, discover junctions per file, and align unmapped reads across introns.

    `reads` come from `open_color_reads`. Mismatches are counted in colour space, and all hits of a read
    that exceeds the hit limit are dropped. Writes to the new directory `output`: the `hits` table, which is
    returned, the `unaligned` reads, and `accepted_hits` and `junctions.bed` with all files pooled as experiment 1.

    The hits have the columns of `decode_hits`, and SAM rows use the decoded bases as their sequence. With
    `keep_colors`, only the first base is written, followed by the read's original colours in genome orientation.
    """
    spark = reads.sparkSession
    files.require_outputs_absent(spark, output)
    mappable_reads, tiles = run_concurrently(
        spark,
        lambda: materialize(filter_mappable_color_reads(reads.select(*_READ_COLUMNS))),
        lambda: tile_genome(genome),
    )
    color_tiles = in_color(tiles)
    placements = find_best_placements(
        mappable_reads, color_tiles, limits.mismatches, limits.max_hits, space=COLORS
    )
    unspliced_hits = broadcast_or_salted_join(
        mappable_reads, placements, ["letters"]
    ).withColumn("cigar", expr("concat(length(letters) + 1, 'M')"))
    unmapped_reads = materialize(
        broadcast_or_salted_join(
            mappable_reads, placements, ["letters"], "left_anti"
        ).withColumn("experiment", col("path"))
    )

    annotated_introns = extract_annotated_introns(
        build_transcript_models(annotation)
    ).select(*INTRON_KEYS, "strand")
    known_introns = get_known_introns(known_sites).union(annotated_introns)
    discovered_introns = discover_junctions(
        unmapped_reads, tiles, splicing_options, limits, segment_options, color_tiles
    )
    introns = materialize(
        discovered_introns.unionByName(known_introns, allowMissingColumns=True)
    )
    all_hits = unspliced_hits.unionByName(
        align_spliced(unmapped_reads, introns, tiles, splicing_options, limits, COLORS),
        allowMissingColumns=True,
    )
    accepted_hits = all_hits.filter("NOT crowded").select(
        *_READ_COLUMNS, *_HIT_COLUMNS, "score", "gene_strand"
    )
    hits = write_and_read_back(
        decode_hits(accepted_hits, tiles, substitution_cost), f"{output}/hits"
    )

    pooled_hits = hits.selectExpr(
        "*", "1L AS experiment", "1 AS mate", "concat(path, ':', read_no) AS read_id"
    )
    sam_rows = _to_sam_rows(pooled_hits, keep_colors)
    experiments = spark.range(1, 2).toDF("experiment")
    run_concurrently(
        spark,
        lambda: write_alignments(
            sam_rows, genome_header(genome), experiments, f"{output}/accepted_hits"
        ),
        lambda: write_junction_bed(
            junctions_used(pooled_hits, introns), f"{output}/junctions.bed"
        ),
        lambda: write_table(
            reads.join(hits.filter("hit_rank = 1"), _READ_KEY, "left_anti"),
            f"{output}/unaligned",
        ),
    )
    return hits.select(*_READ_KEY, *_HIT_COLUMNS, *DECODED_COLUMNS)


def _to_sam_rows(hits: DataFrame, keep_colors: bool) -> DataFrame:
    """Convert hits to SAM rows, with the raw colours, their qualities and their mismatch count in CS, CQ and CM."""
    color_seq_sql = "left(bases, 1) || if(strand = '+', substr(colors, 3), reverse(substr(colors, 3)))"
    tags = {
        "AS:i:": "score",
        "CM:i:": "mismatches",
        "NM:i:": "n_substitutions",
        "NH:i:": "count(*) OVER (PARTITION BY read_id)",
        "XS:A:": "gene_strand",
        "CS:Z:": "colors",
        "CQ:Z:": "qual",
    }
    tags_sql = ", ".join(
        f"concat('{prefix}', {value_sql})" for prefix, value_sql in tags.items()
    )
    return hits.withColumn(
        "tags", expr(f"array_compact(array({tags_sql}))")
    ).selectExpr(
        "experiment",
        "name AS qname",
        f"if(strand = '-', {sam.FLAG_REVERSE}, 0) + if(hit_rank > 1, {sam.FLAG_SECONDARY}, 0) AS flag",
        "contig AS rname",
        "int(hit_start + 1) AS pos",
        f"{sam.UNKNOWN_MAPQ} AS mapq",
        "cigar",
        "'*' AS rnext",
        "0 AS pnext",
        "0 AS tlen",
        f"{color_seq_sql if keep_colors else 'bases'} AS seq",
        "'*' AS qual",
        "tags",
    )
