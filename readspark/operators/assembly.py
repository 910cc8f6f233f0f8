"""Annotation-free isoform assembly from spliced alignments."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from readspark.config import Splicing
from readspark.functions import cigar
from readspark.operators.ambiguity import estimate_transcript_abundance
from readspark.operators.columns import evaluate_once
from readspark.operators.components import components
from readspark.operators.coverage import CONTIG_KEYS
from readspark.operators.hits import (
    FRAGMENT_KEYS,
    explode_blocks,
    extract_hits,
    introns_of,
)
from readspark.operators.intervals import (
    with_max_overlapping_value,
    index_intervals,
    get_indexed_intervals,
    merge_intervals,
    overlap_join,
)
from readspark.operators.junctions import compute_junction_support
from readspark.operators.skew import build_equivalence_classes, broadcast_or_salted_join
from readspark.operators.splice_graph import decompose_splice_graph
from readspark.operators.transcripts import TRANSCRIPT_LENGTH_SQL, describe_transcripts
from readspark.scratch import SizedDataFrame, measure

_STRAND_KEYS = [*CONTIG_KEYS, "strand"]
_LOCUS_KEYS = [*CONTIG_KEYS, "locus"]
_EXONS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ISOFORM_SCHEMA = pa.schema(
    {
        "experiment": pa.int64(),
        "contig": pa.string(),
        "strand": pa.string(),
        "exons": _EXONS_TYPE,
    }
)


def assemble_transcripts(
    alignments: DataFrame, splicing: Splicing = Splicing(), min_fragments: float = 0.5
) -> DataFrame:
    """Assemble each experiment's isoforms and return their exons, `est_fragments` and `fpkm`.

    Coverage islands approximate exons, and well-supported junctions connect them into loci. Each fragment
    is reduced to its *phase*: the junctions that its two mates span and the splice sites that they read
    through. The fragment flow over a locus is then decomposed into paths that cover every well-supported
    phase, so exons linked by mates stay together. The data per locus scales with its genes, not with
    sequencing depth. Islands without a junction become single-exon transcripts.

    Fragments are then allocated across their compatible isoforms, and isoforms with fewer than
    `min_fragments` are dropped. `unexplained_fragments` counts the experiment's fragments that are
    not assigned to any reported isoform.
    """
    hits = extract_hits(alignments, secondary=False)
    max_gap = splicing.min_intron - 1
    padded_blocks = explode_blocks(hits, "experiment").withColumn(
        "end", expr(f"end + {max_gap}")
    )
    islands = index_intervals(
        merge_intervals(padded_blocks, CONTIG_KEYS).selectExpr(
            *CONTIG_KEYS, "start", f"end - {max_gap} AS end"
        )
    )
    junction_ends = _link_junctions_to_islands(hits, islands, splicing)

    ends_with_locus = _assign_loci(junction_ends)
    spliced = (
        ends_with_locus.rows.groupBy(*_LOCUS_KEYS)
        .cogroup(_phases(hits, ends_with_locus, splicing).groupBy(*_LOCUS_KEYS))
        .applyInArrow(
            lambda ends, phases: _assemble_locus_isoforms(ends, phases, splicing),
            from_arrow_schema(_ISOFORM_SCHEMA),
        )
    )
    single_exon = (
        get_indexed_intervals(islands)
        .join(
            junction_ends.selectExpr(*CONTIG_KEYS, "island AS start"),
            [*CONTIG_KEYS, "start"],
            "left_anti",
        )
        .selectExpr(*CONTIG_KEYS, "'.' AS strand", "array(struct(start, end)) AS exons")
    )
    transcript_id_expr = "concat(contig, ':', exons[0].start, strand, lower(hex(xxhash64(exons)))) AS transcript_id"
    transcripts = measure(
        spliced.unionByName(single_exon).selectExpr("*", transcript_id_expr)
    ).rows

    abundance = estimate_transcript_abundance(
        _match_fragments_to_isoforms(hits, transcripts)
    ).where(f"est_fragments >= {min_fragments}")
    fragment_counts = hits.groupBy("experiment").agg(
        expr("double(count(DISTINCT qname)) AS n")
    )
    unexplained = fragment_counts.union(
        abundance.selectExpr("experiment", "-est_fragments")
    ).groupBy("experiment")
    unexplained = measure(
        unexplained.agg(expr("abs(round(sum(n), 6)) AS unexplained_fragments"))
    )
    isoforms = describe_transcripts(transcripts).join(
        abundance.drop("tx_length"), ["experiment", "transcript_id"]
    )
    return isoforms.join(unexplained.lookup, "experiment")


def _link_junctions_to_islands(
    hits: DataFrame, islands: SizedDataFrame, splicing: Splicing
) -> DataFrame:
    """Return two rows per well-supported `junction`, one for the flanking `island` in each `direction`."""
    junctions = (
        compute_junction_support(hits)
        .selectExpr(
            *_STRAND_KEYS, "intron_start AS start", "intron_end AS end", "n_reads"
        )
        .where(f"end - start BETWEEN {splicing.min_intron} AND {splicing.max_intron}")
    )
    flanking_bases = (
        with_max_overlapping_value(junctions, _STRAND_KEYS, "n_reads", "rival_reads")
        .where(f"100 * n_reads >= {splicing.min_isoform_percent} * rival_reads")
        .selectExpr(
            *_STRAND_KEYS,
            "struct(start AS intron_start, end AS intron_end) AS junction",
            "stack(2, 1, end, end + 1, -1, start - 1, start) AS (direction, start, end)",
        )
    )
    junction_ends = overlap_join(flanking_bases, islands, CONTIG_KEYS).selectExpr(
        *_STRAND_KEYS,
        "junction",
        "direction",
        "start AS position",
        "target_start AS island",
        "target_end AS island_end",
        f"count(*) OVER (PARTITION BY {', '.join(_STRAND_KEYS)}, junction) AS n_sides",
    )
    return measure(junction_ends.where("n_sides = 2")).rows


def _assign_loci(junction_ends: DataFrame) -> SizedDataFrame:
    """Add `locus`, the start of the first island in each component of junction-connected islands."""
    edges = junction_ends.groupBy(*CONTIG_KEYS, "junction").agg(
        expr("min(island) AS a"), expr("max(island) AS b")
    )
    roots = measure(components(edges, CONTIG_KEYS).withColumnRenamed("node", "island"))
    with_root = broadcast_or_salted_join(
        junction_ends, roots, [*CONTIG_KEYS, "island"], "left"
    )
    return measure(
        with_root.selectExpr(*junction_ends.columns, "coalesce(root, island) AS locus")
    )


def _phases(
    hits: DataFrame, junction_ends: SizedDataFrame, splicing: Splicing
) -> DataFrame:
    """Count the fragments (`n_fragments`) supporting each distinct list of `edges` per locus.

    A splice site that a read covers with an anchor on both sides is represented as a zero-length edge.
    """
    junctions = junction_ends.bounding(
        junction_ends.rows.where("direction > 0").select(*_LOCUS_KEYS, "junction.*")
    )
    spanned_junctions = broadcast_or_salted_join(
        introns_of(hits, *FRAGMENT_KEYS),
        junctions,
        [*CONTIG_KEYS, "intron_start", "intron_end"],
    )
    splice_sites = junction_ends.rows.selectExpr(
        *_LOCUS_KEYS, "position + int(direction < 0) AS site"
    ).distinct()
    anchor_windows = splice_sites.selectExpr(
        "*", f"site - {splicing.anchor} AS start", f"site + {splicing.anchor} AS end"
    )
    site_overlaps = overlap_join(
        explode_blocks(hits, *FRAGMENT_KEYS),
        index_intervals(anchor_windows),
        CONTIG_KEYS,
    )
    return measure(
        spanned_junctions.select(*_LOCUS_KEYS, "qname", "intron_start", "intron_end")
        .union(
            site_overlaps.where(f"shared_len = {2 * splicing.anchor}").select(
                *_LOCUS_KEYS, "qname", "site", "site"
            )
        )
        .groupBy(*_LOCUS_KEYS, "qname")
        .agg(expr("sort_array(collect_set(struct(intron_start, intron_end))) AS edges"))
        .groupBy(*_LOCUS_KEYS, "edges")
        .agg(expr("count(*) AS n_fragments"))
    ).rows


def _assemble_locus_isoforms(
    junction_ends: pa.Table, phases: pa.Table, splicing: Splicing
) -> pa.Table:
    rows = junction_ends.to_pylist()
    islands = sorted({(row["island"], row["island_end"]) for row in rows})
    junction_strands = {tuple(row["junction"].values()): row["strand"] for row in rows}
    phase_counts = {
        tuple(tuple(edge.values()) for edge in row["edges"]): row["n_fragments"]
        for row in phases.to_pylist()
    }
    isoforms = [
        {**rows[0], "strand": strand, "exons": exons}
        for strand, exons in decompose_splice_graph(
            islands, junction_strands, phase_counts, splicing.min_isoform_percent
        )
    ]
    return pa.Table.from_pylist(isoforms, _ISOFORM_SCHEMA)


def _match_fragments_to_isoforms(hits: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Build equivalence classes of the isoforms that match the most mates of each fragment, with identical introns.

    Each distinct alignment is compared with the isoforms once, and fragments with identical mate
    alignments are collapsed into one pair, so the work per locus does not grow with sequencing depth.
    """

    def explode_with_offsets(intervals_col: str, offset_col: str) -> str:
        preceding_length = f"aggregate(slice({intervals_col}, 1, _i), 0L, (_sum, _r) -> _sum + _r.end - _r.start)"
        interval_struct = f"struct(_run.start AS start, _run.end AS end, {preceding_length} AS {offset_col})"
        return f"inline(transform({intervals_col}, (_run, _i) -> {interval_struct}))"

    exons = index_intervals(
        transcripts.selectExpr(
            *CONTIG_KEYS,
            "transcript_id",
            f"{TRANSCRIPT_LENGTH_SQL} AS tx_length",
            explode_with_offsets("exons", "exon_offset"),
        )
    )
    alignment_struct = "struct(contig, hit_start, hit_end, cigar)"
    mate_pairs = measure(
        hits.groupBy(*FRAGMENT_KEYS)
        .agg(
            *[
                expr(f"min(if(mate = {mate}, {alignment_struct}, NULL)) AS mate{mate}")
                for mate in (1, 2)
            ]
        )
        .groupBy("experiment", expr("array_compact(array(mate1, mate2)) AS mates"))
        .agg(expr("count(*) AS copies"))
        .withColumn("pair", monotonically_increasing_id())
        .selectExpr("experiment", "pair", "copies", "explode(mates) AS shape")
    ).rows
    aligned_blocks = (
        mate_pairs.select("experiment", "shape")
        .distinct()
        .transform(
            evaluate_once, introns=cigar.introns("shape.cigar", "shape.hit_start")
        )
        .transform(
            evaluate_once,
            runs=cigar.blocks_between_introns(
                "introns", "shape.hit_start", "shape.hit_end"
            ),
        )
        .selectExpr(
            "experiment",
            "shape",
            "shape.contig",
            "size(runs) AS n_runs",
            explode_with_offsets("runs", "run_offset"),
        )
    )
    isoform_keys = ["experiment", "transcript_id", "tx_length"]
    compatible_isoforms = measure(
        overlap_join(aligned_blocks, exons, CONTIG_KEYS)
        .where("shared_len = end - start")
        .groupBy(
            *isoform_keys,
            "shape",
            expr("exon_offset + start - target_start - run_offset AS tx_pos"),
        )
        .agg(expr("count(*) = max(n_runs) AS is_whole"))
        .where("is_whole")
        .select(*isoform_keys, "shape")
    )
    best_matches = (
        broadcast_or_salted_join(
            mate_pairs, compatible_isoforms, ["experiment", "shape"]
        )
        .groupBy(*isoform_keys, "pair", "copies")
        .agg(expr("count(*) AS n_mates"))
        .selectExpr(
            "*", "rank() OVER (PARTITION BY pair ORDER BY n_mates DESC) AS rank"
        )
        .where("rank = 1")
        .drop("n_mates", "rank")
    )
    return build_equivalence_classes(
        best_matches, ["experiment"], ["pair", "copies"], weight="copies"
    )
