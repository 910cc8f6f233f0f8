"""Build transcript models from an annotation, extract their sequences, and lift hits to genome coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.functions import cigar
from readspark.functions.sequence import orient_to_strand, is_gap_free, opposite_strand
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import with_block_reference_bases
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import SizedDataFrame, measure
from readspark.sources.gtf import attribute_expr

TRANSCRIPT_KEYS = ["transcript_id", "gene_id", "contig", "strand"]
TRANSCRIPT_LENGTH_SQL = (
    "aggregate(exons, 0L, (_sum, _exon) -> _sum + _exon.end - _exon.start)"
)


def extract_exon_rows(annotation: DataFrame) -> DataFrame:
    """Return the exon rows as 0-based intervals, with `reason` set on invalid rows."""
    reason_sql = """CASE WHEN coalesce(contig, '') = '' THEN 'no_contig'
        WHEN (start >= 0 AND start < end) IS NOT TRUE THEN 'bad_bounds'
        WHEN (strand IN ('+', '-')) IS NOT TRUE THEN 'no_strand'
        WHEN gene_id IS NULL THEN 'no_gene_id'
        WHEN transcript_id IS NULL THEN 'no_transcript_id' END"""
    exons_with_ids = evaluate_once(
        annotation.filter("feature = 'exon'"),
        transcript_id=attribute_expr("transcript_id"),
        gene_id=attribute_expr("gene_id"),
    )
    return exons_with_ids.selectExpr(
        "line_no",
        "transcript_id",
        "gene_id",
        "seqname AS contig",
        "strand",
        "start_pos - 1 AS start",
        "end_pos AS end",
        f"{reason_sql} AS reason",
    )


def validate_transcripts(annotation: DataFrame) -> DataFrame:
    """Return one row per transcript ID with its sorted `exons`, and `reason` set if it is invalid.

    Exons are grouped by gene, contig and strand first, so a placeholder ID shared by much of an
    annotation is never collected into one oversized array.
    """
    has_overlap_sql = (
        "size(filter(exons, (_exon, _i) -> _exon.start < get(exons, _i - 1).end)) > 0"
    )
    return (
        extract_exon_rows(annotation)
        .filter("reason IS NULL")
        .groupBy(*TRANSCRIPT_KEYS)
        .agg(expr("sort_array(collect_set(struct(start, end))) AS exons"))
        .groupBy("transcript_id")
        .agg(
            expr("min(struct(gene_id, contig, strand, exons)) AS model"),
            expr("count(*) AS n"),
        )
        .select("transcript_id", "model.*", "n")
        .selectExpr(
            *TRANSCRIPT_KEYS,
            "exons",
            f"CASE WHEN n > 1 THEN 'exons_disagree' WHEN {has_overlap_sql} THEN 'exons_overlap' END AS reason",
        )
    )


def build_transcript_models(annotation: DataFrame) -> DataFrame:
    """Return the valid transcripts: IDs, `contig`, `strand`, and `exons` as (start, end) in genomic order."""
    return validate_transcripts(annotation).filter("reason IS NULL").drop("reason")


def explode_exons(transcripts: DataFrame) -> DataFrame:
    """Return one row per exon of each transcript, with `start` and `end`."""
    return transcripts.selectExpr(*TRANSCRIPT_KEYS, "inline_outer(exons)")


def describe_transcripts(transcripts: DataFrame) -> DataFrame:
    """Add each transcript's bounds and length, and replace `exons` with arrays of starts and ends."""
    return transcripts.selectExpr(
        "*",
        "exons[0].start AS tx_start",
        "element_at(exons, -1).end AS tx_end",
        f"{TRANSCRIPT_LENGTH_SQL} AS tx_length",
        "exons.start AS exon_starts",
        "exons.end AS exon_ends",
    ).drop("exons")


def extract_annotated_introns(transcripts: DataFrame) -> DataFrame:
    """Return one row per transcript and intron. Consecutive exons with no gap between them yield no intron."""
    return (
        transcripts.selectExpr("*", "posexplode_outer(exons) AS (i, exon)")
        .selectExpr(
            *TRANSCRIPT_KEYS,
            "exon.end AS intron_start",
            "get(exons, i + 1).start AS intron_end",
        )
        .filter("intron_start < intron_end")
    )


def with_transcript_sequences(
    transcripts: DataFrame, tiles: SizedDataFrame
) -> DataFrame:
    """Add `seq`, oriented to the transcript's strand. It is null if any base is missing from the genome."""
    return with_block_reference_bases(transcripts, tiles, "exons", "under").selectExpr(
        *transcripts.columns,
        f"if({is_gap_free('under')}, {orient_to_strand('strand', 'under')}, NULL) AS seq",
    )


def lift_to_genome(hits: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Lift ungapped hits (`transcript_id`, `hit_start`, `hit_len`, `strand`) to genome coordinates.

    Returns `contig`, `span_start`, `span_end`, `strand` and `cigar` along with the hits' other columns.
    Hits on unknown transcripts or outside a transcript's bounds are dropped.
    """
    # Merge contiguous exons into one run; `before` is the number of transcript bases to the left of a run.
    merged_exons_sql = """aggregate(slice(exons, 2, size(exons)),
        array(named_struct('start', exons[0].start, 'end', exons[0].end, 'before', nullif(0L, 1L))),
        (_runs, _exon) -> if(_runs[0].end = _exon.start,
            array_prepend(slice(_runs, 2, size(_runs)),
                named_struct('start', _runs[0].start, 'end', _exon.end, 'before', _runs[0].before)),
            array_prepend(_runs, named_struct('start', _exon.start, 'end', _exon.end,
                'before', _runs[0].before + _runs[0].end - _runs[0].start))),
        _runs -> reverse(_runs))"""
    transcript_models = measure(
        transcripts.selectExpr(
            "transcript_id",
            "contig",
            "strand AS tx_strand",
            f"{TRANSCRIPT_LENGTH_SQL} AS tx_length",
            f"{merged_exons_sql} AS runs",
        )
    )
    aligned_blocks_sql = """transform(
        filter(runs, _run -> _run.before < low + hit_len AND low < _run.before + _run.end - _run.start),
        _run -> named_struct('start', _run.start + greatest(low - _run.before, 0),
            'end', least(_run.end, _run.start + low + hit_len - _run.before)))"""
    passthrough_columns = [
        name for name in hits.columns if name not in ("hit_start", "hit_len", "strand")
    ]
    return (
        broadcast_or_salted_join(hits, transcript_models, ["transcript_id"])
        .filter("hit_start >= 0 AND hit_len > 0 AND hit_start <= tx_length - hit_len")
        .selectExpr(
            "*",
            "if(tx_strand = '+', hit_start, tx_length - hit_start - hit_len) AS low",
        )
        .transform(evaluate_once, blocks=aligned_blocks_sql)
        .selectExpr(
            *passthrough_columns,
            "contig",
            "blocks[0].start AS span_start",
            "element_at(blocks, -1).end AS span_end",
            f"if(tx_strand = '+', strand, {opposite_strand('strand')}) AS strand",
            f"{cigar.from_blocks('blocks')} AS cigar",
        )
    )
