"""Queries that align reads and build alignment references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark.config import (
    MIN_MAPPABLE_LENGTH,
    Acceptance,
    FusionRules,
    Scoring,
    Segments,
)
from readspark.functions import cigar
from readspark.functions.sequence import format_fasta_record
from readspark.operators import discovery, placement
from readspark.operators.gapped import align_gapped
from readspark.operators.genome import tile_genome
from readspark.operators.junctions import (
    INTRON_KEYS,
    compute_aligner_indel_support,
    known_introns,
)
from readspark.operators.microexons import find_microexons
from readspark.operators.partial import align_partially
from readspark.operators.placement import PLACEMENT_KEYS
from readspark.operators.reads import filter_valid_reads
from readspark.operators.stretches import summarize_stretches
from readspark.operators.transcripts import (
    TRANSCRIPT_KEYS,
    lift_to_genome,
    build_transcript_models,
)
from readspark.plans import (
    color,
    expression,
    indexing,
    loading,
    mapping,
    reports,
    spliced,
)
from readspark.plans.inputs import open_color_reads
from readspark.plans.preparation import READ_COLUMNS
from readspark.queries.archive import (
    unpack_color_runs,
    unpack_work_files,
    load_work_file_lines,
)
from readspark.queries.reads import COLOR_FILES
from readspark.scratch import SizedDataFrame, materialize, scratch_path
from readspark.session import run_concurrently
from readspark.sources.color import parse_color_reads
from readspark.sources.tables import load, table_path

_RANKED_READ = ["read_id", "hit_rank", "experiment", "mate"]
_ALIGNMENT = [*PLACEMENT_KEYS, "cigar", "mismatches"]
_EDIT_DIST = f"int(mismatches + {cigar.total_length('cigar', 'ID')}) AS edit_dist"


def align_reads_to_genome(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map each read to both strands of the genome with up to two mismatches, and rank its hits."""
    reads = load(spark, tables, "seq_reads")
    genome = load(spark, tables, "genome")
    return mapping.map_to_genome(reads, genome, output or scratch_path(spark, "mapped"))


def align_reads_gapped(spark: SparkSession, tables: str) -> DataFrame:
    """Find each read's best end-to-end alignment, allowing a short insertion or deletion."""
    reads, tiles = mapping.prepare_mapping_inputs(
        load(spark, tables, "seq_reads"), load(spark, tables, "genome")
    )
    return align_gapped(reads, tiles).select(
        "read_id", "score", *PLACEMENT_KEYS, "cigar"
    )


def map_reads_with_qualities(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map filtered reads with up to three edits and base-quality penalties, and compute each hit's mapping quality."""
    inputs = [
        load(spark, tables, name) for name in ("seq_reads", "genome", "experiments")
    ]
    return mapping.map_with_qualities(
        *inputs, output or scratch_path(spark, "mapped"), Scoring(max_edits=3)
    )


def align_reads_partially(spark: SparkSession, tables: str) -> DataFrame:
    """Find clipped partial alignments for filtered reads that do not map end to end."""
    partial_hits = align_partially(
        *_load_unmapped_reads(spark, tables, "experiment", "mate")
    )
    return partial_hits.select(
        *_RANKED_READ, *_ALIGNMENT, "read_start", "read_end", "score"
    )


def build_genome_index(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Index the genome, restore it and map both read datasets using only the index, then summarise each region."""
    output = output or scratch_path(spark, "indexed")
    indexing.build_index(load(spark, tables, "genome"), index_path := f"{output}/index")

    def map_reads_table(table_name: str) -> DataFrame:
        genome = indexing.open_index(spark, index_path)
        return mapping.map_to_genome(
            load(spark, tables, table_name), genome, f"{output}/{table_name}"
        )

    restored_genome, seq_hits, tumor_hits = run_concurrently(
        spark,
        lambda: indexing.restore_genome(spark, index_path, f"{output}/genome"),
        lambda: map_reads_table("seq_reads"),
        lambda: map_reads_table("tumor_reads"),
    )
    return summarize_stretches(restored_genome, seq=seq_hits, tumor=tumor_hits)


def align_color_reads(spark: SparkSession, tables: str) -> DataFrame:
    """Map the colour-space reads to the genome in colour space."""
    reads = parse_color_reads(load_work_file_lines(spark, tables, COLOR_FILES)).select(
        "path", "read_no", "colors"
    )
    hits = placement.map_color_reads(reads, tile_genome(load(spark, tables, "genome")))
    return hits.select("path", "read_no", "hit_rank", *PLACEMENT_KEYS, "mismatches")


def build_transcriptome(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract annotated transcript sequences from the genome and write a reusable FASTA transcriptome."""
    annotation = load(spark, tables, "annotation")
    genome = load(spark, tables, "genome")
    transcriptome = mapping.build_transcriptome(
        annotation, genome, output or scratch_path(spark, "transcriptome")
    )
    return transcriptome.selectExpr(
        *TRANSCRIPT_KEYS,
        "size(exons) AS n_exons",
        "bigint(length(seq)) AS seq_len",
        f"{format_fasta_record('transcript_id', 'seq')} AS fasta",
    )


def align_reads_to_transcriptome(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map reads to the known transcripts and return the hits in genome coordinates."""
    inputs = [
        load(spark, tables, name) for name in ("seq_reads", "annotation", "genome")
    ]
    return mapping.map_to_transcriptome(
        *inputs, output or scratch_path(spark, "mapped")
    )


def lift_transcript_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Convert transcript hits to spliced genome coordinates."""
    hits = (
        load(spark, tables, "mapper_hits")
        .filter("map_type = 'transcript'")
        .selectExpr(
            "hit_id", "target AS transcript_id", "hit_start", "hit_len", "strand"
        )
        .distinct()
    )
    return lift_to_genome(
        hits, build_transcript_models(load(spark, tables, "annotation"))
    ).drop("transcript_id")


def align_segments_to_genome(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Map the segments of reads that do not map end to end, suppressing segments over the multi-hit limit."""
    reads = load(spark, tables, "seq_reads")
    genome = load(spark, tables, "genome")
    return mapping.map_segments(
        reads, genome, output or scratch_path(spark, "segments")
    )


def splice_flank_sequences(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the spliced flanking sequence for each known junction."""
    inputs = [
        load(spark, tables, name) for name in ("annotation", "known_sites", "genome")
    ]
    return reports.build_splice_flanks(*inputs, output or scratch_path(spark, "flanks"))


def align_segments_to_junctions(spark: SparkSession, tables: str) -> DataFrame:
    """Segment the reads that do not map end to end and map the segments across known junctions."""
    reads, tiles = mapping.prepare_mapping_inputs(
        load(spark, tables, "seq_reads"), load(spark, tables, "genome")
    )
    segments = placement.split_reads_for_mapping(
        placement.unplaced(reads, tiles), Segments()
    )
    introns = known_introns(
        build_transcript_models(load(spark, tables, "annotation")),
        load(spark, tables, "known_sites"),
    )
    hits = placement.map_segments_to_junctions(segments, introns, tiles)
    return hits.select(
        "read_id", "seg_num", *INTRON_KEYS, "strand", "left_len", "mismatches"
    )


def mapping_cascade(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run reads through the multi-hit prefilter, then the transcriptome, genome and segment mapping stages."""
    inputs = [
        load(spark, tables, name) for name in ("seq_reads", "annotation", "genome")
    ]
    return mapping.mapping_cascade(*inputs, output or scratch_path(spark, "cascade"))


def _load_filtered_reads(
    spark: SparkSession, tables: str, *columns: str
) -> tuple[DataFrame, SizedDataFrame]:
    return mapping.prepare_mapping_inputs(
        filter_valid_reads(load(spark, tables, "seq_reads")),
        load(spark, tables, "genome"),
        *columns,
    )


def _load_unmapped_reads(
    spark: SparkSession, tables: str, *columns: str
) -> tuple[DataFrame, SizedDataFrame]:
    reads, tiles = _load_filtered_reads(spark, tables, *columns)
    return placement.unplaced(reads, tiles), tiles


def discover_junctions(spark: SparkSession, tables: str) -> DataFrame:
    """Find splice junctions de novo from reads that do not map end to end."""
    return discovery.discover_junctions(
        *_load_unmapped_reads(spark, tables, "experiment")
    )


def microexon_search(spark: SparkSession, tables: str) -> DataFrame:
    """Find exons shorter than a segment and their flanking introns, without an annotation."""
    return find_microexons(*_load_unmapped_reads(spark, tables, "experiment"))


def coverage_search_junctions(spark: SparkSession, tables: str) -> DataFrame:
    """Find candidate junctions from mapped read coverage and keep those spanned by initially unmapped reads."""
    reads, tiles = _load_filtered_reads(spark, tables, "experiment", "mate", "seq")
    ranked_hits = materialize(placement.map_reads(reads, tiles))
    unmapped_reads = ranked_hits.filter("hit_rank = 0").select(*reads.columns)
    return discovery.junctions_from_coverage(
        ranked_hits.filter("hit_rank > 0"), unmapped_reads, tiles
    )


def discover_indels(spark: SparkSession, tables: str) -> DataFrame:
    """Find short insertions and deletions by gapped alignment of initially unmapped reads."""
    return compute_aligner_indel_support(
        align_gapped(*_load_unmapped_reads(spark, tables, *READ_COLUMNS))
    )


def discover_fusions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Find fusion breakpoints in the tumour reads at single-base resolution, excluding the mitochondrial contig."""
    reads = load(spark, tables, "tumor_reads")
    genome = load(spark, tables, "genome")
    rules = FusionRules(ignored_contigs=("chrM",))
    return mapping.find_fusions(
        reads, genome, output or scratch_path(spark, "fusions"), rules
    )


def resolve_fusions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Call tumour fusions from split reads and spanning pairs, dropping calls near a better-supported one."""
    inputs = [
        load(spark, tables, name) for name in ("tumor_reads", "genome", "experiments")
    ]
    rules = FusionRules(ignored_contigs=("chrM",))
    return mapping.resolve_fusions(
        *inputs, output or scratch_path(spark, "fusions"), rules
    )


def _build_spliced_job(tables: str, **options) -> spliced.SplicedJob:
    input_paths = [
        table_path(tables, name)
        for name in ("genome", "seq_reads", "annotation", "known_sites", "experiments")
    ]
    return spliced.SplicedJob(*input_paths, **options)


def _run_spliced_alignment(
    spark: SparkSession, tables: str, output: str | None, **options
) -> spliced.SplicedRun:
    return spliced.align(
        spark,
        _build_spliced_job(tables, **options),
        output or scratch_path(spark, "spliced"),
    )


def spliced_alignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Align reads contiguously, falling back to spliced alignment across known and discovered introns."""
    return (
        _run_spliced_alignment(spark, tables, output)
        .hits()
        .select(*_RANKED_READ, *_ALIGNMENT)
    )


def gapped_spliced_alignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select each read's top-scoring gapped alignments, also trying spliced alignment unless it matches exactly."""
    hits = _run_spliced_alignment(
        spark, tables, output, by_score=True, scoring=Scoring(realign_edits=1)
    ).hits()
    return hits.selectExpr(*_RANKED_READ, *PLACEMENT_KEYS, "cigar", "score", _EDIT_DIST)


def align_across_listed_indels(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run spliced alignment with user-supplied indels and return the hits that depend on them."""
    hits = (
        _run_spliced_alignment(spark, tables, output, listed_indels=True)
        .hits()
        .filter("stage = 'listed_indel'")
    )
    return hits.selectExpr(*_RANKED_READ, *_ALIGNMENT, _EDIT_DIST)


def annotation_guided_alignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return each read's best hits from the first stage that maps it: transcriptome, genome or spliced."""
    output = output or scratch_path(spark, "guided")
    options = {
        "transcriptome": f"{output}/transcriptome",
        "acceptance": Acceptance("best"),
    }
    run = _run_spliced_alignment(spark, tables, f"{output}/alignment", **options)
    unmapped = run.unaligned().filter(f"length(seq) >= {MIN_MAPPABLE_LENGTH}")
    unmapped = unmapped.selectExpr(
        "read_id", "0 AS hit_rank", "experiment", "mate", "'unmapped' AS stage"
    )
    return (
        run.hits()
        .select(*_RANKED_READ, "stage", *_ALIGNMENT)
        .unionByName(unmapped, allowMissingColumns=True)
    )


def pair_aware_alignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Select the best paired alignments per fragment, disambiguating multi-mapped reads by their mates."""
    struct_fields = [
        ("read", "read_id"),
        *[("hit", name) for name in (*PLACEMENT_KEYS, "cigar")],
    ]
    mate_exprs = [
        f"{prefix}{mate}.{name} AS {name}{mate}"
        for mate in (1, 2)
        for prefix, name in struct_fields
    ]
    pairs = _run_spliced_alignment(
        spark, tables, output, acceptance=Acceptance("pairs")
    ).pairs
    return pairs.selectExpr(
        "experiment",
        "qname",
        "pair_rank",
        "pair_class",
        *mate_exprs,
        "inner_dist",
        "mismatches",
    )


def build_sam_records(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return the accepted pairs as SAM records with pair flags, Phred+33 qualities, scores and strands."""
    records = _run_spliced_alignment(
        spark, tables, output, acceptance=Acceptance("pairs")
    ).sam_records()
    alignment_exprs = "flag", "rname", "bigint(pos) AS pos", "cigar"
    return records.selectExpr(
        "experiment",
        "qname",
        "hit_rank AS pair_rank",
        "mate",
        *alignment_exprs,
        "seq",
        "qual",
        "score",
        "n_hits",
        "tx_strand",
    )


def align_read_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the valid read files of all runs, including single-end runs, and align them without an annotation."""
    output = output or scratch_path(spark, "files")
    input_dir = unpack_work_files(load_work_file_lines(spark, tables, "reads/%/%.fq"))
    reads = loading.load_read_files(
        spark, input_dir, f"{output}/reads", prefix="reads/"
    )
    job = spliced.SplicedJob(table_path(tables, "genome"), f"{output}/reads")
    hits = (
        spliced.align(spark, job, f"{output}/alignment")
        .hits()
        .select("read_id", "hit_rank", *_ALIGNMENT)
    )
    reads_with_hits = reads.join(hits, "read_id", "left").fillna({"hit_rank": 0})
    return reads_with_hits.select(
        "experiment", "mate", "read_no", "hit_rank", "path", "name", *_ALIGNMENT
    )


def _run_color_alignment(
    spark: SparkSession, tables: str, output: str | None
) -> DataFrame:
    output = output or scratch_path(spark, "colors")
    loading.load_color_runs(spark, unpack_color_runs(spark, tables), f"{output}/reads")
    references = [
        load(spark, tables, name) for name in ("genome", "annotation", "known_sites")
    ]
    return color.align_colors(
        open_color_reads(spark, [f"{output}/reads"]), *references, f"{output}/alignment"
    )


def color_spliced_alignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the colour-space runs and align them in colour space, across introns where needed."""
    return _run_color_alignment(spark, tables, output).drop(*color.DECODED_COLUMNS)


def decode_color_hits(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Align the colour-space runs and decode each hit to the best-fitting base sequence at its position."""
    return _run_color_alignment(spark, tables, output).drop("mismatches")


def resume_spliced_alignment(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stop spliced alignment after the junction search, resume from its output directory, and return read counts."""
    output = output or scratch_path(spark, "spliced")
    spliced.align(
        spark, _build_spliced_job(tables), output, stop_after="find_junctions"
    )
    return spliced.resume(spark, output).summary()


def rna_expression_analysis(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full pipeline for all experiments, from raw reads through spliced alignment to FPKM per gene."""
    output = output or scratch_path(spark, "analysis")
    return expression.analyse(
        spark, _build_spliced_job(tables), f"{output}/alignment", f"{output}/expression"
    ).expression
