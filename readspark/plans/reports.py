"""Jobs that write a run's output files from alignments, segment hits and annotations."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from readspark import files
from readspark.config import (
    ClosureSearch,
    FusionRules,
    GapRules,
    HitLimits,
    MateRules,
    Segments,
    require,
)
from readspark.functions import sam
from readspark.functions.sequence import format_fasta_record
from readspark.operators import coverage, headers, hits, junctions, mates, segments
from readspark.operators.closure import closure_junctions
from readspark.operators.genome import Genome, tile_genome
from readspark.operators.hits import FRAGMENT_KEYS, READ_KEYS
from readspark.operators.junctions import INTRON_KEYS
from readspark.operators.skew import broadcast_or_salted_join
from readspark.operators.transcripts import build_transcript_models
from readspark.reporting import log, quarantine_rows
from readspark.scratch import measure, write_and_read_back
from readspark.session import run_concurrently
from readspark.sinks import formats
from readspark.sinks.writers import read_back, write_table, write_text
from readspark.sources.sam import dictionary
from readspark.sources.sites import LINE as SITE_LINE


def _check_output_and_materialize(df: DataFrame, output: str) -> DataFrame:
    """Fail fast if `output` exists, then materialize `df` so that multiple writers do not recompute it."""
    files.require_outputs_absent(df.sparkSession, output)
    return measure(df).rows


def compile_accepted_hits(
    alignments: DataFrame,
    header: DataFrame,
    output: str,
    limits: HitLimits = HitLimits(),
    file_format: str = "sam",
    sort: bool = True,
    lower_scores: bool = False,
) -> DataFrame:
    """Write each experiment's `accepted_hits` with the header, and all other reads to `unmapped`."""
    require(
        file_format in formats.ALIGNMENT_FORMATS,
        f"the format is one of {formats.ALIGNMENT_FORMATS}",
    )
    accepted = _check_output_and_materialize(
        hits.accepted_hits(alignments, limits, lower_scores), output
    )
    unmapped = hits.restore_read_orientation(alignments).join(
        accepted.filter("is_primary").hint("merge"), READ_KEYS, "left_anti"
    )
    records = accepted.drop("mate", "n_hits", "is_primary")
    experiments = alignments.select("experiment").distinct()
    run_concurrently(
        alignments.sparkSession,
        lambda: formats.write_alignments(
            records, header, experiments, f"{output}/accepted_hits", file_format, sort
        ),
        lambda: write_table(unmapped, f"{output}/unmapped"),
    )
    return accepted.select(
        "aln_id", *READ_KEYS, "rname", "pos", "cigar", "n_hits", "is_primary"
    )


def split_multihit_reads(
    alignments: DataFrame, output: str, max_hits: int = HitLimits.max_hits
) -> DataFrame:
    """Write the `hits` of mapped reads, the `unmapped` reads and the `multihit` reads to separate tables."""
    spark = alignments.sparkSession
    files.require_outputs_absent(spark, output)
    classified_reads = measure(
        hits.classify_reads(alignments, max_hits).drop("is_spliced")
    )
    records = alignments.selectExpr("*", f"{sam.MATE_NUMBER} AS mate")

    def write_hits() -> None:
        multihit_reads = measure(classified_reads.rows.filter("status = 'multihit'"))
        mapped = broadcast_or_salted_join(
            records.filter(sam.IS_MAPPED), multihit_reads, READ_KEYS, "left_anti"
        )
        write_table(mapped.select(*alignments.columns), f"{output}/hits")

    def write_reads(status: str) -> None:
        matching_reads = measure(classified_reads.rows.filter(f"status = '{status}'"))
        write_table(
            hits.restore_read_orientation(
                broadcast_or_salted_join(
                    records, matching_reads, READ_KEYS, "left_semi"
                )
            ),
            f"{output}/{status}",
        )

    run_concurrently(
        spark,
        write_hits,
        partial(write_reads, "unmapped"),
        partial(write_reads, "multihit"),
    )
    return classified_reads.rows


def export_unmapped(alignments: DataFrame, output: str) -> DataFrame:
    """Write records without a contig to two FASTQ outputs per experiment, alternating between mates."""
    files.require_outputs_absent(alignments.sparkSession, output)
    paired_reads = mates.pair_unmapped_by_order(alignments)
    formats.write_fastq(paired_reads, output, order=["sort_no"])
    return paired_reads


def export_unmapped_pairs(alignments: DataFrame, output: str) -> DataFrame:
    """Write unmapped `pairs` to two name-sorted FASTQ outputs per experiment, and the rest to `unpaired`."""
    records = mates.get_unmapped_records(alignments)
    fragments = _check_output_and_materialize(mates.pair_by_name(records), output)
    pairs = fragments.filter("status = 'pair'").selectExpr(
        *FRAGMENT_KEYS, "stack(2, 1, seq1, qual1, 2, seq2, qual2) AS (mate, seq, qual)"
    )
    unpaired = records.join(
        fragments.filter("status != 'pair'").select(*FRAGMENT_KEYS, "status"),
        FRAGMENT_KEYS,
    )
    run_concurrently(
        alignments.sparkSession,
        lambda: formats.write_fastq(pairs, f"{output}/pairs", order=["qname"]),
        lambda: write_table(unpaired, f"{output}/unpaired", by=["status"]),
    )
    return fragments


def report_junctions(alignments: DataFrame, output: str) -> DataFrame:
    """Write `junctions.bed` for each experiment."""
    support = _check_output_and_materialize(
        junctions.compute_junction_support(hits.extract_hits(alignments)), output
    )
    formats.write_junction_bed(support, f"{output}/junctions.bed")
    return support


def report_indels(
    alignments: DataFrame, output: str, rules: GapRules = GapRules()
) -> DataFrame:
    """Write `insertions.bed` and `deletions.bed` for each experiment."""
    indels = _check_output_and_materialize(
        junctions.compute_indel_support(alignments, rules), output
    )
    run_concurrently(
        alignments.sparkSession,
        *[
            partial(formats.write_indel_bed, indels, kind, f"{output}/{kind}s.bed")
            for kind in ("insertion", "deletion")
        ],
    )
    return indels


def report_fusions(
    mapper_hits: DataFrame,
    output: str,
    rules: FusionRules = FusionRules(),
    options: Segments = Segments(),
    gap_rules: GapRules = GapRules(),
) -> DataFrame:
    """Write `fusions.out` for each experiment."""
    fusions = _check_output_and_materialize(
        segments.fusions(
            segments.classify_segment_gaps(mapper_hits, options, gap_rules), rules
        ),
        output,
    )
    sort_keys = ["left_contig", "left_end", "right_contig", "right_start"]
    formats.write_delimited(
        fusions, f"{output}/fusions.out", sort_keys, by=["experiment"]
    )
    return fusions


def report_segment_gaps(
    mapper_hits: DataFrame,
    output: str,
    options: Segments = Segments(),
    rules: GapRules = GapRules(),
) -> DataFrame:
    """Write the junction, insertion, deletion and fusion candidates, partitioned by `kind`."""
    gaps = _check_output_and_materialize(
        segments.classify_segment_gaps(mapper_hits, options, rules), output
    )
    write_table(gaps.filter("kind != 'contiguous'"), output, by=["kind"])
    return gaps


def report_depth(alignments: DataFrame, output: str) -> DataFrame:
    """Write the depth track as tab-separated text, sorted by contig and position."""
    track = _check_output_and_materialize(
        coverage.compute_depth_track(alignments), output
    )
    formats.write_delimited(track, output, ["contig", "run_start"])
    return track


def list_annotation_junctions(annotation: DataFrame, output: str) -> DataFrame:
    """Write an annotation's junctions in the same format as user-supplied junction lists."""
    files.require_outputs_absent(annotation.sparkSession, output)
    introns = measure(
        junctions.annotation_junctions(build_transcript_models(annotation))
    )
    if not introns.n_rows:
        log.warning("the annotation gives no junction")
    junction_list = introns.rows.selectExpr(
        "contig", "intron_start - 1 AS left_pos", "intron_end AS right_pos", "strand"
    )
    formats.write_delimited(junction_list, output, junction_list.columns)
    return introns.rows


def build_site_database(
    annotation: DataFrame,
    known_sites: DataFrame,
    mapper_hits: DataFrame,
    output: str,
    **options: bool,
) -> DataFrame:
    """Write the result of `junctions.site_database` to `sites`, and quarantine invalid known sites in `invalid`."""
    spark = annotation.sparkSession
    files.require_outputs_absent(spark, output)
    gaps = segments.classify_segment_gaps(mapper_hits)
    sites = junctions.site_database(
        build_transcript_models(annotation), known_sites, gaps, **options
    )
    invalid_sites = (
        junctions.validate_sites(known_sites)
        .filter("reason IS NOT NULL")
        .drop("site_start", "site_len")
    )
    run_concurrently(
        spark,
        lambda: write_table(sites, f"{output}/sites"),
        lambda: quarantine_rows(
            invalid_sites, f"{output}/invalid", "invalid rows in the site lists"
        ),
    )
    return read_back(sites, f"{output}/sites")


def build_splice_flanks(
    annotation: DataFrame,
    known_sites: DataFrame,
    genome: DataFrame,
    output: str,
    flank_length: int = 26,
) -> DataFrame:
    """Write the sequence flanking each known junction as FASTA, with the header `contig|start-end|left length`."""
    files.require_outputs_absent(annotation.sparkSession, output)
    introns = junctions.known_introns(build_transcript_models(annotation), known_sites)
    flanks = measure(
        junctions.extract_flank_sequences(introns, tile_genome(genome), flank_length)
    ).rows
    header_expr = "concat(contig, '|', intron_start, '-', intron_end, '|', left_len)"
    write_text(
        flanks, output, format_fasta_record(header_expr, "seq"), order=INTRON_KEYS
    )
    return flanks


def check_dictionary(
    header: DataFrame, alignments: DataFrame, output: str
) -> DataFrame:
    """Write which `contigs` appear in the header and the alignments, and invalid `@SQ` lines to `skipped_lines`."""
    spark = header.sparkSession
    files.require_outputs_absent(spark, output)
    contigs, _ = run_concurrently(
        spark,
        lambda: write_and_read_back(
            headers.dictionary_coverage(header, alignments), f"{output}/contigs"
        ),
        lambda: quarantine_rows(
            headers.faulty_contig_lines(header),
            f"{output}/skipped_lines",
            "unusable @SQ lines",
        ),
    )
    return contigs


def write_headers(
    experiments: DataFrame,
    header: DataFrame,
    output: str,
    keep_dictionary_order: bool = False,
) -> DataFrame:
    """Write `header.sam` for each experiment, and quarantine those with an incomplete read group in `rejected`."""
    spark = header.sparkSession
    files.require_outputs_absent(spark, output)
    lines = headers.build_headers(
        headers.read_groups(experiments), dictionary(header), keep_dictionary_order
    )
    rejected = headers.rejected_experiments(experiments)
    run_concurrently(
        spark,
        lambda: write_text(
            lines, f"{output}/header.sam", "line", by=["experiment"], order=["line_no"]
        ),
        lambda: quarantine_rows(
            rejected,
            f"{output}/rejected",
            "experiments with half a read group",
            logging.ERROR,
        ),
    )
    return lines


def search_closures(
    alignments: DataFrame,
    genome: Genome,
    experiments: DataFrame,
    output: str,
    search: ClosureSearch = ClosureSearch(),
    mate_rules: MateRules = MateRules(),
) -> DataFrame:
    """Return the `closure_junctions` and write them to `junctions.txt`, a valid input for spliced alignment."""
    files.require_outputs_absent(alignments.sparkSession, output)
    introns = closure_junctions(
        hits.extract_hits(alignments),
        experiments,
        tile_genome(genome),
        search,
        mate_rules,
    )
    introns = write_and_read_back(introns, f"{output}/introns")
    junction_list = introns.selectExpr(
        "contig",
        "intron_start - 1 AS left_pos",
        "intron_end AS right_pos",
        "strand AS detail",
    )
    write_text(
        junction_list.distinct(),
        f"{output}/junctions.txt",
        SITE_LINE,
        order=junction_list.columns,
    )
    return introns
