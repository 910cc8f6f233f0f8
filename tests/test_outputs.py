"""Tests that the files each job writes are consistent with the rows it returns."""

from collections import Counter, defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from readspark.operators.segments import chain_segments
from readspark.queries import (
    comparison,
    coverage,
    expression,
    hits,
    junctions,
    mapping,
    reads,
    sorting,
    streams,
)
from readspark.queries.common_sql import HITS_CTE, SAM_LINE_EXPR, SITES_CTE
from readspark.sources.expression import parse_fpkm, read_fpkm_lines
from readspark.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.labs import read_table_rows, read_text_lines


def read_lines_by_partition(folder, pattern="experiment=*"):
    """Return the text lines of each matching partition directory, keyed by its partition values."""
    return {
        tuple(
            unquote(name.split("=")[1]) for name in path.relative_to(folder).parts
        ): read_text_lines(path)
        for path in folder.glob(pattern)
    }


def read_fields_by_experiment(folder):
    return {
        int(key[0]): [line.split("\t") for line in lines]
        for key, lines in read_lines_by_partition(folder).items()
    }


def grouped(pairs):
    groups = defaultdict(list)
    for key, text in pairs:
        groups[tuple(map(str, key))] += text.split("\n")
    return groups


def test_each_bin_is_sorted_by_position(made_up):
    run = made_up.run(sorting.sort_alignments_into_bins)
    bins = read_lines_by_partition(run.output, "file=*")
    assert len(bins) == len(run.rows)
    for row in run.rows:
        positions = [int(line.split("\t")[3]) for line in bins[row.label,]]
        assert positions == sorted(positions)
        assert (positions[0], positions[-1], len(positions)) == (
            row.first_pos,
            row.last_pos,
            row.n_rows,
        )
    assert_same_rows(
        [(line,) for lines in bins.values() for line in lines],
        made_up.sql(f"SELECT {SAM_LINE_EXPR} FROM alignments"),
    )
    header = [
        line for (line,) in made_up.sql("SELECT line FROM sam_header ORDER BY line_no")
    ]
    assert (run.output / "header.sam").read_text().splitlines() == header


def test_ordered_sam_is_sorted_across_part_files(shuffled):
    run = shuffled.run(sorting.extract_ordered_sam)
    assert len(list(run.output.glob("part=*/part-*"))) > 1
    assert read_text_lines(run.output) == [row.line for row in sorted(run.rows)]


def test_merged_bins_are_partitioned_by_experiment(made_up):
    run = made_up.run(sorting.merge_sorted_bins)
    assert read_lines_by_partition(run.output) == grouped(
        (row[:1], row.sam_line) for row in sorted(run.rows)
    )


def test_writes_headers_and_rejects_incomplete_read_groups(made_up):
    run = made_up.run(sorting.build_sam_headers)
    assert read_lines_by_partition(run.output / "header.sam") == grouped(
        (row[:1], row.line) for row in sorted(run.rows)
    )
    assert read_table_rows(run.output / "rejected", "experiment") == [(2,)]


def test_skipped_dictionary_lines_are_reported(made_up):
    skipped = read_table_rows(
        made_up.run(sorting.sequence_dictionary).output / "skipped_lines",
        "line_no",
        "reason",
    )
    assert sorted(skipped) == [(11, "no_name"), (13, "repeated_name")]


@pytest.mark.parametrize(
    ("query", "folder", "reasons"),
    [
        (
            comparison.coverage_vs_fpkm,
            "malformed",
            {"bad_locus", "bad_fpkm", "bad_range", "bad_value"},
        ),
    ],
)
def test_malformed_input_is_quarantined_with_reason(made_up, query, folder, reasons):
    assert {
        reason
        for (reason,) in read_table_rows(made_up.run(query).output / folder, "reason")
    } == reasons


def test_read_preparation_writes_kept_reads_summary_and_errors(made_up):
    run = made_up.run(reads.prepare_reads)
    kept_reads = [
        (row.read_id, row.experiment, row.mate, row.kept_no)
        for row in run.rows
        if row.kept_no
    ]
    assert_same_rows(
        read_table_rows(
            run.output / "kept", "read_id", "experiment", "mate", "kept_no"
        ),
        kept_reads,
    )
    assert read_table_rows(
        run.output / "summary" / "_errors", "experiment", "mate"
    ) == [(9, 1)]

    streamed = made_up.run(streams.stream_read_preparation)
    assert_same_rows(
        read_table_rows(run.output / "summary", *streamed.columns[:-1]),
        [row[:-1] for row in streamed.rows],
    )
    assert_same_rows(
        read_table_rows(streamed.output / "kept", "read_id"),
        [row[:1] for row in kept_reads],
    )


def test_genome_hits_are_sorted_by_read_and_exclude_unmapped(made_up):
    run = made_up.run(mapping.align_reads_to_genome)
    mapped = sorted(
        (row.experiment, row.read_id, row.hit_rank) for row in run.rows if row.hit_rank
    )
    assert (
        read_table_rows(run.output / "hits", "experiment", "read_id", "hit_rank")
        == mapped
    )
    assert_same_rows(
        read_table_rows(run.output / "unmapped", "read_id"),
        [row[:1] for row in run.rows if not row.hit_rank],
    )


def test_transcriptome_alignment_writes_hits_and_unplaced_reads(made_up):
    run = made_up.run(mapping.align_reads_to_transcriptome)
    unplaced = {read[:1] for read in made_up.expected.mappable} - {
        row[:1] for row in run.rows
    }
    assert_same_rows(read_table_rows(run.output / "unplaced", "read_id"), unplaced)
    assert_same_rows(read_table_rows(run.output / "hits", *run.columns), run.rows)


def test_unmapped_segments_are_written_to_one_output(made_up):
    run = made_up.run(mapping.align_segments_to_genome)
    unmapped = [row[:2] for row in run.rows if row.status == "unmapped"]
    assert_same_rows(
        read_table_rows(run.output / "unmapped", "read_id", "seg_num"), unmapped
    )


def test_segment_hits_can_be_chained_into_alignments(spark, made_up):
    run = made_up.run(mapping.align_segments_to_genome)
    segment_hits_df = read_table(spark, str(run.output / "hits"), "mapper_hits")
    assert segment_hits_df.dropna().count() == sum(
        row.status == "mapped" for row in run.rows
    )
    assert not chain_segments(segment_hits_df).filter("contains(cigar, 'N')").isEmpty()


def test_cascade_writes_hits_for_each_stage(made_up):
    run = made_up.run(mapping.mapping_cascade)
    written_counts = Counter(
        read_table_rows(run.output / "hits", "read_id", "mate", "stage")
    )
    full_read_counts = {
        (row.read_id, row.mate, row.stage): row.n_hits
        for row in run.rows
        if row.stage in ("transcriptome", "genome")
    }
    assert {
        key: n for key, n in written_counts.items() if key[2] != "segments"
    } == full_read_counts
    multihit = [row[:1] for row in run.rows if row.stage == "multihit"]
    assert multihit
    assert_same_rows(read_table_rows(run.output / "multihit", "read_id"), multihit)


def test_spliced_alignment_writes_sorted_sam_junctions_unaligned_reads_and_summary(
    made_up,
):
    run = made_up.run(mapping.spliced_alignment)
    for experiment, lines in read_fields_by_experiment(
        run.output / "accepted_hits"
    ).items():
        n_header = sum(len(fields) < 11 for fields in lines)
        assert (
            lines[0] == ["@HD", "VN:1.0", "SO:coordinate"]
            and lines[n_header - 1][0] == "@PG"
        )
        contigs = [fields[1][3:] for fields in lines[1 : n_header - 1]]
        coordinates = [
            (contigs.index(fields[2]), int(fields[3])) for fields in lines[n_header:]
        ]
        assert coordinates == sorted(
            (contigs.index(row.contig), row.hit_start + 1)
            for row in run.rows
            if row.experiment == experiment
        )
    assert set(read_fields_by_experiment(run.output / "junctions.bed")) == {
        row.experiment for row in run.rows if "N" in row.cigar
    }
    kept_ids = {read[:1] for read in made_up.expected.reads if read[4]}
    assert_same_rows(
        read_table_rows(run.output / "unaligned", "read_id"),
        kept_ids - {row[:1] for row in run.rows},
    )
    assert sum(
        n for (n,) in read_table_rows(run.output / "read_summary", "n_kept")
    ) == len(kept_ids)


def test_every_read_is_either_accepted_or_unmapped(made_up):
    run = made_up.run(hits.compile_accepted_hits)
    accepted = [row[1:4] for row in run.rows if row.is_primary]
    unmapped = read_table_rows(run.output / "unmapped", "experiment", "qname", "mate")
    assert_same_rows(
        accepted + unmapped,
        made_up.sql(
            f"WITH {HITS_CTE} SELECT DISTINCT experiment, qname, mate FROM sam_rows"
        ),
    )
    contigs = ["c-2", "c1", "01", "C1", "other"]
    for experiment, lines in read_fields_by_experiment(
        run.output / "accepted_hits"
    ).items():
        assert lines[0][2] == "SO:coordinate" and lines[1][1] == "SN:c-2"
        coordinates = [
            (contigs.index(fields[2]), int(fields[3])) for fields in lines[11:]
        ]
        assert coordinates == sorted(
            (contigs.index(row.rname), row.pos)
            for row in run.rows
            if row.experiment == experiment
        )


def test_prefilter_routes_each_read_to_exactly_one_output(made_up):
    run = made_up.run(hits.prefilter_multihit_reads)
    mapped = {
        (*row[:2], 2 if row[2] & 128 else 1, "mapped")
        for row in read_table_rows(run.output / "hits", "experiment", "qname", "flag")
    }
    filtered_out = [
        (*read, status)
        for status in ("unmapped", "multihit")
        for read in read_table_rows(run.output / status, "experiment", "qname", "mate")
    ]
    assert_same_rows(
        [*mapped, *filtered_out], [(*row[:3], row.status) for row in run.rows]
    )


def test_unmapped_fastq_is_partitioned_by_experiment_and_mate(made_up):
    run = made_up.run(hits.export_unmapped_fastq)
    records = grouped(
        ((row.experiment, row.mate), row.record) for row in sorted(run.rows)
    )
    assert read_lines_by_partition(run.output, "experiment=*/mate=*") == records


def test_unmapped_pairs_are_in_the_same_order_for_both_mates(made_up):
    run = made_up.run(hits.pair_unmapped_by_name)
    records = grouped(
        (
            (row.experiment, mate),
            f"@{row.qname}/{mate}\n{row[f'seq{mate}']}\n+\n{row[f'qual{mate}']}",
        )
        for row in sorted(run.rows)
        for mate in (1, 2)
        if row.status == "pair"
    )
    assert (
        read_lines_by_partition(run.output / "pairs", "experiment=*/mate=*") == records
    )
    unpaired = Counter(read_table_rows(run.output / "unpaired", "experiment", "qname"))
    assert unpaired == {
        row[:2]: row.n_records for row in run.rows if row.status != "pair"
    }


def test_junction_bed_includes_anchors_and_is_sorted_by_position(made_up):
    run = made_up.run(junctions.junction_report)
    written = []
    for experiment, lines in read_fields_by_experiment(
        run.output / "junctions.bed"
    ).items():
        assert lines == sorted(lines, key=lambda fields: (fields[0], int(fields[1])))
        for contig, start, end, _, score, strand, *_, sizes, _ in lines:
            left, right = map(int, sizes.split(","))
            written.append(
                (
                    experiment,
                    contig,
                    int(start) + left,
                    int(end) - right,
                    strand,
                    int(score),
                    left,
                    right,
                )
            )
    assert_same_rows(written, run.rows)


@pytest.mark.parametrize("kind", ["insertion", "deletion"])
def test_indel_beds_are_sorted_by_position(made_up, kind):
    run = made_up.run(junctions.indel_report)
    beds = sorted(read_fields_by_experiment(run.output / f"{kind}s.bed").items())
    written = [
        (experiment, fields[0], int(fields[1]), int(fields[4]))
        for experiment, lines in beds
        for fields in lines
    ]
    assert written == [
        (row.experiment, row.contig, row.site_start, row.n_reads)
        for row in sorted(run.rows)
        if row.kind == kind
    ]


def test_fusions_and_gap_candidates_are_written(made_up):
    fusions = made_up.run(junctions.fusion_report)
    lines = grouped(
        (row[:1], "\t".join(map(str, row[1:]))) for row in sorted(fusions.rows)
    )
    assert lines and read_lines_by_partition(fusions.output / "fusions.out") == lines
    gaps = made_up.run(junctions.segment_gap_candidates)
    assert len(list(gaps.output.glob("kind=*"))) == 4
    assert_same_rows(
        read_table_rows(gaps.output, *gaps.columns),
        [row for row in gaps.rows if row.kind != "contiguous"],
    )


def test_invalid_sites_are_quarantined(made_up):
    invalid = read_table_rows(
        made_up.run(junctions.junction_database).output / "invalid", "reason"
    )
    assert [(len(invalid),)] == made_up.sql(
        f"WITH {SITES_CTE} SELECT (SELECT count(*) FROM known_sites) - count(*) FROM sites"
    )


def test_annotation_junctions_are_written_as_a_junction_list(made_up):
    run = made_up.run(junctions.annotation_junctions)
    assert read_text_lines(run.output) == [
        f"{contig}\t{start - 1}\t{end}\t{strand}"
        for contig, start, end, strand, *_ in sorted(run.rows)
    ]


def test_depth_track_is_sorted_by_position(made_up):
    run = made_up.run(coverage.depth_track)
    assert read_text_lines(run.output) == [
        "\t".join(map(str, row)) for row in sorted(run.rows)
    ]


@pytest.mark.parametrize(
    ("query", "folder"),
    [
        (expression.quantify_gene_fpkm, "."),
        (mapping.rna_expression_analysis, "expression"),
    ],
)
def test_fpkm_tables_round_trip(spark, made_up, query, folder):
    run = made_up.run(query)
    parsed_df = parse_fpkm(read_fpkm_lines(spark, str(run.output / folder)))
    expected = [(row.experiment, row.gene_id, row.fpkm, None) for row in run.rows]
    assert_same_rows(
        parsed_df.select("experiment", "tracking_id", "fpkm", "reason"), expected
    )


def test_coverage_matrix_rows_match_gene_list_order(made_up):
    run = made_up.run(expression.gene_coverage_matrix)
    genes = [line.split("\t")[0] for line in read_text_lines(run.output / "genes.txt")]
    lines = [
        " ".join(str(row.coverage) for row in sorted(run.rows) if row.gene_id == gene)
        for gene in genes
    ]
    assert genes and read_text_lines(run.output / "matrix.txt") == lines


def test_coverage_vs_fpkm_points_are_written_in_gene_order(made_up):
    run = made_up.run(comparison.coverage_vs_fpkm)
    tables = sorted(read_fields_by_experiment(run.output / "points").items())
    written = [
        (experiment, int(fields[1]), float(fields[4]))
        for experiment, lines in tables
        for fields in lines
    ]
    assert written == [
        (row.experiment, row.range_start, row.fpkm) for row in sorted(run.rows)
    ]
