"""Tests for job options, reruns and failure handling."""

from datetime import datetime

import pytest

from readspark import config, files
from readspark.errors import InputError, OptionError, OutputExistsError
from readspark.functions import sam
from readspark.operators import hits, junctions
from readspark.operators.segments import classify_segment_gaps
from readspark.operators.transcripts import build_transcript_models
from readspark.plans import mapping, reports, sorting
from readspark.queries import hits as hit_queries
from readspark.queries.hits_sql import (
    BEST_HITS_PER_READ,
    COMPILE_ACCEPTED_HITS,
    PAIR_MATES,
)
from readspark.queries.junctions_sql import JUNCTION_DATABASE
from readspark.session import overridden
from readspark.sources.sam import dictionary
from readspark.sources.tables import SCHEMAS, empty_table
from tests.comparing import assert_same_rows, collect_rows
from tests.labs import NO_OPTIMIZATION_SETTINGS, read_table_rows, read_text_lines


@pytest.mark.parametrize(
    ("group", "options"),
    [
        (config.Splicing, {"anchor": 3}),
        (config.Splicing, {"anchor_mismatches": 3}),
        (config.Splicing, {"min_intron": 0}),
        (config.Segments, {"length": 9}),
        (config.Segments, {"mismatches": 4}),
        (config.HitLimits, {"mismatches": 3}),
        (config.HitLimits, {"gap_length": 3}),
        (config.GapRules, {"max_deletion": 50}),
        (config.ReadFilter, {"poly_tail_percent": 101}),
        (config.Library, {"quality_scale": "phred42"}),
        (config.Acceptance, {"mixed": False}),
        (config.FusionRules, {"anchor": 5}),
        (config.Scoring, {"deletion_extend": 0}),
        (config.Scoring, {"low_mismatch": 7}),
        (config.Scoring, {"max_edits": -1}),
        (config.Scoring, {"mismatch": "6,2"}),
        (config.Scoring, {"min_score": "X,1"}),
        (config.ClosureSearch, {"min_exon": 0}),
        (config.FusionPairs, {"max_pairs": 0}),
        (config.MinScoreFunction, {"text": "X,1,2"}),
        (config.MinScoreFunction, {"text": "L,1"}),
        (config.MinScoreFunction, {"text": "L,1,two"}),
    ],
)
def test_invalid_options_are_rejected(group, options):
    with pytest.raises(OptionError):
        group(**options)


def test_sorting_requires_positive_bin_size(made_up, tmp_path):
    with pytest.raises(OptionError, match="bin size"):
        sorting.sort_into_bins(
            made_up.table("alignments"),
            made_up.table("sam_header"),
            str(tmp_path / "bins"),
            0,
        )


def test_extract_validates_input_and_output_paths(spark, tmp_path):
    def extract(bins_dir, output_dir=tmp_path / "out"):
        sorting.extract_ordered_sam(spark, str(bins_dir), str(output_dir))

    with pytest.raises(InputError, match="found 0"):
        extract(tmp_path)
    (tmp_path / "header.sam").touch()
    with pytest.raises(InputError, match="must be a folder"):
        extract(tmp_path / "header.sam")
    with pytest.raises(OutputExistsError):
        extract(tmp_path, tmp_path)
    (tmp_path / "header.sam.old").touch()
    with pytest.raises(InputError, match="found 2"):
        extract(tmp_path)


@pytest.mark.parametrize(
    ("keep_unknown", "order"), [(False, [3, 2, 4, 0]), (True, [3, 2, 4, 5, 1, 0])]
)
def test_extract_counts_rows_on_unknown_contigs(spark, tmp_path, keep_unknown, order):
    header = ["@SQ\tSN:b", "@SQ\tSN:a"]
    loci = [("*", 0), ("c", 7), ("b", 10), ("b", 9), ("a", 1), ("c", 2)]
    lines = [f"read\t0\t{contig}\t{pos}\t0" for contig, pos in loci]
    (bins_dir := tmp_path / "bins").mkdir()
    (bins_dir / "header.sam").write_text("\n".join(["@HD\tVN:1.0", *header]))
    (bins_dir / "part-00000-all.txt").write_text("\n".join(lines))
    stats = sorting.extract_ordered_sam(
        spark, str(bins_dir), str(tmp_path / "out"), keep_unknown
    )
    assert stats == sorting.ExtractStats(
        n_header_lines=2, n_rows=len(order), n_unknown_contig=2
    )
    assert read_text_lines(tmp_path / "out") == header + [
        lines[index] for index in order
    ]


@pytest.mark.parametrize(
    ("keep_unknown", "settings"), [(True, {}), (False, NO_OPTIMIZATION_SETTINGS)]
)
def test_extract_concatenates_sorted_bins_without_resorting(
    spark, tmp_path, monkeypatch, keep_unknown, settings
):
    known_contigs = ["z_1", "a %41:/+"]
    unknown_contigs = ["c", "c_0"]
    header = [f"@SQ\tSN:{contig}" for contig in known_contigs]
    positions = [-150, -3, 5, 99, 950, 1001] + [120] * 60
    rows = [
        (f"read{i * 37 % 50}", 0, contig, pos, 0, "*", "*", 0, 0, "ACGT", "IIII")
        for i, pos in enumerate(positions)
        for contig in ["*", *unknown_contigs, *known_contigs]
    ]
    alignments_df = spark.createDataFrame(rows, sam.FIELDS).selectExpr(
        "*", "array() AS tags"
    )
    bins_dir = str(tmp_path / "my bins")
    output_dir = tmp_path / "my text"
    sorting.sort_into_bins(
        alignments_df,
        spark.createDataFrame(enumerate(header), ["line_no", "line"]),
        bins_dir,
        100,
        7,
    )

    monkeypatch.setattr(
        sorting, "arranged", lambda *_: pytest.fail("the rows were sorted again")
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "900", **settings}):
        stats = sorting.extract_ordered_sam(
            spark, bins_dir, str(output_dir), keep_unknown
        )

    contigs = [*known_contigs, *unknown_contigs * keep_unknown, "*"]
    expected = sorted(
        (contigs.index(row[2]), row[3], "\t".join(map(str, row)))
        for row in rows
        if row[2] in contigs
    )
    assert read_text_lines(output_dir) == header + [line for *_, line in expected]
    assert stats == sorting.ExtractStats(
        n_header_lines=2, n_rows=len(expected), n_unknown_contig=2 * len(positions)
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["my bins", "my text"]


def test_upsert_rewrites_only_changed_bins_and_recovers_from_failed_publish(
    spark, tmp_path, monkeypatch
):
    def merge(*rows, bin_size=100):
        records = [
            (
                aln_id,
                1,
                name,
                0,
                "c",
                pos,
                9,
                "5M",
                "*",
                0,
                0,
                "*",
                "*",
                None,
                datetime(2024, 3, day),
            )
            for aln_id, name, pos, day in rows
        ]
        return sorting.upsert_alignments(
            spark.createDataFrame(records, SCHEMAS["alignments"]),
            str(tmp_path),
            bin_size,
        )

    def read_stored_ids():
        return sorted(
            row.aln_id
            for row in sorting.open_alignment_store(spark, str(tmp_path))
            .read()
            .collect()
        )

    def fail_publish(*_):
        raise OSError("stopped")

    assert (
        merge((1, "a", 10, 4), (2, "b", 110, 4), (3, "c", 120, 4), (4, "d", 210, 5))
        == 3
    )
    batch = [(5, "b", 110, 6), (6, "d", 210, 4)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "publish", fail_publish)
        merge(*batch)
    assert read_stored_ids() == [1, 2, 3, 4]

    assert merge(*batch) == 1
    assert merge(*batch) == 0
    assert read_stored_ids() == [1, 3, 4, 5]
    assert read_table_rows(tmp_path / "version=2", "bin", "aln_id") == [(1, 5), (1, 3)]
    assert not (tmp_path / "version=3").exists()
    with pytest.raises(OptionError, match="bin size 100"):
        merge(*batch, bin_size=50)


def test_mapping_rerun_overwrites_only_input_experiments(spark, made_up, tmp_path):
    def run_mapping(*reads):
        rows = [
            (read_id, experiment, 1, "r", None, seq, None, None)
            for read_id, experiment, seq in reads
        ]
        mapping.map_to_genome(
            spark.createDataFrame(rows, SCHEMAS["seq_reads"]),
            made_up.table("genome"),
            str(tmp_path),
        )

    unique_seq = next(
        read[3]
        for read in made_up.expected.mappable
        if len(made_up.expected.genome.places(read[3])) == 1
    )
    run_mapping(
        (1, 1, unique_seq), (2, 1, "N" * 30), (3, 2, unique_seq), (4, 2, "N" * 30)
    )
    run_mapping((5, 1, unique_seq))
    assert read_table_rows(tmp_path / "hits", "experiment", "read_id") == [
        (1, 5),
        (2, 3),
    ]
    assert read_table_rows(tmp_path / "unmapped", "experiment", "read_id") == [(2, 4)]
    run_mapping((6, 1, "ACGT"))
    assert read_table_rows(tmp_path / "hits", "experiment", "read_id") == [(2, 3)]


def test_transcriptome_is_reused_until_annotation_changes(made_up, tmp_path):
    def build(annotation_df):
        n_transcripts = mapping.build_transcriptome(
            annotation_df, made_up.table("genome"), str(tmp_path)
        ).count()
        return n_transcripts, sorted(tmp_path.rglob("part-*"))

    first_build = build(made_up.table("annotation"))
    assert build(made_up.table("annotation").repartition(3)) == first_build
    assert (
        build(made_up.table("annotation").filter("seqname = 'c1'"))[0] < first_build[0]
    )


def test_transcriptome_only_cascade_skips_later_stages(made_up, tmp_path):
    tables = [made_up.table(name) for name in ("seq_reads", "annotation", "genome")]
    routed_df = mapping.mapping_cascade(
        *tables, str(tmp_path / "out"), transcriptome_only=True
    )
    full_cascade_rows = made_up.expected.mapping_cascade()
    assert_same_rows(
        routed_df,
        [
            (*row[:3], "unmapped", 0) if row[3] in ("genome", "segments") else row
            for row in full_cascade_rows
        ],
    )


def test_writes_accepted_hits_as_unsorted_parquet(made_up, tmp_path):
    tables = made_up.table("alignments"), made_up.table("sam_header")
    reports.compile_accepted_hits(
        *tables, str(tmp_path / "out"), file_format="parquet", sort=False
    )
    hits_dir = tmp_path / "out" / "accepted_hits"
    primary_flags = [
        (aln_id, not flag & 256)
        for aln_id, flag in read_table_rows(hits_dir, "aln_id", "flag")
    ]
    assert_same_rows(
        primary_flags,
        made_up.sql(f"SELECT aln_id, is_primary FROM ({COMPILE_ACCEPTED_HITS})"),
    )
    assert read_text_lines(hits_dir / "_header" / "experiment=1")[0].endswith(
        "SO:unsorted"
    )


def test_lower_scores_option_accepts_additional_hits(made_up):
    accepted_df = hits.accepted_hits(
        made_up.table("alignments"), lower_scores=True
    ).select("aln_id", "is_primary")
    assert set(collect_rows(accepted_df)) > set(
        made_up.sql(f"SELECT aln_id, is_primary FROM ({COMPILE_ACCEPTED_HITS})")
    )


def test_suppression_drops_all_hits_of_reads_over_multihit_limit(made_up):
    best_hits_df = hits.select_best_hits(made_up.table("alignments"), suppress=True)
    assert_same_rows(
        best_hits_df, made_up.sql(f"FROM ({BEST_HITS_PER_READ}) WHERE NOT suppressed")
    )


@pytest.mark.parametrize("left_out", ["discordant", "mixed"])
def test_pair_classes_can_be_excluded(spark, made_up, left_out):
    pairs_df = hit_queries.pair_mates(spark, made_up.tables, **{left_out: False})
    assert_same_rows(
        pairs_df, made_up.sql(f"FROM ({PAIR_MATES}) WHERE pair_class <> '{left_out}'")
    )


@pytest.mark.parametrize(
    ("switch", "still_there"),
    [
        ("novel_junctions", "in_known OR in_annotation OR kind <> 'junction'"),
        ("novel_indels", "in_known OR kind = 'junction'"),
        ("annotation_junctions", "in_known OR n_reads > 0"),
    ],
)
def test_site_sources_can_be_disabled(made_up, switch, still_there):
    sources = build_transcript_models(made_up.table("annotation")), made_up.table(
        "known_sites"
    )
    sites_df = junctions.site_database(
        *sources, classify_segment_gaps(made_up.table("mapper_hits")), **{switch: False}
    )
    expected = made_up.sql(
        f"SELECT kind, contig, site_start, site_len FROM ({JUNCTION_DATABASE}) WHERE {still_there}"
    )
    assert_same_rows(sites_df.select(sites_df.columns[:4]), expected)


def test_annotation_without_junctions_logs_warning(spark, tmp_path, caplog):
    reports.list_annotation_junctions(
        empty_table(spark, "annotation"), str(tmp_path / "out")
    )
    assert "gives no junction" in caplog.text
