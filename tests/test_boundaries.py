"""Boundary-value tests with hand-computed expected results. All input rows are synthetic."""

from datetime import UTC, datetime

import pytest

from readspark.queries import hits, junctions, mapping, reads
from tests.brute_force import reverse_complement
from tests.comparing import assert_same_rows
from tests.made_up_lab import SyntheticLab, write_tables

NOW = datetime(2024, 3, 5, tzinfo=UTC)


def make_read_rows(seqs) -> list[tuple]:
    return [
        (read_id, 1, 1, f"r{read_id}", None, seq, None, NOW)
        for read_id, seq in enumerate(seqs)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, tables))


def test_read_filter_thresholds(run):
    expected_reasons = {
        "ACGT" * 4: None,
        "ACG" * 5: "short",
        "NN" + "ACG" * 6: None,
        "NNN" + "ACG" * 6: "garbage",
        "CGCG" + "A" * 16: "poly_a",
        "CGCGC" + "T" * 15: None,
        "A" + "G" * 18 + "C": "low_complexity",
        "AT" + "G" * 17 + "C": None,
    }
    prepared_df = run(reads.prepare_reads, seq_reads=make_read_rows(expected_reasons))
    assert_same_rows(
        prepared_df.select("read_id", "reason"), enumerate(expected_reasons.values())
    )


def test_indel_and_intron_gap_thresholds(run):
    expected_cigars = {
        -4: None,
        -3: "25M3I22M",
        0: "50M",
        3: "25M3D25M",
        4: None,
        49: None,
        50: "25M50N25M",
    }
    expected_cigars |= {500_000: "25M500000N25M", 500_001: None}
    segment_hits = [
        (gap, seg, 100 + seg * (25 + gap)) for gap in expected_cigars for seg in (0, 1)
    ]
    rows = [
        (i, 1, "segment", gap, 1, 0, seg, 2, "c", start, 25, "+", 1)
        for i, (gap, seg, start) in enumerate(segment_hits)
    ]
    chains_df = run(junctions.chain_segment_hits, mapper_hits=rows).select(
        "read_no", "cigar", "mismatches"
    )
    assert_same_rows(
        chains_df, [(gap, cigar, 2) for gap, cigar in expected_cigars.items() if cigar]
    )


def test_mate_concordance_thresholds(run):
    expected_classes = {
        -11: "discordant",
        -10: "concordant",
        110: "concordant",
        111: "discordant",
    }
    mates = [
        (f"{gap}", flag, "c", pos)
        for gap in expected_classes
        for flag, pos in ((64, 1), (128 + 16, 31 + gap))
    ]
    rows = [
        (i, 1, *mate, 9, "30M", "*", 0, 0, "*", "*", None, NOW)
        for i, mate in enumerate(mates)
    ]
    assert_same_rows(
        run(hits.pair_mates, alignments=rows).select("inner_dist", "pair_class"),
        expected_classes.items(),
    )


def test_fusion_distance_and_anchor_thresholds(run):
    lab = SyntheticLab(seed=13)
    source, near_partner, far_partner = ("C" + lab.letters(38) + "C" for _ in range(3))
    genome = [
        ("c", 10_000_000, source),
        ("c", 1, near_partner),
        ("c", 20_000_039, far_partner),
    ]
    fusion_seqs = [
        source[-20:] + far_partner,
        reverse_complement(source + far_partner[:20]),
        source[-19:] + far_partner,
    ]
    fusion_seqs += [
        source + reverse_complement(near_partner),
        source[5:] + reverse_complement(near_partner),
    ]
    fusions_df = run(
        mapping.discover_fusions, genome=genome, tumor_reads=make_read_rows(fusion_seqs)
    )
    assert_same_rows(
        fusions_df, [(1, "c", 10_000_039, "left", "c", 20_000_039, "right", 2, 2)]
    )
