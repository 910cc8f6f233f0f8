"""Tests for aligner options, exhaustive alignment on every join path, and searches with no exact expected output."""

import random
import re
from collections import defaultdict
from itertools import accumulate, combinations, pairwise, product

import pytest

from readspark.config import CoverageSearch, Splicing
from readspark.operators.assembly import assemble_transcripts
from readspark.operators.genome import tile_genome
from readspark.operators.microexons import find_microexons
from readspark.operators.placement import find_best_placements, mappable, place
from readspark.operators.seed_design import (
    select_cheapest_families,
    get_lossless_families,
    get_seed_windows,
)
from readspark.operators.seeds import find_candidate_classes, find_candidate_windows
from readspark.operators.segments import chain_segments
from readspark.queries import coverage, mapping
from readspark.queries.common_sql import EXONS_CTE, HITS_CTE
from readspark.session import BROADCAST_BYTES_KEY, overridden
from readspark.sources.tables import SCHEMAS
from tests.brute_force import positions_to_cigar, reverse_complement
from tests.comparing import assert_same_rows
from tests.made_up_lab import SyntheticLab, write_tables


@pytest.mark.parametrize("window", [8, 16, 20, 25, 32, 45])
@pytest.mark.parametrize("mismatches", [1, 2, 3])
def test_seed_families_are_lossless(window, mismatches):
    for family in get_lossless_families(window, mismatches):
        seed_positions = [
            {offset + i for i in range(32) if mask >> 2 * (31 - i) & 1}
            for offset, mask in family.seeds
        ]
        assert all(
            len(positions) == family.weight and max(positions) < window
            for positions in seed_positions
        )
        for mismatch_positions in combinations(range(window), mismatches):
            assert any(
                positions.isdisjoint(mismatch_positions) for positions in seed_positions
            )


def test_seed_weights_scale_to_large_genome():
    windows = get_seed_windows(20, 2, 3 * 10**9)
    families = select_cheapest_families(
        {window: 10**12 // window for window in windows}, 2, 3 * 10**9
    )
    assert {window: family.weight for window, family in families.items()} == {
        20: 12,
        25: 15,
        32: 16,
        51: 17,
        72: 24,
    }


@pytest.mark.parametrize(
    ("mismatches", "broadcast_bytes"), [(0, 10**8), (3, 0), (2, 100_000)]
)
def test_placement_is_exhaustive_on_every_join_path(
    spark, made_up, mismatches, broadcast_bytes
):
    seqs = {
        read[3] for read in made_up.expected.mappable if set(read[3]) <= set("ACGTN")
    }
    expected = [
        (seq.replace("N", "n"), *location, n)
        for seq in seqs
        for n, *location in made_up.expected.genome.places(seq, mismatches)
    ]
    with overridden(spark, {BROADCAST_BYTES_KEY: str(broadcast_bytes)}):
        reads_df = mappable(
            spark.createDataFrame([(seq,) for seq in seqs], "seq string")
        )
        assert_same_rows(
            place(reads_df, tile_genome(made_up.table("genome")), mismatches).drop(
                "score"
            ),
            expected,
        )


def test_shared_poly_a_tail_produces_no_candidates(spark):
    lab = SyntheticLab(seed=3)
    genome_rows = [("a", 0, "A" * 5000), ("t", 0, "T" * 5000), ("n", 0, "N" * 5000)]
    seqs = [
        (lab.letters(12, "CG") + "A" * tail_length,) for tail_length in (24, 63, 89)
    ]
    reads_df = mappable(spark.createDataFrame(seqs, "seq string"))
    tiles = tile_genome(spark.createDataFrame(genome_rows, SCHEMAS["genome"]))
    assert find_candidate_classes(reads_df, tiles, 2, 20).matches.isEmpty()


def test_candidates_per_read_are_capped_in_repeats(spark):
    lab = SyntheticLab(seed=6)
    repeat = lab.letters(100)

    def make_inputs(n: int):
        genome_rows = [
            ("c", 200 * copy, repeat + lab.letters(100)) for copy in range(n)
        ] + [("a", 0, "A" * 40 * n)]
        seqs = [
            (lab.mutate(source[lab.random.randrange(40) :][:60], 1),)
            for source in [repeat] * n + ["A" * 100] * 9
        ]
        reads_df = (
            mappable(spark.createDataFrame(seqs, "seq string"))
            .select("letters")
            .distinct()
        )
        return reads_df, tile_genome(
            spark.createDataFrame(genome_rows, SCHEMAS["genome"])
        )

    small_inputs = make_inputs(100)
    large_inputs = make_inputs(400)
    candidate_counts = [
        find_candidate_windows(*inputs, 2, 20, 21)
        .selectExpr("sum(size(places))")
        .first()[0]
        for inputs in (small_inputs, large_inputs)
    ]
    assert (
        candidate_counts[1] < 4.5 * candidate_counts[0]
        and candidate_counts[1] == 21 * large_inputs[0].count()
    )
    best_hits_df = (
        find_best_placements(*large_inputs, 2, 20)
        .rows.filter("contig = 'c'")
        .selectExpr("hit_rank", "hit_start div 200", "crowded")
    )
    assert_same_rows(
        best_hits_df.distinct(), [(copy + 1, copy, True) for copy in range(20)]
    )


def test_multimapped_segment_chaining_scales_with_output_size(spark):
    def make_hits(read_no: int, n_mapped_segs: int, n_segs: int) -> list[tuple]:
        segment_starts = [
            (seg, 10_000 * seg + copy)
            for seg in range(n_mapped_segs)
            for copy in range(40)
        ]
        return [
            (1, "segment", read_no, 1, 0, seg, n_segs, "c", start, 25, "+", 0)
            for seg, start in segment_starts
        ]

    rows = [
        (hit_id, *hit)
        for hit_id, hit in enumerate(
            make_hits(1, 5, 6) + make_hits(2, 19, 20) + make_hits(3, 3, 3)
        )
    ]
    chains_df = chain_segments(spark.createDataFrame(rows, SCHEMAS["mapper_hits"]))
    with_partition_id_df = chains_df.selectExpr("*", "spark_partition_id() AS task")
    totals_df = with_partition_id_df.selectExpr(
        "min(read_no)",
        "count(*)",
        "count(DISTINCT hit_ids)",
        "count(DISTINCT task) > 3",
    )
    assert tuple(totals_df.first()) == (3, 40**3, 40**3, True)


def test_finds_simulated_microexons_on_both_strands(spark):
    lab = SyntheticLab(seed=7)
    genome_rows = []
    reads = []
    expected = []
    for exon_length, intron_length in (
        (3, 300),
        (4, 1000),
        (5, 2000),
        (6, 6000),
        (6, 300),
        (11, 300),
        (24, 300),
    ):
        first_exon = lab.letters(59) + "C"
        microexon = "T" + lab.letters(exon_length - 2) + "A"
        last_exon = "C" + lab.letters(59)
        gene = f"{first_exon}GT{lab.letters(intron_length - 4)}AG{microexon}GT{lab.letters(intron_length - 4)}AG{last_exon}"
        strand, bases = (
            ("-", reverse_complement(gene)) if exon_length % 2 else ("+", gene)
        )
        genome_rows.append((contig := f"c{exon_length}-{intron_length}", 1000, bases))
        read = first_exon[-25:] + microexon + last_exon[:30]
        reads += [
            (1, read),
            (1, read),
            (1, reverse_complement(read)),
            (1, first_exon[-40:] + last_exon[:40]),
        ]
        start = 1060 + intron_length
        end = 1060 + intron_length + exon_length
        expected.append(
            (
                1,
                contig,
                start,
                end,
                strand,
                1060,
                end + intron_length,
                bases[start - 1000 : end - 1000],
                3,
                3,
            )
        )
    reads_df = mappable(spark.createDataFrame(reads, "experiment bigint, seq string"))
    microexons_df = find_microexons(
        reads_df, tile_genome(spark.createDataFrame(genome_rows, SCHEMAS["genome"]))
    )
    assert_same_rows(
        microexons_df,
        [(*exon, (exon[6] - exon[5]) / 4 ** (len(exon[7]) + 4)) for exon in expected],
    )


def test_finds_microexon_with_mismatch_or_short_flank(spark):
    lab = SyntheticLab(seed=8)
    first_exon = lab.letters(59) + "C"
    microexon = lab.letters(10) + "A" + lab.letters(9)
    last_exon = "C" + lab.letters(59)
    gene = f"{first_exon}GT{lab.letters(296)}AG{microexon}GT{lab.letters(296)}AG{last_exon}"
    seqs = [
        first_exon[-25:] + microexon[:10] + "C" + microexon[11:] + last_exon[:25],
        first_exon[-15:] + microexon + last_exon[:30],
        reverse_complement(first_exon[-30:] + microexon + last_exon[:8]),
        "NN" + first_exon[-23:] + microexon + last_exon[:12],
    ]
    reads_df = mappable(
        spark.createDataFrame(list(enumerate(seqs)), "experiment bigint, seq string")
    )
    microexons_df = find_microexons(
        reads_df,
        tile_genome(spark.createDataFrame([("c", 0, gene)], SCHEMAS["genome"])),
    )
    expected = [
        (experiment, "c", 360, 380, "+", 60, 680, microexon, 1, 1)
        for experiment in range(4)
    ]
    assert_same_rows(microexons_df.drop("chance"), expected)


def test_coverage_search_finds_skipped_exon(spark, tmp_path):
    lab = SyntheticLab(seed=12)
    exons = ["C" + lab.letters(98) + "C" for _ in range(3)]
    genome = (
        f"{exons[0]}GT{lab.letters(196)}AG{exons[1]}GT{lab.letters(196)}AG{exons[2]}"
    )
    seqs = [exon[5:95] for exon in exons] + [
        exons[a][-18:] + exons[b][:18] for a, b in combinations(range(3), 2)
    ]
    reads = [(i, 1, 1, f"r{i}", None, seq, None, None) for i, seq in enumerate(seqs)]
    junctions_df = mapping.coverage_search_junctions(
        spark,
        write_tables(tmp_path, {"genome": [("c", 0, genome)], "seq_reads": reads}),
    )
    assert_same_rows(
        junctions_df.select("intron_start", "intron_end"),
        [(100, 300), (100, 600), (400, 600)],
    )


def test_assembles_and_quantifies_simulated_isoforms(spark):
    isoforms = {
        ((100, 300), (500, 600), (900, 1000), (1400, 1500), (1800, 2000)): 900,
        ((100, 300), (500, 600), (1400, 1500), (1800, 2000)): 300,
        ((5000, 5400),): 200,
        ((10_100, 10_400), (10_700, 11_000)): 500,
        ((10_100, 11_000),): 750,
        ((20_100, 20_300), (20_600, 20_800), (21_200, 21_500)): 500,
        ((20_100, 20_300), (20_600, 21_000)): 500,
    }
    rng, rows = random.Random(1), []
    for exons, n_reads in isoforms.items():
        positions = [position for exon in exons for position in range(*exon)]
        for offset in [
            0,
            len(positions) - 70,
            *(rng.randrange(len(positions) - 70) for _ in range(n_reads - 2)),
        ]:
            alignment = (
                "c",
                positions[offset] + 1,
                9,
                positions_to_cigar(positions[offset : offset + 70]),
            )
            rows.append(
                (
                    len(rows),
                    1,
                    f"r{len(rows)}",
                    0,
                    *alignment,
                    "*",
                    0,
                    0,
                    "*",
                    "*",
                    ["XS:A:+"],
                    None,
                )
            )
    transcripts = assemble_transcripts(
        spark.createDataFrame(rows, SCHEMAS["alignments"])
    ).collect()
    estimates = {
        tuple(zip(row.exon_starts, row.exon_ends)): row.est_fragments
        for row in transcripts
    }
    assert estimates == pytest.approx(isoforms, rel=0.2)
    assert {row.unexplained_fragments for row in transcripts} == {0}


def test_mate_pairs_phase_skipped_exons_into_exact_isoforms(spark):
    """The exon between the two cassette exons is longer than a read, and all junctions carry the same flow."""
    exons = [(0, 300), (500, 540), (800, 900), (1200, 1240), (1500, 1800)]
    isoform_specs = [
        (1000, [0, 1, 2, 3, 4]),
        (1000, [0, 2, 4]),
        (9000, [0, 1, 2, 4]),
        (9000, [0, 2, 3, 4]),
    ]
    isoforms = [
        tuple(
            (gene_start + exons[i][0], gene_start + exons[i][1]) for i in exon_indices
        )
        for gene_start, exon_indices in isoform_specs
    ]
    rows = []
    for isoform in isoforms:
        positions = [position for exon in isoform for position in range(*exon)]
        for start, (flag, offset) in product(
            range(len(positions) - 199), ((65, 0), (145, 150))
        ):
            read_positions = positions[start + offset :][:50]
            alignment = (
                "c",
                read_positions[0] + 1,
                9,
                positions_to_cigar(read_positions),
            )
            rows.append(
                (
                    len(rows),
                    1,
                    f"f{len(rows) // 2}",
                    flag,
                    *alignment,
                    "*",
                    0,
                    0,
                    "*",
                    "*",
                    ["XS:A:+"],
                    None,
                )
            )
    transcripts = assemble_transcripts(
        spark.createDataFrame(rows, SCHEMAS["alignments"])
    ).collect()
    assert sorted(
        tuple(zip(row.exon_starts, row.exon_ends)) for row in transcripts
    ) == sorted(isoforms)


def test_assembly_recalls_annotated_exons_with_read_support(sample):
    """An internal exon is supported if an experiment's reads span both flanking introns and cover all its bases."""
    supported_exons = sample.sql(f"""WITH {HITS_CTE}, {EXONS_CTE},
        inner_exons AS (
            SELECT DISTINCT a.contig, a.intron_start AS before, a.intron_end AS s, b.intron_start AS e,
                b.intron_end AS after
            FROM annotated a
            ASOF JOIN annotated b ON a.transcript_id = b.transcript_id AND a.intron_end < b.intron_start),
        crossed AS (SELECT DISTINCT experiment, contig, s, e FROM introns WHERE NOT secondary),
        covered AS (SELECT DISTINCT experiment, contig, unnest(range(s, e)) AS p FROM blocks WHERE NOT secondary)
        SELECT l.experiment, x.contig, x.before, x.s, x.e, x.after FROM inner_exons x
        JOIN crossed l ON (l.contig, l.s, l.e) = (x.contig, x.before, x.s)
        JOIN crossed r ON (r.experiment, r.contig, r.s, r.e) = (l.experiment, x.contig, x.e, x.after)
        JOIN covered c ON (c.experiment, c.contig) = (l.experiment, x.contig) AND p >= x.s AND p < x.e
        GROUP BY 1, 2, 3, 4, 5, 6 HAVING count(*) = x.e - x.s""")
    assembled = {
        (row.experiment, row.contig, *first, *second)
        for row in sample.run(coverage.assemble_transcripts).rows
        for first, second in pairwise(zip(row.exon_ends, row.exon_starts[1:]))
    }
    assert len(assembled & set(supported_exons)) >= 0.9 * len(supported_exons) > 50


def test_assembled_intron_chains_match_held_out_annotation(sample):
    """Only introns within annotated genes can be evaluated, since some expressed genes are not annotated."""
    genes = sample.sql(
        f"WITH {EXONS_CTE} SELECT contig, min(s), max(e) FROM exons GROUP BY contig, gene_id"
    )
    chains = sample.sql(
        f"""WITH {EXONS_CTE} SELECT contig, list((intron_start, intron_end) ORDER BY intron_start)
        FROM annotated GROUP BY transcript_id, contig"""
    )
    annotated = {
        (contig, *pair) for contig, chain in chains for pair in pairwise(chain)
    }
    assembled = [
        (row.contig, first, second)
        for row in sample.run(coverage.assemble_transcripts).rows
        for first, second in pairwise(zip(row.exon_ends, row.exon_starts[1:]))
        if any(
            contig == row.contig and start <= first[0] and second[1] <= end
            for contig, start, end in genes
        )
    ]
    assert len(assembled) > 100
    assert sum(pair in annotated for pair in assembled) > 0.85 * len(assembled)


def test_coverage_junctions_match_held_out_annotation(sample):
    genes = sample.sql(
        f"WITH {EXONS_CTE} SELECT contig, min(s), max(e) FROM exons GROUP BY contig, gene_id"
    )
    annotated = set(
        sample.sql(
            f"WITH {EXONS_CTE} SELECT contig, intron_start, intron_end, strand FROM annotated"
        )
    )
    rows = sample.run(mapping.coverage_search_junctions).rows
    genic_introns = [
        row[1:5]
        for row in rows
        if any(
            c == row.contig and s <= row.intron_start < row.intron_end <= e
            for c, s, e in genes
        )
    ]
    assert (
        sum(intron in annotated for intron in genic_introns)
        > 0.85 * len(genic_introns)
        > 20
    )
    assert {row[:5] for row in rows} - set(sample.expected.discovered)


def test_coverage_junctions_recall_annotated_introns_between_covered_exons(sample):
    """Detectable introns are canonical, within max_intron, spanned by a read, and have ungapped reads on both exons."""
    junctions = sample.run(mapping.coverage_search_junctions).rows
    ungapped_blocks, spanned_introns = defaultdict(list), set()
    for hit in sample.run(mapping.spliced_alignment).rows:
        boundaries = list(
            accumulate(map(int, re.findall("[0-9]+", hit.cigar)), initial=hit.hit_start)
        )
        spanned_introns |= {
            (hit.experiment, hit.contig, *intron)
            for intron in zip(boundaries[1::2], boundaries[2::2])
        }
        if len(boundaries) == 2:
            ungapped_blocks[hit.experiment, hit.contig].append(boundaries)
    flanked_introns = sample.sql(
        f"""WITH {EXONS_CTE} SELECT DISTINCT a.contig, l.s, a.intron_start, a.intron_end, r.e FROM annotated a
        JOIN exons l ON l.transcript_id = a.transcript_id AND l.e = a.intron_start
        JOIN exons r ON r.transcript_id = a.transcript_id AND r.s = a.intron_end
        WHERE a.intron_end - a.intron_start <= {CoverageSearch.max_intron}"""
    )

    def get_dinucleotide(contig: str, position: int) -> str:
        regions = [
            (start, bases)
            for name, start, bases in sample.expected.genome.stretches
            if name == contig
        ]
        return "".join(
            bases[position - start :][:2]
            for start, bases in regions
            if start <= position
        )

    detectable_introns = {
        (experiment, contig, start, end)
        for contig, left_exon_start, start, end, right_exon_end in flanked_introns
        if get_dinucleotide(contig, start) + get_dinucleotide(contig, end - 2)
        in ("GTAG", "CTAC")
        for (experiment, block_contig), blocks in ungapped_blocks.items()
        if block_contig == contig
        and (experiment, contig, start, end) in spanned_introns
        if all(
            any(s < high and e > low for s, e in blocks)
            for low, high in ((left_exon_start, start), (end, right_exon_end))
        )
    }
    assert (
        len(detectable_introns & {row[:4] for row in junctions})
        >= 0.9 * len(detectable_introns)
        > 20
    )


def test_finds_simulated_indels_from_both_strands(spark, tmp_path):
    lab = SyntheticLab(seed=4)
    left = lab.letters(99) + "A"
    middle = "G" + lab.letters(96) + "A"
    right = "G" + lab.letters(99)
    with_deletion = left[-30:] + middle[:30]
    with_insertion = middle[-20:] + "T" + right[:40]
    seqs = [
        with_deletion,
        reverse_complement(with_deletion),
        reverse_complement(with_insertion),
        left,
    ]
    reads = [(i, 1, 1, f"r{i}", None, seq, None, None) for i, seq in enumerate(seqs)]
    tables_dir = write_tables(
        tmp_path, {"genome": [("c", 0, f"{left}CT{middle}{right}")], "seq_reads": reads}
    )
    expected = [
        (1, "deletion", "c", 100, 2, "", 2),
        (1, "insertion", "c", 200, 1, "T", 1),
    ]
    assert_same_rows(mapping.discover_indels(spark, tables_dir), expected)


def test_microexons_match_held_out_annotation(sample):
    """Measure recall on short exons spanned by a read, and precision on high-confidence calls in annotated genes."""
    genes = sample.sql(
        f"WITH {EXONS_CTE} SELECT contig, min(s), max(e) FROM exons GROUP BY contig, gene_id"
    )
    annotated = set(
        sample.sql(f"WITH {EXONS_CTE} SELECT contig, s, e FROM exons WHERE e - s < 25")
    )
    spanned_exons = set()
    for row in sample.run(mapping.spliced_alignment).rows:
        boundaries = list(
            accumulate(map(int, re.findall("[0-9]+", row.cigar)), initial=row.hit_start)
        )
        spanned_exons |= annotated & {
            (row.contig, *block) for block in zip(boundaries[2:-2:2], boundaries[3::2])
        }
    rows = sample.run(mapping.microexon_search).rows
    confident_calls = {
        row[1:4] for row in rows if row.n_unique_reads and row.chance <= 0.01
    }
    genic_calls = {
        exon
        for exon in confident_calls
        if any(c == exon[0] and s <= exon[1] < e for c, s, e in genes)
    }
    assert (
        len({row[1:4] for row in rows} & spanned_exons) >= 0.9 * len(spanned_exons) > 0
    )
    assert len(genic_calls & annotated) >= 0.8 * len(genic_calls)
