"""Tests for scored alignment, paired-end fusions, closure search, region lookups and color-space decoding.

All reads are synthetic.
"""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readspark.cli import main
from readspark.config import ClosureSearch, FusionPairs, Scoring
from readspark.errors import InputError
from readspark.functions import sam
from readspark.operators.color_decoding import decode_min_cost_bases
from readspark.plans import mapping, regions, sorting
from readspark.queries import mapping as queries
from readspark.sources.lines import read_lines
from readspark.sources.tables import load
from tests.brute_force import CALLED_BASES, reverse_complement
from tests.comparing import assert_same_rows
from tests.expected_searches import ExpectedSearches, decoding_cost, walks
from tests.labs import read_table_rows, read_text_lines
from tests.made_up_lab import SyntheticLab, write_tables

GAP_PARTS = st.sampled_from(["GT", "AG", "C", "xx"])


def sam_rows(folder) -> list[list[str]]:
    lines = [
        line
        for partition_dir in folder.glob("experiment=*")
        for line in read_text_lines(partition_dir)
    ]
    return [line.split("\t") for line in lines if not line.startswith("@")]


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_scored_hits_are_written_with_mapping_quality(made_up):
    folders = {
        queries.map_reads_with_qualities: "hits",
        queries.gapped_spliced_alignment: "accepted_hits",
    }
    for query, folder in folders.items():
        result = made_up.run(query)
        written = [
            (row[2], int(row[3]) - 1, row[5], row[11], row[13])
            for row in sam_rows(result.output / folder)
        ]
        expected = [
            (r.contig, r.hit_start, r.cigar, f"AS:i:{r.score}", f"NM:i:{r.edit_dist}")
            for r in result.rows
        ]
        assert_same_rows(written, expected)
        assert (
            {0, 3, 60}
            < {int(row[4]) for row in sam_rows(result.output / folder)}
            <= set(range(61))
        )
    result = made_up.run(queries.map_reads_with_qualities)
    unmapped = {read[0] for read in made_up.expected.reads if read[4]} - {
        row.read_id for row in result.rows
    }
    assert_same_rows(
        read_table_rows(result.output / "unmapped", "read_id"),
        [(read_id,) for read_id in unmapped],
    )


@pytest.mark.usefixtures("spark")
def test_rejects_pseudogene_hit_and_finds_novel_indel_across_mate_inferred_intron(
    tmp_path,
):
    lab = SyntheticLab(seed=14)
    exon1 = lab.letters(168) + "ACGT" + lab.letters(27) + "C"
    exon2 = "C" + lab.letters(199)
    pseudogene = exon1[-20:-3] + reverse_complement(exon1[-3]) + exon1[-2:] + exon2[:20]
    (tmp_path / "genome.fa").write_text(
        f">c\n{exon1}GT{lab.letters(396)}AG{exon2}\n>p\n{pseudogene}\n"
    )
    seqs = [
        exon1[140:176],
        exon1[-20:] + exon2[:20],
        exon1[-42:-31] + exon1[-30:] + exon2[:12],
    ]
    (tmp_path / "1.fa").write_text(
        "".join(f">r{i}\n{seq}\n" for i, seq in enumerate(seqs))
    )
    (tmp_path / "2.fa").write_text(f">r0\n{reverse_complement(exon2[26:62])}\n")
    args = (
        tmp_path / "genome.fa",
        tmp_path / "1.fa",
        tmp_path / "out",
        "--mates",
        tmp_path / "2.fa",
    )
    assert (
        run(
            "align",
            *args,
            "--by-score",
            "--scoring-realign-edits",
            1,
            "--closure-search",
        )
        == 0
    )
    cigars = sorted(
        (row[2], row[5]) for row in sam_rows(tmp_path / "out" / "accepted_hits")
    )
    assert cigars == [
        ("c", "11M1D30M400N12M"),
        ("c", "20M400N20M"),
        ("c", "36M"),
        ("c", "36M"),
    ]
    assert read_text_lines(tmp_path / "out" / "deletions.bed" / "experiment=1") == [
        "c\t169\t170\t-\t1"
    ]


def test_counts_pairs_spanning_breakpoint_and_drops_weaker_nearby_fusions(
    spark, tmp_path
):
    lab = SyntheticLab(seed=15)
    seq_x, seq_y = (lab.letters(900) for _ in range(2))
    seq_x = seq_x[:394] + "A" * 12 + seq_x[406:]
    seq_y = seq_y[:294] + "C" * 12 + seq_y[306:]
    fused = seq_x[:400] + seq_y[300:]
    nearby = seq_x[:403] + seq_y[303:]
    inverted = seq_x[:400] + reverse_complement(seq_y[:300])
    reads = [(1, f"split{i}", fused[370 + i :][:60]) for i in range(3)] + [
        (1, "lone", inverted[370:430])
    ]
    reads += [(1, f"beside{i}", nearby[370 + i :][:60]) for i in range(2)]
    # The last fragment's inner mate distance exceeds the library's maximum by one base.
    fragments = (
        (fused, 390, 420),
        (inverted, 400, 400),
        (fused, 340, 450),
        (fused, 340, 451),
    )
    for name, (source, end, start) in enumerate(fragments):
        reads += [
            (2, f"{name}/2", source[end - 36 : end]),
            (1, f"{name}/1", reverse_complement(source[start:][:36])),
        ]
    rows = [
        (read_id, 1, mate, name, None, seq, None, None)
        for read_id, (mate, name, seq) in enumerate(reads)
    ]
    tables = write_tables(
        tmp_path,
        {"genome": [("x", 0, seq_x), ("y", 0, seq_y)], "tumor_reads": rows + rows[:3]},
    )

    expected = [
        (1, "x", 399, "left", "y", 299, "left", 1, 1, 2),
        (1, "x", 399, "left", "y", 300, "right", 3, 2, 5),
    ]
    assert sorted(ExpectedSearches(tables).resolve_fusions()) == expected
    assert (
        run(
            "resolve-fusions",
            tmp_path / "genome.parquet",
            tmp_path / "tumor_reads.parquet",
            tmp_path / "out",
        )
        == 0
    )
    assert read_text_lines(tmp_path / "out/fusions.out/experiment=1") == [
        "\t".join(map(str, row[1:])) for row in expected
    ]
    input_dfs = [
        load(spark, tables, name) for name in ("tumor_reads", "genome", "experiments")
    ]
    unresolved_df = mapping.resolve_fusions(
        *input_dfs, str(tmp_path / "all"), pairing=FusionPairs(resolve_rivals=False)
    )
    assert_same_rows(
        unresolved_df, [*expected, (1, "x", 402, "left", "y", 303, "right", 2, 2, 4)]
    )


def test_region_lookup_reads_only_overlapping_partitions(spark, tmp_path):
    placements = [
        (1, "10M5000N10M"),
        *((pos, "30M") for pos in range(100, 9000, 100)),
        (4000, "*"),
    ]
    rows = [
        (f"r{pos}", 0, "c", pos, 0, cigar, "*", 0, 0, "*", "*")
        for pos, cigar in placements
    ]
    alignments_df = spark.createDataFrame(rows, sam.FIELDS).selectExpr(
        "*", "array() AS tags"
    )
    header_df = spark.createDataFrame([(1, "@SQ\tSN:c")], ["line_no", "line"])
    store_dir = tmp_path / "store"
    sorting.sort_into_bins(alignments_df, header_df, str(tmp_path / "bins"), 2000, 2)
    assert run("extract", tmp_path / "bins", store_dir, "--part-lines", 5) == 0
    numbered_lines = list(enumerate(read_text_lines(store_dir), 1))
    assert_same_rows(regions.read_ordered_lines(spark, str(store_dir)), numbered_lines)
    assert_same_rows(read_lines(spark, str(store_dir)).drop("path"), numbered_lines)

    # Corrupt the part files that should be pruned, so that reading any of them fails checksum validation.
    corrupt_parts = [
        part
        for part in store_dir.glob("part=*/part-*")
        if not {"r1", "r4000"} & set(part.read_text().split())
    ]
    for part in corrupt_parts:
        part.write_text("spoiled\t0\tc\t4000\t0\t90M\n")
    (tmp_path / "regions.bed").write_text(
        "# made up\nc\t4028\t4099\tname\nc\t4028\t4099\nother\t1\t9\n"
    )
    assert (
        len(corrupt_parts) > 15
        and run("fetch", store_dir, tmp_path / "regions.bed", tmp_path / "out") == 0
    )
    assert sorted(
        read_table_rows(tmp_path / "out", "region_start", "hit_no", "pos")
    ) == [(4028, 1, 1), (4028, 2, 4000)]
    with pytest.raises(InputError, match="region index"):
        regions.read_ordered_lines(spark, str(tmp_path / "bins"))


@settings(deadline=None, database=None, max_examples=60)
@given(
    *[
        st.text(alphabet, min_size=n, max_size=n)
        for alphabet, n in (("ACGTN", 5), ("0123.", 4), ("!0?]", 4))
    ]
)
def test_color_decoding_minimizes_cost(genome, colors, qualities):
    decodings = map("".join, product(CALLED_BASES, repeat=5))
    cost, n_changed, bases = min(
        decoding_cost(decoding, genome, colors, qualities) for decoding in decodings
    )
    assert (
        decode_min_cost_bases([genome] * 2, [colors] * 2, [qualities] * 2, 30)
        == [(bases, cost, n_changed)] * 2
    )


@pytest.mark.usefixtures("spark")
def test_corrects_miscalled_color_and_preserves_substitution(made_up, tmp_path):
    result = made_up.run(queries.decode_color_hits)
    sequences = [
        row[9] for row in sam_rows(result.output / "alignment" / "accepted_hits")
    ]
    assert sorted(sequences) == sorted(row.bases for row in result.rows)

    def encode_colors(bases: str) -> str:
        return "".join(
            str(CALLED_BASES.index(a) ^ CALLED_BASES.index(b))
            for a, b in zip("T" + bases, bases)
        )

    genome = SyntheticLab(seed=16).letters(200)
    ref = genome[50:90]
    variant = genome[50:70] + reverse_complement(genome[70]) + genome[71:90]
    reads = [
        encode_colors(ref)[:9]
        + str(int(encode_colors(ref)[9]) ^ 1)
        + encode_colors(ref)[10:],
        encode_colors(reverse_complement(variant)),
    ]
    (tmp_path / "genome.fa").write_text(f">c\n{genome}\n")
    (tmp_path / "reads.fq").write_text(
        "".join(f"@r\nT{colors}\n+\n{'5' * 40}\n" for colors in reads)
    )
    assert (
        run(
            "align-colors",
            tmp_path / "genome.fa",
            tmp_path / "reads.fq",
            tmp_path / "out",
            "--keep-colors",
        )
        == 0
    )
    decoded = read_table_rows(
        tmp_path / "out" / "hits", "read_no", "bases", "cost", "n_substitutions"
    )
    assert sorted(decoded) == [(1, ref, 20, 0), (2, variant, 30, 1)]
    written = {row[9] for row in sam_rows(tmp_path / "out" / "accepted_hits")}
    assert written == {ref[0] + reads[0][1:], ref[0] + encode_colors(variant)[1:]}
