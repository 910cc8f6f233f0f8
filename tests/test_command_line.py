"""End-to-end CLI tests that run each job from text inputs to results, using a synthetic genome and reads."""

import gzip
import json
import shutil

import pytest

from readspark.cli import main
from readspark.config import MinScoreFunction
from readspark.operators.assembly import assemble_transcripts
from readspark.operators.hits import filter_by_score, extract_hits
from readspark.operators.junctions import compute_junction_support
from readspark.plans.mapping import build_transcriptome
from tests.brute_force import reverse_complement
from tests.labs import read_table_rows, read_text_lines
from tests.made_up_lab import SyntheticLab, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def accepted(output, experiment=1) -> list[str]:
    return sorted(
        read_text_lines(output / "accepted_hits" / f"experiment={experiment}")
    )


@pytest.fixture(scope="module")
def study(tmp_path_factory):
    """Write inputs for a two-exon gene and a single-exon gene. Experiment 2 is missing its mate 2 file."""
    study_dir = tmp_path_factory.mktemp("study")
    lab = SyntheticLab(seed=9)
    genome = f"{lab.letters(300)}GT{lab.letters(196)}AG{lab.letters(900)}"
    (study_dir / "genome.fa").write_text(
        ">c one\n"
        + "\n".join(genome[pos : pos + 60] for pos in range(0, len(genome), 60))
    )
    exons = [("a", 101, 300), ("a", 501, 700), ("b", 1001, 1400)]
    gtf_lines = [
        f'c\tlab\texon\t{start}\t{end}\t.\t+\t.\tgene_id "{gene}"; transcript_id "{gene}.1";'
        for gene, start, end in exons
    ]
    (study_dir / "genes.gtf").write_text("\n".join(gtf_lines))

    fragments = [
        (genome[100:300] + genome[500:700])[pos : pos + 180] for pos in (0, 50, 170)
    ] + [genome[1100:1280]]
    (study_dir / "reads").mkdir()
    for name, mate in (("1.1.fq", 1), ("t1.2.fq.gz", 2), ("2.1.fq", 1)):
        seqs = [
            (fragment if mate == 1 else reverse_complement(fragment))[:60]
            for fragment in fragments
        ]
        fastq = "".join(
            f"@f{i}/{mate}\n{seq}\n+\n{'I' * 60}\n" for i, seq in enumerate(seqs)
        ).encode()
        (study_dir / "reads" / name).write_bytes(
            gzip.compress(fastq) if name.endswith(".gz") else fastq
        )
    return study_dir


@pytest.fixture(scope="module")
def analysed(spark, study):
    outputs = study / "aligned", study / "expression"
    return run(
        "analyse",
        study / "genome.fa",
        study / "reads",
        *outputs,
        "--annotation",
        study / "genes.gtf",
        "--experiments",
        2,
    )


def test_analysis_processes_valid_experiments_and_reports_failures(study, analysed):
    assert analysed == 1
    assert read_table_rows(study / "expression" / "_failed", "experiment") == [(2,)]
    cigars = [
        line.split("\t")[5]
        for line in accepted(study / "aligned")
        if not line.startswith("@")
    ]
    assert sorted(cigars) == ["30M200N30M"] * 2 + ["60M"] * 6


def test_mate_records_reference_each_other(study, analysed):
    pair = sorted(
        line.split("\t")[1:9]
        for line in accepted(study / "aligned")
        if line.startswith("f3\t")
    )
    assert pair == [
        ["147", "c", "1221", "255", "60M", "=", "1101", "-180"],
        ["99", "c", "1101", "255", "60M", "=", "1221", "180"],
    ]


def test_paths_and_options_are_validated_before_writing(
    study, analysed, tmp_path, capsys
):
    annotation_args = "--annotation", study / "genes.gtf"
    assert (
        run(
            "analyse",
            study / "none.fa",
            study / "reads",
            tmp_path / "a",
            tmp_path / "e",
            *annotation_args,
        )
        == 1
    )
    assert (
        run(
            "analyse",
            study / "genome.fa",
            study / "reads",
            tmp_path / "a",
            study / "expression",
            *annotation_args,
        )
        == 1
    )
    assert (
        run(
            "align", study / "genome.fa", study / "reads", tmp_path / "a", "--anchor", 3
        )
        == 1
    )
    stderr = capsys.readouterr().err
    assert (
        "does not exist" in stderr
        and "already exists" in stderr
        and "at least 4" in stderr
    )
    assert not list(tmp_path.iterdir())


def test_jobs_can_be_chained(study, analysed, tmp_path):
    assert (
        run(
            "sort",
            study / "aligned" / "accepted_hits",
            tmp_path / "bins",
            "--bin-size",
            400,
            "--tasks",
            3,
        )
        == 0
    )
    assert run("extract", tmp_path / "bins", tmp_path / "ordered.sam") == 0
    assert (
        sorted(read_text_lines(tmp_path / "ordered.sam"))
        == accepted(study / "aligned")[1:]
    )

    assert (
        run(
            "quantify", tmp_path / "ordered.sam", study / "genes.gtf", tmp_path / "fpkm"
        )
        == 0
    )
    (tmp_path / "matrix.txt").write_text("12\n7\n")
    (tmp_path / "ranges.txt").write_text("100..700\t+\n1000..1400\t+\n")
    assert (
        run(
            "compare",
            1,
            tmp_path / "fpkm",
            tmp_path / "matrix.txt",
            tmp_path / "ranges.txt",
            tmp_path / "xy",
        )
        == 0
    )
    assert read_text_lines(tmp_path / "xy" / "points" / "experiment=1") == [
        "1\t100\t700\t12\t1875000.0",
        "2\t1000\t1400\t7\t625000.0",
    ]


def test_pipeline_steps_run_standalone(study, tmp_path):
    genome_path = study / "genome.fa"
    reads_dir = study / "reads"
    assert run("check-reads", reads_dir, tmp_path / "check") == 0
    assert (
        run("prepare", reads_dir / "1.1.fq", tmp_path / "prepared", "--min-length", 61)
        == 0
    )
    assert read_table_rows(tmp_path / "prepared" / "summary", "n_in", "n_kept") == [
        (4, 0)
    ]
    assert run("map", genome_path, reads_dir / "1.1.fq", tmp_path / "mapped") == 0
    assert read_table_rows(tmp_path / "mapped" / "hits", "hit_start") == [
        (100,),
        (150,),
        (1100,),
    ]
    assert (
        run(
            "cascade",
            genome_path,
            reads_dir,
            study / "genes.gtf",
            tmp_path / "routed",
            "--transcriptome-only",
        )
        == 0
    )
    assert (
        read_table_rows(tmp_path / "routed" / "hits", "stage")
        == [("transcriptome",)] * 8
    )


def test_optional_searches_align_reads_missed_by_default(tmp_path):
    lab = SyntheticLab(seed=11)
    exon1 = lab.letters(119) + "C"
    exon2 = "C" + lab.letters(118) + "C"
    microexon = "CATTCGACC"
    exon3 = "C" + lab.letters(119)
    introns = [f"GT{lab.letters(196)}AG" for _ in range(3)]
    (tmp_path / "genome.fa").write_text(
        f">c\n{exon1}{introns[0]}{exon2}{introns[1]}{microexon}{introns[2]}{exon3}\n"
    )
    seqs = [
        exon1[-50:-5],
        exon2[5:50],
        exon1[-18:] + exon2[:18],
        exon2[-22:] + microexon + exon3[:22],
    ]
    (tmp_path / "reads.fa").write_text(
        "".join(f">r{i}\n{seq}\n" for i, seq in enumerate(seqs))
    )
    (tmp_path / "mates.fq").write_text(
        f"@r0\n{exon3[30:60]}{exon3[62:92]}\n+\n{'I' * 60}\n"
    )

    path_args = (
        tmp_path / "genome.fa",
        tmp_path / "reads.fa",
        tmp_path / "out",
        "--mates",
        tmp_path / "mates.fq",
    )
    write_tables(
        tmp_path,
        {"experiments": [(1, None, None, 0, None, "lane", "liver", *[None] * 6)]},
    )
    search_flags = "--coverage-search", "--microexon-search", "--indel-search"
    assert (
        run(
            "align",
            *path_args,
            *search_flags,
            "--read-groups",
            tmp_path / "experiments.parquet",
        )
        == 0
    )
    assert "@RG\tID:lane\tSM:liver" in accepted(tmp_path / "out")
    assert accepted(tmp_path / "out")[-1].endswith("\tRG:Z:lane")
    cigars = sorted(
        line.split("\t")[5]
        for line in accepted(tmp_path / "out")
        if not line.startswith("@")
    )
    assert [cigar for cigar in cigars if "2D" not in cigar] == [
        "18M200N18M",
        "22M200N9M200N22M",
        "45M",
        "45M",
    ]
    assert (
        len(read_text_lines(tmp_path / "out" / "deletions.bed" / "experiment=1")) == 1
    )


def test_query_runs_by_name(made_up, tmp_path):
    assert run("query", "alignment_summary", made_up.tables, tmp_path / "result") == 0
    assert len(read_table_rows(tmp_path / "result", "mapped_rate")) == 8
