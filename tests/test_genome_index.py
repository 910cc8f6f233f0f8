"""Test that a persisted index gives the same results as the raw genome without reindexing or reshuffling it."""

import json
import shutil

import pytest

from readspark.cli import main
from readspark.config import HitLimits, Scoring
from readspark.operators.genome_index import KeyLayout
from readspark.operators.placement import map_reads, mappable
from readspark.queries import mapping as queries
from tests.brute_force import Genome
from tests.labs import read_table_rows
from tests.made_up_lab import SyntheticLab


@pytest.fixture(scope="module")
def index(made_up):
    return made_up.run(queries.build_genome_index).output / "index"


def forbid_index_rebuild(monkeypatch) -> None:
    monkeypatch.setattr(
        KeyLayout, "keys", lambda *_, **__: pytest.fail("the genome was keyed again")
    )


def test_genome_sequence_is_restored_from_index(made_up, index):
    restored = Genome(
        read_table_rows(index.with_name("genome"), "contig", "piece_start", "bases")
    )
    assert restored.stretches == [
        region for region in made_up.expected.genome.stretches if region[2]
    ]


@pytest.mark.usefixtures("spark")
def test_cli_index_round_trip_and_mapping(tmp_path):
    bases = SyntheticLab(seed=2).letters(700)
    (tmp_path / "genome.fa").write_text(f">c\n{bases.lower()}\n")
    (tmp_path / "reads.fq").write_text(
        f"@r\n{bases[90:120]}{bases[121:150]}G{bases[150:180]}\n+\n{'I' * 90}\n"
    )
    genome_path, index_path, reads_path = (
        str(tmp_path / name) for name in ("genome.fa", "index", "reads.fq")
    )
    assert main(["index", genome_path, index_path]) == 0
    assert main(["restore-genome", index_path, str(tmp_path / "back")]) == 0
    assert Genome(
        read_table_rows(tmp_path / "back", "contig", "piece_start", "bases")
    ).stretches == [["c", 0, bases]]
    assert (
        main(
            [
                "map-by-score",
                index_path,
                reads_path,
                str(tmp_path / "out"),
                "--scoring-min-score",
                "L,0,-0.2",
            ]
        )
        == 0
    )
    (part_file,) = (
        path
        for path in (tmp_path / "out" / "hits").rglob("part-*")
        if "AS:i:-16" in path.read_text()
    )
    assert "1D" in part_file.read_text() and "1I" in part_file.read_text()
    assert main(["map-parts", index_path, reads_path, str(tmp_path / "parts")]) == 0
    assert len(read_table_rows(tmp_path / "parts", "cigar")) == 2
