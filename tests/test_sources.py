"""Tests for reading files from disk, whole and in multiple input splits. All reads and corruption are synthetic."""

import gzip

import pytest

from readspark.errors import InputError, OutputExistsError
from readspark.operators.transcripts import build_transcript_models
from readspark.plans import loading
from readspark.session import overridden
from readspark.sources.expression import FPKM_FILE
from readspark.sources.gtf import read_gtf
from readspark.sources.lines import read_lines
from tests.brute_force import parse_fastq_records
from tests.comparing import assert_same_rows, collect_rows
from tests.labs import read_table_rows


def test_line_numbers_are_preserved_across_splits_and_compression(spark, tmp_path):
    lines = ["x" * (i % 50) + "\r" * (i % 7 == 0) for i in range(900)]
    content = "\n".join(lines).encode()
    (tmp_path / "a b%2F.txt").write_bytes(content)
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "c.txt.gz").write_bytes(gzip.compress(content + b"\n"))
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, str(tmp_path), relative_to=str(tmp_path))
    assert_same_rows(
        lines_df,
        [
            (path, *line)
            for path in ("a b%2F.txt", "deep/c.txt")
            for line in enumerate(lines, 1)
        ],
    )


def override_split_size(spark, n_bytes: int):
    sizes = {"maxPartitionBytes": n_bytes, "openCostInBytes": 1}
    settings = {f"spark.sql.files.{name}": str(size) for name, size in sizes.items()}
    return overridden(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )


def write_and_read_records(folder, files: dict[str, list[str]]) -> list[tuple]:
    """Write the files and return the FASTQ records found by parsing their lines sequentially."""
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return [
        (path, n, *record)
        for path, lines in files.items()
        for n, record in enumerate(parse_fastq_records(lines), 1)
    ]


def test_gtf_comments_and_unquoted_attributes_are_ignored(spark, tmp_path):
    path = tmp_path / "genes.gtf"
    path.write_bytes(
        b'# note\nc\ts\texon\t5\t9\t.\t+\t.\tlevel 2; ref_gene_id "x"; gene_id "g"; transcript_id "t";\r\n\n'
    )
    assert collect_rows(build_transcript_models(read_gtf(spark, str(path)))) == [
        ("t", "g", "c", "+", [{"start": 4, "end": 9}])
    ]


def test_missing_or_undersized_gtf_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        read_gtf(spark, str(tmp_path / "genes.gtf"))
    (tmp_path / "genes.gtf").write_text("# tiny\n")
    with pytest.raises(InputError, match="under 10 bytes"):
        read_gtf(spark, str(tmp_path / "genes.gtf"))


def test_load_fastq_raises_if_output_exists(spark, tmp_path):
    (tmp_path / "1.1.fq").write_text("@r\nA\n+\nI\n")
    with pytest.raises(OutputExistsError):
        loading.load_fastq(spark, str(tmp_path / "1.1.fq"), str(tmp_path))


def test_reloading_an_experiment_overwrites_only_its_partition(spark, tmp_path):
    def write_table(experiment: int, *values: str) -> None:
        folder = tmp_path / "in" / str(experiment)
        folder.mkdir(parents=True, exist_ok=True)
        (folder / FPKM_FILE).write_text(
            "\n".join(
                ["header", *(f"g\t-\t-\t-\t-\t-\tc:1-2\t-\t-\t{v}" for v in values)]
            )
        )

    write_table(1, "1", "2", "nan")
    write_table(2, "3", "nan")
    loading.load_fpkm_tables(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_table(1, "7")
    loaded_df = loading.load_fpkm_tables(
        spark, str(tmp_path / "in" / "1"), str(tmp_path / "out")
    )
    assert_same_rows(loaded_df.select("experiment", "fpkm"), [(1, 7.0), (2, 3.0)])
    assert read_table_rows(tmp_path / "out" / "malformed", "experiment") == [(2,)]
