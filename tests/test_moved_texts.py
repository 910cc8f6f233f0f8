"""Test that the aligners rarely shuffle read and genome sequences when they cannot broadcast. All data is synthetic."""

import pytest

from readspark.config import Acceptance, FusionRules, Library
from readspark.operators.fusions import find_fusion_breakpoints
from readspark.operators.partial import align_partially
from readspark.operators.placement import map_reads, map_to_transcriptome, unplaced
from readspark.operators.skew import bitmap_prefilter, anti_join_by_key
from readspark.scratch import measure
from readspark.session import BROADCAST_BYTES_KEY, overridden
from tests.comparing import assert_same_rows
from tests.made_up_lab import SyntheticLab
from tests.test_shuffle_volume import create_tiles_df
from tests.test_shuffled_columns import iter_shuffle_columns

GENOME_BASES = SyntheticLab(seed=7).letters(3000)
READ_STARTS = range(0, 2900, 100)


@pytest.fixture
def shuffles(at_scale, monkeypatch) -> list[set[str]]:
    """Record the columns of each shuffle in the executed plan of every checkpointed DataFrame."""
    df_class = type(at_scale.range(0))
    shuffle_columns = []

    def checkpoint(df, original=df_class.checkpoint):
        checkpointed_df = original(df)
        shuffle_columns.extend(
            iter_shuffle_columns(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint)
    return shuffle_columns


def count_shuffles_with_columns(shuffles: list[set[str]], *column_names: str) -> int:
    return sum(columns >= set(column_names) for columns in shuffles)


def create_reads_df(spark, starts=READ_STARTS):
    return spark.createDataFrame(
        [(GENOME_BASES[pos : pos + 50], pos) for pos in starts],
        "letters string, start int",
    )


def test_read_sequence_is_not_shuffled_with_a_second_sequence_column(
    at_scale, shuffles
):
    result = measure(
        map_reads(
            create_reads_df(at_scale), create_tiles_df(at_scale, GENOME_BASES)
        ).select("start", "hit_start")
    )
    assert_same_rows(result.rows, [(pos, pos) for pos in READ_STARTS])
    assert (
        count_shuffles_with_columns(shuffles, "letters", "_laid")
        == count_shuffles_with_columns(shuffles, "letters", "under")
        == 0
    )
    assert count_shuffles_with_columns(shuffles, "letters", "start") == 0


def test_bitmap_prefilter_has_low_false_positive_rate(spark):
    df, keys_df = (
        spark.range(n).selectExpr("id", "xxhash64(id) AS key") for n in (200_000, 4000)
    )
    filtered_df = bitmap_prefilter(df, keys_df, "key", 4000)
    assert filtered_df.filter("id < 4000").count() == 4000
    assert filtered_df.filter("id >= 4000").count() < 200_000 / 100


def test_anti_join_finds_unaligned_reads_without_shuffling_sequences(at_scale):
    lab = SyntheticLab(seed=9)
    read_ids = [None, 0, *range(100)]
    reads_df = at_scale.createDataFrame(
        [(read_id, lab.letters(2000)) for read_id in read_ids],
        "read_id bigint, seq string",
    )
    with overridden(at_scale, {BROADCAST_BYTES_KEY: "4096"}):
        unmatched_df = anti_join_by_key(
            reads_df, at_scale.range(2, 100).toDF("read_id"), "read_id"
        )
    assert sorted(str(row.read_id) for row in unmatched_df.collect()) == [
        "0",
        "0",
        "1",
        "None",
    ]
    assert (
        count_shuffles_with_columns(
            list(
                iter_shuffle_columns(unmatched_df._jdf.queryExecution().executedPlan())
            ),
            "seq",
        )
        == 0
    )


def test_mapped_reads_are_identified_by_sequence_hash(at_scale, shuffles):
    unmappable_df = at_scale.createDataFrame(
        [(SyntheticLab(seed=10).letters(50), -1)], "letters string, start int"
    )
    unmapped_df = unplaced(
        create_reads_df(at_scale).union(unmappable_df),
        create_tiles_df(at_scale, GENOME_BASES),
    )
    assert_same_rows(unmapped_df.select("start"), [(-1,)])
    assert shuffles.count({"letters"}) == 1


def test_partial_alignments_are_ranked_without_shuffling_sequences(at_scale, shuffles):
    mismatched_tail = GENOME_BASES[540:560].translate(str.maketrans("ACGT", "CGTA"))
    read_df = at_scale.createDataFrame(
        [(GENOME_BASES[500:540] + mismatched_tail,)], "letters string"
    )
    result_df = align_partially(read_df, create_tiles_df(at_scale, GENOME_BASES))
    assert_same_rows(
        result_df.select("hit_start", "cigar", "read_end"), [(500, "40M20S", 40)]
    )
    assert (
        count_shuffles_with_columns(shuffles, "letters", "locus_class")
        == count_shuffles_with_columns(shuffles, "letters", "cigar")
        == 0
    )


def test_transcript_hits_are_ranked_without_shuffling_sequences(at_scale, shuffles):
    schema = "transcript_id string, contig string, strand string, exons array<struct<start: bigint, end: bigint>>"
    isoforms = [(name, "c", "+", [(7000, 10_000)], GENOME_BASES) for name in "ab"]
    result_df = map_to_transcriptome(
        create_reads_df(at_scale),
        at_scale.createDataFrame(isoforms, f"{schema}, seq string"),
    )
    assert_same_rows(
        result_df.select("start", "hit_start", "n_transcripts"),
        [(pos, 7000 + pos, 2) for pos in READ_STARTS],
    )
    assert (
        count_shuffles_with_columns(shuffles, "letters", "locus_class")
        == count_shuffles_with_columns(shuffles, "letters", "cigar")
        == 0
    )


def test_split_read_ends_are_joined_to_genome_once(at_scale, monkeypatch):
    df_class = type(at_scale.range(0))
    shuffle_counts = []

    def checkpoint(df, original=df_class.checkpoint):
        checkpointed_df = original(df)
        shuffle_counts.append(
            count_shuffles_with_columns(
                list(iter_shuffle_columns(df._jdf.queryExecution().executedPlan())),
                "_laid",
            )
        )
        return checkpointed_df

    chimeric_seq = GENOME_BASES[100:140] + GENOME_BASES[2500:2540]
    read_df = at_scale.createDataFrame(
        [(1, "f", chimeric_seq)], "experiment bigint, name string, letters string"
    )
    tiles_df = create_tiles_df(at_scale, GENOME_BASES)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint)
    rules = FusionRules(min_distance=1000, min_reads=1, min_fragments=1)
    assert measure(find_fusion_breakpoints(read_df, tiles_df, rules)).n_rows == 1
    assert sum(map(bool, shuffle_counts)) == 1


def test_fully_mapped_reads_are_filtered_out_without_a_shuffle(at_scale, shuffles):
    unmappable_df = at_scale.createDataFrame(
        [(SyntheticLab(seed=11).letters(50), -1)], "letters string, start int"
    )
    with overridden(at_scale, {BROADCAST_BYTES_KEY: "512"}):
        unmapped_df = unplaced(
            create_reads_df(at_scale).union(unmappable_df),
            create_tiles_df(at_scale, GENOME_BASES),
        )
    assert_same_rows(unmapped_df.select("start"), [(-1,)])
    assert count_shuffles_with_columns(shuffles, "start", "letters") == 0
