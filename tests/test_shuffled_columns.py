"""Tests that large columns pass through few shuffles when broadcast joins are disabled. All rows are synthetic."""

from collections.abc import Iterator

import pytest

from readspark import scratch
from readspark.operators.genome_index import KeyLayout
from readspark.operators.placement import find_best_placements
from readspark.operators.seeds import find_candidate_classes
from tests.comparing import assert_same_rows
from tests.made_up_lab import SyntheticLab
from tests.test_shuffle_volume import create_tiles_df

GENOME_BASES = SyntheticLab(seed=6).letters(3000)


def iter_shuffle_columns(plan) -> Iterator[set[str]]:
    """Yield the column names of each shuffle exchange in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        yield from iter_shuffle_columns(
            plan.plan() if name.endswith("QueryStage") else plan.executedPlan()
        )
        return
    if name == "Exchange":
        yield set(plan.schema().fieldNames())
    children = plan.children()
    for i in range(children.size()):
        yield from iter_shuffle_columns(children.apply(i))


@pytest.fixture
def shuffles(at_scale, monkeypatch) -> list[set[str]]:
    """Record the column names of each shuffle run while checkpointing or materializing DataFrames."""
    df_class = type(at_scale.range(0))
    shuffle_columns = []

    def checkpoint(df, original=df_class.checkpoint):
        checkpointed_df = original(df)
        shuffle_columns.extend(
            iter_shuffle_columns(df._jdf.queryExecution().executedPlan())
        )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint)
    monkeypatch.setattr(scratch, "materialize", checkpoint)
    return shuffle_columns


def test_seed_pages_are_built_in_the_genome_join_stage(at_scale, shuffles):
    expected = [
        (GENOME_BASES[start : start + 25], start) for start in range(0, 2900, 100)
    ]
    segments_df = at_scale.createDataFrame(expected, "letters string, start int")
    tiles_df = create_tiles_df(at_scale, GENOME_BASES)
    multi_bucket_index = KeyLayout.of(
        tiles_df, 2, {20: len(expected)}, bucket_keys=1024
    ).index(tiles_df)
    shuffles.clear()
    placements = find_best_placements(segments_df, multi_bucket_index, 2, 40)
    assert_same_rows(placements.rows.select("letters", "hit_start"), expected)
    assert sum(bool(columns & {"slip", "seeds"}) for columns in shuffles) == 2


def test_reference_sequences_are_not_shuffled_for_counting(at_scale, shuffles):
    expected = [
        (GENOME_BASES[start : start + 50], start) for start in range(0, 2900, 100)
    ]
    reads_df = at_scale.createDataFrame(expected, "letters string, start int")
    candidates = find_candidate_classes(
        reads_df, create_tiles_df(at_scale, GENOME_BASES), 2, 50
    )
    assert not any("under" in columns for columns in shuffles)
    assert_same_rows(candidates.matches.select("under", "start"), expected)
