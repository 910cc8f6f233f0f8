"""Tests that shuffle volume stays close to input size when broadcast joins are disabled. All rows are synthetic."""

from collections import Counter
from collections.abc import Iterator

import pytest

from readspark import scratch
from readspark.operators import microexons
from readspark.operators.ambiguity import allocate_reads_em
from readspark.operators.genome import tile_genome
from readspark.operators.placement import find_best_placements
from readspark.scratch import measure
from readspark.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.made_up_lab import SyntheticLab


def iter_shuffle_metrics(plan) -> Iterator:
    """Yield the metrics of each shuffle exchange in an executed plan."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        yield from iter_shuffle_metrics(
            plan.plan() if name.endswith("QueryStage") else plan.executedPlan()
        )
        return
    if name == "Exchange":
        yield plan.metrics()
    children = plan.children()
    for i in range(children.size()):
        yield from iter_shuffle_metrics(children.apply(i))


@pytest.fixture
def moved(at_scale, monkeypatch) -> Counter:
    """Count the `rows` and uncompressed `bytes` shuffled while checkpointing or materializing DataFrames."""
    df_class = type(at_scale.range(0))
    totals = Counter()

    def checkpoint(df, original=df_class.checkpoint):
        checkpointed_df = original(df)
        for metrics in iter_shuffle_metrics(df._jdf.queryExecution().executedPlan()):
            totals.update(
                rows=metrics.apply("shuffleRecordsWritten").value(),
                bytes=metrics.apply("dataSize").value(),
            )
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint)
    monkeypatch.setattr(scratch, "materialize", checkpoint)
    return totals


def create_tiles_df(spark, bases: str):
    return tile_genome(spark.createDataFrame([("c", 0, bases)], SCHEMAS["genome"]))


def test_segment_placement_does_not_shuffle_one_row_per_seed(at_scale, moved):
    bases = SyntheticLab(seed=2).letters(20_000)
    expected = [(bases[start : start + 25], start) for start in range(0, 19_900, 20)]
    segments_df = at_scale.createDataFrame(expected, "letters string, start int")
    placements = find_best_placements(
        segments_df, create_tiles_df(at_scale, bases), 2, 40
    )
    assert_same_rows(placements.rows.select("letters", "hit_start"), expected)
    assert moved["rows"] < 12 * len(expected)


def test_exon_lengths_without_splice_site_are_not_materialized(spark, monkeypatch):
    lab, measured_tables = SyntheticLab(seed=3), []
    first_exon = lab.letters(59) + "C"
    microexon = "T" + lab.letters(10) + "A"
    last_exon = "C" + lab.letters(59)
    gene = f"{first_exon}GT{lab.letters(296)}AG{microexon}GT{lab.letters(296)}AG{last_exon}"
    seqs = [
        (1, first_exon[-n:] + microexon + last_exon[: 80 - n]) for n in range(30, 50)
    ]

    def measure_spy(df, **metrics):
        measured_tables.append(measure(df, **metrics))
        return measured_tables[-1]

    monkeypatch.setattr(microexons, "measure", measure_spy)
    reads_df = spark.createDataFrame(seqs, "experiment bigint, letters string")
    microexons_df = microexons.find_microexons(reads_df, create_tiles_df(spark, gene))
    assert_same_rows(microexons_df.select("bases", "n_reads"), [(microexon, len(seqs))])
    assert max(
        table.n_rows for table in measured_tables if "flank" in table.rows.columns
    ) < 5 * len(seqs)


def test_em_iterations_do_not_shuffle_string_keys(at_scale, moved):
    rows = [
        (1, f"{set_no}" * 2000, name * 2000, 2, 1, 1.0)
        for set_no in range(5)
        for name in "ab"
    ]
    schema = "experiment bigint, set_id string, target string, set_size bigint, n_owners bigint, affinity double"
    shuffle_bytes = []
    for iterations in (1, 2):
        moved.clear()
        allocations_df = allocate_reads_em(
            at_scale.createDataFrame(rows, schema), ["target"], iterations
        )
        assert_same_rows(allocations_df, [(1, name * 2000, 5, 2.5) for name in "ab"])
        shuffle_bytes.append(moved["bytes"])
    assert 0 < shuffle_bytes[1] - shuffle_bytes[0] < len(rows) * 2000 / 4
