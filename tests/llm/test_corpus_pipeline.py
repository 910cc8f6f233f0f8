from functools import partial

import corpus_pipeline
from readspark.llm.queries import load
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, BENCHMARK_ITEMS, generate_text
from tests.llm.test_decontamination import brute_force as contamination_of
from tests.llm.test_quality import brute_force as quality_of


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus, monkeypatch):
    stage_inputs = []

    def record_and_run(stage, spark, docs, folder):
        assert docs.dtypes == load(spark, folder, "documents").dtypes
        stage_inputs.append(collect_rows(docs))
        return stage(spark, docs, folder)

    stages = [
        (name, partial(record_and_run, stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed = collect_rows(corpus_pipeline.run(spark, odd_corpus))
    raw, filtered, deduped, decontaminated, masked = stage_inputs

    assert_same_rows(
        filtered, [row for row in raw if quality_of(row[0], row[1] or "")[-1]]
    )
    assert set(deduped) < set(filtered) and len({row[1] for row in deduped}) == len(
        deduped
    )
    assert sum(generate_text(100, 1500) in row[1] for row in deduped) == 1
    assert_same_rows(
        decontaminated,
        [
            row
            for row, result in zip(deduped, contamination_of(deduped, BENCHMARK_ITEMS))
            if not result[-1]
        ],
    )
    assert len(decontaminated) < len(deduped)

    (masked_text,) = {row[1] for row in masked} - {row[1] for row in decontaminated}
    assert "😀 [EMAIL], [IP], [CARD] or [PHONE] " in masked_text and len(masked) == len(
        decontaminated
    )
    assert all(
        row[4] == len(row[1]) and list(row[5:]) == CONFLICTING_COLUMNS for row in masked
    )
    assert {row[:5] for row in mixed} <= {row[:5] for row in masked} and len(
        mixed
    ) != len(masked)


def test_downstream_stages_handle_unfiltered_rows(spark, odd_corpus):
    documents_df = load(spark, odd_corpus, "documents")
    stages = (corpus_pipeline.decontaminate, corpus_pipeline.mask, corpus_pipeline.mix)
    assert [
        stage(spark, documents_df, odd_corpus).filter("text IS NULL").count()
        for stage in stages
    ] == [2, 2, 0]


def test_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
