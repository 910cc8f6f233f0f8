"""Tests that streaming results are unaffected by crash recovery, late data and micro-batch boundaries."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from readspark.queries.streams_sql import (
    STREAM_JUNCTION_UPSERT,
    STREAM_MAPPING_RATE,
    STREAM_MATE_MATCHING,
)
from readspark.sinks import stores
from readspark.sources.tables import SCHEMAS
from readspark.streaming import jobs
from readspark.streaming.arrivals import StreamOptions, backfill, read_file_stream
from tests.comparing import assert_same_rows
from tests.labs import read_table_rows


def test_batch_replay_after_crash_is_idempotent(spark, made_up, tmp_path, monkeypatch):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    append_once = stores.append_once

    def append_input_and_run(condition: str) -> None:
        made_up.table("alignments").filter(condition).write.mode("append").parquet(
            input_dir
        )
        jobs.count_junctions(
            read_file_stream(spark, input_dir, "alignments"), output_dir
        ).awaitTermination()

    def append_and_crash(*args) -> None:
        append_once(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stores, "append_once", append_and_crash)
        append_input_and_run("aligned_at >= '2024-03-05 23:00'")
    append_input_and_run("aligned_at < '2024-03-06 00:00'")
    assert_same_rows(
        jobs.junction_table(output_dir).read(spark), made_up.sql(STREAM_JUNCTION_UPSERT)
    )


def test_rows_within_watermark_are_not_dropped(spark, made_up, tmp_path):
    options = StreamOptions(max_delay="2 days")
    alignments_df = made_up.table("alignments")
    backfill(
        alignments_df,
        "alignments",
        partial(jobs.watch_mapping_rate, output=f"{tmp_path}/a", pace=options),
        2,
    )
    backfill(
        alignments_df,
        "alignments",
        partial(jobs.match_mates, output=f"{tmp_path}/b", pace=options),
        2,
    )
    assert_same_rows(
        jobs.mapping_rate_table(f"{tmp_path}/a").read(spark),
        made_up.sql(STREAM_MAPPING_RATE),
    )
    assert_same_rows(
        jobs.read_matched_mates(spark, f"{tmp_path}/b"),
        made_up.sql(STREAM_MATE_MATCHING),
    )


def test_mate_join_spreads_skewed_read_name_across_tasks(spark, tmp_path):
    shared_fields = "c", 100, 9, "30M", "*", 0, 0, "*", "*", None, datetime(2024, 3, 5)
    rows = [
        (i, 1, "common" if i < 60 else f"r{i // 2}", 64 << i % 2, *shared_fields)
        for i in range(180)
    ]
    start_query = partial(
        jobs.match_mates,
        output=str(tmp_path),
        pace=StreamOptions(state_partitions=8),
        lanes=4,
    )
    backfill(
        spark.createDataFrame(rows, SCHEMAS["alignments"]), "alignments", start_query, 1
    )
    pairs_df = jobs.read_matched_mates(spark, str(tmp_path)).filter("qname = 'common'")
    pairs_per_task = [
        row["count"]
        for row in pairs_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(pairs_per_task) == 30 * 30 and max(pairs_per_task) < 30 * 30 / 2


def test_upsert_writes_deltas_and_periodic_snapshots(spark, tmp_path):
    table = stores.UpsertTable(str(tmp_path), "k int, v int", ["k"], snapshot_every=2)
    for batch_id, rows in [
        (0, [(1, 1), (2, 1)]),
        (1, [(2, 2)]),
        (2, [(3, 1)]),
        (3, [(1, 4)]),
        (3, [(1, 9)]),
    ]:
        table.upsert(spark.createDataFrame(rows, table.schema), batch_id)
    assert_same_rows(table.read(spark), [(1, 4), (2, 2), (3, 1)])
    assert [len(read_table_rows(tmp_path / f"version={n}", "k")) for n in range(4)] == [
        2,
        1,
        3,
        1,
    ]
