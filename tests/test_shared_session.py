"""Tests that jobs sharing a SparkSession do not interfere with each other's config or scratch tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from itertools import permutations

import pytest
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame

from readspark import files
from readspark.scratch import lasting_property, materialize, stage_scratch
from readspark.session import BROADCAST_BYTES_KEY, overridden, run_concurrently


def is_stored(table: DataFrame) -> bool:
    return all(files.exists(table.sparkSession, path) for path in table.inputFiles())


@pytest.mark.parametrize("own", [None, "7"])
@pytest.mark.parametrize("ending", list(permutations("123")), ids="".join)
def test_config_overrides_can_exit_in_any_order(spark, own, ending):
    session = spark.newSession()
    if own:
        session.conf.set(BROADCAST_BYTES_KEY, own)
    stacks = {value: ExitStack() for value in "123"}
    for value, stack in stacks.items():
        stack.enter_context(overridden(session, {BROADCAST_BYTES_KEY: value}))
    for value in ending:
        stacks.pop(value).close()
        assert session.conf.get(BROADCAST_BYTES_KEY, None) == max(stacks, default=own)


def test_invalid_setting_rolls_back_earlier_overrides(spark):
    session = spark.newSession()
    settings = {BROADCAST_BYTES_KEY: "1", "spark.sql.shuffle.partitions": "many"}
    with pytest.raises(IllegalArgumentException), overridden(session, settings):
        pass
    assert session.conf.get(BROADCAST_BYTES_KEY, None) is None


def test_stage_cleans_up_only_its_own_scratch_tables(spark):
    def create_table() -> DataFrame:
        return materialize(spark.range(3, numPartitions=1))

    class Run:
        @lasting_property
        def reference(self) -> DataFrame:
            return run_concurrently(spark, create_table)[0]

    with stage_scratch(spark), ThreadPoolExecutor(1) as other_job:
        retained_dfs = [Run().reference, other_job.submit(create_table).result()]
        stage_dfs = [create_table(), *run_concurrently(spark, create_table)]
        assert all(map(is_stored, stage_dfs))
    assert not any(map(is_stored, stage_dfs))
    assert [df.count() for df in retained_dfs] == [3, 3]


def test_failed_stage_cleans_up_scratch_tables(spark):
    with pytest.raises(ZeroDivisionError), stage_scratch(spark):
        table = materialize(spark.range(3, numPartitions=1))
        raise ZeroDivisionError
    assert not is_stored(table)
