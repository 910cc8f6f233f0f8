"""Shared streaming utilities: the file source, deduplication and query startup."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from readspark import files
from readspark.scratch import scratch_path
from readspark.session import overridden, get_shuffle_partitions
from readspark.sources.tables import SCHEMAS

# Unbounded deduplication state outgrows the heap, so default to RocksDB unless the session overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, watermark and state options for a streaming job.

    `every` is the trigger interval, such as "1 minute"; if unset, the job processes the available data
    and stops. `max_delay` is the watermark delay, such as "2 days": older state is evicted and later
    rows are dropped. If it is unset, late rows are always accepted and every ID stays in state.
    `state_partitions` cannot be changed after a job's first run.
    """

    every: str | None = None
    max_delay: str | None = None
    state_partitions: int | None = None


def read_file_stream(
    spark: SparkSession, directory: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files arriving anywhere under `directory`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(directory)


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], event_time_col: str, pace: StreamOptions
) -> DataFrame:
    """Keep the first row for each key across micro-batches, within the watermark if `pace.max_delay` is set."""
    if pace.max_delay is None:
        return stream_df.dropDuplicates(list(keys))
    return stream_df.withWatermark(
        event_time_col, pace.max_delay
    ).dropDuplicatesWithinWatermark(list(keys))


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: StreamOptions
) -> StreamingQuery:
    """Start a query that checkpoints under `output` and resumes from that checkpoint on restart.

    Every micro-batch commits every state partition, so the default is at most one partition per core.
    """
    triggered_writer = (
        writer.trigger(processingTime=pace.every)
        if pace.every
        else writer.trigger(availableNow=True)
    )
    settings = {
        key: spark.conf.get(key, None) or value
        for key, value in _STATE_STORE_SETTINGS.items()
    }
    n_partitions = pace.state_partitions or min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    with overridden(
        spark, {**settings, "spark.sql.shuffle.partitions": str(n_partitions)}
    ):
        return triggered_writer.option(
            "checkpointLocation", f"{output}/progress"
        ).start()


def backfill(
    df: DataFrame,
    table_name: str,
    job: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job in `n_batches` batches.

    The job stops after each batch and restarts from its checkpoint for the next.
    """
    spark = df.sparkSession
    staging_dir = scratch_path(spark, "deliveries")
    landing_dir = scratch_path(spark, "arrivals")
    batched_df = df.selectExpr(
        "*", f"monotonically_increasing_id() % {n_batches} AS delivery"
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    for partition_dir in files.names(spark, staging_dir, "delivery=*"):
        files.publish(
            spark, f"{staging_dir}/{partition_dir}", f"{landing_dir}/{partition_dir}"
        )
        job(read_file_stream(spark, landing_dir, table_name)).awaitTermination()
