"""Versioned Parquet tables that support updates without modifying or deleting existing files.

Each update is written to a staging directory and then renamed to `version=N`. Updates are atomic
for readers, so an interrupted job leaves a readable table and can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from readspark import files
from readspark.operators.skew import top_n_per_group
from readspark.scratch import measure
from readspark.session import batched_listing
from readspark.sinks.writers import write_table


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Return the committed version numbers at `path` in ascending order."""
    return sorted(
        int(name.split("=")[1]) for name in files.names(spark, path, "version=*")
    )


@dataclass(frozen=True)
class PartitionStore:
    """A table partitioned by the `by` columns and updated by replacing whole partitions."""

    spark: SparkSession
    path: str
    schema: StructType
    by: Sequence[str]

    def read(self, partitions: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally limited to `partitions`. All other directories are pruned."""
        versions = list_versions(self.spark, self.path)
        if not versions:
            return self.spark.createDataFrame([], self.schema).limit(0)
        partition_cols = ["version", *self.by]
        manifests = self.spark.read.parquet(
            *[f"{self.path}/version={n}/_partitions/*" for n in versions]
        )
        latest_versions = manifests.groupBy(*self.by).agg(
            expr("max(version) AS version")
        )
        if partitions is not None:
            latest_versions = latest_versions.join(
                partitions, list(self.by), "left_semi"
            )
        versioned_schema = StructType(list(self.schema.fields)).add(
            "version", "integer"
        )
        with batched_listing(self.spark):
            reader = self.spark.read.schema(versioned_schema).option(
                "basePath", self.path
            )
            rows = reader.parquet(
                "/".join([self.path, *(f"{name}=*" for name in partition_cols)])
            )

        # Dynamic partition pruning treats each join key separately and requires a filter on the other join side.
        join_key = f"concat_ws('/', {', '.join(partition_cols)})"
        partition_keys = measure(
            latest_versions.selectExpr(f"{join_key} AS wanted")
        ).lookup.filter("wanted != ''")
        return rows.join(
            partition_keys, expr(f"{join_key} = wanted"), "left_semi"
        ).select(*self.schema.names)

    def replace(
        self, rows: DataFrame, partitions: DataFrame, order: Sequence[str]
    ) -> None:
        """Commit a new version that replaces the given partitions with `rows`, sorted by `order`."""
        next_version = max(list_versions(self.spark, self.path), default=0) + 1
        staging_path = files.make_staging_path(self.path)
        write_table(rows.select(*self.schema.names), staging_path, self.by, order)
        partitions.selectExpr(*self.by, f"{next_version} AS version").write.parquet(
            f"{staging_path}/_partitions"
        )
        files.publish(self.spark, staging_path, f"{self.path}/version={next_version}")


def append_once(batch: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to the table at `path`. A committed batch is not written again."""
    spark = batch.sparkSession
    if files.exists(spark, f"{path}/version={batch_id}"):
        # A stateful streaming query commits its state only when the batch is evaluated.
        batch.write.format("noop").mode("append").save()
        return
    staging_path = files.make_staging_path(path)
    batch.write.parquet(staging_path)
    files.publish(spark, staging_path, f"{path}/version={batch_id}")


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per value of `keys`, updated by streaming micro-batches.

    Each batch writes only its changed rows. A full snapshot is written every `snapshot_every`
    batches, so a reader never merges more than that many versions.
    """

    path: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 32

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a batch of changed rows. Replaying a committed batch leaves the table unchanged."""
        if batch_id and batch_id % self.snapshot_every == 0:
            existing = self.read(changes.sparkSession).selectExpr("*", "0 AS version")
            changes = self._latest(
                existing.unionByName(changes.selectExpr("*", "1 AS version"))
            )
        append_once(changes, self.path, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        versions = list_versions(spark, self.path)
        if not versions:
            return spark.createDataFrame([], self.schema).limit(0)
        snapshot_version = max(
            (n for n in versions if n % self.snapshot_every == 0), default=0
        )
        version_paths = [
            f"{self.path}/version={n}" for n in versions if n >= snapshot_version
        ]
        reader = spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.path
        )
        return self._latest(reader.parquet(*version_paths))

    def _latest(self, rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, self.keys, ["version DESC"], 1, "_age").drop(
            "version", "_age"
        )
