"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from readspark import files
from readspark.errors import OptionError
from readspark.session import get_broadcast_threshold, is_local, overridden

# Compression codec for tables of reads; the default codec compresses sequence data poorly.
COMPACT = "zstd"

_MIN_TASK_BYTES = 1 << 17
_DROP_FINISHED_SHUFFLES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_workspaces: dict[str, str] = {}
_lock = threading.RLock()
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(context):
                raise OptionError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = files.TemporaryDirectory(
                spark, tempfile.gettempdir(), "readspark"
            ).path
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory that is retained until the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with _lock:
        if checkpoint_dir not in _workspaces:
            _workspaces[checkpoint_dir] = files.TemporaryDirectory(
                spark, checkpoint_dir, "readspark"
            ).path
        return f"{_workspaces[checkpoint_dir]}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_read_back(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` as a Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet so that multiple consumers can reuse the result with column pruning.

    The table is retained until the innermost `stage_scratch` exits or, outside one, until the application exits.
    """
    stage_dir = _stage_folder.get()
    path = (
        f"{stage_dir}/table-{uuid.uuid4().hex[:12]}"
        if stage_dir
        else scratch_path(rows.sparkSession, "table")
    )
    return write_and_read_back(rows, path, compression)


@contextmanager
def stage_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all tables that `materialize` creates in the block on exit. Results must be written elsewhere.

    The scope includes actions that the block runs concurrently, but not other jobs in the same session.
    """
    stage_dir = files.TemporaryDirectory(spark, get_checkpoint_dir(spark), "stage")
    try:
        with _use_stage_folder(stage_dir.path):
            yield
    finally:
        stage_dir.remove()


def lasting_property[T](make: Callable[..., T]) -> cached_property[T]:
    """Create a cached property whose tables outlive any `stage_scratch` that is active on first access."""
    return cached_property(_use_stage_folder(None)(make))


@contextmanager
def _use_stage_folder(folder: str | None) -> Iterator[None]:
    token = _stage_folder.set(folder)
    try:
        yield
    finally:
        _stage_folder.reset(token)


class ScratchTables:
    """Named temporary tables scoped to a single step of a job."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, files.TemporaryDirectory] = {}

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize `rows` under `name`, deleting any previous table of that name once the write succeeds."""
        table_dir = files.TemporaryDirectory(
            self._spark, get_checkpoint_dir(self._spark), name
        )
        materialized = write_and_read_back(rows, f"{table_dir.path}/table")
        if name in self._folders:
            self._folders[name].remove()
        self._folders[name] = table_dir
        return materialized

    def measure(self, name: str, rows: DataFrame, **facts: str) -> SizedDataFrame:
        """Materialize `rows`, collecting size statistics and the SQL aggregates in `facts` in the same pass."""
        return _materialize_with_stats(
            rows, lambda observed: self.store(name, observed), facts
        )

    def clear(self) -> None:
        """Delete all tables."""
        while self._folders:
            self._folders.popitem()[1].remove()


@contextmanager
def workbench(spark: SparkSession) -> Iterator[ScratchTables]:
    """Yield a `ScratchTables` that is cleared on exit. Results must be stored elsewhere.

    Within the block, shuffle files are also deleted as soon as their query finishes. Spark would
    otherwise retain them until the driver runs garbage collection.
    """
    scratch_tables = ScratchTables(spark)
    try:
        with overridden(spark, _DROP_FINISHED_SHUFFLES):
            yield scratch_tables
    finally:
        scratch_tables.clear()


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with measured size statistics, used to choose a join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    facts: dict

    @property
    def is_small(self) -> bool:
        """Whether the size is within the session's broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint: broadcast if small, otherwise sort-merge.

        The merge hint yields a plain sort-merge join over two new shuffles, which is the plan shape
        that adaptive query execution needs in order to split skewed partitions.
        """
        return self.rows.hint("broadcast" if self.is_small else "merge")

    @property
    def spread(self) -> DataFrame:
        """The DataFrame, repartitioned across cores if it is small, to parallelize expensive per-row work."""
        num_partitions = min(
            self.rows.sparkSession.sparkContext.defaultParallelism,
            self.n_bytes // _MIN_TASK_BYTES,
        )
        return (
            self.rows.repartition(num_partitions)
            if self.is_small and num_partitions > 1
            else self.rows
        )

    def bounding(self, derived: DataFrame) -> SizedDataFrame:
        """Reuse this size as an upper bound for a filtered, projected or aggregated result, without measuring it."""
        return SizedDataFrame(derived, self.n_rows, self.n_bytes, {})

    def deriving(self, derived: DataFrame) -> SizedDataFrame:
        """Like `bounding`, for shuffled results. Large ones are checkpointed because a salted join reads them twice."""
        return self.bounding(derived) if self.is_small else measure(derived)

    def union(self, other: SizedDataFrame) -> SizedDataFrame:
        """Return the union of both DataFrames, summing their sizes."""
        return SizedDataFrame(
            self.rows.union(other.rows),
            self.n_rows + other.n_rows,
            self.n_bytes + other.n_bytes,
            {},
        )


def measure(rows: DataFrame, **facts: str) -> SizedDataFrame:
    """Checkpoint `rows`, collecting size statistics and the SQL aggregates in `facts` in the same pass."""
    get_checkpoint_dir(rows.sparkSession)
    return _materialize_with_stats(rows, lambda observed: observed.checkpoint(), facts)


def measure_afresh(rows: DataFrame, **facts: str) -> SizedDataFrame:
    """Like `measure`, but write to Parquet instead of checkpointing. Intended for iterative state.

    A checkpoint inherits the optimizer's size estimate, which every self-join squares until query
    planning alone takes minutes. Writing a table resets the estimate to the actual size.
    """
    return _materialize_with_stats(rows, materialize, facts)


def _materialize_with_stats(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    facts: dict[str, str],
) -> SizedDataFrame:
    aggregates = {
        "n_rows": "count(*)",
        "n_bytes": f"sum({_row_size_expr(rows)})",
        **facts,
    }
    observation = Observation()
    materialized = materialize_fn(
        rows.observe(
            observation, *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
        )
    )
    metrics = observation.get
    return SizedDataFrame(
        materialized, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def _row_size_expr(rows: DataFrame) -> str:
    fields = rows.schema.fields
    terms = [f"{8 * len(fields) + 16}L"]
    for field in fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            terms.append(f"coalesce(16 + 9L * array_size(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            terms.append(f"coalesce(4L * octet_length(string(`{field.name}`)), 0)")
    return " + ".join(terms)
