"""Path checks, atomic commits and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from readspark.errors import InputError, OutputExistsError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path`, or the first non-hidden file under it, has a `.parquet` extension."""
    while not path.rstrip("/").endswith(".parquet"):
        if not is_directory(spark, path) or not (
            visible_names := names(spark, path, "[!._]*")
        ):
            return False
        path = f"{path}/{visible_names[0]}"
    return True


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that is independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of `path`, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names in `folder` that match a glob pattern; empty if `folder` does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses)


def require_inputs_exist(spark: SparkSession, *paths: str | None) -> None:
    """Raise InputError if any path is missing. None marks an omitted optional input and is skipped."""
    missing = [path for path in paths if path is not None and not exists(spark, path)]
    if missing:
        raise InputError(f"input does not exist: {', '.join(missing)}")


def require_outputs_absent(spark: SparkSession, *paths: str) -> None:
    """Raise OutputExistsError if any of the paths exists."""
    existing = [path for path in paths if exists(spark, path)]
    if existing:
        raise OutputExistsError(f"output already exists: {', '.join(existing)}")


def make_staging_path(folder: str) -> str:
    """Return a unique staging path in `folder` for incomplete output. Spark's readers ignore it."""
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the staged output `draft` to `path`, so readers never see a partial write."""
    require_outputs_absent(spark, path)
    fs, source = _resolve_hadoop_path(spark, draft)
    _, target = _resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {draft} to {path}")


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for an output directory, and atomically rename it to `path` if the block succeeds."""
    target = qualify_path(spark, path)
    staging_dir = TemporaryDirectory(spark, target.rpartition("/")[0], "_draft")
    try:
        yield f"{staging_dir.path}/output"
        publish(spark, f"{staging_dir.path}/output", target)
    finally:
        staging_dir.remove()


def write_metadata_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small metadata file atomically."""
    staging_path = make_staging_path(folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, staging_path, f"{folder}/{name}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryDirectory:
    """A uniquely named directory in `parent`, deleted by `remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Recursively delete the directory that this object created."""
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
