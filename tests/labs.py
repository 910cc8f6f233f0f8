"""Helpers to run each query once per dataset, cache the result and read its output files."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from importlib import import_module
from pathlib import Path

import pyarrow.dataset as ds
from pyspark.sql import Row, SparkSession

from readspark.queries.catalog import writes_files
from readspark.session import BROADCAST_BYTES_KEY, overridden
from readspark.sources.tables import load
from tests.comparing import collect_rows, run_duckdb_query
from tests.expected_searches import ExpectedSearches

NO_OPTIMIZATION_SETTINGS = {
    BROADCAST_BYTES_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's reference SQL from its sibling `_sql` module, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of a directory's part files, in path order."""
    part_files = sorted([*folder.glob("part-*"), *folder.glob("part=*/part-*")])
    return b"".join(path.read_bytes() for path in part_files).decode().split("\n")[:-1]


def read_table_rows(folder: Path, *columns: str) -> list[tuple]:
    """Read the given columns of an output table as tuples, in file order."""
    dataset = ds.dataset(folder, partitioning="hive")
    return (
        list(zip(*dataset.to_table(columns=list(columns)).to_pydict().values()))
        if dataset.files
        else []
    )


@dataclass(frozen=True)
class Run:
    columns: list[str]
    rows: list[Row]
    output: Path


class Lab:
    """A directory of input tables with cached results for the queries run against it."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        output_dir: Path,
        overrides: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.tables = tables_dir
        self.outputs = output_dir
        self.overrides = overrides or {}
        self.expected = ExpectedSearches(tables_dir)
        self._runs: dict[Callable, Future[Run]] = {}

    def run(self, query: Callable) -> Run:
        self.run_ahead([query])
        return self._runs[query].result()

    def run_ahead(self, queries: Iterable[Callable]) -> None:
        """Run queries concurrently to save time. Errors are deferred to the test that requests the result."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            self._runs |= {
                query: pool.submit(self._run, query)
                for query in queries
                if query not in self._runs
            }

    def _run(self, query: Callable) -> Run:
        output_path = self.outputs / query.__name__
        session = self.spark.newSession()
        with overridden(session, self.overrides):
            df = query(session, self.tables, *[str(output_path)] * writes_files(query))
            return Run(
                df.columns,
                [Row(*df.columns)(*row) for row in collect_rows(df)],
                output_path,
            )

    def sql(self, query: str, columns: list[str] | None = None) -> list[tuple]:
        return run_duckdb_query(self.tables, query, columns)

    def table(self, name: str):
        return load(self.spark, self.tables, name)
