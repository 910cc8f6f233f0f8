"""Streaming SHA-256 digests of ordered groups of texts that may be too large to concatenate into one value."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema

from readspark.llm.batches import Batches

_GROUPS_PER_BATCH = 4096


def compute_ordered_digests(
    df: DataFrame,
    key: str,
    order_by: Column,
    text: Column,
    separator: str,
    mark: Column | None = None,
) -> DataFrame:
    """Compute the hex `sha256` of each `key`'s texts, sorted by `order_by` and joined with `separator`.

    Null texts are skipped. A digest cannot be partially aggregated, so each group streams through a single
    task, which buffers only `marks`: the concatenation of each row's short `mark`.
    """
    mark = lit("") if mark is None else mark
    parts_df = df.select(
        key,
        order_by.alias("_order"),
        text.cast("binary").alias("_text"),
        mark.alias("_mark"),
    )
    schema = df.selectExpr(key, "'' AS sha256", "'' AS marks").schema.toNullable()
    sorted_df = (
        parts_df.repartition(key).sortWithinPartitions(key, "_order").drop("_order")
    )
    return sorted_df.mapInArrow(
        partial(_digest_batches, separator.encode(), to_arrow_schema(schema)), schema
    )


def _digest_batches(separator: bytes, schema: pa.Schema, batches: Batches) -> Batches:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for digest_rows in batched(_digest_groups(separator, rows), _GROUPS_PER_BATCH):
        yield pa.record_batch(list(map(list, zip(*digest_rows))), schema)


def _digest_groups(separator: bytes, rows: Iterator[tuple]) -> Iterator[tuple]:
    for key, group in groupby(rows, itemgetter(0)):
        digest, marks, prefix = sha256(), bytearray(), b""
        for _, text, mark in group:
            marks += mark.encode()
            if text is not None:
                digest.update(prefix + text)
                prefix = separator
        yield key, digest.hexdigest(), marks.decode()
