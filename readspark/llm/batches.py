"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from readspark.session import overridden

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD_BYTES = 64


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the Arrow batch size. Both the JVM and Python retain the memory of their largest batch."""
    return overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def make_document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each document in a batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *[column.to_pylist() for column in columns])), arrow_type
        )

    return arrow_udf(apply, return_type)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Rebatch rows by the size of `column`, ending each batch with the row that reaches `target_bytes`.

    String and binary values are measured by length. An integer value is taken as the row's size in bytes.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = (
            batch[column]
            if pa.types.is_integer(batch[column].type)
            else pc.binary_length(batch[column])
        )
        end_offsets = np.cumsum(sizes.to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES)
        start, consumed_bytes = 0, 0
        while start < len(end_offsets):
            stop = min(
                np.searchsorted(
                    end_offsets, consumed_bytes + target_bytes - buffered_bytes
                )
                + 1,
                len(end_offsets),
            )
            buffer.append(batch.slice(start, stop - start))
            buffered_bytes += end_offsets[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = end_offsets[stop - 1]
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Stream each group through `func`, sorted by `order_by`. Keys must be non-null integers."""

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            key_changed = np.any(
                [np.diff(batch[key].to_numpy()) for key in keys], axis=0
            )
            for start, stop in pairwise(
                [0, *np.flatnonzero(key_changed) + 1, len(batch)]
            ):
                yield batch.slice(start, stop - start)

    def apply(batches: Batches) -> Batches:
        for _, group in groupby(
            split_by_key(batches), lambda batch: [batch[key][0].as_py() for key in keys]
        ):
            yield from func(group)
            pa.default_memory_pool().release_unused()

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(apply, schema)
    )


def streaming_cogroup(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames so that only each key's `buffered_df` rows have to fit in memory.

    `func` is called for each key present on both sides. Both of its inputs have the columns of both DataFrames.
    """

    def apply(group: Batches) -> Batches:
        buffer = []
        for batch in group:
            n_buffered = batch["is_streamed"].false_count
            if n_buffered:
                buffer.append(batch.slice(0, n_buffered))
            if buffer and n_buffered < len(batch):
                yield from func(
                    pa.Table.from_batches(buffer),
                    chain([batch.slice(n_buffered)], group),
                )

    sides = buffered_df.withColumn("is_streamed", lit(False)), streamed_df.withColumn(
        "is_streamed", lit(True)
    )
    return map_sorted_groups(
        sides[0].unionByName(sides[1], allowMissingColumns=True),
        keys,
        ["is_streamed"],
        apply,
        schema,
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 31-bit keys."""
    order = np.left_shift(keys, 32, dtype=np.int64)
    order |= np.arange(len(keys), dtype=np.uint32)
    order.sort()
    order &= 0xFFFFFFFF
    return order


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs, both in ascending order."""
    order = stable_argsort(keys)
    for indices in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        if len(indices):
            yield int(keys[indices[0]]), indices


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size in `sizes`."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
