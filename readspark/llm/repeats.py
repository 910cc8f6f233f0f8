"""Exact substring deduplication: remove long passages that repeat in a corpus, using suffix arrays.

A single suffix array would be many times the size of the corpus, so suffixes are partitioned into shards.
The partition key (`anchor`) is a window's *minimizer*: the lowest hash among its long q-grams. Equal windows
have equal minimizers, as do most adjacent windows, which are shuffled together as one *segment* of text.

1. A minimizer that occurs once forms a bucket that needs no sorting, so its text is never shuffled.
2. Identical segments are deduplicated before sorting and marked as having multiple owners.
3. Segments with the same minimizer go to one shard, where bucket-pointer refinement sorts their suffixes.
4. Oversized buckets are repartitioned using longer q-grams. These can grow to the full
   window length, so every bucket can be split and no repeat is missed.

Symbols are bytes, or word hashes when passages are measured in words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh3_128_digest, xxh32_intdigest

from readspark.errors import OptionError
from readspark.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    concat_ranges,
    make_document_udf,
    rebatch_by_bytes,
)
from readspark.llm.rows import TEXT_BYTES_SQL, row_key
from readspark.llm.suffix_array import (
    QGRAM_BYTES,
    MULTIPLE_OWNERS,
    encode_qgrams,
    find_repeated_windows,
)
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import SizedDataFrame, ScratchTables, measure, workbench

_HASH_BATCH_BYTES = 1 << 17
_SHARD_REDUCTION_FACTOR = 16
_BUCKETS_PER_SHARD = 32
_WORD_HASH_BYTES = 4
_OWNER_ID_SQL = (
    f"shiftrightunsigned(xxhash64(piece), 2) + {MULTIPLE_OWNERS + 1} AS owner"
)


@dataclass(frozen=True)
class _ShardingConfig:
    """Sharding settings for windows of `length` symbols of `width` bytes, with a minimizer over `n_grams` q-grams.

    If `within_owner` is true, a window that recurs only within its own document also counts as a repeat.
    """

    length: int
    n_grams: int
    shard_bytes: int
    width: int = 1
    within_owner: bool = True

    @property
    def joint_owner(self) -> str:
        """SQL aggregate that returns a group's `owner`, or `MULTIPLE_OWNERS` if the group counts as a repeat."""
        is_repeated_sql = (
            "count(*) > 1" if self.within_owner else "min(owner) != max(owner)"
        )
        return f"if({is_repeated_sql}, {MULTIPLE_OWNERS}, min(owner))"

    @property
    def bucket_bytes(self) -> int:
        """Maximum bytes per minimizer. A small fraction of a shard, so that hash partitioning balances the tasks."""
        return max(self.shard_bytes // _BUCKETS_PER_SHARD, 2 * self.length * self.width)


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove repeated substrings and return each row's `doc_id`, `row_key`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs at another
    position, in any document, overlapping or not. All occurrences are removed. Spans are the maximal
    removed byte ranges, with exclusive ends. A span may split a multibyte character, so
    `kept` is binary. Each task sorts about `shard_bytes` of text at a time.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Texts are never
    truncated. Duplicate rows count as repeats of each other and each produce an output row. A null
    `doc_id` is treated like any other id. Other columns are ignored, and empty input gives empty output.
    """
    if min_bytes < 1 or shard_bytes < 1:
        raise OptionError("min_bytes and shard_bytes must be positive")
    texts = documents.select(
        "doc_id", row_key().alias("piece"), expr(f"{TEXT_BYTES_SQL} AS data")
    )
    sequences = texts.filter(f"length(data) >= {min_bytes}").selectExpr(
        "piece", _OWNER_ID_SQL, "data"
    )
    config = _ShardingConfig(min_bytes, max(3 * min_bytes // 4, 1), shard_bytes)
    with workbench(documents.sparkSession) as scratch, limit_arrow_batch_size(
        documents.sparkSession
    ):
        repeated_spans = measure(
            _merge_spans(_find_repeated_spans(scratch, sequences, config))
        )
    with_spans = texts.join(repeated_spans.lookup, "piece", "left").withColumn(
        "spans", expr("coalesce(spans, array())")
    )
    remaining_bytes = make_document_udf(_remove_spans, "binary")(
        expr("if(size(spans) > 0, data, NULL)"), "spans"
    )
    output_exprs = (
        "doc_id",
        "piece AS row_key",
        "bigint(length(data)) AS n_bytes",
        "spans",
    )
    return with_spans.select(
        *map(expr, output_exprs), coalesce(remaining_bytes, "data").alias("kept")
    )


def find_shared_passages(
    documents: DataFrame, min_words: int = 51, shard_bytes: int = 1 << 21
) -> SizedDataFrame:
    """Return the `row_key` and `passages` of each document that shares `min_words` consecutive words with another.

    Passages are the maximal shared word ranges, zero-based with exclusive ends. Words are split on ASCII
    whitespace and compared by a 32-bit hash, so matching ignores spacing but is case-sensitive. Text that
    repeats only within one document is not reported.

    Null, empty and too-short texts never match. Texts are never truncated. Rows with the same id and text
    count as one document. Other columns are ignored, and empty input gives empty output.
    """
    if min_words < 1 or shard_bytes < 1:
        raise OptionError("min_words and shard_bytes must be positive")
    word_hashes = make_document_udf(_hash_words, "binary")(expr(TEXT_BYTES_SQL))
    config = _ShardingConfig(
        min_words,
        max(3 * min_words // 4, 1),
        shard_bytes,
        _WORD_HASH_BYTES,
        within_owner=False,
    )
    with workbench(documents.sparkSession) as scratch, limit_arrow_batch_size(
        documents.sparkSession
    ):
        words = scratch.store(
            "words",
            documents.select(row_key().alias("piece"), word_hashes.alias("data")),
        )
        sequences = words.filter(
            f"length(data) >= {min_words * _WORD_HASH_BYTES}"
        ).selectExpr("piece", _OWNER_ID_SQL, "data")
        return measure(
            _merge_spans(_find_repeated_spans(scratch, sequences, config)).toDF(
                "row_key", "passages"
            )
        )


def _hash_words(text: bytes) -> bytes:
    return np.fromiter(map(xxh32_intdigest, text.split()), np.uint32).tobytes()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per `piece`. Spans are never nested, so sorting by start also sorts by end."""
    starts_sql = "filter(found, (span, i) -> coalesce(span.start > get(found, i - 1).end, true)).start"
    ends_sql = "filter(found, (span, i) -> coalesce(span.end < get(found, i + 1).start, true)).end"
    return (
        spans.groupBy("piece")
        .agg(expr("sort_array(collect_set(struct(start, end))) AS found"))
        .selectExpr(
            "piece",
            f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a AS start, b AS end)) AS spans",
        )
    )


def _remove_spans(data: bytes | None, spans: list[dict]) -> bytes | None:
    if data is None:
        return None
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(data),
    ]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _find_repeated_spans(
    scratch: ScratchTables, sequences: DataFrame, dealing: _ShardingConfig
) -> DataFrame:
    """Return the `start` and `end` of each run of repeated windows in `sequences` (`piece`, `owner`, `data`)."""
    level = dealing.n_grams
    schema = "piece binary, owner long, offset long, size long, anchor long, digest binary, recurs boolean"
    segments = scratch.store(
        f"stretches{level}",
        sequences.mapInArrow(partial(_split_by_minimizer, dealing), schema),
    )
    is_shared = expr(
        f"{dealing.joint_owner} = {MULTIPLE_OWNERS} OR bool_or(recurs AND {dealing.within_owner}) AS is_shared"
    )
    shared_keys = (
        segments.groupBy("anchor").agg(is_shared).filter("is_shared").select("anchor")
    )
    segments = scratch.store(
        f"stretches{level}",
        broadcast_or_salted_join(
            segments, scratch.measure("shared", shared_keys), ["anchor"], "left_semi"
        ),
    )

    distinct_segments = scratch.store(
        "distinct",
        segments.groupBy("anchor", "digest", "size").agg(
            expr(f"{dealing.joint_owner} AS owner"),
            expr("min(struct(piece, offset)) AS example"),
        ),
    )
    excerpt_sql = f"struct(anchor, digest, owner, example.offset * {dealing.width}, size * {dealing.width})"
    excerpt_ranges = distinct_segments.groupBy("example.piece").agg(
        expr(f"collect_list({excerpt_sql}) AS excerpts")
    )
    with_ranges = sequences.select("piece", "data").join(
        scratch.measure("wanted", excerpt_ranges).lookup, "piece"
    )
    texts = with_ranges.mapInArrow(
        _extract_excerpts, "anchor long, piece binary, owner long, data binary"
    )

    bucket_sizes = distinct_segments.groupBy("anchor").agg(F.sum("size").alias("size"))
    skewed_keys = measure(
        bucket_sizes.filter(f"size * {dealing.width} > {dealing.bucket_bytes}").select(
            "anchor"
        )
    )
    if skewed_keys.n_rows and dealing.n_grams > 1:
        texts = scratch.store(f"texts{level}", texts)
        finer_config = replace(
            dealing, n_grams=max(dealing.n_grams // _SHARD_REDUCTION_FACTOR, 1)
        )
        resharded_spans = _find_repeated_spans(
            scratch, texts.join(skewed_keys.lookup, "anchor", "left_semi"), finer_config
        )
        resharded_spans = _merge_spans(resharded_spans).selectExpr(
            "piece", "inline(spans)"
        )
        spans = _find_repeats_by_shard(
            texts.join(skewed_keys.lookup, "anchor", "left_anti"), dealing
        ).union(resharded_spans)
    else:
        spans = _find_repeats_by_shard(texts, dealing)
    spans_by_digest = scratch.measure(
        f"found{level}", spans.withColumnRenamed("piece", "digest")
    )
    segment_spans = broadcast_or_salted_join(
        segments.select("digest", "piece", "offset"), spans_by_digest, ["digest"]
    )
    return segment_spans.selectExpr(
        "piece", "offset + start AS start", "offset + end AS end"
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    product = hashes * np.uint64(0x9E3779B97F4A7C15)
    product ^= product >> np.uint64(29)
    return product


def _compute_minimizers(
    data: bytes, dealing: _ShardingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer, and the indices of windows whose last q-gram is their minimizer.

    Both the q-gram hashes and the sliding minima are computed by doubling the covered range at each step.
    """
    gram_length = dealing.length - dealing.n_grams + 1
    width = dealing.width
    covered = min(QGRAM_BYTES // width, gram_length)
    values = encode_qgrams(data, covered * width, width)[
        : len(data) // width - covered + 1
    ]
    while covered < gram_length:
        step = min(covered, gram_length - covered)
        values = _mix_hashes(values[:-step]) + values[step:]
        covered = covered + step
    hashes = _mix_hashes(values)
    values, covered = hashes, 1
    while covered < dealing.n_grams:
        step = min(covered, dealing.n_grams - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values.view(np.int64), np.flatnonzero(
        hashes[dealing.n_grams - 1 :] == values
    )


def _split_by_minimizer(dealing: _ShardingConfig, batches: Batches) -> Batches:
    length, width = dealing.length, dealing.width
    for batch in rebatch_by_bytes(batches, "data", _HASH_BATCH_BYTES):
        data = b"".join(batch["data"].to_pylist())
        sizes = pc.binary_length(batch["data"]).to_numpy().astype(np.int64) // width
        row_offsets = np.cumsum(sizes) - sizes
        start_limits = row_offsets + sizes - length + 1
        minimizers, entry_windows = _compute_minimizers(data, dealing)
        boundaries = np.unique(
            np.r_[
                np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                row_offsets,
                start_limits,
            ]
        )

        # Periodic text keeps the same minimizer throughout, so split long runs further.
        n_splits = -(-np.diff(boundaries) // length)
        start = np.repeat(boundaries[:-1], n_splits) + length * concat_ranges(n_splits)
        end = (
            np.minimum(np.repeat(boundaries[1:], n_splits), start + length) + length - 1
        )
        row = np.searchsorted(row_offsets, start, "right") - 1
        in_bounds = start < start_limits[row]
        start, end, row = start[in_bounds], end[in_bounds], row[in_bounds]

        # A segment can contain an internal repeat only if its minimizer occurs again after the first window.
        recurs = np.searchsorted(
            entry_windows, end - length, "right"
        ) > np.searchsorted(entry_windows, start, "right")
        digests = [
            xxh3_128_digest(data[byte_start:byte_end])
            for byte_start, byte_end in (width * np.c_[start, end]).tolist()
        ]
        yield pa.record_batch(
            {
                "piece": batch["piece"].take(row),
                "owner": batch["owner"].take(row),
                "offset": start - row_offsets[row],
                "size": end - start,
                "anchor": minimizers[start],
                "digest": pa.array(digests, pa.binary()),
                "recurs": recurs,
            }
        )


def _extract_excerpts(batches: Batches) -> Batches:
    for batch in batches:
        deduped = batch.take(pc.index_in(pc.unique(batch["piece"]), batch["piece"]))
        texts = deduped["data"].to_pylist()
        minimizer, digest, owner, offset, size = deduped["excerpts"].flatten().flatten()
        locations = (
            column.to_numpy().tolist()
            for column in (pc.list_parent_indices(deduped["excerpts"]), offset, size)
        )
        data = pa.array(
            [texts[row][start : start + n] for row, start, n in zip(*locations)],
            pa.binary(),
        )
        yield pa.record_batch(
            {"anchor": minimizer, "piece": digest, "owner": owner, "data": data}
        )


def _find_repeats_by_shard(texts: DataFrame, dealing: _ShardingConfig) -> DataFrame:
    partitioned = (
        texts.select("anchor", "piece", "owner", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(
        partial(_find_repeats, dealing), "piece binary, start long, end long"
    )


def _iter_shards(batches: Batches, shard_bytes: int) -> Iterator[list[tuple]]:
    """Group rows sorted by minimizer into shards, keeping each minimizer's rows together."""
    shard, size = [], 0
    for _, bucket in groupby(
        (row for batch in batches for row in zip(*batch.to_pydict().values())),
        itemgetter(0),
    ):
        for row in bucket:
            shard.append(row)
            size += len(row[-1])
        if size >= shard_bytes // 2:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _find_repeats(dealing: _ShardingConfig, batches: Batches) -> Batches:
    for shard in _iter_shards(batches, dealing.shard_bytes):
        _, digests, owners, texts = zip(*shard)
        sizes = np.array([len(text) for text in texts]) // dealing.width
        row_offsets = np.cumsum(sizes) - sizes
        n_windows = sizes - dealing.length + 1
        window_owners = np.repeat(
            np.c_[owners, np.zeros_like(sizes)].ravel(),
            np.c_[n_windows, sizes - n_windows].ravel(),
        )
        starts = find_repeated_windows(
            b"".join(texts),
            window_owners,
            dealing.length,
            dealing.width,
            dealing.within_owner,
        )
        if not len(starts):
            continue
        row = np.searchsorted(row_offsets, starts, "right") - 1
        breaks = np.flatnonzero((np.diff(starts) > 1) | (np.diff(row) > 0))
        first = np.r_[0, breaks + 1]
        last = np.r_[breaks, len(starts) - 1]
        offsets = starts - row_offsets[row]
        span_digests = pa.array(digests, pa.binary()).take(row[first])
        yield pa.record_batch(
            {
                "piece": span_digests,
                "start": offsets[first],
                "end": offsets[last] + dealing.length,
            }
        )
