"""Read WARC web archives (ISO 28500) and resolve not-modified revisit records to their original content."""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from base64 import b16encode, b32encode
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from readspark.llm.batches import Batches
from readspark.operators.numbering import with_running_totals
from readspark.operators.skew import (
    top_n_per_group,
    broadcast_or_salted_join,
    salted_join,
)
from readspark.scratch import materialize, measure

# Headers that a 304 response may update (RFC 9110, 15.4.5). Headers describing the payload bytes must not change.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters used only to track the traffic source.
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Some crawlers set a revisit's digest to that of the 304 response's own empty body, which is useless as a validator.
_EMPTY_DIGESTS = tuple(
    f"{algorithm.upper()}:{encode(hashlib.new(algorithm).digest()).decode().rstrip('=')}"
    for algorithm in ("sha1", "sha256")
    for encode in (b16encode, b32encode)
)

_RECORD_COLUMNS = "record_id record_type url captured_at profile payload_digest http_status headers payload fault".split()
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,15})\s*$", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNK_BYTES = 1 << 23
_RAW_RECORD_TYPE = pa.struct(
    {
        "warc_head": pa.binary(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "fault": pa.string(),
    }
)


def open_uri(uri: str) -> BinaryIO:
    """Open a local, HDFS, S3, Google Cloud or Azure file as a binary stream, given its URI as reported by Spark."""
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@[]")
    )
    return filesystem.open_input_stream(path, compression=None)


def read_warc(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_in_memory_bytes: int = 1 << 25,
    opener: Callable[[str], BinaryIO] = open_uri,
) -> DataFrame:
    """Read plain or gzipped WARC files of any size into a DataFrame with the `parse_archives` schema.

    Spark loads files of up to `max_in_memory_bytes` directly, from any file system it supports. Larger files are
    streamed through `opener`, so a task buffers only a few records at a time. Both paths produce the same rows.
    """
    files = spark.read.format("binaryFile").load(paths)
    streamed = _parse_records(
        files.filter(col("length") > max_in_memory_bytes).select("_metadata.file_path"),
        opener,
    )
    return parse_archives(files.filter(col("length") <= max_in_memory_bytes)).union(
        streamed
    )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the binary column `content` into one row per WARC record.

    Each row has `record_id`, `record_type`, `url`, `captured_at`, `profile` and `payload_digest`. HTTP
    responses also have `http_status`, `headers` (structs of lowercase `name` and `value`) and `payload`.
    Corrupt input produces a row with the error in `fault`, and parsing resumes at the next record
    where possible. Null or empty content produces no records, and other columns are ignored.
    """
    return _parse_records(
        archives.selectExpr("coalesce(binary(content), X'')"), io.BytesIO
    )


def _parse_records(archives: DataFrame, opener: Callable[..., BinaryIO]) -> DataFrame:
    schema = "warc_head binary, http_head binary, payload binary, fault string"
    raw_records = archives.toDF("archive").mapInArrow(
        partial(_read_record_batches, opener), schema
    )
    with_fields = raw_records.selectExpr("*", f"{_fields('warc_head')} AS fields")
    return with_fields.selectExpr(
        f"{header('fields', 'warc-record-id')} AS record_id",
        f"lower({header('fields', 'warc-type')}) AS record_type",
        f"btrim({header('fields', 'warc-target-uri')}, '<>') AS url",
        f"try_cast({header('fields', 'warc-date')} AS timestamp) AS captured_at",
        f"{header('fields', 'warc-profile')} AS profile",
        f"{header('fields', 'warc-payload-digest')} AS payload_digest",
        r"try_cast(regexp_extract(string(http_head), r'^\S+ +([0-9]{3})') AS int) AS http_status",
        f"{_fields('http_head')} AS headers",
        "payload",
        f"coalesce(fault, if({header('fields', 'warc-truncated')} IS NULL, NULL, 'truncated')) AS fault",
    )


def _read_record_batches(opener: Callable[..., BinaryIO], batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for archive in (value for batch in batches for value in batch["archive"]):
        with io.BufferedReader(opener(archive.as_py())) as source:
            for record in _iter_raw_records(source):
                buffer.append(record)
                buffered_bytes += sum(len(part) for part in record if part)
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(buffer, _RAW_RECORD_TYPE)
                    )
                    buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, _RAW_RECORD_TYPE))


def _iter_raw_records(source: io.BufferedReader) -> Iterator[tuple]:
    """Split an archive into records by Content-Length, since a payload may contain anything, even other records."""
    stream = gzip.open(source) if source.peek(2).startswith(b"\x1f\x8b") else source
    is_resyncing = False
    try:
        for line in iter(stream.readline, b""):
            if not line.startswith(b"WARC/"):
                if line.strip() and not is_resyncing:
                    is_resyncing = True
                    yield None, None, None, "stray_bytes"
                continue
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            warc_head = b"".join(header_lines)
            is_resyncing = not (
                length_match := _CONTENT_LENGTH_PATTERN.search(warc_head)
            )
            if is_resyncing:
                yield warc_head, None, None, "no_length"
                continue
            block = _read_up_to(stream, int(length_match[1]))
            http_head, *payload = (
                _BLANK_LINE_PATTERN.split(block, 1)
                if block.startswith(b"HTTP/")
                else (None, block)
            )
            yield warc_head, http_head, b"".join(payload), (
                "truncated" if len(block) < int(length_match[1]) else None
            )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None, None, None, "bad_compression"


def _read_up_to(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _fields(head_col: str) -> str:
    lines = rf"split(regexp_replace(make_valid_utf8(string({head_col})), r'\r?\n[ \t]+', ' '), r'\r?\n')"
    name = "lower(trim(substring_index(line, ':', 1)))"
    value = r"btrim(substr(line, instr(line, ':') + 1), ' \t')"
    field_lines = f"filter({lines}, (line, i) -> i > 0 AND contains(line, ':'))"
    return f"coalesce(transform({field_lines}, line -> struct({name} AS name, {value} AS value)), array())"


def header(headers: str, name: str) -> str:
    """Return a SQL expression for the first value of a header, or null if it is missing."""
    return f"get(filter({headers}, field -> field.name = '{name}'), 0).value"


def canonical_url(url: str) -> str:
    """Return a SQL expression that normalizes a URL, yielding null if it lacks a scheme or host.

    The scheme and host are lowercased. User info, default port, fragment and tracking parameters are
    removed, the remaining parameters are sorted, and an empty path becomes `/`.
    """
    pattern = (
        r"^\s*([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#\s]+)([^?#]*)\??([^#]*)"
    )
    scheme, host, path, query = (
        f"regexp_extract({url}, r'{pattern}', {group})" for group in (1, 2, 3, 4)
    )
    origin = rf"regexp_replace(lower({scheme} || {host}), r'^(http://.*):80$|^(https://.*):443$', '$1$2')"
    query_params = f"filter(split({query}, '&'), pair -> pair != '' AND pair NOT RLIKE '{_TRACKING_PARAM_PATTERN}')"
    path_and_query = f"concat_ws('?', '/' || substr(rtrim({path}), 2), nullif(array_join(sort_array({query_params}), '&'), ''))"
    return f"nullif({origin}, '') || {path_and_query}"


def resolve_revisits(records: DataFrame, require_validator: bool = False) -> DataFrame:
    """Match each revisit in `records` (in the `parse_archives` schema) to its original, returning one row per revisit.

    The original of a revisit is the latest complete 200 response for its canonical URL that is at
    least a millisecond earlier. Ties are broken by the highest record ID. The strongest validator
    present on both records must match: payload digest, then ETag (weak comparison), then
    Last-Modified date. A revisit's digest is ignored if it is that of an empty body. There is no
    fallback to an older response. The `resolution` column is:

    - `resolved`, or `unverified` if the records have no validator in common. These rows have the
      original's `payload`, and its `headers` with the updatable ones replaced by the revisit's.
      With `require_validator`, both columns are null for unverified rows.
    - `validator_mismatch`, `no_earlier_response`, `other_profile` if the revisit is not a "not
      modified" response, or `malformed` if it is corrupt or its URL or timestamp is null or unparseable.

    Duplicate revisits each produce a row, while responses are deduplicated. Null IDs, headers and
    payloads are passed through unchanged, as are payloads of any length. Other columns are ignored, and
    empty input produces empty output.
    """
    materialized = materialize(
        records.filter(
            "record_type = 'revisit' OR record_type = 'response' AND http_status = 200 AND fault IS NULL"
        )
        .select(*_RECORD_COLUMNS)
        .selectExpr(
            "*",
            f"{canonical_url('url')} AS canonical_url",
            "unix_millis(captured_at) AS at",
        ),
        compression="zstd",
    )
    revisits = materialized.filter("record_type = 'revisit'").drop("payload")
    responses = materialized.filter(
        "record_type = 'response' AND canonical_url IS NOT NULL AND at IS NOT NULL"
    ).selectExpr(
        "canonical_url",
        "at AS original_at",
        "record_id AS original_id",
        "payload_digest AS original_digest",
        "headers AS original_headers",
        "payload",
    )
    with_original_at = broadcast_or_salted_join(
        revisits,
        measure(_as_of_join(revisits, responses)),
        ["canonical_url", "at"],
        "left",
    )
    join_keys = ["canonical_url", "original_at"]
    originals = top_n_per_group(
        responses,
        join_keys,
        ["original_id DESC", "xxhash64(payload, original_headers)"],
        1,
    )
    joined = salted_join(
        with_original_at,
        originals,
        join_keys,
        "left",
        samples=(with_original_at, responses),
    )

    is_usable = (
        "resolution = 'resolved'"
        if require_validator
        else "resolution IN ('resolved', 'unverified')"
    )
    updated_headers = f"filter(coalesce(headers, array()), field -> field.name IN {UPDATABLE_HEADERS})"
    unchanged_headers = f"filter(coalesce(original_headers, array()), old -> NOT exists({updated_headers}, new -> new.name = old.name))"
    return joined.selectExpr("*", f"{_resolution_sql()} AS resolution").selectExpr(
        "record_id",
        "url",
        "canonical_url",
        "captured_at",
        "resolution",
        "original_id",
        "timestamp_millis(original_at) AS original_captured_at",
        f"if({is_usable}, concat({unchanged_headers}, {updated_headers}), NULL) AS headers",
        f"if({is_usable}, payload, NULL) AS payload",
    )


def _as_of_join(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the timestamp of the latest earlier response for each revisited URL and timestamp `at`.

    Only distinct timestamps are sorted, in bounded blocks, so this tolerates arbitrary skew on a single URL.
    """
    revisit_events = revisits.selectExpr(
        "canonical_url", "at", "bigint(NULL) AS answered", "true AS is_asked"
    )
    response_events = responses.selectExpr(
        "canonical_url", "original_at + 1", "original_at", "false"
    )
    timeline = (
        revisit_events.dropna(subset=["canonical_url", "at"])
        .union(response_events)
        .groupBy("canonical_url", "at")
        .agg(F.max("answered").alias("answered"), F.max("is_asked").alias("is_asked"))
    )
    latest = with_running_totals(
        timeline, ["canonical_url"], "at", original_at=("max", "answered")
    )
    return latest.filter("is_asked AND original_at IS NOT NULL").select(
        "canonical_url", "at", "original_at"
    )


def _resolution_sql() -> str:
    header_cols = ("headers", "original_headers")
    etags = [
        f"""btrim(regexp_replace({header(header_col, 'etag')}, '^W/', ''), '"')"""
        for header_col in header_cols
    ]
    modified_dates = [header(header_col, "last-modified") for header_col in header_cols]
    algorithms = [
        f"upper(substring_index({digest}, ':', 1))"
        for digest in ("payload_digest", "original_digest")
    ]
    digests_comparable = f"{' = '.join(algorithms)} AND btrim(upper(payload_digest), '=') NOT IN {_EMPTY_DIGESTS}"
    digests_match = f"if({digests_comparable}, upper(payload_digest) = upper(original_digest), NULL)"
    validator_matches = (
        f"coalesce({digests_match}, {' = '.join(etags)}, {' = '.join(modified_dates)})"
    )
    return f"""CASE WHEN canonical_url IS NULL OR at IS NULL OR fault IS NOT NULL THEN 'malformed'
        WHEN NOT coalesce(endswith(profile, '/server-not-modified') OR http_status = 304, false) THEN 'other_profile'
        WHEN original_at IS NULL THEN 'no_earlier_response'
        ELSE CASE {validator_matches} WHEN true THEN 'resolved' WHEN false THEN 'validator_mismatch' ELSE 'unverified' END END"""
