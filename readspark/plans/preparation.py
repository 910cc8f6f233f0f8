"""Deduplicate, validate and number reads before mapping."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from readspark import files
from readspark.config import ReadFilter
from readspark.operators.reads import (
    READ_SET_KEYS,
    deduplicate_reads,
    validate_reads,
    number_valid_reads,
    read_summary,
)
from readspark.reporting import quarantine_rows
from readspark.scratch import measure
from readspark.session import run_concurrently
from readspark.sinks.writers import write_table

READ_COLUMNS = ("experiment", "mate", "name", "seq", "qual")


def write_read_summary(validated_reads: DataFrame, path: str) -> None:
    """Write read counts per experiment and mate, and report any read set with no valid reads as an error."""
    summary = measure(read_summary(validated_reads)).rows
    write_table(summary, path)
    quarantine_rows(
        summary.filter("n_kept = 0"),
        f"{path}/_errors",
        "read sets that keep no read",
        logging.ERROR,
    )


def prepare_reads(
    reads: DataFrame, output: str, read_filter: ReadFilter = ReadFilter()
) -> DataFrame:
    """Write the numbered valid reads to `kept` and counts to `summary`. Return each read's validation result."""
    spark = reads.sparkSession
    files.require_outputs_absent(spark, output)
    validated_reads = number_valid_reads(
        validate_reads(deduplicate_reads(reads, *READ_COLUMNS), read_filter)
    )
    run_concurrently(
        spark,
        lambda: write_table(
            validated_reads.filter("reason IS NULL").drop("reason"),
            f"{output}/kept",
            by=READ_SET_KEYS,
        ),
        lambda: write_read_summary(validated_reads, f"{output}/summary"),
    )
    return validated_reads.select(
        "read_id", *READ_SET_KEYS, "read_len", "reason", "kept_no"
    )
