"""Genomic binning of SAM rows and deduplication of alignments across reruns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from readspark.config import require
from readspark.functions import sam
from readspark.operators.skew import top_n_per_group

BIN_KEYS = ["rname", "bin"]
UNMAPPED_LABEL = "~~UNMAPPED"

_ALIGNMENT_DEDUP_KEYS = ["experiment", "qname", "flag", "rname", "pos", "cigar"]


def with_bin(alignments: DataFrame, bin_size: int) -> DataFrame:
    """Add a `bin` column derived only from `rname` and `pos`. All rows without a contig share one bin."""
    require(bin_size > 0, "the bin size must be positive")
    return alignments.selectExpr("*", f"{sam.genomic_bin(bin_size)} AS bin")


def summarize_bins(binned: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each bin's `label`, minimum and maximum position, and row count, plus any `extra_aggs`."""
    return binned.groupBy(*BIN_KEYS).agg(
        expr(
            f"if({sam.HAS_CONTIG}, concat(rname, '-', min(pos)), '{UNMAPPED_LABEL}') AS label"
        ),
        expr("min(pos) AS first_pos"),
        expr("max(pos) AS last_pos"),
        expr("count(*) AS n_rows"),
        *extra_aggs,
    )


def get_latest_alignments(alignments: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate alignments, keeping the most recently written row for each."""
    order_by = ["aligned_at DESC", "aln_id DESC", *tie_breakers]
    return top_n_per_group(alignments, _ALIGNMENT_DEDUP_KEYS, order_by, 1, "_age").drop(
        "_age"
    )
