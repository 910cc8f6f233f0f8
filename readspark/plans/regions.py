"""Build a region index for coordinate-sorted SAM output, and read it in full or by genomic region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from readspark import files
from readspark.errors import InputError
from readspark.functions import cigar, sam
from readspark.functions.text import split_tabs
from readspark.operators.columns import evaluate_once
from readspark.operators.intervals import index_intervals, overlap_join
from readspark.operators.numbering import number_rows
from readspark.scratch import measure
from readspark.session import batched_listing
from readspark.sinks.writers import write_table
from readspark.sources.lines import scan_text

REGION_COLUMNS = ["contig", "region_start", "region_end"]

_INDEX_DIR = "_index"
_INDEX_SCHEMA = "part string, contig string, start bigint, end bigint, n_lines bigint"
_PART_EXPR = r"regexp_extract(location, r'(?:part=[^/]*/)?[^/]*\z', 0) AS part"


def write_region_index(spark: SparkSession, sam_path: str) -> None:
    """Write an index of the minimum `start` and maximum `end` of the hits per `part` file and `contig`.

    `n_lines` counts those hits. In the row with a null contig, it counts the part file's remaining lines.
    """
    spans = _with_spans(
        scan_text(spark, sam_path).selectExpr(
            "_metadata.file_path AS location", "value AS line"
        )
    )
    agg_exprs = "min(start) AS start", "max(end) AS end", "count(*) AS n_lines"
    part_stats = spans.groupBy("location", "contig").agg(*map(expr, agg_exprs))
    write_table(
        part_stats.selectExpr(_PART_EXPR, "* EXCEPT (location)"),
        f"{sam_path}/{_INDEX_DIR}",
    )


def read_ordered_lines(spark: SparkSession, sam_path: str) -> DataFrame:
    """Return each `line` with its 1-based `line_no`, using the line counts stored in the index.

    Part files are bounded in size, so each one can be read whole.
    """
    line_counts = (
        _index(spark, sam_path).groupBy("part").agg(expr("int(sum(n_lines)) AS n"))
    )
    offsets = measure(
        line_counts.selectExpr("*", "sum(n) OVER (ORDER BY part) - n AS n_before")
    )
    with batched_listing(spark):
        part_files = spark.read.text(sam_path, wholetext=True, recursiveFileLookup=True)
    return (
        part_files.selectExpr("_metadata.file_path AS location", "value")
        .selectExpr(_PART_EXPR, "value")
        .join(offsets.lookup, "part")
        .selectExpr(
            "n_before", r"posexplode(slice(split(value, '\n'), 1, n)) AS (at, line)"
        )
        .selectExpr("n_before + at + 1 AS line_no", "line")
    )


def fetch_regions(sam_path: str, regions: DataFrame) -> DataFrame:
    """Return the hits that overlap each distinct region, with a 1-based `hit_no`, `pos` and the SAM `line`.

    `regions` has the columns `contig`, `region_start` and `region_end`. Part files are pruned by the span of
    their hits, so a hit is found even if it starts in an earlier file or only its intron overlaps the region.
    """
    spark = regions.sparkSession
    valid_regions = regions.selectExpr(
        "contig", "region_start AS start", "region_end AS end"
    ).filter("start < end")
    region_intervals = index_intervals(valid_regions.distinct())
    part_intervals = index_intervals(
        _index(spark, sam_path).filter("contig IS NOT NULL")
    )
    matching_parts = (
        overlap_join(valid_regions, part_intervals, ["contig"])
        .select("part")
        .distinct()
        .collect()
    )
    lines = scan_text(
        spark, [f"{sam_path}/{part}" for (part,) in matching_parts]
    ).withColumnRenamed("value", "line")
    overlaps = overlap_join(
        _with_spans(lines).filter("contig IS NOT NULL"), region_intervals, ["contig"]
    ).selectExpr(
        "contig",
        "target_start AS region_start",
        "target_end AS region_end",
        "int(start + 1) AS pos",
        "line",
    )
    return number_rows(overlaps, REGION_COLUMNS, ["pos", "line"], "hit_no").select(
        *REGION_COLUMNS, "hit_no", "pos", "line"
    )


def _index(spark: SparkSession, sam_path: str) -> DataFrame:
    if not files.exists(spark, f"{sam_path}/{_INDEX_DIR}"):
        raise InputError(f"{sam_path} is no ordered SAM text with a region index")
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{sam_path}/{_INDEX_DIR}/*.parquet"
    )


def _with_spans(lines: DataFrame) -> DataFrame:
    """Add `contig`, `start` and `end` columns, which are null unless the line is a mapped alignment."""
    int_exprs = [
        f"try_cast(get(fields, {sam.FIELDS.index(name)}) AS int) AS {name}"
        for name in ("flag", "pos")
    ]
    string_exprs = [
        f"get(fields, {sam.FIELDS.index(name)}) AS {name}"
        for name in ("rname", "cigar")
    ]
    end_expr = (
        f"pos - 1L + {cigar.total_length('cigar', cigar.REFERENCE_CONSUMING_OPS)}"
    )
    span_expr = f"if(fields[0] != '@CO' AND {sam.IS_MAPPED}, struct(rname AS contig, pos - 1L AS start, {end_expr} AS end), NULL)"
    parsed = evaluate_once(lines, fields=split_tabs("line", 7)).selectExpr(
        "*", *int_exprs, *string_exprs
    )
    return evaluate_once(parsed, span=span_expr).select(*lines.columns, "span.*")
