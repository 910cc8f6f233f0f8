"""Raw read preprocessing: filtering, numbering, quality conversion and segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from readspark.config import ReadFilter, Segments
from readspark.functions import color, quality
from readspark.functions.sequence import UNKNOWN_BASE, normalize_bases, count_base
from readspark.operators.columns import evaluate_once
from readspark.operators.numbering import number_rows

READ_SET_KEYS = ["experiment", "mate"]


def deduplicate_reads(reads: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `read_id` with the given columns. Rows that share an id are assumed to be duplicates."""
    return reads.select("read_id", *columns).distinct()


def validate_reads(reads: DataFrame, rules: ReadFilter = ReadFilter()) -> DataFrame:
    """Add `read_len` and a rejection `reason`, which is null for reads that pass all filters."""
    tail_length = "read_len - least(length(trim(TRAILING 'A' FROM _bases)), length(trim(TRAILING 'T' FROM _bases)))"
    max_base_count = (
        f"greatest({', '.join(count_base('_bases', base) for base in 'ACGT')})"
    )
    reason = f"""CASE
        WHEN read_len < {rules.min_length} THEN 'short'
        WHEN 100L * {count_base('_bases', UNKNOWN_BASE)} > {rules.max_unknown_percent}L * read_len THEN 'garbage'
        WHEN 100L * ({tail_length}) >= {rules.poly_tail_percent}L * read_len THEN 'poly_a'
        WHEN 100L * {max_base_count} >= {rules.one_letter_percent}L * read_len THEN 'low_complexity' END"""
    normalized_df = evaluate_once(
        reads, read_len="length(seq)", _bases=normalize_bases("seq")
    )
    return normalized_df.selectExpr(*reads.columns, "read_len", f"{reason} AS reason")


def filter_valid_reads(reads: DataFrame, rules: ReadFilter = ReadFilter()) -> DataFrame:
    """Return the reads that pass all filters."""
    return validate_reads(reads, rules).filter("reason IS NULL").select(*reads.columns)


def number_valid_reads(validated_reads: DataFrame) -> DataFrame:
    """Add `kept_no`, the row number of each valid read within its experiment and mate, ordered by `read_id`."""
    flagged_df = validated_reads.selectExpr("*", "reason IS NULL AS _kept")
    numbered_df = number_rows(flagged_df, [*READ_SET_KEYS, "_kept"], ["read_id"], "_no")
    return numbered_df.selectExpr(
        *validated_reads.columns, "if(_kept, _no, NULL) AS kept_no"
    )


def read_summary(validated_reads: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return input, kept and dropped read counts and the range of kept lengths per experiment and mate."""
    return validated_reads.groupBy(*READ_SET_KEYS).agg(
        expr("count(*) AS n_in"),
        expr("count_if(reason IS NULL) AS n_kept"),
        expr("count(reason) AS n_dropped"),
        expr("min(if(reason IS NULL, read_len, NULL)) AS min_len"),
        expr("max(if(reason IS NULL, read_len, NULL)) AS max_len"),
        *extra_aggs,
    )


def convert_qualities(reads: DataFrame, experiments: DataFrame) -> DataFrame:
    """Add the experiment's quality `scale`, a validation `status`, and `qual33` and `mean_quality` where valid."""
    known_scales = ", ".join(f"'{name}'" for name in quality.LOWEST_CODE)
    status = f"""CASE WHEN qual IS NULL THEN 'missing'
        WHEN length(qual) = length(seq) AND {quality.fits_scale('qual', 'scale')} THEN 'ok'
        ELSE 'invalid' END"""
    return reads.join(
        experiments.select("experiment", "quality_scale"), "experiment", "left"
    ).selectExpr(
        *reads.columns,
        f"if(quality_scale IN ({known_scales}), quality_scale, '{quality.DEFAULT_SCALE}') AS scale",
        f"{status} AS status",
        f"if(status = 'ok', {quality.to_phred33('qual', 'scale')}, NULL) AS qual33",
        f"{quality.mean_quality('qual33')} AS mean_quality",
    )


def _compute_segment_bounds(
    reads: DataFrame, column: str, options: Segments
) -> DataFrame:
    """Return one row per segment of `column`. A remainder below `min_remainder` is merged into the last segment."""
    segment_length = options.length
    n_segments = f"int((length({column}) + {segment_length - options.min_remainder}) div {segment_length})"
    return (
        reads.selectExpr("*", f"{n_segments} AS n_segs")
        .filter("n_segs > 0")
        .selectExpr("*", "explode(sequence(0, n_segs - 1)) AS seg_num")
        .selectExpr(
            "*",
            f"seg_num * {segment_length} AS seg_offset",
            f"if(seg_num = n_segs - 1, length({column}) - seg_offset, {segment_length}) AS seg_len",
        )
    )


def segment_name_sql(read_name: str) -> str:
    """Return SQL for a segment's name, formatted as `name|offset:number:count`."""
    return f"concat({read_name}, '|', seg_offset, ':', seg_num, ':', n_segs)"


def segment_reads(
    reads: DataFrame,
    options: Segments = Segments(),
    columns: Sequence[str] = ("seq", "qual"),
) -> DataFrame:
    """Return one row per segment, with `seg_num`, `n_segs`, `seg_offset` and `seg_X` for each column X.

    The first of `columns` determines the segment boundaries.
    """
    segment_exprs = [
        f"substr({name}, seg_offset + 1, seg_len) AS seg_{name}" for name in columns
    ]
    return (
        _compute_segment_bounds(reads, columns[0], options)
        .selectExpr("*", *segment_exprs)
        .drop("seg_len")
    )


def segment_color_reads(reads: DataFrame, options: Segments = Segments()) -> DataFrame:
    """Split valid colour-space reads into `seg_seq` and `seg_qual`, with a decoded base as each segment's primer.

    A read is dropped if a segment after the first would start with an uncalled colour.
    """
    first_color = f"substr(colors, _seg * {options.length} + 2, 1)"
    decoded_df = evaluate_once(
        reads.filter(color.is_valid("colors")), _bases=color.decode("colors")
    )
    return (
        _compute_segment_bounds(decoded_df, "colors", options)
        .filter(
            f"forall(sequence(0, n_segs - 1), _seg -> _seg = 0 OR {first_color} RLIKE '[0-3]')"
        )
        .selectExpr(
            "*",
            "concat(substr(_bases, seg_offset + 1, 1), substr(colors, seg_offset + 2, seg_len)) AS seg_seq",
            "substr(qual, seg_offset + 1, seg_len) AS seg_qual",
        )
        .drop("_bases", "seg_len")
    )
