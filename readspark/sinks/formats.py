"""Writers for the text formats that downstream tools read: SAM, FASTQ, BED and FPKM tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from readspark.config import require
from readspark.functions import sam
from readspark.functions.sequence import format_fastq_record
from readspark.functions.text import join_tabs
from readspark.operators.headers import restate_header
from readspark.scratch import measure
from readspark.sinks.writers import arranged, write_table, write_text
from readspark.sources.expression import FPKM_COLUMNS, FPKM_FILE
from readspark.sources.sam import dictionary

ALIGNMENT_FORMATS = ("sam", "parquet")


def write_alignments(
    alignments: DataFrame,
    header: DataFrame,
    experiments: DataFrame,
    path: str,
    file_format: str = "sam",
    sort: bool = True,
) -> None:
    """Write alignments per experiment with a copy of `header`, coordinate-sorted unless `sort` is False.

    Contigs follow the header order, and those missing from the header sort last. SAM output starts
    with the header. Parquet output stores it in the `_header` subdirectory.
    """
    require(
        file_format in ALIGNMENT_FORMATS,
        f"alignments are written as one of {ALIGNMENT_FORMATS}",
    )
    headers = restate_header(header, experiments, sort)
    sort_keys = ["_section", "_place", "_name", "_pos"]
    if sort:
        contig_order = measure(
            dictionary(header).selectExpr("contig AS rname", "line_no AS _place")
        )
        records = alignments.join(contig_order.lookup, "rname", "left")
        sort_exprs = ["if(_place IS NULL, 2, 1)", "_place", "rname", "pos"]
    else:
        records = alignments
        sort_exprs = ["1", "xxhash64(qname)", "''", "0"]
    records = records.selectExpr(
        *alignments.columns, *map("{} AS {}".format, sort_exprs, sort_keys)
    )

    if file_format == "parquet":
        output_df = arranged(records, ["experiment", *sort_keys]) if sort else records
        write_table(output_df.drop(*sort_keys), path, by=["experiment"])
        write_text(
            headers,
            f"{path}/_header",
            "line",
            by=["experiment"],
            order=["line_no", "line"],
        )
    else:
        # Represent each header line as a SAM record with only the first field (qname) set.
        header_records = headers.selectExpr(
            "experiment",
            "0 AS _section",
            "line_no AS _place",
            "line AS _name",
            "line AS qname",
        )
        lines = records.unionByName(
            measure(header_records).rows, allowMissingColumns=True
        )
        write_text(lines, path, sam.LINE, by=["experiment"], order=sort_keys)


def write_fastq(reads: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write `qname`, `seq` and `qual` as FASTQ, partitioned by experiment and mate."""
    record_expr = format_fastq_record("qname", "mate", "seq", "qual")
    write_text(reads, path, record_expr, by=["experiment", "mate"], order=order)


def write_junction_bed(junctions: DataFrame, path: str) -> None:
    """Write junctions per experiment as BED features with one block per anchor, scored by read count."""
    features = junctions.selectExpr(
        "*", "intron_start - left_anchor AS start", "intron_end + right_anchor AS end"
    )
    line_expr = join_tabs(
        [
            "contig",
            "start",
            "end",
            "concat(contig, ':', intron_start, '-', intron_end)",
            "n_reads",
            "strand",
            "start",
            "end",
            "'255,0,0'",
            "2",
            "concat(left_anchor, ',', right_anchor)",
            "concat('0,', intron_end - start)",
        ]
    )
    sort_keys = ["contig", "start", "intron_start", "intron_end"]
    write_text(features, path, line_expr, by=["experiment"], order=sort_keys)


def write_indel_bed(indels: DataFrame, kind: str, path: str) -> None:
    """Write indels of the given `kind` per experiment as BED features, scored by read count."""
    end_expr = "site_start + site_len" if kind == "deletion" else "site_start"
    line_expr = join_tabs(
        ["contig", "site_start", end_expr, "if(bases = '', '-', bases)", "n_reads"]
    )
    sort_keys = ["contig", "site_start", "site_len", "bases"]
    write_text(
        indels.filter(f"kind = '{kind}'"),
        path,
        line_expr,
        by=["experiment"],
        order=sort_keys,
    )


def write_delimited(
    df: DataFrame, path: str, order: Sequence[str], by: Sequence[str] = ()
) -> None:
    """Write all columns except the `by` partition columns as TSV without a header row."""
    field_exprs = [
        f"coalesce(string({name}), '')" for name in df.columns if name not in by
    ]
    write_text(df, path, join_tabs(field_exprs), by, order)


def write_fpkm_tables(expression: DataFrame, output_dir: str) -> None:
    """Write one FPKM table per experiment, with a header row and sorted by gene ID.

    `expression` must have the columns `experiment`, `gene_id`, `locus`, `gene_length` and `fpkm`.
    """
    column_exprs = {
        "tracking_id": "gene_id",
        "gene_id": "gene_id",
        "locus": "locus",
        "length": "gene_length",
        "FPKM": "lower(string(fpkm))",
        "FPKM_status": "'OK'",
    }
    line_expr = join_tabs(column_exprs.get(name, "'-'") for name in FPKM_COLUMNS)
    header_expr = join_tabs(f"'{name}'" for name in FPKM_COLUMNS)
    lines = expression.selectExpr(
        "experiment", "gene_id", f"{line_expr} AS line"
    ).union(expression.selectExpr("experiment", "NULL", header_expr).distinct())
    output_df = lines.selectExpr("*", f"'{FPKM_FILE}' AS file")
    write_text(
        output_df, output_dir, "line", by=["experiment", "file"], order=["gene_id"]
    )
