"""Schemas and readers for a sequencing lab's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readspark import files
from readspark.errors import InputError

SCHEMAS = {
    "alignments": """aln_id bigint, experiment bigint, qname string, flag int, rname string,
        pos int, mapq int, cigar string, rnext string, pnext int, tlen int, seq string,
        qual string, tags array<string>, aligned_at timestamp""",
    "sam_header": "line_no bigint, line string",
    "seq_reads": """read_id bigint, experiment bigint, mate int, name string, descr string,
        seq string, qual string, sequenced_at timestamp""",
    "experiments": """experiment bigint, library_type string, quality_scale string,
        mate_inner_dist int, mate_std_dev int, rg_id string, rg_sample string, rg_library string,
        rg_description string, rg_platform_unit string, rg_center string, rg_date string,
        rg_platform string""",
    "genome": "contig string, piece_start bigint, bases string",
    "annotation": """line_no bigint, seqname string, source string, feature string,
        start_pos bigint, end_pos bigint, score double, strand string, frame int,
        attributes string""",
    "known_sites": """line_no bigint, kind string, contig string, left_pos bigint,
        right_pos bigint, detail string""",
    "mapper_hits": """hit_id bigint, experiment bigint, map_type string, read_no bigint, mate int,
        seg_offset int, seg_num int, n_segs int, target string, hit_start bigint, hit_len int,
        strand string, mismatches int""",
    "work_files": "path string, line_no bigint, line string",
    "gene_ranges": "line_no bigint, line string",
    "coverage_matrix": "line_no bigint, line string",
    "fpkm_tracking": "experiment bigint, line_no bigint, line string",
}
SCHEMAS |= {
    "tumor_reads": SCHEMAS["seq_reads"],
    "color_run_files": SCHEMAS["work_files"],
}

# Columns required in a user-supplied table. Any other missing columns are read as null.
REQUIRED_COLUMNS = {
    "alignments": "aln_id experiment qname flag rname pos mapq cigar rnext pnext tlen seq qual",
    "annotation": "seqname feature start_pos end_pos strand attributes",
    "experiments": "experiment",
    "genome": "contig piece_start bases",
    "known_sites": "kind contig left_pos right_pos",
    "sam_header": "line_no line",
    "seq_reads": "read_id experiment mate name seq",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of `table_name` in a lab's data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at `path` using the schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def require_columns(df: DataFrame, path: str, columns: str) -> None:
    """Raise `InputError` if `df`, read from `path`, lacks any of the space-separated `columns`."""
    if missing := [name for name in columns.split() if name not in df.columns]:
        raise InputError(f"the table at {path} lacks the columns {', '.join(missing)}")


def open_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a user-supplied table with `read_table` after validating that it exists and has the required columns."""
    files.require_inputs_exist(spark, path)
    require_columns(spark.read.parquet(path), path, REQUIRED_COLUMNS[table_name])
    return read_table(spark, path, table_name)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load `table_name` from a lab's data directory."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of `table_name`, as a placeholder for an optional input."""
    return spark.createDataFrame([], SCHEMAS[table_name]).limit(0)
