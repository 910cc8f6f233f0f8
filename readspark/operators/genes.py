"""Gene-level expression: exon overlaps, FPKM, read depth and stranded fragment counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.config import require
from readspark.functions import cigar
from readspark.operators.coverage import CONTIG_KEYS, get_distinct_blocks
from readspark.operators.hits import FRAGMENT_KEYS, explode_blocks, extract_hits
from readspark.operators.intervals import (
    compute_depth_steps,
    compute_disjoint_cover,
    index_intervals,
    get_indexed_intervals,
    overlap_join,
)
from readspark.operators.skew import cross_join_experiments
from readspark.operators.transcripts import explode_exons
from readspark.scratch import SizedDataFrame

EXPERIMENT_GENE_KEYS = ["experiment", "gene_id"]


def fpkm(fragments: str, length: str, total: str) -> str:
    """Return a SQL expression for fragments per kilobase of exon per million fragments; 0 if `total` is 0."""
    return f"if({total} = 0, 0D, 1e9 * {fragments} / (double({length}) * {total}))"


def index_genes(transcripts: DataFrame) -> SizedDataFrame:
    """Index each gene's exonic positions as disjoint intervals for `overlap_join`."""
    return index_intervals(
        compute_disjoint_cover(explode_exons(transcripts), ["gene_id", "contig"])
    )


def summarize_genes(genes: SizedDataFrame) -> DataFrame:
    """Return each indexed gene's `gene_length` and its `locus` on its first contig."""
    locus = "concat(min(contig), ':', min(struct(contig, start)).start, '-', -min(struct(contig, -end AS far)).far)"
    return (
        get_indexed_intervals(genes)
        .groupBy("gene_id")
        .agg(expr("sum(end - start) AS gene_length"), expr(f"{locus} AS locus"))
    )


def touches(hits: DataFrame, genes: SizedDataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per aligned block and overlapping exonic interval, retaining `keep_cols`."""
    return overlap_join(explode_blocks(hits, *keep_cols), genes, ["contig"])


def find_gene_overlaps(alignments: DataFrame, genes: SizedDataFrame) -> DataFrame:
    """Return one row per hit and overlapping gene, with `overlap_len`, `aligned_len` and the hit's `n_genes`."""
    hits = (
        extract_hits(alignments)
        .select("aln_id", "contig", "hit_start", "cigar")
        .dropDuplicates(["aln_id"])
    )
    hits_with_length = hits.selectExpr(
        "*", f"{cigar.total_length('cigar', cigar.ALIGNED_OPS)} AS aligned_len"
    )
    return (
        touches(hits_with_length, genes, "aln_id", "aligned_len")
        .groupBy("aln_id", "gene_id")
        .agg(
            expr("sum(shared_len) AS overlap_len"),
            expr("max(aligned_len) AS aligned_len"),
        )
        .selectExpr("*", "int(count(*) OVER (PARTITION BY aln_id)) AS n_genes")
    )


def compute_gene_fpkm(
    hits: DataFrame, genes: SizedDataFrame, sample_one_in: int = 1
) -> DataFrame:
    """Compute the FPKM of every gene in every experiment that has at least one hit.

    `hits` must have `experiment`, the fragment name `qname`, `contig`, `hit_start` and `cigar`. A
    fragment counts once for each gene it overlaps. If `sample_one_in` is greater than 1, fragments
    are sampled deterministically by a hash of their name and the counts are scaled up accordingly.
    """
    require(sample_one_in >= 1, "the sample must be one in at least 1")
    is_sampled = (
        f"pmod(xxhash64(experiment, qname), {sample_one_in}) = 0"
        if sample_one_in > 1
        else "true"
    )
    fragment_count = f"{sample_one_in} * count(DISTINCT if({is_sampled}, qname, NULL))"
    totals = hits.groupBy("experiment").agg(
        expr(f"{fragment_count} AS total_fragments")
    )
    counts = (
        touches(hits.filter(is_sampled), genes, *FRAGMENT_KEYS)
        .groupBy(*EXPERIMENT_GENE_KEYS)
        .agg(expr(f"{fragment_count} AS n"))
    )
    return (
        cross_join_experiments(summarize_genes(genes), "gene_id", totals)
        .join(counts.hint("merge"), EXPERIMENT_GENE_KEYS, "left")
        .selectExpr(
            *EXPERIMENT_GENE_KEYS,
            "locus",
            "gene_length",
            "coalesce(n, 0) AS n_fragments",
            "total_fragments",
        )
        .selectExpr(
            "*", f"{fpkm('n_fragments', 'gene_length', 'total_fragments')} AS fpkm"
        )
    )


def compute_gene_coverage(
    alignments: DataFrame, genes: SizedDataFrame, experiments: DataFrame
) -> DataFrame:
    """Compute the read depth of every gene in every experiment.

    Blocks are first aggregated into intervals of constant depth, so the exon join scales with the
    size of the covered genome rather than the number of reads.
    """
    depth_steps = compute_depth_steps(
        get_distinct_blocks(extract_hits(alignments)), CONTIG_KEYS
    )
    gene_totals = (
        overlap_join(depth_steps, genes, ["contig"])
        .groupBy(*EXPERIMENT_GENE_KEYS)
        .agg(
            expr("sum(shared_len) AS covered_len"),
            expr("sum(shared_len * depth) AS depth_sum"),
        )
    )
    return (
        cross_join_experiments(
            summarize_genes(genes).drop("locus"),
            "gene_id",
            experiments.select("experiment"),
        )
        .join(gene_totals.hint("merge"), EXPERIMENT_GENE_KEYS, "left")
        .fillna(0, ["covered_len", "depth_sum"])
        .selectExpr(
            "*",
            "depth_sum / gene_length AS mean_depth",
            "(2 * depth_sum + gene_length) div (2 * gene_length) AS coverage",
        )
    )


def count_stranded_fragments(
    alignments: DataFrame, transcripts: DataFrame, experiments: DataFrame
) -> DataFrame:
    """Count the sense and antisense-only fragments of each gene that has overlapping hits.

    Mate 1 is on the transcript's strand in a second-strand library, and mate 2 is in a first-strand
    library. In any other library type, every fragment counts as sense.
    """
    exons = explode_exons(transcripts).selectExpr(
        "gene_id", "contig", "start", "end", "strand AS gene_strand"
    )
    is_mate1_sense = "((strand = gene_strand) = (mate = 1))"
    is_sense = f"""CASE library_type WHEN 'fr-secondstrand' THEN {is_mate1_sense}
        WHEN 'fr-firststrand' THEN NOT {is_mate1_sense} ELSE true END"""
    return (
        touches(
            extract_hits(alignments),
            index_intervals(exons.distinct()),
            *FRAGMENT_KEYS,
            "mate",
            "strand",
        )
        .join(experiments.select("experiment", "library_type"), "experiment", "left")
        .groupBy(*EXPERIMENT_GENE_KEYS, "qname")
        .agg(expr(f"bool_or({is_sense}) AS is_sense"))
        .groupBy(*EXPERIMENT_GENE_KEYS)
        .agg(
            expr("count_if(is_sense) AS n_sense"),
            expr("count_if(NOT is_sense) AS n_antisense"),
        )
    )
