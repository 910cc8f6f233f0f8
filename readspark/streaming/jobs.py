"""Streaming jobs. Each takes a streaming DataFrame and an output directory, and returns the started query.

All jobs deduplicate their input and produce the same tables regardless of micro-batch order and
size. Checkpoints are stored in the output directory, so a restart neither loses nor duplicates data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from readspark import files
from readspark.config import ReadFilter
from readspark.functions import cigar, sam
from readspark.operators.binning import BIN_KEYS, with_bin
from readspark.operators.genes import EXPERIMENT_GENE_KEYS, touches
from readspark.operators.hits import FRAGMENT_KEYS, extract_hits, introns_of
from readspark.operators.junctions import INTRON_KEYS
from readspark.operators.mates import INNER_END_SQL, inner_distance
from readspark.operators.numbering import BLOCK_BITS
from readspark.operators.reads import READ_SET_KEYS, validate_reads, read_summary
from readspark.scratch import SizedDataFrame
from readspark.sinks.stores import UpsertTable, append_once
from readspark.sources.tables import SCHEMAS
from readspark.streaming.arrivals import StreamOptions, deduplicate_stream, start


def read_summary_table(output: str) -> UpsertTable:
    """Return the summary table maintained by `prepare_reads`."""
    schema = """experiment bigint, mate int, n_in bigint, n_kept bigint, n_dropped bigint,
        min_len int, max_len int, last_sequenced_at timestamp"""
    return UpsertTable(f"{output}/summary", schema, READ_SET_KEYS)


def prepare_reads(
    reads: DataFrame,
    output: str,
    rules: ReadFilter = ReadFilter(),
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append reads that pass validation to `kept`, and upsert statistics per experiment and mate into `summary`."""
    table = read_summary_table(output)
    merge_aggs = {
        "n_in": "sum",
        "n_kept": "sum",
        "n_dropped": "sum",
        "min_len": "min",
        "max_len": "max",
        "last_sequenced_at": "max",
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_once(
                batch_df.filter("reason IS NULL").drop("reason"),
                f"{output}/kept",
                batch_id,
            )
            batch_summary_df = read_summary(
                batch_df, expr("max(sequenced_at) AS last_sequenced_at")
            )
            grouped = (
                table.read(batch_df.sparkSession)
                .unionByName(batch_summary_df)
                .groupBy(*READ_SET_KEYS)
            )
            table.upsert(
                grouped.agg(
                    *[
                        expr(f"{func}({name}) AS {name}")
                        for name, func in merge_aggs.items()
                    ]
                ),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    validated_df = validate_reads(
        deduplicate_stream(reads, ["read_id"], "sequenced_at", pace), rules
    )
    return start(
        reads.sparkSession,
        validated_df.writeStream.foreachBatch(process_batch),
        output,
        pace,
    )


def read_binned_alignments(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows that `bin_alignments` has written so far."""
    return _read_append_output(
        spark, f"{output}/bins", f"{SCHEMAS['alignments']}, bin int"
    )


def bin_alignments(
    alignments: DataFrame,
    output: str,
    bin_size: int,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Append alignments to the `bins` table, partitioned by contig and bin.

    Rows are repartitioned by bin and ID block, so a small bin produces few files while a skewed
    bin is still written by many tasks.
    """
    binned_df = with_bin(
        deduplicate_stream(alignments, ["aln_id"], "aligned_at", pace), bin_size
    )
    repartitioned_df = binned_df.repartition(
        *BIN_KEYS, expr(f"shiftright(aln_id, {BLOCK_BITS})")
    )
    writer = (
        repartitioned_df.writeStream.format("parquet")
        .partitionBy(*BIN_KEYS)
        .option("path", f"{output}/bins")
    )
    return start(alignments.sparkSession, writer, output, pace)


def read_matched_mates(spark: SparkSession, output: str) -> DataFrame:
    """Read the mate pairs that `match_mates` has written so far."""
    schema = "aln_id1 bigint, aln_id2 bigint, experiment bigint, qname string, inner_dist bigint"
    return _read_append_output(spark, f"{output}/pairs", schema)


def match_mates(
    alignments: DataFrame,
    output: str,
    within: str = "1 hour",
    pace: StreamOptions = StreamOptions(),
    lanes: int = 2,
) -> StreamingQuery:
    """Join the primary hits of each fragment's mates aligned at most `within` apart, and append them to `pairs`.

    Mates are joined on fragment name and time bucket. Each side is salted into `lanes` buckets and replicated
    across the other side's salts, so a hot key in one time bucket is still spread over `lanes` squared tasks.
    """
    hits_df = extract_hits(alignments, secondary=False)
    bucket_width_expr = (
        f"(2 * unix_micros(timestamp_micros(0) + INTERVAL {within}) + 1)"
    )

    def build_join_side(mate: int, *time_exprs: str) -> DataFrame:
        mate_df = hits_df.filter(f"mate = {mate}").selectExpr(
            *FRAGMENT_KEYS,
            f"aln_id AS aln_id{mate}",
            f"aligned_at AS time{mate}",
            f"struct(contig, strand, {INNER_END_SQL} AS inner_end) AS place{mate}",
            f"pmod(hash(aln_id), {lanes}) AS lane{mate}",
        )
        time_buckets = ", ".join(
            f"unix_micros({time_expr}) div {bucket_width_expr}"
            for time_expr in time_exprs
        )
        return (
            deduplicate_stream(mate_df, [f"aln_id{mate}"], f"time{mate}", pace)
            .selectExpr("*", f"explode(array_distinct(array({time_buckets}))) AS band")
            .selectExpr("*", f"explode(sequence(0, {lanes - 1})) AS lane{3 - mate}")
        )

    second_mates_df = build_join_side(
        2, f"time2 - INTERVAL {within}", f"time2 + INTERVAL {within}"
    )
    pairs_df = (
        build_join_side(1, "time1")
        .join(second_mates_df, [*FRAGMENT_KEYS, "band", "lane1", "lane2"])
        .filter(
            f"time2 BETWEEN time1 - INTERVAL {within} AND time1 + INTERVAL {within}"
        )
        .selectExpr(
            "aln_id1",
            "aln_id2",
            *FRAGMENT_KEYS,
            f"{inner_distance('place1', 'place2')} AS inner_dist",
        )
    )
    writer = pairs_df.writeStream.format("parquet").option("path", f"{output}/pairs")
    return start(alignments.sparkSession, writer, output, pace)


def junction_table(output: str) -> UpsertTable:
    """Return the junction table maintained by `count_junctions`."""
    schema = """contig string, intron_start bigint, intron_end bigint, n_hits bigint,
        n_experiments bigint, first_seen timestamp, last_seen timestamp"""
    return UpsertTable(f"{output}/junctions", schema, INTRON_KEYS)


def count_junctions(
    alignments: DataFrame, output: str, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Upsert each intron's hit count, experiment count, and first and last alignment times into `junctions`."""
    introns_df = introns_of(
        extract_hits(alignments), "aln_id", "experiment", "aligned_at"
    )
    support_df = (
        deduplicate_stream(introns_df, ["aln_id", "intron_start"], "aligned_at", pace)
        .groupBy(*INTRON_KEYS)
        .agg(
            expr("count(*) AS n_hits"),
            expr("bigint(size(collect_set(experiment))) AS n_experiments"),
            expr("min(aligned_at) AS first_seen"),
            expr("max(aligned_at) AS last_seen"),
        )
    )
    return _start_upsert_stream(support_df, junction_table(output), output, pace)


def gene_count_table(output: str) -> UpsertTable:
    """Return the gene count table maintained by `count_genes`."""
    return UpsertTable(
        f"{output}/counts",
        "experiment bigint, gene_id string, n_fragments bigint, first_seen timestamp",
        EXPERIMENT_GENE_KEYS,
    )


def count_genes(
    alignments: DataFrame,
    genes: SizedDataFrame,
    output: str,
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the number of fragments with a primary hit on each gene from `index_genes` into `counts`.

    A fragment is counted once per gene, but `first_seen` uses all its overlaps because any may be the earliest.
    """
    overlaps_df = touches(
        extract_hits(alignments, secondary=False), genes, *FRAGMENT_KEYS, "aligned_at"
    )
    overlaps_df = overlaps_df.select(*EXPERIMENT_GENE_KEYS, "qname", "aligned_at")
    deduplicated_df = deduplicate_stream(
        overlaps_df, [*EXPERIMENT_GENE_KEYS, "qname"], "aligned_at", pace
    )
    counts_df = (
        deduplicated_df.union(overlaps_df.withColumn("qname", lit(None)))
        .groupBy(*EXPERIMENT_GENE_KEYS)
        .agg(expr("count(qname) AS n_fragments"), expr("min(aligned_at) AS first_seen"))
    )
    return _start_upsert_stream(counts_df, gene_count_table(output), output, pace)


def mapping_rate_table(output: str) -> UpsertTable:
    """Return the mapping rate table maintained by `watch_mapping_rate`."""
    schema = """experiment bigint, window_start timestamp, n_rows bigint, n_hits bigint,
        n_spliced bigint, mapped_rate double"""
    return UpsertTable(f"{output}/rates", schema, ["experiment", "window_start"])


def watch_mapping_rate(
    alignments: DataFrame,
    output: str,
    window: str = "2 hours",
    slide: str = "1 hour",
    pace: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Upsert the fraction of primary records that are mapped, per experiment and sliding window, into `rates`."""
    primary_df = alignments.filter(sam.IS_PRIMARY).selectExpr(
        "aln_id",
        "experiment",
        "aligned_at",
        f"{sam.IS_MAPPED} AS is_hit",
        f"{cigar.has_intron('cigar')} AS has_intron",
    )
    rates_df = (
        deduplicate_stream(primary_df, ["aln_id"], "aligned_at", pace)
        .groupBy("experiment", F.window("aligned_at", window, slide))
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(is_hit) AS n_hits"),
            expr("count_if(is_hit AND has_intron) AS n_spliced"),
        )
        .selectExpr(
            "experiment",
            "window.start AS window_start",
            "n_rows",
            "n_hits",
            "n_spliced",
            "n_hits / n_rows AS mapped_rate",
        )
    )
    return _start_upsert_stream(rates_df, mapping_rate_table(output), output, pace)


def _start_upsert_stream(
    aggregated_df: DataFrame, table: UpsertTable, output: str, pace: StreamOptions
) -> StreamingQuery:
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(aggregated_df.sparkSession, writer, output, pace)


def _read_append_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)
