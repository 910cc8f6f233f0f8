"""Mapping jobs: genome, score-based, transcriptome, segment and cascade mapping, and fusion detection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from readspark import files
from readspark.config import (
    MIN_MAPPABLE_LENGTH,
    FusionPairs,
    FusionRules,
    HitLimits,
    Library,
    MateRules,
    ReadFilter,
    Scoring,
    Segments,
    require,
)
from readspark.errors import InputError
from readspark.functions.sam import FIELDS, fragment_name
from readspark.functions.sequence import format_fasta_record
from readspark.operators import placement, records
from readspark.operators.fusions import (
    BREAKPOINT_KEYS,
    find_fusion_breakpoints,
    count_fusion_support,
)
from readspark.operators.gapped import map_by_score, with_qualities
from readspark.operators.genome import Genome, get_genome_pieces, tile_genome
from readspark.operators.headers import genome_header
from readspark.operators.placement import PLACEMENT_KEYS, mappable
from readspark.operators.reads import (
    deduplicate_reads,
    filter_valid_reads,
    segment_name_sql,
)
from readspark.operators.skew import join_on_text, join_sparse, anti_join_by_key
from readspark.operators.transcripts import (
    build_transcript_models,
    with_transcript_sequences,
)
from readspark.plans.preparation import READ_COLUMNS
from readspark.reporting import log
from readspark.scratch import COMPACT, SizedDataFrame, materialize, measure
from readspark.session import run_concurrently
from readspark.sinks.formats import write_alignments, write_delimited
from readspark.sinks.writers import (
    arranged,
    overwrite_experiment_partitions,
    write_table,
    write_text,
)
from readspark.sources import gtf

READ_KEY = ["read_id", "experiment", "mate"]


def prepare_mapping_inputs(
    reads: DataFrame, genome: Genome, *columns: str
) -> tuple[DataFrame, SizedDataFrame]:
    """Concurrently materialize the deduplicated `mappable` reads with the given columns and tile the genome."""
    mappable_reads = mappable(
        deduplicate_reads(reads, *dict.fromkeys(["seq", *columns]))
    )
    materialized_reads, tiles = run_concurrently(
        reads.sparkSession,
        lambda: materialize(mappable_reads.select("read_id", *columns, "letters")),
        lambda: tile_genome(genome),
    )
    return materialized_reads, tiles


def map_to_genome(
    reads: DataFrame, genome: Genome, output: str, limits: HitLimits = HitLimits()
) -> DataFrame:
    """Write each experiment's `hits` in read order and its `unmapped` reads; return both as ranked rows.

    Rerunning an experiment overwrites only that experiment's partitions.
    """
    mappable_reads, tiles = prepare_mapping_inputs(reads, genome, *READ_COLUMNS)
    ranked_hits = materialize(
        placement.map_reads(mappable_reads, tiles, limits).drop("letters")
    )
    result = ranked_hits.select(
        "read_id", "hit_rank", "experiment", "mate", *PLACEMENT_KEYS, "mismatches"
    )
    hits = arranged(
        result.filter("hit_rank > 0"), ["experiment", "read_id", "hit_rank"]
    )
    unmapped_reads = ranked_hits.filter("hit_rank = 0").select("read_id", *READ_COLUMNS)
    run_concurrently(
        reads.sparkSession,
        lambda: overwrite_experiment_partitions(hits, f"{output}/hits", reads),
        lambda: overwrite_experiment_partitions(
            unmapped_reads, f"{output}/unmapped", reads
        ),
    )
    return result


def map_with_qualities(
    reads: DataFrame,
    genome: Genome,
    experiments: DataFrame,
    output: str,
    scoring: Scoring = Scoring(),
    max_hits: int = HitLimits.max_hits,
    read_filter: ReadFilter = ReadFilter(),
    library: Library = Library(),
    mate_rules: MateRules = MateRules(),
) -> DataFrame:
    """Map valid reads by gapped alignment score. Write each experiment's `hits` as SAM, and the `unmapped` reads."""
    spark = reads.sparkSession
    files.require_outputs_absent(spark, output)
    reads_with_qualities = with_qualities(
        filter_valid_reads(deduplicate_reads(reads, *READ_COLUMNS), read_filter),
        experiments,
        library,
    )
    valid_reads, tiles = run_concurrently(
        spark,
        lambda: materialize(reads_with_qualities, COMPACT),
        lambda: tile_genome(genome),
    )
    hits = (
        map_by_score(mappable(valid_reads), tiles, scoring, max_hits)
        .filter("hit_rank > 0")
        .drop("letters", "qualities")
    )
    hits = materialize(
        hits.selectExpr(
            "*", f"{fragment_name('name')} AS qname", "string(NULL) AS gene_strand"
        )
    )

    def write_hits() -> None:
        paired_hits = records.with_library(
            records.with_fragments(hits, reads), experiments, library, mate_rules
        )
        sam_rows = records.sam_records(paired_hits).select(
            "experiment", *FIELDS, "tags"
        )
        write_alignments(
            sam_rows,
            genome_header(genome),
            valid_reads.select("experiment").distinct(),
            f"{output}/hits",
        )

    unmapped_reads = anti_join_by_key(
        valid_reads.drop("qualities"), hits.filter("hit_rank = 1"), "read_id"
    )
    run_concurrently(
        spark, write_hits, lambda: write_table(unmapped_reads, f"{output}/unmapped")
    )
    return hits.select(
        "read_id",
        "hit_rank",
        "experiment",
        "mate",
        *PLACEMENT_KEYS,
        "cigar",
        "score",
        "edit_dist",
        "mapq",
    )


def build_transcriptome(
    annotation: DataFrame, genome: Genome, cache_dir: str
) -> DataFrame:
    """Return the transcripts that have a sequence, reusing a build in `cache_dir` if its inputs are identical.

    Each build is a subdirectory named after a fingerprint of the annotation and genome. It contains the
    transcripts table, `transcripts.fa`, a copy of the annotation, and the transcripts without a sequence.
    """
    spark = annotation.sparkSession
    input_dfs = annotation, get_genome_pieces(genome)
    row_digests = [
        df.selectExpr("xxhash64(to_json(struct(*))) AS digest") for df in input_dfs
    ]
    n_rows, digest = (
        reduce(DataFrame.union, row_digests)
        .selectExpr("count(*)", "hex(bit_xor(digest))")
        .first()
    )
    build_path = f"{cache_dir}/inputs-{n_rows}-{digest}"
    if files.exists(spark, build_path):
        log.info("reusing the transcriptome in %s", build_path)
    else:
        staging_path = files.make_staging_path(cache_dir)
        transcripts = measure(
            with_transcript_sequences(
                build_transcript_models(annotation), tile_genome(genome)
            ),
            n_cut="count(seq)",
        )
        with_sequence = transcripts.rows.filter("seq IS NOT NULL")
        fasta_record_sql = format_fasta_record("transcript_id", "seq")
        run_concurrently(
            spark,
            lambda: write_table(with_sequence, f"{staging_path}/transcripts"),
            lambda: write_text(
                with_sequence,
                f"{staging_path}/transcripts.fa",
                fasta_record_sql,
                order=["transcript_id"],
            ),
            lambda: write_text(
                annotation,
                f"{staging_path}/annotation.gtf",
                gtf.LINE,
                order=["line_no"],
            ),
            lambda: write_table(
                transcripts.rows.filter("seq IS NULL").drop("seq"),
                f"{staging_path}/without_sequence",
            ),
        )
        files.publish(spark, staging_path, build_path)
        if n_without_sequence := transcripts.n_rows - transcripts.facts["n_cut"]:
            log.warning(
                "transcripts that lack sequence: %d, listed in %s/without_sequence",
                n_without_sequence,
                build_path,
            )
    return spark.read.parquet(f"{build_path}/transcripts")


def read_stored_transcripts(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read all transcripts from the single build in `cache_dir`. Those without a sequence have a null `seq`."""
    builds = files.names(spark, cache_dir, "inputs-*")
    if len(builds) != 1:
        raise InputError(
            f"{cache_dir} holds {len(builds)} transcriptomes; give the annotation to build or choose one"
        )
    with_sequence, without_sequence = (
        spark.read.parquet(f"{cache_dir}/{builds[0]}/{name}")
        for name in ("transcripts", "without_sequence")
    )
    return with_sequence.unionByName(without_sequence, allowMissingColumns=True)


def find_fusions(
    reads: DataFrame,
    genome: Genome,
    output: str,
    rules: FusionRules = FusionRules(),
    read_filter: ReadFilter = ReadFilter(),
) -> DataFrame:
    """Run `find_fusion_breakpoints` on raw reads, write `fusions.out` per experiment, and return the breakpoints."""
    valid_reads, tiles = _prepare_fusion_inputs(reads, genome, output, read_filter)
    breakpoints = measure(
        find_fusion_breakpoints(
            placement.unplaced(valid_reads, tiles, _whole(rules)), tiles, rules
        )
    ).rows
    write_delimited(
        breakpoints, f"{output}/fusions.out", BREAKPOINT_KEYS, by=["experiment"]
    )
    return breakpoints


def resolve_fusions(
    reads: DataFrame,
    genome: Genome,
    experiments: DataFrame,
    output: str,
    rules: FusionRules = FusionRules(),
    pairing: FusionPairs = FusionPairs(),
    mate_rules: MateRules = MateRules(),
    read_filter: ReadFilter = ReadFilter(),
) -> DataFrame:
    """Run `count_fusion_support` on raw read pairs, write `fusions.out` per experiment, and return the fusions."""
    valid_reads, tiles = _prepare_fusion_inputs(reads, genome, output, read_filter)
    ranked_hits = materialize(
        placement.map_reads(valid_reads, tiles, _whole(rules, pairing.max_pairs + 1))
    )
    fusions = measure(
        count_fusion_support(
            ranked_hits, experiments, tiles, rules, pairing, mate_rules
        )
    ).rows
    write_delimited(
        fusions, f"{output}/fusions.out", BREAKPOINT_KEYS, by=["experiment"]
    )
    return fusions


def _prepare_fusion_inputs(
    reads: DataFrame, genome: Genome, output: str, read_filter: ReadFilter
) -> tuple[DataFrame, SizedDataFrame]:
    files.require_outputs_absent(reads.sparkSession, output)
    (is_color_space,) = reads.selectExpr(
        "2 * count_if(seq RLIKE '^[ACGTN.][0-4.N]*[0-3][0-4.N]*$') > count(*)"
    ).first()
    require(not is_color_space, "fusions cannot be searched for in colour-space reads")
    return prepare_mapping_inputs(
        filter_valid_reads(reads, read_filter), genome, "experiment", "mate", "name"
    )


def _whole(rules: FusionRules, max_hits: int = 1) -> HitLimits:
    """Return the hit limits for end-to-end mapping. A read that maps within them is contiguous, so not a fusion."""
    return HitLimits(
        mismatches=rules.mismatches,
        gap_length=0,
        edit_distance=rules.mismatches,
        max_hits=max_hits,
    )


def _extract_transcriptome(annotation: DataFrame, tiles: SizedDataFrame) -> DataFrame:
    return measure(
        with_transcript_sequences(build_transcript_models(annotation), tiles)
    ).rows.filter("seq IS NOT NULL")


def map_to_transcriptome(
    reads: DataFrame,
    annotation: DataFrame,
    genome: Genome,
    output: str,
    limits: HitLimits = HitLimits(),
) -> DataFrame:
    """Write and return the `hits` on known transcripts in genome coordinates, and write the `unplaced` reads."""
    spark = reads.sparkSession
    files.require_outputs_absent(spark, output)
    reads, tiles = prepare_mapping_inputs(reads, genome, *READ_COLUMNS)
    ranked_hits = materialize(
        placement.map_to_transcriptome(
            reads, _extract_transcriptome(annotation, tiles), limits
        ).drop("letters")
    )
    hits = ranked_hits.filter("hit_rank > 0").select(
        *READ_KEY, "hit_rank", *PLACEMENT_KEYS, "cigar", "mismatches", "n_transcripts"
    )
    run_concurrently(
        spark,
        lambda: write_table(hits, f"{output}/hits"),
        lambda: write_table(
            ranked_hits.filter("hit_rank = 0").select("read_id", *READ_COLUMNS),
            f"{output}/unplaced",
        ),
    )
    return hits.drop("experiment", "mate")


def map_segments(
    reads: DataFrame,
    genome: Genome,
    output: str,
    limits: HitLimits = HitLimits(),
    segment_options: Segments = Segments(),
) -> DataFrame:
    """Map the segments of reads that don't map end to end. Write the segment `hits` and the `unmapped` segments.

    The hits follow the schema of the `mapper_hits` table, for use by the gap, chain and fusion jobs.
    """
    spark = reads.sparkSession
    files.require_outputs_absent(spark, output)
    reads, tiles = prepare_mapping_inputs(reads, genome, *READ_COLUMNS)
    segments = placement.split_reads_for_mapping(
        placement.unplaced(reads, tiles, limits), segment_options
    ).filter("n_segs >= 2")
    segment_records = segments.selectExpr(
        *READ_KEY,
        "seg_num",
        "n_segs",
        "seg_offset",
        f"xxhash64({fragment_name('name')}) AS read_no",
        f"{segment_name_sql('name')} AS seg_name",
        *[
            f"substr({column}, seg_offset + 1, length(letters)) AS {column}"
            for column in ("seq", "qual")
        ],
        "letters",
    )
    ranked_hits = materialize(
        placement.map_segments(segment_records, tiles, segment_options).drop("letters")
    )
    hits = ranked_hits.filter("status = 'mapped'").selectExpr(
        "monotonically_increasing_id() AS hit_id",
        "experiment",
        "'segment' AS map_type",
        "read_no",
        "mate",
        "seg_offset",
        "seg_num",
        "n_segs",
        "contig AS target",
        "hit_start",
        "length(seq) AS hit_len",
        "strand",
        "mismatches",
    )
    unmapped_segments = ranked_hits.filter("status = 'unmapped'").select(
        *READ_KEY, "seg_num", "seg_name", "seq", "qual"
    )
    run_concurrently(
        spark,
        lambda: write_table(hits, f"{output}/hits"),
        lambda: write_table(unmapped_segments, f"{output}/unmapped"),
    )
    return ranked_hits.select(
        "read_id", "seg_num", "hit_rank", "status", *PLACEMENT_KEYS, "mismatches"
    )


def mapping_cascade(
    reads: DataFrame,
    annotation: DataFrame,
    genome: Genome,
    output: str,
    transcriptome_only: bool = False,
    read_filter: ReadFilter = ReadFilter(),
    limits: HitLimits = HitLimits(),
    segment_options: Segments = Segments(),
) -> DataFrame:
    """Assign each valid read to the first `stage` that maps it, and count its hits in that stage.

    An initial genome pass filters out reads that exceed the hit limit and writes them to `multihit`.
    The remaining reads are mapped to known transcripts, falling back to their hits from that genome
    pass and finally to segment mapping. With `transcriptome_only`, reads without a transcript hit
    stay unmapped. The hits of all stages are written to `hits`, partitioned by mate.
    """
    spark = reads.sparkSession
    files.require_outputs_absent(spark, output)
    valid_reads, tiles = run_concurrently(
        spark,
        lambda: materialize(
            filter_valid_reads(deduplicate_reads(reads, *READ_COLUMNS), read_filter)
        ),
        lambda: tile_genome(genome),
    )
    placements, transcriptome = run_concurrently(
        spark,
        lambda: placement.find_best_placements(
            mappable(valid_reads), tiles, limits.mismatches, limits.max_hits
        ),
        lambda: _extract_transcriptome(annotation, tiles),
    )
    multihit_sequences = measure(
        placements.rows.filter("crowded AND hit_rank = 1").select("letters")
    )
    multihit_reads = materialize(
        join_sparse(
            mappable(valid_reads), multihit_sequences, ["letters"], "left_semi"
        ).select(*valid_reads.columns)
    )
    candidate_reads = materialize(
        join_on_text(
            mappable(valid_reads).select(*READ_KEY, "letters"),
            multihit_sequences,
            "letters",
            "left_anti",
        )
    )

    transcriptome_results = materialize(
        placement.map_to_transcriptome(candidate_reads, transcriptome, limits)
    )
    hits = _format_stage_hits(
        transcriptome_results.filter("hit_rank > 0"), "transcriptome", cigar="cigar"
    )
    if not transcriptome_only:
        remaining_reads = transcriptome_results.filter("hit_rank = 0").select(
            *candidate_reads.columns
        )
        genome_results = materialize(
            join_on_text(remaining_reads, placements, "letters", "left")
        )
        unmapped_reads = genome_results.filter("hit_rank IS NULL").select(
            *candidate_reads.columns
        )
        segments = placement.split_reads_for_mapping(
            unmapped_reads, segment_options
        ).filter("n_segs >= 2")
        segment_hits = materialize(
            placement.map_segments(segments, tiles, segment_options).filter(
                "status != 'unmapped'"
            )
        )
        hits = hits.union(
            _format_stage_hits(genome_results.filter("hit_rank > 0"), "genome")
        )
        hits = hits.union(
            _format_stage_hits(segment_hits, "segments", seg_num="seg_num")
        )
    run_concurrently(
        spark,
        lambda: write_table(multihit_reads, f"{output}/multihit"),
        lambda: write_table(hits.filter("hit_rank > 0"), f"{output}/hits", by=["mate"]),
    )

    # For an unsplit read, count its hits. For a split read, count its segments with hits, including suppressed ones.
    hit_counts = hits.groupBy(*READ_KEY, "stage").agg(
        expr("int(count_if(seg_num IS NULL OR hit_rank <= 1)) AS n_hits")
    )
    return (
        candidate_reads.select(*READ_KEY)
        .join(hit_counts, READ_KEY, "left")
        .fillna({"stage": "unmapped", "n_hits": 0})
        .union(multihit_reads.selectExpr(*READ_KEY, "'multihit'", "0"))
        .union(
            valid_reads.filter(f"length(seq) < {MIN_MAPPABLE_LENGTH}").selectExpr(
                *READ_KEY, "'too_short'", "0"
            )
        )
    )


def _format_stage_hits(
    hits: DataFrame,
    stage: str,
    seg_num: str = "int(NULL)",
    cigar: str = "concat(length(letters), 'M')",
) -> DataFrame:
    stage_exprs = f"'{stage}' AS stage", f"{seg_num} AS seg_num"
    return hits.selectExpr(
        *READ_KEY,
        *stage_exprs,
        "hit_rank",
        *PLACEMENT_KEYS,
        f"{cigar} AS cigar",
        "mismatches",
    )
