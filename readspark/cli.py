"""Run jobs from the command line with `python -m readspark JOB ...` or through spark-submit.

Parquet files and directories are read as tables; other inputs are parsed in their standard text format.
Separate multiple read files with commas. A prebuilt index can be passed in place of any genome.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from readspark import files
from readspark.config import (
    MIN_MAPPABLE_LENGTH,
    Acceptance,
    ClosureSearch,
    CoverageSearch,
    FusionPairs,
    FusionRules,
    HitLimits,
    Library,
    MateRules,
    ReadFilter,
    Scoring,
    Segments,
    Splicing,
    require,
)
from readspark.errors import ReadsparkError
from readspark.operators.color_decoding import SUBSTITUTION_COST
from readspark.operators.partial import align_partially
from readspark.operators.placement import unplaced
from readspark.plans import (
    color,
    expression,
    indexing,
    inputs,
    loading,
    mapping,
    preparation,
    regions,
    reports,
    sorting,
    spliced,
)
from readspark.queries.catalog import get_all_queries, writes_files
from readspark.session import build_session
from readspark.sinks.formats import ALIGNMENT_FORMATS
from readspark.sinks.writers import write_table

# Each field of these option groups becomes a CLI flag; the prefix avoids name collisions.
_FLAG_PREFIXES = {
    **dict.fromkeys(
        (
            ReadFilter,
            HitLimits,
            Splicing,
            Library,
            Acceptance,
            FusionRules,
            FusionPairs,
        ),
        "",
    ),
    Segments: "segment_",
    CoverageSearch: "coverage_",
    ClosureSearch: "closure_",
    MateRules: "mate_",
    Scoring: "scoring_",
}
_JOB_GROUPS = {
    field.name: type(field.default)
    for field in fields(spliced.SplicedJob)
    if is_dataclass(field.default)
}

_LOAD_FUNCTIONS = {
    "load-experiments": loading.load_experiments,
    "load-fasta": loading.load_fasta,
    "load-sam": loading.load_sam,
    "load-annotation": loading.load_annotation,
    "load-fpkm": loading.load_fpkm_tables,
    "normalise-dumps": loading.normalise_dumps,
    "merge-bin-files": sorting.merge_bin_files,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.run(build_session(f"readspark {args.job}"), args)
    except ReadsparkError as error:
        print(f"readspark: {error}", file=sys.stderr)
        return 1
    return 0


def _load(spark: SparkSession, given: argparse.Namespace) -> None:
    _LOAD_FUNCTIONS[given.job](spark, given.input, given.output)


def _load_fastq(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load FASTQ files into a table of numbered reads."""
    loading.load_fastq(spark, given.files, given.output, given.compress, given.codec)


def _check_reads(spark: SparkSession, given: argparse.Namespace) -> None:
    """Validate the format and read lengths of the `.fq` files in a directory."""
    if (
        not loading.check_read_files(spark, given.folder, given.output)
        .filter(loading.UNUSABLE_FILE_CONDITION)
        .isEmpty()
    ):
        raise ReadsparkError(f"some read files are unusable; see {given.output}/errors")


def _prepare(spark: SparkSession, given: argparse.Namespace) -> None:
    """Drop reads that fail the read filter and number the rest."""
    read_filter = _build_options(given, ReadFilter)
    preparation.prepare_reads(_open_reads(spark, given), given.output, read_filter)


def _map(spark: SparkSession, given: argparse.Namespace) -> None:
    """Map reads to a genome using ungapped alignment."""
    limits = _build_options(given, HitLimits)
    reads = _open_reads(spark, given)
    genome = inputs.open_genome(spark, given.genome)
    mapping.map_to_genome(reads, genome, given.output, limits)


def _map_by_score(spark: SparkSession, given: argparse.Namespace) -> None:
    """Map reads to a genome using gapped alignment and quality-aware scoring."""
    scoring, *options = [
        _build_options(given, group)
        for group in (Scoring, ReadFilter, Library, MateRules)
    ]
    references = inputs.open_genome(spark, given.genome), inputs.open_experiments(
        spark, given.experiments
    )
    mapping.map_with_qualities(
        _open_reads(spark, given),
        *references,
        given.output,
        scoring,
        given.max_hits,
        *options,
    )


def _map_parts(spark: SparkSession, given: argparse.Namespace) -> None:
    """Find partial alignments for reads that don't map end to end."""
    limits = _build_options(given, HitLimits)
    scoring = Scoring(exact_run=given.exact_run)
    files.require_outputs_absent(spark, given.output)
    genome = inputs.open_genome(spark, given.genome)
    reads, tiles = mapping.prepare_mapping_inputs(
        _open_reads(spark, given), genome, "experiment", "mate", "name"
    )
    write_table(
        align_partially(unplaced(reads, tiles, limits), tiles, limits, scoring).drop(
            "letters"
        ),
        given.output,
    )


def _index(spark: SparkSession, given: argparse.Namespace) -> None:
    """Build a genome index that later runs can reuse."""
    genome = inputs.open_genome(spark, given.genome)
    indexing.build_index(
        genome, given.output, given.mismatches, given.shortest, colors=given.colors
    )


def _restore(spark: SparkSession, given: argparse.Namespace) -> None:
    """Reconstruct the genome sequence from its index."""
    indexing.restore_genome(spark, given.index, given.output)


def _closures(spark: SparkSession, given: argparse.Namespace) -> None:
    """Find candidate introns that could close the gaps between distant mates."""
    options = [_build_options(given, group) for group in (ClosureSearch, MateRules)]
    references = inputs.open_genome(spark, given.genome), inputs.open_experiments(
        spark, given.experiments
    )
    reports.search_closures(
        inputs.open_alignments(spark, given.alignments),
        *references,
        given.output,
        *options,
    )


def _cascade(spark: SparkSession, given: argparse.Namespace) -> None:
    """Map reads to the known transcripts first, then to the genome, then by segments."""
    options = [
        _build_options(given, group) for group in (ReadFilter, HitLimits, Segments)
    ]
    reads = _open_reads(spark, given)
    genome = inputs.open_genome(spark, given.genome)
    annotation = inputs.open_annotation(spark, given.annotation)
    mapping.mapping_cascade(
        reads, annotation, genome, given.output, given.transcriptome_only, *options
    )


def _sort(spark: SparkSession, given: argparse.Namespace) -> None:
    """Sort alignments into SAM output partitioned by contig and bin."""
    header = inputs.open_header(spark, given.header or given.alignments)
    alignments = inputs.open_alignments(spark, given.alignments)
    sorting.sort_into_bins(
        alignments, header, given.output, given.bin_size, given.tasks
    )


def _extract(spark: SparkSession, given: argparse.Namespace) -> None:
    """Concatenate sorted bins into one coordinate-sorted SAM output."""
    sorting.extract_ordered_sam(
        spark, given.bins, given.output, given.keep_unknown, given.part_lines
    )


def _fetch(spark: SparkSession, given: argparse.Namespace) -> None:
    """Fetch the hits in the given regions from coordinate-sorted SAM."""
    files.require_outputs_absent(spark, given.output)
    write_table(
        regions.fetch_regions(given.store, inputs.open_regions(spark, given.regions)),
        given.output,
    )


def _merge(spark: SparkSession, given: argparse.Namespace) -> None:
    """Upsert a batch of alignments into a sorted, binned store."""
    sorting.upsert_alignments(
        inputs.open_alignments(spark, given.alignments), given.store, given.bin_size
    )


def _accept(spark: SparkSession, given: argparse.Namespace) -> None:
    """Select each read's accepted hits from its candidate alignments."""
    limits = _build_options(given, HitLimits)
    header = inputs.open_header(spark, given.header or given.alignments)
    alignments = inputs.open_alignments(spark, given.alignments)
    output_options = given.file_format, given.sort, given.lower_scores
    reports.compile_accepted_hits(
        alignments, header, given.output, limits, *output_options
    )


def _align(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run splice-aware alignment of RNA reads to a genome."""
    spliced.align(spark, _build_spliced_job(given), given.output, given.stop_after)


def _align_files(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load a directory or lists of FASTQ files, skipping corrupt ones, and align the loaded reads."""
    job = _build_spliced_job(given)
    job.check_inputs(spark)
    files.require_outputs_absent(spark, given.output)
    paths = job.reads if files.is_directory(spark, job.reads) else job.inputs["reads"]
    loading.load_read_files(
        spark, paths, f"{given.output}/reads", job.inputs.get("mates", ())
    )
    spliced.align(
        spark,
        replace(job, reads=f"{given.output}/reads", mates=None),
        f"{given.output}/alignment",
    )


def _load_colors(spark: SparkSession, given: argparse.Namespace) -> None:
    """Load colour-space reads with their separate quality files into a table."""
    loading.load_color_runs(spark, given.files, given.output, given.qualities)


def _align_colors(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run splice-aware alignment of colour-space reads to a genome."""
    options = [
        _build_options(given, group) for group in (HitLimits, Splicing, Segments)
    ]
    references = (
        inputs.open_genome(spark, given.genome),
        inputs.open_annotation(spark, given.annotation),
        inputs.open_sites(spark, given.known_sites, junction=given.junction_list),
    )
    reads = inputs.open_color_reads(spark, given.files, given.qualities)
    color.align_colors(
        reads,
        *references,
        given.output,
        *options,
        given.keep_colors,
        given.substitution_cost,
    )


def _fusions(spark: SparkSession, given: argparse.Namespace) -> None:
    """Find fusion breakpoints in raw reads."""
    options = [_build_options(given, group) for group in (FusionRules, ReadFilter)]
    reads = _open_reads(spark, given)
    mapping.find_fusions(
        reads, inputs.open_genome(spark, given.genome), given.output, *options
    )


def _resolve_fusions(spark: SparkSession, given: argparse.Namespace) -> None:
    """Call fusions from split reads and spanning mate pairs."""
    options = [
        _build_options(given, group)
        for group in (FusionRules, FusionPairs, MateRules, ReadFilter)
    ]
    references = inputs.open_genome(spark, given.genome), inputs.open_experiments(
        spark, given.experiments
    )
    mapping.resolve_fusions(
        _open_reads(spark, given), *references, given.output, *options
    )


def _resume(spark: SparkSession, given: argparse.Namespace) -> None:
    """Resume a stopped alignment after its last completed stage."""
    spliced.resume(spark, given.output)


def _quantify(spark: SparkSession, given: argparse.Namespace) -> None:
    """Compute FPKM per gene and experiment from alignments."""
    annotation = inputs.open_annotation(spark, given.annotation)
    expression.quantify(
        inputs.open_alignments(spark, given.alignments), annotation, given.output
    )


def _analyse(spark: SparkSession, given: argparse.Namespace) -> None:
    """Align the reads of all experiments and quantify gene expression."""
    outputs = given.alignment_output, given.expression_output
    analysis = expression.analyse(
        spark, _build_spliced_job(given), *outputs, given.n_experiments
    )
    if analysis.n_failed:
        raise ReadsparkError(
            f"experiments that failed: {analysis.n_failed}; see {given.expression_output}/_failed"
        )


def _compare(spark: SparkSession, given: argparse.Namespace) -> None:
    """Join each gene's coverage with its FPKM in every experiment."""
    expression.compare_coverage(
        spark,
        given.experiments,
        given.fpkm_folder,
        given.matrix,
        given.ranges,
        given.output,
    )


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run a named query on a directory of lab tables and write the result as Parquet."""
    query = get_all_queries()[given.name]
    require(
        given.output is None or writes_files(query),
        f"{given.name} writes no further files",
    )
    files.require_inputs_exist(spark, given.tables)
    files.require_outputs_absent(spark, given.result)
    query(
        spark, given.tables, **({"output": given.output} if given.output else {})
    ).write.parquet(given.result)


def _open_reads(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    mates = getattr(given, "mates", None)
    return inputs.open_reads(
        spark, given.reads.split(","), mates.split(",") if mates else ()
    )


def _build_options(given: argparse.Namespace, group: type):
    return group(
        **{
            field.name: getattr(given, _FLAG_PREFIXES[group] + field.name)
            for field in fields(group)
        }
    )


def _build_spliced_job(given: argparse.Namespace) -> spliced.SplicedJob:
    scalar_fields = [
        field.name
        for field in fields(spliced.SplicedJob)
        if field.name not in _JOB_GROUPS
    ]
    groups = {name: _build_options(given, group) for name, group in _JOB_GROUPS.items()}
    return spliced.SplicedJob(
        **{name: getattr(given, name) for name in scalar_fields}, **groups
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        dest="file_format",
        choices=ALIGNMENT_FORMATS,
        default="sam",
        help="of the hits",
    )
    parser.add_argument(
        "--no-sort",
        dest="sort",
        action="store_false",
        help="leave the accepted hits unsorted",
    )


def _add_option_groups(parser: argparse.ArgumentParser, *groups: type) -> None:
    for group in groups:
        arg_group = parser.add_argument_group(group.__name__, group.__doc__)
        for field in fields(group):
            flag = "--" + (_FLAG_PREFIXES[group] + field.name).replace("_", "-")
            kwargs_by_type = {
                int: {"type": int, "metavar": "N"},
                bool: {"action": argparse.BooleanOptionalAction},
                tuple: {
                    "type": lambda names: tuple(names.split(",")),
                    "metavar": "A,B",
                },
            }
            kwargs = kwargs_by_type.get(type(field.default), {})
            arg_group.add_argument(
                flag, default=field.default, help="default %(default)s", **kwargs
            )


def _add_reference_options(
    parser: argparse.ArgumentParser, needs_annotation: bool = False
) -> None:
    parser.add_argument(
        "--annotation",
        required=needs_annotation,
        help="known transcripts, as GTF or a table",
    )
    parser.add_argument("--known-sites", help="a table of known junctions and indels")
    parser.add_argument(
        "--junction-list", help="a tab-separated list of known junctions"
    )


def _add_mates_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mates", help="the files of second mates, if the reads are files"
    )


def _add_libraries_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--libraries",
        dest="experiments",
        help="an experiments table that says how each was made",
    )


def _add_alignment_options(
    parser: argparse.ArgumentParser, needs_annotation: bool
) -> None:
    _add_reference_options(parser, needs_annotation)
    _add_mates_option(parser)
    _add_libraries_option(parser)
    parser.add_argument(
        "--read-groups",
        help="an experiments table with the read group of each experiment",
    )
    parser.add_argument(
        "--insertion-list",
        help="a tab-separated list of known insertions to align across",
    )
    parser.add_argument(
        "--deletion-list",
        help="a tab-separated list of known deletions to align across",
    )
    parser.add_argument(
        "--listed-indels",
        action="store_true",
        help="also align across the known sites' indels",
    )
    parser.add_argument(
        "--transcriptome",
        help="try known transcripts first; they are kept in this folder",
    )
    parser.add_argument(
        "--transcriptome-only",
        action="store_true",
        help="stop after the known transcripts",
    )
    parser.add_argument(
        "--prefilter-multihits",
        action="store_true",
        help="leave out reads with too many places",
    )
    parser.add_argument(
        "--no-novel-junctions", dest="novel_junctions", action="store_false"
    )
    parser.add_argument(
        "--no-annotation-junctions", dest="annotation_junctions", action="store_false"
    )
    parser.add_argument(
        "--coverage-search",
        action="store_true",
        help="also find introns between coverage islands",
    )
    parser.add_argument(
        "--closure-search",
        action="store_true",
        help="also find introns between distant mates",
    )
    parser.add_argument(
        "--microexon-search",
        action="store_true",
        help="also find exons shorter than a segment",
    )
    parser.add_argument(
        "--indel-search",
        action="store_true",
        help="align the remaining reads with a short gap",
    )
    parser.add_argument(
        "--by-score",
        action="store_true",
        help="align all reads with gaps and by base quality",
    )
    _add_output_options(parser)
    _add_option_groups(parser, *_JOB_GROUPS.values())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="readspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str,
        handler: Callable,
        *positionals: str,
        doc_source: Callable | None = None,
    ) -> argparse.ArgumentParser:
        summary = (doc_source or handler).__doc__.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        kwargs_by_name = {
            "files": {"nargs": "+"},
            "experiments": {"type": int},
            "name": {"choices": sorted(get_all_queries())},
        }
        for positional in positionals:
            command.add_argument(positional, **kwargs_by_name.get(positional, {}))
        return command

    load_fastq = add_job("load-fastq", _load_fastq, "files", "output")
    load_fastq.add_argument("--compress", action="store_true")
    load_fastq.add_argument("--codec", default="gzip", help="default %(default)s")
    for name, loader in _LOAD_FUNCTIONS.items():
        add_job(name, _load, "input", "output", doc_source=loader)
    add_job("check-reads", _check_reads, "folder", "output")

    _add_option_groups(add_job("prepare", _prepare, "reads", "output"), ReadFilter)
    _add_option_groups(add_job("map", _map, "genome", "reads", "output"), HitLimits)
    index = add_job("index", _index, "genome", "output")
    index.add_argument(
        "--mismatches",
        type=int,
        default=HitLimits.mismatches,
        help="the most that a run may allow",
    )
    index.add_argument(
        "--shortest",
        type=int,
        default=MIN_MAPPABLE_LENGTH,
        help="sequence that a run may search",
    )
    index.add_argument(
        "--colors", action="store_true", help="index the genome in colour space too"
    )
    add_job("restore-genome", _restore, "index", "output")
    map_by_score = add_job("map-by-score", _map_by_score, "genome", "reads", "output")
    map_by_score.add_argument(
        "--max-hits", type=int, default=HitLimits.max_hits, help="default %(default)s"
    )
    _add_option_groups(map_by_score, Scoring, ReadFilter, Library, MateRules)
    map_parts = add_job("map-parts", _map_parts, "genome", "reads", "output")
    map_parts.add_argument(
        "--exact-run",
        type=int,
        default=Scoring.exact_run,
        help="letters in a row that must match",
    )
    _add_option_groups(map_parts, HitLimits)
    closures = add_job("closures", _closures, "genome", "alignments", "output")
    _add_option_groups(closures, ClosureSearch, MateRules)
    cascade = add_job("cascade", _cascade, "genome", "reads", "annotation", "output")
    cascade.add_argument("--transcriptome-only", action="store_true")
    _add_option_groups(cascade, ReadFilter, HitLimits, Segments)

    sort = add_job("sort", _sort, "alignments", "output")
    sort.add_argument(
        "--tasks", type=int, default=100, help="sorting tasks, default %(default)s"
    )
    extract = add_job("extract", _extract, "bins", "output")
    extract.add_argument("--keep-unknown", action="store_true")
    extract.add_argument(
        "--part-lines", type=int, default=sorting.PART_LINES, help="default %(default)s"
    )
    add_job("fetch", _fetch, "store", "regions", "output")
    merge = add_job("merge", _merge, "alignments", "store")
    accept = add_job("accept", _accept, "alignments", "output")
    accept.add_argument(
        "--lower-scores",
        action="store_true",
        help="also accept hits below a read's best score",
    )
    _add_output_options(accept)
    _add_option_groups(accept, HitLimits)
    for command in (sort, merge):
        command.add_argument("--bin-size", type=int, required=True)
    for command in (sort, accept):
        command.add_argument(
            "--header", help="the SAM header, if the alignments don't carry it"
        )

    align = add_job("align", _align, "genome", "reads", "output")
    align.add_argument(
        "--stop-after", choices=spliced.STAGES, default=spliced.STAGES[-1]
    )
    _add_alignment_options(align, needs_annotation=False)
    _add_alignment_options(
        add_job("align-files", _align_files, "genome", "reads", "output"),
        needs_annotation=False,
    )
    add_job("resume", _resume, "output")
    align_colors = add_job("align-colors", _align_colors, "genome", "files", "output")
    _add_reference_options(align_colors)
    align_colors.add_argument(
        "--keep-colors",
        action="store_true",
        help="write colours instead of decoded bases",
    )
    align_colors.add_argument(
        "--substitution-cost",
        type=int,
        default=SUBSTITUTION_COST,
        help="default %(default)s",
    )
    _add_option_groups(align_colors, HitLimits, Splicing, Segments)
    for command in (
        add_job("load-colors", _load_colors, "files", "output"),
        align_colors,
    ):
        command.add_argument(
            "--qualities",
            nargs="+",
            default=(),
            help="one quality file for each read file",
        )
    fusions = add_job("fusions", _fusions, "genome", "reads", "output")
    _add_option_groups(fusions, FusionRules, ReadFilter)
    resolve_fusions = add_job(
        "resolve-fusions", _resolve_fusions, "genome", "reads", "output"
    )
    _add_option_groups(resolve_fusions, FusionRules, FusionPairs, MateRules, ReadFilter)
    for command in (fusions, resolve_fusions, map_by_score):
        _add_mates_option(command)
    for command in (resolve_fusions, map_by_score, closures):
        _add_libraries_option(command)
    add_job("quantify", _quantify, "alignments", "annotation", "output")
    analyse = add_job(
        "analyse", _analyse, "genome", "reads", "alignment_output", "expression_output"
    )
    analyse.add_argument(
        "--experiments",
        dest="n_experiments",
        type=int,
        default=0,
        metavar="N",
        help="expect 1 to N",
    )
    _add_alignment_options(analyse, needs_annotation=True)
    add_job(
        "compare", _compare, "experiments", "fpkm_folder", "matrix", "ranges", "output"
    )
    add_job("query", _query, "name", "tables", "result").add_argument(
        "--output", help="where to keep the query's files"
    )
    return parser
