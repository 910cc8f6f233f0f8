"""Extract splice junctions and indels from alignments and compare them with known sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from readspark.config import GapRules, Splicing, require
from readspark.functions import cigar, sam
from readspark.functions.sequence import (
    GAP_MARKER,
    orient_to_strand,
    normalize_bases,
    is_gap_free,
    mismatches,
)
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import TILE_OVERLAP, with_short_reference_bases
from readspark.operators.hits import READ_KEYS, extract_hits, introns_of
from readspark.operators.intervals import with_max_overlapping_value
from readspark.operators.transcripts import extract_annotated_introns
from readspark.scratch import SizedDataFrame, measure

INTRON_KEYS = ["contig", "intron_start", "intron_end"]
MIN_FLANK = 3

# Splice motifs by gene strand, as read on the forward strand: the canonical motif and the two minor ones.
STRANDED_MOTIFS = {"+": ("GT-AG", "GC-AG", "AT-AC"), "-": ("CT-AC", "CT-GC", "GT-AT")}


def validate_sites(known_sites: DataFrame) -> DataFrame:
    """Add `site_start`, `site_len` and a validation failure `reason`, which is null for valid sites."""
    reason = """CASE WHEN kind NOT IN ('junction', 'deletion', 'insertion') THEN 'unknown_kind'
        WHEN coalesce(contig, '') = '' THEN 'no_contig'
        WHEN left_pos IS NULL OR right_pos IS NULL OR left_pos < 0 THEN 'bad_position'
        WHEN kind = 'insertion' AND right_pos != site_start THEN 'ends_not_adjacent'
        WHEN coalesce(site_len, 0) < 1 THEN 'empty' END"""
    return known_sites.selectExpr(
        "*",
        "left_pos + 1 AS site_start",
        "if(kind = 'insertion', length(detail), right_pos - site_start) AS site_len",
        f"{reason} AS reason",
    )


def get_known_introns(known_sites: DataFrame) -> DataFrame:
    """Return the introns of valid user-supplied junctions, with their declared `strand`."""
    junctions = validate_sites(known_sites).filter(
        "kind = 'junction' AND reason IS NULL"
    )
    return junctions.selectExpr(
        "contig",
        "site_start AS intron_start",
        "right_pos AS intron_end",
        "if(detail IN ('+', '-'), detail, NULL) AS strand",
    )


def get_known_indels(known_sites: DataFrame) -> DataFrame:
    """Return valid user-supplied indels as gaps: the skipped reference span, CIGAR `op` and `inserted` bases."""
    return (
        validate_sites(known_sites)
        .filter("kind != 'junction' AND reason IS NULL")
        .selectExpr(
            "contig",
            "site_start AS intron_start",
            "right_pos AS intron_end",
            "if(kind = 'insertion', 'I', 'D') AS op",
            f"if(kind = 'insertion', {normalize_bases('detail')}, '') AS inserted",
        )
    )


def _with_motif(introns: DataFrame, tiles: SizedDataFrame) -> DataFrame:
    with_start_bases = with_short_reference_bases(
        introns, tiles, "intron_start", 2, "opening"
    )
    with_end_bases = with_short_reference_bases(
        with_start_bases, tiles, "intron_end - 2", 2, "closing"
    )
    return with_end_bases.selectExpr(
        *introns.columns, "concat(opening, '-', closing) AS motif"
    )


def with_motif_strand(introns: DataFrame, tiles: SizedDataFrame) -> DataFrame:
    """Add the `gene_strand` inferred from each intron's splice motif, or null if the motif is unrecognized."""
    cases = " ".join(
        f"WHEN motif IN {motifs} THEN '{strand}'"
        for strand, motifs in STRANDED_MOTIFS.items()
    )
    return _with_motif(introns, tiles).selectExpr(
        *introns.columns, f"CASE {cases} END AS gene_strand"
    )


def known_introns(transcripts: DataFrame, known_sites: DataFrame) -> DataFrame:
    """Return the distinct annotated and user-supplied introns, ignoring strand."""
    annotated = extract_annotated_introns(transcripts).select(*INTRON_KEYS)
    return annotated.union(
        get_known_introns(known_sites).select(*INTRON_KEYS)
    ).distinct()


def annotation_junctions(transcripts: DataFrame) -> DataFrame:
    """Return the distinct annotated introns per strand, with their transcript and gene counts."""
    return (
        extract_annotated_introns(transcripts)
        .groupBy(*INTRON_KEYS, "strand")
        .agg(
            expr("count(*) AS n_transcripts"),
            expr("count(DISTINCT gene_id) AS n_genes"),
        )
    )


def _with_flanks(introns: DataFrame, tiles: SizedDataFrame, length: int) -> DataFrame:
    require(
        0 < length <= TILE_OVERLAP, f"a flank must be 1 to {TILE_OVERLAP} letters long"
    )
    with_left_flank = with_short_reference_bases(
        introns, tiles, f"intron_start - {length}", length, "before"
    )
    return with_short_reference_bases(
        with_left_flank, tiles, "intron_end", length, "after"
    )


def extract_flank_sequences(
    introns: DataFrame, tiles: SizedDataFrame, flank_len: int = 26
) -> DataFrame:
    """Add the spliced `seq` across each intron and `left_len`, the length of its left flank.

    Flanks are truncated at reference gaps. Introns with a flank shorter than `MIN_FLANK` are dropped.
    """
    return (
        _with_flanks(introns, tiles, flank_len)
        .selectExpr(
            *introns.columns,
            f"substring_index(before, '{GAP_MARKER}', -1) AS before",
            f"substring_index(after, '{GAP_MARKER}', 1) AS after",
        )
        .filter(f"least(length(before), length(after)) >= {MIN_FLANK}")
        .selectExpr(
            *introns.columns,
            "length(before) AS left_len",
            "concat(before, after) AS seq",
        )
    )


def compute_junction_support(hits: DataFrame) -> DataFrame:
    """Return each experiment's introns with their `strand`, `n_reads` and longest anchor on each side.

    The strand comes from the hits' XS tags, and is `.` if the tags are missing or conflict.
    """
    return (
        hits.filter(cigar.has_intron("cigar"))
        .transform(evaluate_once, anchors=cigar.anchors("cigar"))
        .selectExpr(
            "*", f"posexplode({cigar.introns('cigar', 'hit_start')}) AS (i, intron)"
        )
        .selectExpr(
            *READ_KEYS,
            "contig",
            "intron.*",
            "anchors[i] AS left_anchor",
            "anchors[i + 1] AS right_anchor",
            "array_contains(tags, 'XS:A:+') IS TRUE AS plus",
            "array_contains(tags, 'XS:A:-') IS TRUE AS minus",
        )
        .groupBy("experiment", *INTRON_KEYS)
        .agg(
            expr(
                "CASE WHEN max(plus) = max(minus) THEN '.' WHEN max(plus) THEN '+' ELSE '-' END AS strand"
            ),
            expr("count(DISTINCT qname, mate) AS n_reads"),
            expr("max(left_anchor) AS left_anchor"),
            expr("max(right_anchor) AS right_anchor"),
        )
    )


def compute_aligner_junction_support(hits: DataFrame) -> DataFrame:
    """Apply `compute_junction_support` to the spliced aligner's hits, which have a `read_id` and no XS tag."""
    return compute_junction_support(
        hits.drop("qname").selectExpr("*", "read_id AS qname", "array('') AS tags")
    )


def find_credible_junctions(
    alignments: DataFrame, tiles: SizedDataFrame, splicing: Splicing = Splicing()
) -> DataFrame:
    """Return the introns with well-anchored reads and enough support relative to overlapping introns.

    `n_reads` counts the reads whose anchors match the reference, and `rival_reads` is the maximum
    of that count over the experiment's introns that overlap this one.
    """
    anchor_len = splicing.anchor
    has_anchors = " AND ".join(
        f"get(steps, {i}).op = 'M' AND get(steps, {i}).len >= {anchor_len}"
        for i in ("_i - 1", "_i + 1")
    )
    anchored_introns = f"""filter(steps, (_step, _i) -> _step.op = 'N' AND {has_anchors}
        AND _step.len BETWEEN {splicing.min_intron} AND {splicing.max_intron})"""
    junction_reads = (
        extract_hits(alignments)
        .filter(cigar.has_intron("cigar"))
        .transform(evaluate_once, steps=cigar.steps("cigar", "hit_start"))
        .selectExpr("*", f"inline({anchored_introns})")
        .filter(f"read_offset + {anchor_len} <= length(seq)")
        .selectExpr(
            *READ_KEYS,
            "contig",
            "start AS intron_start",
            "start + len AS intron_end",
            f"{normalize_bases(f'substr(seq, int(read_offset) - {anchor_len - 1}, {2 * anchor_len})')} AS shown",
        )
    )
    supported_introns = (
        _with_flanks(junction_reads, tiles, anchor_len)
        .transform(evaluate_once, expected="concat(before, after)")
        .filter(f"{mismatches('shown', 'expected')} <= {splicing.anchor_mismatches}")
        .groupBy(
            "experiment",
            "contig",
            expr("intron_start AS start"),
            expr("intron_end AS end"),
        )
        .agg(expr("count(DISTINCT qname, mate) AS n_reads"))
    )
    return (
        with_max_overlapping_value(
            supported_introns, ["experiment", "contig"], "n_reads", "rival_reads"
        )
        .filter(f"100 * n_reads >= {splicing.min_isoform_percent} * rival_reads")
        .withColumnsRenamed({"start": "intron_start", "end": "intron_end"})
    )


def classify_junctions(
    alignments: DataFrame,
    transcripts: DataFrame,
    known_sites: DataFrame,
    tiles: SizedDataFrame,
) -> DataFrame:
    """Classify each observed intron against known junctions, returning `junction_class`, `motif` and support."""
    observed = (
        introns_of(extract_hits(alignments), *READ_KEYS)
        .groupBy(*INTRON_KEYS, "experiment")
        .agg(expr("count(DISTINCT qname, mate) AS n_reads"))
        .groupBy(*INTRON_KEYS)
        .agg(expr("sum(n_reads) AS n_reads"), expr("count(*) AS n_experiments"))
    )
    annotated = measure(
        extract_annotated_introns(transcripts).select(*INTRON_KEYS)
    ).rows
    for flag_col, known, join_keys in (
        ("is_annotated", annotated, INTRON_KEYS),
        ("is_listed", get_known_introns(known_sites), INTRON_KEYS),
        ("has_start", annotated, ["contig", "intron_start"]),
        ("has_end", annotated, ["contig", "intron_end"]),
    ):
        observed = observed.join(
            known.selectExpr(*join_keys, f"true AS {flag_col}").distinct(),
            join_keys,
            "left",
        )
    junction_class = """CASE WHEN is_annotated THEN 'annotated' WHEN is_listed THEN 'listed'
        WHEN has_start AND has_end THEN 'new_pairing' WHEN has_start OR has_end THEN 'one_end'
        ELSE 'novel' END AS junction_class"""
    motif = f"if({is_gap_free('motif')}, motif, NULL) AS motif"
    return _with_motif(observed, tiles).selectExpr(
        *INTRON_KEYS, junction_class, motif, "n_reads", "n_experiments"
    )


def compute_indel_support(
    alignments: DataFrame, rules: GapRules = GapRules()
) -> DataFrame:
    """Return each experiment's short insertions and deletions, with the inserted `bases` and `n_reads`."""
    is_short = f"len <= if(op = 'I', {rules.max_insertion}, {rules.max_deletion})"
    return _count_indels(
        extract_hits(alignments.filter("cigar RLIKE '[ID]'")), is_short
    )


def compute_aligner_indel_support(hits: DataFrame) -> DataFrame:
    """Count read support for all indels in aligner hits, which carry the read's `name` and `seq` as sequenced."""
    sam_columns = {
        "qname": expr(sam.fragment_name("name")),
        "seq": expr(orient_to_strand("strand", "seq")),
    }
    return _count_indels(
        hits.filter("cigar RLIKE '[ID]'").withColumns(sam_columns), "true"
    )


def _count_indels(hits: DataFrame, condition: str) -> DataFrame:
    return (
        hits.selectExpr("*", f"inline({cigar.steps('cigar', 'hit_start')})")
        .filter(
            "op = 'D' OR op = 'I' AND seq != '*' AND read_offset + len <= length(seq)"
        )
        .filter(condition)
        .groupBy(
            "experiment",
            expr("if(op = 'I', 'insertion', 'deletion') AS kind"),
            "contig",
            expr("start AS site_start"),
            expr("int(len) AS site_len"),
            expr(
                "if(op = 'I', upper(substr(seq, int(read_offset) + 1, int(len))), '') AS bases"
            ),
        )
        .agg(expr("count(DISTINCT qname, mate) AS n_reads"))
    )


def site_database(
    transcripts: DataFrame,
    known_sites: DataFrame,
    gaps: DataFrame,
    novel_junctions: bool = True,
    novel_indels: bool = True,
    annotation_junctions: bool = True,
) -> DataFrame:
    """Merge annotated, user-supplied and novel junctions and indels into one row per site, with its sources.

    `gaps` are the classified gaps between segment hits. Set a flag to False to exclude that source.
    """
    site_keys = ["kind", "contig", "site_start", "site_len"]
    annotated = (
        extract_annotated_introns(transcripts)
        .filter(lit(annotation_junctions))
        .selectExpr(
            "'junction' AS kind",
            "contig",
            "intron_start AS site_start",
            "intron_end - intron_start AS site_len",
            "strand",
            "true AS annotated",
        )
    )
    user_supplied = (
        validate_sites(known_sites)
        .filter("reason IS NULL")
        .selectExpr(
            *site_keys,
            "if(kind = 'junction' AND detail IN ('+', '-'), detail, NULL) AS strand",
            "true AS listed",
        )
    )
    novel = (
        gaps.filter(
            f"if(kind = 'junction', {novel_junctions}, kind IN ('insertion', 'deletion') AND {novel_indels})"
        )
        .selectExpr(
            "kind",
            "left_contig AS contig",
            "left_end AS site_start",
            "abs(gap) AS site_len",
            "experiment",
            "read_no",
            "mate",
        )
        .distinct()
    )
    return (
        annotated.unionByName(user_supplied, allowMissingColumns=True)
        .unionByName(novel, allowMissingColumns=True)
        .groupBy(*site_keys)
        .agg(
            expr("if(min(strand) = max(strand), min(strand), NULL) AS strand"),
            expr("count(annotated) > 0 AS in_annotation"),
            expr("count(listed) > 0 AS in_known"),
            expr("count(read_no) AS n_reads"),
        )
    )
