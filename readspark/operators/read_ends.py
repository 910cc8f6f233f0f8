"""Align the two ends of a read independently and extend them inwards to splice motifs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from readspark.config import Splicing
from readspark.functions.sequence import is_gap_free, mismatch_offsets
from readspark.functions.space import BASES, SequenceSpace
from readspark.functions.text import let
from readspark.operators.columns import evaluate_once
from readspark.operators.seeds import LocusClasses, find_candidate_classes
from readspark.scratch import SizedDataFrame

# First and last dinucleotides of a canonical intron in genome orientation, keyed by gene strand.
SPLICE_MOTIFS = {"+": ("GT", "AG"), "-": ("CT", "AC")}
OPENING, CLOSING = range(2)


def motif_strand_sql(letters: str, side: int) -> str:
    """Return SQL for the strand on which a dinucleotide is the `OPENING` or `CLOSING` motif of a canonical intron."""
    cases = " ".join(
        f"WHEN '{motifs[side]}' THEN '{strand}'"
        for strand, motifs in SPLICE_MOTIFS.items()
    )
    return f"CASE {letters} {cases} END"


@dataclass(frozen=True)
class EndSearch:
    """Aligns read ends that cover at least `min_block` reference bases and leave at least `min_rest` of the read.

    Colour-space reads are aligned to `color_tiles`, the colour-encoded genome.
    """

    tiles: SizedDataFrame
    min_block: int
    min_rest: int
    mismatches: int
    space: SequenceSpace = BASES
    color_tiles: SizedDataFrame | None = None

    def placed(self, reads: DataFrame) -> LocusClasses:
        """Align both ends of each distinct `read` and group the loci by the reference bases `under` the whole read.

        A locus's `origin` is the implied start of the read. `is_left` is true if the aligned end is the left
        one in genome orientation. `misses` holds the read offsets of the first `mismatches + 1` mismatches,
        ordered inwards from that end.
        """
        overlap = self.space.overlap
        probe_length = self.min_block - overlap
        probes = (
            reads.selectExpr("letters AS read")
            .filter(f"length(read) >= {probe_length + self.min_rest}")
            .distinct()
            .selectExpr(
                "*",
                f"stack(2, true, left(read, {probe_length}), false, right(read, {probe_length})) AS (is_head, letters)",
            )
        )
        remaining_length = f"length(read) - {probe_length}"
        context = (
            f"if(is_head, 0, {remaining_length})",
            f"if(is_head, {remaining_length}, 0)",
        )
        candidates = find_candidate_classes(
            probes, self.tiles, self.mismatches, probe_length, context, self.color_tiles
        )
        ends = candidates.matches.selectExpr(
            "read",
            "strand",
            "is_head = (strand = '+') AS is_left",
            "locus_class",
            "under",
        )
        offsets = mismatch_offsets(
            self.space.laid("strand", "read"), self.space.spelled("under")
        )
        inward_offsets = let("_all", offsets, "if(is_left, _all, reverse(_all))")
        return LocusClasses(
            evaluate_once(
                ends, misses=f"slice({inward_offsets}, 1, {self.mismatches + 1})"
            ),
            candidates.loci,
        )

    def at_motifs(self, reads: DataFrame, splicing: Splicing) -> LocusClasses:
        """Return every extension of an aligned end into a block that stops at a splice motif.

        `cut` is the number of bases left of the splice site, and `edge` is the block's base adjacent to it.
        `in_block` and `in_anchor` count the mismatches in the block and in its anchor.
        """
        aligned_ends = self.placed(reads)
        overlap = self.space.overlap
        first_excess_mismatch = f"get(misses, {self.mismatches})"
        opening_strand = motif_strand_sql("string(substr(bytes, cut + 1, 2))", OPENING)
        closing_strand = motif_strand_sql("string(substr(bytes, cut - 1, 2))", CLOSING)
        distances = f"transform(misses, _at -> if(is_left, cut - {overlap} - _at, _at - cut + 1))"
        ends = (
            aligned_ends.matches.transform(evaluate_once, bytes="binary(under)")
            .selectExpr(
                "*",
                f"if(is_left, {self.min_block}, greatest({self.min_rest}, {first_excess_mismatch} + 1)) AS first_cut",
                f"""if(is_left, least(length(bytes) - {self.min_rest}, {first_excess_mismatch} + {overlap}),
                    length(bytes) - {self.min_block}) AS last_cut""",
            )
            .filter("first_cut <= last_cut")
            .selectExpr("*", "explode(sequence(first_cut, last_cut)) AS cut")
            .selectExpr(
                "*", f"if(is_left, {opening_strand}, {closing_strand}) AS gene_strand"
            )
            .filter("gene_strand IS NOT NULL")
            .filter(
                is_gap_free("if(is_left, left(under, cut), substr(under, cut + 1))")
            )
            .transform(
                evaluate_once,
                edge="substr(under, if(is_left, cut, cut + 1), 1)",
                in_block=f"size(filter({distances}, _away -> _away > 0))",
                in_anchor=f"size(filter({distances}, _away -> _away > 0 AND _away <= {splicing.anchor - overlap}))",
            )
        )
        output_columns = "read strand gene_strand is_left cut edge in_anchor in_block locus_class".split()
        return LocusClasses(ends.select(*output_columns), aligned_ends.loci)
