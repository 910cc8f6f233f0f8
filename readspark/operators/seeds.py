"""Seed join that finds every locus where a sequence may align within a mismatch limit.

Sequences and genome positions are partitioned by a short core k-mer and packed into pages. When pages are
joined, the letters flanking the core are compared too. A position is therefore shuffled at most once, however
many seeds look it up, and a spurious match is rejected after a few bit operations.

Joining many reads to many copies of a repeat would still explode, so reads are never joined directly to loci.
Both join to a *probe*, shared by all equivalent seeds. A probe's loci are grouped into *classes* with identical
reference text. Each sequence is compared with a class once, and classes are expanded to their loci last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from readspark.functions.sequence import (
    GAP_MARKER,
    UNKNOWN_BASE,
    count_base,
    is_gap_free,
)
from readspark.functions.space import BASES, COLORS, SequenceSpace
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import TILE_SIZE, with_reference_bases
from readspark.operators.genome_index import KEYS_PER_BUCKET, IndexedGenome, KeyLayout
from readspark.operators.seed_design import (
    FLANK,
    Anchor,
    generate_anchors,
    count_seeds,
    get_seed_windows,
)
from readspark.operators.seed_pages import (
    MATCH_SCHEMA,
    SEED_DTYPE,
    match_pages,
    seeds_of,
)
from readspark.operators.skew import (
    top_n_per_group,
    join_distinct,
    join_gathered,
    broadcast_or_salted_join,
)
from readspark.scratch import SizedDataFrame, measure, measure_afresh
from readspark.session import get_broadcast_threshold

LOCUS_CLASS_SQL = "unhex(md5(under)) AS locus_class"

_TILE_NAME_BYTES = 64
_STRAND_SQL = "if(is_forward, '+', '-') AS strand"


@dataclass(frozen=True)
class LocusClasses:
    """Matches keyed by `locus_class`, and the `loci` (`contig`, `origin`) of each class's `span`-letter reference text."""

    matches: DataFrame
    loci: SizedDataFrame

    def first_loci(self, n: int) -> SizedDataFrame:
        """Return the first `n` loci of each class. Later loci align identically, so they can never rank higher."""
        top_loci = top_n_per_group(
            self.loci.rows, ["locus_class"], ["contig", "origin"], n
        )
        return self.loci.deriving(top_loci.select("locus_class", "contig", "origin"))

    def union(self, other: LocusClasses) -> LocusClasses:
        """Combine the matches and loci of two searches, deduplicating the loci."""
        all_loci = self.loci.union(other.loci)
        return LocusClasses(
            self.matches.union(other.matches),
            all_loci.bounding(all_loci.rows.distinct()),
        )


def find_candidate_classes(
    sequences: DataFrame,
    tiles: SizedDataFrame,
    mismatches: int,
    min_length: int,
    context: tuple[str, str] = ("0", "0"),
    color_tiles: SizedDataFrame | None = None,
    once: bool = True,
) -> LocusClasses:
    """Add `strand`, `locus_class` and the reference text `under` for each class of loci where `letters` may align.

    `letters` must be normalized and at least `min_length` long. The classes include every ungapped alignment
    with at most `mismatches`, plus a few false positives. `context` holds SQL expressions for the number of
    extra reference letters to include before and after the sequence, in the sequence's own orientation.
    Colour-space sequences are searched in `color_tiles`; their reference text is in base space, one letter longer.
    A caller that deduplicates matches after dropping the text can set `once=False` to get one match per probe.
    """
    space = COLORS if color_tiles else BASES
    search = _SeedSearch.plan(
        sequences, color_tiles or tiles, mismatches, min_length, space, context
    )
    queries, loci = search.run()
    max_span = search.stored.facts["widest"] + space.overlap
    ref_texts = measure(
        with_reference_bases(
            loci, tiles, "origin", f"span + {space.overlap}", "under", max_span
        )
    )
    windows = ref_texts.bounding(
        ref_texts.rows.select("probe", "before", "length", "under")
    )
    reference_sql = f"substr({space.spelled('under')}, before + 1, length)"
    matches = search.close_pairs(queries, windows, reference_sql, join_distinct)
    output_cols = [*sequences.columns, "strand", "under"]
    return LocusClasses(
        (
            matches.select("_id", *output_cols).distinct() if once else matches
        ).selectExpr(*output_cols, LOCUS_CLASS_SQL),
        ref_texts.bounding(
            ref_texts.rows.selectExpr(
                LOCUS_CLASS_SQL, "span", "contig", "origin"
            ).distinct()
        ),
    )


def find_candidate_windows(
    sequences: DataFrame,
    tiles: SizedDataFrame,
    mismatches: int,
    min_length: int,
    max_copies: int,
    complement: bool = True,
    once: bool = True,
) -> DataFrame:
    """Like `find_candidate_classes` for gap-free reference texts, with the first `max_copies` loci of each in `places`.

    `places` is an array of (`contig`, `hit_start`). If `complement` is false, strand `-` is only reversed.
    """
    search = _SeedSearch.plan(
        sequences,
        tiles,
        mismatches,
        min_length,
        BASES if complement else COLORS,
        ("0", "0"),
    )
    queries, loci = search.run()
    hit_loci = loci.selectExpr("probe", "length", "contig", "origin AS hit_start")
    ref_texts = with_reference_bases(
        hit_loci, tiles, "hit_start", "length", "under", search.stored.facts["longest"]
    )

    def collect_loci(df: DataFrame) -> DataFrame:
        top_loci = top_n_per_group(
            df, ["probe", "under"], ["contig", "hit_start"], max_copies
        ).groupBy("probe", "under")
        return top_loci.agg(
            expr("sort_array(collect_list(struct(contig, hit_start))) AS places")
        )

    gap_free_texts = measure(ref_texts.where(is_gap_free("under")))
    matches = search.close_pairs(
        queries, gap_free_texts, "under", partial(join_gathered, gather=collect_loci)
    )
    matches = matches.select("_id", *sequences.columns, "strand", "under", "places")
    return (matches.distinct() if once else matches).drop("_id")


@dataclass(frozen=True)
class _SeedSearch:
    """A seed join between `genome` and the materialized sequences in `stored`, each identified by `_id`."""

    stored: SizedDataFrame
    genome: IndexedGenome
    anchors: list[Anchor]
    n_seeds: int
    mismatches: int
    space: SequenceSpace

    @classmethod
    def plan(
        cls,
        sequences: DataFrame,
        tiles: SizedDataFrame,
        mismatches: int,
        min_length: int,
        space: SequenceSpace,
        context: tuple,
    ) -> _SeedSearch:
        n_letters = tiles.facts["n_letters"]
        if isinstance(tiles, IndexedGenome):
            tiles.require_fit(mismatches, min_length)
        windows = get_seed_windows(min_length, mismatches, n_letters)
        usable = sequences.where(
            f"{count_base('letters', UNKNOWN_BASE)} <= {mismatches}"
        )
        context_exprs = [
            f"int({size}) AS {name}" for size, name in zip(context, ("_lead", "_trail"))
        ]
        stored = measure(
            usable.selectExpr(
                "*", "monotonically_increasing_id() AS _id", *context_exprs
            ),
            longest=f"coalesce(max(octet_length(letters)), {min_length})",
            widest="coalesce(max(_lead + octet_length(letters) + _trail), 0)",
            **{
                f"from{window}": f"count_if(octet_length(letters) >= {window})"
                for window in windows
            },
        )
        length_ranges = list(
            map(
                range,
                windows,
                [*windows[1:], max(stored.facts["longest"], windows[-1]) + 1],
            )
        )
        counts = {
            r.start: stored.facts[f"from{r.start}"]
            - stored.facts.get(f"from{r.stop}", 0)
            for r in length_ranges
        }
        genome = (
            tiles
            if isinstance(tiles, IndexedGenome)
            else KeyLayout.of(tiles, mismatches, counts).index(tiles)
        )
        core = genome.layout.core
        cover = genome.layout.cover
        anchors = [
            anchor
            for lengths in length_ranges
            if counts[lengths.start]
            for anchor in generate_anchors(
                lengths, counts[lengths.start], mismatches, core, cover, n_letters
            )
        ]
        return cls(
            stored,
            genome,
            anchors,
            count_seeds(counts, mismatches, cover),
            mismatches,
            space,
        )

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return each `probe`'s query sequences (with `strand`) and its loci (`contig` and `origin` of the reference text)."""
        genome = self.genome
        broadcast_seeds = self.n_seeds * SEED_DTYPE.itemsize <= get_broadcast_threshold(
            genome.rows.sparkSession
        )
        pages = genome.join(self._pages(broadcast_seeds), broadcast_seeds)
        match_fn = partial(match_pages, self.anchors, genome.layout.core)
        materialize = measure if self.stored.is_small else measure_afresh
        matches = materialize(
            pages.select("key", "positions", "seeds").mapInArrow(
                match_fn, from_arrow_schema(MATCH_SCHEMA)
            )
        ).rows

        queries = (
            matches.where("_id IS NOT NULL")
            .selectExpr("probe", "_id", _STRAND_SQL)
            .join(self.stored.lookup, "_id")
        )
        queries = queries.drop("_lead", "_trail")
        tile_lookup = genome.rows.select("tile_no", "contig", "tile")
        start_sql = f"spot % {TILE_SIZE} + {FLANK} - offset - before AS start"
        probe_cols = "probe", "length", "before", "span"
        positions = matches.where("spot IS NOT NULL").selectExpr(
            *probe_cols, f"spot div {TILE_SIZE} AS tile_no", start_sql
        )
        with_contigs = broadcast_or_salted_join(
            positions,
            SizedDataFrame(
                tile_lookup, genome.n_rows, genome.n_rows * _TILE_NAME_BYTES, {}
            ),
            ["tile_no"],
        )
        loci = measure(
            with_contigs.distinct().selectExpr(
                *probe_cols, "contig", f"tile * {TILE_SIZE} + start AS origin"
            )
        )
        return queries if self.stored.is_small else measure(queries).rows, loci.rows

    def close_pairs(
        self,
        queries: DataFrame,
        windows: SizedDataFrame,
        reference_sql: str,
        join_fn: Callable,
    ) -> DataFrame:
        """Join `queries` to `windows` on `probe`, keeping pairs within the edit distance limit of `reference_sql`.

        Edit distance never exceeds the mismatch count, and its threshold allows an early exit. A read that shares
        only its poly-A tail with a repeat is therefore dropped in the join. Only the strand-oriented sequence
        enters the join; `letters` is restored afterwards.
        """
        oriented = evaluate_once(
            queries, _laid=self.space.laid("strand", "letters")
        ).drop("letters")
        within_distance = f"_laid = {reference_sql} OR levenshtein(_laid, {reference_sql}, {self.mismatches}) >= 0"
        matches = join_fn(oriented, windows, ["probe"]).where(within_distance)
        return evaluate_once(matches, letters=self.space.laid("strand", "_laid"))

    def _pages(self, broadcast_seeds: bool) -> DataFrame:
        """Group the `seeds` of each `key` into pages of bounded size.

        Pages that are not broadcast are co-partitioned with the genome, if it has enough buckets, to avoid a shuffle.
        """
        layout = self.genome.layout
        width = max((anchor.cover.stop for anchor in self.anchors), default=0) + FLANK
        strand_exprs = [
            f"binary(concat('{GAP_MARKER * FLANK}', rpad({letters}, {width}, '{GAP_MARKER}'))) AS {name}"
            for name, letters in (
                ("forward", "letters"),
                ("backward", "reverse(letters)"),
            )
        ]
        mismatch_budget_sql = (
            f"{self.mismatches} - {count_base('letters', UNKNOWN_BASE)} AS slack"
        )
        padded = self.stored.spread.selectExpr(
            "_id",
            "_lead",
            "_trail",
            "octet_length(letters) AS n",
            mismatch_budget_sql,
            *strand_exprs,
        )
        seed_chunks = layout.slips(
            padded,
            partial(seeds_of, self.anchors, layout.core, not self.space.is_color),
        )
        n_buckets = max(layout.n_buckets, 2 * self.n_seeds // KEYS_PER_BUCKET)
        partition_cols = ["key"]
        if not broadcast_seeds and n_buckets == layout.n_buckets:
            seed_chunks = self.genome.in_lanes(seed_chunks)
            partition_cols = ["key", "lane"]
        running_total_sql = f"sum(n_records) OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY first ROWS UNBOUNDED PRECEDING)"
        return (
            seed_chunks.repartition(n_buckets, *partition_cols)
            .withColumn("page", expr(f"{running_total_sql} div {layout.page_size}"))
            .groupBy(*partition_cols, "page")
            .agg(expr("collect_list(slip) AS seeds"))
        )
