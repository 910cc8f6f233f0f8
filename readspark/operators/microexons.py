"""Detection of microexons: exons that are too short to be aligned on their own.

One end of a read is aligned and extended to a splice motif. For each candidate exon length, the bases
that follow are matched against the splice sites within range. The exon sequence is then searched for
between the two flanks. Each flank maps to a set of sites, so reads with the same site sets and the same
sequence between them share one flank pair (the `frame` column), which is searched only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.config import MIN_MAPPABLE_LENGTH, HitLimits, Segments, Splicing
from readspark.functions.sequence import orient_to_strand, is_gap_free, mismatches
from readspark.operators.columns import evaluate_once
from readspark.operators.genome import TILE_OVERLAP, TILE_SIZE, with_reference_bases
from readspark.operators.read_ends import CLOSING, OPENING, EndSearch, motif_strand_sql
from readspark.operators.site_sets import (
    SiteSets,
    count_explanations,
    facing_sites,
    sets_in_reach,
    site_sets,
)
from readspark.operators.skew import broadcast_or_salted_join, join_sparse
from readspark.scratch import SizedDataFrame, measure
from readspark.session import overridden

MIN_MICROEXON = 3

_FINDING = [
    "contig",
    "exon_start",
    "exon_end",
    "strand",
    "left_intron_start",
    "right_intron_end",
    "bases",
]
_FRAME = ["frame", "gene_strand", "left_set", "n", "middle", "right_set", "widest"]
_PROBE = ["near_set", "gene_strand", "is_left", "anchor", "flank_len"]
_CELL = ["contig", "band", "lane"]

_JOIN_WITHIN_CELLS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
_MOST_HOMES = 8
_BLOCKS_PER_TASK = 1 << 16
_LETTERS_PER_TASK = 1 << 20
_COMPARED_PAST_ANCHOR = 16


def find_microexons(
    reads: DataFrame,
    tiles: SizedDataFrame,
    splicing: Splicing = Splicing(),
    limits: HitLimits = HitLimits(),
    segment_options: Segments = Segments(),
    max_flank_chance: float = 0.01,
) -> DataFrame:
    """Find exons shorter than a segment, between canonical introns, that best match the middle of reads.

    The proximal flank has at least the minimum mappable length. The distal flank may be as short as an
    anchor, and its anchor must match exactly. Its search distance is capped so that at most
    `max_flank_chance` random matches are expected. Mismatches may occur anywhere else, including in the
    exon. A read supports its alignments with the fewest mismatches, unless a single intron fits equally well.

    Returns, per experiment, the exon coordinates, the outer ends of its introns, its `bases`, `n_reads`, and
    `n_unique_reads` (reads that match no other microexon equally well). `chance` is the expected number of
    such exons in random sequence between the flanks. It is also high for very short true exons, so it is
    not used as a filter; interpret it together with the read support.
    """
    longest = segment_options.length - 1
    reach = 2 * splicing.max_intron + longest
    read_ends = EndSearch(
        tiles, MIN_MAPPABLE_LENGTH, splicing.anchor, limits.mismatches
    ).at_motifs(reads, splicing)
    proximal_sets = site_sets(
        measure(read_ends.matches.drop("edge", "in_anchor")), read_ends.loci
    )
    proximal_sites = proximal_sets.members()
    splits = _prefilter_candidate_splits(
        proximal_sets.owners,
        proximal_sites,
        tiles,
        splicing.anchor,
        limits,
        longest,
        reach,
        max_flank_chance,
    )
    distal_sets = _match_distal_flanks(
        splits, proximal_sites, tiles, splicing, limits, reach
    )
    splice_sites = proximal_sites.union(distal_sets.members())
    flank_pairs = measure(
        _build_flank_pairs(distal_sets.owners.rows, reach, max_flank_chance)
    )
    flank_pairs = measure(
        _prune_flank_pairs(flank_pairs, splice_sites, splicing, limits, reach)
    )

    distinct_pairs = flank_pairs.rows.groupBy(*_FRAME).agg(expr("max(spare) AS spare"))
    exons = measure(
        _find_exons_between_flanks(
            distinct_pairs, splice_sites, tiles, splicing, limits, longest
        )
    )
    min_exon_mismatches = exons.bounding(
        exons.rows.groupBy("frame").agg(expr("min(in_exon) AS in_exon"))
    )
    read_counts = count_explanations(
        _select_best_flank_pairs(
            broadcast_or_salted_join(flank_pairs.rows, min_exon_mismatches, ["frame"])
        ),
        reads,
    )

    best_pairs = (
        read_counts.rows.select("explanation", "ways")
        .distinct()
        .selectExpr("explanation", "inline(ways)")
    )
    exon_calls = broadcast_or_salted_join(
        best_pairs, exons, ["frame", "in_exon"]
    ).groupBy("explanation", *_FINDING)
    exon_calls = measure(exon_calls.agg(expr("min(chance) AS chance")))
    exon_counts = exon_calls.bounding(
        exon_calls.rows.groupBy("explanation").agg(expr("count(*) AS n_exons"))
    )
    read_support = read_counts.bounding(
        broadcast_or_salted_join(
            read_counts.rows.drop("ways"), exon_counts, ["explanation"]
        )
    )
    agg_exprs = (
        "sum(n_reads) AS n_reads",
        "sum(if(n_exons = 1, n_reads, 0)) AS n_unique_reads",
        "min(chance) AS chance",
    )
    by_exon = broadcast_or_salted_join(
        exon_calls.rows, read_support, ["explanation"]
    ).groupBy("experiment", *_FINDING)
    return by_exon.agg(*map(expr, agg_exprs))


def _match_rarity_sql(size: str, n_mismatches: str, n_motif_bases: int) -> str:
    """Return SQL for the expected positions per random match of `size` bases with `n_mismatches`, plus splice motifs."""
    return f"(pow(4, {size} + {n_motif_bases}) * factorial({n_mismatches}) / pow(3 * {size}, {n_mismatches}))"


def _substring_sql(offset: str, length: str | int) -> str:
    return f"string(substr(bytes, {offset} + 1, {length}))"


def _max_flank_distance_sql(
    n_mismatches: str, reach: int, max_flank_chance: float
) -> str:
    """Return SQL for the maximum distance between an aligned block and a distal flank with `n_mismatches`."""
    return f"bigint(if(n = 0, {reach}, least({max_flank_chance}D * {_match_rarity_sql('flank_len', n_mismatches, 2)}, {reach})))"


def _explode_tile_positions(tiles: DataFrame) -> DataFrame:
    binary_tiles = tiles.selectExpr(
        "*", f"tile * {TILE_SIZE} AS origin", "binary(tile_letters) AS bytes"
    )
    return binary_tiles.selectExpr("*", f"explode(sequence(0, {TILE_SIZE - 1})) AS i")


def _find_distal_splice_sites(tiles: DataFrame, anchor: int, width: int) -> DataFrame:
    """Return each splice site with its `width` adjacent exon bases (`beside`) and the `anchor` bases nearest to it."""
    # A left block continues after an intron's closing motif, and a right block before an opening motif.
    after_closing = (
        f"true, {motif_strand_sql(_substring_sql('i', 2), CLOSING)}, i + 2, i + 2"
    )
    before_opening = f"false, {motif_strand_sql(_substring_sql(f'i + {width}', 2), OPENING)}, i + {width}, i"
    return (
        _explode_tile_positions(tiles)
        .selectExpr(
            "*",
            f"stack(2, {after_closing}, {before_opening}) AS (is_left, gene_strand, at, beside_at)",
        )
        .filter("gene_strand IS NOT NULL")
        .selectExpr(
            *tiles.drop("tile", "tile_no", "tile_letters").columns,
            "gene_strand",
            "is_left",
            f"{_substring_sql('beside_at', width)} AS beside",
            f"{_substring_sql(f'if(is_left, at, at - {anchor})', anchor)} AS anchor",
            "origin + at AS far_site",
        )
    )


def _enumerate_candidate_splits(
    blocks: DataFrame, anchor: int, longest: int
) -> DataFrame:
    """Enumerate the splits of each read's unaligned remainder into a `middle` of `n` bases and a distal `flank`."""
    return (
        evaluate_once(blocks, laid=orient_to_strand("strand", "read"))
        .selectExpr(
            "*", f"explode(concat(array(0), sequence({MIN_MICROEXON}, {longest}))) AS n"
        )
        .selectExpr("*", "if(is_left, octet_length(read) - cut, cut) - n AS flank_len")
        .filter(f"flank_len >= {anchor}")
        .selectExpr(
            "*",
            "if(is_left, substr(laid, cut + n + 1), left(laid, cut - n)) AS flank",
            "substr(laid, if(is_left, cut, cut - n) + 1, n) AS middle",
            f"string(substr(binary(laid), if(is_left, cut + n, cut - n - {anchor}) + 1, {anchor})) AS anchor",
        )
        .drop("laid", "cut")
    )


def _prefilter_candidate_splits(
    blocks: SizedDataFrame,
    proximal_sites: SizedDataFrame,
    tiles: SizedDataFrame,
    anchor: int,
    limits: HitLimits,
    longest: int,
    reach: int,
    max_flank_chance: float,
) -> SizedDataFrame:
    """Return the blocks' candidate splits, dropping most whose flank matches no splice site within range.

    A block has one split per exon length, and nearly all fail to match. Blocks and tiles are therefore
    co-partitioned by genomic bin (`band`) first, and splits and sites are generated and joined within each
    partition. Skewed bins are salted (`lane`). A block whose sites span many bins would be replicated to
    all of them, so it bypasses the filter and keeps all its splits.
    """
    site_set_bins = measure(
        proximal_sites.rows.groupBy(
            expr("site_set AS near_set"), "contig", expr(f"site div {reach} AS home")
        )
        .agg(expr("min(site) AS low"), expr("max(site) AS high"))
        .withColumn("n_homes", expr("count(*) OVER (PARTITION BY near_set)"))
        .filter(f"n_homes <= {_MOST_HOMES}")
        .drop("n_homes")
    )
    keyed_blocks = blocks.rows.withColumnRenamed("site_set", "near_set")
    binned_blocks = measure(
        broadcast_or_salted_join(keyed_blocks, site_set_bins, ["near_set"], "left")
    )
    unfiltered_splits = _enumerate_candidate_splits(
        binned_blocks.rows.filter("home IS NULL").select(keyed_blocks.columns),
        anchor,
        longest,
    )
    search_bins_sql = "explode(array(home, home + if(is_left, 1, -1))) AS band"
    replicated_blocks = binned_blocks.rows.filter("home IS NOT NULL").selectExpr(
        "*", search_bins_sql
    )
    salt_counts = measure(
        replicated_blocks.groupBy("contig", "band").agg(
            expr(f"count(*) div {_BLOCKS_PER_TASK} + 1 AS n_lanes")
        )
    )
    num_partitions = (
        2 * binned_blocks.n_rows // _BLOCKS_PER_TASK
        + tiles.facts["n_letters"] // _LETTERS_PER_TASK
        + 2
    )

    width = max(anchor, min(anchor + _COMPARED_PAST_ANCHOR, TILE_OVERLAP - 2))
    tile_bins_sql = f"explode(sequence(tile * {TILE_SIZE} div {reach}, (tile * {TILE_SIZE} + {TILE_SIZE + width}) div {reach})) AS band"
    distal_sites = (
        tiles.rows.selectExpr("*", tile_bins_sql)
        .join(salt_counts.lookup, ["contig", "band"])
        .selectExpr("* EXCEPT (n_lanes)", "explode(sequence(0L, n_lanes - 1)) AS lane")
        .repartition(num_partitions, *_CELL)
        .transform(_find_distal_splice_sites, anchor, width)
    )
    splits = (
        replicated_blocks.join(salt_counts.lookup, ["contig", "band"])
        .withColumn("lane", expr("pmod(xxhash64(read), n_lanes)"))
        .repartition(num_partitions, *_CELL)
        .transform(_enumerate_candidate_splits, anchor, longest)
    )
    # The edit distance of the bases next to the site is a lower bound on the mismatches of the whole flank.
    compared_length = f"least(flank_len, {width})"
    compared_seqs = (
        f"if(try.is_left, left({column}, {compared_length}), right({column}, {compared_length}))"
        for column in ("flank", "beside")
    )
    edit_distance = f"levenshtein({', '.join(compared_seqs)}, {limits.mismatches})"
    join_conditions = [
        *[
            f"try.{key} = site.{key}"
            for key in (*_CELL, "gene_strand", "is_left", "anchor")
        ],
        "if(try.is_left, far_site >= low, far_site <= high)",
        f"{edit_distance} BETWEEN 0 AND {limits.mismatches} - in_block",
        f"if(try.is_left, far_site - high, low - far_site) <= {_max_flank_distance_sql(f'abs({edit_distance})', reach, max_flank_chance)}",
    ]
    matched_splits = splits.alias("try").join(
        distal_sites.hint("shuffle_hash").alias("site"),
        expr(" AND ".join(join_conditions)),
        "semi",
    )
    with overridden(keyed_blocks.sparkSession, _JOIN_WITHIN_CELLS):
        return measure(
            matched_splits.select(unfiltered_splits.columns)
            .distinct()
            .union(unfiltered_splits)
        )


def _match_distal_flanks(
    splits: SizedDataFrame,
    proximal_sites: SizedDataFrame,
    tiles: SizedDataFrame,
    splicing: Splicing,
    limits: HitLimits,
    reach: int,
) -> SiteSets:
    """Find the splice site sets, roughly within `reach` of a split's block, where its flank has `in_flank` mismatches."""
    anchor = splicing.anchor
    site_set_bins = proximal_sites.rows.selectExpr(
        "site_set AS near_set", "contig", f"site div {reach} AS home"
    ).distinct()
    probes = broadcast_or_salted_join(
        splits.rows.select(*_PROBE).distinct(),
        proximal_sites.bounding(site_set_bins),
        ["near_set"],
    )
    probes = probes.selectExpr(
        *_PROBE, "contig", "explode(array(home, home + if(is_left, 1, -1))) AS band"
    ).distinct()
    distal_sites = _find_distal_splice_sites(tiles.spread, anchor, anchor).selectExpr(
        "* EXCEPT (beside)", f"far_site div {reach} AS band"
    )
    anchor_matches = join_sparse(
        distal_sites,
        measure(probes),
        ["contig", "gene_strand", "is_left", "anchor", "band"],
    )
    reference_flanks = measure(
        with_reference_bases(
            measure(anchor_matches).rows,
            tiles,
            "far_site - if(is_left, 0, flank_len)",
            "flank_len",
            "under",
        )
        .filter(is_gap_free("under"))
        .withColumn(
            "locus_class",
            expr(f"unhex(md5(to_json(struct({', '.join(_PROBE)}, under))))"),
        )
    )
    locus_classes = reference_flanks.bounding(
        reference_flanks.rows.select(*_PROBE, "under", "locus_class").distinct()
    )
    flank_matches = (
        broadcast_or_salted_join(splits.spread, locus_classes, _PROBE)
        .transform(evaluate_once, in_flank=mismatches("flank", "under"), cut="0")
        .filter(f"in_block + in_flank <= {limits.mismatches}")
        .drop("flank", "under", "anchor")
    )
    loci = reference_flanks.bounding(
        reference_flanks.rows.selectExpr("locus_class", "contig", "far_site AS origin")
    )
    return site_sets(measure(flank_matches), loci)


def _build_flank_pairs(
    flanks: DataFrame, reach: int, max_flank_chance: float
) -> DataFrame:
    """Return each read's flank pairs (`frame`) with their mismatches (`in_flanks`) and maximum site distance (`widest`)."""
    max_distance = f"least({max_flank_chance}D * {_match_rarity_sql('flank_len', 'in_flank', 2)}, {reach})"
    return flanks.selectExpr(
        *"read gene_strand n middle".split(),
        "in_block + in_flank AS in_flanks",
        "if(is_left, near_set, site_set) AS left_set",
        "if(is_left, site_set, near_set) AS right_set",
        f"bigint(if(n = 0, {reach}, {max_distance})) AS widest",
    ).withColumn(
        "frame",
        expr(
            "unhex(md5(to_json(struct(gene_strand, left_set, middle, right_set, widest))))"
        ),
    )


def _prune_flank_pairs(
    flank_pairs: SizedDataFrame,
    splice_sites: SizedDataFrame,
    splicing: Splicing,
    limits: HitLimits,
    reach: int,
) -> DataFrame:
    """Keep the flank pairs with a non-empty middle that could still outscore the read's single-intron alignments.

    Adds `spare`, the mismatch budget left for the exon.
    """
    single_intron_pairs = sets_in_reach(
        flank_pairs.rows.filter("n = 0").select(*_FRAME).distinct(),
        splice_sites,
        splicing.min_intron,
        reach,
    )
    single_intron_reads = broadcast_or_salted_join(
        flank_pairs.rows,
        flank_pairs.bounding(single_intron_pairs),
        ["frame"],
        "left_semi",
    )
    baseline_mismatches = flank_pairs.bounding(
        single_intron_reads.groupBy("read").agg(expr("min(in_flanks) AS to_beat"))
    )
    candidates = broadcast_or_salted_join(
        flank_pairs.rows.filter("n > 0"), baseline_mismatches, ["read"], "left"
    )
    return candidates.selectExpr(
        "*", f"least({limits.mismatches}, to_beat - 1) - in_flanks AS spare"
    ).filter("spare >= 0")


def _select_best_flank_pairs(flank_pairs: DataFrame) -> DataFrame:
    """Collect into `ways` the (`frame`, `in_exon`) structs that tie for each read's fewest total mismatches."""
    candidate_sql = (
        "struct(in_flanks + in_exon AS total, struct(frame, in_exon) AS way)"
    )
    return (
        flank_pairs.filter("in_exon <= spare")
        .groupBy("read")
        .agg(expr(f"sort_array(collect_set({candidate_sql})) AS options"))
        .selectExpr(
            "read",
            "filter(options, _option -> _option.total = options[0].total).way AS ways",
        )
    )


def _find_exons_between_flanks(
    flank_pairs: DataFrame,
    splice_sites: SizedDataFrame,
    tiles: SizedDataFrame,
    splicing: Splicing,
    limits: HitLimits,
    longest: int,
) -> DataFrame:
    """Find intervals between splice motifs that match a flank pair's middle, with each enclosing pair of sites.

    The middle is split into seeds, at least one of which must match exactly. It is compared once with each
    distinct reference sequence, and only the flank pairs that match are expanded to their sites.
    """
    max_intron = splicing.max_intron
    n_seeds = limits.mismatches + 1

    def explode_seeds_sql(column: str) -> str:
        start, end = (f"int(n * (_i + {step}) div {n_seeds})" for step in (0, 1))
        seeds = f"transform(sequence(0, {n_seeds - 1}), _i -> substr({column}, {start} + 1, {end} - {start}))"
        return f"posexplode({seeds}) AS (part_no, part)"

    exon_seeds = (
        _explode_tile_positions(tiles.spread)
        .selectExpr(
            "*", f"{motif_strand_sql(_substring_sql('i', 2), CLOSING)} AS gene_strand"
        )
        .filter("gene_strand IS NOT NULL")
        .selectExpr("*", f"explode(sequence({MIN_MICROEXON}, {longest})) AS n")
        .filter(
            f"gene_strand = {motif_strand_sql(_substring_sql('i + 2 + n', 2), OPENING)}"
        )
        .selectExpr(
            "contig",
            "gene_strand",
            "n",
            "origin + i + 2 AS exon_start",
            f"{_substring_sql('i + 2', 'n')} AS bases",
        )
        .selectExpr(
            "*",
            "exon_start + n AS exon_end",
            f"exon_start div {max_intron} AS band",
            explode_seeds_sql("bases"),
        )
    )
    search_bins_sql = f"explode(array(left_site div {max_intron}, left_site div {max_intron} + 1)) AS band"
    site_set_bins = splice_sites.rows.withColumnRenamed("site", "left_site").selectExpr(
        "site_set AS left_set", "contig", search_bins_sql
    )
    middles = broadcast_or_salted_join(
        flank_pairs, measure(site_set_bins.distinct()), ["left_set"]
    )
    middles = measure(middles.selectExpr("*", explode_seeds_sql("middle")))
    seed_keys, sequence_keys = (
        ["contig", "gene_strand", "band", *extra_keys]
        for extra_keys in (["n", "part_no", "part"], ["bases"])
    )
    seed_matches = measure(
        join_sparse(exon_seeds, middles, seed_keys, "left_semi").filter(
            is_gap_free("bases")
        )
    )
    verified_matches = measure(
        broadcast_or_salted_join(
            seed_matches.rows.select(*seed_keys, "bases").distinct(), middles, seed_keys
        )
        .transform(evaluate_once, in_exon=mismatches("middle", "bases"))
        .filter("in_exon <= spare")
        .drop("part_no", "part")
        .distinct()
    )
    site_pairs = facing_sites(
        verified_matches.rows.select(*_FRAME).distinct(),
        splice_sites,
        splicing.min_intron,
        2 * max_intron + longest,
    )
    site_pairs = site_pairs.filter("right_site - left_site <= widest").selectExpr(
        "*", search_bins_sql
    )
    exon_sequences = verified_matches.bounding(
        verified_matches.rows.select("frame", "contig", "band", "bases", "in_exon")
    )
    exon_loci = seed_matches.bounding(
        seed_matches.rows.select(*sequence_keys, "exon_start", "exon_end").distinct()
    )
    in_intron_range = f"BETWEEN {splicing.min_intron} AND {max_intron}"
    span = "(right_intron_end - left_intron_start)"
    return (
        broadcast_or_salted_join(
            broadcast_or_salted_join(
                site_pairs, exon_sequences, ["frame", "contig", "band"]
            ),
            exon_loci,
            sequence_keys,
        )
        .withColumnsRenamed(
            {"left_site": "left_intron_start", "right_site": "right_intron_end"}
        )
        .filter(
            f"exon_start - left_intron_start {in_intron_range} AND right_intron_end - exon_end {in_intron_range}"
        )
        .withColumnRenamed("gene_strand", "strand")
        .selectExpr(
            "frame",
            "in_exon",
            *_FINDING,
            f"{span} / {_match_rarity_sql('n', 'in_exon', 4)} AS chance",
        )
    )
