"""Design lossless seeds, which find every alignment while keeping random matches rare.

Split a window of a sequence into k + r parts. With at most k mismatches, at least r parts match exactly
(the pigeonhole principle), so looking up every combination of r parts finds every alignment. Long
sequences need one part per seed. Short ones combine two or three, which keeps seeds selective enough
that the search cost does not scale with read count times genome size.

The principle is applied twice. One of k + 1 parts matches exactly, and a short k-mer in it, the *core*, locates
candidate positions in the genome. A seed family over the bases flanking the core then filters the candidates.
The core is the minimizer of a slightly longer window, the *cover*, so most genome positions need no join key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, product

from readspark.config import require

# Number of bases packed into a 64-bit word, and how many of them lie on each side of a core.
BASES_PER_WORD = 32
FLANK = BASES_PER_WORD // 2
_MAX_CORE_LENGTH = 6
_MAX_SPARE_BASES = 3

# Costs of generating a seed and of sorting a matched genome key, relative to one key lookup.
_SEED_COST = 20
_SORT_COST = 10

# Spaced seeds that are lossless for two mismatches when slid along a window of the given length
# (Kucherov, Noé and Roytberg, 2005). They need fewer passes over the genome than equal parts do.
_TWO_MISMATCH_SPACED_SEEDS = {
    20: (("##-#--###-#--###", "#--###-#--###-#--#"),),
    25: (("###-#--###-#--###-#",), ("####-#-##--####-#-##", "#-##--####-#-##--####")),
    32: (("###-#--###-#--###-#--###-#",),),
}

_SEGMENT_WINDOW = 25
_REPEAT_RICH_GENOME_SIZE = 1 << 28
_REPEAT_RICH_SEED_LENGTH = 24


@dataclass(frozen=True)
class SeedFamily:
    """A set of (offset, pattern) seeds, at least one of which matches exactly. `#` marks a must-match position."""

    patterns: tuple[tuple[int, str], ...]

    @classmethod
    def of_parts(cls, window: int, mismatches: int, n_exact_parts: int) -> SeedFamily:
        """Build a family from every combination of `n_exact_parts` equal-length parts of a window."""
        n_parts = mismatches + n_exact_parts
        part_length = window // n_parts

        def build_pattern(selected: tuple[int, ...]) -> str:
            return "".join(
                ("#" if part in selected else "-") * part_length
                for part in range(selected[0], selected[-1] + 1)
            )

        return cls(
            tuple(
                (selected[0] * part_length, build_pattern(selected))
                for selected in combinations(range(n_parts), n_exact_parts)
            )
        )

    @classmethod
    def sliding(cls, window: int, patterns: tuple[str, ...]) -> SeedFamily:
        """Build a family by placing each pattern at every offset where it fits in the window."""
        return cls(
            tuple(
                (offset, pattern)
                for pattern in patterns
                for offset in range(window - len(pattern) + 1)
            )
        )

    @cached_property
    def weight(self) -> int:
        """The minimum number of must-match positions in a seed."""
        return min(pattern.count("#") for _, pattern in self.patterns)

    @cached_property
    def seeds(self) -> list[tuple[int, int]]:
        """Each seed's offset and its bit mask over the packed word starting at that offset."""
        return [
            (
                offset,
                int(
                    pattern.ljust(BASES_PER_WORD, "-")
                    .replace("#", "3")
                    .replace("-", "0"),
                    4,
                ),
            )
            for offset, pattern in self.patterns
        ]

    @cached_property
    def masks(self) -> set[int]:
        """The distinct bit masks. The genome is keyed once per mask."""
        return {mask for _, mask in self.seeds}


def get_lossless_families(window: int, mismatches: int) -> list[SeedFamily]:
    """Return the candidate seed families for sequences of at least `window` bases."""
    exact_part_counts = (1, 2, 3) if window <= BASES_PER_WORD else (1,)
    families = [
        SeedFamily.of_parts(window, mismatches, r)
        for r in exact_part_counts
        if mismatches + r <= window
    ]
    spaced_seeds = _TWO_MISMATCH_SPACED_SEEDS.get(window, ()) if mismatches <= 2 else ()
    return families + [
        SeedFamily.sliding(window, patterns) for patterns in spaced_seeds
    ]


def get_seed_windows(min_length: int, mismatches: int, genome_size: int) -> list[int]:
    """Return the length thresholds at which a separate seed family may be worthwhile, in ascending order."""
    require(
        mismatches < min(min_length, _SEGMENT_WINDOW),
        "sequences must be longer than the mismatch limit",
    )
    unique_length = math.ceil(math.log(genome_size + 4, 4)) + 1
    windows = {_SEGMENT_WINDOW, BASES_PER_WORD, unique_length * (mismatches + 1)}
    if genome_size > _REPEAT_RICH_GENOME_SIZE:
        windows.add(_REPEAT_RICH_SEED_LENGTH * (mismatches + 1))
    min_window = min(min_length, BASES_PER_WORD)
    return [min_window, *sorted(window for window in windows if window > min_window)]


def select_cheapest_families(
    cumulative_counts: dict[int, int],
    mismatches: int,
    genome_size: int,
    n_exact_bases: int = 0,
) -> dict[int, SeedFamily]:
    """Return the lowest-cost combination of seed families, keyed by minimum sequence length.

    `cumulative_counts` maps each window from `get_seed_windows` to the number of sequences at least that long.
    Each mask costs a pass over the genome, and each seed adds random matches, which must also agree on
    `n_exact_bases` bases outside the seed. Large genomes are repeat-rich, so for those, long sequences
    always use the longest seeds.
    """

    def get_candidates(window: int) -> list[SeedFamily | None]:
        candidates = get_lossless_families(window, mismatches)
        is_required = window == min(cumulative_counts) or (
            window > BASES_PER_WORD and genome_size > _REPEAT_RICH_GENOME_SIZE
        )
        return candidates if is_required else [*candidates, None]

    def estimate_cost(families: dict[int, SeedFamily]) -> float:
        total = 0.0
        for window, n_seeds in count_seeds_per_family(
            families, cumulative_counts
        ).items():
            n_keys = len(families[window].masks) * genome_size
            n_matches = (
                n_seeds * genome_size / 4 ** (families[window].weight + n_exact_bases)
            )
            total += (
                n_keys
                + n_matches
                + _SEED_COST * n_seeds
                + _SORT_COST * min(n_keys, n_matches)
            )
        return total

    choices = product(*map(get_candidates, cumulative_counts))
    return min(
        ({w: f for w, f in zip(cumulative_counts, choice) if f} for choice in choices),
        key=estimate_cost,
    )


def count_seeds_per_family(
    families: dict[int, SeedFamily], cumulative_counts: dict[int, int]
) -> dict[int, int]:
    """Count each family's seeds over both strands, omitting families with none."""
    next_window_counts = [cumulative_counts[window] for window in families][1:] + [0]
    counts = {
        w: 2 * len(f.seeds) * (cumulative_counts[w] - n)
        for (w, f), n in zip(families.items(), next_window_counts)
    }
    return {window: count for window, count in counts.items() if count}


@dataclass(frozen=True)
class Anchor:
    """One `part` of the sequences with a length in `lengths`, for when the minimizer of its `cover` is at `offset`.

    All base combinations are enumerated for cover positions outside the part. If the part matches exactly, so
    does one of the `masks` over the core's flanks. `earlier` holds the masks of preceding parts that lie within
    these flanks: if one of those matches exactly, its own anchor reports the alignment instead.
    """

    lengths: range
    part: range
    cover: range
    offset: int
    masks: tuple[int, ...]
    earlier: tuple[int, ...]


def get_core_size(min_length: int, mismatches: int) -> int:
    """Return a core length that fits in every part of sequences with at least `min_length` bases."""
    return min(
        get_seed_windows(min_length, mismatches, 0)[0] // (mismatches + 1),
        _MAX_CORE_LENGTH,
    )


def count_seeds(counts_by_window: dict[int, int], mismatches: int, cover: int) -> int:
    """Return the maximum seed count over both strands and all cover variants, given sequence counts per seed window."""
    n_parts = mismatches + 1
    return sum(
        2 * n_parts * n * 4 ** max(cover - window // n_parts, 0)
        for window, n in counts_by_window.items()
    )


def get_cover_sizes(min_length: int, mismatches: int) -> range:
    """Return the candidate cover lengths. A longer cover would push the preceding part out of the core's flank."""
    core = get_core_size(min_length, mismatches)
    return range(
        core, min(core + _MAX_SPARE_BASES if mismatches else FLANK, min_length) + 1
    )


def generate_anchors(
    lengths: range,
    n_sequences: int,
    mismatches: int,
    core: int,
    cover: int,
    genome_size: int,
) -> Iterator[Anchor]:
    """Yield anchors that together find every alignment of sequences with a length in `lengths`."""
    part_length = min(
        lengths.start // (mismatches + 1), FLANK - cover + core if mismatches else FLANK
    )
    parts = [
        range(part_length * i, part_length * (i + 1)) for i in range(mismatches + 1)
    ]

    def build_anchor(part: range, cover_range: range, offset: int) -> Anchor:
        flank_positions = [
            *range(offset - FLANK, offset),
            *range(offset + core, offset + core + FLANK),
        ]
        base_masks = {
            pos: 3 << 2 * i
            for i, pos in enumerate(reversed(flank_positions))
            if 0 <= pos < lengths.start
        }
        exact_mask = sum(base_masks.pop(pos, 0) for pos in (*part, *cover_range))
        free_masks, patterns = list(base_masks.values()), ((0, ""),)
        if len(free_masks) > mismatches and _SORT_COST * n_sequences > 4**part_length:
            (family,) = select_cheapest_families(
                {len(free_masks): n_sequences}, mismatches, genome_size, part_length
            ).values()
            patterns = family.patterns
        masks = [
            exact_mask
            + sum(mask for mask, char in zip(free_masks[pos:], pattern) if char == "#")
            for pos, pattern in patterns
        ]
        earlier_masks = [
            sum(map(base_masks.get, other))
            for other in parts[: parts.index(part)]
            if base_masks.keys() >= set(other)
        ]
        return Anchor(
            lengths, part, cover_range, offset, tuple(masks), tuple(earlier_masks)
        )

    for part in parts:
        start = min(part.start or max(part_length - cover, 0), lengths.start - cover)
        for offset in range(start, start + cover - core + 1):
            yield build_anchor(part, range(start, start + cover), offset)
