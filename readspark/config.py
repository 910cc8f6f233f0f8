"""Job options and their defaults. Option groups are validated on construction."""

from __future__ import annotations

import re
from dataclasses import dataclass

from readspark.errors import OptionError
from readspark.functions.quality import DEFAULT_SCALE, LOWEST_CODE

MIN_MAPPABLE_LENGTH = 20
MAX_BASE_QUALITY = 40
LIBRARY_TYPES = ("fr-unstranded", "fr-firststrand", "fr-secondstrand")
SELECTION_MODES = ("ranked", "best", "pairs")


def require(condition: bool, message: str) -> None:
    """Raise an OptionError with `message` unless `condition` holds."""
    if not condition:
        raise OptionError(message)


@dataclass(frozen=True)
class ReadFilter:
    """Thresholds for filtering reads before mapping. Percentages are integers, so comparisons are exact."""

    min_length: int = 16
    max_unknown_percent: int = 10
    poly_tail_percent: int = 80
    one_letter_percent: int = 90

    def __post_init__(self):
        require(self.min_length >= 1, "the minimum read length must be positive")
        percentages = (
            self.max_unknown_percent,
            self.poly_tail_percent,
            self.one_letter_percent,
        )
        require(
            all(0 <= percent <= 100 for percent in percentages),
            "shares must be 0 to 100 percent",
        )


@dataclass(frozen=True)
class HitLimits:
    """Limits on the edits per hit and the number of hits per read."""

    mismatches: int = 2
    gap_length: int = 2
    edit_distance: int = 2
    max_hits: int = 20
    max_transcriptome_hits: int = 60

    def __post_init__(self):
        require(
            min(self.mismatches, self.gap_length) >= 0,
            "edit limits must not be negative",
        )
        require(
            max(self.mismatches, self.gap_length) <= self.edit_distance,
            "the mismatch and gap limits must not exceed the edit distance limit",
        )
        require(
            min(self.max_hits, self.max_transcriptome_hits) >= 1,
            "hit limits must be positive",
        )


@dataclass(frozen=True)
class Segments:
    """Segment length and segment hit limits for the junction search."""

    length: int = 25
    mismatches: int = 2
    max_hits: int = 40

    def __post_init__(self):
        require(self.length >= 10, "the segment length must be at least 10")
        require(0 <= self.mismatches <= 3, "segment mismatches must be 0 to 3")
        require(self.max_hits >= 1, "the segment hit limit must be positive")

    @property
    def min_remainder(self) -> int:
        """The minimum length at which the remainder of a read becomes a separate segment."""
        return min(self.length - 2, MIN_MAPPABLE_LENGTH)


@dataclass(frozen=True)
class Splicing:
    """Criteria for accepting a splice junction."""

    anchor: int = 8
    anchor_mismatches: int = 0
    min_intron: int = 50
    max_intron: int = 500_000
    min_isoform_percent: int = 15

    def __post_init__(self):
        require(self.anchor >= 4, "the anchor must be at least 4 letters long")
        require(
            self.anchor_mismatches in (0, 1, 2), "splice mismatches must be 0, 1 or 2"
        )
        require(
            min(self.min_intron, self.max_intron) > 0, "intron limits must be positive"
        )
        require(
            self.min_intron <= self.max_intron,
            "the shortest intron exceeds the longest",
        )
        require(
            0 <= self.min_isoform_percent <= 100,
            "the isoform share must be 0 to 100 percent",
        )


@dataclass(frozen=True)
class CoverageSearch:
    """Search window for exon boundaries around the edges of a coverage island, and the maximum intron length.

    Lower coverage can leave more of an exon's end uncovered, so the window extends past `beyond` by
    `read_spacings` times the island's bases per read. This misses about `exp(-read_spacings)` of the boundaries.
    """

    inside: int = 8
    beyond: int = 56
    max_intron: int = 20_000
    read_spacings: int = 4

    def __post_init__(self):
        min_window_setting = min(self.inside, self.beyond, self.read_spacings)
        require(
            min_window_setting >= 0 < self.max_intron,
            "the coverage search needs a positive reach",
        )


@dataclass(frozen=True)
class ClosureSearch:
    """Length limits for introns that close the gap between mates, and for the exon between two such introns."""

    min_exon: int = 100
    min_intron: int = 50
    max_intron: int = 5000

    def __post_init__(self):
        require(self.min_exon >= 1, "the shortest exon must be positive")
        require(
            4 <= self.min_intron <= self.max_intron,
            "closing introns need limits in order, from 4 letters",
        )


@dataclass(frozen=True)
class GapRules:
    """Thresholds for classifying the gap between adjacent segment hits as an indel, intron or fusion."""

    max_insertion: int = 3
    max_deletion: int = 3
    min_intron: int = 50
    max_intron: int = 500_000
    min_fusion_distance: int = 10_000_000

    def __post_init__(self):
        require(
            min(self.max_insertion, self.max_deletion) >= 0,
            "indel limits must be 0 or more",
        )
        require(
            self.max_deletion < self.min_intron,
            "deletions must be shorter than introns",
        )
        require(
            self.min_intron <= self.max_intron,
            "the shortest intron exceeds the longest",
        )


@dataclass(frozen=True)
class FusionRules:
    """Evidence required to call a fusion breakpoint."""

    anchor: int = 20
    mismatches: int = 2
    min_reads: int = 2
    min_fragments: int = 2
    min_distance: int = GapRules.min_fusion_distance
    ignored_contigs: tuple[str, ...] = ()

    def __post_init__(self):
        require(self.anchor >= 10, "a fusion anchor must be at least 10 letters long")
        require(
            self.mismatches >= 0 and self.min_distance > 1,
            "fusion limits must be positive",
        )


@dataclass(frozen=True)
class FusionPairs:
    """Maximum alignment pairs per spanning fragment, and the distance within which breakpoints conflict."""

    max_pairs: int = 2
    rival_distance: int = 20
    resolve_rivals: bool = True

    def __post_init__(self):
        require(
            min(self.max_pairs, self.rival_distance) >= 1,
            "the pair limit and the rival distance must be positive",
        )


@dataclass(frozen=True)
class MateRules:
    """Default inner distance between mates, for experiments that do not specify one."""

    inner_distance: int = 50
    std_dev: int = 20
    tolerated_std_devs: int = 3


@dataclass(frozen=True)
class Library:
    """Default library type and quality encoding, for experiments that do not specify them."""

    library_type: str = LIBRARY_TYPES[0]
    quality_scale: str = DEFAULT_SCALE

    def __post_init__(self):
        require(
            self.library_type in LIBRARY_TYPES,
            f"the library type is one of {LIBRARY_TYPES}",
        )
        require(
            self.quality_scale in LOWEST_CODE,
            f"the quality scale is one of {tuple(LOWEST_CODE)}",
        )


@dataclass(frozen=True)
class Acceptance:
    """Which hits are reported: all `ranked` ones, each read's `best`, or each fragment's best `pairs`.

    In `pairs` mode, discordant and mixed pairs can be excluded, and lower-ranked pairs reported as secondary.
    """

    selection: str = SELECTION_MODES[0]
    discordant: bool = True
    mixed: bool = True
    secondary: bool = False

    def __post_init__(self):
        require(
            self.selection in SELECTION_MODES,
            f"the selection is one of {SELECTION_MODES}",
        )
        is_default = self.discordant and self.mixed and not self.secondary
        require(
            is_default or self.selection == "pairs",
            "the switches for pairs need the selection 'pairs'",
        )


@dataclass(frozen=True)
class Scoring:
    """Penalties and limits for score-based alignment.

    The mismatch penalty ranges from `low_mismatch` at quality 0 to `mismatch` at quality 40. Gap penalties are
    affine: an open penalty plus an extension penalty per base. Gaps are not allowed within `gap_margin` bases of
    either read end, and `exact_run` consecutive bases must match. `min_score` is a minimum-score function; the
    default allows just `max_edits` mismatches. A read whose end-to-end hits all have at least `realign_edits`
    edits is also aligned across introns.
    """

    mismatch: int = 6
    low_mismatch: int = 2
    unknown_letter: int = 1
    deletion_open: int = 5
    deletion_extend: int = 3
    insertion_open: int = 5
    insertion_extend: int = 3
    gap_margin: int = 4
    exact_run: int = 20
    max_edits: int = 2
    min_score: str = ""
    realign_edits: int = 3

    def __post_init__(self):
        numeric_values = [
            value for name, value in vars(self).items() if name != "min_score"
        ]
        require(
            all(isinstance(n, int) and n >= 0 for n in numeric_values),
            "penalties and limits are integers from 0",
        )
        require(
            self.low_mismatch <= self.mismatch,
            "a mismatch must not cost more at a lower quality",
        )
        require(
            min(self.deletion_extend, self.insertion_extend) > 0,
            "extending a gap must cost something",
        )
        require(self.gap_margin >= 1, "the gap margin must be positive")
        MinScoreFunction(self.score_rule)

    @property
    def score_rule(self) -> str:
        """The minimum-score function in effect: `min_score`, or a constant derived from `max_edits`."""
        return self.min_score or f"C,{-(self.mismatch * self.max_edits + 2)},0"

    def mismatch_at(self, quality: int) -> int:
        """Return the penalty for a mismatch between two called bases at the given base quality."""
        return (
            self.low_mismatch
            + (self.mismatch - self.low_mismatch)
            * min(quality, MAX_BASE_QUALITY)
            // MAX_BASE_QUALITY
        )

    def gap(self, signed_length: int) -> int:
        """Return the penalty for a gap of `signed_length` bases: a deletion if positive, an insertion if negative."""
        if signed_length > 0:
            return self.deletion_open + self.deletion_extend * signed_length
        return self.insertion_open - self.insertion_extend * signed_length


@dataclass(frozen=True)
class MinScoreFunction:
    """A minimum-score function `a + b * g(read length)`, written as `T,a,b`.

    T selects g: C for constant (g = 0), L for linear, S for square root, G for natural logarithm.
    """

    text: str

    def __post_init__(self):
        require(
            re.fullmatch(r"[CLSG](,[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)){2}", self.text)
            is not None,
            f"a score rule is C, L, S or G and two decimal numbers, not {self.text!r}",
        )

    def minimum(self, length: str) -> str:
        """Return SQL for the minimum score of a read whose length is the SQL expression `length`."""
        function_type, constant, coefficient = self.text.split(",")
        length_term = {
            "C": "0",
            "L": length,
            "S": f"sqrt({length})",
            "G": f"ln({length})",
        }[function_type]
        return (
            f"round(double('{constant}') + double('{coefficient}') * {length_term}, 6)"
        )
