"""SQL expressions for comparing reads with the genome in base space or colour space."""

from __future__ import annotations

from dataclasses import dataclass

from readspark.config import Scoring
from readspark.functions import color
from readspark.functions.sequence import GAP_MARKER, UNKNOWN_BASE, orient_to_strand


@dataclass(frozen=True)
class SequenceSpace:
    """Base space or colour space. Colours are encoded as ACGT so that both can use the same mapper."""

    is_color: bool

    @property
    def overlap(self) -> int:
        """The number of reference bases that a read spans beyond its own length."""
        return int(self.is_color)

    def spelled(self, bases: str) -> str:
        """Encode reference bases as the sequence that an error-free read would have in this space."""
        return (
            f"translate({color.encode_colors(bases, absent=GAP_MARKER)}, '0123', 'ACGT')"
            if self.is_color
            else bases
        )

    def laid(self, strand: str, letters: str) -> str:
        """Orient a read to the genome's forward strand."""
        return (
            f"if({strand} = '+', {letters}, reverse({letters}))"
            if self.is_color
            else orient_to_strand(strand, letters)
        )


BASES = SequenceSpace(is_color=False)
COLORS = SequenceSpace(is_color=True)


def normalize_colors(colors: str) -> str:
    """Encode a colour read as ACGT, dropping the primer and first transition, which are not part of the genome."""
    return f"translate(regexp_replace(substr({colors}, 3), '[^0-3]', '{UNKNOWN_BASE}'), '0123', 'ACGT')"


def mismatch_score(
    offsets: str, read: str, genome: str, scoring: Scoring = Scoring()
) -> str:
    """Return the negated sum of the mismatch penalties at `offsets`. Uncalled bases incur a lower penalty."""
    both_called = " AND ".join(
        f"contains('ACGT', substr({seq}, _at + 1, 1))" for seq in (read, genome)
    )
    penalty = f"if({both_called}, {scoring.mismatch}, {scoring.unknown_letter})"
    return f"aggregate({offsets}, 0, (_score, _at) -> _score - {penalty})"
