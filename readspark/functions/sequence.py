"""SQL expressions for nucleotide sequences.

Sequences are compared in upper case, which reserves lower case for two sentinels that never match
a real base: UNKNOWN_BASE in reads and GAP_MARKER in the genome. Detecting a mismatch then only
takes a character comparison.
"""

from __future__ import annotations

from readspark.functions.text import let, split_fixed_width

UNKNOWN_BASE = "n"
GAP_MARKER = "x"

_STRIDE = 12


def normalize_bases(seq: str) -> str:
    """Uppercase a read and replace every character other than A, C, G and T with UNKNOWN_BASE."""
    return f"replace(upper(regexp_replace({seq}, '[^ACGTacgt]', 'N')), 'N', '{UNKNOWN_BASE}')"


def count_base(seq: str, base: str) -> str:
    """Count the occurrences of `base` in `seq`."""
    return f"(octet_length({seq}) - octet_length(replace({seq}, '{base}', '')))"


def reverse_complement(seq: str) -> str:
    """Return the reverse complement of `seq`, preserving case and non-ACGT characters."""
    return f"translate(reverse({seq}), 'ACGTacgt', 'TGCAtgca')"


def orient_to_strand(strand: str, seq: str) -> str:
    """Return `seq` for strand `+` and its reverse complement for strand `-`."""
    return f"if({strand} = '+', {seq}, {reverse_complement(seq)})"


def opposite_strand(strand: str) -> str:
    """Return the opposite strand."""
    return f"if({strand} = '+', '-', '+')"


def is_gap_free(reference_seq: str) -> str:
    """Check that a reference region contains no gap markers."""
    return f"(NOT contains({reference_seq}, '{GAP_MARKER}'))"


def mismatch_offsets(left: str, right: str) -> str:
    """Return the ascending 0-based offsets at which two equal-length sequences differ.

    The sequences are compared as binary, so slicing costs the same at any offset. Aligned sequences
    mostly match, so individual bases are only compared within strides that differ.
    """
    mismatched_strides = f"""filter(sequence(1, greatest(length(_pair.a), 1), {_STRIDE}),
        _s -> substr(_pair.a, _s, {_STRIDE}) != substr(_pair.b, _s, {_STRIDE}))"""
    offsets = f"""flatten(transform({mismatched_strides}, _s -> filter(sequence(_s - 1, _s + {_STRIDE - 2}),
        _i -> substr(_pair.a, _i + 1, 1) != substr(_pair.b, _i + 1, 1))))"""
    pair = f"named_struct('a', binary({left}), 'b', binary({right}))"
    return let("_pair", pair, f"if(_pair.a = _pair.b, array(), {offsets})")


def mismatches(left: str, right: str) -> str:
    """Count the mismatches (Hamming distance) between two equal-length sequences."""
    return f"array_size({mismatch_offsets(left, right)})"


def format_fasta_record(title: str, seq: str, width: int = 60) -> str:
    """Format a FASTA record with wrapped lines and no trailing newline."""
    return rf"concat_ws('\n', concat('>', {title}), {split_fixed_width(seq, width)})"


def format_fastq_record(name: str, mate: str, seq: str, qual: str) -> str:
    """Format a four-line FASTQ record named `name/mate`, with no trailing newline."""
    return rf"concat('@', {name}, '/', {mate}, '\n', {seq}, '\n+\n', {qual})"
