"""SQL expressions for rows with the SAM columns (`qname` through `qual`, plus `tags`)."""

from __future__ import annotations

from readspark.functions import cigar
from readspark.functions.text import integer, join_tabs

# The mandatory SAM fields in file order, and the subset that are integers.
FIELDS = (
    "qname",
    "flag",
    "rname",
    "pos",
    "mapq",
    "cigar",
    "rnext",
    "pnext",
    "tlen",
    "seq",
    "qual",
)
INTEGER_FIELDS = ("flag", "pos", "mapq", "pnext", "tlen")

# Bit masks for the flag field.
FLAG_PAIRED = 1
FLAG_PROPER_PAIR = 2
FLAG_UNMAPPED = 4
FLAG_MATE_UNMAPPED = 8
FLAG_REVERSE = 16
FLAG_MATE_REVERSE = 32
FLAG_FIRST_MATE = 64
FLAG_SECOND_MATE = 128
FLAG_SECONDARY = 256

NO_CONTIG = "*"
UNKNOWN_MAPQ = 255

LINE = join_tabs([*FIELDS, "tags"])
MATE_NUMBER = f"if((flag & {FLAG_SECOND_MATE}) != 0, 2, 1)"
STRAND = f"if((flag & {FLAG_REVERSE}) != 0, '-', '+')"
IS_PRIMARY = f"((flag & {FLAG_SECONDARY}) = 0)"
HAS_CONTIG = f"(rname != '{NO_CONTIG}')"
IS_MAPPED = f"((flag & {FLAG_UNMAPPED}) = 0 AND {HAS_CONTIG} AND pos >= 1 AND {cigar.is_valid('cigar')})"


def int_tag(name: str) -> str:
    """Return the value of the first integer tag called `name`, or null if it is missing or malformed."""
    value = integer(f"substr(_tag, {len(name) + 4})", "int")
    return f"get(transform(filter(tags, _tag -> startswith(_tag, '{name}:i:')), _tag -> {value}), 0)"


def fragment_name(read_name: str) -> str:
    """Strip a trailing `/1` or `/2` from the read name to get the name shared by both mates."""
    return rf"regexp_replace({read_name}, r'/[12]\z', '')"


def genomic_bin(bin_size: int) -> str:
    """Return the row's bin index within its contig. Rows without a contig go to bin 0."""
    return f"int(if({HAS_CONTIG}, pos div {bin_size}, 0))"
