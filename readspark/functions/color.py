"""SQL expressions for colour space, where a read is a primer base followed by one digit per base transition.

With A, C, G and T encoded as 0 to 3, the colour of a transition is the XOR of its two bases.
"""

from __future__ import annotations

from readspark.functions.text import let

UNKNOWN_COLOR = "4"

_COLORS_PER_WORD = 30


def encode_colors(seq: str, absent: str | None = None) -> str:
    """Encode each pair of adjacent bases in an upper-case sequence as a colour.

    If the sentinel `absent` is given, transitions to or from it are encoded as that sentinel. Chunks of
    called bases are packed into base-4 integers, so a single XOR computes many colours.
    """
    packed_bases = "bigint(conv(translate(_word, 'ACGT', '0123'), 4, 10))"
    xor_digits = let("_n", packed_bases, "conv(_n ^ shiftright(_n, 2), 10, 4)")
    bulk_colors = f"substr(lpad({xor_digits}, length(_word), '0'), 2)"

    first_code = "instr('ACGT', left(_step, 1))"
    second_code = "instr('ACGT', right(_step, 1))"
    sentinel_clause = (
        f"WHEN contains(_step, '{absent}') THEN '{absent}'" if absent else ""
    )
    pairwise_colors = f"""array_join(transform(regexp_extract_all(_word, '(?s)(?=(..))', 1), _step -> CASE
        {sentinel_clause} WHEN {first_code} * {second_code} = 0 THEN '{UNKNOWN_COLOR}'
        ELSE substr('0123', (({first_code} - 1) ^ ({second_code} - 1)) + 1, 1) END), '')"""

    chunks = f"regexp_extract_all({seq}, '(?s)(?=(.{{2,{_COLORS_PER_WORD + 1}}})).{{1,{_COLORS_PER_WORD}}}', 1)"
    return f"array_join(transform({chunks}, _word -> if(_word RLIKE '[^ACGT]', {pairwise_colors}, {bulk_colors})), '')"


def encode(seq: str) -> str:
    """Convert a base-space read to colour space; null if it is empty or has a character outside `ACGTN.`."""
    upper_seq = f"upper({seq})"
    return rf"""if({seq} RLIKE r'^[ACGTNacgtn.]+\z',
        concat(left({upper_seq}, 1), {encode_colors(upper_seq)}), NULL)"""


def is_valid(colors: str) -> str:
    """Check that the string is a primer base followed only by colours."""
    return rf"({colors} RLIKE r'^[ACGTN.][01234.N]*\z')"


def decode(colors: str) -> str:
    """Decode a colour-space read to bases, with N from the first uncalled colour onward; null if invalid."""
    called_colors = f"regexp_extract({colors}, '^[ACGT]([0-3]*)', 1)"
    bases = f"""aggregate(regexp_extract_all({called_colors}, '.', 0), left({colors}, 1),
        (_bases, _color) -> concat(_bases,
            substr('ACGT', ((instr('ACGT', right(_bases, 1)) - 1) ^ int(_color)) + 1, 1)))"""
    return f"if({is_valid(colors)}, rpad({bases}, length({colors}), 'N'), NULL)"
