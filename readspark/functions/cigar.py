"""SQL expressions for CIGAR strings. Positions are 0-based and intervals are half-open."""

from __future__ import annotations

# CIGAR operations that align bases, consume the reference, and consume the query, respectively.
ALIGNED_OPS = "M=X"
REFERENCE_CONSUMING_OPS = "M=XDN"
QUERY_CONSUMING_OPS = "M=XIS"

_OPERATION_SCHEMA = (
    "struct<op: string, len: bigint, start: bigint, read_offset: bigint>"
)


def is_valid(cigar: str) -> str:
    """Check that `cigar` consists of positive-length operations and aligns at least one base."""
    return rf"""({cigar} RLIKE r'^(?:(?!0+[^0-9])[0-9]{{1,9}}[MIDNSHP=X])++\z'
        AND {cigar} RLIKE '[{ALIGNED_OPS}]')"""


def total_length(cigar: str, operations: str) -> str:
    """Sum the lengths of the given operations."""
    return f"""aggregate(regexp_extract_all({cigar}, '([0-9]{{1,9}})[{operations}]', 1),
        0L, (_sum, _len) -> _sum + bigint(_len))"""


def has_intron(cigar: str) -> str:
    """Check whether the alignment is spliced."""
    return f"contains({cigar}, 'N')"


def steps(cigar: str, start: str) -> str:
    """Parse `cigar` into (op, len, start, read_offset) structs. `=` and `X` are normalized to `M`."""
    operations = f"""transform(regexp_extract_all({cigar}, '[0-9]{{1,9}}[^0-9]', 0),
        _text -> named_struct(
            'op', if(right(_text, 1) IN ('=', 'X'), 'M', right(_text, 1)),
            'len', bigint(left(_text, length(_text) - 1))))"""
    return f"""aggregate({operations},
        named_struct('start', bigint({start}), 'used', 0L, 'done', cast(array() AS array<{_OPERATION_SCHEMA}>)),
        (_walk, _next) -> named_struct(
            'start', _walk.start + if(contains('{REFERENCE_CONSUMING_OPS}', _next.op), _next.len, 0),
            'used', _walk.used + if(contains('{QUERY_CONSUMING_OPS}', _next.op), _next.len, 0),
            'done', array_append(_walk.done, named_struct(
                'op', _next.op, 'len', _next.len, 'start', _walk.start, 'read_offset', _walk.used))),
        _walk -> _walk.done)"""


def blocks(cigar: str, start: str) -> str:
    """Return the aligned blocks as (start, end, read_offset). A single `M` operation skips full parsing."""
    single_block = f"""array(named_struct('start', bigint({start}),
        'end', {start} + bigint(left({cigar}, length({cigar}) - 1)), 'read_offset', 0L))"""
    parsed_blocks = f"""transform(filter({steps(cigar, start)}, _step -> _step.op = 'M'),
        _step -> named_struct('start', _step.start, 'end', _step.start + _step.len,
            'read_offset', _step.read_offset))"""
    return rf"if({cigar} RLIKE r'^[0-9]{{1,9}}M\z', {single_block}, {parsed_blocks})"


def introns(cigar: str, start: str) -> str:
    """Return the introns as (intron_start, intron_end), in genome order."""
    return f"""transform(filter({steps(cigar, start)}, _step -> _step.op = 'N'),
        _step -> named_struct('intron_start', _step.start, 'intron_end', _step.start + _step.len))"""


def anchors(cigar: str) -> str:
    """Return the aligned lengths before the first intron, between consecutive introns, and after the last."""
    return f"transform(split({cigar}, '[0-9]+N'), _part -> {total_length('_part', ALIGNED_OPS)})"


def blocks_between_introns(intron_array: str, start: str, end: str) -> str:
    """Split the interval from `start` to `end` into the (start, end) blocks around a sorted array of introns."""
    return f"""zip_with(concat(array({start}), {intron_array}.intron_end),
        concat({intron_array}.intron_start, array({end})),
        (_start, _end) -> named_struct('start', _start, 'end', _end))"""


def from_blocks(runs: str) -> str:
    """Build a CIGAR from a sorted array of disjoint (start, end) blocks, treating the gaps as introns."""
    return f"""array_join(transform({runs}, (_run, _i) -> concat(
        if(_i = 0, '', concat(_run.start - get({runs}, _i - 1).end, 'N')),
        _run.end - _run.start, 'M')), '')"""
