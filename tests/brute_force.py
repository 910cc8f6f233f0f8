"""Single-machine, brute-force aligners and parsers used as reference implementations for the Spark jobs.

The genome is stored as bitmasks with one bit per position, so a read is compared with all positions at once.
No seeding, tiling or chunking is used.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache

CALLED_BASES = "ACGT"


def reverse_complement(seq: str) -> str:
    return seq[::-1].translate(str.maketrans("ACGT", "TGCA"))


def both_strands(seq: str, complement: bool = True) -> list[tuple[str, str]]:
    seq = seq.upper()
    return [("+", seq), ("-", reverse_complement(seq) if complement else seq[::-1])]


def misses(read: str, genome: str) -> list[int]:
    return [
        i
        for i, (a, b) in enumerate(zip(read, genome, strict=True))
        if a != b or a not in CALLED_BASES
    ]


def iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        highest_bit = mask.bit_length() - 1
        yield highest_bit
        mask ^= 1 << highest_bit


def split_into_segments(seq: str) -> list[str]:
    n = len(seq) // 25 + (len(seq) % 25 >= 20)
    return [seq[25 * i : 25 * (i + 1) if i < n - 1 else None] for i in range(n)]


def positions_to_cigar(positions: list[int]) -> str:
    cigar, run_length = "", 1
    for prev_pos, next_pos in zip(positions, positions[1:]):
        if next_pos > prev_pos + 1:
            cigar = f"{cigar}{run_length}M{next_pos - prev_pos - 1}N"
            run_length = 0
        run_length += 1
    return f"{cigar}{run_length}M"


class Genome:
    """A reference built from (contig, start, bases) chunks, merged into contiguous regions separated by spaces."""

    def __init__(self, chunks: Iterable[tuple[str, int, str]]):
        self.stretches: list[list] = []
        for contig, start, bases in sorted(chunks):
            last = self.stretches[-1] if self.stretches else None
            if last and last[0] == contig and last[1] + len(last[2]) == start:
                last[2] += bases.upper()
            else:
                self.stretches.append([contig, start, bases.upper()])
        self.text = " ".join(bases for _, _, bases in self.stretches)
        self.offsets = [0] + [
            separator.end() for separator in re.finditer(" ", self.text)
        ]
        self.present = int(
            "0" + re.sub("[^ ]", "1", self.text).replace(" ", "0")[::-1], 2
        )
        self.masks = {
            x: int("0" + re.sub(f"[^{x}]", "0", self.text).replace(x, "1")[::-1], 2)
            for x in CALLED_BASES
        }
        self.places = cache(self._places)

    def locate(self, index: int) -> tuple[str, int]:
        i = bisect_right(self.offsets, index) - 1
        return self.stretches[i][0], self.stretches[i][1] + index - self.offsets[i]

    def fetch(self, contig: str, start: int, length: int) -> str | None:
        i = bisect_right(self.stretches, [contig, start + 1]) - 1
        region_contig, region_start, bases = self.stretches[i]
        in_bounds = (
            region_contig == contig
            and region_start <= start <= region_start + len(bases) - length
        )
        return (
            bases[start - region_start : start - region_start + length]
            if in_bounds
            else None
        )

    def _scan(
        self, read: str, max_mismatches: int, backward: bool = False
    ) -> list[int]:
        """Return bitmasks where entry n marks match starts of the n-base prefix, or suffix ends if `backward`."""
        states = [self.present] * (max_mismatches + 1)
        match_masks = [states[-1]]
        for i, base in enumerate(read[::-1] if backward else read):
            if not match_masks[-1]:
                return match_masks + [0] * (len(read) - i)
            equal, valid = (
                mask << i if backward else mask >> i
                for mask in (self.masks.get(base, 0), self.present)
            )
            states = [states[0] & equal] + [
                states[e] & equal | states[e - 1] & valid
                for e in range(1, max_mismatches + 1)
            ]
            match_masks.append(states[-1])
        return match_masks

    def _places(
        self, seq: str, max_mismatches: int = 2, complement: bool = True
    ) -> list[tuple]:
        """Return all ungapped alignments as (mismatches, contig, start, strand), best first."""
        return sorted(
            (len(misses(read, self.text[i : i + len(read)])), *self.locate(i), strand)
            for strand, read in both_strands(seq, complement)
            for i in iter_set_bits(self._scan(read, max_mismatches)[-1])
        )

    def mask_before(self, sites: Iterable[tuple[str, int]]) -> int:
        """Return a bitmask of the bases immediately before the given (contig, position) sites."""
        mask = 0
        for contig, position in sites:
            if self.fetch(contig, position - 1, 1):
                i = bisect_right(self.stretches, [contig, position]) - 1
                mask |= 1 << self.offsets[i] + position - 1 - self.stretches[i][1]
        return mask

    def starts(self, read: str, end_mask: int) -> set[tuple[str, int]]:
        """Return the start positions where a read prefix of at least seven bases aligns and ends in `end_mask`."""
        return {
            self.locate(i)
            for prefix_len, start_mask in enumerate(self._scan(read, 2))
            for i in iter_set_bits(
                start_mask & end_mask >> prefix_len - 1
                if start_mask and prefix_len >= 7
                else 0
            )
        }

    def gapped(self, seq: str) -> list[tuple]:
        """Return all alignments with at most two edits as (penalty, contig, start, strand, cigar), best first."""
        hits = []
        for strand, read in both_strands(seq):
            read_len = len(read)
            prefix_masks = self._scan(read, 2)
            suffix_masks = self._scan(read, 2, backward=True)
            candidates = [(read_len, 0, 0)] + [
                (split, inserted, deleted)
                for inserted, deleted in ((1, 0), (2, 0), (0, 1), (0, 2))
                for split in range(4, read_len - inserted - 3)
            ]
            for split, inserted, deleted in candidates:
                span = read_len - inserted + deleted
                for i in iter_set_bits(
                    prefix_masks[split]
                    and prefix_masks[split]
                    & suffix_masks[read_len - split - inserted] >> span - 1
                ):
                    query = read[:split] + read[split + inserted :]
                    ref = (
                        self.text[i : i + split]
                        + self.text[i + split + deleted : i + span]
                    )
                    mismatches, gap = misses(query, ref), inserted + deleted
                    penalty = sum(
                        (
                            6
                            if query[pos] in CALLED_BASES and ref[pos] in CALLED_BASES
                            else 1
                        )
                        for pos in mismatches
                    )
                    penalty += 5 + 3 * gap if gap else 0
                    cigar = (
                        f"{split}M{gap}{'I' if inserted else 'D'}{len(query) - split}M"
                        if gap
                        else f"{read_len}M"
                    )
                    if len(mismatches) + gap <= 2 and penalty <= 14:
                        hits.append((penalty, *self.locate(i), strand, cigar))
        return sorted(hits)

    def supported_introns(self, seq: str) -> set[tuple]:
        """Return the canonical introns (contig, start, end, strand) the read spans with 25+ bases on each side."""
        introns = set()
        for _, read in both_strands(seq):
            prefix_masks = self._scan(read, 2)
            suffix_masks = self._scan(read, 2, backward=True)
            for split in range(25, len(read) - 24):
                suffix_len = len(read) - split
                for i in iter_set_bits(
                    prefix_masks[split] if suffix_masks[suffix_len] else 0
                ):
                    contig, left = self.locate(i)
                    left_motif = self.fetch(contig, left + split, 2)
                    for j in iter_set_bits(
                        suffix_masks[suffix_len] if left_motif in ("GT", "CT") else 0
                    ):
                        end_contig, end = self.locate(j - suffix_len + 1)
                        strand = {("GT", "AG"): "+", ("CT", "AC"): "-"}.get(
                            (left_motif, self.fetch(end_contig, end - 2, 2))
                        )
                        if (
                            strand
                            and end_contig == contig
                            and 50 <= end - left - split <= 500_000
                        ):
                            mismatches = misses(
                                read,
                                self.text[i : i + split]
                                + self.text[j - suffix_len + 1 : j + 1],
                            )
                            if len(mismatches) <= 2 and not any(
                                split - 8 <= pos < split + 8 for pos in mismatches
                            ):
                                introns.add((contig, left + split, end, strand))
        return introns

    def spliced(
        self,
        seq: str,
        introns: IntronIndex,
        anchor: int = 8,
        anchor_mismatches: int = 0,
    ) -> list[tuple]:
        """Return all alignments spliced across `introns` as (mismatches, contig, start, strand, cigar), best first."""
        hits = set()

        def extend_alignment(strand, read, contig, positions, ref, splits):
            mismatches = misses(read[: len(ref)], ref)
            if len(mismatches) > 2 or any(
                sum(-anchor <= pos - split < anchor for pos in mismatches)
                > anchor_mismatches
                for split in splits
            ):
                return
            if len(ref) == len(read):
                if len(read) - splits[-1] >= anchor:
                    hits.add(
                        (
                            len(mismatches),
                            contig,
                            positions[0],
                            strand,
                            positions_to_cigar(positions),
                        )
                    )
                return
            for end in introns.ends.get((contig, positions[-1] + 1), ()):
                remaining = len(read) - len(ref)
                for size in range(1, remaining + 1):
                    if (size == remaining or (contig, end + size) in introns.ends) and (
                        block := self.fetch(contig, end, size)
                    ):
                        extend_alignment(
                            strand,
                            read,
                            contig,
                            [*positions, *range(end, end + size)],
                            ref + block,
                            [*splits, len(ref)],
                        )

        for strand, read in both_strands(seq):
            for split, start_mask in enumerate(self._scan(read, 2)[:-1]):
                for i in iter_set_bits(
                    start_mask & introns.last_exon_letters >> split - 1
                    if start_mask and split >= anchor
                    else 0
                ):
                    contig, start = self.locate(i)
                    extend_alignment(
                        strand,
                        read,
                        contig,
                        list(range(start, start + split)),
                        self.text[i : i + split],
                        [],
                    )
        return sorted(hits)

    def in_color(self) -> Genome:
        """Return the genome in color space, with one color per adjacent base pair, encoded as ACGT."""

        def encode_color(a: str, b: str) -> str:
            return (
                CALLED_BASES[CALLED_BASES.index(a) ^ CALLED_BASES.index(b)]
                if a in CALLED_BASES and b in CALLED_BASES
                else "N"
            )

        return Genome(
            (contig, start, "".join(map(encode_color, bases, bases[1:])))
            for contig, start, bases in self.stretches
        )


class IntronIndex:
    """Introns (contig, start, end) indexed by start, with a bitmask of the last exon base before each one."""

    def __init__(self, genome: Genome, introns: Iterable[tuple[str, int, int]]):
        self.ends = defaultdict(set)
        for contig, start, end in introns:
            if 50 <= end - start <= 500_000:
                self.ends[contig, start].add(end)
        self.last_exon_letters = genome.mask_before(self.ends)

    def gaps(self, contig: str, start: int) -> list[tuple[str, int, str]]:
        """Return (CIGAR operation, skipped length, inserted bases) for each intron starting at the position."""
        return [("N", end - start, "") for end in self.ends.get((contig, start), ())]


def file_format(lines: list[str]) -> tuple[str, int]:
    for i, line in enumerate(lines[:10]):
        if line[:1] in ("@", ">"):
            return "fastq" if line[0] == "@" else "fasta", i
    return "unknown", 0


def parse_fastq_records(lines: list[str]) -> list[tuple]:
    """Parse a FASTQ file sequentially into (name, descr, seq, qual, error) records, stopping at the first error."""
    fmt, i = file_format(lines)
    lines = [line.rstrip(" \t\r") for line in lines] if fmt == "fastq" else []
    records = []
    while i < len(lines):
        if not lines[i]:
            i += 1
            continue
        plus_idx = next(
            (j for j in range(i + 2, len(lines)) if lines[j].startswith("+")), None
        )
        if lines[i][0] != "@" or plus_idx is None:
            return [
                *records,
                (
                    None,
                    None,
                    None,
                    None,
                    "truncated" if lines[i][0] == "@" else "bad_start",
                ),
            ]
        seq = "".join(lines[i + 1 : plus_idx])
        end = plus_idx + 2
        while end < len(lines) and len("".join(lines[plus_idx + 1 : end])) < len(seq):
            end += 1
        qual = "".join(lines[plus_idx + 1 : end])
        if len(qual) != len(seq):
            return [*records, (None, None, None, None, "length_mismatch")]
        name, descr = re.fullmatch(r"@([^ \t\r]*)[ \t\r]*(.*)", lines[i], re.S).groups()
        records.append((name, descr or None, seq, qual, None))
        i = end
    return records
