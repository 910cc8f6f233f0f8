"""Brute-force expected results for scored alignment, closure search, fusion calling and colour-space decoding."""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from functools import cache, cached_property
from itertools import groupby, product

from readspark.queries.common_sql import HITS_CTE, READ_FILTER_CTE
from readspark.queries.reads_sql import CONVERT_QUALITY_SCALES
from tests.brute_force import CALLED_BASES, Genome, both_strands, misses
from tests.comparing import run_duckdb_query
from tests.expected_jobs import ExpectedJobs, cigar_to_positions


def walks(
    read: str,
    qualities: list[int],
    letters: dict,
    start: int,
    max_edits: int,
    introns: dict,
):
    """Yield (penalty, ops) for each alignment from `start`. Ops are `=`, `X`, `I`, `D`, or `<size>` for an intron."""
    max_penalty = 6 * max_edits + 2
    stack = [(0, start, 0, 0, "")]
    while stack:
        read_start, ref_pos, edits, penalty, ops = stack.pop()
        for i in range(read_start, len(read)):
            if (ref_base := letters.get(ref_pos)) is None:
                break
            if is_mismatch := read[i] != ref_base or ref_base not in CALLED_BASES:
                edits += 1
                penalty += (
                    2 + min(qualities[i], 40) // 10
                    if read[i] in CALLED_BASES and ref_base in CALLED_BASES
                    else 1
                )
                if edits > max_edits or penalty > max_penalty:
                    break
            ref_pos, ops = ref_pos + 1, ops + "=X"[is_mismatch]
            if i + 1 == len(read):
                yield penalty, ops
            for end in introns.get(ref_pos, ()):
                stack.append((i + 1, end, edits, penalty, f"{ops}<{end - ref_pos}>"))
            for size in (
                range(1, min(max_edits - edits, (max_penalty - penalty - 5) // 3) + 1)
                if i >= 3
                else ()
            ):
                totals_with_gap = edits + size, penalty + 5 + 3 * size
                stack.append(
                    (i + 1 + size, ref_pos, *totals_with_gap, ops + "I" * size)
                )
                if all(ref_pos + offset in letters for offset in range(size)):
                    stack.append(
                        (i + 1, ref_pos + size, *totals_with_gap, ops + "D" * size)
                    )


def describe_alignment(start: int, ops: str) -> tuple | None:
    """Return the gap sites, CIGAR, edit count, introns and aligned position pairs, or None for an invalid alignment."""
    exons = re.split("<[0-9]+>", ops)
    exon_ops = "".join(exons)
    junctions = [len("".join(exons[:n])) for n in range(1, len(exons))]
    is_anchored = all(
        junction >= 8 and exon_ops[junction - 8 : junction + 8] == "=" * 16
        for junction in junctions
    )
    if "=" * 20 not in exon_ops or set(exon_ops[-4:]) & set("ID") or not is_anchored:
        return None
    read_pos = 0
    ref_pos = start
    gap_sites = []
    cigar = ""
    introns = []
    pairs = set()
    for token, run in groupby(re.findall("<[0-9]+>|.", re.sub("[=X]", "M", ops))):
        op, size = (
            ("N", int(token[1:-1])) if len(token) > 1 else (token, len(list(run)))
        )
        gap_sites += [ref_pos] * (op in "ID")
        introns += [(ref_pos, size)] * (op == "N")
        pairs.update(
            zip(range(read_pos, read_pos + size), range(ref_pos, ref_pos + size))
            if op == "M"
            else ()
        )
        read_pos = read_pos + size * (op in "MI")
        ref_pos = ref_pos + size * (op != "I")
        cigar += f"{size}{op}"
    return gap_sites, cigar, len(exon_ops) - exon_ops.count("="), introns, pairs


def find_chained_introns(
    letters: str,
    motifs: tuple[str, str],
    min_len: int,
    max_len: int,
    limits=(100, 50, 5000),
) -> set:
    """Return the introns of every chain whose spliced length is between `min_len` and `max_len`."""
    min_exon, min_intron, max_intron = limits
    starts, ends = (
        [match.start() for match in re.finditer(motif, letters)] for motif in motifs
    )
    introns = set()

    @cache
    def search_from_intron(start: int, exonic_len: int) -> bool:
        candidate_ends = [
            end + 2 for end in ends if min_intron <= end + 2 - start <= max_intron
        ]
        introns.update(
            valid := [
                (start, end)
                for end in candidate_ends
                if search_from_exon(end, exonic_len, min_exon)
            ]
        )
        return bool(valid)

    @cache
    def search_from_exon(pos: int, exonic_len: int, min_exon_len: int) -> bool:
        next_starts = starts[
            bisect_left(starts, pos + min_exon_len) : bisect_right(
                starts, pos + max_len - exonic_len
            )
        ]
        results = [
            search_from_intron(start, exonic_len + start - pos) for start in next_starts
        ]
        return any(results) or min_len <= exonic_len + len(letters) - pos <= max_len

    search_from_exon(0, 0, 0)
    return introns


def decoding_cost(
    bases: str, genome: str, colors: str, qualities: str
) -> tuple[int, int, str]:
    n_mismatches = sum(base != ref_base for base, ref_base in zip(bases, genome))
    encoded = [
        str(CALLED_BASES.index(a) ^ CALLED_BASES.index(b))
        for a, b in zip(bases, bases[1:])
    ]
    penalties = [
        ord(q) - 33
        for code, color, q in zip(encoded, colors, qualities)
        if color in "0123" and color != code
    ]
    return 30 * n_mismatches + sum(penalties), n_mismatches, bases


class ScoredGenome:
    """A reference genome with per-position base lookup and an index of all its 20-mers."""

    def __init__(self, genome: Genome):
        self.letters = defaultdict(dict)
        self._words = defaultdict(list)
        for contig, start, bases in genome.stretches:
            self.letters[contig].update(enumerate(bases, start))
            for i in range(len(bases) - 19):
                self._words[bases[i : i + 20]].append((contig, start + i))

    def origins(self, read: str) -> set[tuple[str, int]]:
        """Return the candidate (contig, start) positions implied by each exact 20-mer match of called bases."""
        seeds = [
            (i, kmer)
            for i in range(len(read) - 19)
            if not (kmer := read[i : i + 20]).strip(CALLED_BASES)
        ]
        return {
            (contig, position - i)
            for i, kmer in seeds
            for contig, position in self._words.get(kmer, ())
        }

    def alignments(
        self, seq: str, qualities: list[int], max_edits: int, find_starts, introns: dict
    ) -> list[tuple]:
        """Return all alignments near the candidate start positions, best first.

        Each is (penalty, contig, start, strand, gap_sites, cigar, edits, introns, pairs).
        """
        return sorted(
            (penalty, contig, start, strand, *details)
            for (strand, read), quals in zip(
                both_strands(seq), (qualities, qualities[::-1])
            )
            for contig, start in {
                (c, pos + d)
                for c, pos in find_starts(read)
                for d in range(-max_edits, max_edits + 1)
            }
            for penalty, ops in walks(
                read,
                quals,
                self.letters[contig],
                start,
                max_edits,
                introns.get(contig, {}),
            )
            if (details := describe_alignment(start, ops))
        )

    def hits(self, seq: str, qualities: list[int], max_edits: int) -> list[tuple]:
        seen_pairs, hits = defaultdict(set), []
        for alignment in self.alignments(seq, qualities, max_edits, self.origins, {}):
            hits += [alignment] * seen_pairs[alignment[1], alignment[3]].isdisjoint(
                alignment[-1]
            )
            seen_pairs[alignment[1], alignment[3]] |= alignment[-1]
        return hits


class ExpectedSearches(ExpectedJobs):
    @cached_property
    def scored(self) -> ScoredGenome:
        return ScoredGenome(self.genome)

    @cached_property
    def kept_with_qualities(self) -> list[tuple]:
        quals_by_id = {
            row[0]: row[3]
            for row in run_duckdb_query(self.folder, CONVERT_QUALITY_SCALES)
        }
        valid_reads = [read[:4] for read in self.mappable if read[4]]
        return [
            (
                *read,
                [ord(char) - 33 for char in quals_by_id[read[0]] or "I" * len(read[3])],
            )
            for read in valid_reads
        ]

    def map_reads_with_qualities(self) -> list[tuple]:
        rows = []
        for read_id, experiment, mate, seq, qualities in self.kept_with_qualities:
            hits = self.scored.hits(seq, qualities, 3)
            for rank, (penalty, *locus, _, cigar, edits, _, _) in enumerate(
                hits[:20], 1
            ):
                alt_penalties = [hit[0] for hit in hits[: rank - 1] + hits[rank:]]
                if not alt_penalties or alt_penalties[0] > penalty:
                    mapq = (
                        4 + 56 * (alt_penalties[0] - penalty) // 21
                        if alt_penalties
                        else 60
                    )
                else:
                    mapq = (
                        int(10 * math.log10(1 + 1 / alt_penalties.count(penalty)))
                        if alt_penalties[0] == penalty
                        else 0
                    )
                rows.append(
                    (
                        read_id,
                        rank,
                        experiment,
                        mate,
                        *locus,
                        cigar,
                        -penalty,
                        edits,
                        mapq,
                    )
                )
        return rows

    def gapped_spliced_alignment(self) -> list[tuple]:
        @cache
        def index_introns(experiment: int):
            by_contig = defaultdict(dict)
            by_anchor = defaultdict(list)
            experiment_introns = self.introns_of(
                row[1:] for row in self.discovered if row[0] == experiment
            )
            for (contig, start), ends in experiment_introns.ends.items():
                by_contig[contig][start] = ends
                by_anchor[self.genome.fetch(contig, start - 8, 8)].append(
                    (contig, start)
                )

            def find_starts(read: str) -> list[tuple]:
                return [
                    (c, pos - n)
                    for n in range(8, len(read))
                    for c, pos in by_anchor.get(read[n - 8 : n], ())
                ]

            return find_starts, by_contig

        rows = []
        for read_id, experiment, mate, seq, qualities in self.kept_with_qualities:
            candidates, best_hits = self.scored.hits(seq, qualities, 2), {}
            if all(hit[6] for hit in candidates):
                candidates += [
                    aln
                    for aln in self.scored.alignments(
                        seq, qualities, 2, *index_introns(experiment)
                    )
                    if aln[7]
                ]
            for penalty, *locus, _, cigar, edits, introns, _ in sorted(candidates):
                if penalty == min(candidates)[0]:
                    best_hits.setdefault(
                        (*locus, *introns), (*locus, cigar, -penalty, edits)
                    )
            rows += [
                (read_id, rank, experiment, mate, *hit)
                for rank, hit in enumerate(best_hits.values(), 1)
            ][:20]
        return rows

    def align_reads_partially(self) -> list[tuple]:
        def enumerate_local_alignments(read: str, contig: str, ref_start: int):
            ref_seq = "".join(
                self.scored.letters[contig].get(ref_start + i, " ")
                for i in range(len(read))
            )
            ops = "".join(
                " " if b == " " else "X" if misses(a, b) else "="
                for a, b in zip(read, ref_seq)
            )
            boundaries = [-1, *misses(read, ref_seq), len(read)]
            for left_boundary, stop in product(boundaries, boundaries):
                segment = ops[left_boundary + 1 : max(stop, 0)]
                if (
                    "=" * 20 in segment
                    and " " not in segment
                    and (n_mismatches := segment.count("X")) <= 2
                ):
                    yield 6 * n_mismatches - 2 * segment.count(
                        "="
                    ), stop, left_boundary + 1, n_mismatches

        rows = []
        for read_id, experiment, mate, seq, passes_filter in self.unplaced:
            hits = []
            for strand, read in both_strands(seq) if passes_filter else ():
                for contig, ref_start in self.scored.origins(read):
                    penalty, stop, start, n_mismatches = min(
                        enumerate_local_alignments(read, contig, ref_start)
                    )
                    sizes = start, stop - start, len(seq) - stop
                    cigar = "".join(
                        f"{size}{op}" for size, op in zip(sizes, "SMS") if size
                    )
                    bounds = (
                        (start, stop)
                        if strand == "+"
                        else (len(seq) - stop, len(seq) - start)
                    )
                    hits.append(
                        (
                            penalty,
                            contig,
                            ref_start + start,
                            strand,
                            bounds,
                            cigar,
                            n_mismatches,
                        )
                    )
            for rank, (penalty, *locus, bounds, cigar, n_mismatches) in enumerate(
                sorted(hits)[:20], 1
            ):
                rows.append(
                    (
                        read_id,
                        rank,
                        experiment,
                        mate,
                        *locus,
                        cigar,
                        n_mismatches,
                        *bounds,
                        -penalty,
                    )
                )
        return rows

    def build_genome_index(self) -> list[tuple]:
        hits_by_table = [
            [
                hit
                for _, seq in reads
                if len(seq) >= 20
                for hit in self.genome.places(seq)[:20]
            ]
            for table in ("seq_reads", "tumor_reads")
            for reads in [
                run_duckdb_query(
                    self.folder, f"SELECT DISTINCT read_id, upper(seq) FROM {table}"
                )
            ]
        ]
        rows = []
        for contig, start, bases in (
            segment for segment in self.genome.stretches if segment[2]
        ):
            end, base_counts = start + len(bases), [
                len(re.findall(pattern, bases)) for pattern in ("[GC]", "[^ACGT]")
            ]
            mismatches = [
                [n for n, name, pos, _ in hits if name == contig and start <= pos < end]
                for hits in hits_by_table
            ]
            rows.append(
                (
                    contig,
                    start,
                    end,
                    *base_counts,
                    *map(len, mismatches),
                    sum(map(sum, mismatches)),
                )
            )
        return rows

    def closure_search_junctions(self) -> list[tuple]:
        pairs_sql = """experiment, qname, a.rname, CASE a.strand WHEN '+' THEN a.e ELSE b.e END, inner_dist,
            a.spliced OR b.spliced FROM mate_pairs WHERE inner_dist IS NOT NULL"""
        pairs = run_duckdb_query(
            self.folder, f"WITH {HITS_CTE} SELECT DISTINCT {pairs_sql}"
        )
        support = defaultdict(set)
        observed = set(
            run_duckdb_query(
                self.folder,
                f"WITH {HITS_CTE} SELECT experiment, contig, s, e FROM introns",
            )
        )
        concordant = {
            pair[:2] for pair in pairs if pair[4] in self.inner_distances(pair[0])
        }
        for experiment, name, contig, start, inner_dist, is_spliced in pairs:
            if (
                not is_spliced
                and (experiment, name) not in concordant
                and inner_dist < 100_000
            ):
                ref_seq = "".join(
                    self.scored.letters[contig].get(start + i, " ")
                    for i in range(inner_dist)
                )
                dist_range = self.inner_distances(experiment)
                for strand, motifs in (("+", ("GT", "AG")), ("-", ("CT", "AC"))):
                    for rel_start, rel_end in find_chained_introns(
                        ref_seq, motifs, dist_range.start, dist_range.stop - 1
                    ):
                        support[
                            experiment,
                            contig,
                            start + rel_start,
                            start + rel_end,
                            strand,
                        ].add(name)
        return [
            (*intron, len(names), intron[:4] in observed)
            for intron, names in support.items()
        ]

    def inner_distances(self, experiment: int) -> range:
        _, mean, stddev = self.libraries[experiment]
        return range(mean - 3 * stddev, mean + 3 * stddev + 1)

    def resolve_fusions(self) -> list[tuple]:
        def breakpoint_distance(
            locus: tuple, contig: str, pos: int, direction: str
        ) -> float:
            distance = pos - locus[2] + 1 if direction == "left" else locus[1] - pos
            return (
                distance
                if (locus[0], locus[3]) == (contig, "+-"[direction == "right"])
                and distance >= 0
                else math.inf
            )

        reads_sql = "experiment, regexp_replace(name, '/[12]$', ''), mate, upper(seq) FROM judged WHERE reason IS NULL"
        reads = run_duckdb_query(
            self.folder,
            f"WITH {READ_FILTER_CTE.replace('seq_reads', 'tumor_reads')} SELECT {reads_sql}",
        )
        mate_loci = defaultdict(lambda: (set(), set()))
        spanning = defaultdict(set)
        for experiment, name, mate, seq in reads:
            for _, contig, start, strand in (
                self.genome.places(seq) if len(seq) >= 20 else ()
            ):
                mate_loci[experiment, name][mate - 1].add(
                    (contig, start, start + len(seq), strand)
                )
        split_reads = {
            key: set(names)
            for key, names in self.split_reads.items()
            if "chrM" not in key
        }
        for (experiment, name), mates in mate_loci.items():
            pairs, dist_range = [
                *product(*mates),
                *product(*mates[::-1]),
            ], self.inner_distances(experiment)
            is_concordant = any(
                a[0] == b[0] and a[3] + b[3] == "+-" and b[1] - a[2] in dist_range
                for a, b in pairs
            )
            if len(pairs) <= 4 and not is_concordant:
                for key, (a, b) in product(split_reads, pairs):
                    if (
                        key[0] == experiment
                        and breakpoint_distance(a, *key[1:4])
                        + breakpoint_distance(b, *key[4:])
                        < dist_range.stop
                    ):
                        spanning[key].add(name)

        def suppresses(other: tuple, key: tuple) -> bool:
            is_close = all(
                abs(a - b) < 20 if i in (2, 5) else a == b
                for i, (a, b) in enumerate(zip(other, key))
            )
            return is_close and (-len(split_reads[other]), other[2], other[5]) < (
                -len(split_reads[key]),
                key[2],
                key[5],
            )

        return [
            (*key, len(names), len(spanning[key]), len(names | spanning[key]))
            for key, names in split_reads.items()
            if len(names | spanning[key]) >= 2
            and not any(suppresses(other, key) for other in split_reads)
        ]

    def decode_color_hits(self) -> list[tuple]:
        reads = {row[:2]: row[3:5] for row in self.load_color_runs()}
        rows = []
        for (
            *key,
            rank,
            contig,
            start,
            strand,
            cigar,
            _,
        ) in self.color_spliced_alignment():
            ref_seq = "".join(
                self.genome.fetch(contig, position, 1)
                for position in cigar_to_positions(start, cigar)
            )
            colors, qualities = (
                text[1 - len(ref_seq) :][:: 1 if strand == "+" else -1]
                for text in reads[*key]
            )
            best = [decoding_cost(base, ref_seq, "", "") for base in CALLED_BASES]
            for ref_base, color, quality in zip(ref_seq[1:], colors, qualities):
                transitions = [
                    [
                        decoding_cost(a + b, a + ref_base, color, quality)
                        for a in CALLED_BASES
                    ]
                    for b in CALLED_BASES
                ]
                best = [
                    min(
                        (x[0] + y[0], x[1] + y[1], x[2] + y[2][1])
                        for x, y in zip(best, incoming)
                    )
                    for incoming in transitions
                ]
            cost, n_mismatches, bases = min(best)
            rows.append(
                (*key, rank, contig, start, strand, cigar, bases, cost, n_mismatches)
            )
        return rows
