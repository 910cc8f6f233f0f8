"""Brute-force expected results for the spliced alignment variants, fusion discovery and color-space jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cached_property
from itertools import pairwise, product

from readspark.queries.common_sql import SITES_CTE
from readspark.queries.reads_sql import CONVERT_QUALITY_SCALES
from tests.brute_force import (
    CALLED_BASES,
    Genome,
    IntronIndex,
    both_strands,
    parse_fastq_records,
    misses,
    reverse_complement,
)
from tests.comparing import run_duckdb_query
from tests.expected import ExpectedResults, ranked


def cigar_to_positions(start: int, cigar: str) -> list[int]:
    positions = []
    for size, operation in re.findall(r"(\d+)([MN])", cigar):
        positions += range(start, start + int(size)) if operation == "M" else ()
        start += int(size)
    return positions


def colors_of(bases: str) -> str:
    transitions = [
        (CALLED_BASES.find(a), CALLED_BASES.find(b)) for a, b in pairwise(bases)
    ]
    return "".join(
        CALLED_BASES[a ^ b] if min(a, b) >= 0 else "?" for a, b in transitions
    )


class ExpectedJobs(ExpectedResults):
    def introns_of(self, discovered_introns) -> IntronIndex:
        return IntronIndex(
            self.genome,
            [*self.known_introns, *(intron[:3] for intron in discovered_introns)],
        )

    def walks(
        self, contig: str, start: int, size: int, get_gaps, is_valid, ref="", steps=()
    ):
        """Yield (ref, steps) for each `size`-base path from `start` whose prefixes all pass `is_valid`.

        Each step is (read offset, CIGAR operation, length).
        """
        for n in range(1, size - len(ref) + 1):
            block = self.genome.fetch(contig, start, n)
            if block is None or not is_valid(ref + block):
                return
            match_steps = (*steps, (len(ref), "M", n))
            if len(ref) + n == size:
                yield ref + block, match_steps
            for operation, skipped, inserted in get_gaps(contig, start + n):
                gap_steps = (
                    *match_steps,
                    (len(ref) + n, operation, skipped + len(inserted)),
                )
                yield from self.walks(
                    contig,
                    start + n + skipped,
                    size,
                    get_gaps,
                    is_valid,
                    ref + block + inserted,
                    gap_steps,
                )

    def gapped_hits(self, read: str, starts, get_gaps, encode=str, overlap: int = 0):
        """Yield gapped alignments as (mismatches, contig, start, cigar).

        Both outer blocks must be at least eight bases long, and mismatches near splice junctions are not allowed.
        """

        def find_mismatches(ref: str) -> list[int]:
            return misses(read[: len(ref) - overlap], encode(ref))

        for contig, start in starts:
            for ref, steps in self.walks(
                contig,
                start,
                len(read) + overlap,
                get_gaps,
                lambda ref: len(find_mismatches(ref)) <= 2,
            ):
                splits = [split for split, operation, _ in steps if operation == "N"]
                anchors_match = not any(
                    -8 <= pos - split < 8 - overlap
                    for pos in find_mismatches(ref)
                    for split in splits
                )
                if (
                    len(steps) > 1
                    and min(steps[0][2], steps[-1][2]) >= 8
                    and anchors_match
                ):
                    yield len(find_mismatches(ref)), contig, start, "".join(
                        f"{n}{operation}" for _, operation, n in steps
                    )

    def align_across_listed_indels(self) -> list[tuple]:
        known_indels = defaultdict(set)
        for kind, contig, start, size, detail in run_duckdb_query(
            self.folder,
            f"WITH {SITES_CTE} SELECT kind, contig, site_start, site_len, upper(detail) FROM sites",
        ):
            if kind != "junction":
                known_indels[contig, start].add(
                    ("I", 0, detail) if kind == "insertion" else ("D", size, "")
                )
        aligned_ids = {row[0] for row in self.alignments}
        rows = []
        for experiment in {read[1] for read in self.reads}:
            introns = self.introns_of(
                row[1:] for row in self.discovered if row[0] == experiment
            )
            pre_gap_mask = self.genome.mask_before([*known_indels, *introns.ends])

            def get_gaps(contig, position):
                return [
                    *known_indels.get((contig, position), ()),
                    *introns.gaps(contig, position),
                ]

            for read_id, read_experiment, mate, seq, passes_filter in self.unplaced:
                hits = sorted(
                    (edits, contig, start, strand, cigar, n)
                    for strand, read in both_strands(seq)
                    if read_experiment == experiment
                    and passes_filter
                    and read_id not in aligned_ids
                    for n, contig, start, cigar in self.gapped_hits(
                        read, self.genome.starts(read, pre_gap_mask), get_gaps
                    )
                    if n
                    < (edits := n + sum(map(int, re.findall(r"(\d+)[ID]", cigar))))
                    <= 2
                )
                rows += [
                    (read_id, rank, experiment, mate, *hit)
                    for rank, *hit in ranked(hits, 20)
                ]
        return rows

    def annotation_guided_alignment(self) -> list[tuple]:
        reads = [read[:4] for read in self.mappable if read[4]]
        discovered_introns = defaultdict(set)
        for _, experiment, _, seq in reads:
            is_unmapped = not self.transcript_hits(seq) and not self.genome.places(seq)
            discovered_introns[experiment] |= (
                self.genome.supported_introns(seq) if is_unmapped else set()
            )
        intron_indexes = {
            experiment: self.introns_of(introns)
            for experiment, introns in discovered_introns.items()
        }
        rows = []
        for read_id, experiment, mate, seq in reads:
            stage, hits = "transcriptome", [
                (hit[5], *hit[1:5]) for hit in self.transcript_hits(seq)
            ]
            if not hits:
                stage, hits = "genome", [
                    (*hit, f"{len(seq)}M") for hit in self.genome.places(seq)
                ]
            if not hits:
                stage, hits = "spliced", self.genome.spliced(
                    seq, intron_indexes[experiment]
                )
            best_hits = ranked([hit for hit in hits if hit[0] == hits[0][0]], 20)
            rows += [
                (read_id, rank, experiment, mate, stage, *hit)
                for rank, *hit in best_hits
            ]
            rows += (
                []
                if hits
                else [(read_id, 0, experiment, mate, "unmapped", *[None] * 5)]
            )
        return rows

    def align_read_files(self) -> list[tuple]:
        input_files = [
            (row[1], mate, row[1 + mate])
            for row in self.load_experiment_folders()
            for mate in (1, 2)
        ]
        reads = []
        counts = Counter()
        discovered_introns = defaultdict(set)
        for experiment, mate, path in sorted(file for file in input_files if file[2]):
            records = parse_fastq_records(self.files[path])
            for name, _, seq, _, _ in (
                () if any(record[4] for record in records) else records
            ):
                counts[experiment, mate] += 1
                seq = seq.upper()
                poly_tail_len = len(seq) - min(len(seq.rstrip(base)) for base in "AT")
                is_low_quality = 10 * sum(
                    base not in CALLED_BASES for base in seq
                ) > len(seq) or 5 * poly_tail_len >= 4 * len(seq)
                passes_filter = (
                    len(seq) >= 20
                    and not is_low_quality
                    and 10 * max(map(seq.count, CALLED_BASES)) < 9 * len(seq)
                )
                reads.append(
                    (
                        experiment,
                        mate,
                        counts[experiment, mate],
                        path,
                        name,
                        passes_filter and seq,
                    )
                )
                if passes_filter and not self.genome.places(seq):
                    discovered_introns[experiment] |= {
                        intron[:3] for intron in self.genome.supported_introns(seq)
                    }
        intron_indexes = {
            experiment: IntronIndex(self.genome, introns)
            for experiment, introns in discovered_introns.items()
        }
        rows = []
        for *key, path, name, seq in reads:
            unspliced_hits = (
                [(*hit, f"{len(seq)}M") for hit in self.genome.places(seq)]
                if seq
                else []
            )
            hits = (
                ranked(
                    unspliced_hits or self.genome.spliced(seq, intron_indexes[key[0]]),
                    20,
                )
                if seq
                else []
            )
            rows += [
                (*key, rank, path, name, *hit)
                for rank, *hit in hits or [(0, *[None] * 5)]
            ]
        return rows

    @cached_property
    def fragment_names(self) -> dict[int, str]:
        return dict(
            run_duckdb_query(
                self.folder,
                "SELECT read_id, regexp_replace(name, '/[12]$', '') FROM seq_reads",
            )
        )

    @cached_property
    def libraries(self) -> dict[int, tuple]:
        select_clause = "SELECT experiment, library_type, coalesce(mate_inner_dist, 50), coalesce(mate_std_dev, 20)"
        rows = run_duckdb_query(self.folder, f"{select_clause} FROM experiments")
        return defaultdict(lambda: (None, 50, 20), {row[0]: row[1:] for row in rows})

    def pair_aware_alignment(self) -> list[tuple]:
        fragments = defaultdict(lambda: ([], []))
        rows = []
        for read_id, _, experiment, mate, *hit in sorted(self.alignments):
            mate_hits = fragments[experiment, self.fragment_names[read_id]][mate - 1]
            mate_hits += (
                [(read_id, *hit)] if not mate_hits or mate_hits[0][0] == read_id else []
            )
        for (experiment, name), mates in fragments.items():
            _, expected_distance, std_dev = self.libraries[experiment]
            pairs = []
            for hit1, hit2 in product(*(hits or [(*[None] * 5, 0)] for hits in mates)):
                pair_type, distance = "discordant" if all(mates) else "mixed", None
                if hit1[1] == hit2[1] and hit1[3] != hit2[3]:
                    plus_hit, minus_hit = (
                        (hit1, hit2) if hit1[3] == "+" else (hit2, hit1)
                    )
                    distance = (
                        minus_hit[2]
                        - cigar_to_positions(plus_hit[2], plus_hit[4])[-1]
                        - 1
                    )
                    pair_type = (
                        "concordant"
                        if abs(distance - expected_distance) <= 3 * std_dev
                        else pair_type
                    )
                pairs.append(
                    (pair_type, hit1[5] + hit2[5], *hit1[:5], *hit2[:5], distance)
                )
            best_pairs = [pair for pair in sorted(pairs) if pair[:2] == min(pairs)[:2]][
                :20
            ]
            rows += [
                (experiment, name, rank, pair_type, *rest, n)
                for rank, (pair_type, n, *rest) in enumerate(best_pairs, 1)
            ]
        return rows

    def build_sam_records(self) -> list[tuple]:
        pairs = self.pair_aware_alignment()
        seqs = {read[0]: read[3] for read in self.reads}
        rows = []
        qualities = {
            row[0]: row[3] or "*"
            for row in run_duckdb_query(self.folder, CONVERT_QUALITY_SCALES)
        }
        mate_keys = {
            (experiment, self.fragment_names[read_id], mate)
            for read_id, experiment, mate, *_ in self.reads
        }
        n_pairs = Counter(pair[:2] for pair in pairs)
        for (experiment, name, rank, pair_type, *pair_fields), mate in product(
            pairs, (1, 2)
        ):
            (read_id, contig, start, strand, cigar), other_mate = (
                pair_fields[:5],
                pair_fields[5:10],
            )[:: 3 - 2 * mate]
            if read_id is None:
                continue
            flag = 16 * (strand == "-") + 256 * (rank > 1)
            if (experiment, name, 3 - mate) in mate_keys:
                flag += (
                    1
                    + 64 * mate
                    + 2 * (pair_type == "concordant")
                    + 8 * (other_mate[0] is None)
                    + 32 * (other_mate[3] == "-")
                )
            seq, qual = seqs[read_id], qualities[read_id]
            seq, qual = (
                (seq, qual) if strand == "+" else (reverse_complement(seq), qual[::-1])
            )
            ref_positions = cigar_to_positions(start, cigar)
            ref = "".join(
                self.genome.fetch(contig, position, 1) for position in ref_positions
            )
            score = -sum(
                6 if seq[pos] in CALLED_BASES and ref[pos] in CALLED_BASES else 1
                for pos in misses(seq, ref)
            )
            motif_strands = {
                "GTAG": "+",
                "GCAG": "+",
                "ATAC": "+",
                "CTAC": "-",
                "CTGC": "-",
                "GTAT": "-",
            }
            inferred_strands = {
                motif_strands.get(
                    f"{self.genome.fetch(contig, prev_pos + 1, 2)}{self.genome.fetch(contig, next_pos - 2, 2)}"
                )
                for prev_pos, next_pos in pairwise(ref_positions)
                if next_pos > prev_pos + 1
            }
            is_sense = {"fr-secondstrand": mate == 1, "fr-firststrand": mate == 2}.get(
                self.libraries[experiment][0]
            )
            inferred_strands = (
                inferred_strands
                if is_sense is None
                else {"+" if is_sense == (strand == "+") else "-"}
            )
            record = (
                flag,
                contig,
                start + 1,
                cigar,
                seq,
                qual,
                score,
                n_pairs[experiment, name],
            )
            rows.append(
                (
                    experiment,
                    name,
                    rank,
                    mate,
                    *record,
                    inferred_strands.pop() if len(inferred_strands) == 1 else None,
                )
            )
        return rows

    def splits(self, seq: str):
        """Yield a read's split alignments as (mismatches, breakends, anchors).

        An anchor is the (contig, start, strand) of the 20 bases at one end of the read.
        """

        def align_part(is_prefix: bool, size: int):
            for _, contig, start, strand in self.genome.places(
                seq[:20] if is_prefix else seq[-20:]
            ):
                extends_right = is_prefix == (strand == "+")
                ref_start = start if extends_right else start + 20 - size
                if ref := self.genome.fetch(contig, ref_start, size):
                    mismatches = len(
                        misses(
                            dict(
                                both_strands(seq[:size] if is_prefix else seq[-size:])
                            )[strand],
                            ref,
                        )
                    )
                    breakend = (
                        (contig, ref_start + size - 1, "left")
                        if extends_right
                        else (contig, ref_start, "right")
                    )
                    yield from (
                        [(mismatches, breakend, (contig, start, strand))]
                        if mismatches <= 2
                        else []
                    )

        for split in range(20, len(seq) - 19):
            for prefix, suffix in product(
                align_part(True, split), align_part(False, len(seq) - split)
            ):
                if prefix[0] + suffix[0] <= 2:
                    yield prefix[0] + suffix[0], sorted([prefix[1], suffix[1]]), (
                        prefix[2],
                        suffix[2],
                    )

    @cached_property
    def split_reads(self) -> dict[tuple, list[str]]:
        """The fragment names of supporting reads, keyed by experiment and breakpoint pair."""
        supporting_fragments = defaultdict(list)
        for experiment, name, seq in self.kept_tumor_reads:
            best_splits = {}
            for split in self.splits(seq):
                _, (low, high), anchors = split
                if low[0] == high[0] and high[1] - low[1] < 10_000_000:
                    break
                best_splits[anchors] = min(split, best_splits.get(anchors, split))
            else:
                candidates = [
                    breakends
                    for mismatches, breakends, _ in best_splits.values()
                    if mismatches == min(best_splits.values())[0]
                ]
                for low, high in candidates if len(candidates) <= 2 else ():
                    supporting_fragments[experiment, *low, *high].append(name)
        return supporting_fragments

    def discover_fusions(self) -> list[tuple]:
        return [
            (*key, len(names), len(set(names)))
            for key, names in self.split_reads.items()
            if len(set(names)) >= 2 and "chrM" not in key
        ]

    def load_color_runs(self) -> list[tuple]:
        entries, rows = defaultdict(list), []
        for path, line in run_duckdb_query(
            self.folder, "SELECT path, line FROM color_run_files ORDER BY line_no"
        ):
            if (line := line.strip(" \t\r")).startswith(">"):
                entries[path].append((re.split("[ \t\r]", line[1:])[0], []))
            elif entries[path] and not line.startswith("#"):
                entries[path][-1][1].append(line)
        for path in [path for path in entries if path.endswith(".csfasta")]:
            qualities_by_name = {
                name: " ".join(body).split()
                for name, body in reversed(entries[path[:-7] + "qual"])
            }
            for read_no, (name, body) in enumerate(entries[path], 1):
                seq, scores, qual = "".join(body), qualities_by_name.get(name), None
                if not re.fullmatch("[ACGTN.][01234.N]{2,}", seq):
                    status = "bad_sequence"
                elif scores is None:
                    status = "no_quality"
                elif not all(
                    re.fullmatch("-?[0-9]+", score) and -(2**31) <= int(score) < 2**31
                    for score in scores
                ):
                    status = "bad_quality"
                elif len(seq) - len(scores) not in (0, 1):
                    status = "length_mismatch"
                else:
                    status = "ok"
                    qual = "".join(
                        chr(33 + min(max(int(score), 0), 93))
                        for score in scores[1 - len(seq) :]
                    )
                rows.append((path, read_no, name, seq, qual, status))
        return rows

    def color_introns(self, read: str, color_genome: Genome):
        """Yield the canonical introns a color-space read spans in its given orientation, with 25+ bases per side."""
        fetch = self.genome.fetch
        anchor_hits = [
            [hit[1:3] for hit in color_genome.places(anchor, 2, False) if hit[3] == "+"]
            for anchor in (read[:24], read[-24:])
        ]
        for (contig, left), (end_contig, right), split in product(
            *anchor_hits, range(25, len(read) - 23)
        ):
            start = left + split
            end = right + 24 - len(read) + split
            if contig == end_contig and (
                fetch(contig, start, 2),
                fetch(end_contig, end - 2, 2),
            ) in (("GT", "AG"), ("CT", "AC")):
                blocks = fetch(contig, left, split), fetch(
                    end_contig, end, len(read) + 1 - split
                )
                mismatches = (
                    misses(read, colors_of("".join(blocks)))
                    if all(blocks)
                    else range(3)
                )
                if len(mismatches) <= 2 and not any(
                    -8 <= pos - split < 7 for pos in mismatches
                ):
                    yield contig, start, end

    def color_spliced_alignment(self) -> list[tuple]:
        color_genome = self.genome.in_color()
        discovered_introns = defaultdict(set)
        rows = []
        reads = [
            (path, read_no, seq[2:].translate(str.maketrans("0123", CALLED_BASES)))
            for path, read_no, _, seq, _, status in self.load_color_runs()
            if status == "ok" and len(seq) >= 22
        ]
        for path, _, seq in reads:
            for _, read in (
                both_strands(seq, False)
                if len(seq) >= 49 and not color_genome.places(seq, 2, False)
                else ()
            ):
                discovered_introns[path].update(self.color_introns(read, color_genome))
        for path in {read[0] for read in reads}:
            introns = self.introns_of(discovered_introns[path])
            pre_gap_mask = color_genome.mask_before(
                (contig, start - 1) for contig, start in introns.ends
            )
            for _, read_no, seq in (read for read in reads if read[0] == path):
                hits = [
                    (*hit, f"{len(seq) + 1}M")
                    for hit in color_genome.places(seq, 2, False)
                ] or sorted(
                    (n, contig, start, strand, cigar)
                    for strand, read in both_strands(seq, False)
                    for starts in [color_genome.starts(read, pre_gap_mask)]
                    for n, contig, start, cigar in self.gapped_hits(
                        read, starts, introns.gaps, colors_of, 1
                    )
                )
                rows += [
                    (path, read_no, *hit) for hit in ranked(hits, 20) if len(hits) <= 20
                ]
        return rows
