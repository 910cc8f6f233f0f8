"""Expected results for queries with no reference SQL, computed by brute force from a directory of tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cached_property

from readspark.queries.common_sql import EXONS_CTE, READ_FILTER_CTE, SITES_CTE
from readspark.queries.loading_sql import LOAD_ANNOTATION
from tests.brute_force import (
    Genome,
    IntronIndex,
    positions_to_cigar,
    parse_fastq_records,
    file_format,
    split_into_segments,
)
from tests.comparing import run_duckdb_query


def ranked(rows: list[tuple], limit: int) -> list[tuple]:
    """Convert the first `limit` (mismatches, *location) rows to (rank, *location, mismatches)."""
    return [
        (rank, *location, mismatches)
        for rank, (mismatches, *location) in enumerate(rows[:limit], 1)
    ]


class ExpectedResults:
    """Computes expected rows, with one method named after each query."""

    def __init__(self, data_dir: str):
        self.folder = data_dir

    @cached_property
    def genome(self) -> Genome:
        return Genome(run_duckdb_query(self.folder, "FROM genome"))

    @cached_property
    def reads(self) -> list[tuple]:
        return run_duckdb_query(
            self.folder,
            f"WITH {READ_FILTER_CTE} SELECT read_id, experiment, mate, upper(seq), reason IS NULL FROM judged",
        )

    @cached_property
    def kept_tumor_reads(self) -> list[tuple]:
        select_body = "experiment, regexp_replace(name, '/[12]$', ''), upper(seq) FROM judged WHERE reason IS NULL"
        return run_duckdb_query(
            self.folder,
            f"WITH {READ_FILTER_CTE.replace('seq_reads', 'tumor_reads')} SELECT {select_body}",
        )

    @cached_property
    def mappable(self) -> list[tuple]:
        return [read for read in self.reads if len(read[3]) >= 20]

    @cached_property
    def unplaced(self) -> list[tuple]:
        return [read for read in self.mappable if not self.genome.places(read[3])]

    @cached_property
    def known_introns(self) -> list[tuple]:
        return run_duckdb_query(
            self.folder,
            f"""WITH {EXONS_CTE}, {SITES_CTE} SELECT contig, intron_start, intron_end FROM annotated
            UNION SELECT contig, site_start, site_start + site_len FROM sites WHERE kind = 'junction'""",
        )

    @cached_property
    def transcripts(self) -> tuple[Genome, dict]:
        """The forward-strand transcript sequences, and a mapping from each transcript to its contig and positions."""
        sequences, positions = [], {}
        for name, _, contig, *_, starts, ends in run_duckdb_query(
            self.folder, LOAD_ANNOTATION
        ):
            exons = [
                self.genome.fetch(contig, start, end - start)
                for start, end in zip(starts, ends)
            ]
            if all(exons):
                sequences.append((name, 0, "".join(exons)))
                positions[name] = contig, [
                    p for start, end in zip(starts, ends) for p in range(start, end)
                ]
        return Genome(sequences), positions

    @cached_property
    def files(self) -> dict[str, list[str]]:
        sql = "SELECT path, list(line ORDER BY line_no) FROM work_files GROUP BY path"
        return dict(run_duckdb_query(self.folder, sql))

    @cached_property
    def read_files(self) -> dict[str, list[str]]:
        return {
            path: lines
            for path, lines in self.files.items()
            if path.startswith("reads/") and path.endswith(".fq")
        }

    def transcript_hits(self, seq: str) -> list[tuple]:
        transcriptome, positions = self.transcripts
        counts = Counter()
        for mismatches, name, start, strand in transcriptome.places(seq):
            contig, ref_positions = positions[name]
            counts[
                mismatches,
                contig,
                ref_positions[start],
                strand,
                positions_to_cigar(ref_positions[start : start + len(seq)]),
            ] += 1
        return [
            (*row, counts[key])
            for row, key in zip(ranked(sorted(counts), 60), sorted(counts))
        ]

    def align_reads_to_genome(self) -> list[tuple]:
        return [
            (read_id, rank, experiment, mate, *hit)
            for read_id, experiment, mate, seq, _ in self.mappable
            for rank, *hit in ranked(self.genome.places(seq), 20)
            or [(0, None, None, None, None)]
        ]

    def align_reads_to_transcriptome(self) -> list[tuple]:
        return [
            (read[0], *hit)
            for read in self.mappable
            for hit in self.transcript_hits(read[3])
        ]

    def align_segments_to_genome(self) -> list[tuple]:
        rows = []
        for read_id, _, _, seq, _ in self.unplaced:
            for segment_no, segment in enumerate(
                split_into_segments(seq) if len(split_into_segments(seq)) > 1 else []
            ):
                hits = self.genome.places(segment)
                if 1 <= len(hits) <= 40:
                    rows += [
                        (read_id, segment_no, rank, "mapped", *hit)
                        for rank, *hit in ranked(hits, 40)
                    ]
                else:
                    rows.append(
                        (
                            read_id,
                            segment_no,
                            0,
                            "suppressed" if hits else "unmapped",
                            None,
                            None,
                            None,
                            None,
                        )
                    )
        return rows

    def align_segments_to_junctions(self) -> list[tuple]:
        def fetch_flank(contig: str, get_start) -> str:
            return next(
                filter(
                    None,
                    (
                        self.genome.fetch(contig, get_start(n), n)
                        for n in range(44, 0, -1)
                    ),
                ),
                "",
            )

        flanks = {
            intron: (
                fetch_flank(intron[0], lambda n: intron[1] - n),
                fetch_flank(intron[0], lambda n: intron[2]),
            )
            for intron in self.known_introns
        }
        junction_ref = Genome(
            (intron, -len(left), left + right)
            for intron, (left, right) in flanks.items()
        )
        rows = []
        for read_id, _, _, seq, _ in self.unplaced:
            for segment_no, segment in enumerate(split_into_segments(seq)):
                hits = [
                    (read_id, segment_no, *intron, strand, -start, mismatches)
                    for mismatches, intron, start, strand in junction_ref.places(
                        segment
                    )
                    if 3 <= -start <= len(segment) - 3
                ]
                rows += hits if len(hits) <= 40 else []
        return rows

    def align_color_reads(self) -> list[tuple]:
        color_genome, rows = self.genome.in_color(), []
        for path, lines in self.files.items():
            content = (
                [text for line in lines if (text := line.strip(" \t\r"))]
                if path.startswith("color/")
                else []
            )
            for read_no, colors in enumerate(content[1 : len(content) // 4 * 4 : 4], 1):
                if re.fullmatch(r"[ACGTN.][01234.N]{21,}", colors):
                    hits = color_genome.places(
                        colors[2:].translate(str.maketrans("0123", "ACGT")), 2, False
                    )
                    rows += [
                        (path, read_no, *hit)
                        for hit in ranked(hits, 20)
                        if len(hits) <= 20
                    ]
        return rows

    def mapping_cascade(self) -> list[tuple]:
        def classify_read(seq: str) -> tuple[str, int]:
            if len(seq) < 20:
                return "too_short", 0
            if len(self.genome.places(seq)) > 20:
                return "multihit", 0
            if hits := self.transcript_hits(seq):
                return "transcriptome", len(hits)
            if hits := self.genome.places(seq):
                return "genome", len(hits)
            mapped_segments = [
                segment
                for segment in split_into_segments(seq)
                if self.genome.places(segment)
            ]
            return (
                ("segments", len(mapped_segments))
                if mapped_segments
                else ("unmapped", 0)
            )

        return [
            (*read, *classify_read(seq))
            for *read, seq, passes_filter in self.reads
            if passes_filter
        ]

    @cached_property
    def discovered(self) -> Counter:
        return Counter(
            (experiment, *intron)
            for _, experiment, _, seq, passes_filter in self.unplaced
            if passes_filter
            for intron in self.genome.supported_introns(seq)
        )

    def discover_junctions(self) -> list[tuple]:
        return [(*intron, n_reads) for intron, n_reads in self.discovered.items()]

    @cached_property
    def alignments(self) -> list[tuple]:
        introns = {
            experiment: IntronIndex(
                self.genome,
                self.known_introns
                + [row[1:4] for row in self.discovered if row[0] == experiment],
            )
            for experiment in {read[1] for read in self.reads}
        }
        rows = []
        for read_id, experiment, mate, seq, passes_filter in self.mappable:
            if passes_filter:
                unspliced_hits = [
                    (*hit, f"{len(seq)}M") for hit in self.genome.places(seq)
                ]
                hits = ranked(
                    unspliced_hits or self.genome.spliced(seq, introns[experiment]), 20
                )
                rows += [(read_id, rank, experiment, mate, *hit) for rank, *hit in hits]
        return rows

    def spliced_alignment(self) -> list[tuple]:
        return self.alignments

    def resume_spliced_alignment(self) -> list[tuple]:
        cigars_by_read = defaultdict(list)
        for row in self.alignments:
            cigars_by_read[row[0]].append(row[7])
        totals = defaultdict(lambda: [0] * 6)
        for read_id, experiment, mate, _, passes_filter in self.reads:
            cigars = cigars_by_read[read_id]
            is_spliced = bool(cigars) and "N" in cigars[0]
            counts = (
                1,
                passes_filter,
                bool(cigars) and not is_spliced,
                is_spliced,
                passes_filter and not cigars,
                len(cigars),
            )
            totals[experiment, mate] = [
                total + count for total, count in zip(totals[experiment, mate], counts)
            ]
        return [(*key, *counts) for key, counts in totals.items()]

    def rna_expression_analysis(self) -> list[tuple]:
        fragment_names = dict(
            run_duckdb_query(
                self.folder,
                "SELECT read_id, regexp_replace(name, '/[12]$', '') FROM seq_reads",
            )
        )
        genes_by_position = defaultdict(list)
        gene_lengths = Counter()
        for gene, contig, position in run_duckdb_query(
            self.folder, f"WITH {EXONS_CTE} FROM gene_positions"
        ):
            genes_by_position[contig, position].append(gene)
            gene_lengths[gene] += 1
        mapped_fragments = defaultdict(set)
        gene_fragments = defaultdict(set)
        for read_id, _, experiment, _, contig, position, _, cigar, _ in self.alignments:
            mapped_fragments[experiment].add(fragment_names[read_id])
            for size, operation in re.findall(r"(\d+)(.)", cigar):
                for ref_position in (
                    range(position, position + int(size)) if operation == "M" else ()
                ):
                    for gene in genes_by_position.get((contig, ref_position), ()):
                        gene_fragments[experiment, gene].add(fragment_names[read_id])
                position += int(size)
        return [
            (
                experiment,
                gene,
                length,
                n := len(gene_fragments[experiment, gene]),
                len(fragments),
                1e9 * n / (length * len(fragments)),
            )
            for experiment, fragments in mapped_fragments.items()
            for gene, length in gene_lengths.items()
        ]

    def load_fastq_reads(self) -> list[tuple]:
        return [
            (path, read_no, *record)
            for path, lines in self.read_files.items()
            for read_no, record in enumerate(parse_fastq_records(lines), 1)
        ]

    def load_experiment_folders(self) -> list[tuple]:
        mate_paths = defaultdict(dict)
        for path in sorted(self.files):
            if match := re.fullmatch(
                r"reads/([^/]+)/t?([1-9][0-9]{0,8})\.([12])\.fq", path
            ):
                mate_paths[match[1], int(match[2])][int(match[3])] = path
        rows = []
        for key, paths in mate_paths.items():
            records_by_mate = {
                mate: parse_fastq_records(self.files[path])
                for mate, path in paths.items()
            }
            counts = {
                mate: sum(record[4] is None for record in records)
                for mate, records in records_by_mate.items()
            }
            if len(paths) < 2:
                status = "missing_mate"
            elif any(
                not records or records[-1][4] for records in records_by_mate.values()
            ):
                status = "unreadable"
            else:
                status = "ok" if counts[1] == counts[2] else "count_mismatch"
            rows.append(
                (*key, paths.get(1), paths.get(2), counts.get(1), counts.get(2), status)
            )
        return rows

    def check_read_files(self) -> list[tuple]:
        def get_group_key(path: str) -> tuple[str, str]:
            directory, filename = path.rsplit("/", 1)
            return directory, filename.split(".")[0].removeprefix("t")

        formats = defaultdict(set)
        for path, lines in self.read_files.items():
            formats[get_group_key(path)].add(file_format(lines)[0])
        rows = []
        for path, lines in self.read_files.items():
            fmt, first_header_idx = file_format(lines)
            lengths = [
                len(record[2])
                for record in parse_fastq_records(lines)
                if record[4] is None
            ]
            for line in lines[first_header_idx:] if fmt == "fasta" else ():
                if line.startswith(">"):
                    lengths.append(0)
                else:
                    lengths[-1] += len(line.rstrip(" \t\r"))
            usable_lengths = [length for length in lengths if length >= 20]
            has_mixed_formats = {"fastq", "fasta"} <= formats[get_group_key(path)]
            rows.append(
                (
                    path,
                    fmt,
                    len(lengths),
                    len(lengths) - len(usable_lengths),
                    min(usable_lengths, default=None),
                    max(usable_lengths, default=None),
                    has_mixed_formats,
                )
            )
        return rows
