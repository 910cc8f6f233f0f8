"""Generate a small, fully synthetic lab dataset that covers many edge cases."""

from __future__ import annotations

import random
import re
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from readspark.operators.intervals import BIN_BITS
from readspark.sources.tables import SCHEMAS, table_path
from tests.brute_force import CALLED_BASES, Genome, reverse_complement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
}
_EXPERIMENTS = (1, 2, 3, 5, 8)
_START_TIME = datetime(2024, 3, 5, 20, tzinfo=UTC)


def write_tables(output_dir, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet. Tables missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(output_dir), name)
        )
    return str(output_dir)


class SyntheticLab:
    """Generate test tables from a random seed. Genes span genome chunk, tile and bin boundaries."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pieces: list[tuple] = []
        self.genes: list[tuple[str, str, list[tuple[int, int]]]] = []
        self.repeat = self.letters(70)
        for contig, start in (
            ("c1", 0),
            ("c1", (1 << BIN_BITS) - 700),
            ("c-2", 99_500),
            ("C1", 7),
            ("01", 20_000_000),
        ):
            self._add_stretch(contig, start)
        self.genome = Genome(self.pieces)

    def tables(self) -> dict[str, list[tuple]]:
        deferred_tables = ("tumor_reads", "color_run_files")
        tables = {
            name: getattr(self, f"_{name}")()
            for name in SCHEMAS
            if name not in deferred_tables
        }
        for name in ("alignments", "seq_reads", "mapper_hits"):
            tables[name] += self.random.choices(tables[name], k=40)
        for rows in tables.values():
            self.random.shuffle(rows)
        sites, reads = self._variants()
        tables["known_sites"] += [(5000 + i, *site) for i, site in enumerate(sites)]
        tables["seq_reads"] += self._numbered([*reads, *self._read_pairs()], 10**6)
        return tables | {name: getattr(self, f"_{name}")() for name in deferred_tables}

    def letters(self, n: int, alphabet: str = CALLED_BASES) -> str:
        return "".join(self.random.choices(alphabet, k=n))

    def one_of(self, *values):
        return self.random.choice(values)

    def mostly(self, default, *edge_cases):
        return (
            default if self.random.random() < 0.85 else self.random.choice(edge_cases)
        )

    def mutate(self, seq: str, n: int) -> str:
        bases = list(seq)
        for _ in range(n if seq else 0):
            bases[self.random.randrange(len(seq))] = self.one_of(*"ACGTN")
        return "".join(bases)

    def _add_stretch(self, contig: str, start: int) -> None:
        seq = ""
        for _ in range(4):
            strand, exons = self.one_of("+", "-"), []
            sizes = [
                self.one_of(2, 5, 12, 30, 45, 300)
                for _ in range(self.random.randint(0, 4))
            ]
            for i, size in enumerate([60, *sizes, 70]):
                left_motif, right_motif = (
                    ("GT", "AG") if strand == "+" else ("CT", "AC")
                )
                seq += (
                    left_motif
                    + self.letters(self.mostly(self.one_of(46, 80, 150), 45))
                    + right_motif
                    if i
                    else ""
                )
                exons.append((start + len(seq), start + len(seq) + size))
                seq += self.letters(size)
            self.genes.append((contig, strand, exons))
            seq += self.letters(40) + self.one_of(
                "N" * 45, "A" * 60, "CAGGT" * 30, "RY", ""
            )
        seq += self.mutate(seq[:500], 4) + "".join(
            self.mutate(self.repeat, self.one_of(0, 1)) for _ in range(9)
        )
        offset = 0
        while offset < len(seq):
            size = self.one_of(1, 17, 512, 900, 1200)
            self.pieces.append(
                (
                    contig,
                    start + offset,
                    self.mostly(seq, seq.lower())[offset : offset + size],
                )
            )
            offset += size + self.mostly(0, 1, 30)

    def _genome(self) -> list[tuple]:
        return [*self.pieces, ("empty", 0, "")]

    def _introns(self) -> list[tuple]:
        return [
            (contig, left[1], right[0], strand)
            for contig, strand, exons in self.genes
            for left, right in pairwise(exons)
        ]

    def _annotation(self) -> list[tuple]:
        rows = []
        for g, (contig, strand, exons) in enumerate(self.genes[:-5]):
            (first_start, first_end), last_exon = exons[0], exons[-1]
            isoforms = [
                exons,
                [exons[0], last_exon],
                [
                    (first_start, first_start + 9),
                    (first_start + 9, first_end + 5),
                    last_exon,
                ],
            ]
            isoforms.append(
                self.one_of(
                    [(first_start, last_exon[1]), last_exon],
                    [(first_end, first_start)],
                    [(first_start, first_start + 20_000)],
                )
            )
            for t, isoform in enumerate(isoforms[: self.random.randint(1, 4)]):
                gene_id = self.mostly(f"g{g}", f"G{g}", "g0")
                for start, end in [*isoform, isoform[0]]:
                    attributes = [
                        f'gene_id "{gene_id}";',
                        f'transcript_id "t{g}.{t}";',
                        'ref_gene_id "x";',
                        'note "β; gene_id";',
                    ]
                    self.random.shuffle(attributes)
                    rows.append(
                        (
                            contig,
                            "lab",
                            "exon",
                            start + 1,
                            end,
                            0.5,
                            strand,
                            None,
                            " ".join(attributes),
                        )
                    )
        for column, value in [
            (0, None),
            (0, "other"),
            (2, "CDS"),
            (3, 0),
            (4, None),
            (6, "."),
            (8, None),
            (8, 'gene_id "";'),
        ]:
            row = self.random.choice(rows)
            rows.append((*row[:column], value, *row[column + 1 :]))
        overlap_attributes = 'gene_id "o"; transcript_id "o.1";'
        rows += [
            ("c1", "lab", "exon", start, start + 20, None, "+", 0, overlap_attributes)
            for start in (10, 30)
        ]
        return [(3 * i + 2, *row) for i, row in enumerate(rows)]

    def _known_sites(self) -> list[tuple]:
        rows = [
            (
                "junction",
                self.mostly(contig, None, "other"),
                start - self.mostly(1, 3),
                self.mostly(end, None, start, end + 2),
                self.one_of(strand, "+", "?", None),
            )
            for contig, start, end, strand in self._introns()[::2]
        ]
        rows += [
            (
                self.one_of("insertion", "deletion"),
                "c1",
                left,
                left + self.one_of(1, 3),
                self.one_of("ac", "G", None),
            )
            for left in (-1, 0, 124, 124, 124, 124, 900)
        ]
        return [
            (i, *row)
            for i, row in enumerate([*rows, ("junction", "c1", 1, 600_000, "-")], 1)
        ]

    def _source(self) -> str:
        contig, _, exons = self.random.choice(self.genes)
        spliced = "".join(
            self.genome.fetch(contig, start, end - start) or "" for start, end in exons
        )
        return self.one_of(
            spliced, spliced, self.random.choice(self.genome.stretches)[2]
        )

    def _read(self) -> str:
        source = self._source()
        size = self.one_of(20, 21, 24, 31, 36, 44, 50, 70, 75, 101, 101, 400)
        start = self.mostly(
            self.random.randint(0, max(len(source) - size, 0)),
            0,
            max(len(source) - size, 0),
        )
        seq = self.mutate(source[start : start + size], self.one_of(0, 0, 1, 2, 3))
        indel_pos = self.random.randint(0, len(seq))
        seq = self.mostly(
            seq,
            seq[:indel_pos] + seq[indel_pos + self.one_of(1, 2) :],
            seq[:indel_pos] + self.letters(self.one_of(1, 2)) + seq[indel_pos:],
        )
        return self.one_of(seq, reverse_complement(seq))

    def _time(self) -> datetime:
        return _START_TIME + timedelta(minutes=30 * self.random.randrange(12))

    def _seq_reads(self) -> list[tuple]:
        edge_cases = [
            "",
            "ACGT" * 4,
            "C" * 4 + "A" * 16,
            "GC" + "T" * 60,
            "G" * 18 + "CA",
            "NN" + "ACG" * 6,
            "NNN" + "ACG" * 6,
            "AC.GTé" * 5,
            self.repeat,
        ]
        rows = []
        for i, seq in enumerate([self._read() for _ in range(700)] + edge_cases):
            qual = self.mostly(
                self.letters(len(seq), "@AIh~\\"),
                None,
                "I",
                self.letters(len(seq), ";5'é"),
            )
            name = f"r{i // 4}" + self.mostly("", "/1", "/2")
            rows.append(
                (
                    7 * i,
                    self.one_of(1, 2, 3, 4),
                    i % 2 + 1,
                    name,
                    None,
                    self.mostly(seq, seq.lower()),
                    qual,
                    self._time(),
                )
            )
        return [
            *rows,
            (-5, 9, 1, "alone", "", "A" * 30, None, _START_TIME),
            (10**15, *rows[0][1:]),
        ]

    def _numbered(self, reads: list[tuple], first_id: int) -> list[tuple]:
        return [
            (
                read_id,
                experiment,
                mate,
                name,
                None,
                seq,
                self.letters(len(seq), "@AIh"),
                _START_TIME,
            )
            for read_id, (experiment, mate, name, seq) in enumerate(reads, first_id)
        ]

    def _read_pairs(self) -> list[tuple]:
        reads = []
        for i in range(60):
            source = self._source()
            size = self.one_of(80, 130, 182)
            experiment = self.one_of(1, 2, 3)
            start = self.one_of(
                self.random.randrange(len(source) + 1), len(source) - 650
            )
            fragment = source[max(start, 0) :][:size]
            for mate, seq in enumerate(
                self.random.sample([fragment, reverse_complement(fragment)], 2), 1
            ):
                reads.append(
                    (
                        experiment,
                        mate,
                        f"pair{i}/{mate}",
                        self.mutate(seq[:36], self.one_of(0, 1)),
                    )
                )
        return reads

    def _variants(self) -> tuple[list[tuple], list[tuple]]:
        """Return known indel sites in transcripts, often near introns or each other, and their supporting reads."""
        sites, reads = [], []
        for contig, _, exons in self.genes * 2:
            positions = [position for exon in exons for position in range(*exon)]
            bases = [
                self.genome.fetch(contig, position, 1) or "N" for position in positions
            ]
            offset = self.one_of(30, 55, 58, 61, 66)
            for indel_pos, size in self.one_of(
                [(offset, 1)],
                [(offset, 2)],
                [(offset, 1), (offset + 4, 1)],
                [(offset, 3)],
            ):
                if self.one_of(True, False):
                    sites.append(
                        (
                            "deletion",
                            contig,
                            positions[indel_pos] - 1,
                            positions[indel_pos] + size,
                            None,
                        )
                    )
                    bases[indel_pos : indel_pos + size] = [""] * size
                else:
                    inserted = self.letters(size)
                    sites.append(
                        (
                            "insertion",
                            contig,
                            positions[indel_pos] - 1,
                            positions[indel_pos],
                            inserted.lower(),
                        )
                    )
                    bases[indel_pos] = inserted + bases[indel_pos]
            for left_flank in (7, 8, 25):
                seq = self.mutate(
                    "".join(bases[offset - left_flank : offset + 35]),
                    self.one_of(0, 0, 1),
                )
                reads.append(
                    (
                        self.one_of(1, 2),
                        1,
                        f"variant{len(reads)}",
                        self.one_of(seq, reverse_complement(seq)),
                    )
                )
        return [*sites, sites[0]], reads

    def _tumor_reads(self) -> list[tuple]:
        def sample_fusion_partner() -> str:
            bases = self.random.choice(
                [bases for _, _, bases in self.genome.stretches if len(bases) > 200]
            )
            fragment = bases[self.random.randrange(len(bases) - 45) :][:45]
            return self.one_of(fragment, reverse_complement(fragment))

        reads = [(1, 1, f"ordinary{i}", self._read()) for i in range(30)]
        for fusion_seq in [
            sample_fusion_partner() + self.mostly("", "A") + sample_fusion_partner()
            for _ in range(40)
        ]:
            for _ in range(self.one_of(1, 3, 6)):
                seq = self.mutate(
                    fusion_seq[self.random.randrange(30) :][:60],
                    self.one_of(0, 0, 1, 3),
                )
                name = f"t{len(reads) // 2}" + self.one_of("", "/1", "/2")
                reads.append(
                    (
                        self.mostly(1, 2),
                        len(reads) % 2 + 1,
                        name,
                        self.one_of(seq, reverse_complement(seq)),
                    )
                )
        rows = self._numbered(reads, 1)
        return rows + rows[::7]

    def _color_run_files(self) -> list[tuple]:
        files = {
            "runs/notes.txt": [">n", "T01"],
            "runs/lone.csfasta": [">n", "T01"],
            "runs/x.CSFASTA": [">n", "T01"],
        }
        for stem in ("runs/a b", "runs/é"):
            read_lines, qual_lines = ["stray", "# made up", ">"], [">surplus", "1 2"]
            for i in range(130):
                bases = "T" + re.sub("[^ACGT]", "A", self._read())
                colors = "T" + "".join(
                    str(CALLED_BASES.index(a) ^ CALLED_BASES.index(b))
                    for a, b in pairwise(bases)
                )
                colors = self.mostly(
                    colors,
                    colors[:26] + "." + colors[27:],
                    colors[:9] + "3" + colors[10:],
                    colors + "x",
                    "T0",
                )
                scores = [
                    str(self.one_of(-1, 0, 30, 200))
                    for _ in colors[self.mostly(1, 0, 2) :]
                ]
                scores = self.mostly(
                    scores, scores, ["1.5", *scores[1:]], [str(2**31), *scores[1:]]
                )
                header = f" >c{self.mostly(i, i, 0)}" + self.mostly("", "\tnote")
                read_lines += [
                    header,
                    colors[:30] + self.mostly("", "\r"),
                    *self.mostly([], ["", "#"]),
                    colors[30:],
                ]
                qual_lines += self.mostly(
                    [header, "  ".join(scores[:9]), "\t".join(scores[9:])], [], [header]
                )
            files |= {f"{stem}.csfasta": read_lines, f"{stem}.qual": qual_lines}
        return [
            (path, line_no, line)
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def _cigar(self) -> tuple[str, int, str]:
        contig, start, end, _ = self.random.choice(self._introns())
        left_anchor = self.one_of(7, 8, 30)
        right_ops = self.one_of("8M", "30M", "2I20M")
        spliced_cigar = f"{left_anchor}{self.one_of('M', '=')}{end - start + self.mostly(0, 20)}N{right_ops}"
        random_cigar = "".join(
            f"{self.one_of(1, 2, 3, 9, 60)}{self.one_of(*'MMMIDNSHP=X')}"
            for _ in range(self.random.randint(1, 6))
        )
        cigar = self.mostly(
            self.one_of(spliced_cigar, random_cigar, "30M", "36M"),
            "*",
            "0M5M",
            "030M",
            "5M\r",
            "700M",
            "9M600000N9M",
            "1234567890M",
        )
        return (
            contig,
            start
            - left_anchor
            + 1
            + (0 if cigar == spliced_cigar else self.random.randrange(-60, 200)),
            cigar,
        )

    def _alignment(
        self, experiment: int, name: str, mate: int, contig: str, pos: int, cigar: str
    ) -> tuple:
        seq, ref_pos = "", pos - 1
        for size, operation in re.findall(
            r"(\d{1,6})(\D)", cigar if len(cigar) != 11 else ""
        ):
            if operation in "M=XIS":
                seq += (
                    operation in "M=X"
                    and self.genome.fetch(contig, ref_pos, int(size))
                    or self.letters(int(size))
                )
            ref_pos += int(size) if operation in "M=XDN" else 0
        seq = self.mostly(
            self.mutate(seq, self.one_of(0, 0, 1, 3)), "*", seq.lower(), seq[:-1]
        )
        tags = [
            f"{tag}:i:{self.mostly(self.one_of(*values), 'x', 2**31, '+1')}"
            for tag, values in (
                ("AS", (0, -6, -15)),
                ("XM", (0, 1, 3)),
                ("NM", (0, 1, 2)),
                ("AS", (-1,)),
            )
        ]
        tags = self.mostly(
            [*tags, self.one_of("XS:A:+", "XS:A:-", "CO:Z:a b")], None, [], tags[1:3]
        )
        flag = (
            64 * mate
            + self.mostly(16 * (mate - 1), 16, 0)
            + self.mostly(0, 256, 256, 4)
        )
        contig = self.mostly(contig, "*", "*", "other")
        return (
            experiment,
            name,
            flag,
            contig,
            self.mostly(pos, pos, pos, 0),
            9,
            cigar,
            "=",
            0,
            0,
            seq,
            self.letters(len(seq), "#5I"),
            tags,
            self._time(),
        )

    def _alignments(self) -> list[tuple]:
        rows = []
        for i in range(330):
            experiment = self.one_of(1, 2, 3, 4)
            name = f"{self.mostly('q', 'Q', '@q', 'é')}{i % 250}"
            for _ in range(60 if i < 3 else self.one_of(1, 1, 1, 2, 4)):
                contig, pos, cigar = self._cigar()
                rows.append(self._alignment(experiment, name, 1, contig, pos, cigar))
                for _ in range(self.mostly(1, 0, 3)):
                    rows.append(
                        self._alignment(
                            experiment,
                            name,
                            2,
                            contig,
                            pos + self.one_of(10, 80, 80, 140, 400),
                            "30M",
                        )
                    )
        rows += [(*row[:-1], self._time()) for row in self.random.sample(rows, 60)]
        return [
            (5 * i, *row) for i, row in enumerate(self.random.sample(rows, len(rows)))
        ]

    def _sam_header(self) -> list[tuple]:
        lines = [
            "@HD\tVN:1.0",
            "@SQ\tSN:c-2\tLN:x",
            "@SQ\tLN:9\tSN:c1",
            "@SQ\tLN:4",
            "@SQ\tSN:c-2\tLN:5",
            "@SQ\tSN:unused",
        ]
        lines += [
            "@CO\t@SQ SN:other",
            "@SQX\tSN:other",
            "@PG\tID:é ",
            "@SQ\tSN:01\tLN:30000000",
            "@SQ\tSN:C1\tSN:other",
        ]
        return [(2 * i + 5, line) for i, line in enumerate(lines)]

    def _experiments(self) -> list[tuple]:
        return [
            (
                1,
                "fr-firststrand",
                "phred64",
                0,
                30,
                "a",
                "b",
                "",
                "6 µg",
                None,
                "c",
                "d",
                "e",
            ),
            (
                2,
                "fr-secondstrand",
                "solexa",
                110,
                0,
                "a",
                "",
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                3,
                None,
                "PHRED64",
                None,
                None,
                None,
                None,
                "x",
                None,
                None,
                None,
                None,
                None,
            ),
            (
                5,
                "fr-unstranded",
                "phred33",
                -20,
                5,
                "a",
                "b",
                "l",
                None,
                "u",
                None,
                None,
                None,
            ),
            (
                8,
                "other",
                None,
                None,
                None,
                "a",
                "b",
                None,
                None,
                None,
                None,
                None,
                None,
            ),
        ]

    def _mapper_hits(self) -> list[tuple]:
        rows = []
        for read_no in range(250):
            read_key = (self.one_of(1, 2), "segment", read_no // 2, read_no % 2 + 1)
            strand = self.one_of("+", "-")
            n_segs = self.one_of(1, 2, 3, 3, 6)
            pos = self.one_of(100, 20_000_100)
            for seg_no in range(n_segs)[:: 1 if strand == "+" else -1]:
                size = self.mostly(25, 20)
                for copy in range(
                    self.one_of(40, 41, 46) if read_no < 4 else self.mostly(1, 0, 3)
                ):
                    segment = (
                        25 * seg_no,
                        self.mostly(seg_no, seg_no, None),
                        self.mostly(n_segs, n_segs, None, 3),
                    )
                    rows.append(
                        (
                            *read_key,
                            *segment,
                            self.mostly("c1", "c1", "C1", "chrM"),
                            pos + copy,
                            size,
                            strand,
                            self.mostly(0, 1, 1, 2, 3, None),
                        )
                    )
                pos += size + self.mostly(
                    self.one_of(0, 0, 2, -2, 50, 10_000_000),
                    3,
                    4,
                    -3,
                    -4,
                    49,
                    500_000,
                    500_001,
                    -10_000_000,
                )
        for read_no in range(400):
            gene = self.random.randrange(len(self.genes))
            for isoform in self.random.sample(range(4), self.random.randint(1, 3)):
                hit_fields = (
                    f"t{gene}.{isoform}",
                    self.mostly(self.random.randrange(160), -1, 0, 80),
                    self.one_of(20, 50),
                    self.one_of("+", "-"),
                    None,
                )
                rows.append(
                    (
                        read_no % 3,
                        "transcript",
                        read_no,
                        self.one_of(1, 2),
                        None,
                        None,
                        None,
                        *hit_fields,
                    )
                )
        return [(i, *row) for i, row in enumerate(rows)]

    def fastq_lines(self, n_records: int) -> list[str]:
        """Return the lines of a valid FASTQ file whose quality lines often resemble headers, sequences or separators."""
        lines, width = [], self.one_of(1000, 1000, 4, 9)
        for i in range(n_records):
            seq = self.letters(self.one_of(0, 16, 19, 36))
            qual = self.one_of(
                self.letters(len(seq), "@+AC"), ("@AAACCCC+CCCCCCC" * 3)[: len(seq)]
            )
            wrapped = [
                [
                    text[offset : offset + width]
                    for offset in range(0, len(text) or 1, width)
                ]
                for text in (seq, qual)
            ]
            lines += [
                f"@n{i}" + self.mostly("", " \tx y", " "),
                *wrapped[0],
                "+",
                *wrapped[1],
                *self.mostly([], [""]),
            ]
        return [line + self.mostly("", "\r", " ") for line in lines]

    def _work_files(self) -> list[tuple]:
        files = {}
        for (
            name
        ) in "1.1 1.2 t1.2 2.1 2.2 3.1 3.2 4.2 5.1 5.2 6.1 6.2 07.1 1.3 T1.1 tt2.1".split():
            files[f"reads/run %+é/{name}.fq"] = self.fastq_lines(self.mostly(6, 5))
            lines = self.fastq_lines(8)
            corrupt_index = self.random.randrange(len(lines))
            malformed_lines = self.one_of(
                lines[:corrupt_index],
                lines[:corrupt_index] + lines[corrupt_index + 1 :],
                [">a", "ACGT" * 6 + " ", "", ">", ">b", "AC"],
                ["#"] * 10 + lines,
            )
            files[f"reads/b/{name}.fq"] = ["# made up", *malformed_lines]
        files["reads/1.1.fq"] = files["reads/b/c/1.1.fq"] = files[
            "reads/b/notes.txt"
        ] = self.fastq_lines(2)
        for name in ("a", "b"):
            fasta_lines = files[f"fasta/{name}.fa"] = ["; made up"]
            for header in (">x y", ">", "> z", ">x", ">tiny", ">long\r"):
                seq, width = self.letters(
                    self.one_of(0, 2, 3, 1000, 1101, 4321), "ACgtN"
                ), self.one_of(7, 60, 2500)
                fasta_lines += [
                    header,
                    *(
                        seq[offset : offset + width] + self.mostly("", " \r")
                        for offset in range(0, len(seq), width)
                    ),
                    "",
                ]
            color_lines = files[f"color/{name}.fq"] = []
            for i in range(60):
                bases = "T" + re.sub("[^ACGT]", "A", self._read())
                colors = "T" + "".join(
                    str(CALLED_BASES.index(a) ^ CALLED_BASES.index(b))
                    for a, b in pairwise(bases)
                )
                colors = self.mostly(
                    colors,
                    colors[:26] + "." + colors[27:],
                    "." + colors[1:],
                    colors.lower(),
                    colors[:9] + "4" + colors[10:],
                    "G",
                )
                color_lines += [
                    f" @c{i}",
                    colors,
                    *self.mostly([], [" "]),
                    "+",
                    "I" * self.mostly(len(colors), 30),
                ]
            color_lines += ["@cut", "T0"]
        files["fasta/reads.fa"] = self.fastq_lines(1)
        fields = [
            "q:[:[",
            "0",
            "c1",
            "7",
            "9",
            "4M",
            "=",
            "-3",
            "0",
            "ACGT",
            "II]I",
            *(f"T{i}:Z:]]" for i in range(12)),
        ]
        field_counts = (0, 3, 10, 11, 12, 13, 20, 21, 22)
        files["sam/1/a.sam"] = [
            "@HD",
            *("\t".join(fields[:n]) for n in field_counts),
            "\t".join(fields[:11]) + "\t\ta b\r",
        ]
        files["sam/2/a.sam"] = [
            "\t".join(["", flag, *fields[2:]])
            for flag in ("-0", "+1", " 1", "1.0", "2147483648", "")
        ]
        mixed_delimiter_lines = [
            self.mostly("", " \t") + self.one_of(" ", "\t", " \t ").join(fields[:n])
            for n in field_counts
        ]
        for path in (
            "dump/1/a.txt",
            "sort/1/c-2-900",
            "sort/1/c1-1000",
            "sort/01/a-0900",
            "sort/2/x-5",
            "sort/1/UNMAPPED-0",
            "sort/x/c1-5",
            "sort/1/c1",
        ):
            files[path] = mixed_delimiter_lines
        return [
            (path, line_no, line)
            for path, lines in files.items()
            for line_no, line in enumerate(lines, 1)
        ]

    def _gene_ranges(self) -> list[tuple]:
        lines = []
        for i in range(150):
            start = 100 * i + self.mostly(0, -100, -250, 2**33)
            lines.append(
                self.mostly(
                    f"{start}..{start + self.one_of(0, 1, 64, 99, 700)}\t+",
                    f"{start}..{start + 90}",
                    f"<{start}..9",
                    "",
                    "9..3",
                )
            )
        return [
            (2 * i + 3, line) for i, line in enumerate([*lines, f"9000..{10**18 - 1}"])
        ]

    def _coverage_matrix(self) -> list[tuple]:
        rows = []
        for line_no in self.random.sample(range(310), 270):
            values = [
                str(self.random.randrange(5, 9) * 9 ** (line_no % 6 == i))
                for i in range(len(_EXPERIMENTS))
            ]
            edge_cases = [
                values[:3],
                ["NA", *values],
                ["0"] * 5,
                [*values, ""],
                ["", *values],
                ["-4", str(2**63), *values],
            ]
            rows.append((line_no, " ".join(self.mostly(values, *edge_cases))))
        return rows

    def _fpkm_tracking(self) -> list[tuple]:
        rows = [(8, 4, "only a header")]
        for experiment in (1, 2, 3, 4):
            for line_no in self.random.sample(range(900), 200):
                start = 100 * self.random.randrange(150) + self.mostly(
                    self.one_of(0, 1, 63), 64, 99, 2**33
                )
                locus = self.mostly(
                    f"c-1:{start}-5", f":{start}-5", f"a:b:{start}-5", f"c:{start}"
                )
                fpkm = self.mostly(
                    str(self.random.randrange(40) / 4),
                    "nan",
                    "1.2e+03",
                    "5E-2",
                    "-1",
                    "1.",
                    "7 ",
                )
                fields = [
                    "id",
                    *"-" * 5,
                    locus,
                    "-",
                    "-",
                    fpkm,
                    "-",
                    "-",
                    self.mostly("OK", "", "FAIL\r"),
                ]
                rows.append(
                    (
                        experiment,
                        line_no,
                        "\t".join(fields[: self.mostly(13, 0, 9, 10)]),
                    )
                )
        return rows
