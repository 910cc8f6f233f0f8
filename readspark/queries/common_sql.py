"""DuckDB CTEs and expressions shared by the reference SQL queries.

The SQL implements each definition as directly as possible, without regard for scalability. It shares
no code with the Spark operators, so it serves as an independent check on them.
"""

SAM_LINE_EXPR = """concat_ws(chr(9), qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual,
    CASE WHEN len(tags) > 0 THEN array_to_string(tags, chr(9)) END)"""

WHITESPACE_EXPR = "' ' || chr(9) || chr(13)"


def integer(expr: str, sql_type: str = "bigint") -> str:
    """Return SQL that parses `expr` as an integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS {sql_type}) END"


def tag(name: str) -> str:
    """Return SQL that extracts the first integer SAM tag called `name`, yielding null if missing or invalid."""
    return integer(
        f"substr(list_filter(tags, lambda t: starts_with(t, '{name}:i:'))[1], 6)", "int"
    )


def merge_intervals_cte(name: str, source: str, keys: str) -> str:
    """Return a CTE that merges the (s, e) intervals of `source` per `keys`, with their count and total length."""
    return f"""{name} AS (
    SELECT {keys}, min(s) AS s, max(e) AS e, count(*) AS n, sum(e - s) AS summed
    FROM (SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY s) AS island
          FROM (SELECT *, CASE WHEN s <= max(e) OVER (PARTITION BY {keys} ORDER BY s
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
                FROM {source}))
    GROUP BY {keys}, island)"""


HITS_CTE = f"""sam_rows AS (
    SELECT *, CASE WHEN flag & 128 > 0 THEN 2 ELSE 1 END AS mate,
        CASE WHEN flag & 16 > 0 THEN '-' ELSE '+' END AS strand, flag & 256 > 0 AS secondary,
        flag & 4 = 0 AND rname <> '*' AND pos >= 1 AND regexp_matches(cigar, '[M=X]')
            AND regexp_full_match(cigar, '([0-9]{{1,9}}[MIDNSHP=X])+')
            AND NOT regexp_matches(cigar, '(^|[^0-9])0+[^0-9]') AS is_hit,
        {tag('AS')} AS score
    FROM (SELECT DISTINCT * FROM alignments)),
ops AS (
    SELECT *, (pos - 1 + sum(on_genome) OVER w - on_genome)::bigint AS s,
        (pos - 1 + sum(on_genome) OVER w)::bigint AS e,
        (sum(on_read) OVER w - on_read)::bigint AS used,
        count(CASE WHEN op = 'N' THEN 1 END) OVER w AS exon_no
    FROM (SELECT *, rname AS contig, right(token, 1) AS op, token[:-2]::bigint AS len,
              CASE WHEN contains('M=XDN', op) THEN len ELSE 0 END AS on_genome,
              CASE WHEN contains('M=XIS', op) THEN len ELSE 0 END AS on_read
          FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i
                FROM (SELECT *, regexp_extract_all(cigar, '[0-9]+.') AS tokens FROM sam_rows WHERE is_hit)))
    WINDOW w AS (PARTITION BY aln_id ORDER BY i)),
blocks AS (SELECT * FROM ops WHERE op IN ('M', '=', 'X')),
introns AS (SELECT * FROM ops WHERE op = 'N'),
hits AS (
    SELECT * FROM sam_rows JOIN (
        SELECT aln_id, min(s) AS s, max(e) AS e, bool_or(op = 'N') AS spliced,
            sum(on_read)::bigint AS read_len,
            sum(CASE WHEN op IN ('M', '=', 'X') THEN len ELSE 0 END)::bigint AS aligned_len,
            sum(CASE WHEN op IN ('I', 'D') THEN len ELSE 0 END)::bigint AS gap_len
        FROM ops GROUP BY aln_id) USING (aln_id)),
mate_pairs AS (
    SELECT experiment, qname, a, b, CASE WHEN a.rname = b.rname AND a.strand <> b.strand
        THEN CASE WHEN a.strand = '+' THEN b.s - a.e ELSE a.s - b.e END END AS inner_dist
    FROM hits a JOIN hits b USING (experiment, qname) WHERE a.mate = 1 AND b.mate = 2)"""

DICTIONARY_CTE = f"""dictionary AS (
    SELECT line_no, line, contig, {integer('length_text')} AS contig_length
    FROM (SELECT line_no, line, string_split(line, chr(9)) AS fields,
              substr(list_filter(fields, lambda f: starts_with(f, 'SN:'))[1], 4) AS contig,
              substr(list_filter(fields, lambda f: starts_with(f, 'LN:'))[1], 4) AS length_text
          FROM sam_header)
    WHERE fields[1] = '@SQ' AND contig <> ''
    QUALIFY row_number() OVER (PARTITION BY contig ORDER BY line_no) = 1)"""

EXONS_CTE = """exon_rows AS (
    SELECT DISTINCT seqname AS contig, start_pos - 1 AS s, end_pos AS e, strand,
        regexp_extract(attributes, '(^|; )gene_id "([^"]*)"', 2) AS gene_id,
        regexp_extract(attributes, '(^|; )transcript_id "([^"]*)"', 2) AS transcript_id
    FROM annotation
    WHERE feature = 'exon' AND seqname <> '' AND start_pos BETWEEN 1 AND end_pos
        AND strand IN ('+', '-') AND gene_id <> '' AND transcript_id <> ''),
exons AS (
    SELECT * FROM exon_rows WHERE transcript_id NOT IN (
        SELECT transcript_id FROM exon_rows a JOIN exon_rows b USING (transcript_id)
        WHERE (a.gene_id, a.contig, a.strand) <> (b.gene_id, b.contig, b.strand)
            OR (a.s, a.e) <> (b.s, b.e) AND a.s < b.e AND b.s < a.e)),
gene_positions AS (SELECT DISTINCT gene_id, contig, unnest(range(s, e)) AS p FROM exons),
genes AS (SELECT gene_id, count(*) AS gene_length FROM gene_positions GROUP BY gene_id),
annotated AS (
    SELECT * FROM (
        SELECT contig, e AS intron_start, lead(s) OVER (PARTITION BY transcript_id ORDER BY s) AS intron_end,
            strand, transcript_id, gene_id FROM exons)
    WHERE intron_start < intron_end)"""

EXON_OVERLAPS_CTE = """touches AS (
    SELECT b.*, x.gene_id, x.strand AS gene_strand
    FROM blocks b JOIN exons x ON b.contig = x.contig AND b.s < x.e AND x.s < b.e)"""

SITES_CTE = """sites AS (
    SELECT kind, contig, left_pos + 1 AS site_start, detail,
        CASE WHEN kind = 'insertion' THEN length(detail) ELSE right_pos - left_pos - 1 END AS site_len
    FROM known_sites
    WHERE contig <> '' AND left_pos >= 0 AND site_len >= 1
        AND (kind <> 'insertion' OR right_pos = left_pos + 1))"""

GENOME_BASES_CTE = """letters AS (
    SELECT contig, piece_start + unnest(range(length(bases))) AS p,
        unnest(regexp_extract_all(upper(bases), '.')) AS letter
    FROM genome)"""

READ_FILTER_CTE = """judged AS (
    SELECT *, length(seq)::int AS read_len, CASE
        WHEN read_len < 16 THEN 'short'
        WHEN 10 * len(regexp_extract_all(upper(seq), '[^ACGT]')) > read_len THEN 'garbage'
        WHEN 5 * length(regexp_extract(upper(seq), '(A+|T+)$')) >= 4 * read_len THEN 'poly_a'
        WHEN 10 * list_max(list_transform(['A', 'C', 'G', 'T'],
            lambda x: length(seq) - length(replace(upper(seq), x, '')))) >= 9 * read_len THEN 'low_complexity'
        END AS reason
    FROM (SELECT DISTINCT * FROM seq_reads))"""
